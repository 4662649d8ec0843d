"""Reconciliations between sources: ops-log labour against the P&L, SKU fees
against the rate card, ledger revenue against the P&L and the SKU summary.

Each is a full outer join of two per-key aggregates, so both sides are
reduced before the join and missing keys on either side are shown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitscope.functions import exact_sum, strip_ws, title_case, zero_sum
from profitscope.operators import sqltext as q
from profitscope.operators.cleaning import CLEAN_LEDGER_CTE, CLEAN_OPS_LOG_CTE, CLEAN_RATE_CARD_CTE, CLEAN_SKU_CTE
from profitscope.operators.finance import PNL_FIRST_CTE

LABOR_TOLERANCE = 0.01
FEE_TOLERANCE = 0.005


def labor_reconciliation(ops_monthly: DataFrame, pnl_monthly: DataFrame) -> DataFrame:
    """Monthly labour of the operations log against all P&L rows of the month."""
    ops = ops_monthly.select("Month", F.col("TotalLaborCost").alias("OpsLabor"))
    pnl = pnl_monthly.groupBy("Month").agg(exact_sum("MonthlyLaborCost").alias("PnlLabor"))
    j = ops.join(pnl, "Month", "full")
    diff = F.col("OpsLabor") - F.col("PnlLabor")
    limit = F.lit(LABOR_TOLERANCE) * F.greatest(F.abs("OpsLabor"), F.abs("PnlLabor"))
    return j.select(
        "Month", "OpsLabor", "PnlLabor", diff.alias("Difference"),
        F.coalesce(F.abs(diff) > limit, F.lit(True)).alias("Mismatch"),
    )


def rate_card_fee_reconciliation(sku: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Each SKU's storage fee against the clean rate card for its category and handling type."""
    card = rate_card.groupBy(F.col("Category").alias("CategoryKey"), "Handling_Type").agg(
        F.max("Monthly_Storage_Fee_Per_Unit").alias("CardFee"))
    rows = sku.select(
        "ProductID",
        title_case(strip_ws("Category")).alias("CategoryKey"),
        F.when(F.col("EcoFriendly"), F.lit("Eco-Friendly")).otherwise(F.lit("Standard")).alias("Handling_Type"),
        F.col("StorageCostPerUnit").alias("SkuFee"),
    )
    j = rows.join(card, ["CategoryKey", "Handling_Type"], "left")
    status = (
        F.when(F.col("CardFee").isNull(), F.lit("no_card_row"))
        .when(F.col("SkuFee").isNull(), F.lit("no_sku_fee"))
        .when(F.abs(F.col("CardFee") - F.col("SkuFee")) <= FEE_TOLERANCE, F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return j.select("ProductID", "CategoryKey", "Handling_Type", "CardFee", "SkuFee", status.alias("Status"))


def ledger_pnl_reconciliation(lines: DataFrame, pnl_first: DataFrame) -> DataFrame:
    """Monthly ledger revenue against the P&L's gross revenue, months missing on either side shown."""
    led = lines.groupBy("Month").agg(zero_sum("LineRevenue").alias("LedgerRevenue"))
    pnl = pnl_first.select("Month", F.col("GrossRevenue").alias("PnlGross"))
    j = led.join(pnl, "Month", "full")
    return j.select(
        "Month", "LedgerRevenue", "PnlGross",
        (F.col("LedgerRevenue") - F.col("PnlGross")).alias("Difference"),
        F.when(F.col("PnlGross") != 0, F.try_divide(F.col("LedgerRevenue"), F.col("PnlGross"))).alias("RatioToPnl"),
    )


def sku_summary_ledger_reconciliation(sku: DataFrame, lines: DataFrame) -> DataFrame:
    """Product revenue and units in the SKU summary against totals from the ledger."""
    led = lines.filter(F.col("ProductID").isNotNull()).groupBy("ProductID").agg(
        zero_sum("LineRevenue").alias("LedgerRevenue"),
        F.coalesce(F.sum("Quantity"), F.lit(0)).alias("LedgerUnits"),
    ).withColumn("_in_ledger", F.lit(True))
    summ = sku.select("ProductID", "TotalRevenue", "TotalUnitsSold").withColumn("_in_summary", F.lit(True))
    j = summ.join(led, "ProductID", "full")
    return j.select(
        "ProductID", "TotalRevenue", "TotalUnitsSold", "LedgerRevenue", "LedgerUnits",
        (F.col("LedgerRevenue") - F.col("TotalRevenue")).alias("RevenueGap"),
        F.coalesce(F.col("_in_summary"), F.lit(False)).alias("InSummary"),
        F.coalesce(F.col("_in_ledger"), F.lit(False)).alias("InLedger"),
    )


# --------------------------------------------------------------------------- reference SQL


LABOR_RECONCILIATION_SQL = f"""WITH {CLEAN_OPS_LOG_CTE},
pnl AS (SELECT Month, {q.exact_sum('MonthlyLaborCost')} AS PnlLabor FROM pnl_monthly GROUP BY Month),
j AS (SELECT COALESCE(o.Month, p.Month) AS Month, o.TotalLaborCost AS OpsLabor, p.PnlLabor
      FROM clean_ops_log o FULL OUTER JOIN pnl p ON o.Month = p.Month)
SELECT Month, OpsLabor, PnlLabor, OpsLabor - PnlLabor AS Difference,
       COALESCE(abs(OpsLabor - PnlLabor) > {LABOR_TOLERANCE} * GREATEST(abs(OpsLabor), abs(PnlLabor)), TRUE) AS Mismatch
FROM j"""

LEDGER_PNL_RECONCILIATION_SQL = f"""WITH {CLEAN_LEDGER_CTE},{PNL_FIRST_CTE},
led AS (SELECT Month, {q.zero_sum('LineRevenue')} AS LedgerRevenue FROM clean_ledger GROUP BY Month),
j AS (SELECT COALESCE(l.Month, p.Month) AS Month, l.LedgerRevenue, p.GrossRevenue AS PnlGross
      FROM led l FULL OUTER JOIN pnl_first p ON l.Month = p.Month)
SELECT Month, LedgerRevenue, PnlGross, LedgerRevenue - PnlGross AS Difference,
       CASE WHEN PnlGross <> 0 THEN LedgerRevenue / PnlGross END AS RatioToPnl
FROM j"""

SKU_SUMMARY_LEDGER_RECONCILIATION_SQL = f"""WITH {CLEAN_LEDGER_CTE},{CLEAN_SKU_CTE},
led AS (SELECT ProductID, {q.zero_sum('LineRevenue')} AS LedgerRevenue,
               CAST(COALESCE(SUM(Quantity), 0) AS BIGINT) AS LedgerUnits
        FROM clean_ledger WHERE ProductID IS NOT NULL GROUP BY ProductID)
SELECT COALESCE(s.ProductID, l.ProductID) AS ProductID, s.TotalRevenue, s.TotalUnitsSold, l.LedgerRevenue,
       l.LedgerUnits, l.LedgerRevenue - s.TotalRevenue AS RevenueGap,
       s.ProductID IS NOT NULL AS InSummary, l.ProductID IS NOT NULL AS InLedger
FROM clean_sku s FULL OUTER JOIN led l ON s.ProductID = l.ProductID"""


RATE_CARD_FEE_RECONCILIATION_SQL = f"""WITH {CLEAN_SKU_CTE},{CLEAN_RATE_CARD_CTE},
card AS (SELECT Category AS CategoryKey, Handling_Type, MAX(Monthly_Storage_Fee_Per_Unit) AS CardFee
         FROM clean_rate_card GROUP BY ALL),
rows AS (SELECT ProductID, {q.title_case(q.strip('Category'))} AS CategoryKey,
                CASE WHEN EcoFriendly THEN 'Eco-Friendly' ELSE 'Standard' END AS Handling_Type,
                StorageCostPerUnit AS SkuFee FROM clean_sku)
SELECT r.ProductID, r.CategoryKey, r.Handling_Type, c.CardFee, r.SkuFee,
       CASE WHEN c.CardFee IS NULL THEN 'no_card_row' WHEN r.SkuFee IS NULL THEN 'no_sku_fee'
            WHEN abs(c.CardFee - r.SkuFee) <= {FEE_TOLERANCE} THEN 'match' ELSE 'mismatch' END AS Status
FROM rows r LEFT JOIN card c ON r.CategoryKey = c.CategoryKey AND r.Handling_Type = c.Handling_Type"""
