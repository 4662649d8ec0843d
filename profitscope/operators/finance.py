"""Monthly finance: first-row and labour-only P&L collapses, marketing by month,
storage-cost allocation and the EBITDA proxy.

The P&L and marketing tables are small periodic facts; every operator here is a
grouped aggregate or a join against a one-row total, never a driver-side loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profitscope.functions import exact_sum, strip_ws, zero_sum
from profitscope.operators import sqltext as q
from profitscope.operators.cleaning import CLEAN_PNL_CTE
from profitscope.sources.raw import PNL_MONEY_COLUMNS

PROXY_COSTS = ["TotalCOGS", "MonthlyLaborCost", "WarehouseRent", "MarketingSpend", "EstimatedWarehouseStorageCost"]
TINY = 1e-9


def first_row_per_month(pnl_monthly: DataFrame) -> DataFrame:
    """Per month, the row with the smallest ``SourceLine`` and the month's row count.

    A grouped ``min_by`` keeps the choice explicit and independent of file order.
    """
    agg = pnl_monthly.groupBy("Month").agg(
        F.min_by(F.struct(*PNL_MONEY_COLUMNS), "SourceLine").alias("_first"),
        F.count(F.lit(1)).alias("SourceRowsForMonth"),
    )
    return agg.select("Month", "_first.*", "SourceRowsForMonth")


PNL_FIRST_CTE = f"""
pnl_first AS (
  SELECT p.* EXCLUDE (SourceLine, rn), c.SourceRowsForMonth FROM (
    SELECT *, row_number() OVER (PARTITION BY Month ORDER BY SourceLine) AS rn FROM pnl_monthly) p
  JOIN (SELECT Month, COUNT(*) AS SourceRowsForMonth FROM pnl_monthly GROUP BY Month) c USING (Month)
  WHERE rn = 1)"""


def monthly_operating_profit(pnl_monthly: DataFrame) -> DataFrame:
    """Per month: first row's revenue, labour and rent, profit before COGS, and row count."""
    first = first_row_per_month(pnl_monthly)
    return first.select(
        "Month", "GrossRevenue", "ActualNetRevenue", "MonthlyLaborCost", "WarehouseRent",
        (F.col("ActualNetRevenue") - F.col("MonthlyLaborCost") - F.col("WarehouseRent")).alias("EstimatedOperatingProfit"),
        "SourceRowsForMonth",
    )


MONTHLY_OPERATING_PROFIT_CTE = f"""{PNL_FIRST_CTE},
monthly_operating_profit AS (
  SELECT Month, GrossRevenue, ActualNetRevenue, MonthlyLaborCost, WarehouseRent,
         ActualNetRevenue - MonthlyLaborCost - WarehouseRent AS EstimatedOperatingProfit,
         CAST(SourceRowsForMonth AS BIGINT) AS SourceRowsForMonth
  FROM pnl_first)"""

MONTHLY_OPERATING_PROFIT_SQL = f"WITH {MONTHLY_OPERATING_PROFIT_CTE} SELECT * FROM monthly_operating_profit"


def pnl_labor_sum_collapse(pnl_monthly: DataFrame) -> DataFrame:
    """Per month: labour summed over all rows, every other figure from the first row."""
    others = [c for c in PNL_MONEY_COLUMNS if c != "MonthlyLaborCost"]
    agg = pnl_monthly.groupBy("Month").agg(
        F.min_by(F.struct(*others), "SourceLine").alias("_first"),
        exact_sum("MonthlyLaborCost").alias("MonthlyLaborCost"),
    )
    return agg.select("Month", *[F.col(f"_first.{c}").alias(c) if c in others else F.col(c)
                                 for c in PNL_MONEY_COLUMNS])


PNL_LABOR_SUM_COLLAPSE_SQL = f"""WITH {PNL_FIRST_CTE},
labor AS (SELECT Month, {q.exact_sum('MonthlyLaborCost')} AS lab FROM pnl_monthly GROUP BY Month)
SELECT p.Month, GrossRevenue, TotalCOGS, TotalDiscounts, TotalShipping, TotalPaymentFees, ActualNetRevenue,
       l.lab AS MonthlyLaborCost, WarehouseRent
FROM pnl_first p JOIN labor l USING (Month)"""

# --------------------------------------------------------------------------- marketing as booked


def booked_marketing_rows(marketing_spend: DataFrame) -> DataFrame:
    """Spend rows as the monthly profit job reads them.

    ``Month`` is the first seven characters of the text as written and
    ``Channel`` is not stripped; a null spend counts as 0. Rows keep a null
    channel here (they still add to the month's total).
    """
    return marketing_spend.select(
        F.substring("Month", 1, 7).alias("Month"),
        F.col("Channel"),
        F.coalesce(F.col("AdSpend"), F.lit(0.0)).alias("AdSpend"),
    ).filter(F.col("Month").isNotNull())


def marketing_column_name(channel: Column) -> Column:
    """``Marketing_`` plus the stripped channel with spaces turned into underscores."""
    return F.concat(F.lit("Marketing_"), F.replace(strip_ws(channel), F.lit(" "), F.lit("_")))


def marketing_by_month(rows: DataFrame) -> DataFrame:
    return rows.groupBy("Month").agg(zero_sum("AdSpend").alias("MarketingSpend"))


def marketing_by_month_column(rows: DataFrame) -> DataFrame:
    """Long form: total spend per month and marketing column name (null channels dropped)."""
    return (
        rows.filter(F.col("Channel").isNotNull())
        .withColumn("ColumnName", marketing_column_name(F.col("Channel")))
        .groupBy("Month", "ColumnName")
        .agg(zero_sum("AdSpend").alias("Spend"))
    )


def channel_columns(long: DataFrame) -> list[str]:
    """Sorted column names of the wide table (one small distinct set, bounded by the channel count)."""
    return sorted(r[0] for r in long.select("ColumnName").distinct().collect())


def marketing_pivot(long: DataFrame, months: DataFrame, names: list[str]) -> DataFrame:
    """Wide spend table: one row per month of ``months``, one column per name, gaps 0.

    Names that differ only in case share a column, spelled as the first of them,
    since readers of the table may not tell such columns apart.
    """
    spelling: dict[str, str] = {}
    for name in sorted(names):
        spelling.setdefault(name.lower(), name)
    if not spelling:
        return months.select("Month")
    spend = [zero_sum(F.when(F.lower("ColumnName") == F.lower(F.lit(name)), F.col("Spend"))).alias(name) for name in spelling.values()]
    return months.select("Month").join(long, "Month", "left").groupBy("Month").agg(*spend)


def marketing_channel_pivot_long(long: DataFrame, months: DataFrame) -> DataFrame:
    """Every P&L month with every column name, 0 when nothing was spent (a few months times a few channels)."""
    cells = months.select("Month").crossJoin(long.select("ColumnName").distinct())
    return cells.join(long, ["Month", "ColumnName"], "left").select("Month", "ColumnName", F.coalesce("Spend", F.lit(0.0)).alias("Spend"))


BOOKED_MARKETING_CTE = """
booked_marketing AS (
  SELECT substr(Month, 1, 7) AS Month, Channel, COALESCE(AdSpend, 0.0) AS AdSpend
  FROM marketing_spend WHERE Month IS NOT NULL)"""

MARKETING_CHANNEL_PIVOT_SQL = f"""WITH {PNL_FIRST_CTE},{BOOKED_MARKETING_CTE},
long AS (
  SELECT Month, 'Marketing_' || replace({q.strip('Channel')}, ' ', '_') AS ColumnName, AdSpend
  FROM booked_marketing WHERE Channel IS NOT NULL),
names AS (SELECT DISTINCT ColumnName FROM long),
sums AS (SELECT Month, ColumnName, {q.zero_sum('AdSpend')} AS Spend FROM long GROUP BY ALL)
SELECT m.Month, n.ColumnName, COALESCE(s.Spend, 0.0) AS Spend
FROM pnl_first m CROSS JOIN names n
LEFT JOIN sums s ON s.Month = m.Month AND s.ColumnName = n.ColumnName"""

# --------------------------------------------------------------------------- storage allocation


def storage_cost_total(sku_fees: DataFrame) -> DataFrame:
    """One row: Σ units × applied storage fee over SKU rows (see products.applied_storage_fees)."""
    return sku_fees.agg(zero_sum(F.col("_units") * F.col("AppliedStorageFeePerUnit")).alias("StorageCostTotal"))


def allocate_storage_cost(pnl_first: DataFrame, total: DataFrame) -> DataFrame:
    """Spread the period's storage cost over months in proportion to gross revenue.

    Both totals are one-row aggregates joined back with a one-row broadcast,
    so the plan stays lazy and nothing is collected.
    """
    gross = F.coalesce(F.col("GrossRevenue"), F.lit(0.0))
    gross_total = pnl_first.agg(zero_sum(gross).alias("_gross_total"))
    out = pnl_first.crossJoin(F.broadcast(gross_total)).crossJoin(F.broadcast(total))
    return out.withColumn(
        "EstimatedWarehouseStorageCost",
        F.col("StorageCostTotal") * (gross / F.greatest(F.col("_gross_total"), F.lit(TINY))),
    ).drop("_gross_total", "StorageCostTotal")


def monthly_profitability(pnl_first: DataFrame, booked: DataFrame, storage_total: DataFrame,
                          wide_spend: DataFrame | None = None) -> DataFrame:
    """First P&L row per month with marketing spend, allocated storage and the EBITDA proxy.

    EBITDA_Proxy = net revenue − COGS − labour − rent − marketing − storage
    (shipping and payment fees are not deducted); its margin is a 0–100
    percentage of net revenue, 0 when net is 0. Spend in months without a P&L
    row is lost. ``wide_spend`` (see marketing_pivot) is joined on when given.
    """
    base = pnl_first.select("Month", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in PNL_MONEY_COLUMNS])
    withspend = base.join(marketing_by_month(booked), "Month", "left").fillna({"MarketingSpend": 0.0})
    alloc = allocate_storage_cost(withspend, storage_total)
    proxy = F.col("ActualNetRevenue")
    for c in PROXY_COSTS:
        proxy = proxy - F.col(c)
    out = alloc.withColumn("EBITDA_Proxy", proxy).withColumn(
        "EBITDA_Proxy_MarginPct",
        F.when(F.col("ActualNetRevenue") != 0,
               F.try_divide(100.0 * F.col("EBITDA_Proxy"), F.col("ActualNetRevenue"))).otherwise(F.lit(0.0)),
    )
    cols = ["Month", *PNL_MONEY_COLUMNS, "EstimatedWarehouseStorageCost", "MarketingSpend"]
    if wide_spend is not None:
        out = out.join(wide_spend, "Month", "left")
        cols += [F.col("`" + name.replace("`", "``") + "`") for name in wide_spend.columns if name != "Month"]
    return out.select(*cols, "EBITDA_Proxy", "EBITDA_Proxy_MarginPct")


def uplift_points(savings: Column) -> Column:
    """Savings in per cent of the period's net revenue."""
    return 100.0 * savings / F.greatest(F.col("TotalNetRevenue"), F.lit(TINY))


def period_totals(monthly: DataFrame) -> DataFrame:
    """Whole-period net revenue, EBITDA proxy and proxy margin (net clamped to 1e-9)."""
    agg = monthly.agg(
        zero_sum("ActualNetRevenue").alias("TotalNetRevenue"),
        zero_sum("EBITDA_Proxy").alias("TotalEBITDAProxy"),
    )
    return agg.withColumn(
        "EBITDAProxyMarginPct",
        100.0 * F.col("TotalEBITDAProxy") / F.greatest(F.col("TotalNetRevenue"), F.lit(TINY)),
    )


def cost_ranking(pnl_first: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` cost lines with the largest share of period gross revenue."""
    costs = ["TotalCOGS", "TotalDiscounts", "TotalShipping", "TotalPaymentFees", "MonthlyLaborCost", "WarehouseRent"]
    wide = pnl_first.agg(exact_sum("GrossRevenue").alias("_gross"), *[exact_sum(c).alias(c) for c in costs])
    long = wide.unpivot("_gross", costs, "CostLine", "Total")
    shares = long.withColumn(
        "SharePct", F.when(F.col("_gross") != 0, F.try_divide(100.0 * F.col("Total"), F.col("_gross")))
    )
    top = shares.orderBy(F.desc_nulls_last("SharePct"), "CostLine").limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc_nulls_last("SharePct"), "CostLine")).alias("rank"),
        "CostLine", "Total", "SharePct",
    )


def loss_making_months(clean_pnl: DataFrame, monthly: DataFrame) -> DataFrame:
    """Months losing money by P&L EBITDA or by the EBITDA proxy; LossBoth when both lose."""
    joined = clean_pnl.select("Month", "EBITDA").join(monthly.select("Month", "EBITDA_Proxy"), "Month", "full")
    lossy = joined.filter((F.col("EBITDA") < 0) | (F.col("EBITDA_Proxy") < 0))
    return lossy.select(
        "Month", "EBITDA", "EBITDA_Proxy",
        F.coalesce((F.col("EBITDA") < 0) & (F.col("EBITDA_Proxy") < 0), F.lit(False)).alias("LossBoth"),
    )


# --------------------------------------------------------------------------- reference SQL

STORAGE_FEES_CTE = f"""
sku_handling AS (
  SELECT *, CASE WHEN COALESCE(lower(EcoFriendly) IN ('true', '1', 'yes'), FALSE)
                 THEN 'Eco-Friendly' ELSE 'Standard' END AS Handling_Type
  FROM sku_summary),
card_fees AS (
  SELECT Category, Handling_Type, MAX(Monthly_Storage_Fee_Per_Unit) AS fee FROM storage_rates GROUP BY ALL),
sku_fees AS (
  SELECT s.*, COALESCE(c.fee, {q.parse_decimal('s.StorageCostPerUnit')}, 0.0) AS AppliedStorageFeePerUnit,
         COALESCE({q.parse_decimal('s.TotalUnitsSold')}, 0.0) AS units
  FROM sku_handling s LEFT JOIN card_fees c ON s.Category = c.Category AND s.Handling_Type = c.Handling_Type),
storage_total AS (SELECT {q.zero_sum('units * AppliedStorageFeePerUnit')} AS StorageCostTotal FROM sku_fees)"""

STORAGE_ALLOCATION_CTE = f"""{PNL_FIRST_CTE},{STORAGE_FEES_CTE},
gross_total AS (SELECT {q.zero_sum('COALESCE(GrossRevenue, 0.0)')} AS g FROM pnl_first),
storage_allocation AS (
  SELECT Month, GrossRevenue,
         StorageCostTotal * (COALESCE(GrossRevenue, 0.0) / GREATEST(g, {TINY})) AS EstimatedWarehouseStorageCost
  FROM pnl_first, gross_total, storage_total)"""

STORAGE_COST_ALLOCATION_SQL = f"WITH {STORAGE_ALLOCATION_CTE} SELECT * FROM storage_allocation"

MONTHLY_PROFITABILITY_CTE = f"""{STORAGE_ALLOCATION_CTE},{BOOKED_MARKETING_CTE},
mkt_month AS (SELECT Month, {q.zero_sum('AdSpend')} AS MarketingSpend FROM booked_marketing GROUP BY Month),
monthly_base AS (
  SELECT p.Month, COALESCE(p.GrossRevenue, 0.0) AS GrossRevenue, COALESCE(p.TotalCOGS, 0.0) AS TotalCOGS,
         COALESCE(p.ActualNetRevenue, 0.0) AS ActualNetRevenue, COALESCE(p.MonthlyLaborCost, 0.0) AS MonthlyLaborCost,
         COALESCE(p.WarehouseRent, 0.0) AS WarehouseRent, COALESCE(m.MarketingSpend, 0.0) AS MarketingSpend,
         a.EstimatedWarehouseStorageCost
  FROM pnl_first p LEFT JOIN mkt_month m USING (Month) JOIN storage_allocation a USING (Month)),
monthly AS (
  SELECT *, ActualNetRevenue - TotalCOGS - MonthlyLaborCost - WarehouseRent - MarketingSpend
            - EstimatedWarehouseStorageCost AS EBITDA_Proxy
  FROM monthly_base),
monthly_profitability AS (
  SELECT *, CASE WHEN ActualNetRevenue <> 0 THEN 100.0 * EBITDA_Proxy / ActualNetRevenue ELSE 0.0 END
            AS EBITDA_Proxy_MarginPct
  FROM monthly),
period_totals AS (
  SELECT {q.zero_sum('ActualNetRevenue')} AS TotalNetRevenue, {q.zero_sum('EBITDA_Proxy')} AS TotalEBITDAProxy
  FROM monthly_profitability)"""

MONTHLY_PROFITABILITY_SQL = f"""WITH {MONTHLY_PROFITABILITY_CTE}
SELECT Month, GrossRevenue, TotalCOGS, ActualNetRevenue, MonthlyLaborCost, WarehouseRent, MarketingSpend,
       EstimatedWarehouseStorageCost, EBITDA_Proxy, EBITDA_Proxy_MarginPct
FROM monthly_profitability"""

PERIOD_TOTALS_SQL = f"""WITH {MONTHLY_PROFITABILITY_CTE}
SELECT TotalNetRevenue, TotalEBITDAProxy,
       100.0 * TotalEBITDAProxy / GREATEST(TotalNetRevenue, {TINY}) AS EBITDAProxyMarginPct
FROM period_totals"""

COST_RANKING_SQL = f"""WITH {PNL_FIRST_CTE},
wide AS (
  SELECT {q.exact_sum('GrossRevenue')} AS g, {q.exact_sum('TotalCOGS')} AS TotalCOGS,
         {q.exact_sum('TotalDiscounts')} AS TotalDiscounts, {q.exact_sum('TotalShipping')} AS TotalShipping,
         {q.exact_sum('TotalPaymentFees')} AS TotalPaymentFees, {q.exact_sum('MonthlyLaborCost')} AS MonthlyLaborCost,
         {q.exact_sum('WarehouseRent')} AS WarehouseRent
  FROM pnl_first),
long AS (UNPIVOT wide ON TotalCOGS, TotalDiscounts, TotalShipping, TotalPaymentFees, MonthlyLaborCost, WarehouseRent
         INTO NAME CostLine VALUE Total),
shares AS (SELECT CostLine, Total, CASE WHEN g <> 0 THEN 100.0 * Total / g END AS SharePct FROM long)
SELECT CAST(row_number() OVER (ORDER BY SharePct DESC NULLS LAST, CostLine) AS INTEGER) AS rank, CostLine, Total, SharePct
FROM shares ORDER BY SharePct DESC NULLS LAST, CostLine LIMIT 3"""


LOSS_MAKING_MONTHS_SQL = f"""WITH {MONTHLY_PROFITABILITY_CTE},{CLEAN_PNL_CTE}
SELECT COALESCE(c.Month, m.Month) AS Month, c.EBITDA, m.EBITDA_Proxy,
       COALESCE(c.EBITDA < 0 AND m.EBITDA_Proxy < 0, FALSE) AS LossBoth
FROM clean_pnl c FULL OUTER JOIN monthly_profitability m ON c.Month = m.Month
WHERE c.EBITDA < 0 OR m.EBITDA_Proxy < 0"""
