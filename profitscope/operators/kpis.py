"""Executive figures: one-row KPI summaries, best and worst months, top groups,
and the board figures combining period totals with the two savings estimates.

Each summary is a few global aggregates joined as one-row tables, so the whole
report is a single lazy plan with no driver-side arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profitscope.functions import exact_avg, exact_sum, zero_sum
from profitscope.operators import sqltext as q
from profitscope.operators.channels import CHANNEL_SAVINGS_CTE
from profitscope.operators.cleaning import CLEAN_SKU_CTE, CURRENT_PROFILES_CTE
from profitscope.operators.finance import MONTHLY_OPERATING_PROFIT_CTE, TINY, uplift_points
from profitscope.operators.products import SKU_CONTRIBUTION_ONLY_CTE

RETURN_RECOVERY = 0.25


def executive_kpis(pnl_monthly: DataFrame, operating: DataFrame, sku: DataFrame, current: DataFrame) -> DataFrame:
    """One row across the P&L, the clean SKU summary and the current profiles."""
    per_month = pnl_monthly.groupBy("Month").agg(F.count(F.lit(1)).alias("_rows"))
    pnl_counts = per_month.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("PnLRowsRaw"),
        F.count(F.lit(1)).alias("PnLMonthsClean"),
        F.count_if(F.col("_rows") > 1).alias("DuplicatedMonths"),
    )
    money = operating.agg(
        exact_sum("GrossRevenue").alias("TotalGrossRevenue"),
        exact_sum("ActualNetRevenue").alias("TotalNetRevenue"),
        exact_sum("EstimatedOperatingProfit").alias("EstimatedOperatingProfit"),
    ).withColumn(
        "EstimatedOperatingMarginPct",
        F.when(F.col("TotalNetRevenue") != 0,
               F.try_divide(100.0 * F.col("EstimatedOperatingProfit"), F.col("TotalNetRevenue"))),
    )
    skus = sku.agg(
        F.count(F.lit(1)).alias("SkuRows"),
        exact_sum("TotalRevenue").alias("SkuTotalRevenue"),
        F.sum("TotalUnitsSold").alias("SkuUnits"),
        zero_sum(F.when(F.col("EcoFriendly"), F.col("TotalRevenue"))).alias("_eco"),
    ).withColumn(
        "EcoRevenueSharePct",
        F.when(F.col("SkuTotalRevenue") != 0, F.try_divide(100.0 * F.col("_eco"), F.col("SkuTotalRevenue"))),
    ).drop("_eco")
    profiles = current.agg(
        F.count(F.lit(1)).alias("CustomerProfiles"),
        exact_avg("projected_ltv").alias("AvgProjectedLTV"),
        exact_avg("return_rate_pct").alias("AvgModeledReturnRiskPct"),
        F.count_if(F.col("fraud_lock_state") == "true").alias("FraudLockedProfiles"),
    )
    out = pnl_counts.crossJoin(money).crossJoin(skus).crossJoin(profiles)
    return out.select(
        "PnLRowsRaw", "PnLMonthsClean", "DuplicatedMonths", "TotalGrossRevenue", "TotalNetRevenue",
        "EstimatedOperatingProfit", "EstimatedOperatingMarginPct", "SkuRows", "SkuTotalRevenue",
        "SkuUnits", "EcoRevenueSharePct", "CustomerProfiles", "AvgProjectedLTV",
        "AvgModeledReturnRiskPct", "FraudLockedProfiles",
    )


def best_worst_month(operating: DataFrame) -> DataFrame:
    """Months with the highest (``best``) and lowest (``worst``) operating profit, ties to the earliest."""
    valid = operating.filter(F.col("EstimatedOperatingProfit").isNotNull())
    fields = F.struct("Month", "EstimatedOperatingProfit")
    picked = valid.agg(
        F.min_by(fields, F.struct(-F.col("EstimatedOperatingProfit"), F.col("Month"))).alias("best"),
        F.min_by(fields, F.struct(F.col("EstimatedOperatingProfit"), F.col("Month"))).alias("worst"),
        F.count(F.lit(1)).alias("_n"),
    ).filter(F.col("_n") > 0)
    rows = F.array(
        F.struct(F.lit("best").alias("role"), F.col("best").alias("v")),
        F.struct(F.lit("worst").alias("role"), F.col("worst").alias("v")),
    )
    return picked.select(F.inline(rows)).select("role", "v.Month", "v.EstimatedOperatingProfit")


def top_channels_regions_by_profiles(current: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` channels and ``k`` macro regions with most current profiles."""
    pairs = current.select(
        F.explode(
            F.array(
                F.struct(F.lit("channel").alias("dimension"), F.col("utm_medium").alias("value")),
                F.struct(F.lit("region").alias("dimension"), F.col("macro_region").alias("value")),
            )
        ).alias("p")
    ).select("p.*").filter(F.col("value").isNotNull())
    counts = pairs.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("profiles"))
    rank = F.row_number().over(Window.partitionBy("dimension").orderBy(F.desc("profiles"), "value"))
    return counts.withColumn("rank", rank).filter(F.col("rank") <= k).select(
        "dimension", "rank", "value", "profiles"
    )


def dropped_sku_savings(bottom: DataFrame, recovery: float = RETURN_RECOVERY) -> DataFrame:
    """One row: storage burden plus ``recovery`` of the return loss of the dropped SKUs."""
    return bottom.agg(
        F.count(F.lit(1)).alias("SkusDropped"),
        zero_sum("StorageBurden").alias("StorageSavings"),
        (F.lit(recovery) * zero_sum("ReturnLossProxy")).alias("ReturnSavings"),
    ).withColumn("Savings", F.col("StorageSavings") + F.col("ReturnSavings"))


def sku_rationalization_savings(bottom: DataFrame, totals: DataFrame) -> DataFrame:
    """The savings from dropping SKUs and their uplift over the period's net revenue."""
    out = dropped_sku_savings(bottom).crossJoin(F.broadcast(totals.select("TotalNetRevenue")))
    return out.select("SkusDropped", "StorageSavings", "ReturnSavings", "Savings", uplift_points(F.col("Savings")).alias("UpliftPoints"))


def board_metrics(totals: DataFrame, sku_savings: DataFrame, channel_savings: DataFrame) -> DataFrame:
    """The one-row board figures, from three one-row tables."""
    sku, channel = F.col("SkuRationalizationSavings"), F.col("ChannelReallocationSavings")
    out = totals.crossJoin(sku_savings.select(F.col("Savings").alias("SkuRationalizationSavings"))).crossJoin(
        channel_savings.select(F.col("Savings").alias("ChannelReallocationSavings"), "BestChannel", "WorstChannel"))
    return out.select(
        "TotalNetRevenue", "TotalEBITDAProxy", "EBITDAProxyMarginPct", sku, uplift_points(sku).alias("SkuUpliftPoints"),
        channel, uplift_points(channel).alias("ChannelUpliftPoints"), "BestChannel", "WorstChannel",
    )


# --------------------------------------------------------------------------- reference SQL


EXECUTIVE_KPIS_SQL = f"""WITH {MONTHLY_OPERATING_PROFIT_CTE},{CLEAN_SKU_CTE},{CURRENT_PROFILES_CTE},
per_month AS (SELECT Month, COUNT(*) AS n FROM pnl_monthly GROUP BY Month),
a AS (SELECT CAST(SUM(n) AS BIGINT) AS PnLRowsRaw, COUNT(*) AS PnLMonthsClean,
             COUNT(*) FILTER (WHERE n > 1) AS DuplicatedMonths FROM per_month),
b AS (SELECT {q.exact_sum('GrossRevenue')} AS TotalGrossRevenue, {q.exact_sum('ActualNetRevenue')} AS TotalNetRevenue,
             {q.exact_sum('EstimatedOperatingProfit')} AS EstimatedOperatingProfit FROM monthly_operating_profit),
c AS (SELECT COUNT(*) AS SkuRows, {q.exact_sum('TotalRevenue')} AS SkuTotalRevenue,
             CAST(SUM(TotalUnitsSold) AS BIGINT) AS SkuUnits,
             {q.zero_sum('CASE WHEN EcoFriendly THEN TotalRevenue END')} AS eco FROM clean_sku),
d AS (SELECT COUNT(*) AS CustomerProfiles, {q.exact_avg('projected_ltv')} AS AvgProjectedLTV,
             {q.exact_avg('return_rate_pct')} AS AvgModeledReturnRiskPct,
             COUNT(*) FILTER (WHERE fraud_lock_state = 'true') AS FraudLockedProfiles FROM current_profiles)
SELECT PnLRowsRaw, PnLMonthsClean, DuplicatedMonths, TotalGrossRevenue, TotalNetRevenue, EstimatedOperatingProfit,
       CASE WHEN TotalNetRevenue <> 0 THEN 100.0 * EstimatedOperatingProfit / TotalNetRevenue END AS EstimatedOperatingMarginPct,
       SkuRows, SkuTotalRevenue, SkuUnits,
       CASE WHEN SkuTotalRevenue <> 0 THEN 100.0 * eco / SkuTotalRevenue END AS EcoRevenueSharePct,
       CustomerProfiles, AvgProjectedLTV, AvgModeledReturnRiskPct, FraudLockedProfiles
FROM a, b, c, d"""

BEST_WORST_MONTH_SQL = f"""WITH {MONTHLY_OPERATING_PROFIT_CTE},
v AS (SELECT * FROM monthly_operating_profit WHERE EstimatedOperatingProfit IS NOT NULL)
SELECT 'best' AS role, * FROM (SELECT Month, EstimatedOperatingProfit FROM v
                               ORDER BY EstimatedOperatingProfit DESC, Month LIMIT 1)
UNION ALL
SELECT 'worst' AS role, * FROM (SELECT Month, EstimatedOperatingProfit FROM v
                                ORDER BY EstimatedOperatingProfit, Month LIMIT 1)"""

TOP_CHANNELS_REGIONS_BY_PROFILES_SQL = f"""WITH {CURRENT_PROFILES_CTE},
pairs AS (SELECT 'channel' AS dimension, utm_medium AS value FROM current_profiles
          UNION ALL SELECT 'region', macro_region FROM current_profiles),
counts AS (SELECT dimension, value, COUNT(*) AS profiles FROM pairs WHERE value IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY dimension ORDER BY profiles DESC, value) AS INTEGER) AS rank
           FROM counts)
SELECT dimension, rank, value, profiles FROM ranked WHERE rank <= 3"""

SKU_SAVINGS_CTE = f"""{SKU_CONTRIBUTION_ONLY_CTE.lstrip()},
sku_savings_base AS (
  SELECT COUNT(*) AS SkusDropped, {q.zero_sum('StorageBurden')} AS StorageSavings,
         {RETURN_RECOVERY} * {q.zero_sum('ReturnLossProxy')} AS ReturnSavings FROM bottom_fifth),
sku_savings AS (
  SELECT SkusDropped, StorageSavings, ReturnSavings, StorageSavings + ReturnSavings AS Savings,
         100.0 * (StorageSavings + ReturnSavings) / GREATEST((SELECT TotalNetRevenue FROM period_totals), {TINY})
           AS UpliftPoints
  FROM sku_savings_base)"""

SKU_RATIONALIZATION_SAVINGS_SQL = f"WITH {CHANNEL_SAVINGS_CTE},{SKU_SAVINGS_CTE} SELECT * FROM sku_savings"

BOARD_METRICS_SQL = f"""WITH {CHANNEL_SAVINGS_CTE},{SKU_SAVINGS_CTE}
SELECT t.TotalNetRevenue, t.TotalEBITDAProxy,
       100.0 * t.TotalEBITDAProxy / GREATEST(t.TotalNetRevenue, {TINY}) AS EBITDAProxyMarginPct,
       s.Savings AS SkuRationalizationSavings, s.UpliftPoints AS SkuUpliftPoints,
       c.Savings AS ChannelReallocationSavings, c.UpliftPoints AS ChannelUpliftPoints, c.BestChannel, c.WorstChannel
FROM period_totals t, sku_savings s, channel_savings c"""
