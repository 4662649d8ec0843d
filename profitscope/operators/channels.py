"""Acquisition channels: spend against profiles acquired, CAC, LTV-to-CAC, the
best and worst channel, reallocation savings and lift, and the scorecard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitscope.functions import exact_avg, zero_sum
from profitscope.operators import sqltext as q
from profitscope.operators.cleaning import (
    CLEAN_LEDGER_CTE,
    CLEAN_MARKETING_CTE,
    CLEAN_PROFILES_CTE,
    CURRENT_PROFILES_CTE,
)
from profitscope.operators.customers import COHORT_BY_CHANNEL_CTE
from profitscope.operators.finance import MONTHLY_PROFITABILITY_CTE, TINY, uplift_points

REALLOCATION_SHIFT = 0.25
LIFT_SHIFTS = (0.05, 0.20)


def spend_by_channel(marketing_spend: DataFrame) -> DataFrame:
    """Total ad spend per channel as written (not stripped); null spend counts 0."""
    rows = marketing_spend.select(
        F.substring("Month", 1, 7).alias("Month"), "Channel",
        F.coalesce(F.col("AdSpend"), F.lit(0.0)).alias("AdSpend"),
    ).filter(F.col("Month").isNotNull() & F.col("Channel").isNotNull())
    return rows.groupBy("Channel").agg(zero_sum("AdSpend").alias("TotalAdSpend"))


def channel_cac_ltv(spend: DataFrame, current_profiles: DataFrame) -> DataFrame:
    """Per spend channel: profiles acquired, their mean LTV, CAC and LTV-to-CAC.

    Every current profile counts, buyer or not and fraud-locked included;
    profiles are aggregated per channel before the join, so the join is between
    two per-channel tables. Channels without spend do not appear.
    """
    acquired = current_profiles.filter(F.col("utm_medium").isNotNull()).groupBy(
        F.col("utm_medium").alias("Channel")
    ).agg(F.count_distinct("profile_key").alias("_new"), exact_avg("projected_ltv").alias("AvgProjectedLTV"))
    joined = spend.join(acquired, "Channel", "left")
    new = F.coalesce(F.col("_new"), F.lit(0)).cast("bigint")
    cac = F.when(new > 0, F.col("TotalAdSpend") / new)
    out = joined.select("Channel", "TotalAdSpend", new.alias("NewCustomers"), "AvgProjectedLTV", cac.alias("CAC"))
    return out.withColumn(
        "LTV_to_CAC", F.when(F.col("CAC") > 0, F.try_divide(F.col("AvgProjectedLTV"), F.col("CAC")))
    )


def best_worst_channel(channels: DataFrame) -> DataFrame:
    """Rows ``best`` (highest LTV-to-CAC) and ``worst`` (lowest); ties to the smaller name."""
    valid = channels.filter(F.col("LTV_to_CAC").isNotNull() & F.col("CAC").isNotNull())
    fields = F.struct("Channel", "LTV_to_CAC", "CAC", "TotalAdSpend")
    picked = valid.agg(
        F.min_by(fields, F.struct(-F.col("LTV_to_CAC"), F.col("Channel"))).alias("best"),
        F.min_by(fields, F.struct(F.col("LTV_to_CAC"), F.col("Channel"))).alias("worst"),
        F.count(F.lit(1)).alias("_n"),
    ).filter(F.col("_n") > 0)
    rows = F.array(
        F.struct(F.lit("best").alias("role"), F.col("best").alias("v")),
        F.struct(F.lit("worst").alias("role"), F.col("worst").alias("v")),
    )
    return picked.select(F.inline(rows)).select("role", "v.Channel", "v.LTV_to_CAC", "v.CAC", "v.TotalAdSpend")


def _best_worst_wide(best_worst: DataFrame) -> DataFrame:
    b = best_worst.filter(F.col("role") == "best").select(
        F.col("Channel").alias("BestChannel"), F.col("CAC").alias("_best_cac"))
    w = best_worst.filter(F.col("role") == "worst").select(
        F.col("Channel").alias("WorstChannel"), F.col("CAC").alias("_worst_cac"),
        F.col("TotalAdSpend").alias("_worst_spend"))
    return b.crossJoin(w)


def shifted_spend_savings(best_worst: DataFrame, shift: float = REALLOCATION_SHIFT) -> DataFrame:
    """One row: savings from moving ``shift`` of the worst channel's spend, priced by the CAC gap.

    With no valid channel they are 0 and the channels ``N/A``.
    """
    wide = _best_worst_wide(best_worst)
    savings = (
        F.lit(shift) * F.col("_worst_spend") * F.greatest(F.lit(0.0), F.col("_worst_cac") - F.col("_best_cac"))
        / F.greatest(F.col("_worst_cac"), F.lit(TINY))
    )
    picked = wide.select("WorstChannel", "BestChannel", savings.alias("Savings"))
    # A global aggregate always returns one row: null fields when no channel is valid.
    one = picked.agg(*[F.first(c).alias(c) for c in picked.columns])
    return one.select(
        F.coalesce(F.col("WorstChannel"), F.lit("N/A")).alias("WorstChannel"),
        F.coalesce(F.col("BestChannel"), F.lit("N/A")).alias("BestChannel"),
        F.coalesce(F.col("Savings"), F.lit(0.0)).alias("Savings"),
    )


def channel_reallocation_savings(best_worst: DataFrame, totals: DataFrame) -> DataFrame:
    """The savings from moving spend between channels and their uplift over the period's net revenue."""
    out = shifted_spend_savings(best_worst).crossJoin(F.broadcast(totals.select("TotalNetRevenue")))
    return out.select("WorstChannel", "BestChannel", "Savings", uplift_points(F.col("Savings")).alias("UpliftPoints"))


def reallocation_lift(best_worst: DataFrame, shifts: tuple[float, ...] = LIFT_SHIFTS) -> DataFrame:
    """Extra customers from moving each share of the worst channel's spend to the best one."""
    wide = _best_worst_wide(best_worst)
    shift_rows = F.explode(F.array(*[F.lit(float(s)) for s in shifts])).alias("shift")
    out = wide.select("*", shift_rows)
    moved = F.col("shift") * F.col("_worst_spend")
    return out.select(
        "shift", F.col("WorstChannel").alias("FromChannel"), F.col("BestChannel").alias("ToChannel"),
        moved.alias("MovedSpend"),
        (moved * (F.lit(1.0) / F.col("_best_cac") - F.lit(1.0) / F.col("_worst_cac"))).alias("ExtraCustomers"),
    )


def channel_scorecard(buyer_lines: DataFrame, marketing: DataFrame) -> DataFrame:
    """Per channel: distinct buyers, revenue, mean LTV per buyer, spend and spend share.

    ``buyer_lines`` are ledger lines with ``AcqChannel`` and ``ProjectedLTV``;
    ``marketing`` is the clean per-month, per-channel spend. Channels present
    on either side appear; a missing side gives zeros and a null LTV.
    """
    lines = buyer_lines.filter(F.col("AcqChannel").isNotNull())
    buyers = lines.groupBy(F.col("AcqChannel").alias("Channel")).agg(
        F.count_distinct("CustomerID").alias("Customers"),
        zero_sum("LineRevenue").alias("Revenue"),
    )
    ltv = (
        lines.select(F.col("AcqChannel").alias("Channel"), "CustomerID", "ProjectedLTV").distinct()
        .groupBy("Channel").agg(exact_avg("ProjectedLTV").alias("AvgProjectedLTV"))
    )
    spend = marketing.groupBy("Channel").agg(zero_sum("Spend").alias("Spend"))
    total = marketing.agg(zero_sum("Spend").alias("_total"))
    joined = buyers.join(ltv, "Channel").join(spend, "Channel", "full").crossJoin(F.broadcast(total))
    return joined.select(
        "Channel",
        F.coalesce("Customers", F.lit(0)).cast("bigint").alias("Customers"),
        F.coalesce("Revenue", F.lit(0.0)).alias("Revenue"),
        "AvgProjectedLTV",
        F.coalesce("Spend", F.lit(0.0)).alias("Spend"),
        F.when(F.col("_total") != 0,
               F.try_divide(100.0 * F.coalesce("Spend", F.lit(0.0)), F.col("_total"))).alias("SpendSharePct"),
    )


# --------------------------------------------------------------------------- reference SQL


CHANNEL_CAC_LTV_CTE = f"""{CURRENT_PROFILES_CTE},
spend AS (
  SELECT Channel, {q.zero_sum('COALESCE(AdSpend, 0.0)')} AS TotalAdSpend FROM marketing_spend
  WHERE substr(Month, 1, 7) IS NOT NULL AND Channel IS NOT NULL GROUP BY Channel),
acquired AS (
  SELECT utm_medium AS Channel, COUNT(DISTINCT profile_key) AS n, {q.exact_avg('projected_ltv')} AS AvgProjectedLTV
  FROM current_profiles WHERE utm_medium IS NOT NULL GROUP BY utm_medium),
cac AS (
  SELECT s.Channel, s.TotalAdSpend, CAST(COALESCE(a.n, 0) AS BIGINT) AS NewCustomers, a.AvgProjectedLTV,
         CASE WHEN COALESCE(a.n, 0) > 0 THEN s.TotalAdSpend / a.n END AS CAC
  FROM spend s LEFT JOIN acquired a USING (Channel)),
channel_cac_ltv AS (SELECT *, CASE WHEN CAC > 0 THEN AvgProjectedLTV / CAC END AS LTV_to_CAC FROM cac),
valid_channels AS (SELECT * FROM channel_cac_ltv WHERE LTV_to_CAC IS NOT NULL AND CAC IS NOT NULL),
best_worst AS (
  SELECT 'best' AS role, * FROM (SELECT Channel, LTV_to_CAC, CAC, TotalAdSpend FROM valid_channels
                                 ORDER BY LTV_to_CAC DESC, Channel LIMIT 1)
  UNION ALL
  SELECT 'worst' AS role, * FROM (SELECT Channel, LTV_to_CAC, CAC, TotalAdSpend FROM valid_channels
                                  ORDER BY LTV_to_CAC, Channel LIMIT 1))"""

CHANNEL_CAC_LTV_SQL = f"WITH {CHANNEL_CAC_LTV_CTE} SELECT * FROM channel_cac_ltv"

BEST_WORST_CHANNEL_SQL = f"WITH {CHANNEL_CAC_LTV_CTE} SELECT * FROM best_worst"

CHANNEL_SAVINGS_CTE = f"""{CHANNEL_CAC_LTV_CTE},{MONTHLY_PROFITABILITY_CTE.lstrip()},
bw AS (
  SELECT b.Channel AS BestChannel, w.Channel AS WorstChannel,
         {REALLOCATION_SHIFT} * w.TotalAdSpend * GREATEST(0.0, w.CAC - b.CAC) / GREATEST(w.CAC, {TINY}) AS s
  FROM (SELECT * FROM best_worst WHERE role = 'best') b, (SELECT * FROM best_worst WHERE role = 'worst') w),
channel_savings AS (
  SELECT COALESCE((SELECT WorstChannel FROM bw), 'N/A') AS WorstChannel,
         COALESCE((SELECT BestChannel FROM bw), 'N/A') AS BestChannel,
         COALESCE((SELECT s FROM bw), 0.0) AS Savings,
         100.0 * COALESCE((SELECT s FROM bw), 0.0) / GREATEST((SELECT TotalNetRevenue FROM period_totals), {TINY}) AS UpliftPoints)"""

CHANNEL_REALLOCATION_SAVINGS_SQL = f"WITH {CHANNEL_SAVINGS_CTE} SELECT * FROM channel_savings"

REALLOCATION_LIFT_SQL = f"""WITH {CHANNEL_CAC_LTV_CTE}
SELECT CAST(t.shift AS DOUBLE) AS shift, w.Channel AS FromChannel, b.Channel AS ToChannel,
       t.shift * w.TotalAdSpend AS MovedSpend,
       t.shift * w.TotalAdSpend * (1.0 / b.CAC - 1.0 / w.CAC) AS ExtraCustomers
FROM (SELECT * FROM best_worst WHERE role = 'best') b, (SELECT * FROM best_worst WHERE role = 'worst') w,
     (VALUES {", ".join(f"({s})" for s in LIFT_SHIFTS)}) t(shift)"""

MONTHLY_CAC_SQL = f"""WITH {COHORT_BY_CHANNEL_CTE},{CLEAN_MARKETING_CTE}
SELECT m.Month, m.Channel, m.Spend, CAST(COALESCE(c.Customers, 0) AS BIGINT) AS NewCustomers,
       CASE WHEN c.Customers > 0 THEN m.Spend / c.Customers END AS CAC
FROM clean_marketing m LEFT JOIN cohort_by_channel c
  ON c.CohortMonth = m.Month AND c.AcquisitionChannel = m.Channel"""


CHANNEL_SCORECARD_SQL = f"""WITH {CLEAN_LEDGER_CTE},{CLEAN_PROFILES_CTE},{CLEAN_MARKETING_CTE},
lines AS (SELECT l.CustomerID, l.LineRevenue, p.AcqChannel, p.ProjectedLTV FROM clean_ledger l
          JOIN clean_profiles p ON l.CustomerID = p.CustomerID WHERE p.AcqChannel IS NOT NULL),
buyers AS (SELECT AcqChannel AS Channel, COUNT(DISTINCT CustomerID) AS Customers,
                  {q.zero_sum('LineRevenue')} AS Revenue FROM lines GROUP BY AcqChannel),
ltv AS (SELECT Channel, {q.exact_avg('ProjectedLTV')} AS AvgProjectedLTV FROM
          (SELECT DISTINCT AcqChannel AS Channel, CustomerID, ProjectedLTV FROM lines) GROUP BY Channel),
spend AS (SELECT Channel, {q.zero_sum('Spend')} AS Spend FROM clean_marketing GROUP BY Channel),
total AS (SELECT {q.zero_sum('Spend')} AS t FROM clean_marketing)
SELECT COALESCE(b.Channel, s.Channel) AS Channel, CAST(COALESCE(b.Customers, 0) AS BIGINT) AS Customers,
       COALESCE(b.Revenue, 0.0) AS Revenue, l.AvgProjectedLTV, COALESCE(s.Spend, 0.0) AS Spend,
       CASE WHEN total.t <> 0 THEN 100.0 * COALESCE(s.Spend, 0.0) / total.t END AS SpendSharePct
FROM buyers b JOIN ltv l USING (Channel) FULL OUTER JOIN spend s ON b.Channel = s.Channel, total"""
