"""What was known about a customer at a given time, from the successive exports of their profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profitscope.functions import normalize_customer_id
from profitscope.operators.cleaning import CLEAN_LEDGER_CTE, CURRENT_PROFILES_CTE, PROFILE_PREFIX, parse_profiles


def profile_versions(profile_records: DataFrame) -> DataFrame:
    """Every version of each customer's profile with the period it stands for.

    A version holds from its export (``KnownSince``) until the next one's. The
    earliest also stands for all time before it, so its ``ValidFrom`` is null;
    the latest has no ``ValidUntil``. Repeated exports count once, invalid ones
    not at all, and fraud-locked customers stay. A customer's periods never
    overlap and leave no gap.
    """
    known = F.struct(
        F.col("tier").alias("LoyaltyTier"),
        F.col("projected_ltv").alias("ProjectedLTV"),
        (F.col("fraud_lock_state") == "true").alias("FraudLocked"),
    )
    exports = parse_profiles(profile_records).filter("valid").groupBy(
        F.replace("profile_key", F.lit(PROFILE_PREFIX), F.lit("")).alias("CustomerID"), F.col("exported_at").alias("KnownSince")
    ).agg(F.max(known).alias("_known"))
    in_order = Window.partitionBy("CustomerID").orderBy("KnownSince")
    return exports.select(
        "CustomerID", "KnownSince",
        F.when(F.lag("KnownSince").over(in_order).isNotNull(), F.col("KnownSince")).alias("ValidFrom"),
        F.lead("KnownSince").over(in_order).alias("ValidUntil"),
        "_known.*",
    )


def join_version(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Each line with the version of its customer that held at its OrderDate; lines of unknown customers keep nulls.

    Lines meet versions by customer first, so a line is only compared with the
    few versions of its own customer. Where one customer has a large part of all
    lines, Spark's skew-join handling cuts that customer's lines into several
    tasks and gives each the same versions. It can do so only if ``versions``
    come from a written table.
    """
    v = versions.withColumnRenamed("CustomerID", "_customer")
    holds = (
        (F.col("CustomerID") == F.col("_customer"))
        & (F.col("ValidFrom").isNull() | (F.col("OrderDate") >= F.col("ValidFrom")))
        & (F.col("ValidUntil").isNull() | (F.col("OrderDate") < F.col("ValidUntil")))
    )
    return lines.join(v, holds, "left").drop("_customer")


def profile_at_order_time(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Every ledger line with its customer's tier, value and fraud status as known when it was ordered.

    ``Backdated`` marks lines from before the first export, which get that one.
    """
    return join_version(lines, versions).select(
        "OrderID", "ProductID", "CustomerID", "OrderDate", "LineRevenue", "KnownSince",
        (F.col("KnownSince") > F.col("OrderDate")).alias("Backdated"), "LoyaltyTier", "ProjectedLTV", "FraudLocked",
    )


def lock_periods(profile_records: DataFrame) -> DataFrame:
    """When each customer was locked for fraud: (CustomerID, LockedFrom, LockedUntil).

    A profile is locked from an export that says so until its next valid export
    that does not; a lock that no later export lifts has no ``LockedUntil``.
    Several profiles can stand for one customer, who is locked while any of them
    is: periods that overlap or touch become one. Two exports of a profile at the
    same time lock it if either does.
    """
    exports = parse_profiles(profile_records).filter("valid").groupBy("profile_key", "exported_at").agg(
        F.bool_or(F.col("fraud_lock_state") == "true").alias("locked"))
    of_profile = Window.partitionBy("profile_key").orderBy("exported_at")
    changes = exports.withColumn("before", F.lag("locked", 1, False).over(of_profile)).filter("locked <> before")
    locks = changes.withColumn("until", F.lead("exported_at").over(of_profile)).filter("locked").select(
        normalize_customer_id(F.replace("profile_key", F.lit(PROFILE_PREFIX), F.lit(""))).alias("CustomerID"), "exported_at", "until")
    earlier = Window.partitionBy("CustomerID").orderBy("exported_at", "until").rowsBetween(Window.unboundedPreceding, -1)
    apart = F.coalesce(~F.bool_or(F.col("until").isNull()).over(earlier) & (F.max("until").over(earlier) < F.col("exported_at")), F.lit(False))
    numbered = locks.withColumn("apart", apart.cast("int")).withColumn(
        "period", F.sum("apart").over(Window.partitionBy("CustomerID").orderBy("exported_at", "until").rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("CustomerID", "period").agg(
        F.min("exported_at").alias("LockedFrom"),
        F.when(~F.bool_or(F.col("until").isNull()), F.max("until")).alias("LockedUntil"),
    ).drop("period")


def sales_during_locks(lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Per fraud lock that let orders through: how many, what they were worth, and the last of them.

    An order at the very time of the lock counts, one at the time of its release
    does not. As with :func:`join_version`, ``periods`` should come from a written
    table, so that Spark can cut a frequent customer's lines into several tasks.
    """
    p = periods.withColumnRenamed("CustomerID", "_customer")
    locked = (
        (F.col("CustomerID") == F.col("_customer"))
        & (F.col("OrderDate") >= F.col("LockedFrom"))
        & (F.col("LockedUntil").isNull() | (F.col("OrderDate") < F.col("LockedUntil")))
    )
    return lines.join(p, locked).groupBy("CustomerID", "LockedFrom", "LockedUntil").agg(
        F.count_distinct("OrderID").alias("Orders"),
        F.count(F.lit(1)).alias("Lines"),
        F.sum("LineRevenue").alias("Revenue"),
        F.sum("LineMargin").alias("Margin"),
        F.count_if(F.col("ReturnFlag") == 1).alias("ReturnedLines"),
        F.max("OrderDate").alias("LastOrder"),
    )


PROFILE_VERSIONS_CTE = f"""{CURRENT_PROFILES_CTE},
profile_versions AS (
  SELECT replace(profile_key, '{PROFILE_PREFIX}', '') AS CustomerID, exported_at AS KnownSince,
         json_extract_string(payload, '$.financial_metrics_v2.status.tier') AS LoyaltyTier,
         TRY_CAST(json_extract_string(payload, '$.financial_metrics_v2.projected_ltv_at_signup_usd') AS DOUBLE) AS ProjectedLTV,
         COALESCE(lower(json_extract_string(payload, '$.financial_metrics_v2.risk_factors.fraud_lock')) = 'true', FALSE) AS FraudLocked
  FROM profile_valid
  QUALIFY row_number() OVER (PARTITION BY CustomerID, exported_at
                             ORDER BY LoyaltyTier DESC NULLS LAST, ProjectedLTV DESC NULLS LAST, FraudLocked DESC) = 1)"""

LINES_WITH_VERSION_CTE = f"""{CLEAN_LEDGER_CTE},{PROFILE_VERSIONS_CTE},
line_versions AS (
  SELECT l.*, COALESCE(before.KnownSince, earliest.KnownSince) AS KnownSince
  FROM clean_ledger l
  ASOF LEFT JOIN profile_versions before ON l.CustomerID = before.CustomerID AND l.OrderDate >= before.KnownSince
  LEFT JOIN (SELECT CustomerID, MIN(KnownSince) AS KnownSince FROM profile_versions GROUP BY ALL) earliest
         ON l.CustomerID = earliest.CustomerID)"""

PROFILE_AT_ORDER_TIME_SQL = f"""WITH {LINES_WITH_VERSION_CTE}
SELECT l.OrderID, l.ProductID, l.CustomerID, l.OrderDate, l.LineRevenue, l.KnownSince,
       l.KnownSince > l.OrderDate AS Backdated, v.LoyaltyTier, v.ProjectedLTV, v.FraudLocked
FROM line_versions l LEFT JOIN profile_versions v ON l.CustomerID = v.CustomerID AND l.KnownSince = v.KnownSince"""
