"""Data-quality reports: rejected rows per cleaning rule, row counts, order-table
detection, duplicate export lines and the accept/quarantine split of the ledger.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profitscope.operators import sqltext as q
from profitscope.operators.cleaning import (
    CURRENT_PROFILES_CTE,
    LEDGER_COLUMNS,
    OPS_LINES_CTE,
    fraud_locked_count,
    ledger_drop_counts,
    ledger_validity,
    parse_ops_lines,
    parse_profiles,
)
from profitscope.operators.cleaning import CLEAN_LEDGER_CTE, CLEAN_MARKETING_CTE, CLEAN_OPS_LOG_CTE, CLEAN_PNL_CTE
from profitscope.operators.enrichment import ENRICHED_MASTER_CTE


def rejection_counts(ledger_lines: DataFrame, profile_records: DataFrame, marketing_spend: DataFrame,
                     ops_log_lines: DataFrame, ledger_counts: DataFrame | None = None) -> DataFrame:
    """Rows removed by each cleaning rule, with the number of rows the rule saw.

    ``ledger_counts`` (one row: raw_rows, distinct_rows, dropped_rows) may be
    passed when a job has already deduplicated the ledger, so the ledger is
    not deduplicated a second time.
    """
    ledger = ledger_drop_counts(ledger_lines) if ledger_counts is None else ledger_counts
    led_dup = ledger.select(F.lit("ledger_duplicate").alias("rule"),
                            (F.col("raw_rows") - F.col("distinct_rows")).alias("rejected"),
                            F.col("raw_rows").alias("input_rows"))
    led_bad = ledger.select(F.lit("ledger_invalid").alias("rule"), F.col("dropped_rows").alias("rejected"),
                            F.col("distinct_rows").alias("input_rows"))
    prof = parse_profiles(profile_records).agg(
        F.lit("profile_invalid_json").alias("rule"), F.count_if(~F.col("valid")).alias("rejected"),
        F.count(F.lit(1)).alias("input_rows"))
    fraud = fraud_locked_count(profile_records).select(
        F.lit("profile_fraud_locked").alias("rule"), F.col("fraud_locked").alias("rejected"),
        F.col("current_profiles").alias("input_rows"))
    mkt = marketing_spend.agg(
        F.lit("marketing_null_spend").alias("rule"), F.count_if(F.col("AdSpend").isNull()).alias("rejected"),
        F.count(F.lit(1)).alias("input_rows"))
    ops = parse_ops_lines(ops_log_lines).agg(
        F.lit("ops_malformed").alias("rule"), F.count_if(~F.col("valid")).alias("rejected"),
        F.count(F.lit(1)).alias("input_rows"))
    parts = [led_dup, led_bad, prof, fraud, mkt, ops]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("rule", F.col("rejected").cast("bigint"), F.col("input_rows").cast("bigint"))


REJECTION_COUNTS_SQL = f"""WITH {CURRENT_PROFILES_CTE},{OPS_LINES_CTE},
ledger_flagged AS (
  SELECT DISTINCT *, ({q.customer_id('CustomerID')} IS NULL OR {q.order_time('OrderDate')} IS NULL) AS bad
  FROM ledger_lines)
SELECT 'ledger_duplicate' AS rule, CAST((SELECT COUNT(*) FROM ledger_lines) - (SELECT COUNT(*) FROM ledger_flagged) AS BIGINT) AS rejected,
       CAST((SELECT COUNT(*) FROM ledger_lines) AS BIGINT) AS input_rows
UNION ALL SELECT 'ledger_invalid', COUNT(*) FILTER (WHERE bad), COUNT(*) FROM ledger_flagged
UNION ALL SELECT 'profile_invalid_json',
       COUNT(*) FILTER (WHERE NOT COALESCE(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, FALSE)), COUNT(*) FROM profile_records
UNION ALL SELECT 'profile_fraud_locked', COUNT(*) FILTER (WHERE fraud_lock_state NOT IN ('false', 'absent')),
       COUNT(*) FROM current_profiles
UNION ALL SELECT 'marketing_null_spend', COUNT(*) FILTER (WHERE AdSpend IS NULL), COUNT(*) FROM marketing_spend
UNION ALL SELECT 'ops_malformed', COUNT(*) FILTER (WHERE NOT valid), COUNT(*) FROM ops_lines"""


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of every named table (duplicates counted), as one union of counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("row_count").cast("bigint"))


# Word groups that hint at an order table, one point per group found in any column name.
ORDER_TABLE_WORD_GROUPS = [
    ["customer", "cust", "user"],
    ["date", "created", "time"],
    ["amount", "revenue", "total", "net"],
    ["order"],
]


def column_catalog(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """A (table_name, column_name) catalog built from the tables' schemas."""
    if not tables:
        raise ValueError("no tables to search for an order table")
    rows = [(name, col) for name, df in tables.items() for col in df.columns]
    return spark.createDataFrame(rows, "table_name string, column_name string")


def detect_order_table(catalog: DataFrame) -> DataFrame:
    """Score each table 0-4 by the word groups its column names contain; choose the best.

    Ties go to the smallest table name; exactly one table is chosen.
    """
    name = F.lower(F.col("column_name"))
    hits = [F.max(F.when(reduce(operator.or_, [name.contains(w) for w in words]), 1).otherwise(0))
            for words in ORDER_TABLE_WORD_GROUPS]
    score = reduce(operator.add, hits)
    scored = catalog.groupBy("table_name").agg(score.cast("bigint").alias("score"))
    rank = F.row_number().over(Window.orderBy(F.desc("score"), "table_name"))
    return scored.withColumn("chosen", rank == 1)


def _digest_columns() -> list:
    others = [c for c in LEDGER_COLUMNS if c != "Transaction_Log"]
    return [*others, F.sha2(F.col("Transaction_Log"), 256).alias("_log_digest")]


def duplicate_line_report(ledger_lines: DataFrame) -> DataFrame:
    """Ledger rows extracted more than once (all fifteen columns equal) and their copy count.

    The long log text takes part through its SHA-256 digest, so the grouping
    shuffles fixed-size keys.
    """
    counted = ledger_lines.select(*_digest_columns()).groupBy(*[c for c in LEDGER_COLUMNS if c != "Transaction_Log"],
                                                              "_log_digest").agg(F.count(F.lit(1)).alias("Copies"))
    return counted.filter(F.col("Copies") > 1).select("OrderID", "ProductID", "OrderDate", "ExtractedAt", "Copies")


DUPLICATE_LINE_REPORT_SQL = f"""
SELECT OrderID, ProductID, OrderDate, ExtractedAt, COUNT(*) AS Copies FROM ledger_lines
GROUP BY {", ".join(LEDGER_COLUMNS)} HAVING COUNT(*) > 1"""


def ledger_quarantine(ledger_lines: DataFrame) -> DataFrame:
    """Every raw ledger row with the first rule it fails, or null when accepted.

    Identical rows are grouped once and re-expanded to their copy count; the
    first copy is judged on customer and date, the others are
    ``duplicate_line``. Accepted rows are exactly the clean ledger's rows.
    """
    keys = [c for c in LEDGER_COLUMNS if c != "Transaction_Log"]
    grouped = ledger_lines.select(*_digest_columns()).groupBy(*keys, "_log_digest").agg(
        F.count(F.lit(1)).alias("_copies"))
    customer, order_time = ledger_validity(grouped)
    expanded = grouped.select(
        "OrderID", "OrderDate", "CustomerID", "ExtractedAt",
        customer.isNull().alias("_bad_customer"), order_time.isNull().alias("_bad_date"),
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies"))).alias("_copy"),
    )
    reason = (
        F.when(F.col("_copy") > 1, F.lit("duplicate_line"))
        .when(F.col("_bad_customer"), F.lit("bad_customer"))
        .when(F.col("_bad_date"), F.lit("bad_date"))
    )
    return expanded.select("OrderID", "OrderDate", "CustomerID", "ExtractedAt", reason.alias("reason"))


LEDGER_QUARANTINE_SQL = f"""
SELECT OrderID, OrderDate, CustomerID, ExtractedAt,
       CASE WHEN row_number() OVER (PARTITION BY {", ".join(LEDGER_COLUMNS)}) > 1 THEN 'duplicate_line'
            WHEN {q.customer_id('CustomerID')} IS NULL THEN 'bad_customer'
            WHEN {q.order_time('OrderDate')} IS NULL THEN 'bad_date' END AS reason
FROM ledger_lines"""

VALID_MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])$"


def month_gap_report(ledger_months: DataFrame, pnl_monthly: DataFrame, ops_months: DataFrame,
                     marketing_months: DataFrame) -> DataFrame:
    """A calendar of months from the earliest to the latest seen anywhere, with each source's presence.

    The calendar is generated from the data's own span with ``sequence``.
    """
    def months(df: DataFrame, flag: str) -> DataFrame:
        return df.select("Month").filter(F.col("Month").rlike(VALID_MONTH)).distinct().withColumn(flag, F.lit(True))

    led, ops, mkt = months(ledger_months, "InLedger"), months(ops_months, "InOps"), months(marketing_months, "InMarketing")
    pnl = pnl_monthly.filter(F.col("Month").rlike(VALID_MONTH)).groupBy("Month").agg(
        F.count(F.lit(1)).alias("PnlRows")).withColumn("InPnl", F.lit(True))
    allm = led.select("Month").unionByName(pnl.select("Month")).unionByName(ops.select("Month")).unionByName(
        mkt.select("Month"))
    span = allm.agg(F.min("Month").alias("lo"), F.max("Month").alias("hi")).filter(F.col("lo").isNotNull())
    calendar = span.select(
        F.explode(F.sequence(F.to_date(F.concat("lo", F.lit("-01"))), F.to_date(F.concat("hi", F.lit("-01"))),
                             F.expr("INTERVAL 1 MONTH"))).alias("d")
    ).select(F.date_format("d", "yyyy-MM").alias("Month"))
    out = calendar.join(led, "Month", "left").join(pnl, "Month", "left").join(ops, "Month", "left").join(
        mkt, "Month", "left")
    return out.select(
        "Month",
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ["InLedger", "InPnl", "InOps", "InMarketing"]],
        F.coalesce(F.col("PnlRows"), F.lit(0)).cast("bigint").alias("PnlRows"),
    )


MONTH_GAP_REPORT_SQL = f"""WITH {CLEAN_LEDGER_CTE},{CLEAN_OPS_LOG_CTE},{CLEAN_MARKETING_CTE},
led AS (SELECT DISTINCT Month FROM clean_ledger WHERE regexp_matches(Month, '{VALID_MONTH}')),
pnl AS (SELECT Month, COUNT(*) AS n FROM pnl_monthly WHERE regexp_matches(Month, '{VALID_MONTH}') GROUP BY Month),
ops AS (SELECT DISTINCT Month FROM clean_ops_log WHERE regexp_matches(Month, '{VALID_MONTH}')),
mkt AS (SELECT DISTINCT Month FROM clean_marketing WHERE regexp_matches(Month, '{VALID_MONTH}')),
allm AS (SELECT Month FROM led UNION SELECT Month FROM pnl UNION SELECT Month FROM ops UNION SELECT Month FROM mkt),
cal AS (SELECT strftime(d, '%Y-%m') AS Month FROM (
          SELECT unnest(generate_series(CAST(MIN(Month) || '-01' AS DATE), CAST(MAX(Month) || '-01' AS DATE),
                                        INTERVAL 1 MONTH)) AS d FROM allm))
SELECT c.Month, led.Month IS NOT NULL AS InLedger, pnl.Month IS NOT NULL AS InPnl, ops.Month IS NOT NULL AS InOps,
       mkt.Month IS NOT NULL AS InMarketing, CAST(COALESCE(pnl.n, 0) AS BIGINT) AS PnlRows
FROM cal c LEFT JOIN led USING (Month) LEFT JOIN pnl USING (Month) LEFT JOIN ops USING (Month)
LEFT JOIN mkt USING (Month)"""


_RAW_NAMES = ["ledger_lines", "profile_records", "sku_summary", "pnl_monthly", "ops_log_lines",
              "marketing_spend", "storage_rates"]
_CLEAN_NAMES = ["clean_ledger", "clean_profiles", "clean_sku", "clean_pnl", "clean_ops_log", "clean_marketing"]

TABLE_ROW_COUNTS_SQL = f"""WITH {ENRICHED_MASTER_CTE},{CLEAN_PNL_CTE},{CLEAN_OPS_LOG_CTE},{CLEAN_MARKETING_CTE}
""" + "\nUNION ALL ".join(
    [f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {t}" for t in _RAW_NAMES + _CLEAN_NAMES]
    + ["SELECT 'clean_rate_card', COUNT(*) FROM storage_rates", "SELECT 'enriched_master', COUNT(*) FROM enriched_master"]
)

_GROUP_SQL = " + ".join(
    "MAX(CASE WHEN " + " OR ".join(f"contains(lower(column_name), '{w}')" for w in words) + " THEN 1 ELSE 0 END)"
    for words in ORDER_TABLE_WORD_GROUPS
)
DETECT_ORDER_TABLE_SQL = f"""
WITH scored AS (
  SELECT table_name, CAST({_GROUP_SQL} AS BIGINT) AS score FROM information_schema.columns
  WHERE table_name IN ({", ".join(f"'{t}'" for t in _RAW_NAMES)}) GROUP BY table_name)
SELECT table_name, score, row_number() OVER (ORDER BY score DESC, table_name) = 1 AS chosen FROM scored"""
