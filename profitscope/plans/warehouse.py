"""The warehouse load: land five raw sources as tables, build an uncleaned
enriched transactions table, and count the rows of every table written.

Tables are registered in the session catalog and stored as Parquet under the
given folder; loading again replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitscope.operators.cleaning import PROFILE_PREFIX, parse_profiles
from profitscope.operators.quality import table_row_counts
from profitscope.sources.raw import RawSources
from profitscope.sources.sinks import replace_table


def raw_customers(profile_records: DataFrame) -> DataFrame:
    """One row per export row with a valid JSON payload (no deduplication), four attributes."""
    parsed = parse_profiles(profile_records).filter("valid")
    return parsed.select(
        F.replace(F.col("profile_key"), F.lit(PROFILE_PREFIX), F.lit("")).alias("CustomerID"),
        "utm_medium", "macro_region", "tier", "return_rate_pct",
    )


def enriched_transactions(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Every transaction with each landed profile row of its customer.

    The few customer attributes are hashed, so the transactions with their long logs need not be sorted in memory.
    """
    return transactions.join(customers.hint("shuffle_hash"), "CustomerID", "left")


WAREHOUSE_TABLES = ["raw_transactions", "raw_customers", "raw_pnl", "raw_sku_summary", "raw_marketing_spend",
                    "master_transactions_enriched"]


def load_warehouse(spark: SparkSession, sources_folder: str, out: str) -> DataFrame:
    """Create or replace the warehouse tables and return each table's row count.

    The enriched table joins every transaction to every landed profile row of
    its customer (a customer exported k times yields k rows), with no cleaning.
    """
    raw = RawSources(spark, sources_folder)
    landed = {
        "raw_transactions": raw.ledger_lines,
        "raw_customers": raw_customers(raw.profile_records),
        "raw_pnl": raw.pnl_monthly,
        "raw_sku_summary": raw.sku_summary,
        "raw_marketing_spend": raw.marketing_spend,
    }
    for name, df in landed.items():
        replace_table(df, name, f"{out}/{name}")
    enriched = enriched_transactions(spark.table("raw_transactions"), spark.table("raw_customers"))
    replace_table(enriched, "master_transactions_enriched", f"{out}/master_transactions_enriched")
    return table_row_counts({name: spark.table(name) for name in WAREHOUSE_TABLES})


WAREHOUSE_LOAD_SQL = f"""
WITH rc AS (
  SELECT replace(profile_key, '{PROFILE_PREFIX}', '') AS CustomerID FROM profile_records
  WHERE COALESCE(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, FALSE))
SELECT 'raw_transactions' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM ledger_lines
UNION ALL SELECT 'raw_customers', COUNT(*) FROM rc
UNION ALL SELECT 'raw_pnl', COUNT(*) FROM pnl_monthly
UNION ALL SELECT 'raw_sku_summary', COUNT(*) FROM sku_summary
UNION ALL SELECT 'raw_marketing_spend', COUNT(*) FROM marketing_spend
UNION ALL SELECT 'master_transactions_enriched', COUNT(*) FROM ledger_lines l LEFT JOIN rc ON l.CustomerID = rc.CustomerID"""
