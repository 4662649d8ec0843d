"""The enriched master: clean ledger lines with customer and product attributes.

Both dimensions are one row per key after cleaning, so the left joins keep
exactly one row per ledger line. The join strategy is left to Catalyst and
adaptive execution: a dimension whose shuffled size is under the broadcast
threshold is broadcast at runtime, a larger one is sort-merge joined, and a
hot customer (one wholesale account can hold a large share of all lines) is
split across tasks by the skew-join rule instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitscope.operators.cleaning import (
    CLEAN_LEDGER_COLUMNS,
    CLEAN_LEDGER_CTE,
    CLEAN_PROFILES_CTE,
    CLEAN_SKU_CTE,
)

PROFILE_ATTRIBUTES = [
    "AcqChannel", "Device", "MacroRegion", "MicroZone", "PrimaryGoal", "LoyaltyTier",
    "RewardPoints", "ProjectedLTV", "CustomerReturnRatePct",
]
SKU_ATTRIBUTES = [
    "GrossMarginPct", "StorageCostPerUnit", "AverageDaysInInventory", "InventoryCostBurden",
    "ReturnRate", "EcoFriendly", "IsDeadStock",
]
MASTER_COLUMNS = CLEAN_LEDGER_COLUMNS + PROFILE_ATTRIBUTES + SKU_ATTRIBUTES


def _attached(lines: DataFrame, attributes: DataFrame, key: str) -> DataFrame:
    """Left join of lines to attributes that were grouped by ``key``.

    A hash of the key is compared too. The attributes are then shuffled once more,
    for the join itself: adaptive execution splits a key with very many lines over
    several tasks only where both sides come straight from such a shuffle.
    """
    keyed = [side.withColumn("_key_hash", F.xxhash64(key)) for side in (lines, attributes)]
    return keyed[0].join(keyed[1], [key, "_key_hash"], "left").drop("_key_hash")


def enrich_customers(lines: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join of lines to customer attributes on exact ``CustomerID`` (null never matches)."""
    return _attached(lines, profiles.select("CustomerID", *PROFILE_ATTRIBUTES), "CustomerID")


def enrich_skus(lines: DataFrame, sku: DataFrame) -> DataFrame:
    """Left join of lines to SKU attributes on exact ``ProductID``; the line keeps its Category."""
    return _attached(lines, sku.select("ProductID", *SKU_ATTRIBUTES), "ProductID")


def enriched_master(clean_ledger: DataFrame, clean_profiles: DataFrame, clean_sku: DataFrame) -> DataFrame:
    """Every clean ledger line with its nine profile and seven SKU attributes."""
    lines_cols = [c for c in CLEAN_LEDGER_COLUMNS if c in clean_ledger.columns]
    master = enrich_skus(enrich_customers(clean_ledger, clean_profiles), clean_sku)
    return master.select(*lines_cols, *PROFILE_ATTRIBUTES, *SKU_ATTRIBUTES)


ENRICHED_MASTER_CTE = f"""{CLEAN_LEDGER_CTE},
{CLEAN_PROFILES_CTE},
{CLEAN_SKU_CTE},
enriched_master AS (
  SELECT l.*, {", ".join("p." + c for c in PROFILE_ATTRIBUTES)},
         {", ".join("s." + c for c in SKU_ATTRIBUTES)}
  FROM clean_ledger l
  LEFT JOIN clean_profiles p ON l.CustomerID = p.CustomerID
  LEFT JOIN clean_sku s ON l.ProductID = s.ProductID)"""

ENRICHED_MASTER_SQL = f"WITH {ENRICHED_MASTER_CTE} SELECT * FROM enriched_master"


def master_null_counts(master: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows lacking each enrichment attribute, with the master's row and column counts.

    ``master`` may come without columns that are not looked at, such as the log.

    One pass over the master computes every null count; the wide row is then
    unpivoted into one row per attribute.
    """
    columns = [c for c in (columns or ["AcqChannel", "LoyaltyTier", "GrossMarginPct", "InventoryCostBurden"])
               if c in master.columns]
    wide = master.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns],
    )
    long = wide.unpivot("total_rows", columns, "column_name", "null_count")
    return long.select(
        "column_name",
        F.col("null_count").cast("bigint").alias("null_count"),
        F.when(F.col("total_rows") > 0, 100.0 * F.col("null_count") / F.col("total_rows"))
        .otherwise(F.lit(0.0)).alias("null_pct"),
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.lit(len(MASTER_COLUMNS)).cast("bigint").alias("total_columns"),
    )


JOIN_QUALITY_SQL = f"""WITH {ENRICHED_MASTER_CTE},
counts AS (
  SELECT COUNT(*) AS total_rows,
         COUNT(*) FILTER (WHERE AcqChannel IS NULL) AS AcqChannel,
         COUNT(*) FILTER (WHERE LoyaltyTier IS NULL) AS LoyaltyTier,
         COUNT(*) FILTER (WHERE GrossMarginPct IS NULL) AS GrossMarginPct,
         COUNT(*) FILTER (WHERE InventoryCostBurden IS NULL) AS InventoryCostBurden
  FROM enriched_master),
long AS (UNPIVOT counts ON AcqChannel, LoyaltyTier, GrossMarginPct, InventoryCostBurden
         INTO NAME column_name VALUE null_count)
SELECT column_name, CAST(null_count AS BIGINT) AS null_count,
       CASE WHEN total_rows > 0 THEN 100.0 * null_count / total_rows ELSE 0.0 END AS null_pct,
       CAST(total_rows AS BIGINT) AS total_rows, CAST({len(MASTER_COLUMNS)} AS BIGINT) AS total_columns
FROM long"""
