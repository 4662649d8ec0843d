"""Approximate aggregates for very large ledgers.

Distinct customers use HyperLogLog++ sketches, merged map-side, so no
(month, customer) pair is ever shuffled; quantiles use Greenwald-Khanna
summaries of bounded size per group. Frequent products are counted exactly:
the product key space is small and the count is combined map-side, so an
approximation would save nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitscope.functions import strip_ws

# Relative standard deviation of the distinct-count sketch (1%, so a 5% error
# is a five-sigma event).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000
QUANTILES = (0.5, 0.9, 0.99)
HEAVY_SHARE = 0.01


def approx_distinct_customers_by_month(lines: DataFrame, distinct_lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per month: exact line count and an HLL++ estimate of distinct customers.

    ``lines`` may repeat, as copies do not change a sketch; ``distinct_lines``
    has one row per line to count.
    """
    customers = lines.groupBy("Month").agg(F.approx_count_distinct("CustomerID", rsd).cast("double").alias("EstimatedCustomers"))
    return distinct_lines.groupBy("Month").agg(F.count(F.lit(1)).alias("Lines")).join(customers, "Month")


def approx_line_revenue_quantiles(lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per normalised category: line count and approximate P50, P90, P99 of line revenue.

    The returned quantiles are values of the group, within n / accuracy ranks.
    """
    keyed = lines.filter(F.col("LineRevenue").isNotNull()).withColumn(
        "CategoryKey", F.lower(strip_ws("Category"))
    ).filter(F.col("CategoryKey").isNotNull() & (F.col("CategoryKey") != ""))
    agg = keyed.groupBy("CategoryKey").agg(
        F.count(F.lit(1)).alias("Lines"),
        F.percentile_approx("LineRevenue", list(QUANTILES), accuracy).alias("_q"),
    )
    return agg.select("CategoryKey", "Lines", *[F.col("_q")[i].alias(n) for i, n in enumerate(["P50", "P90", "P99"])])


def top_products(lines: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Products holding at least ``share`` of all lines with a product id, with their line counts."""
    keyed = lines.filter(F.col("ProductID").isNotNull())
    counts = keyed.groupBy("ProductID").agg(F.count(F.lit(1)).alias("_n"))
    total = keyed.agg(F.count(F.lit(1)).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).filter(F.col("_n") >= F.col("_total") * share).select(
        "ProductID", F.col("_n").cast("double").alias("EstimatedLines")
    )
