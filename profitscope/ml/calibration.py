"""Least-squares calibration of realised revenue against projected LTV per channel.

The fit is closed-form: one pass computes per-channel means, a second pass the
centred sums of squares and cross-products, so the whole fit is two grouped
aggregations however many profiles there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitscope.functions import exact_sum


def ltv_calibration_fit(points: DataFrame) -> DataFrame:
    """Per channel with two or more points: N, slope, intercept and R² of revenue on LTV.

    ``points`` has ``Channel``, ``ProjectedLTV`` (x) and ``RealizedRevenue`` (y).
    Slope and intercept are null when every x is equal; R² is null when every
    y is equal.
    """
    pts = points.filter(F.col("ProjectedLTV").isNotNull()).select(
        "Channel", F.col("ProjectedLTV").alias("x"), F.col("RealizedRevenue").alias("y"))
    means = pts.groupBy("Channel").agg(
        F.count(F.lit(1)).alias("N"),
        (exact_sum("x") / F.count(F.lit(1))).alias("_mx"),
        (exact_sum("y") / F.count(F.lit(1))).alias("_my"),
        (F.min("x") == F.max("x")).alias("_flat_x"),
        (F.min("y") == F.max("y")).alias("_flat_y"),
    ).filter(F.col("N") >= 2)
    centred = pts.join(means, "Channel").select(
        "Channel", "N", "_mx", "_my", "_flat_x", "_flat_y",
        (F.col("x") - F.col("_mx")).alias("dx"), (F.col("y") - F.col("_my")).alias("dy"),
    )
    sums = centred.groupBy("Channel", "N", "_mx", "_my", "_flat_x", "_flat_y").agg(
        F.sum(F.col("dx") * F.col("dx")).alias("sxx"),
        F.sum(F.col("dx") * F.col("dy")).alias("sxy"),
        F.sum(F.col("dy") * F.col("dy")).alias("syy"),
    )
    slope = F.when(~F.col("_flat_x"), F.col("sxy") / F.col("sxx"))
    intercept = F.col("_my") - slope * F.col("_mx")
    r2 = F.when(~F.col("_flat_y") & ~F.col("_flat_x"),
                F.lit(1.0) - (F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx")) / F.col("syy")).when(
        ~F.col("_flat_y"), F.lit(0.0))
    return sums.select("Channel", "N", slope.alias("Slope"), intercept.alias("Intercept"), r2.alias("R2"))
