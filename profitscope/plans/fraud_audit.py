"""The fraud team's audit: which locks let orders through."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profitscope.operators import history


def run_fraud_audit(spark: SparkSession, lines: DataFrame, profile_records: DataFrame, out: str) -> DataFrame:
    """Write all lock periods and the sales made during them to ``out``; returns those sales.

    ``lines`` are clean ledger lines, ``profile_records`` all exports of the
    profiles since the ledger began.
    """
    history.lock_periods(profile_records).write.parquet(f"{out}/lock_periods")
    periods = spark.read.parquet(f"{out}/lock_periods")
    history.sales_during_locks(lines, periods).write.parquet(f"{out}/sales_during_locks")
    return spark.read.parquet(f"{out}/sales_during_locks")
