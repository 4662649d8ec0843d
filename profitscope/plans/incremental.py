"""Incremental loads that resume after a stop.

* The clean ledger is loaded in increments of extraction time. Each increment
  is cleaned and written as a partition of its own; a restarted load skips
  complete increments and writes an interrupted one again, so no line is lost or
  stored twice. Exact duplicates share their extraction time, so they always fall in
  the same increment.
* The current profile table takes in export batches. Each batch leaves its newest
  valid export per key, and readers take the newest of all batches; stale,
  repeated and invalid exports change nothing, so any split of the exports
  gives the same table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from profitscope.functions.dates import zoneless
from profitscope.operators.cleaning import CLEAN_LEDGER_CTE, CURRENT_PROFILES_CTE, clean_ledger, parse_profiles
from profitscope.sources.raw import LEDGER_SCHEMA
from profitscope.streaming import state

# --------------------------------------------------------------------------- ledger increments


UNIT_MONTHS = {"month": 1, "quarter": 3, "year": 12}


def extraction_bounds(ledger_lines: DataFrame, unit: str = "month") -> list:
    """Upper bounds (exclusive) of the extraction increments, oldest first.

    One small distinct set: a bound per ``unit`` (month, quarter or year) of
    extraction time.
    """
    starts = ledger_lines.select(F.date_trunc(unit, "ExtractedAt").alias("m")).distinct()
    bounds = starts.select(F.add_months(F.col("m"), UNIT_MONTHS[unit]).cast("timestamp_ntz").alias("b")).orderBy("b")
    return [r[0] for r in bounds.collect()]


def month_bounds(ledger_lines: DataFrame) -> list:
    """Upper bounds of the monthly extraction increments, oldest first."""
    return extraction_bounds(ledger_lines, "month")


INCREMENT_FORMAT = "%Y%m%d%H%M%S"


def load_ledger_increments(spark: SparkSession, ledger_lines: DataFrame, target: str, bounds: list,
                           stop_after: int | None = None) -> int:
    """Load every increment below each bound not loaded yet; returns increments loaded.

    ``stop_after`` stops after that many increments (a planned pause; a
    restart continues after the last complete one).
    """
    last = max(state.batches(spark, target), default=None)
    lower = None if last is None else datetime.strptime(str(last), INCREMENT_FORMAT)
    waiting = [upper for upper in bounds if lower is None or upper > lower][:stop_after]
    for upper in waiting:
        window = F.col("ExtractedAt") < zoneless(upper)
        if lower is not None:
            window = window & (F.col("ExtractedAt") >= zoneless(lower))
        state.write_batch(clean_ledger(ledger_lines.filter(window)), target, int(upper.strftime(INCREMENT_FORMAT)))
        lower = upper
    return len(waiting)


def loaded_ledger(spark: SparkSession, target: str) -> DataFrame:
    """The clean lines of all increments loaded so far."""
    return state.read_batches(spark, target, clean_ledger(spark.createDataFrame([], LEDGER_SCHEMA)).schema).drop("batch_id")


# --------------------------------------------------------------------------- profile upserts

SNAPSHOT_SCHEMA = StructType([
    StructField("profile_key", StringType()), StructField("payload", StringType()),
    StructField("exported_at", TimestampNTZType()),
])


def latest_per_key(rows: DataFrame) -> DataFrame:
    """The newest (payload, exported_at) per key; equal times are identical copies."""
    return rows.groupBy("profile_key").agg(
        F.max_by(F.struct("payload", "exported_at"), "exported_at").alias("_v")).select("profile_key", "_v.*")


def merge_profile_batch(spark: SparkSession, batch: DataFrame, root: str, batch_id: int) -> bool:
    """Upsert one export batch into the current table; False when it was merged already.

    Invalid payloads are set aside, see invalid_profiles.
    """
    spark = batch.sparkSession
    if batch_id in state.batches(spark, f"{root}/snapshot"):
        return False
    parsed = parse_profiles(batch).select("profile_key", "payload", "exported_at", "valid")
    # The current table comes last, so that a batch stopped in between is merged again as a whole.
    state.write_batch(parsed.filter(~F.col("valid")).drop("valid"), f"{root}/invalid", batch_id)
    state.write_batch(latest_per_key(parsed.filter("valid")), f"{root}/snapshot", batch_id)
    return True


def _period(period: str) -> F.Column:
    return F.date_trunc(period, "exported_at")


def export_periods(profile_records: DataFrame, period: str = "day") -> list:
    """The export periods (``day``, ``week``, ...), oldest first (one small distinct set)."""
    starts = profile_records.select(_period(period).cast("timestamp_ntz").alias("p")).distinct().orderBy("p")
    return [r[0] for r in starts.collect()]


def upsert_profiles_by_period(spark: SparkSession, profile_records: DataFrame, root: str,
                              periods: list | None = None, period: str = "day") -> int:
    """Merge the exports one period at a time, in the given order; returns batches merged now.

    Batch ids follow the position in ``periods``, so a restart with the same
    list resumes after the last committed batch.
    """
    periods = export_periods(profile_records, period) if periods is None else periods
    merged = 0
    for i, start in enumerate(periods):
        # A plain range, so that the scan can skip files and row groups outside it.
        end = zoneless(start) + F.expr(f"INTERVAL 1 {period}")
        batch = profile_records.filter((F.col("exported_at") >= zoneless(start)) & (F.col("exported_at") < end))
        merged += merge_profile_batch(spark, batch, root, i)
    return merged


def profile_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest valid export of every profile merged so far."""
    return latest_per_key(state.read_batches(spark, f"{root}/snapshot", SNAPSHOT_SCHEMA))


def invalid_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The exports set aside because their payload is no JSON object."""
    return state.read_batches(spark, f"{root}/invalid", SNAPSHOT_SCHEMA).drop("batch_id")


# Reference SQL: after every batch, each table equals one batch computation.

LEDGER_INCREMENTAL_LOAD_SQL = f"""WITH {CLEAN_LEDGER_CTE}
SELECT OrderID, OrderDate, CustomerID, ProductID, Month, LineRevenue, LineMargin, ExtractedAt FROM clean_ledger"""

PROFILE_SNAPSHOT_UPSERT_SQL = f"""WITH {CURRENT_PROFILES_CTE}
SELECT profile_key, payload, exported_at FROM profile_latest"""
