"""Streaming ledger jobs: running SKU totals, the channel revenue report, fraud
alerts and daily revenue with a lateness allowance.

All jobs take the landing folder, an output folder and a checkpoint folder,
run until the landed files are consumed (``availableNow``) and can be started
again on the same folders to pick up newly landed files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from profitscope.functions.numeric import EXACT
from profitscope.operators.customers import customers_by_channel_month
from profitscope.session import work_dir
from profitscope.streaming import state
from profitscope.streaming.ledger_stream import clean_line_stream, ledger_stream

DYNAMIC = state.DYNAMIC


#: Keeps what a stream remembers on disk rather than in the memory of the JVM.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_stream(query_writer, checkpoint: str, spark: SparkSession, state_partitions: int | None = None) -> None:
    """Run a stream until all landed files are consumed.

    ``state_partitions`` is the number of state-store partitions of a new
    checkpoint, else the session's number of shuffle partitions; a checkpoint
    keeps the number and the kind of store it was created with. A stream copies
    the session's settings as it starts, so they are put back at once.
    """
    settings = {"spark.sql.streaming.stateStore.providerClass": STATE_STORE}
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for name, value in previous.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    query.awaitTermination()


def _once(update: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A batch function whose batch is worked out once, however often it is read."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            update(batch, batch_id)
        finally:
            batch.unpersist()

    return run


def _written(table: DataFrame, name: str) -> DataFrame:
    """A table written once and read back, as a stream works out a static side anew for each batch."""
    path = f"{work_dir(table.sparkSession, name, fresh=True)}/table"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


# --------------------------------------------------------------------------- SKU running totals

TOTALS_SCHEMA = StructType([
    StructField("ProductID", StringType()), StructField("Lines", LongType()), StructField("Units", LongType()),
    StructField("Revenue", DecimalType(38, 10)), StructField("ReturnedLines", LongType()),
    StructField("LastExtractedAt", TimestampNTZType()),
])


def _line_totals() -> list:
    """Totals of one batch of distinct lines per product."""
    return [
        F.count(F.lit(1)).alias("Lines"),
        F.sum("Quantity").cast("bigint").alias("Units"),
        F.sum(F.col("LineRevenue").cast(EXACT)).cast(EXACT).alias("Revenue"),
        F.sum("ReturnFlag").cast("bigint").alias("ReturnedLines"),
        F.max("ExtractedAt").alias("LastExtractedAt"),
    ]


def _merged_totals() -> list:
    """Totals of the batches' totals per product."""
    return [
        F.sum("Lines").cast("bigint").alias("Lines"),
        F.sum("Units").cast("bigint").alias("Units"),
        F.sum("Revenue").cast(EXACT).alias("Revenue"),
        F.sum("ReturnedLines").cast("bigint").alias("ReturnedLines"),
        F.max("LastExtractedAt").alias("LastExtractedAt"),
    ]


def run_sku_running_totals(spark: SparkSession, landing: str, out: str, checkpoint: str,
                           files_per_trigger: int = 1, state_partitions: int | None = None) -> None:
    """Keep per-product totals current: each batch adds its own totals, which readers sum up."""
    lines = clean_line_stream(ledger_stream(spark, landing, files_per_trigger)).select(
        "ProductID", "Quantity", "LineRevenue", "ReturnFlag", "ExtractedAt")

    def add(batch: DataFrame, batch_id: int) -> None:
        state.write_batch(batch.groupBy("ProductID").agg(*_line_totals()), f"{out}/sku_running_totals", batch_id)

    run_stream(lines.writeStream.foreachBatch(add), checkpoint, spark, state_partitions)


def sku_running_totals(spark: SparkSession, out: str) -> DataFrame:
    """The committed running totals (revenue as a double, 0 when no line had one)."""
    t = state.read_batches(spark, f"{out}/sku_running_totals", TOTALS_SCHEMA).groupBy("ProductID").agg(*_merged_totals())
    return t.select("ProductID", "Lines", "Units", F.coalesce(F.col("Revenue").cast("double"), F.lit(0.0)).alias(
        "Revenue"), "ReturnedLines", "LastExtractedAt")


# --------------------------------------------------------------------------- channel revenue


def run_channel_revenue(spark: SparkSession, landing: str, profiles: DataFrame, out: str, checkpoint: str,
                        files_per_trigger: int = 1, state_partitions: int | None = None) -> None:
    """Keep the per-month, per-channel revenue report current.

    Distinct counts do not add up across batches, so each batch appends its
    lines (partitioned by month and batch) and recomputes only the months it
    touched; both writes replace exactly the partitions of this batch, so a
    replayed batch rewrites the same files.
    """
    lines_root, report_root = f"{out}/channel_lines", f"{out}/channel_revenue"
    attrs = _written(profiles.select("CustomerID", "AcqChannel", "ProjectedLTV"), "stream_profiles")
    lines = clean_line_stream(ledger_stream(spark, landing, files_per_trigger)).join(attrs, "CustomerID", "left")
    lines = lines.filter(F.col("AcqChannel").isNotNull()).select(
        "Month", "AcqChannel", "CustomerID", "OrderID", "LineRevenue", "ProjectedLTV")

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").options(**DYNAMIC).partitionBy(
            "Month", "batch_id").parquet(lines_root)
        months = [r[0] for r in batch.select("Month").distinct().collect()]
        if not months:
            return
        touched = session.read.parquet(lines_root).filter(F.col("Month").isin(months))
        customers_by_channel_month(touched).write.mode("overwrite").options(**DYNAMIC).partitionBy(
            "Month").parquet(report_root)

    run_stream(lines.writeStream.foreachBatch(_once(update)), checkpoint, spark, state_partitions)


def channel_revenue(spark: SparkSession, out: str) -> DataFrame:
    cols = ["Month", "AcqChannel", "UniqueCustomers", "TotalOrders", "TotalRevenue", "AvgProjectedLTV",
            "AvgOrderValue"]
    return spark.read.parquet(f"{out}/channel_revenue").select(*cols)


# --------------------------------------------------------------------------- fraud alerts


def run_fraud_alerts(spark: SparkSession, landing: str, locked: DataFrame, out: str, checkpoint: str,
                     files_per_trigger: int = 1, state_partitions: int | None = None) -> None:
    """Append an alert for every distinct line whose customer is fraud-locked.

    ``locked`` has one ``CustomerID`` column. The file sink with a checkpoint
    is exactly-once on its own: a replayed batch does not add files twice.
    Other customers' lines are left out first, so the stream remembers nothing
    about them.
    """
    customers = _written(locked.select("CustomerID").distinct(), "stream_locked_customers")
    alerts = clean_line_stream(ledger_stream(spark, landing, files_per_trigger), customers=customers).select(
        "OrderID", "CustomerID", "ProductID", "OrderDate", "LineRevenue", "ExtractedAt")
    run_stream(alerts.writeStream.format("parquet").option("path", f"{out}/fraud_alerts").outputMode("append"),
         checkpoint, spark, state_partitions)


def fraud_alerts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/fraud_alerts")


# --------------------------------------------------------------------------- daily revenue

ALLOWANCE_DAYS = 30

PARTIALS_SCHEMA = StructType([
    StructField("Day", DateType()), StructField("Lines", LongType()),
    StructField("Revenue", DecimalType(38, 10)), StructField("batch_id", LongType()),
])
LATE_SCHEMA = StructType([
    StructField("OrderID", StringType()), StructField("ProductID", StringType()), StructField("Day", DateType()),
    StructField("OrderDate", TimestampNTZType()), StructField("ExtractedAt", TimestampNTZType()),
    StructField("LineRevenue", DoubleType()), StructField("batch_id", LongType()),
])
PROGRESS_SCHEMA = StructType([StructField("hwm", TimestampNTZType()), StructField("batch_id", LongType())])
DAILY_SCHEMA = StructType([
    StructField("Day", DateType()), StructField("Lines", LongType()),
    StructField("Revenue", DecimalType(38, 10)), StructField("batch_id", LongType()),
])


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A batch-keyed table, or an empty frame of its schema before anything was written."""
    if not state.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def on_time(day: F.Column, extracted: F.Column, allowance_days: int = ALLOWANCE_DAYS) -> F.Column:
    """A line is on time when extracted by the end of the allowance after its order day."""
    return extracted <= F.date_add(day, allowance_days + 1).cast("timestamp_ntz")


def run_daily_revenue(spark: SparkSession, landing: str, out: str, checkpoint: str,
                      allowance_days: int = ALLOWANCE_DAYS, files_per_trigger: int = 1,
                      state_partitions: int | None = None) -> None:
    """Daily order revenue with a lateness allowance.

    Each batch writes its on-time per-day partial sums and its too-late lines
    (the side table), both keyed by batch. A day is emitted to the daily table
    once the newest extraction time seen passes its allowance; later lines for
    it can only be too late.
    """
    partial_root, late_root = f"{out}/daily_partials", f"{out}/too_late_lines"
    daily_root, progress_root = f"{out}/daily_revenue", f"{out}/daily_progress"
    # Other columns would be shuffled and held with each batch.
    lines = clean_line_stream(ledger_stream(spark, landing, files_per_trigger)).select(
        "OrderID", "ProductID", F.to_date("OrderDate").alias("Day"), "OrderDate", "ExtractedAt", "LineRevenue")

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        tagged = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).withColumn(
            "_on_time", on_time(F.col("Day"), F.col("ExtractedAt"), allowance_days))
        tagged.filter(~F.col("_on_time")).select(
            "OrderID", "ProductID", "Day", "OrderDate", "ExtractedAt", "LineRevenue", "batch_id"
        ).write.mode("overwrite").options(**DYNAMIC).partitionBy("batch_id").parquet(late_root)
        tagged.filter("_on_time").groupBy("Day", "batch_id").agg(
            F.count(F.lit(1)).alias("Lines"), F.sum(F.col("LineRevenue").cast(EXACT)).alias("Revenue")
        ).write.mode("overwrite").options(**DYNAMIC).partitionBy("batch_id").parquet(partial_root)
        tagged.agg(F.max("ExtractedAt").alias("hwm")).withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode(
            "overwrite").options(**DYNAMIC).partitionBy("batch_id").parquet(progress_root)
        hwm = _read(session, progress_root, PROGRESS_SCHEMA).agg(F.max("hwm")).first()[0]
        if hwm is None:
            return
        partials = _read(session, partial_root, PARTIALS_SCHEMA)
        closed = partials.filter(F.date_add("Day", allowance_days + 1).cast("timestamp_ntz") < F.lit(hwm))
        emitted = _read(session, daily_root, DAILY_SCHEMA).filter(F.col("batch_id") != batch_id).select("Day")
        closed = closed.join(emitted, "Day", "left_anti")
        closed.groupBy("Day").agg(F.sum("Lines").alias("Lines"), F.sum("Revenue").alias("Revenue")).withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").options(**DYNAMIC).partitionBy(
            "batch_id").parquet(daily_root)

    run_stream(lines.writeStream.foreachBatch(_once(update)), checkpoint, spark, state_partitions)


def daily_revenue(spark: SparkSession, out: str) -> DataFrame:
    """Emitted days plus the still-open days, with too-late line counts per day."""
    partials = _read(spark, f"{out}/daily_partials", PARTIALS_SCHEMA).groupBy("Day").agg(
        F.sum("Lines").alias("Lines"), F.sum("Revenue").alias("Revenue"))
    late = _read(spark, f"{out}/too_late_lines", LATE_SCHEMA).groupBy("Day").agg(
        F.count(F.lit(1)).alias("TooLateLines"))
    days = partials.join(late, "Day", "full")
    return days.select(
        "Day",
        F.coalesce("Lines", F.lit(0)).cast("bigint").alias("Lines"),
        F.coalesce(F.col("Revenue").cast("double"), F.lit(0.0)).alias("Revenue"),
        F.coalesce("TooLateLines", F.lit(0)).cast("bigint").alias("TooLateLines"),
    )


def emitted_daily_revenue(spark: SparkSession, out: str) -> DataFrame:
    """Only the days whose allowance has passed, as emitted."""
    return _read(spark, f"{out}/daily_revenue", DAILY_SCHEMA).select(
        "Day", "Lines", F.col("Revenue").cast("double").alias("Revenue"))
