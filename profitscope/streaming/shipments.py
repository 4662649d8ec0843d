"""Alerts on paid order lines that did not ship in time, while the ledger streams in.

A line that is paid but has not shipped by its due time waits until the stream's
clock, the newest extraction time seen, has passed that time. Each line waits
once, however often it arrives. Waiting lines, the clock and the alerts are plain
tables partitioned by the batch that wrote them. A batch's alerts follow from these tables alone, so a batch that is
repeated after a stop writes the same alerts again, in the same place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from profitscope.operators.cleaning import CLEAN_LEDGER_CTE, ledger_validity, line_digest
from profitscope.operators.ledger_reports import event_time, event_time_sql
from profitscope.streaming.jobs import DYNAMIC, run_stream
from profitscope.streaming.ledger_stream import ledger_stream
from profitscope.streaming.state import read_batches

#: Hours from payment until a line should have shipped.
DUE_HOURS = 72

ALERT_COLUMNS = ["OrderID", "ProductID", "CustomerID", "ShippingProvider", "PaidAt", "DueAt", "ShippedAt"]
ALERTS_SCHEMA = ("OrderID string, ProductID string, CustomerID string, ShippingProvider string, PaidAt timestamp_ntz, DueAt timestamp_ntz, "
                 "ShippedAt timestamp_ntz")
LINES_SCHEMA = f"line binary, {ALERTS_SCHEMA}"
CLOCK_SCHEMA = "clock timestamp_ntz, batch_id bigint"


def overdue_lines(ledger: DataFrame, due_hours: int = DUE_HOURS) -> DataFrame:
    """Valid lines that were paid and not shipped within ``due_hours``, each distinct one once."""
    customer, order_time = ledger_validity(ledger)
    timed = ledger.filter(customer.isNotNull() & order_time.isNotNull()).withColumns({"PaidAt": event_time("paid"), "ShippedAt": event_time("shipped")})
    timed = timed.withColumn("DueAt", F.col("PaidAt") + F.expr(f"interval {due_hours} hours"))
    late = timed.filter(F.col("DueAt").isNotNull() & (F.col("ShippedAt").isNull() | (F.col("ShippedAt") > F.col("DueAt"))))
    line = line_digest(ledger).alias("line")
    return late.select(line, *[customer.alias(c) if c == "CustomerID" else F.col(c) for c in ALERT_COLUMNS]).distinct()


def new_lines(arrived: DataFrame, waiting: DataFrame, batch_id: int) -> DataFrame:
    """The lines that came in this batch and in none before.

    Copies of a line are due at the same time, so only waiting lines due no
    earlier than the first new one are compared.
    """
    came = arrived.filter(F.col("batch_id") == batch_id).select("line", *ALERT_COLUMNS)
    first = came.agg(F.min("DueAt").alias("first"))
    earlier = waiting.filter(F.col("batch_id") < batch_id).join(F.broadcast(first), F.col("DueAt") >= F.col("first"))
    return came.join(earlier.select("line"), "line", "left_anti")


def due_alerts(waiting: DataFrame, clocks: DataFrame, batch_id: int) -> DataFrame:
    """The lines whose alert falls in this batch: their due time passed in it, or they came in it and were past due already."""
    clock = clocks.filter(F.col("batch_id") <= batch_id).agg(
        F.max("clock").alias("now"), F.max(F.when(F.col("batch_id") < batch_id, F.col("clock"))).alias("before"))
    lines = waiting.filter(F.col("batch_id") <= batch_id)
    return lines.join(F.broadcast(clock), F.col("DueAt") < F.col("now")).filter(
        (F.col("batch_id") == batch_id) | F.col("before").isNull() | (F.col("DueAt") >= F.col("before"))).select(*ALERT_COLUMNS)


def run_shipment_alerts(spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_trigger: int = 1) -> None:
    """Read the landed ledger files not read yet and write the alerts that have become due."""

    def write(rows: DataFrame, name: str, batch_id: int) -> None:
        rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").options(**DYNAMIC).partitionBy("batch_id").parquet(f"{out}/{name}")

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession

        def read(name: str) -> DataFrame:
            return read_batches(session, f"{out}/{name}", StructType.fromDDL(LINES_SCHEMA))

        write(overdue_lines(batch), "arrived", batch_id)
        write(batch.agg(F.max("ExtractedAt").alias("clock")), "clock", batch_id)
        write(new_lines(read("arrived"), read("waiting"), batch_id), "waiting", batch_id)
        clocks = session.read.schema(CLOCK_SCHEMA).parquet(f"{out}/clock")
        write(due_alerts(read("waiting"), clocks, batch_id), "alerts", batch_id)

    run_stream(ledger_stream(spark, landing, files_per_trigger).writeStream.foreachBatch(update), checkpoint, spark)


def shipment_alerts(spark: SparkSession, out: str) -> DataFrame:
    """All alerts written so far."""
    return spark.read.schema(ALERTS_SCHEMA).parquet(f"{out}/alerts").select(*ALERT_COLUMNS)


LATE_SHIPMENTS_SQL = f"""WITH {CLEAN_LEDGER_CTE},
timed AS (SELECT *, {event_time_sql('paid')} AS PaidAt, {event_time_sql('shipped')} AS ShippedAt FROM clean_ledger)
SELECT OrderID, ProductID, CustomerID, ShippingProvider, PaidAt, PaidAt + INTERVAL {DUE_HOURS} HOUR AS DueAt, ShippedAt FROM timed
WHERE PaidAt + INTERVAL {DUE_HOURS} HOUR < (SELECT MAX(ExtractedAt) FROM ledger_lines)
  AND (ShippedAt IS NULL OR ShippedAt > PaidAt + INTERVAL {DUE_HOURS} HOUR)"""
