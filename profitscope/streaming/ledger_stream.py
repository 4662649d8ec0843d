"""The ledger as a stream: source, cleaning and cross-batch deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitscope.functions import month_key
from profitscope.operators.cleaning import ledger_validity, line_digest, line_financials
from profitscope.sources.raw import LEDGER_SCHEMA


def ledger_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Ledger files landing in ``landing`` as a stream, oldest files first."""
    return (
        spark.readStream.schema(LEDGER_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing)
    )


def clean_line_stream(stream: DataFrame, horizon: str | None = None, keep_log: bool = False, customers: DataFrame | None = None) -> DataFrame:
    """Valid, distinct ledger lines with month and financials, as in the batch clean ledger.

    Exact duplicates are dropped by a digest of the whole line, so 32 bytes are
    remembered for each. Every line counts however late
    its file lands, so all digests are remembered. Where extracts are known to
    land in order, a ``horizon`` such as ``"30 days"`` bounds that memory: lines
    extracted longer than that before the newest one seen are then dropped.

    With ``customers``, a table with a ``CustomerID`` column, only their lines
    count, and only those are remembered.
    """
    customer, order_time = ledger_validity(stream)
    valid = stream.filter(customer.isNotNull() & order_time.isNotNull())
    # Watermarks need an instant-typed column; the zoneless extraction time is
    # read in the session zone, which keeps its order.
    keyed = valid.withColumns({
        "_line": line_digest(stream),
        "_event_time": F.col("ExtractedAt").cast("timestamp"),
    })
    if customers is not None:
        wanted = customers.select(F.col("CustomerID").alias("_wanted"))
        keyed = keyed.withColumn("_customer", customer).join(wanted, F.col("_customer") == F.col("_wanted"), "left_semi").drop("_customer")
    distinct = keyed.withWatermark("_event_time", horizon).dropDuplicates(["_line", "_event_time"]) if horizon else keyed.dropDuplicates(["_line"])
    out = distinct.withColumns(
        {"CustomerID": customer, "OrderDate": order_time}
    ).withColumn("Month", month_key("OrderDate"))
    out = line_financials(out).drop("_line", "_event_time")
    return out if keep_log else out.drop("Transaction_Log")
