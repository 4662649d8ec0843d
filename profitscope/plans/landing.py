"""Lands exported source files as the tables that all other jobs read.

An export folder has one file or folder per table, named like the table:
ledger_lines, sku_summary and pnl_monthly are CSV with a header, profile_records
keyed JSON, ops_log_lines ``~``-delimited logs, marketing_spend and storage_rates
workbooks. Values land as they were exported; the reports clean them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from profitscope.sources import files
from profitscope.sources.raw import RAW_SCHEMAS, RawSources, raw_path
from profitscope.sources.sinks import write_many
from profitscope.sources.workbooks import read_workbooks

#: Headers that exports write differently from the tables' column names.
SKU_HEADERS = {"GrossMarginPct": "GrossMargin%"}


def _csv(spark: SparkSession, exports: str, name: str, **options) -> DataFrame:
    schema: StructType = RAW_SCHEMAS[name]
    texts = tuple(f.name for f in schema.fields if isinstance(f.dataType, StringType))
    return files.read_csv(spark, f"{exports}/{name}", schema, null_tokens=(), text_columns=texts, **options)


def read_profile_documents(spark: SparkSession, path: str, lines: bool) -> tuple[DataFrame, DataFrame]:
    """Profiles of keyed JSON documents, and the documents that are not readable with their file.

    A document is a file, or with ``lines`` a line. A profile's export time is
    that of its file.
    """
    scan = spark.read.text(path, wholetext=not lines)
    docs = scan.select(F.col("value").alias("document"), F.col("_metadata.file_path").alias("file"),
                       F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("exported_at"),
                       F.from_json("value", "map<string,string>").alias("_entries"))
    profiles = docs.select(F.explode("_entries").alias("profile_key", "payload"), "exported_at")
    return profiles, docs.filter(F.col("_entries").isNull()).select("file", "document")


def land_files(spark: SparkSession, exports: str, out: str, profile_lines: bool = False) -> dict[str, str]:
    """Write the seven tables from exported files into folder ``out``; returns their paths.

    Unreadable profile documents go to ``unreadable_documents`` beside them.
    """
    profiles, unreadable = read_profile_documents(spark, f"{exports}/profile_records", profile_lines)
    tables = {
        "ledger_lines": _csv(spark, exports, "ledger_lines"),
        "profile_records": profiles,
        "sku_summary": _csv(spark, exports, "sku_summary", headers=SKU_HEADERS),
        "pnl_monthly": _csv(spark, exports, "pnl_monthly", line_column="SourceLine"),
        "ops_log_lines": files.read_delimited_log(spark, f"{exports}/ops_log_lines"),
        "marketing_spend": read_workbooks(spark, f"{exports}/marketing_spend", RAW_SCHEMAS["marketing_spend"], null_tokens=()),
        "storage_rates": read_workbooks(spark, f"{exports}/storage_rates", RAW_SCHEMAS["storage_rates"], null_tokens=()),
        "unreadable_documents": unreadable,
    }
    return write_many({name: (table, raw_path(out, name), None) for name, table in tables.items()})


def landed_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per column of the landed tables: rows, filled values and different values among those.

    Values are compared by digest and counted before they are shuffled, so long
    texts and frequent values cost little. The export time of profiles is left
    out, as it comes from the files and not from what they hold.
    """
    reports = []
    for name, table in RawSources(spark, folder).all().items():
        columns = [c for c in table.columns if c != "exported_at"]
        filled = [F.nullif(F.col(c).cast("string"), F.lit("")) for c in columns]
        cells = table.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("ColumnName"), F.unhex(F.sha2(value, 256)).alias("digest")) for c, value in zip(columns, filled)
        ])).alias("cell")).groupBy("cell.ColumnName", "cell.digest").agg(F.count(F.lit(1)).alias("n"))
        # One row without lines per column, for tables that landed empty.
        none = spark.createDataFrame([(c, None, 0) for c in columns], "ColumnName string, digest binary, n long")
        reports.append(cells.unionByName(none).groupBy(F.lit(name).alias("TableName"), "ColumnName").agg(
            F.sum("n").alias("LandedRows"),
            F.coalesce(F.sum(F.when(F.col("digest").isNotNull(), F.col("n"))), F.lit(0)).alias("FilledValues"),
            F.count("digest").alias("DistinctValues")))
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out
