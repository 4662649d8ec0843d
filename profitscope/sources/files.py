"""Readers for the retailer's exported file formats, as distributed Spark scans.

* CSV exports with a header, where several tokens mean "missing";
* keyed JSON documents (one object mapping an id to a record);
* header-less ``~``-delimited operations logs.

Each reader returns rows in the shape of the corresponding raw table, so the
cleaning operators work unchanged whatever the landing format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from profitscope.functions.text import NULL_TOKENS, strip_ws


# Key of documents that could not be read.
UNREADABLE = "unreadable"


def read_csv(spark: SparkSession, path: str, schema: StructType, null_tokens: tuple[str, ...] = NULL_TOKENS,
             text_columns: tuple[str, ...] = (), headers: dict[str, str] | None = None,
             line_column: str | None = None) -> DataFrame:
    """CSV files with a header row, typed by ``schema``.

    Columns are found by their name in the header, in any order; a column that
    the files lack is null. Files of one path need the same header.

    All cells are read as text first; a cell whose stripped text is a null
    token becomes null, then typed columns are cast with ``try_cast`` so a bad
    cell is null rather than a failed job. Columns named in ``text_columns``
    keep their text as written (null tokens included). ``headers`` gives the
    header of columns that files call something else. ``line_column`` gets the
    row's line number in its file, the header being line 1.
    """
    raw = spark.read.option("header", True).option("enforceSchema", False).option("escape", '"').csv(path)
    if line_column:
        raw = with_line_numbers(raw, line_column, first=2).drop("_file")
    named = {name.strip(): F.col(f"`{name}`") for name in raw.columns}
    headers = headers or {}
    cols = []
    for f in schema.fields:
        c = named.get(headers.get(f.name, f.name), F.lit(None).cast("string"))
        if f.name in text_columns or f.name == line_column:
            cols.append(c)
            continue
        cleaned = F.when(~strip_ws(c).isin(*null_tokens), c)
        cols.append(cleaned if isinstance(f.dataType, StringType) else strip_ws(cleaned).try_cast(f.dataType).alias(f.name))
    return raw.select(*[c.alias(f.name) for c, f in zip(cols, schema.fields)])


def with_line_numbers(scan: DataFrame, name: str, first: int = 1) -> DataFrame:
    """The rows of a text or CSV scan with their line number, and their file's name as ``_file``.

    Lines are numbered within each file block (a block is bounded by the split
    size), and each block is offset by the line counts of the earlier blocks of
    its file, so no file is gathered in one task.
    """
    rows = scan.select(
        "*",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    in_block = rows.withColumn("_n", F.row_number().over(Window.partitionBy("_path", "_block").orderBy("_pos")))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_path", "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    numbered = in_block.join(offsets, ["_path", "_block"])
    return numbered.withColumn(name, (F.col("_offset") + F.col("_n") + (first - 1)).cast("bigint")).drop(
        "_path", "_block", "_pos", "_n", "_offset")


def read_keyed_json(spark: SparkSession, path: str, key_column: str = "profile_key",
                    value_column: str = "payload", whole_documents: bool = True) -> DataFrame:
    """Keyed JSON: objects ``{key: record, ...}`` exploded into one row per key.

    With ``whole_documents`` each file is one object and one task (a whole
    document must be parsed at once); the entries are then spread over the
    cluster by key. Otherwise every line is its own keyed object (JSON
    lines), and files split across tasks like any text input. Records are
    kept as JSON text for the profile parser. A document that is no JSON object,
    such as one cut short, becomes one row under the key ``unreadable``, which
    the parser sets aside as invalid.
    """
    docs = spark.read.text(path, wholetext=whole_documents)
    parsed = F.from_json("value", "map<string,string>")
    entries = docs.select(
        F.explode(F.when(parsed.isNull(), F.create_map(F.lit(UNREADABLE), "value")).otherwise(parsed)).alias(key_column, value_column))
    return entries.repartition(key_column) if whole_documents else entries


def read_delimited_log(spark: SparkSession, path: str) -> DataFrame:
    """Header-less delimited log files as raw lines with file name and line number.

    Lines are kept whole (``line``) so the log parser can reject malformed
    ones with their position.
    """
    lines = with_line_numbers(spark.read.text(path), "line_no")
    return lines.select(F.col("_file").alias("source_file"), "line_no", F.col("value").alias("line"))


def read_relational(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                    lower: int | None = None, upper: int | None = None, partitions: int = 1,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """A database table through Spark's JDBC source, read in parallel ranges.

    With ``partition_column`` and its bounds the scan is split into
    ``partitions`` range queries, one per task; filters and column pruning of
    later steps are pushed into those queries by Spark. The JDBC driver of
    the database must be on the cluster's class path.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=props)
