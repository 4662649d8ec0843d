"""Exact duplicates by sorting whole texts.

Rows are dealt over ranges of text order, whose borders Spark samples, and each
range is sorted on disk if need be. Equal texts then stand next to each other,
and a group ends where a text differs from its neighbour, compared in full.

A sort range holds all copies of a text, so a text with very many copies would
fill one task. Such texts are counted beforehand by hash and their copies are
dealt over several ranges; the parts' totals are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from profitscope.llm.tables import stored


def exact_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    normalise: Callable[[Column], Column] = lambda text: text,
    keep_largest: bool = False,
) -> DataFrame:
    """One row per document with the document that stands for its text.

    Returns the key, keep_id (smallest key of the equal texts, or the largest
    if keep_largest), group_size, kept (true for one row of each group) and
    text_sha256 (of the normalised text). A null text counts as empty; a null
    key stays only where no row of the group has one. If the kept key itself is
    repeated with the same text, one of those rows is kept. Other columns are
    not read.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(key).alias("record"), normalise(F.coalesce(F.col(text), F.lit(""))).alias("body"))
    rows = rows.withColumn("text_hash", F.xxhash64("body"))
    share = max(1, rows.count() // (2 * ranges))
    # At most 2 * ranges texts can have more copies than this share, which bounds the broadcast.
    frequent = stored(
        rows.groupBy("text_hash").agg(F.count("*").alias("copies")).where(F.col("copies") > share).select("text_hash", F.ceil(F.col("copies") / share).alias("parts")),
        "frequent_texts",
    )
    rows = (
        rows.join(F.broadcast(frequent), "text_hash", "left")
        .withColumn("part", F.when(F.col("parts").isNotNull(), F.pmod(F.xxhash64("record"), F.col("parts"))).otherwise(F.lit(0)))
        .withColumn("opening", F.substring("body", 1, 16))
        .repartitionByRange(ranges, "opening", "text_hash", "part")
    )
    order = F.col("record").desc_nulls_last() if keep_largest else F.col("record").asc_nulls_last()
    equal = Window.partitionBy("opening", "text_hash", "part", "body").orderBy(order)
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sorted_rows = stored(
        rows.withColumn("place", F.row_number().over(equal))
        .withColumn("keep_id", F.first("record").over(whole))
        .withColumn("group_size", F.count("*").over(whole))
        .select("record", "keep_id", "group_size", "place", "part", F.col("parts").isNotNull().alias("split"), F.sha2("body", 256).alias("text_sha256")),
        "sorted_texts",
    )
    first = F.max(F.struct(F.col("keep_id").isNotNull(), "keep_id", "part")) if keep_largest else F.min(F.struct(F.col("keep_id").isNull(), "keep_id", "part"))
    totals = (
        sorted_rows.where("split and place = 1")
        .groupBy("text_sha256")
        .agg(F.sum("group_size").alias("total_size"), first.alias("first"))
        .select("text_sha256", "total_size", F.col("first.keep_id").alias("total_keep"), F.col("first.part").alias("first_part"))
    )
    joined = sorted_rows.join(F.broadcast(totals), "text_sha256", "left")
    return joined.select(
        F.col("record").alias(key),
        F.when(F.col("split"), F.col("total_keep")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.when(F.col("split"), F.col("total_size")).otherwise(F.col("group_size")).cast("long").alias("group_size"),
        ((F.col("place") == 1) & (~F.col("split") | (F.col("part") == F.col("first_part")))).alias("kept"),
        "text_sha256",
    )
