"""Assign records to weighted shards by rendezvous hashing.

Every shard bids for every record with a number drawn from the record's key and
the shard's own number, and the highest bid wins. The other shards' bids do not
change when a shard is added, so a record either stays or moves to the new one.
A shard's chance of winning is proportional to its weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from profitscope.llm.tables import stored


def bid(key: Column, shard: Column, weight: Column) -> Column:
    """What a shard bids for a key: weight / -ln(u) with u uniform between 0 and 1."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return weight / -F.ln(uniform)


def best_bid(key: Column, weights: Sequence[float], first: int = 0) -> Column:
    """The winning (offer, shard) for a key among shards numbered from first."""
    shards = F.array(*[F.struct(F.lit(first + i).alias("shard"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights)])
    return F.array_max(F.transform(shards, lambda s: F.struct(bid(key, s["shard"], s["weight"]).alias("offer"), s["shard"].alias("shard"))))


def identity(key: Column, text_crc32: Column) -> Column:
    """What stands for a record in the draw: its key, or its text's checksum if it has no key."""
    return F.xxhash64(F.coalesce(key.cast("string"), F.concat(F.lit("text:"), text_crc32.cast("string"))))


def with_shard(docs: DataFrame, weights: Sequence[float], key: str = "doc_id", text: str = "text", column: str = "shard") -> DataFrame:
    """The documents with their shard in a column, in place of any column of that name."""
    checksum = F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary"))
    return docs.withColumn(column, best_bid(identity(F.col(key), checksum), weights)["shard"])


def shard_records(docs: DataFrame, weights: Sequence[float], key: str = "doc_id", text: str = "text", added_weight: float = 1.0) -> DataFrame:
    """One row per record: its shard, its place there, and its shard if one more were added.

    Returns the key, size (UTF-8 bytes of the text plus 8), text_crc32, shard,
    slot (0, 1, 2 ... within the shard without gaps) and grown_shard (the shard
    with one more of weight added_weight). A null text counts as empty. Records
    without a key are told apart by their text's checksum, so they spread over
    the shards too. Repeated rows each get a slot. Other columns are not read.

    Slots are numbered in two steps: within small random buckets of a shard,
    and by adding up the sizes of the buckets before. Both the buckets and the
    rows in one grow with the square root of the table, so no task numbers a
    whole shard.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    sized = docs.select(
        F.col(key).alias("record"),
        (F.octet_length(body) + 8).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
    ).withColumn("identity", identity(F.col("record"), F.col("text_crc32")))
    placed = stored(
        sized.withColumn("won", best_bid(F.col("identity"), weights))
        .withColumn("newcomer", best_bid(F.col("identity"), [added_weight], first=len(weights)))
        .select("record", "size", "text_crc32", "identity", F.col("won.shard").alias("shard"), F.greatest("won", "newcomer")["shard"].alias("grown_shard")),
        "sharded",
    )
    buckets = max(1, round((placed.count() / len(weights)) ** 0.5))
    placed = placed.withColumn("bucket", F.pmod(F.xxhash64("identity", F.lit("slot")), F.lit(buckets)))
    before = (
        placed.groupBy("shard", "bucket")
        .agg(F.count("*").alias("held"))
        .withColumn("before", F.sum("held").over(Window.partitionBy("shard").orderBy("bucket")) - F.col("held"))
        .drop("held")
    )
    within = Window.partitionBy("shard", "bucket").orderBy("record", "text_crc32", "size")
    return (
        placed.withColumn("place", F.row_number().over(within) - 1)
        .join(before, ["shard", "bucket"])
        .select(F.col("record").alias(key), "size", "text_crc32", "shard", (F.col("before") + F.col("place")).cast("long").alias("slot"), "grown_shard")
    )
