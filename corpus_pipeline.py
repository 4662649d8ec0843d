"""Prepare the documents of a corpus folder for training a language model.

STAGES lists the steps in order. Each takes (spark, docs, folder) and returns
the documents that go on; run() writes every step's result as Parquet under the
shared checkpoint folder and starts the next one from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitscope.llm import decontaminate, mixing, near_dedup, quality, sharding
from profitscope.llm.queries import GOOD_ENOUGH, MIX_TARGETS, SHARDS
from profitscope.llm.tables import stored, table


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return quality.good_documents(docs, table(spark, folder, "labels"), GOOD_ENOUGH)


def free_name(docs: DataFrame, name: str) -> str:
    """The name, with as many underscores as it takes to be new to the documents."""
    while name.lower() in {column.lower() for column in docs.columns}:
        name += "_"
    return name


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number for each row, and its column, as doc_id may be missing or repeated; stored, so that the numbers stay."""
    number = free_name(docs, "row_number")
    return stored(docs.withColumn(number, F.monotonically_increasing_id()), "numbered_documents"), number


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near-duplicates, the one with the smallest doc_id."""
    rows, number = numbered(docs)
    groups = near_dedup.near_duplicates(rows, number).select(F.col(number).alias("row"), F.col("component_id").alias("group"))
    ids = rows.select(F.col(number).alias("row"), F.col("doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first")
    kept = groups.join(ids, "row").groupBy("group").agg(first).select(F.col("first.row").alias(number))
    return rows.join(kept, number, "left_semi").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows, number = numbered(docs)
    leaks = decontaminate.benchmark_leaks(rows, table(spark, folder, "benchmark"), number).select(number).distinct()
    return rows.join(leaks, number, "left_anti").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample in which small sources, languages and topics weigh more."""
    # The operator adds columns of its own, so the documents' columns of such names step aside.
    aside = {name: f"own {name}" for name in docs.columns if name.lower().startswith("mix_")}
    kept = mixing.mix(docs.withColumnsRenamed(aside), MIX_TARGETS).where("mix_kept")
    return kept.withColumnsRenamed({own: f"{own}_" for own in kept.columns if own.startswith("mix_")}).withColumnsRenamed({own: name for name, own in aside.items()}).select(docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with the training shard that each belongs to."""
    return sharding.with_shard(docs, [1.0] * SHARDS)


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
