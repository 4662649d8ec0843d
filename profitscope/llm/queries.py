"""Corpus reports over a folder with the tables documents, labels and benchmark.

Each function takes (spark, folder) and returns one row per document, or per
finding, with compact columns that are easy to compare between runs.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profitscope.llm import decontaminate, exact_dedup, fill_in_middle, language_model, mixing, near_dedup, quality, secret_scan, sharding, token_files
from profitscope.llm.tables import table

SHARDS = 24
#: Id that closes each document in token files.
END_OF_TEXT = 2
#: Score from which a document counts as good.
GOOD_ENOUGH = 0.3
#: Kinds of credentials with columns of their own.
COUNTED_KINDS = ("assign", "access", "hex")
#: Powers that lift small sources, languages and topics a little.
MIX_TARGETS = {"source": 0.85, "lang": 0.85, "topic": 0.95}


def _fold(folds: int) -> Column:
    """A stable number from 0 to folds - 1 for each document."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontaminate.benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard and place, and its shard if one more were added."""
    shards = sharding.shard_records(table(spark, folder, "documents"), [1.0] * SHARDS)
    return shards.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with identical texts; the newest, with the largest id, stays."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"), keep_largest=True)


def _of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: how many of each kind, and where."""
    found = secret_scan.find_secrets(table(spark, folder, "documents"))
    counts = [F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in COUNTED_KINDS]
    base = _of_kinds(*COUNTED_KINDS)
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids stand in the written files, and their checksum as read back."""
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    files = token_files.write_token_files(table(spark, folder, "documents"), tokenizer, END_OF_TEXT)
    read = token_files.read_token_files(files)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores by a model that has not seen the labels of one document in five."""
    held_out = _fold(5) == 0
    scores = quality.score_documents(table(spark, folder, "documents"), table(spark, folder, "labels").where(~held_out))
    return quality.quality_marks(scores.select("doc_id", held_out.alias("held_out"), "score"), GOOD_ENOUGH)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all texts under a model of six documents in seven."""
    held_out = _fold(7) == 2
    scores = language_model.score_texts(table(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chance of staying in the mix, and whether it stays."""
    mixed = mixing.mix(table(spark, folder, "documents"), MIX_TARGETS)
    return mixed.select("doc_id", "source", "lang", "mix_topic", "mix_tokens", "mix_weight", "mix_probability", "mix_kept")


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's fill-in-the-middle example, and of the text restored from it."""
    examples = fill_in_middle.with_restored_text(fill_in_middle.fill_in_middle(table(spark, folder, "documents")))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
