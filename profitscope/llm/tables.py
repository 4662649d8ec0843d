"""Intermediate tables in shared storage, and cuts of Arrow batches by size."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from profitscope.session import checkpoint_root

#: Bytes of text for array work that takes many times their size; idle Python workers hold on to most of what they once used.
SMALL_PIECE = 1 << 20


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path under the shared checkpoint folder; nothing is created there."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table to shared storage and read it back.

    Later steps then start from the files: they survive lost executors without
    computing the table again, and several of them can use it.
    """
    path = shared_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def cut_by_size(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 4 << 20, most_rows: int = 2048) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with at most so many rows and bytes of a text column (one longer text stands alone)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_pylist()
        first = held = 0
        for row, size in enumerate(sizes):
            if row > first and (held + size > most_bytes or row - first >= most_rows):
                yield batch.slice(first, row - first)
                first, held = row, 0
            held += size
        if len(sizes) > first:
            yield batch.slice(first)
