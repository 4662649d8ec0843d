"""Tables that a job adds to one batch at a time: plain Parquet, partitioned by batch.

Writing a batch replaces that batch's partition alone, and the partition shows
up once all of its files are there. So a batch that was interrupted or is
repeated after a restart counts once. Readers combine the batches with an
ordinary aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

#: Replaces only the partitions that are written.
DYNAMIC = {"partitionOverwriteMode": "dynamic"}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that holds it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Add a batch to the table at ``path``, or write it again."""
    keyed = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    keyed.write.mode("overwrite").options(**DYNAMIC).partitionBy("batch_id").parquet(path)


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of all batches with their ``batch_id``; empty before the first one."""
    whole = StructType([*schema.fields]).add("batch_id", LongType())
    return spark.read.schema(whole).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], whole)


def batches(spark: SparkSession, path: str) -> set[int]:
    """The batches that have rows in the table."""
    return {row.batch_id for row in read_batches(spark, path, StructType()).select("batch_id").distinct().collect()}
