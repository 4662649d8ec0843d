"""Month-end close: each month's books are written once, and later arrivals become adjustments.

A line is booked in its order month, or in the month it was extracted if that
month had ended by then. A month's books can therefore be written as soon as it
is over, and nothing that arrives afterwards belongs in them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profitscope.functions import month_key, zero_sum
from profitscope.operators import sqltext as q
from profitscope.operators.cleaning import CLEAN_LEDGER_CTE
from profitscope.streaming.state import path_exists

BOOKS_SCHEMA = "OrderMonth string, Lines bigint, ReturnedLines bigint, Revenue double, Margin double, BookedMonth string"


def booked_month() -> Column:
    """The later of a line's order month and the month it was extracted in."""
    return F.greatest("Month", month_key("ExtractedAt"))


def close_months(spark: SparkSession, lines: DataFrame, books: str, through: str) -> None:
    """Write the books of every month up to ``through`` (yyyy-MM) that are not in ``books`` yet.

    A month's books are one small file in a partition of their own, which
    appears whole. So a close that was stopped is simply run again: months that
    it finished stay as they are, and the others are written.
    """
    booked = lines.withColumn("BookedMonth", booked_month()).filter(F.col("BookedMonth") <= through)
    if path_exists(spark, books):
        closed = spark.read.schema(BOOKS_SCHEMA).parquet(books).select("BookedMonth").distinct()
        booked = booked.join(F.broadcast(closed), "BookedMonth", "left_anti")
    entries = booked.groupBy("BookedMonth", F.col("Month").alias("OrderMonth")).agg(
        F.count(F.lit(1)).alias("Lines"), F.count_if(F.col("ReturnFlag") == 1).alias("ReturnedLines"),
        zero_sum("LineRevenue").alias("Revenue"), zero_sum("LineMargin").alias("Margin"))
    entries.repartition("BookedMonth").write.mode("append").partitionBy("BookedMonth").parquet(books)


def closed_books(spark: SparkSession, books: str) -> DataFrame:
    """The books of all closed months; rows whose two months differ are adjustments."""
    return spark.read.schema(BOOKS_SCHEMA).parquet(books).select("BookedMonth", "OrderMonth", "Lines", "ReturnedLines", "Revenue", "Margin")


MONTH_END_CLOSE_SQL = f"""WITH {CLEAN_LEDGER_CTE}
SELECT greatest(Month, strftime(ExtractedAt, '%Y-%m')) AS BookedMonth, Month AS OrderMonth, COUNT(*) AS Lines,
       COUNT(*) FILTER (WHERE ReturnFlag = 1) AS ReturnedLines, {q.zero_sum('LineRevenue')} AS Revenue, {q.zero_sum('LineMargin')} AS Margin
FROM clean_ledger GROUP BY ALL"""
