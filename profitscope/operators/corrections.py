"""What changed between two extracts of the order-line ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitscope.operators.cleaning import LEDGER_COLUMNS

LINE_KEY = ["OrderID", "ProductID"]
#: What a line says; the time of its extraction is not part of that.
CONTENT = [c for c in LEDGER_COLUMNS if c not in (*LINE_KEY, "ExtractedAt", "Transaction_Log")]


def _copies(extract: DataFrame, before: int, after: int) -> DataFrame:
    log = F.unhex(F.sha2("Transaction_Log", 256)).alias("Transaction_Log")
    return extract.select(*LINE_KEY, *CONTENT, log, F.lit(before).alias("before"), F.lit(after).alias("after"))


def _differs(column: str) -> Column:
    """The column's name if its values before and after are not the same, however they are ordered."""
    balance = F.sum((F.col("after") - F.col("before")) * F.xxhash64(column).cast("decimal(20,0)"))
    return F.when(balance != 0, F.lit(column))


def corrected_lines(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Orders' products whose ledger lines are not the same in a later extract of the same period.

    Lines have no number of their own and may repeat, so the extracts are compared
    as multisets. Per order and product:

    * ``Repeated``: more copies of a line that the earlier extract had already;
    * ``Changed``: a line that is gone, with one of new content in its place;
    * ``Added`` and ``Removed``: what is left of new and of gone lines.

    ``ChangedColumns`` names the columns that the changed lines differ in, null
    where lines were not only changed. ``RevenueChange`` is what it all does to
    revenue when copies count once, as in the clean ledger.

    Equal lines are counted before they are shuffled, the log as a digest, and
    only lines whose number differs go on.
    """
    lines = _copies(earlier, 1, 0).union(_copies(later, 0, 1)).groupBy(*LINE_KEY, *CONTENT, "Transaction_Log").agg(
        F.sum("before").alias("before"), F.sum("after").alias("after"))
    more, fewer = F.greatest(F.col("after") - F.col("before"), F.lit(0)), F.greatest(F.col("before") - F.col("after"), F.lit(0))
    revenue = F.coalesce(F.col("Quantity") * F.col("SellingPrice"), F.lit(0.0))
    counted = lines.filter("before <> after").groupBy(*LINE_KEY).agg(
        F.sum(F.when(F.col("before") > 0, more).otherwise(0)).alias("Repeated"),
        F.sum(F.when(F.col("before") == 0, more).otherwise(0)).alias("new"),
        F.sum(fewer).alias("gone"),
        F.concat_ws(", ", *[_differs(c) for c in (*CONTENT, "Transaction_Log")]).alias("columns"),
        F.sum(revenue * ((F.col("after") > 0).cast("int") - (F.col("before") > 0).cast("int"))).alias("RevenueChange"),
    )
    changed = F.least("new", "gone")
    only_changed = (F.col("new") == F.col("gone")) & (F.col("new") > 0) & (F.col("Repeated") == 0)
    return counted.select(
        *LINE_KEY, changed.alias("Changed"), (F.col("new") - changed).alias("Added"), (F.col("gone") - changed).alias("Removed"), "Repeated",
        F.when(only_changed, F.col("columns")).alias("ChangedColumns"), "RevenueChange",
    )
