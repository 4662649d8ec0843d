"""Revenue and margin with all subtotals, and customers that categories share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitscope.functions import strip_ws
from profitscope.functions.numeric import EXACT
from profitscope.operators import sqltext as q
from profitscope.operators.cleaning import CLEAN_LEDGER_CTE

#: Columns that can be left open, with the flag that says so.
DIMENSIONS = {"Region": "AllRegions", "CategoryKey": "AllCategories", "ShippingProvider": "AllProviders", "Month": "AllMonths"}


def category_key() -> Column:
    """A line's category without case and surrounding spaces; null when nothing is left."""
    return F.nullif(F.lower(strip_ws("Category")), F.lit(""))


def margin_subtotals(lines: DataFrame) -> DataFrame:
    """Lines, revenue and margin for every choice of region, category, carrier and month.

    A column that a row adds up over is null and its flag is true; a null under
    a false flag stands for the lines without a value. Lines are first summed up
    in full detail, so only those few sums are repeated for the sixteen levels.
    """
    money = {"Revenue": "LineRevenue", "Margin": "LineMargin"}
    detail = lines.withColumn("CategoryKey", category_key()).groupBy(*DIMENSIONS).agg(
        F.count(F.lit(1)).alias("Lines"), *[F.sum(F.coalesce(c, F.lit(0.0)).cast(EXACT)).alias(name) for name, c in money.items()])
    levels = detail.cube(*DIMENSIONS).agg(
        *[(F.grouping(column) == 1).alias(flag) for column, flag in DIMENSIONS.items()],
        F.sum("Lines").cast("bigint").alias("Lines"), *[F.sum(name).cast("double").alias(name) for name in money],
    )
    return levels.filter("Lines > 0").select(
        *DIMENSIONS, *DIMENSIONS.values(), "Lines", "Revenue", "Margin",
        F.when(F.col("Revenue") != 0, 100.0 * F.col("Margin") / F.col("Revenue")).alias("MarginPct"))


def _one_level(chosen: list[str]) -> str:
    columns = [f"{c if c in chosen else 'NULL'} AS {c}" for c in DIMENSIONS]
    flags = [f"{c not in chosen} AS {flag}" for c, flag in DIMENSIONS.items()]
    groups = f"GROUP BY {', '.join(chosen)}" if chosen else "HAVING COUNT(*) > 0"
    sums = f"COUNT(*) AS Lines, {q.zero_sum('LineRevenue')} AS Revenue, {q.zero_sum('LineMargin')} AS Margin"
    return f"SELECT {', '.join(columns + flags)}, {sums} FROM keyed {groups}"


_LEVELS = [[c for i, c in enumerate(DIMENSIONS) if level >> i & 1] for level in range(16)]

#: Each of the sixteen levels as a query of its own over the lines.
MARGIN_SUBTOTALS_SQL = f"""WITH {CLEAN_LEDGER_CTE},
keyed AS (SELECT * REPLACE (CAST(Region AS VARCHAR) AS Region), NULLIF(lower({q.strip('Category')}), '') AS CategoryKey FROM clean_ledger),
levels AS ({' UNION ALL '.join(map(_one_level, _LEVELS))})
SELECT *, CASE WHEN Revenue <> 0 THEN 100.0 * Margin / Revenue END AS MarginPct FROM levels"""

#: Values that a customer summary keeps, as a power of two. Up to so many customers it is exact; beyond,
#: two categories' common customers are out by about sqrt(common * either / 65536).
SUMMARY_BITS = 16


def customer_summaries(valid_lines: DataFrame) -> DataFrame:
    """One small summary of the customers of each month and category, which others can be united with."""
    keyed = valid_lines.withColumn("CategoryKey", category_key()).filter("CategoryKey is not null")
    return keyed.groupBy("Month", "CategoryKey").agg(F.theta_sketch_agg("CustomerID", SUMMARY_BITS).alias("Customers"))


def category_customer_overlap(summaries: DataFrame) -> DataFrame:
    """Per year and pair of categories: about how many customers bought in each, in either and in both.

    Works from stored customer_summaries alone. Pairs are made of whole
    categories within a year, not of customers.
    """
    year = F.substring("Month", 1, 4).cast("bigint").alias("Year")
    yearly = summaries.groupBy(year, "CategoryKey").agg(F.theta_union_agg("Customers", SUMMARY_BITS).alias("Customers"))
    first = yearly.select("Year", F.col("CategoryKey").alias("CategoryA"), F.col("Customers").alias("_a"))
    second = yearly.select("Year", F.col("CategoryKey").alias("CategoryB"), F.col("Customers").alias("_b"))
    count = F.theta_sketch_estimate
    return first.join(second, "Year").filter("CategoryA < CategoryB").select(
        "Year", "CategoryA", "CategoryB",
        count("_a").cast("double").alias("CustomersA"), count("_b").cast("double").alias("CustomersB"),
        count(F.theta_union("_a", "_b", SUMMARY_BITS)).cast("double").alias("CustomersEither"),
        count(F.theta_intersection("_a", "_b")).cast("double").alias("CustomersBoth"),
    )


#: The exact numbers.
CATEGORY_CUSTOMER_OVERLAP_SQL = f"""WITH {CLEAN_LEDGER_CTE},
buyers AS (SELECT DISTINCT CAST(substr(Month, 1, 4) AS BIGINT) AS Year, lower({q.strip('Category')}) AS CategoryKey, CustomerID
           FROM clean_ledger WHERE NULLIF(lower({q.strip('Category')}), '') IS NOT NULL),
sizes AS (SELECT Year, CategoryKey, COUNT(*) AS n FROM buyers GROUP BY ALL),
common AS (SELECT a.Year, a.CategoryKey AS A, b.CategoryKey AS B, COUNT(*) AS n FROM buyers a JOIN buyers b USING (Year, CustomerID)
           WHERE a.CategoryKey < b.CategoryKey GROUP BY ALL)
SELECT a.Year, a.CategoryKey AS CategoryA, b.CategoryKey AS CategoryB, CAST(a.n AS DOUBLE) AS CustomersA, CAST(b.n AS DOUBLE) AS CustomersB,
       CAST(a.n + b.n - COALESCE(c.n, 0) AS DOUBLE) AS CustomersEither, CAST(COALESCE(c.n, 0) AS DOUBLE) AS CustomersBoth
FROM sizes a JOIN sizes b ON a.Year = b.Year AND a.CategoryKey < b.CategoryKey
LEFT JOIN common c ON c.Year = a.Year AND c.A = a.CategoryKey AND c.B = b.CategoryKey"""
