"""The analytics database: one sales table that points to customers, products and a calendar.

Customers have a row for every version of their profile, and a sale points to
the version that held when it was ordered. Sales whose customer or product is
unknown point to a row that stands for that, so joins never lose any.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profitscope.functions import strip_ws, zero_sum
from profitscope.operators import sqltext as q
from profitscope.operators.cleaning import CLEAN_SKU_CTE
from profitscope.operators.history import LINES_WITH_VERSION_CTE, join_version
from profitscope.sources.sinks import replace_table

UNKNOWN = "unknown"
#: Each table that sales point to, with its key.
KEYS = {"star_customers": "CustomerKey", "star_products": "ProductKey", "star_calendar": "Day"}


def version_key() -> Column:
    return F.concat(F.lit("profile "), "CustomerID", F.lit(" "), F.col("KnownSince").cast("string"))


def with_unknown(table: DataFrame, key: str) -> DataFrame:
    """The table with one more row, which has nothing but its key."""
    unknown = table.sparkSession.range(1).select(F.lit(UNKNOWN).alias(key))
    return table.unionByName(unknown, allowMissingColumns=True)


def customer_table(versions: DataFrame) -> DataFrame:
    """Every profile version with its period of validity, and the unknown customer."""
    return with_unknown(versions.withColumn("CustomerKey", version_key()), "CustomerKey")


def product_table(sku: DataFrame) -> DataFrame:
    """The clean products, and the unknown one."""
    return with_unknown(sku.withColumn("ProductKey", F.concat(F.lit("product "), "ProductID")), "ProductKey")


def calendar_table(lines: DataFrame) -> DataFrame:
    """Every day from the first to the last order."""
    days = lines.agg(F.to_date(F.min("OrderDate")).alias("first"), F.to_date(F.max("OrderDate")).alias("last"))
    return days.select(F.explode(F.sequence("first", "last")).alias("Day")).select(
        "Day", F.date_format("Day", "yyyy-MM").alias("Month"), F.year("Day").alias("Year"), F.quarter("Day").alias("Quarter"), F.dayofweek("Day").alias("DayOfWeek"))


def sales_table(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The clean ledger lines with the keys of their customer version, product and day."""
    keyed = join_version(lines, customers.filter(F.col("CustomerID").isNotNull()))
    return keyed.join(products.select("ProductID", "ProductKey"), "ProductID", "left").select(
        "OrderID", "OrderDate", F.to_date("OrderDate").alias("Day"), F.coalesce("CustomerKey", F.lit(UNKNOWN)).alias("CustomerKey"),
        F.coalesce("ProductKey", F.lit(UNKNOWN)).alias("ProductKey"),
        "Quantity", "LineRevenue", "LineCOGS", "ShippingCost", "PaymentProcessingFee", "LineMargin", "ReturnFlag")


def broken_keys(spark: SparkSession) -> DataFrame:
    """Keys in the written tables that some sale finds more or less than once: (table, key, found)."""
    broken = None
    for table, key in KEYS.items():
        found = spark.table(table).groupBy(key).agg(F.count(F.lit(1)).alias("found"))
        used = spark.table("star_sales").select(key).distinct().join(found, key, "left")
        wrong = used.select(F.lit(table).alias("table"), F.col(key).cast("string").alias("key"), F.coalesce("found", F.lit(0)).alias("found")).filter("found <> 1")
        broken = wrong if broken is None else broken.unionAll(wrong)
    return broken


def build_star_schema(spark: SparkSession, lines: DataFrame, versions: DataFrame, sku: DataFrame, out: str) -> None:
    """Write the four tables under ``out``, a new folder, and point the catalog to them in place of earlier ones.

    Raises ValueError when a sale would not find exactly one row in each table.
    """
    around = {"star_customers": customer_table(versions), "star_products": product_table(sku), "star_calendar": calendar_table(lines)}
    for name, table in around.items():
        replace_table(table, name, f"{out}/{name}")
    replace_table(sales_table(lines, spark.table("star_customers"), spark.table("star_products")), "star_sales", f"{out}/star_sales")
    wrong = broken_keys(spark).limit(5).collect()
    if wrong:
        raise ValueError(f"sales without exactly one row for their key, for example {wrong}")


def monthly_sales(spark: SparkSession) -> DataFrame:
    """Sales per month, loyalty tier and product category, from the written tables alone."""
    sales = spark.table("star_sales")
    for table, key in KEYS.items():
        wanted = {"star_customers": ["LoyaltyTier"], "star_products": ["Category"], "star_calendar": ["Month"]}[table]
        sales = sales.join(spark.table(table).select(key, *wanted), key)

    def named(c: Column) -> Column:
        return F.coalesce(F.nullif(c, F.lit("")), F.lit("Unknown"))

    return sales.groupBy("Month", named(F.col("LoyaltyTier")).alias("LoyaltyTier"), named(F.lower(strip_ws("Category"))).alias("ProductCategory")).agg(
        F.count(F.lit(1)).alias("Lines"), F.coalesce(F.sum("Quantity"), F.lit(0)).alias("Units"),
        zero_sum("LineRevenue").alias("Revenue"), zero_sum("LineMargin").alias("Margin"))


MONTHLY_SALES_SQL = f"""WITH {LINES_WITH_VERSION_CTE},{CLEAN_SKU_CTE}
SELECT l.Month, COALESCE(NULLIF(v.LoyaltyTier, ''), 'Unknown') AS LoyaltyTier,
       COALESCE(NULLIF(lower({q.strip('s.Category')}), ''), 'Unknown') AS ProductCategory,
       COUNT(*) AS Lines, CAST(COALESCE(SUM(l.Quantity), 0) AS BIGINT) AS Units, {q.zero_sum('l.LineRevenue')} AS Revenue, {q.zero_sum('l.LineMargin')} AS Margin
FROM line_versions l LEFT JOIN profile_versions v ON l.CustomerID = v.CustomerID AND l.KnownSince = v.KnownSince
LEFT JOIN clean_sku s ON s.ProductID = l.ProductID GROUP BY ALL"""
