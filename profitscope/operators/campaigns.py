"""Reports that marketing plans campaigns with: product bundles against dead
stock, the time until advertising pays back, and silent repeat customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profitscope.functions import exact_avg, zero_sum
from profitscope.functions.numeric import EXACT
from profitscope.operators import sqltext as q
from profitscope.operators.cleaning import CLEAN_LEDGER_CTE, CLEAN_MARKETING_CTE, CLEAN_PROFILES_CTE, CLEAN_SKU_CTE
from profitscope.operators.customers import BEHAVIOR_ENRICHED_CTE


def bundle_candidates(lines: DataFrame, sku: DataFrame) -> DataFrame:
    """Dead-stock products and the live products bought in the same orders.

    Lift tells how much more often the two meet in an order than chance would
    have it. Lines are first summed up per order and product, and pairs are
    formed only inside an order, which has few products.
    """
    sold = lines.filter(F.col("ProductID").isNotNull())
    items = sold.groupBy("OrderID", "ProductID").agg(zero_sum("LineMargin").alias("_margin"))
    stocked = items.join(sku.select("ProductID", "IsDeadStock").distinct(), "ProductID")
    dead = stocked.filter("IsDeadStock").select("OrderID", F.col("ProductID").alias("DeadStockProductID"), F.col("_margin").alias("_dead_margin"))
    partners = stocked.filter("NOT IsDeadStock").select("OrderID", F.col("ProductID").alias("PartnerProductID"), "_margin")
    pairs = dead.join(partners, "OrderID").groupBy("DeadStockProductID", "PartnerProductID").agg(
        F.count(F.lit(1)).alias("OrdersTogether"), exact_avg(F.col("_dead_margin") + F.col("_margin")).alias("AvgBundleMargin"))
    orders = items.groupBy("ProductID").agg(F.count(F.lit(1)).alias("_orders"))
    every_order = F.broadcast(sold.agg(F.count_distinct("OrderID").alias("_all")))
    counted = (
        pairs.join(orders.select(F.col("ProductID").alias("DeadStockProductID"), F.col("_orders").alias("DeadStockOrders")), "DeadStockProductID")
        .join(orders.select(F.col("ProductID").alias("PartnerProductID"), F.col("_orders").alias("PartnerOrders")), "PartnerProductID")
        .crossJoin(every_order)
    )
    chance = F.col("DeadStockOrders").cast("double") * F.col("PartnerOrders")
    return counted.select(
        "DeadStockProductID", "PartnerProductID", "OrdersTogether", "DeadStockOrders", "PartnerOrders",
        (F.col("OrdersTogether").cast("double") * F.col("_all") / chance).alias("Lift"), "AvgBundleMargin",
    )


BUNDLE_CANDIDATES_SQL = f"""WITH {CLEAN_LEDGER_CTE},{CLEAN_SKU_CTE},
items AS (SELECT OrderID, ProductID, {q.zero_sum('LineMargin')} AS margin FROM clean_ledger
          WHERE ProductID IS NOT NULL GROUP BY OrderID, ProductID),
orders AS (SELECT ProductID, COUNT(*) AS n FROM items GROUP BY ProductID),
flags AS (SELECT DISTINCT ProductID, IsDeadStock FROM clean_sku),
pairs AS (
  SELECT d.ProductID AS DeadStockProductID, p.ProductID AS PartnerProductID, COUNT(*) AS OrdersTogether,
         {q.exact_avg('d.margin + p.margin')} AS AvgBundleMargin
  FROM items d JOIN flags fd ON fd.ProductID = d.ProductID AND fd.IsDeadStock
  JOIN items p ON p.OrderID = d.OrderID JOIN flags fp ON fp.ProductID = p.ProductID AND NOT fp.IsDeadStock
  GROUP BY ALL)
SELECT DeadStockProductID, PartnerProductID, OrdersTogether, a.n AS DeadStockOrders, b.n AS PartnerOrders,
       CAST(OrdersTogether AS DOUBLE) * (SELECT COUNT(DISTINCT OrderID) FROM items) / (CAST(a.n AS DOUBLE) * b.n) AS Lift,
       AvgBundleMargin
FROM pairs JOIN orders a ON a.ProductID = DeadStockProductID JOIN orders b ON b.ProductID = PartnerProductID"""


def _months(month: str) -> F.Column:
    return F.substring(month, 1, 4).cast("bigint") * 12 + F.substring(month, 6, 2).cast("bigint")


def cac_payback(marketing: DataFrame, lines: DataFrame, profiles: DataFrame) -> DataFrame:
    """Months until the customers won in a month and channel had earned back its advertising.

    ``profiles`` gives each CustomerID_Normalized its AcquisitionChannel. Lines
    are summed up per customer and month first; everything after that grows with
    customers, then with pairs of months.
    """
    monthly = lines.groupBy("CustomerID", "Month").agg(F.sum(F.coalesce("LineMargin", F.lit(0.0)).cast(EXACT)).alias("_margin"))
    customers = monthly.withColumn("_first", F.min("Month").over(Window.partitionBy("CustomerID")))
    channels = profiles.select(F.col("CustomerID_Normalized").alias("CustomerID"), F.col("AcquisitionChannel").alias("Channel"))
    earned = customers.join(channels, "CustomerID").groupBy("_first", "Channel", "Month").agg(
        F.sum("_margin").alias("_margin"), F.count_if(F.col("Month") == F.col("_first")).alias("_new"))
    to_date = earned.select(
        F.col("_first").alias("Month"), "Channel", "_new", (_months("Month") - _months("_first")).alias("_later"),
        F.sum("_margin").over(Window.partitionBy("_first", "Channel").orderBy("Month")).cast("double").alias("_to_date"),
    )
    return marketing.join(to_date, ["Month", "Channel"], "left").groupBy("Month", "Channel", "Spend").agg(
        F.coalesce(F.sum("_new"), F.lit(0)).cast("bigint").alias("NewCustomers"),
        F.coalesce(F.max_by("_to_date", "_later"), F.lit(0.0)).alias("MarginToDate"),
        F.min(F.when(F.col("_to_date") >= F.col("Spend"), F.col("_later"))).alias("PaybackMonths"),
    )


CAC_PAYBACK_SQL = f"""WITH {BEHAVIOR_ENRICHED_CTE},{CLEAN_MARKETING_CTE},
ledger_clean AS (
  SELECT {q.customer_id('CustomerID')} AS CustomerID, strftime({q.order_time('OrderDate')}, '%Y-%m') AS Month,
         COALESCE(Quantity * SellingPrice - Quantity * CostPrice - ShippingCost - PaymentProcessingFee, 0.0) AS margin
  FROM ledger_distinct WHERE {q.customer_id('CustomerID')} IS NOT NULL AND {q.order_time('OrderDate')} IS NOT NULL),
earned AS (
  SELECT b.CohortMonth, b.AcquisitionChannel AS Channel, l.Month, SUM(CAST(l.margin AS DECIMAL(38,10))) AS margin
  FROM ledger_clean l JOIN behavior_enriched b ON b.CustomerID_Normalized = l.CustomerID GROUP BY ALL),
to_date AS (
  SELECT CohortMonth, Channel, {q.month_index('Month')} - {q.month_index('CohortMonth')} AS later,
         CAST(SUM(margin) OVER (PARTITION BY CohortMonth, Channel ORDER BY Month) AS DOUBLE) AS margin FROM earned),
won AS (SELECT CohortMonth, AcquisitionChannel AS Channel, COUNT(*) AS n FROM behavior_enriched GROUP BY ALL)
SELECT m.Month, m.Channel, m.Spend, COALESCE(ANY_VALUE(w.n), 0) AS NewCustomers,
       COALESCE(arg_max(t.margin, t.later), 0.0) AS MarginToDate,
       MIN(t.later) FILTER (WHERE t.margin >= m.Spend) AS PaybackMonths
FROM clean_marketing m LEFT JOIN to_date t ON t.CohortMonth = m.Month AND t.Channel = m.Channel
LEFT JOIN won w ON w.CohortMonth = m.Month AND w.Channel = m.Channel
GROUP BY m.Month, m.Channel, m.Spend"""


def winback_targets(lines: DataFrame, profiles: DataFrame) -> DataFrame:
    """Repeat customers who have been silent for longer than between any two of their orders.

    Gaps are taken between different order days, so a customer has at most one
    row per calendar day there, however many lines they buy.
    """
    days = lines.select("CustomerID", F.to_date("OrderDate").alias("_day")).distinct()
    before = F.lag("_day").over(Window.partitionBy("CustomerID").orderBy("_day"))
    gaps = days.withColumn("_gap", F.date_diff("_day", before)).groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("OrderDays"), F.max("_gap").cast("bigint").alias("LongestGapDays"), F.max("_day").alias("_last"))
    newest = F.broadcast(lines.agg(F.max(F.to_date("OrderDate")).alias("_newest")))
    silent = gaps.crossJoin(newest).withColumn("SilentDays", F.date_diff("_newest", "_last").cast("bigint")).filter(
        F.col("SilentDays") > F.col("LongestGapDays"))
    bought = lines.groupBy("CustomerID").agg(F.count_distinct("OrderID").alias("Orders"), zero_sum("LineRevenue").alias("Revenue"))
    return silent.join(bought, "CustomerID").join(profiles, "CustomerID").select(
        "CustomerID", "OrderDays", "Orders", "Revenue", "LongestGapDays", "SilentDays", "AcqChannel", "LoyaltyTier", "ProjectedLTV")


WINBACK_TARGETS_SQL = f"""WITH {CLEAN_LEDGER_CTE},{CLEAN_PROFILES_CTE},
days AS (SELECT DISTINCT CustomerID, CAST(OrderDate AS DATE) AS day FROM clean_ledger),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY CustomerID ORDER BY day) AS gap FROM days),
silent AS (
  SELECT CustomerID, COUNT(*) AS OrderDays, MAX(gap) AS LongestGapDays,
         (SELECT MAX(day) FROM days) - MAX(day) AS SilentDays
  FROM gaps GROUP BY CustomerID HAVING COUNT(*) > 1),
bought AS (SELECT CustomerID, COUNT(DISTINCT OrderID) AS Orders, {q.zero_sum('LineRevenue')} AS Revenue
           FROM clean_ledger GROUP BY CustomerID)
SELECT CustomerID, OrderDays, Orders, Revenue, LongestGapDays, SilentDays, AcqChannel, LoyaltyTier, ProjectedLTV
FROM silent JOIN bought USING (CustomerID) JOIN clean_profiles USING (CustomerID)
WHERE SilentDays > LongestGapDays"""
