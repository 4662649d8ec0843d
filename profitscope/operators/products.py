"""Product reports: SKU performance, storage fees, contribution, dead stock and
exact bottom-k / bottom-fraction selection.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profitscope.functions import exact_avg, parse_decimal, round_half_even, zero_sum
from profitscope.operators import sqltext as q
from profitscope.operators.cleaning import CLEAN_LEDGER_CTE, CLEAN_SKU_CTE, dead_stock_flag
from profitscope.operators.finance import STORAGE_FEES_CTE

RETURN_LOSS_SHARE = 0.30


def sku_performance(lines: DataFrame, sku: DataFrame) -> DataFrame:
    """Per product and ledger category: revenue, units, margin, price, returns, orders, SKU attributes.

    Lines are aggregated first and the SKU attributes (constant per product)
    joined to the much smaller aggregate, instead of joining every line.
    """
    agg = (
        lines.filter(F.col("Category").isNotNull())
        .groupBy("ProductID", "Category")
        .agg(
            zero_sum("LineRevenue").alias("TotalRevenue"),
            F.coalesce(F.sum("Quantity"), F.lit(0)).alias("TotalUnitsSold"),
            zero_sum("LineMargin").alias("TotalLineMargin"),
            exact_avg("SellingPrice").alias("AvgSellingPrice"),
            F.coalesce(F.sum("ReturnFlag"), F.lit(0)).alias("ReturnedOrders"),
            F.count_distinct("OrderID").alias("TotalOrders"),
        )
    )
    attrs = sku.select("ProductID", "GrossMarginPct", "ReturnRate", "StorageCostPerUnit",
                       "InventoryCostBurden", "IsDeadStock")
    out = agg.join(attrs, "ProductID", "left")
    return out.select(
        "ProductID", "Category",
        round_half_even("TotalRevenue", 2).alias("TotalRevenue"),
        "TotalUnitsSold",
        round_half_even("TotalLineMargin", 2).alias("TotalLineMargin"),
        round_half_even("AvgSellingPrice", 2).alias("AvgSellingPrice"),
        "ReturnedOrders", "TotalOrders",
        "GrossMarginPct", "ReturnRate", "StorageCostPerUnit", "InventoryCostBurden", "IsDeadStock",
    )


def negative_margin_skus(performance: DataFrame) -> DataFrame:
    """Product groups whose rounded total line margin is negative."""
    return performance.filter(F.col("TotalLineMargin") < 0).select(
        "ProductID", "Category", "TotalRevenue", "TotalLineMargin", "IsDeadStock"
    )


# --------------------------------------------------------------------------- storage fees


def eco_handling_type(eco_text: Column) -> Column:
    """``Eco-Friendly`` when the flag text lower-cased is true, 1 or yes; else ``Standard``."""
    return F.when(F.coalesce(F.lower(eco_text).isin("true", "1", "yes"), F.lit(False)),
                  F.lit("Eco-Friendly")).otherwise(F.lit("Standard"))


def rate_card_fees(storage_rates: DataFrame) -> DataFrame:
    """One fee per (Category, Handling_Type): identical rows once, the largest fee on conflict."""
    return storage_rates.groupBy("Category", "Handling_Type").agg(
        F.max("Monthly_Storage_Fee_Per_Unit").alias("_card_fee")
    )


def applied_storage_fees(sku_summary: DataFrame, storage_rates: DataFrame) -> DataFrame:
    """Every raw SKU row with its handling type and applied storage fee per unit.

    The fee is the rate card's for the exact category and handling type, else
    the SKU's own fee, else 0. The rate card is a lookup of a few rows per
    category and handling type; adaptive execution broadcasts it at runtime.
    """
    rows = sku_summary.withColumn("Handling_Type", eco_handling_type(F.col("EcoFriendly")))
    joined = rows.join(rate_card_fees(storage_rates), ["Category", "Handling_Type"], "left")
    return joined.withColumns(
        {
            "AppliedStorageFeePerUnit": F.coalesce(
                F.col("_card_fee"), parse_decimal("StorageCostPerUnit"), F.lit(0.0)
            ),
            "_units": F.coalesce(parse_decimal("TotalUnitsSold"), F.lit(0.0)),
        }
    ).drop("_card_fee")


def sku_contribution(fees: DataFrame, return_loss_share: float = RETURN_LOSS_SHARE) -> DataFrame:
    """Per SKU row: gross margin value, storage burden, return loss and contribution proxy.

    Unparseable revenue, margin, return rate and units count as 0. The
    storage burden charges one month of the applied fee per unit sold.
    """
    revenue = F.coalesce(parse_decimal("TotalRevenue"), F.lit(0.0))
    margin = F.coalesce(parse_decimal("GrossMarginPct"), F.lit(0.0))
    return_rate = F.coalesce(parse_decimal("ReturnRate"), F.lit(0.0))
    gmv = revenue * margin
    burden = F.col("_units") * F.col("AppliedStorageFeePerUnit")
    loss = revenue * return_rate * F.lit(return_loss_share)
    return fees.select(
        "ProductID", "Category", "Handling_Type", "AppliedStorageFeePerUnit",
        gmv.alias("GrossMarginValue"),
        burden.alias("StorageBurden"),
        loss.alias("ReturnLossProxy"),
        (gmv - burden - loss).alias("ContributionProxy"),
        return_rate.alias("ReturnRate"),
    )


def bottom_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The ``k`` first rows by ``order`` with their rank 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge
    of k rows per partition, so only k rows ever meet in one task.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def bottom_fraction(df: DataFrame, order: list[str], share: float, partitions: int) -> DataFrame:
    """Exactly the first ``ceil(share × n)`` rows by ``order``, for any partition layout.

    ``order`` starts with a number. About ``partitions`` borders between equal
    parts of its values are found once; a row's part then depends on its value
    alone. Counting the parts shows in which one the cut falls, and only the
    rows of that part are ranked. Nulls come first. Rows tied on every order
    column are interchangeable.
    """
    shares = [i / partitions for i in range(1, partitions)]
    borders = sorted(set(df.approxQuantile(order[0], shares, 0.25 / partitions))) if shares else []
    passed = F.filter(F.array(*map(F.lit, borders)).cast("array<double>"), lambda border: F.col(order[0]) > border)
    parted = df.withColumn("_part", F.size(passed))
    counts = sorted((row["_part"], row["count"]) for row in parted.groupBy("_part").count().collect())
    wanted, cut = math.ceil(share * sum(n for _, n in counts)), -1
    for cut, held in counts:
        if held >= wanted:
            break
        wanted -= held
    ranked = parted.filter(F.col("_part") == cut).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    whole = parted.filter(F.col("_part") < cut)
    return whole.unionByName(ranked.filter(F.col("_rank") <= wanted).drop("_rank")).drop("_part")


def bottom_fifth_size(n: int, share: float = 0.2) -> int:
    return math.ceil(share * n)


def dead_stock_skus(sku: DataFrame) -> DataFrame:
    """SKUs flagged as dead stock with their inventory cost burden."""
    return sku.filter("IsDeadStock").select(
        "ProductID", "Category", "AverageDaysInInventory", "GrossMarginPct", "InventoryCostBurden"
    )


SWEEP_DAYS = [30, 45, 60, 90, 120]
SWEEP_MARGINS = [0.2, 0.3, 0.4, 0.5, 0.6]


def dead_stock_threshold_sweep(sku: DataFrame, days: list[int] | None = None,
                               margins: list[float] | None = None) -> DataFrame:
    """Flagged SKUs and burden for every (min days, max margin) grid point in one pass.

    Each grid point is a conditional aggregate over the same scan; the wide
    result is unpivoted into one row per point.
    """
    days = days or SWEEP_DAYS
    margins = margins or SWEEP_MARGINS
    aggs, points = [], []
    for d in days:
        for m in margins:
            flag = dead_stock_flag(F.col("AverageDaysInInventory"), F.col("GrossMarginPct"), d, m)
            tag = f"{d}_{str(m).replace('.', 'p')}"
            aggs += [F.count_if(flag).alias(f"n_{tag}"),
                     zero_sum(F.when(flag, F.col("InventoryCostBurden"))).alias(f"b_{tag}")]
            points.append((d, m, tag))
    wide = sku.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(d).cast("bigint").alias("MinDays"), F.lit(m).cast("double").alias("MaxMargin"),
                 F.col(f"n_{t}").cast("bigint").alias("FlaggedSkus"), F.col(f"b_{t}").alias("FlaggedBurden"))
        for d, m, t in points
    ])
    return wide.select(F.inline(rows))


def high_return_skus(sku: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` SKUs with the highest return rate, ties in product order."""
    order = [F.desc("ReturnRate"), F.asc("ProductID")]
    top = bottom_k(sku.filter(F.col("ReturnRate").isNotNull()), k, order)
    return top.select("rank", "ProductID", "Category", "ReturnRate", "TotalRevenue")


def top_category_by_revenue(sku: DataFrame) -> DataFrame:
    """The SKU-summary category with the largest revenue (ties to the smaller name)."""
    agg = sku.filter(F.col("Category").isNotNull()).groupBy("Category").agg(
        zero_sum("TotalRevenue").alias("CategoryRevenue"), F.count(F.lit(1)).alias("Skus")
    )
    return agg.orderBy(F.desc("CategoryRevenue"), "Category").limit(1).select("Category", "CategoryRevenue", "Skus")


# --------------------------------------------------------------------------- reference SQL


SKU_PERFORMANCE_CTE = f"""{CLEAN_LEDGER_CTE},{CLEAN_SKU_CTE},
perf_agg AS (
  SELECT ProductID, Category, {q.zero_sum('LineRevenue')} AS rev, CAST(COALESCE(SUM(Quantity), 0) AS BIGINT) AS units,
         {q.zero_sum('LineMargin')} AS margin, {q.exact_avg('SellingPrice')} AS price,
         CAST(COALESCE(SUM(ReturnFlag), 0) AS BIGINT) AS returned, COUNT(DISTINCT OrderID) AS orders
  FROM clean_ledger WHERE Category IS NOT NULL GROUP BY ProductID, Category),
sku_performance AS (
  SELECT a.ProductID, a.Category, {q.round_even('a.rev', 2)} AS TotalRevenue, a.units AS TotalUnitsSold,
         {q.round_even('a.margin', 2)} AS TotalLineMargin, {q.round_even('a.price', 2)} AS AvgSellingPrice,
         a.returned AS ReturnedOrders, a.orders AS TotalOrders, s.GrossMarginPct, s.ReturnRate,
         s.StorageCostPerUnit, s.InventoryCostBurden, s.IsDeadStock
  FROM perf_agg a LEFT JOIN clean_sku s ON a.ProductID = s.ProductID)"""

SKU_PERFORMANCE_SQL = f"WITH {SKU_PERFORMANCE_CTE} SELECT * FROM sku_performance"

NEGATIVE_MARGIN_SKUS_SQL = f"""WITH {SKU_PERFORMANCE_CTE}
SELECT ProductID, Category, TotalRevenue, TotalLineMargin, IsDeadStock FROM sku_performance WHERE TotalLineMargin < 0"""

SKU_CONTRIBUTION_ONLY_CTE = f"""
contrib_base AS (
  SELECT ProductID, Category, Handling_Type, AppliedStorageFeePerUnit, units,
         COALESCE({q.parse_decimal('TotalRevenue')}, 0.0) AS rev,
         COALESCE({q.parse_decimal('GrossMarginPct')}, 0.0) AS gm,
         COALESCE({q.parse_decimal('ReturnRate')}, 0.0) AS rr
  FROM sku_fees),
sku_contribution AS (
  SELECT ProductID, Category, Handling_Type, AppliedStorageFeePerUnit, rev * gm AS GrossMarginValue,
         units * AppliedStorageFeePerUnit AS StorageBurden, rev * rr * {RETURN_LOSS_SHARE} AS ReturnLossProxy,
         rev * gm - units * AppliedStorageFeePerUnit - rev * rr * {RETURN_LOSS_SHARE} AS ContributionProxy,
         rr AS ReturnRate
  FROM contrib_base),
bottom_fifth AS (
  SELECT * FROM (SELECT *, row_number() OVER (ORDER BY ContributionProxy, ProductID) AS rk FROM sku_contribution)
  WHERE rk <= ceil(0.2 * (SELECT COUNT(*) FROM sku_contribution)))"""

SKU_CONTRIBUTION_CTE = f"{STORAGE_FEES_CTE},{SKU_CONTRIBUTION_ONLY_CTE}"

SKU_CONTRIBUTION_SQL = f"WITH {SKU_CONTRIBUTION_CTE} SELECT * FROM sku_contribution"

BOTTOM_CONTRIBUTION_SKUS_SQL = f"""WITH {SKU_CONTRIBUTION_CTE}
SELECT CAST(row_number() OVER (ORDER BY ContributionProxy, ProductID) AS INTEGER) AS rank, ProductID, Category,
       ContributionProxy, ReturnRate, StorageBurden
FROM sku_contribution ORDER BY ContributionProxy, ProductID LIMIT 10"""

BOTTOM_FIFTH_SKUS_SQL = f"""WITH {SKU_CONTRIBUTION_CTE}
SELECT ProductID, Category, ContributionProxy, StorageBurden, ReturnLossProxy FROM bottom_fifth"""

DEAD_STOCK_SKUS_SQL = f"""WITH {CLEAN_SKU_CTE}
SELECT ProductID, Category, AverageDaysInInventory, GrossMarginPct, InventoryCostBurden FROM clean_sku WHERE IsDeadStock"""

HIGH_RETURN_SKUS_SQL = f"""WITH {CLEAN_SKU_CTE}
SELECT CAST(row_number() OVER (ORDER BY ReturnRate DESC, ProductID) AS INTEGER) AS rank, ProductID, Category,
       ReturnRate, TotalRevenue
FROM clean_sku WHERE ReturnRate IS NOT NULL ORDER BY ReturnRate DESC, ProductID LIMIT 5"""

TOP_CATEGORY_BY_REVENUE_SQL = f"""WITH {CLEAN_SKU_CTE}
SELECT Category, {q.zero_sum('TotalRevenue')} AS CategoryRevenue, COUNT(*) AS Skus
FROM clean_sku WHERE Category IS NOT NULL GROUP BY Category ORDER BY CategoryRevenue DESC, Category LIMIT 1"""

DEAD_STOCK_THRESHOLD_SWEEP_SQL = f"""WITH {CLEAN_SKU_CTE},
grid AS (SELECT CAST(d AS BIGINT) AS MinDays, CAST(m AS DOUBLE) AS MaxMargin
         FROM (VALUES {", ".join(f"({d})" for d in SWEEP_DAYS)}) t(d),
              (VALUES {", ".join(f"({m})" for m in SWEEP_MARGINS)}) u(m))
SELECT g.MinDays, g.MaxMargin,
       COUNT(s.ProductID) AS FlaggedSkus, {q.zero_sum('s.InventoryCostBurden')} AS FlaggedBurden
FROM grid g LEFT JOIN clean_sku s
  ON s.AverageDaysInInventory > g.MinDays AND s.GrossMarginPct < g.MaxMargin
GROUP BY g.MinDays, g.MaxMargin"""
