"""How customers order: shopping trips, returning for a second purchase, and the work that orders make."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profitscope.functions.numeric import EXACT
from profitscope.operators import sqltext as q
from profitscope.operators.cleaning import CLEAN_LEDGER_CTE, CLEAN_PROFILES_CTE, CLEAN_SKU_CTE

#: Longest pause within a trip.
PAUSE_HOURS = 24


def shopping_trips(lines: DataFrame, pause_hours: int = PAUSE_HOURS) -> DataFrame:
    """Each customer's runs of lines that follow one another within ``pause_hours``.

    Time is cut into stretches as long as the pause. All that a customer buys
    within one stretch belongs together, so it is summed up first, and runs are
    made of these sums. However much a customer buys, the run-finding step sees
    one row per stretch.
    """
    seconds = pause_hours * 3600
    since = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("OrderDate"))
    orders = lines.groupBy("CustomerID", F.floor(since / seconds).alias("_stretch"), "OrderID").agg(
        F.min("OrderDate").alias("_first"), F.max("OrderDate").alias("_last"), F.count(F.lit(1)).alias("_lines"),
        *[F.sum(F.coalesce(c, F.lit(0.0)).cast(EXACT)).alias(f"_{c}") for c in ("LineRevenue", "ShippingCost")])
    in_order = Window.partitionBy("CustomerID").orderBy("_stretch")
    stretches = orders.groupBy("CustomerID", "_stretch").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    pause = F.timestamp_diff("SECOND", F.lag("_last").over(in_order), F.col("_first"))
    trips = stretches.withColumn("_opens", F.coalesce(pause > seconds, F.lit(True)).cast("int")).select(
        "CustomerID", "_stretch", F.sum("_opens").over(in_order).alias("_trip"))
    return orders.join(trips, ["CustomerID", "_stretch"]).groupBy("CustomerID", "_trip").agg(
        F.min("_first").alias("TripStart"), F.max("_last").alias("TripEnd"),
        F.count_distinct("OrderID").alias("Orders"), F.sum("_lines").cast("bigint").alias("Lines"),
        F.sum("_LineRevenue").cast("double").alias("Revenue"), F.sum("_ShippingCost").cast("double").alias("Shipping"),
    ).drop("_trip")


SHOPPING_TRIPS_SQL = f"""WITH {CLEAN_LEDGER_CTE},
paused AS (SELECT *, COALESCE(OrderDate > lag(OrderDate) OVER w + INTERVAL {PAUSE_HOURS} HOUR, TRUE) AS opens
           FROM clean_ledger WINDOW w AS (PARTITION BY CustomerID ORDER BY OrderDate)),
trips AS (SELECT *, SUM(opens::INT) OVER (PARTITION BY CustomerID ORDER BY OrderDate RANGE UNBOUNDED PRECEDING) AS trip FROM paused)
SELECT CustomerID, MIN(OrderDate) AS TripStart, MAX(OrderDate) AS TripEnd, COUNT(DISTINCT OrderID) AS Orders, COUNT(*) AS Lines,
       {q.zero_sum('LineRevenue')} AS Revenue, {q.zero_sum('ShippingCost')} AS Shipping
FROM trips GROUP BY CustomerID, trip"""


def repeat_purchase_curve(valid_lines: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per acquisition channel: the share of customers who came back within so many days.

    Customers who have not come back yet count as waiting for as long as they
    could be observed, up to the newest order day (a Kaplan-Meier estimate).
    """
    days = valid_lines.select("CustomerID", F.to_date("OrderDate").alias("_day")).distinct()
    newest = F.broadcast(valid_lines.agg(F.max(F.to_date("OrderDate")).alias("_newest")))
    nth = F.row_number().over(Window.partitionBy("CustomerID").orderBy("_day"))
    waits = days.withColumn("_nth", nth).filter("_nth <= 2").groupBy("CustomerID").agg(
        F.min("_day").alias("_first"), F.max(F.when(F.col("_nth") == 2, F.col("_day"))).alias("_second")
    ).crossJoin(newest).select(
        "CustomerID", F.col("_second").isNotNull().alias("_back"), F.date_diff(F.coalesce("_second", "_newest"), "_first").cast("bigint").alias("DaysLater"))
    channels = profiles.filter("AcqChannel is not null").select("CustomerID", "AcqChannel")
    counted = waits.join(channels, "CustomerID").groupBy("AcqChannel", "DaysLater").agg(
        F.count(F.lit(1)).alias("_all"), F.count_if("_back").alias("Returned"))
    # From here on a channel has at most one row per day of the ledger.
    later, so_far = Window.partitionBy("AcqChannel").orderBy(F.desc("DaysLater")), Window.partitionBy("AcqChannel").orderBy("DaysLater")
    at_risk = counted.withColumn("AtRisk", F.sum("_all").over(later)).filter("Returned > 0")
    return at_risk.select(
        "AcqChannel", "DaysLater", "AtRisk", "Returned",
        (1 - F.product(1 - F.col("Returned") / F.col("AtRisk")).over(so_far)).alias("ShareReturned"))


REPEAT_PURCHASE_CURVE_SQL = f"""WITH {CLEAN_LEDGER_CTE},{CLEAN_PROFILES_CTE},
days AS (SELECT DISTINCT CustomerID, CAST(OrderDate AS DATE) AS day FROM clean_ledger),
firsts AS (SELECT CustomerID, list_sort(list(day)) AS days FROM days GROUP BY CustomerID),
waits AS (SELECT p.AcqChannel, len(days) > 1 AS back, COALESCE(days[2], (SELECT MAX(day) FROM days)) - days[1] AS wait
          FROM firsts JOIN clean_profiles p USING (CustomerID) WHERE p.AcqChannel IS NOT NULL),
ends AS (SELECT AcqChannel, wait AS DaysLater, COUNT(*) AS Returned FROM waits WHERE back GROUP BY ALL),
risk AS (SELECT e.AcqChannel, e.DaysLater, COUNT(*) AS AtRisk, ANY_VALUE(e.Returned) AS Returned
         FROM ends e JOIN waits w ON w.AcqChannel = e.AcqChannel AND w.wait >= e.DaysLater GROUP BY ALL)
SELECT r.AcqChannel, r.DaysLater, r.AtRisk, r.Returned,
       1 - (SELECT product(1 - s.Returned / s.AtRisk) FROM risk s WHERE s.AcqChannel = r.AcqChannel AND s.DaysLater <= r.DaysLater) AS ShareReturned
FROM risk r"""

#: Units in one order beyond which a supervisor has to stamp it.
UNSTAMPED_UNITS = 3
#: Feet walked for any order, and on top of that to the station for eco-friendly products.
ORDER_FEET, GREEN_FEET = 300, 400


def picking_burden(lines: DataFrame, sku: DataFrame) -> DataFrame:
    """Per month: orders that need a stamp or a walk to the eco-friendly station, and the feet walked."""
    green = sku.filter("EcoFriendly").select("ProductID", F.lit(True).alias("_green")).distinct()
    orders = lines.join(green, "ProductID", "left").groupBy("OrderID").agg(
        F.min("Month").alias("Month"), F.sum(F.coalesce("Quantity", F.lit(0))).alias("_units"),
        F.coalesce(F.bool_or("_green"), F.lit(False)).alias("_green"), F.bool_or(F.col("_green").isNull()).alias("_other"))
    counts = orders.groupBy("Month").agg(
        F.count(F.lit(1)).alias("Orders"), F.count_if(F.col("_units") > UNSTAMPED_UNITS).alias("StampOrders"),
        F.count_if("_green").alias("GreenOrders"), F.count_if(F.col("_green") & F.col("_other")).alias("MixedOrders"))
    return counts.withColumn("WalkFeet", F.col("Orders") * ORDER_FEET + F.col("GreenOrders") * GREEN_FEET)


PICKING_BURDEN_SQL = f"""WITH {CLEAN_LEDGER_CTE},{CLEAN_SKU_CTE},
kinds AS (SELECT l.*, l.ProductID IS NOT NULL AND l.ProductID IN (SELECT ProductID FROM clean_sku WHERE EcoFriendly) AS green FROM clean_ledger l),
orders AS (SELECT OrderID, MIN(Month) AS Month, SUM(COALESCE(Quantity, 0)) AS units, bool_or(green) AS green, bool_or(NOT green) AS other
           FROM kinds GROUP BY OrderID)
SELECT Month, COUNT(*) AS Orders, COUNT(*) FILTER (WHERE units > {UNSTAMPED_UNITS}) AS StampOrders, COUNT(*) FILTER (WHERE green) AS GreenOrders,
       COUNT(*) FILTER (WHERE green AND other) AS MixedOrders, COUNT(*) * {ORDER_FEET} + COUNT(*) FILTER (WHERE green) * {GREEN_FEET} AS WalkFeet
FROM orders GROUP BY Month"""
