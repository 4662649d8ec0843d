"""Sales of single products over time: unusual weeks, and forecasts of the coming month.

Both lay a product's sales out as one array without gaps, a number per week or
month, so a product is one row however often it sold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitscope.operators.cleaning import CLEAN_LEDGER_CTE

#: Weeks that a week is compared with, and how many times their spread it must be off.
WEEKS_BEFORE, UNUSUAL = 26, 5


def _median(values: Column, count: int) -> Column:
    """The median of an array of ``count`` numbers, an even number."""
    ordered = F.sort_array(values)
    return (ordered[count // 2 - 1] + ordered[count // 2]) / 2.0


def unusual_sales_weeks(valid_lines: DataFrame, weeks: int = WEEKS_BEFORE, times: int = UNUSUAL) -> DataFrame:
    """Weeks in which a product had far more or fewer orders than in the ``weeks`` just before.

    Far means more than ``times`` the median distance of those weeks from their
    median. Products that seldom sell have a spread of 0 and give none.
    """
    dated = valid_lines.filter("ProductID is not null").select("ProductID", "OrderID", F.date_trunc("week", "OrderDate").cast("date").alias("_week"))
    sold = dated.groupBy("ProductID", "_week").agg(F.count_distinct("OrderID").alias("_orders"))
    newest = F.broadcast(dated.agg(F.max("_week").alias("_newest")))
    series = sold.groupBy("ProductID").agg(
        F.min("_week").alias("_first"), F.map_from_entries(F.collect_list(F.struct("_week", "_orders"))).alias("_sold")
    ).crossJoin(newest).select("ProductID", "_first", F.transform(
        F.sequence("_first", "_newest", F.expr("interval 7 days")), lambda week: F.coalesce(F.try_element_at("_sold", week), F.lit(0))).alias("_orders"))
    # Each step stands for itself, so that a median is worked out once and not for every value compared with it.
    framed = F.transform(F.sequence(F.lit(weeks + 1), F.size("_orders")), lambda i: F.struct(i.alias("i"), F.slice("_orders", i - weeks, weeks).alias("before")))
    # With more than half of the weeks at 0, so is the spread; most products never get further than this.
    selling = F.filter("_framed", lambda f: F.size(F.array_remove(f["before"], 0)) >= weeks // 2)
    typical = F.transform(selling, lambda f: F.struct(f["i"].alias("i"), f["before"].alias("before"), _median(f["before"], weeks).alias("typical")))
    spread = F.transform("_typical", lambda t: F.struct(
        F.date_add("_first", 7 * (t["i"] - 1)).alias("WeekStart"), F.element_at("_orders", t["i"]).alias("Orders"), t["typical"].alias("TypicalOrders"),
        _median(F.transform(t["before"], lambda x: F.abs(x - t["typical"])), weeks).alias("Spread")))
    unusual = F.filter("_spread", lambda s: (s["Spread"] > 0) & (F.abs(s["Orders"] - s["TypicalOrders"]) > times * s["Spread"]))
    known = ["ProductID", "_first", "_orders"]
    return series.filter(F.size("_orders") > weeks).select(*known, framed.alias("_framed")).select(*known, typical.alias("_typical")).select(
        "ProductID", spread.alias("_spread")).select("ProductID", F.explode(unusual).alias("_u")).select("ProductID", "_u.*")


UNUSUAL_SALES_WEEKS_SQL = f"""WITH {CLEAN_LEDGER_CTE},
sold AS (SELECT ProductID, CAST(date_trunc('week', OrderDate) AS DATE) AS week, COUNT(DISTINCT OrderID) AS orders
         FROM clean_ledger WHERE ProductID IS NOT NULL GROUP BY ALL),
spans AS (SELECT ProductID, unnest(generate_series(MIN(week)::TIMESTAMP, (SELECT MAX(week) FROM sold)::TIMESTAMP, INTERVAL 7 DAY))::DATE AS week
          FROM sold GROUP BY ProductID),
weeks AS (SELECT ProductID, week, COALESCE(orders, 0) AS orders FROM spans LEFT JOIN sold USING (ProductID, week)),
framed AS (SELECT *, list(orders) OVER w AS before FROM weeks
           WINDOW w AS (PARTITION BY ProductID ORDER BY week ROWS BETWEEN {WEEKS_BEFORE} PRECEDING AND 1 PRECEDING)),
typical AS (SELECT *, list_median(before) AS typical FROM framed WHERE len(before) = {WEEKS_BEFORE}),
judged AS (SELECT *, list_median([abs(x - typical) for x in before]) AS spread FROM typical)
SELECT ProductID, week AS WeekStart, orders AS Orders, CAST(typical AS DOUBLE) AS TypicalOrders, CAST(spread AS DOUBLE) AS Spread
FROM judged WHERE spread > 0 AND abs(orders - typical) > {UNUSUAL} * spread"""

# --------------------------------------------------------------------------- forecast

#: Months whose forecasts are compared with what was sold.
TESTED_MONTHS = 3
#: How much a new month may count in the level; the one that served best before the tested months is used.
WEIGHTS = (0.05, 0.1, 0.15, 0.2, 0.3, 0.45)


def monthly_units(lines: DataFrame) -> DataFrame:
    """Per product: ``First`` (its first month), ``Last`` (the ledger's newest month) and ``Units``, one number per month between."""
    sold = lines.filter("ProductID is not null").groupBy("ProductID", F.trunc("OrderDate", "month").alias("_month")).agg(
        F.sum(F.coalesce("Quantity", F.lit(0))).alias("_units"))
    newest = F.broadcast(lines.filter("ProductID is not null").agg(F.trunc(F.max("OrderDate"), "month").alias("Last")))
    return sold.groupBy("ProductID").agg(
        F.min("_month").alias("First"), F.map_from_entries(F.collect_list(F.struct("_month", "_units"))).alias("_sold")
    ).crossJoin(newest).select("ProductID", "First", "Last", F.transform(
        F.sequence("First", "Last", F.expr("interval 1 month")), lambda month: F.coalesce(F.try_element_at("_sold", month), F.lit(0))).alias("Units"))


def smoothed(units: Column, weight: Column) -> Column:
    """The level after a run of months, and the squared error of forecasting each month by the level before it.

    Early on every month counts the same, so the first one has no lasting say.
    """
    start = F.struct(F.lit(0.0).alias("level"), F.lit(0).alias("months"), F.lit(0.0).alias("error"))

    def step(at: Column, sold: Column) -> Column:
        miss = sold - at["level"]
        return F.struct(
            (at["level"] + F.greatest(weight, 1.0 / (at["months"] + 1)) * miss).alias("level"),
            (at["months"] + 1).alias("months"),
            (at["error"] + F.when(at["months"] > 0, miss * miss).otherwise(0.0)).alias("error"),
        )

    return F.aggregate(units, start, step)


def best_weight(products: DataFrame) -> float:
    """The weight with the least error over all months before the tested ones."""
    known = F.slice("Units", 1, F.greatest(F.size("Units") - TESTED_MONTHS, F.lit(0)))
    errors = products.select(*[smoothed(known, F.lit(w))["error"].alias(str(i)) for i, w in enumerate(WEIGHTS)])
    sums = errors.agg(*[F.sum(F.col(name)).alias(name) for name in errors.columns]).first()
    return min(zip(sums, WEIGHTS, strict=True), key=lambda pair: (pair[0] or 0.0, pair[1]))[1]


def forecast_units(products: DataFrame, weight: float) -> DataFrame:
    """Forecasts of the tested months and the month after the newest, from earlier months alone, with what was sold."""
    months = F.size("Units")
    targets = F.filter(F.array(*[months + 1 - i for i in range(TESTED_MONTHS, -1, -1)]), lambda n: n > 1)
    made = F.transform(targets, lambda n: F.struct(
        F.date_format(F.add_months("First", n - 1), "yyyy-MM").alias("Month"),
        F.greatest(smoothed(F.slice("Units", 1, n - 1), F.lit(weight))["level"], F.lit(0.0)).alias("ForecastUnits"),
        F.try_element_at("Units", n).cast("bigint").alias("ActualUnits"),
        F.element_at("Units", n - 1).cast("bigint").alias("PreviousUnits"),
    ))
    return products.select("ProductID", F.explode(made).alias("_f")).select("ProductID", "_f.*")


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """One row over the tested months: squared error of the forecasts and of repeating the previous month, and both totals."""
    tested = forecasts.filter("ActualUnits is not null")

    def squared(c: str) -> Column:
        return F.sum((F.col(c) - F.col("ActualUnits")) ** 2)

    return tested.agg(
        F.count(F.lit(1)).alias("Forecasts"), squared("ForecastUnits").alias("SquaredError"), squared("PreviousUnits").alias("RepeatingSquaredError"),
        F.sum("ForecastUnits").alias("ForecastUnits"), F.sum("ActualUnits").alias("ActualUnits"))
