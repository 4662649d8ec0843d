"""Operational ledger reports: regions, carriers, category returns, late
arrivals, warehouse supervisors, marketing shares and transaction-log events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profitscope.functions import exact_avg, exact_sum, strip_ws, zero_sum
from profitscope.operators import sqltext as q
from profitscope.operators.cleaning import CLEAN_LEDGER_CTE, CLEAN_MARKETING_CTE, CLEAN_PROFILES_CTE, OPS_LINES_CTE

SECONDS_PER_DAY = 86400
LATE_DAYS = 7
VERY_LATE_DAYS = 30


def region_month_profitability(lines: DataFrame) -> DataFrame:
    """Per sales region and month: lines, revenue, costs, margin, margin percentage and returns."""
    agg = lines.filter(F.col("Region").isNotNull()).groupBy("Region", "Month").agg(
        F.count(F.lit(1)).alias("Lines"),
        zero_sum("LineRevenue").alias("Revenue"),
        zero_sum("LineCOGS").alias("COGS"),
        zero_sum("ShippingCost").alias("Shipping"),
        zero_sum("PaymentProcessingFee").alias("Fees"),
        zero_sum("LineMargin").alias("Margin"),
        F.coalesce(F.sum("ReturnFlag"), F.lit(0)).alias("ReturnedLines"),
    )
    pct = F.when(F.col("Revenue") != 0, F.try_divide(100.0 * F.col("Margin"), F.col("Revenue")))
    return agg.select("Region", "Month", "Lines", "Revenue", "COGS", "Shipping", "Fees", "Margin",
                      pct.alias("MarginPct"), "ReturnedLines")


def shipping_provider_costs(lines: DataFrame) -> DataFrame:
    """Per carrier and month: lines, orders, shipping cost, cost per order, returns and return rate."""
    agg = lines.filter(F.col("ShippingProvider").isNotNull()).groupBy("ShippingProvider", "Month").agg(
        F.count(F.lit(1)).alias("Lines"),
        F.count_distinct("OrderID").alias("Orders"),
        zero_sum("ShippingCost").alias("ShippingCost"),
        F.coalesce(F.sum("ReturnFlag"), F.lit(0)).alias("ReturnedLines"),
        F.count("ReturnFlag").alias("_flagged"),
    )
    return agg.select(
        "ShippingProvider", "Month", "Lines", "Orders", "ShippingCost",
        F.try_divide(F.col("ShippingCost"), F.col("Orders").cast("double")).alias("CostPerOrder"),
        "ReturnedLines",
        F.when(F.col("_flagged") > 0, F.col("ReturnedLines") / F.col("_flagged")).alias("ReturnRate"),
    )


def category_return_rates(lines: DataFrame) -> DataFrame:
    """Per category (case and surrounding spaces ignored) and month: returns and returned revenue."""
    keyed = lines.withColumn("CategoryKey", F.lower(strip_ws("Category"))).filter(
        F.col("CategoryKey").isNotNull() & (F.col("CategoryKey") != ""))
    returned = F.col("ReturnFlag") == 1
    agg = keyed.groupBy("CategoryKey", "Month").agg(
        F.count(F.lit(1)).alias("Lines"),
        F.count_if(returned).alias("ReturnedLines"),
        F.count("ReturnFlag").alias("_flagged"),
        zero_sum(F.when(returned, F.col("LineRevenue"))).alias("ReturnedRevenue"),
    )
    return agg.select(
        "CategoryKey", "Month", "Lines", "ReturnedLines",
        F.when(F.col("_flagged") > 0, F.col("ReturnedLines") / F.col("_flagged")).alias("ReturnRate"),
        "ReturnedRevenue",
    )


def late_arrival_monitor(lines: DataFrame) -> DataFrame:
    """Per order month: lines extracted more than 7 and 30 days after the order, and the worst delay."""
    delay = F.timestamp_diff("SECOND", F.col("OrderDate"), F.col("ExtractedAt"))
    agg = lines.withColumn("_delay", delay).groupBy("Month").agg(
        F.count(F.lit(1)).alias("Lines"),
        F.count_if(F.col("_delay") > LATE_DAYS * SECONDS_PER_DAY).alias("LateLines"),
        F.count_if(F.col("_delay") > VERY_LATE_DAYS * SECONDS_PER_DAY).alias("VeryLateLines"),
        (F.max("_delay") / float(SECONDS_PER_DAY)).alias("MaxDelayDays"),
    )
    return agg.withColumn("LateShare", F.col("LateLines") / F.col("Lines"))


def supervisor_ops_summary(valid_ops_lines: DataFrame) -> DataFrame:
    """Per warehouse supervisor: shifts, months, labour, orders, incident and cost rates."""
    agg = valid_ops_lines.groupBy("Supervisor").agg(
        F.count(F.lit(1)).alias("Lines"),
        F.count_distinct("Month").alias("Months"),
        exact_sum("LaborCost").alias("TotalLaborCost"),
        F.sum("OrdersProcessed").alias("TotalOrders"),
        F.sum("Incidents").alias("TotalIncidents"),
        exact_avg("ErrorRate").alias("AvgErrorRate"),
    )
    orders = F.col("TotalOrders")
    return agg.select(
        "Supervisor", "Lines", "Months", "TotalLaborCost", "TotalOrders", "TotalIncidents",
        F.when(orders != 0, 1000.0 * F.col("TotalIncidents") / orders).alias("IncidentsPer1000Orders"),
        F.when(orders != 0, F.try_divide(F.col("TotalLaborCost"), orders.cast("double"))).alias("LaborCostPerOrder"),
        "AvgErrorRate",
    )


def marketing_channel_share(marketing: DataFrame) -> DataFrame:
    """Each channel's share (0-100) of its month's spend; null when the month totals 0."""
    total = F.sum(F.col("Spend").cast("decimal(38,10)")).over(Window.partitionBy("Month")).cast("double")
    return marketing.withColumn("_total", total).select(
        "Month", "Channel", "Spend",
        F.when(F.col("_total") != 0, F.try_divide(100.0 * F.col("Spend"), F.col("_total"))).alias("SharePct"),
    )


def transaction_log_events(lines: DataFrame) -> DataFrame:
    """The pipe-separated transaction log of each line as one row per token.

    A log starts with a version token (``v2``), then events written
    ``name@time`` and metadata written ``key=value``. Each token becomes a row
    with its position; events carry their parsed time, metadata its value.
    Tokens that match neither form are kept as kind ``other``.
    """
    tokens = lines.filter(F.col("Transaction_Log").isNotNull()).select(
        "OrderID", "ProductID", "ExtractedAt",
        F.regexp_extract("Transaction_Log", r"^(v[0-9]+)\|", 1).alias("LogVersion"),
        F.posexplode(F.split("Transaction_Log", r"\|")).alias("Position", "Token"),
    )
    event = F.regexp_extract("Token", r"^([A-Za-z_]+)@(.*)$", 1)
    meta = F.regexp_extract("Token", r"^([A-Za-z_]+)=(.*)$", 1)
    kind = (F.when(F.col("Token").rlike(r"^v[0-9]+$") & (F.col("Position") == 0), F.lit("version"))
            .when(event != "", F.lit("event")).when(meta != "", F.lit("meta")).otherwise(F.lit("other")))
    return tokens.select(
        "OrderID", "ProductID", "ExtractedAt",
        F.nullif(F.col("LogVersion"), F.lit("")).alias("LogVersion"),
        F.col("Position").cast("bigint").alias("Position"),
        kind.alias("Kind"),
        F.when(kind == "event", event).when(kind == "meta", meta).alias("Name"),
        F.when(kind == "event", F.regexp_extract("Token", r"^[A-Za-z_]+@(.*)$", 1).try_cast("timestamp_ntz"))
        .alias("EventTime"),
        F.when(kind == "meta", F.regexp_extract("Token", r"^[A-Za-z_]+=(.*)$", 1))
        .when(kind == "other", F.col("Token")).alias("Value"),
    )


def event_time(name: str) -> Column:
    """The earliest time of an event in the transaction log, null when it has none."""
    events = F.filter(F.split("Transaction_Log", r"\|"), lambda token: token.startswith(f"{name}@"))
    return F.array_min(F.transform(events, lambda token: F.substring(token, len(name) + 2, 64).try_cast("timestamp_ntz")))


def fulfilment_times() -> dict[str, Column]:
    """The columns that fulfilment_lead_times needs from the log."""
    return {"PaidAt": event_time("paid"), "ShippedAt": event_time("shipped")}


def fulfilment_lead_times(lines: DataFrame) -> DataFrame:
    """Per carrier and month: how many hours paid lines waited until they shipped.

    ``lines`` are clean ledger lines with PaidAt and ShippedAt. Median and 90th
    percentile are times that occur. Lines are first counted per time, so a busy
    carrier's month is ranked over its different times, not over its lines.
    """
    group = ["ShippingProvider", "Month"]
    micros = F.timestamp_diff("MICROSECOND", F.col("PaidAt"), F.col("ShippedAt"))
    counted = lines.filter(F.col("ShippingProvider").isNotNull()).groupBy(*group, micros.alias("_wait")).agg(F.count(F.lit(1)).alias("_lines"))
    timed = F.when(F.col("_wait").isNotNull(), F.col("_lines")).otherwise(0)
    ranked = counted.select(
        *group, "_wait", "_lines",
        F.sum(timed).over(Window.partitionBy(*group).orderBy(F.asc_nulls_first("_wait"))).alias("_reached"),
        F.sum(timed).over(Window.partitionBy(*group)).alias("_timed"),
    )

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("_reached") * 100 >= F.col("_timed") * percent, F.col("_wait"))) / F.lit(3.6e9)

    return ranked.groupBy(*group).agg(
        F.sum("_lines").alias("Lines"), F.max("_timed").alias("TimedLines"),
        percentile(50).alias("MedianHours"), percentile(90).alias("P90Hours"), (F.max("_wait") / F.lit(3.6e9)).alias("MaxHours"),
    )


# --------------------------------------------------------------------------- reference SQL


def event_time_sql(name: str) -> str:
    events = f"list_filter(string_split(Transaction_Log, '|'), lambda t: starts_with(t, '{name}@'))"
    return f"list_min(list_transform({events}, lambda t: TRY_CAST(substr(t, {len(name) + 2}) AS TIMESTAMP)))"


FULFILMENT_LEAD_TIMES_SQL = f"""WITH {CLEAN_LEDGER_CTE},
waits AS (
  SELECT ShippingProvider, Month,
         date_diff('microsecond', {event_time_sql("paid")}, {event_time_sql("shipped")}) / 3.6e9 AS hours
  FROM clean_ledger WHERE ShippingProvider IS NOT NULL)
SELECT ShippingProvider, Month, COUNT(*) AS Lines, COUNT(hours) AS TimedLines,
       quantile_disc(hours, 0.5) AS MedianHours, quantile_disc(hours, 0.9) AS P90Hours, MAX(hours) AS MaxHours
FROM waits GROUP BY ShippingProvider, Month"""


REGION_MONTH_PROFITABILITY_SQL = f"""WITH {CLEAN_LEDGER_CTE},
agg AS (
  SELECT Region, Month, COUNT(*) AS Lines, {q.zero_sum('LineRevenue')} AS Revenue, {q.zero_sum('LineCOGS')} AS COGS,
         {q.zero_sum('ShippingCost')} AS Shipping, {q.zero_sum('PaymentProcessingFee')} AS Fees,
         {q.zero_sum('LineMargin')} AS Margin, CAST(COALESCE(SUM(ReturnFlag), 0) AS BIGINT) AS ReturnedLines
  FROM clean_ledger WHERE Region IS NOT NULL GROUP BY Region, Month)
SELECT Region, Month, Lines, Revenue, COGS, Shipping, Fees, Margin,
       CASE WHEN Revenue <> 0 THEN 100.0 * Margin / Revenue END AS MarginPct, ReturnedLines
FROM agg"""

SHIPPING_PROVIDER_COSTS_SQL = f"""WITH {CLEAN_LEDGER_CTE},
agg AS (
  SELECT ShippingProvider, Month, COUNT(*) AS Lines, COUNT(DISTINCT OrderID) AS Orders,
         {q.zero_sum('ShippingCost')} AS ShippingCost, CAST(COALESCE(SUM(ReturnFlag), 0) AS BIGINT) AS ReturnedLines,
         COUNT(ReturnFlag) AS flagged
  FROM clean_ledger WHERE ShippingProvider IS NOT NULL GROUP BY ShippingProvider, Month)
SELECT ShippingProvider, Month, Lines, Orders, ShippingCost, ShippingCost / Orders AS CostPerOrder, ReturnedLines,
       CASE WHEN flagged > 0 THEN ReturnedLines / flagged END AS ReturnRate
FROM agg"""

CATEGORY_RETURN_RATES_SQL = f"""WITH {CLEAN_LEDGER_CTE},
keyed AS (SELECT *, lower({q.strip('Category')}) AS CategoryKey FROM clean_ledger),
agg AS (
  SELECT CategoryKey, Month, COUNT(*) AS Lines, COUNT(*) FILTER (WHERE ReturnFlag = 1) AS ReturnedLines,
         COUNT(ReturnFlag) AS flagged, {q.zero_sum('CASE WHEN ReturnFlag = 1 THEN LineRevenue END')} AS ReturnedRevenue
  FROM keyed WHERE CategoryKey IS NOT NULL AND CategoryKey <> '' GROUP BY CategoryKey, Month)
SELECT CategoryKey, Month, Lines, ReturnedLines, CASE WHEN flagged > 0 THEN ReturnedLines / flagged END AS ReturnRate,
       ReturnedRevenue
FROM agg"""

LATE_ARRIVAL_MONITOR_SQL = f"""WITH {CLEAN_LEDGER_CTE},
d AS (SELECT Month, epoch(ExtractedAt) - epoch(OrderDate) AS delay FROM clean_ledger)
SELECT Month, COUNT(*) AS Lines, COUNT(*) FILTER (WHERE delay > {LATE_DAYS * SECONDS_PER_DAY}) AS LateLines,
       COUNT(*) FILTER (WHERE delay > {VERY_LATE_DAYS * SECONDS_PER_DAY}) AS VeryLateLines,
       MAX(delay) / {float(SECONDS_PER_DAY)} AS MaxDelayDays,
       COUNT(*) FILTER (WHERE delay > {LATE_DAYS * SECONDS_PER_DAY}) / COUNT(*) AS LateShare
FROM d GROUP BY Month"""

SUPERVISOR_OPS_SUMMARY_SQL = f"""WITH {OPS_LINES_CTE},
agg AS (
  SELECT Supervisor, COUNT(*) AS Lines, COUNT(DISTINCT Month) AS Months, {q.exact_sum('LaborCost')} AS TotalLaborCost,
         CAST(SUM(OrdersProcessed) AS BIGINT) AS TotalOrders, CAST(SUM(Incidents) AS BIGINT) AS TotalIncidents,
         {q.exact_avg('ErrorRate')} AS AvgErrorRate
  FROM ops_valid GROUP BY Supervisor)
SELECT Supervisor, Lines, Months, TotalLaborCost, TotalOrders, TotalIncidents,
       CASE WHEN TotalOrders <> 0 THEN 1000.0 * TotalIncidents / TotalOrders END AS IncidentsPer1000Orders,
       CASE WHEN TotalOrders <> 0 THEN TotalLaborCost / TotalOrders END AS LaborCostPerOrder, AvgErrorRate
FROM agg"""

MARKETING_CHANNEL_SHARE_SQL = f"""WITH {CLEAN_MARKETING_CTE},
t AS (SELECT *, CAST(SUM(CAST(Spend AS DECIMAL(38,10))) OVER (PARTITION BY Month) AS DOUBLE) AS total FROM clean_marketing)
SELECT Month, Channel, Spend, CASE WHEN total <> 0 THEN 100.0 * Spend / total END AS SharePct FROM t"""


RISK_BANDS = 10


def return_risk_calibration(lines: DataFrame, bands: int = RISK_BANDS) -> DataFrame:
    """Modelled return risk of customers against the returns their lines actually show.

    ``lines`` are enriched lines with ``CustomerReturnRatePct`` (0-100, from
    the profile) and ``ReturnFlag``. Lines are grouped into ``bands`` equal
    bands of the modelled risk (band 1 is 0 to 100/bands); per band: lines,
    distinct customers, mean modelled risk over lines, and the actual return
    rate of the lines in percent. A well-calibrated model has the two close.
    """
    risk = F.col("CustomerReturnRatePct")
    band = F.least(F.floor(risk * bands / 100.0) + 1, F.lit(bands)).cast("int")
    agg = lines.filter(risk.isNotNull() & F.col("ReturnFlag").isNotNull()).withColumn("RiskBand", band).groupBy(
        "RiskBand").agg(
        F.count(F.lit(1)).alias("Lines"),
        F.count_distinct("CustomerID").alias("Customers"),
        exact_avg("CustomerReturnRatePct").alias("ModeledReturnRiskPct"),
        (100.0 * F.sum("ReturnFlag") / F.count(F.lit(1))).alias("ActualReturnRatePct"),
    )
    return agg.withColumn("GapPct", F.col("ActualReturnRatePct") - F.col("ModeledReturnRiskPct"))


def category_margin_waterfall(lines: DataFrame) -> DataFrame:
    """Per normalised product category: revenue, then cost of goods, shipping and fees
    taken off in turn down to the line margin, with each step as a share of revenue."""
    keyed = lines.withColumn("CategoryKey", F.lower(strip_ws("Category"))).filter(
        F.col("CategoryKey").isNotNull() & (F.col("CategoryKey") != ""))
    agg = keyed.groupBy("CategoryKey").agg(
        F.count(F.lit(1)).alias("Lines"),
        zero_sum("LineRevenue").alias("Revenue"),
        zero_sum("LineCOGS").alias("COGS"),
        zero_sum("ShippingCost").alias("Shipping"),
        zero_sum("PaymentProcessingFee").alias("Fees"),
        zero_sum("LineMargin").alias("Margin"),
    )
    def share(c: str) -> F.Column:
        return F.when(F.col("Revenue") != 0, F.try_divide(100.0 * F.col(c), F.col("Revenue")))

    return agg.select(
        "CategoryKey", "Lines", "Revenue", "COGS",
        (F.col("Revenue") - F.col("COGS")).alias("AfterCOGS"), "Shipping",
        (F.col("Revenue") - F.col("COGS") - F.col("Shipping")).alias("AfterShipping"), "Fees", "Margin",
        share("COGS").alias("COGSPct"), share("Shipping").alias("ShippingPct"), share("Fees").alias("FeesPct"),
        share("Margin").alias("MarginPct"),
    )


RETURN_RISK_CALIBRATION_SQL = f"""WITH {CLEAN_LEDGER_CTE},{CLEAN_PROFILES_CTE},
lines AS (SELECT l.CustomerID, l.ReturnFlag, p.CustomerReturnRatePct FROM clean_ledger l
          JOIN clean_profiles p ON l.CustomerID = p.CustomerID
          WHERE p.CustomerReturnRatePct IS NOT NULL AND l.ReturnFlag IS NOT NULL),
banded AS (SELECT *, CAST(LEAST(floor(CustomerReturnRatePct * {RISK_BANDS} / 100.0) + 1, {RISK_BANDS}) AS INTEGER)
                     AS RiskBand FROM lines),
agg AS (SELECT RiskBand, COUNT(*) AS Lines, COUNT(DISTINCT CustomerID) AS Customers,
               {q.exact_avg('CustomerReturnRatePct')} AS ModeledReturnRiskPct,
               100.0 * SUM(ReturnFlag) / COUNT(*) AS ActualReturnRatePct FROM banded GROUP BY RiskBand)
SELECT *, ActualReturnRatePct - ModeledReturnRiskPct AS GapPct FROM agg"""

CATEGORY_MARGIN_WATERFALL_SQL = f"""WITH {CLEAN_LEDGER_CTE},
keyed AS (SELECT *, lower({q.strip('Category')}) AS CategoryKey FROM clean_ledger),
agg AS (SELECT CategoryKey, COUNT(*) AS Lines, {q.zero_sum('LineRevenue')} AS Revenue, {q.zero_sum('LineCOGS')} AS COGS,
               {q.zero_sum('ShippingCost')} AS Shipping, {q.zero_sum('PaymentProcessingFee')} AS Fees,
               {q.zero_sum('LineMargin')} AS Margin
        FROM keyed WHERE CategoryKey IS NOT NULL AND CategoryKey <> '' GROUP BY CategoryKey)
SELECT CategoryKey, Lines, Revenue, COGS, Revenue - COGS AS AfterCOGS, Shipping, Revenue - COGS - Shipping AS AfterShipping,
       Fees, Margin,
       CASE WHEN Revenue <> 0 THEN 100.0 * COGS / Revenue END AS COGSPct,
       CASE WHEN Revenue <> 0 THEN 100.0 * Shipping / Revenue END AS ShippingPct,
       CASE WHEN Revenue <> 0 THEN 100.0 * Fees / Revenue END AS FeesPct,
       CASE WHEN Revenue <> 0 THEN 100.0 * Margin / Revenue END AS MarginPct
FROM agg"""
