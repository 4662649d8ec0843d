"""Profile history, trips, returning customers, forecasts and closing jobs on small rows made up here."""

from __future__ import annotations

import math
import random
import statistics
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from profitscope.operators import corrections, demand, history, orders, subtotals
from profitscope.operators.cleaning import clean_ledger
from profitscope.plans import forecast, fraud_audit, month_end, reports, star_schema
from profitscope.sources.raw import LEDGER_SCHEMA, PROFILE_SCHEMA
from profitscope.streaming import shipments
from tests.oracle import assert_same


def at(text):
    return datetime.fromisoformat(text)


def ledger(spark, rows):
    """Raw ledger lines; each row gives the columns that matter."""
    plain = {"OrderID": "o", "OrderDate": "2023-01-01", "CustomerID": "CUST-1", "ProductID": "p", "Quantity": 1, "SellingPrice": 10.0, "CostPrice": 4.0,
             "ShippingCost": 1.0, "PaymentProcessingFee": 0.0, "ReturnFlag": 0, "ExtractedAt": at("2023-01-02")}
    return spark.createDataFrame([tuple((plain | row).get(name) for name in LEDGER_SCHEMA.names) for row in rows], LEDGER_SCHEMA)


def profile(key, when, tier="Gold", ltv=5.0, lock="false"):
    payload = f'{{"financial_metrics_v2": {{"status": {{"tier": "{tier}"}}, "projected_ltv_at_signup_usd": {ltv}, "risk_factors": {{"fraud_lock": {lock}}}}}}}'
    return (f"usr_profile_{key}", payload, at(when))


PROFILES = [
    profile("CUST-1", "2023-02-01", "Bronze"), profile("CUST-1", "2023-02-01", "Bronze"), profile("CUST-1", "2023-03-01", "Silver", 7.0, "true"),
    ("usr_profile_CUST-1", "{cut off", at("2023-02-10")), profile("CUST-1", "2023-04-01", "Gold", 9.0, "null"), profile("CUST-2", "2023-01-01"),
]


def test_lines_get_the_profile_known_when_they_were_ordered(spark):
    times = {"2023-01-31 23:59:59": ("Bronze", True, False), "2023-02-01": ("Bronze", False, False), "2023-02-28 12:00:00": ("Bronze", False, False),
             "2023-03-01 00:00:00": ("Silver", False, True), "2023-05-01": ("Gold", False, False)}
    rows = [{"OrderID": when, "OrderDate": when} for when in times] + [{"OrderID": "none", "CustomerID": "CUST-3"}]
    versions = history.profile_versions(spark.createDataFrame(PROFILES, PROFILE_SCHEMA))
    got = {r.OrderID: (r.LoyaltyTier, r.Backdated, r.FraudLocked) for r in history.profile_at_order_time(clean_ledger(ledger(spark, rows)), versions).collect()}
    assert got == times | {"none": (None, None, None)}


def test_a_customer_with_most_lines_is_spread_over_several_tasks(spark, scratch_dir):
    """Spark splits the frequent customer's lines once they are large next to the others."""
    history.profile_versions(spark.createDataFrame(PROFILES, PROFILE_SCHEMA)).write.parquet(f"{scratch_dir}/versions")
    versions = spark.read.parquet(f"{scratch_dir}/versions")
    lines = spark.range(60_000).select(
        F.concat(F.lit("CUST-"), F.when(F.col("id") % 10 < 6, 1).otherwise(F.col("id"))).alias("CustomerID"), F.lit(at("2023-03-05")).cast("timestamp_ntz").alias("OrderDate"),
        F.sha2(F.col("id").cast("string"), 256).alias("OrderID"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = history.join_version(lines.repartition(16), versions)
        assert joined.filter("LoyaltyTier = 'Silver'").count() == 36_000
        joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert "skew=true" in plan or "skewed=" in plan


def test_subtotals_tell_missing_values_from_totals(spark):
    lines = clean_ledger(ledger(spark, [{"OrderID": "a", "Region": None, "Category": " Yoga "}, {"OrderID": "b", "Region": "EU", "Category": "YOGA"}, {"OrderID": "c", "Region": "EU", "Category": " "}]))
    rows = {tuple(r)[:1] + tuple(r)[1:2] + (r.AllRegions, r.AllCategories): r.Lines for r in subtotals.margin_subtotals(lines).filter("AllProviders and AllMonths").collect()}
    assert rows == {(None, None, True, True): 3, (None, None, False, True): 1, ("EU", None, False, True): 2, (None, "yoga", True, False): 2, (None, None, True, False): 1,
                    (None, "yoga", False, False): 1, ("EU", "yoga", False, False): 1, ("EU", None, False, False): 1}


def test_overlaps_of_many_customers_are_close(spark):
    """Far more customers than a summary keeps: 300,000 in each category, of whom 30,000 bought in both."""
    lines = spark.range(600_000).select(
        F.col("id").cast("string").alias("CustomerID"), F.lit("2023-05").alias("Month"),
        F.explode(F.filter(F.array(F.when(F.col("id") < 315_000, "a"), F.when(F.col("id") >= 285_000, "b")), lambda x: x.isNotNull())).alias("Category"))
    row = subtotals.category_customer_overlap(subtotals.customer_summaries(lines.unionAll(lines.withColumn("Month", F.lit("2023-06"))))).first()
    assert math.isclose(row.CustomersA, 315_000, rel_tol=0.05) and math.isclose(row.CustomersB, 315_000, rel_tol=0.05)
    assert math.isclose(row.CustomersEither, 600_000, rel_tol=0.05) and abs(row.CustomersBoth - 30_000) <= 0.005 * 600_000


def test_trips_end_after_a_pause(spark):
    """A daily customer has one long trip; a second more than the pause starts another; midnight does not."""
    daily = [{"OrderID": f"d{i}", "CustomerID": "CUST-2", "OrderDate": str(at("2023-01-01 12:00:00") + timedelta(days=i))} for i in range(400)]
    rows = [{"OrderID": "a", "OrderDate": "2023-01-01 23:00:00"}, {"OrderID": "a", "OrderDate": "2023-01-02 01:00:00", "Quantity": None},
            {"OrderID": "b", "OrderDate": "2023-01-03 01:00:00"}, {"OrderID": "c", "OrderDate": "2023-01-04 01:00:01"}]
    trips = orders.shopping_trips(clean_ledger(ledger(spark, rows + daily))).orderBy("CustomerID", "TripStart").collect()
    assert [(r.CustomerID, str(r.TripStart), str(r.TripEnd), r.Orders, r.Lines, r.Revenue, r.Shipping) for r in trips] == [
        ("CUST-1", "2023-01-01 23:00:00", "2023-01-03 01:00:00", 2, 3, 20.0, 3.0), ("CUST-1", "2023-01-04 01:00:01", "2023-01-04 01:00:01", 1, 1, 10.0, 1.0),
        ("CUST-2", "2023-01-01 12:00:00", "2024-02-04 12:00:00", 400, 400, 4000.0, 400.0)]


def test_customers_still_to_return_count_as_waiting(spark):
    """By hand: waits of 2 and 5 days, and customers observed for 3 and 9 days without a second order."""
    days = {"CUST-1": [1, 1, 3], "CUST-2": [1, 6, 7], "CUST-3": [7], "CUST-4": [1], "CUST-5": [1, 10]}
    lines = clean_ledger(ledger(spark, [{"OrderID": f"{c}{i}", "CustomerID": c, "OrderDate": f"2023-01-{day:02}"} for c, on in days.items() for i, day in enumerate(on)]))
    profiles = spark.createDataFrame([(c, "Ads") for c in ("CUST-1", "CUST-2", "CUST-3", "CUST-4")] + [("CUST-5", None)], "CustomerID string, AcqChannel string")
    curve = [tuple(r) for r in orders.repeat_purchase_curve(lines, profiles).orderBy("DaysLater").collect()]
    assert [r[:4] for r in curve] == [("Ads", 2, 4, 1), ("Ads", 5, 2, 1)]
    assert [r[4] for r in curve] == pytest.approx([1 / 4, 1 - 3 / 4 * 1 / 2])


def weekly_orders(spark, sold):
    monday = at("2023-01-02")
    rows = [(f"{p}-{week}-{i}", p, monday + timedelta(days=7 * week + i % 7)) for p, counts in sold.items() for week, n in enumerate(counts) for i in range(n)]
    return spark.createDataFrame(rows, "OrderID string, ProductID string, OrderDate timestamp_ntz")


def test_only_planted_weeks_are_unusual(spark):
    rng = random.Random(1)
    steady = [rng.choice([9, 10, 11]) for _ in range(60)]
    sold = {"steady": steady, "peak": steady[:40] + [30] + steady[41:], "gap": steady[:50] + [0] + steady[51:], "rare": [int(i % 3 == 0) * 9 for i in range(60)], "young": [5] * 20}
    found = {(r.ProductID, r.WeekStart.isoformat()): r for r in demand.unusual_sales_weeks(weekly_orders(spark, sold)).collect()}
    assert set(found) == {("peak", "2023-10-09"), ("gap", "2023-12-18")}
    peak = found["peak", "2023-10-09"]
    typical = statistics.median(steady[14:40])
    assert (peak.Orders, peak.TypicalOrders, peak.Spread) == (30, typical, statistics.median(abs(x - typical) for x in steady[14:40]))


def plain_level(units, weight):
    level = 0.0
    for n, sold in enumerate(units):
        level += max(weight, 1 / (n + 1)) * (sold - level)
    return level


def test_forecasts_use_earlier_months_only(spark):
    """The newest month changes no forecast but the coming one; products new in a month have none for it."""
    units = {"a": [4, 0, 6, 5, 5, 9], "b": [0, 0, 0, 0, 3, 0], "c": [0, 0, 0, 0, 0, 2]}
    rows = [{"OrderID": f"{p}{m}", "ProductID": p, "OrderDate": f"2023-{m + 1:02}-15", "Quantity": n} for p, sold in units.items() for m, n in enumerate(sold) if n]
    made = {(r.ProductID, r.Month): r for r in demand.forecast_units(demand.monthly_units(clean_ledger(ledger(spark, rows))), 0.3).collect()}
    assert set(made) == {("a", f"2023-0{m}") for m in (4, 5, 6, 7)} | {("b", "2023-06"), ("b", "2023-07"), ("c", "2023-07")}
    for (product, month), row in made.items():
        known = units[product][next(i for i, n in enumerate(units[product]) if n) : int(month[-2:]) - 1]
        assert math.isclose(row.ForecastUnits, plain_level(known, 0.3))
        assert row.ActualUnits == (None if month == "2023-07" else units[product][int(month[-2:]) - 1])


def test_forecasts_beat_repeating_the_last_month(spark, sf001, scratch_dir):
    made = forecast.run_forecast(spark, clean_ledger(spark.read.schema(LEDGER_SCHEMA).parquet(f"{sf001}/ledger_lines.parquet"), keep_log=False), scratch_dir)
    assert made.filter("ForecastUnits is null or ForecastUnits < 0").count() == 0
    errors = spark.read.parquet(f"{scratch_dir}/errors").first()
    squares = made.agg(F.sum(F.col("ActualUnits") ** 2)).first()[0]
    assert errors.SquaredError <= 0.8 * errors.RepeatingSquaredError
    assert abs(errors.ForecastUnits - errors.ActualUnits) <= 0.2 * errors.ActualUnits + 3 * math.sqrt(squares)
    assert spark.read.parquet(f"{scratch_dir}/coming_month").count() == made.filter("ActualUnits is null").count()


def test_closed_months_never_change(spark, odd, scratch_dir):
    """Months closed one by one, each with only the lines extracted by then, equal one close over all."""
    lines = clean_ledger(spark.read.schema(LEDGER_SCHEMA).parquet(f"{odd}/ledger_lines.parquet"), keep_log=False)
    books, seen = f"{scratch_dir}/books", {}
    for through in ("2022-03", "2022-03", "2023-01", "2024-02", "9999-12"):
        month_end.close_months(spark, lines.filter(F.date_format("ExtractedAt", "yyyy-MM") <= through), books, through)
        now = {(r.BookedMonth, r.OrderMonth): tuple(r) for r in month_end.closed_books(spark, books).collect()}
        assert seen.items() <= now.items() and month_end.closed_books(spark, books).count() == len(now)
        seen = now
    assert_same(month_end.closed_books(spark, books), odd, month_end.MONTH_END_CLOSE_SQL)


def test_star_schema_refuses_sales_without_exactly_one_product(spark, scratch_dir):
    lines = clean_ledger(ledger(spark, [{"OrderID": "a"}, {"OrderID": "b", "ProductID": None, "CustomerID": "CUST-9"}]))
    versions = history.profile_versions(spark.createDataFrame(PROFILES, PROFILE_SCHEMA))
    sku = spark.createDataFrame([("p", " Yoga")], "ProductID string, Category string")
    star_schema.build_star_schema(spark, lines, versions, sku, f"{scratch_dir}/first")
    assert sorted(tuple(r)[1:4] for r in star_schema.monthly_sales(spark).collect()) == [("Bronze", "yoga", 1), ("Unknown", "Unknown", 1)]
    with pytest.raises(ValueError, match="product p"):
        star_schema.build_star_schema(spark, lines, versions, sku.unionAll(sku), f"{scratch_dir}/second")


def test_alerts_come_once_their_time_has_passed(spark, scratch_dir):
    """Made-up extracts: a late line waits for the clock, copies and repeated runs alert once, order of arrival does not matter."""
    landing, out, checkpoint = (f"{scratch_dir}/{name}" for name in ("landing", "out", "checkpoint"))

    def line(order, log, extracted):
        return {"OrderID": order, "Transaction_Log": log, "ExtractedAt": at(extracted)}

    never = line("never", "v2|paid@2023-01-01T10:00:00", "2023-01-01 12:00:00")
    extracts = [
        [never, line("exact", "v2|paid@2023-01-01T10:00:00|shipped@2023-01-04T10:00:00", "2023-01-01 12:00:00"), line("unpaid", "v2|created@2023-01-01T10:00:00", "2023-01-01 12:00:00")],
        [line("other", None, "2023-01-04 10:00:00"), never],
        [line("other", None, "2023-01-04 10:00:01")],
        [never, line("old", "v2|paid@2022-12-01T10:00:00|shipped@2022-12-09T10:00:00", "2022-12-02 12:00:00")],
    ]
    found = []
    for i, rows in enumerate(extracts):
        ledger(spark, rows).write.parquet(f"{landing}/{i}")
        shipments.run_shipment_alerts(spark, f"{landing}/*", out, checkpoint, files_per_trigger=100)
        found.append(sorted(r.OrderID for r in shipments.shipment_alerts(spark, out).collect()))
    assert found == [[], [], ["never"], ["never", "old"]]


def test_a_late_line_waits_once_however_often_it_arrives(spark, scratch_dir):
    """Made-up extracts that repeat a line; an older line comes last."""
    out = f"{scratch_dir}/out"
    for i, (order, paid) in enumerate([("a", "03"), ("a", "03"), ("b", "02"), ("a", "03"), ("b", "02")]):
        ledger(spark, [{"OrderID": order, "Transaction_Log": f"v2|paid@2023-01-{paid}T10:00:00", "ExtractedAt": at("2023-01-03 12:00:00")}]).write.parquet(f"{scratch_dir}/landing/{i}")
        shipments.run_shipment_alerts(spark, f"{scratch_dir}/landing/*", out, f"{scratch_dir}/checkpoint", files_per_trigger=100)
    assert sorted(r.OrderID for r in spark.read.parquet(f"{out}/waiting").collect()) == ["a", "b"]


@pytest.mark.parametrize("name", ["shopping_trips", "unusual_sales_weeks", "margin_subtotals"])
def test_partitioning_changes_nothing(spark, odd, name):
    before, results = spark.conf.get("spark.sql.shuffle.partitions"), []
    for parts in ("2", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        results.append(sorted(map(repr, getattr(reports, name)(spark, odd).collect())))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_locks_of_all_profiles_of_a_customer_become_periods(spark):
    """Made-up exports: locks that overlap, touch, stand apart, stay open or are said twice."""
    exports = [
        profile("CUST-1", "2023-01-01"), profile("CUST-1", "2023-02-01", lock="true"), profile("CUST-1", "2023-02-10", lock="true"), profile("CUST-1", "2023-03-01"),
        ("CUST-1", profile("", "2023-01-01", lock="true")[1], at("2023-02-20")), ("CUST-1", profile("", "2023-01-01")[1], at("2023-04-01")),
        profile("CUST-1", "2023-04-01", lock="true"), profile("CUST-1", "2023-05-01", lock="null"), profile("CUST-1", "2023-07-01", lock="true"),
        ("usr_profile_CUST-1", "{cut off", at("2023-08-01")), profile("CUST-2", "2023-03-01"),
        profile("CUST-3", "2023-01-01", lock="true"), profile("CUST-3", "2023-01-01"), profile("CUST-3", "2023-01-02"),
    ]
    got = history.lock_periods(spark.createDataFrame(exports, PROFILE_SCHEMA)).collect()
    assert {tuple(r) for r in got} == {
        ("CUST-1", at("2023-02-01"), at("2023-05-01")), ("CUST-1", at("2023-07-01"), None), ("CUST-3", at("2023-01-01"), at("2023-01-02"))}


def test_sales_during_locks_include_the_first_moment_and_not_the_last(spark, scratch_dir):
    exports = [profile("CUST-1", "2023-02-01", lock="true"), profile("CUST-1", "2023-03-01"), profile("CUST-1", "2023-06-01", lock="true")]
    times = ["2023-01-31 23:59:59", "2023-02-01 00:00:00", "2023-02-28 23:59:59", "2023-03-01 00:00:00", "2024-01-01"]
    rows = [{"OrderID": when, "OrderDate": when} for when in times] + [{"OrderID": times[1], "OrderDate": times[1], "ProductID": "q", "ReturnFlag": 1}, {"OrderID": "x", "CustomerID": "CUST-2"}]
    got = fraud_audit.run_fraud_audit(spark, clean_ledger(ledger(spark, rows)), spark.createDataFrame(exports, PROFILE_SCHEMA), scratch_dir).collect()
    assert {tuple(r) for r in got} == {
        ("CUST-1", at("2023-02-01"), at("2023-03-01"), 2, 3, 30.0, 15.0, 1, at("2023-02-28 23:59:59")),
        ("CUST-1", at("2023-06-01"), None, 1, 1, 10.0, 5.0, 0, at("2024-01-01")),
    }


def test_corrections_tell_changed_added_removed_and_repeated_lines_apart(spark):
    """Made-up extracts; the time of extraction never counts as a change."""
    first = [{"OrderID": o} for o in ("same", "fee", "gone", "again", "more", "twice", "twice", "mixed")] + [{"OrderID": "mixed", "Quantity": 2}, {"OrderID": "blank", "Region": None}]
    second = [{"OrderID": "same"}, {"OrderID": "fee", "PaymentProcessingFee": 0.5, "Transaction_Log": "fee corrected"}, {"OrderID": "again"}, {"OrderID": "again"},
              {"OrderID": "more"}, {"OrderID": "more", "Quantity": 3}, {"OrderID": "twice"}, {"OrderID": "twice", "SellingPrice": None},
              {"OrderID": "mixed", "Quantity": 2}, {"OrderID": "mixed", "Quantity": 2}, {"OrderID": "blank", "Region": "North"}, {"OrderID": "new", "ProductID": None}]
    later = [row | {"ExtractedAt": at("2024-01-01")} for row in second]
    got = {r.OrderID: tuple(r)[2:] for r in corrections.corrected_lines(ledger(spark, first), ledger(spark, later)).collect()}
    assert got == {
        "fee": (1, 0, 0, 0, "PaymentProcessingFee, Transaction_Log", 0.0), "gone": (0, 0, 1, 0, None, -10.0), "again": (0, 0, 0, 1, None, 0.0),
        "more": (0, 1, 0, 0, None, 30.0), "twice": (1, 0, 0, 0, "SellingPrice", 0.0), "mixed": (0, 0, 1, 1, None, -10.0),
        "blank": (1, 0, 0, 0, "Region", 0.0), "new": (0, 1, 0, 0, None, 10.0),
    }
    assert corrections.corrected_lines(ledger(spark, []), ledger(spark, [])).count() == 0
