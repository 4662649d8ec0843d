"""Results stay whole and equal under other layouts, time zones and file orders."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from profitscope.operators import cleaning, finance, products
from profitscope.plans import incremental, reports
from profitscope.sources import files
from profitscope.sources.raw import LEDGER_SCHEMA, RawSources
from profitscope.streaming import jobs


@pytest.mark.parametrize("partitions", [4, 8, 200])
def test_bottom_fraction_of_many_rows(spark, partitions):
    rows = spark.range(200_003).select("id", F.when(F.col("id") % 3 == 0, 0.0).otherwise((F.col("id") * 7919 % 100_003).cast("double")).alias("value"))
    got = products.bottom_fraction(rows, ["value", "id"], 0.4, partitions).agg(F.count("*"), F.max(F.struct("value", "id"))).first()
    wanted = math.ceil(0.4 * 200_003)
    last = rows.orderBy("value", "id").limit(wanted).agg(F.max(F.struct("value", "id"))).first()[0]
    assert tuple(got) == (wanted, last)


def line(order: str, extracted: dt.datetime) -> dict:
    """A ledger line made up for the test."""
    return {
        "OrderID": order, "OrderDate": "2022-01-05", "CustomerID": "CUST-0000000001", "ProductID": "SKU-0000001", "Category": "Yoga", "Region": "North",
        "Quantity": 1, "SellingPrice": 10.0, "CostPrice": 4.0, "ShippingCost": 1.0, "PaymentProcessingFee": 0.5, "ShippingProvider": "Post",
        "ReturnFlag": 0, "Transaction_Log": "", "ExtractedAt": extracted,
    }


def ledger(spark, rows):
    return spark.createDataFrame([tuple(row[f.name] for f in LEDGER_SCHEMA) for row in rows], LEDGER_SCHEMA)


def test_increments_hold_all_lines_in_any_time_zone(spark, scratch_dir):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = ledger(spark, [line("a", dt.datetime(2022, 1, 31, 23, 30)), line("b", dt.datetime(2022, 2, 1, 0, 10)), line("c", dt.datetime(2022, 2, 28, 23, 59))])
        incremental.load_ledger_increments(spark, rows, f"{scratch_dir}/ledger", incremental.month_bounds(rows))
        assert incremental.loaded_ledger(spark, f"{scratch_dir}/ledger").count() == 3
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_streamed_lines_count_however_late_their_file_lands(spark, scratch_dir):
    for name, day in (("1", 20), ("2", 1), ("3", 10)):
        ledger(spark, [line(f"order-{name}", dt.datetime(2022, 1, day))]).coalesce(1).write.parquet(f"{scratch_dir}/landing/{name}")
        jobs.run_sku_running_totals(spark, f"{scratch_dir}/landing/*", f"{scratch_dir}/out", f"{scratch_dir}/checkpoint", 1, 2)
    assert [row.asDict()["Lines"] if "Lines" in row else row[1] for row in jobs.sku_running_totals(spark, f"{scratch_dir}/out").collect()] == [3]


def test_daily_revenue_holds_only_the_columns_it_needs(spark, scratch_dir, monkeypatch):
    held = []
    monkeypatch.setattr(jobs, "_once", lambda update: lambda batch, number: (held.append(set(batch.columns)), update(batch, number)))
    ledger(spark, [line("a", dt.datetime(2022, 1, 1))]).write.parquet(f"{scratch_dir}/landing/1")
    jobs.run_daily_revenue(spark, f"{scratch_dir}/landing/*", f"{scratch_dir}/out", f"{scratch_dir}/checkpoint", state_partitions=2)
    assert held[0] == {"OrderID", "ProductID", "Day", "OrderDate", "ExtractedAt", "LineRevenue"}
    assert jobs.daily_revenue(spark, f"{scratch_dir}/out").count() == 1


def test_a_document_cut_short_is_set_aside(spark, scratch_dir):
    spark.createDataFrame([('{"usr_profile_CUST-1": {"a": 1}',), ('{"usr_profile_CUST-2": {"a": 1}}',)], "value string").write.text(f"{scratch_dir}/json")
    got = files.read_keyed_json(spark, f"{scratch_dir}/json", whole_documents=False)
    assert {row.profile_key for row in got.collect()} == {files.UNREADABLE, "usr_profile_CUST-2"}


def test_payloads_with_odd_sections_count_and_payloads_with_more_text_do_not(spark):
    # Payloads made up for the test.
    payloads = {
        "whole": '{"account_details": {"geo_segmentation": {"macro_region": "East"}}, "financial_metrics_v2": {"risk_factors": {"fraud_lock": null}}}',
        "odd": '{"account_details": {"geo_segmentation": "East"}, "financial_metrics_v2": {"risk_factors": [1], "status": {"reward_points": "12"}}}',
        "tail": '{"a": 1} tail', "two": '{"a": 1}, {"b": 2}', "cut": '{"a": {"b": 1}', "list": "[1]", "empty": "", "null": None,
    }
    rows = spark.createDataFrame(list(payloads.items()), "profile_key string, payload string").withColumn("exported_at", F.lit("2024-01-01").cast("timestamp_ntz"))
    got = {r.profile_key: r for r in cleaning.parse_profiles(rows).collect()}
    assert {key for key, row in got.items() if row.valid} == {"whole", "odd"}
    assert (got["whole"].macro_region, got["whole"].fraud_lock_state) == ("East", "null")
    assert (got["odd"].macro_region, got["odd"].reward_points, got["odd"].fraud_lock_state) == (None, 12, "absent")


def test_marketing_pivot_takes_any_channel_name(spark):
    rows = spark.createDataFrame([("2024-01", "Email", 1.0), ("2024-01", "email ", 2.0), ("2024-01", "shop.example", 4.0), ("2024-02", "a`b", 8.0)], "Month string, Channel string, AdSpend double")
    months = spark.createDataFrame([("2024-01",), ("2024-03",)], "Month string")
    long = finance.marketing_by_month_column(finance.booked_marketing_rows(rows))
    cells = {(r.Month, r.ColumnName): r.Spend for r in finance.marketing_channel_pivot_long(long, months).collect()}
    assert len(cells) == 8 and sum(cells.values()) == 7
    wide = finance.marketing_pivot(long, months, finance.channel_columns(long))
    assert wide.columns == ["Month", "Marketing_Email", "Marketing_a`b", "Marketing_shop.example"]
    assert sorted(map(tuple, wide.collect())) == [("2024-01", 3.0, 0.0, 4.0), ("2024-03", 0.0, 0.0, 0.0)]


def test_the_order_table_is_found_by_the_columns_that_files_have(spark, sf0001, scratch_dir):
    for name, table in RawSources(spark, sf0001).as_landed().items():
        if name == "marketing_spend":
            table = table.selectExpr("Month AS order_date", "Channel AS customer", "AdSpend AS amount")
        table.write.parquet(f"{scratch_dir}/{name}.parquet")
    scores = {r.table_name: (r.score, r.chosen) for r in reports.detect_order_table(spark, scratch_dir).collect()}
    assert scores["marketing_spend"] == (4, True) and scores["ledger_lines"] == (3, False)
