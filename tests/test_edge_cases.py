"""Hand-written rows for the rules that the real tables rarely exercise."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from profitscope.functions import normalize_customer_id, title_case
from profitscope.operators import channels as ch
from profitscope.operators import cleaning as c
from profitscope.operators import finance as fi
from profitscope.operators import products as pr
from profitscope.operators import quality as qa
from profitscope.operators.enrichment import PROFILE_ATTRIBUTES, enrich_customers

RAW_PROFILE = "profile_key string, payload string, exported_at timestamp_ntz"
T0 = dt.datetime(2024, 7, 1)


def _payload(lock: str | None) -> str:
    risk = '"return_rate_pct": 5.5' + ("" if lock is None else f', "fraud_lock": {lock}')
    return ('{"acquisition_telemetry": {"source": {"utm_medium": "Search"}}, '
            '"financial_metrics_v2": {"projected_ltv_at_signup_usd": 100.0, "risk_factors": {' + risk + '}}}')


def test_fraud_lock_true_false_absent_null(spark):
    rows = [("usr_profile_CUST-1", _payload("true"), T0), ("usr_profile_CUST-2", _payload("false"), T0),
            ("usr_profile_CUST-3", _payload(None), T0), ("usr_profile_CUST-4", _payload("null"), T0)]
    kept = {r.CustomerID for r in c.clean_profiles(spark.createDataFrame(rows, RAW_PROFILE)).collect()}
    assert kept == {"CUST-2", "CUST-3"}


def test_latest_valid_export_wins_and_truncated_json_is_ignored(spark):
    later = T0 + dt.timedelta(days=1)
    # A truncated export, made up for the test, newer than the valid one.
    rows = [("usr_profile_CUST-1", _payload("false"), T0), ("usr_profile_CUST-1", '{"acquisition_tele', later)]
    out = c.current_profiles(spark.createDataFrame(rows, RAW_PROFILE)).collect()
    assert len(out) == 1 and out[0].exported_at == T0 and out[0].utm_medium == "Search"


def test_customer_id_normalisation(spark):
    df = spark.createDataFrame([("usr_profile_CUST-0042",), ("xCUST-7y",), (" abc ",), ("  ",), (None,),
                                ("\tcust-9 ",)], "c string")
    got = [r[0] for r in df.select(normalize_customer_id("c")).collect()]
    assert got == ["CUST-0042", "CUST-7", "abc", None, None, "cust-9"]


def test_title_case_after_any_non_letter(spark):
    df = spark.createDataFrame([(" eco-friendly gear ",), ("men's",), ("RECOVERY",)], "c string")
    got = [r[0] for r in df.select(title_case(c.strip_ws("c"))).collect()]
    assert got == ["Eco-Friendly Gear", "Men'S", "Recovery"]


def test_eco_flag_and_dead_stock(spark):
    df = spark.createDataFrame([("TRUE",), ("1",), ("yes",), ("no",), (None,), ("maybe",)], "e string")
    assert [r[0] for r in df.select(c.parse_eco_flag("e")).collect()] == [True, True, True, False, None, None]
    grid = spark.createDataFrame([(60, 0.1), (61, 0.5), (61, 0.49), (None, 0.1)], "d bigint, m double")
    flags = [r[0] for r in grid.select(c.dead_stock_flag(F.col("d"), F.col("m"))).collect()]
    assert flags == [False, False, True, False]


def test_order_dates_are_strict(spark):
    df = spark.createDataFrame([("2023-02-30",), ("13/04/2023",), ("2023-1-5",), (" 2023-01-05 ",),
                                ("2023-01-05T10:11:12",), ("TBD",), ("",)], "s string")
    got = [r[0] for r in df.select(c.parse_order_time("s")).collect()]
    assert got == [None, None, None, dt.datetime(2023, 1, 5), dt.datetime(2023, 1, 5, 10, 11, 12), None, None]


def test_zero_revenue_ratios_and_proxy_margin(spark):
    pnl = spark.createDataFrame([("2022-01", 0.0, 1.0, 1.0, 1.0, 1.0, 0.0, 1.0, 1.0, 1)],
                                "Month string, GrossRevenue double, TotalCOGS double, TotalDiscounts double, "
                                "TotalShipping double, TotalPaymentFees double, ActualNetRevenue double, "
                                "MonthlyLaborCost double, WarehouseRent double, SourceLine bigint")
    row = c.clean_pnl(pnl).first()
    assert row.EBITDAMarginPct is None and row.COGSRatePct is None
    total = spark.createDataFrame([(10.0,)], "StorageCostTotal double")
    booked = spark.createDataFrame([], "Month string, Channel string, AdSpend double")
    monthly = fi.monthly_profitability(fi.first_row_per_month(pnl), booked, total).first()
    assert monthly.EBITDA_Proxy_MarginPct == 0.0 and monthly.EstimatedWarehouseStorageCost == 0.0


def test_rate_card_fallback(spark):
    sku = spark.createDataFrame([("P1", "Apparel", "True", "10", "0.5"), ("P2", "Promo", "False", "10", "0.7"),
                                 ("P3", "Promo", "False", "10", "N/A")],
                                "ProductID string, Category string, EcoFriendly string, TotalUnitsSold string, "
                                "StorageCostPerUnit string")
    card = spark.createDataFrame([("Apparel", "Eco-Friendly", 0.4), ("Apparel", "Eco-Friendly", 0.4)],
                                 "Category string, Handling_Type string, Monthly_Storage_Fee_Per_Unit double")
    fees = {r.ProductID: r.AppliedStorageFeePerUnit for r in pr.applied_storage_fees(sku, card).collect()}
    assert fees == {"P1": 0.4, "P2": 0.7, "P3": 0.0}


def test_marketing_all_null_group_is_zero_and_null_channel_dropped(spark):
    rows = [("2022-01", " Search ", None), ("2022-01-01", "Search", None), ("2022-01", None, 5.0),
            ("2022-02 00:00:00", "Email", -2.0), ("2022-02", "Email", 3.0)]
    df = spark.createDataFrame(rows, "Month string, Channel string, AdSpend double")
    out = {(r.Month, r.Channel): r.Spend for r in c.clean_marketing(df).collect()}
    assert out == {("2022-01", "Search"): 0.0, ("2022-02", "Email"): 1.0}


def test_channels_without_customers_and_without_valid_channels(spark):
    spend = spark.createDataFrame([("Radio", 100.0)], "Channel string, TotalAdSpend double")
    current = spark.createDataFrame([("k1", "Search", 10.0)], "profile_key string, utm_medium string, projected_ltv double")
    row = ch.channel_cac_ltv(spend, current).first()
    assert row.NewCustomers == 0 and row.CAC is None and row.LTV_to_CAC is None
    totals = spark.createDataFrame([(1000.0,)], "TotalNetRevenue double")
    savings = ch.channel_reallocation_savings(ch.best_worst_channel(ch.channel_cac_ltv(spend, current)), totals).first()
    assert (savings.WorstChannel, savings.BestChannel, savings.Savings, savings.UpliftPoints) == ("N/A", "N/A", 0.0, 0.0)


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_bottom_fraction_is_exact_for_any_layout(spark, partitions):
    values = [5.0, 1.0, 2.0, 2.0, 2.0, 9.0, 7.0, 3.0, 8.0, 6.0, 4.0]
    rows = [(f"P{i:02d}", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "ProductID string, ContributionProxy double").repartition(partitions)
    out = pr.bottom_fraction(df, ["ContributionProxy", "ProductID"], 0.2, partitions).collect()
    assert sorted((r.ContributionProxy, r.ProductID) for r in out) == [(1.0, "P01"), (2.0, "P02"), (2.0, "P03")]


def test_order_table_detection_ties_go_to_the_first_name(spark):
    tables = {"b_orders": spark.createDataFrame([], "customer_id string, order_date string"),
              "a_orders": spark.createDataFrame([], "cust_id string, order_time string"),
              "sku": spark.createDataFrame([], "ProductID string")}
    out = {r.table_name: (r.score, r.chosen) for r in qa.detect_order_table(qa.column_catalog(spark, tables)).collect()}
    assert out == {"a_orders": (3, True), "b_orders": (3, False), "sku": (0, False)}
    with pytest.raises(ValueError):
        qa.column_catalog(spark, {})


def test_a_customer_with_most_lines_is_split_over_several_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}
    before = {name: spark.conf.get(name, None) for name in settings}
    ids = F.when(F.col("id") % 10 > 0, F.lit("hot")).otherwise(F.col("id").cast("string"))
    lines = spark.range(0, 40_000, 1, 8).select(ids.alias("CustomerID"), F.sha2(F.col("id").cast("string"), 256).alias("OrderID"))
    profiles = spark.range(0, 40_000, 10).select(F.when(F.col("id") == 0, "hot").otherwise(F.col("id").cast("string")).alias("CustomerID"))
    profiles = profiles.groupBy("CustomerID").agg(*[F.max(F.lit("x")).alias(c) for c in PROFILE_ATTRIBUTES])
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = enrich_customers(lines, profiles)
        assert len(joined.collect()) == 40_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
