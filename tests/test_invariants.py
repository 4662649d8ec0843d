"""Laws the reports obey whatever the data, and the shape of their plans."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from profitscope.operators import finance as fi
from profitscope.operators import products as pr
from profitscope.plans import reports
from profitscope.plans.inputs import CleanInputs


def test_enrichment_keeps_one_row_per_clean_line(spark, odd):
    assert reports.enriched_master(spark, odd).count() == reports.clean_ledger(spark, odd).count()


def test_storage_allocation_sums_to_its_total(spark, sf001):
    inp = CleanInputs(spark, sf001)
    total = fi.storage_cost_total(pr.applied_storage_fees(inp.raw.sku_summary, inp.raw.storage_rates)).first()[0]
    allocated = reports.storage_cost_allocation(spark, sf001).agg(F.sum("EstimatedWarehouseStorageCost")).first()[0]
    assert math.isclose(allocated, total, rel_tol=1e-9)


def test_retention_is_one_at_offset_zero_and_never_above_cohort(spark, odd):
    ret = reports.cohort_retention(spark, odd)
    assert ret.filter("MonthsLater = 0 and RetentionRate != 1.0").count() == 0
    assert ret.filter("CustomersActive > CohortSize").count() == 0
    curve = {r.MonthsLater: r.MeanRetention for r in reports.retention_curve(spark, odd).collect()}
    assert curve[0] == 1.0 and sorted(curve) == list(range(len(curve)))


def test_marketing_shares_add_up_to_100(spark, odd):
    sums = reports.marketing_channel_share(spark, odd).groupBy("Month").agg(F.sum("SharePct").alias("s")).collect()
    assert all(r.s is None or math.isclose(r.s, 100.0, rel_tol=1e-9) for r in sums)


def test_dead_stock_sweep_is_monotone_and_contains_the_rule(spark, odd):
    grid = {(r.MinDays, r.MaxMargin): r.FlaggedSkus for r in reports.dead_stock_threshold_sweep(spark, odd).collect()}
    for (d, m), n in grid.items():
        for (d2, m2), n2 in grid.items():
            if d2 <= d and m2 >= m:
                assert n2 >= n
    assert grid[(60, 0.5)] == reports.dead_stock_skus(spark, odd).count()


def test_quarantine_accepts_exactly_the_clean_rows(spark, odd):
    q = reports.ledger_quarantine(spark, odd)
    assert q.count() == CleanInputs(spark, odd).raw.ledger_lines.count()
    assert q.filter("reason is null").count() == reports.clean_ledger(spark, odd).count()


@pytest.mark.parametrize("name", ["customers_by_channel_month", "sku_performance", "monthly_profitability",
                                  "cohort_summary", "board_metrics"])
def test_results_do_not_depend_on_partitioning(spark, odd, name):
    plan = getattr(reports, name)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for parts in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        results.append(sorted((tuple(r) for r in plan(spark, odd).collect()), key=repr))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF")


@pytest.mark.parametrize("name", ["clean_ledger", "clean_profiles", "enriched_master", "customers_by_channel_month",
                                  "sku_performance", "customer_behavior", "monthly_profitability", "board_metrics",
                                  "ledger_quarantine", "transaction_log_events", "approx_line_revenue_quantiles"])
def test_report_plans_stay_in_the_jvm(spark, odd, name):
    plan = getattr(reports, name)(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert not PYTHON_NODES.search(plan)


def test_set_based_reports_scan_only_key_columns(spark, odd):
    plan = reports.cohort_retention(spark, odd)._jdf.queryExecution().executedPlan().toString()
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "CustomerID" in schema and "OrderDate" in schema
    assert "Transaction_Log" not in schema and "SellingPrice" not in schema
