"""Approximate aggregates against brute force, and the fitted models' quality."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from profitscope.ml import returns
from profitscope.plans import reports
from tests.conftest import data_root


def test_distinct_customers_within_five_percent(spark, sf001):
    est = {r.Month: r for r in reports.approx_distinct_customers_by_month(spark, sf001).collect()}
    lines = reports.clean_ledger(spark, sf001)
    exact = {r.Month: r for r in lines.groupBy("Month").agg(F.count(F.lit(1)).alias("n"),
                                                            F.count_distinct("CustomerID").alias("d")).collect()}
    assert est.keys() == exact.keys()
    for m, r in exact.items():
        assert est[m].Lines == r.n
        assert abs(est[m].EstimatedCustomers - r.d) <= 0.05 * r.d


def test_quantiles_within_one_percent_rank(spark, sf001):
    out = {r.CategoryKey: r for r in reports.approx_line_revenue_quantiles(spark, sf001).collect()}
    lines = reports.clean_ledger(spark, sf001).filter(F.col("LineRevenue").isNotNull()).withColumn(
        "k", F.lower(F.trim("Category"))).filter("k is not null and k != ''")
    groups = {}
    for r in lines.select("k", "LineRevenue").collect():
        groups.setdefault(r.k, []).append(r.LineRevenue)
    assert out.keys() == groups.keys()
    for k, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert out[k].Lines == n
        for q, got in ((0.5, out[k].P50), (0.9, out[k].P90), (0.99, out[k].P99)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            target, slack = math.ceil(q * n), math.ceil(0.01 * n)
            assert ranks and min(abs(rk - target) for rk in ranks) <= slack


def test_top_products_cover_every_heavy_product(spark, sf001):
    out = {r.ProductID: r.EstimatedLines for r in reports.approx_top_products(spark, sf001).collect()}
    lines = reports.clean_ledger(spark, sf001).filter(F.col("ProductID").isNotNull())
    n = lines.count()
    exact = {r.ProductID: r["count"] for r in lines.groupBy("ProductID").count().collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(out)
    assert all(exact[p] >= 0.009 * n and abs(out[p] - exact[p]) <= 0.001 * n for p in out)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_return_model_ranks_as_well_as_category_rates_and_is_calibrated(spark, size):
    """Within what chance allows for so few returned lines."""
    folder = f"{data_root()}/{size}"
    scored = reports.return_propensity_model(spark, folder)
    lines = reports.clean_ledger(spark, folder).filter("ReturnFlag is not null").select(
        "Month", F.coalesce(F.lower(F.trim("Category")), F.lit("")).alias("category"), F.col("ReturnFlag").cast("double").alias("label"))
    recent = lines.filter("Month >= '2024-01'")
    assert scored.count() == recent.count() and scored.filter("ReturnFlag is null").isEmpty()
    rates = lines.filter("Month < '2024-01'").groupBy("category").agg(F.avg("label").alias("rate"))
    area = BinaryClassificationEvaluator(rawPredictionCol="rate", labelCol="label").evaluate(recent.join(rates, "category", "left").fillna(0.0))
    labelled = scored.withColumn("label", F.col("ReturnFlag").cast("double"))
    reached = BinaryClassificationEvaluator(rawPredictionCol="ReturnProbability", labelCol="label").evaluate(labelled)
    n, returned, mean = labelled.agg(F.count("*"), F.sum("label"), F.avg("ReturnProbability")).first()
    rate = returned / n
    assert reached >= area - 0.01 - 0.3 / math.sqrt(returned)
    assert abs(mean - rate) <= 0.02 + 2 * math.sqrt(rate * (1 - rate) / n)
    assert scored.filter("ReturnProbability < 0 or ReturnProbability > 1").isEmpty()


def test_return_model_finds_signals_of_products_customers_and_orders(spark):
    """Made-up lines: returns depend on the tier, the SKU's return rate and the price; the other features are noise."""
    rng = np.random.default_rng(5)
    n = 6000
    tier, rate, price, chance, noise = rng.integers(0, 3, n), rng.random(n), rng.random(n), rng.random(n), rng.random((n, len(returns.NUMERIC)))
    flag = chance < 0.05 + 0.2 * (tier == 2) + 0.3 * rate + 0.2 * price
    rows = pd.DataFrame(noise, columns=returns.NUMERIC).assign(
        OrderID="o", ProductID="p", Month=np.where(np.arange(n) % 4, "2023-05", "2024-02"), ReturnFlag=flag.astype(int), ReturnRate=rate, SellingPrice=price,
        **{c: rng.choice(["a", "b"], n) for c in returns.CATEGORICAL})
    rows["LoyaltyTier"] = tier.astype(str)
    features = spark.createDataFrame(rows)
    model = returns.fit_return_model(features)
    weights = dict(zip(returns.NUMERIC, model.stages[-1].coefficients.toArray()[-len(returns.NUMERIC):]))
    assert weights["ReturnRate"] > 0.5 and weights["SellingPrice"] > 0.3
    assert sum(w != 0 for w in weights.values()) <= 4
    assert returns.score_returns(model, features).count() == n // 4


def test_lines_are_spread_before_the_return_model_is_fitted(spark, monkeypatch):
    monkeypatch.setattr(returns, "LINES_A_TASK", 100)
    rows = spark.range(1000).select(F.col("id").cast("string").alias("OrderID"))
    parts = returns.spread(rows.coalesce(1), 1000).groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert len(parts) == 10 and parts.sum() == 1000 and parts.max() < 200
    assert returns.spread(rows.repartition(20), 1000).rdd.getNumPartitions() == 20


def test_rfm_segments_cover_every_buyer(spark, sf001):
    seg = reports.customer_rfm_segments(spark, sf001)
    buyers = reports.clean_ledger(spark, sf001).select("CustomerID").distinct().count()
    assert seg.count() == buyers == seg.select("CustomerID").distinct().count()
    means = seg.groupBy("Segment").agg(F.avg("Monetary").alias("m")).orderBy("Segment").collect()
    assert [r.Segment for r in means] == [1, 2, 3, 4]
    assert [r.m for r in means] == sorted((r.m for r in means), reverse=True)
