"""Incremental loads and streaming jobs: stops, restarts, replays and batch splits
leave the same result as one batch computation over the whole table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from profitscope.operators import cleaning as c
from profitscope.plans import incremental as inc
from profitscope.sources.raw import LEDGER_SCHEMA, read_raw
from profitscope.streaming import jobs, state


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_ledger_increments_resume_after_a_stop(spark, sf0001, scratch_dir):
    raw = read_raw(spark, sf0001, "ledger_lines")
    bounds = inc.month_bounds(raw)
    target = f"{scratch_dir}/ledger"
    assert inc.load_ledger_increments(spark, raw, target, bounds, stop_after=5) == 5
    # A rerun of the last increment (as after a crash before its mark) and the rest.
    inc.load_ledger_increments(spark, raw, target, bounds)
    inc.load_ledger_increments(spark, raw, target, bounds)
    cols = ["OrderID", "OrderDate", "CustomerID", "ProductID", "Month", "LineRevenue", "ExtractedAt"]
    assert _rows(inc.loaded_ledger(spark, target), cols) == _rows(c.clean_ledger(raw), cols)


def test_profile_upsert_is_independent_of_batching(spark, sf0001, scratch_dir):
    raw = read_raw(spark, sf0001, "profile_records")
    days = inc.export_periods(raw)
    inc.upsert_profiles_by_period(spark, raw, f"{scratch_dir}/a", days)
    inc.upsert_profiles_by_period(spark, raw, f"{scratch_dir}/b", list(reversed(days)))
    inc.merge_profile_batch(spark, raw, f"{scratch_dir}/c", 0)
    # Applying the same batches again changes nothing.
    assert inc.upsert_profiles_by_period(spark, raw, f"{scratch_dir}/a", days) == 0
    cols = ["profile_key", "payload", "exported_at"]
    a = _rows(inc.profile_snapshot(spark, f"{scratch_dir}/a"), cols)
    assert a == _rows(inc.profile_snapshot(spark, f"{scratch_dir}/b"), cols)
    assert a == _rows(inc.profile_snapshot(spark, f"{scratch_dir}/c"), cols)
    valid = c.parse_profiles(raw).filter("valid")
    assert len(a) == valid.select("profile_key").distinct().count()


def _land(spark, raw, landing, months):
    bounds = inc.month_bounds(raw)
    for i in months:
        lower = bounds[i - 1] if i > 0 else None
        window = F.col("ExtractedAt") < F.lit(bounds[i])
        if lower is not None:
            window = window & (F.col("ExtractedAt") >= F.lit(lower))
        raw.filter(window).coalesce(1).write.mode("overwrite").parquet(f"{landing}/{bounds[i]:%Y%m}")
    return len(bounds)


def _order_lines(spark, customers):
    """One plain ledger line for each customer id."""
    given = {"OrderDate": F.lit("2024-01-05 10:00:00"), "ProductID": F.lit("SKU-1"), "Quantity": F.lit(1), "SellingPrice": F.lit(2.0), "ExtractedAt": F.lit("2024-01-06 00:00:00")}
    rows = spark.createDataFrame([(f"O{i}", customer) for i, customer in enumerate(customers)], "OrderID string, CustomerID string").withColumns(given)
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA])


def test_fraud_alerts_remember_only_the_lines_of_locked_customers(spark, scratch_dir):
    _order_lines(spark, [f"CUST-{i % 10}" for i in range(50)]).coalesce(1).write.parquet(f"{scratch_dir}/landing/a")
    locked = spark.createDataFrame([("CUST-3",), ("CUST-3",)], "CustomerID string")
    jobs.run_fraud_alerts(spark, f"{scratch_dir}/landing/*", locked, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint", state_partitions=2)
    assert sorted(r.OrderID for r in jobs.fraud_alerts(spark, f"{scratch_dir}/out").collect()) == ["O13", "O23", "O3", "O33", "O43"]
    assert spark.read.format("statestore").load(f"{scratch_dir}/checkpoint").count() == 5


def test_channel_revenue_works_out_the_profiles_once_for_all_batches(spark, scratch_dir):
    for name in "abc":
        _order_lines(spark, [f"CUST-{name}"]).coalesce(1).write.parquet(f"{scratch_dir}/landing/{name}")
    read = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def value(customer):
        read.add(1)
        return 5.0

    profiles = spark.createDataFrame([(f"CUST-{name}", "Email") for name in "abc"], "CustomerID string, AcqChannel string").withColumn("ProjectedLTV", value("CustomerID"))
    jobs.run_channel_revenue(spark, f"{scratch_dir}/landing/*", profiles, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint", state_partitions=2)
    assert [(r.UniqueCustomers, r.TotalRevenue, r.AvgProjectedLTV) for r in jobs.channel_revenue(spark, f"{scratch_dir}/out").collect()] == [(3, 6.0, 5.0)]
    assert read.value == 3


def test_an_interrupted_batch_is_neither_lost_nor_counted_twice(spark, scratch_dir):
    def totals(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"))

    path, schema = f"{scratch_dir}/totals", StructType.fromDDL("k string, n long")

    def batch(n, broken=False):
        rows = spark.createDataFrame([("a", n), ("b", 1)], schema)
        if broken:
            rows = rows.withColumn("n", F.when(F.col("k") == "b", F.raise_error(F.lit("stopped"))).otherwise(F.col("n")))
        return totals(rows).repartition(2, "k")

    def read():
        return _rows(totals(state.read_batches(spark, path, schema)), ["k", "n"])

    assert read() == [] and state.batches(spark, path) == set()
    state.write_batch(batch(1), path, 0)
    with pytest.raises(Exception, match="stopped"):
        state.write_batch(batch(10, broken=True), path, 1)
    assert read() == [("a", 1), ("b", 1)] and state.batches(spark, path) == {0}
    for _ in range(2):
        state.write_batch(batch(10), path, 1)
    state.write_batch(batch(100), path, 2)
    state.write_batch(batch(1), path, 0)
    assert read() == [("a", 111), ("b", 3)] and state.batches(spark, path) == {0, 1, 2}
