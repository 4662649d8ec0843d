"""Readers and writers: round trips through fresh folders."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from profitscope.operators import cleaning as c
from profitscope.plans import reports
from profitscope.sources import files
from profitscope.sources.raw import OPS_LOG_SCHEMA, read_raw


def test_typed_csv_turns_tokens_into_nulls(spark, scratch_dir):
    path = f"{scratch_dir}/t.csv"
    with open(path, "w") as fh:
        fh.write("a,b\nx,1.5\nN/A,#N/A\nNone, 2 \n")
    df = files.read_csv(spark, path, spark.createDataFrame([], "a string, b double").schema)
    assert [tuple(r) for r in df.collect()] == [("x", 1.5), (None, None), (None, 2.0)]


def test_keyed_json_becomes_one_row_per_key(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/profiles")
    doc = {"usr_profile_CUST-1": {"financial_metrics_v2": {"status": {"tier": "Gold"}}},
           "usr_profile_CUST-2": {"financial_metrics_v2": {"status": {"tier": "Bronze"}}}}
    with open(f"{scratch_dir}/profiles/a.json", "w") as fh:
        json.dump(doc, fh)
    rows = files.read_keyed_json(spark, f"{scratch_dir}/profiles").withColumn(
        "exported_at", F.lit("2024-07-01 00:00:00").cast("timestamp_ntz"))
    tiers = {r.profile_key: r.tier for r in c.current_profiles(rows).collect()}
    assert tiers == {"usr_profile_CUST-1": "Gold", "usr_profile_CUST-2": "Bronze"}


def test_delimited_log_keeps_file_and_line_numbers(spark, sf0001, scratch_dir):
    ops = read_raw(spark, sf0001, "ops_log_lines")
    os.makedirs(f"{scratch_dir}/logs")
    by_file = {}
    for r in ops.collect():
        by_file.setdefault(r.source_file, []).append((r.line_no, r.line))
    for name, lines in by_file.items():
        with open(f"{scratch_dir}/logs/{name}", "w") as fh:
            fh.write("\n".join(line for _, line in sorted(lines)) + "\n")
    back = files.read_delimited_log(spark, f"{scratch_dir}/logs")
    assert back.schema == OPS_LOG_SCHEMA or back.columns == OPS_LOG_SCHEMA.fieldNames()
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in ops.collect())


def test_warehouse_reload_gives_the_same_counts(spark, sf0001):
    first = {r.table_name: r.row_count for r in reports.warehouse_load(spark, sf0001).collect()}
    again = {r.table_name: r.row_count for r in reports.warehouse_load(spark, sf0001).collect()}
    assert first == again and first["raw_transactions"] == read_raw(spark, sf0001, "ledger_lines").count()


def test_cleaning_job_rerun_is_idempotent(spark, sf0001):
    a = sorted(tuple(r) for r in reports.track_a_etl(spark, sf0001).collect())
    b = sorted(tuple(r) for r in reports.track_a_etl(spark, sf0001).collect())
    assert a == b and len(a) == reports.clean_ledger(spark, sf0001).count()


def test_unit_economics_job_writes_every_output(spark, sf0001, scratch_dir):
    from profitscope.plans.unit_economics import run_unit_economics

    paths = run_unit_economics(spark, sf0001, f"{scratch_dir}/ue")
    expected = {
        "monthly_profitability": reports.monthly_profitability_wide, "customer_behavior": reports.customer_behavior,
        "behavior_enriched_profiles": reports.behavior_enriched_profiles, "cohort_summary": reports.cohort_summary,
        "cohort_by_channel": reports.cohort_by_channel, "channel_cac_ltv": reports.channel_cac_ltv,
        "sku_contribution": reports.sku_contribution, "bottom_contribution_skus": reports.bottom_contribution_skus,
        "board_metrics": reports.board_metrics,
    }
    for name, plan in expected.items():
        written = spark.read.parquet(paths[name])
        direct = plan(spark, sf0001)
        assert written.columns == direct.columns, name
        assert sorted(map(repr, written.collect())) == sorted(map(repr, direct.collect())), name


def test_keyed_json_lines_split_per_line(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/lines")
    with open(f"{scratch_dir}/lines/a.jsonl", "w") as fh:
        for i, tier in enumerate(["Gold", "Bronze", "Silver"]):
            fh.write(json.dumps({f"usr_profile_CUST-{i}": {"financial_metrics_v2": {"status": {"tier": tier}}}}) + "\n")
    rows = files.read_keyed_json(spark, f"{scratch_dir}/lines", whole_documents=False).withColumn(
        "exported_at", F.lit("2024-07-01 00:00:00").cast("timestamp_ntz"))
    tiers = {r.profile_key: r.tier for r in c.current_profiles(rows).collect()}
    assert tiers == {"usr_profile_CUST-0": "Gold", "usr_profile_CUST-1": "Bronze", "usr_profile_CUST-2": "Silver"}
