"""The command line lists every report and runs one into a folder."""

from __future__ import annotations

from profitscope.__main__ import main, report_plans


def test_every_report_is_listed():
    plans = report_plans()
    assert {"customers_by_channel_month", "board_metrics", "track_a_etl", "monthly_profitability"} <= set(plans)


def test_report_written_to_a_folder(spark, sf0001, scratch_dir):
    assert main(["report", "cohort_summary", "--sources", sf0001, "--out", f"{scratch_dir}/out"]) == 0
    assert spark.read.parquet(f"{scratch_dir}/out").count() > 0
