"""Exported files in their usual layouts land as tables (all contents are made up for the test)."""

from __future__ import annotations

import os

from profitscope.operators.finance import first_row_per_month
from profitscope.plans.landing import land_files
from profitscope.sources.raw import read_raw
from tests.test_workbooks import _workbook


def _export(folder: str, name: str, text: str) -> None:
    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    with open(f"{folder}/{name}", "w") as file:
        file.write(text)


def test_files_land_with_any_column_order_and_broken_documents_aside(spark, scratch_dir):
    exports, out = f"{scratch_dir}/exports", f"{scratch_dir}/landed"
    _export(exports, "ledger_lines/a.csv", "CustomerID,OrderID,Quantity\n CUST-1 ,ORD-1,2\nN/A,ORD-2,x\n")
    _export(exports, "sku_summary/a.csv", "GrossMargin%,ProductID\n0.5,SKU-1\n")
    _export(exports, "pnl_monthly/a.csv", "GrossRevenue,Month\n10.5,2024-01\n99,2024-01\n7,2024-02\n")
    _export(exports, "profile_records/a.json", '{"usr_profile_CUST-1": {"a": 1},\n "usr_profile_CUST-2": {"a": 2}}')
    _export(exports, "profile_records/cut.json", '{"usr_profile_CUST-3": {"a": 1}, "usr_pro')
    _export(exports, "ops_log_lines/ops.sys", "2024-01~Ann\n\n2024-02~Bo\n")
    for name, header, row in [("marketing_spend", ["Month", "Channel", "AdSpend"], ["2024-01", " Search", 5]),
                              ("storage_rates", ["Category", "Handling_Type", "Monthly_Storage_Fee_Per_Unit"], ["Mats", "Standard", 0.5])]:
        os.makedirs(f"{exports}/{name}")
        _workbook(f"{exports}/{name}/a.xlsx", [header, row], [])

    paths = land_files(spark, exports, out)
    ledger = read_raw(spark, out, "ledger_lines").select("OrderID", "CustomerID", "Quantity", "Region")
    assert sorted(map(tuple, ledger.collect())) == [("ORD-1", " CUST-1 ", 2, None), ("ORD-2", "N/A", None, None)]
    assert read_raw(spark, out, "sku_summary").first().GrossMarginPct == "0.5"
    pnl = read_raw(spark, out, "pnl_monthly")
    assert sorted(r.SourceLine for r in pnl.collect()) == [2, 3, 4]
    assert {r.Month: r.GrossRevenue for r in first_row_per_month(pnl).collect()} == {"2024-01": 10.5, "2024-02": 7.0}
    assert {r.profile_key for r in read_raw(spark, out, "profile_records").collect()} == {"usr_profile_CUST-1", "usr_profile_CUST-2"}
    assert [r.file.rsplit("/", 1)[1] for r in spark.read.parquet(paths["unreadable_documents"]).collect()] == ["cut.json"]
    logs = read_raw(spark, out, "ops_log_lines").collect()
    assert sorted(map(tuple, logs)) == [("ops.sys", 1, "2024-01~Ann"), ("ops.sys", 2, ""), ("ops.sys", 3, "2024-02~Bo")]
    assert read_raw(spark, out, "marketing_spend").first().Channel == " Search"
