"""Workbook reader on small workbooks built by the test (the cells are made up for the test)."""

from __future__ import annotations

import os
import zipfile

from profitscope.operators import cleaning as c
from profitscope.sources.raw import MARKETING_SCHEMA
from profitscope.sources.workbooks import read_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _cell(ref, value):
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{value}</v></c>'
    if isinstance(value, tuple):
        return f'<c r="{ref}" t="s"><v>{value[0]}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'


def _workbook(path, rows, shared):
    cells = "".join(
        f'<row r="{i + 1}">' + "".join(_cell(f"{col}{i + 1}", v) for col, v in zip("ABC", row) if v is not None)
        + "</row>" for i, row in enumerate(rows))
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                   f'<sheet name="Spend" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}"><Relationship Id="rId1" '
                   f'Type="{REL}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">' + "".join(
            f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{cells}</sheetData></worksheet>')


def test_workbooks_read_as_marketing_rows(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/books")
    # 44562 is the serial of 2022-01-01; shared string 0 is a padded channel name.
    _workbook(f"{scratch_dir}/books/a.xlsx",
              [["Month", "Channel", "AdSpend"], [44562, (0,), 100.5], [44562, "Search", "N/A"]], [" Search "])
    _workbook(f"{scratch_dir}/books/b.xlsx",
              [["Month", " Channel ", "AdSpend"], ["2022-02", "Email", -2], ["2022-02", "Email", 3]], [])
    rows = read_workbooks(spark, f"{scratch_dir}/books", MARKETING_SCHEMA, date_columns=("Month",))
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [("2022-01-01 00:00:00", " Search ", 100.5), ("2022-01-01 00:00:00", "Search", None),
                   ("2022-02", "Email", -2.0), ("2022-02", "Email", 3.0)]
    clean = {(r.Month, r.Channel): r.Spend for r in c.clean_marketing(rows).collect()}
    assert clean == {("2022-01", "Search"): 100.5, ("2022-02", "Email"): 1.0}
