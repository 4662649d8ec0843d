"""Spreadsheet workbooks (.xlsx) as a distributed scan.

Workbook files are listed with Spark's binary-file source and decoded on the
executors, one task per file (a workbook is a zip archive and cannot be
split): the first sheet's cells are read from its XML parts, the first row
gives the column names, and the text cells are then typed in Spark like any
other text export. Land large workbook collections as Parquet once.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from profitscope.functions.text import NULL_TOKENS, strip_ws

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = {"r": "http://schemas.openxmlformats.org/package/2006/relationships"}
# Day zero of spreadsheet date serials.
SERIAL_EPOCH = "1899-12-30 00:00:00"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{NS['m']}}}t"))


def first_sheet_rows(content: bytes) -> list[list[str | None]]:
    """Cell texts of the first sheet, row by row (missing cells are None)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        book = ET.fromstring(z.read("xl/workbook.xml"))
        first = book.find("m:sheets/m:sheet", NS)
        rid = first.get(f"{{{REL_NS}}}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("r:Relationship", PKG_REL_NS) if r.get("Id") == rid)
        sheet_path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", NS)]
        sheet = ET.fromstring(z.read(sheet_path))
    rows = []
    for row in sheet.iterfind("m:sheetData/m:row", NS):
        cells: dict[int, str | None] = {}
        for pos, c in enumerate(row.findall("m:c", NS)):
            idx = _column_index(c.get("r")) if c.get("r") else pos
            kind, v = c.get("t"), c.find("m:v", NS)
            if kind == "s":
                cells[idx] = shared[int(v.text)] if v is not None else None
            elif kind == "inlineStr":
                cells[idx] = _text(c.find("m:is", NS))
            elif kind == "b":
                cells[idx] = None if v is None else ("True" if v.text == "1" else "False")
            else:
                cells[idx] = None if v is None else v.text
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def read_workbooks(spark: SparkSession, path: str, schema: StructType, date_columns: tuple[str, ...] = (),
                   null_tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """The first sheet of every workbook under ``path``, typed by ``schema``.

    Header names are stripped of white space and matched to ``schema`` by
    name. Columns in ``date_columns`` hold date serials; they are turned into
    ``yyyy-MM-dd HH:mm:ss`` text (or cast, when the schema type is a time).
    """
    names = schema.fieldNames()
    text_schema = StructType([StructField(n, StringType(), True) for n in names] + [StructField("_file", StringType())])

    def decode(batches):
        for pdf in batches:
            for file_path, content in zip(pdf["path"], pdf["content"]):
                rows = first_sheet_rows(bytes(content))
                if not rows:
                    continue
                header = [(h or "").strip() for h in rows[0]]
                position = {h: i for i, h in enumerate(header)}
                body = [[r[position[n]] if n in position and position[n] < len(r) else None for n in names]
                        for r in rows[1:]]
                frame = pd.DataFrame(body, columns=names, dtype=object)
                frame["_file"] = file_path
                yield frame

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select("path", "content")
    text = files.mapInPandas(decode, text_schema)
    cols = []
    for f in schema.fields:
        c = F.when(~strip_ws(f.name).isin(*null_tokens), F.col(f.name))
        if f.name in date_columns:
            serial = F.timestamp_add("SECOND", (strip_ws(c).try_cast("double") * 86400).cast("bigint"),
                                     F.lit(SERIAL_EPOCH).cast("timestamp_ntz"))
            c = F.coalesce(F.date_format(serial, "yyyy-MM-dd HH:mm:ss"), c)
        cols.append((c if isinstance(f.dataType, StringType) else strip_ws(c).try_cast(f.dataType)).alias(f.name))
    return text.select(*cols)
