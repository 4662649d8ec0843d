"""Compare a Spark result with the same query run as SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
from pyspark.sql import DataFrame

RAW_TABLES = [
    "ledger_lines", "profile_records", "sku_summary", "pnl_monthly",
    "ops_log_lines", "marketing_spend", "storage_rates",
]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0)
                 for v in row)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(df: DataFrame, folder: str, sql: str, rel: float = 1e-9) -> None:
    """Spark rows equal DuckDB rows as multisets (floats within ``rel``), same columns."""
    cols, expected = duckdb_rows(folder, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), f"row counts differ: spark {len(got)} vs sql {len(expected)}"

    def sort_key(row):
        return tuple((v is None, round(v, 6) if isinstance(v, float) else v if v is not None else 0)
                     for v in row)

    got.sort(key=lambda r: repr(sort_key(r)))
    expected.sort(key=lambda r: repr(sort_key(r)))
    bad = [(g, e) for g, e in zip(got, expected) if not all(_close(a, b, rel) for a, b in zip(g, e))]
    assert not bad, f"{len(bad)} rows differ, first: spark {bad[0][0]} vs sql {bad[0][1]}"
