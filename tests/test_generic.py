"""General-purpose operators on small hand-written tables."""

from __future__ import annotations

from profitscope.operators import generic as g


def test_standardize_and_strip(spark):
    df = spark.createDataFrame([(" a ", "x", 1.0)], "` Channel ` string, `GrossMargin%` string, AdSpend double")
    out = g.strip_values(g.standardize_columns(df), ["Channel", "Missing"])
    assert out.columns == ["Channel", "GrossMarginPct", "Spend"]
    assert out.first().Channel == "a"


def test_coerce_numeric_with_fill(spark):
    df = spark.createDataFrame([("1.5",), ("N/A",), ("abc",), (None,)], "v string")
    assert [r.v for r in g.coerce_numeric(df, ["v"], fill=0).collect()] == [1.5, 0.0, 0.0, 0.0]
    assert [r.v for r in g.coerce_numeric(df, ["v"]).collect()] == [1.5, None, None, None]


def test_collapse_first_uses_the_explicit_order(spark):
    df = spark.createDataFrame([("2022-01", 3, 10.0), ("2022-01", 2, 20.0), ("2022-02", 5, 1.0)],
                               "Month string, SourceLine bigint, Labor double")
    out = {r.Month: (r.SourceLine, r.Labor) for r in g.collapse_first(df, ["Month"], ["SourceLine"]).collect()}
    assert out == {"2022-01": (2, 20.0), "2022-02": (5, 1.0)}


def test_top_groups_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", 3.0), (None, 9.0)], "k string, v double")
    assert [(r.k, r.rank) for r in g.top_groups(df, "k", "v", 2).collect()] == [("c", 1), ("a", 2)]
    assert [r.k for r in g.top_groups(df, "k", None, 3).collect()] == ["a", "b", "c"]
