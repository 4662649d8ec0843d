"""General-purpose table operators the cleaners and reports are built from.

They work on any DataFrame, so a new export with other column names or keys
can reuse them: header standardisation, value stripping, numeric coercion,
keep-first collapsing by an explicit order, report ordering and top groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profitscope.functions import parse_decimal, strip_ws, zero_sum

# Header renames applied by standardize_columns: the margin and spend columns
# as some exports name them, and the names the jobs use.
DEFAULT_RENAMES = {"GrossMargin%": "GrossMarginPct", "AdSpend": "Spend"}


def standardize_columns(df: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Strip white space around column names, then apply ``renames`` (absent names are skipped)."""
    renames = DEFAULT_RENAMES if renames is None else renames
    stripped = df.toDF(*[c.strip() for c in df.columns])
    present = {k: v for k, v in renames.items() if k in stripped.columns}
    return stripped.withColumnsRenamed(present) if present else stripped


def strip_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Strip Unicode white space from the listed text columns that exist."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: strip_ws(c) for c in present}) if present else df


def coerce_numeric(df: DataFrame, columns: list[str], fill: float | None = None) -> DataFrame:
    """Parse the listed columns as numbers (invalid text gives null, or ``fill`` when given)."""
    def parsed(c: str) -> Column:
        v = parse_decimal(F.col(c).cast("string"))
        return F.coalesce(v, F.lit(float(fill))) if fill is not None else v
    return df.withColumns({c: parsed(c) for c in columns if c in df.columns})


def collapse_first(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep, per key, the row that comes first by ``order`` (an explicit order, never file order).

    A grouped ``min_by`` over a struct of the other columns, so the rows of a
    key are combined map-side instead of sorted in one task.
    """
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*others), F.struct(*order)).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in others])


def order_report(df: DataFrame, ascending: list[str] = (), descending: list[str] = ()) -> DataFrame:
    """Sort a report: descending keys first, then ascending ones, nulls last."""
    return df.orderBy(*[F.desc_nulls_last(c) for c in descending], *[F.asc_nulls_last(c) for c in ascending])


def top_groups(df: DataFrame, key: str, measure: str | None, k: int) -> DataFrame:
    """The ``k`` values of ``key`` with the largest sum of ``measure`` (row count when None).

    Ties go to the smaller key. Null keys are left out.
    """
    value = F.count(F.lit(1)) if measure is None else zero_sum(measure)
    agg = df.filter(F.col(key).isNotNull()).groupBy(key).agg(value.alias("value"))
    rank = F.row_number().over(Window.orderBy(F.desc("value"), F.asc(key)))
    return agg.orderBy(F.desc("value"), F.asc(key)).limit(k).withColumn("rank", rank)


def drop_invalid_rows(df: DataFrame, required: list[str]) -> DataFrame:
    """Rows where every ``required`` column is present (not null)."""
    return df.dropna(subset=required)
