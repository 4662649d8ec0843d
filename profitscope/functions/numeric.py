"""Numeric expressions: strict text parsing, exact sums and half-even rounding.

Money arrives as doubles. Summing doubles gives results that depend on the
order rows meet in, so partitioning would change the last bits. Sums and means
are taken over DECIMAL(38,10) and only the total is turned back into a double,
which makes every aggregate independent of the partition layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from profitscope.functions.text import NULL_TOKENS, strip_ws

EXACT = "decimal(38,10)"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
WHOLE_TEXT = r"^[+-]?[0-9]+(\.0*)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: Column | str) -> Column:
    """Double from decimal text; null tokens and anything unparseable give null."""
    t = strip_ws(_col(c))
    return F.when(~t.isin(*NULL_TOKENS) & t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def parse_whole(c: Column | str) -> Column:
    """Bigint from whole-number text; null tokens and anything else give null."""
    t = strip_ws(_col(c))
    return F.when(
        ~t.isin(*NULL_TOKENS) & t.rlike(WHOLE_TEXT),
        F.regexp_replace(t, r"\.0*$", "").try_cast("bigint"),
    )


def exact_sum(c: Column | str) -> Column:
    """Sum as a double, accumulated exactly; null when every value is null."""
    return F.sum(_col(c).cast(EXACT)).cast("double")


def zero_sum(c: Column | str) -> Column:
    """Like :func:`exact_sum` but 0 when every value is null."""
    return F.coalesce(exact_sum(c), F.lit(0.0))


def exact_avg(c: Column | str) -> Column:
    """Mean of the non-null values, from an exact sum; null when there are none."""
    c = _col(c)
    return F.try_divide(exact_sum(c), F.count(c).cast("double"))


def round_half_even(c: Column | str, places: int) -> Column:
    """Round the double half-to-even at ``places`` decimals (rint on the scaled value)."""
    scale = float(10**places)
    return F.rint(_col(c) * scale) / scale
