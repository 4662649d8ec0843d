"""Text expressions: Unicode-aware stripping, title case, null tokens, ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when stripping text: ASCII controls
# \t \n \v \f \r, the separators \x1c-\x1f, NEL, and every Unicode separator.
WS_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]"
_STRIP_PATTERN = f"^{WS_CLASS}+|{WS_CLASS}+$"

# Cell values that mean "missing" in exported text tables.
NULL_TOKENS = ("", "N/A", "n/a", "NA", "nan", "NaN", "NULL", "null", "None", "-", "#N/A")

# A customer id inside free text: the literal CUST- and its digits.
CUSTOMER_ID_PATTERN = "CUST-[0-9]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (Spark's trim only knows spaces)."""
    return F.regexp_replace(_col(c), _STRIP_PATTERN, "")


def null_if_token(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Null when the stripped text is one of ``tokens``; otherwise the text unchanged."""
    c = _col(c)
    return F.when(~strip_ws(c).isin(*tokens), c)


def title_case(c: Column | str) -> Column:
    """Title case where a letter is upper-cased when it follows any non-letter.

    ``men's`` becomes ``Men'S`` and ``eco-friendly`` becomes ``Eco-Friendly``.
    The text is cut into runs of non-letters followed by letters; each run's
    first letter is upper-cased and the others lower-cased.
    """
    runs = F.regexp_extract_all(F.lower(_col(c)), F.lit(r"(\P{L}*\p{L}*)"), 1)
    return F.array_join(
        F.transform(
            runs,
            lambda run: F.concat(
                F.regexp_extract(run, r"^\P{L}*", 0),
                F.upper(F.substring(F.regexp_replace(run, r"^\P{L}*", ""), 1, 1)),
                F.substring(F.regexp_replace(run, r"^\P{L}*", ""), 2, 1 << 30),
            ),
        ),
        "",
    )


def normalize_customer_id(c: Column | str) -> Column:
    """First ``CUST-<digits>`` in the text; else the stripped text; blank gives null."""
    c = _col(c)
    return F.coalesce(
        F.nullif(F.regexp_extract(c, CUSTOMER_ID_PATTERN, 0), F.lit("")),
        F.nullif(strip_ws(c), F.lit("")),
    )


# JSON text cuts times to milliseconds unless told otherwise.
WHOLE_TIMES = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def row_digest(df, columns: list[str], long_texts: tuple[str, ...] = ()) -> Column:
    """SHA-256 of the listed columns, equal exactly when the values are equal.

    Used as a fixed-size stand-in for wide or long columns in a deduplication
    key, so the shuffle carries 32 bytes instead of the text. Floating values
    are normalised first (-0.0 as 0.0, one NaN), matching how Spark compares
    them when it deduplicates rows. ``long_texts`` are hashed by themselves first,
    which is cheaper than writing them out as part of the row.
    """
    from pyspark.sql.types import DoubleType, FloatType

    types = dict((f.name, f.dataType) for f in df.schema.fields)
    parts = []
    for name in columns:
        c = F.col(name)
        if isinstance(types[name], (DoubleType, FloatType)):
            c = F.when(F.isnan(c), F.lit(float("nan"))).when(c == 0, F.lit(0.0)).otherwise(c)
        elif name in long_texts:
            c = F.sha2(c, 256)
        parts.append(c.alias(name))
    return F.sha2(F.to_json(F.struct(*parts), {"ignoreNullFields": "false", **WHOLE_TIMES}), 256)
