"""SQL text helpers for the reference queries kept beside each operator.

The reference SQL states what an operator returns in plain SQL over the raw
tables; tests run it in an embedded SQL engine and compare the results with
the Spark operators.
"""

# The white-space class of profitscope.functions.text, in SQL regex syntax.
WS = r"[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]"


def strip(expr: str) -> str:
    """SQL for stripping Unicode white space around ``expr``."""
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


NULL_TOKEN_LIST = "('', 'N/A', 'n/a', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', '-', '#N/A')"
DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
WHOLE_RE = r"^[+-]?[0-9]+(\.0*)?$"


def parse_decimal(expr: str) -> str:
    s = strip(expr)
    return (
        f"CASE WHEN {s} NOT IN {NULL_TOKEN_LIST} AND regexp_matches({s}, '{DECIMAL_RE}') "
        f"THEN TRY_CAST({s} AS DOUBLE) END"
    )


def parse_whole(expr: str) -> str:
    s = strip(expr)
    return (
        f"CASE WHEN {s} NOT IN {NULL_TOKEN_LIST} AND regexp_matches({s}, '{WHOLE_RE}') "
        f"THEN TRY_CAST(regexp_replace({s}, '\\.0*$', '') AS BIGINT) END"
    )


def exact_sum(expr: str) -> str:
    return f"CAST(SUM(CAST({expr} AS DECIMAL(38,10))) AS DOUBLE)"


def zero_sum(expr: str) -> str:
    return f"COALESCE({exact_sum(expr)}, 0.0)"


def exact_avg(expr: str) -> str:
    return f"({exact_sum(expr)} / NULLIF(COUNT({expr}), 0))"


def round_even(expr: str, places: int) -> str:
    scale = float(10**places)
    return f"(round_even(({expr}) * {scale}, 0) / {scale})"


def customer_id(expr: str) -> str:
    return (
        f"COALESCE(NULLIF(regexp_extract({expr}, 'CUST-[0-9]+', 0), ''), "
        f"NULLIF({strip(expr)}, ''))"
    )


ORDER_TIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def order_time(expr: str) -> str:
    s = strip(expr)
    return f"CASE WHEN regexp_matches({s}, '{ORDER_TIME_RE}') THEN TRY_CAST({s} AS TIMESTAMP) END"


def month_index(expr: str) -> str:
    return f"(CAST(substr({expr}, 1, 4) AS BIGINT) * 12 + CAST(substr({expr}, 6, 2) AS BIGINT))"


def title_case(expr: str) -> str:
    """SQL for title case: a letter after any non-letter is upper case, the others lower."""
    runs = f"regexp_extract_all(lower({expr}), '\\P{{L}}*\\p{{L}}*')"
    rest = "regexp_replace(p, '^\\P{L}*', '')"
    return (f"array_to_string(list_transform({runs}, lambda p: regexp_extract(p, '^\\P{{L}}*') || "
            f"upper(substr({rest}, 1, 1)) || substr({rest}, 2)), '')")
