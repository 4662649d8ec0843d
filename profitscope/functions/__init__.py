"""Column expressions shared by the operators (all JVM-side built-ins)."""

from profitscope.functions.text import (
    NULL_TOKENS,
    normalize_customer_id,
    null_if_token,
    row_digest,
    strip_ws,
    title_case,
)
from profitscope.functions.dates import month_index, month_key, parse_order_time
from profitscope.functions.numeric import (
    exact_avg,
    exact_sum,
    parse_decimal,
    parse_whole,
    round_half_even,
    zero_sum,
)

__all__ = [
    "NULL_TOKENS",
    "exact_avg",
    "exact_sum",
    "month_index",
    "month_key",
    "normalize_customer_id",
    "null_if_token",
    "parse_decimal",
    "parse_order_time",
    "parse_whole",
    "round_half_even",
    "row_digest",
    "strip_ws",
    "title_case",
    "zero_sum",
]
