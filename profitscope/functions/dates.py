"""Date expressions: strict order-time parsing and month keys."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from profitscope.functions.text import strip_ws

# Accepted order-time layouts: yyyy-MM-dd HH:mm:ss, yyyy-MM-ddTHH:mm:ss, yyyy-MM-dd.
ORDER_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def parse_order_time(c: Column | str) -> Column:
    """Zoneless timestamp from text in one of the three accepted layouts.

    The layout is checked by a pattern first, then the cast validates the
    calendar (``2023-02-30`` or hour 24 give null). Anything else is null.
    """
    t = strip_ws(F.col(c) if isinstance(c, str) else c)
    return F.when(t.rlike(ORDER_TIME_PATTERN), t.try_cast("timestamp_ntz"))


def month_key(c: Column | str) -> Column:
    """``yyyy-MM`` of a timestamp."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy-MM")


def month_index(c: Column | str) -> Column:
    """year * 12 + month of a ``yyyy-MM`` text, for month offsets."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.substring(c, 1, 4).cast("bigint") * 12 + F.substring(c, 6, 2).cast("bigint"))


def zoneless(moment: datetime) -> Column:
    """A wall-clock time as a literal that no session time zone can shift."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
