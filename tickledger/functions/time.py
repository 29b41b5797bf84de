"""Day windows. A window is a UTC day closed on the right: ``(D - 1 day, D]``.

A log at exactly midnight belongs to the day that ends then. The session time
zone must be UTC (see :mod:`tickledger.session`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

def one_day() -> Column:
    return F.expr("INTERVAL 1 DAY")


def window_end(ts: Column) -> Column:
    """First UTC midnight at or after ``ts``."""
    return F.date_trunc("day", ts - F.expr("INTERVAL 1 MICROSECOND")) + one_day()


def next_midnight_after(ts: Column) -> Column:
    """First UTC midnight strictly after ``ts``."""
    return F.date_trunc("day", ts) + one_day()


def ts(value) -> Column:
    """A UTC timestamp literal from text such as ``'2025-06-01 00:00:00'`` or a naive UTC datetime.

    Datetimes go through text so the Python process's own zone never shifts them.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value).replace(" UTC", "")).cast("timestamp")


def in_window(col: Column, last, next_) -> Column:
    """``last < col <= next``; either bound may be None for an open side."""
    cond = F.lit(True)
    if last is not None:
        cond = cond & (col > ts(last))
    if next_ is not None:
        cond = cond & (col <= ts(next_))
    return cond


def between(logs, last, next_):
    """Rows of ``logs`` with ``last < block_timestamp <= next``.

    When the table is partitioned by UTC ``block_date`` an inclusive date
    predicate is added as well, because Spark does not derive a partition
    filter from a timestamp filter; it prunes the partitions outside the range.
    """
    cond = in_window(F.col("block_timestamp"), last, next_)
    if "block_date" in logs.columns:
        if last is not None:
            cond = cond & (F.col("block_date") >= F.to_date(ts(last)))
        if next_ is not None:
            cond = cond & (F.col("block_date") <= F.to_date(ts(next_)))
    return logs.where(cond)
