"""Scalar and window column builders.

All of these return plain Spark ``Column`` expressions, so they stay inside
whole-stage code generation and never evaluate Python per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def div(a: Column | str, b: Column | str) -> Column:
    """``a / b`` with IEEE results at zero: +/-infinity by the sign of ``a``, NULL for 0/0.

    Spark's ANSI mode raises on division by zero, and ``try_divide`` returns
    NULL; the indicators need the infinities a zero-volume session produces.
    """
    a, b = _col(a), _col(b)
    return (
        F.when(b != 0, a / b)
        .when((b == 0) & (a > 0), F.lit(_INF))
        .when((b == 0) & (a < 0), F.lit(-_INF))
    )


def full_frame(x: Column | str, n: int, agg: Callable[[Column], Column], window: WindowSpec) -> Column:
    """``agg(x)`` over the current and ``n - 1`` previous rows, NULL until ``n`` values exist."""
    x = _col(x)
    frame = window.rowsBetween(-(n - 1), Window.currentRow)
    return F.when(F.count(x).over(frame) == n, agg(x).over(frame))


def normalize_symbol(c: Column | str) -> Column:
    """Ticker text with surrounding white space removed, upper-cased."""
    return F.upper(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def day_of_week(c: Column | str) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(_col(c))


def is_weekday(c: Column | str) -> Column:
    """True for Monday to Friday."""
    return F.weekday(_col(c)) < 5


def last_friday(c: Column | str) -> Column:
    """Latest Friday on or before the date."""
    return F.next_day(F.date_sub(_col(c), 7), "FRI")


def split_members(c: Column | str) -> Column:
    """Comma-joined member list -> array of clean symbols, empty elements dropped."""
    parts = F.transform(F.split(_col(c), ","), lambda s: normalize_symbol(s))
    return F.filter(parts, lambda s: s != "")
