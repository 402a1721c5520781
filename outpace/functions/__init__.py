"""Column expressions: safe division, full-frame rolling aggregates, dates, symbols."""

from outpace.functions.columns import (
    day_of_week,
    div,
    full_frame,
    is_weekday,
    last_friday,
    normalize_symbol,
    split_members,
)

__all__ = [
    "day_of_week",
    "div",
    "full_frame",
    "is_weekday",
    "last_friday",
    "normalize_symbol",
    "split_members",
]
