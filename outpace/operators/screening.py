"""The momentum screen: which symbols and rows reach the models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outpace.session import bounded_broadcast

DEFAULT_THRESHOLD = 3


def latest_date(df: DataFrame):
    """Scalar subquery: the latest date over the whole table (not per symbol)."""
    return df.agg(F.max("date")).scalar()


def laggard_symbols(weekly: DataFrame, threshold: int = DEFAULT_THRESHOLD, as_of=None) -> DataFrame:
    """Symbols whose five-day beat count on the screening date is at or below ``threshold``.

    The screening date is ``as_of`` when given, else the latest date of the
    table. Symbols without a row, or with a NULL count, on that date are not
    laggards.
    """
    on = F.lit(as_of).cast("date") if as_of is not None else latest_date(weekly)
    return (
        weekly.filter((F.col("date") == on) & (F.col("beat_count_5") <= threshold))
        .select("symbol", F.col("date").alias("latest_date"), "beat_count_5")
        .dropDuplicates(["symbol"])
    )


def screen_symbols(weekly: DataFrame, threshold: int = DEFAULT_THRESHOLD, as_of=None) -> DataFrame:
    """Remove every row of each laggard symbol (anti join on a list bounded by one date's symbols)."""
    laggards = laggard_symbols(weekly, threshold, as_of).select("symbol")
    return weekly.join(bounded_broadcast(laggards), "symbol", "left_anti")


def screen_rows(weekly: DataFrame, min_count: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Row-level screen: keep rows whose own beat count is at least ``min_count``."""
    return weekly.filter(F.col("beat_count_5") >= min_count)
