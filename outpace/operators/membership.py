"""Index membership: clean snapshots, as-of lookups and point-in-time universes.

Membership is small next to the bar panel: at most a few thousand members
per effective date and a handful of effective dates per quarter. Lookups
therefore map each date to the snapshot in force (one row per date) and join
members by equality on that snapshot date, never by a range condition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outpace.functions import split_members
from outpace.schema import BENCHMARK_SYMBOL
from outpace.session import bounded_broadcast


def snapshot_members(index_lists: DataFrame) -> DataFrame:
    """One row per distinct (effective_date, symbol) over all pages of a date."""
    return (
        index_lists.select("effective_date", F.explode(split_members("tickers")).alias("symbol"))
        .distinct()
    )


def effective_dates(index_lists: DataFrame) -> DataFrame:
    """Distinct effective dates with the next one as ``valid_to`` (NULL for the last).

    One row per effective date: a few per year, so the ordered window runs on
    a tiny frame.
    """
    dates = index_lists.select("effective_date").distinct()
    w = Window.partitionBy(F.lit(0)).orderBy("effective_date")
    return dates.withColumn("valid_to", F.lead("effective_date", 1).over(w))


def membership_snapshots(index_lists: DataFrame) -> DataFrame:
    """Clean membership rows with each snapshot's validity end."""
    members = snapshot_members(index_lists)
    spans = bounded_broadcast(effective_dates(index_lists))
    return members.join(spans, "effective_date").select("effective_date", "symbol", "valid_to")


def universe_as_of(index_lists: DataFrame, as_of) -> DataFrame:
    """Members in force on ``as_of``: the latest snapshot on or before it (empty if none)."""
    day = F.lit(as_of).cast("date")
    snap = index_lists.filter(F.col("effective_date") <= day).agg(F.max("effective_date")).scalar()
    return (
        snapshot_members(index_lists.filter(F.col("effective_date") == snap))
        .select("symbol", F.col("effective_date").alias("snapshot_date"))
    )


def snapshot_for_dates(dates: DataFrame, index_lists: DataFrame, date_col: str = "date") -> DataFrame:
    """Backward as-of lookup: for each date, the latest effective date on or before it.

    Dates before the first snapshot get none and are dropped. Both inputs are
    bounded by the calendar (one row per date), so the ordered union is small.
    """
    eff = index_lists.select(F.col("effective_date").alias("d")).distinct().withColumn("is_snap", F.lit(True))
    asked = dates.select(F.col(date_col).alias("d")).distinct().withColumn("is_snap", F.lit(False))
    w = (
        Window.partitionBy(F.lit(0))
        .orderBy("d", F.col("is_snap").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    both = eff.unionByName(asked).withColumn(
        "snapshot_date", F.last(F.when(F.col("is_snap"), F.col("d")), ignorenulls=True).over(w)
    )
    return both.filter(~F.col("is_snap") & F.col("snapshot_date").isNotNull()).select(
        F.col("d").alias(date_col), "snapshot_date"
    )


def universe_history(dates: DataFrame, index_lists: DataFrame) -> DataFrame:
    """Point-in-time membership: one row per (date, member in force on that date)."""
    day_map = bounded_broadcast(snapshot_for_dates(dates, index_lists))
    members = snapshot_members(index_lists).withColumnRenamed("effective_date", "snapshot_date")
    return members.join(day_map, "snapshot_date").select("date", "symbol", "snapshot_date")


def point_in_time(bars: DataFrame, index_lists: DataFrame, benchmark: str = BENCHMARK_SYMBOL) -> DataFrame:
    """Bars of symbols that were members on the bar's own date, plus every benchmark bar.

    Each bar looks up its snapshot date (a per-date map) and is then
    semi-joined to the members of that snapshot, a table far smaller than
    the (date x member) history.
    """
    day_map = bounded_broadcast(snapshot_for_dates(bars.select("date"), index_lists))
    members = bounded_broadcast(
        snapshot_members(index_lists).withColumnRenamed("effective_date", "snapshot_date")
    )
    tagged = bars.join(day_map, "date", "left")
    kept = tagged.join(members, ["snapshot_date", "symbol"], "left_semi")
    bench = tagged.filter(F.col("symbol") == benchmark)
    return kept.filter(F.col("symbol") != benchmark).unionByName(bench).drop("snapshot_date")


def restrict_to_universe(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Semi join: bars of universe symbols only."""
    return bars.join(bounded_broadcast(universe.select("symbol").distinct()), "symbol", "left_semi")
