"""Resolve raw feed records into one validated current bar per (symbol, date).

A (symbol, session) bar can be delivered many times: redeliveries, late
copies, corrections, manual re-entries and intraday snapshots. The current
bar is the valid record with the latest ``received_at`` (ties: larger
``update_id``). Resolution is a single grouped ``max`` over a struct whose
first fields are the ordering keys, so Spark combines records map-side before
the shuffle: a hot symbol with thousands of snapshots per session sends at
most one partial winner per map task and session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outpace.functions import normalize_symbol
from outpace.schema import BAR_COLUMNS, BENCHMARK_SYMBOL, CURRENT_BAR_COLUMNS

# Validation checks in the order a rejected record reports them.
REJECT_REASONS = [
    "weekend_date",
    "missing_price",
    "bad_price",
    "missing_volume",
    "bad_volume",
    "high_below_low",
]


def feed_records(bar_feed: DataFrame, index_feed: DataFrame, benchmark: str = BENCHMARK_SYMBOL) -> DataFrame:
    """All feed records with normalised symbols; benchmark records come from the index feed only."""
    members = bar_feed.withColumn("symbol", normalize_symbol("symbol")).filter(F.col("symbol") != benchmark)
    index = index_feed.withColumn("symbol", normalize_symbol("symbol"))
    return members.unionByName(index)


def reject_reason(
    session_date: str = "session_date",
) -> Column:
    """First failing validation check of a feed record, NULL when the record is valid."""
    o, c, h, lo, v = (F.col(x) for x in ("open", "close", "high", "low", "volume"))
    return (
        F.when(F.weekday(session_date) >= 5, F.lit("weekend_date"))
        .when(o.isNull() | F.isnan(o) | c.isNull() | F.isnan(c), F.lit("missing_price"))
        .when((o <= 0) | (c <= 0), F.lit("bad_price"))
        .when(v.isNull(), F.lit("missing_volume"))
        .when(v < 0, F.lit("bad_volume"))
        .when(h.isNotNull() & lo.isNotNull() & (h < lo), F.lit("high_below_low"))
    )


def valid_records(records: DataFrame) -> DataFrame:
    return records.filter(reject_reason().isNull())


def resolve_current(valid: DataFrame) -> DataFrame:
    """Winning valid record per (symbol, session_date) -> current-bar layout."""
    payload = F.struct(
        F.col("received_at"), F.col("update_id"), *[F.col(c) for c in BAR_COLUMNS]
    ).alias("w")
    winners = valid.groupBy("symbol", F.col("session_date").alias("date")).agg(F.max(payload).alias("w"))
    return winners.select(
        "symbol",
        "date",
        *[F.col(f"w.{c}").alias(c) for c in BAR_COLUMNS],
        F.col("w.update_id").alias("update_id"),
        F.col("w.received_at").alias("received_at"),
    ).select(*CURRENT_BAR_COLUMNS)


def current_bars(bar_feed: DataFrame, index_feed: DataFrame, benchmark: str = BENCHMARK_SYMBOL) -> DataFrame:
    """One validated current bar per (symbol, date), benchmark included."""
    return resolve_current(valid_records(feed_records(bar_feed, index_feed, benchmark)))


def quarantine(records: DataFrame, current: DataFrame) -> DataFrame:
    """Every distinct invalid record with its first failing check.

    ``superseded`` is true when a valid record for the same (symbol, date)
    arrived later. The invalid set is small (well under 1% of records), and
    ``current`` is already partitioned by its key, so the join shuffles only
    the rejected records.
    """
    rejected = (
        records.withColumn("reason", reject_reason())
        .filter(F.col("reason").isNotNull())
        .dropDuplicates(["update_id"])
        .select(
            "update_id",
            "symbol",
            F.col("session_date").alias("date"),
            "source",
            "received_at",
            "reason",
        )
    )
    latest_valid = current.select("symbol", "date", F.col("received_at").alias("valid_received_at"))
    return rejected.join(latest_valid, ["symbol", "date"], "left").select(
        "update_id",
        "symbol",
        "date",
        "source",
        "received_at",
        "reason",
        F.coalesce(F.col("valid_received_at") > F.col("received_at"), F.lit(False)).alias("superseded"),
    )
