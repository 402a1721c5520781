"""Data collection: feed records -> current bars -> the loaded bars table.

``load_daily_bars`` is the collection job. It resolves the raw feeds into
current bars, keeps the index members in force at the end of the range plus
the benchmark, and writes three tables under one output folder:

* ``bars``: the loaded bars (date, open, ..., stock_splits, symbol);
* ``quarantine``: every invalid feed record with its reason;
* ``ingest_status``: one status row per universe symbol and the benchmark.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outpace.functions import normalize_symbol
from outpace.operators.bars import feed_records, quarantine, resolve_current, valid_records
from outpace.operators.membership import universe_as_of
from outpace.schema import BENCHMARK_SYMBOL, LOADED_BAR_COLUMNS
from outpace.session import bounded_broadcast, reuse_or_build, work_dir
from outpace.sources.feeds import BAR_FEED, INDEX_FEED, read_bar_feed, read_index_feed, read_index_lists, table_path
from outpace.sources.tables import materialize

DEFAULT_START = "2021-01-01"
DEFAULT_END = "2023-12-30"


def feed(spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK_SYMBOL) -> DataFrame:
    return feed_records(read_bar_feed(spark, data_dir), read_index_feed(spark, data_dir), benchmark)


def current_bars(spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK_SYMBOL) -> DataFrame:
    """One validated current bar per (symbol, date) from both feeds (lazy)."""
    return resolve_current(valid_records(feed(spark, data_dir, benchmark)))


def benchmark_bars(spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK_SYMBOL) -> DataFrame:
    """Current bars of the benchmark only, read from the index feed alone."""
    index = read_index_feed(spark, data_dir).withColumn("symbol", normalize_symbol("symbol"))
    return resolve_current(valid_records(index.filter(F.col("symbol") == benchmark)))


def current_bars_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Resolve and write current bars; returns the written table.

    Without ``out``, a session reuses the table it already wrote for unchanged feeds.
    """
    if out is not None:
        return materialize(current_bars(spark, data_dir), out)
    inputs = [table_path(data_dir, t) for t in (BAR_FEED, INDEX_FEED)]
    root = reuse_or_build(
        spark, "current_bars", (), inputs, lambda r: materialize(current_bars(spark, data_dir), f"{r}/bars")
    )
    return spark.read.parquet(f"{root}/bars")


def quarantine_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write every rejected feed record with its reason; returns the written table."""
    out = out or work_dir(spark, "quarantine")
    current = current_bars_table(spark, data_dir, f"{out}/current_bars")
    return materialize(quarantine(feed(spark, data_dir), current), f"{out}/quarantine")


@dataclass
class LoadResult:
    bars: DataFrame
    quarantine: DataFrame
    status: DataFrame
    root: str


def status_report(universe: DataFrame, loaded: DataFrame, rejected: DataFrame, benchmark: str) -> DataFrame:
    """Per-symbol outcome of a load: bars loaded, date span and rejected records."""
    spark = universe.sparkSession
    symbols = universe.select("symbol").unionByName(spark.createDataFrame([(benchmark,)], "symbol string"))
    symbols = symbols.distinct()
    counts = loaded.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    bad = rejected.groupBy("symbol").agg(F.count_distinct("update_id").alias("rejected"))
    bars = F.coalesce(F.col("bars"), F.lit(0)).cast("bigint")
    return symbols.join(counts, "symbol", "left").join(bad, "symbol", "left").select(
        "symbol",
        F.when(bars > 0, F.lit("loaded")).otherwise(F.lit("no_data")).alias("status"),
        bars.alias("bars"),
        "first_date",
        "last_date",
        F.coalesce(F.col("rejected"), F.lit(0)).cast("bigint").alias("rejected"),
    )


def load_daily_bars(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    out: str | None = None,
    benchmark: str = BENCHMARK_SYMBOL,
) -> LoadResult:
    """Collect bars of today's members plus the benchmark for ``start <= date < end``.

    The universe is the membership in force on ``end``. Fails when the
    benchmark has no bar in range, since nothing can be labelled without it.
    """
    out = out or work_dir(spark, "load")
    records = feed(spark, data_dir, benchmark)
    current = materialize(resolve_current(valid_records(records)), f"{out}/current_bars")
    in_range = (F.col("date") >= F.lit(start).cast("date")) & (F.col("date") < F.lit(end).cast("date"))
    universe = universe_as_of(read_index_lists(spark, data_dir), end)
    bench = current.filter((F.col("symbol") == benchmark) & in_range)
    if bench.limit(1).count() == 0:
        raise ValueError(f"benchmark {benchmark} has no bars in [{start}, {end}); cannot label anything")
    members = current.filter(in_range & (F.col("symbol") != benchmark)).join(
        bounded_broadcast(universe.select("symbol")), "symbol", "left_semi"
    )
    loaded = materialize(members.unionByName(bench).select(*LOADED_BAR_COLUMNS), f"{out}/bars")
    rejected = materialize(quarantine(records, current), f"{out}/quarantine")
    rejected_in_range = rejected.filter(in_range)
    status = materialize(status_report(universe, loaded, rejected_in_range, benchmark), f"{out}/ingest_status")
    return LoadResult(loaded, rejected, status, out)
