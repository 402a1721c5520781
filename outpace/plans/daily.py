"""Daily jobs on current bars: the indicator table and its per-indicator views.

Each function takes the session and the folder of landed feeds. Current bars
are resolved once and written, so the panel and the benchmark series read a
file-backed table (the benchmark filter then prunes the scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outpace.operators import history
from outpace.operators.bars import quarantine as quarantine_op
from outpace.operators.bars import valid_records
from outpace.operators.indicators import benchmark_frame, daily_core, dealt_by_symbol
from outpace.operators.membership import membership_snapshots as membership_op
from outpace.operators.membership import point_in_time, universe_as_of as universe_as_of_op
from outpace.operators.membership import universe_history as universe_history_op
from outpace.plans import ingest
from outpace.schema import BENCHMARK_SYMBOL, CURRENT_BAR_COLUMNS, DAILY_PANEL_COLUMNS, KEY, LOADED_BAR_COLUMNS
from outpace.session import work_dir
from outpace.sources.feeds import read_index_lists
from outpace.sources.tables import materialize


def current_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated current bar of every (symbol, date), benchmark included."""
    return ingest.current_bars_table(spark, data_dir).select(*CURRENT_BAR_COLUMNS)


def quarantine_bad_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invalid feed record once, with the first failing check; written as a table."""
    out = work_dir(spark, "quarantine")
    current = ingest.current_bars_table(spark, data_dir, f"{out}/current_bars")
    return materialize(quarantine_op(ingest.feed(spark, data_dir), current), f"{out}/quarantine")


def benchmark_series(spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK_SYMBOL) -> DataFrame:
    """The benchmark's close and one-session return per date."""
    bars = ingest.benchmark_bars(spark, data_dir, benchmark)
    return benchmark_frame(bars, benchmark).select("date", "close", "daily_return")


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_core(ingest.current_bars_table(spark, data_dir))


def daily_indicator_panel(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """All twenty daily indicators and the next open for every current bar; written as a table."""
    out = out or work_dir(spark, "daily_indicators")
    bars = ingest.current_bars_table(spark, data_dir, f"{out}/current_bars")
    return materialize(daily_core(dealt_by_symbol(bars), benchmark_bars=bars).select(*DAILY_PANEL_COLUMNS), f"{out}/indicators")


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _daily(spark, data_dir).select(*KEY, "close", "daily_return")


def benchmark_relative_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _daily(spark, data_dir).select(
        *KEY, "daily_return", "benchmark_return", "beat_benchmark", "beat_count_5"
    )


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _daily(spark, data_dir).select(*KEY, "ma_5", "ma_10")


def momentum_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    return _daily(spark, data_dir).select(*KEY, "weekly_pct_change", "momentum_5", "roc_10")


def volume_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return _daily(spark, data_dir).select(*KEY, "volume_change_5", "price_to_volume")


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return _daily(spark, data_dir).select(*KEY, "volatility_5")


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    return _daily(spark, data_dir).select(*KEY, "ema_12", "ema_26", "macd", "macd_signal")


def rolling_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    return _daily(spark, data_dir).select(*KEY, "high_52", "low_52", "pct_from_high", "pct_from_low")


def membership_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per (effective_date, member) with the snapshot's validity end."""
    return membership_op(read_index_lists(spark, data_dir))


def universe_as_of(spark: SparkSession, data_dir: str, as_of: str = ingest.DEFAULT_END) -> DataFrame:
    """Members in force on ``as_of``."""
    return universe_as_of_op(read_index_lists(spark, data_dir), as_of)


def universe_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members in force on every date that has a current bar."""
    bars = ingest.current_bars_table(spark, data_dir)
    return universe_history_op(bars.select("date"), read_index_lists(spark, data_dir))


def point_in_time_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bars of symbols that were members on the bar's date, plus the benchmark."""
    bars = ingest.current_bars_table(spark, data_dir)
    cols = [c for c in LOADED_BAR_COLUMNS if c != "symbol"]
    return point_in_time(bars, read_index_lists(spark, data_dir)).select("symbol", *cols)


def load_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection job with default range; returns the written bars table."""
    return ingest.load_daily_bars(spark, data_dir).bars


def ingest_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol load outcome of the collection job; returns the written report."""
    return ingest.load_daily_bars(spark, data_dir).status


def dividend_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bars with prices adjusted for later dividends."""
    return history.dividend_adjusted(ingest.current_bars_table(spark, data_dir))


def session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of sessions that is missing inside a symbol's history."""
    return history.session_gaps(ingest.current_bars_table(spark, data_dir))


def late_or_revised_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars that the weekly ranking could not have seen as they are now."""
    return history.late_or_revised(valid_records(ingest.feed(spark, data_dir)))


def bar_versions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every version of every bar and when it was in force; written as a table."""
    versions = history.bar_versions(valid_records(ingest.feed(spark, data_dir)))
    return materialize(versions, out or work_dir(spark, "bar_versions"))
