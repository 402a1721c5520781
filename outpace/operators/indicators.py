"""Per-symbol technical indicators as native Spark window expressions.

All periods count a symbol's rows (sessions it has a bar for), never calendar
days. The panel is shuffled once, by symbol; every later window reuses that
partitioning. After the first window pass, each row carries a block number
``_blk`` (row index div the EMA block length), and every later window orders
by ``(_blk, date)``. Because ``_blk`` never decreases with date inside a
symbol, that order equals date order, and all later windows share one sort
order ``(symbol, _blk, date)``: one exchange and two sorts for the whole panel.

A symbol has at most one bar per session, so a per-symbol window partition is
bounded by the length of the calendar span, however many records the feed
delivered for a hot symbol.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from outpace.functions import div, full_frame
from outpace.schema import BENCHMARK_SYMBOL, DAILY_PANEL_COLUMNS

# Relative weight below which a block's carried-in history is dropped when
# computing an exponential average blockwise (below double precision).
_EMA_TAIL = 1e-17
# Largest exponent of 1/r kept inside a block, far from double overflow (~709).
_EMA_MAX_EXP = 600.0

ROW = "_row"
BLOCK = "_blk"

# Bars in one task: with all their indicators, which are sorted together, they take about 100 MB.
BARS_PER_TASK = 200_000


def symbol_window(key: str = "symbol", order: str = "date") -> WindowSpec:
    """Rows of one symbol in date order."""
    return Window.partitionBy(key).orderBy(order)


def dealt_by_symbol(bars: DataFrame, bars_per_task: int = BARS_PER_TASK) -> DataFrame:
    """Whole symbols in partitions small enough to be sorted in memory, however many bars there are.

    ``bars`` should be a written table, since its rows are counted first.
    """
    return bars.repartition(max(1, math.ceil(bars.count() / bars_per_task)), "symbol")


def block_window(key: str = "symbol", order: str = "date") -> WindowSpec:
    """Rows of one symbol in date order, sorted the way every block window sorts."""
    return Window.partitionBy(key).orderBy(BLOCK, order)


@dataclass(frozen=True)
class EmaSpec:
    source: str
    target: str
    span: float

    @property
    def alpha(self) -> float:
        return 2.0 / (self.span + 1.0)

    @property
    def block_length(self) -> int:
        r = 1.0 - self.alpha
        if r <= 0.0:
            return 1
        return max(1, math.ceil(math.log(_EMA_TAIL) / math.log(r)))


def ema_block_length(spans: list[float]) -> int:
    """One block length that is exact for every span and cannot overflow."""
    specs = [EmaSpec("x", "y", s) for s in spans if s > 1]
    if not specs:
        return 1
    length = max(s.block_length for s in specs)
    for s in specs:
        if (length - 1) * -math.log(1.0 - s.alpha) > _EMA_MAX_EXP:
            raise ValueError(f"span {s.span} cannot share a block of {length} rows")
    return length


def with_row_blocks(df: DataFrame, block_length: int, key: str = "symbol", order: str = "date") -> DataFrame:
    """Add the symbol's 0-based row index and its block number."""
    df = df.withColumn(ROW, F.row_number().over(symbol_window(key, order)) - 1)
    return df.withColumn(BLOCK, F.floor(F.col(ROW) / F.lit(block_length)).cast("int"))


def with_ema(
    df: DataFrame,
    specs: list[EmaSpec],
    block_length: int,
    key: str = "symbol",
    order: str = "date",
) -> DataFrame:
    """Exponential moving averages ``y0 = x0``, ``yt = (1 - a) y(t-1) + a xt``.

    Spark windows cannot read their own previous output, so the recursion is
    rewritten as a weighted running sum. Within block ``b`` (rows
    ``b*B .. b*B+B-1``) with ``j`` the row's offset and ``r = 1 - a``:

        local(j) = r^j * sum_{k<=j} u_k r^-k      (u = x on a symbol's first row, a*x after)
        y(j)     = local(j) + r^(j+1) * local(last row of block b-1)

    Older blocks weigh at most ``r^B < 1e-17`` and are dropped. Requires
    ``df`` to carry ``_row`` and ``_blk`` from :func:`with_row_blocks` with the
    same block length.
    """
    ident = [s for s in specs if s.span <= 1]
    recur = [s for s in specs if s.span > 1]
    for s in ident:
        df = df.withColumn(s.target, F.col(s.source))
    if not recur:
        return df
    j = F.col(ROW) - F.col(BLOCK) * F.lit(block_length)
    running = Window.partitionBy(key, BLOCK).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bw = block_window(key, order)

    def r_pow(s: EmaSpec, e: Column) -> Column:
        return F.pow(F.lit(1.0 - s.alpha), e)

    local = {}
    for s in recur:
        u = F.when(F.col(ROW) == 0, F.col(s.source)).otherwise(F.lit(s.alpha) * F.col(s.source))
        local[f"_loc_{s.target}"] = r_pow(s, j) * F.sum(u * r_pow(s, -j)).over(running)
    df = df.withColumns(local)
    carry = {f"_car_{s.target}": F.when(j == 0, F.lag(f"_loc_{s.target}", 1).over(bw)) for s in recur}
    df = df.withColumns(carry)
    out = {
        s.target: F.col(f"_loc_{s.target}")
        + r_pow(s, j + 1) * F.coalesce(F.first(f"_car_{s.target}", ignorenulls=True).over(running), F.lit(0.0))
        for s in recur
    }
    df = df.withColumns(out)
    return df.drop(*local.keys(), *carry.keys())


def with_base_indicators(bars: DataFrame, block_length: int) -> DataFrame:
    """Indicators that need only the symbol's own rows, in one window pass."""
    w = symbol_window()
    close, volume = F.col("close"), F.col("volume")
    lag_close = F.lag("close", 1).over(w)
    lag_close_5 = F.lag("close", 5).over(w)
    lag_close_10 = F.lag("close", 10).over(w)
    lag_volume_5 = F.lag("volume", 5).over(w)
    frame_52 = w.rowsBetween(-51, Window.currentRow)
    df = bars.select(
        "*",
        ((div(close, lag_close_5) - 1) * 100).alias("weekly_pct_change"),
        full_frame(close, 5, F.avg, w).alias("ma_5"),
        full_frame(close, 10, F.avg, w).alias("ma_10"),
        (div(close, lag_close) - 1).alias("daily_return"),
        (close - lag_close_5).alias("momentum_5"),
        (div(volume, lag_volume_5) - 1).alias("volume_change_5"),
        full_frame(close, 5, F.stddev_samp, w).alias("volatility_5"),
        div(close, volume).alias("price_to_volume"),
        ((div(close, lag_close_10) - 1) * 100).alias("roc_10"),
        F.max(close).over(frame_52).alias("high_52"),
        F.min(close).over(frame_52).alias("low_52"),
        F.lead("open", 1).over(w).alias("next_open"),
        (F.row_number().over(w) - 1).alias(ROW),
    )
    df = df.withColumn(BLOCK, F.floor(F.col(ROW) / F.lit(block_length)).cast("int"))
    return df.withColumns(
        {
            "pct_from_high": (close - F.col("high_52")) / F.col("high_52") * 100,
            "pct_from_low": (close - F.col("low_52")) / F.col("low_52") * 100,
        }
    )


def with_ema_macd(df: DataFrame, block_length: int) -> DataFrame:
    df = with_ema(df, [EmaSpec("close", "ema_12", 12), EmaSpec("close", "ema_26", 26)], block_length)
    df = df.withColumn("macd", F.col("ema_12") - F.col("ema_26"))
    return with_ema(df, [EmaSpec("macd", "macd_signal", 9)], block_length)


EMA_BLOCK = ema_block_length([12, 26, 9])


def benchmark_frame(bars: DataFrame, benchmark: str = BENCHMARK_SYMBOL, weekday: int = 4) -> DataFrame:
    """Per-date benchmark close, one-session return, and next-week return on one weekday (Friday is 4).

    One row per date the benchmark has a bar: at most one per calendar day of
    the loaded span, which bounds what is broadcast to the panel.
    """
    w = symbol_window()
    sampled = F.weekday("date") == weekday
    # Sampled and other days in separate window partitions: lead() within the
    # sampled partition is the next sampled row, in the same pass as the daily lag.
    wf = Window.partitionBy("symbol", sampled).orderBy("date")
    b = bars.filter(F.col("symbol") == benchmark).select(
        "date",
        "close",
        (div(F.col("close"), F.lag("close", 1).over(w)) - 1).alias("daily_return"),
        F.lead("open", 1).over(w).alias("next_open"),
        F.lead("close", 1).over(wf).alias("_next_close"),
        sampled.alias("_sampled"),
    )
    fr = F.when(F.col("_sampled"), forward_return(F.col("_next_close"), F.col("next_open")))
    return b.withColumn("forward_return", fr).drop("_next_close", "_sampled")


def forward_return(next_friday_close: Column, next_open: Column) -> Column:
    """Percent change from next session's open to the next Friday row's close."""
    return div(next_friday_close - next_open, next_open) * 100


def daily_core(
    bars: DataFrame, benchmark_bars: DataFrame | None = None, benchmark: str = BENCHMARK_SYMBOL, weekday: int = 4
) -> DataFrame:
    """All daily indicators plus the benchmark's forward return and block columns.

    ``bars`` holds (symbol, date, open, high, low, close, volume, dividends,
    stock_splits) with one row per key. The benchmark series is read from
    ``benchmark_bars`` (default: the benchmark's rows of ``bars``) and
    broadcast; it has one row per date.
    """
    from outpace.session import bounded_broadcast

    source = bars if benchmark_bars is None else benchmark_bars
    bench = benchmark_frame(source, benchmark, weekday).select(
        "date",
        F.col("daily_return").alias("benchmark_return"),
        F.col("forward_return").alias("benchmark_forward_return"),
    )
    df = with_base_indicators(bars, EMA_BLOCK)
    df = with_ema_macd(df, EMA_BLOCK)
    df = df.join(bounded_broadcast(bench), "date", "left")
    beat = F.when(F.col("daily_return") > F.col("benchmark_return"), 1).otherwise(0)
    df = df.withColumn("beat_benchmark", beat)
    df = df.withColumn(
        "beat_count_5", full_frame("beat_benchmark", 5, F.sum, block_window()).cast("int")
    )
    return df


def daily_indicator_panel(bars: DataFrame, benchmark: str = BENCHMARK_SYMBOL) -> DataFrame:
    """Bars plus the twenty daily indicators and the next session's open."""
    return daily_core(bars, benchmark=benchmark).select(*DAILY_PANEL_COLUMNS)
