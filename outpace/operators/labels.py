"""Friday sampling and the next-week outperformance label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outpace.operators.indicators import block_window, daily_core, forward_return
from outpace.schema import BENCHMARK_SYMBOL, WEEKLY_PANEL_COLUMNS

FRIDAY = 4


def label_weekly(daily: DataFrame, weekday: int = FRIDAY) -> DataFrame:
    """Keep one weekday's rows and label each against the benchmark's next week.

    ``daily`` is the output of :func:`daily_core`. The forward return runs from
    the next session's open to the close of the symbol's next sampled row, so
    a week without a Friday bar makes a two-week return; the symbol's last
    sampled row has none. The label is 1 only when both returns are known and
    the symbol's is strictly larger; ``label_known`` says whether it could be
    judged.
    """
    fridays = daily.filter(F.weekday("date") == weekday)
    nxt = F.lead("close", 1).over(block_window())
    fr = F.col("forward_return")
    bfr = F.col("benchmark_forward_return")
    return (
        fridays.withColumn("forward_return", forward_return(nxt, F.col("next_open")))
        .withColumn("day_of_week", F.weekday("date"))
        .withColumn("label", F.when(fr > bfr, 1).otherwise(0))
        .withColumn("label_known", fr.isNotNull() & bfr.isNotNull())
    )


def weekly_panel(
    bars: DataFrame,
    benchmark: str = BENCHMARK_SYMBOL,
    weekday: int = FRIDAY,
    benchmark_bars: DataFrame | None = None,
) -> DataFrame:
    """Bars -> daily indicators -> Friday rows -> forward returns and label (no screen).

    The benchmark series comes from ``benchmark_bars`` when given (for
    example when ``bars`` holds only some symbols), else from ``bars``.
    """
    daily = daily_core(bars, benchmark_bars=benchmark_bars, benchmark=benchmark, weekday=weekday)
    return label_weekly(daily, weekday).select(*WEEKLY_PANEL_COLUMNS)
