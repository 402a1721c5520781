"""Physical-plan properties of the daily panel: JVM-only, one exchange by symbol, pushed filters."""

from outpace.operators.indicators import daily_core
from outpace.plans import ingest


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_panel_plan_stays_in_the_jvm(spark, small_dir):
    bars = ingest.current_bars_table(spark, small_dir)
    plan = plan_of(daily_core(bars))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Window" in plan
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]


def test_benchmark_filter_reaches_the_scan(spark, small_dir):
    bars = ingest.current_bars_table(spark, small_dir)
    plan = plan_of(bars.filter("symbol = '^BRX'").select("date", "close"))
    assert "PushedFilters: [IsNotNull(symbol), EqualTo(symbol,^BRX)]" in plan
    assert "ReadSchema: struct<symbol:string,date:date,close:double>" in plan
