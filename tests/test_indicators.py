import datetime as dt
import math
import random

from pyspark.sql import functions as F

from outpace.operators.indicators import EmaSpec, daily_core, dealt_by_symbol, ema_block_length, with_ema, with_row_blocks
from outpace.operators.labels import weekly_panel
from outpace.schema import DAILY_PANEL_COLUMNS

BAR = "symbol string, date date, open double, high double, low double, close double, volume bigint, dividends double, stock_splits double"


def bars(spark, symbol, closes, volumes=None, start=dt.date(2023, 1, 2)):
    days, d = [], start
    while len(days) < len(closes):
        if d.weekday() < 5:
            days.append(d)
        d += dt.timedelta(days=1)
    volumes = volumes or [100] * len(closes)
    rows = [(symbol, day, c, c, c, c, v, 0.0, 0.0) for day, c, v in zip(days, closes, volumes)]
    return spark.createDataFrame(rows, BAR)


def direct_ema(xs, span):
    a = 2.0 / (span + 1)
    out, y = [], None
    for x in xs:
        y = x if y is None else (1 - a) * y + a * x
        out.append(y)
    return out


def test_hand_computed_series(spark):
    df = bars(spark, "A", [10.0, 20.0, 30.0, 20.0]).unionByName(bars(spark, "^BRX", [1.0, 1.0, 1.0, 1.0]))
    got = daily_core(df).filter("symbol = 'A'").orderBy("date").collect()
    assert got[0].daily_return is None
    assert [round(r.daily_return, 6) for r in got[1:]] == [1.0, 0.5, -0.333333]
    assert [r.high_52 for r in got] == [10, 20, 30, 30]
    assert [r.low_52 for r in got] == [10, 10, 10, 10]
    assert got[0].macd == 0.0


def test_ema_span_three(spark):
    df = bars(spark, "A", [10.0, 20.0, 30.0, 20.0])
    b = ema_block_length([3])
    out = with_ema(with_row_blocks(df, b), [EmaSpec("close", "e", 3)], b).orderBy("date").collect()
    assert [round(r.e, 9) for r in out] == [10, 15, 22.5, 21.25]


def test_long_series_ema_matches_direct_recursion(spark):
    rng = random.Random(7)
    closes = [100.0]
    for _ in range(1499):
        closes.append(max(1.0, closes[-1] * (1 + rng.gauss(0, 0.02))))
    df = bars(spark, "A", closes).unionByName(bars(spark, "^BRX", [1.0] * 1500))
    got = daily_core(df).filter("symbol = 'A'").orderBy("date").select("ema_12", "ema_26", "macd", "macd_signal").collect()
    e12, e26 = direct_ema(closes, 12), direct_ema(closes, 26)
    macd = [a - b for a, b in zip(e12, e26)]
    sig = direct_ema(macd, 9)
    for r, x, y, m, s in zip(got, e12, e26, macd, sig):
        assert abs(r.ema_12 - x) < 1e-9 and abs(r.ema_26 - y) < 1e-9
        assert abs(r.macd - m) < 1e-9 and abs(r.macd_signal - s) < 1e-9


def test_zero_volume_gives_infinity_and_null(spark):
    vols = [5, 0, 0, 8, 1, 1, 0, 3, 4, 0, 0]
    df = bars(spark, "A", [10.0] * len(vols), vols).unionByName(bars(spark, "^BRX", [1.0] * len(vols)))
    got = daily_core(df).filter("symbol = 'A'").orderBy("date").select("volume", "volume_change_5", "price_to_volume").collect()
    for i, r in enumerate(got):
        if r.volume == 0:
            assert r.price_to_volume == math.inf
        if i >= 5:
            prev = vols[i - 5]
            if prev == 0:
                assert (r.volume_change_5 == math.inf) if r.volume > 0 else (r.volume_change_5 is None)
            else:
                assert abs(r.volume_change_5 - (r.volume / prev - 1)) < 1e-12
        else:
            assert r.volume_change_5 is None


def test_beat_flags_ties_and_gaps(spark):
    s = spark.createDataFrame(
        [("S", dt.date(2023, 1, 2 + i), 1.0, 1.0, 1.0, c, 1, 0.0, 0.0) for i, c in enumerate([1.0, 2.0, 2.0, 4.0])], BAR
    )
    b = spark.createDataFrame(
        [("^BRX", dt.date(2023, 1, 2 + i), 1.0, 1.0, 1.0, c, 1, 0.0, 0.0) for i, c in enumerate([1.0, 1.5, 1.5])], BAR
    )
    got = daily_core(s.unionByName(b)).filter("symbol = 'S'").orderBy("date").collect()
    # returns: null, 1.0, 0.0, 1.0; benchmark: null, 0.5, 0.0, absent
    assert [r.beat_benchmark for r in got] == [0, 1, 0, 0]


def test_results_do_not_depend_on_partitioning(spark):
    rng = random.Random(3)
    frames = [bars(spark, f"S{i}", [rng.uniform(5, 50) for _ in range(80)]) for i in range(6)]
    df = frames[0]
    for f in frames[1:]:
        df = df.unionByName(f)
    df = df.unionByName(bars(spark, "^BRX", [rng.uniform(90, 110) for _ in range(80)]))
    one = daily_core(df.repartition(1)).select(*DAILY_PANEL_COLUMNS).orderBy("symbol", "date").collect()
    many = daily_core(df.repartition(7, F.rand(1))).select(*DAILY_PANEL_COLUMNS).orderBy("symbol", "date").collect()
    assert one == many


def test_past_features_ignore_future_bars(spark):
    closes = [10.0 + (i % 7) for i in range(60)]
    full = bars(spark, "A", closes).unionByName(bars(spark, "^BRX", [1.0 + i / 100 for i in range(60)]))
    cut = dt.date(2023, 2, 15)
    early = full.filter(F.col("date") <= cut)
    cols = [c for c in DAILY_PANEL_COLUMNS if c != "next_open"]
    a = daily_core(full).filter(F.col("date") < cut).select(*cols).orderBy("symbol", "date").collect()
    b = daily_core(early).filter(F.col("date") < cut).select(*cols).orderBy("symbol", "date").collect()
    assert a == b


def test_labels_of_another_weekday_use_its_benchmark_weeks(spark):
    start = dt.date(2023, 1, 2)
    days = [start + dt.timedelta(days=7 * w + d) for w in range(6) for d in range(5)]
    rows = [(s, d, *[p] * 4, 100, 0.0, 0.0) for s, step in (("^BRX", 0.1), ("S", 1.0)) for i, d in enumerate(days) for p in [100 + step * i]]
    got = weekly_panel(spark.createDataFrame(rows, BAR), weekday=0).filter("symbol = 'S'").orderBy("date").collect()
    assert [(r.label, r.label_known) for r in got] == [(1, True)] * 5 + [(0, False)]


def test_more_bars_make_more_partitions_and_not_larger_ones(spark):
    bars = spark.range(6000).select((F.col("id") % 300).cast("string").alias("symbol"), F.col("id").alias("close"))
    dealt = dealt_by_symbol(bars, 500).withColumn("part", F.spark_partition_id())
    assert dealt.groupBy("symbol").agg(F.count_distinct("part").alias("parts")).filter("parts > 1").count() == 0
    sizes = [r["count"] for r in dealt.groupBy("part").count().collect()]
    assert len(sizes) == 12 and max(sizes) < 1000
