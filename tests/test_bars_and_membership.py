import datetime as dt
import math

from outpace.operators.bars import current_bars, feed_records, quarantine
from outpace.operators.membership import membership_snapshots, snapshot_for_dates, universe_as_of, universe_history
from outpace.operators.screening import laggard_symbols, screen_rows, screen_symbols
from outpace.schema import FEED_SCHEMA, INDEX_LISTS_SCHEMA

T0 = dt.datetime(2023, 3, 1, 21, 0)


def rec(uid, sym, day, close=10.0, volume=100, received=T0, open_=10.0, high=11.0, low=9.0, source="close_feed"):
    return (uid, sym, day, open_, high, low, close, volume, 0.0, 0.0, source, received)


def test_current_bar_resolution_and_quarantine(spark):
    d = dt.date(2023, 3, 1)
    later = T0 + dt.timedelta(hours=5)
    # Feed records made up for this test; several are deliberately invalid.
    rows = [
        rec(1, "ABC", d, close=10.0),
        rec(1, "ABC", d, close=10.0),  # redelivery of the same record
        rec(2, " abc", d, close=11.0, received=later, source="manual"),  # untidy symbol, later
        rec(3, "ABC", d, close=float("nan"), received=later + dt.timedelta(hours=1)),  # invalid, latest
        rec(4, "XYZ", d, close=None),
        rec(5, "XYZ", dt.date(2023, 3, 4), close=5.0),  # Saturday
        rec(6, "XYZ", d, volume=-1),
        rec(7, "XYZ", d, high=1.0, low=2.0),
        rec(8, "XYZ", d, open_=0.0),
        rec(9, "XYZ", d, volume=None),
        rec(10, "XYZ", d, close=7.0, received=T0 - dt.timedelta(hours=1)),
    ]
    bench = [rec(100, "^BRX", d, close=4000.0)]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    index = spark.createDataFrame(bench, FEED_SCHEMA)
    cur = {(r.symbol, r.date): r for r in current_bars(feed, index).collect()}
    assert set(cur) == {("ABC", d), ("XYZ", d), ("^BRX", d)}
    assert cur[("ABC", d)].close == 11.0 and cur[("ABC", d)].update_id == 2
    assert cur[("XYZ", d)].close == 7.0
    q = {r.update_id: r for r in quarantine(feed_records(feed, index), current_bars(feed, index)).collect()}
    assert {k: v.reason for k, v in q.items()} == {
        3: "missing_price",
        4: "missing_price",
        5: "weekend_date",
        6: "bad_volume",
        7: "high_below_low",
        8: "bad_price",
        9: "missing_volume",
    }
    assert q[3].superseded is False and q[4].superseded is False
    assert not math.isnan(cur[("ABC", d)].close)


def lists(spark, rows):
    return spark.createDataFrame(
        [(i, e, 1, t, dt.datetime(2020, 1, 1)) for i, (e, t) in enumerate(rows)], INDEX_LISTS_SCHEMA
    )


def test_universe_as_of_example(spark):
    il = lists(spark, [(dt.date(2023, 1, 1), "A,B"), (dt.date(2023, 2, 1), "B, c,"), (dt.date(2023, 2, 1), "B")])
    assert universe_as_of(il, "2022-12-31").count() == 0
    assert sorted(r.symbol for r in universe_as_of(il, "2023-01-31").collect()) == ["A", "B"]
    assert sorted(r.symbol for r in universe_as_of(il, "2023-02-01").collect()) == ["B", "C"]
    snaps = membership_snapshots(il).collect()
    assert len(snaps) == 4
    assert {r.valid_to for r in snaps if r.effective_date == dt.date(2023, 1, 1)} == {dt.date(2023, 2, 1)}
    dates = spark.createDataFrame([(dt.date(2022, 12, 31),), (dt.date(2023, 1, 31),), (dt.date(2023, 2, 1),)], "date date")
    m = {r.date: r.snapshot_date for r in snapshot_for_dates(dates, il).collect()}
    assert m == {dt.date(2023, 1, 31): dt.date(2023, 1, 1), dt.date(2023, 2, 1): dt.date(2023, 2, 1)}
    hist = sorted((r.date, r.symbol) for r in universe_history(dates, il).collect())
    assert hist == [(dt.date(2023, 1, 31), "A"), (dt.date(2023, 1, 31), "B"), (dt.date(2023, 2, 1), "B"), (dt.date(2023, 2, 1), "C")]


def test_latest_date_screen_example(spark):
    last = dt.date(2023, 3, 3)
    earlier = dt.date(2023, 2, 24)
    rows = [
        ("A", last, 4), ("A", earlier, 0),
        ("B", last, 3), ("B", earlier, 5),
        ("C", last, None), ("C", earlier, 1),
        ("D", earlier, 2),
    ]
    weekly = spark.createDataFrame(rows, "symbol string, date date, beat_count_5 int")
    assert [r.symbol for r in laggard_symbols(weekly).collect()] == ["B"]
    kept = sorted({r.symbol for r in screen_symbols(weekly).collect()})
    assert kept == ["A", "C", "D"]
    assert screen_symbols(weekly).count() == 5
    assert sorted((r.symbol, r.date) for r in screen_rows(weekly).collect()) == [("A", last), ("B", earlier), ("B", last)]


def test_load_fails_clearly_without_benchmark_bars(spark, small_dir):
    import pytest

    from outpace.plans.ingest import load_daily_bars

    with pytest.raises(ValueError, match="benchmark"):
        load_daily_bars(spark, small_dir, start="2030-01-01", end="2030-06-30")
