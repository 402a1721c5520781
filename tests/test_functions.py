import datetime as dt
import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from outpace.functions import day_of_week, div, full_frame, last_friday, normalize_symbol, split_members


def test_div_gives_infinities_and_null_for_zero_over_zero(spark):
    df = spark.createDataFrame([(1.0, 0.0), (-2.0, 0.0), (0.0, 0.0), (3.0, 2.0)], "a double, b double")
    got = [r[0] for r in df.select(div("a", "b")).collect()]
    assert got[0] == math.inf and got[1] == -math.inf and got[2] is None and got[3] == 1.5


def test_last_friday(spark):
    df = spark.createDataFrame([(dt.date(2023, 10, 5),), (dt.date(2023, 10, 6),), (dt.date(2023, 10, 9),)], "d date")
    got = [r[0] for r in df.select(last_friday("d")).collect()]
    assert got == [dt.date(2023, 9, 29), dt.date(2023, 10, 6), dt.date(2023, 10, 6)]


def test_day_of_week_monday_is_zero(spark):
    df = spark.createDataFrame([(dt.date(2023, 10, 2),), (dt.date(2023, 10, 6),)], "d date")
    assert [r[0] for r in df.select(day_of_week("d")).collect()] == [0, 4]


def test_split_members_cleans_elements(spark):
    df = spark.createDataFrame([("AA, bb ,CC,,DD,",)], "t string")
    assert df.select(split_members("t")).first()[0] == ["AA", "BB", "CC", "DD"]
    df = spark.createDataFrame([("  xq.b ",)], "s string")
    assert df.select(normalize_symbol("s")).first()[0] == "XQ.B"


def test_full_frame_is_null_until_n_rows(spark):
    df = spark.createDataFrame([("A", i, float(c)) for i, c in enumerate([10, 20, 30, 20])], "symbol string, i int, close double")
    w = Window.partitionBy("symbol").orderBy("i")
    rows = df.select(
        full_frame("close", 3, F.avg, w).alias("ma"), full_frame("close", 3, F.stddev_samp, w).alias("sd")
    ).collect()
    assert [r.ma for r in rows][:2] == [None, None]
    assert abs(rows[2].ma - 20) < 1e-12 and abs(rows[3].ma - 23.333333333) < 1e-6
    assert abs(rows[2].sd - 10) < 1e-12 and abs(rows[3].sd - 5.773503) < 1e-6
