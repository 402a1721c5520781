import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from outpace.schema import  weekly_panel_schema
from outpace.sources.csv_text import read_csv, write_csv


def test_csv_round_trip_keeps_nulls_infinities_and_digits(spark):
    schema = weekly_panel_schema()
    row = {f.name: None for f in schema.fields}
    row.update(symbol="AB.B", date=dt.date(2023, 6, 23), open=1 / 3, volume=0, price_to_volume=float("inf"),
               volume_change_5=float("-inf"), beat_count_5=4, label=0, label_known=False, ema_12=123456.789012345678)
    other = dict(row, symbol="CD", volume_change_5=None, label_known=True)
    df = spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in (row, other)], schema)
    path = tempfile.mkdtemp(prefix="csv-", dir="/tmp") + "/panel"
    write_csv(df, path)
    back = read_csv(spark, path, schema)
    assert sorted(back.collect()) == sorted(df.collect())
    header = spark.read.text(path).filter(F.col("value").startswith("symbol")).first()[0]
    assert header.split(",")[:3] == ["symbol", "date", "open"]
    write_csv(df.limit(1), path)
    assert read_csv(spark, path, schema).count() == 1


def test_dated_write_replaces_only_its_date(spark):
    from outpace.sources.tables import write_dated

    root = tempfile.mkdtemp(prefix="dated-", dir="/tmp") + "/rankings"
    a, b = dt.date(2023, 10, 6), dt.date(2023, 10, 13)
    schema = "symbol string, rank int, as_of date"
    write_dated(spark.createDataFrame([("X", 1, a), ("Y", 2, a)], schema), root)
    write_dated(spark.createDataFrame([("Z", 1, b)], schema), root)
    write_dated(spark.createDataFrame([("W", 1, a)], schema), root)
    got = sorted((r.symbol, r.as_of) for r in spark.read.parquet(root).collect())
    assert got == [("W", a), ("Z", b)]
