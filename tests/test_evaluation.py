import datetime as dt
import random
import re

from pyspark.sql import functions as F
from outpace.operators.cleaning import drop_infinite, holdout_split


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    fav = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return fav / (len(pos) * len(neg))


def test_holdout_split_is_a_function_of_key_and_seed(spark):
    base = spark.range(20000).select(
        F.concat(F.lit("S"), (F.col("id") % 97).cast("string")).alias("symbol"),
        F.date_add(F.lit(dt.date(2021, 1, 1)), (F.col("id") / 97).cast("int")).alias("date"),
    ).dropDuplicates(["symbol", "date"])
    a = {(r.symbol, r.date): r.split for r in holdout_split(base.repartition(3)).collect()}
    b = {(r.symbol, r.date): r.split for r in holdout_split(base.repartition(11).orderBy(F.rand(5))).collect()}
    assert a == b
    n = len(a)
    share = sum(v == "test" for v in a.values()) / n
    assert abs(share - 0.2) <= 4 * (0.2 * 0.8 / n) ** 0.5
    c = {(r.symbol, r.date): r.split for r in holdout_split(base, seed=1).collect()}
    assert c != a
    sub = {(r.symbol, r.date): r.split for r in holdout_split(base.limit(500)).collect()}
    assert all(a[k] == v for k, v in sub.items())


def test_drop_infinite_keeps_nulls(spark):
    inf = float("inf")
    df = spark.createDataFrame([(inf, 1.0), (1.0, -inf), (None, 1.0), (1.0, 2.0)], "volume_change_5 double, price_to_volume double")
    assert drop_infinite(df).count() == 2
