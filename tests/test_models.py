import datetime as dt
import tempfile

import numpy as np
from pyspark.sql import functions as F

from outpace.models.calibration import CalibratedKernelSVM, isotonic_map
from outpace.models.estimators import assemble, logistic, positive_probability, random_forest
from outpace.models.selection import exact_auc_evaluator, feature_importance, sample_boosting_settings


def keyed(df):
    """Attach (symbol, date) keys from a row id, as the weekly panel has."""
    return df.withColumn("symbol", F.concat(F.lit("S"), (F.col("id") % 50).cast("string"))).withColumn(
        "date", F.date_add(F.lit(dt.date(2020, 1, 3)), (F.col("id") / 50).cast("int") * 7)
    )


def uniform(seed_expr):
    return F.pmod(F.xxhash64(F.col("id"), F.lit(seed_expr)), F.lit(1 << 40)).cast("double") / float(1 << 40)


def linear_fixture(spark, n=2000, k=6):
    df = spark.range(n)
    for j in range(k):
        df = df.withColumn(f"x{j}", uniform(j) * 2 - 1)
    noise = uniform(99) - 0.5
    df = df.withColumn("label", ((F.col("x0") + 0.8 * F.col("x1") + 0.3 * noise) > 0).cast("int"))
    return keyed(df), [f"x{j}" for j in range(k)]


def ring_fixture(spark, n=1600):
    df = spark.range(n).withColumn("a", uniform(1) * 2 - 1).withColumn("b", uniform(2) * 2 - 1)
    df = df.withColumn("label", ((F.col("a") ** 2 + F.col("b") ** 2) < 0.5).cast("int"))
    return keyed(df), ["a", "b"]


def auc_of(df, col):
    return exact_auc_evaluator(col).evaluate(df.withColumn("label", F.col("label").cast("double")))


def test_planted_linear_signal_is_recovered(spark):
    df, feats = linear_fixture(spark)
    train, test = df.filter(F.col("id") % 5 != 0), df.filter(F.col("id") % 5 == 0)
    imp = feature_importance(train, feats, trees=30, seed=42, top_k=2)
    assert {r.feature for r in imp.filter("selected").collect()} == {"x0", "x1"}
    lr = logistic(1.0, "l2", train.count()).fit(assemble(train, feats))
    scored = lr.transform(assemble(test, feats)).withColumn("p", positive_probability())
    assert auc_of(scored, "p") > 0.9
    rf = random_forest(trees=20, seed=1).fit(assemble(train, feats))
    assert auc_of(rf.transform(assemble(test, feats)).withColumn("p", positive_probability()), "p") > 0.85


def test_kernel_svm_separates_a_ring(spark):
    df, feats = ring_fixture(spark)
    train, test = df.filter(F.col("id") % 4 != 0), df.filter(F.col("id") % 4 == 0)
    model = CalibratedKernelSVM(components=100).fit(assemble(train, feats), feats)
    scored = model.transform(assemble(test, feats))
    probs = [r.p_svm for r in scored.select("p_svm").collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
    assert auc_of(scored, "p_svm") > 0.9
    lr = logistic(1.0, "l2", train.count()).fit(assemble(train, feats))
    assert auc_of(lr.transform(assemble(test, feats)).withColumn("p", positive_probability()), "p") < 0.7


def test_isotonic_map_is_monotone_and_pools_ties(spark):
    rng = np.random.default_rng(5)
    s = np.round(rng.normal(size=400), 1)
    y = (rng.random(400) < 1 / (1 + np.exp(-2 * s))).astype(int)
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(s, y)], "score double, label int")
    m = sorted((r.score, r.rows, r.calibrated) for r in isotonic_map(df, "score").collect())
    cal = [c for _, _, c in m]
    assert all(b >= a - 1e-12 for a, b in zip(cal, cal[1:]))
    assert all(0.0 <= c <= 1.0 for c in cal)
    assert sum(n for _, n, _ in m) == 400 and len(m) == len(set(s))
    weighted = sum(n * c for _, n, c in m) / 400
    assert abs(weighted - y.mean()) < 1e-9


def test_boosting_sample_is_distinct_and_seeded():
    a, b = sample_boosting_settings(20, 42), sample_boosting_settings(20, 42)
    assert a == b and len({tuple(sorted(s.items())) for s in a}) == 20
