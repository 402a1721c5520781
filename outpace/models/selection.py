"""Feature ranking, model comparison and hyper-parameter search."""

from __future__ import annotations

import itertools
import random

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outpace.models.concurrency import default_parallelism, fit_partitions, run_all
from outpace.models.estimators import FEATURES, LABEL, assemble
from outpace.models.joint_trees import TreeFit, boosted_scores, forest_importances
from outpace.operators.cleaning import split_fraction
from outpace.operators.evaluation import auc_by_feature
from outpace.session import work_dir
from outpace.sources.tables import materialize

DEFAULT_TOP_K = 23

# Logistic regression grid: inverse strengths and penalty types.
LOGISTIC_C = [0.001, 0.01, 0.1, 1, 10, 100, 1000]
LOGISTIC_PENALTIES = ["l1", "l2"]

# Boosting search space (6 x 4 x 4 x 3 x 3 x 3 = 1,296 settings).
BOOSTING_SPACE = {
    "trees": [50, 100, 200],
    "learning_rate": [0.001, 0.01, 0.1, 1],
    "max_depth": [3, 5, 7, 10],
    "min_split": [2, 5, 10],
    "min_leaf": [1, 2, 4],
    "subsample": [0.8, 0.9, 1.0],
}


def exact_auc_evaluator(raw_col: str = "rawPrediction", label_col: str = LABEL) -> BinaryClassificationEvaluator:
    """ROC AUC over every distinct score (no down-sampling), so tied scores count one half."""
    return BinaryClassificationEvaluator(rawPredictionCol=raw_col, labelCol=label_col, metricName="areaUnderROC", numBins=0)


def feature_importance(rows: DataFrame, features: list[str], trees: int = 100, seed: int = 42, top_k: int = DEFAULT_TOP_K) -> DataFrame:
    """Forest impurity importance per feature, its rank and whether it is among the top ``top_k``."""
    # A row's number follows from its values, so that the same samples are drawn however rows are partitioned.
    keyed = rows.select(*features, "label", F.xxhash64(*rows.columns).alias("row"), F.lit(0).alias("trains"), F.lit(-1).alias("scored"))
    imp = forest_importances(keyed, features, [frozenset({0})], trees=trees, seed=seed)[0].tolist()
    spark = rows.sparkSession
    table = spark.createDataFrame(
        [(f, float(v)) for f, v in zip(features, imp)], "feature string, importance double"
    )
    order = sorted(range(len(features)), key=lambda i: (-imp[i], features[i]))
    ranks = spark.createDataFrame([(features[i], r + 1) for r, i in enumerate(order)], "feature string, rank int")
    return table.join(ranks, "feature").withColumn("selected", F.col("rank") <= top_k).orderBy("rank")


def selected_features(ranking: DataFrame) -> list[str]:
    """Selected feature names, most important first (a list bounded by the candidate count)."""
    return [r["feature"] for r in ranking.filter(F.col("selected")).orderBy("rank").select("feature").collect()]


def with_folds(df: DataFrame, folds: int, seed: int, keys: list[str] = ("symbol", "date")) -> DataFrame:
    """Fold number from a key hash: stratified in expectation, independent of partitioning."""
    return df.withColumn("fold", F.floor(split_fraction(seed, list(keys)) * folds).cast("int"))


def check_folds(df: DataFrame, folds: int) -> None:
    """Every fold must hold both classes, or its AUC is undefined."""
    per = df.groupBy("fold").agg(F.sum(LABEL).alias("pos"), F.count(F.lit(1)).alias("n")).collect()
    seen = {r["fold"]: r for r in per}
    for k in range(folds):
        r = seen.get(k)
        if r is None or r["pos"] == 0 or r["pos"] == r["n"]:
            raise ValueError(f"fold {k} lacks one of the classes; use more rows or fewer folds")


def scaled_vectors(df: DataFrame, features: list[str], stats: list) -> DataFrame:
    """Assemble ``(x - mean) / scale`` for each feature from fitted statistics."""
    by = {r["feature"]: r for r in stats}
    cols = [((F.col(f) - by[f]["mean"]) / by[f]["scale"]).alias(f) for f in features]
    return assemble(df.select(*[c for c in df.columns if c not in features], *cols), features)


def _cross_validate(estimator, grid, data: DataFrame, folds: int, parallelism: int) -> list[float]:
    """Mean validation AUC of each parameter map; all fits of all folds share one pool."""
    evaluator = exact_auc_evaluator()

    def fit_of(params, fold):
        def score() -> float:
            model = estimator.fit(data.filter(F.col("fold") != fold), params)
            return evaluator.evaluate(model.transform(data.filter(F.col("fold") == fold)))
        return score

    todo = [(i, k) for i in range(len(grid)) for k in range(folds)]
    scores = dict(zip(todo, run_all([fit_of(grid[i], k) for i, k in todo], parallelism)))
    return [sum(scores[i, k] for k in range(folds)) / folds for i in range(len(grid))]


def logistic_grid_search(search: DataFrame, folds: int = 5, parallelism: int | None = None) -> DataFrame:
    """Mean validation AUC of each (C, penalty) candidate over ``folds`` folds; one is best."""
    n = search.count()
    fold_rows = n * (folds - 1) / folds
    lr = LogisticRegression(
        featuresCol=FEATURES, labelCol=LABEL, standardization=False, maxIter=10_000, tol=1e-4, family="binomial"
    )
    cands = [(c, p) for c in LOGISTIC_C for p in LOGISTIC_PENALTIES]
    grid = [{lr.regParam: 1.0 / (c * fold_rows), lr.elasticNetParam: 1.0 if p == "l1" else 0.0} for c, p in cands]
    data = fit_partitions(search, n).persist()
    try:
        scores = _cross_validate(lr, grid, data, folds, parallelism or default_parallelism(search))
    finally:
        data.unpersist()
    best = max(range(len(cands)), key=lambda i: (scores[i], -cands[i][0], cands[i][1] == "l1"))
    rows = [(float(c), p, float(s), i == best) for i, ((c, p), s) in enumerate(zip(cands, scores))]
    return search.sparkSession.createDataFrame(rows, "c double, penalty string, mean_auc double, best boolean")


def sample_boosting_settings(n_iter: int = 20, seed: int = 42) -> list[dict]:
    """``n_iter`` distinct settings drawn without replacement from the boosting space."""
    names = list(BOOSTING_SPACE)
    space = [dict(zip(names, v)) for v in itertools.product(*BOOSTING_SPACE.values())]
    return random.Random(seed).sample(space, n_iter)


def boosting_random_search(
    search: DataFrame, features: list[str], n_iter: int = 20, folds: int = 5, seed: int = 42, settings: list[dict] | None = None
) -> DataFrame:
    """Mean validation AUC of ``n_iter`` sampled boosting settings, all fitted together; one is best.

    ``search`` has the ``features``, label and fold. ``settings`` replaces the sample.
    """
    settings = settings or sample_boosting_settings(n_iter, seed)
    every, parts = tuple(range(len(features))), frozenset(range(folds))
    fits = [TreeFit(parts - {k}, frozenset({k}), every, **s) for s in settings for k in range(folds)]
    rows = search.select(
        *features, F.col("label").cast("int").alias("label"), F.col("fold").alias("trains"), F.col("fold").alias("scored"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = materialize(rows, work_dir(search.sparkSession, "search_rows"))
    scores = boosted_scores(rows, features, fits).join(rows.select("row", "label"), "row")
    names = [str(k) for k in range(len(fits))]
    found = auc_by_feature(scores.select(F.col("fit").cast("string").alias("feature"), F.col("probability").alias("value"), "label"), names)
    auc = {int(r["feature"]): r["auc"] for r in found.collect()}
    means = [sum(auc[i * folds + k] for k in range(folds)) / folds for i in range(len(settings))]
    best = max(range(len(settings)), key=means.__getitem__)
    rows = [(*(s[name] for name in BOOSTING_SPACE), mean, i == best) for i, (s, mean) in enumerate(zip(settings, means))]
    schema = "trees int, learning_rate double, max_depth int, min_split int, min_leaf int, subsample double, mean_auc double, best boolean"
    return search.sparkSession.createDataFrame([(t, float(r), *more) for t, r, *more in rows], schema)


def holdout_auc(model, test: DataFrame, raw_col: str) -> float:
    return exact_auc_evaluator(raw_col).evaluate(model.transform(test))

