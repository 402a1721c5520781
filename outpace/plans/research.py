"""Model jobs on the weekly panel: feature ranking, single models, the ensemble, backtests.

Every job starts from the written weekly tables of ``build_weekly_tables``.
Train rows are those dated before a cutoff (unknown labels counting as 0);
scored rows are those dated on or after it. Fitted values depend on the
optimisers and random streams; what is fixed is the inputs, the outputs and
the selection logic.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outpace.functions import last_friday
from outpace.models.calibration import fold_of, isotonic_map
from outpace.models.concurrency import default_parallelism, fit_partitions, run_all
from outpace.models.ensemble import (
    BASELINE_BOOSTING,
    BASELINE_LOGISTIC,
    SCORING_BOOSTING,
    SCORING_LOGISTIC,
    SoftVote,
    SoftVoteModel,
)
from outpace.models.estimators import (
    FEATURES,
    assemble,
    fit_rows,
    logistic,
    positive_probability,
)
from outpace.models.joint_svm import FOLDS, KernelFit, calibrated_scores
from outpace.models.joint_trees import TreeFit, bin_edges, boosted_scores, forest_scores
from outpace.models.selection import (
    boosting_random_search,
    check_folds,
    exact_auc_evaluator,
    feature_importance,
    logistic_grid_search,
    scaled_vectors,
    selected_features,
    with_folds,
)
from outpace.operators.cleaning import drop_incomplete, drop_infinite, feature_scaling, holdout_split
from outpace.operators.evaluation import best_per_date
from outpace.operators.outcomes import decile_outcomes, luck_test, rank_agreement
from outpace.operators.ranking import numbered
from outpace.plans.weekly import DEFAULT_AS_OF, DEFAULT_CUTOFF, WeeklyTables, build_weekly_tables, training_of
from outpace.session import committed, work_dir
from outpace.schema import CANDIDATE_FEATURES, WEEKLY_PANEL_COLUMNS
from outpace.sources.tables import materialize, write_dated, write_table


@dataclass
class ModelInputs:
    """The written weekly tables plus the rows and features every model job uses.

    The feature ranking (a 100-tree forest) is fitted and written on first use.
    """

    tables: WeeklyTables
    training: DataFrame
    _ranking: DataFrame | None = None

    @property
    def root(self) -> str:
        return self.tables.root

    @property
    def ranking(self) -> DataFrame:
        if self._ranking is None:
            path = f"{self.root}/feature_ranking"
            spark = self.training.sparkSession
            if committed(spark, path):
                self._ranking = spark.read.parquet(path)
            else:
                self._ranking = materialize(rank_features_on(self.tables.screened), path)
        return self._ranking

    @property
    def features(self) -> list[str]:
        return selected_features(self.ranking)


def ranking_rows(panel: DataFrame) -> DataFrame:
    """Rows for feature ranking: finite, and no NULL in any column."""
    return drop_incomplete(drop_infinite(panel.select(*WEEKLY_PANEL_COLUMNS)))


def rank_features_on(panel: DataFrame, seed: int = 42) -> DataFrame:
    """Forest importance of the 27 candidates on a seeded 80% of the complete rows."""
    rows = holdout_split(ranking_rows(panel), seed=seed).filter(F.col("split") == "train")
    return feature_importance(rows, CANDIDATE_FEATURES, trees=100, seed=seed)


def model_inputs(spark: SparkSession, data_dir: str) -> ModelInputs:
    tables = build_weekly_tables(spark, data_dir)
    return ModelInputs(tables, training_of(tables))


def _before(df: DataFrame, cutoff) -> DataFrame:
    return df.filter(F.col("date") < F.lit(cutoff).cast("date"))


def _from(df: DataFrame, cutoff) -> DataFrame:
    return df.filter(F.col("date") >= F.lit(cutoff).cast("date"))


def rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance, rank and selection of the 27 candidate features."""
    return model_inputs(spark, data_dir).ranking.select("feature", "importance", "rank", "selected")


def _fit_score(estimator_of, inputs: ModelInputs, cutoff: str) -> DataFrame:
    train = _before(inputs.training, cutoff)
    features = inputs.features
    n = train.count()
    data = fit_partitions(fit_rows(train, features), n).persist()
    try:
        model = estimator_of(n).fit(data)
    finally:
        data.unpersist()
    scored = model.transform(assemble(_from(inputs.training, cutoff), features, cast_label=False))
    return scored.select("symbol", "date", "label", positive_probability().alias("probability"))


def _grouped(rows: DataFrame, trains: Column) -> DataFrame:
    """Rows as learners of several fits take them: those with ``trains`` are trained on, the others are scored."""
    keys = ["symbol", "date"]
    groups = {"trains": F.when(trains, 0).otherwise(-1), "scored": F.when(trains, -1).otherwise(0)}
    return rows.withColumns({"row": F.xxhash64(*keys), "fold": fold_of(FOLDS, 1001, keys), **groups})


def _forest(trees: int):
    """Fully grown trees, which are grown and applied where their rows lie."""
    return lambda rows, features: forest_scores(rows, features, trees, seed=1, edges=_train_edges(rows, features))


def _boosting(**params):
    def scores(rows: DataFrame, features: list[str]) -> DataFrame:
        fit = TreeFit(frozenset({0}), frozenset({0}), tuple(range(len(features))), **params)
        return boosted_scores(rows, features, [fit], _train_edges(rows, features))

    return scores


def _kernel(rows: DataFrame, features: list[str]) -> DataFrame:
    return calibrated_scores(rows, features, [KernelFit(frozenset({0}), frozenset({0}), tuple(range(len(features))))])


def _train_edges(rows: DataFrame, features: list[str]) -> list[list[float]]:
    return bin_edges(rows.filter("trains = 0"), features)


def _scores(learner, inputs: ModelInputs, cutoff: str) -> DataFrame:
    """Rows from ``cutoff`` on, with the probabilities of a learner that saw those before it."""
    rows = _grouped(inputs.training, F.col("date") < F.lit(cutoff).cast("date"))
    return _from(rows, cutoff).join(learner(rows, inputs.features), "row").select("symbol", "date", "label", "probability")


def logistic_regression_scores(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, c: float = 0.1, penalty: str = "l1"
) -> DataFrame:
    """Penalised logistic regression fitted before ``cutoff``, scored from it on."""
    return _fit_score(lambda n: logistic(c, penalty, n), model_inputs(spark, data_dir), cutoff)


def random_forest_scores(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Random forest (100 trees) fitted before ``cutoff``, scored from it on."""
    return _scores(_forest(100), model_inputs(spark, data_dir), cutoff)


def gradient_boosting_scores(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Boosted trees with the scoring job's settings, fitted before ``cutoff``."""
    return _scores(_boosting(**SCORING_BOOSTING), model_inputs(spark, data_dir), cutoff)


def decision_tree_scores(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """One Gini tree fitted before ``cutoff``, scored from it on."""
    return _scores(_forest(1), model_inputs(spark, data_dir), cutoff)


def calibrated_kernel_svm_scores(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """RBF-kernel SVM with 3-fold isotonic calibration, fitted before ``cutoff``."""
    return _scores(_kernel, model_inputs(spark, data_dir), cutoff)


VOTE_COLUMNS = ["symbol", "date", "label", "p_logistic", "p_svm", "p_boosting", "predicted"]


def fit_ensemble(inputs: ModelInputs, cutoff, logistic_params=SCORING_LOGISTIC, boosting_params=SCORING_BOOSTING) -> SoftVoteModel:
    return SoftVote(inputs.features, dict(logistic_params), dict(boosting_params)).fit(_before(inputs.training, cutoff))


def soft_vote_scores(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, model_path: str | None = None) -> DataFrame:
    """The ensemble fitted before ``cutoff`` and its member and mean probabilities from it on.

    The fitted ensemble is saved with its feature list (under ``model_path``
    or next to the weekly tables).
    """
    inputs = model_inputs(spark, data_dir)
    model = fit_ensemble(inputs, cutoff)
    model.save(model_path or f"{inputs.root}/ensemble_{cutoff}")
    return model.transform(_from(inputs.training, cutoff)).select(*VOTE_COLUMNS)


def ensemble_member_agreement(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Per scored date, how alike each two members of the ensemble order the symbols."""
    pairs = {
        "logistic_svm": ("p_logistic", "p_svm"),
        "logistic_boosting": ("p_logistic", "p_boosting"),
        "svm_boosting": ("p_svm", "p_boosting"),
    }
    return rank_agreement(soft_vote_scores(spark, data_dir, cutoff), pairs)


def ranking_decile_outcomes(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """What became of each tenth of the weekly rankings."""
    return decile_outcomes(soft_vote_scores(spark, data_dir, cutoff), model_inputs(spark, data_dir).tables.screened)


def backtest_weekly_picks(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, out: str | None = None) -> DataFrame:
    """Untuned ensemble fitted before ``cutoff``; each later Friday's best-scored rows.

    Writes the picks in date order and a one-row metrics table holding the
    ensemble's holdout ROC AUC over all scored rows.
    """
    inputs = model_inputs(spark, data_dir)
    out = out or f"{inputs.root}/backtest"
    model = fit_ensemble(inputs, cutoff, BASELINE_LOGISTIC, BASELINE_BOOSTING)
    scored = materialize(model.transform(_from(inputs.training, cutoff)).select(*VOTE_COLUMNS), f"{out}/scored")
    auc = exact_auc_evaluator("predicted").evaluate(scored.withColumn("label", F.col("label").cast("double")))
    write_table(spark.createDataFrame([(cutoff, float(auc))], "cutoff string, holdout_auc double"), f"{out}/metrics")
    picks = best_per_date(scored, "predicted").select("date", "symbol", "predicted", "label")
    write_table(picks.orderBy("date", "symbol").coalesce(1), f"{out}/picks")
    return spark.read.parquet(f"{out}/picks")


def backtest_luck_test(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Whether the backtest's wins could be luck: picks, wins, wins expected by chance and the p-value."""
    known = model_inputs(spark, data_dir).training.filter("label_known").select("symbol", "date", "label")
    picks = backtest_weekly_picks(spark, data_dir, cutoff).select("symbol", "date")
    return luck_test(picks.join(known, ["symbol", "date"]), known)


def weekly_ranking(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Rank the screened symbols of the latest Friday on or before ``as_of`` by ensemble probability.

    Trains on model-ready rows before that Friday, scores the rows dated on or
    after it, and writes the ranking under ``as_of`` (a rerun replaces only
    that date). Empty when no row qualifies.
    """
    inputs = model_inputs(spark, data_dir)
    cutoff = spark.range(1).select(last_friday(F.lit(as_of).cast("date")).alias("d")).first()["d"]
    scored_keys = _from(inputs.training, cutoff).select("symbol", "date")
    panel = inputs.tables.screened.select(*WEEKLY_PANEL_COLUMNS).join(scored_keys, ["symbol", "date"], "left_semi")
    cols = WEEKLY_PANEL_COLUMNS + ["predicted", "rank", "as_of"]
    if scored_keys.limit(1).count() == 0:
        return panel.withColumns(
            {"predicted": F.lit(None).cast("double"), "rank": F.lit(None).cast("int"), "as_of": F.lit(as_of).cast("date")}
        ).select(*cols)
    model = fit_ensemble(inputs, cutoff)
    scored = model.transform(panel).drop("p_logistic", "p_svm", "p_boosting")
    ranked = numbered(scored, [F.desc("predicted"), F.col("symbol"), F.col("date")])
    ranked = ranked.withColumns({"rank": F.col("rank").cast("int"), "as_of": F.lit(as_of).cast("date")})
    root = out or f"{inputs.root}/rankings"
    write_dated(ranked.select(*cols), root, "as_of")
    return spark.read.parquet(root).filter(F.col("as_of") == F.lit(as_of).cast("date")).select(*cols)


def score_with_saved_ensemble(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score the latest Friday's model-ready rows with a saved ensemble, without refitting.

    When ``model_path`` is not given, it is the ensemble that ``soft_vote_scores``
    saved for the default cutoff; only if there is none yet, it is fitted and saved.
    """
    inputs = model_inputs(spark, data_dir)
    if model_path is None:
        model_path = f"{inputs.root}/ensemble_{DEFAULT_CUTOFF}"
        if not committed(spark, f"{model_path}/metadata"):
            fit_ensemble(inputs, DEFAULT_CUTOFF).save(model_path)
    model = SoftVoteModel.load(spark, model_path)
    latest = inputs.tables.screened.agg(F.max("date")).scalar()
    rows = inputs.training.filter(F.col("date") == latest)
    return model.transform(rows).select("symbol", "date", "label", "predicted")


MODEL_NAMES = ["logistic_regression", "random_forest", "gradient_boosting", "calibrated_svm", "decision_tree"]


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout ROC AUC of the five model families on the selected features (fitted concurrently)."""
    inputs = model_inputs(spark, data_dir)
    split = holdout_split(ranking_rows(inputs.tables.screened), seed=42)
    rows = materialize(_grouped(split, F.col("split") == "train"), work_dir(spark, "compared_rows"))
    features = inputs.features

    def linear(rows: DataFrame, features: list[str]) -> DataFrame:
        train = rows.filter("trains = 0")
        n = train.count()
        data = fit_partitions(fit_rows(train, features), n).persist()
        model = logistic(1.0, "l2", n).fit(data)
        data.unpersist()
        return model.transform(assemble(rows.filter("scored = 0"), features)).select("row", positive_probability().alias("probability"))

    def auc_of(learner) -> float:
        labels = rows.select("row", F.col("label").cast("double").alias("label"))
        return exact_auc_evaluator("probability").evaluate(learner(rows, features).join(labels, "row"))

    learners = [linear, _forest(100), _boosting(**BASELINE_BOOSTING), _kernel, _forest(1)]
    aucs = run_all([partial(auc_of, learner) for learner in learners], min(len(learners), default_parallelism(spark)))
    return spark.createDataFrame([(m, float(a)) for m, a in zip(MODEL_NAMES, aucs)], "model string, auc double")


def search_rows(inputs: ModelInputs, folds: int = 5, seed: int = 1) -> DataFrame:
    """A seeded 80% of the model-ready rows, with hash folds."""
    rows = holdout_split(inputs.training, seed=seed).filter(F.col("split") == "train")
    rows = with_folds(rows, folds, seed + 7)
    check_folds(rows, folds)
    return rows


def search_set(inputs: ModelInputs, folds: int = 5, seed: int = 1) -> DataFrame:
    """`search_rows` standardized on themselves, as vectors."""
    rows = search_rows(inputs, folds, seed)
    stats = feature_scaling(rows, inputs.features).collect()
    data = scaled_vectors(rows, inputs.features, stats)
    return data.select(FEATURES, F.col("label").cast("double").alias("label"), "fold")


def tune_logistic_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold grid search of logistic regression C and penalty by mean ROC AUC."""
    return logistic_grid_search(search_set(model_inputs(spark, data_dir)))


def tune_boosting_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold random search of 20 boosting settings by mean ROC AUC. Trees need no standardized features."""
    inputs = model_inputs(spark, data_dir)
    return boosting_random_search(search_rows(inputs), inputs.features)


def isotonic_calibration_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monotone least-squares map from ten-row rate of change to the outperformance rate."""
    rows = model_inputs(spark, data_dir).training.filter(F.col("label_known"))
    return isotonic_map(rows, "roc_10")

