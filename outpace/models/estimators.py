"""Classifier configurations and the helpers every model shares.

Penalties follow the "inverse strength" convention C: the data term is an
average over rows, so the regularisation is ``1 / (C * n)`` for ``n``
training rows. Tree depth is capped at 30, MLlib's maximum, which stands in
for "grow until leaves are pure".
"""

from __future__ import annotations

from pyspark.ml.classification import (
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = "features"
LABEL = "label"
MAX_DEPTH = 30
MAX_BINS = 64
# Tree learners: memory for node statistics per pass, and node ids cached
# between levels so deep trees are not re-traversed from the root.
TREE_MEMORY_MB = 1024


def assemble(df: DataFrame, features: list[str], out: str = FEATURES, cast_label: bool = True) -> DataFrame:
    """Pack feature columns into one vector column and make the label a double."""
    vec = VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error")
    df = vec.transform(df)
    if cast_label and LABEL in df.columns:
        df = df.withColumn(LABEL, F.col(LABEL).cast("double"))
    return df


def fit_rows(df: DataFrame, features: list[str], out: str = FEATURES) -> DataFrame:
    """Only the vector and the label, which are all that a fit keeps in memory."""
    return assemble(df, features, out).select(out, LABEL)


def positive_probability(col: str = "probability") -> Column:
    """Positive-class probability from an MLlib probability vector."""
    return vector_to_array(col)[1]


def logistic(c: float, penalty: str, n_rows: int, max_iter: int = 10_000, tol: float = 1e-4, **cols) -> LogisticRegression:
    """Penalised logistic regression on unscaled features ('l1' or 'l2'), stopping at ``tol``."""
    if penalty not in ("l1", "l2"):
        raise ValueError(f"penalty must be 'l1' or 'l2', not {penalty!r}")
    return LogisticRegression(
        regParam=1.0 / (c * max(1, n_rows)),
        elasticNetParam=1.0 if penalty == "l1" else 0.0,
        standardization=False,
        maxIter=max_iter,
        tol=tol,
        family="binomial",
        **cols,
    )


def random_forest(trees: int = 100, seed: int = 1, max_depth: int = MAX_DEPTH, **cols) -> RandomForestClassifier:
    """Bootstrapped Gini trees, square root of the features tried per split."""
    return RandomForestClassifier(
        numTrees=trees,
        seed=seed,
        maxDepth=max_depth,
        maxBins=MAX_BINS,
        impurity="gini",
        featureSubsetStrategy="sqrt",
        bootstrap=True,
        minInstancesPerNode=1,
        maxMemoryInMB=TREE_MEMORY_MB,
        cacheNodeIds=True,
        **cols,
    )
