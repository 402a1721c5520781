"""Isotonic probability calibration and the calibrated kernel SVM.

The calibrated classifier splits its training rows into folds by a key hash
(so folds do not depend on partitioning). Per fold it trains the base model
on the other folds and fits a non-decreasing map from the base model's margin
to the label on the held-out fold (MLlib ``IsotonicRegression``). It predicts
the mean of the per-fold calibrated outputs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outpace.models.estimators import LABEL
from outpace.models.joint_svm import FOLDS, MAX_PASSES, fitted_kernel
from outpace.models.kernel import DEFAULT_COMPONENTS, FourierMap
from outpace.operators.cleaning import split_fraction


def isotonic_map(df: DataFrame, score: str, label: str = LABEL) -> DataFrame:
    """The non-decreasing least-squares fit of ``label`` on ``score``, one row per distinct score.

    Rows with equal scores are pooled. ``calibrated`` is the fitted value at
    the score, ``rows`` how many rows hold it.
    """
    data = df.select(F.col(score).cast("double").alias("score"), F.col(label).cast("double").alias("label"))
    model = IsotonicRegression(featuresCol="score", labelCol="label", isotonic=True).fit(data)
    counts = data.groupBy("score").agg(F.count(F.lit(1)).alias("rows"))
    return model.setPredictionCol("calibrated").transform(counts).select("score", "rows", "calibrated")


def fold_of(folds: int, seed: int, keys: list[str]) -> F.Column:
    return F.floor(split_fraction(seed, keys) * folds).cast("int")


@dataclass
class CalibratedKernelSVMModel:
    """A kernel map and, for each fold, the separator's weights and the curve from its margin to a probability."""

    features: list[str]
    fourier: FourierMap
    members: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    def probability(self) -> Column:
        fourier, members = self.fourier, self.members

        @F.pandas_udf("double")
        def score(*values: pd.Series) -> pd.Series:
            z = fourier.mapped(np.column_stack(values))
            return pd.Series(sum(np.interp(z @ weights, at, rate) for weights, at, rate in members) / len(members))

        return score(*(F.col(f).cast("double") for f in self.features))

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("p_svm", self.probability())

    def to_dict(self) -> dict:
        members = [[part.tolist() for part in member] for member in self.members]
        return {"features": self.features, "weights": self.fourier.weights.tolist(), "offsets": self.fourier.offsets.tolist(), "members": members}

    @classmethod
    def from_dict(cls, d: dict) -> CalibratedKernelSVMModel:
        members = [tuple(np.array(part) for part in member) for member in d["members"]]
        return cls(d["features"], FourierMap(np.array(d["weights"]), np.array(d["offsets"])), members)


@dataclass
class CalibratedKernelSVM:
    """RBF-kernel SVM (random Fourier features and a linear separator), isotonic-calibrated over folds."""

    c: float = 1.0
    components: int = DEFAULT_COMPONENTS
    seed: int = 1
    max_iter: int = MAX_PASSES
    keys: tuple[str, ...] = ("symbol", "date")

    def fit(self, df: DataFrame, features: list[str]) -> CalibratedKernelSVMModel:
        keys = list(self.keys)
        groups = [F.xxhash64(*keys).alias("row"), F.lit(0).alias("trains"), F.lit(-1).alias("scored"), fold_of(FOLDS, self.seed + 1000, keys).alias("fold")]
        rows = df.select(*features, F.col(LABEL).cast("int").alias(LABEL), *groups)
        return CalibratedKernelSVMModel(list(features), *fitted_kernel(rows, features, self.c, self.components, self.seed, self.max_iter))
