"""Calibrated kernel classifiers for many training sets at once.

Each classifier is the one of `calibration`: an RBF kernel by random Fourier features,
a linear large-margin separator, and isotonic calibration over folds. The separators are
found by Newton's method on the squared hinge loss, which needs about ten passes over the
rows where gradient steps need hundreds; one Spark job makes a pass for all of them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outpace.models.blocks import ROWS_PER_BLOCK, pack_rows, unpacked
from outpace.models.concurrency import default_parallelism, run_all
from outpace.models.kernel import DEFAULT_COMPONENTS, FourierMap
from outpace.session import work_dir
from outpace.sources.tables import materialize

FOLDS = 3
MAX_PASSES = 30
# Rows whose Fourier features a task holds at a time.
ROWS_MAPPED = 8_000
TOLERANCE = 1e-6


@dataclass(frozen=True)
class KernelFit:
    """The row groups that a classifier trains on, those it scores, and the positions of its features."""

    trains_on: frozenset[int]
    scores: frozenset[int]
    features: tuple[int, ...]


@dataclass
class Separator:
    """Weights under trial, the best ones so far and their loss."""

    trial: np.ndarray
    best: np.ndarray
    loss: float = math.inf
    done: bool = False

    def accept(self, loss: float, newton: np.ndarray) -> None:
        """Go on from the trial if it lowered the loss, else try half the way to it."""
        if loss <= self.loss:
            self.done = self.loss - loss <= TOLERANCE * abs(loss)
            self.best, self.loss, self.trial = self.trial, loss, newton
        else:
            self.trial = (self.trial + self.best) / 2
            self.done = np.abs(self.trial - self.best).max() <= TOLERANCE * max(np.abs(self.best).max(), 1e-12)


def _kernel_widths(rows: DataFrame, features: list[str], fits: list[KernelFit]) -> list[float]:
    """``1 / (feature count * variance of all feature values)`` over each fit's training rows."""
    sums = [f(F.col(c).cast("double") ** p) for c in features for f, p in ((F.sum, 1), (F.sum, 2))]
    parts = {r[0]: np.array(r[1:], dtype=float) for r in rows.groupBy("trains").agg(F.count("*"), *sums).collect()}
    widths = []
    for fit in fits:
        total = sum(parts[g] for g in fit.trains_on if g in parts)
        if not np.size(total):
            raise ValueError("a fit has no training rows")
        mean, square = (total[1:].reshape(-1, 2)[list(fit.features)].mean(axis=0) / total[0]).tolist()
        variance = square - mean * mean
        widths.append(1.0 / (len(fit.features) * variance) if variance > 0 else 1.0)
    return widths


def _pass(fits, kernels, c: float, separators: dict, cell):
    """Loss, gradient and curvature of each unfinished separator over the training rows of a block."""
    numbers, rows = cell
    for k in numbers:
        folds = [fold for fold in range(FOLDS) if (k, fold) in separators]
        if not folds:
            continue
        sums = dict.fromkeys(folds, (0.0, 0.0, 0.0))
        for mine in _portions(np.isin(rows["trains"], list(fits[k].trains_on))):
            z, side, part = kernels[k].mapped(rows["x"][mine][:, fits[k].features]), rows["label"][mine] * 2.0 - 1, rows["fold"][mine]
            for fold in folds:
                short = 1 - side * (z @ separators[k, fold])
                active = (part != fold) & (short > 0)
                za, lack = z[active], short[active]
                found = c * (lack @ lack), 2 * c * (za.T @ (side[active] * lack)), 2 * c * (za.T @ za)
                sums[fold] = tuple(a + b for a, b in zip(sums[fold], found))
        if np.ndim(sums[folds[0]][1]):  # the block has rows to train on
            yield from (((k, fold), sums[fold]) for fold in folds)


def _portions(wanted: np.ndarray):
    """Positions of the wanted rows, some at a time."""
    held = np.flatnonzero(wanted)
    yield from (held[begin : begin + ROWS_MAPPED] for begin in range(0, len(held), ROWS_MAPPED))


def _newton(separators: dict, found):
    key, (loss, pull, curvature) = found
    w = separators[key]
    held = np.append(np.ones(len(w) - 1), 1e-9)  # the intercept is free
    step = np.linalg.solve(curvature + np.diag(held), pull - held * w)
    return key, (loss + 0.5 * float(held @ (w * w)), w + step)


def _margins(fits, kernels, separators: dict, cell):
    numbers, rows = cell
    for k in numbers:
        trains, scored = np.isin(rows["trains"], list(fits[k].trains_on)), np.isin(rows["scored"], list(fits[k].scores))
        for used in _portions(trains | scored):
            z = kernels[k].mapped(rows["x"][used][:, fits[k].features])
            for fold in range(FOLDS):
                margin = z @ separators[k, fold]
                for held, which in ((True, trains & (rows["fold"] == fold)), (False, scored)):
                    at = which[used]
                    n = int(at.sum())
                    yield from zip(rows["row"][used][at].tolist(), [k] * n, [fold] * n, margin[at].tolist(), rows["label"][used][at].tolist(), [held] * n)


def _curves(margins: DataFrame, fits: int) -> dict:
    """For each fit and fold, the rate of positives at each margin of the held-out rows, as a non-decreasing curve."""

    def curve(fit: int, fold: int):
        rows = margins.filter((F.col("fit") == fit) & (F.col("fold") == fold) & F.col("held")).select("margin", F.col("label").cast("double"))
        model = IsotonicRegression(featuresCol="margin", labelCol="label").fit(rows)
        return fit, fold, model.boundaries.toArray().tolist(), model.predictions.toArray().tolist()

    tasks = [partial(curve, fit, fold) for fit in range(fits) for fold in range(FOLDS)]
    return {(fit, fold): (at, rate) for fit, fold, at, rate in run_all(tasks, default_parallelism(margins))}


def _calibrated(margins: DataFrame, fits: int) -> DataFrame:
    """Map each scored margin to the rate of positives at it on the fold's held-out rows; the mean over folds counts."""
    curves = _curves(margins, fits)

    @F.pandas_udf("double")
    def rate(fit: pd.Series, fold: pd.Series, margin: pd.Series) -> pd.Series:
        found = np.empty(len(margin))
        for key, rows in margin.groupby([fit.to_numpy(), fold.to_numpy()]).indices.items():
            found[rows] = np.interp(margin.to_numpy()[rows], *curves[key])
        return pd.Series(found)

    scored = margins.filter(~F.col("held")).withColumn("probability", rate("fit", "fold", "margin"))
    return scored.groupBy("row", "fit").agg(F.avg("probability").alias("probability"))


def _separated(rows: DataFrame, features: list[str], fits: list[KernelFit], c: float, components: int, seed: int, rows_per_block: int, passes: int):
    """Each fit's kernel map, the weights by fit and fold, and the margins of held-out and scored rows."""
    spark = rows.sparkSession
    cores = default_parallelism(spark)
    packed, blocks = pack_rows(rows, features, rows_per_block)
    maps = [FourierMap.draw(len(fit.features), components, width, seed) for fit, width in zip(fits, _kernel_widths(rows, features, fits))]
    kernels = spark.sparkContext.broadcast(maps)
    groups = min(len(fits), math.ceil(2 * cores / blocks))
    dealt = [tuple(range(g, len(fits), groups)) for g in range(groups)]

    def cells(block):
        held = unpacked(block.asDict())
        return [(block["number"] * groups + place, (numbers, held)) for place, numbers in enumerate(dealt)]

    state = packed.rdd.flatMap(cells).partitionBy(blocks * groups).values().persist(StorageLevel.MEMORY_AND_DISK)
    start = np.zeros(components + 1)
    separators = {(k, fold): Separator(start, start) for k in range(len(fits)) for fold in range(FOLDS)}
    for _ in range(passes):
        trials = {key: s.trial for key, s in separators.items() if not s.done}
        if not trials:
            break
        sums = state.flatMap(lambda cell: _pass(fits, kernels.value, c, trials, cell))
        sums = sums.reduceByKey(lambda a, b: tuple(x + y for x, y in zip(a, b)), min(len(trials), 2 * cores))
        for key, (loss, newton) in sums.map(partial(_newton, trials)).collect():
            separators[key].accept(loss, newton)
    best = {key: s.best for key, s in separators.items()}
    margins = state.flatMap(lambda cell: _margins(fits, kernels.value, best, cell))
    schema = "row long, fit int, fold int, margin double, label int, held boolean"
    margins = materialize(spark.createDataFrame(margins, schema), work_dir(spark, "kernel_margins"))
    state.unpersist()
    return maps, best, margins


def calibrated_scores(
    rows: DataFrame,
    features: list[str],
    fits: list[KernelFit],
    c: float = 1.0,
    components: int = DEFAULT_COMPONENTS,
    seed: int = 1,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Fit all of ``fits`` together and return (row, fit, probability) for the rows that each one scores.

    ``rows`` are as for `pack_rows`, with a ``fold`` below `FOLDS`.
    """
    margins = _separated(rows, features, fits, c, components, seed, rows_per_block, MAX_PASSES)[2]
    return materialize(_calibrated(margins, len(fits)), work_dir(rows.sparkSession, "kernel_scores"))


def fitted_kernel(rows: DataFrame, features: list[str], c: float, components: int, seed: int, passes: int = MAX_PASSES) -> tuple[FourierMap, list[tuple]]:
    """The kernel map of a single classifier on all rows of group 0, and for each fold its weights and the two axes of its curve."""
    fit = KernelFit(frozenset({0}), frozenset(), tuple(range(len(features))))
    maps, weights, margins = _separated(rows, features, [fit], c, components, seed, ROWS_PER_BLOCK, passes)
    curves = _curves(margins, 1)
    return maps[0], [(weights[0, fold], *map(np.array, curves[0, fold])) for fold in range(FOLDS)]
