"""Model-ready rows: infinities and incomplete rows removed, seeded splits, scaling statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outpace.schema import CANDIDATE_FEATURES, INFINITE_PRONE, TRAINING_COLUMNS

_INF = float("inf")


def drop_infinite(df: DataFrame, cols: list[str] = INFINITE_PRONE) -> DataFrame:
    """Drop rows holding +/-infinity in any of ``cols``; NULLs stay."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(F.abs(F.col(c)) == F.lit(_INF), F.lit(False))
    return df.filter(~cond)


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with NULL or NaN in any column of ``subset`` (all columns by default)."""
    return df.na.drop(how="any", subset=subset)


def fill_label(df: DataFrame, value: int = 0) -> DataFrame:
    return df.na.fill({"label": value})


def training_rows(weekly: DataFrame, features: list[str] = CANDIDATE_FEATURES) -> DataFrame:
    """Finite, complete feature rows with the label (0 when unknown) and ``label_known``."""
    rows = drop_incomplete(drop_infinite(weekly), subset=list(features))
    return fill_label(rows).select(*TRAINING_COLUMNS)


def split_fraction(seed: int, keys: list[str] = ("symbol", "date")):
    """A uniform number in [0, 1) that depends only on the row's key and ``seed``."""
    h = F.xxhash64(*[F.col(k) for k in keys], F.lit(seed))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def holdout_split(df: DataFrame, seed: int = 42, test_size: float = 0.2) -> DataFrame:
    """Tag each row 'train' or 'test' from a key hash: independent of partitioning and row order."""
    return df.withColumn("split", F.when(split_fraction(seed) < test_size, "test").otherwise("train"))


def feature_scaling(train: DataFrame, features: list[str] = CANDIDATE_FEATURES) -> DataFrame:
    """Mean and population standard deviation of each feature (one aggregate pass).

    ``scale`` is the standard deviation, or 1 for a constant feature, so a
    scaled value ``(x - mean) / scale`` is always finite.
    """
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    wide = train.agg(*aggs)
    stack = ", ".join(f"'{f}', `m_{f}`, `s_{f}`" for f in features)
    long = wide.selectExpr(f"stack({len(features)}, {stack}) AS (feature, mean, stddev)")
    return long.withColumn(
        "scale", F.when(F.col("stddev") > 0, F.col("stddev")).otherwise(F.lit(1.0))
    ).select("feature", F.col("mean").cast("double"), F.col("stddev").cast("double"), "scale")
