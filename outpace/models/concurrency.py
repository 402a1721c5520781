"""Run independent Spark fits concurrently and size training partitions by row count.

Iterative MLlib fits issue one small job per iteration or tree level; on a
modest training set each job is dominated by scheduling, not data. Several
fits submitted from driver threads share the cluster instead of queueing.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame

T = TypeVar("T")

# At most this many training rows per partition, so a partition of feature
# vectors fits easily in memory; at least MIN_ROWS_PER_PARTITION until every
# core has a partition, so small sets do not pay for many near-empty tasks.
ROWS_PER_PARTITION = 100_000
MIN_ROWS_PER_PARTITION = 2_000


def fit_partitions(df: DataFrame, rows: int, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Repartition a training frame: spread over the cores, capped in rows per partition."""
    spread = min(default_parallelism(df), math.ceil(rows / MIN_ROWS_PER_PARTITION))
    return df.repartition(max(1, spread, math.ceil(rows / rows_per_partition)))


def default_parallelism(df_or_spark) -> int:
    spark = getattr(df_or_spark, "sparkSession", df_or_spark)
    return max(1, spark.sparkContext.defaultParallelism)


def run_all(tasks: list[Callable[[], T]], parallelism: int) -> list[T]:
    """Run callables from up to ``parallelism`` driver threads; results keep task order."""
    if parallelism <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
