"""Exact duplicates with a split for heavy hitters.

Texts are equal when they are identical after lower-casing A-Z. A mergeable
Misra-Gries summary finds the digests that many rows share; their winners, a
list of bounded length, are broadcast and settle those rows where they lie.
Only the remaining digests are shuffled, and none of their groups is large.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from outpace.llm.words import text_bytes
from outpace.session import work_dir

# Counters of the summary: a digest is frequent from about 2 / SLOTS of all rows on.
SLOTS = 1000

_LOWER_ASCII = np.arange(256, dtype=np.uint8)
_LOWER_ASCII[65:91] += 32


@F.arrow_udf(BinaryType())
def text_digest(text: pa.Array) -> pa.Array:
    """SHA-256 of each text with A-Z lower-cased, in UTF-8; null counts as empty."""
    data, offsets = text_bytes(text)
    folded = memoryview(_LOWER_ASCII[data].tobytes())
    bounds = offsets.tolist()
    return pa.array([hashlib.sha256(folded[a:b]).digest() for a, b in zip(bounds, bounds[1:])], pa.binary())


def _summaries(slots: int):
    def summarise(batches):
        counts = pd.Series(dtype="int64")
        for batch in batches:
            counts = counts.add(batch["digest"].value_counts(), fill_value=0)
            if len(counts) > slots:
                counts = counts - counts.nlargest(slots + 1).iloc[-1]
                counts = counts[counts > 0]
        if len(counts):
            yield pd.DataFrame({"digest": counts.index, "at_least": counts.to_numpy("int64")})

    return summarise


def frequent_digests(digests: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Digests that may be held by more than 2 / ``slots`` of all rows: every such digest, ``slots`` + 1 at most.

    Each task keeps ``slots`` counters, which count too low by at most its rows / ``slots``;
    the same bound holds for the sums over all tasks.
    """
    total = digests.count()
    parts = digests.select("digest").mapInPandas(_summaries(slots), "digest binary, at_least long")
    sums = parts.groupBy("digest").agg(F.sum("at_least").alias("at_least"))
    return sums.filter((F.col("at_least") > total / (slots + 1)) & (F.col("at_least") > 1)).select("digest")


def _groups(rows: DataFrame) -> DataFrame:
    """Exact winner and size of each digest: of equal texts, the row with the largest doc_id stays."""
    return rows.groupBy("digest").agg(
        F.max(F.struct("doc_id", "row")).alias("winner"), F.count(F.lit(1)).alias("group_size")
    )


def exact_duplicates(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256.

    Null texts equal empty ones. A null doc_id counts as the smallest. Where several rows
    of a group share the largest doc_id, exactly one of them is kept. An empty table gives
    an empty result; other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "text_digests")
    docs.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), text_digest("text").alias("digest")
    ).write.parquet(path)
    digests = spark.read.parquet(path)
    heavy_path = work_dir(spark, "frequent_digests")
    candidates = F.broadcast(frequent_digests(digests, slots))
    _groups(digests.join(candidates, "digest", "left_semi")).write.parquet(heavy_path)
    heavy = F.broadcast(spark.read.parquet(heavy_path))
    settled = digests.join(heavy, "digest")
    group = Window.partitionBy("digest")
    rest = (
        digests.join(heavy, "digest", "left_anti")
        .withColumn("winner", F.max(F.struct("doc_id", "row")).over(group))
        .withColumn("group_size", F.count(F.lit(1)).over(group))
    )
    return settled.select(*rest.columns).unionByName(rest).select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("winner.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """The rows of ``docs`` with one row of each group of equal texts, unchanged.

    The row with the largest doc_id stays. Copies of frequent texts leave before the
    shuffle, so it carries about one row of each such group.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "text_digests")
    docs.select("doc_id", text_digest("text").alias("digest")).write.parquet(path)
    digests = spark.read.parquet(path)
    winners = digests.join(F.broadcast(frequent_digests(digests, slots)), "digest", "left_semi")
    heavy_path = work_dir(spark, "frequent_digests")
    winners.groupBy("digest").agg(F.max("doc_id").alias("keep_id")).write.parquet(heavy_path)
    heavy = F.broadcast(spark.read.parquet(heavy_path))

    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    keyed = docs.select("doc_id", text_digest("text").alias("digest"), whole.alias("document"))
    beaten = (keyed["digest"] == heavy["digest"]) & ~keyed["doc_id"].eqNullSafe(heavy["keep_id"])
    order = Window.partitionBy("digest").orderBy(F.col("doc_id").desc_nulls_last())
    ranked = keyed.join(heavy, beaten, "left_anti").withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") == 1).select("document.*")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: the document that stays of its group of equal texts, and the group's size."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
