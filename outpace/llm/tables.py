"""Intermediate tables in the shared checkpoint folder, and the removal of decided rows."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outpace.session import work_dir

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def release_memory() -> None:
    """Give freed memory back to the system: worker processes live on after a task and share an executor's memory."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not in every C library
    if trim:
        trim(0)


def map_texts(rows: DataFrame, function, schema: str) -> DataFrame:
    """``rows.mapInArrow`` with batches of about 4 MB, since texts are long and both sides hold a whole batch.

    The batch size is a setting of the session and changes no result; one that the user chose stays.
    """
    conf = rows.sparkSession.conf
    if conf.get(_BATCH_BYTES, None) is None:
        conf.set(_BATCH_BYTES, "4m")

    def whole_task(batches):
        yield from function(batches)
        release_memory()

    return rows.mapInArrow(whole_task, schema)


def written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as a table in the shared folder, so that lost executors repeat nothing before it."""
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def text_hash(docs: DataFrame):
    return F.xxhash64(F.coalesce(docs["text"], F.lit("")))


def without(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs`` less the documents in ``removed`` (doc_id, text_hash); all columns and other rows stay.

    Rows with the same doc_id and the same text are one document: they stay or go together.
    """
    same = docs["doc_id"].eqNullSafe(removed["doc_id"]) & (text_hash(docs) == removed["text_hash"])
    return docs.join(removed, same, "left_anti")
