"""Rows packed into blocks of numpy arrays, for learners that fit many models on the same rows at once.

Rows carry two numbers: the group in which they train and the group in which they
are scored. Each fit names the groups it trains on and those it scores, which covers
cross-validation folds as well as histories that grow from one cutoff to the next.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outpace.session import work_dir
from outpace.sources.tables import materialize

ROWS_PER_BLOCK = 50_000
ROW_NUMBERS = ["row", "label", "trains", "scored", "fold"]


def binned(edges: list[list[float]], columns: list[np.ndarray]) -> np.ndarray:
    """The bin of each value between its feature's inner bounds, of which there are at most 255."""
    return np.column_stack([np.searchsorted(e, values).astype(np.uint8) for e, values in zip(edges, columns)])


def pack_rows(
    rows: DataFrame, features: list[str], rows_per_block: int = ROWS_PER_BLOCK, edges: list[list[float]] | None = None
) -> tuple[DataFrame, int]:
    """Blocks of about ``rows_per_block`` rows, written so that a lost executor finds the same ones again, and their number.

    ``rows`` has the finite ``features``, a unique long ``row``, a ``label`` of 0 or 1, and the ints
    ``trains``, ``scored`` and, for learners that calibrate over folds, ``fold``. With ``edges``, blocks hold
    the features' bins, which take an eighth of the memory.
    """
    numbers = [c for c in ROW_NUMBERS if c in rows.columns]
    rows = rows.select(*(F.col(c).cast("long").alias(c) for c in numbers), *(F.col(f).cast("double").alias(f) for f in features))

    def pack(batches):
        parts = []
        for batch in batches:  # each is let go as soon as its values are copied
            columns = [batch[f].to_numpy() for f in features]
            x = np.column_stack(columns) if edges is None else binned(edges, columns)
            parts.append((x, *(batch[c].to_numpy().copy() for c in numbers)))
        if not sum(len(x) for x, *_ in parts):
            return
        arrays = map(np.concatenate, zip(*parts))
        packed = [pa.array([a.tobytes()], pa.binary()) for a in arrays]
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int32()), *packed], ["number", "x", *numbers])

    blocks = max(1, math.ceil(rows.count() / rows_per_block))
    schema = ", ".join(["number int", "x binary", *(f"{c} binary" for c in numbers)])
    return materialize(rows.repartition(blocks).mapInArrow(pack, schema), work_dir(rows.sparkSession, "row_blocks")), blocks


def unpacked(block, kind: type = np.float64) -> dict[str, np.ndarray]:
    """The arrays of a block by name, sorted by row; ``x`` has a row for each row and a column for each feature.

    ``kind`` is the type of the features: ``np.uint8`` if they were packed as bins.
    """
    arrays = {c: np.frombuffer(block[c], np.int64) for c in ROW_NUMBERS if c in block}
    arrays["x"] = np.frombuffer(block["x"], kind).reshape(len(arrays["row"]), -1)
    order = np.argsort(arrays["row"])
    return {c: a[order] for c, a in arrays.items()}


def uniform(row: np.ndarray, *seed: int) -> np.ndarray:
    """A number from [0, 1) that depends on the row and the seed alone, not on the block or on other rows."""
    start = np.random.SeedSequence(seed).generate_state(1, np.uint64)
    x = row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + start
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / 2.0**53
