"""Packing of tokenised documents into sequences by best-fit decreasing.

Documents longer than a window are first cut into full windows. What is left
is placed longest first, each piece in the open window with the least room
that still takes it. A segment tree over the room left finds that window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outpace.llm.tables import map_texts
from outpace.llm.tokenizers import segment_ids, vocabulary

WINDOW = 1024
END_OF_DOCUMENT = 0

# Tokens that a task holds at a time; their windows are closed together.
BLOCK_TOKENS = 1 << 20


class OpenWindows:
    """Windows by the room left in them, with a tree of counts over the rooms."""

    def __init__(self, window: int):
        self.size = 1 << window.bit_length()
        self.count = [0] * (2 * self.size)
        self.windows: list[list[int]] = [[] for _ in range(self.size)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room of at least ``need``, and that room."""
        count, node = self.count, need + self.size
        if not count[node]:
            while node > 1 and (node & 1 or not count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if count[2 * node] else 2 * node + 1
        room = node - self.size
        self._add(room, -1)
        return self.windows[room].pop(), room


def place(lengths: list[int], window: int = WINDOW) -> tuple[list[int], list[int], int]:
    """Window and offset for each piece of at most ``window`` tokens, and the number of windows."""
    windows, offsets, opened = [0] * len(lengths), [0] * len(lengths), 0
    free = OpenWindows(window)
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        found = free.take(lengths[i])
        if found is None:
            found, opened = (opened, window), opened + 1
        windows[i], room = found
        offsets[i] = window - room
        if room > lengths[i]:
            free.put(windows[i], room - lengths[i])
    return windows, offsets, opened


def pack(docs: DataFrame, window: int = WINDOW, tokenizer_path: str | None = None) -> DataFrame:
    """Pieces of all documents, packed: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    A document is the token ids of its text (null: empty) and an end token; ``ids`` holds a piece's ids
    as little-endian unsigned 32-bit integers, ``start`` the number of the document's ids before it.
    Each sequence fills gapless from offset 0 and holds at most ``window`` ids. Every row of ``docs`` is
    packed, repeated ones too; an empty table gives no pieces. Work is local to a task, so neither a
    large source nor a very long document gathers rows anywhere.
    """
    definition = docs.sparkSession.sparkContext.broadcast(vocabulary(tokenizer_path))
    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def close(ids: list, documents: list[bytes], first: int):
        pieces = []
        for doc, data in enumerate(documents):
            total = len(data) // 4
            pieces += [(doc, start, min(window, total - start), total) for start in range(0, total, window)]
        windows, offsets, opened = place([p[2] for p in pieces], window)
        for begin in range(0, len(pieces), 20_000):
            part = pieces[begin : begin + 20_000]
            doc, start, length, total = zip(*part)
            values = [documents[d][4 * s : 4 * (s + n)] for d, s, n, _ in part]
            sequence = np.array(windows[begin : begin + 20_000], np.int64) + first
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(doc)), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                 pa.array(values, pa.binary()), pa.array(total, pa.int64()), pa.array(sequence),
                 pa.array(offsets[begin : begin + 20_000], pa.int64())],
                names=names,
            )
        return opened

    def fill(batches):
        encoder = segment_ids(definition.value)
        sequence = TaskContext.get().partitionId() << 40
        ids, documents, held = [], [], 0
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                ids.append(part.column("doc_id"))
                documents += [x + end for x in encoder.encode(part.column("text").to_pylist())]
                held += sum(map(len, documents[-part.num_rows :])) // 4
                if held >= BLOCK_TOKENS:
                    sequence += yield from close(pa.concat_arrays(ids), documents, sequence)
                    ids, documents, held = [], [], 0
        if documents:
            yield from close(pa.concat_arrays(ids), documents, sequence)
        encoder.forget()

    return map_texts(
        rows,
        fill, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
