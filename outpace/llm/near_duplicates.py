"""Near duplicates by weighted minhash signatures made of darts.

A text is the weighted set of its five-word shingles. Every unit of weight is
a region into which darts fall at random moments that depend on the shingle
alone. A text throws only the darts of the first moments, about the same
number whatever its length, and keeps the earliest in each coordinate of its
signature: two texts agree in a coordinate with the probability of their
weighted Jaccard similarity. Bands of coordinates find candidates.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from outpace.llm.components import components
from outpace.llm.tables import map_texts, text_hash, without, written
from outpace.llm.words import BLOCK, blocks_of, mix, words_of
from outpace.session import bounded_broadcast

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Texts of similarity 0.8 share at least one of 24 bands of 5 with probability 0.9999.
BANDS, BAND_WIDTH = 24, 5
COORDINATES = BANDS * BAND_WIDTH
# Shares of equal coordinates that differ from the similarity by four standard deviations (about as rare as no shared band).
_SPREAD = 4 * math.sqrt(SIMILARITY * (1 - SIMILARITY) / COORDINATES)
# Buckets of more nodes are compared in blocks, of about so many nodes and bytes of shingles, instead of pair by pair.
LARGE_BUCKET, BLOCK_NODES, BLOCK_BYTES = 20, 512, 8 << 20
SURE, HOPELESS = SIMILARITY + _SPREAD, SIMILARITY - _SPREAD

_STEP = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)
_NONE = np.uint64(2**64 - 1)


def _times_step(n: int) -> np.uint64:
    return np.uint64(n * int(_STEP) % 2**64)


def weighted_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One hash for each unit of weight: the n-th occurrence of a shingle in a text; and the text of each.

    A text of fewer than five words is one shingle, a text without words has none.
    """
    words = words_of(texts)
    count = np.diff(words.bounds)
    text, end = words.text_of, np.repeat(words.bounds[1:], count)
    at = np.arange(len(text))
    shingle = words.hashes.copy()
    for j in range(1, SHINGLE_WORDS):
        inside = at[:-j] + j < end[:-j]
        shingle[:-j][inside] += words.hashes[j:][inside] * np.uint64(pow(int(_STEP), j, 2**64))
    begins = (at + SHINGLE_WORDS <= end) | (at == np.repeat(words.bounds[:-1], count))
    text, shingle = text[begins].astype(np.uint64), mix(shingle[begins])
    keys = np.sort(text << np.uint64(44) | shingle >> np.uint64(20))
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    at = np.arange(len(keys))
    nth = (at - np.maximum.accumulate(np.where(first, at, 0))).astype(np.uint64)
    return mix((keys & np.uint64(2**44 - 1)) + nth * _STEP), (keys >> np.uint64(44)).astype(np.int64)


def dart_signatures(units: np.ndarray, text: np.ndarray, texts: int, coordinates: int = COORDINATES) -> np.ndarray:
    """The earliest dart in each coordinate for each of ``texts`` weighted sets (all zeros for an empty set)."""
    weight = np.bincount(text, minlength=texts)
    earliest = np.full(texts * coordinates, _NONE)
    until = np.where(weight > 0, coordinates * (math.log(coordinates) + 3) / np.maximum(weight, 1), 0)
    while len(units):
        unit, of, moment, nth = units, text, np.zeros(len(units)), 0
        while len(unit):
            chance = mix(unit + _times_step(2 * nth + 1))
            moment = moment - np.log(((chance >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53)
            thrown = moment < until[of]
            unit, of, moment = unit[thrown], of[thrown], moment[thrown]
            dart = mix(unit + _times_step(2 * nth + 2))
            place = of * coordinates + ((dart >> _HALF) % np.uint64(coordinates)).astype(np.int64)
            early = moment.astype(np.float32).view(np.uint32).astype(np.uint64) << _HALF
            np.minimum.at(earliest, place, early | dart & np.uint64(2**32 - 1))
            nth += 1
        short = (earliest.reshape(texts, coordinates) == _NONE).any(axis=1) & (weight > 0)
        until = np.where(short, 2 * until, 0)
        units, text = units[short[text]], text[short[text]]
    return np.where(earliest == _NONE, 0, earliest & np.uint64(2**32 - 1)).reshape(texts, coordinates).astype(np.uint32)


def _bands(signatures: np.ndarray) -> np.ndarray:
    keys = np.zeros((len(signatures), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    rows = signatures.reshape(len(signatures), BANDS, BAND_WIDTH).astype(np.uint64)
    for j in range(BAND_WIDTH):
        keys = mix(keys * _STEP + rows[:, :, j])
    return keys


def _with_leader(members: DataFrame) -> DataFrame:
    """The members (bucket, copy) of buckets of two nodes or more, with the bucket's size and a leader drawn for it alone."""
    drawn = F.min(F.struct(F.xxhash64("copy", "bucket").alias("draw"), "copy"))
    leaders = members.groupBy("bucket").agg(drawn.alias("leader"), F.count(F.lit(1)).alias("size")).filter("size > 1")
    return members.join(leaders, "bucket").select("bucket", "copy", F.col("leader.copy").alias("leader"), "size")


def _led(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of each node and its leader."""
    return members.select(F.least("copy", "leader").alias("a"), F.greatest("copy", "leader").alias("b")).distinct()


def _mixed(members: DataFrame) -> DataFrame:
    """The members of buckets that hold several classes, with the main class, that of most of the bucket's nodes."""
    main = members.groupBy("bucket").agg(F.mode("root", True).alias("main"), F.min("root").alias("low"), F.max("root").alias("high"))
    return written(members.join(main.filter("low != high").select("bucket", "main"), "bucket"), "mixed_buckets")


def _still_apart(mixed: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes that share a bucket but no class.

    Only nodes outside their bucket's main class are paired with nodes of other classes.
    """
    others = mixed.filter("root != main").select("bucket", F.col("copy").alias("x"), F.col("root").alias("x_root"))
    pairs = mixed.join(others, "bucket").filter("root != x_root")
    return pairs.select(F.least("copy", "x").alias("a"), F.greatest("copy", "x").alias("b")).distinct()


def _sign(batches):
    for batch in batches:
        for part in blocks_of(batch, "text", BLOCK):
            n = part.num_rows
            units, text = weighted_shingles(part.column("text"))
            signatures = dart_signatures(units, text, n)
            bands = _bands(signatures)
            copy = bands[:, 0].copy()
            for j in range(1, BANDS):
                copy = mix(copy * _STEP + bands[:, j])
            empty = np.bincount(text, minlength=n) == 0
            short = signatures.astype("<u2")
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_hash"), pa.array(copy.view(np.int64), mask=empty),
                 pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32), bands.view(np.int64).ravel()),
                 pa.array([row.tobytes() for row in short], pa.binary())],
                names=["doc_id", "text_hash", "copy", "bands", "signature"],
            )


@F.arrow_udf(DoubleType())
def _agreement(a: pa.Array, b: pa.Array) -> pa.Array:
    """Share of coordinates in which two signatures agree."""
    x, y = (np.frombuffer(b"".join(v.to_pylist()), "<u2").reshape(len(v), COORDINATES) for v in (a, b))
    return pa.array((x == y).mean(axis=1)) if len(a) else pa.array([], pa.float64())


@F.arrow_udf(DoubleType())
def _similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    """Weighted Jaccard similarity of two shingle sets, given as sorted hashes of their units."""
    out = []
    for x, y in zip(a.to_pylist(), b.to_pylist()):
        x, y = np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4")
        both = len(np.intersect1d(x, y))
        out.append(both / max(len(x) + len(y) - both, 1))
    return pa.array(out, pa.float64())


def _shingle_sets(batches):
    for batch in batches:
        for part in blocks_of(batch, "text", BLOCK):
            units, text = weighted_shingles(part.column("text"))
            order = np.argsort(text, kind="stable")
            cuts = np.searchsorted(text[order], np.arange(1, part.num_rows))
            sets = [np.unique(s.astype("<u4")).tobytes() for s in np.split(units[order], cuts)]
            yield pa.RecordBatch.from_arrays([part.column("copy"), pa.array(sets, pa.binary())], names=["copy", "units"])


def _sets_of(docs: DataFrame, nodes: DataFrame, needed: DataFrame) -> DataFrame:
    """The shingle sets (copy, units) of the nodes in ``needed`` (copy)."""
    chosen = written(nodes.join(needed, "copy", "left_semi").select("copy", "example"), "compared_texts")
    texts = docs.select("doc_id", text_hash(docs).alias("text_hash"), "text")
    same = texts["doc_id"].eqNullSafe(F.col("example.doc_id")) & (texts["text_hash"] == F.col("example.text_hash"))
    texts = texts.join(bounded_broadcast(chosen), same).select("copy", "text")
    return written(map_texts(texts, _shingle_sets, "copy long, units binary").dropDuplicates(["copy"]), "shingle_sets")


def _similar(docs: DataFrame, nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose similarity is at least 0.8.

    Signatures settle the clear cases; for the others, the shingles themselves are compared.
    """
    for side in ("a", "b"):
        signature = nodes.select(F.col("copy").alias(side), F.col("signature").alias(f"signature_{side}"))
        pairs = pairs.join(signature, side)
    rated = pairs.select("a", "b", _agreement("signature_a", "signature_b").alias("agreement"))
    rated = written(rated.filter(F.col("agreement") >= HOPELESS), "rated_pairs")
    close = rated.filter(F.col("agreement") < SURE)
    sets = _sets_of(docs, nodes, close.select(F.explode(F.array("a", "b")).alias("copy")).distinct())
    for side in ("a", "b"):
        close = close.join(sets.select(F.col("copy").alias(side), F.col("units").alias(f"units_{side}")), side)
    exact = close.filter(_similarity("units_a", "units_b") >= SIMILARITY).select("a", "b")
    return written(rated.filter(F.col("agreement") >= SURE).select("a", "b").unionByName(exact), "similar_pairs")


def common_units(x: list[np.ndarray], y: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many units each set of ``x`` shares with each of ``y``, by products of ``columns`` units at a time."""
    shared = np.intersect1d(np.concatenate(x), np.concatenate(y))
    both = np.zeros((len(x), len(y)), np.float32)
    places = []
    for sets in (x, y):
        units, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        inside = np.isin(units, shared)
        column, row = np.searchsorted(shared, units[inside]), row[inside]
        order = np.argsort(column)
        places.append((row[order], column[order]))
    for begin in range(0, len(shared), columns):
        held = []
        for sets, (row, column) in zip((x, y), places):
            low, high = np.searchsorted(column, [begin, begin + columns])
            held.append(np.zeros((len(sets), columns), np.float32))
            held[-1][row[low:high], column[low:high] - begin] = 1
        both += held[0] @ held[1].T
    return both


def agreements(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Share of coordinates in which each signature of ``x`` agrees with each of ``y``."""
    equal = np.zeros((len(x), len(y)), np.uint8)
    for a, b in zip(x.T, y.T):
        equal += (a[:, None] == b).view(np.uint8)
    return equal / COORDINATES


def _links_of_block(block: pa.Table) -> pa.Table:
    """Classes (a, b) of which a node on one side of the block is similar to one on the other side.

    A pair is judged as in ``_similar``: by its signatures where they are clear, else by its shingles.
    """
    other, root = block.column("other").to_numpy(), block.column("root").to_numpy()
    units = [np.frombuffer(u, "<u4") for u in block.column("units").to_pylist()]
    sides = np.flatnonzero(other), np.flatnonzero(~other)
    links = np.zeros((0, 2), np.int64)
    if len(sides[0]) and len(sides[1]):
        x, y = ([units[i] for i in side] for side in sides)
        both = common_units(x, y).astype(np.float64)
        total = np.add.outer([len(u) for u in x], [len(u) for u in y]) - both
        signatures = np.frombuffer(b"".join(block.column("signature").to_pylist()), "<u2").reshape(-1, COORDINATES)
        agreement = agreements(signatures[sides[0]], signatures[sides[1]])
        similar = (agreement >= SURE) | (agreement >= HOPELESS) & (both / np.maximum(total, 1) >= SIMILARITY)
        i, j = np.nonzero(similar & (root[sides[0]][:, None] != root[sides[1]]))
        links = np.unique(np.stack([root[sides[0]][i], root[sides[1]][j]], axis=1), axis=0)
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def _linked_classes(docs: DataFrame, nodes: DataFrame, mixed: DataFrame) -> DataFrame:
    """Pairs (a, b) of classes that a similar pair of nodes of one bucket links.

    As in ``_still_apart``, every node outside the main class meets all nodes of its bucket. Both sides are
    dealt into blocks, and each two blocks are compared at once, so that no row is made for a pair.
    """
    sets = _sets_of(docs, nodes, mixed.select("copy").distinct())
    members = mixed.join(sets.select("copy", F.length("units").alias("bytes")), "copy").withColumn("other", F.expr("root != main"))

    def blocks(chosen):
        count, size = F.sum(F.when(chosen, 1)), F.sum(F.when(chosen, F.col("bytes")))
        return F.ceil(F.greatest(count / BLOCK_NODES, size / BLOCK_BYTES))

    counts = members.groupBy("bucket").agg(blocks(F.lit(True)).alias("all_blocks"), blocks(F.col("other")).alias("other_blocks"))
    members = members.join(counts, "bucket")
    every = members.select(
        "bucket", "copy", "root", F.lit(False).alias("other"),
        F.explode(F.expr("sequence(0, other_blocks - 1)")).alias("i"), F.expr("pmod(copy, all_blocks)").alias("j"),
    )
    others = members.filter("other").select(
        "bucket", "copy", "root", "other",
        F.expr("pmod(copy, other_blocks)").alias("i"), F.explode(F.expr("sequence(0, all_blocks - 1)")).alias("j"),
    )
    dealt = every.unionByName(others).join(sets.join(nodes.select("copy", "signature"), "copy"), "copy")
    return written(dealt.groupBy("bucket", "i", "j").applyInArrow(_links_of_block, "a long, b long").distinct(), "linked_classes")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_hash, class_id and kept.

    Texts are linked when the weighted Jaccard similarity of their five-word shingles is 0.8 or more;
    a class holds all that links connect, and ``class_id`` is its smallest doc_id, whose document is kept.
    Case and punctuation don't count. Rows of the same doc_id and text are one document. Texts without
    a word (null, empty, symbols) are in one class only if they are equal. A null doc_id counts as the
    largest. An empty table gives an empty result.

    Texts with equal signatures are one node. In each bucket of a band every node is first compared with
    one leader, chosen anew for each bucket, which connects most of a large group at one pair a node. Nodes that
    are then still apart from the main class of their bucket are compared with all its nodes of other classes.
    """
    rows = docs.select("doc_id", text_hash(docs).alias("text_hash"), F.coalesce("text", F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    signed = written(
        map_texts(rows, _sign, f"doc_id {kind}, text_hash long, copy long, bands array<long>, signature binary"), "signatures"
    )
    nodes = written(
        signed.filter("copy is not null").groupBy("copy").agg(
            F.min(F.struct("doc_id", "text_hash")).alias("example"),
            F.first("bands").alias("bands"), F.first("signature").alias("signature"),
        ),
        "signature_nodes",
    )
    shared = written(_with_leader(nodes.select("copy", F.explode("bands").alias("bucket"))), "buckets")
    links = _similar(docs, nodes, _led(shared.filter("copy != leader")))
    roots = components(links)

    def rooted(frame: DataFrame, node: str, name: str) -> DataFrame:
        found = roots.select(F.col("node").alias(node), F.col("root").alias("found"))
        return frame.join(found, node, "left").withColumn(name, F.coalesce("found", node)).drop("found")

    placed = written(rooted(shared, "copy", "root").select("bucket", "copy", "root", "size"), "placed_buckets")
    mixed = _mixed(placed)
    more = _similar(docs, nodes, _still_apart(mixed.filter(F.col("size") <= LARGE_BUCKET)))
    more = more.unionByName(_linked_classes(docs, nodes, mixed.filter(F.col("size") > LARGE_BUCKET)))
    if not more.isEmpty():
        roots = components(links.unionByName(more))

    node = F.coalesce("copy", "text_hash")
    classed = rooted(signed.select("doc_id", "text_hash", node.alias("node")), "node", "root")
    best = classed.groupBy("root").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")).alias("best"))
    kept = F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("text_hash") == F.col("best.text_hash"))
    return classed.join(best, "root").select("doc_id", "text_hash", F.col("best.doc_id").alias("class_id"), kept.alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, unchanged, with one document of each class of near duplicates."""
    removed = near_duplicates(docs).filter(~F.col("kept")).select("doc_id", "text_hash").distinct()
    return without(docs, written(removed, "near_duplicates_removed"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the class of near duplicates it belongs to and whether it is the one that stays."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "class_id", "kept")
