"""Benchmark passages in documents, found by edit distance.

A random walk reads a passage word by word and repeats about every second word; two
walks with the same random choices fall back into step soon after an edit, so that a
small edit distance becomes a small Hamming distance. Keys made of a few sampled
places of such walks are compared between the benchmark's items and windows of their
size in every document. Repeating this with new walks finds nearly all passages; an
exact edit distance then decides.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from outpace.llm.tables import map_texts, text_hash, without, written
from outpace.llm.words import blocks_of, mix, words_of

# Edits allowed for each word of an item.
EDIT_SHARE = 0.2
# Shorter items are found only word for word.
LEAST_EDITED_WORDS = 8
# Walks for each item, and places sampled from each. A walk takes about two steps a word; it ends a little
# early, so as to stay within the item.
WALKS, SAMPLED = 48, 3
STEPS_PER_WORD = 1.75
# Items searched for in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 5000

_TABLE_BITS = 20


@dataclass
class Walk:
    """The random choices of one walk over items of a size, and what it reads in each of them.

    ``met`` tells for each sampled place which keys any item has so far, by slot.
    """

    number: int
    sampled: list[int]
    choices: np.ndarray
    met: list[np.ndarray] = field(default_factory=list)
    keys: np.ndarray | None = None
    items: np.ndarray | None = None

    @classmethod
    def draw(cls, number: int, width: int) -> Walk:
        rng = np.random.default_rng([width, number])
        # An item that may not be edited needs no more than a walk that is sure to stay within it.
        steps = int(STEPS_PER_WORD * width) if width >= LEAST_EDITED_WORDS else width
        choices = rng.integers(1, 2**63, steps, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        return cls(number, np.sort(rng.choice(steps, min(SAMPLED, steps), replace=False)).tolist(), choices)

    def read(self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray, learn: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Positions among ``starts`` whose walk reads what it reads in some item, and their keys.

        ``words`` ends with a zero, which is read beyond a text's end. Windows leave the walk as soon as no
        item has what they read. ``learn`` follows the items themselves, all to the end.
        """
        left, at, key = np.arange(len(starts)), starts.copy(), np.full(len(starts), self.number, np.uint64)
        for step in range(self.sampled[-1] + 1):
            word = words[np.where(at < ends, at, len(words) - 1)]
            if step in self.sampled:
                key = mix(key * np.uint64(31) + word)
                slots = self._slots(key, len(starts)) if learn else None
                if learn:
                    self.met.append(slots)
                else:
                    met = self.met[self.sampled.index(step)]
                    going = np.flatnonzero(met[(key & np.uint64(len(met) - 1)).view(np.int64)])
                    left, at, key, ends, word = left[going], at[going], key[going], ends[going], word[going]
            at = at + (word * self.choices[step] >> np.uint64(63)).view(np.int64)
        return left, key

    @staticmethod
    def _slots(keys: np.ndarray, items: int) -> np.ndarray:
        used = np.zeros(1 << max(12, (16 * items).bit_length()), bool)
        used[(keys & np.uint64(len(used) - 1)).view(np.int64)] = True
        return used


@dataclass
class SizeClass:
    """Items of about the same length; ``needed`` is how many words of a window must be known from them."""

    width: int
    needed: int
    walks: list[Walk]


def edit_distance_within(item: dict, length: int, text: list[int]) -> int:
    """Fewest word edits that turn the item into some stretch of ``text`` (bit-parallel columns).

    ``item`` has for each word of the item the bits of its places.
    """
    full, last = (1 << length) - 1, 1 << (length - 1)
    up, down, score, best = full, 0, length, length
    for word in text:
        match = item.get(word, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        rises = down | ~(diagonal | up) & full
        falls = up & diagonal
        score += bool(rises & last) - bool(falls & last)
        best = min(best, score)
        rises, falls = rises << 1 & full, falls << 1 & full
        up = falls | ~(diagonal | rises) & full
        down = rises & diagonal
    return best


class BenchmarkIndex:
    """Items by size class, their vocabulary, and what walks read in them."""

    def __init__(self, items: list[tuple]):
        words = words_of(pa.array([text for _, text in items], pa.string()))
        counts = np.diff(words.bounds)
        self.ids = [item for item, _ in items]
        self.lengths = counts
        self.limits = np.where(counts < LEAST_EDITED_WORDS, 0, EDIT_SHARE * counts).astype(np.int64)
        self.places = [self._places(words.hashes[a:b].tolist()) for a, b in zip(words.bounds, words.bounds[1:])]
        ended = np.append(words.hashes, np.uint64(0))
        self.classes: list[SizeClass] = []
        self.slots: list[np.ndarray] = []
        width = 1
        while width <= counts.max(initial=0):
            # Items that may not be edited are read whole, so a class of them has one length.
            end = width + 1 if width < LEAST_EDITED_WORDS else max(width + 1, int(width * 1.25))
            own = np.flatnonzero((counts >= width) & (counts < end))
            if len(own):
                size = SizeClass(width, width - int(self.limits[own].max()), [])
                for number in range(WALKS if width >= LEAST_EDITED_WORDS else 1):
                    walk = Walk.draw(number, width)
                    _, keys = walk.read(ended, words.bounds[own], words.bounds[own + 1], learn=True)
                    order = np.argsort(keys)
                    walk.keys, walk.items = keys[order], own[order]
                    size.walks.append(walk)
                self.classes.append(size)
                used = np.zeros(1 << _TABLE_BITS, bool)
                used[self._slot(words.hashes[np.isin(words.text_of, own)])] = True
                self.slots.append(used)
            width = end

    @staticmethod
    def _places(words: list[int]) -> dict:
        places: dict[int, int] = {}
        for i, word in enumerate(words):
            places[word] = places.get(word, 0) | 1 << i
        return places

    @staticmethod
    def _slot(words: np.ndarray) -> np.ndarray:
        return (words >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def _candidates(self, words) -> np.ndarray:
        """Distinct (text, item, stretch) of windows that share a key with an item.

        A window starts at any word and may run past the text's end, as missing words are edits too. Within
        the edit limit all but so many of the item's words are there, so windows with fewer words known from
        the size class are left out first. The stretch that holds the start is one word longer than the
        item's edit limit.
        """
        text, slots, ended = words.text_of, self._slot(words.hashes), np.append(words.hashes, np.uint64(0))
        ends, found = words.bounds[text + 1], [np.zeros((0, 3), np.int64)]
        every = np.arange(len(text))
        for size, used in zip(self.classes, self.slots):
            known = np.concatenate([[0], np.cumsum(used[slots], dtype=np.int64)])
            starts = np.flatnonzero(known[np.minimum(every + size.width, ends)] - known[:-1] >= size.needed)
            for walk in size.walks if len(starts) else ():
                left, keys = walk.read(ended, starts, ends[starts])
                low, high = (np.searchsorted(walk.keys, keys, side=side) for side in ("left", "right"))
                times = high - low
                start = np.repeat(starts[left], times)
                item = walk.items[np.arange(len(start)) + np.repeat(low - (np.cumsum(times) - times), times)]
                found.append(np.unique(np.stack([text[start], item, start // (self.limits[item] + 1)], axis=1), axis=0))
        return np.unique(np.concatenate(found), axis=0)

    def search(self, texts: pa.Array) -> list[tuple[int, int, int]]:
        """(text, item, edits) of every passage found, the best for each text and item."""
        words = words_of(texts)
        best: dict[tuple[int, int], int] = {}
        bounds, limits, lengths = words.bounds.tolist(), self.limits.tolist(), self.lengths.tolist()
        for text, item, stretch in self._candidates(words).tolist():
            limit, length, places = limits[item], lengths[item], self.places[item]
            # the walk may have begun up to as many words before or after the passage as it has edits
            begin = stretch * (limit + 1) - limit
            around = words.hashes[max(begin, bounds[text]) : min(begin + length + 4 * limit + 1, bounds[text + 1])].tolist()
            # each edit takes away one of the item's words at most
            if len(places.keys() - set(around)) > limit:
                continue
            edits = edit_distance_within(places, length, around)
            if edits <= limit:
                best[text, item] = min(edits, best.get((text, item), edits))
        return [(text, item, edits) for (text, item), edits in best.items()]


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item found in it: doc_id, text_hash, item_id, edits, item_words.

    ``benchmark`` holds item_id and text. An item is found where some passage of the document can be made
    from it by word edits to at most a fifth of its words; items under eight words are found only word for
    word. Case and punctuation don't count. Items without words are found nowhere, null and empty documents
    hold none. Documents of any length are searched whole. Repeated rows of ``docs`` each give their rows. Documents stay where they are: only the index of a block of items is
    sent to them, and a larger benchmark takes several passes.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", text_hash(docs).alias("text_hash"), "text")
    doc_kind = rows.schema["doc_id"].dataType.simpleString()
    item_kind = benchmark.schema["item_id"].dataType
    schema = f"doc_id {doc_kind}, text_hash long, item_id {item_kind.simpleString()}, edits int, item_words int"
    found = spark.createDataFrame([], schema)
    items = ((r["item_id"], r["text"]) for r in benchmark.select("item_id", "text").distinct().toLocalIterator())
    while block := list(itertools.islice(items, ITEMS_PER_PASS)):
        found = found.unionByName(map_texts(rows, _searcher(spark.sparkContext.broadcast(BenchmarkIndex(block))), schema))
    return found


def _searcher(index):
    def search(batches):
        for batch in batches:
            for part in blocks_of(batch, "text"):
                found = index.value.search(part.column("text"))
                if not found:
                    continue
                text, item, edits = zip(*found)
                chosen = part.select(["doc_id", "text_hash"]).take(pa.array(text))
                yield pa.RecordBatch.from_arrays(
                    [*chosen.columns, pa.array([index.value.ids[i] for i in item]), pa.array(edits, pa.int32()),
                     pa.array(index.value.lengths[list(item)], pa.int32())],
                    names=["doc_id", "text_hash", "item_id", "edits", "item_words"],
                )

    return search


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, unchanged, less the documents that hold a benchmark item."""
    found = benchmark_leaks(docs, benchmark).select("doc_id", "text_hash").distinct()
    return without(docs, written(found, "contaminated"))


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item and its edits."""
    read = spark.read.parquet
    found = benchmark_leaks(read(f"{data_dir}/documents.parquet"), read(f"{data_dir}/benchmark.parquet"))
    return found.drop("text_hash")
