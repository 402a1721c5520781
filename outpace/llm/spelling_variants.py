"""Spelling variants: words that differ by a single inserted, deleted or replaced character.

Two words are one edit apart if the length of their common beginning plus that of
their common ending reaches the longer word's length less one. So at least half of
the longer word is left whole at one of its ends, and words need to be compared only
where they share such a half. There, padded matrices of code points are compared row
against row, in tiles of bounded size, and each word keeps just the number of its
neighbours and the most frequent one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outpace.llm.tables import written
from outpace.session import bounded_broadcast

MIN_LENGTH = 5
MIN_COUNT = 3
# A form must be at least this many times as frequent as the word that it stands for.
FORM_FACTOR = 2
# Words of one half are dealt out to tiles of about this many; every pair of tiles is compared.
TILE = 1024

_LETTERS = "[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_CELL = ["longest", "ending", "half", "tile", "other"]
_NEAR = "word string, n_near long, form_n long, form string"


def letter_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for every run of Latin letters in the whole texts, with A-Z lower-cased; none for a null text."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(_LETTERS), 0)).alias("word"))
    return runs.withColumn("word", F.translate("word", _UPPER, _LOWER))


def _halves(words: DataFrame) -> DataFrame:
    """Each word once for either end and for both lengths that the longer word of a pair can have."""
    length = F.length("word")
    kinds = F.array(*(F.struct((length + more).alias("longest"), F.lit(ending).alias("ending")) for more in (0, 1) for ending in (False, True)))
    rows = words.select("word", "n", F.explode(kinds).alias("kind")).select("word", "n", "kind.*")
    size = F.floor(F.col("longest") / 2).cast("int")
    half = F.when(F.col("ending"), F.right("word", size)).otherwise(F.left("word", size))
    return rows.withColumn("half", F.xxhash64(half))


def _tiles(rows: DataFrame, tile: int) -> DataFrame:
    """Deal the words of large groups out to tiles, and each tile to a cell for every other one."""
    group = _CELL[:3]
    # Every listed group holds over `tile` rows, so the list is shorter than the table by that factor.
    large = rows.groupBy(*group).count().filter(F.col("count") > tile)
    large = bounded_broadcast(large.select(*group, F.ceil(F.col("count") / tile).cast("int").alias("tiles")))
    rows = rows.join(large, group, "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("word", F.lit("tile")), F.col("tiles")).cast("int"))
    rows = rows.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    return rows.select("word", "n", "own", *group, F.least("own", "met").alias("tile"), F.greatest("own", "met").alias("other"))


def _common(same: np.ndarray) -> np.ndarray:
    """Length of the leading run of equal characters in each row; words of a pair are never equal throughout."""
    return same.argmin(axis=1)


def nearest(rows: pd.DataFrame) -> pd.DataFrame:
    """Neighbours of each word within its cell. Rows of a cell lie together; all have the same ``longest``."""
    longest, ending = int(rows["longest"].iloc[0]), bool(rows["ending"].iloc[0])
    words = rows["word"].to_numpy(dtype=f"U{longest}")
    forward = words.view(np.uint32).reshape(len(words), longest)
    forward = np.ascontiguousarray(forward, dtype=np.min_scalar_type(int(forward.max())))
    full = forward[:, -1] != 0
    backward = np.where(full[:, None], forward, np.roll(forward, 1, axis=1))[:, ::-1].copy()
    order = np.lexsort((words, -rows["n"].to_numpy()))
    rank = np.empty(len(words), dtype=np.int64)
    rank[order] = np.arange(len(words))
    cells = rows[["half", "tile", "other"]].to_numpy()
    first = np.flatnonzero(np.concatenate([[True], (cells[1:] != cells[:-1]).any(axis=1)]))
    last = np.repeat(np.append(first[1:], len(words)), np.diff(np.append(first, len(words))))
    own, within = rows["own"].to_numpy(), (rows["tile"] == rows["other"]).to_numpy()
    count, best = np.zeros(len(words), dtype=np.int64), np.full(len(words), len(words))
    one = np.arange(len(words))
    for distance in range(1, len(words)):
        one = one[one + distance < last[one]]
        if not len(one):
            break
        a = one[(within[one] | (own[one] != own[one + distance])) & (full[one] | full[one + distance])]
        b = a + distance
        begin = _common(forward[a] == forward[b])
        end = _common(backward[a] == backward[b])
        near = begin + end >= longest - 1
        if ending:  # a pair that shares both halves is found by its beginning
            near &= begin < longest // 2
        a, b = a[near], b[near]
        count[a] += 1
        count[b] += 1
        best[a] = np.minimum(best[a], rank[b])
        best[b] = np.minimum(best[b], rank[a])
    found = np.flatnonzero(count)
    form = order[best[found]]
    text = rows["word"].to_numpy()
    return pd.DataFrame({"word": text[found], "n_near": count[found], "form_n": rows["n"].to_numpy()[form], "form": text[form]})


def _nearest_in_cells(batches):
    """`nearest` for whole cells of sorted rows, many cells of words of one length at a time."""
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if not len(rows):
            continue
        unfinished = (rows[_CELL] == rows[_CELL].iloc[-1]).all(axis=1).to_numpy()
        held = rows[unfinished]
        for _, part in rows[~unfinished].groupby(["longest", "ending"], sort=False):
            yield nearest(part)
    if held is not None and len(held):
        yield nearest(held)


def near_words(words: DataFrame, tile: int = TILE) -> DataFrame:
    """For each of the distinct ``words`` (word, n) with any neighbours: their number, the most frequent one and its n.

    Of equally frequent neighbours, the first in code-point order counts.
    """
    spark = words.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    cells = _tiles(_halves(words), tile).repartition(parts, *_CELL).sortWithinPartitions(*_CELL)
    found = cells.mapInPandas(_nearest_in_cells, _NEAR)
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form"))
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return found.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.order")).alias("form_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``forms`` (word, form) to the end: (word, root) for the same words.

    Every round doubles the length of the chains that are followed. A form is more frequent than
    its word, so chains end.
    """
    links = written(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("open")), "spelling_links")
    while links.filter("open").limit(1).count():
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = links.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("open")
        )
        links = written(links, "spelling_links")
    return links.select("word", "root")


def _if_frequent(column: str) -> Column:
    return F.when(F.col("form_n") >= FORM_FACTOR * F.col("n"), F.col(column))


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, tile: int = TILE) -> DataFrame:
    """One row per frequent word: word, n, n_near, form, form_n and root.

    ``words`` has one row per occurrence, in the column word; nulls don't count, other columns are not
    read. Words below ``min_length`` characters or ``min_count`` occurrences are left out. n_near is the
    number of words one edit away. The form is the most frequent of them if it is at least twice as
    frequent as the word itself, else null; the root is where forms lead in the end, or the word itself.
    No occurrences give an empty result.
    """
    counted = words.filter(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted = written(counted.filter(F.col("n") >= min_count), "word_counts")
    near = counted.join(near_words(counted, tile), "word", "left")
    near = near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), _if_frequent("form").alias("form"), _if_frequent("form_n").alias("form_n"))
    near = written(near, "near_words")
    roots = last_forms(near.filter("form is not null"))
    return near.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
