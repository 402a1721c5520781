"""Quality rules: an isolation forest over statistics of each text.

A document fails outright when it has under 20 words or when more than 30 % of
its words lie in repeated passages. All others are judged by an isolation
forest: random splits of the statistics isolate an unusual document after few
steps, an ordinary one after many. How unusual is too unusual is calibrated on
the documents whose quality is labelled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outpace.llm.tables import map_texts, written
from outpace.llm.words import blocks_of, mix, text_bytes

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8

# The forest sees at most TREES * ROWS_PER_TREE documents, chosen by a hash of their ids.
TREES = 100
ROWS_PER_TREE = 256
# A kind of character that makes up this share of a text counts half as much as one that makes up all of it.
COMMON_SHARE = 0.02
# Scores are calibrated in steps of 1 / SCORE_STEPS. A share of the good documents lost weighs as much as this many of the bad ones caught.
SCORE_STEPS = 1000
GOOD_WEIGHT = 10

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks"]
_SCHEMA = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)


def _table(characters: bytes) -> np.ndarray:
    found = np.zeros(256, dtype=bool)
    found[list(characters)] = True
    return found


_SPACE = _table(b" \t\n\v\f\r")
_CONTINUES = np.arange(256) & 0xC0 == 0x80
_BYTES = {
    "word_chars": ~_SPACE & ~_CONTINUES,
    "n_symbols": _table(b"#*$%&|<>"),
    "n_capitals": _table(bytes(range(65, 91))),
    "n_marks": _table(b"!?"),
}


def _repeated_lines(text: bytes) -> tuple[int, int]:
    """Lines that hold a word, and how many of them equal an earlier one."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines), len(lines) - len(set(lines))


def repeated_words(words: list[list[bytes]], window: int = WINDOW) -> np.ndarray:
    """Per text, the words covered by windows of ``window`` words that the text holds more than once."""
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    total = int(sizes.sum())
    ends = np.cumsum(sizes)
    if total < window:
        return np.zeros(len(words), dtype=np.int64)
    text = np.repeat(np.arange(len(words)), sizes)
    # Equal words have equal hashes within a process, which is all that a text needs.
    hashes = mix(np.fromiter((hash(w) for ws in words for w in ws), dtype=np.int64, count=total).view(np.uint64))
    starts = total - window + 1
    keys = mix(text[:starts].astype(np.uint64))
    for k in range(window):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + starts]
    whole = np.flatnonzero(text[:starts] == text[window - 1 :])
    _, which, counts = np.unique(keys[whole], return_inverse=True, return_counts=True)
    again = whole[counts[which] > 1]
    change = np.zeros(total + 1, dtype=np.int64)
    change[again] += 1
    np.subtract.at(change, again + window, 1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])
    return covered[ends] - covered[ends - sizes]


def _count(batches):
    for batch in batches:
        for part in blocks_of(batch, "text"):
            data, offsets = text_bytes(part.column("text"))
            raw, bounds = data.tobytes(), offsets.tolist()
            texts = [raw[a:b] for a, b in zip(bounds, bounds[1:])]
            words = [t.split() for t in texts]
            lines = np.array([_repeated_lines(t) for t in texts], dtype=np.int64).reshape(-1, 2)
            found = {"n_words": [len(w) for w in words], "n_repeat_words": repeated_words(words)}
            found |= {"n_lines": lines[:, 0], "n_dup_lines": lines[:, 1]}
            for name, table in _BYTES.items():
                running = np.concatenate([[0], np.cumsum(table[data])])
                found[name] = running[offsets[1:]] - running[offsets[:-1]]
            columns = [part.column("doc_id").cast(pa.int64()), *(pa.array(found[c], pa.int64()) for c in COUNTS)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *COUNTS])


def rule_statistics(docs: DataFrame) -> DataFrame:
    """``COUNTS`` of each whole text, one row per row of ``docs``; a null text has no words."""
    return map_texts(docs.select("doc_id", "text"), _count, _SCHEMA)


def features() -> F.Column:
    """Length, word length and the shares of unusual characters, on scales that tell a few from none.

    Repetition is left to the fixed rule: a text that repeats a line or two is unusual, but not bad.
    """
    characters = F.greatest("word_chars", F.lit(1))
    columns = [F.log1p("n_words"), F.log(characters / F.greatest("n_words", F.lit(1)))]
    for name in ("n_symbols", "n_capitals", "n_marks"):
        share = F.col(name) / characters
        columns.append(share / (share + COMMON_SHARE))
    return F.array(*columns)


def expected_steps(rows: int) -> float:
    """Mean number of random splits that isolate one of ``rows`` rows."""
    if rows < 3:
        return float(max(rows - 1, 0))
    return 2 * (np.log(rows - 1) + np.euler_gamma) - 2 * (rows - 1) / rows


@dataclass
class IsolationForest:
    """Trees in heap order: the children of node i are 2 i + 1 and 2 i + 2. A finished branch goes on to the left."""

    column: np.ndarray
    threshold: np.ndarray
    steps: np.ndarray
    rows: int

    @classmethod
    def grow(cls, ordinary: np.ndarray, span: np.ndarray, trees: int = TREES, rows: int = ROWS_PER_TREE, seed: int = 1) -> IsolationForest:
        """Split the room within ``span`` (lowest and highest values) at random until ``ordinary`` rows stand alone.

        Room without any of them ends a branch at once, so that rows unlike them take few steps, however many there are.
        """
        rng = np.random.default_rng(seed)
        rows = min(rows, len(ordinary))
        depth = int(np.ceil(np.log2(max(rows, 2)))) + 2
        inner = 2**depth - 1
        varied = np.flatnonzero(span[1] > span[0])
        column = np.zeros((trees, inner), dtype=np.int64)
        threshold = np.full((trees, inner), np.inf)
        steps = np.zeros((trees, 2**depth))
        for tree in range(trees):
            branches = [(0, 0, span[0], span[1], ordinary[rng.choice(len(ordinary), rows, replace=False)])]
            while branches:
                node, level, low, high, held = branches.pop()
                if level == depth or len(held) < 2 or not len(varied):
                    leaf = (node + 1) * 2 ** (depth - level) - 1 - inner
                    steps[tree, leaf] = level + expected_steps(len(held))
                    continue
                chosen = rng.choice(varied)
                cut = rng.uniform(low[chosen], high[chosen])
                column[tree, node], threshold[tree, node] = chosen, cut
                right = held[:, chosen] >= cut
                below, above = high.copy(), low.copy()
                below[chosen] = above[chosen] = cut
                branches += [(2 * node + 1, level + 1, low, below, held[~right]), (2 * node + 2, level + 1, above, high, held[right])]
        return cls(column, threshold, steps, rows)

    def score(self, features: np.ndarray) -> np.ndarray:
        """0 to 1: about 0.5 and less for ordinary rows, towards 1 for those isolated at once."""
        total = np.zeros(len(features))
        each = np.arange(len(features))
        inner = self.column.shape[1]
        for column, threshold, steps in zip(self.column, self.threshold, self.steps):
            node = np.zeros(len(features), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (features[each, column[node]] >= threshold[node])
            total += steps[node - inner]
        return 2.0 ** (-total / len(self.steps) / max(expected_steps(self.rows), 1e-9))


def fit_forest(statistics: DataFrame, labels: DataFrame, trees: int = TREES, rows: int = ROWS_PER_TREE) -> IsolationForest | None:
    """A forest around documents labelled as good, about ``trees`` * ``rows`` at most, chosen by a hash; None without any.

    Where none is labelled as good, any documents stand in for them.
    """
    good = statistics.join(labels.filter("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi")
    n = good.count()
    if not n:
        good, n = statistics, statistics.count()
    spread = F.pmod(F.xxhash64("doc_id", *COUNTS), F.lit(1 << 30)) < int(min(1.0, trees * rows / max(n, 1)) * (1 << 30))
    sample = np.array(sorted(r[0] for r in good.filter(spread).select(features()).collect()))
    if not len(sample):
        return None
    width = range(sample.shape[1])
    values = statistics.select(features().alias("f")).select(*(F.col("f")[i].alias(f"f{i}") for i in width))
    ends = values.agg(*(end(f"f{i}") for end in (F.min, F.max) for i in width)).first()
    return IsolationForest.grow(sample, np.array(ends, dtype=np.float64).reshape(2, -1), trees, rows)


def anomaly_score(forest: IsolationForest) -> F.Column:
    """The forest's score of a row with the columns ``COUNTS``."""

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(forest.score(np.stack(rows.to_list()) if len(rows) else np.zeros((0, 1))))

    return score(features())


def calibrated_threshold(scored: DataFrame, labels: DataFrame, good_weight: float = GOOD_WEIGHT) -> float:
    """The score from which on a document is rejected: the middle of the best range by all labelled documents.

    Infinite if no document of low quality is labelled.
    """
    known = labels.filter("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    step = F.floor(F.col("score") * SCORE_STEPS).cast("int").alias("step")
    rejected = np.zeros((2, SCORE_STEPS + 2))
    for row in scored.join(known, "doc_id").filter("quality in (0, 1)").groupBy("quality", step).count().collect():
        rejected[row["quality"], row["step"]] = row["count"]
    if not rejected[0].sum():
        return float("inf")
    rejected = rejected[:, ::-1].cumsum(axis=1)[:, ::-1]
    bad, good = rejected / np.maximum(rejected[:, :1], 1)
    gain = bad - good_weight * good
    return float(np.flatnonzero(gain == gain.max()).mean() / SCORE_STEPS)


def quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, ``COUNTS``, base_failed, score and kept.

    Words are runs of anything but ASCII white space. A null text counts as empty; it has no
    words and fails. Texts of any length are read whole. Repeated rows are judged alike.
    ``labels`` (doc_id, quality) sets the threshold; where it names no low-quality document,
    only the two fixed rules apply. An empty table gives an empty result; other columns are
    not read.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    statistics = written(rule_statistics(docs).withColumn("base_failed", failed), "rule_statistics")
    forest = fit_forest(statistics.filter("not base_failed"), labels)
    if forest is None:
        return statistics.withColumns({"score": F.lit(1.0), "kept": F.lit(False)})
    scored = statistics.withColumn("score", anomaly_score(forest))
    threshold = calibrated_threshold(scored.filter("not base_failed").select("doc_id", "score"), labels)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("score") < threshold))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its rule statistics, and whether it is good enough to keep."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality_rules(spark.read.parquet(f"{data_dir}/documents.parquet"), labels)
