"""Languages of the words of a text, by a linear-chain conditional random field.

Every word gets evidence for each language from the word itself (lexicon), its
beginnings and endings (affixes) and the byte trigrams inside it. Learned
transitions say how readily a text switches from one language to another, and
forward-backward combines both into a probability for each word. This follows
code-switched text word by word; a document has the language of most words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outpace.llm.samples import held_out, training_sample
from outpace.llm.tables import map_texts, text_hash, without, written
from outpace.llm.words import Words, blocks_of, words_of

# Labelled documents of each language that the model is fitted on, at most.
SAMPLE_ROWS = 500
STEPS = 25
AFFIXES = (1, 2, 3, -1, -2, -3)
SLOTS = 1 << 16
# Words of one chain; a longer text is a row of chains, all of whose words are labelled.
CHAIN = 64
# Texts whose features are worked on at a time while fitting.
PART = 200
# Bytes of text labelled at a time: the work takes some 120 times as much memory.
LABELLED = 1 << 18
UNDETERMINED = "und"


@dataclass
class Evidence:
    """Feature slots of words and of the trigrams in them, and the place of each word in its chain."""

    slots: np.ndarray
    trigrams: np.ndarray
    trigram_bounds: tuple[np.ndarray, np.ndarray]
    chain_of: np.ndarray
    place: np.ndarray
    chains: int


def evidence_of(words: Words) -> Evidence:
    hashes = [words.hashes, *(words.affixes[k] for k in AFFIXES)]
    slots = np.stack([(h & np.uint64(SLOTS - 1)).astype(np.int32) for h in hashes], axis=1)
    data = words.data.astype(np.int32)
    trigrams = (data[:-2] * 7919 + data[1:-1] * 263 + data[2:]) & (SLOTS - 1) if len(data) > 2 else data[:0]
    count = np.diff(words.bounds)
    nth = np.arange(len(slots)) - np.repeat(words.bounds[:-1], count)
    per_text = -(-count // CHAIN)
    chain = np.repeat(np.cumsum(per_text) - per_text, count) + nth // CHAIN
    last = np.maximum(words.ends - 2, words.starts)
    return Evidence(slots, trigrams, (np.minimum(words.starts, len(trigrams)), np.minimum(last, len(trigrams))),
                    chain, nth % CHAIN, int(per_text.sum()))


@dataclass
class LanguageModel:
    languages: list[str]
    words: np.ndarray  # weight of each slot for each language
    trigrams: np.ndarray
    switches: np.ndarray  # of going from one language (row) to another (column)

    def potentials(self, e: Evidence) -> np.ndarray:
        """Evidence for each language of each place in each chain, and 0 after a chain's last word."""
        scores = np.zeros((len(e.slots), len(self.languages)))
        for k in range(e.slots.shape[1]):
            scores += np.take(self.words, e.slots[:, k], axis=0)
        running = np.zeros((len(e.trigrams) + 1, len(self.languages)))
        np.cumsum(np.take(self.trigrams, e.trigrams, axis=0), axis=0, out=running[1:])
        begin, end = e.trigram_bounds
        scores += running[end] - running[begin]
        out = np.zeros((CHAIN, e.chains, len(self.languages)))
        out[e.place, e.chain_of] = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -50)) if len(scores) else 0
        return out

    def marginals(self, e: Evidence, learning: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each language for each word; when learning, also the expected switches between neighbours."""
        potential, switch = self.potentials(e), np.exp(self.switches)
        used = potential.any(axis=2)
        before = np.empty_like(potential)
        before[0] = potential[0]
        for t in range(CHAIN):
            if t:
                before[t] = (before[t - 1] @ switch) * potential[t]
            before[t] /= np.maximum(before[t].sum(axis=1, keepdims=True), 1e-300)
        after = np.ones_like(potential[0])
        labels = np.empty_like(potential)
        pairs = np.zeros_like(switch)
        for t in reversed(range(CHAIN)):
            joint = before[t] * after
            labels[t] = joint / np.maximum(joint.sum(axis=1, keepdims=True), 1e-300)
            if t:
                ahead = potential[t] * after
                if learning:
                    both = ((before[t - 1] @ switch) * ahead).sum(axis=1)
                    pairs += switch * (before[t - 1].T @ (ahead / np.where(both > 0, both, np.inf)[:, None]))
                after = ahead @ switch.T
                after = np.where(used[t][:, None], after / np.maximum(after.sum(axis=1, keepdims=True), 1e-300), 1.0)
        return labels[e.place, e.chain_of], pairs


def fit(texts: list[str], languages: list[str], weight: np.ndarray, steps: int = STEPS) -> LanguageModel:
    """Fit to texts whose words are all taken to be in the text's language (Adagrad on the likelihood)."""
    names = sorted(set(languages))
    n = len(names)
    model = LanguageModel(names, np.zeros((SLOTS, n)), np.zeros((SLOTS, n)), np.zeros((n, n)))
    parts, total, switched = [], 0, np.zeros((n, n))
    for i in range(0, len(texts), PART):
        words = words_of(pa.array(texts[i : i + PART], pa.string()), AFFIXES)
        e, truth = evidence_of(words), np.array([names.index(v) for v in languages[i : i + PART]])[words.text_of]
        parts.append((e, truth))
        total += len(truth)
        neighbours = np.flatnonzero(e.place[1:] > 0) + 1
        np.add.at(switched, (truth[neighbours - 1], truth[neighbours]), 1)
    weights = (model.words, model.trigrams, model.switches)
    squares = [np.full_like(w, 1e-6) for w in weights]
    for _ in range(steps if total else 0):
        slopes = [np.zeros_like(w) for w in weights]
        slopes[2] += 1e-3 * model.switches - switched / total
        for e, truth in parts:
            error, pairs = model.marginals(e, learning=True)
            error[np.arange(len(truth)), truth] -= 1
            error /= total
            slopes[2] += pairs / total
            begin, end = e.trigram_bounds
            # the error of a word counts for every trigram from its first to its last
            change = np.zeros(len(e.trigrams) + 1)
            for j in range(n):
                for k in range(e.slots.shape[1]):
                    slopes[0][:, j] += np.bincount(e.slots[:, k], error[:, j], minlength=SLOTS)
                change[:] = np.bincount(begin, error[:, j], minlength=len(change)) - np.bincount(end, error[:, j], minlength=len(change))
                slopes[1][:, j] += np.bincount(e.trigrams, np.cumsum(change)[:-1], minlength=SLOTS)
        for w, slope, square in zip(weights, slopes, squares):
            square += slope**2
            w -= 0.1 * slope / np.sqrt(square)
    return LanguageModel(names, model.words.astype(np.float32), model.trigrams.astype(np.float32), model.switches)


def _runs(labels: np.ndarray, bounds: np.ndarray, names: list[str]) -> pa.Array:
    """For each text the stretches of words in one language."""
    first = np.ones(len(labels), bool)
    first[1:] = labels[1:] != labels[:-1]
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    begins = np.flatnonzero(first)
    lengths = np.diff(np.append(begins, len(labels)))
    language = pa.array(names, pa.string()).take(pa.array(labels[begins]))
    runs = pa.StructArray.from_arrays([language, pa.array(lengths, pa.int32())], ["lang", "words"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, bounds), pa.int32()), runs)


def languages(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Per row of ``docs``: doc_id, text_hash, held_out, lang_pred, score, certainty and runs.

    The model is fitted on up to ``sample_rows`` documents of each value of ``lang``, chosen by a hash
    among those not held out. ``score`` is the mean probability of ``lang_pred`` over the words, ``certainty``
    that of each word's own language, which stays high where languages alternate. ``runs`` lists the
    stretches of words in one language. A text that is null or has no letter is ``und`` with score 0 and no
    runs; so is every text when no document names its language.
    """
    learnable = docs.filter(~held_out() & F.col("lang").isNotNull())
    names = [r["lang"] for r in learnable.select("lang").distinct().collect()]
    texts, truth, weight = training_sample(docs, docs, "lang", sorted(names), sample_rows) if names else ([], [], None)
    model = docs.sparkSession.sparkContext.broadcast(fit(texts, truth, weight))
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(
        "doc_id", text_hash(docs).alias("text_hash"), held_out().alias("held_out"), F.when(readable, F.col("text")).alias("text")
    )
    kind = rows.schema["doc_id"].dataType.simpleString()

    def label(batches):
        names = model.value.languages
        for batch in batches:
            for part in blocks_of(batch, "text", LABELLED):
                words = words_of(part.column("text"), AFFIXES)
                count = np.diff(words.bounds)
                n = part.num_rows
                if names and len(words.hashes):
                    chances, _ = model.value.marginals(evidence_of(words))
                    shares = np.stack([np.bincount(words.text_of, c, minlength=n) for c in chances.T], axis=1)
                    shares /= np.maximum(count, 1)[:, None]
                    best = shares.argmax(axis=1)
                    found, score = np.array(names, object)[best], shares[np.arange(n), best]
                    sure = np.bincount(words.text_of, chances.max(axis=1), minlength=n) / np.maximum(count, 1)
                    runs = _runs(chances.argmax(axis=1), words.bounds, names)
                else:
                    found, score, sure = np.full(n, UNDETERMINED, object), np.zeros(n), np.zeros(n)
                    runs = pa.array([[]] * n, pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int32())])))
                found[count == 0] = UNDETERMINED
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], pa.array(found, pa.string()), pa.array(np.clip(score, 0, 1)), pa.array(np.clip(sure, 0, 1)), runs],
                    names=["doc_id", "text_hash", "held_out", "lang_pred", "score", "certainty", "runs"],
                )

    return map_texts(
        rows,
        label,
        f"doc_id {kind}, text_hash long, held_out boolean, lang_pred string, score double, certainty double, runs array<struct<lang: string, words: int>>",
    )


def keep_known_languages(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, unchanged, less those without letters or whose words are told with less certainty than ``least``."""
    found = languages(docs).filter((F.col("lang_pred") == UNDETERMINED) | (F.col("certainty") < least))
    return without(docs, written(found.select("doc_id", "text_hash").distinct(), "languages_rejected"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document as told from its text alone."""
    found = languages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "held_out", "lang_pred", "score", "runs")
