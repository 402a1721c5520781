"""Toxic documents and their offending sentences, learned from document labels alone.

Each sentence has a probability of its own; a document is toxic if at least one
of its sentences is (noisy-or). Only documents are labelled, so the sentence
model is fitted through that formula, which sends each document's error to the
sentences that explain it. The fitted model then points at single sentences.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outpace.llm.samples import held_out, training_sample
from outpace.llm.tables import map_texts
from outpace.llm.words import blocks_of, words_of

# Labelled documents of each class that the model is fitted on, at most.
SAMPLE_ROWS = 4000
STEPS = 80
# Beginnings of a word, in bytes, that count as features beside the word itself.
STEMS = (4, 5, 6)
SLOTS = 1 << 18
# Documents that a feature has to explain before it gets any weight.
SUPPORT = 4
# Texts whose features are worked on at a time while fitting.
PART = 400

_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?\n")] = True


@dataclass
class Sentences:
    """Feature slots of every word, the sentence of each word and the text of each sentence."""

    features: np.ndarray
    sentence_of: np.ndarray
    text_of: np.ndarray
    begins: np.ndarray
    ends: np.ndarray


def sentences_of(texts: pa.Array) -> Sentences:
    """Sentences end at a full stop, an exclamation or question mark or a line end; each holds a word or more.

    A word that repeats the one before it is not counted again.
    """
    words = words_of(texts, STEMS)
    hashes = [words.hashes, *(words.affixes[k] for k in STEMS)]
    features = np.stack([(h & np.uint64(SLOTS - 1)).astype(np.int32) for h in hashes], axis=1)
    text = words.text_of
    ended = np.cumsum(_ENDS[words.data])[words.starts]
    first = np.ones(len(text), bool)
    first[1:] = (ended[1:] != ended[:-1]) | (text[1:] != text[:-1])
    begins = np.flatnonzero(first)
    last = np.append(begins[1:], len(text)) - 1 if len(begins) else begins
    counted = first.copy()
    counted[1:] |= words.hashes[1:] != words.hashes[:-1]
    sentence = (np.cumsum(first) - 1)[counted]
    return Sentences(features[counted], sentence.astype(np.int32), text[begins], words.starts[begins], words.ends[last])


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def sentence_logits(self, s: Sentences) -> np.ndarray:
        words = sum(np.take(self.weights, s.features[:, k]) for k in range(s.features.shape[1]))
        return self.bias + np.bincount(s.sentence_of, words, minlength=len(s.text_of))

    def scores(self, s: Sentences, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Noisy-or score of each text (0 without words) and probability of each sentence."""
        logits = self.sentence_logits(s)
        clean = np.bincount(s.text_of, np.logaddexp(0, logits), minlength=texts)
        return -np.expm1(-clean), 1 / (1 + np.exp(-np.clip(logits, -500, 500)))


def fit(texts: list[str], labels: list[int], weight: np.ndarray, steps: int = STEPS) -> ToxicityModel:
    """Fit by gradient steps on the likelihood of the document labels.

    Weights are never negative, so that harmless words cannot hide an insult, and a penalty leaves
    features that explain few documents at zero.
    """
    model = ToxicityModel(np.zeros(SLOTS), -9.0)
    toxic, total = np.array(labels, float), max(weight.sum(), 1)
    parts = [(slice(i, i + PART), sentences_of(pa.array(texts[i : i + PART], pa.string()))) for i in range(0, len(texts), PART)]
    squares, bias_square = np.full(SLOTS, 1e-8), 1e-8
    for _ in range(steps):
        gradient, bias_gradient = np.zeros(SLOTS), 0.0
        for own, s in parts:
            logits = np.clip(model.sentence_logits(s), -50, 50)
            clean = np.maximum(np.bincount(s.text_of, np.logaddexp(0, logits), minlength=len(toxic[own])), 1e-12)
            # error of each document: 1 if clean, the odds against being found if toxic
            error = weight[own] / total * np.where(toxic[own] > 0, -1 / np.expm1(np.minimum(clean, 500)), 1.0)
            slope = error[s.text_of] / (1 + np.exp(-logits))
            bias_gradient += slope.sum()
            for k in range(s.features.shape[1]):
                gradient += np.bincount(s.features[:, k], slope[s.sentence_of], minlength=SLOTS)
        squares += gradient**2
        model.weights = np.maximum(model.weights - (gradient + SUPPORT / total) / np.sqrt(squares), 0)
        bias_square += bias_gradient**2
        model.bias -= 0.3 * bias_gradient / bias_square**0.5
    return ToxicityModel(model.weights.astype(np.float32), model.bias)


def toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Per row of ``docs``: doc_id, held_out, score and offending, the sentences more likely toxic than not.

    ``labels`` holds doc_id and toxic (0 or 1). The model is fitted on up to ``sample_rows`` labelled
    documents of each class, chosen by a hash among those not held out. Every whole text is scored; a
    text without words scores 0. Without any labelled toxic document all scores are near 0.
    """
    texts, toxic, weight = training_sample(docs, labels, "toxic", [0, 1], sample_rows)
    model = docs.sparkSession.sparkContext.broadcast(fit(texts, toxic, weight))
    rows = docs.select("doc_id", held_out().alias("held_out"), F.col("text").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    sentence = pa.struct([("sentence", pa.string()), ("score", pa.float64())])

    def score(batches):
        for batch in batches:
            for part in blocks_of(batch, "text"):
                found = sentences_of(part.column("text"))
                scores, single = model.value.scores(found, part.num_rows)
                offending = [[] for _ in range(part.num_rows)]
                hits = np.flatnonzero(single >= 0.5)
                if len(hits):
                    raw = b"".join((t or "").encode() for t in part.column("text").to_pylist())
                    for i in hits.tolist():
                        text = raw[found.begins[i] : found.ends[i]].decode(errors="replace")
                        offending[found.text_of[i]].append({"sentence": text, "score": float(single[i])})
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("held_out"), pa.array(scores, pa.float64()),
                     pa.array(offending, pa.list_(sentence))],
                    names=["doc_id", "held_out", "score", "offending"],
                )

    return map_texts(
        rows,
        score, f"doc_id {kind}, held_out boolean, score double, offending array<struct<sentence: string, score: double>>"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document, with its offending sentences."""
    read = spark.read.parquet
    found = toxicity(read(f"{data_dir}/documents.parquet"), read(f"{data_dir}/labels.parquet"))
    return found.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")
