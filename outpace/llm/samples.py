"""Bounded training samples, and the split that keeps a fifth of the documents out of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_out(doc_id="doc_id"):
    """True for the fifth of all documents on which nothing is learned; also for those without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, classes: list, rows: int):
    """(text, label, weight) of up to ``rows`` learnable documents of each class, collected.

    ``labels`` has doc_id and ``label``. The choice follows a hash of the id, so it is the same in every
    run. ``weight`` restores the classes' shares among all learnable documents.
    """
    known = labels.select("doc_id", label).filter(~held_out() & F.col(label).isNotNull())
    known = known.groupBy("doc_id").agg(F.max(label).alias(label))
    sizes = {r[label]: r["count"] for r in known.filter(F.col(label).isin(classes)).groupBy(label).count().collect()}
    chosen = None
    for value in classes:
        part = known.filter(F.col(label) == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").filter("text is not null")
    found = texts.select("text", label).toPandas().sort_values("text", ignore_index=True)
    weight = found[label].map(lambda v: max(sizes[v] / rows, 1.0)) if len(found) else found[label]
    return found["text"].tolist(), found[label].tolist(), weight.to_numpy("float64")
