"""How filters act together: what each removes in every order of application, and its fair share.

Filters that were applied so far form a state, and applying one more is an edge
between two states. What an edge removes depends on its state alone, not on how
the state was reached. So the documents are counted once by the filters they
fail, and each order reads its steps from shared edges. The number of orders that
run through an edge is the number of ways to its start times the number of ways
from its end; weighted by it, the edges of a filter add up to its Shapley value.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outpace.llm.tables import written

# The five filters of `text_failures` and `repeated_text`.
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
SYMBOLS = "[#$%&*|]"
FILTERS = "ABCDE"
# All orders are listed, so their number is bounded.
MAX_FILTERS = 7

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def text_failures(text: Column) -> list[Column]:
    """Whether a text has too few words, too few distinct ones, too many capitals, or a symbol.

    Words are runs of anything but ASCII white space.
    """
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return [
        F.size(words) < MIN_WORDS,
        100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        100 * capitals > MAX_CAPITAL_PERCENT * F.length(text),
        text.rlike(SYMBOLS),
    ]


def mask_of(failures: list[Column]) -> Column:
    """One bit for each failed filter, the first one lowest."""
    bits = [F.when(failed, F.lit(1 << i)).otherwise(F.lit(0)) for i, failed in enumerate(failures)]
    return sum(bits[1:], bits[0])


def path_counts(filters: int) -> tuple[list[int], list[int]]:
    """Ways to reach each set of applied filters from none, and ways from it to all of them."""
    full = (1 << filters) - 1
    reaching, leaving = [0] * (full + 1), [0] * (full + 1)
    reaching[0] = leaving[full] = 1
    for state in range(1, full + 1):
        reaching[state] = sum(reaching[state ^ 1 << f] for f in range(filters) if state >> f & 1)
    for state in range(full - 1, -1, -1):
        leaving[state] = sum(leaving[state | 1 << f] for f in range(filters) if not state >> f & 1)
    return reaching, leaving


def filter_interactions(counts: DataFrame, names: str = FILTERS) -> DataFrame:
    """Every step of every order of the filters ``names``, for each part.

    ``counts`` has part, mask (the failed filters, see `mask_of`), documents, good and toxic, in any
    number of rows. The result has part, filter_order, step (from 1), ``COUNTS`` and shapley, the
    filter's removals summed over all orders. A part without documents has no rows.
    """
    if not 0 < len(names) <= MAX_FILTERS:
        raise ValueError(f"1 to {MAX_FILTERS} filters, not {len(names)}")
    reaching, leaving = path_counts(len(names))
    bits = [1 << f for f in range(len(names))]
    edges = [(s, bit) for s in range(1 << len(names)) for bit in bits if not s & bit]
    through = F.array(*(
        F.struct(F.lit(s).alias("state"), F.lit(bit).alias("filter"), F.lit(reaching[s] * leaving[s | bit]).alias("paths"))
        for s, bit in edges
    ))
    sums = [F.sum(c).alias(c) for c in ("documents", "good", "toxic")]
    fails = F.col("mask").bitwiseAND(F.col("filter")) != 0
    before = F.col("mask").bitwiseAND(F.col("state")) != 0

    def total(condition: Column, column: str = "documents") -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    by_edge = (
        counts.groupBy("part", "mask").agg(*sums)
        .withColumn("edge", F.explode(through)).select("*", "edge.*")
        .groupBy("part", "state", "filter", "paths")
        .agg(
            total(~fails & ~before).alias("kept"),
            total(fails & ~before).alias("removed"),
            total(fails & before).alias("redundant"),
            total(F.col("mask") == F.col("filter")).alias("unique_fails"),
            total(fails & ~before, "good").alias("good_lost"),
            total(fails & ~before, "toxic").alias("toxic_lost"),
        )
    )
    by_edge = written(by_edge, "filter_edges")
    shapley = by_edge.groupBy("part", "filter").agg(F.sum(F.col("removed") * F.col("paths")).alias("shapley"))
    steps = []
    for order in itertools.permutations(range(len(names))):
        label, state = "".join(names[f] for f in order), 0
        for step, f in enumerate(order, 1):
            steps.append((label, step, state, bits[f]))
            state |= bits[f]
    steps = counts.sparkSession.createDataFrame(steps, "filter_order string, step int, state int, filter int")
    found = by_edge.join(shapley, ["part", "filter"]).join(F.broadcast(steps), ["state", "filter"])
    return found.select("part", "filter_order", "step", *COUNTS, "shapley")


def failures_by_part(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How many documents of each source fail each combination of the five filters: part, mask, documents, good, toxic.

    A null text counts as empty, a null source as the empty string. The last filter rejects a text that is
    identical to that of any document with a smaller doc_id; a null doc_id counts as smaller than all
    others. Repeated rows of one document do not reject each other. ``labels`` (doc_id, quality, toxic)
    marks good and toxic documents. Other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    facts = docs.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        mask_of(text_failures(text)).alias("mask"),
    )
    facts = written(facts, "filter_failures")
    # Hot texts shrink before the shuffle, and the join by document has no hot keys.
    first = facts.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id")).alias("first"))
    first = first.select(F.col("digest").alias("first_digest"), F.col("first.doc_id").alias("first_id"))
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    is_first = facts["doc_id"].eqNullSafe(first["first_id"]) & (facts["digest"] == first["first_digest"])
    judged = facts.join(first, is_first, "left").join(marks, "doc_id", "left")
    repeated = F.when(F.col("first_digest").isNull(), F.lit(1 << FILTERS.index("E"))).otherwise(F.lit(0))
    return judged.groupBy("part", (F.col("mask") + repeated).alias("mask")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.count(F.when(F.col("quality") == 1, 1)).alias("good"),
        F.count(F.when(F.col("toxic") == 1, 1)).alias("toxic"),
    )


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every source and every order of the five filters: what each step keeps, removes and loses."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    return filter_interactions(failures_by_part(docs, labels))
