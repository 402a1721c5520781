import random
import re

import numpy as np
import pytest

from outpace.llm.quality_rules import IsolationForest, quality_rules, rule_statistics

# All texts are made up for the test.
DOCS = "doc_id long, text string, score double, kept string, n_words string"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, 0.5, "x", "y") for i, t in rows], DOCS).repartition(3)


def prose(seed, n=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(n)).capitalize() + "."


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (len(words), sum(map(len, words)), symbols, sum(line in lines[:i] for i, line in enumerate(lines)), len(covered))


def test_statistics_equal_a_plain_count(spark):
    rng = random.Random(3)
    texts = [None, "", "  \n\r\n ", "one", "a\nb\na\n\na \n\n", "\x1fé ü <b>#1 & 2|3</b>", "same " * 9, "x " * 5000, "z" * 3_000_000]
    texts += ["".join(rng.choices(["a", "b", " ", " ", "\n", "é", "$", "\t"], k=rng.randint(1, 300))) for _ in range(60)]
    rows = list(enumerate(texts)) + [(3, "one"), (None, "one two")]
    got = sorted((r.doc_id if r.doc_id is not None else -1, tuple(r[1:6])) for r in rule_statistics(documents(spark, rows)).collect())
    short = [(i if i is not None else -1, counted(t)) for i, t in rows if i != 7]
    assert got == sorted(short + [(7, (5000, 5000, 0, 0, 5000))])


@pytest.fixture(scope="module")
def corpus():
    good = [(i, prose(i, 30 + i % 200)) for i in range(400)]
    signs = [(1000 + i, " ".join(w + "$$%" for w in prose(1000 + i).split())) for i in range(60)]
    loud = [(2000 + i, prose(2000 + i).upper()) for i in range(60)]
    return good, signs + loud


def test_documents_unlike_the_good_ones_are_rejected(spark, corpus):
    good, bad = corpus
    # Only every second document is labelled; the others are judged without.
    labels = [(i, 1, 0) for i, _ in good if i % 2] + [(i, 0, 0) for i, _ in bad if i % 2] + [(5, None, None)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    fixed = [(5000, "too short"), (5001, None), (5002, prose(1, 40) + " " + prose(1, 40)), (None, prose(77))]
    got = quality_rules(documents(spark, good + bad + fixed), labels).collect()
    assert len(got) == len(good) + len(bad) + 4
    assert {r.doc_id for r in got if r.base_failed} == {5000, 5001, 5002}
    assert {r.doc_id for r in got if r.kept} == {i for i, _ in good} | {None}


def test_without_labels_only_the_fixed_rules_apply(spark, corpus):
    good, bad = corpus
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    got = quality_rules(documents(spark, good[:30] + bad[:5] + [(5000, "too short")]), labels).collect()
    assert {r.doc_id for r in got if not r.kept} == {5000}
    assert quality_rules(documents(spark, good[:1]).limit(0), labels).count() == 0
    assert [r.kept for r in quality_rules(documents(spark, [(1, "")]), labels).collect()] == [False]


def test_rows_away_from_the_ordinary_ones_take_few_splits():
    rng = np.random.default_rng(0)
    ordinary = rng.normal(0, 0.1, (500, 3))
    forest = IsolationForest.grow(ordinary, np.array([[-3.0] * 3, [3.0] * 3]))
    odd = rng.choice([-2.5, 2.5], (50, 3))
    assert forest.score(odd).min() > forest.score(ordinary).max()
