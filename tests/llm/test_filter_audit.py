import itertools
import math
import re

import pytest

from outpace.llm.filter_audit import FILTERS, failures_by_part, filter_interactions, path_counts

# All texts are made up for the test.
PLAIN = " ".join(f"word{i}" for i in range(250))
TEXTS = [PLAIN, PLAIN, "too short", "A LOUD ONE", "a $ign", "a $ign", "same " * 300, PLAIN.upper(), PLAIN + " #", "", None, " \n\t", "x y " * 220, "\x1fé " * 210]
DOCS = "doc_id long, text string, source string, digest string, part string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, s, "digest", "part", 1) for i, t, s in rows], DOCS).repartition(3)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def step_by_step(rows, marks):
    """Apply the filters one after another to the documents themselves."""
    def failed(i, text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found = [
            len(words) < 200,
            100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            bool(re.search(r"[#$%&*|]", text)),
            any((j is None and i is not None) or (i is not None and j is not None and j < i) for j, t, _ in rows if (t or "") == text),
        ]
        return {name for name, bad in zip(FILTERS, found) if bad}

    expected = {}
    for part in {s or "" for _, _, s in rows}:
        all_of_it = [(i, failed(i, t)) for i, t, s in rows if (s or "") == part]
        shapley = dict.fromkeys(FILTERS, 0)
        for order in itertools.permutations(FILTERS):
            left = all_of_it
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                fails = sum(name in f for _, f in all_of_it)
                alone = sum(f == {name} for _, f in all_of_it)
                lost = [sum(marks.get(i, (0, 0))[k] == 1 for i in gone) for k in (0, 1)]
                expected[part, "".join(order), step] = [len(left), len(gone), fails - len(gone), alone, *lost]
                shapley[name] += len(gone)
        for (p, order, step), counts in expected.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return expected


def test_every_step_equals_filtering_the_documents_themselves(spark):
    rows = [(n * 20 + i, t, s) for n, s in enumerate(["web", "books", None]) for i, t in enumerate(TEXTS)]
    rows += [(0, PLAIN, "web"), (None, "too short", "web"), (999, "too short", "")]
    marks = {i: (i % 2, int(i % 3 == 0)) for i, _, _ in rows if i is not None and i % 5}
    table = labels(spark, [(i, q, t) for i, (q, t) in marks.items()] + [(None, 1, 1), (777, None, None)])
    got = filter_interactions(failures_by_part(documents(spark, rows), table)).collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in got} == step_by_step(rows, marks)
    assert len(got) == 3 * 120 * 5


def test_empty_tables_and_filter_lists(spark):
    none = documents(spark, [(1, "x", "y")]).limit(0)
    assert filter_interactions(failures_by_part(none, labels(spark, [(1, 1, 0)]))).count() == 0
    counts = failures_by_part(documents(spark, [(1, PLAIN, "web")]), labels(spark, [(1, 1, 0)]).limit(0))
    with pytest.raises(ValueError):
        filter_interactions(counts, "")


def test_paths_through_each_layer_add_up_to_all_orders():
    reaching, leaving = path_counts(4)
    for size in range(5):
        assert sum(reaching[s] * leaving[s] for s in range(16) if s.bit_count() == size) == math.factorial(4)
