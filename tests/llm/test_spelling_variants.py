import collections
import random

import pytest

from outpace.llm.spelling_variants import letter_runs, spelling_variants


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def expected(occurrences, min_length, min_count):
    n = {w: c for w, c in collections.Counter(occurrences).items() if c >= min_count and len(w) >= min_length}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (n[w], len(near[w]), form[w], n.get(form[w]), root(w)) for w in n}


@pytest.mark.parametrize("tile", [3, 1024])
def test_forms_equal_a_comparison_of_all_pairs(spark, tile):
    # Made-up words: many share their beginnings and endings, and counts tie.
    rng = random.Random(5)
    words = ["".join(rng.choices("abé", k=rng.randint(2, 7))) for _ in range(300)]
    words += ["abcde" + "x" * 3000, "abcde" + "x" * 3001] + ["longer" + "z" * k for k in range(12)]
    occurrences = [w for w in words for _ in range(rng.choice([1, 2, 2, 5, 12, 40]))]
    rows = spark.createDataFrame([(w, 1, "x") for w in occurrences] + [(None, 1, "x")], "word string, n long, form string")
    got = spelling_variants(rows.repartition(4), min_length=3, min_count=2, tile=tile).collect()
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in got} == expected(occurrences, 3, 2)
    assert len(got) == len({r.word for r in got})


def test_no_words_give_no_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "12 %", "x")], "doc_id long, text string, word string")
    assert spelling_variants(letter_runs(docs)).count() == 0


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "ÀB-c Ād×e  Zz9", "x")], "doc_id long, text string, word string")
    assert [r.word for r in letter_runs(docs).collect()] == ["Àb", "c", "d×e", "zz"]
