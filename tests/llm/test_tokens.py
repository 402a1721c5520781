import random

import numpy as np
import pytest

from outpace.llm.packing import WINDOW, pack, place
from outpace.llm.token_counts import PrefixCounts, token_counts
from outpace.llm.tokenizers import SegmentIds, tokenizer_of, vocabulary

# Invented texts with runs of spaces, contractions, several scripts and special strings.
TEXTS = [
    "", " ", "a", "Hello world", "  two  spaces   and\n\n\nlines \n x", "they'll we're I've it's 'tis o'clock 'r",
    "tab\t\tand  nbsp \x1c!\x1c! \0 nul", "Éa çois großß 日本語 текст 🙂🙂 é", "1234567 8,90.12 %%% ###!!",
    "<|endoftext|>", "a  <|endoftext|>  b<|endoftext|>", " <|endoft <|endoftext|", "x" * 300, "trailing   ", "\n",
]


def random_texts(n):
    rng = random.Random(3)
    parts = ["the", "The", " ", "  ", "\n", "'ll", "'", "é", "ß", "日", "!", "??", "12", "x", "tion", "\t", "<|endoftext|>", "ing"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(n)]


@pytest.fixture(scope="module")
def definition():
    return vocabulary(None)


def test_every_prefix_has_the_count_of_its_own_encoding(definition):
    counter, tokenizer = PrefixCounts(definition), tokenizer_of(definition)
    for text in TEXTS + random_texts(300):
        expected = [len(tokenizer.encode(text[: i + 1], add_special_tokens=False).ids) for i in range(len(text))]
        assert counter.of_text(text).tolist() == expected, repr(text)
        for limit in (0, 1, 3, 10):
            fits = max((i + 1 for i, n in enumerate(expected) if n <= limit), default=0)
            assert counter.total_and_fit(text, limit) == ((expected or [0])[-1], fits), (text, limit)


def test_segments_give_the_ids_of_whole_texts(definition):
    texts = TEXTS + random_texts(500)
    expected = [tokenizer_of(definition).encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(x, "<u4").tolist() for x in SegmentIds(definition).encode(texts)] == expected


def test_counts_of_odd_rows(spark, definition):
    docs = spark.createDataFrame([(1, None, 5), (1, "", 5), (None, "a b", 5), (2, "é", 5)], "doc_id long, text string, n_tokens int")
    rows = {(r.doc_id, r.n_bytes, r.n_tokens, r.fitting_chars) for r in token_counts(docs, keep_prefixes=True).collect()}
    assert rows == {(1, 0, 0, 0), (None, 3, 2, 3), (2, 2, 1, 1)}
    assert token_counts(docs.limit(0)).count() == 0


def test_best_fit_takes_the_tightest_open_window():
    rng = random.Random(5)
    lengths = [rng.randint(1, 64) for _ in range(400)]
    windows, offsets, opened = place(lengths, 64)
    room = []
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        fitting = [r for r in room if r >= lengths[i]]
        if fitting:
            assert room[windows[i]] == min(fitting)
        else:
            assert windows[i] == len(room)
            room.append(64)
        assert offsets[i] == 64 - room[windows[i]]
        room[windows[i]] -= lengths[i]
    assert len(room) == opened


def test_pieces_restore_every_document(spark, definition):
    texts = [None, "", "word " * 3000, *TEXTS, *TEXTS]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = pack(docs.repartition(3)).collect()
    parts, filled = {}, {}
    for r in rows:
        parts.setdefault(r.doc_id, {})[r.start] = np.frombuffer(r.ids, "<u4").tolist()
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        whole = sum((ids for _, ids in sorted(parts[i].items())), [])
        assert whole == tokenizer_of(definition).encode(text or "", add_special_tokens=False).ids + [0]
    for spans in filled.values():
        spans.sort()
        assert [s[0] for s in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))]
        assert sum(n for _, n in spans) <= WINDOW
    assert pack(docs.limit(0)).count() == 0
