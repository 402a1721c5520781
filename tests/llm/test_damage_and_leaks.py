"""Archive damage, edited benchmark passages, mixed languages and long dialogues. All texts are made up."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from outpace.llm.chat_perspectives import perspectives
from outpace.llm.decontamination import BenchmarkIndex, benchmark_leaks
from outpace.llm.languages import keep_known_languages, languages
from outpace.llm.tokenizers import REMEMBERED_BYTES, SegmentIds, vocabulary
from outpace.llm.warc_audit import audit_replicas

WORDS = [f"{a}{b}{c}" for a in "bdfglmnprst" for b in "aeiou" for c in ("n", "r", "st", "ld")]


def replica(spark, files):
    rows = [(f, i, None if r is None else r.encode(), "x") for f, records in files.items() for i, r in enumerate(records)]
    return spark.createDataFrame(rows, "file string, position long, record binary, digest string").repartition(3)


def test_each_damage_gives_its_own_finding(spark):
    records = [f"record {i} " * (1 + i % 40) for i in range(3000)]
    records[10] = records[500] = None
    records[700] = records[701] = records[900] = "the same again"
    lost, added, longer, changed = list(records), list(records), list(records), list(records)
    del lost[1200]
    added.insert(50, "one more")
    longer[30] += "grown"
    changed[11] = changed[11].replace("r", "R")
    changed[10] = "no longer empty"
    twin = list(records)
    del twin[900]
    copies = {"lost": lost, "added": added, "longer": longer, "changed": changed, "twin": twin, "same": records, "short": records[:-1]}
    found = audit_replicas(replica(spark, {f: records for f in copies}), replica(spark, copies)).collect()
    assert sorted((r.file, r.finding, r.original_position, r.copy_position) for r in found) == [
        ("added", "extra", None, 50),
        ("changed", "changed", 10, 10),
        ("changed", "changed", 11, 11),
        ("longer", "changed", 30, 30),
        ("lost", "missing", 1200, None),
        ("short", "missing", 2999, None),
        ("twin", "missing", 900, None),
    ]


def fewest_edits(item, text):
    """Edits that turn the item into some stretch of the text, by the plain recursion."""
    row = np.zeros(len(text) + 1, int)
    for i, a in enumerate(item):
        last, row = row, np.zeros_like(row)
        row[0] = i + 1
        for j, b in enumerate(text):
            row[j + 1] = min(last[j] + (a != b), last[j + 1] + 1, row[j] + 1)
    return row.min()


@pytest.mark.parametrize("part", [(0, 0.5), (0.5, 1), (0, 1)])
def test_edited_passages_are_found_wherever_their_edits_lie(part):
    rng = random.Random(8)
    items = [(i, rng.choices(WORDS, k=rng.randint(8, 60))) for i in range(60)]
    texts = []
    for _, item in items:
        words, low, high = list(item), int(part[0] * len(item)), int(part[1] * len(item))
        for at in sorted(rng.sample(range(low, high), min(len(item) // 5, high - low)), reverse=True):
            words[at : at + 1] = rng.choice([[], ["swapped"], [words[at], "added"]])
        texts.append(rng.choices(WORDS, k=30) + words + rng.choices(WORDS, k=rng.choice([0, 30])))
    want = {(i, j) for i, text in enumerate(texts) for j, item in items if fewest_edits(item, text) <= len(item) // 5}
    index = BenchmarkIndex([(i, " ".join(item)) for i, item in items])
    found = {(i, j) for i, j, _ in index.search(pa.array([" ".join(t) for t in texts]))}
    assert found <= want
    assert len(found) >= 0.95 * len(want) >= 57


def test_short_items_are_found_word_for_word(spark):
    benchmark = spark.createDataFrame([(1, "Who wrote it?"), (2, "red green blue black white"), (3, ""), (4, None)], "item_id long, text string")
    texts = ["so who wrote it then", "who wrote it", "who then wrote it", "red green blue black", "red, green, blue, black, white", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("item_id", F.lit("x"))
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, benchmark).collect()} == {(0, 1), (1, 1), (4, 2)}


def test_texts_in_several_known_languages_stay(spark):
    endings = {"aa": ["ung", "heit"], "bb": ["tion", "eaux"], "cc": ["mente", "dad"], "dd": ["ness", "ship"]}

    def text(lang, seed, n=40):
        rng = random.Random(seed)
        return " ".join(rng.choice(WORDS) + rng.choice(endings[lang]) for _ in range(n))

    rows = [(i, text(lang, i), lang, "x") for i in range(240) for lang in [sorted(endings)[i % 4]]]
    rows.append((1000, " ".join(text(lang, 7, 60) for lang in endings), None, "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    mixed = languages(docs).filter("doc_id = 1000").first()
    assert mixed.score < 0.35 and mixed.certainty > 0.8
    assert keep_known_languages(docs).count() == 241
    assert keep_known_languages(docs.limit(0)).count() == 0


def test_later_parts_repeat_the_first_system_message(spark):
    turns = [("c", 0, "system", "Be kind."), *(("c", i, "ab"[i % 2], f"t{i}") for i in range(1, 10)), ("d", 0, "a", "hi")]
    turns = spark.createDataFrame([(*t, "x") for t in turns], "conv_id string, turn int, role string, text string, part string")
    got = {(r.conv_id, r.speaker, r.part): r for r in perspectives(turns, part_turns=4).collect()}
    assert len(got) == 2 * 3 + 1
    for part in range(3):
        dialogue = got["c", "a", part].dialogue
        assert dialogue.startswith("<|im_start|>system\nBe kind.<|im_end|>\n") and dialogue.count("Be kind.") == 1
        assert sum(m.chars for m in got["c", "a", part].mask) == len(dialogue)


def test_memory_of_segments_is_bounded_by_bytes():
    encoder = SegmentIds(vocabulary(None))
    rng = random.Random(1)
    before = encoder.encode(["short text"])
    for _ in range(3):
        encoder.encode(["".join(rng.choices("abcdefgh", k=200_000)) for _ in range(60)])
    assert encoder.size == sum(180 + len(s) + len(i) for s, i in encoder.known.items() if s) <= REMEMBERED_BYTES
    assert encoder.encode(["short text"]) == before
    encoder.forget()
    assert encoder.encode(["short text"]) == before
