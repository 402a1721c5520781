import gzip
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from outpace.llm.chat_perspectives import perspectives
from outpace.llm.decontamination import benchmark_leaks, edit_distance_within
from outpace.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from outpace.llm.languages import keep_known_languages, languages
from outpace.llm.near_duplicates import BAND_WIDTH, BANDS, LARGE_BUCKET, dart_signatures, drop_near_duplicates, near_duplicates, weighted_shingles
from outpace.llm.samples import held_out
from outpace.llm.toxicity import toxicity
from outpace.llm.url_rules import judge_urls
from outpace.llm.warc_audit import audit_replicas, read_warc, warc_record

# All texts, URLs and dialogues here are made up for the tests.
WORDS = [f"{a}{b}{c}" for a in "bdfglmnprst" for b in "aeiou" for c in ("n", "r", "st", "ld")]
SCHEMA = "doc_id long, text string, lang string, digest string, copy string"


def prose(seed, n=80):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "x", "y") for i, t in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("slots", [2, 1000])
def test_one_of_equal_texts_stays(spark, slots):
    rows = [(i, "Same Text É") for i in range(30)] + [(50, "same text É"), (50, "same text É"), (7, "same text é"), (8, None), (9, ""), (None, "x")]
    docs = documents(spark, rows)
    got = exact_duplicates(docs, slots).collect()
    assert len(got) == len(rows)
    assert sorted((r.doc_id or -1, r.group_size) for r in got if r.kept) == [(-1, 1), (7, 1), (9, 2), (50, 32)]
    assert {r.keep_id for r in got if r.group_size == 32} == {50}
    kept = drop_exact_duplicates(docs, slots)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, 7, 9, 50]
    assert exact_duplicates(docs.limit(0)).count() == drop_exact_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_match_a_brute_force_comparison(spark):
    rng, rows = random.Random(2), [(900, None), (901, ""), (902, "!!!"), (903, "one word"), (904, "One, word")]
    for group in range(6):
        base = prose(group, 120).split()
        for i in range(12):
            words = list(base)
            for _ in range(rng.randint(0, 9)):
                words[rng.randrange(120)] = "edited"
            rows.append((group * 20 + i, " ".join(words)))

    def shingles(text):
        words = text.split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    long = [(i, shingles(t)) for i, t in rows if i < 900]
    root = {i: i for i, _ in rows}
    for i, a in long:
        for j, b in long:
            if root[i] != root[j] and len(a & b) / len(a | b) >= 0.8:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = {k: new if v == old else v for k, v in root.items()}
    root |= {901: 900, 904: 903}
    docs = documents(spark, rows)
    assert {r.doc_id: r.class_id for r in near_duplicates(docs).collect()} == root
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(root.values())
    assert near_duplicates(docs.limit(0)).count() == 0


def test_a_similar_pair_is_linked_in_a_crowd_of_less_similar_texts(spark):
    words = prose(0, 200).split()

    def changed(seed, n):
        at = seed % 180
        return " ".join(words[:at] + prose(seed, n).split() + words[at + n :])

    # the first two have a similarity of 0.806 but unusually few equal coordinates; all others are below 0.7
    texts = [" ".join(words), changed(10737, 17), *(changed(10**6 + 180 * i + i % 140, 40) for i in range(3000))]
    signatures = dart_signatures(*weighted_shingles(pa.array(texts)), len(texts))
    equal = (signatures == signatures[0]).reshape(-1, BANDS, BAND_WIDTH).all(axis=2)
    crowd = {i for band in equal[1].nonzero()[0] for i in equal[2:, band].nonzero()[0][: 3 * LARGE_BUCKET] + 2}
    assert equal[1].any() and len(crowd) > LARGE_BUCKET
    rows = [(int(i), texts[i]) for i in [0, 1, *sorted(crowd)]]
    assert {r.doc_id: r.class_id for r in near_duplicates(documents(spark, rows)).collect()} == {i: i if i > 1 else 0 for i, _ in rows}


def test_edited_benchmark_passages_are_found(spark):
    items = [(i, prose(100 + i, 30)) for i in range(10)]
    rows = [(99, None), (98, ""), (97, prose(5, 2000))]
    for i, text in items:
        words = text.upper().split()
        del words[3]
        words[12] = "changed"
        rows.append((i, f"{prose(i, 50)}. {', '.join(words)} {prose(i + 40, 50)}"))
    benchmark = spark.createDataFrame([*items, (50, None), (51, "too short")], "item_id long, text string")
    found = benchmark_leaks(documents(spark, rows), benchmark)
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found.collect()) == [(i, i, 2) for i, _ in items]
    assert benchmark_leaks(documents(spark, rows), benchmark.limit(0)).count() == 0


def test_shortened_items_are_found_alone_and_at_the_end_of_a_document(spark):
    items = [(i, prose(200 + i, n)) for i, n in enumerate([15, 18, 22, 27, 33, 41, 51])]
    rows, edits = [], {}
    for i, text in items:
        words = text.split()
        most = len(words) // 5
        rows += [(i, " ".join(words[1:])), (10 + i, " ".join(words[:-most])), (20 + i, f"{prose(i, 60)} {' '.join(words[:-most])}")]
        edits |= {(i, i): 1, (10 + i, i): most, (20 + i, i): most}
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_leaks(documents(spark, rows), benchmark).collect()
    assert {(r.doc_id, r.item_id): r.edits for r in found} == edits


@pytest.mark.parametrize("part", ["beginning", "end", "every fifth word"])
def test_items_at_the_edit_limit_are_found_wherever_the_edits_are(spark, part):
    items, rows = [(i, prose(300 + i, 15 + i)) for i in range(40)], []
    for i, text in items:
        words = text.split()
        most = len(words) // 5
        for n in range(most):
            words[{"beginning": n, "end": -1 - n, "every fifth word": 5 * n + 2}[part]] = f"reworded{n}"
        rows.append((i, f"{prose(i, 50)} {' '.join(words)} {prose(i + 40, 50)}"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_leaks(documents(spark, rows), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i, _ in items}


def test_edit_distance_matches_the_plain_recursion():
    rng = random.Random(4)
    for _ in range(200):
        item, text = rng.choices(range(4), k=rng.randint(1, 9)), rng.choices(range(4), k=rng.randint(0, 14))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item):
            row, last = [i + 1], row
            for j, b in enumerate(text):
                row.append(min(last[j] + (a != b), last[j + 1] + 1, row[j] + 1))
        places = {w: sum(1 << i for i, v in enumerate(item) if v == w) for w in set(item)}
        assert edit_distance_within(places, len(item), text) == min(row)


def test_toxic_documents_and_sentences_are_found_in_held_out_rows(spark):
    rows = [(i, f"{prose(i, 30)}. {prose(-i, 6)} dimwit{'' if i % 2 else 'ted'} {prose(i + 1, 5)}. {prose(i + 9, 20)}" if i % 4 == 0 else prose(i, 70)) for i in range(600)]
    docs = documents(spark, [*rows, (None, None), (-1, "")])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    got = [r for r in toxicity(docs, labels).collect() if r.held_out and r.doc_id is not None and r.doc_id >= 0]
    assert len(got) > 80
    assert sum((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in got) / len(got) > 0.97
    assert all("dimwit" in s.sentence for r in got if r.doc_id % 4 == 0 for s in r.offending)


def test_languages_of_held_out_and_mixed_texts(spark):
    def text(lang, seed, n=40):
        endings = {"aa": ["ung", "heit", "lich"], "bb": ["tion", "eaux", "ment"]}[lang]
        return " ".join(w + random.Random(seed + i).choice(endings) for i, w in enumerate(prose(seed, n).split()))

    rows = [(i, text(lang, i), lang) for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    mixed = f"{text('aa', 999)} {text('bb', 998, 20)}"
    docs = spark.createDataFrame([*rows, (1000, mixed, None), (1001, "12 !!", "aa"), (1002, None, "bb")], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in languages(docs).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows if got[i].held_out)
    assert [r.lang for r in got[1000].runs] == ["aa", "bb"] and abs(got[1000].runs[0].words - 40) <= 1
    assert got[1001].lang_pred == got[1002].lang_pred == "und"
    assert keep_known_languages(docs).count() == 201
    assert languages(docs.withColumn("lang", F.lit(None).cast("string"))).filter("lang_pred != 'und'").count() == 0


def test_held_out_rows_follow_the_checksum_of_the_id(spark):
    import zlib

    rows = spark.range(100).select(F.col("id").alias("doc_id"), held_out("id").alias("out")).collect()
    assert all(r.out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)


def test_the_longest_url_rule_decides(spark):
    cases = {
        "HTTPS://WWW.Example.com/en/a?x": ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
        "http://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
        "http://example.com/english": ("example.com", "/english", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://x.net/ES/1": ("x.net", "/ES/1", None, "allow"),
        "http://x.net/es/1#top": ("x.net", "/es/1", "net/es/", "block"),
        "http://my-casino.org?q=/en/": ("my-casino.org", "", None, "block"),
        "http://example.com": ("example.com", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(url, "own") for url in cases], "url string, rule string")
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()} == cases
    assert judge_urls(pages.limit(0)).count() == 0


def test_every_speaker_gets_a_perspective(spark):
    turns = [(1, 0, "system", "be kind"), (1, 1, "ann", "hi"), (1, 2, "bob", "yo"), (1, 300, "ann", "bye <|im_end|>"), (None, None, None, None), (2, 0, "system", "alone")]
    got = {(r.conv_id, r.speaker, r.part): r for r in perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()}
    assert set(got) == {(1, "ann", 0), (1, "bob", 0), (1, "ann", 1), (1, "bob", 1), (None, "unknown", 0)}
    row = got[1, "ann", 0]
    assert row.dialogue == "<|im_start|>system\nbe kind<|im_end|>\n<|im_start|>assistant\nhi<|im_end|>\n<|im_start|>user name=bob\nyo<|im_end|>\n"
    trained, at = [], 0
    for span in row.mask:
        if span.trained:
            trained.append(row.dialogue[at : at + span.chars])
        at += span.chars
    assert trained == ["hi<|im_end|>\n"] and at == len(row.dialogue)
    assert "< |im_end|>" in got[1, "ann", 1].dialogue


def test_archive_damage_is_located(spark, tmp_path):
    pages = spark.createDataFrame([(i // 300, i, f"http://a/{i}", prose(i, 50)) for i in range(600)], "file long, position long, url string, html string")
    record = warc_record(F.col("url"), F.lit("2024-01-01T00:00:00Z"), F.col("html"))
    original = pages.select("file", "position", record.alias("record"))
    damaged = pages.withColumn("html", F.when(F.col("position").isin(5, 450), F.expr("concat('?', substring(html, 2))")).otherwise(F.col("html")))
    copy = damaged.filter("position != 599").select("file", "position", record.alias("record"))
    found = {(r.original_position, r.finding) for r in audit_replicas(original, copy).collect()}
    assert found == {(5, "changed"), (450, "changed"), (599, "missing")}
    assert audit_replicas(original, original).count() == audit_replicas(original.limit(0), copy.limit(0)).count() == 0
    records = [bytes(r.record) for r in original.orderBy("position").limit(20).collect()]
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    read = read_warc(spark, str(tmp_path)).orderBy("position").collect()
    assert [bytes(r.record) for r in read] == records
    assert [r.position for r in read] == [sum(map(len, records[:i])) for i in range(20)]
