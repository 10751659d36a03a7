"""Languages, personal data, quality rules and archives on small invented rows."""

from __future__ import annotations

import collections
import hashlib
import random
import re
import zlib

import numpy as np

import corpus_pipeline
from meterbox.llm import expressions, language, personal_data, quality_rules, web_archive

WORDS = {"xx": ["lorem", "dolor", "amet", "ipsum"], "yy": ["schwungt", "kraftz", "wechkt", "zugng"]}


def invented_prose(count: int) -> list[tuple]:
    """Made-up texts in two made-up languages."""
    pick = random.Random(6)
    return [(i, " ".join(pick.choices(WORDS[lang], k=pick.randint(3, 40))), lang, "a")
            for i, lang in enumerate(pick.choices(list(WORDS), k=count))]


def test_held_out_languages(make_docs):
    rows = invented_prose(200)
    profiles = language.learn_profiles(make_docs(rows[:100] + [(900, None, "xx", ""), (901, "x", None, "")]), sample=30)
    assert profiles.languages == ["xx", "yy"]
    assert all(profiles.classify(text)[0] == lang for _, text, lang, _ in rows[100:])
    for text in (None, "", "123 !?", " \n"):
        assert profiles.classify(text) == ("und", 0.0)
    odd = make_docs([*rows[:3], (300, None, "xx", ""), (301, "12", None, None), (302, "漢字", None, None)])
    kept = language.keep_identified(odd, profiles)
    assert kept.columns == odd.columns and {r.doc_id for r in kept.collect()} == {0, 1, 2}
    assert language.learn_profiles(make_docs([])).classify("lorem") == ("und", 0.0)


def test_held_out_documents_are_not_learned_from(make_docs):
    rows = [(i, "text", "en", None) for i in [*range(-20, 300), 10**12]] + [(None, "text", "en", None), (7, "text", "en", None)]
    training, held_out = language.training_rows(make_docs(rows))
    out = lambda i: i is not None and zlib.crc32(str(i).encode()) % 4 == 2
    assert sorted(r.doc_id or 0 for r in training.collect()) == sorted(i or 0 for i, *_ in rows if not out(i))
    marked = make_docs(rows).select("doc_id", held_out.alias("out")).collect()
    assert all(r.out == out(r.doc_id) for r in marked) and any(r.out for r in marked)


def slow_profile(texts: list[str]) -> list[str]:
    """N-grams of one to three characters by falling frequency, ties by code points."""
    counts = collections.Counter()
    for text in texts:
        spaced = re.sub(r"[^a-z]+", " ", f" {text.lower()} ")
        counts.update(spaced[i:i + n] for n in (1, 2, 3) for i in range(len(spaced) - n + 1))
    # Codes hold 21 bits a letter, so shorter n-grams come first among equals.
    ordered = sorted((g for g in counts if g != " "), key=lambda g: (-counts[g], len(g), g))
    return ordered[:language.PROFILE_SIZE]


def test_out_of_place_distances_match_brute_force(make_docs):
    rows = invented_prose(60)
    known = [r for r in rows[:40] if r[2] == "xx"] + [r for r in rows[:40] if r[2] == "yy"]
    profiles = language.learn_profiles(make_docs(known))
    learned = {lang: slow_profile([t for _, t, l, _ in known if l == lang]) for lang in ("xx", "yy")}
    for _, text, *_ in [*rows[40:], (0, "amet kraftz", None, None), (0, "q", None, None)]:
        own = slow_profile([text])
        sums = {lang: sum(abs(i - grams.index(g)) if g in grams else language.PROFILE_SIZE for i, g in enumerate(own))
                for lang, grams in learned.items()}
        found, score = profiles.classify(text)
        assert found == min(sums, key=lambda lang: (sums[lang], lang))
        assert abs(score - (1 - sums[found] / (language.PROFILE_SIZE * len(own)))) < 1e-12


def test_samples_leave_little_to_order(spark):
    ids = spark.range(100_000).withColumnRenamed("id", "doc_id").repartition(50)
    for sample in (10, 500, 5000, 200_000):
        left = ids.where(expressions.near_sample(100_000, sample)).count()
        assert min(sample, 100_000) <= left <= 1.3 * sample + 500


def test_long_texts_are_counted_whole(monkeypatch):
    text = " ".join(t for _, t, *_ in invented_prose(50))
    whole = language.ngram_counts(text)
    monkeypatch.setattr(language, "SLICE", 17)
    assert all((a == b).all() for a, b in zip(whole, language.ngram_counts(text)))


def slow_ruled(text: str) -> list[tuple]:
    """The fixed rules as plain patterns."""
    digits = lambda s: [int(c) for c in s if c in "0123456789"]
    found = [(m.start(), 0, m.end()) for m in re.finditer(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if max(map(int, m[0].split("."))) <= 255]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        number = digits(m[0])[::-1]
        if 12 <= len(number) <= 19 and not sum(
                d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(number)) % 10:
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 9 <= len(digits(m[0])) <= 15]
    return sorted(found)


def test_fixed_rules_match_plain_patterns():
    pick = random.Random(5)
    for _ in range(20_000):
        text = "".join(pick.choices("01234567890123456789+ .-@@aZ()%", k=pick.randint(1, 60)))
        assert sorted(personal_data.ruled_spans(text)) == slow_ruled(text), text


def test_masking(make_docs):
    # Addresses, numbers and secrets are invented for the test.
    text = 'Mail a.b@c.org or +1 (555) 010-9999, token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b" at 10.0.0.1; see 2019-03-04.'
    rows = [(1, text, None, None), (2, None, None, None), (3, "", None, None), (4, "Nothing here, 12 345.", None, None)]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(make_docs(rows)).collect()}
    assert masked == {1: 'Mail [EMAIL] or [PHONE], token = "[SECRET]" at [IP]; see 2019-03-04.', 2: None, 3: "",
                      4: "Nothing here, 12 345."}


def test_span_digests(spark, make_docs, scratch_dir):
    # Addresses and numbers are invented for the test.
    texts = {1: "é a@b.org 10.0.0.1, c@d.org; +1 555 010 9999", 2: None, 3: "", 4: 'token = "9f86d081884c7d659a2feaa0c55ad015"'}
    make_docs([(i, text, None, None) for i, text in texts.items()]).write.parquet(f"{scratch_dir}/documents.parquet")
    for row in personal_data.find_personal_data_job(spark, scratch_dir).collect():
        ruled = slow_ruled(texts[row.doc_id] or "")
        listed = ",".join(f"{personal_data.RULED[kind]}:{start}:{end}" for start, kind, end in ruled)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(k == kind for _, k, _ in ruled) for kind in range(4)]
        assert row.spans == ("secret:9:41" if row.doc_id == 4 else listed)


def test_learned_spans_on_held_out_examples():
    model = personal_data.train_span_model()
    taken, right, personal_spans = collections.Counter(), collections.Counter(), collections.Counter()
    for kind, before, span, personal in personal_data.examples(100, seed=99):
        found = any(personal_data.KINDS[k] == kind and start == len(before)
                    for start, k, _ in model.select([before + span + " end"])[0])
        taken[kind] += found
        personal_spans[kind] += personal
        right[kind] += found and personal
    for kind in personal_data.LEARNED:
        assert right[kind] >= 0.95 * taken[kind] and right[kind] >= 0.8 * personal_spans[kind], kind


def slow_statistics(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0d]+", text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = collections.Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0d]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_statistics_match_plain_counts(make_docs):
    pick = random.Random(8)
    texts = ["".join(pick.choices(["a ", "b ", "c\n", "é# ", " ", "\t", "|"], k=pick.randint(0, 90))) for _ in range(150)]
    texts += [None, "", "\n\n", "w " * 5000, "\x0b\x0c", "x y\nx y\n \nx y"]
    rows = [(i, t, None, None) for i, t in enumerate(texts)]
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for row in quality_rules.document_statistics(make_docs(rows)).collect():
        assert tuple(row[c] for c in columns) == slow_statistics(texts[row.doc_id]), texts[row.doc_id]


def test_rules_separate_held_out_rows(make_docs, spark):
    pick = np.random.default_rng(9)
    rows = pick.random((900, 8))
    poor = (rows[:, 2] > 0.8) | ((rows[:, 4] < 0.3) & (rows[:, 5] > 0.6))
    rules = quality_rules.learn_rules(rows[:600], poor[:600])
    rejected = np.any([quality_rules.covers(rule, rows[600:]) for rule in rules], axis=0)
    assert (rejected == poor[600:]).mean() > 0.95 and 1 < len(rules) <= quality_rules.MAX_RULES
    text = " ".join(f"word{i}" for i in range(30))
    docs = make_docs([(1, text, None, None), (2, None, None, None), (None, text, None, None)])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {(r.doc_id, r.kept) for r in quality_rules.judge_quality(docs, labels).collect()} == {
        (1, True), (2, False), (None, True)}


def test_learned_rules_decide_alike_as_spark_expressions(spark):
    values = np.random.default_rng(9)
    rows = values.integers(0, 12, (400, len(quality_rules.FEATURES))).astype(float)
    poor = (rows[:, 1] > 8) | (rows[:, 3] <= 2) & (rows[:, 5] > 5)
    rules = quality_rules.learn_rules(rows, poor)
    assert len(rules) > 1
    covered = np.any([quality_rules.covers(rule, rows) for rule in rules], axis=0)
    table = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(rows)], ["i", *quality_rules.FEATURES])
    kept = {r.i for r in table.where(quality_rules.verdict(rules)).collect()}
    assert kept == set(np.flatnonzero(~covered).tolist())


def test_archives_round_trip(spark, scratch_dir):
    boundary = "x" * 50 + "\r\n\r\nWARC/1.1\r\n" * 9 + "é" * 200
    rows = [(1, "http://a b", boundary), (2, None, boundary), (3, "u", None), (4, "u", ""), (5, "v", "é" * 70_000),
            (5, "v", "é" * 70_000), (None, "v", "q" * 200), (6, "v", "short"), (7, "v", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    web_archive.write_archive(pages, f"{scratch_dir}/archive", segment_bytes=100)
    found = web_archive.read_archive(spark, f"{scratch_dir}/archive").collect()
    assert len(found) == len(rows) and all(r.complete for r in found)
    payloads = {i: (html or "").encode() for i, _, html in rows}
    for r in found:
        page = int(r.page_id) if r.page_id else None
        assert r.payload_bytes == len(payloads[page]) and r.digest == hashlib.sha256(payloads[page]).hexdigest()
        assert (r.record_type, r.refers_to) == (("revisit", "1") if page == 2 else ("response", None))
        assert page == 2 or bytes(r.payload) == payloads[page]


def test_damaged_archives_are_reported(spark, scratch_dir):
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n5\r\nab"
    data = web_archive.record({"WARC-Type": "response", "WARC-Record-ID": "<urn:page:1>"}, block)
    spark.createDataFrame([(data.decode(),)], "value string").write.option("lineSep", "\r\n\r\n").text(f"{scratch_dir}/bad")
    row = web_archive.read_archive(spark, f"{scratch_dir}/bad").first()
    assert row.page_id == "1" and not row.complete and row.payload is None


def test_pipeline_stages(spark, make_docs, tokenizer_file):
    docs = make_docs([*invented_prose(60), (100, None, None, None), (101, "??", None, None)])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_after = stage(spark, docs, "")
        assert docs_after.columns == docs.columns
        docs = docs_after
    ids = {r.doc_id for r in docs.collect()}
    assert ids and ids <= set(range(60))
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r.doc_id for r in packed.collect()} == ids
