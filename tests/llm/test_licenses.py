"""License phrases and notices equal those of a brute-force search over all blocks."""

from __future__ import annotations

import random
import re

from meterbox.llm import licenses


def slow_words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def slow_scan(text: str | None, notices: list[tuple[str, str]], containment: float) -> tuple:
    words = slow_words(text)
    places = sorted((i, label) for phrase, label in licenses.PHRASES.items()
                    for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split())
    labels, score = {label for _, label in places}, 1.0 if places else 0.0
    for label, notice in notices:
        tokens, half = set(slow_words(notice)), 2
        while half < len(tokens):
            half *= 2
        for start in range(0, len(words), half):
            share = len(tokens & set(words[start:start + 2 * half])) / len(tokens)
            if share >= containment - 1e-9:
                labels.add(label)
                score = max(score, share)
    return len(words), places, sorted(labels), score


# Made-up notices and texts of few words, so that many blocks hold most of a notice.
NOTICES = [("short", "a b c"), ("medium", "b c d e f g h"), ("long", "a c e g i k m n o p q r"), ("same", "h g f e d c b")]


def test_scan_matches_brute_force(make_docs):
    pick = random.Random(6)
    letters = [*"abcdefghikmnopqr", "MIT", "license", "General", "public", "apache", "É", "x-y", "7"]
    texts = [pick.choice([" ", "\n", ", "]).join(pick.choices(letters, k=pick.randint(1, 70))) for _ in range(250)]
    texts += ["MIT License, mit-license APACHE license", "general public\nLICENSE", None, "", "...", "mitlicense mit",
              "z " * 60_000 + "mit license", "a b c", "a b c"]
    rows = [(i, text, None, None) for i, text in enumerate(texts)] + [(None, "a b c", None, None)]
    for containment in (0.6, 0.75, 1.0):
        found = licenses.find_licenses(make_docs(rows), NOTICES, containment).collect()
        assert len(found) == len(rows)
        for r in found:
            expected = slow_scan("a b c" if r.doc_id is None else texts[r.doc_id], NOTICES, containment)
            assert (r.n_words, sorted(map(tuple, r.places)), r.labels, r.score) == expected, r.doc_id


def test_known_notices_are_found_across_lines(make_docs):
    texts = {"mit": "x y\nPermission is hereby granted, free\nof charge, to any person obtaining\na copy of this software "
                    "and associated documentation files (the \"Software\")",
             "apache": "Licensed under the Apache License, Version 2.0", "cc-by-nc": "Licensed under CC BY-NC 4.0.",
             "all-rights-reserved": "(c) 2020 Someone. All rights reserved."}
    rows = [(i, text, None, None) for i, text in enumerate(texts.values())] + [(9, "released under a license", None, None)]
    found = {r.doc_id: r.labels for r in licenses.find_licenses(make_docs(rows)).collect()}
    assert found == {**{i: [label] for i, label in enumerate(texts)}, 9: []}


def test_no_documents(make_docs):
    assert licenses.find_licenses(make_docs([])).count() == 0
