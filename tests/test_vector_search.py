"""Searching by a model's vectors equals comparing every pair."""

from __future__ import annotations

import numpy as np

from meterbox.plans import vector_search
from tests.compare import assert_same_rows, duck


def word_lengths(texts: list[str]) -> np.ndarray:
    """A made-up model: how many words of each length up to 4 a text has."""
    return np.array([[sum(len(w) == n for w in t.split()) for n in range(1, 5)] for t in texts])


def test_letter_search_matches_reference_sql(spark, sf001):
    assert_same_rows(vector_search.search_guides_by_letters_job(spark, sf001), duck(sf001),
                     vector_search.SEARCH_GUIDES_BY_LETTERS_SQL)


def test_any_model_finds_the_nearest(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 7)
    values = np.random.default_rng(1)
    texts = [" ".join("x" * n for n in values.integers(1, 6, 5)) for _ in range(60)] + ["", None, "xxxxxxx"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    vector_search.store_index(rows.limit(3), word_lengths, f"{scratch_dir}/index")
    index = vector_search.store_index(rows, word_lengths, f"{scratch_dir}/index")
    asked = rows.where("id % 5 = 0 or id > 59")
    found = {(r.question_id, r["rank"]): (r.doc_id, r.similarity)
             for r in vector_search.nearest(vector_search.embed(asked, word_lengths), index, 4).collect()}
    vectors = word_lengths([t or "" for t in texts]).astype(float)
    length = np.linalg.norm(vectors, axis=1)
    expected = {}
    for i in range(len(texts)):
        if length[i] and (i % 5 == 0 or i > 59):
            near = [(-round(float(vectors[i] @ vectors[j] / length[i] / length[j]), 9), j) for j in range(len(texts)) if length[j]]
            expected |= {(i, rank): (j, -s) for rank, (s, j) in enumerate(sorted(near)[:4], 1)}
    assert {k: v[0] for k, v in found.items()} == {k: v[0] for k, v in expected.items()}
    assert all(abs(found[k][1] - expected[k][1]) < 2e-9 for k in found)
    assert vector_search.nearest(vector_search.embed(asked.limit(0), word_lengths), index).count() == 0
