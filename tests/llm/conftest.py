"""Helpers for the corpus operators' tests: documents and pages built by each test."""

from __future__ import annotations

import os

import pytest

DOCUMENT = ("doc_id long, text string, lang string, source string, n_chars long, id string, node int, "
            "row string, cut string, kept_id string, copy int, found string, `a.b` string")


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text, lang, source), with extra columns whose names operators use."""
    def make(rows):
        return spark.createDataFrame(
            [(i, text, lang, source, None, "extra", 5, "r", "c", "k", 6, None, "ab") for i, text, lang, source in rows], DOCUMENT)
    return make


@pytest.fixture(scope="session")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")
