"""Tell the language of texts by the ranks of their most frequent letter n-grams.

Each language has a profile: its most frequent runs of one to three letters, word
edges included, in order of frequency. A text's own list is compared with every
profile: each n-gram adds the number of places by which it is out of place, or the
length of a profile where it is missing. The language with the lowest sum wins.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterbox.llm.expressions import near_sample
from meterbox.session import table_path

PROFILE_SIZE = 300
#: Labelled documents to learn from, at most, of each language.
SAMPLE_DOCUMENTS = 500
UNDETERMINED = "und"
#: Below this score a text resembles no known language.
MIN_SCORE = 0.1
SLICE = 1 << 20
SPACE = 32


@functools.cache
def letters() -> np.ndarray:
    """The lower-case letter for every code point, and a space for what is no letter."""
    return np.array([ord(c.lower()[0]) if c.isalpha() else SPACE
                     for c in map(chr, range(0x110000))], dtype=np.int64)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the n-grams of a whole text, 21 bits a letter, and how often each occurs."""
    points = letters()[np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")]
    spaces = points == SPACE
    points = points[~(spaces & np.roll(spaces, 1)) | (np.arange(len(points)) == 0)]
    codes, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    for start in range(0, len(points), SLICE):
        part = points[start:start + SLICE + 2]
        single, pairs = part[:SLICE], part[:-1] << 21 | part[1:]
        found, often = np.unique(np.concatenate(
            [single[single != SPACE], pairs[:SLICE], pairs[:-1] << 21 | part[2:]]),
            return_counts=True)
        codes, where = np.unique(np.concatenate([codes, found]), return_inverse=True)
        counts = np.bincount(where, np.concatenate([counts, often])).astype(np.int64)
    return codes, counts


@dataclass
class Profiles:
    """Ranks of n-grams by language; `PROFILE_SIZE` stands for a missing n-gram."""

    languages: list[str]
    codes: np.ndarray
    ranks: np.ndarray

    def classify(self, text: str | None) -> tuple[str, float]:
        """The nearest language and a score from 0 (nothing shared) to 1 (same ranks)."""
        codes, counts = ngram_counts(text or "")
        codes, counts = codes[codes != SPACE], counts[codes != SPACE]
        if not len(codes) or not self.languages or not (codes < 1 << 21).any():
            return UNDETERMINED, 0.0
        top = codes[np.lexsort((codes, -counts))[:PROFILE_SIZE]]
        at = np.minimum(np.searchsorted(self.codes, top), len(self.codes) - 1)
        ranks = np.where((self.codes[at] == top)[:, None], self.ranks[at], PROFILE_SIZE)
        own = np.arange(len(top))[:, None]
        places = np.where(ranks == PROFILE_SIZE, PROFILE_SIZE, abs(ranks - own)).sum(axis=0)
        best = int(places.argmin())
        return self.languages[best], float(1 - places[best] / (PROFILE_SIZE * len(top)))


def learn_profiles(labelled: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Profiles:
    """Profiles of every language in `labelled` (`doc_id`, `text`, `lang`).

    At most `sample` documents of each language are used, chosen by a hash of their
    ids; rows without an id, text or language are left out. Repeated rows count each.
    """
    usable = labelled.where("doc_id is not null and text is not null and lang is not null")

    # Most ids are set aside by their hash alone, so that no task orders all ids of a language.
    sizes = usable.groupBy("lang").agg(F.count("*").alias("size"))
    near = (usable.select("doc_id", "lang").join(F.broadcast(sizes), "lang")
            .where(near_sample(F.col("size"), sample)))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = near.withColumn("place", F.row_number().over(order)).where(
        F.col("place") <= sample).select("doc_id").distinct()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, text in zip(batch["lang"], batch["text"]):
                codes, counts = ngram_counts(text)
                yield pd.DataFrame({"lang": language, "code": codes, "n": counts})

    # At most `sample` ids of each language are sent, and no text is shuffled.
    counted = (usable.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id", "left_semi")
               .select("lang", "text").mapInPandas(count, "lang string, code long, n long")
               .where(F.col("code") != SPACE).groupBy("lang", "code").agg(F.sum("n").alias("n")))
    frequent = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    rows = (counted.withColumn("place", F.row_number().over(frequent) - 1)
            .where(F.col("place") < PROFILE_SIZE).select("lang", "code", "place").collect())
    languages = sorted({r.lang for r in rows})
    codes = np.unique(np.array([r.code for r in rows], np.int64))
    ranks = np.full((len(codes), len(languages)), PROFILE_SIZE, np.int64)
    for r in rows:
        ranks[np.searchsorted(codes, r.code), languages.index(r.lang)] = r.place
    return Profiles(languages, codes, ranks)


def identify(text: Column | str, profiles: Profiles) -> Column:
    """A struct of `lang` and `score` for each whole text.

    Null texts and texts without a letter are `und` with score 0.
    """
    @F.pandas_udf("lang string, score double")
    def classify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.classify(t) for t in texts], columns=["lang", "score"])

    return classify.asNondeterministic()(text)


def keep_identified(docs: DataFrame, profiles: Profiles, min_score: float = MIN_SCORE) -> DataFrame:
    """Documents whose language could be told, with all their columns as they were."""
    found = docs.select(F.struct("*").alias("row"), identify("text", profiles).alias("found"))
    known = (F.col("found.lang") != UNDETERMINED) & (F.col("found.score") >= min_score)
    return found.where(known).select("row.*")


def training_rows(docs: DataFrame) -> tuple[DataFrame, Column]:
    """The documents to learn from, and the condition that marks the quarter held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    return docs.where(~held_out), held_out


def identify_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, with profiles from three quarters of them."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    training, held_out = training_rows(docs)
    found = docs.select("doc_id", held_out.alias("held_out"),
                        identify("text", learn_profiles(training)).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                        F.col("found.score").alias("score"))
