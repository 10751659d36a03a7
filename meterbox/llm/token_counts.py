"""Count the byte-pair tokens of texts without producing their ids.

Each word's symbols form a linked list; a heap holds its adjacent pairs by merge
rank. The lowest pair is merged until none is left: a word has as many tokens as
it had symbols, less the merges made.
"""

from __future__ import annotations

import functools
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbox.llm import word_bpe
from meterbox.session import table_path

CONTEXT_TOKENS = 2048


class MergeCounter:
    """Counts tokens of words by merging pairs in the order of their ranks."""

    def __init__(self, vocabulary: word_bpe.WordBpe):
        self.vocabulary = vocabulary
        self.ranks = {(left, right): rank
                      for rank, (left, right, _) in enumerate(vocabulary.merges)}
        self.by_word = word_bpe.WordCache(self.count_word)

    def count_word(self, word: str | int) -> int:
        if isinstance(word, int):
            return 1  # a special string
        symbols = self.vocabulary.symbols(word)
        count = size = len(symbols)
        rank_of, merges = self.ranks.get, self.vocabulary.merges
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        # A heap entry is a rank and the position of the pair's left symbol, as one number.
        heap = [rank << 32 | i for i, pair in enumerate(zip(symbols, symbols[1:]))
                if (rank := rank_of(pair)) is not None]
        heapify(heap)
        while heap:
            lowest = heappop(heap)
            i = lowest & 0xFFFFFFFF
            left, right, merged = merges[lowest >> 32]
            j = after[i]
            if symbols[i] != left or j == size or symbols[j] != right:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = merged, -1
            count -= 1
            k = after[i] = after[j]
            if k < size:
                before[k] = i
                if (rank := rank_of((merged, symbols[k]))) is not None:
                    heappush(heap, rank << 32 | i)
            h = before[i]
            if h >= 0 and (rank := rank_of((symbols[h], merged))) is not None:
                heappush(heap, rank << 32 | h)
        return count

    def count(self, text: str) -> int:
        return sum(map(self.by_word.__getitem__, self.vocabulary.words(text)))


@functools.lru_cache(maxsize=2)
def counter(path: str) -> MergeCounter:
    return MergeCounter(word_bpe.load(path))


def token_count(text: Column | str, tokenizer_file: str | None = None) -> Column:
    """Number of tokens of each text; null and empty texts have none.

    `tokenizer_file` must be readable on every executor.
    """
    path = tokenizer_file or word_bpe.default_tokenizer_file()

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counting = counter(path).count
        return pd.Series([counting(t) if t else 0 for t in texts], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, limit: int = CONTEXT_TOKENS,
                 tokenizer_file: str | None = None) -> DataFrame:
    """Bytes and tokens of each document and whether it exceeds `limit` tokens.

    One row per row of `docs`; repeated rows stay, a null text counts as empty.
    """
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count("text", tokenizer_file).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def count_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document."""
    return count_tokens(spark.read.parquet(table_path(data_dir, "documents")))
