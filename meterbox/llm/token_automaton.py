"""Encode words with an automaton compiled from ranked merges, and decode ids.

The automaton accepts exactly the token sequences that merging produces. It starts
with one state and an arc for every byte symbol. Each merge (left, right) then adds
a gadget: wherever `left` can be followed by `right`, an arc for the merged token
leads past both, and `right` can no longer follow `left`. A token's state is that
of its right part at the time of the merge, so the states are kept as versions:
three table entries per merge describe the whole automaton.

Its arcs are tokens, and exactly one path spells a given run of symbols. To read symbols
instead, the paths are followed side by side: a reading state holds the last symbols, as
far as a token may still grow from them, and the token that ends before each of them. One
table entry for state and symbol names the next state and the one token that ends there,
so a word is read without ever going back, and its path is then traced from the end.
Entries are worked out when first needed.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbox.llm import word_bpe
from meterbox.session import table_path

NEVER = sys.maxsize
TOKEN = -1  # the trie's key for the token that ends at a node
UNUSED = -2  # stands for a token after which no other can grow
#: Reading states and words kept by a Python process, some hundred bytes each.
MAX_STATES = 200_000
MAX_WORDS = 300_000
OUTPUT_ROWS = 500


class TokenAutomaton:
    """Versioned transition tables over tokens, and the tables for reading symbols."""

    def __init__(self, vocabulary: word_bpe.WordBpe):
        self.vocabulary = vocabulary
        size = max(vocabulary.labels) + 1
        self.left, self.right = [0] * size, [0] * size
        self.added = [-1] * size
        self.closed: dict[tuple[int, int], int] = {}
        self.trie: dict = {}
        spelled = {i: (i,) for i in (*vocabulary.inner, *vocabulary.last)}
        for symbol in spelled:
            self.add_to_trie((symbol,), symbol)
        for rank, (left, right, merged) in enumerate(vocabulary.merges):
            path_is_open = self.follows(left, right, NEVER)
            spelled[merged] = spelled[left] + spelled[right]
            self.closed[left, right] = rank
            if path_is_open:
                self.left[merged], self.right[merged], self.added[merged] = left, right, rank
                self.add_to_trie(spelled[merged], merged)
        self.start_reading()
        self.by_word = word_bpe.WordCache(self.encode_word, MAX_WORDS)

    def start_reading(self) -> None:
        """Empty reading tables, with one state before the first symbol."""
        self.states: dict[tuple, int] = {}
        self.windows: list[tuple] = []
        self.moves: list[dict[int, tuple[int, int, int]]] = []
        self.reading_state((), (None,))

    def add_to_trie(self, symbols: tuple[int, ...], token: int) -> None:
        node = self.trie
        for symbol in symbols:
            node = node.setdefault(symbol, {})
        node[TOKEN] = token

    def follows(self, state: int, token: int, version: int) -> bool:
        """Whether the state after one token has an arc for another, before a merge."""
        added, closed = self.added, self.closed
        while True:
            if closed.get((state, token), NEVER) < version:
                return False
            made, newest = added[token], added[state]
            if made >= newest:
                if made < 0:
                    return True
                token, version = self.left[token], made + 1
            else:
                state, version = self.right[state], newest

    def growing(self, symbols: tuple[int, ...]) -> dict | None:
        """The trie's node for symbols, or None if no token begins with them."""
        node = self.trie
        for symbol in symbols:
            node = node.get(symbol)
            if node is None:
                break
        return node

    def reading_state(self, symbols: tuple[int, ...], tokens: tuple) -> int:
        """The state after reading `symbols`; `tokens` end before each of them and after the last."""
        first = next(i for i in range(len(symbols) + 1) if self.growing(symbols[i:]) is not None)
        kept = tuple(tokens[i] if self.growing(symbols[i:]) is not None else UNUSED
                     for i in range(first, len(tokens)))
        window = symbols[first:], kept
        if window not in self.states:
            self.states[window] = len(self.windows)
            self.windows.append(window)
            self.moves.append({})
        return self.states[window]

    def move(self, state: int, symbol: int) -> tuple[int, int, int]:
        """The next state, the token that ends with `symbol`, and its number of symbols."""
        symbols, tokens = self.windows[state]
        read = (*symbols, symbol)
        for i, before in enumerate(tokens):
            node = self.growing(read[i:]) if before != UNUSED else None
            if node and TOKEN in node and (before is None or self.follows(before, node[TOKEN], NEVER)):
                return self.reading_state(read, (*tokens, node[TOKEN])), node[TOKEN], len(read) - i
        raise ValueError("The vocabulary lacks a symbol.")

    def encode_word(self, word: str | int) -> bytes:
        """Token ids of a word, packed as little-endian unsigned 32-bit integers."""
        if isinstance(word, int):
            return word.to_bytes(4, "little")  # a special string
        if len(self.windows) > MAX_STATES:
            self.start_reading()
        moves, state, ends = self.moves, 0, []
        for symbol in self.vocabulary.symbols(word):
            found = moves[state].get(symbol)
            if found is None:
                found = moves[state][symbol] = self.move(state, symbol)
            state = found[0]
            ends.append(found)
        path, at = [], len(ends)
        while at:
            _, token, size = ends[at - 1]
            path.append(token.to_bytes(4, "little"))
            at -= size
        return b"".join(reversed(path))

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.by_word.__getitem__, self.vocabulary.words(text)))

    def decode(self, packed: bytes) -> str:
        """The arc labels of a path, separated by spaces."""
        return " ".join(map(self.vocabulary.labels.__getitem__,
                            np.frombuffer(packed, "<u4").tolist()))


@functools.lru_cache(maxsize=2)
def automaton(path: str) -> TokenAutomaton:
    return TokenAutomaton(word_bpe.load(path))


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """`doc_id`, the packed `token_ids` of each whole text, and the `decoded` text.

    Ids are packed as little-endian unsigned 32-bit integers. One row per row of `docs`;
    repeated rows stay, a null text counts as empty. `tokenizer_file` must be readable on
    every executor.
    """
    path = tokenizer_file or word_bpe.default_tokenizer_file()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = automaton(path)
        for batch in batches:
            # Decoded texts are longer than the originals, so few are held at a time.
            for start in range(0, len(batch), OUTPUT_ROWS):
                part = batch.slice(start, OUTPUT_ROWS)
                packed = [codec.encode(t) if t else b"" for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(packed, pa.binary()), pa.array(map(codec.decode, packed), pa.string())],
                    ["doc_id", "token_ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, token_ids binary, decoded string")


def encode_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    encoded = encode_documents(spark.read.parquet(table_path(data_dir, "documents")))
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
