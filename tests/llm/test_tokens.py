"""Token counts, ids and decoded texts equal those of the tokenizer library."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers, pre_tokenizers

from meterbox.llm import packing, token_automaton, token_counts, word_bpe

# Invented texts: special strings, composed and decomposed letters, long runs.
TEXTS = ["", " ", "a", "Hello, it's we'Re 'LL", "<|endoftext|>x <|startoftext|>", "<|endoftext|", "İstanbul ΣΑΣ ſK Å",
         "é Å 한국어 中文字 ①²½ \x85\xa0 x", "\x00\x1c\x1fa՘b", "a" * 3000, "ab" * 500, "....!!!!", "👩‍👩‍👧 ok"]


def random_texts(count: int) -> list[str]:
    pick = random.Random(3)
    short = ["".join(pick.choices("aabcdehnst '<|>.1é\n", k=pick.randint(1, 60))) for _ in range(count)]
    wide = ["".join(chr(pick.choice([pick.randrange(32, 0x300), pick.randrange(32, 0x3000)])) for _ in range(20))
            for _ in range(count)]
    return short + wide


def test_ids_counts_and_decoding_match_library(tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    automaton, counter = token_automaton.automaton(tokenizer_file), token_counts.counter(tokenizer_file)
    for text in TEXTS + random_texts(500):
        expected = library.encode(text, add_special_tokens=False).ids
        packed = automaton.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == expected, text
        assert counter.count(text) == len(expected), text
        assert automaton.decode(packed) == library.decode(expected, skip_special_tokens=False), text


def write_tokenizer(path: str, normalized: bool = False) -> str:
    """A vocabulary of single bytes and one merge, which splits texts like the large one.

    `normalized` says where its special strings are looked for.
    """
    symbols = word_bpe.byte_symbols()
    tokens = [*symbols, *(s + "</w>" for s in symbols), "ab</w>"]
    library = Tokenizer(models.BPE({t: i for i, t in enumerate(tokens)}, [("a", "b</w>")], end_of_word_suffix="</w>"))
    library.normalizer = normalizers.Sequence(
        [normalizers.NFC(), normalizers.Replace(Regex(r"\s+"), " "), normalizers.Lowercase()])
    words = Regex(r"<\|startoftext\|>|<\|endoftext\|>|'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
    library.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(words, "removed", invert=True),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    library.add_special_tokens([AddedToken(t, normalized=normalized) for t in (
        "<|startoftext|>", "<|endoftext|>", "<|endoftext|>>", "<|Pad|>")])
    library.save(path)
    return path


@pytest.fixture()
def small_tokenizer_file(scratch_dir):
    return write_tokenizer(f"{scratch_dir}/small.json")


@pytest.mark.parametrize("normalized", [False, True])
def test_special_strings_in_any_case(scratch_dir, normalized):
    path = write_tokenizer(f"{scratch_dir}/small-{normalized}.json", normalized)
    library = Tokenizer.from_file(path)
    automaton, counter = token_automaton.automaton(path), token_counts.counter(path)
    specials = ["<|endoftext|>", "<|ENDOFTEXT|>", "<|EndOfText|>>", "<|StartOfText|>", "<|pad|>", "<|Pad|>", "<|endoftext|"]
    for special in specials:
        for text in (special, f"!{special}", f"ab{special}ab", f"{special}.{special}", f"é\u0301 {special}\n{special}>"):
            expected = library.encode(text, add_special_tokens=False).ids
            packed = automaton.encode(text)
            assert np.frombuffer(packed, "<u4").tolist() == expected, text
            assert counter.count(text) == len(expected), text
            assert automaton.decode(packed) == library.decode(expected, skip_special_tokens=False), text


def test_every_simple_character_splits_as_in_library(small_tokenizer_file):
    library = Tokenizer.from_file(small_tokenizer_file)
    automaton = token_automaton.automaton(small_tokenizer_file)
    counter = token_counts.counter(small_tokenizer_file)
    for character in map(chr, range(word_bpe.SIMPLE_LIMIT)):
        text = f"ab{character}ab {character} .{character}."
        expected = library.encode(text, add_special_tokens=False).ids
        packed = automaton.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == expected, repr(character)
        assert counter.count(text) == len(expected), repr(character)
        assert automaton.decode(packed) == library.decode(expected, skip_special_tokens=False), repr(character)


def test_reading_tables_start_anew_when_full(tokenizer_file, monkeypatch):
    automaton = token_automaton.TokenAutomaton(word_bpe.load(tokenizer_file))
    words = [w for text in random_texts(300) for w in automaton.vocabulary.words(text)]
    expected = [automaton.encode_word(w) for w in words]
    monkeypatch.setattr(token_automaton, "MAX_STATES", 50)
    assert [automaton.encode_word(w) for w in words] == expected


def test_long_texts_match_library(tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    automaton, counter = token_automaton.automaton(tokenizer_file), token_counts.counter(tokenizer_file)
    for text in ("some words, é 12 " * 40_000, "thequick" * 5_000, "z" * 60_000):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(automaton.encode(text), "<u4").tolist() == expected
        assert counter.count(text) == len(expected)


def test_columns_keep_every_row(make_docs, tokenizer_file):
    rows = [(1, None, "en", "a"), (2, "", None, None), (3, "some words", "en", "a"), (3, "some words", "en", "a"),
            (None, "more", "en", "a")]
    counted = token_counts.count_tokens(make_docs(rows), limit=1, tokenizer_file=tokenizer_file).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens, r.over_limit) for r in counted) == [
        (0, 4, 1, False), (1, 0, 0, False), (2, 0, 0, False), (3, 10, 2, True), (3, 10, 2, True)]
    encoded = token_automaton.encode_documents(make_docs(rows), tokenizer_file).collect()
    assert {(r.doc_id, r.decoded) for r in encoded} == {
        (1, ""), (2, ""), (3, "some</w> words</w>"), (None, "more</w>")}
    assert token_counts.count_tokens(make_docs([]), tokenizer_file=tokenizer_file).count() == 0


def best_padding(counts, buckets):
    """Least padding over every choice of limits."""
    import itertools
    lengths = np.flatnonzero(counts)
    return min(padding(counts, [*chosen, lengths[-1]])
               for size in range(buckets) for chosen in itertools.combinations(lengths[:-1], size))


def padding(counts, limits):
    return sum(counts[n] * (min(x for x in limits if x >= n) - n) for n in np.flatnonzero(counts))


@pytest.mark.parametrize("seed", range(40))
def test_bucket_limits_are_optimal(seed):
    random_counts = np.random.default_rng(seed)
    counts = np.zeros(13, int)
    counts[1:] = random_counts.integers(0, 6, 12)
    counts[12] = 1
    buckets = int(random_counts.integers(1, 5))
    limits = packing.best_limits(counts, buckets)
    assert len(limits) <= buckets and padding(counts, limits) == best_padding(counts, buckets)


def test_batches_hold_every_token_once(spark):
    lengths = [(1, 0), (2, None), (3, 25), (4, 10), (5, 3), (5, 3), (None, 7), *((i, i % 10 + 1) for i in range(6, 200))]
    packed = packing.pack(spark.createDataFrame(lengths, "doc_id long, n_tokens long"),
                          context=10, buckets=3, batch_tokens=40).toPandas()
    assert (packed["end"] - packed["start"]).sum() == sum(n or 0 for _, n in lengths)
    assert packed[packed.doc_id == 3][["start", "end"]].sort_values("start").values.tolist() == [[0, 10], [10, 20], [20, 25]]
    assert packed[packed.batch_id.isna()].doc_id.tolist() in ([1, 2], [2, 1])
    filled = packed.dropna(subset=["batch_id"]).groupby("batch_id").padded_length
    assert (filled.sum() <= 40).all() and (filled.nunique() == 1).all()
    assert len(filled) <= sum(-(-n // (40 // limit)) for limit, n in packed.padded_length.value_counts().items())
    assert packing.pack(spark.createDataFrame([], "doc_id long, n_tokens long")).count() == 0
