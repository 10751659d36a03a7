"""Read a byte-pair vocabulary with word ends and split texts into its words.

The tokenizer file holds a `BPE` model whose words end in a marked symbol, a
lower-casing normalizer, a split pattern and special strings. Each special string is
matched either in the raw text, before anything else, or in the normalized text.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from collections.abc import Callable

import regex
from tokenizers import Tokenizer

WORD_BPE_FILE = "word_bpe_49k.json"

# Below this code point lower-casing needs no context and texts are already composed.
SIMPLE_LIMIT = 0x300

# Characters below it that are not simple: separators, which only Python's patterns take
# for blanks, and two letters whose small forms lie above the limit.
EXCEPTIONS = r"\x1c-\x1f\u023a\u023e"


def default_tokenizer_file() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE_FILE)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in the vocabulary."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordBpe:
    """A vocabulary: symbol ids, ranked merges and the text splitting before them."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"]
        self.merges: list[tuple[int, int, int]] = []
        for left, right in model["merges"]:
            self.merges.append((self.ids[left], self.ids[right], self.ids[left + right]))
        symbols = byte_symbols()
        self.inner = [self.ids[s] for s in symbols]
        self.last = [self.ids[s + self.suffix] for s in symbols]

        library = Tokenizer.from_file(path)
        self.labels = {i: token for token, i in self.ids.items()} | {
            t["id"]: library.decode([t["id"]], skip_special_tokens=False) for t in spec["added_tokens"]}
        self.normalize = library.normalizer.normalize_str
        self.split = library.pre_tokenizer.pre_tokenize_str
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.simple_words = re.compile(simple_pattern(pattern)).findall
        self.beyond_simple = re.compile(f"[{EXCEPTIONS}{chr(SIMPLE_LIMIT)}-\U0010ffff]").search
        self.bytes_of = {s: b for b, s in enumerate(symbols)}
        self.raw_specials = SpecialStrings(
            {t["content"]: t["id"] for t in spec["added_tokens"] if not t["normalized"]})
        self.normal_specials = SpecialStrings(
            {self.normalize(t["content"]): t["id"] for t in spec["added_tokens"] if t["normalized"]})

    def symbols(self, word: str) -> list[int]:
        """Ids of a word's bytes, the last one marked as the word's end."""
        data = word.encode("utf-8")
        return [self.inner[b] for b in data[:-1]] + [self.last[data[-1]]]

    def words(self, text: str) -> list[str | int]:
        """The words of a text in order, with the ids of special strings among them.

        Texts of simple characters take the split pattern itself; any other text
        goes through the tokenizer file's own normalizer and splitter, whose
        Unicode tables decide what a letter is.
        """
        return self.raw_specials.between(text, self.words_of_part)

    def words_of_part(self, text: str) -> list[str | int]:
        if self.normal_specials.ids:
            return self.normal_specials.between(self.normalize(text), self.split_words)
        if not self.beyond_simple(text):
            return self.simple_words(text.lower())
        return self.split_words(self.normalize(text))

    def split_words(self, normalized: str) -> list[str]:
        decode = self.bytes_of
        return [bytes(decode[c] for c in piece).decode("utf-8") for piece, _ in self.split(normalized)]


class SpecialStrings:
    """Strings that are tokens of their own wherever they occur, the longest first."""

    def __init__(self, ids: dict[str, int]):
        self.ids = ids
        longest_first = sorted(ids, key=len, reverse=True)
        self.parts = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")").split

    def between(self, text: str, words: Callable[[str], list]) -> list:
        """The `words` of the parts between special strings, and the ids of these."""
        if not any(special in text for special in self.ids):
            return words(text)
        return [w for i, part in enumerate(self.parts(text)) for w in ([self.ids[part]] if i % 2 else words(part))]


def simple_pattern(pattern: str) -> str:
    """The split pattern with its Unicode classes spelled out below SIMPLE_LIMIT."""
    def listed(kind: str) -> str:
        return "".join(re.escape(chr(c)) for c in range(SIMPLE_LIMIT)
                       if unicodedata.category(chr(c)).startswith(kind))
    return pattern.replace(r"\p{L}", listed("L")).replace(r"\p{N}", listed("N"))


class WordCache(dict):
    """Results by word, filled on demand.

    At `size` words the cache starts anew and the full one is kept behind it, so that
    words still in use are taken over and rare ones are forgotten.
    """

    def __init__(self, compute: Callable, size: int = 300_000):
        super().__init__()
        self.compute, self.size, self.older = compute, size, {}

    def __missing__(self, word):
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        result = self.older.get(word)
        if result is None:
            result = self.compute(word)
        self[word] = result
        return result


@functools.lru_cache(maxsize=2)
def load(path: str) -> WordBpe:
    """The vocabulary of a file, read once in each Python process."""
    return WordBpe(path)
