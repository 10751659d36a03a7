"""Near words, usual forms and roots equal those of a brute-force search."""

from __future__ import annotations

import random
import re
from collections import Counter

from meterbox.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def slow_variants(counts: dict[str, int], ratio: int) -> set[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= ratio * counts[word] else None
    rows = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return rows


def invented_counts(letters: str, size: int, ratio: int) -> dict[str, int]:
    """Made-up words with many edits between them and counts that form chains and ties."""
    pick = random.Random(size)
    counts = {}
    for _ in range(size):
        word = "".join(pick.choices(letters, k=pick.randint(3, 6)))
        for step in range(4):
            counts.setdefault(word, ratio ** (4 - step) + pick.randint(0, 1))
            at = pick.randrange(len(word))
            word = pick.choice([word[:at] + word[at + 1:] if len(word) > 3 else word,
                                word[:at] + pick.choice(letters) + word[at:],
                                word[:at] + pick.choice(letters) + word[at + 1:]])
    return counts


def test_variants_match_brute_force(spark):
    for letters, size, ratio in (("ab", 60, 3), ("etaxéÿà", 250, 2), ("abcdefghijklmnop", 150, 10)):
        counts = invented_counts(letters, size, ratio)
        found = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"), ratio)
        rows = [tuple(r) for r in found.collect()]
        assert len(rows) == len(counts) and set(rows) == slow_variants(counts, ratio)


def test_words_of_whole_texts(make_docs):
    texts = ["Éclairs ÉCLAIRS éclairs short", "sevenle\nsevenle7sevenle", None, "", "word " * 50_000 + "LASTword lastWord",
             "sevenle", "sevenle"]
    rows = [(i, text, None, None) for i, text in enumerate(texts)] + [(0, texts[0], None, None)]
    found = {r.word: r.n for r in spelling.count_words(spelling.letter_runs(make_docs(rows))).collect()}
    runs = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for _, t, *_ in rows for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    assert found == {w: n for w, n in Counter(runs).items() if len(w) >= 7 and n >= 2}
    assert found["lastword"] == 2 and found["Éclairs"] == 4


def test_no_words(spark, make_docs):
    words = spelling.count_words(spelling.letter_runs(make_docs([])))
    assert spelling.group_variants(words).count() == 0
