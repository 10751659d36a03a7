"""Group the spelling variants of words: find near words, then the usual form of each.

Two words that differ by one inserted, deleted or replaced letter have nearly the same
letters. Seen as a set, with repeated letters told apart, the letters of one word then
differ from those of the other in at most two places. The alphabet is dealt into
`PARTS` parts; at most two of them differ, so the words agree in all the others. Each
choice of parts to leave out gives a signature, and near words share at least one.

One edit also leaves the first or the last letters of a word as they were, so a
signature holds one of these ends too. Words that share a signature are compared.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbox.session import checkpointed

LETTERS = "A-Za-zÀ-ÿ"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_LETTERS = 7
MIN_COUNT = 2
#: How many times as frequent as a word its usual form must be.
MIN_RATIO = 10
PARTS = 5
#: Letters by frequency, so that each part gets frequent and rare ones.
BY_FREQUENCY = "etaoinshrdlcumwfgypbvkjxqz"


def letter_runs(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """`doc_id` and `word` for every run of `min_letters` letters or more in the whole texts.

    Only A to Z are put in lower case. Null and empty texts have no words.
    """
    pattern = F.lit(f"[{LETTERS}]{{{min_letters},}}")
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", pattern, F.lit(0))).alias("word"))
    return runs.withColumn("word", F.translate("word", CAPITALS, CAPITALS.lower()))


def count_words(runs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Distinct words that are long and frequent enough, each with its number `n` of rows."""
    return (runs.where(F.length("word") >= min_letters).groupBy("word")
            .agg(F.count("*").alias("n")).where(F.col("n") >= min_count))


def signatures(word: Column, parts: int, end: int) -> Column:
    """Hashes of which two words share at least one if they are one edit apart."""
    place = lambda letter: F.coalesce(
        F.nullif(F.position(letter, F.lit(BY_FREQUENCY)), F.lit(0)), F.ascii(letter)) % parts
    letters = F.array_sort(F.split(word, ""))
    held = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda part: F.xxhash64(
        F.array_join(F.filter(letters, lambda letter: place(letter) == part), "")))
    ends = F.array(F.concat(F.substring(word, 1, end), F.lit("-")), F.concat(F.lit("-"), F.right(word, F.lit(end))))
    kept = list(itertools.combinations(range(parts), parts - 2))
    return F.flatten(F.transform(F.array(held), lambda h: F.flatten(F.transform(ends, lambda e: F.array(
        *(F.xxhash64(F.lit(i), e, *(h[part] for part in chosen)) for i, chosen in enumerate(kept)))))))


def near_words(words: DataFrame, parts: int = PARTS) -> DataFrame:
    """`word`, `near` and `near_n` for each two of the distinct `words` that are one edit apart.

    All pairs are found among words of two letters or more; each is given both ways.
    """
    shortest = words.agg(F.min(F.length("word"))).first()[0] or 0
    signed = words.select("word", "n", F.explode(signatures(F.col("word"), parts, shortest // 2)).alias("key"))
    a, b = signed.alias("a"), signed.alias("b")
    met = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.word") < F.col("b.word"))
                 & (F.levenshtein("a.word", "b.word", 1) == 1))
    both = met.select(F.explode(F.array(
        F.struct(F.col("a.word").alias("word"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n")),
        F.struct(F.col("b.word").alias("word"), F.col("a.word").alias("near"), F.col("a.n").alias("near_n")),
    )).alias("pair")).select("pair.*")
    # Dealt by word alone, which also serves the grouping by word that follows.
    return both.repartition("word").distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """`word` and `root`, the last form that is reached by following `form` from word to word.

    Each pass doubles the steps taken, and forms are ever more frequent, so passes are few.
    """
    roots = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = checkpointed(roots.join(onward, "root", "left"))
        if further.where("next is not null").isEmpty():
            return roots
        roots = further.select("word", F.coalesce("next", "root").alias("root"))


def group_variants(words: DataFrame, min_ratio: int = MIN_RATIO) -> DataFrame:
    """The usual form of each of the distinct `words` (`word`, `n`), and the root of its group.

    `form` is the most frequent near word, the first in code-point order among equals, if
    it is at least `min_ratio` times as frequent as the word, else null; `form_n` is its
    count. `root` is the last word reached by following forms, or the word itself.
    `n_near` counts the near words.
    """
    words = checkpointed(words.select("word", "n"))
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    usual = -F.col("best.rank") >= F.col("n") * min_ratio
    judged = checkpointed(words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.rank")).alias("form_n")))
    roots = follow_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
