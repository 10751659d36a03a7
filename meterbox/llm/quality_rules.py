"""Keep or reject documents by a decision list learned from labelled statistics.

Sequential covering grows one rule after another: a conjunction of thresholds is
extended while that separates poor documents better, then pruned on rows kept aside.
The documents it covers are set aside and the next rule is grown. The rules become
one ordered conditional expression over the documents' statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbox.llm.expressions import bind, near_sample
from meterbox.session import checkpointed, table_path

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: Labelled documents to learn from, at most.
SAMPLE_DOCUMENTS = 20_000
MAX_RULES = 12
MAX_CONDITIONS = 4
MIN_PRECISION = 0.97
MIN_COVERED = 3
FEATURES = ("n_words", "word_length", "symbols_per_word", "marks_per_word", "capitals_per_char",
            "digits_per_char", "dup_line_share", "repeat_share")


def repeated_words(words: Column) -> Column:
    """Number of words inside `WINDOW_WORDS`-word windows that occur more than once."""
    def covered(places: Column) -> Column:
        gaps = F.transform(places, lambda p, i: F.when(i == 0, WINDOW_WORDS).otherwise(
            F.least(p - places[i - 1], F.lit(WINDOW_WORDS))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def places_of_repeats(windows: Column) -> Column:
        numbered = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        return bind(numbered, lambda n: F.array_sort(F.transform(
            F.filter(n, lambda x, k: ((k > 0) & (x.w == F.get(n, k - 1).w))
                     | ((k < F.size(n) - 1) & (x.w == F.get(n, k + 1).w))),
            lambda x: x.i)))

    def count(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            bind(places_of_repeats(windows), covered))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = bind(hashes, lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - WINDOW_WORDS),
        lambda i: F.xxhash64(*(h[i + k] for k in range(WINDOW_WORDS)))))
    return F.when(F.size(words) < WINDOW_WORDS, 0).otherwise(bind(windows, count))


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, BLANKS, "") != "")
    return bind(F.transform(lines, lambda line: F.xxhash64(line)),
                lambda h: F.size(h) - F.size(F.array_distinct(h)))


def document_statistics(docs: DataFrame) -> DataFrame:
    """`doc_id`, word, symbol and repetition counts, and the features that rules test.

    A null text counts as empty and has no words. One row per row of `docs`.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    removed = lambda characters: (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")
    counted = docs.select(
        "doc_id",
        F.length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
        removed(SYMBOLS).alias("n_symbols"), removed("!?").alias("n_marks"),
        removed("0123456789").alias("n_digits"), F.regexp_count(text, F.lit("\\p{Lu}")).alias("n_capitals"),
        F.size(F.split(text, "\n")).alias("n_lines"),
        repeated_lines(text).cast("long").alias("n_dup_lines"),
        bind(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                       repeated_words(w).cast("long").alias("n_repeat_words"))).alias("w"))
    counted = counted.select("*", "w.*").drop("w")
    per = lambda count, of: F.col(count) / F.greatest(F.col(of), F.lit(1))
    return counted.select(
        "*", per("word_chars", "n_words").alias("word_length"),
        per("n_symbols", "n_words").alias("symbols_per_word"), per("n_marks", "n_words").alias("marks_per_word"),
        per("n_capitals", "word_chars").alias("capitals_per_char"),
        per("n_digits", "word_chars").alias("digits_per_char"),
        per("n_dup_lines", "n_lines").alias("dup_line_share"), per("n_repeat_words", "n_words").alias("repeat_share"))


@dataclass(frozen=True)
class Condition:
    """A threshold on one feature."""

    feature: int
    above: bool
    threshold: float

    def holds(self, rows: np.ndarray) -> np.ndarray:
        values = rows[:, self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        value = F.col(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold


Rule = list[Condition]


def covers(rule: Rule, rows: np.ndarray) -> np.ndarray:
    held = np.ones(len(rows), bool)
    for condition in rule:
        held &= condition.holds(rows)
    return held


def best_condition(rows: np.ndarray, poor: np.ndarray) -> Condition | None:
    """The threshold with the highest information gain, over all values of all features."""
    best, chosen = 0.0, None
    for feature, values in enumerate(rows.T):
        order = np.argsort(values, kind="stable")
        ordered = values[order]
        cuts = np.flatnonzero(ordered[1:] > ordered[:-1])
        hits, size = np.cumsum(poor[order])[cuts], cuts + 1
        for above in (False, True):
            if above:
                hits, size = poor.sum() - hits, len(rows) - size
            gain = hits * (np.log2(np.maximum(hits, 0.5) / size) - np.log2(poor.mean()))
            if len(cuts) and gain.max() > best:
                at = cuts[gain.argmax()]
                best, chosen = gain.max(), Condition(feature, above, float(ordered[at:at + 2].mean()))
    return chosen


def grow(rows: np.ndarray, poor: np.ndarray) -> Rule:
    """Add the condition with the highest information gain until only poor rows are covered."""
    rule: Rule = []
    while len(rule) < MAX_CONDITIONS and poor.any() and not poor.all():
        condition = best_condition(rows, poor)
        if condition is None:
            break
        rule.append(condition)
        held = condition.holds(rows)
        rows, poor = rows[held], poor[held]
    return rule


def prune(rule: Rule, rows: np.ndarray, poor: np.ndarray) -> Rule:
    """The shortest beginning of a rule that judges the rows kept aside best."""
    def value(length: int) -> float:
        held = covers(rule[:length], rows)
        return (poor[held].sum() - (~poor[held]).sum()) / max(1, held.sum())
    return rule[:max(range(1, len(rule) + 1), key=lambda n: (value(n), -n))] if rule else rule


def learn_rules(rows: np.ndarray, poor: np.ndarray) -> list[Rule]:
    """Rules that cover poor rows, in the order in which they were found.

    Learning ends with the first rule that is too rarely right or covers too few rows.
    """
    rules: list[Rule] = []
    aside = np.arange(len(rows)) % 3 == 0
    left = np.ones(len(rows), bool)
    while len(rules) < MAX_RULES and (left & poor).any():
        growing, testing = left & ~aside, left & aside
        rule = prune(grow(rows[growing], poor[growing]), rows[testing], poor[testing])
        held = covers(rule, rows) & left
        if not rule or held.sum() < MIN_COVERED or poor[held].mean() < MIN_PRECISION:
            break
        rules.append(rule)
        left &= ~held
    return rules


def verdict(rules: list[Rule]) -> Column:
    """Whether to keep a document: false for the first rule that holds, else true."""
    decision = None
    for rule in rules:
        condition = rule[0].column()
        for other in rule[1:]:
            condition &= other.column()
        decision = F.when(condition, False) if decision is None else decision.when(condition, False)
    return F.lit(True) if decision is None else decision.otherwise(True)


def labelled_sample(statistics: DataFrame, labels: DataFrame, sample: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and poor marks of at most `sample` labelled documents, by a hash of their ids."""
    marks = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled = checkpointed(statistics.join(marks, "doc_id").select("doc_id", *FEATURES, "quality"))
    # Each task sends the driver its first rows, so most are set aside by their hash before.
    rows = (labelled.where(near_sample(labelled.count(), sample))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).collect())
    table = np.array([[float(r[f]) for f in FEATURES] for r in rows]).reshape(len(rows), len(FEATURES))
    return table, np.array([r.quality == 0 for r in rows], bool)


def judge_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Statistics of each document, `base_failed` by fixed limits, and `kept`.

    Documents that pass the fixed limits are judged by rules learned from `labels`
    (`doc_id`, `quality` 0 or 1); without labels they are all kept.
    """
    statistics = checkpointed(document_statistics(docs))
    rules = learn_rules(*labelled_sample(statistics.where(~base_failed()), labels, sample))
    return statistics.withColumn("base_failed", base_failed()).withColumn(
        "kept", ~F.col("base_failed") & verdict(rules))


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def judge_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    judged = judge_quality(spark.read.parquet(table_path(data_dir, "documents")),
                           spark.read.parquet(table_path(data_dir, "labels")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")
