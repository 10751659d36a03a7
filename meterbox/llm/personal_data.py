"""Find and mask personal data in texts.

E-mail addresses, IP addresses, payment cards and international phone numbers follow
fixed rules. Looser generators propose further spans, which may overlap: secrets,
account numbers, national phone numbers and masked addresses. Boosted trees score
each by its format and the words before it, and a threshold for each kind, set on
examples kept aside, decides which are taken.
"""

from __future__ import annotations

import functools
import random
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbox.llm.boosting import BoostedTrees
from meterbox.session import table_path

RULED = ("email", "ip", "card", "phone")
LEARNED = ("secret", "account", "national_phone", "masked_email")
KINDS = (*RULED, *LEARNED)
SPANS = "array<struct<kind:string,start:int,end:int>>"
MIN_PRECISION = 0.98
CONTEXT = 32

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number is tried from its first digit only, which keeps long runs of digits linear.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

GENERATORS = {
    "secret": re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{12,}+"),
    "account": re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{2,4}){3,8}(?![A-Za-z0-9])"),
    "national_phone": re.compile(r"(?<![0-9A-Za-z+.-])\(?[0-9][0-9 ()/.-]{5,}[0-9](?![0-9A-Za-z])"),
    "masked_email": re.compile(
        r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64}+ ?[\[(]? ?at ?[\])]? ?[A-Za-z0-9-]{1,64}+"
        r"(?: ?[\[(]? ?dot ?[\])]? ?[A-Za-z0-9-]{2,64}+)+"),
}
CUES = [re.compile(p, re.I) for p in (
    r"token|secret|passw|pwd|api.?key|credential|auth", r"iban|account|konto|compte|cuenta",
    r"phone|tel|call|mobile|fax|number is", r"mail|contact|write to|reach",
    r"commit|version|build|isbn|order|invoice|date|ref|file|page|year")]


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def ruled_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of all spans that the fixed rules find."""
    found = []
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            found.append((start, 0, done))
        at = text.find("@", max(at + 1, done))
    for match in ADDRESS.finditer(text):
        parts = (part.lstrip("0") for part in match[0].split("."))
        if all(len(part) < 3 or len(part) == 3 and part <= "255" for part in parts):
            found.append((match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "") if len(match[0]) < 40 else ""
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((match.start(), 2, match.end()))
    if "+" in text:
        for match in PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, match[0])) <= 15:
                found.append((match.start(), 3, match.end()))
    return found


def candidates(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of all spans that the generators propose."""
    return [(m.start(), KINDS.index(kind), m.end()) for kind, pattern in GENERATORS.items()
            if kind != "masked_email" or "dot" in text for m in pattern.finditer(text)]


def features(text: str, start: int, kind: int, end: int) -> list[float]:
    """Format of a proposed span and what stands before it."""
    span, before = text[start:end], text[max(0, start - CONTEXT):start]
    digits, letters = sum(map(str.isdigit, span)), sum(map(str.isalpha, span))
    compact = "".join(filter(str.isalnum, span))
    account = kind == KINDS.index("account") and len(compact) < 40 and compact.isascii() and int(
        "".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1
    return [kind, len(span), digits, digits / len(span), sum(map(str.isupper, span)) / (letters + 1),
            len(set(compact)) / (len(compact) + 1), len(re.findall(r"[0-9]+", span)), account,
            set(compact.lower()) <= set("0123456789abcdef"), before[-1:] in ("'", '"'),
            bool(re.search(r"[=:]\s*['\"]?$", before)), span.count("-") + span.count("/"), span[0] == "0",
            *(bool(cue.search(before)) for cue in CUES)]


def examples(count: int, seed: int = 11) -> list[tuple[str, str, str, int]]:
    """Invented training lines: kind, text before the span, the span, and whether it is personal."""
    pick = random.Random(seed)
    digits = lambda n: "".join(pick.choices("0123456789", k=n))
    token = lambda n: "".join(pick.choices("0123456789abcdef" if pick.random() < 0.5 else
                                           "ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnpqrstuvwxyz0123456789", k=n - 1)) + digits(1)
    word = lambda: "".join(pick.choices("aeinorstlu", k=pick.randint(3, 9)))
    quote = lambda: pick.choice(["", '"', "'"])

    def account(valid: bool) -> str:
        body = digits(18)
        check = 98 - int(body + "131400") % 97
        return f"DE{(check if valid else (check + pick.randint(1, 90)) % 97 + 1):02d}{body}"

    makers = [
        ("secret", 1, lambda: (pick.choice(["token", "password", "api_key", "secret", "auth"]) + pick.choice([" = ", "=", ": "]) + quote(), token(pick.randint(16, 64)))),
        ("secret", 0, lambda: (pick.choice(["commit ", "build ", "file ", "see ", word() + " "]), token(pick.choice([12, 32, 40])))),
        ("secret", 0, lambda: (word() + " ", f"{word()}-{word()}-{digits(pick.randint(1, 8))}")),
        ("secret", 0, lambda: (word() + " ", digits(pick.randint(12, 24)))),
        ("account", 1, lambda: (pick.choice(["IBAN ", "account ", word() + " "]), account(True))),
        ("account", 0, lambda: (pick.choice(["part ", "account ", word() + " "]), account(False))),
        ("national_phone", 1, lambda: (pick.choice(["phone ", "call ", "tel. ", "mobile: "]), pick.choice([f"({digits(3)}) {digits(3)}-{digits(4)}", f"0{digits(3)} {digits(7)}", f"{digits(3)}-{digits(3)}-{digits(4)}"]))),
        ("national_phone", 0, lambda: (pick.choice(["date ", "order ", "isbn ", word() + " "]), pick.choice([f"20{digits(2)}-0{pick.randint(1, 9)}-1{digits(1)}", digits(pick.randint(7, 20)), f"{digits(3)}-{digits(1)}-{digits(5)}-{digits(3)}", f"{digits(1)}.{digits(3)}.{digits(3)}.{digits(2)}", f"19{digits(2)}-20{digits(2)}"]))),
        ("masked_email", 1, lambda: (pick.choice(["mail ", "contact ", word() + " "]), f"{word()}{digits(2)} (at) {word()} (dot) com")),
        ("masked_email", 0, lambda: (word() + " ", f"look at the dot {word()}")),
    ]
    return [(kind, f"{word()} {word()} {before}", span, label)
            for _ in range(count) for kind, label, make in makers for before, span in [make()]]


@dataclass
class SpanModel:
    """Trees that score proposed spans, and the least score for each kind."""

    trees: BoostedTrees
    thresholds: np.ndarray

    def select(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        """All spans of each text: those of the fixed rules, and proposed ones beside them."""
        result = [ruled_spans(text) for text in texts]
        proposed = [(i, *span) for i, text in enumerate(texts) for span in candidates(text)]
        if proposed:
            scores = self.trees.predict(np.array([features(texts[i], *span) for i, *span in proposed], float))
            by_score = sorted(zip(-scores, proposed))
            taken: dict[int, list[tuple[int, int, int]]] = {}
            for score, (i, start, kind, end) in by_score:
                if -score < self.thresholds[kind]:
                    continue
                spans = taken.setdefault(i, list(result[i]))
                if all(end <= s or e <= start for s, _, e in spans):
                    spans.append((start, kind, end))
            for i, spans in taken.items():
                result[i] = spans
        return [sorted(spans) for spans in result]


@functools.cache
def train_span_model(rounds: int = 300, min_precision: float = MIN_PRECISION) -> SpanModel:
    """Fit the trees to `rounds` sets of invented examples and set thresholds on a third of them.

    A kind's threshold is the lowest at which `min_precision` of the spans taken are
    personal; a kind that never gets there is not taken at all.
    """
    made = examples(rounds)
    rows = np.array([features(before + span + " end", len(before), KINDS.index(kind), len(before + span))
                     for kind, before, span, _ in made], float)
    labels, aside = np.array([m[3] for m in made]), np.arange(len(made)) // 10 % 3 == 0
    trees = BoostedTrees().fit(rows[~aside], labels[~aside])
    scores, thresholds = trees.predict(rows[aside]), np.full(len(KINDS), 2.0)
    for kind in map(KINDS.index, LEARNED):
        own = rows[aside][:, 0] == kind
        order = np.argsort(-scores[own])
        precise = np.cumsum(labels[aside][own][order]) / np.arange(1, own.sum() + 1) >= min_precision
        if precise.any():
            thresholds[kind] = max(0.5, scores[own][order][np.flatnonzero(precise)[-1]])
    return SpanModel(trees, thresholds)


def find_spans(text: Column | str, model: SpanModel | None = None) -> Column:
    """Spans (`kind`, `start`, `end`) of personal data in each whole text, by start and kind.

    Positions count code points and `end` is exclusive. Null and empty texts have none.
    """
    model = model or train_span_model()

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in spans]
                          for spans in model.select([t or "" for t in texts])], dtype=object)

    return find.asNondeterministic()(text)


def mask(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans share one mark."""
    parts, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def mask_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """All documents and columns, with personal data in `text` masked; null texts stay null."""
    model = model or train_span_model()

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        spans = model.select([t or "" for t in texts])
        return pd.Series([t and mask(t, s) for t, s in zip(texts, spans)], dtype=object)

    return docs.withColumn("text", masked("text"))


def find_personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document, with counts by kind."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = docs.select("doc_id", find_spans("text").alias("found"))
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    ruled = F.filter("found", lambda s: s.kind.isin(*RULED))
    number = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long")
    return found.select(
        "doc_id",
        *(number(kind).alias(f"n_{kind}") for kind in RULED),
        F.sha2(listed(ruled).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))
