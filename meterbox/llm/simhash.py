"""Near-duplicate documents by the bits of their SimHash fingerprints.

Fingerprints are 64 bits taken by majority from the hashes of a text's word
shingles. Two that differ in at most `radius` bits agree in all but `radius` of
`radius` + 2 blocks of bits, so only fingerprints with two equal blocks are
compared. Within such a group the bits are stored as planes, one machine word
holding the same bit of 64 fingerprints. A fingerprint meets all planes at once:
differences are added up in carry-save counters, and a word is abandoned as soon
as all its 64 fingerprints are too far from all that are being compared.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterbox.llm.clusters import (
    Labels, connected_components, name_components, side_by_side, split_groups, whole_groups,
)
from meterbox.llm.expressions import whole_rows
from meterbox.session import checkpointed, table_path

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42
BLOCK_ROWS = 1024
GROUP_ROWS = 16384
QUERIES = 256
GROUP = ["key", "low", "high"]
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint_of(text: str, shingle: int) -> int:
    """Majority bits of the shingle hashes, as a signed 64-bit integer; 0 without words."""
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digest, joined = xxhash.xxh64_digest, b" ".join
    hashes = [digest(joined(s), HASH_SEED) for s in shingles]
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        part = np.frombuffer(b"".join(hashes[start:start + 65536]), np.uint8)
        counts += np.unpackbits(part.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column | str, shingle: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each whole text as a long; 0 for null texts and those without words."""
    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle) if t else 0 for t in texts], dtype="int64")

    return compute(text)


def beyond(counters: list[np.ndarray], over: np.ndarray, radius: int) -> np.ndarray:
    """Bits of the lanes whose counters exceed the radius or have overflowed."""
    larger, equal = over.copy(), np.full_like(over, FULL)
    for level in reversed(range(len(counters))):
        if radius >> level & 1:
            equal &= counters[level]
        else:
            larger |= equal & counters[level]
            equal &= ~counters[level]
    return larger


def links_within(values: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of fingerprints that differ in `radius` bits or fewer."""
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1)
    lanes = np.zeros((-(-len(values) // 64) * 64, 64), np.uint8)
    lanes[:len(values)] = bits
    planes = np.ascontiguousarray(np.packbits(lanes.T, axis=1, bitorder="little")).view("<u8")
    for first in range(0, len(values), QUERIES):
        flips = bits[first:first + QUERIES].astype(np.uint64) * FULL
        live = np.arange(first // 64, planes.shape[1])
        shape = (len(flips), len(live))
        counters = [np.zeros(shape, np.uint64) for _ in range(radius.bit_length())]
        over = np.zeros(shape, np.uint64)
        for bit in range(64):
            carry = planes[bit, live] ^ flips[:, bit, None]
            for counter in counters:
                carry_on = counter & carry
                counter ^= carry
                carry = carry_on
            over |= carry
            if bit % 8 == 7:
                far = beyond(counters, over, radius)
                near = (far != FULL).any(axis=0)
                if not near.all():
                    live, over, far = live[near], over[:, near], far[:, near]
                    counters = [c[:, near] for c in counters]
        close = np.unpackbits(np.ascontiguousarray(~far).view(np.uint8), axis=1, bitorder="little")
        rows, cols = np.nonzero(close)
        rows, cols = rows + first, live[cols // 64] * 64 + cols % 64
        kept = (cols < len(values)) & (cols > rows)
        yield rows[kept], cols[kept]


def link_groups(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Edges (`a`, `b`) that connect all distinct fingerprints within the radius.

    Each group gives a star for each set of fingerprints it connects, not all pairs.
    """
    blocks = radius + 2
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    parts = [F.shiftrightunsigned("node", low).bitwiseAND(F.lit((1 << high - low) - 1))
             for low, high in zip(edges, edges[1:])]
    keys = F.array(*(F.xxhash64(F.lit(i), F.lit(j), parts[i], parts[j])
                     for i, j in itertools.combinations(range(blocks), 2)))
    rows = fingerprints.select("node").distinct().select("node", F.explode(keys).alias("key"))

    def connect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in whole_groups(batches, GROUP, BLOCK_ROWS):
            values = np.unique(block["node"].to_numpy())
            labels = Labels(len(values))
            for rows, cols in links_within(values, radius):
                labels.link(rows, cols)
            linked = labels.of != np.arange(len(values))
            yield pd.DataFrame({"a": values[linked], "b": values[labels.of[linked]]})

    groups = split_groups(rows, "key", "node", GROUP_ROWS).select("node", *GROUP)
    return side_by_side(groups, GROUP).mapInPandas(connect, "a long, b long")


def grouped(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """`id`, `text_key`, `node`, `component` and `component_id` of each document."""
    members = checkpointed(docs.select(
        F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_key"),
        fingerprint("text", shingle).alias("node")))
    return name_components(members, connected_components(link_groups(members, radius)))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS,
                    radius: int = RADIUS) -> DataFrame:
    """`doc_id`, `text_key`, `fingerprint` and `component_id` of each document.

    Documents are linked where fingerprints differ in at most `radius` bits;
    `component_id` is the smallest `doc_id` that links reach. Documents without words
    have fingerprint 0 and are linked like others. `text_key` tells apart texts that
    share a `doc_id`. Repeated rows stay; null ids are never a `component_id` unless
    a component has no other.
    """
    return grouped(docs, shingle, radius).select(
        F.col("id").alias("doc_id"), "text_key",
        F.lpad(F.lower(F.hex("node")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS,
                         radius: int = RADIUS) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    The row with the smallest `doc_id` stays; of several such rows, one.
    """
    first = (grouped(docs, shingle, radius)
             .where(F.col("id").eqNullSafe(F.col("component_id"))).groupBy("component")
             .agg(F.min(F.struct("id", "text_key")).alias("kept"))
             .select(F.col("kept.id").alias("row_id"), F.col("kept.text_key").alias("row_key")))
    # Keys without nulls are joined by plain equality, whose partitioning the window can use.
    named = lambda rows: rows.withColumn("row_id", F.coalesce(F.col("row_id").cast("string"), F.lit("")))
    once = Window.partitionBy("row_id", "row_key").orderBy("row_id")
    return (named(whole_rows(docs)).join(named(first).distinct(), ["row_id", "row_key"])
            .withColumn("copy", F.row_number().over(once)).where("copy = 1").select("row.*"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return near_duplicates(docs).select("doc_id", "fingerprint", "component_id")
