"""Near-duplicate vectors by cross-polytope hashing.

A vector is turned by fast Hadamard rotations with random signs; of some axes, the one
it then lies closest to, and on which side, is its hash. A few hashes make a bucket of
a table. A vector is a member of its own bucket in each table and also visits the
buckets next in line, where one hash takes the second closest axis. Vectors that
meet where at least one is a member are compared by their exact cosine.

The number of buckets grows with the rows, so that a bucket holds about as many of them
at every size. Finer buckets part more of the near vectors; more tables make up for it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbox.llm.clusters import (
    Labels, connected_components, name_components, side_by_side, split_groups, whole_groups,
)
from meterbox.session import checkpointed, table_path

MIN_COSINE = 0.9
RECALL = 0.98
ROTATIONS = 3
SEED = 7
BUCKET_MEMBERS = 256
TRIAL_PAIRS = 4096
BLOCK_ROWS = 1024
GROUP_ROWS = 4096
TILE = 512
GROUP = ["key", "low", "high"]


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Hadamard transforms of the rows, each after changing signs."""
    size = vectors.shape[1]
    for flips in signs:
        vectors = vectors * flips
        half = 1
        while half < size:
            pairs = vectors.reshape(len(vectors), -1, 2, half)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]],
                               axis=2).reshape(len(vectors), size)
            half *= 2
    return vectors


class Hashing(NamedTuple):
    """Each of the `tables` takes `hashes` hashes, which choose among `axes` axes."""
    tables: int
    hashes: int
    axes: int

    @property
    def probes(self) -> int:
        """Buckets of a vector in each table: its own, then one for each hash changed."""
        return 1 + self.hashes


def padded_size(length: int) -> int:
    """The power of two, 2 or more, that rotations of vectors of this length need."""
    return 1 << max(1, (length - 1).bit_length())


def buckets(vectors: np.ndarray, hashing: Hashing) -> np.ndarray:
    """Bucket numbers, `probes` for each table, of rows of unit length."""
    size = padded_size(vectors.shape[1])
    padded = np.zeros((len(vectors), size))
    padded[:, :vectors.shape[1]] = vectors
    random = np.random.default_rng(SEED)
    found = []
    for _ in range(hashing.tables):
        first, second = [], []
        for _ in range(hashing.hashes):
            turned = rotate(padded, random.choice([-1.0, 1.0], (ROTATIONS, size)))[:, :hashing.axes]
            order = np.argpartition(-abs(turned), 1, axis=1)[:, :2]
            values = np.take_along_axis(turned, order, axis=1)
            ahead = np.argmax(abs(values), axis=1)[:, None]
            for axes, take in ((first, ahead), (second, 1 - ahead)):
                side = np.take_along_axis(values, take, axis=1)[:, 0] < 0
                axes.append(np.take_along_axis(order, take, axis=1)[:, 0] * 2 + side)
        for changed in range(-1, hashing.hashes):
            bucket = np.zeros(len(vectors), np.int64)
            for i in range(hashing.hashes):
                bucket = bucket * 2 * hashing.axes + (second[i] if i == changed else first[i])
            found.append(bucket)
    return np.stack(found, axis=1)


def share_that_meets(length: int, min_cosine: float, hashing: Hashing) -> float:
    """Share of random pairs at exactly `min_cosine` that meet in a table, by trial."""
    random = np.random.default_rng(SEED)
    a, b = random.normal(size=(2, TRIAL_PAIRS, max(2, length)))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    near = min_cosine * a + math.sqrt(max(0.0, 1 - min_cosine ** 2)) * b
    a, b = (buckets(x, hashing).reshape(TRIAL_PAIRS, hashing.tables, -1) for x in (a, near))
    return ((a[:, :, :1] == b).any(axis=2) | (b[:, :, :1] == a).any(axis=2)).mean()


def choose_hashing(rows: int, length: int, min_cosine: float, tables: int | None = None) -> Hashing:
    """Hashes for about `BUCKET_MEMBERS` rows a bucket, and tables for a recall of `RECALL`."""
    bits = max(2, math.ceil(math.log2(max(1, rows) / BUCKET_MEMBERS)))
    hashes = math.ceil(bits / math.log2(2 * padded_size(length)))
    hashing = Hashing(4, hashes, 1 << max(1, math.ceil(bits / hashes) - 1))
    if tables is None:
        meets = min(max(share_that_meets(length, min_cosine, hashing), 1 / TRIAL_PAIRS), 1 - 1 / TRIAL_PAIRS)
        tables = math.ceil(math.log(1 - RECALL) / math.log(1 - meets))
    return hashing._replace(tables=tables)


def unit_rows(values: pd.Series) -> np.ndarray:
    """Rows of unit length in double precision; shorter vectors are filled up with zeros."""
    rows = np.zeros((len(values), max(map(len, values), default=1)))
    for i, value in enumerate(values):
        rows[i, :len(value)] = value
    rows /= abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def hash_vectors(vector: Column | str, hashing: Hashing) -> Column:
    """The buckets of each vector, `probes` for each table."""
    @F.pandas_udf("array<long>")
    def compute(values: pd.Series) -> pd.Series:
        result = pd.Series([None] * len(values), dtype=object)
        for _, same in values.groupby(values.map(len)):
            for at, found in zip(same.index, buckets(unit_rows(same), hashing)):
                result[at] = found
        return result

    return compute.asNondeterministic()(vector)


def met_before(keys: np.ndarray, a: np.ndarray, b: np.ndarray, table: np.ndarray,
               own: np.ndarray, probes: int) -> np.ndarray:
    """Whether pairs already met in an earlier table, or in a lower bucket of this one."""
    before = np.zeros(len(a), bool)
    for t in range(keys.shape[1] // probes):
        at = slice(t * probes, (t + 1) * probes)
        for x, y in ((a, b), (b, a)):
            home = keys[x, t * probes]
            visited = (keys[y, at] == home[:, None]).any(axis=1)
            before |= visited & ((t < table) | (t == table) & (home < own))
    return before


def compare_groups(groups: DataFrame, min_cosine: float, probes: int) -> DataFrame:
    """For each vector of a group the `weight` of its links found there, and a connected `mate`."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in whole_groups(batches, GROUP, BLOCK_ROWS):
            nodes, at = np.unique(block["node"].to_numpy(), return_inverse=True)
            vectors, keys = unit_rows(block["vector"]), np.stack(block["keys"].to_list())
            group = block.groupby(GROUP, sort=False).ngroup().to_numpy()
            part, low, high, table, member, own = (
                block[c].to_numpy() for c in ("part", "low", "high", "table", "member", "bucket"))
            weight, labels = np.zeros(len(nodes), np.int64), Labels(len(nodes))
            copies_of = np.empty(len(nodes), np.int64)
            copies_of[at] = block["copies"].to_numpy()
            for start in range(0, len(block), TILE):
                a, b = np.nonzero(vectors[start:start + TILE] @ vectors[start:].T >= min_cosine)
                a, b = a + start, b + start
                # Halves of a split group are compared with each other here, and with themselves once.
                fresh = ((a < b) & (group[a] == group[b]) & (member[a] | member[b])
                         & ((low[a] == high[a]) | (part[a] != part[b])))
                a, b = a[fresh], b[fresh]
                new = ~met_before(keys, a, b, table[a], own[a], probes)
                a, b = at[a[new]], at[b[new]]
                np.add.at(weight, a, copies_of[b])
                np.add.at(weight, b, copies_of[a])
                labels.link(a, b)
            linked = weight > 0
            yield pd.DataFrame({"node": nodes[linked], "mate": nodes[labels.of[linked]],
                                "weight": weight[linked]})

    return side_by_side(groups, GROUP).mapInPandas(compare, "node long, mate long, weight long")


def near_vectors(rows: DataFrame, min_cosine: float = MIN_COSINE,
                 tables: int | None = None) -> DataFrame:
    """`vec_id`, `n_links`, `component_id` and `kept` for each row (`vec_id`, `embedding`).

    Vectors are linked where their cosine is `min_cosine` or more; `n_links` counts the
    other rows linked directly. `component_id` is the smallest `vec_id` that links reach
    and `kept` marks the rows that have it. Null and zero vectors, and those holding null
    or infinite values or NaN, link with nothing and stand alone. Repeated rows are
    copies linked with each other. More `tables` find more of the links; by default there
    are enough for `RECALL` of those at exactly `min_cosine`, and nearly all closer ones.
    """
    number = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(number & F.exists("embedding", lambda x: x != 0), F.lit(False))
    members = rows.select(F.col("vec_id").alias("id"), usable.alias("usable"),
                          F.xxhash64("embedding").alias("node"), F.col("embedding").alias("vector"))
    distinct = members.where("usable").groupBy("node", "vector").agg(F.count("*").alias("copies"))
    count, length = rows.agg(F.count("*"), F.max(F.size("embedding"))).first()
    hashing = choose_hashing(count, max(1, length or 0), min_cosine, tables)
    hashed = checkpointed(distinct.withColumn("keys", hash_vectors("vector", hashing)))

    met = hashed.select("node", F.size("vector").alias("size"), F.posexplode("keys").alias("slot", "bucket"))
    table = F.floor(F.col("slot") / hashing.probes).cast("long")
    met = met.select("node", "bucket", table.alias("table"), (F.col("slot") % hashing.probes == 0).alias("member"),
                     F.xxhash64("size", table, "bucket").alias("key"))
    groups = split_groups(met, "key", "node", GROUP_ROWS).join(hashed, "node")
    found = checkpointed(compare_groups(groups, min_cosine, hashing.probes))

    links = found.groupBy("node").agg(F.sum("weight").alias("others"))
    counted = hashed.select("node", "copies").join(links, "node", "left").select(
        "node", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("mate").alias("b")))
    joined = name_components(members.where("usable").select("id", "node"), components, counted)
    alone = members.where("not usable").select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return joined.select("id", "n_links", "component_id").union(alone).select(
        F.col("id").alias("vec_id"), "n_links", "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings, whatever their labels."""
    return near_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
