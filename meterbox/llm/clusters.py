"""Groups of linked rows: components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbox.session import checkpointed

SALTS = 8


def join_hot(left: DataFrame, right: DataFrame, key: str, spread: str,
             how: str = "inner") -> DataFrame:
    """Inner or left join where one `key` may hold a large share of `left`.

    The left rows of a key are dealt over `SALTS` tasks by their `spread` column;
    `right`, which has few rows, is repeated for each of them.
    """
    salted = left.withColumn("salt", F.pmod(F.xxhash64(spread), F.lit(SALTS)))
    repeated = right.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"),
                                                             F.lit(SALTS - 1).cast("long"))))
    return salted.join(repeated, [key, "salt"], how).drop("salt")


def in_order(edges: DataFrame) -> DataFrame:
    """Edges as distinct pairs of a larger and a smaller node."""
    return (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .where(F.col("a") != F.col("b")).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """(`node`, `component`) for each node of the edges (`a`, `b`), which are longs.

    `component` is the smallest node that can be reached. Each pass links every
    larger neighbour of a node to the smallest one around it, and then every
    smaller neighbour, until each component is a star around its smallest node.
    The number of passes grows with the logarithm of the longest chain.
    """
    edges, before = checkpointed(in_order(edges)), None
    while True:
        size = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if size == before or not size[0]:
            break
        before = size
        around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = around.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("low"))
        upper = join_hot(edges, lowest.select("b", F.least("b", "low").alias("low")), "b", "a")
        upper = upper.select("a", F.col("low").alias("b")).distinct()
        below = upper.groupBy("a").agg(F.min("b").alias("low"))
        lower = join_hot(upper, below, "a", "b").where(F.col("b") != F.col("low"))
        edges = checkpointed(in_order(
            below.select("a", F.col("low").alias("b"))
            .union(lower.select(F.col("b").alias("a"), F.col("low").alias("b")))))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def name_components(members: DataFrame, components: DataFrame,
                    facts: DataFrame | None = None) -> DataFrame:
    """Add `component` and `component_id`, its smallest `id`, to rows of (`id`, `node`, ...).

    `component` is a node of its own for each component, while unlike rows that share an
    id may give several components the same `component_id`. Nodes outside `components` stand alone. A component whose ids are all null has
    a null `component_id`. `facts` may give more columns for each `node`.
    """
    smallest = members.groupBy("node").agg(F.min("id").alias("id"))
    placed = smallest.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    named = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    # Stored first, so that adaptive execution can split a hot node in the last join.
    by_node = placed.select("node", "component").join(named, "component")
    if facts is not None:
        by_node = by_node.join(facts, "node")
    return members.join(checkpointed(by_node), "node")


class Labels:
    """Components of the items of one block, merged from batches of linked pairs."""

    def __init__(self, size: int):
        self.of = np.arange(size)

    def link(self, rows: np.ndarray, cols: np.ndarray) -> None:
        a, b = self.of[rows], self.of[cols]
        parent = np.arange(len(self.of))
        while (apart := a != b).any():
            a, b = a[apart], b[apart]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while (up := parent[parent]).tolist() != parent.tolist():
                parent = up
            a, b = parent[a], parent[b]
        self.of = parent[self.of]


def whole_groups(batches, keys: list[str], rows: int):
    """Cut sorted pandas batches into blocks of whole groups, of `rows` rows or more."""
    import pandas as pd

    held, size = [], 0
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        size += len(batch)
        if size < 2 * rows:
            continue
        joined = pd.concat(held, ignore_index=True)
        values = joined[keys].to_numpy()
        starts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        done = 0
        for start in starts:
            if start - done >= rows:
                yield joined.iloc[done:start]
                done = start
        if len(starts) and done < starts[-1]:
            yield joined.iloc[done:starts[-1]]
            done = starts[-1]
        held, size = [joined.iloc[done:]], len(joined) - done
    if held and size:
        yield pd.concat(held, ignore_index=True)


def split_groups(rows: DataFrame, key: str, spread: str, chunk: int) -> DataFrame:
    """Drop rows that are alone under their `key` and split large groups.

    A group of more than `chunk` rows is cut into parts by hash, and each pair of
    parts (`low`, `high`) becomes a group of its own, so that all rows still meet.
    `part` tells which part a row belongs to.
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("size")).where("size > 1")
    parts = join_hot(rows, sizes.select(key, F.ceil(F.col("size") / chunk).alias("parts")),
                     key, spread)
    parts = parts.withColumn("part", F.pmod(F.xxhash64(spread, F.lit(1)), F.col("parts")))
    met = parts.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"),
                                                         F.col("parts") - 1)))
    return (met.withColumn("low", F.least("part", "other"))
            .withColumn("high", F.greatest("part", "other")).drop("parts", "other"))


def side_by_side(rows: DataFrame, group: list[str]) -> DataFrame:
    """Rows partitioned by group, the rows of each group next to each other."""
    return rows.repartition(*group).sortWithinPartitions(*group)
