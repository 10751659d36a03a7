"""Merges into stored tables: insert-only, earliest-file replay, incremental, upsert.

Parquet tables have no MERGE, so every merge is a join plan: an anti-join
against the target's keys and an append. Keys are compared with ``<=>`` so a
NULL key matches a NULL key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbox.operators.joins import after_latest


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def merge_insert_only(batch: DataFrame, target: DataFrame, key: str | list[str]) -> DataFrame:
    """Rows of ``batch`` whose key is absent from ``target``; existing rows never change.

    Duplicates inside the batch are all kept. The join is a shuffle anti-join
    on the key; adaptive execution splits a key that holds a large share of
    the rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    existing = target.select(*keys)
    return batch.join(existing, _null_safe_on(batch, existing, keys), "left_anti")


def keep_earliest_file(batch: DataFrame, key: str, order: str = "filename") -> DataFrame:
    """All rows from the earliest file (by ``order``) holding each key.

    This equals loading the files one at a time in that order with an
    insert-only merge, in one pass: a row survives exactly when no earlier
    file holds its key.
    """
    first = batch.groupBy(F.col(key).alias("__key")).agg(F.min(order).alias("__first"))
    same = batch[key].eqNullSafe(first["__key"]) & batch[order].eqNullSafe(first["__first"])
    return batch.join(first, same, "left_semi")


def insert_earliest(batch: DataFrame, target: DataFrame, key: str, order: str | Column = "filename",
                    mark: str | None = None) -> DataFrame:
    """Rows of ``batch`` from the earliest file (by ``order``) holding their key, if ``target`` lacks it.

    This equals :func:`keep_earliest_file` before :func:`merge_insert_only` for keys that are
    never NULL, such as digests. Which rows to insert is settled on keys alone, so whole rows
    cross the network once. With ``mark``, all rows are kept and a column of that name tells
    which ones to insert.
    """
    order = F.col(order) if isinstance(order, str) else order
    keys = batch.select(key, order.alias("__order"), F.lit(False).alias("__stored")).unionByName(
        target.select(key, F.lit(True).alias("__stored")), allowMissingColumns=True)
    new = keys.groupBy(F.col(key).alias("__key")).agg(
        F.min("__order").alias("__first"), F.max("__stored").alias("__stored")).where(~F.col("__stored"))
    # An equality would also spread the rows by file, apart from their keys.
    earliest = F.coalesce(order <= F.col("__first"), F.col("__first").isNull())
    first = (F.col(key) == F.col("__key")) & earliest
    if mark is None:
        return batch.join(new, first, "left_semi")
    return batch.join(new, first, "left").select(*batch.columns, F.col("__key").isNotNull().alias(mark))


def load_incremental(df: DataFrame, target: DataFrame | None, ts: str) -> DataFrame:
    """Rows to append: everything on a first load, else rows later than the target's latest.

    The cutoff is strict and shared by all rows; NULL times never pass once
    the target holds a time. A missing or empty target is a first load.
    """
    if target is None:
        return df
    return after_latest(df, target, ts)


def merge_upsert(batch: DataFrame, target: DataFrame, key: str | list[str]) -> DataFrame:
    """Every batch row plus every target row whose key is not in the batch."""
    keys = [key] if isinstance(key, str) else list(key)
    incoming = batch.select(*keys)
    kept = target.join(incoming, _null_safe_on(target, incoming, keys), "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def append_new_columns(spark: SparkSession, batch: DataFrame, table: str) -> None:
    """Add batch columns the stored table lacks, then append the batch by name.

    Older rows read NULL in the new columns. Columns are matched by name
    whatever its case, so the batch's column order does not matter.
    """
    current = spark.table(table)
    have = {c.lower() for c in current.columns}
    new = [f for f in batch.schema.fields if f.name.lower() not in have]
    if new:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
    given = {c.lower(): c for c in batch.columns}
    aligned = batch.select(*[
        F.col(given[f.name.lower()]) if f.name.lower() in given else F.lit(None).cast(f.dataType).alias(f.name)
        for f in spark.table(table).schema])
    aligned.write.insertInto(table)
