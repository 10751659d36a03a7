"""Aggregations and ordered picks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterbox.session import checkpointed

def order_codes(df: DataFrame, column: str) -> DataFrame:
    """An order-preserving integer code for every distinct non-NULL value of ``column``.

    The distinct values are range-partitioned and sorted; an id assigned
    after the sort grows with the sort order across partitions, so
    ``code(a) < code(b)`` exactly when ``a < b``. The codes are stored once, so
    every use sees the same ones. Output: (value, code).
    """
    values = df.select(F.col(column).alias("value")).filter(F.col("value").isNotNull()).distinct()
    return checkpointed(values.orderBy("value").select(
        "value", F.monotonically_increasing_id().alias("code")))


def collapse_duplicates(df: DataFrame, keys: list[str], columns: list[str],
                        encode_strings: bool = True,
                        dictionaries: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row per key, each other column the minimum of its non-NULL values.

    Minimums are taken column by column, so a result row may blend values of
    different input rows. MIN combines partially on the map side, so a key
    shared by many rows never gathers them in one task.

    MIN over a string needs a sort-based aggregate. With ``encode_strings``
    string columns are replaced by order-preserving integer codes, so the
    whole aggregate stays hash-based, and decoded afterwards. The codes come
    from the distinct values (or the candidate values given in
    ``dictionaries``), stored once and joined both ways. Callers that never
    read the string results pass ``encode_strings=False``; Catalyst then prunes
    those minimums entirely.
    """
    from meterbox.operators.joins import broadcast_if_small
    strings = ([c for c in columns if isinstance(df.schema[c].dataType, T.StringType)]
               if encode_strings else [])
    given = dictionaries or {}
    joined: dict[str, DataFrame] = {}
    for c in strings:
        source, name = (df, c) if c not in given else (given[c], given[c].columns[0])
        joined[c] = broadcast_if_small(order_codes(source, name))
    encoded = df
    for c, codes in joined.items():
        lookup = codes.select(F.col("value").alias(f"__v_{c}"), F.col("code").alias(f"__c_{c}"))
        encoded = (encoded.join(lookup, encoded[c] == lookup[f"__v_{c}"], "left")
                   .drop(c, f"__v_{c}").withColumnRenamed(f"__c_{c}", c))
    grouped = encoded.groupBy(*keys).agg(*[F.min(c).alias(c) for c in columns])
    for c, codes in joined.items():
        lookup = codes.select(F.col("code").alias(f"__c_{c}"), F.col("value").alias(f"__v_{c}"))
        grouped = (grouped.join(lookup, grouped[c] == lookup[f"__c_{c}"], "left")
                   .drop(c, f"__c_{c}").withColumnRenamed(f"__v_{c}", c))
    return grouped.select(*keys, *columns)


def top_k(df: DataFrame, order: list[Column], k: int = 1) -> DataFrame:
    """The first ``k`` rows by ``order``; callers add tie-breakers to make it deterministic."""
    return df.orderBy(*order).limit(k)


def count_rows(df: DataFrame, name: str = "rows") -> DataFrame:
    """Global row count as a one-row frame."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_distinct(df: DataFrame, column: str, name: str) -> DataFrame:
    """Exact number of distinct non-NULL values."""
    return df.agg(F.count_distinct(column).alias(name))


def exact_mean(c: str) -> Column:
    """Mean of non-NULL values as a double: the exact sum divided by the count."""
    return F.try_divide(F.sum(c).cast("double"), F.count(c))
