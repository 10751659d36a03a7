"""Projections and filters over DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conform(df: DataFrame, spec: list[tuple[str | Column, str, str]]) -> DataFrame:
    """Cast and rename to canonical columns in one select, dropping the rest.

    ``spec`` holds (source column or expression, target name, DDL type) triples.
    """
    out = []
    for source, target, dtype in spec:
        column = F.col(source) if isinstance(source, str) else source
        out.append(column.cast(dtype).alias(target))
    return df.select(*out)


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name."""
    return df.toDF(*[c.lower() for c in df.columns])


def drop_null_keys(df: DataFrame, column: str) -> DataFrame:
    """Remove rows whose key column is NULL."""
    return df.filter(F.col(column).isNotNull())


def sample_period(df: DataFrame, ts: str, start=None, end=None) -> DataFrame:
    """Optional half-open window ``[start, end)`` on a timestamp column."""
    if start is not None:
        df = df.filter(F.col(ts) >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        df = df.filter(F.col(ts) < F.lit(end).cast("timestamp_ntz"))
    return df


def between_timestamps(df: DataFrame, ts: str, lo, hi) -> DataFrame:
    """Closed range ``lo <= ts <= hi``."""
    return df.filter(F.col(ts).between(F.lit(lo).cast("timestamp_ntz"),
                                       F.lit(hi).cast("timestamp_ntz")))


def on_dates(df: DataFrame, ts_or_date: str, first, last=None, is_date: bool = False) -> DataFrame:
    """Rows on one calendar day or a closed range of whole days.

    Pass a stored date (partition) column with ``is_date=True`` so the filter
    prunes partitions instead of scanning every file.
    """
    day = F.col(ts_or_date) if is_date else F.col(ts_or_date).cast("date")
    last = first if last is None else last
    return df.filter(day.between(F.lit(first).cast("date"), F.lit(last).cast("date")))


def like(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """SQL LIKE match, where '_' is one character and '%' any run."""
    return df.filter(F.col(column).like(pattern))


def where(df: DataFrame, *predicates: Column) -> DataFrame:
    """Rows meeting every predicate (comparisons joined by AND)."""
    out = df
    for predicate in predicates:
        out = out.filter(predicate)
    return out


def preview(df: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` rows; ``n=0`` gives an empty frame that still carries the schema."""
    return df.limit(n)
