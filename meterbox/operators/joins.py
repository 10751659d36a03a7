"""Joins, with broadcasts only behind a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups at or below this many rows are shipped to every task instead of
# shuffling the fact side. Zone and payment lookups hold hundreds of rows.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                       materialize: bool = False) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The bound is checked with a bounded probe (it stops reading after
    ``max_rows + 1`` rows). Larger inputs are returned unchanged and Spark
    plans a shuffle join, which adaptive execution may still turn into a
    broadcast once real sizes are known.

    With ``materialize`` the probed rows themselves are kept (a small local
    relation), so an expensive small result — an aggregate over all input
    rows — is computed once instead of once for the probe and again for the
    join.
    """
    if materialize:
        rows = df.limit(max_rows + 1).collect()
        if len(rows) > max_rows:
            return df
        return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def inner_lookup(fact: DataFrame, dim: DataFrame, on, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Inner equi-join of a fact to a lookup; unmatched fact rows vanish."""
    return fact.join(broadcast_if_small(dim, max_rows), on, "inner")


def left_roles(fact: DataFrame, dim: DataFrame, dim_key: str,
               roles: dict[str, dict[str, str]], max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join one lookup once per role with a left join, keeping every fact row.

    ``roles`` maps a fact key column to ``{lookup column: output name}``.
    """
    small = broadcast_if_small(dim, max_rows)
    out = fact
    for fact_key, picks in roles.items():
        side = small.select(F.col(dim_key).alias(f"__key_{fact_key}"),
                            *[F.col(src).alias(dst) for src, dst in picks.items()])
        out = out.join(side, out[fact_key] == side[f"__key_{fact_key}"], "left").drop(
            f"__key_{fact_key}")
    return out


def lookup_with_default(fact: DataFrame, dim: DataFrame, key: str, dim_key: str,
                        label: str, out_label: str, null_key, default_label,
                        max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Left join on a key whose NULL reads ``null_key``; unmatched labels read ``default_label``."""
    small = broadcast_if_small(dim.select(F.col(dim_key).alias("__k"), F.col(label).alias("__label")),
                               max_rows)
    keyed = fact.withColumn(key, F.coalesce(F.col(key), F.lit(null_key).cast(fact.schema[key].dataType)))
    return (keyed.join(small, keyed[key] == small["__k"], "left")
            .withColumn(out_label, F.coalesce(F.col("__label"), F.lit(default_label)))
            .drop("__k", "__label"))


def semi_join(fact: DataFrame, keys: DataFrame, on) -> DataFrame:
    """Rows of ``fact`` with a match in ``keys`` (an IN subquery)."""
    return fact.join(keys, on, "left_semi")


def after_latest(df: DataFrame, other: DataFrame, ts: str, other_ts: str | None = None,
                 everything_if_empty: bool = True) -> DataFrame:
    """Rows strictly later than the latest ``ts`` of ``other``.

    The maximum is an uncorrelated scalar subquery, so the comparison stays
    one distributed plan. When ``other`` has no rows, every row passes if
    ``everything_if_empty`` (a first load), else none does. When it has rows
    but no non-NULL time, none passes.
    """
    latest = other.agg(F.max(other_ts or ts)).scalar()
    passes = F.col(ts) > latest
    if everything_if_empty:
        passes = (other.agg(F.count(F.lit(1))).scalar() == 0) | passes
    return df.filter(passes)


def inner_roles(fact: DataFrame, dim: DataFrame, dim_key: str,
                roles: dict[str, dict[str, str]], max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join one lookup once per role with inner joins; a fact row unmatched in any role vanishes."""
    small = broadcast_if_small(dim, max_rows)
    out = fact
    for fact_key, picks in roles.items():
        side = small.select(F.col(dim_key).alias(f"__key_{fact_key}"),
                            *[F.col(src).alias(dst) for src, dst in picks.items()])
        out = out.join(side, out[fact_key] == side[f"__key_{fact_key}"], "inner").drop(
            f"__key_{fact_key}")
    return out
