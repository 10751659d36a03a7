"""Incremental maintenance of stored tables: fact loads, upserts, new columns.

Tables here are catalog tables over Parquet folders, so a name can be
repointed to a rewritten location (Parquet has no in-place MERGE). A single
writer per table is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbox.operators import merges
from meterbox.operators.monthly import MonthlyTable, months_in
from meterbox.operators.quality import enforce_contract
from meterbox.operators.writers import table_exists
from meterbox.plans.landing import months_between
from meterbox.plans.warehouse import DEDUP_KEYS
from meterbox.schemas import FACT_CONTRACT, struct_of
from meterbox.session import checkpointed

FACT_KEY = "trip_id"


def file_months(first: str, last: str) -> Column:
    """Predicate on ``source_file``: the file's month lies in ``[first, last]``."""
    month = F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1)
    return month.isin(months_between(first, last))


def register_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Register the Parquet folder at ``path`` as catalog table ``name``."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")
    return spark.table(name)


def unique_table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def load_fact(spark: SparkSession, fact: DataFrame, path: str, full_refresh: bool = False) -> DataFrame:
    """Load the trip fact into the table at ``path`` and return the stored table.

    A full refresh (or a missing or empty target) writes everything; later
    runs append only trips picked up strictly after the target's latest
    pickup, one cutoff for both services. The rows to append are
    checkpointed before the write so the cutoff is read once, from the
    target as it was.
    """
    enforce_contract(fact, FACT_CONTRACT)
    schema = struct_of(FACT_CONTRACT)
    if full_refresh or not table_exists(spark, path):
        fact.write.mode("overwrite").parquet(path)
        return spark.read.schema(schema).parquet(path)
    target = spark.read.schema(schema).parquet(path)
    todo = checkpointed(merges.load_incremental(fact, target, "pickup_datetime"))
    todo.write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def fact_drift(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """What a stored trip fact lacks against a full rebuild, per service and pickup month.

    Trips match on the four columns that repeats are collapsed by, NULL equal to
    NULL. Months without drift are included, and NULL pickups form a month of their own.
    """
    others = [c for c in rebuilt.columns if c not in (*DEDUP_KEYS, FACT_KEY)]

    def side(fact: DataFrame, name: str) -> DataFrame:
        return fact.select(*(F.col(k).alias(f"{name}_{k}") for k in DEDUP_KEYS), F.struct(*others).alias(name))

    same = [F.col(f"old_{k}").eqNullSafe(F.col(f"new_{k}")) for k in DEDUP_KEYS]
    both = side(rebuilt, "new").join(side(stored, "old"), same, "full")
    is_new, is_old = F.col("new").isNotNull(), F.col("old").isNotNull()
    either = lambda key: F.coalesce(f"new_{key}", f"old_{key}")
    amount = lambda name: F.coalesce(F.sum(f"{name}.total_amount"), F.lit(0))
    return both.groupBy(
        either("service_type").alias("service_type"),
        F.trunc(either("pickup_datetime").cast("date"), "month").alias("pickup_month")).agg(
        F.count_if(is_new).alias("rebuilt_trips"), F.count_if(is_new & ~is_old).alias("missing_trips"),
        F.count_if(is_new & is_old & (F.col("new") != F.col("old"))).alias("outdated_trips"),
        (amount("new") - amount("old")).cast("decimal(38,3)").alias("revenue_gap")).where("rebuilt_trips > 0")


def fact_table(spark: SparkSession, path: str) -> MonthlyTable:
    """The trip fact stored by pickup month."""
    return MonthlyTable(spark, path, struct_of(FACT_CONTRACT), "pickup_datetime")


def upsert(table: MonthlyTable, batch: DataFrame, key: str | list[str] = FACT_KEY) -> DataFrame:
    """Merge ``batch`` into a stored table by key: replace matches, insert the rest.

    Rows that share a key must share their month. Only the batch's months are rewritten.
    """
    batch = checkpointed(batch)
    months = months_in(batch, table.ts)
    table.replace(merges.merge_upsert(batch, table.read(months), key), months)
    return table.read()


def append_with_new_columns(spark: SparkSession, batch: DataFrame, table: str) -> DataFrame:
    """Append ``batch`` by name after adding its new columns to ``table``."""
    merges.append_new_columns(spark, batch, table)
    spark.catalog.refreshTable(table)
    return spark.table(table)
