"""Parquet tables whose months are replaced one by one.

A write adds the rows of its months as a new version, in folders of their own, and then
names that version in the table's log. A month's rows are those of the version named last.
So readers see a month as it was or as it is now, a failed write changes nothing, and months
that a write doesn't concern aren't written. One writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterbox.functions.expressions import period_label
from meterbox.operators.writers import by_partition_value, ensure_table
from meterbox.schemas import struct_of

MONTH, VERSION = "stored_month", "stored_version"
NO_MONTH = "none"


def month_of(ts: str | Column) -> Column:
    """The label of a time's month; rows without a time have a month of their own."""
    return F.coalesce(period_label(ts, "yyyy_MM"), F.lit(NO_MONTH))


def months_in(rows: DataFrame, ts: str) -> list[str]:
    """Labels of the months that rows fall in. There are few, however many the rows."""
    firsts = rows.select(F.trunc(ts, "month").alias("first")).distinct()
    return sorted(r[0] for r in firsts.select(month_of("first")).collect())


class MonthlyTable:
    """A stored table of the given schema; ``ts`` is the column that names a row's month."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, ts: str):
        self.spark, self.path, self.schema, self.ts = spark, path, schema, ts
        self.stored = T.StructType([*schema.fields, *struct_of([(MONTH, "string"), (VERSION, "string")]).fields])

    def versions(self) -> dict[str, str]:
        """The present version of each month."""
        log = ensure_table(self.spark, f"{self.path}/log", struct_of(
            [(MONTH, "string"), (VERSION, "string"), ("turn", "bigint")]))
        self.turn = (log.agg(F.max("turn")).first()[0] or 0) + 1
        return {r[0]: r[1] for r in log.groupBy(MONTH).agg(F.max_by(VERSION, "turn")).collect()}

    def read(self, months: list[str] | None = None) -> DataFrame:
        """All rows, or those of some months; other months and versions aren't opened."""
        wanted = [(F.col(MONTH) == month) & (F.col(VERSION) == version)
                  for month, version in self.versions().items() if months is None or month in months]
        rows = ensure_table(self.spark, f"{self.path}/rows", self.stored)
        return rows.where(reduce(lambda a, b: a | b, wanted, F.lit(False))).select(*self.schema.fieldNames())

    def replace(self, rows: DataFrame, months: list[str]) -> None:
        """Make ``rows`` the whole content of ``months``; they must not hold rows of others."""
        self.versions()
        version = f"v{uuid.uuid4().hex[:12]}"
        ensure_table(self.spark, f"{self.path}/rows", self.stored)
        added = rows.select(*self.schema.fieldNames(), month_of(self.ts).alias(MONTH), F.lit(version).alias(VERSION))
        (by_partition_value(added, MONTH).write.mode("append")
         .partitionBy(MONTH, VERSION).parquet(f"{self.path}/rows"))
        self.spark.createDataFrame([(month, version, self.turn) for month in months],
                                   f"{MONTH} string, {VERSION} string, turn bigint").coalesce(1).write.mode(
            "append").parquet(f"{self.path}/log")
