"""Data-quality checks as Spark jobs.

Row-level checks return violations (an empty result is a pass). The report
functions count failures for many checks with one aggregate per table, so a
table is scanned once however many not-null checks it carries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


class ContractError(ValueError):
    """A frame's columns or types differ from its declared contract."""


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with their counts."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def check_accepted(df: DataFrame, column: str, values: list) -> DataFrame:
    """Distinct non-NULL values outside ``values``, with the rows holding each."""
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(values))
            .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences")))


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Distinct non-NULL child keys with no parent row, with the rows holding each.

    The child is pre-aggregated to one row per key before the anti-join, so
    the join moves distinct keys, not trip rows.
    """
    keys = (child.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences")))
    parents = parent.select(F.col(field).alias(column)).filter(F.col(column).isNotNull())
    return keys.join(parents, column, "left_anti")


def check_unique_combination(df: DataFrame, columns: list[str]) -> DataFrame:
    """Repeated combinations of ``columns`` (NULL equal to NULL) with their counts."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def check_freshness(df: DataFrame, ts: str, now: str, warn_hours: float = 24,
                    error_hours: float = 48, source: str | None = None) -> DataFrame:
    """Age of the newest row against warn and error limits, as one row.

    ``now`` is passed by the caller, so historical data can be judged against
    the time it was expected. No rows (or only NULL times) is an error.
    """
    newest = df.agg(F.max(ts).alias("newest"))
    age = (F.timestamp_diff("SECOND", F.col("newest"), F.lit(now).cast("timestamp_ntz"))
           .cast("double") / 3600.0)
    out = newest.withColumn("age_hours", age).withColumn(
        "status",
        F.when(F.col("newest").isNull(), "error")
        .when(F.col("age_hours") > error_hours, "error")
        .when(F.col("age_hours") > warn_hours, "warn")
        .otherwise("pass"))
    if source is not None:
        out = out.select(F.lit(source).alias("source"), "newest", "age_hours", "status")
    return out


def contract_rows(df: DataFrame, declared: list[tuple[str, str]]) -> list[tuple]:
    """Compare a frame's columns and types with a declaration, column by column.

    Returns (column_name, declared_type, actual_type, ok) tuples: one per
    declared column (in order) and one per extra produced column. Only the
    schema is inspected; no data is read.
    """
    actual = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    actual_types = dict(actual)
    rows = []
    for position, (name, dtype) in enumerate(declared):
        got = actual_types.get(name)
        in_place = position < len(actual) and actual[position][0] == name
        rows.append((name, dtype, got, got == dtype and in_place))
    declared_names = {name for name, _ in declared}
    for name, got in actual:
        if name not in declared_names:
            rows.append((name, None, got, False))
    return rows


def check_contract(spark: SparkSession, df: DataFrame, declared: list[tuple[str, str]]) -> DataFrame:
    """The contract comparison as a DataFrame."""
    return spark.createDataFrame(
        contract_rows(df, declared),
        "column_name string, declared_type string, actual_type string, ok boolean")


def enforce_contract(df: DataFrame, declared: list[tuple[str, str]]) -> None:
    """Refuse (raise) when any column differs from the declaration."""
    bad = [row for row in contract_rows(df, declared) if not row[3]]
    if bad:
        raise ContractError(f"contract violated by columns: {bad}")


def fails_not_null(column: str) -> Column:
    """Whether a row breaks a not-null test."""
    return F.col(column).isNull()


def fails_accepted(column: str, values: list) -> Column:
    """Whether a row holds a non-NULL value outside ``values``."""
    return F.col(column).isNotNull() & ~F.col(column).isin(values)


class RowTests:
    """Row-level tests counted while a table is written, so that they need no scan of their own.

    ``tests`` maps names to the condition of a failing row. The counts belong to one write:
    watch the frame just before it, where each row is counted in the task that writes it.
    """

    def __init__(self, tests: dict[str, Column]):
        self.tests, self.seen = tests, Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        return df.observe(self.seen, *(F.count_if(fails).alias(f"t{i}") for i, fails in enumerate(self.tests.values())))

    def failures(self) -> dict[str, int]:
        """Failing rows of each test, once the write is done."""
        counts = self.seen.get
        return {name: counts.get(f"t{i}") or 0 for i, name in enumerate(self.tests)}


def count_failures(df: DataFrame, tests: dict[str, Column]) -> DataFrame:
    """(test_name, failures) of row-level tests over a frame, in a single pass."""
    counts = df.agg(*(F.count_if(fails).alias(f"t{i}") for i, fails in enumerate(tests.values())))
    return counts.select(F.inline(F.array(*(
        F.struct(F.lit(name).alias("test_name"), F.col(f"t{i}").alias("failures")) for i, name in enumerate(tests)))))


def null_counts(df: DataFrame, model: str, columns: list[str]) -> DataFrame:
    """NULL counts of several columns of one model in a single pass.

    One row per column: model, column, failures.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)])
    stack = ", ".join(f"'{c}', c{i}" for i, c in enumerate(columns))
    return counts.selectExpr(f"'{model}' AS model",
                             f"stack({len(columns)}, {stack}) AS (`column`, failures)")
