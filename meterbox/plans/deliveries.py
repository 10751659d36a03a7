"""Audit of monthly file deliveries against the files expected for each feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbox.plans.landing import months_between
from meterbox.sources.tables import read_table

FEEDS = ["yellow", "green", "fhv"]


def expected_files(spark: SparkSession, feeds: list[str], first: str, last: str) -> DataFrame:
    """One row per expected monthly file: feed, file_month and file_name.

    The list comes from the parameters alone (feeds times months), so it is
    built as a small local table.
    """
    rows = [(feed, month, f"{feed}_tripdata_{month}.csv")
            for feed in feeds for month in months_between(first, last)]
    return spark.createDataFrame(rows, "feed string, file_month string, file_name string")


def audit_arrivals(expected: DataFrame, deliveries: DataFrame, row_counts: DataFrame) -> DataFrame:
    """Presence, deliveries, latest size and arrival, and content size per expected file.

    ``deliveries`` is the delivery log (file_name, size_bytes, arrived_at);
    ``row_counts`` gives (file_name, row_count) for the delivered content.
    Both are aggregated to one row per file before the joins.
    """
    per_file = deliveries.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.max_by("size_bytes", "arrived_at").alias("size_bytes"),
        F.max("arrived_at").alias("last_arrived_at"))
    joined = expected.join(per_file, "file_name", "left").join(row_counts, "file_name", "left")
    return joined.select(
        "feed", "file_month", "file_name",
        F.coalesce("deliveries", F.lit(0)).cast("bigint").alias("deliveries"),
        (F.coalesce("deliveries", F.lit(0)) > 0).alias("present"),
        "size_bytes", "last_arrived_at",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))


def content_counts(yellow: DataFrame, green: DataFrame, fhv_lines: DataFrame) -> DataFrame:
    """Rows per trip file and non-empty data lines per for-hire file."""
    trips = (yellow.select("source_file").unionByName(green.select("source_file"))
             .groupBy(F.col("source_file").alias("file_name"))
             .agg(F.count(F.lit(1)).alias("row_count")))
    lines = (fhv_lines.filter((F.col("line_no") > 0) & (F.col("line") != ""))
             .groupBy("file_name").agg(F.count(F.lit(1)).alias("row_count")))
    return trips.unionByName(lines).groupBy("file_name").agg(F.sum("row_count").alias("row_count"))


def audit_file_arrivals_job(spark: SparkSession, data_dir: str, first: str = "2019-01",
                            last: str = "2020-12") -> DataFrame:
    expected = expected_files(spark, FEEDS, first, last)
    counts = content_counts(read_table(spark, data_dir, "yellow_trips"),
                            read_table(spark, data_dir, "green_trips"),
                            read_table(spark, data_dir, "fhv_csv_lines"))
    return audit_arrivals(expected, read_table(spark, data_dir, "trip_files"), counts)
