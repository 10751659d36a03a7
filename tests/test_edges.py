"""Edge values that loads must tell apart, keep or refuse."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterbox.operators import aggregates, joins, merges, writers
from meterbox.schemas import FEED_COLUMNS
from meterbox.sources import csv_lines, documents

NOON = dt.datetime(2020, 1, 5, 12)


def green_trips(spark, *rows):
    """Green trips that differ from an empty row only in the given columns."""
    columns = dict([("source_file", "string"), *FEED_COLUMNS["green"]])
    schema = ", ".join(f"`{name}` {kind}" for name, kind in columns.items())
    base = {"source_file": "green_tripdata_2020-01.csv"}
    return spark.createDataFrame([tuple({**base, **row}.get(c) for c in columns) for row in rows], schema)


def test_times_and_whole_numbers(spark):
    texts = spark.createDataFrame([("2020-01-01 10:00:60", "144.0000001"), ("2020-01-01 10:00:59", "144.0"),
                                   ("2020-01-01 10:60:00", "1e2")], "time string, number string")
    rows = texts.select(csv_lines.parse_time(F.col("time")), csv_lines.integral_value(F.col("number"))).collect()
    assert [tuple(r) for r in rows] == [(None, None), (dt.datetime(2020, 1, 1, 10, 0, 59), 144), (None, None)]


def test_mixed_arrays_keep_their_products(spark):
    docs = spark.createDataFrame([(1, '{"products": [{"brand": "D", "price": 1.50}, 5, null]}')], "doc_id long, body string")
    parsed = docs.withColumn("items", documents.array_of_body("body", "products"))
    rows = documents.json_records(parsed, "items", ["doc_id"]).orderBy("item_index").collect()
    assert [set(r.record) for r in rows] == [{"brand", "price"}, set(), set()]


def test_columns_match_in_any_case(spark):
    spark.sql("CREATE OR REPLACE TEMP VIEW unused AS SELECT 1")
    spark.sql("DROP TABLE IF EXISTS meterbox_case_test")
    spark.sql("CREATE TABLE meterbox_case_test (extra INT) USING parquet")
    merges.append_new_columns(spark, spark.createDataFrame([(7, 1)], "Extra int, fresh int"), "meterbox_case_test")
    assert [tuple(r) for r in spark.table("meterbox_case_test").collect()] == [(7, 1)]
    spark.sql("DROP TABLE meterbox_case_test")


def test_target_without_times_is_no_first_load(spark):
    times = spark.createDataFrame([(NOON,)], "t timestamp_ntz")
    assert joins.after_latest(times, times.where("false"), "t").count() == 1
    assert joins.after_latest(times, spark.createDataFrame([(None,)], "t timestamp_ntz"), "t").count() == 0


def test_many_file_names_give_the_same_minimums(spark):
    rows = spark.range(4000).select((F.col("id") % 1300).alias("k"), F.concat(F.lit("file"), F.col("id")).alias("name"))
    expected = {(r.k, r.name) for r in rows.groupBy("k").agg(F.min("name").alias("name")).collect()}
    assert {(r.k, r.name) for r in aggregates.collapse_duplicates(rows, ["k"], ["name"]).collect()} == expected
    assert {(r.k, r.name) for r in merges.keep_earliest_file(rows, "k", "name").collect()} == expected


def test_a_large_month_is_written_by_several_tasks(spark, scratch_dir):
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    try:
        rows = spark.range(200_000, numPartitions=8).select(F.lit("2020-01").alias("month"), F.rand(1).alias("x"))
        writers.by_partition_value(rows, "month").write.partitionBy("month").parquet(f"{scratch_dir}/by_month")
        assert len(spark.read.parquet(f"{scratch_dir}/by_month").inputFiles()) > 1
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
