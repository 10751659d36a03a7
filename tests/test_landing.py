"""Landing loads: reference SQL, idempotence, replay laws and partition pruning."""

from __future__ import annotations

import pytest

from meterbox.operators.merges import insert_earliest, keep_earliest_file, merge_insert_only
from meterbox.plans import deliveries, schedule
from meterbox.plans import checks_sql, landing_sql
from tests.compare import assert_same_rows, duck, plan_text


def test_audit_matches_reference_sql(spark, odd):
    assert_same_rows(deliveries.audit_file_arrivals_job(spark, odd), duck(odd),
                     checks_sql.AUDIT_FILE_ARRIVALS_SQL)


def test_insert_only_keeps_batch_duplicates(spark):
    # Keys are made up for the test: target [a], batch [a, b, b].
    target = spark.createDataFrame([("a",)], "k string")
    batch = spark.createDataFrame([("a",), ("b",), ("b",)], "k string")
    inserted = merge_insert_only(batch, target, "k")
    assert sorted(r.k for r in target.unionByName(inserted).collect()) == ["a", "b", "b"]


def test_earliest_file_keeps_all_its_copies(spark):
    rows = [("x", "f1"), ("x", "f1"), ("x", "f2"), ("y", "f2")]
    df = spark.createDataFrame(rows, "unique_row_id string, filename string")
    kept = sorted(tuple(r) for r in keep_earliest_file(df, "unique_row_id").collect())
    assert kept == [("x", "f1"), ("x", "f1"), ("y", "f2")]


def test_schedule_matches_reference_sql(spark, sf001):
    assert_same_rows(schedule.run_monthly_schedule_job(spark, sf001), duck(sf001), landing_sql.RUN_MONTHLY_SCHEDULE_SQL)


def test_repeated_schedule_inserts_nothing(spark, sf0001, scratch_dir):
    raw = spark.read.parquet(f"{sf0001}/green_trips.parquet").where("source_file <> 'green_tripdata_2019-03.csv'")
    replay = lambda: schedule.replay_schedule(spark, "green", raw, "2019-02", "2019-04", scratch_dir).collect()
    once, twice = replay(), replay()
    assert [r.month_rows for r in twice] == [r.month_rows for r in once] and once[0].inserted_rows > 0
    assert {r.file_name: r.month_rows for r in once}["green_tripdata_2019-03.csv"] == 0
    assert not any(r.inserted_rows for r in twice)


def test_earliest_new_rows_cross_the_network_once(spark):
    # Keys, files and notes made up for the test.
    batch = spark.sql("""SELECT IF(id = 60, 'k9', CONCAT('k', id % 7)) AS k,
                                IF(id % 5 = 0, NULL, CONCAT('f', id % 3)) AS filename,
                                CONCAT('note ', id) AS note FROM range(61)""")
    target = spark.sql("SELECT CONCAT('k', id) AS k FROM range(3)")
    inserted = insert_earliest(batch, target, "k")
    want = merge_insert_only(keep_earliest_file(batch, "k"), target, "k")
    assert sorted(map(str, inserted.collect())) == sorted(map(str, want.collect())) != []
    marked = insert_earliest(batch, target, "k", mark="new")
    assert marked.count() == batch.count()
    assert sorted(map(str, marked.where("new").drop("new").collect())) == sorted(map(str, want.collect()))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(insert_earliest(batch, target, "k"), "simple")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange") == 2
