"""Incremental loads, upserts, new columns and the JDBC export."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from meterbox.operators.merges import load_incremental, merge_upsert
from meterbox.operators.monthly import months_in
from meterbox.plans import incremental
from meterbox.plans.warehouse import build_fact


def test_cutoff_is_strict(spark):
    t = dt.datetime(2020, 1, 1, 12)
    target = spark.createDataFrame([(t,)], "ts timestamp_ntz")
    batch = spark.createDataFrame([(t - dt.timedelta(seconds=1),), (t,), (t + dt.timedelta(seconds=1),),
                                   (None,)], "ts timestamp_ntz")
    assert [r.ts for r in load_incremental(batch, target, "ts").collect()] == [t + dt.timedelta(seconds=1)]
    empty = spark.createDataFrame([], "ts timestamp_ntz")
    assert load_incremental(batch, empty, "ts").count() == 4


def test_upsert_replaces_and_inserts(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    batch = spark.createDataFrame([("b", 20), ("c", 30)], "k string, v int")
    assert sorted(tuple(r) for r in merge_upsert(batch, target, "k").collect()) == [
        ("a", 1), ("b", 20), ("c", 30)]


def test_fact_incremental_and_full_refresh(spark, sf001, scratch_dir):
    path = f"{scratch_dir}/fact"
    first = build_fact(spark, sf001, source_files=incremental.file_months("2019-01", "2019-12"))
    n1 = incremental.load_fact(spark, first, path).count()
    full = build_fact(spark, sf001)
    latest = first.agg(F.max("pickup_datetime")).first()[0]
    later = full.filter(F.col("pickup_datetime") > latest).count()
    assert incremental.load_fact(spark, full, path).count() == n1 + later
    assert incremental.load_fact(spark, full, path, full_refresh=True).count() == full.count()


def test_drift_of_a_stored_fact(spark):
    # Trips are made up: one unchanged, one corrected, one missing and one without a pickup time.
    columns = ("trip_id string, vendor_id int, service_type string, pickup_location_id int, pickup_datetime timestamp_ntz, "
               "zone string, total_amount decimal(18,3)")
    at = dt.datetime(2020, 1, 5)
    rebuilt = [("a", 1, "Green", 7, at, "z", 5), ("b", 1, "Green", 8, at, None, 6), ("c", 2, "Green", 7, at, None, None),
               ("d", None, "Yellow", 7, None, "z", 4)]
    stored = [rebuilt[0], ("b", 1, "Green", 8, at, "z", 2), rebuilt[3]]
    make = lambda rows: spark.createDataFrame([(*r[:-1], None if r[-1] is None else Decimal(r[-1])) for r in rows], columns)
    drift = {tuple(r) for r in incremental.fact_drift(make(stored), make(rebuilt)).collect()}
    assert drift == {("Green", dt.date(2020, 1, 1), 3, 1, 1, Decimal(4)), ("Yellow", None, 1, 0, 0, Decimal(0))}
    assert all(tuple(r)[3:] == (0, 0, 0) for r in incremental.fact_drift(make(rebuilt), make(rebuilt)).collect())


def test_upsert_rewrites_only_the_months_of_the_batch(spark, sf001, scratch_dir):
    table = incremental.fact_table(spark, f"{scratch_dir}/fact")
    target = build_fact(spark, sf001, source_files=incremental.file_months("2019-01", "2020-06"))
    assert incremental.upsert(table, target).exceptAll(target).count() == 0
    before = table.versions()
    batch = build_fact(spark, sf001, source_files=incremental.file_months("2020-01", "2020-12"))
    merged = incremental.upsert(table, batch)
    expected = merge_upsert(batch, target, "trip_id")
    assert merged.count() == expected.count() and merged.exceptAll(expected).count() == 0
    after, touched = table.versions(), months_in(batch, "pickup_datetime")
    assert 0 < len(set(before) - set(touched))
    assert {m for m in after if after[m] != before.get(m)} == set(touched)


def test_new_columns_read_null_for_old_rows(spark, scratch_dir):
    old = spark.createDataFrame([(1, "x")], "id int, a string")
    old.write.parquet(f"{scratch_dir}/t")
    name = incremental.unique_table_name("wide")
    incremental.register_table(spark, name, f"{scratch_dir}/t")
    batch = spark.createDataFrame([(2.5, 2, "y")], "extra double, id int, a string")
    out = sorted(tuple(r) for r in incremental.append_with_new_columns(spark, batch, name).collect())
    assert out == [(1, "x", None), (2, "y", 2.5)]
