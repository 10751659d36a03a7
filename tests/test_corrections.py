"""Corrected trip files: replacing a file's rows equals building everything anew."""

from __future__ import annotations

import datetime as dt
import glob
import random
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from meterbox.operators.monthly import MonthlyTable, months_in
from meterbox.plans.corrections import TripTables
from meterbox.plans.warehouse import all_trips, clean_trips, monthly_zone_revenue, stage_green, stage_yellow, trip_fact
from meterbox.session import checkpointed
from meterbox.sources.tables import read_table


def same(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b.select(*a.columns)).count() == 0


@pytest.fixture(scope="module")
def lookups(spark, sf0001):
    return read_table(spark, sf0001, "payment_types"), read_table(spark, sf0001, "taxi_zones")


@pytest.fixture(scope="module")
def trips(spark, sf0001):
    return all_trips(stage_green(read_table(spark, sf0001, "green_trips"), with_file=True),
                     stage_yellow(read_table(spark, sf0001, "yellow_trips"), with_file=True)).cache()


def test_replaced_files_equal_a_rebuild(spark, trips, lookups, scratch_dir):
    tables = TripTables(spark, scratch_dir, *lookups)
    tables.load_files(trips, [])
    before = tables.fact.versions()
    # Corrections made up for the test: dearer and fewer trips, and a file that becomes empty.
    names = ["yellow_tripdata_2019-03.csv", "green_tripdata_2020-02.csv"]
    corrected = trips.where(F.col("source_file") == names[0]).where("pickup_location_id % 3 > 0").withColumn(
        "total_amount", (F.col("total_amount") + 5).cast("decimal(18,3)"))
    expected = trips.where(~F.col("source_file").isin(names)).unionByName(corrected)
    fact = trip_fact(clean_trips(expected.drop("source_file"), lookups[0]), lookups[1]).cache()
    months = set()
    for _ in range(2):
        months |= set(tables.load_files(corrected, names))
        assert same(tables.fact.read(), fact)
        assert same(tables.mart.read(), monthly_zone_revenue(fact))
    after = tables.fact.versions()
    assert {m for m in after if after[m] != before[m]} == months < set(before)


def test_loading_stores_no_copy_of_the_trips(spark, trips, lookups, scratch_dir):
    checkpointed(spark.range(1))
    stored = lambda: set(glob.glob(f"{urlparse(spark.sparkContext.getCheckpointDir()).path}/*"))
    tables, before = TripTables(spark, scratch_dir, *lookups), stored()
    months = tables.load_files(trips.where("source_file LIKE '%2019-03%'"), [])
    assert months == months_in(tables.fact.read(), "pickup_datetime") != []
    # Only the codes of the two text columns are kept, once for all files.
    assert before and len(stored() - before) == 2


def test_months_are_replaced_whole(spark, scratch_dir):
    # Rows made up for the test.
    pick = random.Random(5)
    schema = spark.createDataFrame([], "ts timestamp_ntz, n int").schema
    table, held = MonthlyTable(spark, f"{scratch_dir}/t", schema, "ts"), {}
    assert table.read().count() == 0
    for turn in range(4):
        rows = [(pick.choice([None, *(dt.datetime(2020, m, 1 + turn) for m in (1, 2, 3))]), turn) for _ in range(turn * 3)]
        batch = spark.createDataFrame(rows, schema)
        months = sorted({*months_in(batch, "ts"), "2020_01"})
        table.replace(batch, months)
        label = lambda ts: "none" if ts is None else f"{ts:%Y_%m}"
        held |= {m: [r for r in rows if label(r[0]) == m] for m in months}
        key = lambda r: (str(r[0]), r[1])
        assert sorted(map(tuple, table.read().collect()), key=key) == sorted(sum(held.values(), []), key=key)
        assert table.read(["2020_01"]).count() == len(held["2020_01"])
