"""Travel times, fare corrections and the for-hire fact, against reference SQL and small rows."""

from __future__ import annotations

import datetime as dt

import pytest

from meterbox.plans import for_hire, for_hire_fact, trip_analysis, trip_analysis_sql
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("name", ["zone_travel_times", "redelivered_fare_corrections"])
def test_analysis_matches_reference_sql(spark, sf001, odd, name):
    job, sql = getattr(trip_analysis, f"{name}_job"), getattr(trip_analysis_sql, f"{name.upper()}_SQL")
    assert assert_same_rows(job(spark, sf001), duck(sf001), sql) > 0
    assert_same_rows(job(spark, odd), duck(odd), sql)


def test_preview_has_the_files_columns(spark, sf001):
    shown = trip_analysis.preview_trip_file_job(spark, sf001)
    assert shown.count() == 100 and shown.columns[0] == "VendorID" and len(shown.columns) == 18
    assert trip_analysis.preview_trip_file_job(spark, sf001, "none.csv").count() == 0


HEADER = "dispatching_base_num,pickup_datetime,dropoff_datetime,PULocationID,DOLocationID,SR_Flag,Affiliated_base_number"


def test_for_hire_fact_and_demand(spark):
    # Lines, bases and zones are made up for the test.
    trip = "2019-01-01 10:00:59,2019-01-01 10:02:01,1,9,,"
    lines = [(name, i, line) for name in ("a.csv", "b.csv") for i, line in enumerate(
        [HEADER, "B1," + trip + "b2", "b1," + trip + "B2", "B3,,,,,1,"])]
    staged = for_hire.stage_for_hire(spark.createDataFrame(lines, "file_name string, line_no bigint, line string"))
    register = spark.createDataFrame([("b1", "late", "Active"), ("B1", "first", None), ("B9", "idle", "Expired")],
                                     "base_number string, base_name string, licence_status string")
    zones = spark.createDataFrame([(1, "Bo", "Zo", None)], "locationid int, borough string, zone string, service_zone string")
    bases = for_hire_fact.base_dimension(staged, register)
    assert {tuple(r) for r in bases.collect()} == {
        ("B1", "first", None, True), ("B9", "idle", "Expired", True), ("B2", None, None, False), ("B3", None, None, False)}
    fact = for_hire_fact.for_hire_trip_fact(staged, register, zones)
    assert {tuple(r) for r in fact.collect()} == {
        ("B1", "first", None, "B2", None, dt.datetime(2019, 1, 1, 10, 0, 59), dt.datetime(2019, 1, 1, 10, 2, 1), 2,
         1, "Bo", "Zo", 9, None, None, None),
        ("B3", None, None, None, None, None, None, None, None, None, None, None, None, None, 1)}
    taxis = spark.createDataFrame([("Zo", dt.datetime(2019, 1, 31), s) for s in ("Yellow", "Yellow", "Green")],
                                  "pickup_zone string, pickup_datetime timestamp_ntz, service_type string")
    assert {tuple(r) for r in for_hire_fact.monthly_zone_demand(taxis, fact).collect()} == {
        ("Zo", dt.date(2019, 1, 1), 2, 1, 1, 4, 0.25), ("Unknown Zone", None, 0, 0, 1, 1, 1.0)}


def test_bad_lines_are_stored_with_the_load(spark, scratch_dir):
    # Lines are made up for the test.
    lines = spark.createDataFrame([("a.csv", 0, HEADER), ("a.csv", 1, "B1,,,,,,"), ("a.csv", 2, "B1,soon,,,,,")],
                                  "file_name string, line_no bigint, line string")
    report = for_hire.load_files(lines, f"{scratch_dir}/raw").collect()
    assert [tuple(r) for r in report] == [("a.csv", "loaded", 1, 1)]
    assert spark.read.parquet(f"{scratch_dir}/raw").count() == 1
    stored = spark.read.parquet(f"{scratch_dir}/raw__quarantine").collect()
    assert [tuple(r) for r in stored] == [("a.csv", 2, "bad_time", "B1,soon,,,,,")]


def test_merged_types_keep_every_value(spark):
    # Values are made up for the test: too long for 64 bits, and no number though Java reads one.
    lines = spark.createDataFrame([("a.csv", 0, "x,y"), ("a.csv", 1, "12345678901234567890,5d")],
                                  "file_name string, line_no bigint, line string")
    found = {r.column_name: r.detected_type for r in for_hire.detect_types(lines).collect()}
    assert found == {"x": "double", "y": "string"}
    assert tuple(for_hire.merge_schemas(lines).select("x", "y").first()) == (12345678901234567890.0, "5d")
