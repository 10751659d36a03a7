"""Revenue revisions against reference SQL, and the laws of the demand forecast."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterbox.plans import demand_forecast, revisions, revisions_sql
from tests.compare import assert_same_rows, duck

FILE_TRIPS = ("vendor_id int, service_type string, pickup_location_id int, pickup_datetime timestamp_ntz, "
              "source_file string, total_amount decimal(18,3)")


def test_revisions_match_reference_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert assert_same_rows(revisions.revenue_revisions_job(spark, folder), duck(folder),
                                revisions_sql.REVENUE_REVISIONS_SQL) > 0


def test_a_later_file_lowers_revenue_and_unlisted_files_come_last(spark):
    # Trips and deliveries are made up for the test.
    at, early, late = dt.datetime(2020, 1, 5), dt.datetime(2020, 2, 1), dt.datetime(2020, 3, 1)
    trips = spark.createDataFrame([
        (1, "Yellow", 7, at, "z.csv", None), (1, "Yellow", 7, at, "b.csv", 9), (1, "Yellow", 7, at, "a.csv", 4),
        (2, "Yellow", 7, at, "a.csv", -1), (None, "Yellow", None, None, "b.csv", 5)],
        FILE_TRIPS.replace("decimal(18,3)", "int")).withColumn("total_amount", F.col("total_amount").cast("decimal(18,3)"))
    files = spark.createDataFrame([("z.csv", early), ("b.csv", late), ("b.csv", late + dt.timedelta(9))],
                                  "file_name string, arrived_at timestamp_ntz")
    month = dt.date(2020, 1, 1)
    found = {tuple(r)[1:] for r in revisions.revenue_revisions(trips, files).collect()}
    assert found == {(month, "z.csv", early, 1, 0, 0), (month, "b.csv", late, 1, 9, 9),
                     (month, "a.csv", None, 2, 3, -6), (None, "b.csv", late, 1, 5, 5)}
    assert revisions.revenue_revisions(trips.limit(0), files).count() == 0


def test_forecast_beats_the_four_week_mean(spark, sf001):
    rows = demand_forecast.zone_demand_forecast_job(spark, sf001)
    squared = lambda c: F.sum((F.col(c) - F.col("trips")) ** 2)
    forecast, baseline, lowest, missing = rows.agg(
        squared("forecast_trips"), squared("baseline_trips"), F.min("forecast_trips"),
        F.count_if(F.col("forecast_trips").isNull())).first()
    assert forecast <= baseline and lowest >= 0 and missing == 0


@pytest.fixture(scope="module")
def made_up_days(spark):
    """Zone 1 has three trips each Monday, zone 2 one trip a day; made up for the test."""
    first = dt.date(2019, 1, 1)
    days = [first + dt.timedelta(i) for i in range(731)]
    rows = [(1, d, 3) for d in days if d.weekday() == 0] + [(2, d, 1) for d in days]
    zones = spark.createDataFrame([(1,), (2,), (3,)], "locationid int")
    return spark.createDataFrame(rows, "pickup_location_id int, day date, trips bigint"), zones


def test_forecast_learns_weekdays_and_ignores_the_future(spark, made_up_days):
    daily, zones = made_up_days
    found = {(r.pickup_location_id, r.day): r for r in demand_forecast.forecast_demand(daily, zones).collect()}
    assert len(found) == 3 * 31
    for (zone, day), row in found.items():
        want = {1: 3 * (day.weekday() == 0), 2: 1, 3: 0}[zone]
        assert row.forecast_trips == pytest.approx(want, abs=1e-6) and row.trips == want
        assert row.baseline_trips == pytest.approx({1: 12 / 28, 2: 1, 3: 0}[zone])
    past = demand_forecast.forecast_demand(daily.where(F.col("day") < "2020-12-01"), zones).collect()
    assert all(r.trips == 0 and r.forecast_trips == found[r.pickup_location_id, r.day].forecast_trips for r in past)


def test_forecast_without_history_is_the_mean(spark, made_up_days):
    daily, zones = made_up_days
    assert {r.forecast_trips for r in demand_forecast.forecast_demand(daily.limit(0), zones).collect()} == {0.0}


def test_repeated_rows_count_as_one_pickup(spark):
    # Pickups are made up for the test.
    at = dt.datetime(2020, 1, 5, 10)
    yellow = spark.createDataFrame([(1, at, 7), (1, at, 7), (2, at, 7), (None, at, 7), (1, None, 7), (1, at, None)],
                                   "VendorID bigint, tpep_pickup_datetime timestamp_ntz, PULocationID bigint")
    green = yellow.withColumnRenamed("tpep_pickup_datetime", "lpep_pickup_datetime")
    assert [tuple(r) for r in demand_forecast.daily_pickups(yellow, green).collect()] == [(7, at.date(), 4)]
