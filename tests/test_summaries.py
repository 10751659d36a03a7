"""Stored summaries answer what the trips themselves would: zones served and fare percentiles."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np

from meterbox.plans import coverage, coverage_sql, fares
from tests.compare import assert_same_rows, duck


def test_coverage_matches_reference_sql(spark, sf0001):
    assert_same_rows(coverage.borough_coverage_job(spark, sf0001), duck(sf0001), coverage_sql.BOROUGH_COVERAGE_SQL)


def test_any_range_of_days_is_exact(spark):
    # Trips made up for the test; location IDs reach beyond one bitmap.
    pick = random.Random(2)
    zones = {i: pick.choice(["North", "South"]) for i in (1, 2, 3, 264, 32768, 32769, 70000)}
    trips = [(pick.choice(["Green", "Yellow"]), pick.choice([*zones, 5, None]), dt.date(2020, 1, pick.randint(1, 30)))
             for _ in range(90)]
    table = spark.createDataFrame(list(zones.items()), "locationid int, borough string")
    summaries = coverage.daily_zones(spark.createDataFrame(trips, "service_type string, location_id bigint, day date"), table)
    for first, last in ((1, 30), (3, 9), (12, 12)):
        expected = {}
        for service, zone, day in trips:
            if zone in zones and first <= day.day <= last:
                expected.setdefault((service, zones[zone]), set()).add(zone)
        found = coverage.zones_served(summaries, f"2020-01-{first:02d}", f"2020-01-{last:02d}").collect()
        assert {(r.service_type, r.borough): r.zones for r in found} == {k: len(v) for k, v in expected.items()}


def test_percentiles_of_merged_months(spark):
    # Fares made up for the test: long-tailed, with refunds and many equal ones.
    values = np.random.default_rng(4)
    rows = [("Green", dt.date(2020, 1 + i % 7, 1), float(v)) for i, v in enumerate(
        np.concatenate([values.lognormal(2, 1, 40_000).round(1), np.full(20_000, 7.5), [-3.0, 0.0]]))]
    summaries = fares.monthly_fares(spark.createDataFrame(rows, "service_type string, month date, fare double"))
    found = fares.fare_percentiles(summaries).collect()
    assert {(r.period, r.period_start.month) for r in found} == {
        *(("month", m) for m in range(1, 8)), ("quarter", 1), ("quarter", 4), ("quarter", 7), ("year", 1)}
    for r in found:
        months = {"month": 1, "quarter": 3, "year": 12}[r.period]
        held = np.array([v for _, m, v in rows if r.period_start.month <= m.month < r.period_start.month + months])
        assert r.trips == len(held)
        for share in fares.SHARES:
            value = r[f"p{round(share * 100)}"]
            assert (held <= value).mean() >= share - 0.01 and (held < value).mean() <= share + 0.01


def test_fare_is_the_smallest_of_a_trip(spark):
    at = dt.datetime(2020, 5, 4)
    rows = [(1, "Green", 7, at, Decimal(5)), (1, "Green", 7, at, Decimal(4)), (1, "Green", 7, at, None),
            (2, "Green", 7, at, None), (1, "Green", None, at, Decimal(9)), (1, "Green", 7, None, Decimal(1))]
    trips = spark.createDataFrame(rows, "vendor_id int, service_type string, pickup_location_id int, "
                                        "pickup_datetime timestamp_ntz, fare_amount decimal(18,3)")
    assert sorted(r.fare for r in fares.trip_fares(trips).collect()) == [4.0, 9.0]
