"""Warehouse models: reference SQL at scale 0.01, hand-worked rows, and laws."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meterbox.plans import warehouse as W
from meterbox.plans import warehouse_sql as S
from meterbox.schemas import FACT_CONTRACT, GREEN_COLUMNS, YELLOW_COLUMNS, ddl_of
from tests.compare import assert_same_rows, duck, plan_text

MODELS = [
    ("stage_yellow", W.stage_yellow_job, S.STAGE_YELLOW_SQL),
    ("stage_green", W.stage_green_job, S.STAGE_GREEN_SQL),
    ("all_trips", W.all_trips_job, S.ALL_TRIPS_SQL),
    ("clean_trips", W.clean_trips_job, S.CLEAN_TRIPS_SQL),
    ("zone_dimension", W.zone_dimension_job, S.ZONE_DIMENSION_SQL),
    ("vendor_dimension", W.vendor_dimension_job, S.VENDOR_DIMENSION_SQL),
    ("monthly_zone_revenue", W.monthly_zone_revenue_job, S.MONTHLY_ZONE_REVENUE_SQL),
    ("dev_window_trips", W.dev_window_trips_job, S.DEV_WINDOW_TRIPS_SQL),
]


@pytest.mark.parametrize("name,job,sql", MODELS, ids=[m[0] for m in MODELS])
def test_model_matches_reference_sql(spark, sf001, name, job, sql):
    assert assert_same_rows(job(spark, sf001), duck(sf001), sql) > 0


def test_trip_fact_is_stored_under_contract(spark, sf001):
    fact = W.trip_fact_job(spark, sf001)
    assert [(f.name, f.dataType.simpleString()) for f in fact.schema.fields] == FACT_CONTRACT
    assert_same_rows(fact, duck(sf001), S.TRIP_FACT_SQL)


def test_odd_rows_match_reference_sql(spark, odd):
    assert_same_rows(W.monthly_zone_revenue_job(spark, odd), duck(odd), S.MONTHLY_ZONE_REVENUE_SQL)
    assert_same_rows(W.clean_trips_job(spark, odd), duck(odd), S.CLEAN_TRIPS_SQL)


def test_mart_counts_add_up_to_fact_rows(spark, sf001):
    fact = W.build_fact(spark, sf001)
    mart = W.monthly_zone_revenue(fact)
    assert mart.agg(F.sum("total_monthly_trips")).first()[0] == fact.count()


def test_dedup_ignores_row_order(spark, sf001):
    green, yellow = W.staged_feeds(spark, sf001)
    payments = spark.read.parquet(f"{sf001}/payment_types.parquet")
    a = W.clean_trips(W.all_trips(green, yellow), payments)
    b = W.clean_trips(W.all_trips(green.orderBy(F.rand(7)), yellow.orderBy(F.rand(3))), payments)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


# Hand-worked rows: zones and payment labels below are made up for the test.
ZONES = [(74, "Manhattan", "East Harlem North", "Boro Zone"),
         (75, "Manhattan", "East Harlem South", "Boro Zone"),
         (56, "Queens", "Corona", "Boro Zone"), (57, "Queens", "Corona", "Boro Zone")]
PAYMENTS = [(0, "Unknown"), (1, "Credit card"), (2, "Cash"), (3, "No charge"),
            (4, "Dispute"), (5, "Unknown"), (6, "Voided trip")]


def _ts(s):
    return dt.datetime.fromisoformat(s)


def _raw(spark, feed, rows):
    cols = GREEN_COLUMNS if feed == "green" else YELLOW_COLUMNS
    names = [n for n, _ in cols]
    out = []
    for vendor, pickup, dropoff, pu, do, pay, fare, total in rows:
        rec = dict.fromkeys(names)
        rec.update({"VendorID": vendor, names[1]: _ts(pickup), names[2]: _ts(dropoff),
                    "PULocationID": pu, "DOLocationID": do, "payment_type": pay,
                    "fare_amount": fare, "total_amount": total, "trip_distance": 1.0,
                    "passenger_count": 1})
        out.append(tuple(rec[n] for n in names))
    return spark.createDataFrame(out, ddl_of(cols))


@pytest.fixture(scope="module")
def worked(spark):
    green = _raw(spark, "green", [
        (1, "2019-01-01 00:00:59", "2019-01-01 00:01:00", 74, 75, 1, 10.0, 12.0),
        (1, "2019-01-01 00:00:59", "2019-01-01 00:20:00", 74, 56, 2, 8.0, 15.0),
        (None, "2019-01-02 09:00:00", "2019-01-02 09:05:00", 74, 75, 1, 5.0, 6.0),
        (4, "2019-02-01 00:00:00", "2019-02-01 00:03:00", 999, None, 6, -2.5, -3.0)])
    yellow = _raw(spark, "yellow", [
        (1, "2019-01-01 00:00:59", "2019-01-01 00:10:00", 74, 75, 1, 18.0, 20.0),
        (2, "2019-01-15 10:00:00", "2019-01-15 10:00:59", 56, 74, None, 0.0, 5.25),
        (5, "2019-01-31 23:59:59", "2019-01-31 23:58:00", 57, 74, 9, 6.0, 7.3)])
    zones = spark.createDataFrame(ZONES, "locationid int, borough string, zone string, service_zone string")
    payments = spark.createDataFrame(PAYMENTS, "payment_type int, description string")
    clean = W.clean_trips(W.all_trips(W.stage_green(green), W.stage_yellow(yellow)), payments)
    fact = W.trip_fact(clean, zones)
    return {"green": green, "yellow": yellow, "zones": zones, "payments": payments,
            "clean": clean, "fact": fact}


def test_worked_dedup_blends_rows(worked):
    rows = {r["trip_id"]: r for r in worked["fact"].collect()}
    assert len(rows) == 5
    blended = rows["4ab084f9e790dc7343e8008dbec89c1b"]
    assert blended["dropoff_location_id"] == 56
    assert blended["fare_amount"] == Decimal("8.000")
    assert blended["total_amount"] == Decimal("12.000")
    assert blended["payment_type"] == 1 and blended["payment_type_description"] == "Cash"
    assert blended["trip_duration_minutes"] == 1


def test_worked_payment_and_duration_edges(worked):
    by_vendor = {(r["vendor_id"], r["service_type"]): r for r in worked["fact"].collect()}
    five = by_vendor[(2, "Yellow")]
    assert five["payment_type"] == 0 and five["payment_type_description"] == "Unknown"
    assert five["trip_duration_minutes"] == 0
    six = by_vendor[(5, "Yellow")]
    assert six["payment_type"] == 9 and six["payment_type_description"] == "Unknown"
    assert six["trip_duration_minutes"] == -1


def test_worked_vendor_dimension(worked):
    vendors = {r["vendor_id"]: r["vendor_name"] for r in W.vendor_dimension(worked["fact"]).collect()}
    assert set(vendors) == {1, 2, 4, 5}
    assert vendors[5] is None and vendors[4] == "Unknown/Other"


def test_worked_mart(worked):
    mart = {(r["pickup_zone"], r["revenue_month"], r["service_type"]):
            (r["revenue_monthly_total_amount"], r["total_monthly_trips"])
            for r in W.monthly_zone_revenue(worked["fact"]).collect()}
    jan, feb = dt.date(2019, 1, 1), dt.date(2019, 2, 1)
    assert mart[("East Harlem North", jan, "Green")] == (Decimal("12.000"), 1)
    assert mart[("East Harlem North", jan, "Yellow")] == (Decimal("20.000"), 1)
    assert mart[("Corona", jan, "Yellow")] == (Decimal("12.550"), 2)
    assert mart[("Unknown Zone", feb, "Green")] == (Decimal("-3.000"), 1)


def test_worked_development_window(spark, worked):
    green = W.stage_green(worked["green"], ("2019-01-01 00:00:00", "2019-02-01 00:00:00"))
    yellow = W.stage_yellow(worked["yellow"], ("2019-01-01 00:00:00", "2019-02-01 00:00:00"))
    vendors = {r["vendor_id"] for r in W.all_trips(green, yellow).collect()}
    assert 5 in vendors and 4 not in vendors


def test_flagship_plan_shuffles_twice_without_python(spark, sf001):
    plan = plan_text(W.build_mart(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("hashpartitioning") <= 2
