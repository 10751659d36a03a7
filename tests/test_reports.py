"""Analytic reports: reference SQL, the two tip formulations, approximate counts, pruning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meterbox.functions.expressions import month_start
from meterbox.plans import reports as R
from meterbox.plans import reports_sql as S
from tests.compare import assert_same_rows, duck, plan_text

REPORTS = ["short_trip_count", "longest_trip_day", "top_pickup_zone_day", "top_tip_dropoff_zone",
           "top_tip_dropoff_zone_by_joins", "file_row_counts", "distinct_pickup_locations",
           "zero_fare_count", "active_vendors_by_dropoff", "top_revenue_zone_year",
           "monthly_trip_total", "daily_pickup_zone_revenue", "late_arrival_report",
           "vendor_monthly_activity"]


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(spark, sf001, name):
    job = getattr(R, f"{name}_job")
    assert_same_rows(job(spark, sf001), duck(sf001), getattr(S, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", ["top_tip_dropoff_zone", "file_row_counts", "zero_fare_count",
                                  "top_revenue_zone_year"])
def test_report_on_odd_rows(spark, odd, name):
    job = getattr(R, f"{name}_job")
    assert_same_rows(job(spark, odd), duck(odd), getattr(S, f"{name.upper()}_SQL"))


def test_subquery_and_join_forms_agree(spark, sf001):
    a = R.top_tip_dropoff_zone_job(spark, sf001).collect()
    b = R.top_tip_dropoff_zone_by_joins_job(spark, sf001).collect()
    assert a == b and len(a) == 1


def test_approximate_locations_within_five_percent(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/yellow_trips.parquet")
    approx = {r["pickup_month"]: r for r in R.approx_distinct_pickup_zones_by_month(trips).collect()}
    exact = (trips.withColumn("pickup_month", month_start("tpep_pickup_datetime"))
             .groupBy("pickup_month").agg(F.count_distinct("PULocationID").alias("n"),
                                          F.count(F.lit(1)).alias("t")).collect())
    assert len(approx) == len(exact)
    for row in exact:
        got = approx[row["pickup_month"]]
        assert got["trips"] == row["t"]
        assert got["approx_locations"] >= 0
        assert abs(got["approx_locations"] - row["n"]) <= 0.05 * row["n"]


def test_file_counts_add_up(spark, sf001):
    total = R.file_row_counts_job(spark, sf001).agg(F.sum("rows")).first()[0]
    yellow = spark.read.parquet(f"{sf001}/yellow_trips.parquet").count()
    green = spark.read.parquet(f"{sf001}/green_trips.parquet").count()
    assert total == yellow + green


def test_one_column_query_reads_one_column(spark, sf001):
    plan = plan_text(R.distinct_pickup_locations_job(spark, sf001))
    assert "ReadSchema: struct<PULocationID:bigint>" in plan


def test_filters_reach_the_scan(spark, sf001):
    plan = plan_text(R.short_trip_count_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(lpep_pickup_datetime), IsNotNull(trip_distance)" in plan


def test_two_column_scan_reads_two_columns(spark, sf001):
    plan = plan_text(R.location_columns_job(spark, sf001))
    assert "ReadSchema: struct<PULocationID:bigint,DOLocationID:bigint>" in plan
    assert R.table_size_job(spark, sf001).first()["rows"] == \
        spark.read.parquet(f"{sf001}/yellow_trips.parquet").count()


def test_inner_roles_drop_unmatched(spark):
    from meterbox.operators.joins import inner_roles
    # Rows made up for the test: zone 9 has no lookup row.
    fact = spark.createDataFrame([(1, 2), (1, 9)], "pu int, do int")
    zones = spark.createDataFrame([(1, "A"), (2, "B")], "id int, zone string")
    out = inner_roles(fact, zones, "id", {"pu": {"zone": "pu_zone"}, "do": {"zone": "do_zone"}})
    assert [tuple(r) for r in out.collect()] == [(1, 2, "A", "B")]
