"""Data tests: each kind catches a planted fault; freshness limits; the fact contract."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meterbox.operators import quality as Q
from meterbox.plans import checks, checks_sql
from meterbox.plans.warehouse import build_fact
from meterbox.schemas import FACT_CONTRACT
from tests.compare import assert_same_rows, duck


@pytest.fixture(scope="module")
def models(spark, sf001):
    import tempfile
    return checks.build_models(spark, sf001, tempfile.mkdtemp(prefix="meterbox-models-"))


def test_unique_and_accepted_match_reference_sql(spark, sf001, models):
    con = duck(sf001)
    assert_same_rows(checks.unique_violations(models), con, checks_sql.CHECK_UNIQUE_KEYS_SQL)
    assert_same_rows(checks.accepted_violations(models), con, checks_sql.CHECK_ACCEPTED_VALUES_SQL)
    assert_same_rows(checks.relationship_violations(models), con,
                     checks_sql.CHECK_ZONE_RELATIONSHIPS_SQL)
    assert_same_rows(checks.grain_violations(models), con, checks_sql.CHECK_MART_GRAIN_SQL)


def test_report_has_all_declared_tests(models):
    report = checks.quality_report(models).collect()
    kinds = [r["kind"] for r in report]
    assert len(report) == 36
    assert (kinds.count("not_null"), kinds.count("unique"), kinds.count("accepted_values"),
            kinds.count("relationships")) == (24, 5, 4, 2)
    by_name = {r["test_name"]: r for r in report}
    assert by_name["accepted_values__trip_fact__payment_type"]["status"] == "fail"
    assert by_name["not_null__trip_fact__trip_id"]["status"] == "pass"


def test_failures_counted_while_writing_equal_scans(spark, odd, scratch_dir):
    stored, counted = checks.store_models(spark, odd, scratch_dir)
    assert len(counted) == 21 and any(counted.values())
    report = checks.quality_report(stored, counted)
    assert sorted(map(tuple, report.collect())) == sorted(map(tuple, checks.quality_report(stored).collect()))
    # The stored fact is read for its key and for its zones; the tests of its rows need no scan.
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [trip_id") == 2


def test_report_of_an_empty_fact_has_all_tests(spark, sf0001, models):
    empty = checks.models_over(spark, sf0001, models["trip_fact"].limit(0))
    report = checks.quality_report(empty).collect()
    assert len({r["test_name"] for r in report}) == len(report) == 36


def test_not_null_counts_match_direct_counts(models):
    report = {(r["model"], r["column"]): r["failures"]
              for r in checks.not_null_report(models).collect()}
    assert len(report) == 24
    fact = models["trip_fact"]
    assert report[("trip_fact", "total_amount")] == fact.filter(F.col("total_amount").isNull()).count()


def test_each_check_catches_a_planted_fault(spark):
    # Rows made up for the test, each planting one fault.
    df = spark.createDataFrame([(1, "Green", 1), (1, "Purple", None), (2, None, 7)],
                               "id int, service string, zone int")
    parent = spark.createDataFrame([(1,), (2,)], "zone int")
    assert Q.check_not_null(df, "zone").count() == 1
    assert [tuple(r) for r in Q.check_unique(df, "id").collect()] == [(1, 2)]
    assert [tuple(r) for r in Q.check_accepted(df, "service", ["Green", "Yellow"]).collect()] == [("Purple", 1)]
    assert [tuple(r) for r in Q.check_relationship(df, "zone", parent, "zone").collect()] == [(7, 1)]
    assert Q.check_unique_combination(df, ["id"]).count() == 1


@pytest.mark.parametrize("hours,status", [(23, "pass"), (25, "warn"), (49, "error")])
def test_freshness_limits(spark, hours, status):
    import datetime as dt
    now = dt.datetime(2021, 1, 2)
    df = spark.createDataFrame([(now - dt.timedelta(hours=hours),)], "ts timestamp_ntz")
    row = Q.check_freshness(df, "ts", "2021-01-02 00:00:00").first()
    assert row["status"] == status and abs(row["age_hours"] - hours) < 1e-9


def test_freshness_of_empty_source_is_error(spark):
    df = spark.createDataFrame([], "ts timestamp_ntz")
    assert Q.check_freshness(df, "ts", "2021-01-02 00:00:00").first()["status"] == "error"


def test_contract_accepts_fact_and_refuses_drift(spark, sf001):
    fact = build_fact(spark, sf001)
    assert all(r["ok"] for r in Q.check_contract(spark, fact, FACT_CONTRACT).collect())
    drifted = fact.withColumn("vendor_id", F.col("vendor_id").cast("bigint"))
    with pytest.raises(Q.ContractError):
        Q.enforce_contract(drifted, FACT_CONTRACT)
    extra = {r["column_name"]: r for r in Q.check_contract(
        spark, fact.withColumn("x", F.lit(1)), FACT_CONTRACT).collect()}
    assert extra["x"]["declared_type"] is None and not extra["x"]["ok"]
