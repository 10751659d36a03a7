"""For-hire CSV lines: Spark parsing against a line-by-line Python reading of the same rules."""

from __future__ import annotations

import csv
import datetime as dt
import re
from decimal import Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from meterbox.plans import for_hire as H

CONTROL = re.compile(r"[\x00-\x08\x0a-\x1f\x7f]")
TIME = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
CANONICAL = ["dispatching_base_num", "pickup_datetime", "dropoff_datetime", "pulocationid",
             "dolocationid", "sr_flag", "affiliated_base_number"]


def _time(v):
    if not TIME.match(v):
        return None
    try:
        return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _integral(v):
    try:
        d = Decimal(v.strip())
    except InvalidOperation:
        return None
    return int(d) if d == d.to_integral_value() else None


def brute_force(rows):
    """(quarantine set, staged rows) computed line by line in plain Python."""
    files = {}
    for f, n, line in rows:
        files.setdefault(f, {})[n] = line
    bad, staged = set(), []
    for f, lines in files.items():
        unreadable = any(CONTROL.search(x) for x in lines.values())
        header = [h.strip().lower() for h in next(csv.reader([lines[0]]))] if 0 in lines else None
        for n, line in sorted(lines.items()):
            if n <= 0 or line.strip() == "":
                continue
            if unreadable:
                bad.add((f, n, "unreadable_file"))
                continue
            fields = next(csv.reader([line]))
            if header is None or len(fields) != len(header):
                bad.add((f, n, "field_count"))
                continue
            value = {c: (fields[header.index(c)] if c in header else "") for c in CANONICAL}
            if any(value[c] != "" and _time(value[c]) is None
                   for c in ("pickup_datetime", "dropoff_datetime")):
                bad.add((f, n, "bad_time"))
                continue
            if any(value[c] != "" and _integral(value[c]) is None
                   for c in ("pulocationid", "dolocationid", "sr_flag")):
                bad.add((f, n, "bad_number"))
                continue
            if value["dispatching_base_num"] == "":
                continue
            staged.append((value["dispatching_base_num"],
                           _time(value["pickup_datetime"]) if value["pickup_datetime"] else None,
                           _time(value["dropoff_datetime"]) if value["dropoff_datetime"] else None,
                           *[_integral(value[c]) if value[c] else None
                             for c in ("pulocationid", "dolocationid", "sr_flag")],
                           value["affiliated_base_number"] or None))
    return bad, staged


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lines(request, spark):
    from tests.conftest import data_root
    path = f"{data_root()}/{request.param}/fhv_csv_lines.parquet"
    df = spark.read.parquet(path)
    return df, [(r[0], r[1], r[2]) for r in df.collect()]


def test_quarantine_matches_line_rules(lines):
    df, rows = lines
    want, _ = brute_force(rows)
    got = {(r[0], r[1], r[2]) for r in H.quarantine(df).collect()}
    assert got == want


def test_staged_rows_match_line_rules(lines):
    df, rows = lines
    _, want = brute_force(rows)
    got = [tuple(r) for r in H.stage_for_hire(df).collect()]
    key = lambda t: tuple((x is None, str(x)) for x in t)
    assert sorted(got, key=key) == sorted(want, key=key)


def test_load_report_counts_every_line(lines):
    df, rows = lines
    report = {r["file_name"]: r for r in H.load_report(df).collect()}
    assert set(report) == {r[0] for r in rows}
    bad, _ = brute_force(rows)
    for name, r in report.items():
        bad_here = [b for b in bad if b[0] == name]
        if r["status"] == "failed":
            assert bad_here and all(b[2] == "unreadable_file" for b in bad_here)
        else:
            assert r["bad_lines"] == len(bad_here)


def test_staged_by_year_adds_up(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/fhv_csv_lines.parquet")
    staged = H.stage_for_hire(lines)
    assert H.staged_by_year(staged).agg(F.sum("trips")).first()[0] == staged.count()


# Lines below are made up for the test.
SMALL = [
    ("a.csv", 0, "dispatching_base_num,pickup_datetime,dropOff_datetime,PUlocationID,DOlocationID,SR_Flag,Affiliated_base_number,trip_note"),
    ("a.csv", 1, 'B00001,2019-01-01 10:00:00,2019-01-01 10:30:00,144.0,7,,B00002,"rider, left item"'),
    ("a.csv", 2, '"",2019-01-01 11:00:00,,12,,1,,'),
    ("a.csv", 3, "B00003,not a time,2019-01-01 10:30:00,1,2,,B3,"),
    ("a.csv", 4, "B00004,2019-01-01 10:00:00,2019-01-01 10:30:00,1.5,2,,B4,"),
    ("a.csv", 5, ""),
    ("a.csv", 6, "B00006,2019-01-01 10:00:00"),
    ("b.csv", 0, "dispatching_base_num,pickup_datetime,dropoff_datetime,PULocationID,DOLocationID,Affiliated_base_number"),
    ("b.csv", 1, "B00007,2019-02-01 10:00:00,2019-02-01 10:30:00,5,6,B7"),
    ("c.csv", 0, "dispatching_base_num,pickup_datetime,dropoff_datetime,PULocationID,DOLocationID,SR_Flag,Affiliated_base_number"),
    ("c.csv", 1, "B00008,2019-03-01 10:00\x00\x1f"),
    ("c.csv", 2, "B00009,2019-03-01 10:00:00,2019-03-01 10:30:00,5,6,,B9"),
]


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame(SMALL, "file_name string, line_no bigint, line string")


def test_small_classification(small):
    got = {(r["file_name"], r["line_no"]): r["reason"] for r in H.quarantine(small).collect()}
    assert got == {("a.csv", 3): "bad_time", ("a.csv", 4): "bad_number", ("a.csv", 6): "field_count",
                   ("c.csv", 1): "unreadable_file", ("c.csv", 2): "unreadable_file"}


def test_small_header_mapping_and_quotes(small):
    rows = {r["dispatching_base_num"]: r for r in H.stage_for_hire(small).collect()}
    assert set(rows) == {"B00001", "B00007"}
    assert rows["B00001"]["pickup_location_id"] == 144
    assert rows["B00001"]["dropoff_datetime"] == dt.datetime(2019, 1, 1, 10, 30)
    assert rows["B00007"]["sr_flag"] is None
    report = {r["file_name"]: tuple(r)[1:] for r in H.load_report(small).collect()}
    assert report == {"a.csv": ("loaded", 2, 3), "b.csv": ("loaded", 1, 0), "c.csv": ("failed", 0, 0)}


def test_small_strict_and_tolerant_readers(small):
    strict, failures = H.read_strict(small)
    assert strict.count() == 0
    assert {(r[0], r[1]) for r in failures.collect()} == {("a.csv", 1), ("b.csv", 1), ("c.csv", 1)}
    tolerant, rejected = H.read_tolerant(small)
    accepted = {r["dispatching_base_num"] for r in tolerant.collect()}
    assert accepted == {"B00001", "", "B00009"}
    assert {(r[0], r[1]) for r in rejected.collect()} == {("a.csv", 3), ("a.csv", 4), ("a.csv", 6),
                                                         ("b.csv", 1), ("c.csv", 1)}


def test_small_type_detection(small):
    types = {(r["file_name"], r["column_name"]): r["detected_type"]
             for r in H.detect_types(small).collect()}
    assert types[("a.csv", "PUlocationID")] == "double"
    assert types[("a.csv", "DOlocationID")] == "bigint"
    assert types[("a.csv", "pickup_datetime")] == "string"
    assert types[("b.csv", "pickup_datetime")] == "timestamp"
    assert ("c.csv", "SR_Flag") not in types
    merged = H.merge_schemas(small)
    assert "trip_note" in merged.columns and merged.count() == 5


def test_base_daily_trips_match_line_rules(lines):
    df, rows = lines
    _, staged = brute_force(rows)
    want = {}
    for base, pickup, _, _, _, flag, _ in staged:
        key = (base, pickup.date() if pickup else None)
        trips, shared = want.get(key, (0, 0))
        want[key] = (trips + 1, shared + (1 if flag == 1 else 0))
    got = {(r["dispatching_base_num"], r["pickup_date"]): (r["trips"], r["shared_trips"])
           for r in H.base_daily_trips(H.stage_for_hire(df)).collect()}
    assert got == want
