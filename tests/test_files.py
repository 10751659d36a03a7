"""File readers and sinks over small files the tests write (all rows made up)."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F

from meterbox.sources import files
from meterbox.sources.documents import read_json_document

HEADER = "dispatching_base_num,pickup_datetime,dropOff_datetime,PUlocationID,DOlocationID,SR_Flag,Affiliated_base_number"
SCHEMA = ("dispatching_base_num string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
          "pulocationid int, dolocationid int, sr_flag int, affiliated_base_number string")


def _write(path, lines, gz=False):
    data = "\n".join(lines) + "\n"
    if gz:
        with gzip.open(path, "wt") as f:
            f.write(data)
    else:
        with open(path, "w") as f:
            f.write(data)
    return path


def test_typed_csv_by_header_name(spark, scratch_dir):
    path = _write(os.path.join(scratch_dir, "a.csv.gz"), [
        HEADER, "B1,2019-01-01 10:00:00,2019-01-01 10:30:00,7,8,,B2",
        "B3,not a time,,x,9,1,"], gz=True)
    types = dict(p.split(" ") for p in SCHEMA.split(", "))
    rows = files.read_typed_csv(spark, path, types).orderBy("dispatching_base_num").collect()
    assert rows[0]["dropoff_datetime"] == dt.datetime(2019, 1, 1, 10, 30)
    assert rows[1]["pickup_datetime"] is None and rows[1]["pulocationid"] is None
    assert rows[1]["sr_flag"] == 1


def test_strict_fails_and_external_tolerates_surplus(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "ext")
    os.makedirs(folder)
    _write(os.path.join(folder, "b.csv"), [
        HEADER, "B1,2019-01-01 10:00:00,2019-01-01 10:30:00,7,8,,B2,surplus"])
    with pytest.raises(Exception):
        files.read_strict_csv(spark, folder, SCHEMA).collect()
    table = files.external_csv(spark, f"ext_{os.path.basename(scratch_dir).replace('-', '_')}",
                               folder, SCHEMA)
    row = table.first()
    assert row["affiliated_base_number"] == "B2" and row["pulocationid"] == 7


def test_append_files_reports_the_bad_one(spark, scratch_dir):
    good1 = _write(os.path.join(scratch_dir, "m1.csv"), [HEADER, "B1,2019-01-01 10:00:00,,1,2,,"])
    bad = _write(os.path.join(scratch_dir, "m2.csv"), [HEADER, "B2,garbage,,1,2,,"])
    good2 = _write(os.path.join(scratch_dir, "m3.csv"), [HEADER, "B3,2019-03-01 10:00:00,,1,2,,"])
    report = {r["file"]: r["status"] for r in files.append_files(
        spark, [good1, bad, good2], os.path.join(scratch_dir, "raw"), SCHEMA).collect()}
    assert report == {good1: "loaded", bad: "failed", good2: "loaded"}
    assert spark.read.parquet(os.path.join(scratch_dir, "raw")).count() == 2


def test_csv_to_parquet_skips_done_months(spark, scratch_dir):
    m1 = _write(os.path.join(scratch_dir, "x1.csv"), [HEADER, "B1,2019-01-01 10:00:00,,1,2,,"])
    m2 = _write(os.path.join(scratch_dir, "x2.csv"), [HEADER, "B2,2019-02-01 10:00:00,,1,2,,"])
    target = os.path.join(scratch_dir, "pq")
    assert files.csv_to_parquet(spark, {"2019-01": m1}, target, SCHEMA) == ["2019-01"]
    assert files.csv_to_parquet(spark, {"2019-01": m1, "2019-02": m2}, target, SCHEMA) == ["2019-02"]
    assert files.csv_to_parquet(spark, {"2019-01": m1, "2019-02": m2}, target, SCHEMA) == []
    assert spark.read.parquet(target).count() == 2


def test_parquet_by_name_widens_types(spark, scratch_dir):
    a, b, c = (os.path.join(scratch_dir, n) for n in "abc")
    spark.createDataFrame([(1, "x")], "v bigint, s string").write.parquet(a)
    spark.createDataFrame([(2.5, "y")], "v double, s string").write.parquet(b)
    spark.createDataFrame([("z",)], "s string").write.parquet(c)
    out = files.read_parquet_by_name(spark, [a, b, c])
    assert dict(out.dtypes)["v"] == "double"
    assert sorted((r["s"], r["v"]) for r in out.collect()) == [("x", 1.0), ("y", 2.5), ("z", None)]


def test_listing_and_json_documents(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "docs")
    os.makedirs(folder)
    _write(os.path.join(folder, "d1.json"), ['{"products": [', '{"brand": "A", "price": 1}]}'])
    listed = files.list_files(spark, folder).collect()
    assert [r["file_name"] for r in listed] == ["d1.json"] and listed[0]["size_bytes"] > 0
    doc = read_json_document(spark, folder).select(F.explode("products").alias("p"))
    assert doc.select("p.brand").first()[0] == "A"


def test_lookup_and_commented_table(spark, scratch_dir):
    path = _write(os.path.join(scratch_dir, "pay.csv"), ["payment_type,description", "1,Card", "2,Cash"])
    lookup = files.load_lookup(spark, path, "payment_type int, description string")
    assert lookup.count() == 2
    name = f"t_{os.path.basename(scratch_dir).replace('-', '_')}"
    table = files.ensure_table_with_comments(
        spark, name, [("id", "int", "row key"), ("note", "string", "free text")],
        os.path.join(scratch_dir, "tbl"))
    assert table.columns == ["id", "note"]
    comments = {r["col_name"]: r["comment"] for r in spark.sql(f"DESCRIBE TABLE {name}").collect()}
    assert comments["id"] == "row key"
