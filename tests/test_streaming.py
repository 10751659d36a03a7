"""Streaming ingest over small files the test writes: restart, re-delivery, arrival order."""

from __future__ import annotations

import datetime as dt
import glob
import os
from urllib.parse import urlparse

from pyspark.sql import functions as F

from meterbox.operators.monthly import MonthlyTable
from meterbox.plans.warehouse import all_trips, clean_trips, monthly_zone_revenue, stage_green, stage_yellow, trip_fact
from meterbox.schemas import CLEAN_COLUMNS, FACT_CONTRACT, GREEN_COLUMNS, struct_of
from meterbox.session import checkpointed
from meterbox.streaming import arrivals


def _rows(spark, file_name, trips):
    names = [n for n, _ in GREEN_COLUMNS]
    out = []
    for vendor, minute, fare in trips:
        rec = dict.fromkeys(names)
        rec.update({"VendorID": vendor, "lpep_pickup_datetime": dt.datetime(2020, 1, 1, 0, minute),
                    "fare_amount": fare, "PULocationID": 1, "DOLocationID": 2})
        out.append((file_name, *[rec[n] for n in names]))
    return spark.createDataFrame(out, arrivals.raw_schema("green"))


def _deliver(df, folder, seq):
    path = os.path.join(folder, f"{seq:03d}")
    df.coalesce(1).write.parquet(path)


def test_a_batch_stores_no_copy_of_its_rows(spark, scratch_dir):
    # Trips made up for the test: the file that arrived first keeps the trip that both hold.
    a, b = "green_tripdata_2020-01.csv", "green_tripdata_2020-02.csv"
    for number, (name, fares) in enumerate([(a, [5.0, 6.0]), (b, [5.0, 7.0])]):
        _deliver(_rows(spark, name, [(1, 1, fare) for fare in fares]), f"{scratch_dir}/incoming", number)
    order = spark.createDataFrame([(b, 1), (a, 2)], "file_name string, arrival_rank int")
    checkpointed(spark.range(1))
    kept = set(glob.glob(f"{urlparse(spark.sparkContext.getCheckpointDir()).path}/*"))
    landed = arrivals.ingest_arrivals(spark, "green", f"{scratch_dir}/incoming/*/*.parquet", f"{scratch_dir}/landed",
                                      f"{scratch_dir}/ckpt", order)
    assert sorted((r.fare_amount, r.filename) for r in landed.collect()) == [(5.0, b), (6.0, a), (7.0, b)]
    assert kept and set(glob.glob(f"{urlparse(spark.sparkContext.getCheckpointDir()).path}/*")) == kept


def test_stored_texts_stay_minimums_and_are_listed_in_one_pass(spark, sf0001, scratch_dir, monkeypatch):
    # Flags made up for the test: each file brings another flag for the same trip.
    payments, zones = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("payment_types", "taxi_zones"))
    given, collapse = [], arrivals.collapse_duplicates
    monkeypatch.setattr(arrivals, "collapse_duplicates", lambda *args, dictionaries=None: given.append(
        dictionaries) or collapse(*args, dictionaries=dictionaries))
    for number, (flag, want) in enumerate([("N", "N"), ("Y", "N"), (None, "N"), ("A", "A")]):
        trip = _rows(spark, f"{number}.csv", [(1, 1, 5.0)]).withColumn("store_and_fwd_flag", F.lit(flag).cast("string"))
        _deliver(trip, f"{scratch_dir}/green", number)
        arrivals.maintain_zone_revenue(spark, {"green": f"{scratch_dir}/green/*/*.parquet"}, f"{scratch_dir}/mart",
                                       f"{scratch_dir}/ckpt", payments, zones)
        fact = struct_of([(c, t) for c, t in FACT_CONTRACT if c in CLEAN_COLUMNS and c != "trip_id"])
        stored = MonthlyTable(spark, f"{scratch_dir}/mart/clean_trips_green", fact, "pickup_datetime").read()
        assert [r.store_and_fwd_flag for r in stored.collect()] == [want]
    os.rename(f"{scratch_dir}/green", f"{scratch_dir}/elsewhere")
    for column in ("store_and_fwd_flag", "payment_type_description"):
        assert {r.value for r in given[-1][column].collect()} == {"A", "N", stored.first().payment_type_description}


def test_files_of_one_feed_leave_the_other_feeds_months_unwritten(spark, sf0001, scratch_dir):
    payments, zones = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("payment_types", "taxi_zones"))
    month = lambda feed: spark.read.parquet(f"{sf0001}/{feed}_trips.parquet").where("source_file LIKE '%2019-03%'")
    files = lambda: {f for f in glob.glob(f"{scratch_dir}/mart/**/*.parquet", recursive=True) if "yellow" in f}
    sources = {feed: f"{scratch_dir}/{feed}/*/*.parquet" for feed in ("yellow", "green")}
    run = lambda: arrivals.maintain_zone_revenue(spark, sources, f"{scratch_dir}/mart", f"{scratch_dir}/ckpt",
                                                 payments, zones)
    _deliver(month("yellow"), f"{scratch_dir}/yellow", 0)
    _deliver(month("green").limit(9), f"{scratch_dir}/green", 0)
    run()
    before = files()
    _deliver(month("green").withColumn("source_file", F.lit("again.csv")), f"{scratch_dir}/green", 1)
    mart = run()
    fact = trip_fact(clean_trips(all_trips(stage_green(month("green")), stage_yellow(month("yellow"))), payments), zones)
    assert sorted(map(str, mart.collect())) == sorted(map(str, monthly_zone_revenue(fact).collect()))
    assert before and files() == before
