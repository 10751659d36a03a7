"""Streaks of pickups: against reference SQL, and when rows arrive late."""

from __future__ import annotations

import datetime as dt

from meterbox.streaming import streaks
from meterbox.streaming.arrivals import raw_schema
from tests.compare import assert_same_rows, duck


def test_streaks_match_reference_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert assert_same_rows(streaks.stream_busy_streaks_job(spark, folder), duck(folder),
                                streaks.STREAM_BUSY_STREAKS_SQL) > 0


def test_late_rows_join_streaks_and_repeats_count_once(spark, scratch_dir):
    # Trips are made up for the test; times are minutes around midnight.
    at = lambda minute: dt.datetime(2020, 1, 2) + dt.timedelta(minutes=minute)
    empty = {f.name: None for f in raw_schema("yellow").fields}

    def deliver(trips):
        rows = [{**empty, "VendorID": v, "tpep_pickup_datetime": t, "PULocationID": p} for v, t, p in trips]
        spark.createDataFrame(rows, raw_schema("yellow")).write.mode("append").parquet(f"{scratch_dir}/in")

    def found():
        stored = streaks.store_pickups(spark, {"yellow": f"{scratch_dir}/in"}, f"{scratch_dir}/out")
        return {tuple(r) for r in streaks.busy_streaks(stored).collect()}

    deliver([(1, at(-10), 7), (1, at(20), 7), (1, at(20), 8), (None, at(5), 7), (1, None, 7), (1, at(5), None)])
    apart = {(7, at(-10), at(-10), 1), (7, at(20), at(20), 1), (8, at(20), at(20), 1)}
    assert found() == apart and found() == apart
    deliver([(1, at(5), 7), (1, at(5), 7), (2, at(5), 7), (1, at(20), 7)])
    assert found() == {(7, at(-10), at(20), 4), (8, at(20), at(20), 1)}
