"""The monthly load schedule of both taxi feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbox.operators.joins import broadcast_if_small
from meterbox.plans import landing
from meterbox.session import run_folder
from meterbox.sources.tables import read_table

#: Hour at which each feed is loaded on the first day of a month.
LOAD_HOURS = {"green": 9, "yellow": 10}


def replay_schedule(spark: SparkSession, feed: str, raw: DataFrame, first: str, last: str, root: str) -> DataFrame:
    """Load a feed's files of the months ``first`` to ``last`` and return the log of the runs.

    A run's date names its file and month table. All runs of the period are loaded
    in one pass, in which an identity goes to the earliest file that holds it; that
    equals loading month by month. A run whose file has no rows is logged with zeros.
    """
    months = [dt.datetime.strptime(m, "%Y-%m") for m in landing.months_between(first, last)]
    runs = spark.createDataFrame(
        [(feed, m.replace(hour=LOAD_HOURS[feed]), landing.month_file(feed, m.year, m.month)) for m in months],
        "feed string, scheduled_at timestamp_ntz, file_name string")
    loaded = landing.merge_daily(spark, feed, landing.read_months(raw, feed, first, last), root)
    counts = loaded.groupBy(F.col("filename").alias("file_name")).agg(
        F.count(F.lit(1)).alias("month_rows"), F.count_if("inserted").alias("inserted_rows"))
    return broadcast_if_small(runs).join(counts, "file_name", "left").select(
        "feed", "scheduled_at", "file_name", landing.month_table("file_name").alias("month_table"),
        F.coalesce("month_rows", F.lit(0).cast("long")).alias("month_rows"),
        F.coalesce("inserted_rows", F.lit(0).cast("long")).alias("inserted_rows"))


def run_monthly_schedule_job(spark: SparkSession, data_dir: str, first: str = "2019-01",
                             last: str = "2020-12") -> DataFrame:
    """Replay two years of monthly loads of both feeds into empty tables and return the run log."""
    root = run_folder(spark, "schedule")
    green, yellow = (replay_schedule(spark, feed, read_table(spark, data_dir, f"{feed}_trips"), first, last,
                                     f"{root}/{feed}") for feed in ("green", "yellow"))
    return green.unionByName(yellow)
