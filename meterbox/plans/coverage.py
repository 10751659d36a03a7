"""Which taxi zones are served: daily bitmaps that answer any range of dates.

A day's summary is a bitmap of the location IDs with a pickup, for each service and
borough. Bitmaps of several days are combined by OR, so the number of different zones
in any range of days is exact without reading the trips again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterbox.operators.joins import broadcast_if_small
from meterbox.session import run_folder
from meterbox.sources.tables import read_table

WINDOWS = (7, 28)
FIRST_DAY, LAST_DAY = "2019-01-01", "2020-12-31"


def pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """(service_type, location_id, day) of all trips with a vendor and a pickup time."""
    feeds = [read_table(spark, data_dir, f"{feed}_trips").where("VendorID is not null").select(
        F.lit(feed.capitalize()).alias("service_type"), F.col("PULocationID").alias("location_id"),
        F.col(time).cast("date").alias("day"))
        for feed, time in (("yellow", "tpep_pickup_datetime"), ("green", "lpep_pickup_datetime"))]
    return feeds[0].unionByName(feeds[1]).where("day is not null")


def daily_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Bitmaps of the zones with a pickup, per service, borough and day.

    `bucket` numbers the ranges of location IDs that one bitmap can hold.
    """
    boroughs = zones.select(F.col("locationid").cast("bigint").alias("location_id"), "borough")
    return (trips.join(broadcast_if_small(boroughs), "location_id")
            .groupBy("service_type", "borough", "day", F.bitmap_bucket_number("location_id").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("location_id")).alias("served")))


def zones_served(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """How many different zones of each borough each service served from `first` to `last`."""
    within = summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return (within.groupBy("service_type", "borough", "bucket")
            .agg(F.bitmap_count(F.bitmap_or_agg("served")).alias("n"))
            .groupBy("service_type", "borough").agg(F.sum("n").alias("zones")))


def rolling_coverage(summaries: DataFrame, zones: DataFrame, services: list[str], first: str = FIRST_DAY,
                     last: str = LAST_DAY, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """For every day, the zones served in the past days of each window, the day included.

    Days without trips have rows too. The work depends on the number of days, not of trips.
    """
    boroughs = zones.groupBy("borough").agg(F.count_distinct("locationid").alias("zones"))
    day = lambda text: F.lit(text).cast("date")
    days = F.sequence(F.date_sub(day(first), max(windows) - 1), day(last))
    calendar = boroughs.withColumn("service_type", F.explode(F.array(*map(F.lit, services)))).withColumn(
        "day", F.explode(days))
    buckets = summaries.select("service_type", "borough", "bucket").distinct()
    rows = (calendar.join(buckets, ["service_type", "borough"], "left")
            .join(summaries, ["service_type", "borough", "bucket", "day"], "left"))
    past = lambda n: Window.partitionBy("service_type", "borough", "bucket").orderBy(
        F.unix_date("day")).rangeBetween(1 - n, 0)
    counted = rows.select("service_type", "borough", "day", "zones", *(
        F.coalesce(F.bitmap_count(F.bitmap_or_agg("served").over(past(n))), F.lit(0)).alias(f"zones_{n}_days")
        for n in windows)).where(F.col("day") >= day(first))
    return counted.groupBy("service_type", "borough", "day", "zones").agg(
        *(F.sum(f"zones_{n}_days").alias(f"zones_{n}_days") for n in windows)).select(
        "service_type", "borough", "day", "zones", *(f"zones_{n}_days" for n in windows))


def borough_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones served in each borough over the past week and four weeks, from stored summaries."""
    folder, zones = run_folder(spark, "daily-zones"), read_table(spark, data_dir, "taxi_zones")
    daily_zones(pickups(spark, data_dir), zones).write.parquet(folder)
    return rolling_coverage(spark.read.parquet(folder), zones, ["Green", "Yellow"])
