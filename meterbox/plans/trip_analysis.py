"""Travel times between zones, fares corrected by later files, and a look into one file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterbox.operators.joins import left_roles
from meterbox.operators.transforms import preview
from meterbox.plans.warehouse import build_fact, zone_dimension
from meterbox.schemas import FEED_COLUMNS, FEED_TIMES
from meterbox.sources.tables import read_table

TRIP = ["vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id"]


def zone_travel_times(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Median and 90th percentile minutes per pickup zone, drop-off zone and hour of day.

    Both are durations that occur: the smallest that 50% or 90% of the trips don't
    exceed. Trips are first counted per duration, so that a busy pair of zones is
    ranked over its distinct durations and not over its trips.
    """
    group = ["pickup_location_id", "dropoff_location_id", "pickup_hour"]
    minutes = F.col("trip_duration_minutes")
    timed = fact.filter((minutes >= 0) & F.col("pickup_location_id").isNotNull()
                        & F.col("dropoff_location_id").isNotNull())
    counts = (timed.withColumn("pickup_hour", F.hour("pickup_datetime"))
              .groupBy(*group, minutes.cast("bigint").alias("minutes")).agg(F.count("*").alias("n")))
    whole = Window.partitionBy(*group)
    ranked = (counts.withColumn("up_to", F.sum("n").over(whole.orderBy("minutes")))
              .withColumn("trips", F.sum("n").over(whole)))
    reached = lambda percent: F.min(F.when(
        100 * F.col("up_to") >= percent * F.col("trips"), F.col("minutes")))
    times = ranked.groupBy(*group).agg(F.max("trips").alias("trips"), reached(50).alias("median_minutes"),
                                       reached(90).alias("p90_minutes"))
    named = left_roles(times, zone_dimension(zones), "location_id", {
        "pickup_location_id": {"zone": "pickup_zone"}, "dropoff_location_id": {"zone": "dropoff_zone"}})
    return named.select(*group, "pickup_zone", "dropoff_zone", "trips", "median_minutes", "p90_minutes")


def fare_corrections(raw: DataFrame, feed: str) -> DataFrame:
    """Trips of one feed whose fares in the first and the last file that hold them differ.

    A trip's fare in a file is the largest among its rows there.
    """
    pickup, dropoff = FEED_TIMES[feed]
    trips = raw.select(F.col("VendorID").cast("bigint").alias("vendor_id"), F.col(pickup).alias("pickup_datetime"),
                       F.col(dropoff).alias("dropoff_datetime"),
                       F.col("PULocationID").cast("bigint").alias("pickup_location_id"),
                       F.col("DOLocationID").cast("bigint").alias("dropoff_location_id"),
                       "source_file", "fare_amount")
    by_file = trips.groupBy(*TRIP, "source_file").agg(F.max("fare_amount").alias("fare"))
    by_trip = by_file.groupBy(*TRIP).agg(
        F.min("source_file").alias("first_file"), F.max("source_file").alias("last_file"),
        F.min_by("fare", "source_file").alias("first_fare"), F.max_by("fare", "source_file").alias("last_fare"))
    corrected = by_trip.filter((F.col("first_file") != F.col("last_file"))
                               & ~F.col("first_fare").eqNullSafe(F.col("last_fare")))
    return corrected.select(F.lit(feed).alias("feed"), *by_trip.columns)


def zone_travel_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travel times over the trips of both taxi feeds."""
    return zone_travel_times(build_fact(spark, data_dir, encode_strings=False),
                             read_table(spark, data_dir, "taxi_zones"))


def redelivered_fare_corrections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare corrections of both taxi feeds."""
    return fare_corrections(read_table(spark, data_dir, "yellow_trips"), "yellow").unionByName(
        fare_corrections(read_table(spark, data_dir, "green_trips"), "green"))


def preview_trip_file_job(spark: SparkSession, data_dir: str, file_name: str = "yellow_tripdata_2020-01.csv",
                          rows: int = 100) -> DataFrame:
    """Some rows of one monthly yellow file, with its columns and their types."""
    trips = read_table(spark, data_dir, "yellow_trips").filter(F.col("source_file") == file_name)
    return preview(trips.select(*[name for name, _ in FEED_COLUMNS["yellow"]]), rows)
