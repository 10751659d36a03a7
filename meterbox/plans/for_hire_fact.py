"""For-hire trips as a third feed of the warehouse: base dimension, trip fact and zone demand.

Base numbers come in mixed case; they are compared and stored in upper case.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbox.functions.expressions import minutes_between, month_start
from meterbox.operators.joins import left_roles
from meterbox.plans.for_hire import stage_for_hire
from meterbox.plans.warehouse import UNKNOWN_ZONE, build_fact, zone_dimension
from meterbox.session import run_folder
from meterbox.sources.tables import read_table

FACT_COLUMNS = [
    "dispatching_base_num", "dispatching_base_name", "dispatching_licence_status",
    "affiliated_base_number", "affiliated_base_name", "pickup_datetime", "dropoff_datetime",
    "trip_duration_minutes", "pickup_location_id", "pickup_borough", "pickup_zone",
    "dropoff_location_id", "dropoff_borough", "dropoff_zone", "sr_flag",
]


def base_number(text: Column | str) -> Column:
    """A base number with a-z read as A-Z and nothing else changed."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def registered_bases(register: DataFrame) -> DataFrame:
    """One row per registered base; of numbers that differ in case the smallest gives the facts."""
    facts = F.min_by(F.struct("base_name", "licence_status"), "base_number")
    return (register.groupBy(base_number("base_number").alias("number")).agg(facts.alias("facts"))
            .select(F.col("number").alias("base_number"), "facts.*"))


def base_dimension(staged: DataFrame, register: DataFrame) -> DataFrame:
    """Every base in the register or named by a staged trip, and whether it is registered."""
    known = registered_bases(register)
    named = staged.select(F.explode(F.array("dispatching_base_num", "affiliated_base_number")).alias("n"))
    named = named.filter(F.col("n").isNotNull()).select(base_number("n").alias("base_number")).distinct()
    others = named.join(known, "base_number", "left_anti").select(
        "base_number", F.lit(None).cast("string").alias("base_name"),
        F.lit(None).cast("string").alias("licence_status"), F.lit(False).alias("registered"))
    return known.withColumn("registered", F.lit(True)).unionByName(others)


def for_hire_trip_fact(staged: DataFrame, register: DataFrame, zones: DataFrame) -> DataFrame:
    """Staged for-hire trips, each once, with base names, zones and duration in minutes."""
    trips = staged.withColumns({name: base_number(name) for name in (
        "dispatching_base_num", "affiliated_base_number")}).distinct()
    named = left_roles(trips, registered_bases(register), "base_number", {
        "dispatching_base_num": {"base_name": "dispatching_base_name",
                                 "licence_status": "dispatching_licence_status"},
        "affiliated_base_number": {"base_name": "affiliated_base_name"},
    })
    placed = left_roles(named, zone_dimension(zones), "location_id", {
        "pickup_location_id": {"borough": "pickup_borough", "zone": "pickup_zone"},
        "dropoff_location_id": {"borough": "dropoff_borough", "zone": "dropoff_zone"},
    })
    duration = minutes_between("pickup_datetime", "dropoff_datetime").cast("bigint")
    return placed.withColumn("trip_duration_minutes", duration).select(*FACT_COLUMNS)


def monthly_zone_demand(fact: DataFrame, for_hire: DataFrame) -> DataFrame:
    """Trips per pickup zone and month for each service, with the for-hire share."""
    trips = fact.select("pickup_zone", "pickup_datetime", "service_type").unionByName(
        for_hire.select("pickup_zone", "pickup_datetime", F.lit("For-hire").alias("service_type")))
    of = lambda service: F.count_if(F.col("service_type") == service)
    return (trips.groupBy(F.coalesce("pickup_zone", F.lit(UNKNOWN_ZONE)).alias("pickup_zone"),
                          month_start("pickup_datetime").alias("trip_month"))
            .agg(of("Yellow").alias("yellow_trips"), of("Green").alias("green_trips"),
                 of("For-hire").alias("for_hire_trips"), F.count("*").alias("total_trips"))
            .withColumn("for_hire_share", F.col("for_hire_trips") / F.col("total_trips")))


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_for_hire(read_table(spark, data_dir, "fhv_csv_lines"))


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return for_hire_trip_fact(_staged(spark, data_dir), read_table(spark, data_dir, "fhv_bases"),
                              read_table(spark, data_dir, "taxi_zones"))


def for_hire_base_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the base dimension and return the stored table."""
    path = run_folder(spark, "for-hire-bases")
    base_dimension(_staged(spark, data_dir), read_table(spark, data_dir, "fhv_bases")).write.parquet(path)
    return spark.read.parquet(path)


def for_hire_trip_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the for-hire trip fact and return the stored table."""
    path = run_folder(spark, "for-hire-fact")
    _fact(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def monthly_zone_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly demand per pickup zone over all three feeds."""
    return monthly_zone_demand(build_fact(spark, data_dir, encode_strings=False), _fact(spark, data_dir))
