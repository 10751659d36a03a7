"""How published trip counts and revenue changed with every trip file that arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterbox.functions.expressions import month_start
from meterbox.operators.joins import broadcast_if_small
from meterbox.plans.warehouse import DEDUP_KEYS, all_trips, stage_green, stage_yellow
from meterbox.sources.tables import read_table

EXACT_REVENUE = "decimal(38,3)"


def revenue_revisions(trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Trips and revenue of each service and month as known after each file's arrival.

    ``trips`` are staged trips with their ``source_file``. A file arrives at its earliest
    time in ``deliveries``; files not listed there arrive last, by name. A trip's amount is
    the smallest that any file has brought so far, so a later file can lower the revenue
    of months already reported. Rows first collapse per trip and file, so the running
    minimum of a trip never spans more rows than there are files.
    """
    arrivals = deliveries.groupBy(F.col("file_name").alias("source_file")).agg(F.min("arrived_at").alias("arrived_at"))
    by_file = trips.groupBy(*DEDUP_KEYS, "source_file").agg(F.min("total_amount").alias("amount"))
    arrived = by_file.join(broadcast_if_small(arrivals), "source_file", "left")
    in_turn = [F.col("arrived_at").asc_nulls_last(), F.col("source_file")]

    of_trip = Window.partitionBy(*DEDUP_KEYS).orderBy(*in_turn)
    known = F.coalesce(F.min("amount").over(of_trip.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
    before = F.coalesce(F.min("amount").over(of_trip.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    steps = arrived.select("service_type", month_start("pickup_datetime").alias("revenue_month"), "source_file",
                           "arrived_at", (F.row_number().over(of_trip) == 1).cast("bigint").alias("new_trips"),
                           (known - before).alias("change"))

    group = ["service_type", "revenue_month"]
    changes = steps.groupBy(*group, "source_file", "arrived_at").agg(
        F.sum("new_trips").alias("new_trips"), F.sum("change").cast(EXACT_REVENUE).alias("revenue_change"))
    so_far = Window.partitionBy(*group).orderBy(*in_turn).rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(*group, "source_file", "arrived_at", F.sum("new_trips").over(so_far).alias("trips"),
                          F.sum("revenue_change").over(so_far).cast(EXACT_REVENUE).alias("revenue"), "revenue_change")


def revenue_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revisions of both taxi services over all files delivered."""
    trips = all_trips(stage_green(read_table(spark, data_dir, "green_trips"), with_file=True),
                      stage_yellow(read_table(spark, data_dir, "yellow_trips"), with_file=True))
    return revenue_revisions(trips, read_table(spark, data_dir, "trip_files"))
