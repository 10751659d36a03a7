"""Typical and high fares from monthly quantile sketches.

A month's fares are summarised by a KLL sketch of a few kilobytes. Sketches can be merged,
so quarters and years, or any other set of months, need no trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbox.functions.expressions import month_start
from meterbox.plans.warehouse import DEDUP_KEYS, all_trips, staged_feeds
from meterbox.session import run_folder

#: Values kept per level of a sketch. With 1000, ranks are off by about 0.3 percentage points.
SKETCH_SIZE = 1000
SHARES = (0.5, 0.9, 0.95, 0.99)
PERIODS = ("month", "quarter", "year")


def trip_fares(trips: DataFrame) -> DataFrame:
    """The smallest fare among the rows of each trip, as (service_type, month, fare)."""
    kept = trips.where("pickup_datetime is not null and fare_amount is not null")
    return kept.groupBy(*DEDUP_KEYS).agg(F.min("fare_amount").alias("fare")).select(
        "service_type", month_start("pickup_datetime").alias("month"), F.col("fare").cast("double").alias("fare"))


def monthly_fares(fares: DataFrame) -> DataFrame:
    """One summary of the fares per service and month: their number and a sketch."""
    return fares.groupBy("service_type", "month").agg(
        F.count("fare").alias("trips"), F.kll_sketch_agg_double("fare", F.lit(SKETCH_SIZE)).alias("sketch"))


def fare_percentiles(summaries: DataFrame) -> DataFrame:
    """Fares that given shares of the trips don't exceed, per month, quarter and year."""
    periods = F.explode(F.array(*(F.struct(
        F.lit(p).alias("period"), F.trunc("month", p).alias("period_start")) for p in PERIODS)))
    merged = (summaries.select("service_type", periods.alias("p"), "trips", "sketch")
              .groupBy("service_type", "p.period", "p.period_start")
              .agg(F.sum("trips").alias("trips"), F.kll_merge_agg_double("sketch").alias("sketch")))
    return merged.select("service_type", "period", "period_start", "trips", *(
        F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(f"p{round(share * 100)}") for share in SHARES))


def fare_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of the fares of all trips, from stored monthly summaries."""
    folder = run_folder(spark, "monthly-fares")
    monthly_fares(trip_fares(all_trips(*staged_feeds(spark, data_dir)))).write.parquet(folder)
    return fare_percentiles(spark.read.parquet(folder))
