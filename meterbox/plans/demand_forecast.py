"""Forecast of the daily trips of every pickup zone, learned from the months before.

The forecast starts from a zone's mean over the last four weeks and corrects it by a linear
combination of means over other spans, also of the same weekday. The combination is fitted by
least squares to the months before the forecast month, each seen from its own first day. Only
its sums of products, a few numbers, reach the driver; they are sums of whole numbers and so
don't depend on the order of the rows.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbox.operators.joins import broadcast_if_small
from meterbox.schemas import FEED_TIMES
from meterbox.session import checkpointed
from meterbox.sources.tables import read_table

MONTH = dt.date(2020, 12, 1)
TRAINING_MONTHS = 9
BASELINE_DAYS = 28
# Trips are counted over whole weeks before a month: (name, days back, whether on the same weekday only).
SPANS = [("last_4_weeks", BASELINE_DAYS, False), ("last_12_weeks", 84, False), ("last_year", 364, False),
         ("weekday_last_12_weeks", 84, True), ("weekday_last_year", 364, True)]
FEATURES = [name for name, _, _ in SPANS]
DAYS = np.array([days / 7 if same_weekday else days for _, days, same_weekday in SPANS])


def daily_pickups(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """(``pickup_location_id``, ``day``, ``trips``) of both services, repeated deliveries counted once."""
    def pickups(feed: str, rows: DataFrame) -> DataFrame:
        return rows.select(F.lit(feed).alias("feed"), F.col("VendorID").alias("vendor"), F.col(FEED_TIMES[feed][0]).alias("at"),
                           F.col("PULocationID").cast("int").alias("pickup_location_id")).dropna()

    trips = pickups("yellow", yellow).union(pickups("green", green)).distinct()
    return trips.groupBy("pickup_location_id", F.col("at").cast("date").alias("day")).agg(F.count("*").alias("trips"))


def months_up_to(month: dt.date, count: int) -> list[dt.date]:
    """The first days of ``count`` months before ``month``, and ``month`` itself."""
    number = month.year * 12 + month.month - 1
    return [dt.date(n // 12, n % 12 + 1, 1) for n in range(number - count, number + 1)]


def with_history(zones: DataFrame, daily: DataFrame, months: list[dt.date]) -> DataFrame:
    """A row per zone and day of the months, with its trips and those of each span before the month."""
    first_days = F.explode(F.array(*map(F.lit, months))).alias("month")
    grid = zones.select(F.col("locationid").cast("int").alias("pickup_location_id")).distinct().select(
        "pickup_location_id", first_days).select(
        "*", F.explode(F.sequence("month", F.last_day("month"))).alias("day")).withColumn("weekday", F.weekday("day"))
    age = F.date_diff("month", "day")
    past = daily.select("*", first_days).where((age > 0) & (age <= max(days for _, days, _ in SPANS)))

    def counts(same_weekday: bool) -> list[Column]:
        return [F.sum(F.when(age <= days, F.col("trips")).otherwise(0)).alias(name)
                for name, days, weekday_only in SPANS if weekday_only == same_weekday]

    zone = ["pickup_location_id", "month"]
    rows = (grid.join(broadcast_if_small(past.groupBy(*zone).agg(*counts(False))), zone, "left")
            .join(broadcast_if_small(past.groupBy(*zone, F.weekday("day").alias("weekday")).agg(*counts(True))),
                  [*zone, "weekday"], "left")
            .join(daily, ["pickup_location_id", "day"], "left"))
    return rows.fillna(0, ["trips", *FEATURES])


def fit_correction(rows: DataFrame) -> list[float]:
    """Factors of the span counts that best explain what the four-week mean misses.

    Without trips to learn from all factors are 0, which leaves the four-week mean.
    """
    exact = lambda c: c.cast("decimal(19,0)")
    missed = F.col("trips") * BASELINE_DAYS - F.col(FEATURES[0])
    columns = [F.col(name) for name in FEATURES]
    sums = rows.agg(*[F.sum(exact(a) * exact(b)) for a in columns for b in [*columns, missed]]).first()
    products = np.array([float(s or 0) for s in sums]).reshape(len(FEATURES), -1)
    # Counts become daily means, so that all spans weigh alike.
    matrix = products[:, :-1] / np.outer(DAYS, DAYS)
    return (np.linalg.lstsq(matrix, products[:, -1] / DAYS / BASELINE_DAYS, rcond=1e-9)[0] / DAYS).tolist()


def forecast_demand(daily: DataFrame, zones: DataFrame, month: dt.date = MONTH,
                    training_months: int = TRAINING_MONTHS) -> DataFrame:
    """Trips, four-week mean and forecast of every zone and day of ``month``.

    Trips from ``month`` on are only reported beside the forecast; they never change it.
    """
    before = daily.where(F.col("day") < F.lit(month))
    factors = fit_correction(with_history(zones, before, months_up_to(month, training_months)[:-1]))
    baseline = F.col(FEATURES[0]) / BASELINE_DAYS
    forecast = sum((F.col(name) * factor for name, factor in zip(FEATURES, factors)), baseline)
    return with_history(zones, daily, [month]).select(
        "pickup_location_id", "day", "trips", baseline.alias("baseline_trips"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast_trips"))


def zone_demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast for the last month of the trip files, beside what happened."""
    daily = daily_pickups(read_table(spark, data_dir, "yellow_trips"), read_table(spark, data_dir, "green_trips"))
    # Stored once, a row per zone and day: training and forecast read it several times.
    return forecast_demand(checkpointed(daily), read_table(spark, data_dir, "taxi_zones"))
