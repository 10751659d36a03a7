"""Analytic questions about trips, zones, fares, tips and vendors.

Each report is a function of DataFrames with its thresholds as arguments,
plus a job over a data folder using the default parameters. "Best" answers
are top-1 picks with explicit tie-breakers and NULLs ranked last, planned by
Spark as a per-partition top-k followed by a merge (no global sort).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbox.functions.expressions import month_start
from meterbox.operators.aggregates import count_distinct, count_rows, top_k
from meterbox.operators.joins import broadcast_if_small, inner_lookup, semi_join
from meterbox.operators.transforms import between_timestamps, on_dates
from meterbox.plans.warehouse import build_fact, build_mart
from meterbox.sources.tables import read_table

NOVEMBER_2020 = ("2020-11-01 00:00:00", "2020-12-01 00:00:00")


def short_trip_count(trips: DataFrame, lo: str, hi: str, miles: float = 1.0,
                     ts: str = "lpep_pickup_datetime") -> DataFrame:
    """Trips of at most ``miles`` picked up in the closed range ``[lo, hi]``."""
    picked = between_timestamps(trips, ts, lo, hi).filter(F.col("trip_distance") <= miles)
    return count_rows(picked, "trips")


def longest_trip_day(trips: DataFrame, cap: float = 100.0,
                     ts: str = "lpep_pickup_datetime") -> DataFrame:
    """Pickup date of the longest trip strictly under ``cap`` miles.

    Ties on distance go to the earliest date; a NULL date wins only if every
    tied row has one.
    """
    under = trips.filter(F.col("trip_distance") < cap).select(
        "trip_distance", F.col(ts).cast("date").alias("pickup_date"))
    best = top_k(under, [F.desc("trip_distance"), F.asc_nulls_last("pickup_date")])
    return best.select("pickup_date")


def top_pickup_zone(trips: DataFrame, zones: DataFrame, day: str,
                    ts: str = "lpep_pickup_datetime") -> DataFrame:
    """Pickup location and zone with the highest total revenue on one day."""
    on_day = on_dates(trips, ts, day).select("PULocationID", "total_amount")
    joined = inner_lookup(on_day, zones.select("locationid", "zone"),
                          on_day["PULocationID"] == zones["locationid"])
    totals = (joined.groupBy(F.col("PULocationID").alias("pulocationid"), "zone")
              .agg(F.sum("total_amount").alias("total")))
    return top_k(totals, [F.desc_nulls_last("total"), F.asc("pulocationid")])


def _origin_name(zones: DataFrame, origin_id: int):
    # The zone name of one location ID, as a scalar subquery.
    return zones.filter(F.col("locationid") == origin_id).agg(F.min("zone")).scalar()


def _largest_tip(trips_with_zone: DataFrame) -> DataFrame:
    best = top_k(trips_with_zone.select("dropoff_zone", F.col("tip_amount").alias("max_tip")),
                 [F.desc_nulls_last("max_tip"), F.asc("dropoff_zone")])
    return best.select("dropoff_zone", "max_tip")


def _dropoff_zones(zones: DataFrame) -> DataFrame:
    return zones.select(F.col("locationid").alias("__do_id"), F.col("zone").alias("dropoff_zone"))


def top_tip_zone_semi(trips: DataFrame, zones: DataFrame, origin_id: int, lo: str, hi: str,
                      ts: str = "lpep_pickup_datetime") -> DataFrame:
    """Drop-off zone of the largest tip from the zone named like ``origin_id``.

    The origin is every location ID carrying that zone name, found with an
    IN-subquery (a semi join).
    """
    window = between_timestamps(trips, ts, lo, hi).select("PULocationID", "DOLocationID",
                                                          "tip_amount")
    origin_ids = zones.filter(F.col("zone") == _origin_name(zones, origin_id)).select(
        F.col("locationid").alias("PULocationID"))
    from_origin = semi_join(window, broadcast_if_small(origin_ids), "PULocationID")
    dz = _dropoff_zones(zones)
    with_zone = inner_lookup(from_origin, dz, from_origin["DOLocationID"] == dz["__do_id"])
    return _largest_tip(with_zone)


def top_tip_zone_join(trips: DataFrame, zones: DataFrame, origin_id: int, lo: str, hi: str,
                      ts: str = "lpep_pickup_datetime") -> DataFrame:
    """The same answer as :func:`top_tip_zone_semi`, joining the zones twice."""
    window = between_timestamps(trips, ts, lo, hi).select("PULocationID", "DOLocationID",
                                                          "tip_amount")
    pz = zones.select(F.col("locationid").alias("__pu_id"), F.col("zone").alias("pickup_zone"))
    dz = _dropoff_zones(zones)
    joined = inner_lookup(window, pz, window["PULocationID"] == pz["__pu_id"])
    joined = inner_lookup(joined, dz, joined["DOLocationID"] == dz["__do_id"])
    from_origin = joined.filter(F.col("pickup_zone") == _origin_name(zones, origin_id))
    return _largest_tip(from_origin)


def file_row_counts(feeds: dict[str, DataFrame]) -> DataFrame:
    """Row count of each delivered file, per feed; counts add up to the table sizes."""
    parts = [df.select(F.lit(feed).alias("feed"), "source_file") for feed, df in feeds.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("feed", "source_file").agg(F.count(F.lit(1)).alias("rows"))


def distinct_pickup_locations(trips: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL pickup locations."""
    return count_distinct(trips, "PULocationID", "locations")


def approx_distinct_pickup_zones_by_month(trips: DataFrame, ts: str = "tpep_pickup_datetime",
                                          rsd: float = 0.01) -> DataFrame:
    """Approximate distinct pickup locations per pickup month, with exact trip counts.

    HyperLogLog++ sketches merge partially on the map side, so memory per
    group stays constant however many rows a month holds. ``rsd`` is the
    target relative standard deviation.
    """
    return (trips.withColumn("pickup_month", month_start(ts))
            .groupBy("pickup_month")
            .agg(F.approx_count_distinct("PULocationID", rsd).alias("approx_locations"),
                 F.count(F.lit(1)).alias("trips")))


def zero_fare_count(trips: DataFrame) -> DataFrame:
    """Trips whose fare is exactly zero."""
    return count_rows(trips.filter(F.col("fare_amount") == 0), "trips")


def active_vendors(trips: DataFrame, first: str, last: str, ts: str = "tpep_dropoff_datetime",
                   day_column: str | None = None) -> DataFrame:
    """Distinct vendors with a drop-off on the days ``first`` to ``last``.

    Pass ``day_column`` when reading a table partitioned by drop-off date, so
    the filter prunes partitions instead of reading every file. The vendor
    column is found by name whatever its case (raw ``VendorID`` or landed
    ``vendorid``).
    """
    if day_column:
        picked = on_dates(trips, day_column, first, last, is_date=True)
    else:
        picked = on_dates(trips, ts, first, last)
    vendor = next(c for c in trips.columns if c.lower() == "vendorid")
    return picked.select(F.col(vendor).cast("bigint").alias("vendorid")).distinct()


def top_revenue_zone(mart: DataFrame, service: str, year: int) -> DataFrame:
    """Best pickup zone by total revenue for one service and year."""
    picked = mart.filter((F.col("service_type") == service)
                         & (F.year("revenue_month") == year))
    totals = picked.groupBy("pickup_zone").agg(
        F.sum("revenue_monthly_total_amount").cast("decimal(38,3)").alias("revenue"))
    return top_k(totals, [F.desc_nulls_last("revenue"), F.asc("pickup_zone")])


def monthly_trip_total(mart: DataFrame, service: str, year: int, month: int) -> DataFrame:
    """Trips of one service in one month, adding the mart's counts across zones."""
    picked = mart.filter((F.col("service_type") == service)
                         & (F.col("revenue_month") == F.make_date(F.lit(year), F.lit(month),
                                                                  F.lit(1))))
    return picked.agg(F.sum("total_monthly_trips").cast("bigint").alias("trips"))


def daily_pickup_zone_revenue(fact: DataFrame) -> DataFrame:
    """Daily revenue, tips and trips per pickup location and service."""
    daily = fact.withColumn("pickup_date", F.col("pickup_datetime").cast("date"))
    return (daily.groupBy("pickup_date", "pickup_location_id", "service_type", "pickup_zone")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("total_amount").cast("decimal(38,3)").alias("revenue"),
                 F.sum("tip_amount").cast("decimal(38,3)").alias("tips"))
            .select("pickup_date", "pickup_location_id", "service_type", "pickup_zone",
                    "trips", "revenue", "tips"))


# ---------------------------------------------------------------------------
# Jobs with the default parameters


def short_trip_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return short_trip_count(read_table(spark, data_dir, "green_trips"), *NOVEMBER_2020)


def longest_trip_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return longest_trip_day(read_table(spark, data_dir, "green_trips"))


def top_pickup_zone_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_pickup_zone(read_table(spark, data_dir, "green_trips"),
                           read_table(spark, data_dir, "taxi_zones"), "2020-11-18")


def top_tip_dropoff_zone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_tip_zone_semi(read_table(spark, data_dir, "green_trips"),
                             read_table(spark, data_dir, "taxi_zones"), 74, *NOVEMBER_2020)


def top_tip_dropoff_zone_by_joins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_tip_zone_join(read_table(spark, data_dir, "green_trips"),
                             read_table(spark, data_dir, "taxi_zones"), 74, *NOVEMBER_2020)


def file_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_row_counts({"yellow": read_table(spark, data_dir, "yellow_trips"),
                            "green": read_table(spark, data_dir, "green_trips")})


def distinct_pickup_locations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_pickup_locations(read_table(spark, data_dir, "yellow_trips"))


def approx_distinct_pickup_zones_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_pickup_zones_by_month(read_table(spark, data_dir, "yellow_trips"))


def zero_fare_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zero_fare_count(read_table(spark, data_dir, "yellow_trips"))


def active_vendors_by_dropoff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_vendors(read_table(spark, data_dir, "yellow_trips"), "2020-03-01", "2020-03-15")


def top_revenue_zone_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_revenue_zone(build_mart(spark, data_dir, ("2020-01-01", "2021-01-01")), "Green", 2020)


def monthly_trip_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_trip_total(build_mart(spark, data_dir, ("2019-10-01", "2019-11-01")), "Green", 2019, 10)


def daily_pickup_zone_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_pickup_zone_revenue(build_fact(spark, data_dir, encode_strings=False))


def table_size(df: DataFrame) -> DataFrame:
    """Row count of a table, external table, mart or staged view.

    Only the row count is needed, so the scan reads no data columns.
    """
    return count_rows(df, "rows")


def location_columns(trips: DataFrame, columns: list[str]) -> DataFrame:
    """A scan of just the named location columns (one or two), as in pruning checks."""
    return trips.select(*columns)


def location_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup and drop-off locations of every yellow trip (a two-column scan)."""
    return location_columns(read_table(spark, data_dir, "yellow_trips"),
                            ["PULocationID", "DOLocationID"])


def table_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the yellow feed."""
    return table_size(read_table(spark, data_dir, "yellow_trips"))


def late_arrivals(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows per delivered file whose pickup falls before the file's month, by months late.

    ``months_late`` is the whole months between the pickup month and the
    file's month (1 = the previous month). Pickups in or after the file's
    month and NULL pickups are not late.
    """
    from meterbox.schemas import FEED_TIMES
    parts = []
    for feed, df in feeds.items():
        pickup, _ = FEED_TIMES[feed]
        file_month = F.to_date(F.concat(F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1),
                                        F.lit("-01")))
        parts.append(df.select(F.lit(feed).alias("feed"), "source_file",
                               file_month.alias("file_month"),
                               month_start(pickup).alias("pickup_month")))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    late = union.filter(F.col("pickup_month") < F.col("file_month")).withColumn(
        "months_late", F.months_between("file_month", "pickup_month").cast("int"))
    return late.groupBy("feed", "source_file", "months_late").agg(
        F.count(F.lit(1)).alias("rows"))


def vendor_monthly_activity(fact: DataFrame) -> DataFrame:
    """Trips, revenue and distinct active pickup days per vendor, service and month."""
    monthly = fact.withColumn("revenue_month", month_start("pickup_datetime")).withColumn(
        "pickup_day", F.col("pickup_datetime").cast("date"))
    return monthly.groupBy("vendor_id", "service_type", "revenue_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").cast("decimal(38,3)").alias("revenue"),
        F.count_distinct("pickup_day").alias("active_days"))


def late_arrival_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrivals({"yellow": read_table(spark, data_dir, "yellow_trips"),
                          "green": read_table(spark, data_dir, "green_trips")})


def vendor_monthly_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_monthly_activity(build_fact(spark, data_dir, encode_strings=False))
