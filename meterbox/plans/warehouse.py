"""The trip warehouse: staged feeds, deduplicated trips, dimensions, fact and mart.

Data flow (one lazy plan until the fact is stored):

    raw green  -> stage_green  -+
                                +-> all_trips -> clean_trips -> trip_fact -> monthly_zone_revenue
    raw yellow -> stage_yellow -+        payment lookup ^   zone lookup ^  -> vendor_dimension

Trip rows cross the network only at the deduplication shuffle and the mart
aggregation; the lookups travel as broadcasts behind a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbox.functions.expressions import (
    minutes_between, month_start, safe_cast, surrogate_key, vendor_name,
)
from meterbox.operators.aggregates import collapse_duplicates, exact_mean
from meterbox.operators.joins import left_roles, lookup_with_default
from meterbox.operators.transforms import conform, drop_null_keys, sample_period
from meterbox.schemas import CLEAN_COLUMNS, FACT_CONTRACT, MONEY_COLUMNS, STAGED_COLUMNS
from meterbox.sources.tables import read_table

# Raw column feeding each canonical staged column (times differ per feed).
_RAW_NAMES = {
    "vendor_id": "VendorID", "rate_code_id": "RatecodeID",
    "pickup_location_id": "PULocationID", "dropoff_location_id": "DOLocationID",
}
UNKNOWN_ZONE = "Unknown Zone"
UNKNOWN_PAYMENT = "Unknown"
DEDUP_KEYS = ["vendor_id", "service_type", "pickup_location_id", "pickup_datetime"]


def _stage(raw: DataFrame, pickup: str, dropoff: str, extra: list[tuple[str, str]],
           period: tuple | None, safe: dict[str, bool] | None = None, with_file: bool = False) -> DataFrame:
    raw = drop_null_keys(raw, "VendorID")
    if period is not None:
        raw = sample_period(raw, pickup, *period)
    raw_name = {**_RAW_NAMES, "pickup_datetime": pickup, "dropoff_datetime": dropoff}
    spec = []
    for name, dtype in STAGED_COLUMNS + extra:
        source = raw_name.get(name, name)
        if safe and name in safe:
            spec.append((safe_cast(source, dtype, safe[name]), name, dtype))
        else:
            spec.append((source, name, dtype))
    return conform(raw, spec + [("source_file", "source_file", "string")] * with_file)


def stage_yellow(raw: DataFrame, period: tuple | None = None, with_file: bool = False) -> DataFrame:
    """Staged yellow trips: rows with a vendor, canonical names, strict types.

    ``with_file`` adds the name of the file that brought a row.

    ``period`` is an optional half-open pickup window ``(start, end)`` for
    development runs; it is applied before anything else so it reaches the scan.
    """
    return _stage(raw, "tpep_pickup_datetime", "tpep_dropoff_datetime", [], period, with_file=with_file)


def stage_green(raw: DataFrame, period: tuple | None = None, strict: bool = True,
                with_file: bool = False) -> DataFrame:
    """Staged green trips: as yellow, keeping trip type and e-hail fee.

    Rate code, payment type and trip type go through :func:`safe_cast`:
    ``strict=False`` turns values that do not convert into NULL instead of
    failing the job.
    """
    return _stage(raw, "lpep_pickup_datetime", "lpep_dropoff_datetime",
                  [("trip_type", "int"), ("ehail_fee", "decimal(18,3)")], period,
                  {"rate_code_id": strict, "payment_type": strict, "trip_type": strict}, with_file)


def as_green_trips(green: DataFrame) -> DataFrame:
    """Staged green trips in the shared 20-column shape, tagged 'Green'."""
    return green.withColumn("service_type", F.lit("Green"))


def as_yellow_trips(yellow: DataFrame) -> DataFrame:
    """Staged yellow trips in the shared shape: trip type 1, e-hail fee 0, tagged 'Yellow'."""
    return yellow.withColumns({
        "trip_type": F.lit(1).cast("int"),
        "ehail_fee": F.lit(0).cast("decimal(18,3)"),
        "service_type": F.lit("Yellow"),
    })


def all_trips(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Staged green and yellow trips in one 20-column shape, tagged by service.

    Yellow rows get trip type 1 and an e-hail fee of 0. Duplicates are kept.
    """
    return as_green_trips(green).unionByName(as_yellow_trips(yellow))


def label_payments(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Trips with the label of their payment code; NULL reads 0, unknown codes read 'Unknown'."""
    return lookup_with_default(trips, payments, "payment_type", "payment_type", "description",
                               "payment_type_description", 0, UNKNOWN_PAYMENT)


def collapse_trips(labelled: DataFrame, payments: DataFrame, keys: list[str] = DEDUP_KEYS,
                   encode_strings: bool = True) -> DataFrame:
    """One row per ``keys``, every other column of a trip taking its own minimum."""
    others = [c for c in CLEAN_COLUMNS if c not in keys and c != "trip_id"]
    labels = payments.select(F.col("description").alias("label")).unionByName(
        payments.sparkSession.createDataFrame([(UNKNOWN_PAYMENT,)], "label string"))
    return collapse_duplicates(labelled, keys, others, encode_strings, {"payment_type_description": labels})


def with_trip_id(trips: DataFrame) -> DataFrame:
    """Deduplicated trips with a surrogate ``trip_id`` hashed from the columns that tell them apart."""
    return trips.withColumn("trip_id", surrogate_key(
        "vendor_id", "pickup_datetime", "pickup_location_id", "service_type")).select(*CLEAN_COLUMNS)


def clean_trips(trips: DataFrame, payments: DataFrame, encode_strings: bool = True) -> DataFrame:
    """Deduplicated trips with payment labels and a surrogate ``trip_id``.

    Payments are labelled first; then rows collapse per vendor, service, pickup zone and
    pickup time. The key is hashed once, after grouping. ``encode_strings=False`` suits
    plans that never read the flag or label columns (see :func:`collapse_duplicates`).
    """
    return with_trip_id(collapse_trips(label_payments(trips, payments), payments, encode_strings=encode_strings))


def zone_dimension(zones: DataFrame) -> DataFrame:
    """The zone lookup with its key renamed to ``location_id``."""
    return zones.select(F.col("locationid").cast("int").alias("location_id"),
                        "borough", "zone", "service_zone")


def trip_fact(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Deduplicated trips with pickup and drop-off borough and zone and duration.

    Zones come from two left joins of the broadcast lookup, so no trip is lost;
    the duration counts minute boundaries crossed.
    """
    enriched = left_roles(clean, zone_dimension(zones), "location_id", {
        "pickup_location_id": {"borough": "pickup_borough", "zone": "pickup_zone"},
        "dropoff_location_id": {"borough": "dropoff_borough", "zone": "dropoff_zone"},
    })
    enriched = enriched.withColumn(
        "trip_duration_minutes", minutes_between("pickup_datetime", "dropoff_datetime"))
    return enriched.select(*[name for name, _ in FACT_CONTRACT])


def vendor_dimension(fact: DataFrame) -> DataFrame:
    """Distinct vendors of the fact with their names where the code is known."""
    vendors = fact.select("vendor_id").distinct()
    return vendors.select("vendor_id", vendor_name("vendor_id").alias("vendor_name"))


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Monthly revenue per pickup zone name and service.

    Rows group on the raw zone name, so IDs that share a name merge, and the
    'Unknown Zone' label is applied afterwards. Sums are exact decimals; the
    two means are exact sums over counts, as doubles.
    """
    sums = [F.sum(c).cast("decimal(38,3)").alias(
        "revenue_monthly_fare" if c == "fare_amount" else f"revenue_monthly_{c}")
        for c in MONEY_COLUMNS]
    grouped = (fact.withColumn("revenue_month", month_start("pickup_datetime"))
               .groupBy("pickup_zone", "revenue_month", "service_type")
               .agg(*sums,
                    F.count("trip_id").alias("total_monthly_trips"),
                    exact_mean("passenger_count").alias("avg_monthly_passenger_count"),
                    exact_mean("trip_distance").alias("avg_monthly_trip_distance")))
    return grouped.withColumn("pickup_zone", F.coalesce("pickup_zone", F.lit(UNKNOWN_ZONE)))


# ---------------------------------------------------------------------------
# Whole-model builders over a data folder


def staged_feeds(spark: SparkSession, data_dir: str, period: tuple | None = None,
                 source_files=None) -> tuple[DataFrame, DataFrame]:
    """Staged green and yellow trips from the raw tables of ``data_dir``.

    ``source_files`` optionally restricts both feeds to a predicate on the
    delivering file's name (a Column expression on ``source_file``).
    """
    green = read_table(spark, data_dir, "green_trips")
    yellow = read_table(spark, data_dir, "yellow_trips")
    if source_files is not None:
        green = green.filter(source_files)
        yellow = yellow.filter(source_files)
    return stage_green(green, period), stage_yellow(yellow, period)


def build_fact(spark: SparkSession, data_dir: str, period: tuple | None = None,
               source_files=None, encode_strings: bool = True) -> DataFrame:
    """The trip fact over the raw tables, as one lazy plan.

    Pass ``encode_strings=False`` when only numeric, key and zone columns of
    the fact are read (marts, reports).
    """
    green, yellow = staged_feeds(spark, data_dir, period, source_files)
    payments = read_table(spark, data_dir, "payment_types")
    zones = read_table(spark, data_dir, "taxi_zones")
    return trip_fact(clean_trips(all_trips(green, yellow), payments, encode_strings), zones)


def build_clean(spark: SparkSession, data_dir: str, period: tuple | None = None) -> DataFrame:
    """Deduplicated trips over the raw tables."""
    green, yellow = staged_feeds(spark, data_dir, period)
    return clean_trips(all_trips(green, yellow), read_table(spark, data_dir, "payment_types"))


def build_mart(spark: SparkSession, data_dir: str, period: tuple | None = None) -> DataFrame:
    """The monthly zone revenue mart over the raw tables, or its months in ``period``."""
    return monthly_zone_revenue(build_fact(spark, data_dir, period, encode_strings=False))


# ---------------------------------------------------------------------------
# Jobs: (spark, data folder) -> result


def stage_yellow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged yellow trips over the whole yellow feed."""
    return stage_yellow(read_table(spark, data_dir, "yellow_trips"))


def stage_green_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged green trips over the whole green feed."""
    return stage_green(read_table(spark, data_dir, "green_trips"))


def all_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union of both staged feeds."""
    return all_trips(*staged_feeds(spark, data_dir))


def clean_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated trips of both feeds."""
    return build_clean(spark, data_dir)


def zone_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone dimension."""
    return zone_dimension(read_table(spark, data_dir, "taxi_zones"))


def trip_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact, check its contract, store it and return the stored table."""
    from meterbox.operators.writers import store_fact
    from meterbox.session import run_folder
    return store_fact(build_fact(spark, data_dir), run_folder(spark, "trip-fact"))


def vendor_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vendor dimension of all trips.

    Collapsing repeated trips loses no vendor, so the staged feeds have the same ones.
    """
    green, yellow = staged_feeds(spark, data_dir)
    return vendor_dimension(green.select("vendor_id").unionByName(yellow.select("vendor_id")))


def monthly_zone_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship monthly zone revenue mart."""
    return build_mart(spark, data_dir)


DEV_WINDOW = ("2019-01-01 00:00:00", "2019-02-01 00:00:00")


def dev_window_trips_job(spark: SparkSession, data_dir: str, start: str = DEV_WINDOW[0],
                         end: str = DEV_WINDOW[1]) -> DataFrame:
    """The trip fact of a development run restricted to ``[start, end)`` at staging."""
    return build_fact(spark, data_dir, period=(start, end))
