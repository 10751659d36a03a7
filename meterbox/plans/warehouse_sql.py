"""Reference SQL (DuckDB dialect) stating what the warehouse models return.

The statements read the raw tables as views named ``yellow_trips``,
``green_trips``, ``payment_types`` and ``taxi_zones``. The tests run them in
DuckDB and compare their rows with the Spark models.
"""

_MONEY = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
          "improvement_surcharge", "total_amount"]

_STAGED_COMMON = """
    CAST(VendorID AS INTEGER) AS vendor_id,
    CAST(RatecodeID AS INTEGER) AS rate_code_id,
    CAST(PULocationID AS INTEGER) AS pickup_location_id,
    CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
    {p} AS pickup_datetime,
    {d} AS dropoff_datetime,
    store_and_fwd_flag,
    CAST(passenger_count AS INTEGER) AS passenger_count,
    CAST(trip_distance AS DECIMAL(18,3)) AS trip_distance,
    CAST(fare_amount AS DECIMAL(18,3)) AS fare_amount,
    CAST(extra AS DECIMAL(18,3)) AS extra,
    CAST(mta_tax AS DECIMAL(18,3)) AS mta_tax,
    CAST(tip_amount AS DECIMAL(18,3)) AS tip_amount,
    CAST(tolls_amount AS DECIMAL(18,3)) AS tolls_amount,
    CAST(improvement_surcharge AS DECIMAL(18,3)) AS improvement_surcharge,
    CAST(total_amount AS DECIMAL(18,3)) AS total_amount,
    CAST(payment_type AS INTEGER) AS payment_type"""

STAGE_YELLOW_SQL = f"""
SELECT {_STAGED_COMMON.format(p='tpep_pickup_datetime', d='tpep_dropoff_datetime')}
FROM yellow_trips WHERE VendorID IS NOT NULL
"""

STAGE_GREEN_SQL = f"""
SELECT {_STAGED_COMMON.format(p='lpep_pickup_datetime', d='lpep_dropoff_datetime')},
    CAST(trip_type AS INTEGER) AS trip_type,
    CAST(ehail_fee AS DECIMAL(18,3)) AS ehail_fee
FROM green_trips WHERE VendorID IS NOT NULL
"""

_UNION_COLUMNS = ("vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, "
                  "pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, "
                  "trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, "
                  "improvement_surcharge, total_amount, payment_type")

ALL_TRIPS_SQL = f"""
SELECT {_UNION_COLUMNS}, trip_type, ehail_fee, 'Green' AS service_type
FROM ({STAGE_GREEN_SQL}) g
UNION ALL
SELECT {_UNION_COLUMNS}, 1 AS trip_type, CAST(0 AS DECIMAL(18,3)) AS ehail_fee,
       'Yellow' AS service_type
FROM ({STAGE_YELLOW_SQL}) y
"""

_MINS = ",\n    ".join(
    f"MIN({c}) AS {c}" for c in [
        "rate_code_id", "dropoff_location_id", "dropoff_datetime", "store_and_fwd_flag",
        "passenger_count", "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax",
        "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
        "payment_type", "payment_type_description"])

CLEAN_TRIPS_SQL = f"""
WITH labelled AS (
  SELECT u.* REPLACE (COALESCE(u.payment_type, 0) AS payment_type),
         COALESCE(p.description, 'Unknown') AS payment_type_description
  FROM ({ALL_TRIPS_SQL}) u
  LEFT JOIN payment_types p ON COALESCE(u.payment_type, 0) = p.payment_type
), grouped AS (
  SELECT vendor_id, service_type, pickup_location_id, pickup_datetime,
    {_MINS}
  FROM labelled
  GROUP BY vendor_id, service_type, pickup_location_id, pickup_datetime
)
SELECT md5(concat_ws('-',
         COALESCE(CAST(vendor_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
         COALESCE(CAST(pickup_datetime AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
         COALESCE(CAST(pickup_location_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
         COALESCE(service_type, '_dbt_utils_surrogate_key_null_'))) AS trip_id,
       vendor_id, service_type, rate_code_id, pickup_location_id, dropoff_location_id,
       pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance,
       trip_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
       improvement_surcharge, total_amount, payment_type, payment_type_description
FROM grouped
"""

TRIP_FACT_SQL = f"""
SELECT c.trip_id, c.vendor_id, c.service_type, c.rate_code_id, c.pickup_location_id,
       pz.borough AS pickup_borough, pz.zone AS pickup_zone, c.dropoff_location_id,
       dz.borough AS dropoff_borough, dz.zone AS dropoff_zone, c.pickup_datetime,
       c.dropoff_datetime, c.store_and_fwd_flag, c.passenger_count, c.trip_distance,
       c.trip_type,
       CAST(date_diff('minute', date_trunc('minute', c.pickup_datetime),
                      date_trunc('minute', c.dropoff_datetime)) AS BIGINT)
         AS trip_duration_minutes,
       c.fare_amount, c.extra, c.mta_tax, c.tip_amount, c.tolls_amount, c.ehail_fee,
       c.improvement_surcharge, c.total_amount, c.payment_type, c.payment_type_description
FROM ({CLEAN_TRIPS_SQL}) c
LEFT JOIN taxi_zones pz ON c.pickup_location_id = pz.locationid
LEFT JOIN taxi_zones dz ON c.dropoff_location_id = dz.locationid
"""

DEV_WINDOW_TRIPS_SQL = (TRIP_FACT_SQL
                        .replace("FROM yellow_trips WHERE VendorID IS NOT NULL",
                                 "FROM yellow_trips WHERE VendorID IS NOT NULL AND "
                                 "tpep_pickup_datetime >= TIMESTAMP '2019-01-01 00:00:00' AND "
                                 "tpep_pickup_datetime < TIMESTAMP '2019-02-01 00:00:00'")
                        .replace("FROM green_trips WHERE VendorID IS NOT NULL",
                                 "FROM green_trips WHERE VendorID IS NOT NULL AND "
                                 "lpep_pickup_datetime >= TIMESTAMP '2019-01-01 00:00:00' AND "
                                 "lpep_pickup_datetime < TIMESTAMP '2019-02-01 00:00:00'"))

ZONE_DIMENSION_SQL = """
SELECT CAST(locationid AS INTEGER) AS location_id, borough, zone, service_zone FROM taxi_zones
"""

VENDOR_DIMENSION_SQL = f"""
SELECT vendor_id,
       CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies'
                      WHEN 2 THEN 'VeriFone Inc.'
                      WHEN 4 THEN 'Unknown/Other' END AS vendor_name
FROM (SELECT DISTINCT vendor_id FROM ({TRIP_FACT_SQL}) f) v
"""


def _mart_sql(fact_sql: str) -> str:
    sums = ",\n       ".join(
        f"CAST(SUM({c}) AS DECIMAL(38,3)) AS "
        f"{'revenue_monthly_fare' if c == 'fare_amount' else 'revenue_monthly_' + c}"
        for c in ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                  "ehail_fee", "improvement_surcharge", "total_amount"])
    return f"""
SELECT COALESCE(pickup_zone, 'Unknown Zone') AS pickup_zone, revenue_month, service_type,
       {sums},
       COUNT(trip_id) AS total_monthly_trips,
       CAST(SUM(passenger_count) AS DOUBLE) / COUNT(passenger_count) AS avg_monthly_passenger_count,
       CAST(SUM(trip_distance) AS DOUBLE) / COUNT(trip_distance) AS avg_monthly_trip_distance
FROM (SELECT *, CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month
      FROM ({fact_sql}) f0) f
GROUP BY f.pickup_zone, revenue_month, service_type
"""


MONTHLY_ZONE_REVENUE_SQL = _mart_sql(TRIP_FACT_SQL)
