"""Reference SQL (DuckDB dialect) for the data tests that need no CSV parsing."""

from meterbox.plans.warehouse_sql import (
    CLEAN_TRIPS_SQL, MONTHLY_ZONE_REVENUE_SQL, TRIP_FACT_SQL, VENDOR_DIMENSION_SQL,
    ZONE_DIMENSION_SQL,
)


def _unique(model: str, sql: str, column: str) -> str:
    return (f"SELECT '{model}' AS model, '{column}' AS \"column\", CAST({column} AS VARCHAR) AS value, "
            f"COUNT(*) AS occurrences FROM ({sql}) t WHERE {column} IS NOT NULL "
            f"GROUP BY {column} HAVING COUNT(*) > 1")


CHECK_UNIQUE_KEYS_SQL = "\nUNION ALL\n".join([
    _unique("clean_trips", CLEAN_TRIPS_SQL, "trip_id"),
    _unique("trip_fact", TRIP_FACT_SQL, "trip_id"),
    _unique("dim_zones", ZONE_DIMENSION_SQL, "location_id"),
    _unique("dim_vendors", VENDOR_DIMENSION_SQL, "vendor_id"),
    _unique("payment_types", "SELECT * FROM payment_types", "payment_type"),
])


def _accepted(model: str, sql: str, column: str, values: str) -> str:
    return (f"SELECT '{model}' AS model, '{column}' AS \"column\", CAST({column} AS VARCHAR) AS value, "
            f"COUNT(*) AS occurrences FROM ({sql}) t "
            f"WHERE {column} IS NOT NULL AND {column} NOT IN ({values}) GROUP BY {column}")


CHECK_ACCEPTED_VALUES_SQL = "\nUNION ALL\n".join([
    _accepted("clean_trips", CLEAN_TRIPS_SQL, "service_type", "'Green', 'Yellow'"),
    _accepted("trip_fact", TRIP_FACT_SQL, "service_type", "'Green', 'Yellow'"),
    _accepted("monthly_zone_revenue", MONTHLY_ZONE_REVENUE_SQL, "service_type", "'Green', 'Yellow'"),
    _accepted("trip_fact", TRIP_FACT_SQL, "payment_type", "1, 2, 3, 4, 5"),
])

CHECK_ZONE_RELATIONSHIPS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", CAST({c} AS INTEGER) AS value, COUNT(*) AS occurrences "
    f"FROM ({TRIP_FACT_SQL}) f WHERE {c} IS NOT NULL "
    f"AND {c} NOT IN (SELECT locationid FROM taxi_zones WHERE locationid IS NOT NULL) GROUP BY {c}"
    for c in ["pickup_location_id", "dropoff_location_id"])

CHECK_MART_GRAIN_SQL = f"""
SELECT pickup_zone, revenue_month, service_type, COUNT(*) AS occurrences
FROM ({MONTHLY_ZONE_REVENUE_SQL}) m
GROUP BY pickup_zone, revenue_month, service_type HAVING COUNT(*) > 1
"""

AUDIT_FILE_ARRIVALS_SQL = """
WITH months AS (
  SELECT strftime(m, '%Y-%m') AS file_month
  FROM generate_series(DATE '2019-01-01', DATE '2020-12-01', INTERVAL 1 MONTH) t(m)
), feeds AS (SELECT * FROM (VALUES ('yellow'), ('green'), ('fhv')) v(feed)),
expected AS (
  SELECT feed, file_month, feed || '_tripdata_' || file_month || '.csv' AS file_name
  FROM feeds, months
), d AS (
  SELECT file_name, COUNT(*) AS deliveries, (array_agg(size_bytes ORDER BY arrived_at DESC))[1] AS size_bytes,
         MAX(arrived_at) AS last_arrived_at
  FROM trip_files GROUP BY file_name
), c AS (
  SELECT file_name, SUM(n) AS row_count FROM (
    SELECT source_file AS file_name, COUNT(*) AS n FROM yellow_trips GROUP BY 1
    UNION ALL SELECT source_file, COUNT(*) FROM green_trips GROUP BY 1
    UNION ALL SELECT file_name, COUNT(*) FROM fhv_csv_lines WHERE line_no > 0 AND line <> '' GROUP BY 1
  ) u GROUP BY file_name
)
SELECT e.feed, e.file_month, e.file_name, COALESCE(d.deliveries, 0) AS deliveries,
       COALESCE(d.deliveries, 0) > 0 AS present, d.size_bytes, d.last_arrived_at,
       CAST(COALESCE(c.row_count, 0) AS BIGINT) AS row_count
FROM expected e LEFT JOIN d USING (file_name) LEFT JOIN c USING (file_name)
"""
