"""Reference SQL (DuckDB dialect) stating what the trip analyses return."""

from meterbox.plans.warehouse_sql import TRIP_FACT_SQL

ZONE_TRAVEL_TIMES_SQL = f"""
WITH fact AS ({TRIP_FACT_SQL})
SELECT pickup_location_id, dropoff_location_id, hour(pickup_datetime) AS pickup_hour,
       any_value(pickup_zone), any_value(dropoff_zone), COUNT(*) AS trips,
       quantile_disc(trip_duration_minutes, 0.5), quantile_disc(trip_duration_minutes, 0.9)
FROM fact
WHERE trip_duration_minutes >= 0 AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
GROUP BY ALL
"""


def _corrections(feed: str, pickup: str, dropoff: str) -> str:
    return f"""
SELECT '{feed}' AS feed, v, p, d, pu, dl, first_file, last_file, first_fare, last_fare FROM (
  SELECT v, p, d, pu, dl, first(f ORDER BY f) AS first_file, last(f ORDER BY f) AS last_file,
         first(fare ORDER BY f) AS first_fare, last(fare ORDER BY f) AS last_fare
  FROM (SELECT VendorID AS v, {pickup} AS p, {dropoff} AS d, PULocationID AS pu, DOLocationID AS dl,
               source_file AS f, MAX(fare_amount) AS fare FROM {feed}_trips GROUP BY ALL)
  GROUP BY v, p, d, pu, dl)
WHERE first_file <> last_file AND first_fare IS DISTINCT FROM last_fare
"""


REDELIVERED_FARE_CORRECTIONS_SQL = (
    _corrections("yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime") + "UNION ALL"
    + _corrections("green", "lpep_pickup_datetime", "lpep_dropoff_datetime"))
