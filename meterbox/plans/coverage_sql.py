"""Reference SQL (DuckDB dialect) for the zone coverage report."""

BOROUGH_COVERAGE_SQL = """
WITH served AS (
  SELECT DISTINCT t.service_type, z.borough, t.day, t.location_id FROM (
    SELECT 'Yellow' AS service_type, CAST(tpep_pickup_datetime AS DATE) AS day, PULocationID AS location_id
    FROM yellow_trips WHERE VendorID IS NOT NULL
    UNION ALL
    SELECT 'Green', CAST(lpep_pickup_datetime AS DATE), PULocationID FROM green_trips WHERE VendorID IS NOT NULL
  ) t JOIN taxi_zones z ON z.locationid = t.location_id WHERE t.day IS NOT NULL
), calendar AS (
  SELECT s.service_type, b.borough, b.zones, CAST(d.day AS DATE) AS day
  FROM (VALUES ('Green'), ('Yellow')) s(service_type),
       (SELECT borough, COUNT(DISTINCT locationid) AS zones FROM taxi_zones GROUP BY borough) b,
       generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2020-12-31', INTERVAL 1 DAY) d(day)
)
SELECT c.service_type, c.borough, c.day, c.zones,
       COUNT(DISTINCT s.location_id) FILTER (WHERE s.day > c.day - 7) AS zones_7_days,
       COUNT(DISTINCT s.location_id) AS zones_28_days
FROM calendar c LEFT JOIN served s ON s.service_type = c.service_type AND s.borough = c.borough
     AND s.day > c.day - 28 AND s.day <= c.day
GROUP BY ALL
"""
