"""Reference SQL (DuckDB dialect) stating what the analytic reports return."""

from meterbox.plans.warehouse_sql import MONTHLY_ZONE_REVENUE_SQL, TRIP_FACT_SQL

SHORT_TRIP_COUNT_SQL = """
SELECT COUNT(*) AS trips FROM green_trips
WHERE lpep_pickup_datetime BETWEEN TIMESTAMP '2020-11-01 00:00:00' AND TIMESTAMP '2020-12-01 00:00:00'
  AND trip_distance <= 1
"""

LONGEST_TRIP_DAY_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date FROM green_trips
WHERE trip_distance < 100
ORDER BY trip_distance DESC, CAST(lpep_pickup_datetime AS DATE) ASC NULLS LAST
LIMIT 1
"""

TOP_PICKUP_ZONE_DAY_SQL = """
SELECT g.PULocationID AS pulocationid, z.zone, SUM(g.total_amount) AS total
FROM green_trips g JOIN taxi_zones z ON g.PULocationID = z.locationid
WHERE CAST(g.lpep_pickup_datetime AS DATE) = DATE '2020-11-18'
GROUP BY g.PULocationID, z.zone
ORDER BY total DESC NULLS LAST, pulocationid ASC
LIMIT 1
"""

TOP_TIP_DROPOFF_ZONE_SQL = """
SELECT dz.zone AS dropoff_zone, g.tip_amount AS max_tip
FROM green_trips g JOIN taxi_zones dz ON g.DOLocationID = dz.locationid
WHERE g.lpep_pickup_datetime BETWEEN TIMESTAMP '2020-11-01 00:00:00' AND TIMESTAMP '2020-12-01 00:00:00'
  AND g.PULocationID IN (SELECT locationid FROM taxi_zones
                         WHERE zone = (SELECT zone FROM taxi_zones WHERE locationid = 74))
ORDER BY max_tip DESC NULLS LAST, dropoff_zone ASC
LIMIT 1
"""

TOP_TIP_DROPOFF_ZONE_BY_JOINS_SQL = """
SELECT dz.zone AS dropoff_zone, g.tip_amount AS max_tip
FROM green_trips g
JOIN taxi_zones pz ON g.PULocationID = pz.locationid
JOIN taxi_zones dz ON g.DOLocationID = dz.locationid
WHERE g.lpep_pickup_datetime BETWEEN TIMESTAMP '2020-11-01 00:00:00' AND TIMESTAMP '2020-12-01 00:00:00'
  AND pz.zone = (SELECT zone FROM taxi_zones WHERE locationid = 74)
ORDER BY max_tip DESC NULLS LAST, dropoff_zone ASC
LIMIT 1
"""

FILE_ROW_COUNTS_SQL = """
SELECT 'yellow' AS feed, source_file, COUNT(*) AS rows FROM yellow_trips GROUP BY source_file
UNION ALL
SELECT 'green' AS feed, source_file, COUNT(*) AS rows FROM green_trips GROUP BY source_file
"""

DISTINCT_PICKUP_LOCATIONS_SQL = """
SELECT COUNT(DISTINCT PULocationID) AS locations FROM yellow_trips
"""

ZERO_FARE_COUNT_SQL = """
SELECT COUNT(*) AS trips FROM yellow_trips WHERE fare_amount = 0
"""

ACTIVE_VENDORS_BY_DROPOFF_SQL = """
SELECT DISTINCT VendorID AS vendorid FROM yellow_trips
WHERE CAST(tpep_dropoff_datetime AS DATE) BETWEEN DATE '2020-03-01' AND DATE '2020-03-15'
"""

TOP_REVENUE_ZONE_YEAR_SQL = f"""
SELECT pickup_zone, CAST(SUM(revenue_monthly_total_amount) AS DECIMAL(38,3)) AS revenue
FROM ({MONTHLY_ZONE_REVENUE_SQL}) m
WHERE service_type = 'Green' AND year(revenue_month) = 2020
GROUP BY pickup_zone
ORDER BY revenue DESC NULLS LAST, pickup_zone ASC
LIMIT 1
"""

MONTHLY_TRIP_TOTAL_SQL = f"""
SELECT CAST(SUM(total_monthly_trips) AS BIGINT) AS trips
FROM ({MONTHLY_ZONE_REVENUE_SQL}) m
WHERE service_type = 'Green' AND revenue_month = DATE '2019-10-01'
"""

DAILY_PICKUP_ZONE_REVENUE_SQL = f"""
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, pickup_location_id, service_type,
       pickup_zone, COUNT(*) AS trips,
       CAST(SUM(total_amount) AS DECIMAL(38,3)) AS revenue,
       CAST(SUM(tip_amount) AS DECIMAL(38,3)) AS tips
FROM ({TRIP_FACT_SQL}) f
GROUP BY 1, 2, 3, 4
"""

LOCATION_COLUMNS_SQL = """
SELECT PULocationID, DOLocationID FROM yellow_trips
"""

TABLE_SIZE_SQL = """
SELECT COUNT(*) AS rows FROM yellow_trips
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH u AS (
  SELECT 'yellow' AS feed, source_file,
         CAST(regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) || '-01' AS DATE) AS file_month,
         CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month
  FROM yellow_trips
  UNION ALL
  SELECT 'green', source_file,
         CAST(regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) || '-01' AS DATE),
         CAST(date_trunc('month', lpep_pickup_datetime) AS DATE)
  FROM green_trips
)
SELECT feed, source_file,
       CAST((year(file_month) - year(pickup_month)) * 12 + month(file_month) - month(pickup_month)
            AS INTEGER) AS months_late,
       COUNT(*) AS rows
FROM u WHERE pickup_month < file_month
GROUP BY 1, 2, 3
"""

VENDOR_MONTHLY_ACTIVITY_SQL = f"""
SELECT vendor_id, service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month,
       COUNT(*) AS trips, CAST(SUM(total_amount) AS DECIMAL(38,3)) AS revenue,
       COUNT(DISTINCT CAST(pickup_datetime AS DATE)) AS active_days
FROM ({TRIP_FACT_SQL}) f
GROUP BY 1, 2, 3
"""
