"""Reference SQL (DuckDB dialect) stating what the landing loads store."""

from meterbox.schemas import FEED_COLUMNS, FEED_TIMES

_CODES = {"vendorid", "ratecodeid", "pulocationid", "dolocationid"}


def identity_text(feed: str, with_fare: bool) -> str:
    pickup, dropoff = FEED_TIMES[feed]
    fields = ["VendorID", pickup, dropoff, "PULocationID", "DOLocationID"]
    if with_fare:
        fields += ["fare_amount", "trip_distance"]
    start = "concat(" if with_fare else "concat_ws('|', "
    return start + ", ".join(f"COALESCE(CAST({f} AS VARCHAR), '')" for f in fields) + ")"


def raw_columns(feed: str, daily: bool) -> str:
    out = []
    for name, dtype in FEED_COLUMNS[feed]:
        low = name.lower()
        if low in _CODES or (daily and low == "trip_type"):
            out.append(f"CAST({name} AS VARCHAR) AS {low}")
        elif daily and dtype == "double":
            out.append(f"CAST({name} AS DECIMAL(38,9)) AS {low}")
        else:
            out.append(f"{name} AS {low}")
    return ", ".join(out)


def _landed_sql(feed: str) -> str:
    return f"""
WITH b AS (
  SELECT md5({identity_text(feed, True)}) AS unique_row_id, source_file AS filename,
         {raw_columns(feed, False)}
  FROM {feed}_trips
), f AS (SELECT unique_row_id, MIN(filename) AS first_file FROM b GROUP BY unique_row_id)
SELECT b.* FROM b JOIN f ON b.unique_row_id = f.unique_row_id AND b.filename = f.first_file
"""


def _daily_sql(feed: str) -> str:
    pickup, _ = FEED_TIMES[feed]
    return f"""
WITH b AS (
  SELECT unhex(md5({identity_text(feed, False)})) AS unique_row_id, source_file AS filename,
         {raw_columns(feed, True)}, CAST({pickup} AS DATE) AS pickup_date
  FROM {feed}_trips
), f AS (SELECT unique_row_id, MIN(filename) AS first_file FROM b GROUP BY unique_row_id)
SELECT b.* FROM b JOIN f ON b.unique_row_id = f.unique_row_id AND b.filename = f.first_file
"""


LAND_YELLOW_FILES_SQL = _landed_sql("yellow")
LAND_GREEN_FILES_SQL = _landed_sql("green")
LAND_YELLOW_DAILY_SQL = _daily_sql("yellow")
LAND_GREEN_DAILY_SQL = _daily_sql("green")

STAGE_MONTH_FILE_SQL = f"""
SELECT md5({identity_text('green', True)}) AS unique_row_id, source_file AS filename,
       {raw_columns('green', False)}
FROM green_trips WHERE source_file = 'green_tripdata_2020-03.csv'
"""

ROWS_LOADED_BY_FILE_YEAR_SQL = f"""
SELECT COUNT(*) AS rows FROM ({LAND_YELLOW_FILES_SQL}) l
WHERE filename LIKE 'yellow_tripdata_2020%'
"""

WRITE_TRIPS_BY_DAY_SQL = f"""
SELECT l.*, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM ({LAND_YELLOW_FILES_SQL}) l
"""

WRITE_CLUSTERED_BY_DROPOFF_SQL = f"""
SELECT l.*, CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date FROM ({LAND_YELLOW_FILES_SQL}) l
"""


def _schedule_sql(feed: str, hour: int) -> str:
    pickup, dropoff = FEED_TIMES[feed]
    return f"""
SELECT '{feed}' AS feed, month + INTERVAL {hour} HOUR AS scheduled_at,
       strftime(month, '{feed}_tripdata_%Y-%m.csv') AS file_name,
       strftime(month, '{feed}_tripdata_%Y_%m') AS month_table,
       COUNT(source_file) AS month_rows, COUNT(*) FILTER (source_file = first_file) AS inserted_rows
FROM generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2020-12-01', INTERVAL 1 MONTH) m(month)
LEFT JOIN (
  SELECT source_file, MIN(source_file) OVER (
    PARTITION BY VendorID, {pickup}, {dropoff}, PULocationID, DOLocationID) AS first_file
  FROM {feed}_trips
  WHERE source_file BETWEEN '{feed}_tripdata_2019-01.csv' AND '{feed}_tripdata_2020-12.csv'
) t ON source_file = strftime(month, '{feed}_tripdata_%Y-%m.csv')
GROUP BY month"""


RUN_MONTHLY_SCHEDULE_SQL = f"{_schedule_sql('green', 9)} UNION ALL {_schedule_sql('yellow', 10)}"
