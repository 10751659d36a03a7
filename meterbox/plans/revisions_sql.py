"""Reference SQL (DuckDB dialect): each month's figures counted anew after every arrival."""


def _rows(service: str, pickup: str) -> str:
    return f"""SELECT '{service}' AS service, CAST(VendorID AS INTEGER) AS v, {pickup} AS p,
       CAST(PULocationID AS INTEGER) AS l, CAST(date_trunc('month', {pickup}) AS DATE) AS m,
       CAST(total_amount AS DECIMAL(18,3)) AS amount, source_file AS f
FROM {service.lower()}_trips WHERE VendorID IS NOT NULL"""


REVENUE_REVISIONS_SQL = f"""
WITH files AS (SELECT file_name, MIN(arrived_at) AS a FROM trip_files GROUP BY ALL),
arrived AS (
  SELECT t.*, a, dense_rank() OVER (ORDER BY a NULLS LAST, f) AS turn
  FROM ({_rows('Yellow', 'tpep_pickup_datetime')} UNION ALL {_rows('Green', 'lpep_pickup_datetime')}) t
  LEFT JOIN files ON f = file_name),
steps AS (SELECT DISTINCT service, m, f, a, turn FROM arrived),
known AS (
  SELECT s.service, s.m, s.f, s.a, s.turn, v, p, l, MIN(amount) AS amount
  FROM steps s JOIN arrived r ON r.service = s.service AND r.m IS NOT DISTINCT FROM s.m AND r.turn <= s.turn
  GROUP BY ALL),
months AS (
  SELECT service, m, f, a, turn, COUNT(*) AS trips, SUM(COALESCE(amount, 0)) AS revenue FROM known GROUP BY ALL)
SELECT service, m, f, a, trips, revenue,
       revenue - COALESCE(LAG(revenue) OVER (PARTITION BY service, m ORDER BY turn), 0)
FROM months
"""
