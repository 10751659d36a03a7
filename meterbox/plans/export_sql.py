"""Reference SQL (DuckDB dialect): the exported green table holds the raw rows unchanged."""

EXPORT_GREEN_TO_DATABASE_SQL = """
SELECT VendorID AS vendorid, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag,
       RatecodeID AS ratecodeid, PULocationID AS pulocationid, DOLocationID AS dolocationid,
       passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type,
       congestion_surcharge
FROM green_trips
"""
