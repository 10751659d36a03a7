"""Declared shapes of the raw feeds, the staged models, the fact and the mart."""

from __future__ import annotations

import re

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 3)
MART_SUM = T.DecimalType(38, 3)

# Raw yellow feed, in file column order.
YELLOW_COLUMNS = [
    ("VendorID", "bigint"), ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"), ("passenger_count", "bigint"),
    ("trip_distance", "double"), ("RatecodeID", "bigint"), ("store_and_fwd_flag", "string"),
    ("PULocationID", "bigint"), ("DOLocationID", "bigint"), ("payment_type", "bigint"),
    ("fare_amount", "double"), ("extra", "double"), ("mta_tax", "double"),
    ("tip_amount", "double"), ("tolls_amount", "double"), ("improvement_surcharge", "double"),
    ("total_amount", "double"), ("congestion_surcharge", "double"),
]

# Raw green feed, in file column order.
GREEN_COLUMNS = [
    ("VendorID", "bigint"), ("lpep_pickup_datetime", "timestamp_ntz"),
    ("lpep_dropoff_datetime", "timestamp_ntz"), ("store_and_fwd_flag", "string"),
    ("RatecodeID", "bigint"), ("PULocationID", "bigint"), ("DOLocationID", "bigint"),
    ("passenger_count", "bigint"), ("trip_distance", "double"), ("fare_amount", "double"),
    ("extra", "double"), ("mta_tax", "double"), ("tip_amount", "double"),
    ("tolls_amount", "double"), ("ehail_fee", "double"), ("improvement_surcharge", "double"),
    ("total_amount", "double"), ("payment_type", "bigint"), ("trip_type", "bigint"),
    ("congestion_surcharge", "double"),
]

# Per feed: the pickup and drop-off timestamp column names.
FEED_TIMES = {
    "yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
}
FEED_COLUMNS = {"yellow": YELLOW_COLUMNS, "green": GREEN_COLUMNS}

# Canonical staged trip columns shared by both feeds.
STAGED_COLUMNS = [
    ("vendor_id", "int"), ("rate_code_id", "int"), ("pickup_location_id", "int"),
    ("dropoff_location_id", "int"), ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"), ("store_and_fwd_flag", "string"),
    ("passenger_count", "int"), ("trip_distance", "decimal(18,3)"),
    ("fare_amount", "decimal(18,3)"), ("extra", "decimal(18,3)"), ("mta_tax", "decimal(18,3)"),
    ("tip_amount", "decimal(18,3)"), ("tolls_amount", "decimal(18,3)"),
    ("improvement_surcharge", "decimal(18,3)"), ("total_amount", "decimal(18,3)"),
    ("payment_type", "int"),
]

MONEY_COLUMNS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount",
]

# The declared 27-column trip fact contract, in order.
FACT_CONTRACT = [
    ("trip_id", "string"), ("vendor_id", "int"), ("service_type", "string"),
    ("rate_code_id", "int"), ("pickup_location_id", "int"), ("pickup_borough", "string"),
    ("pickup_zone", "string"), ("dropoff_location_id", "int"), ("dropoff_borough", "string"),
    ("dropoff_zone", "string"), ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"), ("store_and_fwd_flag", "string"),
    ("passenger_count", "int"), ("trip_distance", "decimal(18,3)"), ("trip_type", "int"),
    ("trip_duration_minutes", "bigint"), ("fare_amount", "decimal(18,3)"),
    ("extra", "decimal(18,3)"), ("mta_tax", "decimal(18,3)"), ("tip_amount", "decimal(18,3)"),
    ("tolls_amount", "decimal(18,3)"), ("ehail_fee", "decimal(18,3)"),
    ("improvement_surcharge", "decimal(18,3)"), ("total_amount", "decimal(18,3)"),
    ("payment_type", "int"), ("payment_type_description", "string"),
]

# Column order of the deduplicated trips (the fact without zones and duration).
CLEAN_COLUMNS = [
    "trip_id", "vendor_id", "service_type", "rate_code_id", "pickup_location_id",
    "dropoff_location_id", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag",
    "passenger_count", "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
    "payment_type", "payment_type_description",
]

# Canonical for-hire columns and the types the staged model assigns them.
FOR_HIRE_COLUMNS = [
    ("dispatching_base_num", "string"), ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"), ("pulocationid", "int"), ("dolocationid", "int"),
    ("sr_flag", "int"), ("affiliated_base_number", "string"),
]
FOR_HIRE_TIME_COLUMNS = ["pickup_datetime", "dropoff_datetime"]
FOR_HIRE_NUMBER_COLUMNS = ["pulocationid", "dolocationid", "sr_flag"]


_SIMPLE_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "double": T.DoubleType(), "boolean": T.BooleanType(), "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(), "timestamp": T.TimestampType(),
    "binary": T.BinaryType(),
}


def spark_type(dtype: str) -> T.DataType:
    """The Spark type of a DDL type name used in this package."""
    match = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", dtype)
    if match:
        return T.DecimalType(int(match.group(1)), int(match.group(2)))
    return _SIMPLE_TYPES[dtype]


def struct_of(columns: list[tuple[str, str]]) -> T.StructType:
    """A nullable StructType from (name, DDL type) pairs."""
    return T.StructType([T.StructField(name, spark_type(dtype), True) for name, dtype in columns])


def ddl_of(columns: list[tuple[str, str]]) -> str:
    """A DDL column list from (name, DDL type) pairs."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns)
