"""Named Parquet tables inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterbox.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan the Parquet table ``name`` of ``data_dir``.

    Projections and filters applied later reach the scan (column pruning and
    pushed filters), so callers select only what they need.
    """
    return spark.read.parquet(table_path(data_dir, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read one Parquet file or folder."""
    return spark.read.parquet(path)


def external_parquet(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Register Parquet files left in place as a named table and return it."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")
    return spark.table(name)
