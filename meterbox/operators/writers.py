"""Sinks and table maintenance.

Tables are Parquet folders under a path the caller chooses (on a cluster, the
shared folder named by ``spark.checkpoint.dir`` or the warehouse). Writes are
whole-job operations: a failed task is retried by Spark and a failed job
leaves no committed files, so a monthly file lands whole or not at all.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Create an empty typed Parquet table at ``path`` unless one exists; return it."""
    if not table_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def by_partition_value(df: DataFrame, *columns: str) -> DataFrame:
    """Bring the rows of each value of the partition columns together for writing.

    Adaptive execution splits a value too large for one task over several
    writers and lets one task write many small values.
    """
    return df.hint("rebalance", *(F.col(c) for c in columns))


def write_by_day(df: DataFrame, path: str, ts: str, day_column: str = "pickup_date") -> None:
    """Write partitioned by the calendar date of ``ts`` (NULL times to the NULL partition)."""
    dated = df.withColumn(day_column, F.col(ts).cast("date"))
    (by_partition_value(dated, day_column)
     .write.mode("overwrite").partitionBy(day_column).parquet(path))


def write_clustered(df: DataFrame, path: str, ts: str, cluster: list[str],
                    day_column: str = "dropoff_date") -> None:
    """Write partitioned by the date of ``ts``, rows ordered by ``cluster`` in each file.

    Sorting within a day lets Parquet row-group statistics skip groups for
    filters on the clustering columns.
    """
    dated = df.withColumn(day_column, F.col(ts).cast("date"))
    (by_partition_value(dated, day_column)
     .sortWithinPartitions(day_column, *cluster)
     .write.mode("overwrite").partitionBy(day_column).parquet(path))


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 100_000,
               properties: dict[str, str] | None = None, partitions: int | None = None) -> None:
    """Recreate a database table from the frame's schema and fill it in batches.

    Every partition opens its own connection, so ``partitions`` caps the
    number of concurrent connections to the database.
    """
    out = df.coalesce(partitions) if partitions else df
    (out.write.format("jdbc").mode("overwrite")
     .option("url", url).option("dbtable", table)
     .option("batchsize", str(batch_size))
     .options(**(properties or {}))
     .save())


def store_fact(fact: DataFrame, path: str) -> DataFrame:
    """Check the fact against its declared contract, write it and read it back."""
    from meterbox.operators.quality import enforce_contract
    from meterbox.schemas import FACT_CONTRACT
    enforce_contract(fact, FACT_CONTRACT)
    fact.write.mode("overwrite").parquet(path)
    return fact.sparkSession.read.parquet(path)
