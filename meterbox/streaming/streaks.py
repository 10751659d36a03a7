"""Streaks of steady demand: pickups in a zone that follow each other closely.

A file stream keeps the few columns that tell pickups apart; Spark's file sink and the
checkpoint see to it that each arriving row is stored once, also after a stop. Streaks are
then cut from all pickups stored, so late rows can lengthen a streak or join two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterbox.schemas import FEED_TIMES, struct_of
from meterbox.session import run_folder, table_path
from meterbox.streaming.arrivals import raw_schema

LONGEST_GAP = "15 minutes"
PICKUP = [("feed", "string"), ("vendor_id", "bigint"), ("pickup_location_id", "int"), ("at", "timestamp_ntz")]


def store_pickups(spark: SparkSession, sources: dict[str, str], root: str) -> DataFrame:
    """Store the pickups of all trip files that arrived since the last call; return all stored.

    ``sources`` gives the path, or a pattern of paths, that each feed's files arrive under.
    """
    queries = []
    for feed, source in sources.items():
        rows = spark.readStream.schema(raw_schema(feed)).parquet(source)
        pickups = rows.select(
            F.lit(feed).alias("feed"), F.col("VendorID").cast("bigint").alias("vendor_id"),
            F.col("PULocationID").cast("int").alias("pickup_location_id"), F.col(FEED_TIMES[feed][0]).alias("at"))
        queries.append(pickups.dropna().writeStream.format("parquet").trigger(availableNow=True)
                       .option("checkpointLocation", f"{root}/progress/{feed}").start(f"{root}/pickups/{feed}"))
    for query in queries:
        query.awaitTermination()
    stored = [spark.read.schema(struct_of(PICKUP)).parquet(f"{root}/pickups/{feed}") for feed in sources]
    together = stored[0]
    for rows in stored[1:]:
        together = together.union(rows)
    return together


def cut_streaks(rows: DataFrame, group: list[str]) -> DataFrame:
    """Join rows (``started_at``, ``ended_at``, ``pickups``) of a group that lie at most the gap apart."""
    in_order = Window.partitionBy(*group).orderBy("started_at")
    apart = F.col("started_at") > F.lag("ended_at").over(in_order) + F.expr(f"INTERVAL {LONGEST_GAP}")
    numbered = rows.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn(
        "streak", F.sum("apart").over(in_order))
    return numbered.groupBy(*group, "streak").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("pickups").alias("pickups")).drop("streak")


def busy_streaks(pickups: DataFrame) -> DataFrame:
    """The longest runs of pickups at one location without a gap of more than 15 minutes.

    Pickups are counted per second first, then joined within each day and last across
    days. So no task orders more rows than a day has seconds, or a location has pieces
    of days, however busy the location is.
    """
    moments = pickups.distinct().groupBy("pickup_location_id", "at").agg(F.count("*").alias("pickups"))
    of_day = cut_streaks(moments.select("pickup_location_id", F.col("at").cast("date").alias("day"),
                                        F.col("at").alias("started_at"), F.col("at").alias("ended_at"), "pickups"),
                         ["pickup_location_id", "day"])
    return cut_streaks(of_day.drop("day"), ["pickup_location_id"])


def stream_busy_streaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaks of both taxi services together, from the trip tables read as a stream."""
    # Patterns, since a file stream doesn't take the plain path of a single file.
    sources = {feed: table_path(data_dir, f"{feed}_trips") + "*" for feed in ("yellow", "green")}
    return busy_streaks(store_pickups(spark, sources, run_folder(spark, "busy-streaks")))


STREAM_BUSY_STREAKS_SQL = """
WITH pickups AS (
  SELECT 'yellow' AS feed, VendorID AS v, tpep_pickup_datetime AS t, PULocationID AS l FROM yellow_trips
  UNION SELECT 'green', VendorID, lpep_pickup_datetime, PULocationID FROM green_trips),
marked AS (
  SELECT l, t, feed, v, COALESCE(t > LAG(t) OVER w + INTERVAL 15 MINUTE, FALSE)::INT AS apart
  FROM pickups WHERE v IS NOT NULL AND t IS NOT NULL AND l IS NOT NULL
  WINDOW w AS (PARTITION BY l ORDER BY t, feed, v)),
numbered AS (SELECT *, SUM(apart) OVER (PARTITION BY l ORDER BY t, feed, v) AS streak FROM marked)
SELECT CAST(l AS INTEGER), MIN(t), MAX(t), COUNT(*) FROM numbered GROUP BY l, streak
"""
