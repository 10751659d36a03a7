"""Streaming loads of arriving monthly trip files.

A file source watches a landing folder; each micro-batch goes through
``foreachBatch`` into an ordinary batch merge, and the streaming checkpoint
records which files were processed, so a stopped query resumes at the next
unprocessed file. A small log table of loaded file names makes re-delivered
files add nothing; because every merge is insert-only by identity, replaying
a batch after a failure inserts nothing twice.

* :func:`ingest_arrivals` keeps a landed table (insert-only on the row
  fingerprint).
* :func:`maintain_zone_revenue` keeps the deduplicated trips and the monthly
  mart current: a batch touches only the pickup months of its feed's trips, and
  only those months of the feed's state and mart are written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbox.operators.aggregates import collapse_duplicates
from meterbox.operators.joins import broadcast_if_small
from meterbox.operators.merges import insert_earliest
from meterbox.operators.monthly import MonthlyTable, months_in
from meterbox.operators.writers import by_partition_value, ensure_table
from meterbox.plans import landing
from meterbox.plans.warehouse import (
    DEDUP_KEYS, as_green_trips, as_yellow_trips, label_payments, monthly_zone_revenue, stage_green, stage_yellow,
    trip_fact, with_trip_id,
)
from meterbox.schemas import CLEAN_COLUMNS, FACT_CONTRACT, FEED_COLUMNS, FEED_TIMES, struct_of

FILE_LOG_SCHEMA = "file_name string, batch_id bigint"


def raw_schema(feed: str):
    """Schema of a delivered file of ``feed`` (with its file name column)."""
    return struct_of([("source_file", "string")] + FEED_COLUMNS[feed])


def _loaded_files(spark: SparkSession, log_path: str) -> DataFrame:
    return ensure_table(spark, log_path, struct_of([("file_name", "string"), ("batch_id", "bigint")]))


def _new_files_only(spark: SparkSession, batch: DataFrame, log_path: str,
                    month: Column) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rows of files whose name no earlier batch loaded, from each name's first delivery; those files; their months.

    A micro-batch may hold several deliveries of one file name; only the
    earliest delivery (the first folder by name) counts, so a re-delivery
    adds nothing even when both copies arrive in the same batch. Files and
    the values of ``month`` in them are found in one pass over the batch.
    """
    seen = _loaded_files(spark, log_path).select(F.col("file_name").alias("source_file"))
    held = batch.where("source_file IS NOT NULL").select("source_file", "__delivery", month.alias("month")).distinct()
    held = broadcast_if_small(held.join(seen, "source_file", "left_anti"), materialize=True)
    first = held.groupBy("source_file").agg(F.min("__delivery").alias("__delivery"))
    files = broadcast_if_small(first, materialize=True)
    new = lambda rows: rows.join(files, ["source_file", "__delivery"], "left_semi")
    return new(batch).drop("__delivery"), files, new(held).select("month").distinct()


def _delivered_stream(spark: SparkSession, feed: str, source: str,
                      max_files_per_trigger: int | None) -> DataFrame:
    """A file stream of one feed, each row tagged with its delivery folder.

    Each delivery is a folder of its own; folder names sort in order of arrival.
    """
    reader = spark.readStream.schema(raw_schema(feed)).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.load(source)
    return stream.select(
        "*",
        F.regexp_extract(F.col("_metadata.file_path"), r"^(.*)/[^/]*$", 1).alias("__delivery"))


def _log_files(files: DataFrame, log_path: str, batch_id: int) -> None:
    (files.select(F.col("source_file").alias("file_name"), F.lit(batch_id).cast("bigint").alias("batch_id"))
     .write.mode("append").parquet(log_path))


def _new_by_arrival(batch: DataFrame, target: DataFrame, arrival: DataFrame | None) -> DataFrame:
    # Within one micro-batch holding several files, an identity keeps the rows
    # of the file that arrived first; files missing from the arrival order come
    # after all others, by name.
    if arrival is None:
        return insert_earliest(batch, target, "unique_row_id")
    ranked = batch.join(broadcast_if_small(arrival.select(
        F.col("file_name").alias("filename"), F.col("arrival_rank").alias("__rank"))), "filename", "left")
    order = F.struct(F.col("__rank").isNull(), "__rank", "filename")
    return insert_earliest(ranked, target, "unique_row_id", order).select(*batch.columns)


def arrival_order(deliveries: DataFrame, feed: str | None = None) -> DataFrame:
    """(file_name, arrival_rank) from a delivery log: earliest arrival first, ties by name.

    The log holds one row per delivered file, so ranking it in one ordered
    window is bounded by the number of files, not by trip rows.
    """
    log = deliveries if feed is None else deliveries.filter(F.col("feed") == feed)
    first = log.groupBy("file_name").agg(F.min("arrived_at").alias("first_arrival"))
    from pyspark.sql import Window
    return first.select("file_name", F.row_number().over(
        Window.orderBy("first_arrival", "file_name")).alias("arrival_rank"))


def ingest_arrivals(spark: SparkSession, feed: str, source: str, target_path: str,
                    checkpoint: str, arrival: DataFrame | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge every file that has arrived under ``source`` into the landed table.

    Runs the stream until all available files are processed
    (``availableNow``) and returns the landed table. Calling it again later
    processes only files that arrived since. A micro-batch may hold several
    files (``max_files_per_trigger`` bounds it); within a batch an identity
    keeps the rows of the file that arrived first, which equals merging the
    files one at a time in arrival order.
    """
    stored = landing.stored_landed_schema(feed)
    ensure_table(spark, target_path, stored)
    log_path = f"{target_path}__files"
    order = None if arrival is None else arrival.cache()

    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh, files, months = _new_files_only(spark, batch, log_path, landing.pickup_month(feed))
        rows = landing.with_pickup_month(feed, landing.fingerprint_file(feed, fresh))
        target = spark.read.schema(stored).parquet(target_path)
        months = months.withColumnRenamed("month", landing.LANDED_PARTITION)
        pruned = landing.prune_to_days(target, months, landing.LANDED_PARTITION)
        (by_partition_value(_new_by_arrival(rows, pruned, order), landing.LANDED_PARTITION).write
         .mode("append").partitionBy(landing.LANDED_PARTITION).parquet(target_path))
        _log_files(files, log_path, batch_id)

    stream = _delivered_stream(spark, feed, source, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(merge)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return landing.read_landed(spark, feed, target_path)


def maintain_zone_revenue(spark: SparkSession, sources: dict[str, str], root: str,
                          checkpoint: str, payments: DataFrame, zones: DataFrame,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the monthly zone revenue mart current as trip files of both feeds arrive.

    State is the deduplicated trips (per-key column minimums) of each feed by
    pickup month. A batch's trips are collapsed together with the stored
    minimums of their months (MIN is associative), which replaces those months
    of the state, and the mart rows of those months are recomputed. Trips of
    two feeds never share a key or a mart row, so a batch leaves the other
    feed's tables alone. Returns the mart after all available files.
    """
    log_path = f"{root}/loaded_files"
    types = dict(FACT_CONTRACT)
    columns = [c for c in CLEAN_COLUMNS if c != "trip_id"]
    others = [c for c in columns if c not in DEDUP_KEYS]
    texts = [c for c in others if types[c] == "string"]
    mart_schema = monthly_zone_revenue(spark.createDataFrame([], struct_of(FACT_CONTRACT))).schema
    states = {feed: MonthlyTable(spark, f"{root}/clean_trips_{feed}", struct_of([(c, types[c]) for c in columns]),
                                 "pickup_datetime") for feed in sources}
    marts = {feed: MonthlyTable(spark, f"{root}/monthly_zone_revenue_{feed}", mart_schema, "revenue_month")
             for feed in sources}

    def merge(feed: str):
        state, mart = states[feed], marts[feed]

        def run(batch: DataFrame, batch_id: int) -> None:
            fresh, files, held = _new_files_only(spark, batch, log_path, F.trunc(FEED_TIMES[feed][0], "month"))
            trips = (as_yellow_trips(stage_yellow(fresh)) if feed == "yellow"
                     else as_green_trips(stage_green(fresh)))
            months = months_in(held, "month")
            both = label_payments(trips, payments).select(*columns).unionByName(state.read(months))
            # One pass finds the values of all text columns; any of them may hold any of the values.
            values = both.unpivot([], texts, "column", "value").select("value").distinct()
            values = dict.fromkeys(texts, broadcast_if_small(values, materialize=True))
            state.replace(collapse_duplicates(both, DEDUP_KEYS, others, dictionaries=values), months)
            mart.replace(monthly_zone_revenue(trip_fact(with_trip_id(state.read(months)), zones)), months)
            _log_files(files, log_path, batch_id)
        return run

    for feed, source in sources.items():
        stream = _delivered_stream(spark, feed, source, max_files_per_trigger)
        query = (stream.writeStream.foreachBatch(merge(feed))
                 .option("checkpointLocation", f"{checkpoint}/{feed}")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    return reduce(DataFrame.unionByName, (mart.read() for mart in marts.values()))
