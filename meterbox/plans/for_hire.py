"""For-hire vehicle files: load, quarantine, stage, convert and describe them.

Monthly for-hire files arrive as CSV text with drifting headers (renamed,
missing and surplus columns), junk files and malformed lines. The loader maps
header names case-insensitively and classifies every data line:

    unreadable_file  the file holds a control character other than tab
    field_count      the line's field count differs from its header's
    bad_time         a non-empty time is not YYYY-MM-DD HH:MM:SS
    bad_number       a non-empty zone or flag is not an integral number

Good lines of readable files are the raw for-hire table; the staged model
keeps those with a dispatching base.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbox.operators.joins import broadcast_if_small
from meterbox.schemas import FOR_HIRE_COLUMNS, FOR_HIRE_NUMBER_COLUMNS, FOR_HIRE_TIME_COLUMNS
from meterbox.session import checkpointed, run_folder
from meterbox.sources import csv_lines as C
from meterbox.sources.tables import read_table

COLUMNS = [name for name, _ in FOR_HIRE_COLUMNS]
STAGED_VIEW = "stg_for_hire_trips"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank data line with its raw column texts and first failing reason."""
    parsed = C.by_header(lines, COLUMNS)
    times_ok = F.lit(True)
    for name in FOR_HIRE_TIME_COLUMNS:
        times_ok = times_ok & C.time_ok(F.col(name))
    numbers_ok = F.lit(True)
    for name in FOR_HIRE_NUMBER_COLUMNS:
        numbers_ok = numbers_ok & C.integral_ok(F.col(name))
    reason = (F.when(F.col("unreadable"), "unreadable_file")
              .when(F.col("width") != F.col("header_width"), "field_count")
              .when(~times_ok, "bad_time")
              .when(~numbers_ok, "bad_number"))
    return parsed.withColumn("reason", reason)


def typed(parsed: DataFrame) -> DataFrame:
    """Assign the declared types to the raw column texts (bad values become NULL)."""
    return parsed.withColumns({
        **{name: C.parse_time(F.col(name)) for name in FOR_HIRE_TIME_COLUMNS},
        **{name: C.integral_value(F.col(name)) for name in FOR_HIRE_NUMBER_COLUMNS},
    })


def good_rows(lines: DataFrame) -> DataFrame:
    """Typed rows of the good lines of readable files, with file name and line number."""
    good = classify_lines(lines).filter(F.col("reason").isNull())
    return typed(good).select("file_name", "line_no", *COLUMNS)


def quarantine(lines: DataFrame) -> DataFrame:
    """Every bad data line with its file, line number, reason and raw text."""
    return (classify_lines(lines).filter(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason", "line"))


def stage_for_hire(lines: DataFrame) -> DataFrame:
    """Staged for-hire trips: good lines with a non-empty dispatching base."""
    rows = good_rows(lines).filter(F.col("dispatching_base_num").isNotNull()
                                   & (F.col("dispatching_base_num") != ""))
    return rows.select("dispatching_base_num", "pickup_datetime", "dropoff_datetime",
                       F.col("pulocationid").alias("pickup_location_id"),
                       F.col("dolocationid").alias("dropoff_location_id"),
                       "sr_flag", "affiliated_base_number")


def staged_by_year(staged: DataFrame) -> DataFrame:
    """Staged trips per pickup year."""
    return (staged.groupBy(F.year("pickup_datetime").alias("pickup_year"))
            .agg(F.count(F.lit(1)).alias("trips")))


def load_report(lines: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Per file: loaded or failed, good lines loaded and bad lines left out.

    ``classified`` may pass on the lines already classified by :func:`classify_lines`.
    """
    classified = classify_lines(lines) if classified is None else classified
    per_file = classified.groupBy("file_name").agg(
        F.max(F.col("unreadable").cast("int")).alias("unreadable"),
        F.count_if(F.col("reason").isNull()).alias("good"),
        F.count_if(F.col("reason").isNotNull()).alias("bad"))
    files = lines.select("file_name").distinct()
    facts = C.file_facts(lines, []).select("file_name", "unreadable")
    report = files.join(facts, "file_name", "left").join(per_file.drop("unreadable"),
                                                         "file_name", "left")
    failed = F.coalesce(F.col("unreadable"), F.lit(False))
    return report.select(
        "file_name",
        F.when(failed, "failed").otherwise("loaded").alias("status"),
        F.when(failed, 0).otherwise(F.coalesce("good", F.lit(0))).cast("bigint").alias("rows_loaded"),
        F.when(failed, 0).otherwise(F.coalesce("bad", F.lit(0))).cast("bigint").alias("bad_lines"))


def load_files(lines: DataFrame, target: str) -> DataFrame:
    """Append the good rows of every readable file to the raw table at ``target``.

    All files land in one write job partitioned by file name, so each file
    lands whole or not at all. Bad lines are appended with their reasons to the
    table ``<target>__quarantine``. Returns the per-file load report.
    """
    from meterbox.operators.writers import by_partition_value
    classified = checkpointed(classify_lines(lines).select(
        "file_name", "line_no", "reason", "unreadable", *COLUMNS,
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")))
    good = typed(classified.filter(F.col("reason").isNull())).select("file_name", *COLUMNS)
    (by_partition_value(good, "file_name")
     .write.mode("append").partitionBy("file_name").parquet(target))
    (classified.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")
     .write.mode("append").parquet(f"{target}__quarantine"))
    return load_report(lines, classified)


def read_typed(lines: DataFrame) -> DataFrame:
    """Rows read by header name with declared types; bad values become NULL.

    Lines with the wrong field count and unreadable files are skipped.
    """
    parsed = C.by_header(lines, COLUMNS).filter(
        ~F.col("unreadable") & (F.col("width") == F.col("header_width")))
    return typed(parsed).select("file_name", *COLUMNS)


def _positional_checks(integers) -> tuple:
    times_ok = F.lit(True)
    for name in FOR_HIRE_TIME_COLUMNS:
        times_ok = times_ok & C.time_ok(F.col(name))
    numbers_ok = F.lit(True)
    for name in FOR_HIRE_NUMBER_COLUMNS:
        numbers_ok = numbers_ok & integers(F.col(name))
    return times_ok, numbers_ok


def _positional_rows(parsed: DataFrame, to_int) -> DataFrame:
    return parsed.select(
        "file_name", "dispatching_base_num",
        *[C.parse_time(F.col(n)).alias(n) for n in FOR_HIRE_TIME_COLUMNS],
        *[to_int(F.col(n)).alias(n) for n in FOR_HIRE_NUMBER_COLUMNS],
        "affiliated_base_number")


def read_strict(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bulk-load by position against the declared 7 columns; any bad line fails its file.

    Returns (rows of files without a malformed line, failed files with their
    first malformed line number).
    """
    parsed = C.by_position(lines, COLUMNS)
    times_ok, numbers_ok = _positional_checks(C.integer_ok)
    checked = parsed.withColumn("malformed", (F.col("width") != len(COLUMNS)) | ~times_ok
                                | ~numbers_ok)
    failures = (checked.filter("malformed").groupBy("file_name")
                .agg(F.min("line_no").alias("first_bad_line")))
    rows = checked.join(failures.select("file_name"), "file_name", "left_anti")
    return _positional_rows(rows, C.integer_value), failures


def read_tolerant(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Read by position, ignoring surplus trailing fields and rejecting bad lines.

    Short lines, unparseable times and non-integral zones or flags are
    rejected (not padded); returns (accepted rows, rejected lines).
    """
    parsed = C.by_position(lines, COLUMNS)
    times_ok, numbers_ok = _positional_checks(C.integral_ok)
    reason = (F.when(F.col("width") < len(COLUMNS), "field_count")
              .when(~times_ok, "bad_time").when(~numbers_ok, "bad_number"))
    checked = parsed.withColumn("reason", reason)
    rejected = checked.filter(F.col("reason").isNotNull()).select("file_name", "line_no",
                                                                   "reason", "line")
    accepted = checked.filter(F.col("reason").isNull())
    return _positional_rows(accepted, C.integral_value), rejected


def detect_types(lines: DataFrame) -> DataFrame:
    """Type found for each header column of each readable file.

    The narrowest of bigint, double, timestamp and string that every
    non-empty value parses as; a column with no non-empty value is string.
    Lines whose field count differs from the header are ignored. The work is
    one exploded aggregate over (file, column), combined on the map side.
    """
    facts = broadcast_if_small(C.file_facts(lines, []), C.FILE_LIMIT, materialize=True)
    parsed = (C.data_lines(lines).join(facts, "file_name")
              .filter(~F.col("unreadable") & (F.col("width") == F.col("header_width"))))
    cells = parsed.select("file_name", F.posexplode("fields").alias("pos", "value"))
    value = F.col("value")
    present = value.isNotNull() & (value != "")
    stats = cells.groupBy("file_name", "pos").agg(
        F.count_if(present).alias("present"),
        F.count_if(present & C.bigint_value(value).isNull()).alias("not_bigint"),
        F.count_if(present & C.double_value(value).isNull()).alias("not_double"),
        F.count_if(present & C.parse_time(value).isNull()).alias("not_time"))
    columns = (facts.filter(~F.col("unreadable") & F.col("header").isNotNull())
               .select("file_name", F.posexplode("header").alias("pos", "column_name")))
    joined = columns.join(stats, ["file_name", "pos"], "left")
    detected = (F.when(F.coalesce("present", F.lit(0)) == 0, "string")
                .when(F.col("not_bigint") == 0, "bigint")
                .when(F.col("not_double") == 0, "double")
                .when(F.col("not_time") == 0, "timestamp")
                .otherwise("string"))
    return joined.select("file_name", "column_name", (F.col("pos") + 1).cast("int").alias("ordinal"),
                         detected.alias("detected_type"))




def merged_types(detected: DataFrame) -> dict[str, str]:
    """One type per lower-cased column name across files, widened.

    bigint and double widen to double; any other disagreement gives string.
    The result is one small row per distinct column name, so it is collected.
    """
    per_name = (detected.withColumn("name", F.lower("column_name"))
                .groupBy("name").agg(F.collect_set("detected_type").alias("types")))
    merged = {}
    # One row per distinct header column name: bounded by header widths.
    for row in per_name.collect():
        types = sorted(set(row["types"]))
        if len(types) == 1:
            merged[row["name"]] = types[0]
        elif set(types) == {"bigint", "double"}:
            merged[row["name"]] = "double"
        else:
            merged[row["name"]] = "string"
    return merged


def merge_schemas(lines: DataFrame) -> DataFrame:
    """All readable files in one table aligned by column name, with widened types.

    Columns a file lacks are NULL. The types are detected with the casts used here,
    so every value of a file parses as the merged type.
    """
    types = merged_types(detect_types(lines))
    names = sorted(types, key=lambda n: (COLUMNS.index(n) if n in COLUMNS else len(COLUMNS), n))
    parsed = C.by_header(lines, names).filter(
        ~F.col("unreadable") & (F.col("width") == F.col("header_width")))

    def cast(name):
        dtype, text = types[name], F.col(name)
        if dtype == "timestamp":
            return C.parse_time(text).alias(name)
        if dtype == "bigint":
            return C.bigint_value(text).alias(name)
        if dtype == "double":
            return C.double_value(text).alias(name)
        return text.alias(name)
    return parsed.select("file_name", *[cast(n) for n in names])


def convert_to_parquet(lines: DataFrame, target: str, done_months: list[str]) -> None:
    """Write good rows as Parquet partitioned by file month, skipping months done.

    Months in ``done_months`` are filtered out before writing and dynamic
    partition overwrite replaces only the partitions this run writes, so
    existing partitions are left untouched and a second run changes nothing.
    """
    rows = good_rows(lines).withColumn(
        "file_month", F.regexp_extract("file_name", r"(\d{4}-\d{2})", 1))
    todo = rows.filter(~F.col("file_month").isin(done_months)) if done_months else rows
    from meterbox.operators.writers import by_partition_value
    (by_partition_value(todo.select("file_month", *COLUMNS), "file_month")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file_month").parquet(target))


def converted_months(spark: SparkSession, target: str) -> list[str]:
    """Months already present under ``target`` (partition folder names)."""
    from meterbox.operators.writers import table_exists
    if not table_exists(spark, target):
        return []
    # One row per stored month partition (only the partition column is read).
    rows = spark.read.parquet(target).select("file_month").distinct().collect()
    return sorted(r["file_month"] for r in rows)


# ---------------------------------------------------------------------------
# Jobs


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fhv_csv_lines")


def stage_for_hire_job(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = stage_for_hire(_lines(spark, data_dir))
    staged.createOrReplaceTempView(STAGED_VIEW)
    return staged


def for_hire_trips_staged_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_by_year(stage_for_hire(_lines(spark, data_dir)))


def quarantine_fhv_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine(_lines(spark, data_dir))


def load_for_hire_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_files(_lines(spark, data_dir), run_folder(spark, "fhv-raw"))


def read_typed_fhv_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_typed(_lines(spark, data_dir))


def read_strict_fhv_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the files that load whole; the failed files are stored beside them."""
    rows, failures = read_strict(_lines(spark, data_dir))
    failures.write.parquet(run_folder(spark, "fhv-strict-failures"))
    return rows


def read_tolerant_fhv_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the for-hire lines in place as an external table and store the rejected ones."""
    import uuid

    from meterbox.session import table_path
    from meterbox.sources.tables import external_parquet
    name = f"fhv_csv_external_{uuid.uuid4().hex[:10]}"
    rows, rejected = read_tolerant(external_parquet(spark, name, table_path(data_dir, "fhv_csv_lines")))
    rejected.write.parquet(run_folder(spark, "fhv-rejected-lines"))
    return rows


def infer_fhv_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect_types(_lines(spark, data_dir))


def merge_fhv_schemas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_schemas(_lines(spark, data_dir))


def strict_fhv_load_failures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files the strict bulk load refuses, each with its first malformed line number."""
    _, failures = read_strict(_lines(spark, data_dir))
    return failures


def tolerant_fhv_rejected_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the tolerant in-place read rejects, with file, line number and reason."""
    _, rejected = read_tolerant(_lines(spark, data_dir))
    return rejected


def base_daily_trips(staged: DataFrame) -> DataFrame:
    """Staged trips per dispatching base and pickup date, with the share of shared rides.

    A shared ride carries ``sr_flag = 1``. A base holding a large share of all
    rows is combined on the map side before the shuffle.
    """
    return (staged.groupBy("dispatching_base_num",
                           F.col("pickup_datetime").cast("date").alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(F.col("sr_flag") == 1).alias("shared_trips"))
            .withColumn("shared_share", F.col("shared_trips") / F.col("trips")))


def for_hire_base_daily_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return base_daily_trips(stage_for_hire(_lines(spark, data_dir)))
