"""Readers over files left in storage: CSV (typed, strict, tolerant, inferred),
Parquet with drifting schemas, small lookups, monthly file lists and listings.

These are the file-based counterparts of the table-driven jobs; all of them
are one scan over the list of paths, so many months read as one job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterbox.sources.csv_lines import parse_time


def read_typed_csv(spark: SparkSession, paths, types: dict[str, str],
                   timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Read CSV (plain or gzip) with a header and assign nullable types by header name.

    Columns are matched case-insensitively; values that do not convert
    become NULL (``try_cast``), timestamps are parsed zone-free.
    """
    raw = spark.read.option("header", "true").option("inferSchema", "false").csv(paths)
    lower = {c.lower(): c for c in raw.columns}
    out = []
    for name, dtype in types.items():
        src = lower.get(name.lower())
        if src is None:
            out.append(F.lit(None).cast(dtype).alias(name))
        elif dtype == "timestamp_ntz" and timestamp_format == "yyyy-MM-dd HH:mm:ss":
            out.append(parse_time(F.col(src)).alias(name))
        elif dtype == "timestamp_ntz":
            out.append(F.try_to_timestamp(F.col(src), F.lit(timestamp_format))
                       .cast("timestamp_ntz").alias(name))
        else:
            out.append(F.col(src).try_cast(dtype).alias(name))
    return raw.select(*out)


def read_strict_csv(spark: SparkSession, paths, schema: str | T.StructType) -> DataFrame:
    """Bulk-load CSV into a positional schema, skipping the header; a bad row fails the read."""
    return (spark.read.schema(schema).option("header", "true").option("mode", "FAILFAST")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(paths))


def external_csv(spark: SparkSession, name: str, location: str, schema: str) -> DataFrame:
    """Register CSV files in place as a table that skips one header row.

    Surplus trailing fields are ignored (``PERMISSIVE``); a short row is
    padded by the CSV reader, so callers that must reject short rows should
    use the line-based reader in :mod:`meterbox.sources.csv_lines`.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING csv "
              f"OPTIONS (header 'true', mode 'PERMISSIVE', "
              f"timestampNTZFormat 'yyyy-MM-dd HH:mm:ss') LOCATION '{location}'")
    return spark.table(name)


def _wider(a: T.DataType, b: T.DataType) -> T.DataType:
    if a == b:
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    if isinstance(a, T.StringType) or isinstance(b, T.StringType):
        return T.StringType()
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
               T.DecimalType)
    if isinstance(a, numeric) and isinstance(b, numeric):
        if isinstance(a, (T.FloatType, T.DoubleType)) or isinstance(b, (T.FloatType, T.DoubleType)):
            return T.DoubleType()
        if isinstance(a, T.DecimalType) or isinstance(b, T.DecimalType):
            return T.DecimalType(38, 9)
        return T.LongType()
    return T.StringType()


def read_parquet_by_name(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read Parquet files whose schemas differ, aligned by column name.

    Files are grouped by schema (only footers are read); each column's type
    is widened across groups (integers with doubles to double, anything with
    text to string), absent columns are NULL, and the groups are unioned by
    name. Names compare case-insensitively.
    """
    groups: dict[str, list[str]] = {}
    schemas: dict[str, T.StructType] = {}
    for path in paths:
        schema = spark.read.parquet(path).schema
        key = schema.json()
        groups.setdefault(key, []).append(path)
        schemas[key] = schema
    merged: dict[str, T.DataType] = {}
    order: list[str] = []
    for schema in schemas.values():
        for field in schema.fields:
            name = field.name.lower()
            if name not in merged:
                order.append(name)
                merged[name] = field.dataType
            else:
                merged[name] = _wider(merged[name], field.dataType)
    frames = []
    for key, files in groups.items():
        df = spark.read.parquet(*files)
        present = {c.lower(): c for c in df.columns}
        frames.append(df.select(*[
            (F.col(present[n]) if n in present else F.lit(None)).cast(merged[n]).alias(n)
            for n in order]))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def load_lookup(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A small CSV lookup with a header and a declared schema."""
    return spark.read.schema(schema).option("header", "true").csv(path)


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """File name, size and modification time of every file under ``folder``.

    Uses the binary-file source with the content column pruned, so only the
    listing is read.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(folder))
    return files.select(F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
                        F.col("length").alias("size_bytes"),
                        F.col("modificationTime").alias("modified_at"))


def ensure_table_with_comments(spark: SparkSession, name: str, columns: list[tuple[str, str, str]],
                               location: str, partitioned_by: list[str] | None = None) -> DataFrame:
    """Create a typed Parquet table with column descriptions unless it exists."""
    cols = ", ".join(f"`{n}` {t} COMMENT '{c.replace(chr(39), chr(39) * 2)}'"
                     for n, t, c in columns)
    parts = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet{parts} "
              f"LOCATION '{location}'")
    return spark.table(name)


def append_files(spark: SparkSession, paths: list[str], target: str,
                 schema: str | T.StructType) -> DataFrame:
    """Append each CSV file to the Parquet table at ``target``, one write job per file.

    A file that fails to read or convert is reported and skipped while the
    others load; a job either commits all of a file's rows or none. Returns
    one status row per file (file, status, rows, error).
    """
    results = []
    for path in paths:
        try:
            df = read_strict_csv(spark, path, schema).withColumn("filename", F.lit(path))
            df.write.mode("append").parquet(target)
            rows = spark.read.parquet(target).filter(F.col("filename") == path).count()
            results.append((path, "loaded", rows, None))
        except Exception as error:
            results.append((path, "failed", 0, str(error).splitlines()[0][:500]))
    return spark.createDataFrame(results, "file string, status string, rows bigint, error string")


def csv_to_parquet(spark: SparkSession, files_by_month: dict[str, str], target: str,
                   schema: str | T.StructType) -> list[str]:
    """Convert monthly CSV files to Parquet partitioned by ``file_month``, skipping months done.

    Months already present under ``target`` are not read or rewritten
    (dynamic partition overwrite touches only the months written). Returns
    the months converted by this run.
    """
    from meterbox.operators.writers import table_exists
    done = set()
    if table_exists(spark, target):
        done = {r[0] for r in spark.read.parquet(target).select("file_month").distinct().collect()}
    todo = {m: p for m, p in files_by_month.items() if m not in done}
    if not todo:
        return []
    frames = [read_strict_csv(spark, p, schema).withColumn("file_month", F.lit(m))
              for m, p in todo.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    from meterbox.operators.writers import by_partition_value
    (by_partition_value(out, "file_month").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("file_month").parquet(target))
    return sorted(todo)
