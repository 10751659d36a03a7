"""Parse CSV files held as a table of text lines: (file_name, line_no, line).

Line 0 of each file is its header. Parsing is pure Column expressions — a
regular-expression split that respects double-quote quoting, then per-field
unquoting — so it runs inside whole-stage code generation with no Python
worker. Per-file facts (header, control characters) are aggregated to one
row per file and broadcast back to the lines behind a size check; the number
of files, not the number of lines, bounds that side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbox.operators.joins import broadcast_if_small

# Split on commas followed by an even number of double quotes (outside quotes).
FIELD_SPLIT = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
# A control character other than tab marks a file as unreadable.
CONTROL_CHARACTER = r"[\p{Cntrl}&&[^\t]]"
# The only accepted timestamp text: YYYY-MM-DD HH:MM:SS.
TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):([0-5]\d):([0-5]\d)$"
INTEGER_PATTERN = r"^[+-]?\d+$"
DOUBLE_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# A whole number, which may be written with a decimal point and zeros.
INTEGRAL_PATTERN = r"^[+-]?\d+(\.0*)?$"
# Per-file facts of at most this many files are shipped to every task.
FILE_LIMIT = 100_000


def split_fields(line: Column) -> Column:
    """The line's fields, unquoted: an empty field is NULL, a quoted ``""`` is ''."""
    tokens = F.split(line, FIELD_SPLIT, -1)
    return F.transform(tokens, lambda t: (
        F.when(t == "", F.lit(None).cast("string"))
        .when((F.length(t) >= 2) & t.startswith('"') & t.endswith('"'),
              F.regexp_replace(F.substring(t, F.lit(2), F.length(t) - 2), '""', '"'))
        .otherwise(t)))


def is_blank(line: Column) -> Column:
    """A line with nothing but white space."""
    return F.trim(line) == ""


def parse_time(text: Column) -> Column:
    """TIMESTAMP_NTZ of a ``YYYY-MM-DD HH:MM:SS`` text, NULL if it is not one."""
    parts = [F.regexp_extract(text, TIME_PATTERN, i).cast("int") for i in range(1, 7)]
    return F.when(text.rlike(TIME_PATTERN), F.try_make_timestamp_ntz(*parts))


def time_ok(text: Column) -> Column:
    """Empty, or a valid ``YYYY-MM-DD HH:MM:SS`` time."""
    return F.coalesce(text == "", F.lit(False)) | text.isNull() | parse_time(text).isNotNull()


def integral_value(text: Column) -> Column:
    """Integer of a text holding an integral number (``144.0`` is 144), else NULL."""
    number = F.trim(text)
    return F.when(number.rlike(INTEGRAL_PATTERN), F.substring_index(number, ".", 1).try_cast("int"))


def integral_ok(text: Column) -> Column:
    """Empty, or an integral number."""
    return F.coalesce(text == "", F.lit(False)) | text.isNull() | integral_value(text).isNotNull()


def integer_value(text: Column) -> Column:
    """Integer of a strictly integer text (digits only), else NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def bigint_value(text: Column) -> Column:
    """64-bit integer of a text of digits that fits one, else NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def double_value(text: Column) -> Column:
    """Double of a decimal number, which may have an exponent, else NULL."""
    return F.when(text.rlike(DOUBLE_PATTERN), text.try_cast("double"))


def integer_ok(text: Column) -> Column:
    """Empty, or a strictly integer text."""
    return text.isNull() | (text == "") | integer_value(text).isNotNull()


def file_facts(lines: DataFrame, columns: list[str]) -> DataFrame:
    """One row per file: its header names, header width and readability.

    ``columns`` are canonical names; ``idx_<name>`` gives each one's 1-based
    position in the header (case-insensitive), 0 when the header lacks it.
    """
    headers = (lines.filter(F.col("line_no") == 0)
               .select("file_name", split_fields(F.col("line")).alias("header"))
               .dropDuplicates(["file_name"]))
    control = (lines.groupBy("file_name")
               .agg(F.max(F.col("line").rlike(CONTROL_CHARACTER).cast("int")).alias("control")))
    facts = control.join(headers, "file_name", "left")
    lowered = F.transform(F.col("header"), lambda h: F.lower(F.trim(h)))
    return facts.select(
        "file_name", "header",
        F.coalesce(F.size("header").try_cast("int"), F.lit(-1)).alias("header_width"),
        (F.col("control") > 0).alias("unreadable"),
        *[F.coalesce(F.array_position(lowered, name), F.lit(0)).cast("int").alias(f"idx_{name}")
          for name in columns])


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-blank data lines (line_no > 0) with their parsed fields."""
    return (lines.filter((F.col("line_no") > 0) & ~is_blank(F.col("line")))
            .withColumn("fields", split_fields(F.col("line")))
            .withColumn("width", F.size("fields")))


def by_header(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Data lines with each canonical column's raw text taken by header name.

    Adds ``unreadable`` (file-level), ``width`` and ``header_width``; unknown
    header columns are dropped and columns the header lacks are NULL.
    """
    facts = broadcast_if_small(file_facts(lines, columns), FILE_LIMIT, materialize=True)
    joined = data_lines(lines).join(facts.drop("header"), "file_name", "left")
    return joined.withColumns({
        name: F.when(F.col(f"idx_{name}") > 0, F.try_element_at("fields", F.col(f"idx_{name}")))
        for name in columns
    }).drop(*[f"idx_{name}" for name in columns])


def by_position(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Data lines with the i-th field as the i-th declared column's raw text."""
    parsed = data_lines(lines)
    return parsed.withColumns({
        name: F.try_element_at("fields", F.lit(i + 1)) for i, name in enumerate(columns)
    })
