"""Remove lines that many sites share, keeping each such line once.

A line's spread is the number of distinct sites it occurs on. HyperLogLog sketches
of the sites, one for each line hash, are merged by aggregation. Where an estimate
is near the threshold, the sites are counted exactly. Lines with enough sites stay
in the document with the smallest id and are cut from all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbox.llm.clusters import join_hot
from meterbox.llm.expressions import bind, whole_rows
from meterbox.session import checkpointed, table_path

# Up to three sites share a line mostly because they hold copies of the same document.
MIN_SITES = 4
SKETCH_ERROR = 0.1


def numbered_lines(docs: DataFrame, site: str) -> DataFrame:
    """Each non-blank line with its document's id and text key, position, site and hash."""
    lines = docs.where(F.length(F.trim("text")) > 0).select(
        F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_key"),
        F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
        F.posexplode(F.split("text", "\n")).alias("position", "line"))
    return (lines.where(F.length(F.trim("line")) > 0)
            .select("id", "text_key", "site", "position", line_hash("line").alias("hash")))


def line_hash(line: Column | str) -> Column:
    """A line's identity: its text without outer blanks, as a 64-bit hash."""
    return F.xxhash64(F.trim(line))


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """`hash` and the document to stay in (`home`) of each line with `min_sites` sites or more."""
    spread = checkpointed(
        lines.groupBy("hash").agg(
            F.approx_count_distinct("site", SKETCH_ERROR).alias("sites"), F.min("id").alias("home"),
            F.count("*").alias("lines"))
        # Estimates err by a few sites at most where there are few, and in proportion beyond.
        .where((F.col("lines") >= min_sites) & (F.col("sites") >= min_sites - margin(min_sites))))
    sure = F.col("sites") > min_sites + margin(min_sites)
    exact = (join_hot(lines.select("hash", "site"), spread.where(~sure).select("hash"), "hash", "site")
             .distinct().groupBy("hash").agg(F.count("*").alias("exact"))
             .where(F.col("exact") >= min_sites).select("hash"))
    return (spread.where(sure).select("hash", "home")
            .union(spread.where(~sure).join(exact, "hash").select("hash", "home")))


def margin(min_sites: int) -> int:
    """How far an estimate may be from the threshold and still need an exact count."""
    return max(3, round(5 * SKETCH_ERROR * min_sites))


def remove_shared_lines(docs: DataFrame, min_sites: int = MIN_SITES,
                        site: str = "source") -> DataFrame:
    """All documents and columns, with lines cut that `min_sites` sites or more share.

    The document with the smallest id keeps the line where it first stands, so no line
    is lost. Blank lines stay. Null and empty texts are returned as they are; rows
    without a site count as one site, and of rows without an id none is preferred. A
    document all of whose lines are cut stays with an empty text. Rows that share an
    id count as one document.
    """
    lines = numbered_lines(docs, site)
    shared = checkpointed(shared_lines(lines, min_sites))
    found = join_hot(lines.select("id", "text_key", "position", "hash"), shared, "hash", "text_key")
    first = F.min("position").alias("first")
    by_line = found.groupBy("id", "text_key", "hash").agg(
        first, F.collect_set("position").alias("positions"),
        F.first(F.col("home").eqNullSafe(F.col("id"))).alias("at_home"))
    cut = F.when(F.col("at_home"), F.array_remove("positions", F.col("first"))).otherwise(
        F.col("positions"))
    cuts = (by_line.select("id", "text_key", cut.alias("cut")).where(F.size("cut") > 0)
            .groupBy("id", "text_key").agg(F.flatten(F.collect_list("cut")).alias("cut"))
            .select(F.col("id").alias("cut_id"), F.col("text_key").alias("cut_key"), "cut"))
    same = F.col("row_id").eqNullSafe(F.col("cut_id")) & (F.col("row_key") == F.col("cut_key"))
    rest = F.col("row").withField("text", without_lines(F.col("row.text"), F.col("cut")))
    return whole_rows(docs).join(cuts, same, "left").select(rest.alias("row")).select("row.*")


def without_lines(text: Column, cut: Column) -> Column:
    """The text without the lines at the positions in `cut`; as it is where that is null."""
    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), cut)
        return F.array_join(F.transform(kept, lambda i: lines[i]), "\n")
    return F.when(cut.isNull(), text).otherwise(bind(F.split(text, "\n"), rest))


def remove_shared_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the boilerplate lines that many sources share."""
    return remove_shared_lines(spark.read.parquet(table_path(data_dir, "documents")))
