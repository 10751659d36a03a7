"""JSON documents: whole-file readers, and the elements of an array inside each body.

A body is parsed once, as a variant. An element's fields stay variants in a map, so an
absent key (not in the map) differs from a JSON null (in the map, NULL once it is text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ABSENT = "N/A"


def read_json_document(spark: SparkSession, paths, schema: str | None = None) -> DataFrame:
    """Read whole-file JSON objects or arrays (one document per file)."""
    reader = spark.read.option("multiLine", "true")
    if schema:
        reader = reader.schema(schema)
    return reader.json(paths)


def array_of_body(body: Column | str, field: str) -> Column:
    """The elements of the ``field`` array of a JSON object; NULL for any other body.

    The whole body must be one valid object. Parsing ends after the first value, so the
    body is put before a checksum of itself, which is missed if anything else ends it.
    """
    body = F.col(body) if isinstance(body, str) else body
    checksum = F.xxhash64(body).cast("string")
    parsed = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit(',"end":"'), checksum, F.lit('"}')))
    whole = F.try_variant_get(parsed, "$.end", "string") == checksum
    return F.when(whole, F.try_variant_get(parsed, f"$.body.{field}", "array<variant>"))


def json_records(parsed: DataFrame, items: str, keep: list[str]) -> DataFrame:
    """One row per element of the variant array ``items``.

    Adds ``item_index`` (0-based position), ``is_object``, and ``record``, the element as a
    map of its keys to their values; an element that is not an object has no keys.
    """
    elements = parsed.select(*keep, F.posexplode(items).alias("item_index", "element"))
    record = F.try_variant_get("element", "$", "map<string,variant>")
    return elements.select(*keep, "item_index", record.isNotNull().alias("is_object"), F.coalesce(
        record, F.create_map().cast("map<string,variant>")).alias("record"))


def pick_field(record: str | Column, key: str, default: str = ABSENT) -> Column:
    """A record's value for ``key``: ``default`` when the key is absent, NULL when null."""
    rec = F.col(record) if isinstance(record, str) else record
    return F.when(F.map_contains_key(rec, F.lit(key)), rec[key].cast("string")).otherwise(F.lit(default))
