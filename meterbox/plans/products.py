"""Product catalogue responses: flatten, pick fields, price brands and watch the fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterbox.functions.expressions import month_start
from meterbox.session import configure, run_folder
from meterbox.sources.documents import array_of_body, json_records, pick_field
from meterbox.sources.tables import read_table

DECIMAL_TEXT = r"^-?\d+(\.\d+)?([eE][+-]?\d+)?\z"


def parse(docs: DataFrame) -> DataFrame:
    """Documents with the elements of their products array; NULL for bodies without one."""
    return docs.withColumn("items", array_of_body("body", "products"))


def products(docs: DataFrame) -> DataFrame:
    """One row per product element of every document that `parse` could read."""
    return json_records(docs if "items" in docs.columns else parse(docs), "items", ["doc_id"])


def price_value(text) -> "F.Column":
    """A price text that parses fully as a decimal number, as an exact decimal."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("decimal(38,10)"))


def brand_prices(docs: DataFrame) -> DataFrame:
    """Mean valid price per brand (rounded half away from zero to cents) and product counts.

    Brands are kept as written; an absent brand reads 'N/A' and a JSON null
    is its own NULL group. Ordered by mean price, highest first.
    """
    items = products(docs).select(pick_field("record", "brand").alias("brand"),
                                  price_value(F.col("record")["price"].cast("string")).alias("price"))
    per_brand = items.groupBy("brand").agg(
        F.round(F.try_divide(F.sum("price"), F.count("price")), 2).cast("double").alias("avg_price"),
        F.count(F.lit(1)).alias("products"))
    return per_brand.orderBy(F.desc_nulls_last("avg_price"), F.asc_nulls_last("brand"))


def product_fields(docs: DataFrame, fields: list[str]) -> DataFrame:
    """Chosen fields of every product as text: 'N/A' when absent, NULL when null.

    Numbers are written without trailing zeros.
    """
    items = products(docs)
    return items.select("doc_id", F.col("item_index").cast("int"),
                        *[pick_field("record", f).alias(f) for f in fields])


def export_product_fields(spark: SparkSession, docs: DataFrame, fields: list[str],
                          path: str) -> DataFrame:
    """Write the chosen fields as JSON lines at ``path`` and read them back."""
    rows = product_fields(docs, fields)
    rows.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    schema = ", ".join(["doc_id bigint", "item_index int"] + [f"`{f}` string" for f in fields])
    return spark.read.schema(schema).json(path)


def quarantine_bodies(docs: DataFrame) -> DataFrame:
    """Documents whose body is not an object with a products array."""
    parsed = docs if "items" in docs.columns else parse(docs)
    return parsed.where("items is null").select("doc_id", "fetched_at", "body")


def json_type(value: Column) -> Column:
    """The JSON type of a variant, NULL for a JSON null."""
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return (F.when(kind.isin("STRING", "BOOLEAN", "ARRAY", "OBJECT"), F.lower(kind))
            .when(kind != "VOID", "number"))


def field_drift(docs: DataFrame) -> DataFrame:
    """Which product fields appeared, vanished or changed type, per month of the responses.

    One row per month and field that occurs in the month or in the one before it that has
    products. `products` counts those with the field, null values included; `types` lists
    the JSON types of its other values. `change` is new, vanished, retyped or same.
    """
    parsed = parse(docs).withColumn("month", month_start("fetched_at"))
    records = json_records(parsed, "items", ["month"]).where("is_object")
    # Few rows: one per month.
    following = records.select("month").distinct().withColumn("next", F.lead("month").over(Window.orderBy("month")))
    seen = (records.select("month", F.explode("record").alias("field", "value"))
            .groupBy("month", "field").agg(
                F.count(F.lit(1)).alias("products"),
                F.array_join(F.array_sort(F.collect_set(json_type(F.col("value")))), ",").alias("types")))
    # Each count also serves as the past of the next month.
    nothing = F.lit(None)
    both = seen.join(following, "month").select("field", F.inline(F.array(
        F.struct(F.col("month"), F.col("products"), F.col("types"), nothing.cast("string").alias("before")),
        F.struct(F.col("next").alias("month"), nothing.cast("bigint").alias("products"),
                 nothing.cast("string").alias("types"), F.col("types").alias("before")))))
    joined = both.where("month is not null").groupBy("month", "field").agg(
        F.max("products").alias("products"), F.max("types").alias("types"), F.max("before").alias("before"))
    change = (F.when(F.col("products").isNull(), "vanished").when(F.col("before").isNull(), "new")
              .when((F.col("types") != F.col("before")) & (F.col("types") != "") & (F.col("before") != ""), "retyped")
              .otherwise("same"))
    return joined.select("month", "field", F.coalesce("products", F.lit(0).cast("bigint")).alias("products"),
                         F.coalesce("types", F.lit("")).alias("types"), change.alias("change"))


def _product_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(configure(spark), data_dir, "product_docs")


def brand_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per brand; bodies that do not parse are stored as a quarantine table.

    The parsed documents are stored first, so that both read the same ones.
    """
    folder = run_folder(spark, "products")
    parse(_product_docs(spark, data_dir)).write.parquet(f"{folder}/parsed")
    parsed = spark.read.parquet(f"{folder}/parsed")
    quarantine_bodies(parsed).write.parquet(f"{folder}/quarantine")
    return brand_prices(parsed)


def product_fields_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_product_fields(spark, _product_docs(spark, data_dir), ["brand", "price"],
                                 run_folder(spark, "product-fields"))


def product_docs_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product responses skipped because they are not an object with a products array."""
    return quarantine_bodies(_product_docs(spark, data_dir))


def product_field_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of the catalogue's product fields from month to month."""
    return field_drift(_product_docs(spark, data_dir))
