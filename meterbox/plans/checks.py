"""The warehouse's declared data tests and the full warehouse build.

The models are built once per run: the trip fact is stored (it has several
readers) and the deduplicated trips, vendor dimension and mart are read from
it, so a report never repeats the deduplication shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbox.operators import quality as Q
from meterbox.operators.writers import store_fact
from meterbox.plans import for_hire
from meterbox.plans.warehouse import (
    build_fact, monthly_zone_revenue, stage_green, stage_yellow, vendor_dimension,
    zone_dimension,
)
from meterbox.schemas import CLEAN_COLUMNS, FACT_CONTRACT
from meterbox.session import run_folder
from meterbox.sources.tables import read_table

NOT_NULL = {
    "stg_green": ["vendor_id", "pickup_datetime"],
    "stg_yellow": ["vendor_id", "pickup_datetime"],
    "stg_for_hire": ["dispatching_base_num", "pickup_datetime"],
    "clean_trips": ["trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount"],
    "trip_fact": ["trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount"],
    "dim_zones": ["location_id"],
    "dim_vendors": ["vendor_id"],
    "monthly_zone_revenue": ["pickup_zone", "revenue_month", "service_type",
                             "revenue_monthly_total_amount", "total_monthly_trips"],
    "payment_types": ["payment_type"],
}
UNIQUE = [("clean_trips", "trip_id"), ("trip_fact", "trip_id"), ("dim_zones", "location_id"),
          ("dim_vendors", "vendor_id"), ("payment_types", "payment_type")]
SERVICES = ["Green", "Yellow"]
ACCEPTED = [("clean_trips", "service_type", SERVICES), ("trip_fact", "service_type", SERVICES),
            ("monthly_zone_revenue", "service_type", SERVICES),
            ("trip_fact", "payment_type", [1, 2, 3, 4, 5])]
RELATIONSHIPS = [("trip_fact", "pickup_location_id", "dim_zones", "location_id"),
                 ("trip_fact", "dropoff_location_id", "dim_zones", "location_id")]
MART_GRAIN = ["pickup_zone", "revenue_month", "service_type"]
FRESHNESS_NOW = "2021-01-02 00:00:00"


@dataclass
class Models:
    """The warehouse models of one run."""
    frames: dict[str, DataFrame]

    def __getitem__(self, name: str) -> DataFrame:
        return self.frames[name]


def build_models(spark: SparkSession, data_dir: str, root: str | None = None) -> Models:
    """Build every model; with ``root`` the fact is stored there under its contract."""
    fact = build_fact(spark, data_dir)
    if root is not None:
        fact = store_fact(fact, f"{root}/trip_fact")
    return models_over(spark, data_dir, fact)


def models_over(spark: SparkSession, data_dir: str, fact: DataFrame) -> Models:
    """Every model, given the trip fact."""
    return Models({
        "stg_green": stage_green(read_table(spark, data_dir, "green_trips")),
        "stg_yellow": stage_yellow(read_table(spark, data_dir, "yellow_trips")),
        "stg_for_hire": for_hire.stage_for_hire(read_table(spark, data_dir, "fhv_csv_lines")),
        "clean_trips": fact.select(*CLEAN_COLUMNS),
        "trip_fact": fact,
        "dim_zones": zone_dimension(read_table(spark, data_dir, "taxi_zones")),
        "dim_vendors": vendor_dimension(fact),
        "monthly_zone_revenue": monthly_zone_revenue(fact),
        "payment_types": read_table(spark, data_dir, "payment_types"),
    })


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def not_null_report(models: Models) -> DataFrame:
    """NULL counts for every declared not-null column, one scan per model."""
    parts = [Q.null_counts(models[m], m, cols) for m, cols in NOT_NULL.items()]
    return _union(parts).withColumn(
        "status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def unique_violations(models: Models) -> DataFrame:
    """Repeated values of each declared unique column."""
    return _union([
        Q.check_unique(models[m], c).select(F.lit(m).alias("model"), F.lit(c).alias("column"),
                                            F.col(c).cast("string").alias("value"), "occurrences")
        for m, c in UNIQUE])


def accepted_violations(models: Models) -> DataFrame:
    """Values outside each declared accepted list."""
    return _union([
        Q.check_accepted(models[m], c, values).select(
            F.lit(m).alias("model"), F.lit(c).alias("column"),
            F.col(c).cast("string").alias("value"), "occurrences")
        for m, c, values in ACCEPTED])


def relationship_violations(models: Models) -> DataFrame:
    """Fact location IDs with no zone row."""
    return _union([
        Q.check_relationship(models[child], c, models[parent], field).select(
            F.lit(c).alias("column"), F.col(c).cast("int").alias("value"), "occurrences")
        for child, c, parent, field in RELATIONSHIPS])


def grain_violations(models: Models) -> DataFrame:
    """Mart rows sharing pickup zone, month and service."""
    return Q.check_unique_combination(models["monthly_zone_revenue"], MART_GRAIN)


def freshness(spark: SparkSession, data_dir: str, now: str = FRESHNESS_NOW) -> DataFrame:
    """Age of the newest pickup in each raw source against 24 and 48 hour limits."""
    yellow = read_table(spark, data_dir, "yellow_trips")
    green = read_table(spark, data_dir, "green_trips")
    staged = for_hire.stage_for_hire(read_table(spark, data_dir, "fhv_csv_lines"))
    return _union([
        Q.check_freshness(yellow, "tpep_pickup_datetime", now, source="yellow"),
        Q.check_freshness(green, "lpep_pickup_datetime", now, source="green"),
        Q.check_freshness(staged, "pickup_datetime", now, source="fhv"),
    ])


def row_tests(model: str) -> dict[str, Column]:
    """The not-null and accepted-values tests of a model, by name."""
    return {
        **{f"not_null__{model}__{c}": Q.fails_not_null(c) for c in NOT_NULL.get(model, [])},
        **{f"accepted_values__{m}__{c}": Q.fails_accepted(c, values) for m, c, values in ACCEPTED if m == model}}


def repeated_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row: how many rows share their non-NULL key, or their combination of columns."""
    found = Q.check_unique(df, *columns) if len(columns) == 1 else Q.check_unique_combination(df, columns)
    return found.agg(F.sum("occurrences").alias("failures"))


def quality_report(models: Models, counted: dict[str, int] | None = None) -> DataFrame:
    """All 36 declared tests with failure counts and pass or fail status.

    ``counted`` holds the failures of row-level tests that were counted while their tables
    were written; the others are counted here, in one pass for each model. The fact is read
    once for its key and once for both zone roles.
    """
    counted = counted or {}
    parts = []
    if counted:
        parts.append(models["dim_zones"].sparkSession.createDataFrame(
            list(counted.items()), "test_name string, failures bigint"))
    for model in models.frames:
        tests = {name: fails for name, fails in row_tests(model).items() if name not in counted}
        if tests:
            parts.append(Q.count_failures(models[model], tests))
    named = lambda kind, model, columns: F.lit("__".join([kind, model, *columns])).alias("test_name")
    # Deduplicated trips are columns of the fact, row by row, and share its key.
    same_key = F.array(*(named("unique", m, ["trip_id"]) for m in ("clean_trips", "trip_fact")))
    parts.append(repeated_rows(models["trip_fact"], ["trip_id"]).select(
        F.explode(same_key).alias("test_name"), "failures"))
    for model, column in UNIQUE:
        if column != "trip_id":
            parts.append(repeated_rows(models[model], [column]).select(named("unique", model, [column]), "failures"))
    parts.append(repeated_rows(models["monthly_zone_revenue"], MART_GRAIN).select(
        named("unique_combination_of_columns", "monthly_zone_revenue", MART_GRAIN), "failures"))

    roles = [column for _, column, _, _ in RELATIONSHIPS]
    pairs = models["trip_fact"].groupBy(*roles).agg(F.count(F.lit(1)).alias("n"))
    none = models["trip_fact"].sparkSession.range(1).select(
        *(F.lit(None).cast("int").alias(c) for c in roles), F.lit(0).alias("n"))
    places = pairs.unionByName(none).select("n", F.inline(F.array(*(
        F.struct(named("relationships", "trip_fact", [c]), F.col(c).alias("location_id")) for c in roles))))
    known = models["dim_zones"].where("location_id is not null").select("location_id", F.lit(True).alias("known")).distinct()
    parts.append(places.join(known, "location_id", "left").groupBy("test_name").agg(F.sum(
        F.when(F.col("location_id").isNotNull() & F.col("known").isNull(), F.col("n"))).alias("failures")))

    report = _union(parts).withColumn("failures", F.coalesce("failures", F.lit(0)).cast("bigint"))
    part = lambda i: F.split_part("test_name", F.lit("__"), F.lit(i))
    return report.select("test_name", part(1).alias("kind"), part(2).alias("model"), "failures",
                         F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"))


def store_models(spark: SparkSession, data_dir: str, root: str) -> tuple[Models, dict[str, int]]:
    """All models, with the fact, dimensions and mart stored once under ``root``.

    Also returns the failures of their row-level tests, counted during the writes.
    """
    counted: dict[str, int] = {}

    def store(name: str, df: DataFrame, *models: str) -> DataFrame:
        tests = Q.RowTests({k: fails for model in (name, *models) for k, fails in row_tests(model).items()})
        tests.watch(df).write.mode("overwrite").parquet(f"{root}/{name}")
        counted.update(tests.failures())
        return spark.read.parquet(f"{root}/{name}")

    fact = build_fact(spark, data_dir)
    Q.enforce_contract(fact, FACT_CONTRACT)
    frames = models_over(spark, data_dir, store("trip_fact", fact, "clean_trips")).frames
    for name in ("dim_zones", "dim_vendors", "monthly_zone_revenue"):
        frames[name] = store(name, frames[name])
    return Models(frames), counted


def build_warehouse(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Full refresh: staged views, dimension tables, the fact under its contract,
    the mart, and the 36 tests; returns the stored mart.

    The quality report is stored beside the tables at ``<root>/quality_report``.
    """
    stored, counted = store_models(spark, data_dir, root)
    for view in ("stg_green", "stg_yellow", "stg_for_hire"):
        stored[view].createOrReplaceTempView(view)
    quality_report(stored, counted).write.mode("overwrite").parquet(f"{root}/quality_report")
    return stored["monthly_zone_revenue"]


# ---------------------------------------------------------------------------
# Jobs


def _stored_models(spark: SparkSession, data_dir: str) -> Models:
    return build_models(spark, data_dir, run_folder(spark, "checks"))


def check_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return not_null_report(_stored_models(spark, data_dir))


def check_unique_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_violations(_stored_models(spark, data_dir))


def check_accepted_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted_violations(_stored_models(spark, data_dir))


def check_zone_relationships_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return relationship_violations(_stored_models(spark, data_dir))


def check_mart_grain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return grain_violations(_stored_models(spark, data_dir))


def check_source_freshness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return freshness(spark, data_dir)


def check_fact_contract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_contract(spark, build_fact(spark, data_dir), FACT_CONTRACT)


def quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_report(*store_models(spark, data_dir, run_folder(spark, "quality")))


def build_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_warehouse(spark, data_dir, run_folder(spark, "warehouse"))
