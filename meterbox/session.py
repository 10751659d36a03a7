"""Session settings and the shared work folder jobs write their tables into."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Timestamps in the trip feeds are wall-clock
# values without a zone; a UTC session keeps any timestamp arithmetic that
# passes through zoned types free of daylight-saving shifts.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # A repeated key of a JSON object counts with its last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings fixed when the session starts; they only apply to sessions built here.
STARTUP_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "meterbox",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**STARTUP_SETTINGS, **SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for tables and checkpoints written by jobs.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session, whose
    tasks all run on this machine, may fall back to the warehouse folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("Set spark.checkpoint.dir to a folder that all executors share.")
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/meterbox/{label}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def checkpointed(df):
    """``df.checkpoint()`` into the cluster's checkpoint folder, cutting its lineage.

    The folder comes from the session; only when none is set is one chosen
    under the shared root.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{shared_root(spark)}/meterbox-checkpoints")
    return df.checkpoint(eager=True)
