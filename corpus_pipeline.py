"""Turn raw documents into training batches.

Each stage takes (spark, documents, data folder) and works on all that the stage
before it kept. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterbox.llm import language, line_dedup, packing, personal_data, simhash
from meterbox.session import run_folder, table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter or unlike every labelled language."""
    return language.keep_identified(docs, language.learn_profiles(docs))


def remove_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that many sources share, but for one copy of each."""
    return line_dedup.remove_shared_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.mask_personal_data(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign all tokens of the documents to training batches of similar lengths."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("lines", remove_boilerplate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to `documents`, each reading the Parquet files of the one before."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        folder = run_folder(spark, name)
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
