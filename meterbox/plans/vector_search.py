"""Search texts by the vectors of an embedding model that the caller passes.

A model is any function from a list of texts to an array with one row of numbers per
text, all of one length. It runs in the tasks, on batches of texts. Questions are compared
with all vectors of the index in blocks: each task multiplies a block of the index with a
block of questions and passes on only the nearest few for each question.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterbox.session import run_folder
from meterbox.sources.tables import read_table

Model = Callable[[list[str]], np.ndarray]
BLOCK_ROWS = 2048
PLACES = 9
NEAREST = 5


def letter_counts(texts: list[str]) -> np.ndarray:
    """A plain model for trials: how often a text holds each letter a to z, in either case."""
    rows = np.zeros((len(texts), 26))
    for row, text in zip(rows, texts):
        points = np.frombuffer(text.encode("utf-8"), np.uint8)
        counts = np.bincount(points, minlength=256)
        row += counts[97:123] + counts[65:91]
    return rows


def embed(texts: DataFrame, model: Model) -> DataFrame:
    """(id, vector) of each row (`id`, `text`), scaled to length 1; all-zero vectors are left out."""
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = np.asarray(model(batch["text"].fillna("").tolist()), float).reshape(len(batch), -1)
            length = np.linalg.norm(vectors, axis=1)
            some = length > 0
            yield pd.DataFrame({"id": batch["id"][some], "vector": list(vectors[some] / length[some, None])})

    return texts.select(F.col("id").cast("bigint"), "text").mapInPandas(compute, "id bigint, vector array<double>")


def store_index(texts: DataFrame, model: Model, path: str) -> DataFrame:
    """Embed (`id`, `text`) rows, replace the index at `path` and return it."""
    embed(texts, model).write.mode("overwrite").parquet(path)
    return texts.sparkSession.read.parquet(path)


def in_blocks(vectors: DataFrame, name: str) -> DataFrame:
    """Vectors gathered into rows of up to `BLOCK_ROWS`, where they lie."""
    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch.iloc[start:start + BLOCK_ROWS]
                yield pd.DataFrame({f"{name}_ids": [part["id"].to_numpy()], f"{name}_values": [np.concatenate(part["vector"].tolist())]})

    return vectors.mapInPandas(gather, f"{name}_ids array<bigint>, {name}_values array<double>")


def nearest(questions: DataFrame, index: DataFrame, k: int = NEAREST) -> DataFrame:
    """The `k` vectors of the index nearest to each question, by cosine rounded to 9 places.

    Both hold (`id`, `vector`). Equal similarities are ranked by the smaller id.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for asked, asked_values, held, held_values in batch.itertuples(index=False):
                order = np.argsort(held)
                held, rows = held[order], held_values.reshape(len(held), -1)[order]
                near = (asked_values.reshape(len(asked), -1) @ rows.T).round(PLACES)
                best = np.argsort(-near, axis=1, kind="stable")[:, :k]
                yield pd.DataFrame({"question_id": np.repeat(asked, best.shape[1]), "doc_id": held[best].ravel(),
                                    "similarity": np.take_along_axis(near, best, axis=1).ravel()})

    # Every question meets every vector, but block by block: the join has few, large rows.
    met = in_blocks(questions, "asked").crossJoin(in_blocks(index, "held"))
    found = met.mapInPandas(compare, "question_id bigint, doc_id bigint, similarity double")
    order = Window.partitionBy("question_id").orderBy(F.desc("similarity"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "question_id", "rank", "doc_id", "similarity")


def search_guides(spark: SparkSession, data_dir: str, model: Model) -> DataFrame:
    """The guides whose whole bodies are nearest to each question by a model's vectors."""
    guides = read_table(spark, data_dir, "guides").select(F.col("doc_id").alias("id"), F.col("body").alias("text"))
    questions = read_table(spark, data_dir, "questions").select(F.col("question_id").alias("id"), "text")
    return nearest(embed(questions, model), store_index(guides, model, run_folder(spark, "guide-vectors")))


def search_guides_by_letters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest guides by letter counts, standing in for a caller's model."""
    return search_guides(spark, data_dir, letter_counts)


SEARCH_GUIDES_BY_LETTERS_SQL = """
WITH letters AS (SELECT range(97, 123) AS codes),
counted AS (
  SELECT kind, id, list_transform(codes, lambda c: CAST(length(t) - length(replace(t, chr(CAST(c AS INTEGER)), '')) AS DOUBLE)) AS v
  FROM (SELECT 'guide' AS kind, doc_id AS id, translate(body, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t
        FROM guides
        UNION ALL
        SELECT 'question', question_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        FROM questions), letters
), usable AS (SELECT * FROM counted WHERE list_sum(v) > 0
), ranked AS (
  SELECT q.id AS question_id, g.id AS doc_id, round(list_cosine_similarity(q.v, g.v), 9) AS similarity
  FROM usable q JOIN usable g ON q.kind = 'question' AND g.kind = 'guide'
)
SELECT question_id, CAST(row_number() OVER (PARTITION BY question_id ORDER BY similarity DESC, doc_id) AS INTEGER) AS rank,
       doc_id, similarity
FROM ranked QUALIFY rank <= 5
"""
