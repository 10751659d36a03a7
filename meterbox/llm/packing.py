"""Pack documents into training batches of similar lengths.

Documents longer than a context are cut into pieces. Dynamic programming over the
histogram of piece lengths chooses the bucket limits that need the least padding in
all. Within each bucket, pieces fill batches up to a budget of tokens.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterbox.llm.token_counts import CONTEXT_TOKENS, token_count
from meterbox.session import checkpointed, table_path

BUCKETS = 16
BATCH_TOKENS = 65_536
#: Parts in which a bucket is numbered, so that no task holds all of it.
PARTS = 256


def best_limits(counts: np.ndarray, buckets: int) -> list[int]:
    """Lengths at which buckets end, so that filling pieces up to them adds the fewest tokens.

    `counts[n]` is the number of pieces of length n. The last limit is the longest length.
    """
    lengths = np.flatnonzero(counts)
    if not len(lengths):
        return []
    pieces = np.concatenate([[0], np.cumsum(counts[lengths])])
    # Padding is the room of all pieces less their tokens, and the tokens are the same for any limits.
    room = lengths[None, :] * (pieces[None, 1:] - pieces[:-1, None]).astype(float)
    room[np.tril_indices(len(lengths), -1)] = np.inf
    cost, choices = room[0], []
    for _ in range(min(buckets, len(lengths)) - 1):
        total = np.concatenate([[np.inf], cost[:-1]])[:, None] + room
        better = total.min(axis=0)
        choices.append(np.where(better < cost, total.argmin(axis=0), -1))
        cost = np.minimum(cost, better)
    end, limits = len(lengths) - 1, [int(lengths[-1])]
    for choice in reversed(choices):
        if choice[end] > 0:
            end = int(choice[end]) - 1
            limits.append(int(lengths[end]))
    return limits[::-1]


def cut_pieces(lengths: DataFrame, context: int) -> DataFrame:
    """Pieces of at most `context` tokens, with their first and last token positions."""
    last = F.greatest(F.ceil(F.col("n_tokens") / context) - 1, F.lit(0).cast("long"))
    start = F.col("piece") * context
    return (lengths.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), last)))
            .select("doc_id", "piece", start.alias("start"),
                    F.least(start + context, "n_tokens").alias("end"))
            .withColumn("length", (F.col("end") - F.col("start")).cast("int")))


def pack(lengths: DataFrame, context: int = CONTEXT_TOKENS, buckets: int = BUCKETS,
         batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """A batch for every piece of the documents in `lengths` (`doc_id`, `n_tokens`).

    Returns `doc_id`, `piece`, token positions `start` and `end` (exclusive), the
    bucket's `padded_length` and `batch_id`. A batch holds pieces of one bucket and at
    most `batch_tokens` tokens with padding, or one piece. Documents without tokens have
    one row without a bucket and batch. Repeated rows are packed like others.
    """
    lengths = checkpointed(lengths.select("doc_id", F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens")))
    pieces = cut_pieces(lengths, context)
    counts = np.zeros(context + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    counts[0] = 0
    limits = best_limits(counts, buckets)
    if not limits:
        return pieces.select("doc_id", "piece", "start", "end", F.lit(None).cast("int").alias("padded_length"),
                             F.lit(None).cast("string").alias("batch_id"))
    limit_of = [0, *(limits[i] for i in np.searchsorted(limits, np.arange(1, limits[-1] + 1)))]
    placed = (pieces.withColumn("padded_length", F.lit(limit_of)[F.col("length")])
              .withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS))))

    # The number of a piece in its bucket: those in earlier parts, then those before it in its own.
    sizes = placed.groupBy("padded_length", "part").count()
    earlier = Window.partitionBy("padded_length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("padded_length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    own = Window.partitionBy("padded_length", "part").orderBy(F.xxhash64("piece", "doc_id"), "doc_id", "piece")
    numbered = (placed.withColumn("number", F.row_number().over(own))
                .join(F.broadcast(offsets), ["padded_length", "part"]))  # at most BUCKETS * PARTS rows
    capacity = F.greatest(F.floor(F.lit(batch_tokens) / F.col("padded_length")), F.lit(1))
    batch = F.floor((F.col("offset") + F.col("number") - 1) / capacity)
    packed = F.col("padded_length") > 0
    return numbered.select(
        "doc_id", "piece", "start", "end", F.when(packed, F.col("padded_length")).alias("padded_length"),
        F.when(packed, F.concat_ws("-", F.col("padded_length").cast("string"), batch.cast("string"))).alias("batch_id"))


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Batches of the documents' tokens; a null text has none."""
    return pack(docs.select("doc_id", token_count("text", tokenizer_file).alias("n_tokens")))


def pack_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training batches of all documents."""
    return pack_documents(spark.read.parquet(table_path(data_dir, "documents")))
