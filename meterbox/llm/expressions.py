"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind(value: Column, function: Callable[[Column], Column]) -> Column:
    """`function` of a value that is computed once, however often the function uses it.

    Without it, a value used inside a lambda is computed again for each element.
    """
    return F.transform(F.array(value), function)[0]


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each document as one `row` struct, with its `row_id` and the `row_key` of its text.

    Inside a struct, no column of the documents can clash with those that a join adds.
    """
    return docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("row_id"),
                       F.xxhash64("text").alias("row_key"))


def near_sample(count: Column | int, sample: int) -> Column:
    """Whether a row is among those from which the `sample` rows of smallest id hash are taken.

    Hashes are spread evenly, so of `count` rows little more than the sample is left,
    whatever their number and that of the tasks. The surplus makes up for chance.
    """
    place = (F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5) * count
    return place <= 1.2 * sample + 400
