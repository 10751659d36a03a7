"""Whiten embeddings: project them on the directions of largest variance, scaled to variance 1.

The directions are eigenvectors of the covariance, which is never formed. Tasks multiply
their centred rows with a few vectors at a time, and only sums of an embedding's length
reach the Spark driver. There a block Jacobi-Davidson iteration keeps a small subspace:
Rayleigh-Ritz picks its best directions, those exact to rounding are locked, and for the
others a projected correction equation, solved by a few MINRES steps, adds directions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbox.session import checkpointed, table_path

COMPONENTS = 16
#: Embeddings are compared on a grid of steps of 1 / STEPS, moved by OFFSET to be positive.
STEPS = 64
OFFSET = 1_000_000
#: Residual, as a share of the largest eigenvalue, that counts as exact to rounding.
TOLERANCE = 1e-13
#: A residual that stops falling below this is at the rounding level of the sums.
ROUNDING = 1e-10
INNER_STEPS = 5
SPARE = 4
MAX_ROUNDS = 300
LARGEST_LONG = 2**63 - 1

Product = Callable[[np.ndarray], np.ndarray]


def columns_norm(block: np.ndarray) -> np.ndarray:
    return np.linalg.norm(block, axis=0)


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """A few MINRES steps for each column of `right`, sharing one product a step."""
    tiny = np.finfo(float).tiny
    solution, before = np.zeros_like(right), np.zeros_like(right)
    width = right.shape[1]
    beta = columns_norm(right)
    current, left = right / np.maximum(beta, tiny), beta
    directions = [np.zeros_like(right), np.zeros_like(right)]
    cosines, sines = [np.ones(width)] * 2, [np.zeros(width)] * 2
    for _ in range(steps):
        image = product(current)
        alpha = (current * image).sum(axis=0)
        following = image - alpha * current - beta * before
        next_beta = columns_norm(following)
        diagonal = cosines[1] * alpha - cosines[0] * sines[1] * beta
        length = np.maximum(np.hypot(diagonal, next_beta), tiny)
        above = sines[1] * alpha + cosines[0] * cosines[1] * beta
        direction = (current - sines[0] * beta * directions[0] - above * directions[1]) / length
        cosine, sine = diagonal / length, next_beta / length
        solution += cosine * left * direction
        left = -sine * left
        directions, cosines, sines = [directions[1], direction], [cosines[1], cosine], [sines[1], sine]
        before, current, beta = current, following / np.maximum(next_beta, tiny), next_beta
    return solution


def orthonormal(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Unit vectors that, with `basis`, span what `block` adds to it; fewer if it adds less."""
    for _ in range(3):
        block = block / np.maximum(columns_norm(block), np.finfo(float).tiny)
        block = block - basis @ (basis.T @ block)
        block = block[:, columns_norm(block) > 1e-12]
        turned, sizes, _ = np.linalg.svd(block, full_matrices=False)
        block = turned[:, sizes > 1e-12]
    return block[:, :max(0, len(basis) - basis.shape[1])]


def leading_eigenpairs(product: Product, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues of a symmetric matrix, falling, and unit eigenvectors.

    `product` multiplies the matrix with a block of columns.
    """
    count = min(count, size)
    random = np.random.default_rng(11)
    values, locked = np.empty(0), np.empty((size, 0))
    basis = orthonormal(random.normal(size=(size, count + SPARE)), locked)
    images, last = product(basis), np.inf
    for _ in range(MAX_ROUNDS):
        wanted = count - len(values)
        small = basis.T @ images
        ritz, turns = np.linalg.eigh((small + small.T) / 2)
        order = np.argsort(-ritz)[:count + SPARE + wanted] if basis.shape[1] > 3 * count else np.argsort(-ritz)
        ritz, basis, images = ritz[order], basis @ turns[:, order], images @ turns[:, order]
        residual = images[:, :wanted] - basis[:, :wanted] * ritz[:wanted]
        residual -= locked @ (locked.T @ residual)
        scale = max(np.max(np.abs(np.append(values, ritz))), np.finfo(float).tiny)
        errors = columns_norm(residual) / scale
        exact = errors <= TOLERANCE
        if not exact[0] and errors[0] <= ROUNDING and errors[0] > last / 2:
            exact[0] = True
        done = len(errors) if exact.all() else int(exact.argmin())
        last = errors[0] if not done else np.inf
        locked = np.hstack([locked, basis[:, :done]])
        values = np.append(values, ritz[:done])
        if len(values) == count:
            order = np.argsort(-values)
            return values[order], locked[:, order]
        ritz, basis, images = ritz[done:], basis[:, done:], images[:, done:]
        aims = ritz[:wanted - done]
        away = np.hstack([locked, basis[:, :wanted - done]])
        aside = lambda block: block - away @ (away.T @ block)
        correction = minres(lambda block: aside(product(aside(block)) - aside(block) * aims),
                            -aside(residual[:, done:]), INNER_STEPS)
        held = np.hstack([locked, basis])
        added = orthonormal(correction, held)
        if not added.shape[1]:
            added = orthonormal(random.normal(size=(size, wanted)), held)
        if added.shape[1]:
            basis, images = np.hstack([basis, added]), np.hstack([images, product(added)])
    raise ArithmeticError("The eigenvectors did not settle.")


@dataclass
class Centre:
    """The number of fitted rows and the exact sum of each of their entries."""

    rows: int
    sums: np.ndarray

    def offsets(self, vectors: pa.Array) -> np.ndarray:
        """Whole numbers: each row times `rows`, less the sums."""
        flat = vectors.flatten().to_numpy(zero_copy_only=False)
        return flat.reshape(-1, len(self.sums)) * self.rows - self.sums


def summed(fitted: DataFrame, centre: Centre, width: int,
           share: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The mean over all rows of what `share` gives for blocks of centred rows.

    `share` sums over the rows of its block and returns `width` columns.
    """
    names = [f"v{i}" for i in range(width)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(share(centre.offsets(batch.column(0)) / centre.rows) for batch in batches if len(batch))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"i": np.arange(len(total)), **dict(zip(names, total.T))})

    parts = fitted.select("x").mapInArrow(add, ", ".join(["i long", *(f"{name} double" for name in names)]))
    rows = parts.groupBy("i").agg(*(F.sum(name).alias(name) for name in names)).collect()
    return np.array([row[1:] for row in sorted(rows)]) / centre.rows


def on_grid(entry: Column) -> Column:
    return F.floor(entry.cast("double") * STEPS) + OFFSET


def whiten(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened values of each row (`vec_id`, `embedding`), one row for each component.

    Rows without a vector and those whose vector holds null, NaN or infinite entries are
    left out; shorter vectors count as filled up with zeros. Entries are rounded down to a
    grid. The covariance is that of the distinct vectors, `n` in number, so repeated
    rows change nothing. `component` counts from 1 by falling variance; directions without
    variance are left out, so there may be fewer than `components`, or none at all.

    `whitened` is the centred row along the component, scaled to variance 1. `explained` is
    the component's share of the whole variance. `deviation` is the squared distance of `n`
    times the row from the sum of all, null if it exceeds a long. `identity_error` is the
    largest difference between the covariance of the whitened values and the identity.
    """
    number = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("embedding").isNotNull() & number)
    size = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    filled = F.concat(F.transform("embedding", on_grid),
                      F.array_repeat(F.lit(OFFSET).cast("long"), F.lit(size) - F.size("embedding")))
    members = usable.select("vec_id", filled.alias("x"))
    fitted = checkpointed(members.select("x").distinct())
    entries = fitted.select(F.posexplode("x").alias("i", "value")).groupBy("i").agg(F.sum("value").alias("total"))
    centre = Centre(fitted.count(), np.array([r.total for r in sorted(entries.collect())], np.int64))

    basis, explained, error = np.zeros((size, 0)), [], 0.0
    if centre.rows and size:
        total = summed(fitted, centre, 1, lambda x: (x * x).sum(axis=0)[:, None]).sum()
        covariance = lambda block: summed(fitted, centre, block.shape[1], lambda x: x.T @ (x @ block))
        if total > 0:
            values, vectors = leading_eigenpairs(covariance, size, components)
            varied = values > values[0] * TOLERANCE * size
            basis, explained = vectors[:, varied] / np.sqrt(values[varied]), (values[varied] / total).tolist()
            error = float(np.abs(basis.T @ covariance(basis) - np.eye(len(explained))).max())
    return project(members, centre, basis, explained, error)


def project(members: DataFrame, centre: Centre, basis: np.ndarray, explained: list[float], error: float) -> DataFrame:
    """The whitened values of each member, given scaled components as columns of `basis`."""
    count = len(explained)

    def along(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not count or not len(batch):
                continue
            offsets = centre.offsets(batch.column(1))
            if (offsets.astype(float) ** 2).sum(axis=1).max() > LARGEST_LONG / 2:
                squares = [s if s <= LARGEST_LONG else None for s in (offsets.astype(object) ** 2).sum(axis=1)]
            else:
                squares = (offsets ** 2).sum(axis=1)
            each = pa.array(np.repeat(np.arange(len(batch)), count))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(batch))),
                pa.array(squares, pa.int64()).take(each), pa.array((offsets / centre.rows @ basis).ravel()),
                pa.array(np.tile(explained, len(batch)))],
                ["vec_id", "component", "deviation", "whitened", "explained"])

    kind = members.schema["vec_id"].dataType.simpleString()
    found = members.mapInArrow(
        along, f"vec_id {kind}, component int, deviation long, whitened double, explained double")
    return found.select("vec_id", "component", F.lit(centre.rows).cast("long").alias("n"), "deviation", "whitened",
                        "explained", F.lit(error).alias("identity_error"))


def whiten_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading components of all embeddings, whitened."""
    return whiten(spark.read.parquet(table_path(data_dir, "embeddings")))
