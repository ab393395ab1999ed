"""Whitening of embeddings, with an exact covariance from bit-sliced sums.

Vectors are rounded down to whole steps.  In a block of rows, bit p of a dimension's values
(shifted to start at 0) forms a bit plane, packed into machine words across the rows.  The
sum over rows of the product of two dimensions is the sum over pairs of their planes of
2^(p+q) times the number of rows that have both bits: an AND and a popcount for 64 rows at a
time.  All sums stay integers until the covariance is complete, so it is exact whatever the
number of rows, their order and their spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areatiers.llm.tables import stored

STEPS = 256
# Values (rows times dimensions) whose bit planes a task makes at a time.
BLOCK_VALUES = 1 << 20
# An eigenvalue below this share of the greatest is taken for zero.
FLAT = 1e-12


def whole_steps(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``x``: every usable vector as long integers, floor(``STEPS`` * entry)."""
    steps = F.transform(F.col(vector_col), lambda c: F.floor(c.cast("double") * STEPS))
    # NaN counts as greater than any number.
    fits = F.forall(F.col(vector_col), lambda c: F.coalesce(F.abs(c.cast("double")) < 2.0 ** 63 / STEPS, F.lit(False)))
    rows = vectors.where(fits & (F.size(vector_col) > 0))
    return rows.select(F.col(id_col).alias("id"), steps.cast("array<long>").alias("x"))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column as one row per vector."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def row_blocks(batches) -> Iterator[np.ndarray]:
    """The vectors of all Arrow batches, put together to blocks of ``BLOCK_VALUES`` values."""
    held, size = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(matrix(batch["x"]))
            size += held[-1].size
        if size >= BLOCK_VALUES:
            yield np.concatenate(held)
            held, size = [], 0
    if held:
        yield np.concatenate(held)


def bit_planes(x: np.ndarray) -> np.ndarray:
    """(dimension, bit, word): the bits of non-negative values, packed across rows."""
    depth = max(1, int(x.max()).bit_length())
    packed = np.zeros((x.shape[1], depth, -(-len(x) // 64) * 8), np.uint8)
    for bit in range(depth):
        plane = np.packbits((x >> np.uint64(bit)).astype(np.uint8) & 1, axis=0).T
        packed[:, bit, :plane.shape[1]] = plane
    return packed.view(np.uint64)


def cross_products(x: np.ndarray) -> np.ndarray:
    """The exact sums over rows of every product of two dimensions, as Python integers."""
    low = x.min(axis=0)
    planes = bit_planes(x.astype(np.uint64) - low.astype(np.uint64))  # modulo 2^64, so never too wide
    dims, depth, words = planes.shape
    flat = planes.reshape(dims * depth, words)
    weight = [1 << bit for bit in range(depth)]
    small = 2 * depth + len(x).bit_length() < 63
    weight = np.array(weight, np.int64 if small else object)
    shifted = np.zeros((dims, dims), weight.dtype)
    for i in range(dims):
        for bit in range(depth):
            both = np.bitwise_count(flat[i * depth:] & planes[i, bit]).sum(axis=1, dtype=np.int64)
            shifted[i, i:] += weight[bit] * (both.reshape(-1, depth) * weight).sum(axis=1)
    shifted = shifted.astype(object)
    shifted = np.triu(shifted) + np.triu(shifted, 1).T
    low = low.astype(object)
    sums = column_sums(x) - len(x) * low
    return shifted + np.outer(low, sums) + np.outer(sums, low) + len(x) * np.outer(low, low)


def column_sums(x: np.ndarray) -> np.ndarray:
    """Exact sums of each dimension, as Python integers."""
    high, low = x >> 32, x & 0xFFFFFFFF
    return high.sum(axis=0).astype(object) * (1 << 32) + low.sum(axis=0).astype(object)


def exact_sums(fit: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of rows ``x``, their sum, and the matrix of their summed products.

    Each task sends one line for every dimension; lines are added up in Spark, so the
    driver gets as many as there are dimensions.  Integers travel as text of any length.
    """
    def of_task(batches):
        count, sums, products = 0, 0, 0
        for x in row_blocks(batches):
            count, sums, products = count + len(x), sums + column_sums(x), products + cross_products(x)
        if count:
            lines = [[count, *sums], *([0, *row] for row in products)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(lines))), pa.array([" ".join(map(str, line)) for line in lines])],
                                             names=["line", "sums"])

    def add(lines: pa.Table) -> pa.Table:
        total = 0
        for text in lines["sums"]:
            total = total + np.array([int(v) for v in text.as_py().split()], object)
        return pa.table({"line": lines["line"][:1], "sums": [" ".join(map(str, total))]})

    schema = "line long, sums string"
    found = stored(fit.select("x").mapInArrow(of_task, schema), "scatter").groupBy("line").applyInArrow(add, schema)
    lines = [[int(v) for v in r["sums"].split()] for r in found.orderBy("line").collect()]
    if not lines:
        return 0, np.zeros(0, object), np.zeros((0, 0), object)
    return lines[0][0], np.array(lines[0][1:], object), np.array([line[1:] for line in lines[1:]], object)


@dataclass
class Whitening:
    """Components by falling variance, with what is needed to project vectors on them."""

    count: int
    sums: np.ndarray        # of the distinct vectors, Python integers
    axes: np.ndarray        # a unit eigenvector in each column
    variances: np.ndarray
    explained: np.ndarray   # each variance's share of the total

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of the rows ``x``."""
        mean = np.array([s / self.count for s in self.sums])
        return (x - mean) @ self.axes / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """The exact squared distance of ``count`` times each row from ``sums``; None beyond a long."""
        reach = self.count * max(abs(int(x.min())), abs(int(x.max()))) + max(map(abs, self.sums))
        kind = np.int64 if reach ** 2 * x.shape[1] < 1 << 63 else object
        squares = ((x.astype(kind) * self.count - self.sums.astype(kind)) ** 2).sum(axis=1)
        return [v if v < 1 << 63 else None for v in squares.tolist()]


def fit_whitening(count: int, sums: np.ndarray, products: np.ndarray, components: int) -> Whitening:
    """Up to ``components`` components of the exact covariance; those without variance are left out."""
    centred = products * count - np.outer(sums, sums)
    covariance = np.array([[int(v) / count ** 2 for v in row] for row in centred])
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
    use = variances > FLAT * max(variances[0], 0)
    total = sum(int(v) for v in np.diag(centred)) / count ** 2
    return Whitening(count, sums, axes[:, use], variances[use], variances[use] / (total or 1))


def identity_error(fit: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors themselves is from the identity."""
    size = len(model.variances)

    def of_task(batches):
        sums, products = np.zeros(size), np.zeros((size, size))
        for x in row_blocks(batches):
            projected = model.project(x)
            sums, products = sums + projected.sum(axis=0), products + projected.T @ projected
        yield pa.RecordBatch.from_arrays([pa.array([0] * (size + 1) * size), pa.array(range((size + 1) * size)),
                                          pa.array(np.concatenate([sums, products.ravel()]))], names=["task", "place", "value"])

    found = fit.select("x").mapInArrow(of_task, "task long, place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    values = np.array([r["value"] for r in found.orderBy("place").collect()]) / model.count
    mean, products = values[:size], values[size:].reshape(size, size)
    return float(np.abs(products - np.outer(mean, mean) - np.eye(size)).max())


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4) -> DataFrame:
    """Per vector and component: ``id_col``, ``component`` (from 1), ``n``, ``deviation``,
    ``whitened``, ``explained`` and ``identity_error``.

    Components are the unit eigenvectors of the covariance of the distinct vectors, by
    falling variance; ``whitened`` is a vector's distance from their mean along one, in
    standard deviations.  ``n`` is the number of distinct vectors, ``deviation`` the squared
    distance of ``n`` times the vector from their sum (null beyond a long), ``explained`` the
    component's share of the variance, and ``identity_error`` the greatest error in the
    covariance of the whitened vectors.

    Rows are left out if their vector is null, empty, or holds an entry that is null, not
    finite or too large for a long.  Repeated vectors count once in the fit and each have
    their rows in the result.  Vectors of another length than most are left out as well.
    There are fewer components if the vectors vary in fewer directions, and none, so no
    rows, for fewer than two distinct vectors.
    """
    rows = stored(whole_steps(vectors, id_col, vector_col), "steps")
    kind = vectors.schema[id_col].dataType.simpleString()
    schema = (f"`{id_col}` {kind}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    length = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if length is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("x") == length["length"])
    fit = stored(rows.select("x").distinct(), "distinct_vectors")
    model = fit_whitening(*exact_sums(fit), components)
    size = len(model.variances)
    if not size:
        return vectors.sparkSession.createDataFrame([], schema)
    error = identity_error(fit, model)

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                x, each = matrix(batch["x"]), np.repeat(np.arange(batch.num_rows), size)
                n = len(each)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(each)), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(x))),
                     pa.array(np.full(n, model.count)), pa.array(model.deviations(x), pa.int64()).take(pa.array(each)),
                     pa.array(model.project(x).ravel()), pa.array(np.tile(model.explained, len(x))), pa.array(np.full(n, error))],
                    names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, schema)
