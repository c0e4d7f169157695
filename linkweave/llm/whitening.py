r"""Whitening of embeddings: principal components with unit variance, to double precision.

Entries are read on a fixed grid of 1/64 (``floor(64 * entry)``), so sums are exact and the same
however the rows are spread. Spark sums counts and products per task; only the sums of
a dimension and the covariance, whose size depends on the dimensions alone, reach the driver.

The covariance's eigenvectors are found in single precision and then refined by matrix
multiplications in a higher one, after Ogita and Aishima, "Iterative refinement for symmetric
eigenvalue decomposition" (2018, and part II for clustered eigenvalues, 2019). Each step
corrects all vectors at once and about doubles their correct digits. Eigenvalues that are too close
to be told apart at a step form a cluster; the vectors of a cluster are turned within the
space they span by solving the small problem of that space, shifted to its middle.

Defined cases: vectors that are null, or hold null, NaN or infinite entries, are dropped;
repeated rows count each time; an empty table gives no rows. All vectors left must have the
same length, else the job fails. Components without variance have no whitened form and are
left out. ``deviation`` is null where it exceeds a long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.llm.columns import pick

GRID = 64
COMPONENTS = 32
BATCH_ROWS = 20_000
LARGEST_LONG = float(2**63 - 1024)
SUMS = "a int, b int, value double"


def usable(embeddings: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` of the vectors with finite entries only."""
    finite = lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) != float("inf"))
    own = pick(embeddings, "vec_id", "embedding")
    return own.where(F.col("embedding").isNotNull() & F.forall("embedding", finite) & (F.size("embedding") > 0))


def _grid(column: pa.Array) -> np.ndarray:
    """The vectors of a batch on the grid."""
    sizes = np.diff(column.offsets.to_numpy())
    if len(sizes) and (sizes != sizes[0]).any():
        raise ValueError("embeddings differ in length")
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(GRID * flat).reshape(len(column), -1)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), BATCH_ROWS):
            yield batch.slice(at, BATCH_ROWS)


def _cells(total: np.ndarray) -> pa.RecordBatch:
    """A matrix as rows of (a, b, value)."""
    a, b = np.indices(total.shape, dtype=np.int32)
    return pa.RecordBatch.from_arrays([a.ravel(), b.ravel(), total.ravel()], names=["a", "b", "value"])


def _summed(vectors: DataFrame, products) -> np.ndarray | None:
    """The sum over all batches of a matrix made from each; None without rows.

    The matrix's size must depend on the vectors' length alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in _slices(batches):
            if len(batch):
                own = products(_grid(batch.column(0)))
                total = own if total is None else total + own
        if total is not None:
            yield _cells(total)

    cells = vectors.select("embedding").mapInArrow(run, SUMS).groupBy("a", "b").agg(F.sum("value").alias("value"))
    found = cells.toArrow()
    if not len(found):
        return None
    a, b = found["a"].to_numpy(), found["b"].to_numpy()
    matrix = np.zeros((a.max() + 1, b.max() + 1))
    matrix[a, b] = found["value"].to_numpy()
    return matrix


def refined_eigenvectors(matrix: np.ndarray, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix.

    The start is of single precision, the first step of double precision, and all others of
    extended precision where the machine has it, as corrections need more digits than the result.
    """
    scale = np.abs(matrix).max() or 1.0
    vectors = np.linalg.eigh((matrix / scale).astype(np.float32))[1]
    last = np.inf
    for step in range(steps):
        kind = np.longdouble if step else np.float64
        exact, vectors = matrix.astype(kind) / scale, vectors.astype(kind)
        unit = np.eye(len(matrix)) - vectors.T @ vectors
        turned = vectors.T @ exact @ vectors
        values = np.diag(turned) / (1 - np.diag(unit))
        # Closer eigenvalues than this can't be told apart at this step.
        off, uneven = (float(np.sqrt((m * m).sum())) for m in (turned - np.diag(values), unit))
        reach = 2 * (off + uneven * float(np.abs(values).max()))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > reach
        correction = np.where(apart, (turned + values[None, :] * unit) / np.where(apart, gaps, 1), unit / 2)
        size = float(np.abs(correction).max())
        if step > 1 and size > last / 2:
            break  # what is left is rounding
        vectors, last = vectors + vectors @ correction, size
        for cluster in _clusters(values, reach):
            vectors[:, cluster] = _turned_within(exact, vectors[:, cluster])
        if size < 1e-9 and kind is np.longdouble:
            break  # the next correction would be its square
    vectors = (vectors + vectors @ (np.eye(len(matrix)) - vectors.T @ vectors) / 2).astype(np.float64)
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _clusters(values: np.ndarray, reach: float) -> list[np.ndarray]:
    """Groups of two or more eigenvalues in which each lies within ``reach`` of the next."""
    order = np.argsort(values)
    cuts = np.flatnonzero(np.diff(values[order]) > reach) + 1
    return [group for group in np.split(order, cuts) if len(group) > 1]


def _turned_within(exact: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The vectors of a cluster, turned to eigenvectors within the space they span.

    Without the cluster's middle, the small matrix holds only the differences between its
    eigenvalues, so double precision is enough to tell them apart.
    """
    own = vectors.T @ exact @ vectors
    middle = np.trace(own) / len(own)
    gram = vectors.T @ vectors
    inner = (own - middle * gram).astype(np.float64)
    return vectors @ np.linalg.eigh((inner + inner.T) / 2)[1].astype(np.longdouble)


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)`` per vector and component.

    ``embeddings`` has ``vec_id`` and ``embedding``. Components are numbered from 1 by falling
    variance. ``n`` counts the vectors, and ``deviation`` is the sum over dimensions of
    ``(n * x - S)^2`` for a vector x on the grid and the sums S of all. ``explained`` is the
    component's share of all variance. ``identity_error`` is the largest entry by which the
    covariance of the whitened vectors, measured on the rows, differs from the identity.
    """
    vectors = usable(embeddings)
    # The first row holds the sums; the second one's entries are all the number of rows.
    sums = _summed(vectors, lambda x: np.stack([x.sum(axis=0), np.full(x.shape[1], float(len(x)))]))
    fields = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    if sums is None:
        return embeddings.sparkSession.createDataFrame([], fields)
    total, n = sums[0], int(sums[1][0])
    if (sums[1] != n).any():
        raise ValueError("embeddings differ in length")
    # Centred on whole numbers first, products are exact; the rest of the mean is small.
    middle = np.round(total / n)
    rest = total / n - middle
    centred = lambda x: x - middle
    covariance = _summed(vectors, lambda x: centred(x).T @ centred(x)) / n - np.outer(rest, rest)
    values, axes = refined_eigenvectors(covariance)
    top = np.flatnonzero(values > np.finfo(np.float64).eps * len(values) * max(values[0], 0.0))[:components]
    if not len(top):
        return embeddings.sparkSession.createDataFrame([], fields)
    explained = values[top] / np.trace(covariance)
    axes = axes[:, top] / np.sqrt(values[top])
    project = lambda x: (centred(x) - rest) @ axes
    identity_error = float(np.abs(_summed(vectors, lambda x: project(x).T @ project(x)) / n - np.eye(len(top))).max())
    sums_long = total.astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(top)
        for batch in _slices(batches):
            x = _grid(batch.column(1))
            rough = ((n * x - total) ** 2).sum(axis=1)
            exact = ((n * x.astype(np.int64) - sums_long) ** 2).sum(axis=1)
            each = lambda values: np.repeat(values, k)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(each(np.arange(len(batch))))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))),
                    pa.array(np.full(len(batch) * k, n)),
                    pa.array(each(exact), mask=each(rough >= LARGEST_LONG)),
                    pa.array(project(x).ravel()),
                    pa.array(np.tile(explained, len(batch))),
                    pa.array(np.full(len(batch) * k, identity_error)),
                ],
                names=[f.split()[0] for f in fields.split(", ")],
            )

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(run, fields)
