"""Whitening of embeddings: uncorrelated components of equal variance, widest first.

The right singular vectors of the centred rows are the components, found by Golub-Kahan-Lanczos
bidiagonalisation in blocks.  Each step multiplies the rows with a block of directions, takes
out what earlier steps hold (twice, so that rounding leaves nothing of it), and multiplies the
transposed rows with the result.  Both products are taken together in one pass: a task
multiplies its rows, and what it adds to the sum is as small as the block.  The left vectors are as
long as the table; each is the rows times a short vector, and only that is kept.  The
singular vectors of the small block-bidiagonal matrix give the components; steps end when these have
converged or span everything.

Entries are taken to fixed point, ``floor(steps * entry)``, so that sums, and with them the
centring and each row's deviation, are exact whatever the partitions.

Results by case: vectors that are null or empty, hold null or non-finite entries, or are of another length than
most take no part and aren't returned; repeated rows count as often as they come; a component
without variance is left out, so equal vectors and an empty table give an empty table; null ids take part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import stored

#: Rows that a task multiplies at a time.
ROWS = 4096
#: Relative residual at which a component has converged.
PRECISION = 1e-13
#: Share of the largest variance below which a direction counts as having none.
NO_VARIANCE = 1e-13


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists of longs as rows."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(len(column), -1)


def added(table: DataFrame, of_rows: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum over all stored vectors ``x`` of a small array that ``of_rows`` makes of some of them; each task passes on one."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = of_rows(_matrix(batch.column("x").slice(first, ROWS))).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    sums = table.select("x").mapInArrow(add, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return sums.orderBy("place").toPandas()["value"].to_numpy()  # as many rows as the small array has entries


class Centre:
    """Number and exact sums of fixed-point vectors."""

    def __init__(self, n: int, sums: np.ndarray):
        self.n, self.sums = n, sums

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """``x`` minus the mean, rounded once."""
        return (x * self.n - self.sums) / self.n

    def products(self, x: np.ndarray, directions: np.ndarray) -> np.ndarray:
        """X'(X ``directions``) for centred rows X."""
        x = self(x)
        return x.T @ (x @ directions)


def _without(x: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """``x`` without its part in an orthonormal basis, taken out twice."""
    for _ in range(2):
        x = x - basis @ (basis.T @ x)
    return x


def _orthonormal(x: np.ndarray, least: float) -> np.ndarray:
    """An orthonormal basis of the columns' span, without directions of length ``least`` or less."""
    left, size, _ = np.linalg.svd(x, full_matrices=False)
    return left[:, size > least]


def principal_directions(products: Callable[[np.ndarray], np.ndarray], size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The leading right singular vectors of X as columns, and their squared singular values, given X'(X v) for any block v."""
    rng = np.random.default_rng(size)
    right = np.zeros((size, 0))  # V: the directions so far
    left = np.zeros((size, 0))  # the left vectors are U = X @ left
    below = np.zeros((size, 0))  # X'U
    new, largest = np.linalg.qr(rng.normal(size=(size, min(wanted, size))))[0], 0.0
    while new.shape[1]:
        right = np.hstack([right, new])
        added, image = new, products(new)  # X added will be the new left vectors; image is X'X added
        largest = max(largest, np.linalg.norm(image, 2))
        for last in (False, True):
            held = below.T @ added  # U'X added: what earlier left vectors hold of the new ones
            added, image = added - left @ held, image - below @ held
            values, turn = np.linalg.eigh((added.T @ image + image.T @ added) / 2)  # squared lengths of X added
            kept = values > NO_VARIANCE * largest
            turn = turn[:, kept] / np.sqrt(values[kept])
            added, image = added @ turn, image @ turn
            if added.shape[1] and not last:
                image = products(added)
        left, below = np.hstack([left, added]), np.hstack([below, image])
        # V'X'U is the transposed block-bidiagonal matrix; what X'U has outside of V is the next block.
        small, values, other = np.linalg.svd(right.T @ below, full_matrices=False)
        found, values = right @ small[:, :wanted], values[:wanted]
        rest = _without(below, right)
        residual = np.linalg.norm(rest @ other[:wanted].T * values, axis=0)
        if right.shape[1] >= size or len(values) == wanted and residual.max() < PRECISION * largest:
            break
        new = _orthonormal(rest[:, rest.shape[1] - added.shape[1]:], PRECISION * np.sqrt(largest))[:, :size - right.shape[1]]
        new = _orthonormal(_without(new, right), 0.5)
    # One more product settles the components within the span found.
    image = products(found)
    values, turn = np.linalg.eigh((found.T @ image + image.T @ found) / 2)
    return found @ turn[:, ::-1], values[::-1]


def whiten(rows: DataFrame, components: int = 8, steps: int = 1024, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The leading components of every usable row: one row for each, numbered from 1 by falling variance.

    Returns the id, component, n (rows that take part), deviation (squared distance from the
    mean in steps, times n**2: a whole number, null beyond 64 bits), whitened (the row's value, of
    variance 1 over all rows), explained (the component's share of all variance) and
    identity_error (how far the whitened values' covariance is from the identity, at most).
    """
    entries = F.transform(F.col(vector), lambda c: c.cast("double"))
    fine = rows.select(F.col(id_column).alias("id"), entries.alias("v")).where(
        F.expr("size(v) > 0 AND forall(v, c -> c IS NOT NULL AND NOT isnan(c) AND abs(c) < double('infinity'))"))
    table = stored(fine.select("id", F.transform("v", lambda c: F.floor(steps * c).cast("long")).alias("x")))
    kind = f"id {rows.schema[id_column].dataType.simpleString()}"
    schema = f"{kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    common = table.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if not common:
        return rows.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_column)
    table = table.where(F.size("x") == common["size"])
    size = common["size"]
    sums = added(table, lambda x: np.append(len(x), x.sum(0)), "long")
    centre = Centre(int(sums[0]), sums[1:])
    directions, values = principal_directions(
        lambda v: added(table, lambda x: centre.products(x, v)).reshape(v.shape), size, min(components, size))
    n_rows, spread = centre.n, float(added(table, lambda x: np.array([(centre(x)**2).sum()]))[0])
    kept = values > NO_VARIANCE * max(values.max(initial=0), 0) if spread else np.zeros(len(values), bool)
    scale = directions[:, kept] / np.sqrt(values[kept] / n_rows)
    explained = values[kept] / (spread or 1)
    width = int(kept.sum())
    error = 0.0
    if width:
        def moments(x: np.ndarray) -> np.ndarray:
            white = centre(x) @ scale
            return np.vstack([white.sum(0), white.T @ white])

        sums = added(table, moments).reshape(width + 1, width) / n_rows
        error = float(np.abs(sums[1:] - np.outer(sums[0], sums[0]) - np.eye(width)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
            x, n = _matrix(batch.column("x")), batch.num_rows
            off = x * n_rows - centre.sums
            if float(np.abs(off).max(initial=0))**2 * size < 2**62:
                deviation = pa.array((off**2).sum(1))
            else:
                exact = [sum(c * c for c in row) for row in off.tolist()]
                deviation = pa.array([d if d < 2**63 else None for d in exact], pa.int64())
            row = pa.array(np.repeat(np.arange(n), width))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(row), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), n)), pa.array(np.full(n * width, n_rows)),
                 deviation.take(row), pa.array((off / n_rows @ scale).ravel()), pa.array(np.tile(explained, n)), pa.array(np.full(n * width, error))],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return table.select("id", "x").mapInArrow(project, schema).withColumnRenamed("id", id_column)
