"""Embeddings turned into uncorrelated components of unit variance.

Each vector counts once when the components are fitted.  Blocks of centred rows are
reduced to small triangles by QR, and these in two more rounds to one; the components
are the right singular vectors of the last triangle.
No product of rows is ever summed, so small components keep their digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookback.llm.bidiagonal import right_vectors
from lookback.session import materialize

OFFSET = 1_000_000
LIMIT = 2.0**62
MERGERS = 64


def steps(embeddings: DataFrame, id: str, vector: str) -> DataFrame:
    """``id`` and the vector as whole numbers ``x`` (64 steps to one, from a million), where all entries are finite."""
    large = lambda c: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(c.cast("double") * 64) * 1.0))
    finite = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    rows = embeddings.where(F.col(vector).isNotNull() & finite & (F.size(vector) > 0))
    return rows.select(F.col(id).alias("id"), F.transform(vector, lambda c: large(c).cast("long") + OFFSET).alias("x"))


def blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    """The last column of each batch, lists of one length, as matrices."""
    for batch in batches:
        if len(batch):
            yield batch.columns[-1].flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def deviations(x: np.ndarray, n: int, total: np.ndarray) -> np.ndarray:
    """``n`` times each row less ``total``, exact: as longs where they are sure to hold it, else as Python's numbers."""
    if n * float(np.abs(x).max(initial=0)) < LIMIT:
        return x * n - total.astype(np.int64)
    return x.astype(object) * n - total


def squares(deviation: np.ndarray) -> list[int | None]:
    """The sum of squares of each row, exact; None where no long holds it."""
    rough = (deviation.astype(float) ** 2).sum(axis=1)
    if rough.max(initial=0) < LIMIT:
        return (deviation.astype(np.int64) ** 2).sum(axis=1).tolist()
    exact = (deviation.astype(object) ** 2).sum(axis=1)
    return [int(x) if x < 2**63 else None for x in exact]


def triangle(rows: DataFrame, width: int, prepare: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The triangular QR factor of all rows, each block of which is given to ``prepare`` first."""

    def reduce(batches: Iterator[pa.RecordBatch], prepare: Callable = lambda block: block) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, width))
        for block in blocks(batches, width):
            held = np.linalg.qr(np.vstack([held, prepare(block)]), mode="r")
        if len(held):
            yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.list_(pa.float64()))], ["row"])

    rows = rows.mapInArrow(lambda batches: reduce(batches, prepare), "row array<double>")
    for tasks in (MERGERS, 1):
        rows = rows.repartition(tasks).mapInArrow(reduce, "row array<double>")
    found = np.array([r.row for r in rows.collect()]).reshape(-1, width)
    return np.vstack([found, np.zeros((width - len(found), width))])


def sums(rows: DataFrame, width: int, function: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of the array that ``function`` makes of each."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = sum(map(function, blocks(batches, width)))
        if isinstance(held, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(held.size)), pa.array(held.ravel())], ["at", "value"])

    found = rows.mapInArrow(add, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").collect()
    return np.array([r.value for r in found])


def whiten(embeddings: DataFrame, id: str = "vec_id", vector: str = "embedding", components: int = 16) -> DataFrame:
    """For each row with a whole vector and each component: the row's coordinate, scaled to unit variance.

    Columns: ``id``, ``component`` (from 1, by falling variance), ``n`` (different vectors that were fitted),
    ``deviation`` (sum of squares of n times the row less the sum of all, exact), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error`` (how far the covariance of the result is from the identity).

    Rows whose vector is null, empty, or holds a null or an infinite entry are left out, as are those that are not of
    the most common length (the greater one of two as common).  Repeated rows and ids give a result each but count once in the
    fit.  Directions without variance are no component, so a table of equal vectors gives no rows.  Entries beyond
    2**56 are taken as that; a ``deviation`` that no long can hold is null.
    """
    rows = steps(embeddings, id, vector)
    spark, id_type = embeddings.sparkSession, rows.schema["id"].dataType.simpleString()
    schema = f"{id} {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    fit = materialize(rows.select("x").distinct(), "vectors")
    lengths = fit.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if lengths is None:
        return spark.createDataFrame([], schema)
    width, n = lengths
    fit = fit.where(F.size("x") == width)
    added = fit.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("total"))
    total = np.array([int(r.total) for r in added.orderBy("at").collect()], object)
    factor = triangle(fit, width, lambda x: deviations(x, n, total).astype(float) / n)
    values, basis = right_vectors(factor, components)
    if not len(values):
        return spark.createDataFrame([], schema)
    basis = basis * (n**0.5 / values)
    explained, many = values**2 / (factor**2).sum(), len(values)

    def spread(x: np.ndarray) -> np.ndarray:
        white = deviations(x, n, total).astype(float) / n @ basis
        return np.vstack([white.T @ white, white.sum(axis=0)])

    found = sums(fit, width, spread).reshape(many + 1, many) / n
    error = float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(many)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks([batch], width):
                deviation = deviations(block, n, total)
                each = np.repeat(np.arange(len(block)), many)
                repeated = lambda value: pa.array(np.full(len(each), value))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), len(block))),
                     repeated(n), pa.array(squares(deviation), pa.int64()).take(pa.array(each)),
                     pa.array((deviation.astype(float) / n @ basis).ravel()), pa.array(np.tile(explained, len(block))), repeated(error)],
                    [id, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.where(F.size("x") == width).mapInArrow(project, schema)
