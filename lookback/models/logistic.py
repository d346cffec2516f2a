"""Multinomial logistic regression with an L2 penalty, fitted by Newton's method.

Feature sizes differ by many powers of ten, which slows methods that know only the slope of
the loss down to hundreds of passes over the rows.  Newton's method also uses the curvature
and needs a few dozen passes.  A pass is one Spark job: each task adds up loss, slope and
curvature over its rows, whose size depends on the numbers of features and classes only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame

PART_ROWS = 2_000
MAX_PARTS = 16


def loss_parts(x: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Summed log loss of ``weights`` (classes by columns of ``x``), its slope, and its curvature by pairs of classes."""
    score = x @ weights.T
    score -= score.max(axis=1, keepdims=True)
    chance = np.exp(score)
    total = chance.sum(axis=1)
    chance /= total[:, None]
    every, (classes, size) = np.arange(len(x)), weights.shape
    loss = float((np.log(total) - score[every, labels]).sum())
    curve = np.empty((classes, classes, size, size))
    for k in range(classes):
        for other in range(k + 1):
            share = chance[:, k] * ((k == other) - chance[:, other])
            curve[k, other] = curve[other, k] = x.T @ (x * share[:, None])
    chance[every, labels] -= 1
    return loss, chance.T @ x, curve


def minimise(parts_at: Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]], penalty: np.ndarray, classes: int,
             rows: int, max_iter: int) -> np.ndarray:
    """The weights of least loss plus half of ``penalty`` times their squares; a step that makes it worse is halved."""
    size = len(penalty)
    weights = held = np.zeros((classes, size))
    step, least = np.zeros_like(weights), np.inf
    for _ in range(max_iter):
        loss, slope, curve = parts_at(weights)
        loss += 0.5 * float((penalty * weights ** 2).sum())
        if loss > least:
            step = step / 2
            weights = held + step
            continue
        held, least = weights, loss
        slope = slope + penalty * weights
        # The same change to all classes' intercepts changes no chance; the small addition keeps the matrix regular.
        full = curve.transpose(0, 2, 1, 3).reshape(classes * size, -1) + np.diag(np.tile(penalty + 1e-9 * rows, classes))
        step = -np.linalg.solve(full, slope.ravel()).reshape(weights.shape)
        if -float((slope * step).sum()) <= 1e-7 * max(least, 1e-3):
            break
        weights = held + step
    return held


def fit_logistic(df: DataFrame, x: Column, label: Column, labels: Sequence[str], features: Sequence[str], penalty: float,
                 max_iter: int = 500) -> dict:
    """Weights and intercepts for the features ``x`` (an array) and the class number ``label``.

    They minimise the summed log loss plus half of ``penalty`` times the squared weights; intercepts are free.
    A class without rows is never predicted.
    """
    rows = df.select(x.alias("x"), label.cast("int").alias("label"))
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    known, many = sorted(counts), sum(counts.values())
    if not many:
        raise ValueError("no labelled rows to train on")
    place = np.full(len(labels), -1)
    place[known] = np.arange(len(known))
    data = rows.repartition(min(MAX_PARTS, -(-many // PART_ROWS))).persist(StorageLevel.MEMORY_AND_DISK)

    def total(work: Callable[[np.ndarray, np.ndarray], Sequence]) -> list[np.ndarray]:
        """Sums of the arrays that ``work`` gives for each batch of features and class numbers."""
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = None
            for batch in batches:
                if len(batch):
                    found = work(batch["x"].flatten().to_numpy().reshape(len(batch), -1), place[batch["label"].to_numpy()])
                    sums = found if sums is None else [a + b for a, b in zip(sums, found, strict=True)]
            if sums is not None:
                yield pa.RecordBatch.from_arrays([pa.array([[np.asarray(a, float).tobytes() for a in sums]], pa.list_(pa.binary()))], ["sums"])

        found = data.mapInArrow(add_up, "sums array<binary>").collect()
        return [np.sum([np.frombuffer(r.sums[n]) for r in found], axis=0) for n in range(len(found[0].sums))]

    try:
        mean = total(lambda found, _: [found.sum(axis=0)])[0] / many
        spread = np.sqrt(total(lambda found, _: [((found - mean) ** 2).sum(axis=0)])[0] / many)
        spread[spread == 0] = 1.0
        size, classes = len(features) + 1, len(known)

        def parts_at(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
            loss, slope, curve = total(lambda found, labels: loss_parts(
                np.column_stack([(found - mean) / spread, np.ones(len(found))]), labels, weights))
            return float(loss[0]), slope.reshape(classes, size), curve.reshape(classes, classes, size, size)

        found = minimise(parts_at, np.append(penalty / spread ** 2, 0.0), classes, many, max_iter)
    finally:
        data.unpersist()
    weights, intercepts = np.zeros((len(labels), len(features))), np.full(len(labels), -np.inf)
    weights[known] = found[:, :-1] / spread
    intercepts[known] = found[:, -1] - weights[known] @ mean
    return {"classes": list(labels), "features": list(features), "weights": weights.tolist(), "intercepts": intercepts.tolist()}
