"""Cross-validated Gaussian classifiers for many labellings of the same rows at once.

When every labelling is a function of a small cell that a row falls into, its
class means and variances are sums over cells.  One pass adds up the moments
of each cell and fold; every labelling is then fitted for every fold without
reading the rows again, and one more pass scores all of them.  The number of
cells bounds what reaches Spark's driver, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookback.models.linear import scaled_inverse

FAMILIES: tuple[str, ...] = ("bayes", "discriminant")
PIECE = 1000


@dataclass(frozen=True)
class Labelling:
    """The class of each cell (-1 for none) and which features may be used to learn it."""

    classes: np.ndarray
    usable: np.ndarray


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    x = batch.column("x").flatten().to_numpy(zero_copy_only=False)
    return batch.column("fold").to_numpy(), batch.column("cell").to_numpy(), x.reshape(len(batch), -1)


def cell_moments(rows: DataFrame, parts: np.ndarray, size: int, folds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per fold and cell the sums of (1, x) and of their squares, and per fold and part the sums of their products.

    ``rows`` has ``fold``, ``cell`` (both from 0) and ``x``, an array of ``size`` values; ``parts`` gives the part of each cell.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            fold, cell, x = _columns(batch)
            x = np.column_stack([np.ones(len(x)), x])
            order = np.lexsort((cell, fold))
            fold, cell, x = fold[order], cell[order], x[order]
            first = np.flatnonzero(np.r_[True, (np.diff(fold) != 0) | (np.diff(cell) != 0)][:len(x)])
            for row, powers in enumerate((x, x * x)):
                for at, total in zip(first, np.add.reduceat(powers, first) if len(x) else []):
                    key = int(fold[at]), int(cell[at]), row
                    sums[key] = sums.get(key, 0.0) + total
            part = parts[cell]
            for f, p in {(int(a), int(b)) for a, b in zip(fold[first], part[first])}:
                chosen = x[(fold == f) & (part == p)]
                for row, total in enumerate(chosen.T @ chosen):
                    key = f, -1 - p, row
                    sums[key] = sums.get(key, 0.0) + total
        if sums:
            keys = np.array(list(sums), np.int32)
            yield pa.RecordBatch.from_arrays([*map(pa.array, keys.T), pa.array(list(sums.values()), pa.list_(pa.float64()))],
                                             ["fold", "cell", "row", "sums"])

    partial = rows.mapInArrow(add_up, "fold int, cell int, row int, sums array<double>")
    total = partial.groupBy("fold", "cell", "row").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(size + 1)]).alias("sums"))
    moments = np.zeros((2, folds, len(parts), size + 1))
    products = np.zeros((folds, int(parts.max(initial=0)) + 1, size + 1, size + 1))
    for fold, cell, row, sums in total.collect():
        if cell >= 0:
            moments[row, fold, cell] = sums
        else:
            products[fold, -1 - cell, row] = sums
    return moments[0], moments[1], products


def fit_labelling(labelling: Labelling, parts: np.ndarray, first: np.ndarray, second: np.ndarray, products: np.ndarray,
                  n_classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights of (x, x * x) and constants of each family's class scores, from the moments of the training rows.

    All classes weigh the same, as after rebalancing.  A class without rows is never predicted.
    """
    use, size = labelling.usable, len(labelling.usable)
    member = (labelling.classes == np.arange(n_classes)[:, None]).astype(float)
    sums, squares = member @ first, member @ second
    n = sums[:, :1]
    known = n[:, 0] > 0
    mean = (sums[:, 1:] / np.maximum(n, 1))[:, use]
    spread = np.maximum((squares[:, 1:] / np.maximum(n, 1))[:, use] - mean ** 2, 0)
    spread += max(1e-9 * spread.max(initial=0), 1e-12)
    weights, constants = np.zeros((len(FAMILIES), n_classes, 2, size)), np.full((len(FAMILIES), n_classes), -np.inf)
    weights[0][:, 0, use], weights[0][:, 1, use] = mean / spread, -0.5 / spread
    constants[0, known] = -0.5 * (np.log(spread) + mean ** 2 / spread).sum(axis=1)[known]
    labelled = np.unique(parts[labelling.classes >= 0])
    scatter = products[labelled].sum(axis=0)[1:, 1:][np.ix_(use, use)] - (mean * n).T @ mean
    linear = mean @ scaled_inverse(scatter / max(n.sum() - known.sum(), 1))
    weights[1][:, 0, use] = linear
    constants[1, known] = -0.5 * (linear * mean).sum(axis=1)[known]
    return weights.reshape(len(FAMILIES), n_classes, -1), constants


def fold_accuracies(rows: DataFrame, labellings: Sequence[Labelling], parts: np.ndarray, folds: int,
                    n_classes: int) -> np.ndarray:
    """Accuracy by labelling, family of ``FAMILIES`` and fold, each fold scored by models of the others; NaN without rows.

    A labelling must give a class to all cells of a part or to none.  Values of ``x`` should be on a common scale.
    """
    size = len(labellings[0].usable)
    first, second, products = cell_moments(rows, parts, size, folds)
    models = []
    for fold in range(folds):
        rest = [m.sum(axis=0) - m[fold] for m in (first, second, products)]
        fitted = [fit_labelling(labelling, parts, *rest, n_classes) for labelling in labellings]
        models.append((np.stack([w for w, _ in fitted]).reshape(-1, 2 * size).T, np.stack([c for _, c in fitted])))
    shared = rows.sparkSession.sparkContext.broadcast((models, np.stack([x.classes for x in labellings])))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models, classes = shared.value
        hits, seen = np.zeros((folds, len(classes), len(FAMILIES)), np.int64), np.zeros((folds, len(classes)), np.int64)
        for batch in batches:
            folds_of, cells, x = _columns(batch)
            for fold in np.unique(folds_of):
                weights, constants = models[fold]
                chosen = np.flatnonzero(folds_of == fold)
                for at in range(0, len(chosen), PIECE):
                    piece = chosen[at:at + PIECE]
                    scores = (np.column_stack([x[piece], x[piece] ** 2]) @ weights).reshape(-1, *constants.shape) + constants
                    truth = classes[:, cells[piece]].T
                    hits[fold] += (scores.argmax(axis=-1) == truth[:, :, None]).sum(axis=0)
                    seen[fold] += (truth >= 0).sum(axis=0)
        fold, labelling = np.nonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(fold), pa.array(labelling), pa.array(seen[fold, labelling]), *map(pa.array, hits[fold, labelling].T)],
            ["fold", "labelling", "seen", *FAMILIES])

    counted = rows.mapInArrow(score, "fold long, labelling long, seen long, " + ", ".join(f"{f} long" for f in FAMILIES))
    out = np.full((len(labellings), len(FAMILIES), folds), np.nan)
    for fold, labelling, seen, *hits in counted.groupBy("fold", "labelling").agg(*[F.sum(c) for c in ("seen", *FAMILIES)]).collect():
        out[labelling, :, fold] = np.array(hits) / seen
    return out
