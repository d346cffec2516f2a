"""Linear discriminant classifier: Gaussian classes sharing one covariance matrix.

Spark's ``LDA`` is a topic model, so this estimator is built from
aggregates: per-class counts and sums, and the pooled scatter matrix
(d x d, sized by the number of features) summed from per-partition numpy
Gram matrices, one Spark group per matrix row.  The small d x d algebra
(pseudo-inverse) runs on the driver; scoring is one matrix product per batch
of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _gram_rows(d: int, classes: Sequence[str]):
    index = {c: i for i, c in enumerate(classes)}

    def fn(batches):
        g = np.zeros((d, d))
        sums = np.zeros((len(classes), d))
        counts = np.zeros(len(classes))
        seen = False
        for pdf in batches:
            if pdf.empty:
                continue
            seen = True
            x = np.stack(pdf["_x"].to_numpy()).astype(np.float64)
            g += x.T @ x
            for c, part in pdf.groupby("_y"):
                k = index[c]
                xs = np.stack(part["_x"].to_numpy()).astype(np.float64)
                sums[k] += xs.sum(axis=0)
                counts[k] += len(part)
        if not seen:
            return
        rows = [(i, g[i].tolist()) for i in range(d)]
        rows += [(d + k, list(sums[k]) + [counts[k]]) for k in range(len(classes))]
        yield pd.DataFrame({"row": [r[0] for r in rows], "vals": [r[1] for r in rows]})

    return fn


def _sum_arrays(col: Column) -> Column:
    """Element-wise sum of the arrays collected in one group (a handful per group)."""
    arrays = F.collect_list(col)
    return F.aggregate(F.slice(arrays, 2, 1 << 30), F.element_at(arrays, 1),
                       lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b))


def scaled_inverse(cov: np.ndarray) -> np.ndarray:
    """Pseudo-inverse taken on a common scale, where no feature passes for noise only because its values are small."""
    scale = np.sqrt(np.maximum(np.diag(cov), 0))
    scale = np.outer(*[np.where(scale > 0, scale, 1.0)] * 2)
    return np.linalg.pinv(cov / scale, rcond=1e-10, hermitian=True) / scale


def fit_discriminant(df: DataFrame, features: Sequence[str], label: str, classes: Sequence[str]) -> dict:
    """Class means, pooled covariance (pseudo-inverse when singular) and priors -> linear scores."""
    d = len(features)
    items = ", ".join(f"coalesce(CAST(`{c}` AS DOUBLE), 0.0)" for c in features)
    data = df.select(F.expr(f"array({items})").alias("_x"), F.col(label).alias("_y"))
    schema = T.StructType([T.StructField("row", T.IntegerType()), T.StructField("vals", T.ArrayType(T.DoubleType()))])
    parts = data.mapInPandas(_gram_rows(d, list(classes)), schema)
    summed = parts.groupBy("row").agg(_sum_arrays(F.col("vals")).alias("vals")).collect()
    by_row = {r["row"]: np.array(r["vals"]) for r in summed}
    gram = np.stack([by_row.get(i, np.zeros(d)) for i in range(d)])
    sums = np.stack([by_row.get(d + k, np.zeros(d + 1))[:d] for k in range(len(classes))])
    counts = np.array([by_row.get(d + k, np.zeros(d + 1))[d] for k in range(len(classes))])
    n = counts.sum()
    present = counts > 0
    means = np.where(present[:, None], sums / np.maximum(counts, 1)[:, None], 0.0)
    scatter = gram - sum(counts[k] * np.outer(means[k], means[k]) for k in range(len(classes)) if present[k])
    dof = max(n - present.sum(), 1.0)
    cov = scatter / dof
    inv = scaled_inverse(cov)
    weights, intercepts = [], []
    for k in range(len(classes)):
        if not present[k]:
            weights.append([0.0] * d)
            intercepts.append(float("-inf"))
            continue
        w = inv @ means[k]
        weights.append(w.tolist())
        intercepts.append(float(-0.5 * means[k] @ w + np.log(counts[k] / n)))
    return {"classes": list(classes), "features": list(features), "weights": weights, "intercepts": intercepts}


@dataclass(frozen=True)
class LinearScores:
    """One linear score per class."""

    weights: np.ndarray
    intercepts: np.ndarray

    @classmethod
    def of(cls, params: dict) -> LinearScores:
        return cls(np.array(params["weights"], float), np.array(params["intercepts"], float))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return rows @ self.weights.T + self.intercepts
