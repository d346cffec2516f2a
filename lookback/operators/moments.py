"""Correlations of very many columns without missing values.

Every task folds its rows into one packed summary (count, means, ranges and the
centred products of all columns), and summaries are folded into each other in two
more rounds.  What is shuffled depends on the number of tasks, never on the rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lookback.functions.sql import quote, select_sql

MERGERS = 64


@dataclass(frozen=True)
class Moments:
    """Row count, column means, lowest and highest values, and sums of centred products."""

    n: float
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> Moments:
        mean = rows.mean(axis=0)
        apart = rows - mean
        return cls(float(len(rows)), mean, rows.min(axis=0), rows.max(axis=0), apart.T @ apart)

    def __add__(self, other: Moments) -> Moments:
        n, apart = self.n + other.n, other.mean - self.mean
        return Moments(n, self.mean + apart * (other.n / n), np.minimum(self.low, other.low), np.maximum(self.high, other.high),
                       self.products + other.products + np.outer(apart, apart) * (self.n * other.n / n))

    def packed(self) -> np.ndarray:
        return np.concatenate([[self.n], self.mean, self.low, self.high, self.products.ravel()])

    @classmethod
    def unpacked(cls, row: np.ndarray, width: int) -> Moments:
        return cls(row[0], *row[1:3 * width + 1].reshape(3, width), row[3 * width + 1:].reshape(width, width))


def column_moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """The moments of all rows over the given numeric columns, which hold no nulls; None for an empty table."""
    width = len(columns)

    def fold(parts: Iterator[Moments]) -> Iterator[pa.RecordBatch]:
        total = None
        for part in parts:
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.packed()], pa.list_(pa.float64()))], ["x"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return fold(Moments.of(b.column("x").flatten().to_numpy().reshape(-1, width)) for b in batches if len(b))

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return fold(Moments.unpacked(np.asarray(row.values), width) for b in batches for row in b.column("x"))

    packed = select_sql(df, [f"array({', '.join(f'CAST({quote(c)} AS DOUBLE)' for c in columns)}) AS x"]).mapInArrow(rows, "x array<double>")
    for tasks in (MERGERS, 1):
        packed = packed.repartition(tasks).mapInArrow(summaries, "x array<double>")
    found = packed.first()
    return None if found is None else Moments.unpacked(np.array(found.x), width)


def complete_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson ``r`` of every pair of columns that hold no nulls, ``col_a`` before ``col_b`` in text order, over ``n`` rows.

    ``r`` is NULL where a column has fewer than two distinct values.  All pairs appear for an empty table too.
    """
    columns = sorted(columns)
    moments = column_moments(df, columns)
    first, second = np.triu_indices(len(columns), k=1)
    r = np.full((len(columns), len(columns)), np.nan)
    if moments is not None:
        spread = np.sqrt(np.diag(moments.products))
        spread[moments.low == moments.high] = np.nan
        with np.errstate(invalid="ignore", divide="ignore"):
            r = np.clip(moments.products / np.outer(spread, spread), -1, 1)
    n = int(moments.n) if moments else 0
    rows = [(columns[a], columns[b], n, float(r[a, b]) if np.isfinite(r[a, b]) else None) for a, b in zip(first, second, strict=True)]
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, n long, r double")
