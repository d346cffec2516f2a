"""k-means for many groups, cluster counts and starts at once.

Every round is one pass over the rows: a task finds the nearest centre of each row in
every clustering of its group, and adds up what the next centres need.  The centres
of all clusterings are small and the only thing that Spark's driver holds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookback.functions.sql import quote, select_sql

MERGERS = 64


@dataclass
class Clustering:
    """The centres of one run for a group, and the sum of squared distances to them."""

    group: str
    k: int
    centres: np.ndarray
    cost: float = np.inf
    moving: bool = True


def spread_centres(rows: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """``k`` of the rows, each drawn with a chance that grows with its squared distance to those before (k-means++).

    Of a few draws the one that lowers the cost most is taken.
    """
    chosen = rows[rng.integers(len(rows))][None]
    near = ((rows - chosen[0]) ** 2).sum(axis=1)
    while len(chosen) < k:
        if not near.any():
            return np.vstack([chosen, np.repeat(chosen[:1], k - len(chosen), axis=0)])
        tried = rng.choice(len(rows), 2 + int(np.log(k)), p=near / near.sum())
        after = [np.minimum(near, ((rows - rows[n]) ** 2).sum(axis=1)) for n in tried]
        best = int(np.argmin([a.sum() for a in after]))
        chosen, near = np.vstack([chosen, rows[tried[best]]]), after[best]
    return chosen


def one_round(data: DataFrame, runs: Sequence[Clustering], width: int) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """For each run the sums and counts of the rows nearest to each centre, and the cost, from one pass over ``data``."""
    starts = np.cumsum([0, *(len(r.centres) for r in runs)])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((starts[-1], width + 2))
        for batch in batches:
            if not len(batch):
                continue
            rows, groups = batch.column("x").flatten().to_numpy().reshape(-1, width), np.array(batch.column("group").to_pylist(), object)
            for group in set(groups):
                x = rows[groups == group]
                middle = x.mean(axis=0)
                for n, run in enumerate(runs):
                    if run.group == group:
                        c = run.centres - middle
                        near = ((c**2).sum(axis=1) - 2 * (x - middle) @ c.T).argmin(axis=1)
                        part = np.column_stack([x, np.ones(len(x)), ((x - run.centres[near]) ** 2).sum(axis=1)])
                        np.add.at(total, starts[n] + near, part)
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["total"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.asarray(row.values) for batch in batches for row in batch.column("total")]
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([np.sum(parts, axis=0)], pa.list_(pa.float64()))], ["total"])

    found = data.mapInArrow(assign, "total array<double>")
    found = found.repartition(MERGERS).mapInArrow(merge, "total array<double>") if data.rdd.getNumPartitions() > MERGERS else found
    total = np.sum([r.total for r in found.collect()], axis=0).reshape(-1, width + 2)
    return [(total[a:b, :width], total[a:b, width], float(total[a:b, -1].sum())) for a, b in zip(starts, starts[1:], strict=False)]


def best_clusterings(df: DataFrame, group: str, features: Sequence[str], ks: Sequence[int], starts: int = 10, rounds: int = 300,
                     least_move: float = 1e-4, sample: int = 4000, seed: int = 1) -> dict[tuple[str, int], Clustering]:
    """For each value of ``group`` and each k the cheapest of ``starts`` runs over all its rows.

    A run ends when no centre moves by ``least_move``, or after ``rounds``; with 0 every centre is then the mean of its
    rows.  Starts are drawn from at most about ``sample`` different rows of each group, all later steps use every row.  With fewer
    different rows than k some centres are equal.  ``df`` is read once a round, so it should be stored.
    """
    width = len(features)
    data = select_sql(df, [f"{quote(group)} AS `group`", f"array({', '.join(f'CAST({quote(c)} AS DOUBLE)' for c in features)}) AS x"])
    found = data.groupBy("group").agg(F.count("*").alias("n"), F.min("x").alias("x")).collect()
    if not found:
        return {}
    sizes = {r.group: r.n for r in found}
    share = F.create_map(*(F.lit(x) for name, n in sizes.items() for x in (name, sample / n)))
    drawn = data.where(F.pmod(F.xxhash64("x"), F.lit(1_000_003)) < share[F.col("group")] * 1_000_003).distinct().collect()
    rng, runs = np.random.default_rng(seed), []
    for name in sorted(sizes):
        rows = np.array(sorted(r.x for r in [*drawn, *found] if r.group == name))
        runs += [Clustering(name, k, spread_centres(rows, k, rng)) for k in ks for _ in range(starts if k > 1 else 1)]
    for _ in range(rounds):
        moving = [r for r in runs if r.moving]
        if not moving:
            break
        for run, (sums, counts, _) in zip(moving, one_round(data, moving, width), strict=True):
            centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], run.centres)
            run.moving = bool(np.sqrt(((centres - run.centres) ** 2).sum(axis=1)).max() > least_move)
            run.centres = centres
    for run, (_, _, cost) in zip(runs, one_round(data, runs, width), strict=True):
        run.cost = cost
    return {(name, k): min((r for r in runs if (r.group, r.k) == (name, k)), key=lambda r: r.cost) for name in sizes for k in ks}
