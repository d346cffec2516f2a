"""Rule-based stage labels from thresholds and votes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lookback.functions.random import uniform


def _missing(x: Column) -> Column:
    return x.isNull() | F.isnan(x.cast("double"))


def stage_by_threshold(x: Column, thresholds: Sequence[float]) -> Column:
    """Number of thresholds less than or equal to ``x`` (a value on a threshold goes up).

    NULL or NaN gives NULL.
    """
    total = F.lit(0)
    for t in thresholds:
        total = total + (x.cast("double") >= F.lit(float(t))).cast("int")
    return F.when(~_missing(x), total)


def stage_by_majority(votes: Sequence[Column], draw: Column, weights: Sequence[float]) -> Column:
    """Majority of the votes; without a majority, one vote chosen by a seeded draw.

    ``draw`` is a uniform in [0, 1); vote i wins when it falls below the i-th
    cumulative weight (the last vote takes the rest).  Any NULL vote gives NULL.
    """
    n = len(votes)
    any_null = votes[0].isNull()
    for v in votes[1:]:
        any_null = any_null | v.isNull()
    majority = None
    for i in range(n):
        agree = F.lit(1)
        for j in range(n):
            if j != i:
                agree = agree + (votes[j] == votes[i]).cast("int")
        cond = agree * 2 > F.lit(n)
        majority = F.when(cond, votes[i]) if majority is None else majority.when(cond, votes[i])
    chosen = None
    cum = 0.0
    for i, v in enumerate(votes):
        if i == n - 1:
            chosen = v if chosen is None else chosen.otherwise(v)
            break
        cum += weights[i]
        chosen = F.when(draw < F.lit(cum), v) if chosen is None else chosen.when(draw < F.lit(cum), v)
    majority = majority.otherwise(chosen)
    return F.when(~any_null, majority)


def seeded_draw(seed: int, key: str | Column) -> Column:
    return uniform(seed, key)
