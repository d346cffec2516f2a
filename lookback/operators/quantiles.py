"""Exact quantiles of many columns without sorting them.

Approximate quantiles give a narrow range of values around each exact one.
Values below the range are only counted, and those inside it are counted by
value and ranked, so no task holds a whole column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lookback.functions.sql import quote, select_sql


def exact_quantiles(values: DataFrame, probabilities: Sequence[float], accuracy: int = 10_000) -> dict[str, list[float | None]]:
    """Per column of ``values`` its quantiles, linear between neighbouring values; None for a column without values.

    All columns are doubles with NULL for missing.  The data are read twice.  About 8 / ``accuracy`` of a
    column's values lie in a range; a column with fewer than ``accuracy`` values is one range.
    """
    around = ", ".join(f"{min(1.0, max(0.0, p + d / accuracy))!r}D" for p in probabilities for d in (-4, 4))
    row = select_sql(values, [part for i, c in enumerate(values.columns) for part in (
        f"count({quote(c)}) AS n__{i}", f"percentile_approx({quote(c)}, array({around}), {accuracy}) AS q__{i}")]).first()
    ranges = []
    for i in range(len(values.columns)):
        n, bounds = row[f"n__{i}"], row[f"q__{i}"]
        for k, p in enumerate(probabilities if n else ()):
            low, high = (bounds[2 * k], bounds[2 * k + 1]) if n >= accuracy else (-math.inf, math.inf)
            ranges.append((i, k, low, high, math.floor(p * (n - 1)), math.ceil(p * (n - 1))))
    found: dict[str, list[float | None]] = {c: [None] * len(probabilities) for c in values.columns}
    pairs = ", ".join(f"{i}, {quote(c)}" for i, c in enumerate(values.columns))
    long = select_sql(values, [f"stack({len(values.columns)}, {pairs}) AS (i, v)"]).where("v IS NOT NULL")
    while ranges:
        table = values.sparkSession.createDataFrame(ranges, "i int, k int, low double, high double, left_rank long, right_rank long")
        near = (long.join(F.broadcast(table), "i").where("v <= high")
                .groupBy("i", "k", "left_rank", "right_rank", F.when(F.col("v") >= F.col("low"), F.col("v")).alias("v")).count())
        upto = F.sum("count").over(Window.partitionBy("i", "k").orderBy(F.asc_nulls_first("v")))
        ends = near.withColumn("upto", upto).groupBy("i", "k").agg(
            F.expr("min_by(v, upto) FILTER (WHERE upto > left_rank)").alias("left"),
            F.expr("min_by(v, upto) FILTER (WHERE upto > right_rank)").alias("right"))
        ends = {(r["i"], r["k"]): (r["left"], r["right"]) for r in ends.collect()}
        missed = []
        for i, k, _, _, left_rank, right_rank in ranges:
            left, right = ends.get((i, k), (None, None))
            if left is None or right is None:
                missed.append((i, k, -math.inf, math.inf, left_rank, right_rank))
                continue
            share = probabilities[k] * (row[f"n__{i}"] - 1) - left_rank
            found[values.columns[i]][k] = left if left == right else (1 - share) * left + share * right
        ranges = missed
    return found
