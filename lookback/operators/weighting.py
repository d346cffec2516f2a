"""Weights that make the respondents of a survey mirror the population they come from."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookback.session import bounded_broadcast


def same(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    """Equal in all ``columns``; NULL equals NULL."""
    return reduce(Column.__and__, (left[c].eqNullSafe(right[c]) for c in columns))


def rake(population: DataFrame, respondent: str, margins: Sequence[str], rounds: int = 100) -> DataFrame:
    """Rows of ``population`` for which the SQL condition ``respondent`` holds, with a ``weight``.

    Each round scales the weights margin by margin, so that every category with respondents has the share of the
    respondents' total weight that it has of the population in such categories.  NULL is a category.

    Respondents equal in all margins weigh the same.  So the rounds run on counts per combination of categories,
    whose number depends on the categories, not on the members.
    """
    counts = population.groupBy(*margins).agg(F.count("*").alias("all"), F.count_if(F.expr(respondent)).alias("asked")).collect()
    cells = [r for r in counts if r.asked]
    asked = np.array([r.asked for r in cells], float)
    weight, steps = np.ones(len(cells)), []
    for margin in margins:
        code = {value: n for n, value in enumerate(dict.fromkeys(r[margin] for r in cells))}
        size = np.zeros(len(code))
        for r in counts:
            if r[margin] in code:
                size[code[r[margin]]] += r["all"]
        steps.append((np.array([code[r[margin]] for r in cells], int), size / max(size.sum(), 1) * asked.sum()))
    for _ in range(rounds):
        for place, target in steps:
            weight *= (target / np.bincount(place, weight * asked, len(target)))[place]
    kinds = ", ".join(f"`{c}` {population.schema[c].dataType.simpleString()}" for c in margins)
    table = population.sparkSession.createDataFrame(
        [(*(r[c] for c in margins), float(w)) for r, w in zip(cells, weight, strict=True)], f"{kinds}, weight double")
    rows = population.where(respondent)
    return rows.join(bounded_broadcast(table), same(rows, table, margins)).select(*(rows[c] for c in rows.columns), "weight")


def margin_gaps(population: DataFrame, weighted: DataFrame, margins: Sequence[str]) -> DataFrame:
    """Per margin and category with respondents: its weighted share, its share of the population, and the difference."""
    parts = []
    for margin in margins:
        here = weighted.groupBy(F.col(margin).alias("category")).agg(F.sum("weight").alias("weight"))
        there = population.groupBy(F.col(margin).alias("category")).agg(F.count("*").alias("members"))
        both = here.join(there, here["category"].eqNullSafe(there["category"])).select(
            F.lit(margin).alias("margin"), here["category"], "weight", "members")
        parts.append(both)
    both = reduce(DataFrame.unionByName, parts)
    totals = both.groupBy("margin").agg(F.sum("weight").alias("all_weight"), F.sum("members").alias("all_members"))
    share, target = F.col("weight") / F.col("all_weight"), F.col("members") / F.col("all_members")
    return both.join(F.broadcast(totals), "margin").select(
        "margin", "category", share.alias("share"), target.alias("target"), (share - target).alias("gap"))
