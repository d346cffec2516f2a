"""What each of several filters removes in every order they could run in.

A document fails some filters; in a given order the first of these removes it.
With a matrix of failures (0 where a document fails a filter, infinite elsewhere)
and a matrix of places (the inverse of each order), that step is their min-plus
product.  Documents that fail alike are counted together first, so the product
runs over at most two to the power of the filters rows for each part.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def quality_filters(text: Column) -> dict[str, Column]:
    """Whether a text fails each of four filters: few words, few different words, many capitals, odd symbols."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 50,
        "C": capitals.cast("long") * 100 > F.length(text).cast("long") * 3,
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column], id: str, text: str, part: str) -> DataFrame:
    """Documents by ``part`` and by the filters they fail (``fails``, one bit each), with ``n``, ``good`` and ``toxic``.

    The bit after the given filters is set where a smaller id has the same text.  Rows are first counted by
    text and label, so that a text with very many copies is a few rows when its smallest id is looked for.
    """
    bits = sum(F.coalesce(fails, F.lit(False)).cast("int") * (1 << n) for n, fails in enumerate(filters.values()))
    rows = docs.select(F.col(id).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)).alias("digest"), bits.alias("fails"))
    marks = labels.groupBy(F.col(id).alias("id")).agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                                      F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = rows.join(marks, "id", "left").fillna(0, ["good", "toxic"])
    kind = ["digest", "part", "fails", "good", "toxic"]
    copies = (rows.groupBy("id", *kind).agg(F.count("*").alias("n"))
              .groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.when(F.col("id").isNotNull(), F.struct("id", "n"))).alias("first"),
                                  F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).alias("unnamed")))
    lowest = copies.groupBy("digest").agg(F.min("first.id").alias("lowest"), F.collect_list(F.struct(*kind[1:], "n", "first", "unnamed")).alias("kinds"))
    each = lowest.select("lowest", F.inline("kinds"))
    spared = F.col("unnamed") + F.when(F.col("first.id") == F.col("lowest"), F.col("first.n")).otherwise(0)
    split = each.select("part", "good", "toxic", F.inline(F.array(
        F.struct("fails", spared.alias("n")),
        F.struct((F.col("fails") + (1 << len(filters))).alias("fails"), (F.col("n") - spared).alias("n")))))
    return (split.groupBy("part", "fails")
            .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")))


def removals(fails: np.ndarray, weights: np.ndarray, orders: np.ndarray) -> dict[str, np.ndarray]:
    """The seven counts for each order and step.

    ``fails`` (rows by filters) says which filters each row fails, ``weights`` (rows by 3) how many documents
    it stands for, how many of them are good and how many toxic; ``orders`` holds one order of filters a row.
    """
    many, size = orders.shape
    place = np.argsort(orders, axis=1)
    step = np.where(fails[:, None, :], place[None, :, :], size).min(axis=2)
    lost = np.zeros((3, many, size + 1), np.int64)
    for n, weight in enumerate(weights.T):
        np.add.at(lost[n], (np.arange(many)[None, :], step), weight[:, None])
    failing = (fails * weights[:, :1]).sum(axis=0)
    alone = (fails * weights[:, :1])[fails.sum(axis=1) == 1].sum(axis=0)
    removed = lost[0, :, :size]
    total = np.zeros(size, np.int64)
    np.add.at(total, orders, removed)
    return dict(zip(COUNTS, (weights[:, 0].sum() - removed.cumsum(axis=1), removed, failing[orders] - removed, alone[orders],
                             lost[1, :, :size], lost[2, :, :size], total[orders]), strict=True))


def audit(docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column] | None = None, repeated: str = "E",
          id: str = "doc_id", text: str = "text", part: str = "lang", orders: Sequence[str] | None = None) -> DataFrame:
    """For each ``part`` of ``docs``, order of filters and step: how many documents the step keeps and removes, and which.

    ``filters`` names each filter by one letter and says which rows fail it (null: passed); the filter ``repeated``
    fails texts that a smaller id has as well, in any part.  By default all orders of the filters are tried.

    A null text is empty, a null part the empty text.  Repeated rows with one id count each, and none is a copy of
    the other; a row without id is never a copy.  Of several labels of one id the greater count.  An empty table
    gives no rows, and columns other than those named are not read.
    """
    filters = quality_filters(F.coalesce(text, F.lit(""))) if filters is None else filters
    letters = [*filters, repeated]
    orders = list(orders or map("".join, permutations(letters)))
    table = np.array([[letters.index(x) for x in order] for order in orders])

    def tried(group: pd.DataFrame) -> pd.DataFrame:
        fails = (group["fails"].to_numpy()[:, None] >> np.arange(len(letters)) & 1).astype(bool)
        found = removals(fails, group[["n", "good", "toxic"]].to_numpy(np.int64), table)
        steps = np.tile(np.arange(1, len(letters) + 1, dtype=np.int32), len(orders))
        return pd.DataFrame({"part": group["part"].iloc[0], "filter_order": np.repeat(orders, len(letters)), "step": steps}
                            | {name: counts.ravel() for name, counts in found.items()})

    counts = failure_counts(docs, labels, filters, id, text, part)
    return counts.groupBy("part").applyInPandas(
        tried, "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in COUNTS))
