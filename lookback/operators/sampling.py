"""Sampling, splitting and class rebalancing.

Random choices come from :func:`lookback.functions.uniform`, a hash of a seed
and a key, so results repeat exactly across runs, retries and engines.
"""

from __future__ import annotations

import statistics
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lookback import spec as S
from lookback.functions.random import uniform
from lookback.operators.features import row_fingerprint
from lookback.session import bounded_broadcast


def bernoulli_sample(df: DataFrame, fraction: float, seed: int | None = None,
                     key: Column | str | None = None) -> DataFrame:
    """Keeps each row with probability ``fraction``.

    With ``key`` the decision is ``uniform(seed, key) < fraction``, the same
    for a key in every table and every run; otherwise Spark's sampler.
    """
    if key is not None:
        return df.where(uniform(seed if seed is not None else 0, key) < F.lit(fraction))
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def key_hash_sample(df: DataFrame, every: int, key: str = S.KEY, portable_seed: int | None = None) -> DataFrame:
    """Keeps about one key in ``every`` by hash, so all tables keep the same members.

    Default: ``pmod(xxhash64(key), every) == 0``.  With ``portable_seed`` the
    test is ``uniform(seed, key) < 1 / every``, reproducible outside Spark.
    """
    if portable_seed is not None:
        return df.where(uniform(portable_seed, key) < F.lit(1.0 / every))
    return df.where(F.pmod(F.xxhash64(F.col(key)), F.lit(every)) == F.lit(0))


def exact_sample(df: DataFrame, fraction: float, order: Sequence[Column], top_k_limit: int = 200_000) -> DataFrame:
    """Exactly ``round_half_even(fraction * n)`` rows: the first ones in ``order``.

    ``order`` starts with a seeded uniform, so this is a seeded sample without
    replacement.  Small k is a distributed top-k (each task keeps k rows).  A
    large k finds the cut on the leading uniform from bucket counts and keeps
    every row below it, ordering only the rows of the cut bucket.
    """
    n = df.count()
    k = int(round(fraction * n))  # Python rounds half to even
    if k == 0:
        return df.limit(0)
    if k <= top_k_limit:
        return df.orderBy(*order).limit(k)
    buckets = 1 << 20
    lead = order[0]
    with_b = df.withColumn("_bucket", F.floor(lead * F.lit(buckets)).cast("long"))
    counts = with_b.groupBy("_bucket").count().orderBy("_bucket").collect()
    total = 0
    cut, before = None, 0
    for r in counts:
        if total + r["count"] >= k:
            cut, before = r["_bucket"], total
            break
        total += r["count"]
    below = with_b.where(F.col("_bucket") < F.lit(cut))
    edge = with_b.where(F.col("_bucket") == F.lit(cut)).orderBy(*order).limit(k - before)
    return below.unionByName(edge).drop("_bucket")


def train_test_split(df: DataFrame, train_fraction: float = 0.7, seed: int = 7, key: str = S.KEY,
                     column: str = "split") -> DataFrame:
    """Adds ``split`` = 'train' or 'test' from ``uniform(seed, key)``.

    Splitting by member keeps all of a member's rows on one side, so repeated
    snapshots of one person never leak from train into test.
    """
    return df.withColumn(column, F.when(uniform(seed, key) < F.lit(train_fraction), F.lit("train"))
                         .otherwise(F.lit("test")))


def class_counts(df: DataFrame, label: str) -> dict:
    return {r[label]: r["count"] for r in df.groupBy(label).count().collect()}


def balance_classes(df: DataFrame, label: str, seed: int = 11, key: str = S.KEY,
                    size: int | None = None, buckets: int | None = None) -> DataFrame:
    """Draws ``size`` rows with replacement from every class (default: int(median class size)).

    Rows get a dense index within their class: a seeded order inside hash
    buckets, plus per-bucket offsets from a small broadcast table, so no class
    is numbered in a single task.  Draws are generated with ``spark.range``
    across the cluster and matched to rows with an equi-join on
    (class, index), which spreads evenly because each index is unique.
    """
    spark = df.sparkSession
    counts = class_counts(df, label)
    if not counts:
        return df.limit(0)
    m = size if size is not None else int(statistics.median(counts.values()))
    total = sum(counts.values())
    nb = buckets or max(1, min(4096, total // 200_000))
    order_u = uniform(seed, key)
    rows = df.withColumn("_u", order_u).withColumn("_fp", row_fingerprint(df.columns)) \
             .withColumn("_b", F.floor(F.col("_u") * F.lit(nb)).cast("long"))
    per_bucket = rows.groupBy(label, "_b").count()
    w_off = Window.partitionBy(label).orderBy("_b")
    offsets = per_bucket.withColumn("_offset", F.sum("count").over(w_off) - F.col("count")).drop("count")
    offsets = bounded_broadcast(offsets, 10_000_000)
    w_rn = Window.partitionBy(label, "_b").orderBy("_u", "_fp")
    indexed = rows.withColumn("_rn", F.row_number().over(w_rn)).join(offsets, [label, "_b"]) \
                  .withColumn("_idx", F.col("_offset") + F.col("_rn") - F.lit(1))
    classes = sorted(counts)
    label_type = dict(df.dtypes)[label]
    cls_df = spark.createDataFrame([(i, c, counts[c]) for i, c in enumerate(classes)],
                                   f"_ci long, {label} {label_type}, _n long")
    draws = spark.range(0, m * len(classes)).select(
        (F.col("id") / F.lit(m)).cast("long").alias("_ci"), (F.col("id") % F.lit(m)).alias("_j"))
    draws = draws.join(F.broadcast(cls_df), "_ci")
    draw_key = F.concat_ws(":", F.col(label), F.col("_j").cast("string"))
    draws = draws.select(label, F.col("_j").alias("_draw"),
                         F.floor(uniform(seed + 1, draw_key) * F.col("_n")).cast("long").alias("_idx"))
    out = draws.join(indexed, [label, "_idx"], "inner")
    return out.drop("_u", "_fp", "_b", "_rn", "_offset", "_idx", "_draw").select(*df.columns)
