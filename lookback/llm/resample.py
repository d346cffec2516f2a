"""Quality selection by importance resampling.

Two generative models, one of good text and one of the whole corpus, give each
hashed word n-gram a probability.  A document's weight is the ratio of its
likelihoods under models that leave the document itself out, brought to one
text length; adding Gumbel noise to the log weights and keeping the largest
draws documents without replacement in proportion to their weights.  A few
words can spoil a long text without moving its likelihood, so texts that hold
n-grams typical of unwanted ones are found separately and never kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookback.llm.text import extended, shingles, slices, utf8, word_spans
from lookback.session import cut_lineage

BUCKETS = 1 << 18


def gram_buckets(column: pa.Array) -> Iterator[np.ndarray]:
    """Buckets of all words and word pairs of each text."""
    words, _, _, first = word_spans(*utf8(column))
    pairs = shingles(words, first, 2)[0]
    words, pairs = ((x % np.uint64(BUCKETS)).astype(np.int64) for x in (words, pairs))
    for a, b in zip(first[:-1], first[1:], strict=True):
        yield np.concatenate([words[a:b], pairs[a:max(a, b - 1)]])


def gram_totals(docs: DataFrame, text: str, target: str, unwanted: str) -> np.ndarray:
    """How often each bucket occurs in all texts and in those whose ``target`` is true, and how many
    texts whose ``unwanted`` is true, and false, have it; the last column counts these texts."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((4, BUCKETS + 1), np.int64)
        for batch in batches:
            for piece in slices(batch, text):
                marks = zip(piece.column(target).to_pylist(), piece.column(unwanted).to_pylist(), strict=True)
                found = list(gram_buckets(piece.column(text)))
                total[0] += np.bincount(np.concatenate(found), minlength=BUCKETS + 1)
                for grams, (good, bad) in zip(found, marks, strict=True):
                    if good:
                        np.add.at(total[1], grams, 1)
                    if bad is not None:
                        total[2 if bad else 3][np.append(np.unique(grams), BUCKETS)] += 1
        for at in range(0, BUCKETS + 1, 1024):
            yield pa.RecordBatch.from_arrays([pa.array([at]), *(pa.array([x[at:at + 1024]]) for x in total)], ["at", *names])

    names = ["whole", "good", "bad", "fine"]
    parts = docs.select(text, target, unwanted).mapInArrow(scan, "at long, " + ", ".join(f"{n} array<long>" for n in names))
    rows = (parts.select("at", F.posexplode(F.arrays_zip(*names)).alias("n", "all"))
            .groupBy((F.col("at") + F.col("n")).alias("gram"))
            .agg(*(F.sum(f"all.{n}").alias(n) for n in names)).toPandas())
    totals = np.zeros((4, BUCKETS + 1))
    totals[:, rows["gram"]] = rows[names].to_numpy().T
    return totals


def log_ratio(grams: np.ndarray, counts: np.ndarray, totals: np.ndarray, sums: np.ndarray, own: bool,
              words: int = 200, smoothing: float = 1.0) -> float:
    """Log of a text's probability as good text over that as any text, for ``words`` words like its own.

    The text's own counts are left out of both models (``own``: it was counted as good).  Buckets unseen in
    good text lean on the whole.
    """
    size = counts.sum()
    if not size:
        return 0.0
    whole = (totals[0, grams] - counts + smoothing) / (sums[0] - size + smoothing * BUCKETS)
    good = (totals[1, grams] - own * counts + smoothing * BUCKETS * whole) / (sums[1] - own * size + smoothing * BUCKETS)
    return float(np.log(good / whole) @ counts * words / ((size + 1) // 2))


def reads_unwanted(grams: np.ndarray, totals: np.ndarray, own: bool | None, least: int = 5, share: float = 0.03,
                   times: float = 20.0) -> bool:
    """Whether a text holds an n-gram typical of unwanted ones.

    At least ``least`` other unwanted texts and ``share`` of all have it, ``times`` as often as wanted ones do.
    """
    bad, fine = totals[2, grams] - (own is True), totals[3, grams] - (own is False)
    all_bad, all_fine = totals[2, -1] - (own is True), totals[3, -1] - (own is False)
    return bool(np.any((bad >= max(least, share * all_bad)) & (bad * all_fine >= times * (fine + 1) * all_bad)))


def weigh(docs: DataFrame, totals: np.ndarray, text: str = "text", target: str = "target", unwanted: str = "unwanted") -> DataFrame:
    """``docs`` with ``log_weight``, 0 without words, and whether the text ``reads_unwanted``."""
    docs = docs.drop("log_weight", "reads_unwanted")
    known = docs.sparkSession.sparkContext.broadcast((totals, totals.sum(axis=1)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, sums = known.value
        for batch in batches:
            weights, flags = [], []
            for piece in slices(batch, text):
                marks = zip(piece.column(target).to_pylist(), piece.column(unwanted).to_pylist(), strict=True)
                for found, (good, bad) in zip(gram_buckets(piece.column(text)), marks, strict=True):
                    grams, counts = np.unique(found, return_counts=True)
                    weights.append(log_ratio(grams, counts, totals, sums, bool(good)))
                    flags.append(reads_unwanted(grams, totals, bad))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(weights, pa.float64()), pa.array(flags, pa.bool_())],
                                             [*batch.schema.names, "log_weight", "reads_unwanted"])

    return docs.mapInArrow(scan, extended(docs.schema, "log_weight double, reads_unwanted boolean"))


def cut_for_top(rows: DataFrame, column: str, count: int, fan_out: int = 1024) -> float:
    """The value that the ``count`` largest values of a column reach, found by narrowing histograms."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    above = 0
    while low is not None and low < high:
        width = (high - low) / fan_out
        if low + width <= low:
            break
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(fan_out - 1))
        bins = (rows.where(F.col(column).between(low, high)).groupBy(place.alias("bin"))
                .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect())
        for found in sorted(bins, key=lambda r: -r["bin"]):
            if above + found["n"] >= count:
                low, high = found["low"], found["high"]
                break
            above += found["n"]
        if above + found["n"] == count:
            return low
    return low


def resample(docs: DataFrame, share: float, id: str = "doc_id", text: str = "text", target: str = "target",
             unwanted: str | None = None, excluded: DataFrame | None = None, seed: int = 0) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``log_weight``, its noisy ``draw`` and whether it is ``kept``.

    ``target`` marks texts of the wanted quality; ``share`` of all rows are kept.  ``unwanted`` is true for
    texts known to be unfit, false for those known to be fit and null for others; texts marked true or reading
    like them are never kept, even if fewer rows than ``share`` remain; nor are those whose id is in ``excluded``.  The noise depends on id and text
    alone, so a repeated run draws the same.  A null text is empty and weighs 0.  Without marked texts all
    weights are 0 and the draw is uniform.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.coalesce(F.col(target), F.lit(False)).alias("target"),
                       (F.col(unwanted) if unwanted else F.lit(None)).cast("boolean").alias("unwanted"))
    uniform = (F.pmod(F.xxhash64("id", "text", F.lit(seed)), F.lit(2**52)) + 0.5) / 2.0**52
    drawn = weigh(rows.withColumn("uniform", uniform), gram_totals(rows, "text", "target", "unwanted"))
    fit = ~(F.col("reads_unwanted") | F.coalesce("unwanted", F.lit(False)))
    drawn = drawn.select("id", "log_weight", (F.col("log_weight") - F.log(-F.log("uniform"))).alias("draw"), fit.alias("fit"))
    if excluded is not None:
        out = excluded.select(F.col(id).alias("id"), F.lit(True).alias("out")).distinct()
        drawn = drawn.join(out, "id", "left").withColumn("fit", F.col("fit") & F.col("out").isNull()).drop("out")
    drawn = cut_lineage(drawn)
    total, left = drawn.agg(F.count("*"), F.count_if("fit")).first()
    count = min(round(share * total), left)
    cut = cut_for_top(drawn.where("fit"), "draw", count) if count else float("inf")
    return drawn.select(F.col("id").alias(id), "log_weight", "draw", (F.col("fit") & (F.col("draw") >= F.lit(cut))).alias("kept"))
