"""Ranking rule-based labellings of the study rows by how learnable they are.

Four grids of rules turn behaviour into stages: the score cut into three or
four stages, a three-signal vote (saved listings, leads, score) and a
two-signal vote (saved listings, leads), each signal with its own pair of
cuts.  Every rule is applied and class-counted in one aggregate; rules that
miss a class are pruned, and all others are compared by k-fold classifier
accuracy with the rule's own inputs removed.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookback import spec as S
from lookback.functions.random import uniform
from lookback.models.moments import FAMILIES, Labelling, fold_accuracies
from lookback.operators.features import fill_all
from lookback.operators.filters import max_scale
from lookback.operators.rules import stage_by_majority, stage_by_threshold
from lookback.plans.modelling import kfold_accuracy
from lookback.plans.study import STUDY_DATE, STUDY_FEATURES, study_data
from lookback.session import materialize

CUTS: tuple[float, ...] = (0.2, 0.4, 0.6, 0.8)
SAVED, LEADS = "total_saved_listings", "total_leads_submitted"


def rule_grids(cuts: Sequence[float] = CUTS) -> list[dict]:
    """All rules of the four grids, in a fixed order (6 + 4 + 216 + 36 with the default cuts)."""
    pairs = list(combinations(cuts, 2))
    rules = [{"grid": "score_3", "cuts": (p,), "inputs": (S.SCORE,), "classes": 3} for p in pairs]
    rules += [{"grid": "score_4", "cuts": (t,), "inputs": (S.SCORE,), "classes": 4} for t in combinations(cuts, 3)]
    rules += [{"grid": "vote_3", "cuts": c, "inputs": (SAVED, LEADS, S.SCORE), "classes": 3}
              for c in product(pairs, repeat=3)]
    rules += [{"grid": "vote_2", "cuts": c, "inputs": (SAVED, LEADS), "classes": 3} for c in product(pairs, repeat=2)]
    for i, r in enumerate(rules):
        r["id"] = i + 1
    return rules


def rule_label(rule: dict) -> F.Column:
    if rule["grid"].startswith("score"):
        return stage_by_threshold(F.col(S.SCORE), rule["cuts"][0])
    signals = [F.col("_s"), F.col("_l"), F.col(S.SCORE)][:len(rule["cuts"])]
    votes = [stage_by_threshold(sig, cut) for sig, cut in zip(signals, rule["cuts"])]
    if rule["grid"] == "vote_3":
        return stage_by_majority(votes, uniform(3, S.KEY), (0.33, 0.33, 0.34))
    return stage_by_majority(votes, uniform(4, S.KEY), (0.3, 0.7))


def scaled_signals(rows: DataFrame) -> DataFrame:
    return max_scale(max_scale(rows, SAVED, "_s"), LEADS, "_l")


def signal_bins(scaled: DataFrame, cuts: Sequence[float] = CUTS) -> DataFrame:
    """Adds the bins (``bs``, ``bl``, ``bc``) and vote draws (``d3``, ``d2``) that decide a row's stage under every rule.

    A bin is the number of cuts at or below the value (NULL when missing).  ``code`` numbers the
    combinations, of which there are at most 6 x 6 x 6 x 3 x 2 with the default cuts.
    """
    u3, u4, base = uniform(3, S.KEY), uniform(4, S.KEY), len(cuts) + 2
    binned = scaled.withColumns({
        "bs": stage_by_threshold(F.col("_s"), cuts), "bl": stage_by_threshold(F.col("_l"), cuts),
        "bc": stage_by_threshold(F.col(S.SCORE), cuts),
        "d3": F.when(u3 < 0.33, 0).when(u3 < 0.66, 1).otherwise(2), "d2": F.when(u4 < 0.3, 0).otherwise(1)})
    place = [F.coalesce(F.col(c) + 1, F.lit(0)) for c in ("bs", "bl", "bc")]
    return binned.withColumn("code", (((place[0] * base + place[1]) * base + place[2]) * 3 + F.col("d3")) * 2 + F.col("d2"))


def signal_histogram(scaled: DataFrame, cuts: Sequence[float] = CUTS) -> list:
    """Rows per combination of bins and draws, ordered by ``code``."""
    counted = signal_bins(scaled, cuts).groupBy("code", "bs", "bl", "bc", "d3", "d2").count()
    return sorted(counted.collect(), key=lambda h: h["code"])


def _vote(bin_value, pair, cuts):
    if bin_value is None:
        return None
    return sum(1 for t in pair if bin_value >= cuts.index(t) + 1)


def _majority(votes, draw):
    if any(v is None for v in votes):
        return None
    for i, v in enumerate(votes):
        if 1 + sum(1 for j, o in enumerate(votes) if j != i and o == v) > len(votes) / 2:
            return v
    return votes[draw]


def rule_stages(histogram: list, rules: list[dict], cuts: Sequence[float] = CUTS) -> np.ndarray:
    """The stage of every rule (row) in every cell of the histogram (column); -1 for none."""
    cuts = list(cuts)
    out = np.full((len(rules), len(histogram)), -1)
    for i, r in enumerate(rules):
        bins = {"vote_3": ("bs", "bl", "bc"), "vote_2": ("bs", "bl")}.get(r["grid"], ("bc",))
        for j, h in enumerate(histogram):
            votes = [_vote(h[b], pair, cuts) for b, pair in zip(bins, r["cuts"])]
            stage = votes[0] if len(votes) == 1 else _majority(votes, h["d3" if len(votes) == 3 else "d2"])
            out[i, j] = -1 if stage is None else stage
    return out


def rule_class_counts(histogram: list, rules: list[dict], cuts: Sequence[float] = CUTS) -> dict[int, list[int]]:
    """Rows per stage for every rule, computed exactly from the signal histogram."""
    stages, rows = rule_stages(histogram, rules, cuts), np.array([h["count"] for h in histogram], np.int64)
    return {r["id"]: [int(rows[found == k].sum()) for k in range(4)] for r, found in zip(rules, stages)}


def learning_rows(scaled: DataFrame, histogram: list, folds: int, seed: int = 10) -> DataFrame:
    """``fold``, ``cell`` (place in the histogram) and ``x``, the study features with missing values as 0, standardised."""
    values = [f"coalesce(nanvl(CAST(`{c}` AS DOUBLE), 0D), 0D)" for c in STUDY_FEATURES]
    scales = scaled.selectExpr(*[f"{f}({v})" for v in values for f in ("avg", "stddev_pop")]).first()
    standard = ", ".join(f"({v} - ({mean or 0.0!r}D)) / {dev or 1.0!r}D" for v, mean, dev in zip(values, scales[::2], scales[1::2]))
    cell = F.array_position(F.lit([h["code"] for h in histogram]), F.col("code")) - 1
    fold = F.coalesce(F.floor(F.lit(folds) * uniform(seed, S.KEY)), F.lit(0))
    return signal_bins(scaled).select(fold.cast("int").alias("fold"), cell.cast("int").alias("cell"), F.expr(f"array({standard})").alias("x"))


def rank_label_rules(spark: SparkSession, data_dir: str, snapshot: str = STUDY_DATE, folds: int = 10,
                     more_families: Sequence[str] = ()) -> DataFrame:
    """Every rule with its class counts; all rules that yield every class are compared and ranked.

    ``status`` is ``missing_class`` or ``evaluated``.  Evaluated rules carry the best family's mean
    and deviation of fold accuracy and a rank (1 = most learnable).  Naive Bayes and the linear
    discriminant are fitted for all rules from shared moments.  ``more_families`` names further
    classifiers; each costs ``folds`` fits for every rule that labels the rows differently.
    """
    rules = rule_grids()
    scaled = scaled_signals(study_data(spark, data_dir, snapshot))
    histogram = signal_histogram(scaled)
    counts, stages = rule_class_counts(histogram, rules), rule_stages(histogram, rules)
    viable = [i for i, r in enumerate(rules) if all(counts[r["id"]][:r["classes"]])]
    scores: dict[int, dict[str, tuple]] = {i: {} for i in viable}
    if viable:
        # A rule labels a row unless one of its signals is missing, so rows missing the same signals form a part.
        parts = np.array([sum((h[b] is None) << k for k, b in enumerate(("bs", "bl", "bc"))) for h in histogram])
        labellings = [Labelling(stages[i], np.array([f not in rules[i]["inputs"] for f in STUDY_FEATURES])) for i in viable]
        rows = materialize(learning_rows(scaled, histogram, folds), "rule_rows")
        found = fold_accuracies(rows, labellings, parts, folds, 4)
        for i, by_family in zip(viable, found):
            scores[i] = {f: (float(np.nanmean(a)), float(np.nanstd(a))) for f, a in zip(FAMILIES, by_family)}
    if more_families:
        known: dict[tuple, dict] = {}
        for i in viable:
            problem = rules[i]["inputs"], stages[i].tobytes()
            if problem not in known:
                known[problem] = fitted_accuracy(scaled, rules[i], more_families, folds)
            scores[i] |= known[problem]
    best = {i: max(((*v, f) for f, v in found.items() if v[0] is not None), key=lambda v: v[0]) for i, found in scores.items()}
    rank = {i: n + 1 for n, i in enumerate(sorted(best, key=lambda i: (-best[i][0], i)))}
    out = []
    for i, r in enumerate(rules):
        mean, std, family = best.get(i, (None, None, None))
        cuts = "; ".join(",".join(str(x) for x in cut) for cut in r["cuts"])
        out.append((r["id"], r["grid"], cuts, *counts[r["id"]], "evaluated" if i in best else "missing_class",
                    family, mean, std, rank.get(i)))
    schema = ("rule int, grid string, cuts string, stage_0 bigint, stage_1 bigint, stage_2 bigint, stage_3 bigint, "
              "status string, best_family string, mean_accuracy double, std_accuracy double, rank int")
    return spark.createDataFrame(out, schema)


def fitted_accuracy(scaled: DataFrame, rule: dict, families: Sequence[str], folds: int) -> dict[str, tuple]:
    """Mean and deviation of fold accuracy of separately fitted classifiers for one rule."""
    features = [f for f in STUDY_FEATURES if f not in rule["inputs"]]
    data = scaled.select(S.KEY, *features, rule_label(rule).cast("string").alias("label"))
    data = fill_all(data.where(F.col("label").isNotNull()), features)
    return kfold_accuracy(data, features, families, folds, label="label", labels=[str(k) for k in range(rule["classes"])])
