"""Rankings of rule-based labellings: every viable rule is compared, and learnable ones come first."""

from __future__ import annotations

import numpy as np

from lookback.models.moments import Labelling, fold_accuracies
from lookback.plans.label_rules import rank_label_rules


def gaussian_accuracy(x, y, folds, fold):
    """Naive Bayes with equal priors, fitted on the other folds."""
    train, scores = folds != fold, []
    for k in range(2):
        rows = x[train & (y == k)]
        var = rows.var(axis=0)
        scores.append(-0.5 * (np.log(var) + (x[folds == fold] - rows.mean(axis=0)) ** 2 / var).sum(axis=1))
    return (np.argmax(scores, axis=0) == y[folds == fold]).mean()


def test_labellings_compared_from_shared_moments(spark):
    rng = np.random.default_rng(4)
    cell, fold = rng.integers(0, 4, 600), rng.integers(0, 3, 600)
    x = rng.normal(size=(600, 3)) * [1, 2, 1]
    x[:, 0] += 3 * (cell >= 2)
    rows = spark.createDataFrame([(int(f), int(c), v.tolist()) for f, c, v in zip(fold, cell, x)], "fold int, cell int, x array<double>")
    every, blind = np.ones(3, bool), np.array([False, True, True])
    learnable, chance = np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])
    found = fold_accuracies(rows.repartition(5), [Labelling(learnable, every), Labelling(chance, every), Labelling(learnable, blind)],
                            np.zeros(4, int), 4, 2)
    assert np.isnan(found[:, :, 3]).all()
    assert found[0, :, :3].min() > 0.85
    assert found[1:, :, :3].max() < 0.65
    for labelling, classes in enumerate((learnable, chance)):
        expected = [gaussian_accuracy(x, classes[cell], fold, f) for f in range(3)]
        np.testing.assert_allclose(found[labelling, 0, :3], expected)


def test_every_rule_with_all_classes_is_ranked(spark, data_root):
    rows = rank_label_rules(spark, f"{data_root}/sf0.01").collect()
    assert len(rows) == 262
    viable = [r for r in rows if all(r[f"stage_{k}"] for k in range(4 if r.grid == "score_4" else 3))]
    assert viable and all(r.status == "evaluated" and 0 <= r.mean_accuracy <= 1 for r in viable)
    assert sorted(r["rank"] for r in viable) == list(range(1, len(viable) + 1))
    assert all(r.status == "missing_class" and r["rank"] is None for r in rows if r not in viable)
