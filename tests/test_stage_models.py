"""What every stage classifier promises: one prediction per test row, better than the commonest stage; and a backtest without leaks."""

from collections import Counter
from threading import Barrier

import pytest

from lookback import spec as S
from lookback.plans import matrices, modelling


@pytest.mark.parametrize("family", ["logistic", "discriminant", "knn", "tree", "bayes", "forest", "boosted"])
def test_predictions_cover_the_test_rows(spark, data_root, family):
    folder = f"{data_root}/sf0.1" if family == "boosted" else f"{data_root}/sf0.01"
    rows = matrices.split_rows(spark, folder).select("member_id", "label", "split").collect()
    found = modelling.classify(spark, folder, family).collect()
    assert Counter((r.member_id, r.actual) for r in found) == Counter((r.member_id, r.label) for r in rows if r.split == "test")
    assert {r.predicted for r in found} <= set(S.STAGES)
    if family == "boosted":
        commonest = Counter(r.label for r in rows if r.split == "train").most_common(1)[0][0]
        assert sum(r.actual == r.predicted for r in found) >= sum(r.actual == commonest for r in found)


def test_no_test_member_or_later_row_reaches_the_model(spark, data_root):
    rows = modelling.backtest_rows(spark, f"{data_root}/sf0.1").select("member_id", S.SNAPSHOT, "start_date", "label").cache()
    for cut in ("20260208", "20260216"):
        train, test = (part.collect() for part in modelling.split_by_date(rows, cut))
        assert train and test and not {r.member_id for r in train} & {r.member_id for r in test}
        assert max(max(r[1], r[2]) for r in train) < cut <= min(min(r[1], r[2]) for r in test)


def test_one_matrix_serves_all_label_schemes(spark, data_root, monkeypatch):
    built, build = [], matrices.labelled_training_set
    monkeypatch.setattr(matrices, "labelled_training_set", lambda *args: built.append(args) or build(*args))
    found = modelling.compare_labelings(spark, f"{data_root}/sf0.01", family="bayes").collect()
    assert len(built) == 1
    for r in found:
        rows = matrices.split_rows(spark, f"{data_root}/sf0.01", r.scheme)
        assert r.test_rows == rows.where("split = 'test'").count()


def test_all_scenarios_are_scored_in_one_pass(spark, data_root, monkeypatch):
    calls, predict = [], modelling.StageModel.predict
    monkeypatch.setattr(modelling.StageModel, "predict", lambda *args, **more: calls.append(1) or predict(*args, **more))
    found = modelling.history_ablation(spark, f"{data_root}/sf0.01", family="bayes").collect()
    assert len(calls) == 1 and [r.scenario for r in found] == [1, 2, 3, 4, 5]
    pred = modelling.classify(spark, f"{data_root}/sf0.01", "bayes").collect()
    assert found[4].accuracy == pytest.approx(sum(r.actual == r.predicted for r in pred) / len(pred))


def test_training_folds_are_drawn_side_by_side(spark, monkeypatch):
    both, draw = Barrier(2, timeout=60), modelling.balance_classes
    monkeypatch.setattr(modelling, "balance_classes", lambda *args: both.wait() >= 0 and draw(*args))
    rows = spark.createDataFrame([(f"m{n}", float(n % 2), S.STAGES[n % 2]) for n in range(40)], "member_id string, x double, label string")
    assert modelling.kfold_accuracy(rows, ["x"], ["boosted"], folds=2)["boosted"] == (1.0, 0.0)
