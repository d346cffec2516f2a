"""Correlations over members with complete history, against NumPy, and studies without rows."""

import numpy as np
import pytest

from lookback import spec as S
from lookback.operators.moments import complete_correlations
from lookback.plans import study


def test_correlations_equal_numpy(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(3000, 5)) * [1, 10, 0.001, 1, 0] + [1e6, 0, 5, 0, 7]
    x[:, 3] = 3 * x[:, 1] + 1
    table = spark.createDataFrame(x.tolist(), "b double, a double, d double, c double, e double").repartition(7)
    found = {(r.col_a, r.col_b): r for r in complete_correlations(table, ["b", "a", "d", "c", "e"]).collect()}
    expected = np.corrcoef(x[:, [1, 0, 3, 2]].T)
    assert len(found) == 10 and {r.n for r in found.values()} == {3000}
    for i, a in enumerate("abcd"):
        assert found[a, "e"].r is None
        for j in range(i + 1, 4):
            assert found[a, "abcd"[j]].r == pytest.approx(expected[i, j], abs=1e-12)
    empty = complete_correlations(table.limit(0), ["a", "b", "c"]).collect()
    assert {(r.n, r.r) for r in empty} == {(0, None)} and len(empty) == 3


def test_all_pairs_over_complete_members(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = study.complete_history_study(spark, folder).collect()
    rows = study.complete_history(spark, folder).toPandas()
    names = sorted(S.TRAINING_SPEC.all_feature_names())
    assert len(found) == 225 * 224 // 2 and {r.n for r in found} == {len(rows)} and len(rows) > 0
    x = rows[names].to_numpy(float)
    with np.errstate(invalid="ignore", divide="ignore"):
        expected = np.corrcoef(x.T)
    place = {c: n for n, c in enumerate(names)}
    for r in found:
        a, b = place[r.col_a], place[r.col_b]
        if np.ptp(x[:, a]) == 0 or np.ptp(x[:, b]) == 0:
            assert r.r is None
        else:
            assert r.r == pytest.approx(expected[a, b], abs=1e-9)


def test_a_study_without_rows_lists_every_column(spark, data_root):
    found = study.study_column_screen(spark, f"{data_root}/sf0.001", "19990101").collect()
    assert len(found) == len(S.STUDY_COLUMNS) + len(S.STUDY_REDUNDANT_COLUMNS)
    assert {(r.present, r.distinct_present, r.decision) for r in found} == {(0, 0, "empty")}
