"""Plan shape, model round trips and stream restarts on the generated tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lookback import spec as S
from lookback.models.classifiers import StageModel, fit
from lookback.operators.features import serving_matrix
from lookback.plans import matrices, modelling
from lookback.sources import read_profiles


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_serving_matrix_single_shuffle_and_pushdown(spark, data_root):
    df = serving_matrix(read_profiles(spark, f"{data_root}/sf0.001"), "20260221")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("Exchange hashpartitioning") == 1
    assert "EqualTo(snapshot_date_mst_yyyymmdd,20260221)" in text
    for udf in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert udf not in text


def test_labelled_set_has_no_python_or_pairs(spark, data_root):
    text = plan_text(matrices.labelled_training_set(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_matrix_survives_repartitioning(spark, data_root):
    profiles = read_profiles(spark, f"{data_root}/sf0.01")
    a = serving_matrix(profiles, "20260221")
    b = serving_matrix({w: df.repartition(7, "total_searches") for w, df in profiles.items()}, "20260221")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_reloaded_model_predicts_the_same(spark, tmp_path):
    # Made-up rows: the label follows the first feature.
    rows = [(f"m{i}", float(i % 4) + 0.1 * (i % 3), float(i % 7), S.STAGES[i % 4]) for i in range(200)]
    df = spark.createDataFrame(rows, "member_id string, a double, b double, label string")
    for family in ("logistic", "discriminant", "knn", "tree"):
        model = fit(family, df, ["a", "b"])
        path = str(tmp_path / family)
        model.save(path)
        again = StageModel.load(path)
        p1 = sorted(model.predict(df).collect())
        p2 = sorted(again.predict(df).collect())
        assert p1 == p2
        acc = sum(1 for r, s in zip(sorted(rows), p1) if r[3] == s["predicted"]) / len(rows)
        assert acc > 0.5, family


def test_missing_feature_fails(spark):
    df = spark.createDataFrame([("m", 1.0, "Dreamer"), ("n", 2.0, "Ready to Transact")],
                               "member_id string, a double, label string")
    model = fit("discriminant", df, ["a"])
    with pytest.raises(ValueError):
        model.predict(df.drop("a"))


def test_batch_score_covers_every_member(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scored = modelling.batch_score(spark, folder)
    members = modelling.scoring_matrix(spark, folder).select("member_id")
    assert scored.count() == members.count() == scored.select("member_id").distinct().count()
    assert scored.where(~F.col("stage").isin(list(S.STAGES))).count() == 0
    again = modelling.batch_score(spark, folder)
    assert scored.exceptAll(again).count() == 0
