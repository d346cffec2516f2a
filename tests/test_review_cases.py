"""Inputs that once went wrong: empty columns, ties over partitions, absent groups, unlike scales, late files."""

from __future__ import annotations

import shutil

import numpy as np
from pyspark.sql import functions as F

from lookback import spec as S
from lookback.models.linear import fit_discriminant
from lookback.operators.features import distinct_projection
from lookback.operators.stats import adaptive_histogram, approx_quantiles, correlation_matrix, redundant_pairs
from lookback.plans.publishing import stream_snapshot_features
from lookback.sources.export import write_csv


def test_column_without_values_has_null_quantiles(spark):
    df = spark.createDataFrame([(1.0, None), (3.0, None)], "a double, b double")
    rows = {(r.column_name, r.p): r.value for r in approx_quantiles(df, ["a", "b"], [0.0, 1.0]).collect()}
    assert rows == {("a", 0.0): 1.0, ("a", 1.0): 3.0, ("b", 0.0): None, ("b", 1.0): None}


def test_few_values_over_partitions_give_one_bin_each(spark):
    df = spark.range(400).select((F.col("id") % 3).cast("double").alias("x")).repartition(4)
    assert [tuple(r) for r in adaptive_histogram(df, "x").collect()] == [(0.0, 134.0), (1.0, 133.0), (2.0, 133.0)]


def test_correlation_of_a_group_far_from_the_others(spark):
    rng = np.random.default_rng(1)
    near, far = rng.normal(size=(60, 2)), rng.normal(size=(60, 2))
    rows = [("near", *map(float, r)) for r in near] + [("far", *map(float, 1e9 + r)) for r in far]
    df = spark.createDataFrame(rows, "g string, a double, b double")
    found = {r.g: r for r in correlation_matrix(df, ["a", "b"], ["g"], group_values=[("near",), ("far",), ("none",)]).collect()}
    assert abs(found["far"].r - np.corrcoef((1e9 + far).T)[0, 1]) < 1e-4
    assert (found["none"].n, found["none"].r) == (0, None)
    empty = correlation_matrix(df.limit(0), ["a", "b"]).collect()
    assert [(r.col_a, r.col_b, r.n, r.r) for r in empty] == [("a", "b", 0, None)]


def test_every_kept_cause_of_a_drop_is_marked(spark):
    pairs = spark.createDataFrame([("a", "c", 1.0), ("b", "c", 1.0), ("c", "d", 1.0)], "col_a string, col_b string, r double")
    assert [r.drop_b for r in redundant_pairs(pairs, ["a", "b", "c", "d"]).collect()] == [True, True, False]


def test_csv_keeps_white_space_around_text(spark, tmp_path):
    write_csv(spark.createDataFrame([(" m1 ",), ("m1",)], "id string"), str(tmp_path / "out"))
    assert sorted(r[0] for r in spark.read.csv(str(tmp_path / "out")).collect()) == [" m1 ", "m1"]


def test_discriminant_sees_a_feature_of_small_scale(spark):
    rng = np.random.default_rng(2)
    rows = [(float(k + 0.01 * rng.normal()), float(1e8 * rng.normal()), "ab"[k]) for k in (0, 1) for _ in range(200)]
    model = fit_discriminant(spark.createDataFrame(rows, "x double, price double, label string"), ["x", "price"], "label", ["a", "b"])
    scores = np.array([[r[0], r[1]] for r in rows]) @ np.array(model["weights"]).T + model["intercepts"]
    assert np.mean(scores.argmax(axis=1) == np.repeat([0, 1], 200)) > 0.99


def test_rows_of_different_members_are_never_merged(spark):
    df = spark.createDataFrame([("m1", "20260201", 1), ("m1", "20260201", 1), ("m2", "20260201", 1)], f"{S.KEY} string, {S.SNAPSHOT} string, x int")
    assert distinct_projection(df, ["x"]).count() == 2


def test_snapshot_stream_returns_text_dates(spark, data_root, tmp_path):
    for window in S.WINDOWS:
        name = f"{S.profile_table(window)}.parquet"
        shutil.copy(f"{data_root}/sf0.001/{name}", tmp_path / name)
    found = stream_snapshot_features(spark, str(tmp_path))
    assert dict(found.dtypes)[S.SNAPSHOT] == "string" and found.count() > 0
