"""Edge cases of single operators on small rows built here (all values are made up for the tests)."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from lookback import spec as S
from lookback.functions.dates import parse_survey_time
from lookback.functions.random import uniform
from lookback.operators.features import build_matrix, clean_window, fill_all
from lookback.operators.filters import drop_constant_columns, drop_empty_columns, require_non_null, row_normalize
from lookback.operators.impute import impute_statistic
from lookback.operators.labels import attach_labels
from lookback.operators.metrics import class_metrics, confusion_matrix
from lookback.operators.rules import stage_by_majority, stage_by_threshold
from lookback.operators.sampling import balance_classes, train_test_split
from lookback.operators.stats import correlation_matrix, equal_width_histogram, pair_correlation, window_drift


def profile_rows(spark, rows):
    """Rows with the full profile schema; unspecified columns are NULL."""
    full = [{c: r.get(c) for c, _ in S.PROFILE_COLUMNS} for r in rows]
    return spark.createDataFrame([Row(**r) for r in full], S.PROFILE_SCHEMA)


def one_spec(features):
    return S.FeatureSpec("t", tuple(features), windows=(1,))


def test_cap_fills_then_caps(spark):
    rows = [{"member_id": f"m{i}", "snapshot_date_mst_yyyymmdd": "20260201", "average_ldp_dwell_time_seconds": v}
            for i, v in enumerate([None, float("nan"), -5.0, 180.0, 180.5])]
    spec = one_spec([S.Feature("average_ldp_dwell_time_seconds", "cap", "average_ldp_dwell_time_seconds")])
    out = clean_window(profile_rows(spark, rows), 1, spec).orderBy("member_id").collect()
    assert [r["average_ldp_dwell_time_seconds_001"] for r in out] == [0.0, 0.0, -5.0, 180.0, 180.0]


def test_one_hot_trims_and_is_case_sensitive(spark):
    rows = [{"member_id": f"m{i}", "snapshot_date_mst_yyyymmdd": "20260201", "ldp_dominant_segment": v}
            for i, v in enumerate([" for sale ", "For Sale", "sold", None])]
    spec = one_spec([S.Feature("ldp_dominant_segment_for_sale", "flag", "ldp_dominant_segment", "for sale")])
    out = clean_window(profile_rows(spark, rows), 1, spec).orderBy("member_id").collect()
    assert [r["ldp_dominant_segment_for_sale_001"] for r in out] == [1, 0, 0, 0]


def test_calendar_sunday_first_and_iso(spark):
    rows = [{"member_id": "m", "snapshot_date_mst_yyyymmdd": "20200202", "total_searches": 1}]
    df = profile_rows(spark, rows)
    base = one_spec([S.Feature("total_searches", "fill", "total_searches")])
    iso = S.FeatureSpec("t", base.features, windows=(1,), iso_weekday=True)
    r = build_matrix({1: df}, base).first()
    assert (r["snapshot_month"], r["snapshot_day_of_month"], r["snapshot_day_of_week"]) == (2, 2, 1)
    assert build_matrix({1: df}, iso).first()["snapshot_day_of_week"] == 7


def test_alignment_one_row_per_member_and_absent_windows(spark):
    spec = S.FeatureSpec("t", (S.Feature("total_searches", "fill", "total_searches"),), windows=(1, 7, 30))
    training = S.FeatureSpec("t", spec.features, windows=(1, 7, 30), window_keys=True, fill_absent=False)
    d = "20260201"
    w1 = profile_rows(spark, [{"member_id": "a", "snapshot_date_mst_yyyymmdd": d, "total_searches": 1}])
    w7 = profile_rows(spark, [{"member_id": "b", "snapshot_date_mst_yyyymmdd": d, "total_searches": 2}])
    w30 = profile_rows(spark, [{"member_id": "a", "snapshot_date_mst_yyyymmdd": d, "total_searches": 3},
                               {"member_id": "b", "snapshot_date_mst_yyyymmdd": d, "total_searches": 4}])
    out = {r["member_id"]: r for r in build_matrix({1: w1, 7: w7, 30: w30}, spec).collect()}
    assert sorted(out) == ["a", "b"]
    assert (out["a"]["total_searches_001"], out["a"]["total_searches_007"], out["a"]["total_searches_030"]) == (1, 0, 3)
    t = {r["member_id"]: r for r in build_matrix({1: w1, 7: w7, 30: w30}, training).collect()}
    assert t["a"]["total_searches_007"] is None and t["a"]["member_id_007"] is None
    assert t["a"]["member_id_030"] == "a"


def test_repeats_collapse_and_ambiguous_members_leave(spark):
    spec = S.FeatureSpec("t", (S.Feature("total_searches", "fill", "total_searches"),), windows=(1,))
    d = "20260201"
    rows = [{"member_id": "same", "snapshot_date_mst_yyyymmdd": d, "total_searches": 1},
            {"member_id": "same", "snapshot_date_mst_yyyymmdd": d, "total_searches": 1},
            {"member_id": "twice", "snapshot_date_mst_yyyymmdd": d, "total_searches": 1},
            {"member_id": "twice", "snapshot_date_mst_yyyymmdd": d, "total_searches": None}]
    out = build_matrix({1: profile_rows(spark, rows)}, spec).collect()
    assert [r["member_id"] for r in out] == ["same"]


def test_require_non_null_checks_every_column(spark):
    df = spark.createDataFrame([(1, 2, None), (1, 2, 3)], "a int, b int, c int")
    assert require_non_null(df, ["a", "b", "c"]).count() == 1


def test_empty_and_constant_columns(spark):
    df = spark.createDataFrame([(None, 5, 5), (None, None, 6)], "e int, k int, v int")
    assert drop_empty_columns(df).columns == ["k", "v"]
    assert drop_constant_columns(df, ["k", "v"]).columns == ["e", "v"]


def test_survey_time_parsing(spark):
    df = spark.createDataFrame([("2/3/2020 9:05",), ("x",), ("2/30/2020 9:05",), ("12/31/2025 23:59",)], "s string")
    got = [r[0] for r in df.select(parse_survey_time("s")).collect()]
    assert got == ["20200203", None, None, "20251231"]


def test_row_normalize(spark):
    df = spark.createDataFrame([(3.0, 4.0), (0.0, 0.0)], "x double, y double")
    out = row_normalize(df, ["x", "y"]).collect()
    assert (out[0]["x"], out[0]["y"]) == pytest.approx((0.6, 0.8))
    assert (out[1]["x"], out[1]["y"]) == (0.0, 0.0)


def test_band_join_and_nearest(spark):
    days = [f"202602{d:02d}" for d in range(2, 9)]
    matrix = spark.createDataFrame([("m", d) for d in days], "member_id string, snapshot_date_mst_yyyymmdd string")
    survey = spark.createDataFrame([("m", "20260205", "20260205", "Dreamer", "Dreamer", "Dreamer")],
                                   S.SURVEY_SCHEMA)
    band = sorted(r[1] for r in attach_labels(matrix, survey).collect())
    assert band == ["20260203", "20260204", "20260205", "20260206", "20260207"]
    near = [r[1] for r in attach_labels(matrix, survey, mode="nearest").collect()]
    assert near == ["20260205"]


def test_balance_classes_median_size(spark):
    rows = [(f"{c}{i}", c) for c, n in (("a", 1), ("b", 4), ("c", 7), ("d", 20)) for i in range(n)]
    df = spark.createDataFrame(rows, "member_id string, label string")
    counts = {r["label"]: r["count"] for r in balance_classes(df, "label").groupBy("label").count().collect()}
    assert counts == {"a": 5, "b": 5, "c": 5, "d": 5}


def test_split_is_disjoint_complete_and_by_member(spark):
    df = spark.createDataFrame([(f"m{i % 40}", i) for i in range(400)], "member_id string, i int")
    out = train_test_split(df)
    assert out.count() == 400
    per_member = out.groupBy("member_id").agg(F.countDistinct("split").alias("n")).agg(F.max("n")).first()[0]
    assert per_member == 1


def test_equal_width_histogram(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "v double")
    out = equal_width_histogram(df, ["v"], bins=2).orderBy("bin").collect()
    assert [r["count"] for r in out] == [1, 2]


def test_pair_correlation_and_constant(spark):
    df = spark.createDataFrame([(1.0, 2.0, 1.0), (2.0, None, 1.0), (3.0, 5.0, 1.0), (4.0, 4.0, 1.0)],
                               "a double, b double, c double")
    r = pair_correlation(df, "a", "b").first()
    assert r["n"] == 3 and r["r"] == pytest.approx(0.785714, abs=1e-6)
    assert pair_correlation(df, "a", "c").first()["r"] is None
    m = {(x["col_a"], x["col_b"]): x for x in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert m[("a", "b")]["r"] == pytest.approx(0.785714, abs=1e-6)
    assert m[("a", "c")]["r"] is None


def test_window_drift_missing_sides(spark):
    schema = "member_id string, snapshot_date_mst_yyyymmdd string, x double"
    a = spark.createDataFrame([("p", "1", 3.0), ("q", "1", None), ("r", "1", None)], schema)
    b = spark.createDataFrame([("p", "1", 5.0), ("q", "1", 2.0), ("r", "1", None)], schema)
    r = window_drift(a, b, ["x"]).first()
    assert (r["members"], r["n"], r["max_diff"]) == (3, 2, 2.0)


def test_median_imputation_keeps_types(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 2), (3.0, 3), (4.0, 4), (None, None)], "d double, n bigint")
    out = impute_statistic(df, ["d", "n"]).collect()
    assert out[-1]["d"] == 2.5 and out[-1]["n"] == 2
    assert dict(impute_statistic(df, ["d", "n"]).dtypes) == {"d": "double", "n": "bigint"}


def test_threshold_and_votes(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (0.6,), (None,)], "x double")
    got = [r[0] for r in df.select(stage_by_threshold(F.col("x"), (0.2, 0.6))).collect()]
    assert got == [0, 1, 2, None]
    votes = spark.createDataFrame([(0, 0, 2), (0, 2, 2), (1, 2, 1)], "a int, b int, c int")
    stage = stage_by_majority([F.col("a"), F.col("b"), F.col("c")], F.lit(0.5), (0.33, 0.33, 0.34))
    assert [r[0] for r in votes.select(stage).collect()] == [0, 2, 1]
    split = spark.createDataFrame([(0, 1, 2)], "a int, b int, c int")
    for u, want in ((0.1, 0), (0.5, 1), (0.9, 2)):
        s = stage_by_majority([F.col("a"), F.col("b"), F.col("c")], F.lit(u), (0.33, 0.33, 0.34))
        assert split.select(s).first()[0] == want


def test_class_metrics_undefined_precision(spark):
    pairs = spark.createDataFrame([("A", "A"), ("A", "A"), ("B", "A")], "actual string, predicted string")
    m = {r["stage"]: r for r in class_metrics(confusion_matrix(pairs, ["A", "B"]), ["A", "B"]).collect()}
    assert m["A"]["precision"] == pytest.approx(2 / 3) and m["B"]["precision"] is None
    assert m["A"]["recall"] == 1.0 and m["B"]["recall"] == 0.0
    assert m["A"]["macro_f1"] == pytest.approx(0.4)


def test_uniform_is_portable(spark):
    import hashlib
    df = spark.createDataFrame([("abc",)], "k string")
    got = df.select(uniform(13, "k")).first()[0]
    want = int(hashlib.md5(b"13:abc").hexdigest()[:13], 16) / 2 ** 52
    assert got == want


def test_fill_all_leaves_text(spark):
    df = spark.createDataFrame([(None, None, float("nan"))], "s string, n bigint, d double")
    r = fill_all(df).first()
    assert (r["s"], r["n"], r["d"]) == (None, 0, 0.0)


def test_exact_knn_matches_brute_force(spark):
    from lookback.models.neighbors import build_index, nearest_neighbours
    rng = np.random.default_rng(3)
    refs = rng.normal(size=(300, 4))
    queries = rng.normal(size=(25, 4))
    cols = ["f0", "f1", "f2", "f3"]
    rdf = spark.createDataFrame([(f"r{i}", *map(float, v)) for i, v in enumerate(refs)],
                                "rid string, " + ", ".join(f"{c} double" for c in cols))
    qdf = spark.createDataFrame([(f"q{i}", *map(float, v)) for i, v in enumerate(queries)],
                                "qid string, " + ", ".join(f"{c} double" for c in cols))
    index = build_index(rdf, cols, max_clusters=12)
    got = {}
    for r in nearest_neighbours(qdf, rdf, cols, 5, "qid", "rid", index).collect():
        got.setdefault(r["qid"], set()).add(r["rid"])
    for i, q in enumerate(queries):
        d = np.sqrt(((refs - q) ** 2).sum(axis=1))
        assert got[f"q{i}"] == {f"r{j}" for j in np.argsort(d)[:5]}


def test_neighbours_in_several_blocks_and_among_copies(spark, monkeypatch):
    from lookback.models import neighbors
    monkeypatch.setattr(neighbors, "BLOCK", 64)
    rng = np.random.default_rng(4)
    # Far from zero, where squares lose digits; every third row is a copy of the row before it.
    refs = 1e6 + rng.integers(0, 9, size=(900, 3)) + rng.random((900, 3)).round(2)
    refs[2::3] = refs[1::3]
    refs[600:700] = refs[600]
    queries = np.vstack([1e6 + 9 * rng.random((150, 3)), refs[600:601], np.zeros((1, 3))])
    table = lambda rows: spark.createDataFrame([(n, *map(float, v)) for n, v in enumerate(rows)], "id long, a double, b double, c double")
    got = {}
    for r in neighbors.nearest_neighbours(table(queries).withColumnRenamed("id", "q"), table(refs).withColumnRenamed("id", "r"), "abc", 5, "q", "r").collect():
        got.setdefault(r.q, {})[r["rank"]] = r.r, r.distance
    for n, q in enumerate(queries):
        apart = np.sqrt(((refs - q) ** 2).cumsum(axis=1)[:, -1])
        want = np.lexsort((np.arange(len(refs)), apart))[:5]
        assert [got[n][k][0] for k in range(1, 6)] == want.tolist()
        assert [got[n][k][1] for k in range(1, 6)] == apart[want].tolist()


def test_discriminant_matches_numpy(spark):
    from lookback.models.linear import fit_discriminant
    rng = np.random.default_rng(5)
    x = np.vstack([rng.normal(0, 1, size=(60, 3)), rng.normal(2, 1, size=(60, 3))])
    y = ["a"] * 60 + ["b"] * 60
    df = spark.createDataFrame([(*map(float, v), c) for v, c in zip(x, y)], "x0 double, x1 double, x2 double, y string")
    p = fit_discriminant(df, ["x0", "x1", "x2"], "y", ["a", "b"])
    means = [x[:60].mean(axis=0), x[60:].mean(axis=0)]
    pooled = ((x[:60] - means[0]).T @ (x[:60] - means[0]) + (x[60:] - means[1]).T @ (x[60:] - means[1])) / 118
    w = np.linalg.solve(pooled, means[0])
    assert np.allclose(p["weights"][0], w, rtol=1e-6)
    assert math.isclose(p["intercepts"][0], -0.5 * means[0] @ w + math.log(0.5), rel_tol=1e-6)


def test_rule_counts_from_histogram_match_direct_labels(spark):
    from lookback.plans.label_rules import rule_class_counts, rule_grids, rule_label, scaled_signals, signal_histogram
    rng = np.random.default_rng(11)
    # Made-up study rows: saved listings, leads and a score, some missing.
    rows = [(f"m{i}", int(rng.integers(0, 6)) if i % 7 else None, int(rng.integers(0, 4)),
             float(rng.random()) if i % 5 else None) for i in range(300)]
    df = spark.createDataFrame(rows, f"member_id string, total_saved_listings bigint, "
                                     f"total_leads_submitted bigint, {S.SCORE} double")
    scaled = scaled_signals(df)
    rules = rule_grids()
    counts = rule_class_counts(signal_histogram(scaled), rules)
    for r in rules[:10] + rules[100:110] + rules[-10:]:
        direct = {row[0]: row[1] for row in scaled.groupBy(rule_label(r).alias("st")).count().collect()}
        assert counts[r["id"]] == [direct.get(k, 0) for k in range(4)], r
