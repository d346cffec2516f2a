"""Ranks, distribution distances and stays against plain Python on small rows."""

from bisect import bisect_right
from random import Random

import pytest
from pyspark.sql import functions as F

from lookback.operators.journeys import stays
from lookback.operators.ranks import distribution_distances, ranked
from lookback.plans import monitoring


def test_ranks_over_all_tasks_equal_a_sorted_list(spark):
    draw = Random(1)
    rows = [(draw.choice("ab"), draw.choice([0.5, 0.5, draw.random()]), n) for n in range(3000)] + [("c", 1.0, -1)]
    found = ranked(spark.createDataFrame(rows, "g string, x double, id long").repartition(7), "g", [F.desc("x"), F.asc("id")])
    assert found.columns == ["g", "x", "id", "rank", "size"]
    for group in "abc":
        expected = sorted((r for r in rows if r[0] == group), key=lambda r: (-r[1], r[2]))
        here = sorted((r for r in found.collect() if r.g == group), key=lambda r: r["rank"])
        assert [(r.id, r["rank"], r["size"]) for r in here] == [(r[2], n, len(expected)) for n, r in enumerate(expected, 1)]


def distance(a, b):
    a, b = sorted(a), sorted(b)
    return max(abs(bisect_right(a, x) / len(a) - bisect_right(b, x) / len(b)) for x in a + b)


def test_distances_equal_brute_force_with_ties(spark):
    draw = Random(2)
    dates = {"d1": 400, "d2": 333, "d3": 1, "d0": 50}
    rows = [(d, draw.randint(0, 5), draw.gauss(n, 1), 0, float(draw.random() < 0.1 * n)) for n, (d, size) in enumerate(dates.items())
            for _ in range(size)]
    rows += [("d4", *r[1:]) for r in rows if r[0] == "d1" for _ in range(2)]
    names = ["few", "many", "same", "flag"]
    table = spark.createDataFrame(rows, "day string, few int, many double, same long, flag double").repartition(5)
    found = {(r.day, r.column_name): r for r in distribution_distances(table, "day", "d1", names).collect()}
    assert set(found) == {(d, c) for d in ("d0", "d2", "d3", "d4") for c in names}
    for (day, name), r in found.items():
        side = lambda d: [row[1 + names.index(name)] for row in rows if row[0] == d]
        assert (r.baseline_rows, r.rows) == (400, len(side(day)))
        assert r.distance == pytest.approx(distance(side("d1"), side(day)), abs=1e-12)
        assert r.distance == 0 or day != "d4"
    without = distribution_distances(table, "day", "none", names).collect()
    assert len(without) == 20 and {(r.baseline_rows, r.distance) for r in without} == {(0, None)}
    assert distribution_distances(table.limit(0), "day", "d1", names).count() == 0


def test_drift_of_the_serving_matrices(spark, data_root):
    found = monitoring.feature_drift(spark, f"{data_root}/sf0.001").collect()
    assert len(found) == 155 * len({r.snapshot_date for r in found}) and min(r.snapshot_date for r in found) > "20260201"
    assert all(0 <= r.distance <= 1 for r in found) and any(r.distance > 0 for r in found)


def test_uncounted_dates_never_end_a_stay(spark):
    days = [("m", f"2026020{d}", s) for d, s in ((1, 2), (2, 2), (5, 2), (6, 0), (9, 2))] + [("n", "20260203", 1)]
    found = stays(spark.createDataFrame(days, "member_id string, snapshot_date_mst_yyyymmdd string, s int"), F.col("s"))
    assert sorted(map(tuple, found.collect())) == [
        ("m", 1, 2, "20260201", "20260205", 3, 0), ("m", 2, 0, "20260206", "20260206", 1, 2),
        ("m", 3, 2, "20260209", "20260209", 1, None), ("n", 1, 1, "20260203", "20260203", 1, None)]


def test_a_changed_total_is_found(spark, data_root, tmp_path):
    """Seven-day totals rebuilt from the daily rows are consistent; one that is changed is the only difference."""
    from lookback.operators.rolling import rollup_differences, window_profile
    from lookback.sources import read_profile
    daily = read_profile(spark, f"{data_root}/sf0.001", 1)
    rebuilt = window_profile(daily, 7, monitoring.ROLLUP_METRICS, (), ()).withColumnRenamed("snapshot_date", "snapshot_date_mst_yyyymmdd")
    rebuilt.write.parquet(f"{tmp_path}/totals")
    rebuilt = spark.read.parquet(f"{tmp_path}/totals")
    assert rollup_differences(daily, rebuilt, 7, monitoring.ROLLUP_METRICS).count() == 0
    one = rebuilt.orderBy("member_id", "snapshot_date_mst_yyyymmdd").first()
    hit = (F.col("member_id") == one.member_id) & (F.col("snapshot_date_mst_yyyymmdd") == one.snapshot_date_mst_yyyymmdd)
    changed = rebuilt.withColumn("total_searches", F.when(hit, F.coalesce("total_searches", F.lit(0)) + 1).otherwise(F.col("total_searches")))
    found = rollup_differences(daily, changed, 7, monitoring.ROLLUP_METRICS).collect()
    assert [(r.snapshot_date, r.member_id, r.metric, r.stored - r.expected) for r in found] == [
        (one.snapshot_date_mst_yyyymmdd, one.member_id, "total_searches", 1)]
