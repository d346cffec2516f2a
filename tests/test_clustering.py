"""k-means over all groups at once: exact single centres, costs that never exceed them, centres that are means."""

import numpy as np
import pytest

from lookback import spec as S
from lookback.models.clustering import best_clusterings
from lookback.plans import modelling


def test_separate_clusters_are_found_in_every_group(spark):
    rng = np.random.default_rng(3)
    rows = [(g, *(rng.normal(size=2) * 0.1 + [100 * (n % many), 5]).tolist()) for g, many in (("a", 2), ("b", 4)) for n in range(200)]
    rows += [("c", 1.0, 1.0)] * 30 + [("c", 2.0, 1.0)]
    data = spark.createDataFrame(rows, "g string, x double, y double").repartition(5)
    found = best_clusterings(data, "g", ["x", "y"], [1, 2, 4], starts=4)
    for g in "abc":
        x = np.array([r[1:] for r in rows if r[0] == g])
        assert found[g, 1].cost == pytest.approx(((x - x.mean(axis=0)) ** 2).sum(), rel=1e-9)
    assert found["a", 2].cost < 10 and found["b", 4].cost < 10 < found["b", 2].cost
    assert found["c", 2].cost == found["c", 4].cost == 0


def test_every_segment_and_k_has_a_cost(spark, data_root):
    found = modelling.kmeans_elbow(spark, f"{data_root}/sf0.01").collect()
    assert {(r.segment, r.k) for r in found} == {(s, k) for s in S.SEGMENTS for k in range(1, 10)}
    for segment in S.SEGMENTS:
        costs = [r.cost for r in sorted(found, key=lambda r: r.k) if r.segment == segment]
        assert all(b <= a * 1.001 for a, b in zip(costs, costs[1:]))
    assert {(r.rows, r.cost) for r in modelling.kmeans_elbow(spark, f"{data_root}/sf0.001", "19990101").collect()} == {(0, 0.0)}


def test_each_centre_is_the_mean_of_its_rows(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = modelling.behaviour_rows(spark, folder).where("segment = 'for sale'").toPandas()
    found = modelling.kmeans_segments(spark, folder).toPandas()
    assert sorted(found.member_id) == sorted(rows.member_id)
    both = rows.drop_duplicates("member_id", keep=False).merge(found, on="member_id")
    x = both[list(S.BEHAVIOUR_COLUMNS)].to_numpy(float)
    if len(both) == len(rows):
        centres = np.array([x[both.cluster == c].mean(axis=0) for c in range(5)])
        apart = np.sqrt(((x[:, None] - centres) ** 2).sum(axis=2))
        assert np.allclose(apart.min(axis=1), both.distance, rtol=1e-6) and (apart.argmin(axis=1) == both.cluster).mean() > 0.999
    assert modelling.kmeans_segments(spark, folder, "19990101").count() == 0
