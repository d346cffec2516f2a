"""Boosted trees: held-out accuracy, equal results of equal runs, and their packed form."""

import numpy as np

from pyspark.sql import functions as F

from lookback.models.boosting import Cuts, Trees, fit_trees, grow


def test_classes_are_learned_and_runs_are_equal():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(900, 8)).round(1)
    y = (x[:, 0] > 0).astype(int) + 2 * (x[:, 1] * x[:, 2] > 0)
    trees = grow(x[:600], y[:600], 4)
    assert trees.roots.shape == (171, 4)
    assert (trees.scores(x[600:]).argmax(axis=1) == y[600:]).mean() > 0.9
    assert set(np.argsort(trees.gain)[-3:]) == {0, 1, 2}
    again = Trees.unpacked(grow(x[:600], y[:600], 4).packed())
    assert np.array_equal(again.scores(x), trees.scores(x))


def test_rows_without_differences():
    trees = grow(np.zeros((5, 2)), np.array([1, 1, 1, 0, 1]), 4, rounds=3)
    assert trees.scores(np.array([[7.0, -1.0]])).argmax() == 1


def test_rows_of_all_parts_take_part(spark):
    # Each class has a value of its own; one class has a single row, which any sample could miss.
    rows = spark.range(1201).select(F.when(F.col("id") < 1200, F.col("id") % 3).otherwise(3).alias("y"), (F.col("id") % 7).alias("noise"))
    x = F.array(F.col("y").cast("double") * 5, F.col("noise").cast("double"))
    trees = fit_trees(rows, x, F.col("y"), 4, part_rows=400, rounds=5, max_depth=3)
    assert trees.roots.shape == (4 * 5, 4)
    assert np.isclose(np.exp(trees.prior[:3]).sum(), 1, atol=0.02) and trees.prior[3] > np.log(1 / 420)
    assert trees.scores(np.array([[0.0, 1.0], [5.0, 1.0], [10.0, 1.0]])).argmax(axis=1).tolist() == [0, 1, 2]
    again = fit_trees(rows.repartition(5), x, F.col("y"), 4, part_rows=400, rounds=5, max_depth=3)
    assert np.array_equal(trees.value, again.value) and np.array_equal(trees.place, again.place)


def test_mean_of_trees():
    rng = np.random.default_rng(6)
    x = rng.normal(size=(200, 3))
    many = [grow(x[n::2], (x[n::2, 0] > 0).astype(int), 2, rounds=4) for n in range(2)]
    assert np.allclose(Trees.mean(many).scores(x), (many[0].scores(x) + many[1].scores(x)) / 2)


def test_order_of_rows_and_mirrored_columns_change_nothing():
    rng = np.random.default_rng(8)
    x = (rng.normal(size=(400, 3)) * 3).round()
    y, mixed = (x[:, 0] + 3 * rng.normal(size=400) > 0).astype(int), rng.permutation(400)
    # The last three columns split the rows as the first three do, so the first of equal splits is taken.
    both = np.hstack([x, -x])
    trees, again = grow(both, y, 2, rounds=30), grow(both[mixed], y[mixed], 2, rounds=30)
    assert trees.column.max() == 2
    assert np.array_equal(trees.column, again.column) and np.array_equal(trees.value, again.value)


def test_sums_below_every_cut_of_several_groups():
    rng = np.random.default_rng(2)
    x = np.where(rng.random((300, 5)) < 0.7, 0.0, rng.normal(size=(300, 5)).round(1))
    x[:, 4] = 3.0
    cuts, weights = Cuts.of(x, 8), rng.integers(-9, 9, (2, 300)).astype(float)
    groups = [np.arange(0, 300, 3), np.array([7]), np.array([], int)]
    plain = [[[line[at][x[at, c] <= place].sum() for c, place in zip(cuts.column, cuts.place)] for line in weights] for at in groups]
    assert np.array_equal(cuts.sums(groups, weights), plain)
    # Only values outside the commonest bin of their column are visited.
    assert len(cuts.entries) < 0.5 * x.size


def test_scores_follow_each_row_down_the_trees():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(150, 4))
    trees = grow(x, rng.integers(0, 3, 150), 3, rounds=6)
    for row, found in zip(x[:20], trees.scores(x[:20])):
        plain = trees.prior.copy()
        for at in trees.roots:
            for k, node in enumerate(at):
                while trees.column[node] >= 0:
                    node = trees.child[node] + int(row[trees.column[node]] > trees.place[node])
                plain[k] += trees.value[node]
        assert np.array_equal(plain, found)
