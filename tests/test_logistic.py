"""Logistic regression: the least penalised loss, whatever the sizes of the features, in a few passes."""

import numpy as np
from pyspark.sql import functions as F

from lookback.models import logistic
from lookback.models.classifiers import fit


def test_few_passes_reach_the_least_loss():
    rng = np.random.default_rng(3)
    size = np.array([1e-3, 1.0, 1e5])
    x = np.column_stack([rng.normal(size=(600, 3)), np.ones(600)])
    y, passes = (x[:, 0] + x[:, 2] + rng.logistic(size=600) > 0).astype(int) + (x[:, 1] > 1), []

    def parts_at(weights):
        passes.append(1)
        return logistic.loss_parts(x, y, weights)

    penalty = np.append(1 / size ** 2, 0.0)
    found = logistic.minimise(parts_at, penalty, 3, len(x), 500)
    assert len(passes) < 20
    assert np.abs(logistic.loss_parts(x, y, found)[1] + penalty * found).max() < 0.01


def test_fit_of_uneven_features_and_a_missing_class(spark):
    # The class depends on a tiny feature; a huge one is noise.
    rows = spark.range(3000).select(F.col("id").cast("string").alias("member_id"), ((F.col("id") % 101 - 50) / 1e2).alias("small"),
                                    ((F.col("id") * 7919 % 1009) * 1e5).alias("huge"))
    rows = rows.withColumn("label", F.when(F.col("small") > 0, "b").otherwise("a"))
    model = fit("logistic", rows, ["small", "huge"], labels=["a", "missing", "b"])
    found = model.predict(rows, keep=["label"])
    assert found.where("label = predicted").count() > 2950
    assert model.linear_params["intercepts"][1] == -np.inf
