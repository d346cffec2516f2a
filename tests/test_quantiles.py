"""Exact quantiles by narrow ranges, and partitions of input that changes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from lookback import spec as S
from lookback.operators.quantiles import exact_quantiles
from lookback.sources.catalog import register_partitioned_tables
from lookback.sources.tables import read_profile


def test_quantiles_equal_sorted_values(spark):
    probabilities = (0.0, 0.25, 0.5, 0.75, 1.0)
    id = F.col("id")
    values = spark.range(0, 5003, numPartitions=7).select(
        (F.pmod(F.xxhash64("id"), F.lit(10**6)) / 7.0).alias("spread"),
        F.when(id % 3 == 0, 0.0).otherwise(F.sqrt(id)).alias("ties"),
        F.when(id < 2, id.cast("double")).alias("two"),
        F.lit(1.5).alias("one value"),
        F.lit(None).cast("double").alias("none"))
    data = values.toPandas()
    for accuracy in (100, 10_000):
        found = exact_quantiles(values, probabilities, accuracy)
        assert found["none"] == [None] * 5
        for c in data.columns.drop("none"):
            np.testing.assert_allclose(found[c], np.quantile(data[c].dropna(), probabilities), rtol=1e-12)


def test_new_dates_are_registered(spark, data_root, tmp_path):
    rows = spark.read.parquet(f"{data_root}/sf0.001/profile_t001.parquet")
    folder = str(tmp_path / "profile_t001.parquet")
    rows.write.parquet(folder)
    found = lambda: {r.snapshot_date: r.row_count for r in register_partitioned_tables(spark, {1: read_profile(spark, str(tmp_path), 1)}).collect()}
    before = found()
    assert sum(before.values()) == rows.count()
    rows.limit(3).withColumn(S.SNAPSHOT, F.lit("20990101")).write.mode("append").parquet(folder)
    assert found() == {**before, "20990101": 3}
