"""Registered partitions follow the files, and only new or changed dates are stored again."""

import pytest
from pyspark.sql import functions as F

from lookback import spec as S
from lookback.session import list_folders, workspace_path
from lookback.sources import read_profile
from lookback.sources.catalog import lay_out_by_snapshot, partitions, register_partitioned, register_partitioned_tables


def test_only_new_and_changed_dates_are_written(spark, data_root, tmp_path):
    rows, source, root = read_profile(spark, f"{data_root}/sf0.001", 1), str(tmp_path / "in"), str(tmp_path / "out")
    day = lambda date: rows.where(F.col(S.SNAPSHOT) == date)
    read = lambda: spark.read.schema(S.PROFILE_SCHEMA).option("recursiveFileLookup", "true").parquet(source)
    for date in ("20260201", "20260202"):
        day(date).write.parquet(f"{source}/{date}")
    first = lay_out_by_snapshot(read(), root)
    assert lay_out_by_snapshot(read(), root) == first and len(list_folders(spark, root)) == 1
    day("20260203").write.parquet(f"{source}/20260203")
    day("20260202").limit(1).write.mode("append").parquet(f"{source}/20260202")
    second = lay_out_by_snapshot(read(), root)
    assert second["20260201"] == first["20260201"] and second["20260202"] != first["20260202"] and set(second) == set(first) | {"20260203"}
    spark.sql("CREATE DATABASE IF NOT EXISTS dated_test")
    for folders in (first, second, second):
        register_partitioned(spark, "dated_test", "days", root, folders, S.PROFILE_SCHEMA)
    table = spark.table("dated_test.days")
    assert partitions(spark, "dated_test", "days") == ["20260201", "20260202", "20260203"]
    assert table.schema[S.SNAPSHOT].dataType.simpleString() == "string"
    assert table.select(*read().columns).exceptAll(read()).count() == 0 and table.count() == read().count()
    spark.sql("DROP DATABASE dated_test CASCADE")


@pytest.mark.parametrize("database", [None, "named_test"])
def test_registering_again_changes_nothing(spark, data_root, database):
    profiles = {1: read_profile(spark, f"{data_root}/sf0.001", 1)}
    first = sorted(map(tuple, register_partitioned_tables(spark, profiles, database).collect()))
    stored = list_folders(spark, workspace_path(spark, "tables", "partitioned", "profile_t001"))
    assert first == sorted(map(tuple, register_partitioned_tables(spark, profiles, database).collect()))
    assert stored == list_folders(spark, workspace_path(spark, "tables", "partitioned", "profile_t001"))
    assert sum(r[3] for r in first) == profiles[1].count()
