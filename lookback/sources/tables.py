"""Typed readers for the profile, score, survey and prediction tables.

Every reader declares its schema, so a text date never turns into a number
and a missing column fails at the scan.  Filters on the snapshot column are
plain predicates, so Catalyst pushes them into the Parquet scan (row-group
skipping) or, for a date-partitioned layout, prunes whole folders.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lookback import spec


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_profile(spark: SparkSession, data_dir: str, window_days: int) -> DataFrame:
    """All snapshots of one window table, with the declared profile schema."""
    return read_table(spark, data_dir, spec.profile_table(window_days), spec.PROFILE_SCHEMA)


def read_profiles(spark: SparkSession, data_dir: str,
                  windows: Iterable[int] = spec.WINDOWS) -> dict[int, DataFrame]:
    return {w: read_profile(spark, data_dir, w) for w in windows}


def snapshot_scan(spark: SparkSession, data_dir: str, snapshot: str,
                  windows: Iterable[int] = spec.WINDOWS) -> dict[int, DataFrame]:
    """One snapshot date of each window table (the daily job's input)."""
    return {w: df.where(F.col(spec.SNAPSHOT) == F.lit(snapshot))
            for w, df in read_profiles(spark, data_dir, windows).items()}


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transact_score", spec.SCORE_SCHEMA)


def read_scored_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_stage", spec.SCORED_STAGE_SCHEMA)


def read_published_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "published_stage", spec.STORE_SCHEMA)


def read_survey_export(spark: SparkSession, data_dir: str, name: str = "survey_export") -> DataFrame:
    """The raw export of a survey, every column as text."""
    return read_table(spark, data_dir, name, spec.SURVEY_EXPORT_SCHEMA)
