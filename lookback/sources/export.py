"""Sinks: Parquet tables, positional CSV exports and validation samples."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, header: bool = False, single_file: bool = False,
              compression: str | None = None, mode: str = "errorifexists") -> str:
    """Writes CSV in parallel (one file per task), or one file on request.

    ``single_file`` funnels every row through one task and is meant for small
    hand-overs only.  Text keeps the white space around it.
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode(mode).option("header", header)
    writer = writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)
    return path


def sample_sink(frames: Mapping[int, DataFrame], fraction: float, path: str, seed: int | None = None) -> DataFrame:
    """Bernoulli sample of each window, stored as one Parquet table partitioned by window."""
    parts = None
    for w, df in frames.items():
        part = df.sample(withReplacement=False, fraction=fraction, seed=seed).withColumn("window_days", F.lit(w))
        parts = part if parts is None else parts.unionByName(part)
    parts.write.mode("errorifexists").partitionBy("window_days").parquet(path)
    return parts.sparkSession.read.schema(parts.schema).parquet(path)
