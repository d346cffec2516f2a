"""Workspace namespaces and date-partitioned external tables in Spark's catalog."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lookback import spec as S
from lookback.session import list_folders, path_exists, workspace_path


def create_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def list_tables(spark: SparkSession, database: str) -> list[str]:
    return [t.name for t in spark.catalog.listTables(database)]


def drop_table(spark: SparkSession, database: str, table: str) -> None:
    """Drops a table's catalog entry; files of external tables stay where they are."""
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")


def date_states(df: DataFrame, column: str = S.SNAPSHOT) -> dict[str, str]:
    """For each date a digest of the files that hold its rows: their paths, sizes and times of change.

    Reads only the date column.  Rows without a date belong to no partition and are left out.
    """
    files = df.where(F.col(column).isNotNull()).select(
        F.col(column).alias("date"), "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    stamp = F.xxhash64("file_path", "file_size", "file_modification_time").cast("decimal(38,0)")
    rows = files.groupBy("date").agg(F.count("*").alias("n"), F.sum(stamp).alias("s")).collect()
    return {r.date: hashlib.sha1(f"{r.n}:{r.s}".encode()).hexdigest()[:12] for r in rows}


def lay_out_by_snapshot(df: DataFrame, root: str, column: str = S.SNAPSHOT) -> dict[str, str]:
    """The folder under ``root`` that holds each date's rows; only dates that are new or changed are written.

    A date with many rows is spread over several tasks.  Earlier states of a date stay as they are, so that tables
    registered on them keep their rows.
    """
    spark, states = df.sparkSession, date_states(df, column)
    stored = {}
    for run in list_folders(spark, root):
        if path_exists(spark, f"{root}/{run}/_SUCCESS"):
            for state in list_folders(spark, f"{root}/{run}"):
                for date in list_folders(spark, f"{root}/{run}/{state}"):
                    stored[date.split("=", 1)[1], state.split("=", 1)[1]] = f"{root}/{run}/{state}/{date}"
    missing = [(date, state) for date, state in states.items() if (date, state) not in stored]
    if missing:
        run = f"{root}/{uuid.uuid4().hex[:12]}"
        table = spark.createDataFrame(missing, f"`{column}` string, _state string")
        rows = df.where(F.col(column).isin([date for date, _ in missing])).join(F.broadcast(table), column)
        rows.hint("rebalance", column).write.partitionBy("_state", column).parquet(run)
        stored |= {(date, state): f"{run}/_state={state}/{column}={date}" for date, state in missing}
    return {date: stored[date, state] for date, state in states.items()}


def register_partitioned(spark: SparkSession, database: str, table: str, root: str, folders: Mapping[str, str],
                         schema: T.StructType, partition_column: str = S.SNAPSHOT) -> None:
    """Declares an external Parquet table under ``root`` whose partitions lie in the given folders.

    The partition column is declared as text, so ``20260221`` never turns into
    a number.  Registering the same partitions again changes nothing; a date
    whose rows were stored anew moves to its new folder.
    """
    data_cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields
                          if f.name != partition_column)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({data_cols}, `{partition_column}` string) "
        f"USING parquet PARTITIONED BY (`{partition_column}`) LOCATION '{root}'")
    known = set(partitions(spark, database, table))
    place = lambda date: f"PARTITION (`{partition_column}` = '{date}')"
    added = " ".join(f"{place(date)} LOCATION '{folder}'" for date, folder in sorted(folders.items()) if date not in known)
    if added:
        spark.sql(f"ALTER TABLE `{database}`.`{table}` ADD IF NOT EXISTS {added}")
    for date in known & set(folders):
        spark.sql(f"ALTER TABLE `{database}`.`{table}` {place(date)} SET LOCATION '{folders[date]}'")


def partitions(spark: SparkSession, database: str, table: str) -> list[str]:
    """Partition values of a table, from the catalog (no data scan)."""
    rows = spark.sql(f"SHOW PARTITIONS `{database}`.`{table}`").collect()
    return [r[0].split("=", 1)[1] for r in rows]


def source_tag(frames: Iterable[DataFrame]) -> str:
    """A short digest of the files behind some DataFrames: their paths, sizes and times of change."""
    digest = hashlib.sha1()
    for df in frames:
        files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        stamp = F.xxhash64(*files.columns).cast("decimal(38,0)")
        digest.update(repr(tuple(files.agg(F.count("*"), F.sum(stamp)).first())).encode())
    return digest.hexdigest()[:10]


def register_partitioned_tables(spark: SparkSession, profiles: Mapping[int, DataFrame],
                                database: str | None = None) -> DataFrame:
    """Registers each window table as a date-partitioned table and lists its partitions.

    Output: table_name, window_days, snapshot_date (text) and row_count per
    registered partition.  Row counts come from one grouped scan of each
    registered table, reading only the partition column.  Without a
    ``database`` the namespace is named after the input files and their state, so the
    same inputs always land in the same tables, and changed or new files in new ones.  Tables share the
    stored rows of the dates that they have in common.
    """
    database = database or f"lookback_profiles_{source_tag(profiles.values())}"
    create_database(spark, database)
    out = None
    for w, df in profiles.items():
        name = S.profile_table(w)
        root = workspace_path(spark, "tables", "partitioned", name)
        register_partitioned(spark, database, name, root, lay_out_by_snapshot(df, root), S.PROFILE_SCHEMA)
        found = partitions(spark, database, name)
        counts = spark.table(f"`{database}`.`{name}`").groupBy(S.SNAPSHOT).agg(F.count(F.lit(1)).alias("row_count"))
        counts = counts.where(F.col(S.SNAPSHOT).isin(found))
        part = counts.select(F.lit(name).alias("table_name"), F.lit(w).cast("int").alias("window_days"),
                             F.col(S.SNAPSHOT).cast("string").alias("snapshot_date"),
                             F.col("row_count").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out
