"""Removal of all rows of chosen members from tables of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookback.session import bounded_broadcast

REQUESTED = "_requested_id"


def plain_id(member: Column) -> Column:
    """A member id without surrounding spaces and in lower case."""
    return F.lower(F.trim(member))


def mark_requested(table: DataFrame, member: str, requests: DataFrame) -> DataFrame:
    """``table`` with the requested id that a row belongs to, NULL for all other rows.

    ``requests`` holds ids in its first column; case, surrounding spaces, repeats and NULLs in it don't matter.
    """
    wanted = requests.select(plain_id(F.col(requests.columns[0])).alias(REQUESTED)).where(F.col(REQUESTED).isNotNull()).distinct()
    return table.join(bounded_broadcast(wanted), plain_id(table[member]) == F.col(REQUESTED), "left")


def removal_counts(marked: DataFrame, partition: Column) -> DataFrame:
    """Per partition: ``rows``, ``removed_rows`` and ``removed_members``."""
    each = marked.groupBy(partition.alias("partition"), REQUESTED).agg(F.count("*").alias("n"))
    removed = F.when(F.col(REQUESTED).isNotNull(), F.col("n")).otherwise(0)
    return each.groupBy("partition").agg(F.sum("n").alias("rows"), F.sum(removed).alias("removed_rows"),
                                         F.count(REQUESTED).alias("removed_members"))
