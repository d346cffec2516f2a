"""Trailing windows built from daily rows, without comparing dates with each other.

A member's day belongs to as many windows as they have days, so each day is sent
to the dates it counts for and one aggregation per member and date does the rest.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookback import spec as S
from lookback.functions.dates import date_to_yyyymmdd, yyyymmdd_to_date
from lookback.operators.features import row_fingerprint

TIES = "ambiguous"


def shifted(date: Column | str, days: int | Column) -> Column:
    """The ``yyyyMMdd`` text so many days later."""
    return date_to_yyyymmdd(F.date_add(yyyymmdd_to_date(date), days))


def snapshot_dates(df: DataFrame) -> set[str]:
    """All snapshot dates of a table; there is one per day, so they fit Spark's driver."""
    return {r[0] for r in df.select(S.SNAPSHOT).distinct().collect()}


def complete_dates(dates: Iterable[str], days: int) -> list[str]:
    """Those of ``dates`` that end a run of ``days`` days without a gap."""
    known = {datetime.strptime(d, "%Y%m%d") for d in dates}
    return sorted(f"{d:%Y%m%d}" for d in known if all(d - timedelta(n) in known for n in range(days)))


def member_days(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per member and snapshot, ``ambiguous`` where the table has different rows for them.

    Rows are compared through a fingerprint of all their columns.  Counting is partial before the shuffle,
    so a member with very many rows a day does no harm.
    """
    rows = df.select(S.KEY, S.SNAPSHOT, *columns, row_fingerprint(df.columns).alias("_fp"))
    return rows.groupBy(S.KEY, S.SNAPSHOT).agg((F.min("_fp") != F.max("_fp")).alias(TIES), *[F.max(c).alias(c) for c in columns])


def window_rows(days: DataFrame, length: int, dates: Sequence[str]) -> DataFrame:
    """Each member's day once for every window of ``length`` days that it lies in and that ends on one of ``dates``."""
    ends = F.transform(F.sequence(F.lit(0), F.lit(length - 1)), lambda n: shifted(S.SNAPSHOT, n))
    ends = F.array_intersect(ends, F.lit(list(dates)).cast("array<string>"))
    return days.withColumn(S.SNAPSHOT, F.explode(ends))


def rollup_differences(daily: DataFrame, stored: DataFrame, length: int, metrics: Sequence[str]) -> DataFrame:
    """Where the totals ``stored`` for windows of ``length`` days are not the sums of the ``daily`` rows.

    Both sides meet in one aggregation.  Only dates with all their days are checked; members with different
    rows on a day or in the stored table are left out there.  A missing value counts as 0, a missing row as NULL.
    """
    dates = sorted(set(complete_dates(snapshot_dates(daily), length)) & snapshot_dates(stored))
    filled = [F.coalesce(m, F.lit(0)).cast("long").alias(m) for m in metrics]
    keys = [S.KEY, S.SNAPSHOT, TIES]
    summed = window_rows(member_days(daily, metrics), length, dates).select(*keys, F.lit(False).alias("_stored"), *filled)
    kept = member_days(stored.where(F.col(S.SNAPSHOT).isin(dates)), metrics).select(*keys, F.lit(True).alias("_stored"), *filled)
    side = lambda m, is_stored: F.sum(F.when(F.col("_stored") == is_stored, F.col(m)))
    both = (summed.union(kept).groupBy(S.SNAPSHOT, S.KEY)
            .agg(F.bool_or(TIES).alias(TIES), F.array(*[
                F.struct(F.lit(m).alias("metric"), side(m, False).alias("expected"), side(m, True).alias("stored")) for m in metrics]).alias("m"))
            .where(~F.col(TIES)))
    return (both.select(F.col(S.SNAPSHOT).alias("snapshot_date"), S.KEY, F.inline("m"))
            .where(~F.col("expected").eqNullSafe(F.col("stored"))))


def window_profile(daily: DataFrame, length: int, sums: Sequence[str], lowest: Sequence[str], highest: Sequence[str],
                   segment: str = "ldp_dominant_segment", weight: str = "total_ldp_page_views") -> DataFrame:
    """The profile of each member over every window of ``length`` days: sums, extremes, days with a row and main segment.

    The main segment is the one with the greatest ``weight``, the first in byte order of several.  Members with
    different rows on a day are left out of the windows that hold it.
    """
    columns = list(dict.fromkeys([*sums, *lowest, *highest, segment, weight]))
    rows = window_rows(member_days(daily, columns), length, complete_dates(snapshot_dates(daily), length))
    merged = {c: how for group, how in ((sums, F.sum), (lowest, F.min), (highest, F.max)) for c in group}
    part = (rows.groupBy(S.SNAPSHOT, S.KEY, F.trim(segment).alias("_segment"))
            .agg(F.bool_or(TIES).alias(TIES), F.count("*").alias("active_days"), F.sum(F.coalesce(weight, F.lit(0))).alias("_weight"),
                 *[how(c).alias(c) for c, how in merged.items()]))
    main = F.min(F.when(F.col("_segment").isNotNull(), F.struct((-F.col("_weight")).alias("w"), F.col("_segment").alias("name"))))
    whole = part.groupBy(S.SNAPSHOT, S.KEY).agg(
        F.bool_or(TIES).alias(TIES), F.sum("active_days").cast("int").alias("active_days"), main["name"].alias(segment),
        *[how(c).alias(c) for c, how in merged.items()])
    return whole.where(~F.col(TIES)).drop(TIES).withColumnRenamed(S.SNAPSHOT, "snapshot_date")
