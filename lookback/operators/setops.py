"""Set operations over snapshots and windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookback import spec as S
from lookback.operators.labels import response_dates


def common_members(a: DataFrame, b: DataFrame, key: str = S.KEY) -> DataFrame:
    """Distinct keys present in both tables (exact text)."""
    return a.select(key).intersect(b.select(key))


def required_snapshots(survey: DataFrame, profiles: dict[int, DataFrame] | None = None,
                       before: int = 2, after: int = 2) -> DataFrame:
    """Distinct snapshot days within ``before``/``after`` days of some response start.

    With ``profiles``, ``available`` says whether every window table has rows
    on that day; the check reads only the snapshot column of each table.
    """
    days = response_dates(survey, before, after).select(F.col(S.SNAPSHOT).alias("snapshot_date")).distinct()
    if profiles is None:
        return days
    avail = None
    for w, df in profiles.items():
        have = df.select(F.col(S.SNAPSHOT).alias("snapshot_date")).distinct().withColumn(f"_w{w}", F.lit(1))
        days = days.join(have, "snapshot_date", "left")
        avail = F.col(f"_w{w}").isNotNull() if avail is None else avail & F.col(f"_w{w}").isNotNull()
    return days.select("snapshot_date", avail.alias("available"))
