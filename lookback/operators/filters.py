"""Row filters, column screens and simple per-column rescaling."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lookback import spec as S
from lookback.functions.values import present


def date_range_filter(df: DataFrame, column: str, start: str, end: str) -> DataFrame:
    """Rows whose timestamp falls on a day in [start, end], both ends included.

    Written as ``ts >= start and ts < end + 1 day`` so the predicate stays a
    range on the raw column and can be pushed into the scan.
    """
    lo = F.to_timestamp(F.lit(start))
    hi = F.to_timestamp(F.date_add(F.to_date(F.lit(end)), 1))
    c = F.col(column)
    return df.where((c >= lo.cast("timestamp_ntz")) & (c < hi.cast("timestamp_ntz")))


def require_non_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drops rows with a NULL in any listed column."""
    return df.na.drop(how="any", subset=list(columns))


def segment_filter(df: DataFrame, segments: Iterable[str], column: str = "ldp_dominant_segment") -> DataFrame:
    """Exact-text segment match, no trimming."""
    return df.where(F.col(column).isin(list(segments)))


def any_window_filter(df: DataFrame, flag_stem: str, windows: Iterable[int] = S.WINDOWS) -> DataFrame:
    """Rows where ``{flag_stem}_{NNN}`` is 1 in at least one window."""
    cond: Column | None = None
    for w in windows:
        c = F.coalesce(F.col(f"{flag_stem}_{S.suffix(w)}") == F.lit(1), F.lit(False))
        cond = c if cond is None else cond | c
    return df.where(cond)


def completeness_filter(df: DataFrame, min_present: int) -> DataFrame:
    """Rows with at least ``min_present`` values that are neither NULL nor NaN."""
    return df.na.drop(thresh=min_present)


def _column_profile(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[int, bool]]:
    """(present count, single distinct present value) per column, in one aggregate."""
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for i, c in enumerate(columns):
        ok = present(c, types[c])
        aggs.append(F.count(F.when(ok, F.lit(1))).alias(f"n{i}"))
        aggs.append(F.min(F.when(ok, F.col(c))).alias(f"lo{i}"))
        aggs.append(F.max(F.when(ok, F.col(c))).alias(f"hi{i}"))
    row = df.agg(*aggs).first()
    return {c: (row[f"n{i}"], row[f"n{i}"] > 0 and row[f"lo{i}"] == row[f"hi{i}"]) for i, c in enumerate(columns)}


def drop_empty_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drops columns without any present value (one aggregate, then a projection)."""
    cols = list(columns) if columns is not None else df.columns
    prof = _column_profile(df, cols)
    return df.drop(*[c for c in cols if prof[c][0] == 0])


def drop_constant_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drops columns with exactly one distinct present value (so ``{5, NULL}`` goes too).

    ``min == max`` over present values answers this without a distinct count.
    """
    cols = list(columns) if columns is not None else df.columns
    prof = _column_profile(df, cols)
    return df.drop(*[c for c in cols if prof[c][1]])


def mask_windows(df: DataFrame, spec: S.FeatureSpec, hidden: Iterable[int]) -> DataFrame:
    """Sets every feature of the hidden windows to 0 (not NULL), keeping types."""
    types = {f.name: f.dataType for f in df.schema.fields}
    masked = {c: F.lit(0).cast(types[c]) for w in hidden for c in spec.feature_names(w) if c in types}
    return df.withColumns(masked) if masked else df


def max_scale(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Divides a column by its maximum (NULL when the maximum is 0 or NULL).

    The maximum is a scalar subquery, evaluated once and shared by all tasks.
    """
    top = df.select(F.max(F.col(column).cast("double"))).scalar()
    return df.withColumn(alias or column, F.try_divide(F.col(column).cast("double"), top))


def row_normalize(df: DataFrame, columns: Sequence[str], suffix: str = "") -> DataFrame:
    """Scales each row's listed values to unit L2 norm; an all-zero row stays zero."""
    norm = F.sqrt(sum((F.col(c).cast("double") * F.col(c).cast("double") for c in columns), F.lit(0.0)))
    return df.withColumns({
        c + suffix: F.when(norm == F.lit(0.0), F.lit(0.0)).otherwise(F.col(c).cast("double") / norm)
        for c in columns
    })


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                                       T.DoubleType, T.DecimalType)) and f.name not in skip]
