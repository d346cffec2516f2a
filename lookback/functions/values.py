"""Missing-value helpers: both NULL and NaN count as missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str, dtype: T.DataType | None = None) -> Column:
    col = _c(c)
    if dtype is not None and not isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull()
    return col.isNull() | F.isnan(col.cast("double"))


def present(c: Column | str, dtype: T.DataType | None = None) -> Column:
    return ~is_missing(c, dtype)


def as_double_or_null(c: Column | str, dtype: T.DataType | None = None) -> Column:
    """The value as a double, with NaN turned into NULL so aggregates skip it."""
    col = _c(c).cast("double")
    if dtype is not None and not isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col
    return F.when(~F.isnan(col), col)
