"""Missing-value imputation (NULL and NaN are both missing)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lookback.functions.values import as_double_or_null
from lookback.operators.quantiles import exact_quantiles

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def column_statistic(df: DataFrame, columns: Sequence[str], strategy: str = "median",
                     constant: float | None = None) -> dict[str, float | None]:
    """One value per column: median (exact), mean, mode or a constant.

    The result is sized by the number of columns, so it is collected.
    """
    if strategy == "constant":
        return {c: constant for c in columns}
    types = {f.name: f.dataType for f in df.schema.fields}
    xs = [as_double_or_null(c, types[c]) for c in columns]
    if strategy == "median":
        found = exact_quantiles(df.select(*[x.alias(c) for x, c in zip(xs, columns)]), (0.5,))
        return {c: found[c][0] for c in columns}
    if strategy == "mean":
        aggs = [F.avg(x).alias(f"s{i}") for i, x in enumerate(xs)]
    elif strategy == "mode":
        aggs = [F.mode(x, deterministic=True).alias(f"s{i}") for i, x in enumerate(xs)]
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    row = df.agg(*aggs).first()
    return {c: row[f"s{i}"] for i, c in enumerate(columns)}


def fill_with(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    """Replaces NULL and NaN with the given value, keeping each column's type.

    Integral columns take the value truncated toward zero; a None value
    leaves the column as it is.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for c in df.columns:
        v = values.get(c)
        if c not in values or v is None:
            out.append(F.col(c))
            continue
        dt = types[c]
        if isinstance(dt, _INTEGRAL):
            lit = F.lit(int(v)).cast(dt)
            out.append(F.coalesce(F.col(c), lit).alias(c))
        else:
            lit = F.lit(float(v)).cast(dt)
            out.append(F.coalesce(F.nanvl(F.col(c), lit), lit).alias(c))
    return df.select(*out)


def impute_statistic(df: DataFrame, columns: Sequence[str], strategy: str = "median",
                     constant: float | None = None) -> DataFrame:
    """Fills each column with its median (or mean, mode or a constant), keeping types and rows."""
    return fill_with(df, column_statistic(df, columns, strategy, constant))
