"""Window cleaning, alignment and the feature matrices.

A matrix row describes one member on one snapshot date with a block of
features per trailing window.  The build is one lazy plan:

1. per window, one ``select`` cleans the columns (fill, cap, one-hot) and adds
   the window suffix, plus a fingerprint of the whole raw row;
2. the five cleaned windows are stacked with ``unionByName`` and aligned with a
   single ``groupBy(member, snapshot)`` - one shuffle, where a chain of full
   outer joins needs eight, and the partial aggregation collapses hot keys
   (such as the placeholder member) on the map side;
3. exact repeats collapse, and members with two different rows in one window
   on one date are left out (their window block would be ambiguous);
4. calendar fields come from the snapshot date as expressions, so any number
   of dates can be built at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lookback import spec as S
from lookback.functions.dates import weekday_number, yyyymmdd_to_date
from lookback.functions.sql import select_sql

_FP = "_row_fp"
_WINDOW = "_window"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def fingerprint_sql(columns: Iterable[str]) -> str:
    """SQL for a 64-bit hash of a whole row; NULL and a value never hash alike, NaN equals NaN.

    Each value is followed by its null flag, because the hash skips NULLs and
    (NULL, 5) would otherwise collide with (5, NULL).
    """
    parts = []
    for c in columns:
        parts += [_q(c), f"{_q(c)} IS NULL"]
    return f"xxhash64({', '.join(parts)})"


def row_fingerprint(columns: Iterable[str], seed: int | None = None) -> Column:
    """A 64-bit hash of the whole row; each ``seed`` gives an independent one."""
    first = [] if seed is None else [f"{seed}"]
    return F.expr(fingerprint_sql(columns).replace("xxhash64(", "xxhash64(" + "".join(f"{s}, " for s in first), 1))


def distinct_projection(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Whole-row de-duplication that keeps only ``columns``.

    Rows of one member and snapshot are compared through two fingerprints, so
    the shuffle carries the kept columns and two hashes instead of every
    column of the row, and rows of different members never meet.
    """
    keys = [c for c in (S.KEY, S.SNAPSHOT) if c in df.columns]
    compared = {f"{_FP}{n}": c for n, c in enumerate(
        [row_fingerprint(df.columns), row_fingerprint(df.columns, 1), *map(F.col, keys)])}
    return df.select(*map(F.col, columns), *[c.alias(n) for n, c in compared.items()]) \
             .dropDuplicates(list(compared)).drop(*compared)


def fill_sql(expr: str, dtype: T.DataType) -> str:
    """Missing (NULL, or NaN for doubles) becomes 0 of the column's type."""
    zero = f"CAST(0 AS {dtype.simpleString()})"
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return f"coalesce(nanvl({expr}, {zero}), {zero})"
    return f"coalesce({expr}, {zero})"


def cap_sql(expr: str, dtype: T.DataType, cap: int) -> str:
    """Fill first, then values above ``cap`` become ``cap``; no lower bound."""
    filled = fill_sql(expr, dtype)
    return f"CASE WHEN {filled} > {cap} THEN CAST({cap} AS {dtype.simpleString()}) ELSE {filled} END"


def one_hot_sql(expr: str, value: str) -> str:
    """1 when the trimmed text equals ``value`` (case-sensitive), else 0; NULL gives 0."""
    quoted = value.replace("'", "\\'")
    return f"CASE WHEN trim({expr}) = '{quoted}' THEN 1 ELSE 0 END"


def fill_value(c: Column, dtype: T.DataType) -> Column:
    zero = F.lit(0).cast(dtype)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.coalesce(F.nanvl(c, zero), zero)
    return F.coalesce(c, zero)


def feature_sql(feature: S.Feature, spec: S.FeatureSpec, types: Mapping[str, T.DataType]) -> str:
    src = _q(feature.source)
    dtype = types.get(feature.source, T.DoubleType())
    if feature.kind == "flag":
        return one_hot_sql(src, feature.value or "")
    if feature.kind == "fill":
        return fill_sql(src, dtype)
    if feature.kind == "cap":
        return cap_sql(src, dtype, spec.cap)
    return src


def clean_window(df: DataFrame, window_days: int, spec: S.FeatureSpec) -> DataFrame:
    """Fill, cap and one-hot one window table in a single projection.

    Output: key, snapshot, the row fingerprint and the window's suffixed features.
    Source columns the spec does not name are pruned, so the scan reads only
    what the matrix needs plus what the fingerprint covers.  Expressions are
    passed as SQL text, one call per column, which keeps planning of wide
    matrices fast.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    s = S.suffix(window_days)
    exprs = [_q(S.KEY), _q(S.SNAPSHOT), f"{fingerprint_sql(df.columns)} AS {_FP}"]
    exprs += [f"{feature_sql(f, spec, types)} AS {_q(f.name + '_' + s)}" for f in spec.features]
    return select_sql(df, exprs)


def align_windows(cleaned: Mapping[int, DataFrame], spec: S.FeatureSpec, keep_ambiguous: bool = False) -> DataFrame:
    """Stack the cleaned windows and align them on (member, snapshot) with one aggregation.

    Each output row has, per window, the window's features (NULL when the member
    is absent from it) and a presence flag.  Members with two different rows in
    a window on a date are dropped; exact repeats count once.  With ``keep_ambiguous`` such a
    member stays, and the window where the rows differ counts as absent.
    """
    stacked: DataFrame | None = None
    for w, df in cleaned.items():
        part = df.withColumn(_WINDOW, F.lit(int(w)))
        stacked = part if stacked is None else stacked.unionByName(part, allowMissingColumns=True)
    assert stacked is not None, "no windows to align"
    aggs: list[str] = []
    unique: list[str] = []
    for w in cleaned:
        in_w = f"{_WINDOW} = {int(w)}"
        low, high = (f"{end}(CASE WHEN {in_w} THEN {_FP} END)" for end in ("min", "max"))
        aggs.append(f"coalesce(CAST({low} = {high} AS INT), 0) AS _present_{w}" if keep_ambiguous else
                    f"max(CAST({in_w} AS INT)) AS _present_{w}")
        aggs += [f"{low} AS _fp_lo_{w}", f"{high} AS _fp_hi_{w}"]
        # Rows of other windows carry NULL here; identical repeats agree, so max is the value.
        aggs += [f"max({_q(c)}) AS {_q(c)}" for c in spec.feature_names(w)]
        unique.append(f"coalesce(_fp_lo_{w} = _fp_hi_{w}, true)")
    return select_sql(stacked, [_q(S.KEY), _q(S.SNAPSHOT)] + aggs,
                      f"GROUP BY {_q(S.KEY)}, {_q(S.SNAPSHOT)}" + ("" if keep_ambiguous else f" HAVING {' AND '.join(unique)}"))


def calendar_columns(snapshot: Column, iso_weekday: bool = False) -> list[Column]:
    d = yyyymmdd_to_date(snapshot)
    return [
        F.month(d).alias("snapshot_month"),
        F.dayofmonth(d).alias("snapshot_day_of_month"),
        weekday_number(d, iso_weekday).alias("snapshot_day_of_week"),
    ]


def build_matrix(profiles: Mapping[int, DataFrame], spec: S.FeatureSpec) -> DataFrame:
    """The feature matrix of every (member, snapshot) present in ``profiles``.

    With ``spec.fill_absent`` (serving) every missing value becomes 0, so an
    absent window reads as no activity; otherwise (training) absent windows
    stay NULL and each window also reports its own member and snapshot keys.
    """
    cleaned = {w: clean_window(profiles[w], w, spec) for w in spec.windows}
    aligned = align_windows(cleaned, spec)
    types = {f.name: f.dataType for f in aligned.schema.fields}
    day = f"try_to_date({_q(S.SNAPSHOT)}, 'yyyyMMdd')"
    weekday = f"weekday({day}) + 1" if spec.iso_weekday else f"dayofweek({day})"
    out = [_q(S.KEY)] + ([_q(S.SNAPSHOT)] if spec.window_keys else [])
    out += [f"month({day}) AS snapshot_month", f"dayofmonth({day}) AS snapshot_day_of_month",
            f"{weekday} AS snapshot_day_of_week"]
    for w in spec.windows:
        s = S.suffix(w)
        if spec.window_keys:
            out.append(f"CASE WHEN _present_{w} = 1 THEN {_q(S.KEY)} END AS {_q(S.KEY + '_' + s)}")
            out.append(f"CASE WHEN _present_{w} = 1 THEN {_q(S.SNAPSHOT)} END AS {_q(S.SNAPSHOT + '_' + s)}")
        for c in spec.feature_names(w):
            out.append(f"{fill_sql(_q(c), types[c])} AS {_q(c)}" if spec.fill_absent else _q(c))
    return select_sql(aligned, out)


def fill_all(df: DataFrame, columns: Iterable[str] | None = None, value: int = 0) -> DataFrame:
    """Zero-fill numeric columns (NULL and NaN); text columns are left alone."""
    types = {f.name: f.dataType for f in df.schema.fields}
    targets = set(columns) if columns is not None else set(types)
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    exprs = []
    for name in df.columns:
        dt = types[name]
        if name in targets and isinstance(dt, numeric):
            zero = f"CAST({int(value)} AS {dt.simpleString()})"
            col = _q(name)
            if isinstance(dt, (T.DoubleType, T.FloatType)):
                col = f"nanvl({col}, {zero})"
            exprs.append(f"coalesce({col}, {zero}) AS {_q(name)}")
        else:
            exprs.append(_q(name))
    return select_sql(df, exprs)


def serving_matrix(profiles: Mapping[int, DataFrame], snapshot: str,
                   spec: S.FeatureSpec = S.SERVING_SPEC) -> DataFrame:
    """The 159-column serving matrix of one snapshot (one row per member)."""
    day = {w: df.where(F.col(S.SNAPSHOT) == F.lit(snapshot)) for w, df in profiles.items()}
    return build_matrix(day, spec)


def training_matrix(profiles: Mapping[int, DataFrame], snapshots: Iterable[str] | None = None,
                    spec: S.FeatureSpec = S.TRAINING_SPEC) -> DataFrame:
    """The 240-column training matrix, keyed on (member, snapshot), for the given dates."""
    if snapshots is not None:
        dates = sorted(set(snapshots))
        profiles = {w: df.where(F.col(S.SNAPSHOT).isin(dates)) for w, df in profiles.items()}
    return build_matrix(profiles, spec)
