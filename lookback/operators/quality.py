"""Data-quality checks on window tables and matrices."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lookback import spec as S
from lookback.functions.dates import yyyymmdd_to_date
from lookback.operators.features import row_fingerprint

_FP = "_row_fp"


def key_row_counts(df: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Per (snapshot, member): rows, different rows and late rows.

    Whole rows are compared through a 64-bit fingerprint (NULL equals NULL,
    NaN equals NaN), so only three narrow columns are shuffled, never the
    wide row.  Aggregation is partial on the map side, so a member holding
    a large share of the rows does not overload one task.
    """
    late = (F.datediff(yyyymmdd_to_date(F.col(S.RUN_DATE)), yyyymmdd_to_date(F.col(S.SNAPSHOT)))
            > F.lit(late_after_days)).cast("long")
    per_row = df.select(S.SNAPSHOT, S.KEY, row_fingerprint(df.columns).alias(_FP),
                        F.coalesce(late, F.lit(0).cast("long")).alias("_late"))
    per_fp = per_row.groupBy(S.SNAPSHOT, S.KEY, _FP).agg(F.count(F.lit(1)).alias("_n"), F.sum("_late").alias("_late"))
    return per_fp.groupBy(S.SNAPSHOT, S.KEY).agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"), F.sum("_late").alias("late_rows"))


def partition_row_counts(tables: Mapping[str, DataFrame], late_after_days: int = 3) -> DataFrame:
    """Per table and snapshot: rows, distinct members, repeated rows and late rows."""
    out = None
    for name, df in tables.items():
        per_key = key_row_counts(df, late_after_days)
        part = per_key.groupBy(S.SNAPSHOT).agg(
            F.sum("rows").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("members"),
            (F.sum("rows") - F.sum("distinct_rows")).cast("bigint").alias("repeated_rows"),
            F.sum("late_rows").cast("bigint").alias("late_rows"))
        part = part.select(F.lit(name).alias("table_name"), F.col(S.SNAPSHOT).alias("snapshot_date"),
                           "rows", "members", "repeated_rows", "late_rows")
        out = part if out is None else out.unionByName(part)
    return out


def repeated_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Members with two or more different rows in a table on one snapshot."""
    out = None
    for name, df in tables.items():
        per_key = key_row_counts(df).where(F.col("distinct_rows") >= 2)
        part = per_key.select(F.lit(name).alias("table_name"), F.col(S.SNAPSHOT).alias("snapshot_date"), S.KEY,
                              F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
                              F.col("rows").cast("bigint").alias("rows"))
        out = part if out is None else out.unionByName(part)
    return out


def validate_features(matrix: DataFrame, windows_raw: Mapping[str, DataFrame], spec: S.FeatureSpec,
                      cap: int = S.DWELL_CAP) -> DataFrame:
    """Checks of a serving matrix and its raw window rows, one row per (check, column).

    ``null`` per matrix column (NULL or NaN), ``over_cap`` per dwell column,
    ``not_binary`` per one-hot flag, ``null_key``, ``order`` ('*': 1 when the
    columns differ from the spec's order) and ``repeated_key`` per window table
    (members with two or more different rows).  All counts come from one
    aggregate over the matrix plus one per window table.
    """
    spark = matrix.sparkSession
    types = {f.name: f.dataType for f in matrix.schema.fields}
    checks: list[tuple[str, str]] = []
    aggs = []

    def add(check: str, column: str, cond):
        aggs.append(F.count_if(cond).alias(f"c{len(checks)}"))
        checks.append((check, column))

    expected = spec.output_columns()
    for c in expected:
        if c not in types:
            continue
        col = F.col(c)
        miss = col.isNull()
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            miss = miss | F.isnan(col)
        add("null", c, miss)
    for w in spec.windows:
        s = S.suffix(w)
        for f in spec.features:
            name = f"{f.name}_{s}"
            if name not in types:
                continue
            if f.kind == "cap":
                add("over_cap", name, F.col(name) > F.lit(cap))
            if f.kind == "flag":
                add("not_binary", name, ~F.coalesce(F.col(name).isin(0, 1), F.lit(False)))
    add("null_key", S.KEY, F.col(S.KEY).isNull())
    row = matrix.agg(*aggs).first()
    rows = [(chk, col, int(row[f"c{i}"] or 0)) for i, (chk, col) in enumerate(checks)]
    rows.append(("order", "*", 0 if matrix.columns == expected else 1))
    result = spark.createDataFrame(rows, "check string, column_name string, violations bigint")
    for name, df in windows_raw.items():
        per_key = key_row_counts(df).where(F.col("distinct_rows") >= 2)
        n = per_key.select(S.KEY).distinct().agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
        result = result.unionByName(n.select(F.lit("repeated_key").alias("check"), F.lit(name).alias("column_name"),
                                             "violations"))
    return result


def diff_cells(first: DataFrame, second: DataFrame, key: str = S.KEY) -> DataFrame:
    """Every (key, column) where two builds differ or one lacks the key; NULL equals NULL.

    One full outer join on the key; each row's differing cells are filtered
    inside an array before it is exploded, so equal cells are never emitted.
    """
    cols = [c for c in first.columns if c != key]
    a = first.select(key, *[F.col(c).alias(f"a_{c}") for c in cols]).withColumn("_a", F.lit(True))
    b = second.select(key, *[F.col(c).alias(f"b_{c}") for c in cols]).withColumn("_b", F.lit(True))
    j = a.join(b, key, "full")
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"a_{c}").cast("string").alias("first_value"),
                 F.col(f"b_{c}").cast("string").alias("second_value"),
                 (F.col("_a").isNotNull() & F.col("_b").isNotNull()
                  & F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))).alias("same"))
        for c in cols])
    diffs = j.select(key, F.explode(F.filter(cells, lambda x: ~x["same"])).alias("d"))
    return diffs.select(key, "d.column_name", "d.first_value", "d.second_value")


def matrix_by_sql(profiles: Mapping[int, DataFrame], snapshot: str, spec: S.FeatureSpec) -> DataFrame:
    """The serving matrix rebuilt independently, as Spark SQL over temporary views.

    Each window is de-duplicated with ``DISTINCT``, members with two different
    rows in any window are excluded with ``GROUP BY ... HAVING``, and windows
    are attached to the key list with left joins.  Used to reconcile the
    DataFrame build.
    """
    spark = next(iter(profiles.values())).sparkSession
    tag = uuid.uuid4().hex[:8]
    views = {}
    for w, df in profiles.items():
        name = f"lookback_w{S.suffix(w)}_{tag}"
        df.createOrReplaceTempView(name)
        views[w] = name
    day = f"'{snapshot}'"
    ctes = []
    for w in spec.windows:
        ctes.append(f"d{w} AS (SELECT DISTINCT * FROM {views[w]} WHERE {S.SNAPSHOT} = {day})")
    amb = " UNION ".join(f"SELECT {S.KEY} FROM d{w} GROUP BY {S.KEY} HAVING COUNT(*) > 1" for w in spec.windows)
    ctes.append(f"ambiguous AS ({amb})")
    keys = " UNION ".join(f"SELECT {S.KEY} FROM d{w}" for w in spec.windows)
    ctes.append(f"members AS (SELECT {S.KEY} FROM ({keys}) k LEFT ANTI JOIN ambiguous USING ({S.KEY}))")
    for w in spec.windows:
        s = S.suffix(w)
        exprs = []
        for f in spec.features:
            src = f"d{w}.{f.source}"
            if f.kind == "flag":
                e = f"CASE WHEN trim({src}) = '{f.value}' THEN 1 ELSE 0 END"
            elif f.kind in ("fill", "cap"):
                e = f"CASE WHEN {src} IS NULL OR isnan({src}) THEN 0 ELSE {src} END"
                if f.kind == "cap":
                    e = f"CASE WHEN ({e}) > {spec.cap} THEN {spec.cap} ELSE ({e}) END"
            else:
                e = src
            exprs.append(f"{e} AS {f.name}_{s}")
        ctes.append(f"f{w} AS (SELECT {S.KEY}, {', '.join(exprs)} FROM d{w})")
    joins = " ".join(f"LEFT JOIN f{w} ON m.{S.KEY} = f{w}.{S.KEY}" for w in spec.windows)
    weekday = "weekday(dt) + 1" if spec.iso_weekday else "dayofweek(dt)"
    cal = (f"month(dt) AS snapshot_month, dayofmonth(dt) AS snapshot_day_of_month, {weekday} AS snapshot_day_of_week")
    feats = []
    src_types = S.PROFILE_TYPES
    for w in spec.windows:
        s = S.suffix(w)
        for f in spec.features:
            col = f"f{w}.{f.name}_{s}"
            if f.kind == "flag":
                feats.append(f"coalesce({col}, 0) AS {f.name}_{s}")
            else:
                t = src_types[f.source].simpleString()
                feats.append(f"CAST(CASE WHEN {col} IS NULL OR isnan({col}) THEN 0 ELSE {col} END AS {t}) AS {f.name}_{s}")
    sql = (f"WITH {', '.join(ctes)} SELECT m.{S.KEY}, {cal}, {', '.join(feats)} "
           f"FROM (SELECT {S.KEY}, to_date({day}, 'yyyyMMdd') AS dt FROM members) m {joins}")
    return spark.sql(sql).select(*spec.output_columns())


def matrix_column_list(spec: S.FeatureSpec) -> Sequence[str]:
    return spec.output_columns()
