"""Column statistics, histograms and correlations, as long-form DataFrames.

Many statistics of many columns share one aggregate (one scan, one small
shuffle of partial results) and are then unpivoted into one row per column.
NaN is treated like NULL: statistics skip both.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lookback import spec as S
from lookback.functions.sql import quote, select_sql
from lookback.functions.values import as_double_or_null
from lookback.operators.quantiles import exact_quantiles


def _types(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def _clean_sql(c: str, dtype: T.DataType) -> str:
    x = f"CAST({quote(c)} AS DOUBLE)"
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return f"CASE WHEN isnan({x}) THEN NULL ELSE {x} END"
    return x


def _clean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The listed columns as doubles with NaN turned into NULL (kept under their names)."""
    types = _types(df)
    return select_sql(df, [f"{_clean_sql(c, types[c])} AS {quote(c)}" for c in columns])


def _unpivot(row_df: DataFrame, columns: Sequence[str], stats: Sequence[str], types: dict[str, str],
             name_col: str = "column_name") -> DataFrame:
    """One-row frame with ``{stat}__{i}`` fields -> one row per column."""
    parts = []
    for i, c in enumerate(columns):
        fields = ", ".join(f"CAST(`{st}__{i}` AS {types[st]})" for st in stats)
        parts.append(f"'{c}', {fields}")
    expr = f"stack({len(columns)}, {', '.join(parts)}) as ({name_col}, {', '.join(stats)})"
    return select_sql(row_df, [expr])


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))


def column_range(df: DataFrame, column: str) -> DataFrame:
    return df.agg(F.min(column).alias("min"), F.max(column).alias("max"))


def column_mean(df: DataFrame, column: str) -> DataFrame:
    return df.agg(F.avg(as_double_or_null(column)).alias("mean"))


def column_stddev(df: DataFrame, column: str) -> DataFrame:
    return df.agg(F.stddev_samp(as_double_or_null(column)).alias("stddev"))


def summary_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """n, min, max, mean and sample deviation (NULL when n < 2) per column, one scan."""
    clean = _clean(df, columns)
    aggs = []
    for i, c in enumerate(columns):
        x = quote(c)
        aggs += [f"count({x}) AS n__{i}", f"min({x}) AS min__{i}", f"max({x}) AS max__{i}",
                 f"avg({x}) AS mean__{i}", f"CASE WHEN count({x}) >= 2 THEN stddev_samp({x}) END AS stddev__{i}"]
    types = {"n": "bigint", "min": "double", "max": "double", "mean": "double", "stddev": "double"}
    return _unpivot(select_sql(clean, aggs), columns, ["n", "min", "max", "mean", "stddev"], types)


def describe_columns(df: DataFrame, columns: Sequence[str], exact: bool = True,
                     accuracy: int = 10_000) -> DataFrame:
    """count, mean, std, min, q25, q50, q75, max per column.

    ``exact`` quartiles interpolate linearly between sorted values; otherwise
    ``percentile_approx`` with rank error at most 1 / ``accuracy`` of the count.
    """
    clean = _clean(df, columns)
    aggs = []
    for i, c in enumerate(columns):
        x = quote(c)
        aggs += [f"count({x}) AS count__{i}", f"avg({x}) AS mean__{i}",
                 f"CASE WHEN count({x}) >= 2 THEN stddev_samp({x}) END AS std__{i}",
                 f"min({x}) AS min__{i}", f"max({x}) AS max__{i}"]
        if not exact:
            aggs.append(f"percentile_approx({x}, array(0.25, 0.5, 0.75), {int(accuracy)}) AS q__{i}")
    row = select_sql(clean, aggs)
    found = exact_quantiles(clean, (0.25, 0.5, 0.75)) if exact else {}
    row = row.withColumns({f"{name}__{i}": F.lit(found[c][j]) if exact else F.col(f"q__{i}")[j]
                           for i, c in enumerate(columns) for j, name in enumerate(("q25", "q50", "q75"))})
    stats = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]
    types = {s_: ("bigint" if s_ == "count" else "double") for s_ in stats}
    return _unpivot(row, columns, stats, types)


def column_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact median per column (mean of the two middle values for an even count)."""
    found = exact_quantiles(_clean(df, columns), (0.5,))
    return df.sparkSession.createDataFrame([(c, found[c][0]) for c in columns], "column_name string, median double")


def approx_quantiles(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """``percentile_approx`` per column and p; rank error at most 1 / ``accuracy`` of n.

    A column without values has a NULL for each p.
    """
    clean = _clean(df, columns)
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    row = clean.agg(*[F.percentile_approx(F.col(c), probs, accuracy).alias(f"q__{i}")
                      for i, c in enumerate(columns)])
    parts = [f"'{c}', `q__{i}`" for i, c in enumerate(columns)]
    long = row.select(F.expr(f"stack({len(columns)}, {', '.join(parts)}) as (column_name, qs)"))
    p_arr = F.array(*[F.lit(float(p)) for p in probabilities])
    each = long.select("column_name", "qs", F.posexplode(p_arr).alias("i", "p"))
    return each.select("column_name", "p", F.get("qs", F.col("i")).cast("double").alias("value"))


def adaptive_histogram(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Variable-width histogram (``histogram_numeric``) as (centre, weight) rows.

    With at most ``bins`` distinct values the bins are exactly the values and
    their counts; the weights always sum to the number of present values.
    """
    clean = _clean(df, [column])
    h = clean.agg(F.histogram_numeric(F.col(column), F.lit(bins)).alias("h"))
    # Merging partial histograms can leave several bins with one centre.
    return (h.select(F.inline("h")).groupBy(F.col("x").cast("double").alias("centre"))
            .agg(F.sum(F.col("y").cast("double")).alias("weight")).orderBy("centre"))


def equal_width_histogram(df: DataFrame, columns: Sequence[str], bins: int = 20) -> DataFrame:
    """Counts in ``bins`` equal bins between each column's min and max; the last bin is closed.

    One aggregate finds the ranges, one more counts bins per column; every
    (column, bin) row is present, empty bins included.
    """
    spark = df.sparkSession
    clean = _clean(df, columns)
    rng = clean.agg(*[F.min(c).alias(f"lo__{i}") for i, c in enumerate(columns)],
                    *[F.max(c).alias(f"hi__{i}") for i, c in enumerate(columns)])
    parts = [f"'{c}', `lo__{i}`, `hi__{i}`" for i, c in enumerate(columns)]
    ranges = rng.select(F.expr(f"stack({len(columns)}, {', '.join(parts)}) as (column_name, lo, hi)"))
    stacked = clean.select(F.expr(
        f"stack({len(columns)}, " + ", ".join(f"'{c}', `{c}`" for c in columns) + ") as (column_name, v)"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    binned = stacked.where(F.col("v").isNotNull()).join(F.broadcast(ranges), "column_name").select(
        "column_name",
        F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
            F.least(F.floor((F.col("v") - F.col("lo")) / width).cast("int") + F.lit(1), F.lit(bins))).alias("bin"))
    counts = binned.groupBy("column_name", "bin").count()
    grid = ranges.select("column_name", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    w = (F.col("hi") - F.col("lo")) / F.lit(bins)
    out = grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - F.lit(1)) * w).alias("lower"),
        F.when(F.col("bin") == F.lit(bins), F.col("hi")).otherwise(F.col("lo") + F.col("bin") * w).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
    del spark
    return out


def pearson(a: Column, b: Column) -> Column:
    """Pearson r over rows where both are non-NULL; NULL for n < 2 or zero variance.

    Built from ``regr_*`` co-moments, which are updated incrementally and never
    divide by zero under ANSI mode (``try_divide`` gives NULL).
    """
    return F.try_divide(F.regr_sxy(b, a), F.sqrt(F.regr_sxx(b, a) * F.regr_syy(b, a)))


def pair_correlation(df: DataFrame, a: str, b: str) -> DataFrame:
    clean = _clean(df, [a, b])
    return clean.agg(F.regr_count(F.col(b), F.col(a)).alias("n"), pearson(F.col(a), F.col(b)).alias("r"))


def _moment_rows(columns: Sequence[str], groups: Sequence[str]):
    """Pairwise moment sums of masked columns (numpy), one row per batch, group and pair."""
    p = len(columns)

    def fn(batches):
        for pdf in batches:
            if not pdf.empty:
                yield from moments(pdf)

    def moments(pdf):
        keys = [pdf[g] for g in groups] if groups else None
        grouped = pdf.groupby(keys, dropna=False, sort=False) if groups else [((), pdf)]
        for gkey, part in grouped:
            x = part[list(columns)].to_numpy(dtype=np.float64, na_value=np.nan)
            m = ~np.isnan(x)
            xz = np.where(m, x, 0.0)
            mf = m.astype(np.float64)
            n = mf.T @ mf
            sa = xz.T @ mf            # sa[i, j] = sum of x_i over rows where i and j are present
            saa = (xz * xz).T @ mf
            sab = xz.T @ xz
            big = np.where(m, x, np.inf)
            small = np.where(m, x, -np.inf)
            lo = np.full((p, p), np.inf)
            hi = np.full((p, p), -np.inf)
            for j in range(p):
                rows = m[:, j]
                if rows.any():
                    lo[:, j] = big[rows].min(axis=0)
                    hi[:, j] = small[rows].max(axis=0)
            ii, jj = np.triu_indices(p, k=1)
            out = {
                "i": ii.astype(np.int32), "j": jj.astype(np.int32), "n": n[ii, jj].astype(np.int64),
                "sa": sa[ii, jj], "sb": sa[jj, ii], "saa": saa[ii, jj], "sbb": saa[jj, ii], "sab": sab[ii, jj],
                "alo": lo[ii, jj], "ahi": hi[ii, jj], "blo": lo[jj, ii], "bhi": hi[jj, ii],
            }
            res = pd.DataFrame(out)
            if groups:
                gk = gkey if isinstance(gkey, tuple) else (gkey,)
                for g, v in zip(groups, gk):
                    res[g] = v
            yield res

    return fn


def correlation_matrix(df: DataFrame, columns: Sequence[str], groups: Sequence[str] = (),
                       centre: bool = True, group_values: Sequence[tuple] = ()) -> DataFrame:
    """Pearson r for every column pair (col_a before col_b), each over rows where both are present.

    Wide inputs would need one aggregate per pair; instead every task sums
    masked moment matrices of its rows with numpy (Arrow batches in, a few
    rows per pair out) and Spark adds the partial sums per pair.  Columns are
    first shifted by their group's means so the sums do not cancel.  ``groups`` gives
    one matrix per group value (for example per segment); those in
    ``group_values`` are present even without rows, as is every pair when
    there are no groups.

    Output: [groups...], col_a, col_b, n, r; r is NULL when n < 2 or a side is
    constant on the pair's rows.
    """
    groups = list(groups)
    cols = list(columns)
    types = _types(df)
    clean = df.select(*[F.col(g) for g in groups], *[as_double_or_null(c, types[c]).alias(c) for c in cols])
    if centre:
        means = clean.groupBy(*[F.col(g).alias(f"g__{g}") for g in groups]).agg(*[F.avg(c).alias(f"m__{c}") for c in cols])
        if groups:
            clean = clean.join(means, [F.col(g).eqNullSafe(F.col(f"g__{g}")) for g in groups])
            clean = clean.select(*groups, *[(F.col(c) - F.col(f"m__{c}")).alias(c) for c in cols])
        else:
            mean = means.first()
            clean = clean.select(*[(F.col(c) - F.lit(mean[f"m__{c}"] or 0.0)).alias(c) for c in cols])
    group_fields = [f for f in clean.schema.fields if f.name in groups]
    out_schema = T.StructType(
        [T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()), T.StructField("n", T.LongType())]
        + [T.StructField(s, T.DoubleType()) for s in ("sa", "sb", "saa", "sbb", "sab", "alo", "ahi", "blo", "bhi")]
        + group_fields)
    parts = clean.mapInPandas(_moment_rows(cols, groups), out_schema)
    summed = parts.groupBy(*groups, "i", "j").agg(
        F.sum("n").alias("n"), *[F.sum(s).alias(s) for s in ("sa", "sb", "saa", "sbb", "sab")],
        F.min("alo").alias("alo"), F.max("ahi").alias("ahi"), F.min("blo").alias("blo"), F.max("bhi").alias("bhi"))
    if group_values or not groups:
        every = [(*g, i, j) for g in (group_values or [()]) for i in range(len(cols)) for j in range(i + 1, len(cols))]
        grid = df.sparkSession.createDataFrame(every, T.StructType(group_fields).add("i", "integer").add("j", "integer"))
        summed = grid.join(summed, [*groups, "i", "j"], "left").fillna(0, ["n"])
    n = F.col("n").cast("double")
    sxx = F.col("saa") - F.try_divide(F.col("sa") * F.col("sa"), n)
    syy = F.col("sbb") - F.try_divide(F.col("sb") * F.col("sb"), n)
    sxy = F.col("sab") - F.try_divide(F.col("sa") * F.col("sb"), n)
    constant = (F.col("alo") == F.col("ahi")) | (F.col("blo") == F.col("bhi"))
    r = F.when((F.col("n") >= 2) & ~constant & (sxx > 0) & (syy > 0),
               F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(sxy, F.sqrt(sxx) * F.sqrt(syy)))))
    names = F.array(*[F.lit(c) for c in cols])
    return summed.select(*groups, F.element_at(names, F.col("i") + 1).alias("col_a"),
                         F.element_at(names, F.col("j") + 1).alias("col_b"),
                         F.col("n").cast("bigint").alias("n"), r.alias("r"))


def redundant_pairs(corr: DataFrame, columns: Sequence[str], threshold: float = 0.99) -> DataFrame:
    """Pairs with |r| >= threshold, and which col_b to drop.

    Visiting columns in order, a column is dropped when a pair links it (as
    col_b) to a col_a that is itself kept; every such pair is marked.  The candidate list is sized by the
    number of column pairs, not rows, so the greedy pass runs on the driver.
    """
    spark = corr.sparkSession
    pairs = corr.where(F.abs(F.col("r")) >= F.lit(threshold)).select("col_a", "col_b", "r").collect()
    order = {c: i for i, c in enumerate(columns)}
    dropped: set[str] = set()
    cause: dict[str, set[str]] = {}
    for c in columns:
        links = sorted((p for p in pairs if p["col_b"] == c), key=lambda p: order.get(p["col_a"], 1 << 30))
        cause[c] = {p["col_a"] for p in links if p["col_a"] not in dropped}
        if cause[c]:
            dropped.add(c)
    rows = [(p["col_a"], p["col_b"], float(p["r"]), p["col_a"] in cause.get(p["col_b"], ())) for p in pairs]
    return spark.createDataFrame(rows, "col_a string, col_b string, r double, drop_b boolean")


def distinct_values(df: DataFrame, columns: Sequence[str], table: str | None = None) -> DataFrame:
    """Every distinct stored value (NULL included) per column, with its row count."""
    stacked = df.select(F.expr(
        f"stack({len(columns)}, " + ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in columns) + ") as (column_name, value)"))
    out = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    if table is not None:
        out = out.select(F.lit(table).alias("table_name"), "*")
    return out


def class_distribution(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    return df.groupBy(*by, label).agg(F.count(F.lit(1)).alias("rows"))


def member_means(df: DataFrame, metrics: Sequence[str], key: str = S.KEY, dedupe: bool = True) -> DataFrame:
    """Per member: distinct snapshots and the mean of each metric's present values."""
    if dedupe:
        from lookback.operators.features import distinct_projection
        src = distinct_projection(df, [key, S.SNAPSHOT, *metrics])
    else:
        src = df
    types = _types(src)
    return src.groupBy(key).agg(
        F.countDistinct(S.SNAPSHOT).alias("snapshots"),
        *[F.avg(as_double_or_null(m, types[m])).alias(f"mean_{m}") for m in metrics])


def window_drift(a: DataFrame, b: DataFrame, metrics: Sequence[str], key: str = S.KEY) -> DataFrame:
    """Spread of per-member |mean_a - mean_b| for members in both.

    A mean missing on one side counts as 0; missing on both sides stays NULL.
    """
    ma = member_means(a, metrics, key).select(key, *[F.col(f"mean_{m}").alias(f"a_{m}") for m in metrics])
    mb = member_means(b, metrics, key).select(key, *[F.col(f"mean_{m}").alias(f"b_{m}") for m in metrics])
    both = ma.join(mb, key, "inner")
    diffs = []
    for m in metrics:
        x, y = F.col(f"a_{m}"), F.col(f"b_{m}")
        d = F.when(x.isNull() & y.isNull(), F.lit(None).cast("double")).otherwise(
            F.abs(F.coalesce(x, F.lit(0.0)) - F.coalesce(y, F.lit(0.0))))
        diffs.append(d.alias(m))
    d = both.select(*diffs)
    aggs = []
    for i, m in enumerate(metrics):
        aggs += [F.count(F.lit(1)).alias(f"members__{i}"), F.count(m).alias(f"n__{i}"),
                 F.when(F.count(m) >= 2, F.stddev_samp(m)).alias(f"std__{i}"), F.max(m).alias(f"max_diff__{i}")]
    types = {"members": "bigint", "n": "bigint", "std": "double", "max_diff": "double"}
    return _unpivot(d.agg(*aggs), list(metrics), ["members", "n", "std", "max_diff"], types, name_col="metric")
