"""Profiling jobs over the raw window tables: counts, statistics, samples and catalog registration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookback import spec as S
from lookback.functions.random import uniform
from lookback.functions.sql import select_sql
from lookback.functions.values import as_double_or_null
from lookback.operators.features import align_windows, clean_window, distinct_projection
from lookback.operators.filters import date_range_filter, require_non_null as drop_rows_with_nulls
from lookback.operators.quality import partition_row_counts as row_counts_by_partition, repeated_keys
from lookback.operators.sampling import exact_sample, key_hash_sample
from lookback.operators.setops import common_members
from lookback.operators.stats import (
    adaptive_histogram as variable_width_histogram, approx_quantiles, correlation_matrix,
    describe_columns, distinct_values, member_means as per_member_means, pearson, summary_stats, window_drift as drift,
)
from lookback.session import run_folder
from lookback.sources import read_profile, read_profiles, read_scores
from lookback.sources.catalog import register_partitioned_tables
from lookback.sources.export import sample_sink

SEGMENT_DATE = "20260221"
MEAN_METRICS: tuple[str, ...] = (
    "total_ldp_page_views", "total_searches", "total_saved_listings", "total_leads_submitted",
    "average_ldp_dwell_time_seconds",
)


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {S.profile_table(w): df for w, df in read_profiles(spark, data_dir).items()}


def feature_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, min, max, mean and sample deviation of every numeric column, per window table."""
    out = None
    for name, df in _tables(spark, data_dir).items():
        part = summary_stats(df, S.NUMERIC_PROFILE_COLUMNS).select(F.lit(name).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def approx_feature_quantiles(spark: SparkSession, data_dir: str,
                             columns: Sequence[str] = ("average_ldp_dwell_time_seconds", "total_ldp_page_views",
                                                       "total_searches", "average_ldp_listing_current_price"),
                             probabilities: Sequence[float] = (0.01, 0.25, 0.5, 0.75, 0.99)) -> DataFrame:
    """Approximate percentiles of chosen 90-day columns (rank error within 1/10000 of n)."""
    return approx_quantiles(read_profile(spark, data_dir, 90), list(columns), probabilities)


def approx_describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """describe() of every numeric 90-day column, with approximate quartiles."""
    return describe_columns(read_profile(spark, data_dir, 90), S.NUMERIC_PROFILE_COLUMNS, exact=False)


def adaptive_histogram(spark: SparkSession, data_dir: str, column: str = "average_ldp_dwell_time_seconds",
                       bins: int = 20) -> DataFrame:
    """At most ``bins`` variable-width bins of a skewed 90-day column, as (centre, weight)."""
    return variable_width_histogram(read_profile(spark, data_dir, 90), column, bins)


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored value of every category column per window table, with its row count."""
    out = None
    for name, df in _tables(spark, data_dir).items():
        part = distinct_values(df, S.CATEGORY_PROFILE_COLUMNS, table=name)
        out = part if out is None else out.unionByName(part)
    return out.select("table_name", "column_name", "value", F.col("rows").cast("bigint"))


def partition_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct members, repeated rows and late rows per table and snapshot."""
    return row_counts_by_partition(_tables(spark, data_dir))


def repeated_profile_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members with two or more different rows in a window on one snapshot."""
    return repeated_keys(_tables(spark, data_dir))


def member_means(spark: SparkSession, data_dir: str, window_days: int = 30) -> DataFrame:
    """Per member: snapshots seen and the mean of key metrics over all snapshots, ordered by member."""
    return per_member_means(read_profile(spark, data_dir, window_days), MEAN_METRICS).select(
        S.KEY, F.col("snapshots").cast("bigint"), *[f"mean_{m}" for m in MEAN_METRICS]).orderBy(S.KEY)


def window_drift(spark: SparkSession, data_dir: str, window_a: int = 7, window_b: int = 30) -> DataFrame:
    """Spread and maximum of per-member absolute differences of mean behaviour between two windows."""
    return drift(read_profile(spark, data_dir, window_a), read_profile(spark, data_dir, window_b), MEAN_METRICS)


def common_window_members(spark: SparkSession, data_dir: str, window_a: int = 7, window_b: int = 30) -> DataFrame:
    """Distinct members present in both window tables (any snapshot)."""
    return common_members(read_profile(spark, data_dir, window_a), read_profile(spark, data_dir, window_b))


def cross_window_correlation(spark: SparkSession, data_dir: str,
                             pairs: Sequence[tuple[int, int]] = ((90, 30), (30, 7), (7, 1))) -> DataFrame:
    """Per neighbouring window pair and behaviour column: r of the same member and snapshot's values.

    The windows are aligned once and every pair of columns becomes a row of one aggregation, so each table is read
    once.  Members with different rows in a window on a date are left out of that window's pairs.
    """
    cleaned = {w: clean_window(read_profile(spark, data_dir, w), w, S.BEHAVIOUR_SPEC) for w in sorted({w for p in pairs for w in p})}
    aligned = align_windows(cleaned, S.BEHAVIOUR_SPEC, keep_ambiguous=True)
    value = lambda c, w: f"CAST(CASE WHEN _present_{w} = 1 THEN {c}_{S.suffix(w)} END AS DOUBLE)"
    sides = ", ".join(f"{a}, {b}, '{c}', {value(c, a)}, {value(c, b)}" for a, b in pairs for c in S.BEHAVIOUR_COLUMNS)
    count = len(pairs) * len(S.BEHAVIOUR_COLUMNS)
    rows = select_sql(aligned, [f"stack({count}, {sides}) AS (window_a, window_b, column_name, x, y)"])
    x, y = as_double_or_null("x"), as_double_or_null("y")
    return rows.groupBy("window_a", "window_b", "column_name").agg(F.regr_count(y, x).alias("n"), pearson(x, y).alias("r"))


def segment_correlation(spark: SparkSession, data_dir: str, snapshot: str = SEGMENT_DATE) -> DataFrame:
    """Pearson matrices of behaviour columns within each dominant segment, per window."""
    cols = list(S.BEHAVIOUR_COLUMNS)
    out = None
    for w in S.WINDOWS:
        df = read_profile(spark, data_dir, w).where(F.col(S.SNAPSHOT) == F.lit(snapshot))
        df = df.where(F.col("ldp_dominant_segment").isin(list(S.SEGMENTS)))
        df = distinct_projection(df, ["ldp_dominant_segment", *cols]).withColumnRenamed(
            "ldp_dominant_segment", "segment")
        part = correlation_matrix(df, cols, groups=["segment"], group_values=[(s,) for s in S.SEGMENTS]).select(F.lit(w).alias("window_days"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def register_profile_partitions(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Registers the window tables as date-partitioned tables and lists the partitions found."""
    return register_partitioned_tables(spark, read_profiles(spark, data_dir), database)


def profile_date_range(spark: SparkSession, data_dir: str, start: str = "2026-02-10", end: str = "2026-02-14",
                       column: str = "most_recent_srp_visit_date") -> DataFrame:
    """30-day profile rows whose latest search-page visit falls on a day in [start, end]."""
    return date_range_filter(read_profile(spark, data_dir, 30), column, start, end)


def require_non_null(spark: SparkSession, data_dir: str,
                     columns: Sequence[str] = ("total_ldp_page_views", "total_searches",
                                               "total_leads_submitted")) -> DataFrame:
    """7-day profile rows without a NULL in any listed column."""
    return drop_rows_with_nulls(read_profile(spark, data_dir, 7), columns)


def member_hash_sample(spark: SparkSession, data_dir: str, every: int = 20) -> DataFrame:
    """About one member in ``every`` of the 90-day table, chosen by a hash of the member id."""
    return key_hash_sample(read_profile(spark, data_dir, 90), every)


def exact_row_sample(spark: SparkSession, data_dir: str, fraction: float = 0.0005, seed: int = 1) -> DataFrame:
    """Exactly round(fraction * n) score rows, a seeded sample without replacement."""
    scores = read_scores(spark, data_dir)
    key = F.concat_ws(":", F.col(S.KEY), F.col(S.SNAPSHOT))
    order = [uniform(seed, key), F.col(S.SCORE).asc_nulls_first()]
    return exact_sample(scores, fraction, order)


def window_sample(spark: SparkSession, data_dir: str, snapshot: str = SEGMENT_DATE,
                  fraction: float = 0.001, seed: int | None = None) -> DataFrame:
    """Bernoulli sample of each window's snapshot rows, stored for later validation."""
    frames = {w: df.where(F.col(S.SNAPSHOT) == F.lit(snapshot)) for w, df in read_profiles(spark, data_dir).items()}
    return sample_sink(frames, fraction, run_folder(spark, f"samples/{snapshot}"), seed)


def table_preview(spark: SparkSession, data_dir: str, n: int = 10, store: bool = False) -> DataFrame:
    """Any n rows of the 90-day table for a quick look; ordered by key for a repeatable pick."""
    head = read_profile(spark, data_dir, 90).orderBy(S.KEY, S.SNAPSHOT).limit(n)
    if store:
        folder = run_folder(spark, "previews/profile_t090")
        head.write.parquet(folder)
        return spark.read.parquet(folder)
    return head
