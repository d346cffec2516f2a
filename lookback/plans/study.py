"""Study jobs over the for-sale 1-day profiles joined to the propensity score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookback import spec as S
from lookback.functions.random import uniform
from lookback.functions.values import present
from lookback.operators.features import fill_all, training_matrix
from lookback.operators.filters import any_window_filter, completeness_filter, max_scale
from lookback.operators.impute import impute_statistic
from lookback.operators.joins import attach_score
from lookback.operators.moments import complete_correlations
from lookback.operators.rules import stage_by_majority, stage_by_threshold
from lookback.operators.stats import correlation_matrix, describe_columns, pair_correlation, redundant_pairs
from lookback.session import run_folder
from lookback.sources import read_profile, read_profiles, read_scores
from lookback.sources.export import write_parquet

STUDY_DATE = "20260215"
STUDY_FEATURES: tuple[str, ...] = tuple(S.STUDY_COLUMNS[1:]) + (S.SCORE,)


def study_rows(spark: SparkSession, data_dir: str, snapshot: str = STUDY_DATE,
               columns: Sequence[str] = S.STUDY_COLUMNS) -> DataFrame:
    """For-sale 1-day profile rows of ``snapshot`` joined to their score (every matching pair)."""
    profile = read_profile(spark, data_dir, 1).where(
        (F.col(S.SNAPSHOT) == F.lit(snapshot)) & (F.col("ldp_dominant_segment") == F.lit("for sale")))
    scores = read_scores(spark, data_dir).where(F.col(S.SNAPSHOT) == F.lit(snapshot))
    joined = attach_score(profile.select(S.SNAPSHOT, *columns), scores)
    return joined.select(*columns, S.SCORE)


def study_data(spark: SparkSession, data_dir: str, snapshot: str = STUDY_DATE) -> DataFrame:
    """The study input as a lazy plan (listed profile columns and the score)."""
    return study_rows(spark, data_dir, snapshot)


def column_screen(df: DataFrame, columns: Sequence[str], listed: Sequence[str]) -> DataFrame:
    """Per column: present values, distinct present values and a drop decision.

    One unpivot and a two-level aggregation count distinct values of every
    column at once (partial aggregation on the map side), rather than one
    distinct count per column.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    pairs = ", ".join(f"'{c}', CASE WHEN {_present_sql(c, types[c])} THEN CAST(`{c}` AS DOUBLE) END"
                      for c in columns)
    long = df.select(F.expr(f"stack({len(columns)}, {pairs}) as (column_name, v)"))
    per_value = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("k"))
    per_col = per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("v").isNotNull(), F.col("k")).otherwise(F.lit(0))).cast("bigint").alias("present"),
        F.count("v").cast("bigint").alias("distinct_present"))
    every = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    per_col = every.join(per_col, "column_name", "left").fillna(0)
    decision = (F.when(F.col("present") == 0, F.lit("empty"))
                .when(F.col("distinct_present") == 1, F.lit("constant"))
                .when(F.col("column_name").isin(list(listed)), F.lit("listed"))
                .otherwise(F.lit("keep")))
    return per_col.select("column_name", "present", "distinct_present", decision.alias("decision"))


def _present_sql(c: str, dtype) -> str:
    from pyspark.sql import types as T
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return f"`{c}` IS NOT NULL AND NOT isnan(`{c}`)"
    return f"`{c}` IS NOT NULL"


def study_column_screen(spark: SparkSession, data_dir: str, snapshot: str = STUDY_DATE) -> DataFrame:
    """Which study columns to drop: empty, constant, or one of the nine hand-picked redundant ones."""
    wide = study_rows(spark, data_dir, snapshot, tuple(S.STUDY_COLUMNS) + S.STUDY_REDUNDANT_COLUMNS)
    columns = list(STUDY_FEATURES) + list(S.STUDY_REDUNDANT_COLUMNS)
    return column_screen(wide, columns, S.STUDY_REDUNDANT_COLUMNS)


def study_dataset(spark: SparkSession, data_dir: str, snapshot: str = STUDY_DATE) -> DataFrame:
    """The study input; also stores it without the columns the screen marks empty or constant."""
    rows = study_data(spark, data_dir, snapshot)
    screen = column_screen(rows, list(STUDY_FEATURES), S.STUDY_REDUNDANT_COLUMNS)
    drop = [r["column_name"] for r in screen.where(F.col("decision").isin("empty", "constant")).collect()]
    folder = run_folder(spark, f"tables/study/{snapshot}")
    write_parquet(rows.drop(*drop), folder)
    return rows


def describe_features(spark: SparkSession, data_dir: str, snapshot: str = STUDY_DATE) -> DataFrame:
    """count, mean, std, min, interpolated quartiles and max of every study column."""
    return describe_columns(study_data(spark, data_dir, snapshot), list(STUDY_FEATURES), exact=True)


def feature_correlation_matrix(spark: SparkSession, data_dir: str, snapshot: str = STUDY_DATE) -> DataFrame:
    """Pearson r of every pair of study columns over the rows where both are present."""
    return correlation_matrix(study_data(spark, data_dir, snapshot), list(STUDY_FEATURES))


def redundant_features(spark: SparkSession, data_dir: str, snapshot: str = STUDY_DATE,
                       threshold: float = 0.99) -> DataFrame:
    """Highly correlated study pairs and which column to drop."""
    corr = feature_correlation_matrix(spark, data_dir, snapshot)
    return redundant_pairs(corr, list(STUDY_FEATURES), threshold)


def score_lead_correlation(spark: SparkSession, data_dir: str, snapshot: str = STUDY_DATE) -> DataFrame:
    """Pearson r of leads submitted and the propensity score among study rows."""
    out = pair_correlation(study_data(spark, data_dir, snapshot), "total_leads_submitted", S.SCORE)
    return out.select(F.col("n").cast("bigint"), F.col("r").cast("double"))


def impute_median(spark: SparkSession, data_dir: str, snapshot: str = STUDY_DATE) -> DataFrame:
    """Each study column's NULL and NaN replaced by its median, types kept."""
    rows = study_data(spark, data_dir, snapshot)
    return impute_statistic(rows, list(STUDY_FEATURES), "median")


def score_threshold_stages(spark: SparkSession, data_dir: str, snapshot: str = STUDY_DATE,
                           thresholds: Sequence[float] = (0.2, 0.4, 0.6)) -> DataFrame:
    """Stage 0-3 by how many thresholds the score reaches."""
    rows = study_data(spark, data_dir, snapshot)
    return rows.select(S.KEY, S.SCORE, stage_by_threshold(F.col(S.SCORE), thresholds).alias("stage"))


def _scaled_votes(rows: DataFrame, cuts: Sequence[float]) -> DataFrame:
    scaled = max_scale(max_scale(rows, "total_saved_listings", "_s"), "total_leads_submitted", "_l")
    return scaled.withColumns({
        "saved_vote": stage_by_threshold(F.col("_s"), cuts),
        "lead_vote": stage_by_threshold(F.col("_l"), cuts),
        "score_vote": stage_by_threshold(F.col(S.SCORE), cuts),
    })


def majority_vote_stages(spark: SparkSession, data_dir: str, snapshot: str = STUDY_DATE,
                         cuts: Sequence[float] = (0.2, 0.6), seed: int = 3,
                         weights: Sequence[float] = (0.33, 0.33, 0.34)) -> DataFrame:
    """Three-signal stage: majority of saved-listing, lead and score votes, else a seeded draw."""
    v = _scaled_votes(study_data(spark, data_dir, snapshot), cuts)
    votes = [F.col("saved_vote"), F.col("lead_vote"), F.col("score_vote")]
    stage = stage_by_majority(votes, uniform(seed, S.KEY), weights)
    return v.select(S.KEY, "saved_vote", "lead_vote", "score_vote", stage.alias("stage"))


def two_vote_stages(spark: SparkSession, data_dir: str, snapshot: str = STUDY_DATE,
                    cuts: Sequence[float] = (0.2, 0.6), seed: int = 4,
                    weights: Sequence[float] = (0.3, 0.7)) -> DataFrame:
    """Two-signal stage from saved listings and leads; disagreements go to a seeded 30/70 draw."""
    v = _scaled_votes(study_data(spark, data_dir, snapshot), cuts)
    votes = [F.col("saved_vote"), F.col("lead_vote")]
    stage = stage_by_majority(votes, uniform(seed, S.KEY), weights)
    return v.select(S.KEY, "saved_vote", "lead_vote", stage.alias("stage"))


def rule_grid(values: Sequence[float] = (0.2, 0.4, 0.6, 0.8), size: int = 2) -> list[tuple[float, ...]]:
    """Increasing threshold tuples from ``values``."""
    from itertools import combinations
    return list(combinations(values, size))


def rule_grid_class_counts(spark: SparkSession, data_dir: str, snapshot: str = STUDY_DATE,
                           values: Sequence[float] = (0.2, 0.4, 0.6, 0.8)) -> DataFrame:
    """Rows per stage for every (t1, t2) rule of the score grid, in one aggregate."""
    rows = study_data(spark, data_dir, snapshot).where(present(S.SCORE))
    rules = rule_grid(values, 2)
    aggs = []
    for i, (t1, t2) in enumerate(rules):
        st = stage_by_threshold(F.col(S.SCORE), (t1, t2))
        for k in range(3):
            aggs.append(F.count_if(st == F.lit(k)).alias(f"c{i}_{k}"))
    row = rows.agg(*aggs)
    parts = ", ".join(f"CAST({t1} AS DOUBLE), CAST({t2} AS DOUBLE), {k}, `c{i}_{k}`"
                      for i, (t1, t2) in enumerate(rules) for k in range(3))
    long = row.select(F.expr(f"stack({len(rules) * 3}, {parts}) as (t1, t2, stage, rows)"))
    counts = long.select("t1", "t2", F.col("stage").cast("int"), F.col("rows").cast("bigint"))
    full = counts.groupBy("t1", "t2").agg(F.min("rows").alias("_min"))
    return counts.join(full, ["t1", "t2"]).select("t1", "t2", "stage", "rows",
                                                   (F.col("_min") > 0).alias("all_classes"))


def complete_history(spark: SparkSession, data_dir: str, min_present: int = 220) -> DataFrame:
    """Training rows of for-sale members with at least ``min_present`` values, so a row in every window, NULL as 0."""
    copies = [f"{name}_{S.suffix(w)}" for name in (S.KEY, S.SNAPSHOT) for w in S.WINDOWS]
    matrix = training_matrix(read_profiles(spark, data_dir)).drop(*copies)
    return fill_all(any_window_filter(completeness_filter(matrix, min_present), "ldp_dominant_segment_for_sale"))


def complete_history_study(spark: SparkSession, data_dir: str, min_present: int = 220) -> DataFrame:
    """Correlations of all pairs of window features over members with complete history.

    Stores the rows that are studied, and a description of each feature, under the workspace.
    """
    folder, features = run_folder(spark, "studies/complete_history"), S.TRAINING_SPEC.all_feature_names()
    complete_history(spark, data_dir, min_present).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    describe_columns(rows, features, exact=False).write.parquet(f"{folder}/features")
    return complete_correlations(rows, features)
