"""Jobs that watch the profiles, the score and the stages over time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookback import spec as S
from lookback.operators.features import build_matrix
from lookback.operators.journeys import one_score, stays
from lookback.operators.ranks import distribution_distances, ranked
from lookback.operators.rolling import TIES, member_days, rollup_differences, shifted, snapshot_dates, window_profile
from lookback.operators.rules import stage_by_threshold
from lookback.session import run_folder
from lookback.sources import read_profile, read_profiles, read_scores

ROLLUP_METRICS = ("total_ldp_page_views", "total_searches", "total_leads_submitted")
WINDOW_SUMS = (
    "total_ldp_page_views", "total_ldp_dwell_time_seconds", "total_listings_viewed", "total_searches", "total_srp_dwell_time_seconds",
    "total_lead_dwell_time_seconds", "total_saved_listings", "total_shared_listings", "total_saved_searches", "total_shared_searches",
    "total_leads_submitted", "submitted_leads_for_rent", "submitted_leads_for_sale", "submitted_leads_not_for_sale",
)
WINDOW_LOWEST = ("minimum_ldp_dwell_time_seconds", "first_ldp_visit_date")
WINDOW_HIGHEST = ("maximum_ldp_dwell_time_seconds", "most_recent_ldp_visit_date")
WINDOW_COLUMNS = (
    "snapshot_date", S.KEY, "active_days", "ldp_dominant_segment", *WINDOW_SUMS, "minimum_ldp_dwell_time_seconds",
    "maximum_ldp_dwell_time_seconds", "first_ldp_visit_date", "most_recent_ldp_visit_date",
)


def feature_drift(spark: SparkSession, data_dir: str, baseline: str = "20260201") -> DataFrame:
    """How far each serving feature's distribution has moved from the baseline snapshot, for every later one."""
    later = {w: df.where(F.col(S.SNAPSHOT) >= baseline) for w, df in read_profiles(spark, data_dir).items()}
    matrix = build_matrix(later, replace(S.SERVING_SPEC, window_keys=True))
    return distribution_distances(matrix.withColumnRenamed(S.SNAPSHOT, "snapshot_date"), "snapshot_date", baseline,
                                  S.SERVING_SPEC.all_feature_names())


def stage_journeys(spark: SparkSession, data_dir: str, thresholds: Sequence[float] = (0.2, 0.4, 0.6)) -> DataFrame:
    """Each member's stays in the score-based stages: when, how many dates, and what came next."""
    return stays(one_score(read_scores(spark, data_dir)), stage_by_threshold(F.col(S.SCORE), thresholds))


def score_lead_lift(spark: SparkSession, data_dir: str, days: int = 7, groups: int = 10) -> DataFrame:
    """Per snapshot and score decile, how many members submit a lead in the following days, against all members.

    Scores and the leads of ``days`` later meet in one aggregation per member; ranks are exact over each whole date.
    """
    profiles, scores = read_profile(spark, data_dir, days), read_scores(spark, data_dir)
    leads = member_days(profiles, ["total_leads_submitted"]).withColumn(S.SNAPSHOT, shifted(S.SNAPSHOT, -days))
    dates = [r[0] for r in spark.createDataFrame([(d,) for d in snapshot_dates(profiles)], f"{S.SNAPSHOT} string")
             .select(shifted(S.SNAPSHOT, -days)).collect()]
    sides = one_score(scores.where(F.col(S.SNAPSHOT).isin(dates))).unionByName(leads, allowMissingColumns=True)
    members = (sides.groupBy(S.SNAPSHOT, S.KEY)
               .agg(F.max(S.SCORE).alias(S.SCORE), F.max("total_leads_submitted").alias("leads"), F.bool_or(TIES).alias(TIES))
               .where(F.col(S.SCORE).isNotNull() & ~F.coalesce(TIES, F.lit(False))))
    rows = ranked(members.select(S.SNAPSHOT, S.KEY, S.SCORE, F.coalesce(F.col("leads") > 0, F.lit(False)).alias("converted")),
                  S.SNAPSHOT, [F.desc(S.SCORE), F.asc(S.KEY)])
    decile = (F.floor(F.lit(groups) * (F.col("rank") - 1) / F.col("size")) + 1).cast("int")
    found = rows.groupBy(S.SNAPSHOT, decile.alias("decile")).agg(
        F.count("*").alias("members"), F.avg(S.SCORE).alias("mean_score"), F.count_if("converted").alias("converted"), F.first("size").alias("size"))
    found = found.join(found.groupBy(S.SNAPSHOT).agg(F.sum("converted").alias("all_converted")), S.SNAPSHOT)
    rate = F.col("converted") / F.col("members")
    return found.select(F.col(S.SNAPSHOT).alias("snapshot_date"), "decile", "members", "mean_score", "converted", rate.alias("rate"),
                        F.try_divide(rate, F.col("all_converted") / F.col("size")).alias("lift"))


def window_rollup_check(spark: SparkSession, data_dir: str, days: int = 7, metrics: Sequence[str] = ROLLUP_METRICS) -> DataFrame:
    """Where the 7-day table's totals are not those of the daily profiles, or it lacks the member."""
    return rollup_differences(read_profile(spark, data_dir, 1), read_profile(spark, data_dir, days), days, metrics)


def new_window_profile(spark: SparkSession, data_dir: str, days: int = 14) -> DataFrame:
    """The profiles of a window length that upstream doesn't supply, stored by snapshot date."""
    profile = window_profile(read_profile(spark, data_dir, 1), days, WINDOW_SUMS, WINDOW_LOWEST, WINDOW_HIGHEST).select(*WINDOW_COLUMNS)
    folder = run_folder(spark, f"tables/profile_t{S.suffix(days)}")
    profile.hint("rebalance", "snapshot_date").write.partitionBy("snapshot_date").parquet(folder)
    return spark.read.schema(profile.schema).parquet(folder).select(*WINDOW_COLUMNS)
