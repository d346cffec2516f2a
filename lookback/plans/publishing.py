"""Jobs that evaluate, publish and stream daily stage predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookback import spec as S
from lookback.operators.metrics import class_metrics as metrics_from_confusion
from lookback.operators.metrics import confusion_matrix as confusion_counts
from lookback.plans.matrices import survey_table
from lookback.session import run_folder
from lookback.sources import read_profile, read_profiles, read_published_stage, read_scored_stage, store
from lookback.sources.streams import stream_table
from lookback.streaming.publish import run_publish_stream
from lookback.streaming.snapshots import run_snapshot_stream

SCORE_DATE = "20260224"
RUN_TIME = 1771920000  # 2026-02-24 08:00 UTC, in epoch seconds


def day_predictions(scored: DataFrame, score_date: str, stated_only: bool = False) -> DataFrame:
    """One prediction per member for a scoring day: the latest run, the greater stage on ties.

    ``stated_only`` ignores rows without a stage before choosing.
    """
    day = scored.where(F.col("score_date") == F.lit(score_date))
    if stated_only:
        day = day.where(F.col("stage").isNotNull())
    best = day.groupBy(S.KEY).agg(F.max(F.struct("scored_at", "stage")).alias("_b"))
    return best.select(S.KEY, F.col("_b.stage").alias("stage"))


def prediction_pairs(spark: SparkSession, data_dir: str, score_date: str = SCORE_DATE, scheme: int = 1) -> DataFrame:
    """Survey responses paired with the member's prediction of the day (exact member text)."""
    survey = survey_table(spark, data_dir).select(S.KEY, F.col(f"stage_label_{scheme}").alias("actual"))
    preds = day_predictions(read_scored_stage(spark, data_dir), score_date)
    return survey.join(preds.select(S.KEY, F.col("stage").alias("predicted")), S.KEY, "inner")


def confusion_matrix(spark: SparkSession, data_dir: str, score_date: str = SCORE_DATE, scheme: int = 1) -> DataFrame:
    """Counts of (surveyed, predicted) stage pairs in stage order, zeros included."""
    return confusion_counts(prediction_pairs(spark, data_dir, score_date, scheme))


def class_metrics(spark: SparkSession, data_dir: str, score_date: str = SCORE_DATE, scheme: int = 1) -> DataFrame:
    """Precision, recall and F1 per stage, and macro F1, of a day's predictions against the survey."""
    return metrics_from_confusion(confusion_matrix(spark, data_dir, score_date, scheme))


def publish_stage_ttl(spark: SparkSession, data_dir: str, score_date: str = SCORE_DATE, now: int = RUN_TIME,
                      days: int = 7) -> DataFrame:
    """Publishes the day's stages with a ``days`` expiry and returns the store's live records.

    The store starts from the published table, gets the day's records as a
    new version, and is read back with records expired at ``now`` hidden.
    """
    root = run_folder(spark, "stores/stage")
    store.seed_store(spark, root, read_published_stage(spark, data_dir))
    fresh = day_predictions(read_scored_stage(spark, data_dir), score_date, stated_only=True)
    store.publish_with_ttl(spark, root, fresh.select(S.KEY, F.col("stage").alias("value")), now, days)
    return store.read_store(spark, root, now)


def stream_publish_stages(spark: SparkSession, data_dir: str, expiry_days: int = 7) -> DataFrame:
    """Streams scoring output into the store; returns each member's final record."""
    root = run_folder(spark, "stores/stage_stream")
    store.seed_store(spark, root, read_published_stage(spark, data_dir))
    scored = stream_table(spark, data_dir, "scored_stage", S.SCORED_STAGE_SCHEMA)
    query = run_publish_stream(spark, scored, root, f"{root}_checkpoint", expiry_days * 86_400)
    query.awaitTermination()
    return store.read_store(spark, root)


def stream_snapshot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keeps a date-partitioned serving matrix current as window partitions arrive."""
    out = run_folder(spark, "tables/serving_stream")
    streams = {w: stream_table(spark, data_dir, S.profile_table(w), S.PROFILE_SCHEMA) for w in S.WINDOWS}
    query = run_snapshot_stream(spark, streams, lambda: read_profiles(spark, data_dir), f"{out}/matrix", f"{out}/checkpoint")
    query.awaitTermination()
    # Dates are text everywhere; the folder names alone would make them numbers.
    return spark.read.parquet(f"{out}/matrix").withColumn(S.SNAPSHOT, F.col(S.SNAPSHOT).cast("string"))


__all__ = ["confusion_matrix", "class_metrics", "publish_stage_ttl", "stream_publish_stages",
           "stream_snapshot_features", "read_profile"]
