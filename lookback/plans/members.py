"""Jobs about the members as a whole: where they look, whom the surveys speak for, and forgetting them on request."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookback import spec as S
from lookback.operators.erasure import REQUESTED, mark_requested, removal_counts
from lookback.operators.features import row_fingerprint
from lookback.operators.labels import normalize_survey
from lookback.operators.markets import market_counts
from lookback.operators.weighting import margin_gaps, rake
from lookback.plans.publishing import SCORE_DATE, day_predictions
from lookback.session import materialize, run_folder
from lookback.sources import read_profile, read_scored_stage, read_survey_export, read_table

SNAPSHOT_DATE = "20260221"
MARGINS = ("ldp_dominant_segment", "ldp_dominant_experience_type", "srp_dominant_state")
SURVEYS = ("survey_export", "survey_panel")
MEMBER_TABLES: dict[str, tuple[str, str | None]] = {
    **{S.profile_table(w): (S.KEY, S.SNAPSHOT) for w in S.WINDOWS},
    "transact_score": (S.KEY, S.SNAPSHOT), "scored_stage": (S.KEY, "score_date"), "published_stage": (S.KEY, None),
    **{name: ("Member_id", None) for name in SURVEYS},
}


def single_profiles(profiles: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the members that have one distinct row; those with different rows are left out."""
    prints = [row_fingerprint(profiles.columns), row_fingerprint(profiles.columns, 1)]
    rows = profiles.select(S.KEY, F.struct(*prints).alias("_row"), F.struct(*columns).alias("_kept"))
    one = rows.groupBy(S.KEY).agg(F.min("_row").alias("_least"), F.max("_row").alias("_most"), F.first("_kept").alias("_kept"))
    return one.where("_least = _most").select(S.KEY, "_kept.*")


def market_stage_demand(spark: SparkSession, data_dir: str, score_date: str = SCORE_DATE, snapshot: str = SNAPSHOT_DATE) -> DataFrame:
    """For every state, city and postcode, the members of each predicted stage who search there and their median price."""
    profiles = read_profile(spark, data_dir, 30).where(F.col(S.SNAPSHOT) == snapshot)
    members = single_profiles(profiles, ["srp_dominant_state", "srp_dominant_city", "srp_dominant_zip", "median_ldp_listing_current_price"])
    stages = day_predictions(read_scored_stage(spark, data_dir), score_date).where(F.col("stage").isin(*S.STAGES))
    return market_counts(members.join(stages, S.KEY).select(
        S.KEY, F.col("srp_dominant_state").alias("state"), F.col("srp_dominant_city").alias("city"),
        F.substring_index("srp_dominant_zip", "-", 1).alias("zip"), "stage", F.col("median_ldp_listing_current_price").alias("price")))


def survey_weights(spark: SparkSession, data_dir: str, snapshot: str = SNAPSHOT_DATE) -> DataFrame:
    """Weights with which the respondents of both surveys mirror all members active in the last 90 days.

    Stores two reports beside the weights: the weighted share of each stage among all members (``stages``), and how far
    each category is from its share of the members (``margins``).
    """
    raw = reduce(DataFrame.unionByName, (read_survey_export(spark, data_dir, name) for name in SURVEYS))
    answers = normalize_survey(raw).where(F.col("start_date").isNotNull() & F.col("stage_label_1").isin(*S.STAGES))
    last = answers.groupBy(S.KEY).agg(F.max(F.struct("start_date", "stage_label_1"))["stage_label_1"].alias("stage"))
    members = single_profiles(read_profile(spark, data_dir, 90).where(F.col(S.SNAPSHOT) == snapshot), list(MARGINS))
    members = materialize(members.join(last, S.KEY, "left"), "survey_population")
    weighted = materialize(rake(members, "stage IS NOT NULL", MARGINS), "survey_weights")
    folder = run_folder(spark, "reports/survey_weights")
    total = weighted.agg(F.sum("weight")).first()[0]
    stages = weighted.groupBy("stage").agg(F.count("*").alias("respondents"), (F.sum("weight") / F.lit(total)).alias("share"))
    stages.write.parquet(f"{folder}/stages")
    margin_gaps(members, weighted, MARGINS).write.parquet(f"{folder}/margins")
    return weighted.select(S.KEY, "stage", "weight")


def erase_members(spark: SparkSession, data_dir: str, requests: DataFrame, folder: str | None = None) -> DataFrame:
    """Removes all rows of the requested members from every member table and reports what went, by table and partition.

    The input stays as it is.  ``folder`` (by default a new one in the workspace) gets the partitions that lose rows,
    written without them as ``table/partition=value``; they replace those of the input.  Partitions without such rows
    are not written.  ``remaining`` reads a table as it is afterwards.  Fails if a written row still names a requested member.
    """
    folder = folder or run_folder(spark, "tables/erased")
    requests = materialize(requests.select(requests.columns[0]), "erasure_requests")
    reports, left = [], []
    for name, (member, date) in MEMBER_TABLES.items():
        marked = mark_requested(read_table(spark, data_dir, name), member, requests)
        partition = F.col(date) if date else F.lit("*")
        reports.append(removal_counts(marked, partition).select(F.lit(name).alias("table_name"), "*"))
    report = materialize(reduce(DataFrame.unionByName, reports), "erasure_report")
    changed: dict[str, list[str]] = {}
    for row in report.where("removed_rows > 0").select("table_name", "partition").collect():
        changed.setdefault(row.table_name, []).append(row.partition)
    for name, values in changed.items():
        member, date = MEMBER_TABLES[name]
        table = read_table(spark, data_dir, name)
        rows = mark_requested(table.where(F.col(date).isin(values)) if date else table, member, requests)
        kept = rows.where(F.col(REQUESTED).isNull()).select(*table.columns, (F.col(date) if date else F.lit("*")).alias("partition"))
        kept.hint("rebalance", "partition").write.partitionBy("partition").parquet(f"{folder}/{name}")
        written = spark.read.schema(kept.schema).parquet(f"{folder}/{name}")
        left.append(mark_requested(written, member, requests).where(F.col(REQUESTED).isNotNull()).select(F.lit(name).alias("table_name")))
    found = [r.table_name for r in reduce(DataFrame.unionByName, left).distinct().collect()] if left else []
    if found:
        raise RuntimeError(f"rows of requested members are left in {', '.join(sorted(found))}")
    return report


def remaining(spark: SparkSession, data_dir: str, folder: str, report: DataFrame, name: str) -> DataFrame:
    """A member table after ``erase_members``: its untouched partitions, and those in ``folder`` instead of the others."""
    table, date = read_table(spark, data_dir, name), MEMBER_TABLES[name][1]
    changed = [r.partition for r in report.where((F.col("table_name") == name) & (F.col("removed_rows") > 0)).collect()]
    if not changed:
        return table
    written = spark.read.schema(table.schema).parquet(f"{folder}/{name}").select(*table.columns)
    return table.where(~F.col(date).isin(changed)).unionByName(written) if date else written
