"""A member's daily states as unbroken stays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lookback import spec as S


def one_score(scores: DataFrame) -> DataFrame:
    """Members and dates with exactly one distinct score, with it; missing scores and repeated rows don't count."""
    valid = F.when(~F.isnan(S.SCORE), F.col(S.SCORE))
    both = scores.groupBy(S.KEY, S.SNAPSHOT).agg(F.min(valid).alias(S.SCORE), F.max(valid).alias("_most"))
    return both.where(F.col(S.SCORE) == F.col("_most")).drop("_most")


def stays(days: DataFrame, state: Column, key: str = S.KEY, date: str = S.SNAPSHOT) -> DataFrame:
    """One row for each longest run of a member's rows, by date, in one state, with the state that follows.

    ``days`` holds at most one row per member and date; dates without a row never end a run.
    """
    by_date = Window.partitionBy(key).orderBy(date)
    rows = days.select(key, date, state.alias("stage"))
    rows = rows.withColumn("_new", (~F.col("stage").eqNullSafe(F.lag("stage").over(by_date)) | F.lag(date).over(by_date).isNull()).cast("int"))
    runs = (rows.withColumn("spell", F.sum("_new").over(by_date).cast("int")).groupBy(key, "spell")
            .agg(F.first("stage").alias("stage"), F.min(date).alias("first_date"), F.max(date).alias("last_date"), F.count("*").alias("dates")))
    return runs.withColumn("next_stage", F.lead("stage").over(Window.partitionBy(key).orderBy("spell")))
