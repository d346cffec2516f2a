"""Survey normalisation, label attachment and per-scheme label datasets."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookback import spec as S
from lookback.functions.dates import date_to_yyyymmdd, parse_survey_time, yyyymmdd_to_date
from lookback.session import bounded_broadcast


def _empty_to_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def normalize_survey(raw: DataFrame) -> DataFrame:
    """Raw survey export -> survey table (member, start and end day, three labels).

    Exact repeats count once.  Dates are read as ``M/d/yyyy H:mm`` and written
    as ``yyyyMMdd``; invalid dates are NULL, and rows where neither date is
    valid (the export's question-text and import-id rows) are dropped.  Text
    is kept exactly, except that empty text becomes NULL.
    """
    rows = raw.select(*S.SURVEY_EXPORT_COLUMNS).dropDuplicates()
    out = rows.select(
        _empty_to_null(F.col("Member_id")).alias("member_id"),
        parse_survey_time(F.col("StartDate")).alias("start_date"),
        parse_survey_time(F.col("EndDate")).alias("end_date"),
        _empty_to_null(F.col("Stagelabel1")).alias("stage_label_1"),
        _empty_to_null(F.col("Stagelabel2")).alias("stage_label_2"),
        _empty_to_null(F.col("Stagelabel3")).alias("stage_label_3"),
    )
    return out.where(F.col("start_date").isNotNull() | F.col("end_date").isNotNull())


def response_dates(survey: DataFrame, before: int = 2, after: int = 2) -> DataFrame:
    """Each usable response (member and start day present) with its candidate snapshot days.

    One row per response and day in [start - before, start + after], as
    ``snapshot_date_mst_yyyymmdd`` text plus the day distance.
    """
    start = yyyymmdd_to_date(F.col("start_date"))
    usable = survey.where(F.col(S.KEY).isNotNull() & start.isNotNull())
    offsets = F.sequence(F.lit(-before), F.lit(after))
    exploded = usable.select("*", F.explode(offsets).alias("_offset"))
    return exploded.withColumn(S.SNAPSHOT, date_to_yyyymmdd(F.date_add(yyyymmdd_to_date(F.col("start_date")),
                                                                         F.col("_offset"))))


def attach_labels(matrix: DataFrame, survey: DataFrame, before: int = 2, after: int = 2,
                  mode: str = "band", keep: Iterable[str] = ()) -> DataFrame:
    """Inner band join of matrix rows with survey responses of the same member.

    ``band`` (default): every snapshot within ``before`` days before to
    ``after`` days after the response start, both ends included; many to
    many, nothing de-duplicated.  ``before`` / ``after`` modes keep one side
    only; ``nearest`` keeps, per response, the closest snapshot (the earlier
    one on ties).  ``keep`` names further survey columns of the result.

    The band becomes an equi-join: each response is expanded to its few
    candidate days, so the join shuffles on (member, snapshot) and never
    compares a member's rows pairwise.
    """
    if mode == "before":
        after = 0
    elif mode == "after":
        before = 0
    cand = response_dates(survey, before, after).select(
        S.KEY, S.SNAPSHOT, "_offset", "start_date", *S.LABEL_COLUMNS,
        F.xxhash64(*[F.col(c) for c in survey.columns], *[F.col(c).isNull() for c in survey.columns]).alias("_response"))
    joined = matrix.join(cand, [S.KEY, S.SNAPSHOT], "inner")
    if mode == "nearest":
        from pyspark.sql import Window
        w = Window.partitionBy("_response").orderBy(F.abs(F.col("_offset")), F.col("_offset"))
        joined = joined.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
    return joined.select(*matrix.columns, *S.LABEL_COLUMNS, *keep)


def surveyed_rows(profiles: dict[int, DataFrame], survey: DataFrame, before: int = 2,
                  after: int = 2, max_broadcast_rows: int = 5_000_000) -> dict[int, DataFrame]:
    """Semi-join each window to the (member, snapshot) pairs some response needs.

    Runs before the matrix is built, so only surveyed members are aligned.
    The pair list is broadcast when it is provably small, else shuffled.
    """
    pairs = response_dates(survey, before, after).select(S.KEY, S.SNAPSHOT).distinct()
    pairs = bounded_broadcast(pairs, max_broadcast_rows)
    return {w: df.join(pairs, [S.KEY, S.SNAPSHOT], "left_semi") for w, df in profiles.items()}


def label_variants(labelled: DataFrame, feature_columns: Iterable[str], head_columns: Iterable[str],
                   schemes: Iterable[int] = (1, 2, 3), valid: Iterable[str] = S.STAGES) -> DataFrame:
    """One model-ready dataset per label scheme, stacked with a ``scheme`` column.

    Window key copies are dropped, features are zero-filled (NULL and NaN),
    and rows whose scheme label is not one of ``valid`` are dropped.  Columns:
    scheme, the head columns, the features, and ``label`` last.
    """
    from lookback.operators.features import fill_all

    feats = list(feature_columns)
    head = list(head_columns)
    schemes = list(schemes)
    base = fill_all(labelled.select(*head, *feats, *S.LABEL_COLUMNS), feats)
    stack = ", ".join(f"{n}, stage_label_{n}" for n in schemes)
    long = base.select(*head, *feats, F.expr(f"stack({len(schemes)}, {stack}) as (scheme, label)"))
    long = long.where(F.col("label").isin(list(valid)))
    return long.select(F.col("scheme").cast("int").alias("scheme"), *head, *feats, "label")
