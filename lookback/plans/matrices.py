"""Jobs that build, label, split and check the feature matrices.

Every job takes the Spark session and the folder holding the input tables,
and returns a DataFrame.  Jobs that also store something (exports, tables)
write under the session's workspace folder (see :mod:`lookback.session`).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lookback import spec as S
from lookback.operators.features import build_matrix, serving_matrix, training_matrix
from lookback.operators.filters import any_window_filter, mask_windows, row_normalize
from lookback.operators.labels import attach_labels, label_variants, normalize_survey, surveyed_rows
from lookback.operators.quality import diff_cells, matrix_by_sql, validate_features
from lookback.operators.sampling import balance_classes, train_test_split
from lookback.operators.setops import required_snapshots
from lookback.operators.stats import class_distribution, column_medians, equal_width_histogram
from lookback.session import materialize, run_folder
from lookback.sources import read_profiles, read_survey_export
from lookback.sources.export import write_csv, write_parquet

SERVING_DATE = "20260221"
MODEL_FEATURES: tuple[str, ...] = tuple(
    ["snapshot_month", "snapshot_day_of_month", "snapshot_day_of_week"] + S.TRAINING_SPEC.all_feature_names())
HEAD_COLUMNS: tuple[str, ...] = (S.KEY, S.SNAPSHOT, "snapshot_month", "snapshot_day_of_month", "snapshot_day_of_week")


def serving_schema() -> T.StructType:
    types = S.PROFILE_TYPES
    fields = [T.StructField(S.KEY, T.StringType())]
    fields += [T.StructField(c, T.IntegerType()) for c in ("snapshot_month", "snapshot_day_of_month",
                                                           "snapshot_day_of_week")]
    for w in S.SERVING_SPEC.windows:
        for f in S.SERVING_SPEC.features:
            dt = T.IntegerType() if f.kind == "flag" else types[f.source]
            fields.append(T.StructField(f"{f.name}_{S.suffix(w)}", dt))
    return T.StructType(fields)


def serving_features(spark: SparkSession, data_dir: str, snapshot: str = SERVING_DATE) -> DataFrame:
    """The serving matrix of ``snapshot``: one 159-column row per member."""
    return serving_matrix(read_profiles(spark, data_dir), snapshot)


def serving_feature_export(spark: SparkSession, data_dir: str, snapshot: str = SERVING_DATE) -> DataFrame:
    """Builds the day's serving matrix and exports it as headerless CSV under ``yyyy/MM/dd``.

    Scoring reads the CSV by position, so column order matters.  The write
    is parallel (one file per task); the returned frame is the export read
    back with the declared schema.
    """
    matrix = serving_features(spark, data_dir, snapshot)
    folder = run_folder(spark, f"exports/serving/{snapshot[:4]}/{snapshot[4:6]}/{snapshot[6:]}")
    write_csv(matrix, folder, header=False)
    return spark.read.schema(serving_schema()).csv(folder, header=False)


def training_feature_snapshot(spark: SparkSession, data_dir: str, snapshot: str = SERVING_DATE) -> DataFrame:
    """The 240-column training matrix of one snapshot; absent windows stay NULL."""
    return training_matrix(read_profiles(spark, data_dir), [snapshot])


def survey_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey table (normalised export), as a lazy plan."""
    return normalize_survey(read_survey_export(spark, data_dir))


def survey_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads the raw survey export as text, normalises it and stores the survey table."""
    folder = run_folder(spark, "tables/survey")
    write_parquet(survey_table(spark, data_dir), folder)
    return spark.read.schema(S.SURVEY_SCHEMA).parquet(folder)


def labelled_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training matrices of every snapshot within two days of a response, with its three labels.

    One plan for all dates: windows are first cut to the (member, snapshot)
    pairs some response needs, then aligned, then joined to the responses.
    """
    survey = survey_table(spark, data_dir)
    reduced = surveyed_rows(read_profiles(spark, data_dir), survey)
    matrix = build_matrix(reduced, S.TRAINING_SPEC)
    return attach_labels(matrix, survey)


def required_snapshot_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot day within two days of a response start, and whether all windows have it."""
    return required_snapshots(survey_table(spark, data_dir), read_profiles(spark, data_dir))


def label_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows per label scheme and label text (NULL and stray spellings included)."""
    labelled = labelled_training_set(spark, data_dir)
    stack = labelled.select(F.expr("stack(3, 1, stage_label_1, 2, stage_label_2, 3, stage_label_3) as (scheme, label)"))
    counts = class_distribution(stack, "label", by=["scheme"])
    return counts.select(F.col("scheme").cast("int").alias("scheme"), "label",
                         F.col("rows").cast("bigint").alias("rows"))


def label_variant_sets(spark: SparkSession, data_dir: str, schemes: Iterable[int] = (1, 2, 3)) -> DataFrame:
    """Model-ready rows per label scheme: calendar fields and 225 features (NULL as 0), label last."""
    return label_variants(labelled_training_set(spark, data_dir), S.TRAINING_SPEC.all_feature_names(),
                          HEAD_COLUMNS, schemes)


def split_rows(spark: SparkSession, data_dir: str, scheme: int = 1, train_fraction: float = 0.7,
               seed: int = 7) -> DataFrame:
    """Label-variant rows of one scheme with a member-level 'train' / 'test' split."""
    rows = label_variant_sets(spark, data_dir, [scheme]).drop("scheme")
    return train_test_split(rows, train_fraction, seed)


def train_test_export(spark: SparkSession, data_dir: str, scheme: int = 1, train_fraction: float = 0.7,
                      seed: int = 7) -> DataFrame:
    """Splits by member and exports train (header, no key), test (key and label) and unlabelled test (key)."""
    rows = materialize(split_rows(spark, data_dir, scheme, train_fraction, seed), f"split_scheme_{scheme}")
    root = run_folder(spark, f"exports/train_test/scheme_{scheme}")
    features = list(MODEL_FEATURES)
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    write_csv(train.select(*features, "label"), f"{root}/train", header=True)
    write_csv(test.select(S.KEY, *features, "label"), f"{root}/test", header=False)
    write_csv(test.select(S.KEY, *features), f"{root}/test_unlabelled", header=False)
    return rows


def balance_stage_classes(spark: SparkSession, data_dir: str, scheme: int = 1, seed: int = 11) -> DataFrame:
    """Every stage drawn with replacement to the median class size."""
    rows = label_variant_sets(spark, data_dir, [scheme])
    return balance_classes(rows, "label", seed=seed)


def masked_window_matrix(spark: SparkSession, data_dir: str, visible: Iterable[int] = (1, 7, 30),
                         scheme: int = 1) -> DataFrame:
    """Label-variant rows with every feature of the hidden windows set to 0."""
    rows = label_variant_sets(spark, data_dir, [scheme])
    hidden = [w for w in S.WINDOWS if w not in set(visible)]
    return mask_windows(rows, S.TRAINING_SPEC, hidden)


def any_window_for_sale(spark: SparkSession, data_dir: str, snapshot: str = SERVING_DATE) -> DataFrame:
    """Training-matrix rows whose dominant segment is 'for sale' in at least one window."""
    return any_window_filter(training_feature_snapshot(spark, data_dir, snapshot), "ldp_dominant_segment_for_sale")


def feature_validation(spark: SparkSession, data_dir: str, snapshot: str = SERVING_DATE) -> DataFrame:
    """Nulls, values over the cap, non-binary flags, null or repeated keys and column order."""
    profiles = read_profiles(spark, data_dir)
    matrix = serving_matrix(profiles, snapshot)
    raw = {S.profile_table(w): df.where(F.col(S.SNAPSHOT) == snapshot) for w, df in profiles.items()}
    return validate_features(matrix, raw, S.SERVING_SPEC)


def feature_reconciliation(spark: SparkSession, data_dir: str, snapshot: str = SERVING_DATE) -> DataFrame:
    """Cells where the DataFrame build and an independent SQL build of the matrix differ."""
    profiles = read_profiles(spark, data_dir)
    first = serving_matrix(profiles, snapshot)
    second = matrix_by_sql(profiles, snapshot, S.SERVING_SPEC)
    return diff_cells(first, second)


def dwell_histogram(spark: SparkSession, data_dir: str, snapshot: str = SERVING_DATE, bins: int = 20) -> DataFrame:
    """Equal-width histograms of capped page dwell time per window of the serving matrix."""
    matrix = serving_features(spark, data_dir, snapshot)
    cols = [f"average_ldp_dwell_time_seconds_{S.suffix(w)}" for w in S.WINDOWS]
    return equal_width_histogram(matrix, cols, bins)


def feature_medians(spark: SparkSession, data_dir: str, snapshot: str = SERVING_DATE) -> DataFrame:
    """Exact median of every window feature of the serving matrix."""
    matrix = materialize(serving_features(spark, data_dir, snapshot), "medians")
    return column_medians(matrix, S.SERVING_SPEC.all_feature_names())


def leads_saves_trend(spark: SparkSession, data_dir: str, snapshot: str = SERVING_DATE) -> DataFrame:
    """Per window: least-squares line of leads on saved listings after scaling each pair to unit length."""
    matrix = serving_features(spark, data_dir, snapshot)
    sides = ", ".join(f"{w}, CAST(total_saved_listings_{S.suffix(w)} AS DOUBLE), CAST(total_leads_submitted_{S.suffix(w)} AS DOUBLE)"
                      for w in S.WINDOWS)
    pairs = matrix.selectExpr(f"stack({len(S.WINDOWS)}, {sides}) AS (window_days, x, y)")
    g = row_normalize(pairs, ["x", "y"]).groupBy("window_days").agg(
        F.count(F.lit(1)).alias("n"), F.regr_sxx("y", "x").alias("_sxx"),
        F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept"))
    ok = F.col("_sxx") > F.lit(0.0)
    return g.select(F.col("window_days").cast("int"), F.col("n").cast("bigint"),
                    F.when(ok, F.col("slope")).alias("slope"), F.when(ok, F.col("intercept")).alias("intercept"))


def balanced_rows(rows: DataFrame, seed: int = 11) -> DataFrame:
    return balance_classes(rows, "label", seed=seed)
