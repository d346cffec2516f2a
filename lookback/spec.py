"""Schemas, column roles and feature presets.

Column lists here describe the upstream profile tables and the two
matrices built from them (the 159-column serving matrix and the
240-column training matrix).  Operators take a :class:`FeatureSpec` instead
of reading module constants, so other windows or feature lists plug in.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Trailing windows in days, in matrix order; the suffix of window w is f"{w:03d}".
WINDOWS: tuple[int, ...] = (1, 7, 30, 60, 90)

KEY = "member_id"
SNAPSHOT = "snapshot_date_mst_yyyymmdd"
RUN_DATE = "run_date_mst_yyyymmdd"
SCORE = "consumer_score_probablity_to_transact"

# The placeholder member id that the upstream system writes for unknown members.
PLACEHOLDER_MEMBER = "00000000-0000-0000-0000-000000000000"

# Purchase-journey stages, in ordinal order (0 to 3).
STAGES: tuple[str, ...] = ("Dreamer", "Casual Explorer", "Active Searcher", "Ready to Transact")

DWELL_CAP = 180


def suffix(window_days: int) -> str:
    return f"{window_days:03d}"


def profile_table(window_days: int) -> str:
    return f"profile_t{suffix(window_days)}"


# Window profile columns and types, in the column order of the upstream definition.
_S, _L, _I, _D, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType()
PROFILE_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("member_id", _S),
    ("ldp_dominant_segment", _S),
    ("total_saved_listings", _L),
    ("total_shared_listings", _L),
    ("ldp_dominant_zip", _S),
    ("total_ldp_page_views", _L),
    ("median_ldp_page_views", _L),
    ("average_ldp_page_views", _D),
    ("average_ldp_dwell_time_seconds", _D),
    ("total_ldp_dwell_time_seconds", _L),
    ("median_ldp_dwell_time_seconds", _L),
    ("minimum_ldp_dwell_time_seconds", _I),
    ("maximum_ldp_dwell_time_seconds", _I),
    ("most_recent_ldp_visit_date", _TS),
    ("first_ldp_visit_date", _TS),
    ("total_distinct_listings_viewed", _L),
    ("total_listings_viewed", _L),
    ("median_distinct_listings_viewed", _L),
    ("average_distinct_listings_viewed", _D),
    ("median_listings_viewed", _L),
    ("average_listings_viewed", _D),
    ("median_ldp_listing_number_of_bath_rooms", _D),
    ("median_ldp_listing_number_of_bed_rooms", _D),
    ("median_ldp_listing_number_of_stories", _D),
    ("median_ldp_listing_current_price", _D),
    ("average_ldp_listing_number_of_bath_rooms", _D),
    ("average_ldp_listing_number_of_bed_rooms", _D),
    ("average_listing_number_of_stories", _D),
    ("average_ldp_listing_current_price", _D),
    ("standard_deviation_ldp_listing_number_of_bath_rooms", _D),
    ("standard_deviation_ldp_listing_number_of_bed_rooms", _D),
    ("standard_deviation_listing_number_of_stories", _D),
    ("standard_deviation_ldp_listing_current_price", _D),
    ("median_ldp_listing_original_price", _D),
    ("average_ldp_listing_original_price", _D),
    ("standard_deviation_ldp_listing_original_price", _D),
    ("ldp_dominant_property_type", _S),
    ("ldp_dominant_experience_type", _S),
    ("ldp_dominant_apps_type", _S),
    ("srp_dominant_city", _S),
    ("srp_dominant_state", _S),
    ("srp_dominant_zip", _S),
    ("srp_recent_city", _S),
    ("srp_recent_state", _S),
    ("srp_recent_zip", _S),
    ("total_searches", _L),
    ("median_searches", _L),
    ("average_searches", _D),
    ("median_search_min_price", _D),
    ("average_search_min_price", _D),
    ("minimum_search_min_price", _D),
    ("maximum_search_min_price", _D),
    ("median_search_max_price", _D),
    ("average_search_max_price", _D),
    ("minimum_search_max_price", _D),
    ("maximum_search_max_price", _D),
    ("median_minimum_search_number_of_bedrooms", _D),
    ("average_minimum_search_number_of_bedrooms", _D),
    ("minimum_search_number_of_bedrooms", _D),
    ("maximum_minimum_search_number_of_bedrooms", _D),
    ("average_maximum_search_number_of_bedrooms", _D),
    ("minimum_maximum_search_number_of_bedrooms", _D),
    ("maximum_search_number_of_bedrooms", _D),
    ("median_maximum_search_number_of_bedrooms", _D),
    ("average_minimum_search_number_of_bathrooms", _D),
    ("minimum_search_number_of_bathrooms", _D),
    ("maximum_minimum_search_number_of_bathrooms", _D),
    ("median_minimum_search_number_of_bathrooms", _D),
    ("average_maximum_search_number_of_bathrooms", _D),
    ("maximum_search_number_of_bathrooms", _D),
    ("maximum_maximum_search_number_of_bathrooms", _D),
    ("median_maximum_search_number_of_bathrooms", _D),
    ("total_srp_dwell_time_seconds", _L),
    ("average_srp_dwell_time_seconds", _D),
    ("median_srp_dwell_time_seconds", _L),
    ("minimum_srp_dwell_time_seconds", _L),
    ("maximum_srp_dwell_time_seconds", _L),
    ("most_recent_srp_visit_date", _TS),
    ("first_srp_visit_date", _TS),
    ("total_saved_searches", _L),
    ("total_shared_searches", _L),
    ("srp_dominant_experience_type", _S),
    ("srp_dominant_apps_type", _S),
    ("total_leads_submitted", _L),
    ("submitted_leads_advpro", _L),
    ("submitted_leads_basic", _L),
    ("submitted_leads_connection_for_buyers", _L),
    ("submitted_leads_for_rent", _L),
    ("submitted_leads_for_sale", _L),
    ("submitted_leads_not_for_sale", _L),
    ("total_lead_dwell_time_seconds", _L),
    ("average_lead_dwell_time_seconds", _D),
    ("median_lead_dwell_time_seconds", _L),
    ("minimum_lead_dwell_time_seconds", _I),
    ("maximum_lead_dwell_time_seconds", _I),
    ("most_recent_lead_submitted", _TS),
    ("leads_dominant_site_section", _S),
    ("leads_dominant_lead_category_group", _S),
    ("leads_dominant_experience_type", _S),
    ("leads_dominant_apps_type", _S),
    ("run_date_mst_yyyymmdd", _S),
    ("snapshot_date_mst_yyyymmdd", _S),
)

PROFILE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in PROFILE_COLUMNS])
PROFILE_TYPES: dict[str, T.DataType] = dict(PROFILE_COLUMNS)

NUMERIC_PROFILE_COLUMNS: tuple[str, ...] = tuple(
    n for n, t in PROFILE_COLUMNS if isinstance(t, (T.LongType, T.IntegerType, T.DoubleType))
)
CATEGORY_PROFILE_COLUMNS: tuple[str, ...] = tuple(
    n for n, t in PROFILE_COLUMNS if isinstance(t, T.StringType) and n not in (KEY, RUN_DATE, SNAPSHOT)
)

SURVEY_EXPORT_COLUMNS: tuple[str, ...] = (
    "StartDate", "EndDate", "Status", "Progress", "Finished", "ResponseId",
    "Member_id", "Stagelabel1", "Stagelabel2", "Stagelabel3", "Q_comment",
)
SURVEY_EXPORT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in SURVEY_EXPORT_COLUMNS])

SURVEY_SCHEMA = T.StructType([
    T.StructField("member_id", T.StringType(), True),
    T.StructField("start_date", T.StringType(), True),
    T.StructField("end_date", T.StringType(), True),
    T.StructField("stage_label_1", T.StringType(), True),
    T.StructField("stage_label_2", T.StringType(), True),
    T.StructField("stage_label_3", T.StringType(), True),
])
LABEL_COLUMNS: tuple[str, ...] = ("stage_label_1", "stage_label_2", "stage_label_3")

SCORE_SCHEMA = T.StructType([
    T.StructField(KEY, T.StringType(), True),
    T.StructField(SNAPSHOT, T.StringType(), True),
    T.StructField(SCORE, T.DoubleType(), True),
])
SCORED_STAGE_SCHEMA = T.StructType([
    T.StructField(KEY, T.StringType(), True),
    T.StructField("stage", T.StringType(), True),
    T.StructField("score_date", T.StringType(), True),
    T.StructField("scored_at", T.TimestampNTZType(), True),
])
STORE_SCHEMA = T.StructType([
    T.StructField(KEY, T.StringType(), True),
    T.StructField("value", T.StringType(), True),
    T.StructField("ttl", T.LongType(), True),
])

# Dwell columns: missing becomes 0, then values above the cap become the cap.
CAP_COLUMNS: tuple[str, ...] = (
    "average_ldp_dwell_time_seconds", "total_ldp_dwell_time_seconds", "median_ldp_dwell_time_seconds",
    "total_srp_dwell_time_seconds", "average_srp_dwell_time_seconds", "median_srp_dwell_time_seconds",
    "total_lead_dwell_time_seconds", "average_lead_dwell_time_seconds", "median_lead_dwell_time_seconds",
)

# One-hot vocabularies: (source column, value, flag name stem).  The flag of window w is f"{stem}_{suffix(w)}".
SEGMENT_FLAGS: tuple[tuple[str, str, str], ...] = (
    ("ldp_dominant_segment", "for sale", "ldp_dominant_segment_for_sale"),
    ("ldp_dominant_segment", "not for sale", "ldp_dominant_segment_not_for_sale"),
    ("ldp_dominant_segment", "for rent", "ldp_dominant_segment_for_rent"),
    ("ldp_dominant_segment", "no_segment", "ldp_dominant_segment_no_segment"),
)
LDP_EXPERIENCE_FLAGS: tuple[tuple[str, str, str], ...] = (
    ("ldp_dominant_experience_type", "web", "ldp_dominant_experience_type_web"),
    ("ldp_dominant_experience_type", "mobile apps", "ldp_dominant_experience_mobile_app_encoded"),
    ("ldp_dominant_experience_type", "mobile web", "ldp_dominant_experience_type_mobile_web"),
    ("ldp_dominant_experience_type", "others", "ldp_dominant_experience_type_others"),
)
LDP_APPS_FLAGS: tuple[tuple[str, str, str], ...] = (
    ("ldp_dominant_apps_type", "ios core apps", "ldp_dominant_apps_type_ios_core_apps"),
    ("ldp_dominant_apps_type", "android core apps", "ldp_dominant_apps_type_android_core_apps"),
    ("ldp_dominant_apps_type", "ios rentals apps", "ldp_dominant_apps_type_ios_rentals_apps"),
    ("ldp_dominant_apps_type", "android rentals apps", "ldp_dominant_apps_type_android_rentals_apps"),
    ("ldp_dominant_apps_type", "others", "ldp_dominant_apps_type_others"),
)
SRP_EXPERIENCE_FLAGS: tuple[tuple[str, str, str], ...] = (
    ("srp_dominant_experience_type", "web", "srp_dominant_experience_type_web"),
    ("srp_dominant_experience_type", "mobile web", "srp_dominant_experience_type_mobile_web"),
)
SRP_APPS_FLAGS: tuple[tuple[str, str, str], ...] = (
    ("srp_dominant_apps_type", "others", "srp_dominant_apps_type_others"),
)


@dataclass(frozen=True)
class Feature:
    """One per-window output feature.

    ``kind`` is ``flag`` (one-hot of ``source`` == ``value`` after trimming),
    ``fill`` (missing -> 0), ``cap`` (missing -> 0, then min(value, cap)) or
    ``plain`` (copied; filled only when the whole matrix is filled).
    """

    name: str
    kind: str
    source: str
    value: str | None = None


def _flags(flags):
    return [Feature(stem, "flag", src, val) for src, val, stem in flags]


def _kind(col: str, plain: tuple[str, ...] = ()) -> Feature:
    if col in plain:
        return Feature(col, "plain", col)
    if col in CAP_COLUMNS:
        return Feature(col, "cap", col)
    return Feature(col, "fill", col)


def _cols(names: str, plain: tuple[str, ...] = ()) -> list[Feature]:
    return [_kind(n, plain) for n in names.split()]


@dataclass(frozen=True)
class FeatureSpec:
    """Which per-window features a matrix has, and how calendar fields are numbered.

    ``iso_weekday`` False numbers Sunday as 1 (Spark's ``dayofweek``); True
    numbers Monday 1 to Sunday 7.  ``window_keys`` adds each window's own
    member and snapshot columns (the training layout) and ``fill_absent``
    zero-fills windows a member is absent from (the serving layout).
    """

    name: str
    features: tuple[Feature, ...]
    windows: tuple[int, ...] = WINDOWS
    cap: int = DWELL_CAP
    iso_weekday: bool = False
    window_keys: bool = False
    fill_absent: bool = True
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    def feature_names(self, window_days: int) -> list[str]:
        s = suffix(window_days)
        return [f"{f.name}_{s}" for f in self.features]

    def window_columns(self, window_days: int) -> list[str]:
        s = suffix(window_days)
        keys = [f"{KEY}_{s}", f"{SNAPSHOT}_{s}"] if self.window_keys else []
        return keys + self.feature_names(window_days)

    def all_feature_names(self) -> list[str]:
        return [c for w in self.windows for c in self.feature_names(w)]

    def head_columns(self) -> list[str]:
        calendar = ["snapshot_month", "snapshot_day_of_month", "snapshot_day_of_week"]
        return [KEY] + ([SNAPSHOT] if self.window_keys else []) + calendar

    def output_columns(self) -> list[str]:
        return self.head_columns() + [c for w in self.windows for c in self.window_columns(w)]

    def source_columns(self) -> list[str]:
        seen: list[str] = []
        for f in self.features:
            if f.source not in seen:
                seen.append(f.source)
        return seen

    def non_flag_sources(self) -> list[str]:
        return [f.source for f in self.features if f.kind != "flag"]


# The serving matrix: 31 features per window, 159 columns in all.
SERVING_SPEC = FeatureSpec(
    name="serving",
    features=tuple(
        _flags(SEGMENT_FLAGS)
        + _cols("total_ldp_page_views median_ldp_page_views average_ldp_page_views")
        + _cols("average_ldp_dwell_time_seconds total_ldp_dwell_time_seconds median_ldp_dwell_time_seconds")
        + _cols("total_distinct_listings_viewed total_listings_viewed")
        + _cols("median_listings_viewed average_listings_viewed",
                plain=("median_listings_viewed", "average_listings_viewed"))
        + _cols("total_searches median_searches average_searches")
        + _cols("total_srp_dwell_time_seconds average_srp_dwell_time_seconds median_srp_dwell_time_seconds")
        + _cols("total_lead_dwell_time_seconds average_lead_dwell_time_seconds median_lead_dwell_time_seconds")
        + _cols("total_saved_listings total_shared_listings total_saved_searches total_shared_searches")
        + _cols("total_leads_submitted")
        + _cols("submitted_leads_for_rent submitted_leads_for_sale submitted_leads_not_for_sale")
    ),
)

# The training matrix: 45 features per window plus each window's own keys, 240 columns in all.
TRAINING_SPEC = FeatureSpec(
    name="training",
    features=tuple(
        _flags(SEGMENT_FLAGS)
        + _cols("total_ldp_page_views median_ldp_page_views average_ldp_page_views")
        + _cols("average_ldp_dwell_time_seconds total_ldp_dwell_time_seconds median_ldp_dwell_time_seconds")
        + _cols("total_distinct_listings_viewed total_listings_viewed median_distinct_listings_viewed "
                "average_distinct_listings_viewed median_listings_viewed average_listings_viewed")
        + _flags(LDP_EXPERIENCE_FLAGS)
        + _flags(LDP_APPS_FLAGS)
        + _cols("total_searches median_searches average_searches")
        + _cols("total_srp_dwell_time_seconds average_srp_dwell_time_seconds median_srp_dwell_time_seconds")
        + _cols("total_lead_dwell_time_seconds average_lead_dwell_time_seconds median_lead_dwell_time_seconds")
        + _cols("total_saved_listings total_shared_listings total_saved_searches total_shared_searches")
        + _flags(SRP_EXPERIENCE_FLAGS)
        + _flags(SRP_APPS_FLAGS)
        + _cols("total_leads_submitted submitted_leads_for_rent submitted_leads_for_sale submitted_leads_not_for_sale")
    ),
    window_keys=True,
    fill_absent=False,
)

# The 27 non-flag serving features' source columns, in serving order.
BEHAVIOUR_COLUMNS: tuple[str, ...] = tuple(SERVING_SPEC.non_flag_sources())

SEGMENTS: tuple[str, ...] = ("for sale", "not for sale", "for rent", "no_segment")

# Study input: 1-day profile columns kept for the rule and correlation studies.
STUDY_COLUMNS: tuple[str, ...] = (
    "member_id", "total_saved_listings", "total_searches", "total_saved_searches", "median_searches",
    "average_searches", "median_search_min_price", "average_search_min_price", "minimum_search_min_price",
    "maximum_search_min_price", "median_search_max_price", "average_search_max_price",
    "minimum_search_max_price", "maximum_search_max_price", "minimum_search_number_of_bedrooms",
    "maximum_search_number_of_bedrooms", "minimum_search_number_of_bathrooms",
    "maximum_search_number_of_bathrooms", "total_srp_dwell_time_seconds", "average_srp_dwell_time_seconds",
    "median_srp_dwell_time_seconds", "minimum_srp_dwell_time_seconds", "maximum_srp_dwell_time_seconds",
    "total_ldp_page_views", "median_ldp_page_views", "average_ldp_page_views",
    "average_ldp_dwell_time_seconds", "total_ldp_dwell_time_seconds", "median_ldp_dwell_time_seconds",
    "minimum_ldp_dwell_time_seconds", "maximum_ldp_dwell_time_seconds",
    "median_ldp_listing_number_of_bath_rooms", "median_ldp_listing_number_of_bed_rooms",
    "median_ldp_listing_current_price", "average_ldp_listing_number_of_bath_rooms",
    "average_ldp_listing_number_of_bed_rooms", "average_ldp_listing_current_price",
    "standard_deviation_ldp_listing_number_of_bath_rooms", "standard_deviation_ldp_listing_number_of_bed_rooms",
    "standard_deviation_ldp_listing_current_price", "median_ldp_listing_original_price",
    "average_ldp_listing_original_price", "standard_deviation_ldp_listing_original_price",
    "total_leads_submitted",
)
# Hand-picked study columns that other columns already represent.
STUDY_REDUNDANT_COLUMNS: tuple[str, ...] = (
    "total_distinct_listings_viewed", "total_listings_viewed", "median_distinct_listings_viewed",
    "average_distinct_listings_viewed", "median_listings_viewed", "average_listings_viewed",
    "submitted_leads_for_rent", "submitted_leads_for_sale", "submitted_leads_not_for_sale",
)

# The same columns as stored, for comparing windows.
BEHAVIOUR_SPEC = FeatureSpec(name="behaviour", features=tuple(Feature(c, "plain", c) for c in BEHAVIOUR_COLUMNS), fill_absent=False)
