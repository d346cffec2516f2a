"""Scans and sinks: typed readers for the input tables and writers for outputs."""

from lookback.sources.tables import (
    table_path, read_table, read_profile, read_profiles, snapshot_scan, read_scores,
    read_scored_stage, read_published_stage, read_survey_export,
)

__all__ = [
    "table_path", "read_table", "read_profile", "read_profiles", "snapshot_scan", "read_scores",
    "read_scored_stage", "read_published_stage", "read_survey_export",
]
