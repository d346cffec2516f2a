"""Every job that has a SQL restatement must return the same rows as DuckDB running it."""

from __future__ import annotations

import os

import pytest

from lookback.plans import matrices, members, modelling, monitoring, profiling, publishing, reference_sql, study
from tests.compare import diff, duck_rows

TABLES = ["profile_t001", "profile_t007", "profile_t030", "profile_t060", "profile_t090",
          "survey_export", "transact_score", "scored_stage", "published_stage"]
MODULES = [matrices, study, profiling, publishing, modelling, monitoring, members]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(reference_sql.reference_queries()))
def test_matches_sql_at_sf001(spark, data_root, name):
    folder = f"{data_root}/sf0.01"
    df = job(name)(spark, folder)
    cols, expected = duck_rows(reference_sql.reference_queries()[name], folder, TABLES)
    assert df.columns == cols
    only_spark, only_sql = diff([tuple(r) for r in df.collect()], expected)
    assert not only_spark and not only_sql, (only_spark[:3], only_sql[:3])


@pytest.mark.parametrize("name", sorted(reference_sql.reference_queries()))
def test_matches_sql_on_odd_rows(spark, data_root, name):
    folder = os.path.join(os.path.dirname(data_root), "odd") if not os.path.isdir(f"{data_root}/odd") \
        else f"{data_root}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd-row tables")
    df = job(name)(spark, folder)
    cols, expected = duck_rows(reference_sql.reference_queries()[name], folder, TABLES)
    only_spark, only_sql = diff([tuple(r) for r in df.collect()], expected)
    assert not only_spark and not only_sql, (only_spark[:3], only_sql[:3])
