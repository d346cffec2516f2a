"""Weights, market medians and erasure against plain Python on made-up rows, and their laws on the tables."""

from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from lookback import spec as S
from lookback.operators.markets import market_counts
from lookback.operators.weighting import margin_gaps, rake
from lookback.plans import members
from lookback.sources import read_published_stage, read_table


def test_market_medians_equal_a_sorted_list(spark):
    draw = Random(3)
    rows = [(str(n), draw.choice(["CA", "NY", None]), draw.choice(["x", None]), draw.choice(["1", "2", None]), draw.choice(S.STAGES),
             draw.choice([None, float("nan"), 5.0, draw.random()])) for n in range(500)] + [("a", "TX", "y", "3", S.STAGES[0], None)]
    found = market_counts(spark.createDataFrame(rows, "member_id string, state string, city string, zip string, stage string, price double"))
    assert found.columns == ["level", "state", "city", "zip", "members", "dreamer", "casual_explorer", "active_searcher",
                             "ready_to_transact", "median_price"]
    expected = {}
    for row in rows:
        for level, kept in (("state", 1), ("city", 2), ("zip", 3)):
            expected.setdefault((level, *row[1:1 + kept], *[None] * (3 - kept)), []).append(row)
    found = {tuple(r)[:4]: tuple(r)[4:] for r in found.collect()}
    assert set(found) == set(expected)
    for market, here in expected.items():
        prices = [r[5] for r in here if r[5] is not None and r[5] == r[5]]
        assert found[market][:5] == (len(here), *(sum(r[4] == s for r in here) for s in S.STAGES))
        assert found[market][5] == (pytest.approx(median(prices)) if prices else None)


def test_raked_weights_equal_person_by_person_raking(spark):
    draw = Random(4)
    people = [(n, draw.choice("aab"), draw.choice([None, "x", "y"]), draw.random() < 0.2) for n in range(600)]
    people += [(-1, "never asked", "x", False)]
    table = spark.createDataFrame(people, "id long, one string, two string, asked boolean")
    weighted = rake(table, "asked", ["one", "two"], rounds=20)
    weight = {p[0]: 1.0 for p in people if p[3]}
    for _ in range(20):
        for margin in (1, 2):
            counted = {p[margin] for p in people if p[3]}
            everyone = [p for p in people if p[margin] in counted]
            for value in counted:
                target = sum(p[margin] == value for p in everyone) / len(everyone) * sum(p[3] for p in people)
                group = [p[0] for p in people if p[3] and p[margin] == value]
                factor = target / sum(weight[i] for i in group)
                for i in group:
                    weight[i] *= factor
    assert {r.id: r.weight for r in weighted.collect()} == pytest.approx(weight)
    gaps = margin_gaps(table, weighted, ["one", "two"]).collect()
    assert len(gaps) == 5 and max(abs(r.gap) for r in gaps) < 1e-6
    assert rake(table.where("not asked"), "asked", ["one", "two"]).count() == 0


def test_survey_weights_sum_to_the_respondents(spark, data_root):
    rows = members.survey_weights(spark, f"{data_root}/sf0.01").collect()
    assert rows and len({r.member_id for r in rows}) == len(rows) and {r.stage for r in rows} <= set(S.STAGES)
    assert min(r.weight for r in rows) > 0 and sum(r.weight for r in rows) == pytest.approx(len(rows))


def test_erased_members_are_gone_and_all_other_rows_stay(spark, data_root, tmp_path):
    data = f"{data_root}/sf0.001"
    ids = [r[0] for r in read_published_stage(spark, data).orderBy("member_id").limit(3).collect()]
    asked = spark.createDataFrame([(f"  {i.upper()} ",) for i in ids] + [(None,), (ids[0],)], "id string")
    report = members.erase_members(spark, data, asked, str(tmp_path / "erased"))
    counts = {(r.table_name, r.partition): r for r in report.collect()}
    assert counts["published_stage", "*"].removed_members == counts["published_stage", "*"].removed_rows == 3
    for name, (member, _) in members.MEMBER_TABLES.items():
        table = read_table(spark, data, name)
        expected = table.where(~F.coalesce(F.lower(F.trim(member)).isin([i.lower() for i in ids]), F.lit(False)))
        left = members.remaining(spark, data, str(tmp_path / "erased"), report, name)
        assert left.columns == table.columns
        assert left.exceptAll(expected).count() == expected.exceptAll(left).count() == 0
        here = [r for (t, _), r in counts.items() if t == name]
        assert sum(r.rows for r in here) == table.count() and sum(r.rows - r.removed_rows for r in here) == left.count()
    assert members.erase_members(spark, data, asked.limit(0)).where("removed_rows > 0").count() == 0
