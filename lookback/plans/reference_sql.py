"""Independent restatements of the jobs in DuckDB SQL, used to check them.

Each constant computes the same result as the job of the same name, over the
input tables registered as views under their own names.  They are written
for a single-machine SQL engine (plain GROUP BY, UNPIVOT, self-joins) and
share no code with the Spark jobs beyond the column lists in
``lookback.spec``, so a wrong Spark plan and a wrong restatement are unlikely to
agree.
"""

from __future__ import annotations

from lookback import spec as S
from lookback.functions.random import uniform_sql
from lookback.plans.monitoring import WINDOW_COLUMNS
from lookback.plans.study import STUDY_FEATURES

_TABLES = [S.profile_table(w) for w in S.WINDOWS]
_NUM = list(S.NUMERIC_PROFILE_COLUMNS)
_DOUBLE = {n for n, t in S.PROFILE_COLUMNS if t.simpleString() == "double"}
_DUCK_TYPE = {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "string": "VARCHAR"}


def _q(c: str) -> str:
    return f'"{c}"'


def _clean(c: str) -> str:
    """A numeric column as DOUBLE with NaN as NULL."""
    return f"CASE WHEN isnan({_q(c)}::DOUBLE) THEN NULL ELSE {_q(c)}::DOUBLE END"


def _survey_cte() -> str:
    pattern = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"

    def parse(col: str) -> str:
        parts = [f"regexp_extract({col}, '{pattern}', {i})" for i in range(1, 6)]
        canon = (f"lpad({parts[0]}, 2, '0') || '/' || lpad({parts[1]}, 2, '0') || '/' || {parts[2]} || ' ' || "
                 f"lpad({parts[3]}, 2, '0') || ':' || {parts[4]}")
        return (f"CASE WHEN regexp_matches({col}, '{pattern}') THEN "
                f"strftime(try_strptime({canon}, '%m/%d/%Y %H:%M'), '%Y%m%d') END")

    return (
        "survey AS (SELECT * FROM (SELECT NULLIF(\"Member_id\", '') AS member_id, "
        f"{parse(chr(34) + 'StartDate' + chr(34))} AS start_date, {parse(chr(34) + 'EndDate' + chr(34))} AS end_date, "
        "NULLIF(\"Stagelabel1\", '') AS stage_label_1, NULLIF(\"Stagelabel2\", '') AS stage_label_2, "
        "NULLIF(\"Stagelabel3\", '') AS stage_label_3 FROM (SELECT DISTINCT * FROM survey_export)) r "
        "WHERE start_date IS NOT NULL OR end_date IS NOT NULL)")


SURVEY_TABLE_SQL = f"WITH {_survey_cte()} SELECT * FROM survey"


def _summary(table: str) -> str:
    cleaned = ", ".join(f"{_clean(c)} AS {_q(c)}" for c in _NUM)
    cols = ", ".join(_q(c) for c in _NUM)
    return (f"SELECT '{table}' AS table_name, column_name, count(v)::BIGINT AS n, min(v) AS min, max(v) AS max, "
            f"avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS stddev "
            f"FROM (SELECT {cleaned} FROM {table}) UNPIVOT INCLUDE NULLS (v FOR column_name IN ({cols})) "
            f"GROUP BY column_name")


FEATURE_SUMMARY_STATS_SQL = " UNION ALL ".join(_summary(t) for t in _TABLES)


def _cardinality(table: str) -> str:
    cols = list(S.CATEGORY_PROFILE_COLUMNS)
    sel = ", ".join(f"{_q(c)}::VARCHAR AS {_q(c)}" for c in cols)
    return (f"SELECT '{table}' AS table_name, column_name, value, count(*)::BIGINT AS rows "
            f"FROM (SELECT {sel} FROM {table}) UNPIVOT INCLUDE NULLS (value FOR column_name IN "
            f"({', '.join(_q(c) for c in cols)})) GROUP BY column_name, value")


CATEGORY_CARDINALITY_SQL = " UNION ALL ".join(_cardinality(t) for t in _TABLES)


def _row_groups(table: str) -> str:
    """Distinct whole rows of a table with their repeat count (NULL equals NULL)."""
    return f"(SELECT *, count(*) AS _k FROM {table} GROUP BY ALL)"


def _partition_counts(table: str) -> str:
    late = ("date_diff('day', try_strptime(snapshot_date_mst_yyyymmdd, '%Y%m%d')::DATE, "
            "try_strptime(run_date_mst_yyyymmdd, '%Y%m%d')::DATE) > 3")
    return (f"SELECT '{table}' AS table_name, snapshot_date_mst_yyyymmdd AS snapshot_date, sum(_k)::BIGINT AS rows, "
            f"count(DISTINCT member_id)::BIGINT AS members, (sum(_k) - count(*))::BIGINT AS repeated_rows, "
            f"coalesce(sum(CASE WHEN {late} THEN _k ELSE 0 END), 0)::BIGINT AS late_rows "
            f"FROM {_row_groups(table)} g GROUP BY snapshot_date_mst_yyyymmdd")


PARTITION_ROW_COUNTS_SQL = " UNION ALL ".join(_partition_counts(t) for t in _TABLES)


def _repeated(table: str) -> str:
    return (f"SELECT '{table}' AS table_name, snapshot_date_mst_yyyymmdd AS snapshot_date, member_id, "
            f"count(*)::BIGINT AS distinct_rows, sum(_k)::BIGINT AS rows FROM {_row_groups(table)} g "
            f"GROUP BY snapshot_date_mst_yyyymmdd, member_id HAVING count(*) >= 2")


REPEATED_PROFILE_KEYS_SQL = " UNION ALL ".join(_repeated(t) for t in _TABLES)

REGISTER_PROFILE_PARTITIONS_SQL = " UNION ALL ".join(
    f"SELECT '{S.profile_table(w)}' AS table_name, {w}::INTEGER AS window_days, "
    f"snapshot_date_mst_yyyymmdd AS snapshot_date, count(*)::BIGINT AS row_count "
    f"FROM {S.profile_table(w)} GROUP BY snapshot_date_mst_yyyymmdd" for w in S.WINDOWS)

_MEAN_METRICS = ["total_ldp_page_views", "total_searches", "total_saved_listings", "total_leads_submitted",
                 "average_ldp_dwell_time_seconds"]


def _member_means(table: str) -> str:
    means = ", ".join(f"avg({_clean(m)}) AS mean_{m}" for m in _MEAN_METRICS)
    return (f"SELECT member_id, count(DISTINCT snapshot_date_mst_yyyymmdd)::BIGINT AS snapshots, {means} "
            f"FROM (SELECT DISTINCT * FROM {table}) GROUP BY member_id")


MEMBER_MEANS_SQL = _member_means("profile_t030") + " ORDER BY member_id"


def _drift() -> str:
    parts = []
    for m in _MEAN_METRICS:
        a, b = f"a.mean_{m}", f"b.mean_{m}"
        d = f"CASE WHEN {a} IS NULL AND {b} IS NULL THEN NULL ELSE abs(coalesce({a}, 0) - coalesce({b}, 0)) END"
        parts.append(f"SELECT '{m}' AS metric, count(*)::BIGINT AS members, count(d)::BIGINT AS n, "
                     f"CASE WHEN count(d) >= 2 THEN stddev_samp(d) END AS std, max(d) AS max_diff "
                     f"FROM (SELECT {d} AS d FROM ma a JOIN mb b USING (member_id))")
    return (f"WITH ma AS ({_member_means('profile_t007')}), mb AS ({_member_means('profile_t030')}) "
            + " UNION ALL ".join(parts))


WINDOW_DRIFT_SQL = _drift()

COMMON_WINDOW_MEMBERS_SQL = "SELECT member_id FROM profile_t007 INTERSECT SELECT member_id FROM profile_t030"

_STUDY_DATE = "20260215"
_STUDY_SELECT = ", ".join(f"p.{_q(c)}" for c in S.STUDY_COLUMNS) + f", s.{_q(S.SCORE)}"
_STUDY_CTE = (f"study AS (SELECT {_STUDY_SELECT} FROM profile_t001 p JOIN transact_score s "
              f"ON p.member_id = s.member_id AND p.snapshot_date_mst_yyyymmdd = s.snapshot_date_mst_yyyymmdd "
              f"WHERE p.snapshot_date_mst_yyyymmdd = '{_STUDY_DATE}' AND p.ldp_dominant_segment = 'for sale')")

STUDY_DATASET_SQL = f"WITH {_STUDY_CTE} SELECT * FROM study"

SCORE_LEAD_CORRELATION_SQL = (
    f"WITH {_STUDY_CTE}, pairs AS (SELECT total_leads_submitted::DOUBLE AS x, {_clean(S.SCORE)} AS y FROM study) "
    "SELECT count(*)::BIGINT AS n, CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y) "
    "THEN corr(y, x) END AS r FROM pairs WHERE x IS NOT NULL AND y IS NOT NULL")


def _votes(x: str, cuts=(0.2, 0.6)) -> str:
    total = " + ".join(f"({x} >= {c})::INTEGER" for c in cuts)
    return f"CASE WHEN {x} IS NULL OR isnan({x}) THEN NULL ELSE {total} END"


SCORE_THRESHOLD_STAGES_SQL = (
    f"WITH {_STUDY_CTE} SELECT member_id, {_q(S.SCORE)}, "
    f"{_votes(_q(S.SCORE) + '::DOUBLE', (0.2, 0.4, 0.6))}::INTEGER AS stage FROM study")

_SCALED = (
    f"scaled AS (SELECT member_id, {_q(S.SCORE)} AS c, "
    "CASE WHEN max(total_saved_listings) OVER () = 0 THEN NULL ELSE total_saved_listings::DOUBLE / "
    "max(total_saved_listings) OVER () END AS s, "
    "CASE WHEN max(total_leads_submitted) OVER () = 0 THEN NULL ELSE total_leads_submitted::DOUBLE / "
    "max(total_leads_submitted) OVER () END AS l FROM study)")

MAJORITY_VOTE_STAGES_SQL = (
    f"WITH {_STUDY_CTE}, {_SCALED}, v AS (SELECT member_id, {_votes('s')} AS sv, {_votes('l')} AS lv, "
    f"{_votes('c')} AS cv, {uniform_sql(3, 'member_id')} AS u FROM scaled) "
    "SELECT member_id, sv::INTEGER AS saved_vote, lv::INTEGER AS lead_vote, cv::INTEGER AS score_vote, "
    "(CASE WHEN sv IS NULL OR lv IS NULL OR cv IS NULL THEN NULL WHEN sv = lv OR sv = cv THEN sv "
    "WHEN lv = cv THEN lv WHEN u < 0.33 THEN sv WHEN u < 0.66 THEN lv ELSE cv END)::INTEGER AS stage FROM v")

TWO_VOTE_STAGES_SQL = (
    f"WITH {_STUDY_CTE}, {_SCALED}, v AS (SELECT member_id, {_votes('s')} AS sv, {_votes('l')} AS lv, "
    f"{uniform_sql(4, 'member_id')} AS u FROM scaled) "
    "SELECT member_id, sv::INTEGER AS saved_vote, lv::INTEGER AS lead_vote, "
    "(CASE WHEN sv IS NULL OR lv IS NULL THEN NULL WHEN sv = lv THEN sv WHEN u < 0.3 THEN sv ELSE lv END)::INTEGER "
    "AS stage FROM v")

RULE_GRID_CLASS_COUNTS_SQL = (
    f"WITH {_STUDY_CTE}, rules AS (SELECT a.t AS t1, b.t AS t2 FROM (VALUES (0.2), (0.4), (0.6), (0.8)) a(t), "
    "(VALUES (0.2), (0.4), (0.6), (0.8)) b(t) WHERE a.t < b.t), "
    f"scores AS (SELECT {_q(S.SCORE)}::DOUBLE AS x FROM study WHERE {_q(S.SCORE)} IS NOT NULL "
    f"AND NOT isnan({_q(S.SCORE)})), "
    "grid AS (SELECT t1, t2, st FROM rules, (VALUES (0), (1), (2)) g(st)), "
    "counts AS (SELECT t1, t2, CASE WHEN x < t1 THEN 0 WHEN x < t2 THEN 1 ELSE 2 END AS st, count(*) AS n "
    "FROM rules, scores GROUP BY ALL), "
    "full_ AS (SELECT g.t1, g.t2, g.st, coalesce(c.n, 0) AS n FROM grid g LEFT JOIN counts c "
    "ON g.t1 = c.t1 AND g.t2 = c.t2 AND g.st = c.st) "
    "SELECT t1::DOUBLE AS t1, t2::DOUBLE AS t2, st::INTEGER AS stage, n::BIGINT AS rows, "
    "(min(n) OVER (PARTITION BY t1, t2) > 0) AS all_classes FROM full_")

_STAGE_ROWS = "(VALUES " + ", ".join(f"('{s}', {i})" for i, s in enumerate(S.STAGES)) + ") st(stage, o)"
_SCORE_DATE = "20260224"
_PRED_CTE = (
    "pred AS (SELECT member_id, stage FROM (SELECT member_id, stage, row_number() OVER (PARTITION BY member_id "
    f"ORDER BY scored_at DESC, stage DESC NULLS LAST) AS rn FROM scored_stage WHERE score_date = '{_SCORE_DATE}') "
    "WHERE rn = 1)")
_PAIRS_CTE = (
    f"{_survey_cte()}, {_PRED_CTE}, pairs AS (SELECT s.stage_label_1 AS actual, p.stage AS predicted "
    f"FROM survey s JOIN pred p ON s.member_id = p.member_id "
    f"WHERE s.stage_label_1 IN (SELECT stage FROM {_STAGE_ROWS}) AND p.stage IN (SELECT stage FROM {_STAGE_ROWS})), "
    f"conf AS (SELECT a.stage AS actual, b.stage AS predicted, a.o AS ao, b.o AS bo, "
    f"(SELECT count(*) FROM pairs WHERE pairs.actual = a.stage AND pairs.predicted = b.stage) AS n "
    f"FROM {_STAGE_ROWS.replace('st(', 'a(')}, {_STAGE_ROWS.replace('st(', 'b(')})")

CONFUSION_MATRIX_SQL = f"WITH {_PAIRS_CTE} SELECT actual, predicted, n::BIGINT AS count FROM conf ORDER BY ao, bo"

CLASS_METRICS_SQL = (
    f"WITH {_PAIRS_CTE}, m AS (SELECT a.stage, a.o, "
    "(SELECT sum(n) FROM conf WHERE actual = a.stage AND predicted = a.stage) AS tp, "
    "(SELECT sum(n) FROM conf WHERE predicted = a.stage) AS predicted, "
    f"(SELECT sum(n) FROM conf WHERE actual = a.stage) AS actual FROM {_STAGE_ROWS.replace('st(', 'a(')}), "
    "pr AS (SELECT *, CASE WHEN predicted > 0 THEN tp::DOUBLE / predicted END AS precision, "
    "CASE WHEN actual > 0 THEN tp::DOUBLE / actual END AS recall FROM m), "
    "f AS (SELECT *, CASE WHEN precision IS NULL OR recall IS NULL OR precision + recall = 0 THEN 0.0 "
    "ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM pr) "
    "SELECT stage, tp::BIGINT AS tp, predicted::BIGINT AS predicted, actual::BIGINT AS actual, precision, recall, "
    "f1, avg(f1) OVER () AS macro_f1 FROM f ORDER BY o")

_RUN_TIME = 1771920000
PUBLISH_STAGE_TTL_SQL = (
    "WITH fresh AS (SELECT member_id, stage FROM (SELECT member_id, stage, row_number() OVER (PARTITION BY member_id "
    f"ORDER BY scored_at DESC, stage DESC) AS rn FROM scored_stage WHERE score_date = '{_SCORE_DATE}' "
    "AND stage IS NOT NULL) WHERE rn = 1), "
    f"store AS (SELECT member_id, stage AS value, ({_RUN_TIME} + 604800)::BIGINT AS ttl FROM fresh "
    "UNION ALL SELECT member_id, value, ttl FROM published_stage WHERE member_id NOT IN (SELECT member_id FROM fresh)) "
    f"SELECT member_id, value, ttl FROM store WHERE ttl > {_RUN_TIME}")

STREAM_PUBLISH_STAGES_SQL = (
    "WITH writes AS (SELECT member_id, value, ttl::BIGINT AS ttl FROM published_stage UNION ALL "
    "SELECT member_id, stage, (date_diff('second', TIMESTAMP '1970-01-01 00:00:00', scored_at) + 604800)::BIGINT "
    "FROM scored_stage WHERE stage IS NOT NULL) "
    "SELECT member_id, value, ttl FROM (SELECT *, row_number() OVER (PARTITION BY member_id "
    "ORDER BY ttl DESC, value DESC) AS rn FROM writes) WHERE rn = 1")

_STUDY_FEATURES = list(STUDY_FEATURES)
_STUDY_LONG = (
    "long AS (SELECT * FROM (SELECT row_number() OVER () AS rid, "
    + ", ".join(f"{_clean(c)} AS {_q(c)}" for c in _STUDY_FEATURES)
    + " FROM study) UNPIVOT INCLUDE NULLS (v FOR column_name IN ("
    + ", ".join(_q(c) for c in _STUDY_FEATURES) + ")))")

DESCRIBE_FEATURES_SQL = (
    f"WITH {_STUDY_CTE}, {_STUDY_LONG} SELECT column_name, count(v)::BIGINT AS count, avg(v) AS mean, "
    "CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, "
    "quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM long GROUP BY column_name")


def _impute_median() -> str:
    meds = ", ".join(f"median({_clean(c)}) AS {_q(c)}" for c in _STUDY_FEATURES)
    types = dict(S.PROFILE_COLUMNS)
    out = ["s.member_id"]
    for c in _STUDY_FEATURES:
        t = types.get(c)
        kind = t.simpleString() if t is not None else "double"
        if kind == "double":
            out.append(f"CASE WHEN s.{_q(c)} IS NULL OR isnan(s.{_q(c)}) THEN m.{_q(c)} ELSE s.{_q(c)} END AS {_q(c)}")
        else:
            out.append(f"coalesce(s.{_q(c)}, trunc(m.{_q(c)})::{_DUCK_TYPE[kind]})::{_DUCK_TYPE[kind]} AS {_q(c)}")
    return f"WITH {_STUDY_CTE}, m AS (SELECT {meds} FROM study) SELECT {', '.join(out)} FROM study s, m"


IMPUTE_MEDIAN_SQL = _impute_median()


def _pair_grid(columns: list[str], alias: str = "pg") -> str:
    rows = ", ".join(f"('{a}', '{b}')" for i, a in enumerate(columns) for b in columns[i + 1:])
    return f"(VALUES {rows}) {alias}(col_a, col_b)"


FEATURE_CORRELATION_MATRIX_SQL = (
    f"WITH {_STUDY_CTE}, {_STUDY_LONG}, "
    "pairs AS (SELECT a.column_name AS col_a, b.column_name AS col_b, a.v AS x, b.v AS y FROM long a "
    "JOIN long b ON a.rid = b.rid WHERE a.v IS NOT NULL AND b.v IS NOT NULL), "
    "agg AS (SELECT col_a, col_b, count(*) AS n, CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y) "
    "THEN corr(y, x) END AS r FROM pairs GROUP BY col_a, col_b) "
    f"SELECT g.col_a, g.col_b, coalesce(agg.n, 0)::BIGINT AS n, agg.r FROM {_pair_grid(_STUDY_FEATURES, 'g')} "
    "LEFT JOIN agg ON g.col_a = agg.col_a AND g.col_b = agg.col_b")

_BEHAVIOUR = list(S.BEHAVIOUR_COLUMNS)
_SEGMENT_DATE = "20260221"


def _segment_corr(w: int) -> str:
    t = S.profile_table(w)
    sel = ", ".join(f"{_clean(c)} AS {_q(c)}" for c in _BEHAVIOUR)
    return (
        f"SELECT {w}::INTEGER AS window_days, g.segment, g.col_a, g.col_b, coalesce(a.n, 0)::BIGINT AS n, a.r FROM "
        f"((SELECT DISTINCT ldp_dominant_segment AS segment FROM {t} WHERE snapshot_date_mst_yyyymmdd = "
        f"'{_SEGMENT_DATE}' AND ldp_dominant_segment IN ('for sale', 'not for sale', 'for rent', 'no_segment')) seg "
        f"CROSS JOIN {_pair_grid(_BEHAVIOUR)}) g LEFT JOIN (SELECT a.segment, a.column_name AS col_a, "
        "b.column_name AS col_b, count(*) AS n, CASE WHEN count(*) >= 2 AND min(a.v) < max(a.v) AND "
        "min(b.v) < max(b.v) THEN corr(b.v, a.v) END AS r FROM "
        f"(UNPIVOT (SELECT row_number() OVER () AS rid, ldp_dominant_segment AS segment, {sel} FROM (SELECT DISTINCT * "
        f"FROM {t} WHERE snapshot_date_mst_yyyymmdd = '{_SEGMENT_DATE}' AND ldp_dominant_segment IN "
        "('for sale', 'not for sale', 'for rent', 'no_segment'))) ON " + ", ".join(_q(c) for c in _BEHAVIOUR)
        + " INTO NAME column_name VALUE v) a JOIN (UNPIVOT (SELECT row_number() OVER () AS rid, "
        f"{sel} FROM (SELECT DISTINCT * FROM {t} WHERE snapshot_date_mst_yyyymmdd = '{_SEGMENT_DATE}' AND "
        "ldp_dominant_segment IN ('for sale', 'not for sale', 'for rent', 'no_segment'))) ON "
        + ", ".join(_q(c) for c in _BEHAVIOUR) + " INTO NAME column_name VALUE v) b ON a.rid = b.rid "
        "GROUP BY a.segment, a.column_name, b.column_name) a "
        "ON g.segment = a.segment AND g.col_a = a.col_a AND g.col_b = a.col_b")


SEGMENT_CORRELATION_SQL = " UNION ALL ".join(_segment_corr(w) for w in S.WINDOWS)


def _unambiguous(table: str) -> str:
    return (f"(SELECT * FROM (SELECT DISTINCT * FROM {table}) d WHERE (member_id, snapshot_date_mst_yyyymmdd) NOT IN "
            f"(SELECT (member_id, snapshot_date_mst_yyyymmdd) FROM (SELECT DISTINCT * FROM {table}) "
            "GROUP BY member_id, snapshot_date_mst_yyyymmdd HAVING count(*) > 1))")


def _cross_window(a: int, b: int) -> str:
    parts = []
    for c in _BEHAVIOUR:
        x, y = f"{_clean('a_' + c)}", f"{_clean('b_' + c)}"
        parts.append(
            f"SELECT {a}::INTEGER AS window_a, {b}::INTEGER AS window_b, '{c}' AS column_name, "
            f"count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)::BIGINT AS n, "
            f"CASE WHEN count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) >= 2 "
            f"AND min(x) FILTER (WHERE y IS NOT NULL) < max(x) FILTER (WHERE y IS NOT NULL) "
            f"AND min(y) FILTER (WHERE x IS NOT NULL) < max(y) FILTER (WHERE x IS NOT NULL) "
            f"THEN corr(y, x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) END AS r "
            f"FROM (SELECT {x} AS x, {y} AS y FROM j{a}_{b})")
    sel_a = ", ".join(f"p.{_q(c)} AS {_q('a_' + c)}" for c in _BEHAVIOUR)
    sel_b = ", ".join(f"q.{_q(c)} AS {_q('b_' + c)}" for c in _BEHAVIOUR)
    cte = (f"j{a}_{b} AS (SELECT {sel_a}, {sel_b} FROM {_unambiguous(S.profile_table(a))} p JOIN "
           f"{_unambiguous(S.profile_table(b))} q ON p.member_id = q.member_id AND "
           "p.snapshot_date_mst_yyyymmdd = q.snapshot_date_mst_yyyymmdd)")
    return cte, " UNION ALL ".join(parts)


def _cross_window_all() -> str:
    ctes, bodies = [], []
    for a, b in ((90, 30), (30, 7), (7, 1)):
        cte, body = _cross_window(a, b)
        ctes.append(cte)
        bodies.append(body)
    return "WITH " + ", ".join(ctes) + " " + " UNION ALL ".join(bodies)


CROSS_WINDOW_CORRELATION_SQL = _cross_window_all()

_SAMPLE_KEY = "member_id || ':' || snapshot_date_mst_yyyymmdd"
EXACT_ROW_SAMPLE_SQL = (
    "SELECT member_id, snapshot_date_mst_yyyymmdd, consumer_score_probablity_to_transact FROM "
    f"(SELECT *, row_number() OVER (ORDER BY {uniform_sql(1, _SAMPLE_KEY)}, "
    "consumer_score_probablity_to_transact ASC NULLS FIRST) AS rn FROM transact_score) "
    "WHERE rn <= (SELECT round_even(count(*) * 0.0005, 0) FROM transact_score)")

FEATURE_RECONCILIATION_SQL = (
    "SELECT NULL::VARCHAR AS member_id, NULL::VARCHAR AS column_name, NULL::VARCHAR AS first_value, "
    "NULL::VARCHAR AS second_value WHERE false")

REQUIRED_SNAPSHOT_DATES_SQL = (
    f"WITH {_survey_cte()}, days AS (SELECT DISTINCT strftime(strptime(start_date, '%Y%m%d') + "
    "INTERVAL (o) DAY, '%Y%m%d') AS snapshot_date FROM survey, range(-2, 3) r(o) "
    "WHERE member_id IS NOT NULL AND start_date IS NOT NULL) SELECT snapshot_date, ("
    + " AND ".join(f"snapshot_date IN (SELECT snapshot_date_mst_yyyymmdd FROM {t})" for t in _TABLES)
    + ") AS available FROM days")

PROFILE_DATE_RANGE_SQL = (
    "SELECT * FROM profile_t030 WHERE most_recent_srp_visit_date >= TIMESTAMP '2026-02-10 00:00:00' "
    "AND most_recent_srp_visit_date < TIMESTAMP '2026-02-15 00:00:00'")

REQUIRE_NON_NULL_SQL = (
    "SELECT * FROM profile_t007 WHERE total_ldp_page_views IS NOT NULL AND total_searches IS NOT NULL "
    "AND total_leads_submitted IS NOT NULL")


def _matrix_cte(snapshot: str, training: bool) -> str:
    """The feature matrix of one snapshot, as CTEs ending in ``matrix``."""
    spec = S.TRAINING_SPEC if training else S.SERVING_SPEC
    types = dict(S.PROFILE_COLUMNS)
    ctes = []
    for w in spec.windows:
        ctes.append(f"d{w} AS (SELECT DISTINCT * FROM {S.profile_table(w)} "
                    f"WHERE snapshot_date_mst_yyyymmdd = '{snapshot}')")
    amb = " UNION ".join(f"SELECT member_id FROM d{w} GROUP BY member_id HAVING count(*) > 1" for w in spec.windows)
    keys = " UNION ".join(f"SELECT member_id FROM d{w}" for w in spec.windows)
    ctes.append(f"members AS (SELECT member_id FROM ({keys}) WHERE member_id NOT IN ({amb}))")
    for w in spec.windows:
        s = S.suffix(w)
        cols = [f"member_id AS member_id_{s}", f"snapshot_date_mst_yyyymmdd AS snapshot_date_mst_yyyymmdd_{s}"]
        for f in spec.features:
            src = _q(f.source)
            kind = types[f.source].simpleString()
            if f.kind == "flag":
                e = f"CASE WHEN trim({src}) = '{f.value}' THEN 1 ELSE 0 END::INTEGER"
            elif f.kind in ("fill", "cap"):
                miss = f"{src} IS NULL" + (f" OR isnan({src})" if kind == "double" else "")
                e = f"CASE WHEN {miss} THEN 0 ELSE {src} END"
                if f.kind == "cap":
                    e = f"CASE WHEN ({e}) > {spec.cap} THEN {spec.cap} ELSE ({e}) END"
                e = f"({e})::{_DUCK_TYPE[kind]}"
            else:
                e = src
            cols.append(f"{e} AS {f.name}_{s}")
        ctes.append(f"f{w} AS (SELECT {', '.join(cols)} FROM d{w})")
    day = f"strptime('{snapshot}', '%Y%m%d')"
    head = ["m.member_id"]
    if training:
        head.append(f"'{snapshot}' AS snapshot_date_mst_yyyymmdd")
    head += [f"month({day})::INTEGER AS snapshot_month", f"day({day})::INTEGER AS snapshot_day_of_month",
             f"(dayofweek({day}) + 1)::INTEGER AS snapshot_day_of_week"]
    body = []
    for w in spec.windows:
        s = S.suffix(w)
        if training:
            body += [f"f{w}.member_id_{s}", f"f{w}.snapshot_date_mst_yyyymmdd_{s}"]
        for f in spec.features:
            c = f"f{w}.{f.name}_{s}"
            if training:
                body.append(c)
            else:
                kind = "int" if f.kind == "flag" else types[f.source].simpleString()
                miss = f"{c} IS NULL" + (f" OR isnan({c})" if kind == "double" else "")
                body.append(f"(CASE WHEN {miss} THEN 0 ELSE {c} END)::{_DUCK_TYPE[kind]} AS {f.name}_{s}")
    joins = " ".join(f"LEFT JOIN f{w} ON m.member_id = f{w}.member_id_{S.suffix(w)}" for w in spec.windows)
    ctes.append(f"matrix AS (SELECT {', '.join(head + body)} FROM members m {joins})")
    return ", ".join(ctes)


SERVING_FEATURE_EXPORT_SQL = f"WITH {_matrix_cte('20260221', False)} SELECT * FROM matrix"
TRAINING_FEATURE_SNAPSHOT_SQL = f"WITH {_matrix_cte('20260221', True)} SELECT * FROM matrix"
ANY_WINDOW_FOR_SALE_SQL = (f"WITH {_matrix_cte('20260221', True)} SELECT * FROM matrix WHERE "
                           + " OR ".join(f"coalesce(ldp_dominant_segment_for_sale_{S.suffix(w)} = 1, false)"
                                         for w in S.WINDOWS))

_SERVING_FEATURES = S.SERVING_SPEC.all_feature_names()
FEATURE_MEDIANS_SQL = (
    f"WITH {_matrix_cte('20260221', False)} SELECT column_name, median(v::DOUBLE) AS median FROM "
    f"(UNPIVOT (SELECT {', '.join(c + '::DOUBLE AS ' + c for c in _SERVING_FEATURES)} FROM matrix) ON "
    f"{', '.join(_SERVING_FEATURES)} INTO NAME column_name VALUE v) GROUP BY column_name")

_DWELL = [f"average_ldp_dwell_time_seconds_{S.suffix(w)}" for w in S.WINDOWS]
DWELL_HISTOGRAM_SQL = (
    f"WITH {_matrix_cte('20260221', False)}, long AS (UNPIVOT (SELECT {', '.join(_DWELL)} FROM matrix) ON "
    f"{', '.join(_DWELL)} INTO NAME column_name VALUE v), rng AS (SELECT column_name, min(v) AS lo, max(v) AS hi "
    "FROM long GROUP BY column_name), binned AS (SELECT l.column_name, CASE WHEN r.hi = r.lo THEN 1 ELSE "
    "least(floor((l.v - r.lo) / ((r.hi - r.lo) / 20))::INTEGER + 1, 20) END AS bin FROM long l JOIN rng r "
    "USING (column_name)), counts AS (SELECT column_name, bin, count(*) AS n FROM binned GROUP BY ALL) "
    "SELECT r.column_name, b.bin::INTEGER AS bin, r.lo + (b.bin - 1) * (r.hi - r.lo) / 20 AS lower, "
    "CASE WHEN b.bin = 20 THEN r.hi ELSE r.lo + b.bin * (r.hi - r.lo) / 20 END AS upper, "
    "coalesce(c.n, 0)::BIGINT AS count FROM rng r CROSS JOIN range(1, 21) b(bin) "
    "LEFT JOIN counts c ON c.column_name = r.column_name AND c.bin = b.bin")


def _trend() -> str:
    parts = []
    for w in S.WINDOWS:
        s = S.suffix(w)
        x, y = f"total_saved_listings_{s}::DOUBLE", f"total_leads_submitted_{s}::DOUBLE"
        norm = f"sqrt({x} * {x} + {y} * {y})"
        xs = f"CASE WHEN {norm} = 0 THEN 0.0 ELSE {x} / {norm} END"
        ys = f"CASE WHEN {norm} = 0 THEN 0.0 ELSE {y} / {norm} END"
        parts.append(f"SELECT {w}::INTEGER AS window_days, count(*)::BIGINT AS n, "
                     "CASE WHEN regr_sxx(ys, xs) > 0 THEN regr_slope(ys, xs) END AS slope, "
                     "CASE WHEN regr_sxx(ys, xs) > 0 THEN regr_intercept(ys, xs) END AS intercept "
                     f"FROM (SELECT {xs} AS xs, {ys} AS ys FROM matrix)")
    return f"WITH {_matrix_cte('20260221', False)} " + " UNION ALL ".join(parts)


LEADS_SAVES_TREND_SQL = _trend()


_ONE_SCORE = (
    "one AS (SELECT member_id, snapshot_date_mst_yyyymmdd AS d, min(x) AS x FROM (SELECT member_id, snapshot_date_mst_yyyymmdd, "
    "CASE WHEN isnan(consumer_score_probablity_to_transact) THEN NULL ELSE consumer_score_probablity_to_transact END AS x "
    "FROM transact_score) GROUP BY ALL HAVING count(DISTINCT x) = 1)")

STAGE_JOURNEYS_SQL = (
    f"WITH {_ONE_SCORE}, staged AS (SELECT member_id, d, (x >= 0.2)::INTEGER + (x >= 0.4)::INTEGER + (x >= 0.6)::INTEGER AS stage FROM one), "
    "numbered AS (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY d) - row_number() OVER (PARTITION BY member_id, stage "
    "ORDER BY d) AS island FROM staged), "
    "runs AS (SELECT member_id, stage, min(d) AS first_date, max(d) AS last_date, count(*) AS dates FROM numbered "
    "GROUP BY member_id, stage, island) "
    "SELECT member_id, (row_number() OVER w)::INTEGER AS spell, stage, first_date, last_date, dates, "
    "lead(stage) OVER w AS next_stage FROM runs WINDOW w AS (PARTITION BY member_id ORDER BY first_date)")


def _distinct_days(table: str, columns: list[str]) -> str:
    """Each member's day once, without those that have different rows."""
    kept = ", ".join(f"any_value({c}) AS {c}" for c in columns)
    return (f"SELECT member_id, strptime(snapshot_date_mst_yyyymmdd, '%Y%m%d')::DATE AS d, count(*) AS k, {kept} "
            f"FROM (SELECT DISTINCT * FROM {table}) GROUP BY ALL")


SCORE_LEAD_LIFT_SQL = (
    f"WITH {_ONE_SCORE}, leads AS ({_distinct_days('profile_t007', ['total_leads_submitted'])}), "
    "m AS (SELECT o.d, o.member_id, o.x, coalesce(l.total_leads_submitted, 0) > 0 AS hit FROM one o LEFT JOIN leads l "
    "ON l.member_id = o.member_id AND l.d = strptime(o.d, '%Y%m%d')::DATE + 7 WHERE coalesce(l.k, 1) = 1 "
    "AND strptime(o.d, '%Y%m%d')::DATE + 7 IN (SELECT d FROM leads)), "
    "r AS (SELECT *, (1 + 10 * (row_number() OVER (PARTITION BY d ORDER BY x DESC, member_id) - 1) "
    "// count(*) OVER (PARTITION BY d))::INTEGER AS decile, "
    "avg(hit::INTEGER) OVER (PARTITION BY d) AS share FROM m) "
    "SELECT d AS snapshot_date, decile, count(*) AS members, avg(x) AS mean_score, count(*) FILTER (WHERE hit) AS converted, "
    "avg(hit::INTEGER) AS rate, CASE WHEN min(share) > 0 THEN avg(hit::INTEGER) / min(share) END AS lift FROM r GROUP BY d, decile")


def _days_of(dates: str, length: int) -> str:
    """Dates of a table of dates that have all days of their window."""
    return (f"SELECT a.d FROM (SELECT DISTINCT d FROM {dates}) a JOIN (SELECT DISTINCT d FROM {dates}) b "
            f"ON b.d BETWEEN a.d - {length - 1} AND a.d GROUP BY a.d HAVING count(*) = {length}")


def _rollup() -> str:
    metrics = ["total_ldp_page_views", "total_searches", "total_leads_submitted"]
    each = " UNION ALL ".join(
        f"SELECT e.d, e.member_id, '{m}' AS metric, e.days, e.ties, e.{m} AS expected, w.k, CASE WHEN w.k IS NOT NULL THEN "
        f"coalesce(w.{m}, 0) END AS stored FROM e LEFT JOIN w ON w.d = e.d AND w.member_id = e.member_id" for m in metrics)
    sums = ", ".join(f"sum(coalesce(b.{m}, 0)) FILTER (WHERE b.k IS NOT NULL) AS {m}" for m in metrics)
    return (
        f"WITH b AS ({_distinct_days('profile_t001', metrics)}), w AS ({_distinct_days('profile_t007', metrics)}), "
        f"dates AS ({_days_of('b', 7)} INTERSECT SELECT d FROM w), "
        "members AS (SELECT member_id FROM b UNION SELECT member_id FROM w), "
        f"e AS (SELECT t.d, m.member_id, count(b.k) AS days, max(b.k) AS ties, {sums} FROM dates t CROSS JOIN members m "
        "LEFT JOIN b ON b.member_id = m.member_id AND b.d BETWEEN t.d - 6 AND t.d GROUP BY ALL) "
        "SELECT strftime(d, '%Y%m%d') AS snapshot_date, member_id, metric, expected::BIGINT AS expected, stored::BIGINT AS stored "
        f"FROM ({each}) WHERE coalesce(ties, 1) = 1 AND coalesce(k, 1) = 1 AND expected IS DISTINCT FROM stored")


WINDOW_ROLLUP_CHECK_SQL = _rollup()


def _new_window(length: int) -> str:
    sums, low, high = [[c for c in WINDOW_COLUMNS[4:] if c.startswith(start)] for start in
                       (("total_", "submitted_"), ("minimum_", "first_"), ("maximum_", "most_recent_"))]
    how = {c: "sum" for c in sums} | {c: "min" for c in low} | {c: "max" for c in high}
    types = {c: _DUCK_TYPE.get(t.simpleString(), "TIMESTAMP") for c, t in S.PROFILE_COLUMNS}
    merged = ", ".join(f"{how[c]}({c})::{types[c]} AS {c}" for c in WINDOW_COLUMNS[4:])
    return (
        f"WITH b AS ({_distinct_days('profile_t001', ['ldp_dominant_segment', *WINDOW_COLUMNS[4:]])}), dates AS ({_days_of('b', length)}), "
        f"r AS (SELECT t.d AS day, b.* FROM dates t JOIN b ON b.d BETWEEN t.d - {length - 1} AND t.d), "
        "s AS (SELECT day, member_id, trim(ldp_dominant_segment) AS s, sum(coalesce(total_ldp_page_views, 0)) AS n FROM r "
        "WHERE ldp_dominant_segment IS NOT NULL GROUP BY ALL), "
        "top AS (SELECT day, member_id, s FROM s QUALIFY row_number() OVER (PARTITION BY day, member_id ORDER BY n DESC, s) = 1) "
        "SELECT strftime(r.day, '%Y%m%d') AS snapshot_date, r.member_id, count(*)::INTEGER AS active_days, any_value(top.s) AS ldp_dominant_segment, "
        f"{merged} FROM r LEFT JOIN top ON top.day = r.day AND top.member_id = r.member_id GROUP BY r.day, r.member_id HAVING max(k) = 1")


NEW_WINDOW_PROFILE_SQL = _new_window(14)


_LOOKING = (
    f"{_PRED_CTE}, prof AS (SELECT member_id, any_value(srp_dominant_state) AS state, any_value(srp_dominant_city) AS city, "
    "any_value(split_part(srp_dominant_zip, '-', 1)) AS zip, any_value(median_ldp_listing_current_price) AS price "
    "FROM (SELECT DISTINCT * FROM profile_t030 WHERE snapshot_date_mst_yyyymmdd = '20260221') GROUP BY member_id HAVING count(*) = 1), "
    "looking AS (SELECT prof.*, stage, CASE WHEN NOT isnan(price) THEN price END AS known FROM prof JOIN pred USING (member_id) "
    f"WHERE stage IN (SELECT stage FROM {_STAGE_ROWS}))")
MARKET_STAGE_DEMAND_SQL = f"WITH {_LOOKING} " + " UNION ALL ".join(
    f"SELECT '{level}' AS level, state, {city} AS city, {zip_code} AS zip, count(*) AS members, "
    + ", ".join(f"count(*) FILTER (WHERE stage = '{s}') AS {s.lower().replace(' ', '_')}" for s in S.STAGES)
    + f", median(known) AS median_price FROM looking GROUP BY {places}"
    for level, city, zip_code, places in (("state", "NULL", "NULL", "state"), ("city", "city", "NULL", "state, city"),
                                          ("zip", "city", "zip", "state, city, zip")))


def reference_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL computing the same result."""
    return {
        "survey_ingest": SURVEY_TABLE_SQL,
        "serving_feature_export": SERVING_FEATURE_EXPORT_SQL,
        "training_feature_snapshot": TRAINING_FEATURE_SNAPSHOT_SQL,
        "any_window_for_sale": ANY_WINDOW_FOR_SALE_SQL,
        "feature_summary_stats": FEATURE_SUMMARY_STATS_SQL,
        "category_cardinality": CATEGORY_CARDINALITY_SQL,
        "partition_row_counts": PARTITION_ROW_COUNTS_SQL,
        "repeated_profile_keys": REPEATED_PROFILE_KEYS_SQL,
        "register_profile_partitions": REGISTER_PROFILE_PARTITIONS_SQL,
        "member_means": MEMBER_MEANS_SQL,
        "window_drift": WINDOW_DRIFT_SQL,
        "common_window_members": COMMON_WINDOW_MEMBERS_SQL,
        "study_dataset": STUDY_DATASET_SQL,
        "score_lead_correlation": SCORE_LEAD_CORRELATION_SQL,
        "score_threshold_stages": SCORE_THRESHOLD_STAGES_SQL,
        "majority_vote_stages": MAJORITY_VOTE_STAGES_SQL,
        "two_vote_stages": TWO_VOTE_STAGES_SQL,
        "rule_grid_class_counts": RULE_GRID_CLASS_COUNTS_SQL,
        "confusion_matrix": CONFUSION_MATRIX_SQL,
        "class_metrics": CLASS_METRICS_SQL,
        "publish_stage_ttl": PUBLISH_STAGE_TTL_SQL,
        "stream_publish_stages": STREAM_PUBLISH_STAGES_SQL,
        "describe_features": DESCRIBE_FEATURES_SQL,
        "impute_median": IMPUTE_MEDIAN_SQL,
        "feature_correlation_matrix": FEATURE_CORRELATION_MATRIX_SQL,
        "segment_correlation": SEGMENT_CORRELATION_SQL,
        "cross_window_correlation": CROSS_WINDOW_CORRELATION_SQL,
        "exact_row_sample": EXACT_ROW_SAMPLE_SQL,
        "feature_reconciliation": FEATURE_RECONCILIATION_SQL,
        "required_snapshot_dates": REQUIRED_SNAPSHOT_DATES_SQL,
        "profile_date_range": PROFILE_DATE_RANGE_SQL,
        "require_non_null": REQUIRE_NON_NULL_SQL,
        "feature_medians": FEATURE_MEDIANS_SQL,
        "dwell_histogram": DWELL_HISTOGRAM_SQL,
        "leads_saves_trend": LEADS_SAVES_TREND_SQL,
        "stage_journeys": STAGE_JOURNEYS_SQL,
        "score_lead_lift": SCORE_LEAD_LIFT_SQL,
        "window_rollup_check": WINDOW_ROLLUP_CHECK_SQL,
        "new_window_profile": NEW_WINDOW_PROFILE_SQL,
        "market_stage_demand": MARKET_STAGE_DEMAND_SQL,
    }
