"""Removal counts of filters in every order, against running the filters one after another."""

import re
from itertools import permutations

from lookback.llm.filter_audit import audit


def failing(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}


def run_in_turn(docs, labels):
    texts = [(i, text or "", lang or "") for i, text, lang in docs]
    fails = [{k for k, v in (failing(t) | {"E": any(j is not None and i is not None and j < i and t == u for j, u, _ in texts)}).items() if v}
             for i, t, _ in texts]
    rows, shapley = {}, {}
    for part in {lang for _, _, lang in texts}:
        inside = [n for n, row in enumerate(texts) if row[2] == part]
        for order in map("".join, permutations("ABCDE")):
            left = inside
            for step, name in enumerate(order, 1):
                gone = [n for n in left if name in fails[n]]
                left = [n for n in left if name not in fails[n]]
                marks = [labels.get(texts[n][0], (0, 0)) for n in gone]
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
                rows[part, order, step] = [len(left), len(gone), sum(name in fails[n] for n in inside) - len(gone),
                                           sum(fails[n] == {name} for n in inside), sum(q == 1 for q, _ in marks), sum(t == 1 for _, t in marks)]
    return {(*key, *counts, shapley[key[0], key[1][key[2] - 1]]) for key, counts in rows.items()}


def test_counts_equal_filters_run_in_turn(spark):
    long = " ".join(f"word{n}" for n in range(230))
    texts = [long, long, long + " #", "same " * 300, "\tSAME\x0b" * 300, "x", "", None, long.upper(), " a  b\n" * 40_000, long + "\x1c|", long]
    docs = [(n, text, ["en", None, "", "de"][n % 4]) for n, text in enumerate(texts)] + [(3, texts[3], "de"), (None, long, "en"), (-1, "x", "en")]
    labels = {0: (1, 0), 1: (1, 1), 3: (0, 1), 5: (None, 1), 8: (1, None), 11: (1, 1)}
    table = spark.createDataFrame([(*row, 1, "clash") for row in docs], "doc_id long, text string, lang string, n int, part string")
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")
    found = [tuple(r) for r in audit(table, marks).collect()]
    assert len(found) == 3 * 120 * 5
    assert set(found) == run_in_turn(docs, labels)
    assert audit(table.limit(0), marks).count() == 0
    assert {r.toxic_lost for r in audit(table, marks.limit(0)).collect()} == {0}
