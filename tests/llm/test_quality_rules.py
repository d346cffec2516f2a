"""Counts of the quality rules against a plain count of each text, and what the forest keeps of held-out texts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from lookback.llm.quality_rules import fit, labelled_counts, limit, screen, statistics


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(zip(words, words[1:], words[2:], strict=False))
    inside = {n + k for n, run in enumerate(zip(words, words[1:], words[2:], strict=False)) if runs[run] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside),
            len(re.findall("[A-Z]", text))]


def test_statistics_equal_a_plain_count():
    draw = random.Random(4)
    texts = [None, "", " \n\t", "a", "a b", "a b c", "a b c a b c", "a b A B a b", "x x x x", "é ü\x1c é  #*\r\n#*\r\n", "\x0b\x0c|"]
    texts += ["".join(draw.choice("ab A\n#é") for _ in range(n)) for n in range(200)] + ["one two three " * 50_000, "w" * 600_000 + " w"]
    assert statistics(pa.array(texts)).tolist() == [counted(t) for t in texts]
    assert statistics(pa.array(texts)[5:9]).tolist() == [counted(t) for t in texts[5:9]]


def test_odd_texts_go_and_plain_ones_stay(spark):
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 9)))
    plain = lambda: " ".join(word().capitalize() if n % 9 == 0 else word() for n in range(draw.randint(60, 200)))
    junk = lambda: " ".join(word() + "$$%" for _ in range(draw.randint(60, 200)))
    docs = [(n, junk() if n % 8 == 0 else plain()) for n in range(1200)] + [(2000, None), (2001, "short"), (2002, "a b c " * 40), (None, plain())]
    labels = [(n, int(n % 8 > 0)) for n in range(600)] + [(None, 0), (3, None), (5000, 0)]
    table = spark.createDataFrame([(*d, "clash", 7) for d in docs], "doc_id long, text string, kept string, n_words int")
    marks = spark.createDataFrame(labels, "doc_id long, quality int")
    found = {r.doc_id: r for r in screen(table, fit(table, marks)).collect()}
    assert len(found) == len(docs) and "text" not in next(iter(found.values())).asDict()
    assert [found[n].kept for n in (2000, 2001, 2002)] == [False] * 3 and found[2002].base_failed
    held_out = range(600, 1200)
    assert np.mean([found[n].kept for n in held_out if n % 8]) > 0.98
    assert np.mean([found[n].kept for n in held_out if n % 8 == 0]) < 0.05
    unlabelled = screen(table, fit(table, marks.limit(0))).collect()
    assert all(r.kept != r.base_failed for r in unlabelled)
    assert screen(table.limit(0), fit(table.limit(0), marks)).count() == 0


def test_limit_spares_good_texts():
    assert limit(np.array([0.1, 0.2]), np.array([]), 0.1) == np.inf
    assert limit(np.array([0.5] * 9), np.array([0.5, 0.4]), 0.1) == np.inf
    assert 0.2 < limit(np.array([0.1, 0.2]), np.array([0.6, 0.7]), 0.1) < 0.6


def test_every_labelled_text_sets_the_limit(spark):
    # Made-up words; one text in ten has symbols, few enough that good and bad texts overlap.
    words = "transform(sequence(1, 60), n -> concat(left(md5(concat(id, ':', n)), 1 + hash(id, n) % 4 + 4), if(id % 10 = 0 and n % 20 = 0, '$', '')))"
    docs = spark.range(24_000).selectExpr("id doc_id", f"array_join({words}, ' ') text")
    model = fit(docs, docs.selectExpr("doc_id", "int(doc_id % 10 > 0) quality"), trees=20)
    found = screen(docs, model).where("not base_failed").select("doc_id", "odd").toArrow()
    bad = found["doc_id"].to_numpy() % 10 == 0
    odd = found["odd"].to_numpy()
    assert len(odd) > 20_000 and abs(model.most - limit(odd[~bad], odd[bad], 0.005)) < 1e-5


def test_texts_are_counted_before_they_meet_their_labels(spark):
    docs = spark.createDataFrame([(1, "a b $"), (2, None), (3, "A"), (3, "A"), (None, "b")], "doc_id long, text string")
    marks = spark.createDataFrame([(1, 0), (1, 1), (2, 0), (3, 1), (4, 1), (None, 1)], "doc_id long, quality int")
    found = labelled_counts(docs, marks)
    assert sorted((r.id, r.quality, r.stats) for r in found.collect()) == [
        (1, 1, counted("a b $")), (2, 0, counted(None)), (3, 1, counted("A")), (3, 1, counted("A"))]
    # The plan lists a join above its inputs: counting below it keeps whole texts out of the shuffle.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("MapInArrow")
