import re

from hypothesis import given, settings
from hypothesis import strategies as st

from lookback.llm import personal_data as pd_


def plain(text):
    """The patterns applied one after another, as they are stated."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 12 <= len(digits) <= 19 and sum(d if n % 2 == 0 else d * 2 - 9 * (d > 4) for n, d in enumerate(digits)) % 10 == 0:
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


@settings(max_examples=2000, deadline=None)
@given(st.text("0123459.@-+ ()aZ_é", max_size=60))
def test_base_spans_are_those_of_the_patterns(text):
    assert pd_.base_spans(text) == plain(text)


# The contact data below is made up for the test.
def test_tagger_adds_spans_and_keeps_the_base(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    tagger = pd_.train(docs)
    number = "(702) 555-0742"
    new = [(n, f"{before} {number} {after}") for n, (before, after) in enumerate(
        [("Eringthe thon of was", "anded there on."), ("The and of erea", "in that. Thon"), ("Einer der enung", "und die.")])]
    new += [(10, None), (11, ""), (12, "No data here at all."), (13, "x " * 200_000 + "a@b.cd")]
    found = {r.doc_id: r for r in pd_.find(spark.createDataFrame(new, "doc_id long, text string"), tagger).collect()}
    assert [[r.text[s.start:s.end] for s in r.spans] for r in (found[n] for n in range(3))].count([number]) >= 2
    assert not found[10].spans + found[11].spans + found[12].spans
    assert [tuple(s) for s in found[13].spans] == [("email", 400_000, 400_006, True)]


def test_without_examples_the_base_spans_remain(spark):
    docs = spark.createDataFrame([("a@b.cd", 1)], "text string, spans int")
    assert pd_.train(docs.limit(0)) is None
    assert [s.end for s in pd_.find(docs, None).first().spans] == [6]
