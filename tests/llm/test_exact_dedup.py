import hashlib
import re
from collections import defaultdict

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from lookback.llm.exact_dedup import Fingerprint, duplicate_groups, same_text


@given(st.binary(max_size=60), st.binary(max_size=60))
def test_fingerprint_of_parts_is_that_of_the_whole(a, b):
    assert Fingerprint.of(a) + Fingerprint.of(b) == Fingerprint.of(a + b)


def test_comparison_reads_past_white_space_and_sees_a_late_difference():
    long = "ab c" * 200_000
    assert same_text(pa.scalar(" " * 300_000 + long), pa.scalar(long.replace(" ", "\n\t")))
    assert not same_text(pa.scalar(long), pa.scalar(long + "x"))
    assert same_text(pa.scalar(None, pa.string()), pa.scalar(" \n"))


def brute_force(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i is None, i))
    return {(i, min(found)[2], len(found), i == min(found)[2], hashlib.sha256(text.encode()).hexdigest())
            for text, found in groups.items() for _, _, i in found}


def test_groups_equal_a_brute_force_grouping(spark):
    rows = [(1, "a b"), (2, "ab"), (3, "a b"), (4, None), (5, ""), (6, " \n"), (7, "é x"), (8, "éx "), (None, "solo"),
            (9, "x" * 700_000), (10, "x" * 350_000 + " " + "x" * 350_000)] + [(n, "copy  " + " " * (n % 3)) for n in range(20, 60)]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, sha string, size int")
    found = duplicate_groups(docs)
    assert {tuple(r) for r in found.collect()} == brute_force(rows)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert duplicate_groups(docs.limit(0)).count() == 0


def test_repeated_rows_count_in_their_group(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a ")], "doc_id long, text string")
    assert sorted(tuple(r)[:4] for r in duplicate_groups(docs).collect()) == [(1, 2, 3, False)] * 2 + [(2, 2, 3, True)]
