"""Near copies, benchmark leaks and repeated passages against brute force."""

import re
from itertools import combinations

import numpy as np
import pytest

from lookback.llm.components import components
from lookback.llm.decontaminate import contained_items
from lookback.llm.repeated_passages import remove_repeats
from lookback.llm.similar_sets import parities, similar_documents


def shingle_set(text, length):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[n:n + length]) for n in range(max(1, len(words) - length + 1))} if words else set()


def linked(texts, length, percent):
    sets = {i: shingle_set(t, length) for i, t in texts}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {(i, len(sets[i]), group[i]) for i in sets}


def test_components_of_chains_stars_and_rings(spark):
    edges = [(n, n + 1) for n in range(100, 140)] + [(7, n) for n in range(8, 60)] + [(70, 71), (71, 72), (72, 70), (5, 5)]
    found = {tuple(r) for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {(n, 100) for n in range(101, 141)} | {(n, 7) for n in range(8, 60)} | {(71, 70), (72, 70)}


@pytest.mark.parametrize(("length", "percent"), [(4, 85), (5, 60), (4, 30)])
def test_near_copies_equal_brute_force(spark, length, percent):
    words = [f"w{n}" for n in range(60)]
    texts = [(100 + n, " ".join(words[:n % 20] + ["new"] * (n % 3) + words[n % 20 + n % 2:])) for n in range(60)]
    texts += [(n, " ".join(f"x{(n * k) % 97}" for k in range(30))) for n in range(1, 30)]
    texts += [(200, None), (201, " "), (202, "one two"), (203, "One\ttwo"), (204, "one"), (205, "z " * 100_000), (206, "z " * 50)]
    docs = spark.createDataFrame([(*t, 1, "clash") for t in texts], "doc_id long, text string, n int, entries string")
    assert {tuple(r) for r in similar_documents(docs, length=length, percent=percent).collect()} == linked(texts, length, percent)
    assert similar_documents(docs.limit(0)).count() == 0


def test_leaks_equal_brute_force(spark):
    items = [(1, "a b c d e f g h i j k l"), (2, "short item"), (3, None), (4, ""), (5, "A b c d e f g x"), (None, "p q r s t u"),
             (6, "f7\t F8 f9"), (7, "f9 f8"), (8, "short")]
    filler = " ".join(f"f{n}" for n in range(3000))
    docs = [(1, f"{filler} a b c d e f g h i j k l {filler}"), (2, "short item"), (3, f"{filler} short item"), (4, None), (5, ""),
            (6, f"{filler} a b c d e f g {filler}"), (7, "A B c d e f g\nh i j k"), (8, filler), (None, "a b c d e f g h i j k l")]
    docs += docs[:1]
    expected = {(d, i) for d, text in docs for i, item in items if d and i and (s := shingle_set(item, 5))
                and len(s & shingle_set(text, min(5, len(item.split())))) >= 0.8 * len(s)}
    found = contained_items(spark.createDataFrame(docs, "doc_id long, text string"),
                            spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted(expected)
    assert {(1, 1), (2, 2), (7, 1)} | {(3, 2), (3, 6), (8, 6), (2, 8)} <= expected and (8, 7) not in expected


def test_only_later_places_lose_a_repeated_passage(spark):
    passage = "It was a cold day in the north. Nobody came to the door! Was the house empty after all? "
    docs = [(1, "First. " + passage + "End one."), (2, passage), (3, "Before it.\n" + passage + passage + "After it."),
            (4, "Yes. No. Why?"), (5, "Yes. No. Why?"), (6, None), (7, ""), (None, passage)]
    found = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS place", "2 AS hash"))
    texts = {r.doc_id: (r.text, r.n_removed) for r in found.collect()}
    assert texts == {1: (docs[0][1], 0), 2: ("", 3), 3: ("Before it.\nAfter it.", 6), 4: (docs[3][1], 0), 5: (docs[4][1], 0),
                     6: (None, 0), 7: ("", 0), None: (passage, 0)}
    assert found.columns == ["doc_id", "text", "place", "hash", "n_removed"]


def test_every_passage_of_two_sentences_or_more_is_cut(spark):
    pair = "The ferry left the harbour before the sun was up. Only two of us saw it go. "
    short = "Up. Down. Left. Right. In. Out. On. Off. Now. Then. Here. There. Gone. "
    tail = "All of the nine lamps along the pier were lit. So it was. We left. "
    docs = [(n, f"Text {n} opens. {passage}Text {n} ends.") for n, passage in enumerate([pair, short, tail] * 2)]
    found = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string"))
    texts = {r.doc_id: (r.text, r.n_removed) for r in found.collect()}
    assert texts == {n: (text, 0) if n < 3 else (f"Text {n} opens. Text {n} ends.", (2, 13, 3)[n - 3]) for n, text in docs}


def test_parity_bits_never_exceed_the_difference():
    rng = np.random.default_rng(3)
    for size in (0, 1, 5, 300, 5000):
        a = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        b = np.union1d(a[size // 7:], rng.integers(0, 2**63, size // 5 + 1, dtype=np.uint64))
        unlike = sum(int(x).bit_count() for x in (parities(a) ^ parities(b)).view(np.uint64))
        assert 0 < unlike <= len(np.setxor1d(a, b))


def test_large_groups_of_changed_copies_equal_brute_force(spark):
    rng = np.random.default_rng(9)
    base = [[f"{g}w{n}" for n in range(120)] for g in range(3)]
    texts = []
    for n in range(240):
        words = list(base[n % 3])
        for place in rng.integers(0, 120, rng.integers(0, 6)):
            words[place] = f"new{rng.integers(0, 40)}"
        texts.append((n, " ".join(words)))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    expected = linked(texts, 4, 85)
    assert 3 < len({group for *_, group in expected}) < 240
    assert {tuple(r) for r in similar_documents(docs, length=4, percent=85).collect()} == expected
