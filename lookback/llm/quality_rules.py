"""Rules on how a text is written, and a forest that finds texts odd in ways no single rule names.

Random splits of the rules' statistics set an unusual text apart after few of them
(isolation forest, Liu, Ting and Zhou).  How few is too few is read off labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookback.llm.text import U64, WHITE_SPACE, extended, mix, shingles, slices, utf8, word_spans

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")
SYMBOLS = b"#*$%&|<>"
STEPS = 100_000


def repeated_words(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per row, the words in runs of three words that occur twice or more in the row."""
    if not len(words):
        return np.zeros(len(first) - 1, np.int64)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    runs = shingles(words, np.array([0, len(words)]), 3)[0][:max(0, len(words) - 2)]
    whole = row[2:] == row[:-2]
    runs = mix(runs + row[2:].astype(U64) * U64(0x9E3779B97F4A7C15))[whole]
    _, inverse, counts = np.unique(runs, return_inverse=True, return_counts=True)
    start = np.flatnonzero(whole)[counts[inverse] > 1]
    inside = np.zeros(len(words) + 1, bool)
    for k in range(3):
        inside[start + k] = True
    return np.add.reduceat(np.append(inside, False).astype(np.int64), first[:-1]) * (np.diff(first) > 0)


def repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in (text or "").split("\n") if line.strip(WHITE_SPACE.decode())]
    return len(lines) - len(set(lines))


def statistics(column: pa.Array) -> np.ndarray:
    """The counts of ``STATISTICS`` for each text, as columns.

    ``word_chars`` are code points outside white space, ``n_repeat_words`` words in runs of three that the text repeats.
    """
    data, offsets = utf8(column)
    words, _, _, first = word_spans(data, offsets, fold_case=False)
    kinds = np.zeros((3, 256), bool)
    kinds[0] = (np.arange(256) & 0xC0) != 0x80
    kinds[0, list(WHITE_SPACE)] = False
    kinds[1, list(SYMBOLS)] = True
    kinds[2, ord("A"):ord("Z") + 1] = True
    chars, symbols, capitals = (np.diff(np.append(0, np.cumsum(kind[data]))[offsets]) for kind in kinds)
    lines = np.array([repeated_lines(text) for text in column.to_pylist()], np.int64)
    return np.column_stack([np.diff(first), chars, symbols, lines, repeated_words(words, first), capitals])


def shares(stats: np.ndarray) -> np.ndarray:
    """What the forest splits, for each word, so that long and short texts compare: letters, symbols and capitals.

    Repeats and short texts are left to the fixed rules.
    """
    stats = stats.astype(float)
    chosen = stats[:, [STATISTICS.index(name) for name in ("word_chars", "n_symbols", "n_capitals")]]
    return np.log1p(chosen * [1, 100, 100] / np.maximum(stats[:, :1], 1))


@dataclass(frozen=True)
class Forest:
    """Trees as arrays over their nodes, heap by heap: the column and place of each split, and the path length of each end."""

    column: np.ndarray
    place: np.ndarray
    length: np.ndarray

    def odd(self, rows: np.ndarray) -> np.ndarray:
        """For each row how soon it is set apart, from 0 (never) to 1 (at once)."""
        total = np.zeros(len(rows))
        for column, place, length in zip(self.column, self.place, self.length, strict=True):
            node, at = np.zeros(len(rows), np.int64), np.arange(len(rows))
            for _ in range(len(column).bit_length() - 1):
                node = np.where(column[node] < 0, node, 2 * node + 1 + (rows[at, column[node]] >= place[node]))
            total += length[node]
        return 2.0 ** -(total / len(self.column))


def expected_path(size: np.ndarray | float) -> np.ndarray:
    """Mean path length of a search in a random tree of so many rows."""
    size = np.maximum(np.asarray(size, float), 1)
    return np.where(size > 2, 2 * (np.log(np.maximum(size - 1, 1)) + 0.5772156649) - 2 * (size - 1) / size, size - 1)


def grow(rows: np.ndarray, trees: int, sample: int, seed: int) -> Forest:
    """``trees`` trees, each over ``sample`` of the rows, split at random until rows are alone or the tree is deep."""
    rng, depth = np.random.default_rng(seed), int(np.ceil(np.log2(max(2, sample))))
    size = 2 ** (depth + 1) - 1
    column, place, length = np.full((trees, size), -1), np.zeros((trees, size)), np.zeros((trees, size))
    for tree in range(trees):
        held = {0: rng.permutation(len(rows))[:sample]}
        while held:
            node, inside = held.popitem()
            level = (node + 1).bit_length() - 1
            low, high = rows[inside].min(axis=0), rows[inside].max(axis=0)
            varied = np.flatnonzero(high > low)
            if level == depth or not len(varied):
                length[tree, node] = level + expected_path(len(inside))
                continue
            column[tree, node] = chosen = rng.choice(varied)
            at = high[chosen] - (high[chosen] - low[chosen]) * rng.random()
            place[tree, node] = at = max(at, np.nextafter(low[chosen], np.inf))
            right = rows[inside, chosen] >= at
            held |= {2 * node + 1: inside[~right], 2 * node + 2: inside[right]}
    return Forest(column, place, length / expected_path(min(sample, len(rows))))


@dataclass(frozen=True)
class Screen:
    """A forest and how odd a text may be; without labels of both kinds everything may."""

    forest: Forest | None
    most: float

    def odd(self, stats: np.ndarray) -> np.ndarray:
        return np.zeros(len(stats)) if self.forest is None else self.forest.odd(shares(stats))


def fixed_rules(stats: np.ndarray) -> np.ndarray:
    """Whether a text has under 50 words, or over half of them in repeated runs."""
    words, repeats = stats[:, STATISTICS.index("n_words")], stats[:, STATISTICS.index("n_repeat_words")]
    return (words < 50) | (repeats * 100 > words * 50)


def limit(good: np.ndarray, bad: np.ndarray, loss: float, n_good: np.ndarray | None = None, n_bad: np.ndarray | None = None) -> float:
    """How odd a text may be, so that most bad ones exceed it and at most ``loss`` of the good ones do.

    ``n_good`` and ``n_bad`` say how many texts each value stands for.
    """
    def share_from(values: np.ndarray, n: np.ndarray | None) -> np.ndarray:
        order = values.argsort()
        below = np.append(0, np.cumsum(np.ones(len(values)) if n is None else n[order]))
        return 1 - below[np.searchsorted(values[order], places)] / max(1, below[-1])

    places = np.unique(bad)
    lost, caught = share_from(good, n_good), share_from(bad, n_bad)
    gain = np.where(lost <= loss, caught - lost, -1.0)
    if not len(places) or gain.max() <= 0:
        return np.inf
    place = places[int(gain.argmax())]
    below = good[good < place]
    return float((place + below.max()) / 2) if len(below) else float(np.nextafter(place, 0))


def labelled_counts(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``quality`` and the counts of ``STATISTICS`` (``stats``) of every text with a ``quality`` of 1 or 0 in ``labels``.

    Texts are counted where they are read, so only their counts move to the labels.  Of several labels of one text the
    greater counts.
    """
    marks = labels.where(F.col(id).isNotNull() & F.col("quality").isin(0, 1))
    marks = marks.groupBy(F.col(id).alias("id")).agg(F.max("quality").alias("quality"))
    rows = docs.where(F.col(id).isNotNull()).select(F.col(id).alias("id"), F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(list(statistics(piece.column("text"))))], ["id", "stats"])

    return rows.mapInArrow(count, extended([rows.schema["id"]], "stats array<long>")).join(marks, "id").select("id", "quality", "stats")


def fit(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", trees: int = 200, sample: int = 32,
        loss: float = 0.005, seed: int = 1) -> Screen:
    """A screen from all texts with a ``quality`` of 1 or 0 in ``labels``.

    The forest doesn't see the labels; these only set how odd a text may be, losing at most the share ``loss`` of the good
    ones that pass the fixed rules.  All labelled texts count for that, with their oddness in steps of 1 / ``STEPS``.
    Each tree of an isolation forest splits few rows, here drawn from all labelled texts by a hash of their id, which keeps
    odd texts of one kind from hiding each other.
    """
    counted = labelled_counts(docs, labels, id, text).persist()
    try:
        if counted.select("quality").distinct().count() < 2:
            return Screen(None, np.inf)
        drawn = counted.orderBy(F.xxhash64("id"), "id", "stats").limit(trees * sample).orderBy("id", "stats").select("stats").collect()
        forest = grow(shares(np.array([r.stats for r in drawn])), trees, sample, seed)

        def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    stats = batch.column("stats").flatten().to_numpy().reshape(len(batch), -1)
                    passed = pa.array(~fixed_rules(stats))
                    yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(forest.odd(shares(stats)))], ["quality", "odd"]).filter(passed)

        judged = counted.mapInArrow(judge, extended([counted.schema["quality"]], "odd double"))
        found = judged.groupBy("quality", F.floor(F.col("odd") * STEPS)).agg(F.min("odd").alias("odd"), F.count("*").alias("n")).collect()
    finally:
        counted.unpersist()
    (good, n_good), (bad, n_bad) = (np.array([(r.odd, r.n) for r in found if r.quality == q], float).reshape(-1, 2).T for q in (1, 0))
    return Screen(forest, limit(good, bad, loss, n_good, n_bad))


def screen(docs: DataFrame, model: Screen, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with the counts of ``STATISTICS``, ``base_failed``, ``odd`` (0 to 1) and ``kept``.

    A row is kept if it passes the fixed rules and is no odder than the screen allows.  A null text is empty and fails;
    repeated rows are judged alike.  Columns that are named like a result are replaced by it.
    """
    more = {name: "long" for name in STATISTICS} | {"base_failed": "boolean", "odd": "double", "kept": "boolean"}
    others = [f for f in docs.schema if f.name not in more and f.name != text]
    known = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, text):
                stats = statistics(piece.column(text))
                failed, odd = fixed_rules(stats), known.value.odd(stats)
                found = [*stats.T, failed, odd, ~failed & (odd <= known.value.most)]
                yield pa.RecordBatch.from_arrays([piece.column(f.name) for f in others] + [pa.array(x) for x in found],
                                                 [*(f.name for f in others), *more])

    return docs.select(*[f.name for f in others], text).mapInArrow(judge, extended(others, ", ".join(f"{k} {v}" for k, v in more.items())))
