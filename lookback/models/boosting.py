"""Gradient-boosted trees for several classes, one tree for each class a round.

The possible splits are chosen once, so the best one of a node comes from one matrix
product.  Many rows are dealt into parts; each part grows its own boosted trees in a task
of its own, and the model is the mean of their scores, so every row takes part in the fit.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lookback.models.linear import LinearScores

BLOCK = 64
NOTHING = np.zeros((2, 0))


@dataclass(frozen=True)
class Trees:
    """All nodes in one table: split column (-1 at an end), its place, the left of two neighbouring children, and the value.

    ``roots`` (rounds by classes) says where each tree begins, ``gain`` how much each column's splits helped.
    """

    column: np.ndarray
    place: np.ndarray
    child: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    prior: np.ndarray
    gain: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        total, values = np.tile(self.prior, (len(rows), 1)), rows.ravel()
        start = np.tile(np.arange(len(rows)) * rows.shape[1], len(self.prior))
        for trees in self.roots:
            # All rows go down the trees of a round together, a level at a time.
            node, left = np.repeat(trees, len(rows)), np.arange(len(start))
            while len(left := left[self.column[node[left]] >= 0]):
                at = node[left]
                node[left] = self.child[at] + (values[start[left] + self.column[at]] > self.place[at])
            total += self.value[node].reshape(len(trees), -1).T
        return total

    @classmethod
    def mean(cls, many: Sequence[Trees]) -> Trees:
        """One table whose scores are the mean of the scores of ``many``."""
        before = np.cumsum([0, *(len(trees.column) for trees in many[:-1])])
        joined = {name: np.concatenate([getattr(trees, name) for trees in many]) for name in ("column", "place")}
        return cls(**joined, child=np.concatenate([trees.child + n for trees, n in zip(many, before, strict=True)]),
                   value=np.concatenate([trees.value for trees in many]) / len(many),
                   roots=np.concatenate([trees.roots + n for trees, n in zip(many, before, strict=True)]),
                   prior=np.mean([trees.prior for trees in many], axis=0), gain=np.sum([trees.gain for trees in many], axis=0))

    def packed(self) -> bytes:
        held = io.BytesIO()
        np.savez_compressed(held, **asdict(self))
        return held.getvalue()

    @classmethod
    def unpacked(cls, data: bytes) -> Trees:
        with np.load(io.BytesIO(data)) as found:
            return cls(**found)


@dataclass(frozen=True)
class Cuts:
    """Every cut of every column, halfway between neighbouring values: its column, its place and the last bin below it.

    The cuts of a column divide its values into bins; ``bins`` has those of each row.  Most columns have one bin that most rows
    share.  ``entries`` lists only the others, row by row from ``start``, and ``owner`` their rows.  What the shared bin adds to
    a sum is what the entries leave of the whole, so sums below a cut run from ``origin``, and ``shared`` cuts add the whole.
    """

    column: np.ndarray
    place: np.ndarray
    last: np.ndarray
    bins: np.ndarray
    entries: np.ndarray
    owner: np.ndarray
    start: np.ndarray
    origin: np.ndarray
    shared: np.ndarray
    size: int

    @classmethod
    def of(cls, rows: np.ndarray, bins: int) -> Cuts:
        places = []
        for column in rows.T:
            values = np.unique(column)
            ends = (values[1:] + values[:-1]) / 2
            if len(ends) >= bins:
                ends = np.unique(ends[np.searchsorted(values[1:], np.quantile(column, np.arange(1, bins) / bins)).clip(0, len(ends) - 1)])
            places.append(ends)
        end = np.cumsum([len(ends) + 1 for ends in places])
        first = np.concatenate([[0], end[:-1]])
        found = np.stack([n + np.searchsorted(ends, column) for n, ends, column in zip(first, places, rows.T, strict=True)], axis=1)
        usual = np.array([np.bincount(column).argmax() for column in found.T])
        owner, at = np.nonzero(found != usual)
        column = np.repeat(np.arange(len(places)), end - first - 1)
        last = np.arange(len(column)) + column
        shared = usual[column] <= last
        return cls(column, np.concatenate(places), last, found, found[owner, at], owner, np.searchsorted(owner, np.arange(len(rows) + 1)),
                   np.where(shared, end[column], first[column]), shared, int(end[-1]))

    def sums(self, groups: Sequence[np.ndarray], weights: np.ndarray) -> np.ndarray:
        """For each group of rows, line of ``weights`` and cut the sum over those of the rows that are not above the cut."""
        rows, which = np.concatenate(groups), np.empty(weights.shape[1], int)
        which[rows] = np.repeat(np.arange(len(groups)) * self.size, [len(at) for at in groups])
        many = self.start[rows + 1] - self.start[rows]
        at = np.arange(many.sum()) + np.repeat(self.start[rows] - np.cumsum(many) + many, many)
        owner = self.owner[at]
        bins = self.entries[at] + which[owner]
        total, run = np.empty((len(groups), len(weights), len(self.place))), np.zeros((len(groups), self.size + 1))
        for n, line in enumerate(weights):
            np.cumsum(np.bincount(bins, line[owner], len(groups) * self.size).reshape(len(groups), -1), axis=1, out=run[:, 1:])
            whole = np.array([line[group].sum() for group in groups])
            total[:, n] = run.take(self.last + 1, axis=1) - run.take(self.origin, axis=1) + whole[:, None] * self.shared
        return total


def grow(rows: np.ndarray, labels: np.ndarray, classes: int, rounds: int = 171, max_depth: int = 15, rate: float = 0.396,
         bins: int = 32, least: float = 1.0, ridge: float = 1.0) -> Trees:
    """Trees that predict ``labels`` (0 to ``classes`` - 1) from ``rows``.

    Each round fits the slope of the log loss with second-order steps; a node holds at least ``least`` of the loss's
    curvature, so rows that are predicted well stop being split.  Of two neighbouring nodes only the smaller one is summed up;
    the other is what is left of the node above.
    """
    cuts, every = Cuts.of(rows, bins), np.arange(len(rows))
    column, place, child, value, roots = [], [], [], [], []
    share = np.bincount(labels, minlength=classes) + 1.0
    prior, gained = np.log(share / share.sum()), np.zeros(rows.shape[1])
    scores, truth = np.tile(prior, (len(rows), 1)), np.eye(classes)[labels]
    # Multiples of a fixed unit have exact sums in any order, so splits of equal worth stay equal.
    unit = 2.0 ** -min(32, 53 - int(rows.size).bit_length())

    def add_node() -> int:
        for table, start in ((column, -1), (place, 0.0), (child, 0), (value, 0.0)):
            table.append(start)
        return len(column) - 1

    def worth(g: np.ndarray, h: np.ndarray) -> np.ndarray:
        return g * g / (h + ridge)

    for _ in range(rounds):
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        slopes, curves = (np.round(x.T / unit) * unit for x in (chance - truth, chance * (1 - chance)))
        below_all = cuts.sums([every], np.concatenate([slopes, curves]))[0]
        roots.append([])
        for k in range(classes):
            weights = np.stack([slopes[k], curves[k]])
            roots[-1].append(add_node())
            level = [(roots[-1][-1], every, weights.sum(axis=1), below_all[[k, classes + k]])]
            for depth in range(max_depth + 1):
                deeper, halved = [], []
                for node, at, (all_g, all_h), both in level:
                    best, (g, h) = None, both
                    # Both sides of a split need some curvature, so a node with less than twice that is an end.
                    if depth < max_depth and all_h >= 2 * least and len(g):
                        gains = worth(g, h) + worth(all_g - g, all_h - h) - worth(all_g, all_h)
                        gains[(h < least) | (all_h - h < least)] = 0.0
                        best = int(gains.argmax())
                    if best is None or gains[best] <= 1e-9:
                        value[node] = step = float(-rate * all_g / (all_h + ridge))
                        scores[at, k] += step
                        continue
                    column[node], place[node], child[node] = int(cuts.column[best]), float(cuts.place[best]), add_node()
                    add_node()
                    gained[column[node]] += gains[best]
                    inside = cuts.bins[at, column[node]] <= cuts.last[best]
                    sides, totals = (at[inside], at[~inside]), ((g[best], h[best]), (all_g - g[best], all_h - h[best]))
                    if depth + 1 < max_depth and max(totals[0][1], totals[1][1]) >= 2 * least:
                        small = int(len(sides[0]) > len(sides[1]))
                        halved.append((len(deeper) + small, len(deeper) + 1 - small, both))
                    deeper += [[child[node] + n, sides[n], totals[n], NOTHING] for n in range(2)]
                for n in range(0, len(halved), BLOCK):
                    some = halved[n:n + BLOCK]
                    for (small, large, both), found in zip(some, cuts.sums([deeper[small][1] for small, _, _ in some], weights), strict=True):
                        deeper[small][3], deeper[large][3] = found, both - found
                level = deeper
    return Trees(np.array(column), np.array(place), np.array(child), np.array(value), np.array(roots).reshape(-1, classes), prior, gained)


def fit_trees(rows: DataFrame, x: Column, label: Column, classes: int, part_rows: int = 5_000, max_parts: int = 32, **settings) -> Trees:
    """Trees for the features ``x`` (an array) and the class number ``label``, grown from all rows.

    Up to ``part_rows`` rows are one part.  More are dealt by a hash into parts of about that size, copies of a row apart from
    each other; as scoring costs grow with the parts, there are at most ``max_parts``, which then hold more rows.
    """
    rows = rows.select(x.alias("x"), label.cast("int").alias("label")).withColumn("h", F.xxhash64("x", "label"))
    parts = min(max_parts, -(-rows.count() // part_rows))
    if not parts:
        raise ValueError("no labelled rows to train on")
    copy = F.row_number().over(Window.partitionBy("h").orderBy("h")) if parts > 1 else F.lit(1)
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("h", copy), F.lit(parts)).cast("int"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(b["part"].to_numpy(), b["label"].to_numpy(), b["x"].flatten().to_numpy().reshape(len(b), -1)) for b in batches if len(b)]
        if held:
            part, labels, found = map(np.concatenate, zip(*held, strict=True))
            for n in np.unique(part):
                trees = grow(found[part == n], labels[part == n], classes, **settings)
                yield pa.RecordBatch.from_arrays([pa.array([n], pa.int32()), pa.array([trees.packed()])], ["part", "trees"])

    grown = dealt.repartitionById(parts, F.col("part")).sortWithinPartitions("part", "h").mapInArrow(fit, "part int, trees binary").collect()
    many = [Trees.unpacked(bytes(r.trees)) for r in sorted(grown, key=lambda r: r.part)]
    return many[0] if len(many) == 1 else Trees.mean(many)


def predict_class(df: DataFrame, x: Column, model: Trees | LinearScores, labels: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` of ``df`` and the ``predicted`` label, the first one with the highest score."""
    known = df.sparkSession.sparkContext.broadcast(model)
    names = np.array(labels, object)
    rows = df.select(*keep, x.alias("_x"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = batch.column("_x").flatten().to_numpy().reshape(len(batch), -1)
                best = names[known.value.scores(found).argmax(axis=1)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(best, pa.string())], [*keep, "predicted"])

    return rows.mapInArrow(score, df.select(*keep, F.lit("").alias("predicted")).schema)
