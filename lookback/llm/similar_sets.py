"""Documents whose word-shingle sets are alike, by token-combination prefixes.

Shingles are put in one order, rare before frequent.  Two sets that are alike
must share something within the first part of both: a single shingle of the
rare class, or a combination of two shingles of one frequent class.  A prefix
is extended until that is certain, so the index misses no link, and shingles
found in one document only need no entry at all.

Only connectedness is asked for.  The sets of a bucket are first compared with its most
typical one, which joins nearly all of a group of copies; what is left over is compared with
the rest of its buckets.  Parity bits of both sets bound their difference from below (the
bitmap filter of Sandes, Teodoro and Melo); only pairs that pass are verified on the sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookback.llm.components import components
from lookback.llm.repeats import Bitmap, occurring
from lookback.llm.text import extended, mix, shingle_sets, slices
from lookback.session import cut_lineage

U64 = np.uint64
FREQUENT = 8
PARITIES = 1024


def signatures(shingles: np.ndarray, repeated: Bitmap, frequent: Bitmap, percent: int) -> np.ndarray:
    """Index entries of a set, of which every set alike to it has at least one too."""
    size = len(shingles)
    need = size - -(-percent * size // 100) + 1
    shared = shingles[repeated.has(shingles)]
    need -= size - len(shared)
    if need <= 0:
        return shared[:0]
    often = frequent.has(shared)
    rare, common = shared[~often], shared[often]
    entries = [rare[:need]]
    need -= len(rare)
    if need > 0:
        for level in range((-(-percent * size // 100)).bit_length(), size.bit_length() + 1):
            classes = max(1, (1 << level) // 16)
            group = (common >> U64(20)) % U64(classes)
            _, first = np.unique(group, return_index=True)
            more = np.ones(len(common), np.int64)
            more[first] = 0
            end = int(np.searchsorted(np.cumsum(more), need)) + 1
            order = np.argsort(group[:end], kind="stable")
            token, group = common[:end][order], group[:end][order]
            for apart in range(1, end):
                same = group[apart:] == group[:-apart]
                if not same.any():
                    break
                entries.append(mix(token[:-apart][same] * U64(31) + mix(token[apart:][same] + U64(level))))
    return np.concatenate(entries)


def parities(shingles: np.ndarray) -> np.ndarray:
    """For each of ``PARITIES`` parts of the hash range, whether the set has an odd number there, as bits of longs.

    Two sets differ in at least as many shingles as in these bits.
    """
    odd = np.bincount((shingles % U64(PARITIES)).astype(np.int64), minlength=PARITIES) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def read_sets(docs: DataFrame, length: int, percent: int, repeated: Bitmap, frequent: Bitmap) -> DataFrame:
    """Per row: ``id``, set size ``n``, a 128-bit ``set_key`` equal for equal sets, and, where the set has index
    entries, these, the set itself, its parity ``bits`` and how many of its shingles are ``odd``, not frequent."""
    known = docs.sparkSession.sparkContext.broadcast((repeated, frequent))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                keys, sizes, entries, sets, bits, odd = [], [], [], [], [], []
                for found in shingle_sets(piece.column("text"), length):
                    sizes.append(len(found))
                    keys.append(np.array([found.sum(), mix(found + U64(7)).sum()], U64).tobytes())
                    repeated, frequent = known.value
                    index = signatures(found, repeated, frequent, percent)
                    entries.append(index.view(np.int64) if len(index) else None)
                    sets.append(found.view(np.int64) if len(index) else None)
                    bits.append(parities(found) if len(index) else None)
                    odd.append(len(found) - int(frequent.has(found).sum()) if len(index) else None)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                     pa.array(entries, pa.list_(pa.int64())), pa.array(sets, pa.list_(pa.int64())),
                     pa.array(bits, pa.list_(pa.int64())), pa.array(odd, pa.int32())],
                    ["id", "n", "set_key", "entries", "shingles", "bits", "odd"])

    return docs.mapInArrow(scan, extended(
        [docs.schema["id"]], "n long, set_key binary, entries array<long>, shingles array<long>, bits array<long>, odd int"))


def linked(pairs: DataFrame, sets: DataFrame, percent: int, labels: DataFrame | None = None) -> DataFrame:
    """``labels`` joined further by those of the ``pairs`` (``a``, ``b``) whose sets are alike."""
    one, other = (sets.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    both = F.size(F.array_intersect("set_a", "set_b"))
    found = pairs.join(one, "a").join(other, "b").where(both * 100 >= (F.col("n_a") + F.col("n_b") - both) * percent).select("a", "b")
    return components(found if labels is None else found.union(labels))


def linked_sets(sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of all sets (``node``, ``n``, ``entries``, ``shingles``, ``bits``, ``odd``) that have a link.

    The most typical set of a bucket is the one with the fewest shingles that are not frequent: it lacks the changes
    that tell the other copies apart.  It is compared with all others first.  In the buckets that still hold several
    components, all sets outside the largest are then compared with those of other components, after which no link
    can be missing.
    """
    index = sets.select("node", "n", "odd", F.explode(F.array_distinct("entries")).alias("entry"))
    shared = index.groupBy("entry").count().where("count > 1")
    index = cut_lineage(index.join(shared, "entry", "left_semi"))
    near = lambda n, m: F.least(n, m) * 100 >= F.greatest(n, m) * percent
    typical = index.groupBy("entry").agg(F.min(F.struct("odd", F.xxhash64("node").alias("rank"), "node", "n")).alias("typical"))
    pairs = index.join(typical, "entry").where((F.col("node") != F.col("typical.node")) & near(F.col("n"), F.col("typical.n")))
    labels = linked(pairs.select(F.col("node").alias("a"), F.col("typical.node").alias("b")), sets, percent)
    rows = index.join(labels, "node", "left").select("entry", "node", F.coalesce("component", "node").alias("component"))
    held = rows.groupBy("entry", "component").agg(F.count("*").alias("n")).groupBy("entry").agg(
        F.count("*").alias("many"), F.max(F.struct("n", "component"))["component"].alias("largest"))
    mixed = rows.join(held.where("many > 1"), "entry").join(sets.select("node", "n", "bits"), "node")
    mixed = cut_lineage(mixed.select("entry", "node", "component", "n", "bits", (F.col("component") == F.col("largest")).alias("main")))
    left, right = mixed.where("NOT main").alias("left"), mixed.alias("right")
    unlike = sum(F.bit_count(F.col("left.bits")[i].bitwiseXOR(F.col("right.bits")[i])) for i in range(PARITIES // 64))
    unlike = F.greatest(unlike, F.abs(F.col("left.n") - F.col("right.n")))
    may_link = unlike * (100 + percent) <= (F.col("left.n") + F.col("right.n")) * (100 - percent)
    once = F.col("right.main") | (F.col("left.node") < F.col("right.node"))
    pairs = left.join(right, F.col("left.entry") == F.col("right.entry")).where((F.col("left.component") != F.col("right.component")) & once & may_link)
    return linked(pairs.select(F.col("left.node").alias("a"), F.col("right.node").alias("b")), sets, percent, labels)


def similar_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``n_shingles`` and ``component_id``.

    Two documents are linked when their sets of ``length``-word shingles share at least ``percent`` of their
    union; ``component_id`` is the smallest id that links lead to, the document's own included.  A text with
    fewer words is one shingle; a null text or one without words is linked with nothing.  Equal sets are
    taken as one before they are compared.  Rows repeated with one id are alike anyway.
    """
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    repeated, frequent = occurring(docs, "text", partial(shingle_sets, length=length), (2, FREQUENT))
    rows = read_sets(docs, length, percent, repeated, frequent)
    plain = cut_lineage(rows.select("id", "n", "set_key"))
    sets = (rows.where("entries IS NOT NULL").groupBy("set_key")
            .agg(F.first("n").alias("n"), F.first("entries").alias("entries"), F.first("shingles").alias("shingles"),
                 F.first("bits").alias("bits"), F.first("odd").alias("odd"))
            .withColumn("node", F.monotonically_increasing_id()))
    sets = cut_lineage(sets)
    named = sets.select("set_key", "node").join(linked_sets(sets, percent), "node", "left").select(
        "set_key", F.coalesce("component", "node").cast("string").cast("binary").alias("component"))
    full = plain.where("n > 0").join(named, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    lowest = full.groupBy("component").agg(F.min("id").alias("component_id"))
    result = full.join(lowest, "component").select("id", "n", "component_id")
    alone = plain.where("n = 0").select("id", "n", F.col("id").alias("component_id"))
    return result.union(alone).withColumnsRenamed({"id": id, "n": "n_shingles"})
