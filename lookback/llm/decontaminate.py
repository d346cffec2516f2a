"""Benchmark items inside documents, by a size-partitioned MinHash containment search.

A short item inside a long document is alike to it in containment, not in
overall similarity.  Each item is therefore represented by its smallest shingle
hashes, as many as its size calls for: if a document holds the wanted share of
the item's shingles, it must hold one of those.  Documents are searched for
them, and every hit is verified with the exact shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookback.llm.repeats import holding
from lookback.llm.text import shingles, slices, utf8, word_spans
from lookback.session import cut_lineage


def item_shingles(items: DataFrame, id: str, text: str, length: int, threshold: float) -> DataFrame:
    """Each item's distinct shingles: hash, normalised words, and whether it is in the item's MinHash sketch."""
    rows = items.select(F.col(id).alias("item_id"), F.col(text).alias("text")).where(F.col(id).isNotNull())
    kind = rows.schema["item_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found, texts, sketch, sizes = [], [], [], [], []
            for row, hashes, words in shingle_texts(batch.column("text"), length):
                keep = len(hashes) - int(np.ceil(threshold * len(hashes) - 1e-9)) + 1
                ids += [row] * len(hashes)
                found.append(hashes)
                texts += words()
                sketch.append(np.arange(len(hashes)) < keep)
                sizes.append(np.full(len(hashes), len(hashes)))
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item_id").take(pa.array(ids)), pa.array(np.concatenate(found).view(np.int64)),
                     pa.array(texts, pa.string()), pa.array(np.concatenate(sketch)), pa.array(np.concatenate(sizes))],
                    ["item_id", "hash", "words", "in_sketch", "n_item"])

    return rows.mapInArrow(scan, f"item_id {kind}, hash long, words string, in_sketch boolean, n_item long")


def shingle_texts(column: pa.Array, length: int, wanted=None) -> Iterator[tuple]:
    """Row number, sorted distinct shingle hashes, and a function giving the words of each.

    ``wanted`` picks which hashes to keep; rows left without any are passed over.
    """
    data, offsets = utf8(column)
    words, starts, ends, first = word_spans(data, offsets)
    runs, begin, end = shingles(words, first, length)
    keep = None if wanted is None else wanted(runs)
    total = None if keep is None else np.concatenate([[0], np.cumsum(keep)])
    for row, (a, b) in enumerate(zip(begin, end, strict=True)):
        if a == b or (total is not None and total[a] == total[b]):
            continue
        places = np.arange(a, b) if keep is None else a + np.flatnonzero(keep[a:b])
        hashes, at = np.unique(runs[places], return_index=True)
        at = places[at] - a + first[row]
        last = np.minimum(at + length, first[row + 1]) - 1

        def texts(at=at, last=last) -> list[str]:
            return [b" ".join(bytes(data[starts[w]:ends[w]]).lower() for w in range(x, y + 1)).decode("utf-8", "replace")
                    for x, y in zip(at, last, strict=True)]

        yield row, hashes, texts


def contained_items(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                    item_text: str = "text", length: int = 5, threshold: float = 0.8) -> DataFrame:
    """Pairs of a document and an item of which it holds at least ``threshold`` of the distinct shingles.

    Gives ``id``, ``item_id``, ``n_item`` and ``n_shared``.  Shingles are runs of ``length`` words; an item
    with fewer words is one shingle, found wherever its words stand in a row.  Null and empty texts match
    nothing; rows without an id are left out.  Repeated documents or items give their pair once.
    """
    parts = cut_lineage(item_shingles(items, item_id, item_text, length, threshold).distinct())
    n_words = F.size(F.split("words", " "))
    lengths = [length, *(r[0] for r in parts.where(n_words < length).select(n_words).distinct().collect())]
    context = docs.sparkSession.sparkContext
    sketched, known = (context.broadcast(holding(rows, "hash")) for rows in (parts.where("in_sketch"), parts))
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).where(F.col(id).isNotNull())
    kind = rows.schema["id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                ids, hashes, texts = [], [], []
                for size in lengths:
                    for row, found, words in shingle_texts(piece.column("text"), size, known.value.has):
                        if sketched.value.has(found).any():
                            ids += [row] * len(found)
                            hashes.append(found)
                            texts += words()
                if ids:
                    yield pa.RecordBatch.from_arrays(
                        [piece.column("id").take(pa.array(ids)), pa.array(np.concatenate(hashes).view(np.int64)),
                         pa.array(texts, pa.string())], ["id", "hash", "words"])

    hits = rows.mapInArrow(scan, f"id {kind}, hash long, words string")
    shared = hits.join(parts, ["hash", "words"]).groupBy("id", "item_id", "n_item").agg(
        F.countDistinct("words").alias("n_shared"), F.max("in_sketch").alias("candidate"))
    return (shared.where(F.col("candidate") & (F.col("n_shared") >= F.ceil(threshold * F.col("n_item") - 1e-9)))
            .select(F.col("id").alias(id), F.col("item_id").alias(item_id), "n_item", "n_shared"))
