"""Passages that stand in several places, found as runs of consecutive sentences.

From every sentence on, and up to every sentence, the shortest run with enough
words is hashed and joined over the whole corpus.  These runs together cover
every longer passage.  The first place of a run keeps it; elsewhere its
sentences are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookback.llm.repeats import occurring
from lookback.llm.text import BASE, extended, mix, powers, slices, utf8, word_spans
from lookback.session import cut_lineage

U64 = np.uint64


def sentence_runs(column: pa.Array, several: int, min_words: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]]:
    """For each row: hash, first sentence and length of each run, first byte of each sentence, and the row's bytes.

    A sentence ends at a full stop, exclamation or question mark before white space, or at a line end.
    A run has at least ``several`` sentences and ``min_words`` words, and no sentence more than it needs
    from its first sentence on or up to its last one.
    """
    data, offsets = utf8(column)
    words, starts, ends, first = word_spans(data, offsets)
    size = len(words)
    opens = np.zeros(size + 1, bool)
    opens[first] = True
    if size:
        opens[1:-1] |= np.isin(data[ends[:-1] - 1], list(b".!?"))
        lines = np.searchsorted(np.flatnonzero(data == ord("\n")), starts)
        opens[1:-1] |= lines[1:] > lines[:-1]
    begin = np.flatnonzero(opens)
    length = 1 << max(1, size.bit_length())
    total = np.concatenate([np.zeros(1, U64), np.cumsum(words * powers(int(BASE), length)[:size], dtype=U64)])
    edge = np.searchsorted(begin, first)
    places = np.arange(len(begin))
    row = np.searchsorted(edge, places[:-1], "right") - 1
    last = np.maximum(np.searchsorted(begin, begin[:-1] + min_words), places[:-1] + several)
    onward = last <= edge[row + 1]
    head = np.minimum(np.searchsorted(begin, begin[1:] - min_words, "right") - 1, places[1:] - several)
    back = head >= edge[row]
    runs = np.unique(np.concatenate([places[:-1][onward] * len(begin) + last[onward], head[back] * len(begin) + places[1:][back]]))
    head, last = np.divmod(runs, len(begin))
    a, b = begin[head], begin[last]
    hashes = mix((total[b] - total[a]) * powers(pow(int(BASE), -1, 2**64), length)[a] + (b - a).astype(U64)) if len(a) else total[:0]
    cuts = np.searchsorted(head, edge)
    for row, (x, y) in enumerate(zip(edge[:-1], edge[1:], strict=True)):
        own = slice(cuts[row], cuts[row + 1])
        yield hashes[own], head[own] - x, (last - head)[own], starts[begin[x:y]] - offsets[row], int(offsets[row + 1] - offsets[row])


def run_hashes(column: pa.Array, several: int, min_words: int) -> Iterator[np.ndarray]:
    return (row[0] for row in sentence_runs(column, several, min_words))


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", several: int = 2, min_words: int = 12) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and the number of sentences cut, ``n_removed``.

    A passage repeats when ``several`` or more consecutive sentences with at least ``min_words`` words in all
    are the same, but for spaces and the case of A-Z, in another place of any document.  The place with the
    smallest id, then the earliest one, stays whole; of a passage that overlaps its own copy the beginning
    stays.  Rows with a null id are not compared; null texts stay null.  Rows repeated with one id count as
    one place and share their fate.
    """
    docs = docs.drop("n_removed")
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).where(F.col(id).isNotNull())
    repeated, = occurring(rows, "text", partial(run_hashes, several=several, min_words=min_words), (2,), bits=26)
    known = docs.sparkSession.sparkContext.broadcast(repeated)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                owners, hashes, places, sizes = [], [np.empty(0, U64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
                for row, (found, runs, lengths, _, _) in enumerate(sentence_runs(piece.column("text"), several, min_words)):
                    kept = known.value.has(found)
                    owners += [row] * int(kept.sum())
                    hashes.append(found[kept])
                    places.append(runs[kept])
                    sizes.append(lengths[kept])
                yield pa.RecordBatch.from_arrays(
                    [piece.column("id").take(pa.array(owners, pa.int64())), pa.array(np.concatenate(hashes).view(np.int64)),
                     pa.array(np.concatenate(places)), pa.array(np.concatenate(sizes))], ["id", "hash", "place", "size"])

    runs = cut_lineage(rows.mapInArrow(scan, extended([rows.schema["id"]], "hash long, place long, size long")))
    where = F.struct("id", "place")
    first = runs.groupBy("hash").agg(F.min(where).alias("first"), F.max(where).alias("last")).where("first <> last").drop("last")
    later = (runs.join(first, "hash").where(where != F.col("first"))
             .groupBy(F.col("id").alias("cut_id"), "place").agg(F.max("size").alias("size"))
             .groupBy("cut_id").agg(F.collect_list(F.struct("place", "size")).alias("cut_runs")))
    names = docs.columns
    joined = docs.join(later, docs[id] == later["cut_id"], "left").drop("cut_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, text):
                values, removed = piece.column(text).to_pylist(), [0] * len(piece)
                marked = [n for n, runs in enumerate(piece.column("cut_runs")) if runs.is_valid]
                found = sentence_runs(piece.column(text).take(pa.array(marked, pa.int64())), several, min_words)
                for n, (_, _, _, starts, size) in zip(marked, found, strict=True):
                    places, lengths = (x.to_numpy() for x in piece.column("cut_runs")[n].values.flatten())
                    edge = np.bincount(places, minlength=len(starts) + 1) - np.bincount(places + lengths, minlength=len(starts) + 1)
                    gone = np.cumsum(edge) > 0
                    data, edges = values[n].encode(), [*starts.tolist(), size]
                    parts = [data[:edges[0]], *(data[edges[s]:edges[s + 1]] for s in range(len(starts)) if not gone[s])]
                    values[n], removed[n] = b"".join(parts).decode(), int(gone[:len(starts)].sum())
                columns = [pa.array(values, pa.string()) if c == text else piece.column(c) for c in names]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.int64())], [*names, "n_removed"])

    return joined.mapInArrow(cut, extended(docs.schema, "n_removed long"))
