"""Vectorised text hashing over Arrow string columns.

Words are maximal runs of characters other than ASCII white space, compared
without regard to the case of A-Z.  All functions work on the UTF-8 bytes of a
whole column at once, block by block, so their memory stays a small multiple
of the text at hand.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import types as T

BLOCK = 1 << 18
WHITE_SPACE = b"\t\n\x0b\x0c\r "
BASE = np.uint64(0x9E3779B97F4A7C15)
U64 = np.uint64


def extended(fields: Iterable[T.StructField], more: str) -> T.StructType:
    """A schema of the given fields and those that ``more`` declares."""
    return T.StructType([*fields, *T.StructType.fromDDL(more)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits, in place."""
    x ^= x >> U64(32)
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    return x


@cache
def powers(base: int, size: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    row = np.full(size, base, dtype=U64)
    row[:1] = 1
    return np.multiply.accumulate(row)


@cache
def byte_values(seed: int, fold_case: bool, words: bool | None = None) -> np.ndarray:
    """A random odd 64-bit value for each byte; 0 for white space where ``words`` are told apart, as with folded case."""
    values = np.random.default_rng(seed).integers(0, 2**63, 256, dtype=U64) * U64(2) + U64(1)
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    if fold_case if words is None else words:
        values[list(WHITE_SPACE)] = 0
    return values


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each row in them; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of whole rows with about ``size`` bytes of text, at least one row each."""
    at, ends = 0, utf8(batch.column(column))[1][1:]
    while at < len(batch):
        done = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, done + size, "right")))
        yield batch.slice(at, end - at)
        at = end


def word_spans(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of every word, and the number of the first word of each row."""
    values, inverse = byte_values(1, fold_case, True), pow(int(BASE), -1, 2**64)
    hashes, starts, ends = [], [], []
    at, size = 0, len(data)
    while at < size:
        end = min(size, at + BLOCK)
        if end < size:
            end = _cut(data, offsets, at, end)
        block = values[data[at:end]]
        word = block != 0
        edge = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end)] - at
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        first[edge] = word[edge]
        inner = edge[edge > 0] - 1
        last[inner] = word[inner]
        first, last = np.flatnonzero(first), np.flatnonzero(last) + 1
        length = max(BLOCK, 1 << (end - at - 1).bit_length())
        block *= powers(int(BASE), length)[:end - at]
        total = np.zeros(end - at + 1, U64)
        np.cumsum(block, out=total[1:])
        found = (total[last] - total[first]) * powers(inverse, length)[first]
        hashes.append(mix(found + (last - first).astype(U64)))
        starts.append(first + at)
        ends.append(last + at)
        at = end
    if not hashes:
        empty = np.empty(0, np.int64)
        return np.empty(0, U64), empty, empty, np.zeros(len(offsets), np.int64)
    starts = np.concatenate(starts)
    return np.concatenate(hashes), starts, np.concatenate(ends), np.searchsorted(starts, offsets)


def _cut(data: np.ndarray, offsets: np.ndarray, at: int, end: int) -> int:
    """The last place up to ``end`` where no word is cut in two, or else the next one."""
    values = byte_values(1, True)
    row = offsets[np.searchsorted(offsets, end, "right") - 1]
    blank = np.flatnonzero(values[data[max(at, end - 4096):end]] == 0)
    cut = max(int(row), max(at, end - 4096) + int(blank[-1]) + 1 if len(blank) else 0)
    if cut > at:
        return cut
    stop = int(offsets[np.searchsorted(offsets, end)])
    while end < stop:
        blank = np.flatnonzero(values[data[end:min(stop, end + BLOCK)]] == 0)
        if len(blank):
            return end + int(blank[0]) + 1
        end = min(stop, end + BLOCK)
    return stop


def shingles(words: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words within a row, and each row's first and end run.

    A row with fewer words has one run, the whole row; a row without words has none.
    """
    runs = np.zeros(max(0, len(words) - length + 1), U64)
    for k in range(length):
        runs *= BASE
        runs += words[k:k + len(runs)]
    runs = mix(runs + U64(length))
    begin, end = first[:-1].copy(), first[1:] - length + 1
    short = np.flatnonzero((end <= begin) & (first[1:] > first[:-1]))
    extra = np.zeros(len(short), U64)
    for n, row in enumerate(short):
        value = 0
        for word in words[first[row]:first[row + 1]]:
            value = (value * int(BASE) + int(word)) % 2**64
        extra[n] = (value + int(first[row + 1] - first[row])) % 2**64
    end = np.maximum(begin, end)
    begin[short] = len(runs) + np.arange(len(short))
    end[short] = begin[short] + 1
    return np.concatenate([runs, mix(extra)]), begin, end


def shingle_sets(column: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct word-run hashes of each row."""
    words, _, _, first = word_spans(*utf8(column))
    runs, begin, end = shingles(words, first, length)
    for a, b in zip(begin, end, strict=True):
        yield np.unique(runs[a:b])
