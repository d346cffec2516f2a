"""Fixed-size bitmaps of hashes that occur often, counted over a whole corpus.

A scan that needs only hashes occurring elsewhere drops the others at once
instead of shuffling them.  A bitmap never misses a counted hash; it may let
others through, so an exact step has to follow.  Its size is a parameter and
does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookback.llm.text import slices

U64 = np.uint64
FLUSH = 1 << 19


@dataclass(frozen=True)
class Bitmap:
    """One bit for each slot that a hash can fall into."""

    data: np.ndarray
    parts: int

    def has(self, hashes: np.ndarray) -> np.ndarray:
        width = U64(len(self.data) * 8 // self.parts)
        slot = part_of(hashes, self.parts) * width + (hashes & U64(0xFFFFFFFF)) % width
        return (self.data[slot >> U64(3)] >> (slot & U64(7)).astype(np.uint8) & 1).astype(bool)


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    return (hashes >> U64(32)) % U64(parts)


def occurring(docs: DataFrame, text: str, hashes: Callable[[pa.Array], Iterator[np.ndarray]],
              at_least: tuple[int, ...], bits: int = 27) -> list[Bitmap]:
    """A bitmap for each bound, holding the hashes that occur at least so often in all rows.

    ``hashes`` gives the hashes of each text.  Tasks count their own before the shuffle, where a hash
    takes four bytes for each of at most ``max(at_least)`` occurrences a flush, so no hash gets heavy.
    """
    spark = docs.sparkSession
    parts = 1 << max(8, (int(spark.conf.get("spark.sql.shuffle.partitions")) * 4 - 1).bit_length())
    bits = max(bits, parts.bit_length() + 6)
    most, width = max(at_least), (1 << bits) // parts

    def flush(held: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(held), return_counts=True)
        found = np.repeat(found, np.minimum(counts, most))
        part = part_of(found, parts)
        order = np.argsort(part, kind="stable")
        edges = np.searchsorted(part[order], np.arange(parts + 1, dtype=U64))
        low = (found[order] & U64(0xFFFFFFFF)).astype(np.uint32)
        full = np.flatnonzero(np.diff(edges))
        return pa.RecordBatch.from_arrays(
            [pa.array(full.astype(np.int32)), pa.array([low[edges[i]:edges[i + 1]].tobytes() for i in full], pa.binary())],
            ["part", "low"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for piece in slices(batch, text):
                for row in hashes(piece.column(text)):
                    held.append(row)
                    size += len(row)
                if size >= FLUSH:
                    yield flush(held)
                    held, size = [], 0
        if size:
            yield flush(held)

    def count(group: pd.DataFrame) -> pd.DataFrame:
        found, counts = np.unique(np.frombuffer(b"".join(group["low"]), np.uint32), return_counts=True)
        maps = []
        for bound in at_least:
            bitmap = np.zeros(width, bool)
            bitmap[found[counts >= bound] % width] = True
            maps.append(np.packbits(bitmap, bitorder="little").tobytes())
        return pd.DataFrame({"part": group["part"].iloc[:1], "maps": [b"".join(maps)]})

    packed = docs.select(text).mapInArrow(pack, "part int, low binary")
    rows = packed.groupBy("part").applyInPandas(count, "part int, maps binary").collect()
    data = np.zeros((len(at_least), parts, width // 8), np.uint8)
    for part, maps in rows:
        data[:, part] = np.frombuffer(maps, np.uint8).reshape(len(at_least), -1)
    return [Bitmap(x.reshape(-1), parts) for x in data]


def holding(hashes: DataFrame, column: str, bits: int = 24) -> Bitmap:
    """A bitmap of the 64-bit hashes in a column, merged in Spark and of fixed size."""
    parts = 1 << (bits - 15)
    width = 1 << 15
    slot = F.expr(f"(shiftrightunsigned({column}, 32) % {parts}) * {width} + (({column} & 4294967295) % {width})")
    rows = (hashes.select(slot.alias("slot"))
            .groupBy(F.expr("slot div 32768").alias("part"))
            .agg(F.bitmap_construct_agg(F.expr("slot % 32768")).alias("map")).collect())
    data = np.zeros((parts, width // 8), np.uint8)
    for part, bitmap in rows:
        data[part] = np.frombuffer(bitmap, np.uint8)
    return Bitmap(data.reshape(-1), parts)
