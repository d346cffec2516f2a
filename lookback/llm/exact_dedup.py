"""Exact duplicates by composable polynomial fingerprints and a chunkwise comparison.

A text's fingerprint is a polynomial in its bytes, so the fingerprint of two
pieces put together follows from theirs and the length of the first.  Long
texts are hashed chunk by chunk, and pieces of one text may be hashed apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookback.llm.repeats import Bitmap, holding
from lookback.llm.text import BASE, BLOCK, WHITE_SPACE, byte_values, extended, powers
from lookback.session import cut_lineage

SECOND_BASE = 0xC2B2AE3D27D4EB4F
MODULUS = 2**64


@dataclass(frozen=True)
class Fingerprint:
    """Two polynomial values of a byte string, and its length."""

    first: int = 0
    second: int = 0
    size: int = 0

    def __add__(self, after: Fingerprint) -> Fingerprint:
        """The fingerprint of this string followed by another: the other's value moves up by this length."""
        return Fingerprint((self.first + after.first * pow(int(BASE), self.size, MODULUS)) % MODULUS,
                           (self.second + after.second * pow(SECOND_BASE, self.size, MODULUS)) % MODULUS,
                           self.size + after.size)

    @classmethod
    def of(cls, data: bytes) -> Fingerprint:
        """The fingerprint of a chunk of any size, hashed in blocks."""
        whole = cls()
        for at in range(0, len(data), BLOCK):
            block = np.frombuffer(data, np.uint8, min(BLOCK, len(data) - at), at)
            whole += cls(int(np.dot(byte_values(2, False)[block], powers(int(BASE), BLOCK)[:len(block)])),
                         int(np.dot(byte_values(3, False)[block], powers(SECOND_BASE, BLOCK)[:len(block)])), len(block))
        return whole


def normalized_chunks(text: pa.Scalar) -> Iterator[bytes]:
    """The text's UTF-8 bytes without ASCII white space, a chunk at a time."""
    view = memoryview(text.as_buffer()) if text.is_valid else b""
    for at in range(0, len(view), BLOCK):
        yield bytes(view[at:at + BLOCK]).translate(None, WHITE_SPACE)


def same_text(a: pa.Scalar, b: pa.Scalar) -> bool:
    """Whether two texts are equal without white space, read side by side and left at the first difference."""
    left, right = normalized_chunks(a), normalized_chunks(b)
    x = y = b""
    while True:
        x, y = x or next((c for c in left if c), b""), y or next((c for c in right if c), b"")
        n = min(len(x), len(y))
        if not n:
            return not x and not y
        if x[:n] != y[:n]:
            return False
        x, y = x[n:], y[n:]


def fingerprints(docs: DataFrame, id: str = "doc_id", text: str = "text",
                 among: Bitmap | None = None) -> DataFrame:
    """Per row: ``id``, ``chars`` of the original text, fingerprint ``fp1``, ``fp2``, ``size`` and digest ``sha``.

    With ``among``, only rows whose ``fp1`` may be in that bitmap, and with their ``text``.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    columns = ["id", "chars", "fp1", "fp2", "size", "sha"] + ["text"] * (among is not None)
    known = None if among is None else docs.sparkSession.sparkContext.broadcast(among)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, digests = [], []
            for value in batch.column("text"):
                whole, digest = Fingerprint(), hashlib.sha256()
                for chunk in normalized_chunks(value):
                    whole += Fingerprint.of(chunk)
                    digest.update(chunk)
                prints.append((whole.first, whole.second, whole.size))
                digests.append(digest.hexdigest())
            first, second, size = np.array(prints, np.uint64).reshape(-1, 3).T.copy()
            found = pa.Table.from_arrays(
                [batch.column("id"), batch.column("chars"), *(pa.array(x.view(np.int64)) for x in (first, second, size)),
                 pa.array(digests, pa.string()), batch.column("text")], [*columns[:6], "text"]).select(columns)
            yield from (found if known is None else found.filter(pa.array(known.value.has(first)))).to_batches()

    rows = rows.withColumn("chars", F.coalesce(F.length("text"), F.lit(0)).cast("long"))
    return rows.mapInArrow(scan, extended([rows.schema["id"]], "chars long, fp1 long, fp2 long, size long, sha string"
                                                               + ", text string" * (known is not None)))


def equal_to_first(pairs: DataFrame) -> DataFrame:
    """Adds ``same``: whether ``text`` and ``other`` are equal without white space; drops both."""
    kept = [c for c in pairs.columns if c not in ("text", "other")]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = [same_text(a, b) for a, b in zip(batch.column("text"), batch.column("other"), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pa.array(same, pa.bool_())],
                                             [*kept, "same"])

    return pairs.mapInArrow(compare, extended(pairs.select(kept).schema, "same boolean"))


def duplicate_groups(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they agree in everything but ASCII white space; a null text is an empty one.
    Of equal texts the longest original stays, then the one with the smallest id (nulls last).  Rows
    repeated with the same id count in ``group_size`` and share their ``kept``; a caller that needs a
    single row gives each an id of its own.  Without rows the result is empty.  Other columns of
    ``docs`` play no part.

    Only rows that share a fingerprint are read a second time.  Each is compared with the one that
    would stay, in a join that Spark can split however large a group is.  Should texts with equal
    fingerprints differ, those unlike the first are grouped by their SHA-256.
    """
    key = ["fp1", "fp2", "size"]
    best = F.min(F.struct((-F.col("chars")).alias("chars"), F.col("id").isNull().alias("no_id"), "id", "sha"))
    rows = cut_lineage(fingerprints(docs, id, text))
    shared = cut_lineage(rows.groupBy(key).agg(F.count("*").alias("n"), best.alias("best")).where("n > 1").drop("n"))
    alone = rows.join(shared, key, "left_anti").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "sha")

    members = fingerprints(docs, id, text, among=holding(shared, "fp1"))
    first = (members.join(shared, key)
             .where(F.col("id").eqNullSafe(F.col("best.id")) & (F.col("sha") == F.col("best.sha")))
             .select(*key, F.col("text").alias("other")).dropDuplicates(key))
    compared = cut_lineage(equal_to_first(members.join(first, key)))
    compared = compared.withColumn("unlike", F.when(~F.col("same"), F.col("sha")).otherwise(""))
    group = [*key, "unlike"]
    groups = compared.groupBy(group).agg(F.count("*").alias("group_size"), best.alias("best"))
    together = compared.join(groups, group).select(
        "id", F.col("best.id").alias("keep_id"), "group_size", F.col("id").eqNullSafe(F.col("best.id")).alias("kept"),
        "sha")
    return alone.unionByName(together).withColumnsRenamed({"id": id, "sha": "text_sha256"})
