"""Web archives (WARC) and a Merkle audit of their replicas.

Every record is a gzip member of its own, so a damaged one costs no other.  Each
is hashed where it lies.  The hashes of a range of offsets give that range's hash,
ranges give larger ranges, and these the archive's root.  Replicas with equal roots
are equal; otherwise only the ranges that differ are followed down to the records.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookback.llm.text import slices
from lookback.session import cut_lineage

END = "\r\n\r\n"
MAGIC = b"\x1f\x8b\x08"
GAP = gzip.compress(b"", mtime=0)
LEAVES = "archive long, start long, size long, record_id string, digest string"
SPANS = (1 << 16, 1 << 20, 1 << 24, 1 << 28, 1 << 62)
HEAD_SIZE = 1 << 16
PART = 1 << 16
RECORD_ID = re.compile(rb"(?i)\r\nWARC-Record-ID:[ \t]*([^\r\n]*)\r\n")


def records(pages: DataFrame, date: str, id: str = "page_id", url: str = "url", body: str = "html",
            per_archive: int = 1000) -> DataFrame:
    """Each page as a WARC record, with the archive it belongs to: about ``per_archive`` records share one.

    ``date`` is the time of capture.  Nulls count as empty; rows with a null id all have the id ``null``.
    """
    archives = max(1, -(-pages.count() // per_archive))
    name, page = F.coalesce(F.col(id).cast("string"), F.lit("null")), F.coalesce(F.col(body), F.lit(""))
    address = F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"[\r\n]", "")
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), name, F.lit(">\r\nWARC-Target-URI: "),
                    address, F.lit(f"\r\nWARC-Date: {date}\r\nContent-Type: text/html\r\nContent-Length: "),
                    F.octet_length(page).cast("string"), F.lit(END))
    return pages.select(F.pmod(F.xxhash64(name), F.lit(archives)).alias("archive"), F.format_string("<urn:page:%s>", name).alias("record_id"),
                        F.concat(head, page, F.lit(END)).alias("record"))


def compress(rows: DataFrame) -> DataFrame:
    """Records as gzip members: ``archive``, ``record_id`` and ``member`` (binary)."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "record"):
                members = [gzip.compress(r.as_buffer(), 6, mtime=0) for r in piece.column("record")]
                yield pa.RecordBatch.from_arrays([piece.column("archive"), piece.column("record_id"), pa.array(members, pa.binary())],
                                                 ["archive", "record_id", "member"])

    return rows.select("archive", "record_id", "record").mapInArrow(pack, "archive long, record_id string, member binary")


def write_archives(members: DataFrame, folder: str) -> None:
    """Writes gzip members as WARC files, a folder for each archive, in order of their ids.

    An empty gzip member, which readers skip, stands after each record.
    """
    (members.repartition("archive").sortWithinPartitions("archive", "record_id", "member")
     .select("archive", F.col("member").cast("string").alias("value"))
     .write.partitionBy("archive").option("encoding", "ISO-8859-1").option("lineSep", GAP.decode("latin-1")).text(folder))


def unpack(data: memoryview, at: int) -> tuple[int, bytes, str] | None:
    """The gzip member at ``at``: its end, the first bytes of its content and the content's SHA-256; None if it is damaged."""
    inflate, digest, head, end = zlib.decompressobj(31), hashlib.sha256(), b"", at
    try:
        while not inflate.eof:
            if end >= len(data):
                return None
            part = data[end:end + PART]
            end += len(part)
            while len(part) and not inflate.eof:
                content = inflate.decompress(part, 1 << 20)
                part = inflate.unconsumed_tail
                digest.update(content)
                head += content[:HEAD_SIZE - len(head)]
    except zlib.error:
        return None
    return end - len(inflate.unused_data), head, digest.hexdigest()


def readable_head(data: memoryview) -> bytes:
    """What can be read of the start of a damaged gzip member."""
    inflate, head = zlib.decompressobj(31), b""
    try:
        for at in range(0, min(len(data), HEAD_SIZE), 64):
            head += inflate.decompress(data[at:at + 64], HEAD_SIZE)
    except zlib.error:
        pass
    return head


def scan_archive(data: memoryview) -> Iterator[tuple[int, int, str | None, str]]:
    """Place, size, id and digest of every record in a WARC file of gzip members.

    Where a member is damaged or cut off, everything up to the next whole member counts as one record; its digest is
    that of its bytes, and its id is given if it can still be read.
    """
    at, whole = 0, re.compile(re.escape(MAGIC))
    while at < len(data):
        found, end = unpack(data, at), None
        if found:
            end, head, digest = found
        else:
            for place in whole.finditer(data, at + 1):
                if unpack(data, place.start()):
                    end = place.start()
                    break
            end = end or len(data)
            head, digest = readable_head(data[at:end]), "damaged:" + hashlib.sha256(data[at:end]).hexdigest()
        if head or not found:
            name = RECORD_ID.search(head.split(END.encode(), 1)[0] + b"\r\n")
            yield at, end - at, name[1].decode("utf-8", "replace") if name else None, digest
        at = end


def read_leaves(spark: SparkSession, folder: str) -> DataFrame:
    """Place, size, id and SHA-256 of each record in the WARC files that ``write_archives`` wrote to ``folder``.

    See ``scan_archive`` for damaged records.  A file is read by one task, and Spark reads files of up to 2 GB.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    files = files.select(F.regexp_extract("path", r"archive=(\d+)/[^/]*$", 1).cast("long").alias("archive"), "content")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column(0), batch.column(1), strict=True):
                found = [(archive.as_py(), *record) for record in scan_archive(memoryview(content.as_buffer()))]
                columns = zip(*found, strict=True) if found else [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()] * 2, strict=True)],
                    ["archive", "start", "size", "record_id", "digest"])

    return files.mapInArrow(scan, LEAVES)


def ranges(nodes: DataFrame, span: int) -> DataFrame:
    """One node for each ``span`` bytes of a replica's archive: its hash covers the places and hashes below it, in order."""
    below = F.sort_array(F.collect_list(F.struct("start", "size", "digest")))
    text = F.array_join(F.transform(below, lambda n: F.concat_ws(":", n.start, n.size, n.digest)), "\n")
    return (nodes.groupBy("second", "archive", (F.floor(F.col("start") / span) * span).alias("start"))
            .agg(F.sum("size").alias("size"), F.sha2(text, 256).alias("digest")))


def audit(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records in which two replicas differ: ``archive``, ``record_id``, ``damage``, ``records`` and ``start``.

    Both sides are leaves of the same archives.  ``damage`` is ``changed`` (in both replicas, with different content),
    ``missing`` or ``extra`` in the second replica; ``records`` counts those with one id, and ``start`` is the first
    place, in the first replica unless they are extra.  Records that only moved, since others before them changed in
    size, are no damage.  A stretch in which no id can be read is ``extra`` with a null id.  Equal or empty replicas
    give no rows.
    """
    sides = [side.select(F.lit(n == 1).alias("second"), "archive", "start", "size", "record_id", "digest") for n, side in enumerate((first, second))]
    levels = [cut_lineage(reduce(DataFrame.unionByName, sides))]
    for span in SPANS:
        levels.append(cut_lineage(ranges(levels[-1], span)))
    unequal = None
    for depth in range(len(SPANS), -1, -1):
        nodes = levels[depth]
        if unequal is not None:
            above = F.floor(F.col("start") / SPANS[depth]) * SPANS[depth]
            nodes = nodes.withColumn("above", above).join(unequal.withColumnRenamed("start", "above"), ["archive", "above"], "left_semi")
        if depth:
            unequal = nodes.groupBy("archive", "start").agg(F.count("*").alias("n"), F.min("digest").alias("a"), F.max("digest").alias("b"))
            unequal = unequal.where("n < 2 OR a <> b").select("archive", "start")
    side = F.when(F.col("second"), -1).otherwise(1)
    place = lambda second: F.min(F.when(F.col("second") == second, F.col("start")))
    texts = nodes.groupBy("archive", "record_id", "digest").agg(F.sum(side).alias("more"), place(False).alias("here"), place(True).alias("there"))
    texts = texts.where("more <> 0")
    lost, new = F.sum(F.greatest("more", F.lit(0))), F.sum(F.greatest(-F.col("more"), F.lit(0)))
    ids = texts.groupBy("archive", "record_id").agg(lost.alias("lost"), new.alias("new"), F.min(F.when(F.col("more") > 0, F.col("here"))).alias("here"),
                                                    F.min(F.when(F.col("more") < 0, F.col("there"))).alias("there"))
    both = F.least("lost", "new")
    kinds = {"changed": (both, "here"), "missing": (F.col("lost") - both, "here"), "extra": (F.col("new") - both, "there")}
    found = F.array(*(F.struct(F.lit(kind).alias("damage"), n.alias("records"), F.col(at).alias("start")) for kind, (n, at) in kinds.items()))
    return ids.select("archive", "record_id", F.inline(found)).where("records > 0")
