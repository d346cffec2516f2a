import gzip
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lookback.llm import warc_fixity as warc

DATE = "2026-01-01T00:00:00Z"


def pages(spark):
    """Made-up pages, some of which look like the marks of an archive."""
    rows = [(n, f"http://example.com/{n}", f"<p>é {n}\r\n\r\nWARC/1.1\r\n" * (n % 40)) for n in range(300)]
    rows += [(None, None, None), (None, "x", "y"), (301, "http://a/\r\nX: y", "".join(map(str, range(60_000))))]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def files(folder):
    return sorted(Path(folder).glob("archive=*/part-*"))


def test_ordinary_readers_read_the_archives(spark, tmp_path):
    rows = warc.records(pages(spark), DATE, per_archive=50)
    warc.write_archives(warc.compress(rows), str(tmp_path / "a"))
    assert len(files(tmp_path / "a")) == 7
    expected = sorted(r.record.encode() for r in rows.collect())
    content = b"".join(gzip.decompress(f.read_bytes()) for f in files(tmp_path / "a"))
    assert len(content) == sum(map(len, expected)) and all(r in content for r in expected)
    leaves = warc.read_leaves(spark, str(tmp_path / "a"))
    assert leaves.count() == 303
    found = sorted((r.record_id, r.digest) for r in leaves.collect())
    assert found == sorted(map(tuple, rows.select("record_id", F.sha2(F.col("record").cast("binary"), 256)).collect()))
    assert warc.audit(leaves, leaves).count() == 0


def test_audit_finds_just_the_damage_in_archives_others_reject(spark, tmp_path):
    """One byte is flipped in some made-up records, some are cut off, and others are left out."""
    members = warc.compress(warc.records(pages(spark), DATE, per_archive=50)).cache()
    size, name = F.octet_length("member"), F.col("record_id")
    flipped = F.concat(F.expr("substring(member, 1, octet_length(member) - 6)"), F.lit(b"\x01\x02"), F.expr("substring(member, -4, 4)"))
    damaged = (F.when(name.isin("<urn:page:7>", "<urn:page:301>"), flipped)
               .when(name.isin("<urn:page:250>", "<urn:page:39>"), F.col("member").substr(F.lit(1), size - 5)).otherwise(F.col("member")))
    warc.write_archives(members, str(tmp_path / "a"))
    warc.write_archives(members.withColumn("member", damaged).where(name != "<urn:page:9>"), str(tmp_path / "b"))
    with pytest.raises((OSError, EOFError, gzip.zlib.error)):
        for file in files(tmp_path / "b"):
            gzip.decompress(file.read_bytes())
    found = warc.audit(*(warc.read_leaves(spark, str(tmp_path / side)) for side in "ab")).collect()
    assert sorted((r.record_id, r.damage, r.records) for r in found) == [
        ("<urn:page:250>", "changed", 1), ("<urn:page:301>", "changed", 1), ("<urn:page:39>", "changed", 1),
        ("<urn:page:7>", "changed", 1), ("<urn:page:9>", "missing", 1)]


def test_archives_cut_off_anywhere_give_the_records_before(spark):
    whole = b"".join(gzip.compress(b"WARC/1.1\r\nWARC-Record-ID: <%d>\r\n\r\n%d" % (n, n) * 3, mtime=0) + warc.GAP for n in range(4))
    expected = list(warc.scan_archive(memoryview(whole)))
    assert [r[2] for r in expected] == ["<0>", "<1>", "<2>", "<3>"]
    for end in range(len(whole)):
        found = list(warc.scan_archive(memoryview(whole[:end])))
        kept = [r for r in expected if r[0] + r[1] <= end]
        assert found[:len(kept)] == kept and all(r[3].startswith("damaged") for r in found[len(kept):]) and len(found) <= len(kept) + 1


def test_no_pages_give_no_damage(spark, tmp_path):
    warc.write_archives(warc.compress(warc.records(pages(spark).limit(0), DATE)), str(tmp_path / "a"))
    empty = warc.read_leaves(spark, str(tmp_path / "a"))
    assert warc.audit(empty, empty).count() == 0
