"""Web archives: standard records, the same files on every run, and every page comes back."""

from __future__ import annotations

import gzip
import hashlib
from pathlib import Path

import pytest

from starforge.llm.web_archives import read_archives, write_archives

# Made-up pages: repeated payloads, rows, page numbers and nulls; a URL that would break a header line.
LARGE = "<p>é漢 " + "x" * 1000
PAGES = [(i, f"http://a.com/{i}", LARGE + "y" * (i % 3), 5) for i in range(40)] + [
    (39, "http://a.com/39", LARGE, 5), (39, "http://a.com/39", LARGE, 5), (None, None, LARGE, 5), (None, None, None, 5), (None, None, None, 5),
    (-7, "http://b.com/\r\nWARC-Type: x", "small", 5), (8, "http://b.com/", "small", 5), (9, "", "z" * 2_000_000, 5), (2**63 - 1, "u", "", 5)]


@pytest.fixture()
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string, payload_bytes long")


def test_every_page_comes_back_once_and_repeats_refer_to_the_largest(spark, pages, scratch):
    write_archives(pages.repartition(5), f"{scratch}/a", file_bytes=3000)
    rows = read_archives(spark, f"{scratch}/a").collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1], r[2])
    whole = {i: h or "" for i, _, h, _ in PAGES}
    expected = []
    for page_id, _, html, _ in PAGES:
        payload = (html or "").encode()
        expected.append((page_id, len(payload), hashlib.sha1(payload).hexdigest()))
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest) for r in rows), key=key) == sorted(expected, key=key)
    kept = [r for r in rows if r.record_type == "response"]
    assert all(hashlib.sha1(r.payload).hexdigest() == r.payload_digest for r in kept)
    largest = {}
    for page_id, size, digest in expected:
        if size >= 1000:
            largest[digest] = max(largest.get(digest, -1), -1 if page_id is None else page_id)
    for digest, page_id in largest.items():
        same = [r for r in rows if r.payload_digest == digest]
        assert [r.page_id for r in same if r.record_type == "response"] == [page_id]
        assert {r.refers_to for r in same if r.record_type == "revisit"} <= {page_id}
    assert all(r.record_type == "response" and r.refers_to is None for r in rows if r.payload_bytes < 1000)
    assert len(whole) > 40 and len({r.record_type for r in rows}) == 2


def test_files_do_not_depend_on_the_tasks_and_are_plain_gzip(spark, pages, scratch):
    one = write_archives(pages.repartition(1), f"{scratch}/one", file_bytes=3000).collect()
    two = write_archives(pages.repartition(7).orderBy("url"), f"{scratch}/two", file_bytes=3000).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, two)) and len(one) > 2
    for line in one:
        data = Path(scratch, "one", line.name).read_bytes()
        assert hashlib.sha256(data).hexdigest() == line.sha256 and len(data) == line.bytes
        text = gzip.decompress(data)
        assert text.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n") and text.count(b"WARC/1.1\r\nWARC-Type: ") == line.records + 1
    assert not list(Path(scratch, "one", "unfinished").iterdir())


def test_damage_and_unlisted_files_are_noticed(spark, pages, scratch):
    write_archives(pages, f"{scratch}/a")
    Path(scratch, "a", "pages-99999999.warc.gz").write_bytes(b"left by a stopped run, made up for this test")
    assert read_archives(spark, f"{scratch}/a", payloads=False).count() == len(PAGES)
    name = Path(scratch, "a", "pages-00000000.warc.gz")
    whole = gzip.decompress(name.read_bytes())
    name.write_bytes(gzip.compress(whole.replace(b"zzz", b"zaz", 1)))
    with pytest.raises(Exception, match="digest|record"):
        read_archives(spark, f"{scratch}/a").count()


def test_an_empty_table_gives_an_empty_archive(spark, pages, scratch):
    assert write_archives(pages.limit(0), f"{scratch}/a").count() == 0
    assert read_archives(spark, f"{scratch}/a").count() == 0
