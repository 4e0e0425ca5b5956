"""Writes web pages as WARC archives that are the same on every run, and reads them back.

Records are sorted, and a file ends where the compressed bytes before a record
pass the next multiple of a given size, so neither the number of tasks nor a
retry changes a file.  A file gets its name only when it is complete, and
counts only once the manifest, written last, lists it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.common import source_table
from starforge.session import cut_lineage, output_root

MANIFEST = "name string, records long, bytes long, sha256 string, first_page_id long, last_page_id long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
_WEIGHT = "page_id long, url string, digest binary, bytes long, weight long"
#: Pages are stored in this order.
_ORDER = ["page_id", "url", "digest"]
#: Compressed bytes of a record's headers, about.
_HEADERS = 500
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:blank"
#: Rows are passed to Spark once they hold this many bytes.
_BATCH_BYTES = 8_000_000


def _folder(root: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``root``, and the path of ``root`` in it."""
    if root.startswith("file:/"):
        root = "/" + root[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(root)


def _record_id(page_id: int | None, *names: object) -> str:
    """A UUID (version 8) made of the page's number and a digest that tells its copies apart."""
    number = f"{(page_id or 0) & (1 << 64) - 1:016x}"
    rest = hashlib.sha256(repr(names).encode()).hexdigest()
    known = "9" if page_id is None else "8"
    return f"<urn:uuid:{number[:8]}-{number[8:12]}-8{number[12:15]}-{known}{number[15]}{rest[:2]}-{rest[2:14]}>"


def _page_of(record_id: str) -> int | None:
    """The page's number in a record id."""
    digits = record_id.removeprefix("<urn:uuid:").replace("-", "")
    number = int(digits[:12] + digits[13:16] + digits[17], 16)
    return None if digits[16] == "9" else number - (1 << 64 if number >> 63 else 0)


def _labelled(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def _target(url: str | None) -> str:
    """The URL on one header line: white space and control characters, which no URL holds, are percent-encoded."""
    return "".join(f"%{ord(c):02X}" if c <= " " or c == "\x7f" else c for c in url or _NO_URL)


def _member(fields: list[tuple[str, str]], block: bytes) -> bytes:
    """One record as a gzip member of its own."""
    head = "".join(f"{name}: {value}\r\n" for name, value in [*fields, ("Content-Length", str(len(block)))])
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def _weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each payload's size, and its size compressed."""
    for batch in batches:
        payloads = batch.column("payload")
        packed = pa.array([len(zlib.compress(p.as_py(), 6)) for p in payloads], pa.int64())
        yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in _ORDER], pc.binary_length(payloads).cast(pa.int64()), packed],
                                         [*_ORDER, "bytes", "weight"])


def _record(page_id: int | None, url: str | None, digest: bytes, payload: bytes, copy: int, first: tuple | None, captured: str) -> bytes:
    """The page as a compressed record: a revisit if ``first``, the page that holds its payload, is another one or an earlier copy."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = first is not None and (copy > 0 or first != (page_id, url))
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", _record_id(page_id, url, digest, copy)),
              ("WARC-Date", captured), ("WARC-Target-URI", _target(url)), ("WARC-Payload-Digest", _labelled(digest))]
    if revisit:
        fields += [("WARC-Profile", _PROFILE), ("WARC-Refers-To", _record_id(first[0], first[1], digest, 0)),
                   ("WARC-Refers-To-Target-URI", _target(first[1])), ("WARC-Refers-To-Date", captured)]
    else:
        block += payload
    fields += [("WARC-Block-Digest", _labelled(hashlib.sha1(block).digest())), ("Content-Type", "application/http;msgtype=response")]
    return _member(fields, block)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(zip(*rows, strict=True), fields, strict=True)],
                                      [name for name, _ in fields])


class _File:
    """A file of the archive that is being written under a temporary name."""

    def __init__(self, files: fs.FileSystem, base: str, number: int, captured: str) -> None:
        self.files, self.name = files, f"pages-{number:08d}.warc.gz"
        self.unfinished, self.path = f"{base}/unfinished/{self.name}.{uuid.uuid4().hex}", f"{base}/{self.name}"
        self.stream = files.open_output_stream(self.unfinished, compression=None)
        self.pages, self.size, self.total = [], 0, hashlib.sha256()
        self.write(_member([("WARC-Type", "warcinfo"), ("WARC-Record-ID", _record_id(None, self.name)), ("WARC-Date", captured),
                            ("WARC-Filename", self.name), ("Content-Type", "application/warc-fields")], b"format: WARC File Format 1.1\r\n"))
        self.records = 0

    def write(self, member: bytes) -> None:
        self.stream.write(member)
        self.total.update(member)
        self.size += len(member)

    def add(self, page_id: int | None, member: bytes) -> None:
        self.write(member)
        self.records += 1
        self.pages = [self.pages[0] if self.pages else page_id, page_id]

    def finish(self) -> pa.RecordBatch:
        """Give the complete file its name; returns its line of the manifest."""
        self.stream.close()
        self.files.move(self.unfinished, self.path)
        return _batch([(self.name, self.records, self.size, self.total.hexdigest(), *self.pages)], MANIFEST)


def _file_writer(root: str, captured: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = _folder(root)
        files.create_dir(f"{base}/unfinished", recursive=True)
        number = file = last = first = None
        copy = 0
        for batch in batches:
            for i in range(len(batch)):
                new, page_id, url, digest, payload, first_id, first_url = (c[i].as_py() for c in batch.columns)
                if new != number:
                    if file:
                        yield file.finish()
                    number, file = new, _File(files, base, new, captured)
                if (page_id, url, digest) != last:
                    last, first, copy = (page_id, url, digest), None, 0
                if payload is None:
                    first = (first_id, first_url)
                else:
                    file.add(page_id, _record(page_id, url, digest, payload, copy, first, captured))
                    copy += 1
        if file:
            yield file.finish()

    return write


def _rank(page_id: int | None, url: str | None, digest: bytes) -> tuple:
    """Sorts as Spark sorts the three columns."""
    return page_id is not None, page_id or 0, url is not None, url or "", digest


def _first_pages(sized: DataFrame, file_bytes: int) -> list[tuple]:
    """The first page of each file, in order: a row for every ``file_bytes`` of compressed pages."""
    parts = int(sized.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(sized.select(*_ORDER, "weight").repartitionByRange(parts, *_ORDER).withColumn("part", F.spark_partition_id()))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = ranged.groupBy("part").agg(F.sum("weight").alias("all")).select("part", F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("begin"))
    before = Window.partitionBy("part").orderBy(*_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.withColumn("before", F.coalesce(F.sum("weight").over(before), F.lit(0))).join(F.broadcast(begins), "part")
    files = placed.groupBy(F.floor((F.col("begin") + F.col("before")) / file_bytes).alias("file")).agg(F.min(F.struct(*_ORDER)).alias("first"))
    return sorted(_rank(*r["first"]) for r in files.select("first").collect())


def write_archives(pages: DataFrame, root: str, file_bytes: int = 1 << 26, captured: str = "1970-01-01T00:00:00Z",
                   smallest_revisit: int = 1000) -> DataFrame:
    """Write ``page_id, url, html`` as WARC files of about ``file_bytes`` in the new folder ``root``; returns the manifest.

    Pages are sorted by ``page_id``, URL and payload digest; each becomes one
    record, dated ``captured``.  Of pages with equal payloads of at least
    ``smallest_revisit`` bytes that with the largest ``page_id`` (then URL) is
    stored as a response and the others as revisits of it.  ``page_id`` is a
    whole number.  A null payload is empty, a null URL ``about:blank``; null
    and repeated page numbers and repeated rows get records of their own.
    Other columns are ignored, and an empty table gives an empty manifest.

    All tasks need write access to ``root``: a path, or a URI that PyArrow
    opens.  A stopped run can leave files in ``root/unfinished``; no reader
    looks there.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.select("page_id", "url", F.unhex(F.sha1("payload")).alias("digest"), "payload")
    weights = cut_lineage(rows.mapInArrow(_weigh, _WEIGHT))
    repeated = weights.where(F.col("bytes") >= smallest_revisit).groupBy("digest").agg(
        F.max(F.struct("page_id", "url")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Stored before the join, so that Spark can split the pages of a very common payload.
    sized = weights.join(cut_lineage(repeated.select("digest", "first")), "digest", "left")
    again = F.col("first").isNotNull() & ~F.struct("page_id", "url").eqNullSafe(F.col("first"))
    firsts = _first_pages(sized.withColumn("weight", F.lit(_HEADERS) + F.when(again, 0).otherwise(F.col("weight"))), file_bytes)

    def file_of(page_id: pd.Series, url: pd.Series, digest: pd.Series) -> pd.Series:
        # Numbers come as text, since pandas would round large ones beside a null.
        return pd.Series([bisect_right(firsts, _rank(p and int(p), u, d)) - 1 for p, u, d in zip(page_id, url, digest, strict=True)])

    # The note that a payload is repeated is sorted right before its page: payloads are shuffled once and never joined.
    notes = sized.where("first IS NOT NULL").select(*_ORDER, F.lit(None).cast("binary").alias("payload"), F.col("first.page_id").alias("first_id"),
                                                    F.col("first.url").alias("first_url"))
    both = rows.withColumns({"first_id": F.lit(None).cast("long"), "first_url": F.lit(None).cast("string")}).unionByName(notes)
    dealt = both.select(F.pandas_udf(file_of, "long")(F.col("page_id").cast("string"), "url", "digest").alias("file"), *both.columns)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = dealt.repartition(parts, "file").sortWithinPartitions("file", *_ORDER, F.col("payload").isNotNull())
    ordered.mapInArrow(_file_writer(root, captured), MANIFEST).write.parquet(f"{root}/manifest")
    return read_manifest(spark, root)


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The complete files of the archive: name, records, bytes, SHA-256 and first and last page."""
    return spark.read.schema(MANIFEST).parquet(f"{root}/manifest")


def _records(stream) -> Iterator[bytes]:
    """The gzip members of a file, uncompressed one by one."""
    left = b""
    while left := left or stream.read(1 << 20):
        unpacker, pieces = zlib.decompressobj(31), []
        while not unpacker.eof:
            if not left and not (left := stream.read(1 << 20)):
                raise EOFError("the archive ends inside a record")
            pieces.append(unpacker.decompress(left))
            left = unpacker.unused_data
        yield b"".join(pieces)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _file_reader(root: str, payloads: bool):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = _folder(root)
        for name, listed in (line for batch in batches for line in zip(*[c.to_pylist() for c in batch.columns], strict=True)):
            rows, held, found = [], 0, 0
            with files.open_input_stream(f"{base}/{name}", compression=None) as stream:
                for record in _records(stream):
                    head, _, block = record.partition(b"\r\n\r\n")
                    fields = _fields(head)
                    if fields["WARC-Type"] == "warcinfo":
                        continue
                    answer, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
                    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
                    stored = fields["WARC-Type"] == "response"
                    if stored and hashlib.sha1(payload).digest() != digest:
                        raise ValueError(f"{name}: the payload of {fields['WARC-Record-ID']} does not match its digest")
                    target = fields.get("WARC-Refers-To")
                    url = fields["WARC-Target-URI"]
                    rows.append((_page_of(fields["WARC-Record-ID"]), None if url == _NO_URL else url, fields["WARC-Type"], target and _page_of(target),
                                 int(_fields(answer)["Content-Length"]), digest.hex(), payload if payloads and stored else None))
                    held, found = held + 200 + len(payload) * payloads, found + 1
                    if held > _BATCH_BYTES:
                        yield _batch(rows, RECORD)
                        rows, held = [], 0
            if found != listed:
                raise ValueError(f"{name} holds {found} records, the manifest lists {listed}")
            if rows:
                yield _batch(rows, RECORD)

    return read


def read_archives(spark: SparkSession, root: str, payloads: bool = True) -> DataFrame:
    """The records of the archive's complete files, one row for each page that :func:`write_archives` stored.

    ``payload_bytes`` and ``payload_digest`` (SHA-1) are those of the whole
    payload, also for a revisit, which holds none itself and names the page
    that does in ``refers_to``.  A payload that doesn't match its digest, or a
    file without all its records, stops the job.  ``payloads=False`` leaves the
    payloads out.
    """
    files = read_manifest(spark, root).select("name", "records")
    return files.repartitionByRange(max(files.count(), 1), "name").mapInArrow(_file_reader(root, payloads), RECORD)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's record as read back from a newly written archive."""
    root = output_root(spark, "page-archive")
    write_archives(source_table(spark, source_dir, "pages"), root)
    return read_archives(spark, root, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
