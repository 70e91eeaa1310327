"""WARC archives: a writer with revisit records and a reader.

Spark decompresses files named ``*.gz`` by itself, each in one task; these are cut at
the start of their records. Archives of any other name, such as the writer's, are
read in splits: each record is a gzip member of its own, so an archive can be read
from any member on. That reader is a text scan whose line separator is the start of a
gzip header: Spark cuts archives into byte ranges, every task looks for that
mark in its range and owns the records that start inside. A mark can also occur
within compressed data, so each candidate is decoded: one that doesn't begin a
WARC record is skipped, and one that ends early goes on over the next mark. Where that
mark stands in another task's range, both tasks put out what they couldn't use,
and a small second pass joins these pieces in the order of the archive.

Both ways go through Spark's own file access, so archives can be in any store
that Spark can reach.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.texts import read_table, text_slices
from larder.session import fresh_output_dir, materialize

MEMBER_START = b"\x1f\x8b\x08"
RECORD_START = b"WARC/1."
# Spark's file filters can't negate a whole suffix.
NAMED_GZ, NOT_NAMED_GZ = "*.gz", "{?,??,*[^z],*[^g]z,*[^.]gz}"
PAGE_URN = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_COLUMNS = ("page_id string, record_type string, refers_to string, url string, "
                  "payload_bytes long, payload_digest string, payload binary")


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record; a revisit carries the HTTP header, but no payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{PAGE_URN}{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{PAGE_URN}{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
              f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def header_fields(head: bytes) -> dict[str, str]:
    """The fields of a record's header, by their names in lower case."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def whole_records(parts: Iterable[bytes]) -> Iterator[bytes]:
    """The records of decompressed archives that were cut at every ``RECORD_START``, also at those within a record."""
    data, size = bytearray(), None
    for part in parts:
        if not data and not part.strip():
            continue  # what stands before an archive's first record
        data += RECORD_START + part
        if size is None and (head := data.find(b"\r\n\r\n")) >= 0:
            size = head + 4 + int(header_fields(data[:head])["content-length"])
        if size is not None and len(data) >= size:
            yield bytes(data)
            data, size = bytearray(), None
    if data:
        raise ValueError("an archive ends within a record")


def parse_record(data: bytes, with_payload: bool) -> tuple:
    """The values of ``RECORD_COLUMNS``. A response's payload is held against its digest, if it has one.

    Records that hold no HTTP message are all payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = header_fields(head)
    http, payload = b"", rest[:int(fields["content-length"])]
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
    kind, size = fields["warc-type"], len(payload)
    if kind == "revisit":
        stated = header_fields(http).get("content-length")
        size = int(stated) if stated else None
    algorithm, _, stated = fields.get("warc-payload-digest", "").partition(":")
    digest = base64.b32decode(stated).hex() if algorithm == "sha1" else None
    if kind == "response" and digest and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"record {fields['warc-record-id']} doesn't match its digest")
    page, other = (fields.get(k, "<>")[1:-1].removeprefix(PAGE_URN) or None for k in ("warc-record-id", "warc-refers-to"))
    return (page, kind, other, fields.get("warc-target-uri"), size, digest, payload if kind == "response" and with_payload else None)


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", shared_bytes: int = 1000) -> None:
    """Write ``pages`` (``page_id, url, html``) as gzipped WARC files in the new folder ``path``.

    Of pages with equal payloads of at least ``shared_bytes``, the one with the greatest
    id is a response and the others revisit it; rows that repeat that id are responses
    too. A null html is empty, and a group without any id holds responses only."""
    pages = pages.select("page_id", F.col("url").cast("string").alias("url"),
                         F.coalesce("html", F.lit("")).alias("text")).withColumn("digest", F.sha1(F.col("text").cast("binary")))
    shared = pages.filter(F.octet_length("text") >= shared_bytes).groupBy("digest").agg(
        F.max("page_id").alias("last"), F.count(F.lit(1)).alias("n")).filter("n > 1 AND last IS NOT NULL")
    rows = pages.join(shared, "digest", "left").select(
        F.col("page_id").cast("string").alias("page_id"), "url", "text",
        F.when(~F.col("page_id").eqNullSafe(F.col("last")), F.col("last")).cast("string").alias("refers_to"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, payloads in text_slices(batches):
            members = []
            for page, url, payload, other in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), payloads,
                                                 batch.column(3).to_pylist()):
                member = _member(record(page, url, payload, other, date))
                # The sink ends every line with a zero byte. So does a member of under
                # 16 MiB, whose size field that byte completes; a greater one is followed by an empty member.
                members.append((member if member[-1] == 0 else member + _member(b""))[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], names=["member"])

    rows.mapInArrow(pack, "member binary").select(F.col("member").cast("string").alias("value")).write.option(
        "lineSep", "\0").text(path)


def members(parts: Iterable[bytes], to_the_end: bool = False) -> Iterator[tuple[int, int, bytes]]:
    """The records of gzipped archives that were cut at every ``MEMBER_START``, also at those within a
    member, each with the numbers of its first and last part.

    A last record that isn't whole is left out or, if the parts go ``to_the_end``, an error."""
    open_member, data, head, first = None, [], b"", 0
    for number, part in enumerate(parts):
        fresh = open_member is None
        while fresh is not None and (part or not fresh):
            if fresh:
                open_member, data, head, first = zlib.decompressobj(31), [], b"", number
            try:
                data.append(open_member.decompress(MEMBER_START + part))
            except zlib.error:
                if head == b"WARC/":
                    raise
                # The mark stood inside a member that another task owns. What was taken for
                # a start by an earlier mark may have hidden one here, so that is tried once.
                open_member, fresh = None, None if fresh else True
                continue
            head = (head + data[-1][:5])[:5]
            if open_member.eof and head == b"WARC/":
                yield first, number, b"".join(data)
            if open_member.eof or not b"WARC/".startswith(head):
                open_member = None
            break
    if to_the_end and open_member is not None:
        raise ValueError("an archive ends within a record")


def _record_rows(records: Iterable[bytes], with_payload: bool) -> Iterator[pa.RecordBatch]:
    rows, held = [], 0
    types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]

    def table() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                          names=[c.split()[0] for c in RECORD_COLUMNS.split(", ")])

    for data in records:
        rows.append(parse_record(data, with_payload))
        held += len(rows[-1][-1] or b"") + 200
        if held > 8 << 20:
            yield table()
            rows, held = [], 0
    if rows:
        yield table()


def _by_range(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[bytes]]]:
    """The parts of each byte range, whose file and start follow them in every row."""
    rows = (row for batch in batches for row in zip(*(batch.column(i).to_pylist() for i in (1, 2, 0))))
    return ((key, (row[2] for row in group)) for key, group in groupby(rows, lambda row: row[:2]))


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of all gzipped WARC files in ``path``, as ``RECORD_COLUMNS``.

    Only responses have a payload; a revisit has its size and digest. A damaged record fails the job.
    Records of files that are read in splits are stored in the shared work folder on the way."""

    def cut(mark: bytes, names: str) -> DataFrame:
        lines = spark.read.option("encoding", "ISO-8859-1").option("lineSep", mark.decode("latin-1"))
        return lines.option("pathGlobFilter", names).text(path).select(
            F.col("value").cast("binary"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))

    def decompressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _record_rows((r for _, parts in _by_range(batches) for r in whole_records(parts)), with_payload)

    names = [c.split()[0] for c in RECORD_COLUMNS.split(", ")]
    left_columns = "file string, start long, number long, part binary"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, start), parts in _by_range(batches):
            left: dict[int, bytes] = {}

            def kept(parts: Iterator[bytes]) -> Iterator[bytes]:
                for number, part in enumerate(parts):
                    left[number] = part
                    yield part

            def whole() -> Iterator[bytes]:
                began = False
                for first, last, data in members(kept(parts)):
                    for number in [n for n in left if last >= n and (began or n >= first)]:
                        del left[number]
                    began = True
                    yield data

            for table in _record_rows(whole(), with_payload):
                none = [pa.nulls(table.num_rows, t) for t in (pa.string(), pa.int64(), pa.int64(), pa.binary())]
                yield pa.RecordBatch.from_arrays([*table.columns, *none], names=[*names, "file", "start", "number", "part"])
            for number, part in left.items():
                none = [pa.nulls(1, t) for t in [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]]
                yield pa.RecordBatch.from_arrays([*none, pa.array([file]), pa.array([start]), pa.array([number]), pa.array([part], pa.binary())],
                                                 names=[*names, "file", "start", "number", "part"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for _, parts in _by_range(b.set_column(2, "start", pa.nulls(b.num_rows, pa.int64())) for b in batches):
                yield from (data for _, _, data in members(parts, to_the_end=True))

        return _record_rows(records(), with_payload)

    found = materialize(cut(MEMBER_START, NOT_NAMED_GZ).mapInArrow(scan, f"{RECORD_COLUMNS}, {left_columns}"), "archive-records")
    pieces = found.filter("file IS NOT NULL").select("part", "file", "start", "number")
    joined = pieces.repartition("file").sortWithinPartitions("file", "start", "number").mapInArrow(join, RECORD_COLUMNS)
    return found.filter("file IS NULL").select(*names).unionAll(joined).unionAll(
        cut(RECORD_START, NAMED_GZ).mapInArrow(decompressed, RECORD_COLUMNS))


def archived_pages(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Archive all pages in the new folder ``path`` (default: one in the shared work
    folder) and list the records as they are read back."""
    path = path or fresh_output_dir(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages", "page_id", "url", "html"), path)
    return read_archives(spark, path, with_payload=False).select(
        F.col("page_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "url")
