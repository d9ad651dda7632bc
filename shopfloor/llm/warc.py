"""Web archives (WARC): writing pages as records and reading records back.

Every record is a gzip member of its own, so an archive can be read record by
record. The reader goes through a file once in small chunks: it inflates a
member as its bytes arrive, frames the record by its content length and checks
the payload against the digest in the record's header.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 1 << 16
RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, payload_bytes bigint, "
           "payload_digest string, verified boolean, payload binary")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def mark_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Adds ``refers_to``: the largest page_id with the same payload, null for that page itself.

    Payloads under ``least_bytes`` bytes are never revisits. Null html is an empty payload. Pages without an id
    are neither revisits nor referred to.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digests = pages.select("page_id", F.sha1(payload).alias("digest")).where(
        (F.octet_length(F.coalesce("html", F.lit(""))) >= least_bytes) & F.col("page_id").isNotNull())
    newest = (digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies"))
              .where("copies > 1").drop("copies"))
    revisits = digests.join(newest, "digest").where("page_id != refers_to").distinct()
    return (pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"))
            .join(revisits, ["page_id", "digest"], "left"))


def _header_value(text: str | None) -> str:
    """Text as a header value: white space and control characters would end the line, so they are escaped."""
    return "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in text or "about:blank")


def page_record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None) -> bytes:
    """One page as a response record, or as a revisit record that leaves out the payload."""
    payload = (html or "").encode()
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {_header_value(url)}",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
             "Content-Type: application/http; msgtype=response"]
    if refers_to is None:
        block += payload
    else:
        lines += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes pages (page_id, url, html, refers_to) under ``folder``, one archive for each task.

    Returns (path, records), a row for each archive. A task that runs again writes a file of its own; only files
    of finished tasks are listed. ``folder`` must be reachable from all executors.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        name, records, out = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:12]}.warc.gz", 0, None
        for batch in batches:
            out = out or files.open_output_stream(f"{root}/{name}", compression=None)
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                member = zlib.compressobj(4, wbits=31)
                out.write(member.compress(page_record(*row)) + member.flush())
            records += batch.num_rows
        if out:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([records])], names=["path", "records"])

    columns = pages.select("page_id", "url", "html", "refers_to")
    return columns.mapInArrow(write, "path string, records bigint").checkpoint()


class ByteSource:
    """The inflated bytes of one gzip member after another."""

    def __init__(self, stream):
        self.stream, self.raw, self.held, self.member = stream, b"", bytearray(), None

    def next_member(self) -> bool:
        """Goes on to the next member; false at the end of the file."""
        while self.member and not self.member.eof:
            self._more()
        self.raw = (self.member.unused_data if self.member else b"") or self.stream.read(CHUNK)
        self.member, self.held = zlib.decompressobj(wbits=31), bytearray()
        return bool(self.raw)

    def _more(self) -> None:
        self.raw = self.raw or self.stream.read(CHUNK)
        if not self.raw:
            raise EOFError("the archive ends inside a record")
        self.held += self.member.decompress(self.raw, CHUNK * 16)
        self.raw = self.member.unconsumed_tail

    def until(self, mark: bytes) -> bytes:
        while (end := self.held.find(mark)) < 0:
            if self.member.eof:
                raise ValueError("a record's header has no end")
            self._more()
        found = bytes(self.held[:end])
        del self.held[:end + len(mark)]
        return found

    def exactly(self, count: int) -> bytes:
        while len(self.held) < count:
            if self.member.eof:
                raise ValueError("a record is shorter than its content length")
            self._more()
        found = bytes(self.held[:count])
        del self.held[:count]
        return found


def _headers(block: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def read_records(stream) -> Iterator[tuple]:
    """The records of one archive, in order, as tuples with the fields of RECORDS."""
    source = ByteSource(stream)
    while source.next_member():
        header = _headers(source.until(b"\r\n\r\n"))
        payload = source.exactly(int(header["content-length"]))
        size = len(payload)
        if header.get("content-type", "").startswith("application/http"):
            http, _, payload = payload.partition(b"\r\n\r\n")
            size = int(_headers(http).get("content-length", len(payload)))
        kind, _, digest = header.get("warc-payload-digest", "").partition(":")
        digest = base64.b32decode(digest).hex() if kind == "sha1" else None
        revisit = header["warc-type"] == "revisit"
        yield (header["warc-record-id"].strip("<>"), header["warc-type"], header.get("warc-target-uri"),
               header["warc-refers-to"].strip("<>") if "warc-refers-to" in header else None, size, digest,
               None if revisit or digest is None else hashlib.sha1(payload).hexdigest() == digest,
               None if revisit else payload)


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives listed in column ``path``; columns as in RECORDS.

    ``verified`` tells whether the payload has the header's digest; it is null where there is no payload or no
    SHA-1 digest. A damaged frame fails the job.
    """
    types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.bool_(), pa.binary()]
    names = [x.split()[0] for x in RECORDS.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            files, inner = fs.FileSystem.from_uri(path)
            rows, held = [], 0
            with files.open_input_stream(inner, compression=None) as stream:
                for record in read_records(stream):
                    rows.append(record)
                    held += 500 + len(record[-1] or b"")
                    if held > 1 << 22:
                        yield batch_of(rows)
                        rows, held = [], 0
            if rows:
                yield batch_of(rows)

    return archives.select("path").mapInArrow(read, RECORDS)
