"""Web archives (WARC) written and read by many tasks.

Every record is a gzip member of its own, so a reader can start at any of
them.  A file is read in byte ranges.  A task looks for the bytes that begin
a member, accepts a place only if what it unpacks starts with a WARC header,
and owns the records that start inside its range.

Pages whose payload another page has too are written as ``revisit`` records,
which hold the headers and refer to the record with the payload.
"""

from __future__ import annotations

import base64
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readlag.session import fresh_folder, written_copy

MEMBER = b"\x1f\x8b\x08"
RANGE_BYTES, FILE_BYTES, LEVEL = 8 << 20, 256 << 20, 1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, record_type string, refers_to long, url string, payload_digest string, payload_bytes long, payload binary"
_COLUMNS = [c.split()[0] for c in RECORD.split(", ")]


def _open_folder(folder: str) -> tuple[arrow_fs.FileSystem, str]:
    """The store and the path in it; works for local and shared disks and for object stores."""
    return arrow_fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def _name(page: int | None) -> str:
    """The record's name; a page without an id gets one of its own."""
    return f"<urn:uuid:{uuid.uuid4()}>" if page is None else f"<urn:page:{page}>"


def record_bytes(page: int | None, url: str, digest: str, length: int, payload: bytes | None, refers_to: int | None) -> bytes:
    """One gzip member with a response, or with a revisit if ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block = http + (payload or b"")
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _name(page), "WARC-Date": "1970-01-01T00:00:00Z",
              "WARC-Target-URI": " ".join(url.split()), "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": _name(refers_to)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + f"Content-Length: {len(block)}\r\n\r\n"
    packer = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _write(folder: str):
    """Pages to archive files, each named anew, so that a repeated task leaves no second copy in the list of files."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open_folder(folder)
        out = name = None
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out, size = store.open_output_stream(f"{path}/{name}", compression=None), 0
                digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
                data = record_bytes(row["page_id"], row["url"] or "", digest, row["length"], row["payload"], row["refers_to"])
                out.write(data)
                size += len(data)
                if size >= FILE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pylist([{"file": name, "size": size}])
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"file": name, "size": size}])

    return write


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record per page to WARC files in ``folder`` and return their names and sizes.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    largest ``page_id`` is the response, and the others revisit it.  ``pages``
    needs ``page_id``, ``url`` and ``html``; a null html is an empty payload.
    Rows without an id are responses under a generated name, and none refers to them.
    Repeated rows of one id are all written, as responses if one is, and an id may have several payloads.

    Only files in the returned table count: a task that is run again writes
    new ones, and those of the lost attempt are not listed.
    """
    sized = pages.select(
        F.col("page_id").cast("long"), "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")).select(
        "*", F.sha1("payload").alias("sha1"), F.octet_length("payload").cast("long").alias("length"))
    first = written_copy(sized.where(F.col("length") >= least_bytes).groupBy("sha1", "length")
                         .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "shared-payloads")
    marks = written_copy(sized.select("page_id", "sha1", "length").join(first, ["sha1", "length"]).where("first <> page_id")
                         .select("page_id", "sha1", "length", F.col("first").alias("refers_to")).distinct(), "revisits")
    store, path = _open_folder(folder)
    store.create_dir(path, recursive=True)
    return written_copy(
        sized.join(marks, ["page_id", "sha1", "length"], "left")
        .withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))
        .mapInArrow(_write(folder), "file string, size long"), "archive-files")


def _headers(data: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in data.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {k.strip().lower(): v.strip() for k, v in pairs}


class _Window:
    """Bytes of a file from a place on, fetched as they are needed."""

    def __init__(self, file, start: int, size: int):
        self.file, self.start, self.size = file, start, size
        self.data = file.read_at(min(RANGE_BYTES + (1 << 16), size - start), start)

    def find(self, place: int, stop: int) -> int:
        at = self.data.find(MEMBER, place - self.start, stop - self.start + len(MEMBER) - 1)
        return at + self.start if at >= 0 else -1

    def pieces(self, place: int) -> Iterator[bytes]:
        while place < self.size:
            if place >= self.start + len(self.data):
                self.data += self.file.read_at(min(1 << 20, self.size - self.start - len(self.data)), self.start + len(self.data))
            yield self.data[place - self.start:place - self.start + (1 << 18)]
            place += 1 << 18 if len(self.data) - (place - self.start) >= 1 << 18 else len(self.data) - (place - self.start)


def _member(pieces: Iterator[bytes]) -> tuple[bytes, int] | None:
    """The record in a gzip member and the member's length, or None if it is no WARC record."""
    unpack, parts, read, seen = zlib.decompressobj(31), [], 0, 0
    try:
        for piece in pieces:
            parts.append(unpack.decompress(piece))
            read, seen = read + len(piece), seen + len(parts[-1])
            if seen >= 5 and not b"".join(parts[:8]).startswith(b"WARC/"):
                return None
            if unpack.eof:
                return (b"".join(parts), read - len(unpack.unused_data)) if seen >= 5 else None
    except zlib.error:
        return None
    return None


def parse_record(data: bytes) -> tuple | None:
    """The columns of ``RECORD``, or None for records that hold no page, such as ``warcinfo``."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _headers(head)
    if fields.get("warc-type") not in ("response", "revisit"):
        return None
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    number = lambda name: int(name.strip("<>").rsplit(":", 1)[-1]) if name and name.startswith("<urn:page:") else None
    full, revisit = int(_headers(http).get("content-length", len(payload))), fields["warc-type"] == "revisit"
    return (number(fields["warc-record-id"]), fields["warc-type"], number(fields.get("warc-refers-to")), fields.get("warc-target-uri"),
            fields.get("warc-payload-digest", "").removeprefix("sha1:"), full, None if revisit else payload)


def _read(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                found, held = [], 0
                with store.open_input_file(f"{path}/{row['file']}") as file:
                    place, stop = row["start"], min(row["start"] + RANGE_BYTES, row["size"])
                    window = _Window(file, place, row["size"])
                    while 0 <= (place := window.find(place, stop)) < stop:
                        member = _member(window.pieces(place))
                        if member is None:
                            place += 1
                            continue
                        place += member[1]
                        if record := parse_record(member[0]):
                            found.append(record)
                            held += len(member[0])
                        if held > 16 << 20:
                            yield _records(found)
                            found, held = [], 0
                yield _records(found)

    return read


def _records(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 7, kinds)], _COLUMNS)


def read_archives(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """Read the WARC files named in ``files`` (``file``, ``size``) under ``folder``, in ranges of 8 MB.

    Returns the columns of ``RECORD``; ``page_id`` is null for pages written without one.  A revisit has no payload, but its
    digest and length are those of the payload that it refers to.
    """
    ranges = files.select("file", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(RANGE_BYTES).cast("long"))).alias("start"))
    tasks = max(1, min(ranges.count(), 100_000))
    return ranges.repartition(tasks, "file", "start").mapInArrow(_read(folder), RECORD)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in the session's shared folder and read their records back."""
    folder = fresh_folder(pages.sparkSession, "archives")
    return read_archives(pages.sparkSession, folder, write_archives(pages, folder))
