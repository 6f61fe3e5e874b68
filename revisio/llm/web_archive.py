"""Web pages kept as WARC archives, with an index that finds any capture by a few small reads.

Archive files hold one Zstandard frame for each record. Index files hold compressed blocks
of captures, sorted by their URL with the host name reversed, and end with a directory of
the first capture of each block. A reader bisects the index files, the directory of one file
and one block, and then reads no more than the record's own bytes.

Spark's text writer writes all files, so that lost or repeated tasks leave no half files on
any kind of storage. Between rows it puts an empty frame, which readers of Zstandard skip.
"""

from __future__ import annotations

import hashlib
import struct
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pfs
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revisio.llm.common import Memo, stored
from revisio.session import new_work_path
from revisio.tables import load

SKIPPED = b"P*M\x18"
BETWEEN_ROWS = "P*M\x18\0\0\0\0"
TAIL = 24
# Records closer than this in a file are fetched by one read, of at most that many bytes.
NEAR, SPAN = 1 << 12, 1 << 23
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str) -> Column:
    """``http://blog.example.com:80/a?b#c`` as ``com,example,blog)/a?b``: pages of a site are neighbours."""
    bare = F.regexp_replace(F.regexp_replace(F.coalesce(url, F.lit("")), "#.*", ""), r"\s", "%20")
    host = F.regexp_extract(bare, r"^[^:/?]*://(?:[^/?@]*@)?([^/:?]*)", 1)
    rest = F.regexp_replace(bare, r"^[^:/?]*://[^/?]*", "")
    return F.concat(F.concat_ws(",", F.reverse(F.split(F.lower(host), r"\."))), F.lit(")"), rest)


def _open(path: str) -> pa.NativeFile:
    if path.startswith("file:"):
        return pfs.LocalFileSystem().open_input_file("/" + path[5:].lstrip("/"))
    system, place = pfs.FileSystem.from_uri(quote(path, safe=":/@"))
    return system.open_input_file(place)


def _row(note: str, data: bytes) -> bytes:
    """A frame of ``data`` behind a skipped one that holds its length and a note."""
    packed = zstandard.compress(data)
    head = struct.pack("<Q", len(packed)) + note.encode()
    return SKIPPED + struct.pack("<I", len(head)) + head + packed


def _write(rows: DataFrame, path: str) -> None:
    rows.select(F.col("row").cast("string")).write.option("lineSep", BETWEEN_ROWS).text(path)


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("path", "length").filter("length > 0")


def _record(url: str | None, page_id: int | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP header, and so the length, of the payload it leaves out."""
    http = HTTP.format(len(payload)).encode()
    block = http if original is not None else http + payload
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="".join(map(chr, range(33, 127)))),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if original is not None:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<urn:page:{original}>"}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _number(urn: str) -> int | None:
    text = urn.strip("<>").rpartition(":")[2]
    return None if text == "None" else int(text)


def parse_record(record: bytes) -> dict:
    """What a record says of its capture; digest and length of a response are taken from its payload."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    capture = {"page_id": _number(fields["WARC-Record-ID"]), "record_type": fields["WARC-Type"]}
    if fields["WARC-Type"] == "response":
        found = {"payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest()}
        return capture | found | {"refers_to": None, "payload": payload.decode()}
    size = int(http.decode().rpartition("Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].partition(":")[2]
    found = {"payload_bytes": size, "payload_digest": digest, "payload": None}
    return capture | found | {"refers_to": _number(fields["WARC-Refers-To"])}


def write_archive(pages: DataFrame, path: str, least: int = 100, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC records under ``path`` and index them.

    Of equal payloads of at least ``least`` bytes, only the one with the smallest id is stored;
    the others refer to it. A null page is an empty payload, a null URL an empty one. A row that
    repeats the id and payload of a stored page is stored as well. Other columns are left out.

    Copies are found on digests alone. Pages move once, to lie in the order of the index; the
    references come along as rows of their own, which sort before the page they belong to.
    """
    keyed = pages.select("page_id", url_key("url").alias("key"), "url", F.coalesce("html", F.lit("")).alias("html"))
    digest = F.unhex(F.sha2("html", 256)).alias("digest")
    payloads = stored(keyed.filter(F.octet_length("html") >= least).select("page_id", "key", digest), "payload-digests")
    groups = payloads.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n")).filter("n > 1")
    groups = stored(groups.select("digest", "original"), "payload-copies")
    copies = payloads.join(groups, "digest").filter("page_id > original OR page_id IS NULL")
    absent = F.lit(None).cast("string")
    rows = keyed.withColumns({"digest": F.lit(None).cast("binary"), "original": F.lit(None).cast("long")}).unionByName(
        copies.withColumns({"url": absent, "html": absent})
    )
    dealt = rows.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id", F.col("html").isNotNull())

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, originals = None, {}
        for batch in batches:
            made = []
            columns = (batch.column(n).to_pylist() for n in ("key", "page_id", "url", "html", "digest", "original"))
            for key, page_id, url, html, digest, original in zip(*columns, strict=True):
                if place != (key, page_id):
                    place, originals = (key, page_id), {}
                if html is None:
                    originals[digest.hex()] = original
                    continue
                payload = html.encode()
                found = hashlib.sha256(payload).hexdigest()
                made.append(_row(f"{key}\t{page_id}", _record(url, page_id, payload, found, originals.get(found), date)))
            yield pa.record_batch({"row": pa.array(made, pa.binary())})

    _write(dealt.mapInArrow(records, "row binary"), f"{path}/records")
    _write_index(pages.sparkSession, path)


def _captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Key, id, file, offset and length of every record in some archive files, read from end to end."""
    names = [("key", pa.string()), ("page_id", pa.int64()), ("path", pa.string()), ("at", pa.int64()), ("length", pa.int64())]
    for batch in batches:
        for path in batch.column("path").to_pylist():
            with _open(path) as file:
                stream, at, found = pa.BufferedInputStream(file, 1 << 20), 0, []
                while head := stream.read(8):
                    size = struct.unpack("<I", head[4:])[0]
                    note = stream.read(size)
                    length = struct.unpack("<Q", note[:8])[0]
                    key, _, page_id = note[8:].decode().rpartition("\t")
                    number = None if page_id == "None" else int(page_id)
                    found.append(dict(zip(dict(names), (key, number, path, at + 8 + size, length), strict=True)))
                    stream.read(length + len(BETWEEN_ROWS))
                    at += 8 + size + length + len(BETWEEN_ROWS)
                    if len(found) == 10_000:
                        yield pa.RecordBatch.from_pylist(found, schema=pa.schema(names))
                        found = []
                yield pa.RecordBatch.from_pylist(found, schema=pa.schema(names))


def _write_index(spark: SparkSession, path: str, lines: int = 1000) -> None:
    """Sort the captures of an archive into blocks, and end each file with a directory of its blocks."""
    captures = _files(spark, f"{path}/records").mapInArrow(_captures, "key string, page_id long, path string, at long, length long")
    order = ["key", "page_id", "path", "at"]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, directory, at = [], [], 0

        def close() -> bytes:
            nonlocal at
            row = _row("", "\n".join(block).encode())
            directory.append(f"{block[0]}\t{at}\t{len(row)}")
            at += len(row) + len(BETWEEN_ROWS)
            block.clear()
            return row

        for batch in batches:
            made = []
            for capture in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                block.append("\t".join(map(str, capture)))
                if len(block) == lines:
                    made.append(close())
            yield pa.record_batch({"row": pa.array(made, pa.binary())})
        made = [close()] if block else []
        if directory:
            row = _row("", "\n".join(directory).encode())
            made.append(row + SKIPPED + struct.pack("<IQ", 8, len(row)))
        yield pa.record_batch({"row": pa.array(made, pa.binary())})

    dealt = captures.repartitionByRange(*order).sortWithinPartitions(*order).select(*order, "length")
    _write(dealt.mapInArrow(blocks, "row binary"), f"{path}/index")


def _place(line: str) -> tuple[str, int]:
    """Where a capture stands in the order of the index: its key, then its id, null first."""
    key, page_id = line.split("\t", 2)[:2]
    return key, -(2**63) if page_id == "None" else int(page_id)


def _read_row(path: str, at: int, size: int) -> list[str]:
    with _open(path) as file:
        row = file.read_at(size, at)
    head = 8 + struct.unpack("<I", row[4:8])[0]
    return zstandard.decompress(row[head : head + struct.unpack("<Q", row[8:16])[0]]).decode().split("\n")


def _directory(path: str, size: int) -> list[str]:
    """The first capture of each block of an index file, with the block's offset and length."""
    with _open(path) as file:
        length = struct.unpack("<Q", file.read_at(8, size - len(BETWEEN_ROWS) - 8))[0]
    return _read_row(path, size - TAIL - length, length)


def _reach(places: list[tuple], wanted: tuple) -> range:
    """The files or blocks that can hold ``wanted``, given the first place of each."""
    return range(max(bisect_left(places, wanted) - 1, 0), bisect_right(places, wanted))


class Index:
    """Finds captures by bisection; ``files`` holds path, size and first capture of each index file."""

    def __init__(self, files: list[tuple[str, int, str]]):
        files = sorted((_place(first), path, size) for path, size, first in files)
        self.starts = [start for start, _, _ in files]
        self.files = [(path, size) for _, path, size in files]
        self.directories = Memo(lambda file: self._entries(_directory(*file)), 8)
        self.blocks = Memo(lambda block: self._entries(_read_row(*block)), 8)

    @staticmethod
    def _entries(lines: list[str]) -> tuple[list, list]:
        return [_place(line) for line in lines], [line.split("\t")[2:] for line in lines]

    def find(self, key: str, page_id: int | None) -> Iterator[tuple[str, int, int]]:
        """File, offset and length of all records with this key and id."""
        wanted = (key, -(2**63) if page_id is None else page_id)
        for file in _reach(self.starts, wanted):
            places, blocks = self.directories[self.files[file]]
            for block in _reach(places, wanted):
                *_, at, size = blocks[block]
                found, captures = self.blocks[self.files[file][0], int(at), int(size)]
                for record, start, length in captures[bisect_left(found, wanted) : bisect_right(found, wanted)]:
                    yield record, int(start), int(length)


def _spans(places: Iterator[tuple[str, int, int]]) -> Iterator[list[tuple[str, int, int]]]:
    """Runs of records that lie near each other in one file."""
    span: list[tuple[str, int, int]] = []
    for path, at, length in places:
        if span:
            (first, start, _), (_, last, size) = span[0], span[-1]
            if path != first or not 0 <= at - last - size <= NEAR or at + length - start > SPAN:
                yield span
                span = []
        span.append((path, at, length))
    if span:
        yield span


def read_captures(spark: SparkSession, path: str, wanted: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of all ``wanted`` captures (``url``, ``page_id``) in the archive under ``path``.

    One row for each record: ``page_id``, ``record_type`` (response or revisit), ``payload_bytes``
    and ``payload_digest`` of the whole payload, ``refers_to`` (the capture that holds the payload
    of a revisit) and, with ``payloads``, ``payload`` (null for a revisit). Captures asked for twice
    come once, those the archive does not have not at all. The driver learns the first capture of
    each index file, a number that grows with files and not with pages.
    """

    def first_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = zip(batch.column("path").to_pylist(), batch.column("length").to_pylist(), strict=True)
            first = pa.array([_directory(*file)[0] for file in files], pa.string())
            yield pa.record_batch({"path": batch.column("path"), "length": batch.column("length"), "first": first})

    heads = _files(spark, f"{path}/index").mapInArrow(first_captures, "path string, length long, first string")
    files = [tuple(row) for row in heads.collect()]
    names = [("page_id", pa.int64()), ("record_type", pa.string()), ("payload_bytes", pa.int64())]
    names += [("payload_digest", pa.string()), ("refers_to", pa.int64())] + [("payload", pa.string())] * payloads

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, opened = Index(files), Memo(_open, 8)
        asked = (pair for batch in batches for pair in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for span in _spans(place for pair in asked for place in index.find(*pair)):
            (record, start, _), (_, last, size) = span[0], span[-1]
            read = opened[record].read_at(last + size - start, start)
            found = [parse_record(zstandard.decompress(read[at - start : at - start + length])) for _, at, length in span]
            yield pa.RecordBatch.from_pylist(found, schema=pa.schema(names))

    # Neighbours in the index share blocks, so each task asks for a stretch of keys.
    asked = wanted.select(url_key("url").alias("key"), F.col("page_id").cast("long").alias("page_id")).distinct()
    asked = asked.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    fields = "page_id long, record_type string, payload_bytes long, payload_digest string, refers_to long"
    return asked.mapInArrow(fetch, fields + ", payload string" * payloads)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then look every one up and read it back."""
    pages = load(spark, folder, "pages")
    path = new_work_path(spark, "web-archive")
    write_archive(pages, path)
    return read_captures(spark, path, pages, payloads=False)
