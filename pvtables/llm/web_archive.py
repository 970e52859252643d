"""Web pages in WARC archives, found again through a two-level capture index.

Every page becomes one record, compressed on its own, so that it can be read
without the rest of its file.  The index lists all captures by URL, host
reversed, so that pages of a site and its subdomains lie together.  The sorted
lines are compressed in blocks, and a sparse directory holds the first key of each
block.  A lookup searches the directory by halving, reads the blocks that may
hold the key, and then the records themselves, all by byte range.

Archives and index lie in a folder that all executors reach, on any file system that
pyarrow knows.  Every task attempt writes files under new names, and only the
files of finished tasks are listed, so lost executors leave nothing half
written behind.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvtables.llm.batches import text_slices
from pvtables.llm.saved import saved

URL = re.compile(r"(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)([^#]*)", re.DOTALL)
# White space and control characters, which can't stand in a header or an index line.
UNSAFE = re.compile(r"[\x00-\x20\x7f]")
GZIP = 31
LEVEL = 4
# Smaller payloads are stored again rather than referred to.
LEAST_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 30
LINES_PER_BLOCK = 3000
# Bytes read at once, and the stretch of an archive whose records one task reads.
READ_AHEAD = 1 << 20
STRETCH = 16 << 20
CAPTURES = "key string, file string, offset long, length long"
INDEX_PARTS = "first string, last string, file string, offset long, length long"
RECORDS = "id string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string"


def url_key(url: str | None) -> str:
    """A URL without scheme and fragment, its host reversed: ``org,example,www)/a?b=1``.

    Text that is no URL with a host is its own key; a missing URL has the empty key.
    """
    found = URL.match(url or "")
    if not found:
        return UNSAFE.sub(lambda c: quote(c[0]), url or "")
    host = found[1].rpartition("@")[2].lower()
    key = f"{','.join(reversed(host.split('.')))}){found[2] or '/'}"
    return UNSAFE.sub(lambda c: quote(c[0]), key)


def _record(kind: str, headers: dict[str, str | None], block: bytes) -> bytes:
    """One compressed record."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", *(f"{k}: {v}" for k, v in headers.items() if v is not None)]
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
    return zlib.compress(head + block + b"\r\n\r\n", LEVEL, GZIP)


def _name(record_id) -> str:
    return f"<urn:page:{quote(str(record_id), safe='')}>"


def _page_record(page: dict, date: str) -> bytes:
    """A response, or a revisit, which holds the HTTP headers alone and names the response."""
    payload, first = page["payload"], page["refers_to"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {
        "WARC-Record-ID": _name("" if page["id"] is None else page["id"]),
        "WARC-Date": date,
        "WARC-Target-URI": None if page["url"] is None else UNSAFE.sub(lambda c: quote(c[0]), page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type": "application/http;msgtype=response",
    }
    if first is None:
        return _record("response", headers, http + payload)
    headers |= {"WARC-Refers-To": _name(first), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return _record("revisit", headers, http)


class Output:
    """A new file in a shared folder."""

    def __init__(self, folder: str, ending: str):
        files, path = FileSystem.from_uri(folder)
        self.name = f"{uuid.uuid4().hex}{ending}"
        self.stream = files.open_output_stream(f"{path}/{self.name}", compression=None)
        self.size = 0

    def write(self, data: bytes) -> int:
        """Append; returns where the data starts."""
        self.stream.write(data)
        self.size += len(data)
        return self.size - len(data)


class Ranges:
    """Byte ranges of the files in a folder; ranges near to each other are read at once."""

    def __init__(self, folder: str):
        self.files, self.path = FileSystem.from_uri(folder)
        self.name, self.file, self.start, self.held = None, None, 0, b""

    def read(self, name: str, offset: int, length: int) -> bytes:
        if name != self.name:
            if self.file:
                self.file.close()
            self.name, self.file, self.held = name, self.files.open_input_file(f"{self.path}/{name}"), b""
        if not self.start <= offset <= offset + length <= self.start + len(self.held):
            self.file.seek(offset)
            self.start, self.held = offset, self.file.read(max(length, READ_AHEAD))
        return self.held[offset - self.start : offset - self.start + length]


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per page to compressed archives in ``folder``.

    Of pages with equal payloads of at least 1,000 bytes, the one with the
    largest id is stored as a response; the others are revisits that refer to it.
    Rows that repeat this id, and rows without an id where no equal one has any, are
    responses too.  A null payload is empty, and a null URL is left out of the record.

    Returns where each capture lies: ``key`` (of the URL), ``file``, ``offset`` and ``length``.
    """
    files, path = FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    date = (captured_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit("").cast("binary"))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    digest = F.when(F.length("payload") >= LEAST_REVISIT_BYTES, F.sha1("payload"))
    # Only payloads that occur again are kept.  Read from a saved table, whose size is known, they are broadcast if few.
    repeated = rows.select("id", digest.alias("digest")).groupBy("digest").agg(F.max("id").alias("last"), F.count(F.lit(1)).alias("n"))
    repeated = saved(repeated.where("digest IS NOT NULL AND n > 1").select("digest", "last"), "repeated_payloads")
    refers_to = F.when(F.col("last").isNotNull() & ~F.col("id").eqNullSafe(F.col("last")), F.col("last"))
    records = rows.withColumn("digest", digest).join(repeated, "digest", "left").select("id", "url", "payload", refers_to.alias("refers_to"))

    def write(batches):
        output = None
        for batch in text_slices(batches, "payload"):
            found = []
            for page in batch.to_pylist():
                if output is None or output.size > ARCHIVE_BYTES:
                    if output:
                        output.stream.close()
                    output = Output(folder, ".warc.gz")
                    about = {"WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date, "Content-Type": "application/warc-fields"}
                    output.write(_record("warcinfo", about, b"format: WARC File Format 1.1\r\n"))
                record = _page_record(page, date)
                found.append((url_key(page["url"]), output.name, output.write(record), len(record)))
            yield _batch(found, CAPTURES)
        if output:
            output.stream.close()

    return saved(records.mapInArrow(write, CAPTURES), "captures")


def _batch(rows: list, fields: str) -> pa.RecordBatch:
    """Rows as Arrow data; ``fields`` is the schema in Spark's words."""
    types = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    names, kinds = zip(*(field.split() for field in fields.split(", ")))
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, types[k]) for c, k in zip(columns, kinds)], names=names)


@dataclass(frozen=True)
class IndexPart:
    """One file of the index: blocks of sorted lines, and at its end the directory of their first keys."""

    first: str
    last: str
    file: str
    offset: int
    length: int


@dataclass(frozen=True)
class CaptureIndex:
    """The parts of an index in order of key: one for each task that wrote it, however many captures there are."""

    folder: str
    parts: Sequence[IndexPart]


def may_hold(firsts: Sequence[str], key: str) -> range:
    """Which of several sorted stretches may hold a key, given the first key of each."""
    return range(max(0, bisect_left(firsts, key) - 1), bisect_right(firsts, key))


def build_index(captures: DataFrame, folder: str, lines_per_block: int = LINES_PER_BLOCK) -> CaptureIndex:
    """Sort captures by key and write them to an index in ``folder``, which holds the archives too."""

    def write(batches):
        output, lines, directory, first, last = None, [], [], None, None

        def end_block():
            data = zlib.compress("\n".join("\t".join(map(str, line)) for line in lines).encode(), LEVEL, GZIP)
            directory.append(f"{lines[0][0]}\t{output.write(data)}\t{len(data)}")
            lines.clear()

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                output = output or Output(folder, ".index")
                first, last = row[0] if first is None else first, row[0]
                lines.append(row)
                if len(lines) == lines_per_block:
                    end_block()
        if output:
            if lines:
                end_block()
            data = zlib.compress("\n".join(directory).encode(), LEVEL, GZIP)
            yield _batch([(first, last, output.name, output.write(data), len(data))], INDEX_PARTS)
            output.stream.close()

    place = ("key", "file", "offset")
    ordered = captures.select("key", "file", "offset", "length").repartitionByRange(*place).sortWithinPartitions(*place)
    parts = ordered.mapInArrow(write, INDEX_PARTS).collect()
    return CaptureIndex(folder, sorted((IndexPart(*p) for p in parts), key=lambda p: (p.first, p.last)))


def find_captures(urls: DataFrame, index: CaptureIndex, url_col: str = "url") -> DataFrame:
    """Where the captures of some URLs lie: ``key``, ``file``, ``offset`` and ``length``.

    Each capture comes once, however often its URL is asked for.  URLs that were
    never captured give no rows; a null URL finds the captures without one.
    """

    def keys(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"key": pa.array([url_key(u) for u in batch.column(0).to_pylist()], pa.string())})

    def search(batches):
        """The blocks that may hold each key; keys come in order, so that a directory is read once."""
        ranges, firsts, held = Ranges(index.folder), [p.first for p in index.parts], {}
        for batch in batches:
            found = []
            for key in batch.column("key").to_pylist():
                for p in may_hold(firsts, key):
                    part = index.parts[p]
                    if p not in held:
                        lines = [line.split("\t") for line in _text(ranges.read(part.file, part.offset, part.length)).split("\n")]
                        held = {q: d for q, d in held.items() if q == p - 1} | {p: ([line[0] for line in lines], lines)}
                    blocks, lines = held[p]
                    found += [(key, part.file, int(lines[b][1]), int(lines[b][2])) for b in may_hold(blocks, key)]
            yield _batch(found, CAPTURES)

    def read_blocks(batches):
        """Lines of the wanted keys; requests for one block follow each other."""
        ranges, held, lines, line_keys = Ranges(index.folder), None, [], []
        for batch in batches:
            found = []
            for key, *block in zip(*(column.to_pylist() for column in batch.columns)):
                if block != held:
                    held, lines = block, [line.split("\t") for line in _text(ranges.read(*block)).split("\n")]
                    line_keys = [line[0] for line in lines]
                for k in range(bisect_left(line_keys, key), bisect_right(line_keys, key)):
                    found.append((key, lines[k][1], int(lines[k][2]), int(lines[k][3])))
            yield _batch(found, CAPTURES)

    wanted = urls.select(F.col(url_col).cast("string")).distinct().mapInArrow(keys, "key string").distinct()
    blocks = wanted.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(search, CAPTURES)
    return blocks.repartition("file", "offset").sortWithinPartitions("file", "offset").mapInArrow(read_blocks, CAPTURES)


def _text(data: bytes) -> str:
    return zlib.decompress(data, GZIP).decode()


def parse_record(data: bytes) -> tuple:
    """The fields of a page's record, its payload last; an error if its digest does not fit the payload."""
    head, _, block = zlib.decompress(data, GZIP).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
    kind, name = headers["WARC-Type"], headers["WARC-Record-ID"]
    if kind == "response" and hashlib.sha1(payload).digest() != digest:
        raise ValueError(f"the payload of record {name} is damaged")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return _id(name), headers.get("WARC-Target-URI"), kind, size, digest.hex(), _id(headers.get("WARC-Refers-To")), payload if kind == "response" else None


def _id(name: str | None) -> str | None:
    return unquote(name.removeprefix("<urn:page:").removesuffix(">")) or None if name else None


def read_records(captures: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records at the given places of the archives in ``folder``.

    Returns ``id``, ``url``, ``record_type``, ``payload_bytes``,
    ``payload_digest`` (SHA-1), ``refers_to`` and, unless ``payloads`` is
    false, ``payload``, which revisits leave to the record that they refer to.
    Sizes and digests are those of the whole payload for revisits too.
    """
    fields = f"{RECORDS}, payload binary" if payloads else RECORDS
    n_fields = len(fields.split(", "))

    def read(batches):
        ranges = Ranges(folder)
        for batch in batches:
            found, size = [], 0
            for place in zip(*(column.to_pylist() for column in batch.columns)):
                found.append(parse_record(ranges.read(*place))[:n_fields])
                size += found[-1][3] if payloads else 0
                if size > STRETCH:
                    yield _batch(found, fields)
                    found, size = [], 0
            yield _batch(found, fields)

    # Each task reads stretches of archives from front to back.
    stretches = captures.select("file", "offset", "length").repartition("file", F.floor(F.col("offset") / STRETCH))
    return stretches.sortWithinPartitions("file", "offset").mapInArrow(read, fields)
