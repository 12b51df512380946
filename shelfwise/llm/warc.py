"""Web pages in ZIP-packaged WARC archives, written and read in parallel.

An archive is a ZIP file that stores, uncompressed, ``archive/data.warc.gz`` with a
gzip member for each record, and ``indexes/index.cdxj.gz`` with each record's place.
Readers find both through the central directory (ZIP64 included) and then read only
the byte ranges of the records they want; nothing is unpacked, and one large archive
is read by many tasks.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfwise.llm.arrays import array_folder
from shelfwise.llm.common import saved, text_or_empty

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj.gz"
#: Compressed bytes of neighbouring records that are read at once.
RANGE_BYTES = 8_000_000
RECORDS = pa.schema([
    ("archive", pa.string()), ("record_id", pa.string()), ("record_type", pa.string()),
    ("target_uri", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("intact", pa.bool_()), ("payload", pa.binary())])


def address(url: str) -> str:
    """The URL with everything percent-encoded that a header line cannot hold."""
    return quote(url, safe=punctuation)


def sort_key(url: str) -> str:
    """``http://a.example.com/x`` as ``com,example,a)/x``, so that a host's pages are neighbours."""
    host, rest = re.match(r"(?:\w+://)?([^/:?#]*)(.*)", url).groups()
    return ",".join(reversed(host.lower().split("."))) + ")" + rest


def digest_text(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def record(fields: dict[str, str | None], size: int, payload: bytes) -> bytes:
    """One gzip member: WARC header, HTTP header of a page of ``size`` bytes, payload."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {size}\r\n\r\n").encode()
    fields = fields | {"Content-Type": "application/http; msgtype=response",
                       "Content-Length": str(len(http) + len(payload))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return gzip.compress(b"".join([head.encode(), b"\r\n", http, payload, b"\r\n\r\n"]), 6, mtime=0)


def write_archives(pages: DataFrame) -> DataFrame:
    """Writes a record for every row; returns (archive, records), a row for each file.

    ``pages`` has page_id, url and html; other columns are not read. Among equal
    payloads, the row with the largest ``page_id`` is written as a response and all
    others as revisits of it; a null id is the smallest, and of rows that repeat one
    id a single one is the response. Null html is an empty page; a null url leaves the
    record without an address.
    """
    folder = array_folder(pages.sparkSession, "archives")
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    # Stored, so that every later read sees the same row numbers.
    rows = saved(pages.select(
        F.monotonically_increasing_id().alias("row"), "page_id", "url",
        text_or_empty("html").cast("binary").alias("payload"))
        .withColumn("sha1", F.unhex(F.sha1("payload"))), "records", compression="zstd")
    row = F.struct("page_id", "row", "url")
    shared = (rows.groupBy("sha1").agg(F.max(row).alias("original"), F.count("*").alias("copies"))
              .where("copies > 1").drop("copies"))
    name = lambda r: f"<urn:x-page:{'' if r['page_id'] is None else r['page_id']}:{r['row']}>"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = (row for batch in batches for row in batch.to_pylist())
        if (row := next(each, None)) is None:
            return
        file, index, at = f"{folder}/{uuid.uuid4().hex}.wacz", [], 0
        store, path = pa.fs.FileSystem.from_uri(file)
        store.create_dir(path.rpartition("/")[0])
        with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w") as archive:
            with archive.open(DATA, "w", force_zip64=True) as data:
                while row is not None:
                    url, first = row["url"] and address(row["url"]), row["original"]
                    revisit = first is not None and first["row"] != row["row"]
                    digest = digest_text(row["sha1"])
                    member = record({
                        "WARC-Type": "revisit" if revisit else "response",
                        "WARC-Record-ID": name(row), "WARC-Date": now, "WARC-Target-URI": url,
                        "WARC-Payload-Digest": f"sha1:{digest}",
                        "WARC-Profile": SAME_PAYLOAD if revisit else None,
                        "WARC-Refers-To": name(first) if revisit else None,
                        "WARC-Refers-To-Target-URI": address(first["url"]) if revisit and first["url"] else None,
                    }, len(row["payload"]), b"" if revisit else row["payload"])
                    data.write(member)
                    place = {"url": url, "digest": digest, "offset": at, "length": len(member),
                             "filename": DATA.rpartition("/")[2]}
                    index.append(f"{sort_key(url or '')} {re.sub('[^0-9]', '', now)} {json.dumps(place)}\n")
                    at += len(member)
                    row = next(each, None)
            archive.writestr(INDEX, gzip.compress("".join(sorted(index)).encode()))
        yield pa.record_batch({"archive": [file], "records": [len(index)]})

    return saved(rows.join(shared, "sha1", "left").mapInArrow(write, "archive string, records long"),
                 "archive-list")


def central_directory(file: pa.NativeFile) -> dict[str, tuple[int, int, int]]:
    """(method, header offset, stored bytes) of every member, by name."""
    size = file.size()
    start = max(0, size - 65_557)  # the end record and the longest comment behind it
    tail = file.read_at(size - start, start)
    end = tail.rfind(b"PK\5\6")
    while end >= 0 and end + 22 + int.from_bytes(tail[end + 20:end + 22], "little") != len(tail):
        end = tail.rfind(b"PK\5\6", 0, end)
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, length, offset = struct.unpack("<HII", tail[end + 10:end + 20])
    if 0xFFFF == count or 0xFFFFFFFF in (length, offset):
        locator = file.read_at(20, start + end - 20)
        if locator[:4] == b"PK\6\7":
            wide = file.read_at(56, int.from_bytes(locator[8:16], "little"))
            count, length, offset = struct.unpack("<QQQ", wide[32:56])
    entries, at, members = file.read_at(length, offset), 0, {}
    for _ in range(count):
        flags, method = struct.unpack("<HH", entries[at + 8:at + 12])
        stored, plain, name, extra, comment = struct.unpack("<IIHHH", entries[at + 20:at + 34])
        header = int.from_bytes(entries[at + 42:at + 46], "little")
        at += 46 + name
        more = entries[at:at + extra]
        while len(more) >= 4:
            kind, width = struct.unpack("<HH", more[:4])
            if kind == 1:  # ZIP64: holds only the values that did not fit, in this order
                wide = iter(struct.unpack(f"<{width // 8}Q", more[4:4 + width // 8 * 8]))
                plain, stored, header = (next(wide) if v == 0xFFFFFFFF else v for v in (plain, stored, header))
            more = more[4 + width:]
        members[entries[at - name:at].decode("utf-8" if flags & 0x800 else "cp437")] = method, header, stored
        at += extra + comment
    return members


def _stored(file: pa.NativeFile, members: dict[str, tuple[int, int, int]], name: str) -> tuple[int, int]:
    """Where the member's bytes begin in the archive, and how many there are."""
    method, header, size = members[name]
    if method != zipfile.ZIP_STORED:
        raise ValueError(f"{name} is compressed as a whole, so its records have no place of their own")
    name_size, extra = struct.unpack("<HH", file.read_at(4, header + 26))
    return header + 30 + name_size + extra, size


def locate(file: pa.NativeFile) -> Iterator[list[tuple[int, int]]]:
    """(offset, length) of all indexed records, in runs of neighbours of up to ``RANGE_BYTES``."""
    members, places = central_directory(file), []
    for name in members:
        if re.fullmatch(r"indexes/.*\.cdxj?(\.gz)?", name):
            start, size = _stored(file, members, name)
            index = file.read_at(size, start)
            for line in (gzip.decompress(index) if name.endswith(".gz") else index).splitlines():
                place = json.loads(line[line.index(b"{"):])
                places.append((place["filename"], int(place["offset"]), int(place["length"])))
    starts = {f: _stored(file, members, f"archive/{f}")[0] for f in {p[0] for p in places}}
    run, end = [], 0
    for at, length in sorted((starts[f] + offset, length) for f, offset, length in places):
        if run and (at != end or end - run[0][0] >= RANGE_BYTES):
            yield run
            run = []
        run.append((at, length))
        end = at + length
    if run:
        yield run


def read_record(member: bytes) -> dict:
    """The fields of one gzip member, by the names of ``RECORDS``."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    size = re.search(rb"(?i)^content-length: *(\d+)", http, re.M)
    return {"record_id": fields["WARC-Record-ID"].strip("<>"), "record_type": fields["WARC-Type"],
            "target_uri": fields.get("WARC-Target-URI"),
            "refers_to": fields.get("WARC-Refers-To", "").strip("<>") or None,
            "payload_bytes": int(size[1]) if revisit and size else len(payload),
            "payload_digest": digest, "payload": None if revisit else payload,
            "intact": None if revisit else digest == digest_text(hashlib.sha1(payload).digest())}


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of all archives named in the column ``archive``, as ``RECORDS``.

    ``payload`` is null for revisits, whose size and digest are those of the page they
    refer to; ``intact`` tells whether a payload still has the digest it was written with.
    """
    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (a for batch in batches for a in batch["archive"].to_pylist()):
            store, path = pa.fs.FileSystem.from_uri(archive)
            with store.open_input_file(path) as file:
                for run in locate(file):
                    yield pa.record_batch({"archive": [archive], "start": [run[0][0]],
                                           "lengths": [[length for _, length in run]]})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in (row for batch in batches for row in batch.to_pylist()):
            store, path = pa.fs.FileSystem.from_uri(run["archive"])
            with store.open_input_file(path) as file:
                data = memoryview(file.read_at(sum(run["lengths"]), run["start"]))
            at, rows, held = 0, [], 0
            for length in run["lengths"]:
                rows.append({"archive": run["archive"]} | read_record(data[at:at + length]))
                at, held = at + length, held + len(rows[-1]["payload"] or b"")
                if held > RANGE_BYTES or at == len(data):
                    yield pa.RecordBatch.from_pylist(rows, RECORDS)
                    rows, held = [], 0

    spread = archives.select("archive").mapInArrow(ranges, "archive string, start long, lengths array<long>")
    return spread.repartition(archives.sparkSession.sparkContext.defaultParallelism).mapInArrow(
        read, from_arrow_schema(RECORDS))


def page_of(record_id: str) -> Column:
    """The ``page_id`` in a record's name."""
    return F.split(F.col(record_id), ":")[2].try_cast("long")
