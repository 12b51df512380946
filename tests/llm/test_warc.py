import base64
import hashlib
import io
import random
import struct
import zipfile

import pyarrow as pa
import pytest

from shelfwise.llm import warc


def test_pages_come_back_whole(spark, monkeypatch):
    rnd = random.Random(8)
    pages = [(i, rnd.choice(["http://Ex.org/a?b=%41&c", "https://é.net/x y\r\nA: b", None]),
              rnd.choice(["<p>same</p>", "", None, f"<p>é {i}\r\n\r\nWARC/1.1</p>"])) for i in range(120)]
    pages += [(500, "u", "long " * 300_000), (501, "u", "twice"), (501, "u", "twice"), (None, "u", "<p>same</p>"),
              (None, "u", "alone")]
    df = spark.createDataFrame([(*p, 1, b"x") for p in pages],
                               "page_id long, url string, html string, row int, payload binary")
    monkeypatch.setattr(warc, "RANGE_BYTES", 2000)
    archives = warc.write_archives(df.repartition(3))
    assert sum(r.records for r in archives.collect()) == len(pages)
    got = warc.read_archives(archives).withColumns(
        {"page": warc.page_of("record_id"), "original": warc.page_of("refers_to")}).collect()
    assert len(got) == len(pages)

    plain = lambda html: (html or "").encode()
    last = {}
    for page, _, html in pages:
        last[plain(html)] = max(last.get(plain(html), -1), -1 if page is None else page)
    texts = {hashlib.sha1(t).digest(): t for t in last}
    responses = {}
    for r in got:
        text = texts[base64.b32decode(r.payload_digest)]
        assert r.payload_bytes == len(text)
        if r.record_type == "response":
            assert bytes(r.payload) == text and r.intact and r.refers_to is None
            assert text not in responses and last[text] == (-1 if r.page is None else r.page)
            responses[text] = r.record_id
    assert responses.keys() == last.keys()
    for r in got:
        if r.record_type == "revisit":
            text = texts[base64.b32decode(r.payload_digest)]
            assert r.refers_to == responses[text] and r.original == last[text] and r.payload is None
    assert {r.target_uri for r in got} == {
        "http://Ex.org/a?b=%41&c", "https://%C3%A9.net/x%20y%0D%0AA:%20b", None, "u"}
    assert warc.read_archives(warc.write_archives(df.limit(0))).count() == 0


def test_directories_match_the_standard_reader():
    """Many members force ZIP64 counts; a comment moves the end record."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for i in range(66_000):
            archive.writestr(f"é{i}" if i % 9 == 0 else str(i), b"x" * (i % 5))
        archive.comment = b"and more"
    found = warc.central_directory(pa.BufferReader(out.getvalue()))
    with zipfile.ZipFile(out) as archive:
        assert found == {m.filename: (m.compress_type, m.header_offset, m.compress_size)
                         for m in archive.infolist()}


def test_large_offsets_are_read_from_the_extra_field():
    """A directory built by hand, as if its one member lay beyond 4 GiB."""
    place = 5 * 2**32
    extra = struct.pack("<HHQQ", 1, 16, 7 * 2**32, place)
    entry = struct.pack("<4s6HIIIHHHHHII", b"PK\1\2", 45, 45, 0, 0, 0, 0, 0, 0xFFFFFFFF, 9, 1, len(extra),
                        0, 0, 0, 0, 0xFFFFFFFF) + b"a" + extra
    wide = struct.pack("<4sQHHIIQQQQ", b"PK\6\6", 44, 45, 45, 0, 0, 1, 1, len(entry), 0)
    locator = struct.pack("<4sIQI", b"PK\6\7", 0, len(entry), 1)
    end = struct.pack("<4s4HIIH", b"PK\5\6", 0, 0, 0xFFFF, 0xFFFF, 0xFFFFFFFF, 0xFFFFFFFF, 0)
    found = warc.central_directory(pa.BufferReader(entry + wide + locator + end))
    assert found == {"a": (0, place, 7 * 2**32)}
    with pytest.raises(ValueError, match="no end record"):
        warc.central_directory(pa.BufferReader(b"not an archive"))
