"""Downloaded document bundles: base64 ZIP archives of acceptance-act workbooks.

A bundle lands as ``{"data": {"document": "<base64>"}}`` under
``account=<a>/category=<c>/landed_on=<d>/``.  The outer ZIP holds one ZIP per
act (named as the document); each of those holds the act's ``.xlsx``
workbook and a ``.sig`` signature.

The archive and workbook codecs are small per-row helpers run inside
``mapInArrow`` tasks; Spark spreads the bundles over executors.  Members
that cannot be read become rows of an error output instead of failing the job.
"""

from __future__ import annotations

import io
import re
import xml.etree.ElementTree as ET
import zipfile
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shelfwise.schemas import ddl_schema
from shelfwise.session import run_folder

BUNDLE_SCHEMA = "data struct<document:string>, account string, category string, landed_on date"
MAX_MEMBER_BYTES = 256 * 1024 * 1024
SHEET_SUFFIX = ".xlsx"
PIECE_BYTES = 1 << 20
OUTPUT_BATCH_ROWS = 10_000
BUNDLE_PLACE = ["account", "category", "landed_on"]

MEMBER_SCHEMA = ("account string, category string, landed_on date, document string, "
                 "member string, error string")
ROWS_SCHEMA = ("account string, category string, landed_on date, document string, "
               "member string, row_no int, cells array<string>, error string")

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
SHEET_TYPES = (pa.int32(), pa.list_(pa.string()))
_REF = re.compile(r"^([A-Z]+)(\d+)$")


def scan_document_bundles(spark: SparkSession, path: str) -> DataFrame:
    """Landed bundle answers decoded from base64 into archive bytes, one per request."""
    raw = spark.read.schema(ddl_schema(BUNDLE_SCHEMA)).option("multiLine", "true").json(path)
    return raw.select("account", "category", "landed_on",
                      F.unbase64(F.col("data.document")).alias("archive")).withColumn(
        "archive_bytes", F.length("archive"))


# ---- archive members -------------------------------------------------------

def _members(archive: bytes | None):
    """(document, entry, inner ZIP, error) of every spreadsheet inside a bundle.

    ``entry`` is None where the bundle or a whole document cannot be opened.
    """
    try:
        outer = zipfile.ZipFile(io.BytesIO(archive or b""))
    except Exception as exc:
        yield None, None, None, "missing bundle" if archive is None else f"unreadable bundle: {exc}"
        return
    for info in outer.infolist():
        if info.is_dir():
            continue
        try:
            inner = zipfile.ZipFile(io.BytesIO(outer.read(info)))
        except Exception as exc:
            yield info.filename, None, None, f"unreadable document: {exc}"
            continue
        for entry in inner.infolist():
            if entry.filename.endswith(SHEET_SUFFIX):
                yield info.filename, entry, inner, None


def _fault(inner: zipfile.ZipFile, entry: zipfile.ZipInfo, max_bytes: int) -> str | None:
    """Why a member cannot be used; it is read through in pieces, never held whole."""
    if entry.file_size > max_bytes:
        return f"oversized member: {entry.file_size} bytes"
    try:
        with inner.open(entry) as content:
            while content.read(PIECE_BYTES):
                pass
    except Exception as exc:
        return f"unreadable member: {exc}"


def _per_bundle(bundles: DataFrame, ddl: str, found) -> DataFrame:
    """Rows that ``found(archive)`` yields in batches, each with its bundle's place."""
    schema = ddl_schema(ddl)
    arrow_schema = to_arrow_schema(schema)
    places = BUNDLE_PLACE + ["archive"]

    def run(batches):
        for batch in batches:
            for place in zip(*(batch.column(c) for c in places)):
                *at, archive = (v.as_py() for v in place)
                for columns in found(archive):
                    size = len(columns[0])
                    yield pa.RecordBatch.from_arrays(
                        [values if isinstance(values, pa.Array) else pa.array(values, field.type) for values, field in
                         zip([[v] * size for v in at] + columns, arrow_schema)], schema=arrow_schema)

    return bundles.select(*places).mapInArrow(run, schema)


def one_per_document(bundles: DataFrame) -> DataFrame:
    """Each bundle as one small bundle for every act in it, dealt evenly over all tasks.

    One archive of thousands of acts is thus unpacked by the whole cluster. Bundles and
    acts that cannot be read are passed on, for their errors to be reported.
    """
    def cut(archive):
        try:
            outer = zipfile.ZipFile(io.BytesIO(archive or b""))
        except Exception:
            yield [[archive]]
            return
        for info in outer.infolist():
            if info.is_dir():
                continue
            try:
                content = outer.read(info)
            except Exception:
                content = b""
            alone = io.BytesIO()
            with zipfile.ZipFile(alone, "w") as single:
                single.writestr(info.filename, content)
            yield [[alone.getvalue()]]

    spread = bundles.sparkSession.sparkContext.defaultParallelism
    return _per_bundle(bundles, "account string, category string, landed_on date, archive binary",
                       cut).repartition(spread)


def expand_archives(bundles: DataFrame, max_member_bytes: int = MAX_MEMBER_BYTES) -> DataFrame:
    """One row per ``.xlsx`` member (exact lower-case suffix) of every act in each bundle.

    Members that cannot be read or would unpack to more than ``max_member_bytes`` carry an error.
    """
    def found(archive):
        for document, entry, inner, error in _members(archive):
            yield [[document], [entry and entry.filename],
                   [error or _fault(inner, entry, max_member_bytes)]]

    return _per_bundle(bundles, MEMBER_SCHEMA, found)


# ---- workbook rows ---------------------------------------------------------

def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text(node) -> str:
    """Text of a string item: its own and its runs', without phonetic hints."""
    return "".join(t.text or "" for t in node.findall("m:t", _NS) + node.findall("m:r/m:t", _NS))


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("pr:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else "xl/" + target
    raise ValueError("first sheet has no relationship")


def read_first_sheet(content: bytes):
    """Positional rows of a workbook's first sheet as text cells, read as a stream.

    Yields ``(row_no, cells)`` for rows 1 up to the last row holding a
    cell; a blank row gives an empty list and gaps inside a row are None.
    Cell text is kept exactly (numbers as written, so long barcodes survive).
    """
    z = zipfile.ZipFile(io.BytesIO(content))
    names = set(z.namelist())
    shared = []
    if "xl/sharedStrings.xml" in names:
        root = ET.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in root.findall("m:si", _NS)]
    row_seq = done = 0
    with z.open(_first_sheet_path(z)) as fh:
        for _, el in ET.iterparse(fh, events=("end",)):
            if el.tag != f"{{{_NS['m']}}}row":
                continue
            row_seq = int(el.get("r")) if el.get("r") else row_seq + 1
            cells, col_seq = {}, 0
            for c in el.findall("m:c", _NS):
                ref = _REF.match(c.get("r") or "")
                col_seq = _column_index(ref.group(1)) if ref else col_seq + 1
                kind = c.get("t")
                v = c.find("m:v", _NS)
                if kind == "inlineStr":
                    node = c.find("m:is", _NS)
                    value = _text(node) if node is not None else ""
                elif kind == "s":
                    value = shared[int(v.text)] if v is not None else None
                elif kind == "b":
                    value = None if v is None else ("TRUE" if v.text == "1" else "FALSE")
                else:
                    value = v.text if v is not None and v.text is not None else None
                if value is not None:
                    cells[col_seq] = value
            if cells:
                if row_seq <= done:
                    raise ValueError(f"row {row_seq} comes after row {done}")
                yield from ((n, []) for n in range(done + 1, row_seq))
                yield row_seq, [cells.get(i) for i in range(1, max(cells) + 1)]
                done = row_seq
            el.clear()


def extract_workbook_rows(bundles: DataFrame) -> DataFrame:
    """Rows of the first sheet of every workbook in each bundle, whatever its size.

    A workbook that cannot be read to its end gives one row with an error and no others.
    """
    def found(archive):
        for document, entry, inner, error in _members(archive):
            member = entry and entry.filename
            parts = []
            try:
                rows = read_first_sheet(inner.read(entry)) if entry else iter(())
                while part := list(islice(rows, OUTPUT_BATCH_ROWS)):
                    parts.append([pa.array(v, t) for v, t in zip(zip(*part), SHEET_TYPES)])
            except Exception as exc:
                error = f"unreadable workbook: {exc}"
            if error:
                yield [[document], [member], [None], [None], [error]]
                continue
            for row_no, cells in parts:
                n = len(row_no)
                yield [[document] * n, [member] * n, row_no, cells, [None] * n]

    return _per_bundle(bundles, ROWS_SCHEMA, found)


def split_errors(df: DataFrame):
    """(good rows without the error column, error rows), both from one written run of ``df``."""
    path = run_folder(df.sparkSession, "unpacked")
    df.write.parquet(path)
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    return written.where(F.col("error").isNull()).drop("error"), written.where(F.col("error").isNotNull())
