"""Ingest raw ``.xlsx`` extract workbooks into one normalised table.

Input is a binary-file listing (``path, content``), as
``spark.read.format("binaryFile")`` gives it or as stored in a table. Each
workbook is decoded inside ``mapInArrow`` with the standard library's
``zipfile`` and a streaming XML parser; a file is never split, files are
spread about one per task, and each Arrow batch carries one file. Only the first sheet in workbook order is
read; row 1 is the header, whose flag header tells the service:

    VALIDAR REPETIDOS -> Cirugia
    VALIDACIÓN JUNTA DIRECTIVA Y PRODUCCIÓN AMBULATORIO -> Consulta externa
    VALIDACION INTERNACION -> Internacion
    Clase de consulta -> Urgencias

Cells become text: shared, inline and rich-text strings (runs joined),
cached formula values, and whole numbers without decimals. Omitted cells,
error cells and the null tokens below become null; other text is kept as
it is, spaces included.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from decimal import Decimal
from itertools import islice
from typing import NamedTuple
from xml.etree.ElementTree import ParseError, iterparse

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dxtally.profiles import CATALOGUE_HEADERS, SERVICES

# Cell texts read as null: pandas' default missing-value markers, which the
# workbook reports have always treated as empty.
NULL_TOKENS = frozenset(
    [
        "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
        "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
        "n/a", "nan", "null",
    ]
)

INGEST_SCHEMA = (
    "source_file string, source_row bigint, service string, flag string, code string, label string"
)
CONTENTS_SCHEMA = "source_file string, holds string, reason string"
CATALOGUE_FILE = "catalogue"
DECODED_SCHEMA = (
    "kind string, source_file string, source_row bigint, service string, flag string, code string, label string, "
    "category string, subcategory string, holds string, reason string, data_rows bigint, missing_columns array<string>"
)
VALIDATION_SCHEMA = "source_file string, service string, data_rows bigint, missing_columns array<string>"

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_DOC_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_INT = re.compile(r"^[+-]?\d+$")
_BATCH_ROWS = 8192

# (flag header, service, code header, label header) of each layout.
_LAYOUTS = tuple((p.flag_header, p.name, p.code_header, p.label_header) for p in SERVICES)


def _rels(zf: zipfile.ZipFile, name: str) -> dict[str, tuple[str, str]]:
    """Relationship id -> (type, target) of a ``.rels`` part; empty if absent."""
    if name not in zf.namelist():
        return {}
    out = {}
    for _, el in iterparse(zf.open(name)):
        if el.tag == f"{_PKG_REL}Relationship":
            out[el.get("Id")] = (el.get("Type", ""), el.get("Target", ""))
    return out


def _resolve(base_dir: str, target: str) -> str:
    return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join(base_dir, target))


def _text_of(el) -> str:
    """Text of a string item: plain ``t`` or rich-text runs, phonetic hints left out."""
    parts = []
    for child in el:
        if child.tag == f"{_MAIN}t":
            parts.append(child.text or "")
        elif child.tag == f"{_MAIN}r":
            for t in child.iter(f"{_MAIN}t"):
                parts.append(t.text or "")
    return "".join(parts)


def _shared_strings(zf: zipfile.ZipFile, name: str | None) -> list[str]:
    if not name or name not in zf.namelist():
        return []
    out = []
    for _, el in iterparse(zf.open(name)):
        if el.tag == f"{_MAIN}si":
            out.append(_text_of(el))
            el.clear()
    return out


def _locate(zf: zipfile.ZipFile) -> tuple[str | None, str | None]:
    """Part names of the first sheet in workbook order and of the shared strings."""
    book = "xl/workbook.xml"
    for kind, target in _rels(zf, "_rels/.rels").values():
        if kind.endswith("/officeDocument"):
            book = _resolve("", target)
    base = posixpath.dirname(book)
    rels = _rels(zf, posixpath.join(base, "_rels", posixpath.basename(book) + ".rels"))
    sst = next((_resolve(base, t) for k, t in rels.values() if k.endswith("/sharedStrings")), None)
    if sst is None and posixpath.join(base, "sharedStrings.xml") in zf.namelist():
        sst = posixpath.join(base, "sharedStrings.xml")
    first_id = None
    for _, el in iterparse(zf.open(book)):
        if el.tag == f"{_MAIN}sheet":
            first_id = el.get(f"{_DOC_REL}id")
            break
    if first_id is None or first_id not in rels:
        return None, sst
    return _resolve(base, rels[first_id][1]), sst


_DIGITS = "0123456789"
_COLUMNS: dict[str, int] = {}


def _column_index(ref: str | None) -> int | None:
    """0-based column of a cell reference such as ``AB12``; None without one."""
    letters = (ref or "").rstrip(_DIGITS)
    if not letters:
        return None
    idx = _COLUMNS.get(letters)
    if idx is None:
        idx = 0
        for ch in letters.upper():
            idx = idx * 26 + (ord(ch) - 64)
        idx -= 1
        _COLUMNS[letters] = idx
    return idx


def _number_text(raw: str) -> str:
    """A numeric cell as text: whole numbers without decimals; anything unparsable as stored."""
    s = raw.strip()
    if _INT.match(s):
        return str(int(s))
    try:
        value = float(s)
    except ValueError:
        return raw
    if value.is_integer():
        return str(int(Decimal(s)))
    return repr(value)


def cell_text(kind: str | None, value: str | None, inline: str | None, shared: list[str]) -> str | None:
    """Text of one cell from its type attribute, ``v`` text and inline string."""
    if kind == "e":
        return None
    if kind == "inlineStr":
        text = inline
    elif kind == "s":
        index = (value or "").strip()
        text = shared[int(index)] if index.isdigit() and int(index) < len(shared) else None
    elif kind == "str":
        text = value
    elif kind == "b":
        return None if value is None else ("True" if value.strip() == "1" else "False")
    elif kind == "d":
        return value
    else:
        return None if value is None or value.strip() == "" else _number_text(value)
    return None if text is None or text in NULL_TOKENS else text


# What reading a file raises that is cut off, damaged, encrypted or no workbook at all.
_UNREADABLE = (
    zipfile.BadZipFile, zlib.error, ParseError, LookupError, ValueError, ArithmeticError, NotImplementedError, RuntimeError, EOFError
)


def sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str | None]]]:
    """``(row number, {column index: text})`` for each row of the first sheet.

    Raises one of ``_UNREADABLE`` where the file turns out to be no whole workbook, which may be after many rows.
    """
    zf = zipfile.ZipFile(io.BytesIO(content))
    sheet, sst = _locate(zf)
    if sheet is None:
        raise KeyError("no sheet")
    shared = _shared_strings(zf, sst)
    parent = None
    counter = 0
    cell_tag, value_tag, inline_tag = f"{_MAIN}c", f"{_MAIN}v", f"{_MAIN}is"
    for event, el in iterparse(zf.open(sheet), events=("start", "end")):
        if event == "start":
            if el.tag == f"{_MAIN}sheetData":
                parent = el
            continue
        if el.tag != f"{_MAIN}row":
            continue
        counter = int(el.get("r")) if el.get("r") else counter + 1
        cells: dict[int, str | None] = {}
        position = -1
        for c in el:
            if c.tag != cell_tag:
                continue
            idx = _column_index(c.get("r"))
            position = idx if idx is not None else position + 1
            value = inline = None
            for part in c:
                if part.tag == value_tag:
                    value = part.text
                elif part.tag == inline_tag:
                    inline = _text_of(part)
            cells[position] = cell_text(c.get("t"), value, inline, shared)
        yield counter, cells
        el.clear()
        if parent is not None:
            del parent[:]


def _layout(header: dict[int, str | None]) -> tuple[str | None, dict[str, int], list[str] | None]:
    """Service, header positions and missing code/label headers of a header row."""
    positions: dict[str, int] = {}
    for idx in sorted(header):
        text = header[idx]
        if text is not None and text not in positions:
            positions[text] = idx
    for flag_header, service, code_header, label_header in _LAYOUTS:
        if flag_header in positions:
            missing = [h for h in (code_header, label_header) if h not in positions]
            return service, positions, missing
    return None, positions, None


class Contents(NamedTuple):
    """What a file holds: a service's name, ``catalogue``, or None with the ``reason`` why it gives no report rows."""

    source_file: str
    holds: str | None
    reason: str | None
    service: str | None = None
    data_rows: int | None = None
    missing_columns: list[str] | None = None


def _contents_of(path: str, header: dict[int, str | None]) -> tuple[Contents, list[int | None]]:
    """A file's contents by its header row, and where the columns of its rows stand."""
    service, positions, missing = _layout(header)
    if service is not None:
        flag, code, label = next((f, c, x) for f, name, c, x in _LAYOUTS if name == service)
        columns = [positions.get(h) for h in (flag, code, label)]
        if missing:
            return Contents(path, None, f"{service} without {', '.join(missing)}", service, None, missing), columns
        return Contents(path, service, None, service, None, missing), columns
    if positions.keys() >= set(CATALOGUE_HEADERS):
        return Contents(path, CATALOGUE_FILE, None), [positions[h] for h in CATALOGUE_HEADERS]
    return Contents(path, None, "neither an extract nor a catalogue"), []


def decode_file(path: str, content: bytes, with_rows: bool = True) -> tuple[Contents, list[pa.RecordBatch]]:
    """A file's contents and its rows, read in one pass.

    A file that turns out to be damaged, wherever that is, gives no rows. Without
    ``with_rows`` reading stops after the header, and ``data_rows`` is null.
    """
    done: list[pa.RecordBatch] = []
    try:
        rows = sheet_rows(content)
        first = next(rows, None)
        contents, columns = _contents_of(path, first[1] if first and first[0] == 1 else {})
        if not with_rows:
            return contents, done
        count = 0 if first is None or first[0] == 1 else 1
        kind = CATALOGUE_FILE if contents.holds == CATALOGUE_FILE else "extract" if contents.holds else "partial"
        while block := list(islice(rows, _BATCH_ROWS)):
            count += len(block)
            if columns:
                cells = [[row.get(at) for _, row in block] for at in columns]
                done.append(_row_batch(path, kind, contents.service, [number for number, _ in block], cells))
        return contents._replace(data_rows=count), done
    except _UNREADABLE:
        return Contents(path, None, "not a whole workbook", data_rows=0 if with_rows else None), []


def identify_workbook(path: str, content: bytes) -> tuple[str, str | None, str | None]:
    """``(source_file, holds, reason)`` by the header row alone."""
    return tuple(decode_file(path, content, with_rows=False)[0][:3])


_INGEST_FIELDS = ("source_file", "source_row", "service", "flag", "code", "label")
_CATALOGUE_FIELDS = ("source_row", "code", "category", "subcategory")
_DECODED_ARROW = pa.schema(
    [("kind", pa.string()), ("source_file", pa.string()), ("source_row", pa.int64())]
    + [(name, pa.string()) for name in ("service", "flag", "code", "label", "category", "subcategory", "holds", "reason")]
    + [("data_rows", pa.int64()), ("missing_columns", pa.list_(pa.string()))]
)


def _batch(size: int, columns: dict[str, list]) -> pa.RecordBatch:
    """Rows of a decoded table; columns that aren't given are null."""
    arrays = [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in _DECODED_ARROW]
    return pa.RecordBatch.from_arrays(arrays, schema=_DECODED_ARROW)


def _row_batch(path: str, kind: str, service: str | None, numbers: list[int], cells: list[list[str | None]]) -> pa.RecordBatch:
    n = len(numbers)
    if kind == CATALOGUE_FILE:  # the first data row of a catalogue is number 1
        own = {"source_row": [number - 1 for number in numbers], **dict(zip(_CATALOGUE_FIELDS[1:], cells, strict=True))}
    else:
        own = {"source_row": numbers, "service": [service] * n, **dict(zip(_INGEST_FIELDS[3:], cells, strict=True))}
    return _batch(n, {"kind": [kind] * n, "source_file": [path] * n, **own})


def _files(batches: Iterator[pa.RecordBatch], with_rows: bool = True) -> Iterator[tuple[Contents, list[pa.RecordBatch]]]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
            yield decode_file(path.as_py(), content.as_py(), with_rows)


def _chosen(kinds: tuple[str, ...], fields: tuple[str, ...]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, decoded in _files(batches):
            for batch in decoded:
                if batch.column("kind")[0].as_py() in kinds:
                    yield batch.select(fields)

    return rows


#: Rows of extracts, also of those that lack a code or label column.
ingest_partition = _chosen(("extract", "partial"), _INGEST_FIELDS)


def _decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for contents, decoded in _files(batches):
        yield from decoded
        yield _batch(1, {"kind": ["file"], **{name: [value] for name, value in contents._asdict().items()}})


def _describe(with_rows: bool, fields: tuple[str, ...]):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for contents, _ in _files(batches, with_rows):
            yield _batch(1, {name: [value] for name, value in contents._asdict().items()}).select(fields)

    return describe


def ship_decoder() -> None:
    """Send this module's functions to executors by value, so workers need not import the package."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def spread_files(listing: DataFrame) -> DataFrame:
    """Listing cut to ``path, content``, with one file per task.

    Files are numbered by path, which takes their names alone, and each is placed
    by its number. The contents move once, in the repartition.
    """
    numbers = listing.select("path").distinct().select("path", (F.row_number().over(Window.orderBy("path")) - 1).alias("number"))
    files = listing.select("path", "content").join(numbers, "path")
    return files.repartitionById(max(1, numbers.count()), F.col("number")).drop("number")


ARROW_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def one_file_per_batch(spark: SparkSession) -> Iterator[None]:
    """Send workbooks to the decoder one file per Arrow batch while the block runs.

    A task then holds one whole workbook in memory at a time, however many
    files it decodes. Wrap the action that runs an ingest (a write or a count).
    """
    before = spark.conf.get(ARROW_BATCH_ROWS, None)
    spark.conf.set(ARROW_BATCH_ROWS, "1")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(ARROW_BATCH_ROWS)
        else:
            spark.conf.set(ARROW_BATCH_ROWS, before)


def ingest_workbooks(listing: DataFrame) -> DataFrame:
    """One row per data row of each workbook's first sheet (see the module docstring).

    Run the action on the result inside ``one_file_per_batch`` to bound
    executor memory by the largest workbook.
    """
    ship_decoder()
    return spread_files(listing).mapInArrow(ingest_partition, INGEST_SCHEMA)


def validate_workbooks(listing: DataFrame, count_rows: bool = True) -> DataFrame:
    """One row per workbook: its service layout, data rows and missing needed headers.

    ``count_rows=False`` reads only each first sheet's header row, which is
    all a check of layouts needs.
    """
    ship_decoder()
    return spread_files(listing).mapInArrow(_describe(count_rows, ("source_file", "service", "data_rows", "missing_columns")), VALIDATION_SCHEMA)


def identify_workbooks(listing: DataFrame) -> DataFrame:
    """One row per file: the service whose extract it holds, or ``catalogue``, or the reason to leave it out."""
    ship_decoder()
    return spread_files(listing).mapInArrow(_describe(False, ("source_file", "holds", "reason")), CONTENTS_SCHEMA)


def decode_workbooks(listing: DataFrame) -> DataFrame:
    """Everything that a mixed folder of workbooks holds, each file opened once.

    ``kind`` tells rows apart: ``extract`` rows as ``ingest_workbooks`` gives them (``partial`` where a needed header is missing),
    ``catalogue`` rows with ``source_row, code, category, subcategory`` in sheet order;
    one ``file`` row for each file says what it ``holds``, or the ``reason`` why it gives no rows.
    Run the action inside ``one_file_per_batch``.
    """
    ship_decoder()
    return spread_files(listing).mapInArrow(_decode_partition, DECODED_SCHEMA)


def rejected_files(validation: DataFrame) -> DataFrame:
    """Workbooks with an unknown layout or missing code or label headers."""
    return validation.where(F.col("service").isNull() | (F.size("missing_columns") > 0))
