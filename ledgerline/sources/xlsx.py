"""Decode one Office Open XML workbook (ECMA-376 SpreadsheetML) into sheet rows.

These are the steps of the workbook scan that Spark runs inside tasks: list the
sheets of a file, then read one of them. Only the standard library
is used: ``zipfile`` for the package and ``xml.etree.ElementTree.iterparse``
for the parts, so a sheet is streamed row by row rather than built as a tree.

What it reads:

* the sheet list of ``xl/workbook.xml`` in workbook order, each sheet's part
  resolved through the workbook relationships (part names need not match
  sheet ids);
* shared strings, including rich-text runs (phonetic runs are skipped);
* cells by their reference, so skipped cells and skipped rows keep their
  places; inline strings, numbers as stored, booleans as ``1``/``0``, error
  codes such as ``#REF!``, and formulas by their cached value.

A formula without a cached value reads as its formula text prefixed with
``=`` and its column is listed in ``uncached``: the scan shows such a cell as
null, and validation sees text that is not a number.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from xml.etree.ElementTree import iterparse

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
DOC_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
OFFICE_DOCUMENT = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument"
SHARED_STRINGS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/sharedStrings"

_ESCAPE = re.compile(r"_x([0-9A-Fa-f]{4})_")
_REF = re.compile(r"^([A-Za-z]+)([0-9]*)$")


#: The most rows and columns a sheet can have.
LAST_ROW, LAST_COLUMN = 1_048_576, 16_384


class WorkbookError(ValueError):
    """The bytes are not a workbook this reader can decode."""


@dataclass(frozen=True)
class SheetRow:
    sheet_index: int
    sheet_name: str
    row_num: int | None
    cells: list[str | None] | None
    uncached: list[int] | None


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    text = _ESCAPE.sub(lambda m: chr(int(m.group(1), 16)), text)
    # Escapes are UTF-16 units, so a character beyond U+FFFF takes two of them; half of one is an error.
    return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le")


def column_index(ref: str) -> int:
    """0-based column of a cell reference such as ``B12`` (A is 0)."""
    m = _REF.match(ref)
    if not m:
        raise WorkbookError(f"bad cell reference {ref!r}")
    n = 0
    for ch in m.group(1).upper():
        n = n * 26 + (ord(ch) - 64)
    if n > LAST_COLUMN:
        raise WorkbookError(f"no sheet has a column {ref!r}")
    return n - 1


def _part(zf: zipfile.ZipFile, name: str) -> bytes:
    try:
        return zf.read(name)
    except KeyError as e:
        raise WorkbookError(f"missing part {name}") from e


def _relationships(zf: zipfile.ZipFile, rels_name: str, base_dir: str) -> dict[str, tuple[str, str]]:
    """Relationship id -> (type, part name) of one relationships part."""
    if rels_name not in zf.namelist():
        return {}
    out = {}
    for _, el in iterparse(io.BytesIO(zf.read(rels_name))):
        if el.tag == f"{PKG_REL}Relationship":
            target = el.get("Target", "")
            if el.get("TargetMode") == "External":
                continue
            part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join(base_dir, target))
            out[el.get("Id")] = (el.get("Type", ""), part)
    return out


def _workbook_part(zf: zipfile.ZipFile) -> str:
    for rel_type, part in _relationships(zf, "_rels/.rels", "").values():
        if rel_type == OFFICE_DOCUMENT:
            return part
    return "xl/workbook.xml"


def _text_of(el) -> str:
    """Text of a shared or inline string: plain ``t`` or the runs' ``t``, phonetic runs skipped."""
    parts = []
    for child in el:
        if child.tag == f"{MAIN}t":
            parts.append(child.text or "")
        elif child.tag == f"{MAIN}r":
            for t in child.iter(f"{MAIN}t"):
                parts.append(t.text or "")
    return _unescape("".join(parts))


def _shared_strings(zf: zipfile.ZipFile, part: str | None) -> list[str]:
    if part is None or part not in zf.namelist():
        return []
    out = []
    with zf.open(part) as stream:
        for _, el in iterparse(stream):
            if el.tag == f"{MAIN}si":
                out.append(_text_of(el))
                el.clear()
    return out


def _cell_value(c, shared: list[str]) -> tuple[str | None, bool]:
    """(text, uncached formula) of one ``c`` element."""
    kind = c.get("t", "n")
    v = c.find(f"{MAIN}v")
    f = c.find(f"{MAIN}f")
    raw = None if v is None else (v.text or "")
    if kind == "inlineStr":
        is_ = c.find(f"{MAIN}is")
        return (None if is_ is None else _text_of(is_)), False
    if raw is None:
        if f is not None:
            return "=" + (f.text or ""), True
        return None, False
    if kind == "s":
        try:
            return shared[int(raw)], False
        except (ValueError, IndexError) as e:
            raise WorkbookError(f"bad shared string index {raw!r}") from e
    if kind == "b":
        return ("1" if raw.strip() in ("1", "true") else "0"), False
    return _unescape(raw), False


def _sheet_rows(stream, shared: list[str]) -> Iterator[tuple[int, list[str | None], list[int]]]:
    last_row = 0
    sheet_data = None
    for event, el in iterparse(stream, events=("start", "end")):
        if event == "start":
            if el.tag == f"{MAIN}sheetData":
                sheet_data = el
            continue
        if el.tag != f"{MAIN}row":
            continue
        r = el.get("r")
        row_num = int(r) if r else last_row + 1
        if not 1 <= row_num <= LAST_ROW:
            raise WorkbookError(f"no sheet has a row {row_num}")
        last_row = row_num
        values: dict[int, str | None] = {}
        uncached: list[int] = []
        col = -1
        for c in el.iter(f"{MAIN}c"):
            ref = c.get("r")
            col = column_index(ref) if ref else col + 1
            text, missing = _cell_value(c, shared)
            values[col] = text
            if missing:
                uncached.append(col)
        # Read rows would pile up under their parent otherwise.
        (el if sheet_data is None else sheet_data).clear()
        if not values:
            continue
        cells = [None] * (max(values) + 1)
        for i, t in values.items():
            cells[i] = t
        yield row_num, cells, uncached


@dataclass(frozen=True)
class Sheet:
    """A sheet of a workbook, the part that holds its rows, and the part with the workbook's texts."""

    index: int
    name: str
    part: str
    strings: str | None


def list_sheets(content: bytes) -> list[Sheet]:
    """The sheets of a workbook, in order.

    Raises :class:`WorkbookError` (or ``zipfile.BadZipFile``) for bytes that
    are not a readable workbook.
    """
    zf = zipfile.ZipFile(io.BytesIO(content))
    wb_part = _workbook_part(zf)
    wb_dir = posixpath.dirname(wb_part)
    rels_name = posixpath.join(wb_dir, "_rels", posixpath.basename(wb_part) + ".rels")
    rels = _relationships(zf, rels_name, wb_dir)
    strings = next((p for t, p in rels.values() if t == SHARED_STRINGS), None)
    sheets = []
    for _, el in iterparse(io.BytesIO(_part(zf, wb_part))):
        if el.tag == f"{MAIN}sheet":
            sheets.append((el.get("name"), el.get(f"{DOC_REL}id")))
    if not sheets:
        raise WorkbookError("workbook lists no sheets")
    for name, rid in sheets:
        if rid not in rels:
            raise WorkbookError(f"sheet {name!r} has no part")
        if rels[rid][1] not in zf.namelist():
            raise WorkbookError(f"missing part {rels[rid][1]}")
    return [Sheet(index, name, rels[rid][1], strings) for index, (name, rid) in enumerate(sheets, start=1)]


def read_sheet(content: bytes, sheet: Sheet) -> Iterator[SheetRow]:
    """A marker with ``row_num`` None, then every non-empty row of one sheet."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    shared = _shared_strings(zf, sheet.strings)
    yield SheetRow(sheet.index, sheet.name, None, None, None)
    with zf.open(sheet.part) as stream:
        for row_num, cells, uncached in _sheet_rows(stream, shared):
            yield SheetRow(sheet.index, sheet.name, row_num, cells, uncached)


def read_workbook(content: bytes) -> Iterator[SheetRow]:
    """The rows of all sheets of a workbook, one sheet after the other."""
    for sheet in list_sheets(content):
        yield from read_sheet(content, sheet)
