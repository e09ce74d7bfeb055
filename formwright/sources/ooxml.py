"""Decoding OOXML workbooks (.xlsx) into sheets, cells, fills and merged ranges.

This runs inside Spark tasks on one file's bytes at a time, using only the standard library
(``zipfile`` and ``xml.etree``) against the public ECMA-376 format.  It reads what the form
pipeline needs: sheet order and visibility, shared, inline and rich-text strings, numbers,
booleans, errors, cached formula values, merged ranges and solid fill colours.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterable
from dataclasses import dataclass, field
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree as ET

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
DOC_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
OFFICE_DOCUMENT = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument"

# Largest total decompressed size accepted for one file; bigger archives are rejected, which
# also stops zip bombs from exhausting a worker.
MAX_DECOMPRESSED_BYTES = 512 * 1024 * 1024

_REF = re.compile(r"^\$?([A-Za-z]{1,3})\$?([0-9]+)$")


class UnreadableWorkbook(Exception):
    """The bytes are not a readable OOXML workbook."""


@dataclass
class Sheet:
    sheet_no: int
    name: str
    visible: bool
    part: str


@dataclass
class Workbook:
    sheets: list[Sheet]
    shared_strings: list[str] = field(default_factory=list)
    fills_by_style: list[str | None] = field(default_factory=list)
    archive: zipfile.ZipFile | None = None


def column_number(letters: str) -> int:
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n


def split_ref(ref: str) -> tuple[int, int]:
    """(row, col) of an A1 reference."""
    m = _REF.match(ref)
    if not m:
        raise UnreadableWorkbook(f"bad cell reference {ref!r}")
    return int(m.group(2)), column_number(m.group(1))


def number_text(v: str) -> str:
    """Stored number as decimal text; whole numbers have no fraction part."""
    try:
        d = Decimal(v)
    except InvalidOperation:
        return v
    if not d.is_finite():
        return v
    if d == d.to_integral_value():
        return str(int(d))
    return format(d.normalize(), "f")


ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")


def _text_of(node) -> str:
    """Text of a string item: its ``t`` element, or its rich-text runs joined.

    Characters that XML cannot hold are written as ``_x000B_`` and decoded here."""
    direct = node.find(f"{MAIN}t")
    if direct is not None:
        text = direct.text or ""
    else:
        text = "".join((t.text or "") for r in node.findall(f"{MAIN}r") for t in r.findall(f"{MAIN}t"))
    return ESCAPED.sub(lambda m: chr(int(m[1], 16)), text) if "_x" in text else text


def _read_xml(archive: zipfile.ZipFile, name: str):
    try:
        data = archive.read(name)
    except KeyError as exc:
        raise UnreadableWorkbook(f"missing part {name}") from exc
    try:
        return ET.fromstring(data)
    except ET.ParseError as exc:
        raise UnreadableWorkbook(f"malformed part {name}") from exc


def _relationships(archive: zipfile.ZipFile, part: str) -> dict[str, tuple[str, str]]:
    folder, base = posixpath.split(part)
    rels_name = posixpath.join(folder, "_rels", base + ".rels")
    if rels_name not in archive.namelist():
        return {}
    root = _read_xml(archive, rels_name)
    out = {}
    for rel in root.findall(f"{PKG_REL}Relationship"):
        target = rel.get("Target", "")
        if target.startswith("/"):
            resolved = target.lstrip("/")
        else:
            resolved = posixpath.normpath(posixpath.join(folder, target))
        out[rel.get("Id")] = (rel.get("Type", ""), resolved)
    return out


def _fill_colour(fill) -> str | None:
    pattern = fill.find(f"{MAIN}patternFill")
    if pattern is None or pattern.get("patternType") != "solid":
        return None
    fg = pattern.find(f"{MAIN}fgColor")
    if fg is None:
        return None
    if fg.get("rgb") is not None:
        return fg.get("rgb").upper()
    if fg.get("theme") is not None:
        return str(int(fg.get("theme")))
    if fg.get("indexed") is not None:
        return str(int(fg.get("indexed")))
    return None


def open_workbook(content: bytes, max_bytes: int = MAX_DECOMPRESSED_BYTES) -> Workbook:
    """Parse the workbook-level parts; raises ``UnreadableWorkbook`` for anything unreadable."""
    if not content:
        raise UnreadableWorkbook("empty file")
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        infos = archive.infolist()
    except (zipfile.BadZipFile, OSError, ValueError) as exc:
        raise UnreadableWorkbook(f"not a zip archive: {exc}") from exc
    sizes = {info.filename: info.file_size for info in infos}

    def check_size(parts: Iterable[str]) -> None:
        """Only parts that are read count, so pictures may have any size."""
        if sum(sizes.get(part, 0) for part in parts) > max_bytes:
            raise UnreadableWorkbook("decompressed size over the limit")

    names = set(sizes)
    links = [name for name in names if name.endswith(".rels")]
    check_size(links)
    workbook_part = "xl/workbook.xml"
    for _, (kind, target) in _relationships(archive, "").items():
        if kind == OFFICE_DOCUMENT:
            workbook_part = target
    if workbook_part not in names:
        raise UnreadableWorkbook("no workbook part")
    check_size([*links, workbook_part])
    try:
        root = _read_xml(archive, workbook_part)
        rels = _relationships(archive, workbook_part)
        check_size({*links, workbook_part, *(
            part for kind, part in rels.values() if kind.rsplit("/", 1)[-1] in ("worksheet", "sharedStrings", "styles"))})
        sheets = []
        for i, s in enumerate(root.iter(f"{MAIN}sheet"), start=1):
            rel = rels.get(s.get(f"{DOC_REL}id"))
            if rel is None or rel[1] not in names:
                raise UnreadableWorkbook(f"sheet {s.get('name')!r} has no part")
            sheets.append(Sheet(i, s.get("name", ""), s.get("state", "visible") == "visible", rel[1]))
        shared: list[str] = []
        styles = None
        for kind, target in rels.values():
            if kind.endswith("/sharedStrings") and target in names:
                shared = [_text_of(si) for si in _read_xml(archive, target).findall(f"{MAIN}si")]
            elif kind.endswith("/styles") and target in names:
                styles = _read_xml(archive, target)
        fills_by_style: list[str | None] = []
        if styles is not None:
            fills_node = styles.find(f"{MAIN}fills")
            fills = [_fill_colour(f) for f in fills_node.findall(f"{MAIN}fill")] if fills_node is not None else []
            xfs = styles.find(f"{MAIN}cellXfs")
            for xf in (xfs.findall(f"{MAIN}xf") if xfs is not None else []):
                fid = int(xf.get("fillId", "0"))
                fills_by_style.append(fills[fid] if 0 <= fid < len(fills) else None)
    except (zipfile.BadZipFile, OSError, EOFError, ValueError, KeyError) as exc:
        raise UnreadableWorkbook(f"corrupt archive: {exc}") from exc
    return Workbook(sheets, shared, fills_by_style, archive)


def _cell_value(c, kind: str | None, shared: list[str]) -> str | None:
    if kind == "inlineStr":
        node = c.find(f"{MAIN}is")
        return _text_of(node) if node is not None else None
    v = c.find(f"{MAIN}v")
    if v is None or v.text is None:
        return None
    text = v.text
    if kind == "s":
        idx = int(text)
        if not 0 <= idx < len(shared):
            raise UnreadableWorkbook("shared string index out of range")
        return shared[idx]
    if kind == "b":
        return "TRUE" if text.strip() in ("1", "true") else "FALSE"
    if kind in ("str", "e"):
        return text
    return number_text(text)


def iter_sheet(book: Workbook, sheet: Sheet):
    """Yield ('cell', row, col, value, fill) and ('merge', merge_no, r1, r2, c1, c2) records.

    Cells without a reference follow the previous cell of their row; rows without a number
    follow the previous row, as the format allows."""
    try:
        stream = book.archive.open(sheet.part)
        row_no = 0
        next_col = 1
        merge_no = 0
        for event, el in ET.iterparse(stream, events=("start", "end")):
            tag = el.tag
            if event == "start":
                if tag == f"{MAIN}row":
                    r = el.get("r")
                    row_no = int(r) if r else row_no + 1
                    next_col = 1
                continue
            if tag == f"{MAIN}c":
                ref = el.get("r")
                if ref:
                    cell_row, col_no = split_ref(ref)
                else:
                    cell_row, col_no = row_no, next_col
                next_col = col_no + 1
                value = _cell_value(el, el.get("t"), book.shared_strings)
                style = int(el.get("s", "0"))
                fill = book.fills_by_style[style] if 0 <= style < len(book.fills_by_style) else None
                if value is not None or fill is not None:
                    yield ("cell", cell_row, col_no, value, fill)
                el.clear()
            elif tag == f"{MAIN}row":
                el.clear()
            elif tag == f"{MAIN}mergeCell":
                merge_no += 1
                a, _, b = el.get("ref", "").partition(":")
                r1, c1 = split_ref(a)
                r2, c2 = split_ref(b or a)
                yield ("merge", merge_no, r1, r2, c1, c2)
    except (zipfile.BadZipFile, OSError, EOFError, ET.ParseError, ValueError) as exc:
        raise UnreadableWorkbook(f"corrupt sheet {sheet.name!r}: {exc}") from exc


def decode(content: bytes, max_bytes: int = MAX_DECOMPRESSED_BYTES):
    """All records of a workbook as a list: ('sheet', Sheet) then the records of ``iter_sheet``
    per sheet (for small files and tests; the Spark source streams them instead)."""
    book = open_workbook(content, max_bytes)
    out = []
    for sheet in book.sheets:
        out.append(("sheet", sheet))
        for rec in iter_sheet(book, sheet):
            out.append((sheet.sheet_no,) + rec)
    return out
