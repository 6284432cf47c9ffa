"""Minimal reading and writing of .xlsx workbooks, used inside Spark tasks.

Only what billing workbooks need: several sheets, a header row, text and
number cells, shared or inline strings, sparse rows and cells.  Reading
streams each sheet's XML, so a large sheet is not held as a tree.  These
helpers run inside tasks; Spark decides which task handles which sheet or
workbook.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterable, Iterator
from functools import cache
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")
_CELL, _VALUE, _TEXT = _NS + "c", _NS + "v", _NS + "t"

# Largest number of rows a worksheet holds, header included.
MAX_SHEET_ROWS = 1_048_576


@cache
def column_index(letters: str) -> int:
    """'A' -> 0, 'Z' -> 25, 'AA' -> 26."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def column_letters(index: int) -> str:
    letters = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        letters = chr(65 + rem) + letters
    return letters


def shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    out = []
    with zf.open("xl/sharedStrings.xml") as fh:
        for _, el in ET.iterparse(fh):
            if el.tag == _NS + "si":
                out.append("".join(t.text or "" for t in el.iter(_NS + "t")))
                el.clear()
    return out


def sheet_members(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, member path) in workbook order."""
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.iter(_PKG_REL_NS + "Relationship")}
    out = []
    for sheet in wb.iter(_NS + "sheet"):
        t = target[sheet.get(_REL_NS + "id")].lstrip("/")
        out.append((sheet.get("name"), t if t.startswith("xl/") else "xl/" + t))
    return out


def iter_rows(zf: zipfile.ZipFile, member: str, strings: list[str]) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield (row number, {column index: cell text}) for every row of one
    sheet.  Missing cells are absent from the dict."""
    with zf.open(member) as fh:
        for _, el in ET.iterparse(fh):
            if el.tag != _NS + "row":
                continue
            cells: dict[int, str] = {}
            next_col = 0
            for c in el.iter(_CELL):
                ref = c.get("r")
                m = _CELL_REF.match(ref) if ref else None
                col = column_index(m.group(1)) if m else next_col
                next_col = col + 1
                kind = c.get("t")
                if kind == "inlineStr":
                    text = "".join([t.text or "" for t in c.iter(_TEXT)])
                else:
                    v = c.find(_VALUE)
                    if v is None:
                        continue
                    text = strings[int(v.text)] if kind == "s" else (v.text or "")
                cells[col] = text
            yield int(el.get("r")), cells
            el.clear()


def iter_sheet_rows(content: bytes) -> Iterator[tuple[str, int, dict[int, str]]]:
    """Yield (sheet name, row number, {column index: cell text}) for every
    row of every sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        strings = shared_strings(zf)
        for name, member in sheet_members(zf):
            for number, cells in iter_rows(zf, member, strings):
                yield name, number, cells


def _cell(ref: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, str):
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if value != value:
            return ""
        return f'<c r="{ref}"><v>{repr(value) if isinstance(value, float) else value}</v></c>'
    text = escape(str(value))
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def _sheet_xml(header: list[str], rows: Iterator[tuple[int, list]]) -> Iterator[str]:
    yield ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
           '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
           '<sheetData>')
    letters = [column_letters(i) for i in range(len(header))]
    yield '<row r="1">' + "".join(_cell(f"{letters[i]}1", h) for i, h in enumerate(header)) \
        + "</row>"
    for number, values in rows:
        yield f'<row r="{number}">' + "".join(
            _cell(f"{letters[i]}{number}", v) for i, v in enumerate(values)) + "</row>"
    yield "</sheetData></worksheet>"


def write_workbook(target, sheets: Iterable[tuple[str, list[str], Iterator[tuple[int, list]]]]) -> None:
    """Write a workbook to a path or binary file object.  Each sheet is
    (name, header, rows) where rows yields (row number, cell values); row
    numbers start at 2 and must increase.  Sheets are taken one after the
    other, so neither they nor their rows need to be in memory."""
    names = []
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, header, rows in sheets:
            names.append(name)
            with zf.open(f"xl/worksheets/sheet{len(names)}.xml", "w", force_zip64=True) as fh:
                for part in _sheet_xml(header, rows):
                    fh.write(part.encode("utf-8"))
        numbers = range(1, len(names) + 1)
        zf.writestr("[Content_Types].xml",
                    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
                    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
                    '<Default Extension="xml" ContentType="application/xml"/>'
                    '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
                    + "".join(f'<Override PartName="/xl/worksheets/sheet{i}.xml" '
                              'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
                              for i in numbers)
                    + "</Types>")
        zf.writestr("_rels/.rels",
                    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>'
                    "</Relationships>")
        zf.writestr("xl/workbook.xml",
                    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                    '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
                    + "".join(f'<sheet name="{escape(name, {chr(34): "&quot;"})}" sheetId="{i}" r:id="rId{i}"/>'
                              for i, name in enumerate(names, 1))
                    + "</sheets></workbook>")
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    + "".join(f'<Relationship Id="rId{i}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet{i}.xml"/>'
                              for i in numbers)
                    + "</Relationships>")
