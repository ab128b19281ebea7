"""Office Open XML (xlsx) cell codec used inside Spark tasks.

Only cell values are handled: shared and inline strings, numbers, booleans,
error codes and cached formula results. Styles, formulas and formats are out of
scope. Both directions are streaming: the reader walks the sheet XML with
``iterparse`` and yields cells as it goes, the writer emits row XML chunk by
chunk, so a task holds one workbook's strings table and a bounded buffer.
"""

from __future__ import annotations

import io
import math
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

from pyspark import cloudpickle

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
MAX_ROWS = 1_048_576
MAX_COLS = 16_384

_M = f"{{{MAIN_NS}}}"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


@dataclass
class Cell:
    sheet_index: int
    sheet_name: str
    row: int
    column: int
    text: str | None = None
    number: float | None = None
    error: str | None = None


def column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def column_letters(n: int) -> str:
    out = ""
    while n > 0:
        n, r = divmod(n - 1, 26)
        out = chr(65 + r) + out
    return out


def _text_of(elem: ET.Element) -> str:
    """Concatenated ``<t>`` text of a string item, skipping phonetic runs."""
    parts: list[str] = []
    for child in elem:
        tag = child.tag
        if tag == _M + "t":
            parts.append(child.text or "")
        elif tag == _M + "r":
            for t in child.iter(_M + "t"):
                parts.append(t.text or "")
    return unescaped("".join(parts))


# Characters that XML cannot hold, or changes, are written as _xHHHH_; so is the first
# underscore of a text that looks like that itself.
_UNSAFE = re.compile("[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")
_ESCAPED = re.compile("_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")


def escaped(text: str) -> str:
    return _UNSAFE.sub(lambda m: f"_x{ord(m[0]):04X}_", text)


def unescaped(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m[1], 16)), text) if "_x" in text else text


def _shared_strings(zf: zipfile.ZipFile, path: str | None) -> list[str]:
    if not path or path not in zf.namelist():
        return []
    out: list[str] = []
    with zf.open(path) as fh:
        for _, elem in ET.iterparse(fh, events=("end",)):
            if elem.tag == _M + "si":
                out.append(_text_of(elem))
                elem.clear()
    return out


def _resolve(base_dir: str, target: str) -> str:
    if target.startswith("/"):
        return target.lstrip("/")
    return posixpath.normpath(posixpath.join(base_dir, target))


def sheet_list(zf: zipfile.ZipFile) -> tuple[list[tuple[str, str]], str | None]:
    """Sheets in workbook order as (name, part path), and the shared-strings part."""
    rels: dict[str, str] = {}
    shared = None
    with zf.open("xl/_rels/workbook.xml.rels") as fh:
        for rel in ET.parse(fh).getroot():
            target = _resolve("xl", rel.get("Target", ""))
            rels[rel.get("Id", "")] = target
            if rel.get("Type", "").endswith("/sharedStrings"):
                shared = target
    sheets: list[tuple[str, str]] = []
    with zf.open("xl/workbook.xml") as fh:
        root = ET.parse(fh).getroot()
    for s in root.iter(_M + "sheet"):
        rid = s.get(f"{{{REL_NS}}}id", "")
        if rid in rels:
            sheets.append((s.get("name", ""), rels[rid]))
    return sheets, shared


def read_cells(content: bytes) -> Iterator[Cell]:
    """Every non-empty cell of every sheet, in sheet and row order.

    Raises ``zipfile.BadZipFile``, ``KeyError`` or ``ET.ParseError`` for a file
    that is not a readable workbook.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        sheets, shared_path = sheet_list(zf)
        strings = _shared_strings(zf, shared_path)
        for idx, (name, part) in enumerate(sheets, start=1):
            yield from _sheet_cells(zf, part, idx, name, strings)


def _sheet_cells(zf, part, idx, name, strings) -> Iterator[Cell]:
    row_no = 0
    with zf.open(part) as fh:
        for _, elem in ET.iterparse(fh, events=("end",)):
            if elem.tag != _M + "row":
                continue
            r = elem.get("r")
            row_no = int(r) if r else row_no + 1
            if row_no > MAX_ROWS:
                raise ValueError(f"sheet {name!r} has more than {MAX_ROWS} rows")
            col_no = 0
            for c in elem.iter(_M + "c"):
                ref = c.get("r")
                if ref:
                    m = _CELL_REF.match(ref)
                    col_no = column_number(m.group(1)) if m else col_no + 1
                else:
                    col_no += 1
                cell = _decode_cell(c, strings)
                if cell is not None:
                    text, number, error = cell
                    yield Cell(idx, name, row_no, col_no, text, number, error)
            elem.clear()


def _decode_cell(c: ET.Element, strings: list[str]):
    kind = c.get("t", "n")
    v = c.find(_M + "v")
    if kind == "inlineStr":
        is_ = c.find(_M + "is")
        return None if is_ is None else (_text_of(is_), None, None)
    if v is None or v.text is None:
        return None
    raw = v.text
    if kind == "s":
        return (strings[int(raw)], None, None)
    if kind in ("str", "d"):
        return (unescaped(raw), None, None)
    if kind == "e":
        return (None, None, raw)
    if kind == "b":
        return (None, 1.0 if raw.strip() in ("1", "true") else 0.0, None)
    return (None, float(raw), None)


# ---------------------------------------------------------------- writing

_CONTENT_TYPES_HEAD = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
)
_SHEET_CT = "application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"


def format_cell(ref: str, value) -> str:
    """One ``<c>`` element; NULL gives no cell, infinity the text ``inf``/``-inf``."""
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)):
        f = float(value)
        if math.isnan(f):
            return ""
        if math.isinf(f):
            return _inline(ref, "inf" if f > 0 else "-inf")
        return f'<c r="{ref}"><v>{repr(value) if isinstance(value, float) else value}</v></c>'
    if isinstance(value, (list, tuple)):
        return _inline(ref, ", ".join("" if x is None else str(x) for x in value))
    return _inline(ref, str(value))


def _inline(ref: str, text: str) -> str:
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(escaped(text))}</t></is></c>'


def sheet_xml(header: list[str], rows: Iterable[Iterable]) -> Iterator[str]:
    """Sheet XML in chunks: header in row 1, then one row per record."""
    yield (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
        f'<worksheet xmlns="{MAIN_NS}"><sheetData>'
    )
    letters = [column_letters(i) for i in range(1, len(header) + 1)]
    if len(header) > MAX_COLS:
        raise ValueError(f"a sheet holds at most {MAX_COLS} columns")
    yield '<row r="1">' + "".join(format_cell(f"{a}1", h) for a, h in zip(letters, header)) + "</row>"
    n = 1
    for rec in rows:
        n += 1
        if n > MAX_ROWS:
            raise ValueError(f"a sheet holds at most {MAX_ROWS - 1} data rows")
        cells = "".join(format_cell(f"{a}{n}", v) for a, v in zip(letters, rec))
        yield f'<row r="{n}">{cells}</row>'
    yield "</sheetData></worksheet>"


def write_workbook(fh, sheets: list[tuple[str, Iterable[str]]]) -> None:
    """Write a workbook to a binary file object; ``sheets`` are (name, XML chunks).

    The archive's comment is a line feed, so that the file ends as a line of text does."""
    with zipfile.ZipFile(fh, "w", compression=zipfile.ZIP_DEFLATED) as zf:
        zf.comment = b"\n"
        ct = _CONTENT_TYPES_HEAD + "".join(
            f'<Override PartName="/xl/worksheets/sheet{i}.xml" ContentType="{_SHEET_CT}"/>'
            for i in range(1, len(sheets) + 1)
        )
        zf.writestr("[Content_Types].xml", ct + "</Types>")
        zf.writestr(
            "_rels/.rels",
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
            f'<Relationships xmlns="{PKG_REL_NS}"><Relationship Id="rId1" '
            'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
            'Target="xl/workbook.xml"/></Relationships>',
        )
        names = "".join(
            f'<sheet name="{escape(n, {chr(34): "&quot;"})}" sheetId="{i}" r:id="rId{i}"/>'
            for i, (n, _) in enumerate(sheets, start=1)
        )
        zf.writestr(
            "xl/workbook.xml",
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
            f'<workbook xmlns="{MAIN_NS}" xmlns:r="{REL_NS}"><sheets>{names}</sheets></workbook>',
        )
        rels = "".join(
            f'<Relationship Id="rId{i}" '
            'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
            f'Target="worksheets/sheet{i}.xml"/>'
            for i in range(1, len(sheets) + 1)
        )
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
            f'<Relationships xmlns="{PKG_REL_NS}">{rels}</Relationships>',
        )
        for i, (_, chunks) in enumerate(sheets, start=1):
            with zf.open(f"xl/worksheets/sheet{i}.xml", "w", force_zip64=True) as out:
                for chunk in chunks:
                    out.write(chunk.encode("utf-8"))


# Ship this module's code with the tasks that call it, so executors need only
# pyspark, pyarrow and pandas installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
