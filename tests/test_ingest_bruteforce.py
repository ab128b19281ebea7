"""Workbook ingest against a direct, single-process reading of the same
stored files with a separate minimal parser."""

import io
import re
import zipfile
from xml.dom import minidom

import pyarrow.parquet as pq
import pytest

from conftest import rows_of
from salesdiag.sources.headers import LEGACY_TO_CANONICAL
from salesdiag.sources.schema import read_table
from salesdiag.sources.workbooks import INGEST_COLUMNS, NUMERIC_COLUMNS, ingest_workbooks

MARKERS = {"NA", "N/A", "NULL", ""}


def _text(node):
    return "".join(t.firstChild.data if t.firstChild else "" for t in node.getElementsByTagName("t")
                   if t.parentNode.tagName != "rPh")


def _parse(content):
    z = zipfile.ZipFile(io.BytesIO(content))
    strings = []
    if "xl/sharedStrings.xml" in z.namelist():
        strings = [_text(si) for si in minidom.parseString(z.read("xl/sharedStrings.xml")).getElementsByTagName("si")]
    rels = {
        r.getAttribute("Id"): r.getAttribute("Target")
        for r in minidom.parseString(z.read("xl/_rels/workbook.xml.rels")).getElementsByTagName("Relationship")
    }
    for s in minidom.parseString(z.read("xl/workbook.xml")).getElementsByTagName("sheet"):
        target = rels[s.getAttribute("r:id")].lstrip("/")
        target = target if target.startswith("xl/") else "xl/" + target
        rows = {}
        for row in minidom.parseString(z.read(target)).getElementsByTagName("row"):
            r = int(row.getAttribute("r"))
            for c in row.getElementsByTagName("c"):
                col = re.match(r"[A-Z]+", c.getAttribute("r")).group(0)
                t = c.getAttribute("t")
                v = c.getElementsByTagName("v")
                raw = v[0].firstChild.data if v and v[0].firstChild else None
                if t == "s":
                    val = ("text", strings[int(raw)])
                elif t == "inlineStr":
                    val = ("text", _text(c))
                elif t == "e":
                    val = ("error", raw)
                elif t in ("str", "d"):
                    val = ("text", raw)
                elif raw is None:
                    continue
                else:
                    val = ("number", float(raw))
                rows.setdefault(r, {})[col] = val
        if any(r > 1 for r in rows):
            return rows
    return {}


def expected_rows(files):
    good, bad = [], []
    for path, content in files:
        rows = _parse(content)
        header = {col: LEGACY_TO_CANONICAL.get(v[1].strip()) for col, v in rows.get(1, {}).items() if v[0] == "text"}
        for r in sorted(k for k in rows if k > 1):
            out = dict.fromkeys(INGEST_COLUMNS)
            wrong = False
            for col, (kind, val) in rows[r].items():
                name = header.get(col)
                if name not in out:
                    continue
                if kind == "error" or (kind == "text" and val in MARKERS):
                    continue
                if name in NUMERIC_COLUMNS:
                    if kind == "text":
                        wrong = True
                    else:
                        out[name] = val
                else:
                    out[name] = val if kind == "text" else (str(int(val)) if val.is_integer() else str(val))
            (bad if wrong else good).append((path, r, *[out[c] for c in INGEST_COLUMNS]))
    return good, bad


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_direct_reading(spark, data_root, folder):
    table = pq.read_table(f"{data_root}/{folder}/workbook_files.parquet").to_pylist()
    good, bad = expected_rows([(t["path"], t["content"]) for t in table])
    rows, quarantine = ingest_workbooks(read_table(spark, f"{data_root}/{folder}", "workbook_files"))
    got = rows.select("source_file", "sheet_row", *INGEST_COLUMNS)
    assert rows_of(got) == sorted((tuple(x) for x in good), key=repr)
    assert sorted((q.source_file, q.sheet_row) for q in quarantine.collect()) == sorted((b[0], b[1]) for b in bad)
    ids = [r.row_id for r in rows.orderBy("source_file", "sheet_row").collect()]
    assert len(set(ids)) == len(ids)
