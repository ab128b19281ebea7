"""Workbook decode, header normalisation, ingest with quarantine, and export
round trips. The first workbook is hand-written XML, so the reader is not
only tested against this package's own writer."""

import hashlib
import io
import os
import zipfile

import pytest
from conftest import rows_of
from pyspark.sql import functions as F

from salesdiag.plans import diagnosis
from salesdiag.plans.workbook_runs import diagnose_workbooks
from salesdiag.sources import sinks
from salesdiag.sources.headers import CANONICAL_TO_LEGACY
from salesdiag.sources.workbooks import (
    decode_workbooks,
    ingest_workbooks,
    normalize_headers,
    unreadable_files,
    workbook_scan,
)
from salesdiag.sources.xlsx import read_cells, sheet_xml, write_workbook

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def hand_written() -> bytes:
    """A made-up two-sheet workbook written as raw XML for the test."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr(
            "xl/workbook.xml",
            f'<workbook {NS} {RNS}><sheets><sheet name="Notes" sheetId="1" r:id="rId1"/>'
            '<sheet name="Data" sheetId="2" r:id="rId2"/></sheets></workbook>',
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="x/worksheet" Target="worksheets/notes.xml"/>'
            '<Relationship Id="rId2" Type="x/worksheet" Target="/xl/worksheets/data.xml"/>'
            '<Relationship Id="rId3" Type="x/sharedStrings" Target="sharedStrings.xml"/></Relationships>',
        )
        z.writestr(
            "xl/sharedStrings.xml",
            f'<sst {NS}><si><t>MR_Pos</t></si><si><t xml:space="preserve"> 24Q2 Final Target</t></si>'
            "<si><r><t>省</t></r><r><t>份</t></r></si><si><t>NA</t></si><si><t>江金省</t></si>"
            "<si><t>header only</t></si></sst>",
        )
        z.writestr("xl/worksheets/notes.xml", f'<worksheet {NS}><sheetData><row r="1"><c r="A1" t="s"><v>5</v></c></row></sheetData></worksheet>')
        z.writestr(
            "xl/worksheets/data.xml",
            f'<worksheet {NS}><sheetData>'
            '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="D1" t="s"><v>2</v></c></row>'
            '<row r="2"><c r="A2" t="inlineStr"><is><t>POS_1</t></is></c><c r="B2"><v>12.5</v></c>'
            '<c r="C2"><v>7</v></c><c r="D2" t="s"><v>4</v></c></row>'
            '<row r="4"><c r="A4" t="s"><v>3</v></c><c r="B4" t="e"><v>#N/A</v></c></row>'
            "</sheetData></worksheet>",
        )
    return buf.getvalue()


def files_frame(spark, items):
    return spark.createDataFrame(items, "path string, content binary")


def test_scan_reads_every_non_empty_cell(spark):
    cells = workbook_scan(files_frame(spark, [("a.xlsx", hand_written())])).collect()
    got = {(c.sheet_name, c.sheet_row, c.column_index): c for c in cells}
    assert set(got) == {("Data", 2, 1), ("Data", 2, 2), ("Data", 2, 3), ("Data", 2, 4), ("Data", 4, 1), ("Data", 4, 2)}
    assert got[("Data", 2, 1)].text_value == "POS_1" and got[("Data", 2, 1)].header == "MR_Pos"
    assert got[("Data", 2, 2)].number_value == 12.5 and got[("Data", 2, 2)].header == " 24Q2 Final Target"
    assert got[("Data", 2, 3)].header is None
    assert got[("Data", 2, 4)].text_value == "江金省" and got[("Data", 2, 4)].header == "省份"
    assert got[("Data", 4, 1)].text_value == "NA"
    assert got[("Data", 4, 2)].error_value == "#N/A" and got[("Data", 4, 2)].number_value is None


def test_unreadable_file_is_reported(spark):
    # Made-up bytes that are not a workbook.
    decoded = decode_workbooks(files_frame(spark, [("bad.xlsx", b"not a zip"), ("a.xlsx", hand_written())]))
    bad = unreadable_files(decoded).collect()
    assert [r.path for r in bad] == ["bad.xlsx"]
    assert workbook_scan(files_frame(spark, [("bad.xlsx", b"not a zip")])).count() == 0


def test_normalize_headers_trims_data_sheet_headers(spark):
    got = normalize_headers(files_frame(spark, [("a.xlsx", hand_written())])).collect()
    assert {(r.col_index, r.header, r.header_trimmed) for r in got} == {
        (1, "MR_Pos", "MR_Pos"),
        (2, " 24Q2 Final Target", "24Q2 Final Target"),
        (4, "省份", "省份"),
    }


def _legacy_workbook(rows, headers):
    buf = io.BytesIO()
    write_workbook(buf, [("Sheet1", sheet_xml(headers, rows))])
    return buf.getvalue()


LEGACY = dict((c, legacy) for c, legacy in CANONICAL_TO_LEGACY)
INGEST_CANON = [
    "rm_position_cd", "rm_name", "rm_base_province_name", "rm_base_city_name", "dm_pos", "dm_name",
    "dm_base_province_name", "dm_base_city_name", "mr_pos", "mr_name", "mr_base_city_name", "pt_group",
    "hco_province_name", "hco_city_name", "hco_cd", "hco_name", "hco_potential_value", "product_cd",
    "lyq1_actual_sales", "lyq2_actual_sales", "tyq1_actual_sales", "tyq2_target", "r6m_actual_sales",
]


def test_ingest_maps_headers_nulls_markers_and_quarantines_text(spark):
    headers = [(" " + LEGACY[c]) if c == "tyq2_target" else LEGACY[c] for c in INGEST_CANON]
    good = ["R1", "Rm", "P", "C", "D1", "Dm", "P", "C", "M1", "NULL", "C", "G", "P", "C", "H1", "Hosp", 5.0, "B", 1.0, 2.0, 3.0, 4.0, 6.0]
    bad = list(good)
    bad[INGEST_CANON.index("tyq2_target")] = "12,300"
    content = _legacy_workbook([good, bad], headers)
    rows, quarantine = ingest_workbooks(files_frame(spark, [("x/base_extract_R1_202409.xlsx", content)]))
    (r,) = rows.collect()
    assert r.tyq2_target == 4.0 and r.mr_name is None and r.sheet_row == 2 and r.hco_cd == "H1"
    (q,) = quarantine.collect()
    assert q.sheet_row == 3 and q.bad_columns == ["tyq2_target"]


def test_ingest_fails_naming_file_and_missing_column(spark):
    headers = [LEGACY[c] for c in INGEST_CANON if c != "pt_group"]
    content = _legacy_workbook([["x"] * len(headers)], headers)
    with pytest.raises(ValueError, match="short.xlsx: pt_group"):
        ingest_workbooks(files_frame(spark, [("short.xlsx", content)]))


def test_workbook_round_trip(spark, scratch):
    left = spark.createDataFrame([("a", 1.0), ("b", float("inf")), (None, None)], "k string, v double")
    right = spark.createDataFrame([(1, "x")], "n long, s string")
    path = f"{scratch}/book.xlsx"
    sinks.write_workbook([("Left", left, ["k"]), ("Right", right, ["n"])], path)
    manifest = {r.sheet_name: r for r in sinks.workbook_manifest(spark, path).collect()}
    # The all-NULL record becomes a row without cells, which readers cannot
    # tell from no row at all, so two data rows are visible.
    assert manifest["Left"].header == ["k", "v"] and manifest["Left"].data_rows == 2
    assert manifest["Right"].sheet_index == 2 and manifest["Right"].data_rows == 1
    cells = workbook_scan(spark.read.format("binaryFile").load(path)).collect()
    texts = {(c.sheet_name, c.sheet_row, c.column_index): (c.text_value, c.number_value) for c in cells}
    assert texts[("Left", 3, 2)] == ("inf", None)
    assert ("Left", 4, 1) not in texts


GOOD_ROW = ["R1", "Rm", "P", "C", "D1", "Dm", "P", "C", "M1", "Mr", "C", "G", "P", "C", "H1", "Hosp", 5.0, "B", 1.0, 2.0, 3.0, 4.0, 6.0]
HEADERS = [LEGACY[c] for c in INGEST_CANON]


def test_long_sheet_is_written_in_pieces(spark, scratch):
    rows = spark.range(60_000).selectExpr("id AS k", "sha2(cast(id AS string), 256) AS t")
    one = spark.range(1, 2).toDF("file_no")
    made = sinks.workbooks([("Long", rows.withColumn("file_no", F.lit(1)), ["k"])], one)
    sizes = [r.n for r in made.select(F.length("content").alias("n")).collect()]
    assert len(sizes) > 2 and max(sizes) < 2 * sinks.PIECE
    path = f"{scratch}/long.xlsx"
    sinks.write_workbook([("Long", rows, ["k"]), ("None", rows.filter("k < 0"), ["k"]), ("Short", rows.filter("k < 3"), ["k"])], path)
    with open(path, "rb") as file:
        cells = list(read_cells(file.read()))
    expected = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(60_000)]
    assert [c.text for c in cells if c.sheet_name == "Long" and c.column == 2] == ["t", *expected]
    assert [c.text for c in cells if c.sheet_name == "None"] == ["k", "t"]
    assert [c.text for c in cells if c.sheet_name == "Short" and c.column == 2] == ["t", *expected[:3]]


def test_large_damaged_workbook_gives_no_rows(spark):
    # Made up: the sheet's XML breaks off after 20,000 good rows.
    xml = "".join(sheet_xml(HEADERS, [GOOD_ROW] * 20_000))
    buf = io.BytesIO()
    write_workbook(buf, [("Sheet1", [xml[: -len("</sheetData></worksheet>")]])])
    files = files_frame(spark, [("cut.xlsx", buf.getvalue()), ("good.xlsx", _legacy_workbook([GOOD_ROW], HEADERS))])
    assert {r.path for r in workbook_scan(files).select("path").distinct().collect()} == {"good.xlsx"}
    assert [r.path for r in unreadable_files(decode_workbooks(files)).collect()] == ["cut.xlsx"]
    assert [r.source_file for r in ingest_workbooks(files)[0].collect()] == ["good.xlsx"]


def test_ingest_names_every_file_without_known_headers(spark):
    odd = _legacy_workbook([["x"]], ["no such header"])
    twice = _legacy_workbook([[*GOOD_ROW, "x"]], [*HEADERS, " " + HEADERS[0]])
    with pytest.raises(ValueError) as failure:
        ingest_workbooks(files_frame(spark, [*[(f"f{i}.xlsx", odd) for i in range(25)], ("twice.xlsx", twice)]))
    assert all(f"f{i}.xlsx: mr_pos missing" in str(failure.value) for i in range(25))
    assert "twice.xlsx: rm_position_cd under several headers" in str(failure.value)


def test_ingest_keeps_rows_that_only_have_unmapped_cells(spark):
    content = _legacy_workbook([[*GOOD_ROW, None], [None] * len(HEADERS) + ["note"]], [*HEADERS, "Remark"])
    rows = ingest_workbooks(files_frame(spark, [("a.xlsx", content)]))[0].orderBy("sheet_row").collect()
    assert [(r.sheet_row, r.mr_pos) for r in rows] == [(2, "M1"), (3, None)]


def test_control_characters_survive_export(spark, scratch):
    texts = ["a\x0bb", "a\r\nb", "_x000B_", "_x_", "\ufffe", "plain"]
    sinks.write_workbook([("S", spark.createDataFrame([(t,) for t in texts], "k string"), ["k"])], f"{scratch}/book.xlsx")
    cells = workbook_scan(spark.read.format("binaryFile").load(f"{scratch}/book.xlsx")).collect()
    assert sorted(c.text_value for c in cells) == sorted(texts)


def test_each_workbook_is_diagnosed_alone(spark, scratch):
    other = [*GOOD_ROW[:-1], 60.0]
    buf = io.BytesIO()
    write_workbook(buf, [("Notes", sheet_xml(["x"], [["y"]])), ("Data", sheet_xml(HEADERS, [GOOD_ROW, other]))])
    files = files_frame(spark, [
        ("s3a://b/north/x.xlsx", buf.getvalue()), ("s3a://b/south/x.xlsx", buf.getvalue()),
        ("bad.xlsx", b"made up, not a workbook"), ("other.xlsx", _legacy_workbook([GOOD_ROW], HEADERS)),
    ])
    findings, outcomes = diagnose_workbooks(files, scratch, sheet="Data")
    outcomes = {r.path: r for r in outcomes.collect()}
    assert outcomes["other.xlsx"].problem == "no filled sheet 'Data'" and "BadZipFile" in outcomes["bad.xlsx"].problem
    written = [outcomes[f"s3a://b/{side}/x.xlsx"].output for side in ("north", "south")]
    assert len(set(written)) == 2 and all(w.startswith(f"{scratch}/b/") and w.endswith("_diagnosis.xlsx") for w in written)
    assert [r.sheet_name for r in sinks.workbook_manifest(spark, written[0]).orderBy("sheet_index").collect()] == list(diagnosis.REPORT_NAMES)
    lines = [dict(zip(INGEST_CANON, r, strict=True)) | {"row_id": i} for i, r in enumerate([GOOD_ROW, other])]
    expected = rows_of(diagnosis.diagnosis_cells(diagnosis.diagnosis(spark.createDataFrame(lines))))
    for side in ("north", "south"):
        assert rows_of(findings.filter(findings.path == f"s3a://b/{side}/x.xlsx").drop("path")) == expected
    assert findings.select("path").distinct().count() == 2


def test_a_file_is_diagnosed_the_same_whatever_comes_with_it(spark, sf0001, scratch):
    files = spark.read.parquet(f"{sf0001}/workbook_files.parquet")
    jobs_before = len(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
    together = diagnose_workbooks(files, f"{scratch}/all")[0].persist()
    all_jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(None)) - jobs_before
    path = together.agg({"path": "max"}).first()[0]
    alone, outcome = diagnose_workbooks(files.filter(files.path == path), f"{scratch}/one")
    one_jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(None)) - jobs_before - all_jobs
    assert rows_of(together.filter(together.path == path)) == rows_of(alone)
    assert outcome.count() == 1 and files.count() > 2
    # The number of Spark jobs does not follow the number of files.
    assert all_jobs < one_jobs * 1.5


def test_files_appear_only_when_all_are_complete(spark, scratch):
    content = b"first line\nand \x00\xff bytes that are no text\n"

    def broken(batches):
        for batch in batches:
            yield batch
            raise OSError("made up for this test: the task dies after its first file")

    files = spark.createDataFrame([(1, bytearray(content)), (2, bytearray(content))], "file_no long, content binary").repartition(2, "file_no")
    paths = {1: f"file:{scratch}/out/a.bin", 2: f"file:{scratch}/out/deep/b.bin"}
    with pytest.raises(Exception, match="the task dies"):
        sinks.write_files(files.mapInArrow(broken, files.schema), paths, f"file:{scratch}/out")
    assert not [f for _, _, names in os.walk(f"{scratch}/out") for f in names if f.endswith(".bin")]
    sinks.write_files(files, paths, f"file:{scratch}/out")
    for path in paths.values():
        with open(path.removeprefix("file:"), "rb") as written:
            assert written.read() == content
    with pytest.raises(FileExistsError):
        sinks.write_files(files, paths, f"file:{scratch}/out")
