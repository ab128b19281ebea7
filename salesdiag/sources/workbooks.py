"""Distributed workbook ingest: stored xlsx files to cells, headers and the base table.

A workbook cannot be split, so parallelism is per file: ``mapInArrow`` decodes
each file inside a task (see :mod:`salesdiag.sources.xlsx`) and yields Arrow
batches of cells, or of whole rows under canonical names. Row numbers come from
a distributed numbering of the file paths.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from salesdiag.operators import number_rows
from salesdiag.sources.headers import LEGACY_TO_CANONICAL
from salesdiag.sources.schema import REQUIRED_COLUMNS
from salesdiag.sources.xlsx import read_cells

CELL_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("sheet_index", T.IntegerType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("sheet_row", T.LongType()),
        T.StructField("column_index", T.IntegerType()),
        T.StructField("header", T.StringType()),
        T.StructField("text_value", T.StringType()),
        T.StructField("number_value", T.DoubleType()),
        T.StructField("error_value", T.StringType()),
        T.StructField("data_sheet", T.BooleanType()),
        T.StructField("problem", T.StringType()),
    ]
)
_BATCH = 8192
ROW_BITS = 21  # a sheet has at most 2**20 rows

# Cell texts that mean "missing" in an extract.
MISSING_MARKERS = ("NA", "N/A", "NULL", "")

# Canonical columns of the ingested base table that hold numbers.
NUMERIC_COLUMNS = frozenset(
    {
        "hco_potential_value",
        "hco_potential_decile",
        "lyq1_actual_sales",
        "lyq2_actual_sales",
        "lyq3_actual_sales",
        "lyq4_actual_sales",
        "r6m_actual_sales",
        "mat_actual_sales",
        "rq_actual_sales",
        *[f"tym{i}_actual_sales" for i in range(1, 13)],
        "tyq1_target",
        "tyq2_target",
        "fte",
        "tyq1_actual_sales",
    }
)

# Columns of the ingested base table: those the reports read, plus the
# account name and brand the extracts carry.
INGEST_COLUMNS: tuple[str, ...] = (
    "rm_position_cd",
    "rm_name",
    "rm_base_province_name",
    "rm_base_city_name",
    "dm_pos",
    "dm_name",
    "dm_base_province_name",
    "dm_base_city_name",
    "mr_pos",
    "mr_name",
    "mr_base_city_name",
    "pt_group",
    "hco_province_name",
    "hco_city_name",
    "hco_cd",
    "hco_name",
    "hco_potential_value",
    "product_cd",
    "lyq1_actual_sales",
    "lyq2_actual_sales",
    "tyq1_actual_sales",
    "tyq2_target",
    "r6m_actual_sales",
)


def _header_text(text, number) -> str | None:
    if text is not None:
        return text
    if number is not None:
        return str(int(number)) if float(number).is_integer() else repr(number)
    return None


@dataclass(frozen=True)
class Outline:
    """What a first pass over a workbook finds: header texts by sheet and column,
    sheet names, and the first sheet with a cell below its header row."""

    headers: dict[int, dict[int, str | None]]
    names: dict[int, str]
    data_sheet: int | None


def outline(content: bytes) -> Outline:
    """Read a workbook to its end; raises when any part of it is damaged. Rows are
    only taken from files that pass, so memory stays bounded and a damaged file
    gives no rows at all."""
    headers: dict[int, dict[int, str | None]] = {}
    names: dict[int, str] = {}
    data_sheet = None
    for c in read_cells(content):
        names[c.sheet_index] = c.sheet_name
        own = headers.setdefault(c.sheet_index, {})
        if c.row == 1:
            own[c.column] = _header_text(c.text, c.number)
        elif data_sheet is None:
            data_sheet = c.sheet_index
    return Outline(headers, names, data_sheet)


def _file_cells(path: str, content: bytes, found: Outline) -> Iterator[dict]:
    for c in read_cells(content):
        yield {
            "path": path,
            "sheet_index": c.sheet_index,
            "sheet_name": c.sheet_name,
            "sheet_row": c.row,
            "column_index": c.column,
            "header": found.headers[c.sheet_index].get(c.column),
            "text_value": c.text,
            "number_value": c.number,
            "error_value": c.error,
            "data_sheet": c.sheet_index == found.data_sheet,
        }


def _decode_files(files: DataFrame, decode: Callable[[str, bytes, Outline], Iterator[dict]], schema: T.StructType) -> DataFrame:
    """Run ``decode`` on every file that can be read to its end; the others give one
    row with ``path`` and ``problem``. Files are spread over tasks by path."""
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        for batch in batches:
            for path, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                content = value.as_py() or b""
                try:
                    found = outline(content)
                except Exception as exc:  # an unreadable file is reported, not fatal
                    rows.append({"path": path, "problem": f"{type(exc).__name__}: {exc}"})
                    continue
                for row in decode(path, content, found):
                    rows.append(row)
                    if len(rows) >= _BATCH:
                        yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                        rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path", "content").repartition(tasks, "path").mapInArrow(run, schema)


def decode_workbooks(files: DataFrame) -> DataFrame:
    """One row per cell of every sheet of every file (header cells included,
    with ``sheet_row`` 1), or one ``problem`` row for an unreadable file.

    ``files`` needs ``path`` and ``content`` (binary), as in a stored workbook
    table or ``spark.read.format('binaryFile')``.
    """
    return _decode_files(files, _file_cells, CELL_SCHEMA)


def workbook_cells(decoded: DataFrame) -> DataFrame:
    """Cells below the header row, one per non-empty cell."""
    return decoded.filter(F.col("problem").isNull() & (F.col("sheet_row") > 1)).select(
        "path",
        "sheet_name",
        "sheet_row",
        "column_index",
        "header",
        "text_value",
        "number_value",
        "error_value",
    )


def unreadable_files(decoded: DataFrame) -> DataFrame:
    """Path and reason of every file that is not a readable workbook."""
    return decoded.filter(F.col("problem").isNotNull()).select("path", "problem")


def workbook_scan(files: DataFrame) -> DataFrame:
    """Decode stored workbooks into one row per non-empty cell below row 1."""
    return workbook_cells(decode_workbooks(files))


def data_sheet_headers(decoded: DataFrame) -> DataFrame:
    """Header cells of each file's data sheet with their trimmed form.

    The data sheet is the first sheet with a row below the header row.
    """
    return decoded.filter(
        F.col("problem").isNull() & (F.col("sheet_row") == 1) & F.col("data_sheet")
    ).select(
        "path",
        F.col("column_index").cast("long").alias("col_index"),
        F.col("header"),
        F.trim(F.col("header")).alias("header_trimmed"),
    )


def normalize_headers(files: DataFrame) -> DataFrame:
    """Trimmed data-sheet headers per file; fails when trimming makes two equal."""
    headers = data_sheet_headers(decode_workbooks(files)).filter(F.col("header").isNotNull())
    headers = headers.withColumn(
        "header_trimmed", F.regexp_replace("header", r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")
    ).checkpoint()  # decoded once for the collision check and the result
    clashes = (
        headers.groupBy("path", "header_trimmed")
        .count()
        .filter(F.col("count") > 1)
        .orderBy("path", "header_trimmed")
        .collect()
    )
    if clashes:
        named = "; ".join(f"{r['path']}: {r['header_trimmed']!r}" for r in clashes)
        raise ValueError(f"headers collide after trimming: {named}")
    return headers


ROW_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("sheet_row", T.LongType()),
        *[T.StructField(c, T.DoubleType() if c in NUMERIC_COLUMNS else T.StringType()) for c in INGEST_COLUMNS],
        T.StructField("bad_columns", T.ArrayType(T.StringType())),
        T.StructField("problem", T.StringType()),
        T.StructField("readable", T.BooleanType()),
    ]
)


def _row_decoder(required: Sequence[str], sheet: str | None) -> Callable[[str, bytes, Outline], Iterator[dict]]:
    """Whole rows of a file's data sheet, or of the sheet called ``sheet``, under canonical names."""

    def decode(path: str, content: bytes, found: Outline) -> Iterator[dict]:
        chosen = found.data_sheet or min(found.names, default=None)
        if sheet is not None:
            chosen = next((i for i, name in found.names.items() if name == sheet), None)
            if chosen is None:
                yield {"path": path, "problem": f"no filled sheet {sheet!r}", "readable": True}
                return
        named = {i: LEGACY_TO_CANONICAL.get((h or "").strip()) for i, h in found.headers.get(chosen, {}).items()}
        columns = {i: c for i, c in named.items() if c in INGEST_COLUMNS}
        have = list(columns.values())
        missing = [c for c in required if c not in have]
        twice = sorted({c for c in have if have.count(c) > 1})
        if missing or twice:
            reasons = [f"{c} missing" for c in missing] + [f"{c} under several headers" for c in twice]
            yield {"path": path, "problem": ", ".join(reasons), "readable": True}
            return
        own = (c for c in read_cells(content) if c.sheet_index == chosen and c.row > 1)
        for number, cells in groupby(own, key=lambda c: c.row):
            row = {"path": path, "sheet_row": number, "bad_columns": []}
            for c in cells:
                name = columns.get(c.column)
                if name is None or c.error is not None or c.text in MISSING_MARKERS:
                    continue
                if name not in NUMERIC_COLUMNS:
                    row[name] = _header_text(c.text, c.number)
                elif c.text is None:
                    row[name] = c.number
                else:
                    row["bad_columns"].append(name)
            row["bad_columns"].sort()
            yield row

    return decode


@dataclass(frozen=True)
class LoadedWorkbooks:
    """``rows`` for the base table, ``quarantine`` (rows with text in a numeric column)
    and ``problems`` (``path``, ``problem`` and whether the file is a ``readable``
    workbook) of files that gave no rows."""

    rows: DataFrame
    quarantine: DataFrame
    problems: DataFrame


def load_workbooks(files: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS, sheet: str | None = None) -> LoadedWorkbooks:
    """Canonical base rows of stored workbooks; files with problems do not stop the others.

    Data rows are those below the header of each file's first sheet with data, or of the
    sheet called ``sheet``. Headers are trimmed and mapped to canonical names. Empty,
    error and marker cells ('NA', 'N/A', 'NULL', '') are NULL. ``row_id`` holds the
    file's number above the lowest 21 bits and the sheet row in them.
    """
    # Decoding is the costly step and all three results read it: decode once.
    decoded = _decode_files(files, _row_decoder(required, sheet), ROW_SCHEMA).checkpoint()
    file_no = number_rows(files.select("path").distinct(), ["path"], "file_no")
    rows = decoded.filter(F.col("problem").isNull()).join(file_no, "path").select(
        F.col("path").alias("source_file"),
        "sheet_row",
        (F.shiftleft("file_no", ROW_BITS) + F.col("sheet_row")).alias("row_id"),
        *INGEST_COLUMNS,
        "bad_columns",
    )
    problems = decoded.filter(F.col("problem").isNotNull())
    return LoadedWorkbooks(
        rows.filter(F.size("bad_columns") == 0).drop("bad_columns"),
        rows.filter(F.size("bad_columns") > 0).select("source_file", "sheet_row", "row_id", "bad_columns"),
        problems.select("path", "problem", F.coalesce("readable", F.lit(False)).alias("readable")),
    )


def ingest_workbooks(files: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Rows and quarantine of :func:`load_workbooks`. Fails, naming every such file and its
    columns, when a readable workbook lacks a required column or has it twice. Files
    that are no readable workbook give no rows; :func:`unreadable_files` lists them."""
    loaded = load_workbooks(files, required)
    faults = loaded.problems.filter("readable").orderBy("path").collect()
    if faults:
        raise ValueError("workbook data sheets do not fit: " + "; ".join(f"{r.path}: {r.problem}" for r in faults))
    return loaded.rows, loaded.quarantine


# Ship this module's code with the tasks that call it, so executors need only
# pyspark, pyarrow and pandas installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
