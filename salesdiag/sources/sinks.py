"""Report export: datasets, run folders, restartable diagnosis runs and xlsx.

Datasets are written to a staging folder outside the run folder and then
promoted with one file-system rename, so a run folder never holds a partial
dataset and a stopped run can be resumed by writing only what is missing.
xlsx output is produced on executors and written by Spark's own writer, so it
reaches every file system that Spark reaches, and only when it is complete.
"""

from __future__ import annotations

import datetime as _dt
import sys
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdiag.sources.workbooks import decode_workbooks
from salesdiag.sources.xlsx import sheet_xml
from salesdiag.sources.xlsx import write_workbook as zip_sheets

COMPLETE_MARKER = "_DIAGNOSIS_COMPLETE"
# Bytes of a workbook or its sheets that pass between tasks in one row.
PIECE = 1 << 20


# ------------------------------------------------------------ locations


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, taken from ``spark.checkpoint.dir``."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a shared folder")
    return d.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared work folder."""
    return f"{shared_dir(spark)}/salesdiag-output/{job}/{uuid.uuid4().hex}"


def run_folder_name(stem: str, when: _dt.datetime | None = None) -> str:
    """``<input stem>_<YYYYmmdd_HHMMSS>_diagnosis``."""
    when = when or _dt.datetime.now()
    return f"{stem}_{when.strftime('%Y%m%d_%H%M%S')}_diagnosis"


def input_stem(path: str) -> str:
    """File name of an input without folders and extension."""
    base = path.rstrip("/").rsplit("/", 1)[-1]
    return base.rsplit(".", 1)[0] if "." in base else base


# ------------------------------------------------------------ file system


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


# ------------------------------------------------------------ datasets


def staging_dir(run_dir: str) -> str:
    parent, name = run_dir.rstrip("/").rsplit("/", 1)
    return f"{parent}/_staging/{name}"


def write_dataset(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a dataset to a new path (never over an existing one)."""
    df.write.mode("errorifexists").format(fmt).save(path)


def write_staged(spark: SparkSession, df: DataFrame, final: str, fmt: str = "parquet") -> None:
    """Write to a unique staging folder, then promote it to ``final`` by rename."""
    parent, name = final.rstrip("/").rsplit("/", 1)
    stage = f"{staging_dir(parent)}/{name}-{uuid.uuid4().hex}"
    write_dataset(df, stage, fmt)
    make_dirs(spark, parent)
    rename(spark, stage, final)


def is_complete_dataset(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


# ------------------------------------------------------------ diagnosis runs


def write_reports(
    spark: SparkSession,
    reports: Mapping[str, DataFrame],
    run_dir: str,
    only: Sequence[str] | None = None,
    parallel: int = 4,
) -> list[str]:
    """Write the named reports that the run folder lacks; return those written.

    A complete dataset (promoted, with its success marker) is kept. A folder
    without the marker is partial output from some other writer: it is moved
    aside into the staging area and the report is written again. The run is
    marked complete when all reports exist.
    """
    make_dirs(spark, run_dir)
    todo = []
    for name in reports:
        if only is not None and name not in only:
            continue
        final = f"{run_dir}/{name}"
        if path_exists(spark, final):
            if is_complete_dataset(spark, final):
                continue
            make_dirs(spark, staging_dir(run_dir))
            rename(spark, final, f"{staging_dir(run_dir)}/discarded-{uuid.uuid4().hex}")
        todo.append(name)
    # Each report is its own Spark job; submitting them from a few threads lets
    # the scheduler overlap small jobs instead of leaving executors idle.
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(todo) or 1))) as pool:
        futures = [pool.submit(write_staged, spark, reports[n], f"{run_dir}/{n}") for n in todo]
        for f in futures:
            f.result()
    if all(is_complete_dataset(spark, f"{run_dir}/{n}") for n in reports):
        touch(spark, f"{run_dir}/{COMPLETE_MARKER}")
    return todo


def run_manifest(spark: SparkSession, run_dir: str, names: Sequence[str]) -> DataFrame:
    """Per report: display name, order, rows and columns as read back from the run folder."""
    parts = []
    for i, name in enumerate(names, start=1):
        back = spark.read.parquet(f"{run_dir}/{name}")
        parts.append(
            back.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("report_name"),
                F.lit(i).cast("int").alias("report_order"),
                F.col("row_count").cast("long"),
                F.lit(len(back.columns)).cast("int").alias("column_count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------ xlsx


def write_files(files: DataFrame, paths: Mapping[int, str], folder: str) -> None:
    """Write whole binary files to any file system that Spark can write to.

    ``files`` has ``file_no`` and ``content``, and ``paths`` the new path of each number, all on the
    file system of ``folder``. A file may come in several rows of one partition, in their order.
    Each row's content must end with a line feed. They are written as lines of text, so
    Spark's own writer and its commits do the work: a task that is lost leaves nothing
    behind. Files get their names by renaming once all are complete.
    """
    spark = files.sparkSession
    stage = f"{folder.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    # The writer ends every line with the line feed that is taken off here.
    text = F.expr("substring(content, 1, length(content) - 1)").cast("string").alias("value")
    lines = files.select("file_no", text, F.monotonically_increasing_id().alias("place")).sortWithinPartitions("file_no", "place")
    lines.select("file_no", "value").write.partitionBy("file_no").text(stage)
    for number, path in paths.items():
        if path_exists(spark, path):
            raise FileExistsError(path)
        part = next(n for n in list_names(spark, f"{stage}/file_no={number}") if n.startswith("part-"))
        make_dirs(spark, path.rsplit("/", 1)[0])
        rename(spark, f"{stage}/file_no={number}/{part}", path)
    fs, made = _fs(spark, stage)
    fs.delete(made, True)


def _joined(chunks: Iterable[str]) -> Iterator[str]:
    """The same text in chunks of about ``PIECE`` characters."""
    held, size = [], 0
    for chunk in chunks:
        held.append(chunk)
        size += len(chunk)
        if size >= PIECE:
            yield "".join(held)
            held, size = [], 0
    yield "".join(held)


def _sheet_encoder(index: int, columns: list[str]):
    """Task function: rows (file_no, cells of a row), sorted by file, to the pieces of one sheet per file."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        for number, own in groupby(rows, key=itemgetter(0)):
            for piece, xml in enumerate(_joined(sheet_xml(columns, (row[1:] for row in own)))):
                yield pa.RecordBatch.from_pydict(
                    {"file_no": pa.array([number], pa.int64()), "sheet_index": pa.array([index], pa.int32()), "piece": pa.array([piece], pa.int32()), "xml": pa.array([xml.encode()], pa.binary())}
                )

    return encode


def _sheets_of(pieces: Iterator[tuple], headers: Sequence[tuple[str, list[str]]]) -> list[tuple[str, Iterator[str]]]:
    """All sheets of one workbook as (name, XML chunks), to be read in their order, from its
    ``pieces`` (file_no, sheet_index, xml) in order. Sheets without pieces get a header only."""
    sheets = groupby(pieces, key=itemgetter(1))
    found = next(sheets, None)

    def chunks(index: int, columns: list[str]) -> Iterator[str]:
        nonlocal found
        if found and found[0] is None:
            found = next(sheets, None)
        if found and found[0] == index:
            yield from (xml.as_py().decode() for _, _, xml in found[1])
            found = next(sheets, None)
        else:
            yield from sheet_xml(columns, [])

    return [(name, chunks(i, columns)) for i, (name, columns) in enumerate(headers)]


def _workbook_assembler(headers: Sequence[tuple[str, list[str]]]):
    """Task function: rows (file_no, sheet_index, xml), sorted, to workbooks in pieces that end with a line feed."""

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2), strict=True))
        for number, own in groupby(rows, key=itemgetter(0)):
            with tempfile.SpooledTemporaryFile(16 * PIECE) as made:
                zip_sheets(made, _sheets_of(own, headers))
                made.seek(0)
                while lines := made.readlines(PIECE):
                    yield pa.RecordBatch.from_pydict({"file_no": pa.array([number], pa.int64()), "content": pa.array([b"".join(lines)], pa.binary())})

    return assemble


def workbooks(sheets: Sequence[tuple[str, DataFrame, Sequence[str]]], files: DataFrame) -> DataFrame:
    """One workbook for each ``file_no`` of ``files``, as ``write_files`` takes it: rows (``file_no``,
    ``content``) that hold its pieces in order.

    ``sheets`` are (name, report, order). A report's column ``file_no`` says which workbook a row
    belongs to; the other columns are written, sorted by ``order`` with NULL last. A workbook
    gets all sheets, also those without rows. One task encodes a sheet and one zips a
    workbook, since both are single streams; different workbooks are made in parallel. Tasks
    hold a few pieces at a time, however long a sheet is.
    """
    number = F.col("file_no").cast("long").alias("file_no")
    parts = files.select(number, *[F.lit(None).cast(t).alias(c) for c, t in (("sheet_index", "int"), ("piece", "int"), ("xml", "binary"))])
    headers = []
    for i, (name, report, order) in enumerate(sheets):
        columns = [c for c in report.columns if c != "file_no"]
        headers.append((name, columns))
        rows = report.select(number, *columns).repartition("file_no")
        rows = rows.sortWithinPartitions("file_no", *[F.col(c).asc_nulls_last() for c in order])
        parts = parts.unionByName(rows.mapInArrow(_sheet_encoder(i, columns), "file_no long, sheet_index int, piece int, xml binary"))
    parts = parts.repartition("file_no").sortWithinPartitions("file_no", "sheet_index", "piece")
    return parts.select("file_no", "sheet_index", "xml").mapInArrow(_workbook_assembler(headers), "file_no long, content binary")


def write_workbook(sheets: Sequence[tuple[str, DataFrame, Sequence[str]]], path: str) -> None:
    """Write one xlsx workbook with a sheet per (name, report, order) to a new path."""
    one = sheets[0][1].sparkSession.range(1, 2).select(F.col("id").alias("file_no"))
    content = workbooks([(name, report.withColumn("file_no", F.lit(1)), order) for name, report, order in sheets], one)
    write_files(content, {1: path}, path.rsplit("/", 1)[0])


def workbook_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Per sheet of a written workbook: name, index, header list and data rows."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    cells = decode_workbooks(files).checkpoint()
    damaged = cells.filter(F.col("problem").isNotNull()).first()
    if damaged:
        raise OSError(f"{damaged.path} cannot be read back: {damaged.problem}")
    header = (
        cells.filter(F.col("sheet_row") == 1)
        .groupBy("sheet_index", "sheet_name")
        .agg(F.array_sort(F.collect_list(F.struct("column_index", "text_value"))).alias("h"))
        .select("sheet_index", "sheet_name", F.col("h.text_value").alias("header"))
    )
    rows = (
        cells.filter(F.col("sheet_row") > 1)
        .groupBy("sheet_index", "sheet_name")
        .agg(F.count_distinct("sheet_row").cast("long").alias("data_rows"))
    )
    return header.join(rows, ["sheet_index", "sheet_name"], "left").select(
        "sheet_name",
        F.col("sheet_index").cast("int"),
        "header",
        F.coalesce("data_rows", F.lit(0)).cast("long").alias("data_rows"),
    )


def split_workbooks(report: DataFrame, key: str, suffix: str, out_dir: str, order: Sequence[str]) -> DataFrame:
    """One xlsx workbook per non-NULL ``key`` value holding that key's report rows.

    Returns (key, file_name, row_count) per written file. ``report`` is read twice; store it
    before if it is costly.
    """
    spark = report.sparkSession
    known = report.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("row_count")).orderBy(key).collect()
    names = [(i, r[key], f"{r[key]}_{suffix}.xlsx", r.row_count) for i, r in enumerate(known, start=1)]
    files = spark.createDataFrame(names, f"file_no long, {key} string, file_name string, row_count long")
    rows = report.join(files.select("file_no", key), key).select("file_no", *report.columns)
    write_files(workbooks([("Sheet1", rows, order)], files), {i: f"{out_dir}/{name}" for i, _, name, _ in names}, out_dir)
    return files.drop("file_no")


# Ship this module's code with the tasks that call it, so executors need only
# pyspark, pyarrow and pandas installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
