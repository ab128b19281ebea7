"""From stored workbooks to one diagnosis workbook each."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdiag.plans import diagnosis
from salesdiag.sources import sinks
from salesdiag.sources.workbooks import ROW_BITS, load_workbooks


def output_path(out_dir: str, source: str) -> str:
    """Diagnosis workbook of a source file: below ``out_dir`` in folders named as the source's
    own, so files of one name in different folders stay apart."""
    folders = re.sub(r"^[a-zA-Z][\w+.-]*:/*", "", source).strip("/").split("/")[:-1]
    inside = [f for f in folders if f not in ("", ".", "..")]
    return "/".join([out_dir.rstrip("/"), *inside, f"{sinks.run_folder_name(sinks.input_stem(source))}.xlsx"])


def diagnose_workbooks(files: DataFrame, out_dir: str, sheet: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Diagnose each workbook alone and write all eight reports into a workbook of its own.

    ``files`` has ``path`` and ``content``; ``sheet`` names the sheet to read, else it is the first
    with data. Returns the findings in long form (see ``report_cells``) with the ``path`` of
    their file, and the outcome of every file: ``path``, ``output`` and, for files that could not
    be diagnosed, ``problem``. Rows with text in a numeric column are left out and written
    to ``quarantine`` beside the findings. All files share the same few Spark jobs.
    """
    spark = files.sparkSession
    loaded = load_workbooks(files, sheet=sheet)
    work = sinks.new_output_dir(spark, "workbook_diagnosis")
    sinks.write_dataset(loaded.quarantine, f"{work}/quarantine")
    problems = {r.path: r.problem for r in loaded.problems.collect()}
    paths = [r.path for r in files.select("path").distinct().orderBy("path").collect()]
    outputs = {i: output_path(out_dir, path) for i, path in enumerate(paths, start=1) if path not in problems}
    outcomes = [(i, path, outputs.get(i), problems.get(path)) for i, path in enumerate(paths, start=1)]
    outcomes = spark.createDataFrame(outcomes, "file_no long, path string, output string, problem string")
    sinks.write_dataset(outcomes.drop("file_no"), f"{work}/outcomes")

    reports = diagnosis.diagnosis_per_file(loaded.rows.withColumn("file_no", F.shiftright("row_id", ROW_BITS)))
    sinks.write_reports(spark, reports, f"{work}/reports")
    reports = {name: spark.read.parquet(f"{work}/reports/{name}") for name in reports}
    sheets = [(r.display_name, reports[r.display_name], r.keys) for r in diagnosis.REPORTS]
    sinks.write_files(sinks.workbooks(sheets, outcomes.filter("output IS NOT NULL")), outputs, out_dir)
    findings = diagnosis.diagnosis_cells(reports, keep=["file_no"]).join(outcomes.select("file_no", "path"), "file_no")
    return findings.select("path", "report_name", "row_key", "column_name", "text_value", "number_value"), outcomes.drop("file_no")
