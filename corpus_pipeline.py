"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. ``run`` writes
every stage's result as Parquet and reads it back as the next stage's input, so a
stopped run repeats one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdiag.llm.mixing import mix
from salesdiag.llm.near_duplicates import near_duplicates
from salesdiag.llm.packing import pack_documents
from salesdiag.llm.quality import score_quality
from salesdiag.llm.surrogates import replace_personal_data, session_key
from salesdiag.sources.schema import read_table


# What the stages read. All other columns travel in one, whatever they are called.
USED = ("doc_id", "text", "source")
OTHERS = "_others"


def set_aside(docs: DataFrame) -> DataFrame:
    others = [F.col(c) for c in docs.columns if c not in USED]
    return docs.select(*[c for c in USED if c in docs.columns], F.struct(*others).alias(OTHERS) if others else F.lit(None).alias(OTHERS))


def restored(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The documents among ``rows`` with the columns they had before ``set_aside``."""
    return rows.select(*[F.col(c) if c in USED else F.col(f"{OTHERS}.`{c}`").alias(c) for c in columns])


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number ``_row`` that is stored with them, since ids may repeat or be missing."""
    written = f"{docs.sparkSession.sparkContext.getCheckpointDir()}/numbered-{uuid.uuid4().hex}"
    set_aside(docs).withColumn("_row", F.monotonically_increasing_id()).write.parquet(written)
    return docs.sparkSession.read.parquet(written)


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scored = score_quality(set_aside(docs), read_table(spark, tables_dir, "labels"), keep_columns=True)
    return restored(scored.filter("predicted = 1"), docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: that of the smallest id, and the
    first of several rows with this id. One without id is kept only if no other has one."""
    rows = numbered(docs)
    groups = near_duplicates(rows, shingle=3, radius=2, id_col="_row").select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    first = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(F.min(order)["_row"].alias("_row"))
    return restored(rows.join(first, "_row", "left_semi"), docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by surrogates."""
    clean = restored(replace_personal_data(set_aside(docs), session_key(spark)), docs.columns)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights. A
    document of which the mix takes a part is rounded to whole copies."""
    rows = numbered(docs)
    totals = mix(rows.select(F.col("_row").alias("doc_id"), "text", "source"))[1]
    copies = F.coalesce(F.round(F.try_divide("taken", "size")), F.lit(0)).cast("int")
    taken = rows.join(totals.select(F.col("doc_id").alias("_row"), copies.alias("_copies")).filter("_copies > 0"), "_row")
    return restored(taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))), docs.columns)


def packed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the mixed documents into sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("personal data", without_personal_data),
    ("source mix", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table. Results of the stages lie in a new
    folder below spark.checkpoint.dir."""
    shared = spark.sparkContext.getCheckpointDir()
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder, docs = f"{shared}/corpus-{uuid.uuid4().hex}", read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
