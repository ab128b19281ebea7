import corpus_pipeline


def test_stages_keep_the_columns_and_take_effect(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert packed.count() > 0
    assert packed.join(documents, "doc_id", "left_anti").isEmpty()
    assert packed.groupBy("bin_id").sum("words").filter("`sum(words)` > 2048").isEmpty()


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    a, b, c = (" ".join(f"{w}{i}" for i in range(60)) for w in "abc")
    # Copies that share an id, copies without id, and another text under the id of a copy.
    rows = [(1, a), (1, a), (2, a), (2, b), (None, b), (None, c), (None, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.distinct_documents(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [(a, 1), (b, 2), (c, None)]


CLASHING = ["id", "copies", "score", "predicted", "entities", "_row", "_copy", "cluster", "size", "row", "source_size"]


def test_stages_leave_extra_columns_alone(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").selectExpr("*", *[f"concat('{c} ', doc_id) AS {c}" for c in CLASHING])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns, name
        rows = kept.collect()
        assert rows and all(r[c] == f"{c} {r.doc_id}" for r in rows for c in CLASHING), name
        docs = spark.createDataFrame(rows, docs.schema)
    assert corpus_pipeline.packed_documents(spark, docs, sf0001).count() > 0


def test_rows_that_share_an_id_are_mixed_each_by_itself(spark):
    # The weights leave out parts of source "b" only.
    rows = [(1, "one two three", "a"), (1, "x " * 900, "b"), (None, "y " * 900, "b"), (None, "four five", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mixed_documents(spark, docs, "").collect()
    assert {r.source for r in mixed} <= {"a", "b"} and all((r.doc_id, r.text, r.source) in rows for r in mixed)
    assert sum(r.source == "a" for r in mixed) == 4


def test_stages_accept_an_empty_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).collect() == []
