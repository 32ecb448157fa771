import hashlib

from pyspark.sql import functions as F

import corpus_pipeline
from fleetlens.llm.frames import materialize, read_table
from tests.helpers import data_dir


def test_stages_keep_clean_documents(spark):
    folder = data_dir("sf0.001")
    docs = read_table(spark, folder, "documents")
    columns, before = docs.columns, {r.doc_id: r.text for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        rows = docs.collect()
        assert len({r.doc_id for r in rows}) == len(rows) > 0.6 * len(before)
        assert all(r.n_chars == len(r.text) for r in rows)
    kept = {r.doc_id: r.text for r in rows}
    assert sum(before[i] == t for i, t in kept.items()) > 0.5 * len(kept)
    last = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {r.doc_id: r.text_sha256 for r in last} == {
        i: hashlib.sha256(t.encode()).hexdigest() for i, t in kept.items()}


def test_odd_tables(spark):
    assert corpus_pipeline.run(spark, data_dir("odd")).count() > 0


def test_toxic_rows_without_id_are_dropped(spark):
    folder = data_dir("sf0.001")
    docs = read_table(spark, folder, "documents")
    unnamed = docs.withColumn("doc_id", F.lit(None).cast("long"))
    kept = corpus_pipeline.drop_toxic(spark, docs.unionByName(unnamed), folder).collect()
    named = sorted(r.text for r in kept if r.doc_id is not None)
    assert sorted(r.text for r in kept if r.doc_id is None) == named
    assert 0 < len(named) < docs.count()


def test_one_row_of_each_group_of_copies_stays(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(4, a), (4, a), (None, a), (9, a), (None, b), (None, b), (5, c), (5, b[:100])]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert {(r.doc_id, r.text) for r in kept} == {(4, a), (None, b), (5, c), (5, b[:100])}
    assert len(kept) == 4
