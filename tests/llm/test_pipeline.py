"""The corpus pipeline on made-up documents with odd rows."""

from pathlib import Path

import pytest

import corpus_pipeline


@pytest.fixture
def folder(documents, tmp_path):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    documents.selectExpr("doc_id", "1 AS quality", "CAST(doc_id % 9 = 0 AS INT) AS toxic").where("doc_id < 50").write.parquet(
        str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_each_stage_keeps_the_columns_of_documents(spark, documents, folder):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents, folder).dtypes == documents.dtypes, name
        assert stage(spark, documents.where("false"), folder).collect() == []


def test_boilerplate_and_order_keep_all_rows(spark, documents, folder, corpus):
    assert corpus_pipeline.drop_boilerplate(spark, documents, folder).count() == len(corpus)
    assert sorted(map(str, corpus_pipeline.interleave_sources(spark, documents, folder).collect())) == sorted(
        map(str, documents.collect()))


def test_one_of_each_group_stays(spark, documents, folder):
    kept = corpus_pipeline.drop_near_copies(spark, documents, folder)
    again = corpus_pipeline.drop_near_copies(spark, kept, folder)
    assert again.count() == kept.count() < documents.count()


def test_sequences_keep_the_target_proportions(spark):
    """One text in ten is from the small source, whose target is one in four until it ends."""
    rows = [(i, f"{i} " + "some words of text " * 60, "small" if i % 10 == 0 else "big") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    packed = corpus_pipeline.pack(spark, docs, "").collect()
    assert sorted(r.doc_id for r in packed) == list(range(6000))
    early = [r.doc_id % 10 == 0 for r in packed if r.sequence_id < 100]
    assert len(early) > 1000 and 0.22 < sum(early) / len(early) < 0.28


def test_run_packs_what_the_stages_leave(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert packed.columns[:2] == ["doc_id", "piece"] and packed.count() > 50
    assert Path(folder).exists()
