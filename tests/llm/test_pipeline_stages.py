"""The corpus pipeline's stages on small invented documents."""

from __future__ import annotations

import pytest

import corpus_pipeline

PASSAGE = "the answer to the question about the seven grey harbour seals is plainly forty two boats"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A data folder with a benchmark item, and labels of no document."""
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_takes_odd_rows_and_an_empty_table(spark, documents, odd_texts, folder):
    docs = documents([*enumerate(odd_texts), (4, "word"), (None, "null id"), (50, "a", None, None)])
    for name, stage in corpus_pipeline.STAGES:
        columns = stage(spark, docs, folder).columns
        assert stage(spark, docs, folder).count() > 0, name
        assert stage(spark, documents([]), folder).count() == 0, name
        assert name == corpus_pipeline.STAGES[-1][0] or columns == docs.columns


def test_repeats_and_passages_go(spark, documents, folder):
    docs = documents([(1, "one line of text here\nanother thing entirely"), (2, "something new\none line of text here"),
                      (3, f"before it {PASSAGE} and after")])
    lines = corpus_pipeline.drop_repeated_lines(spark, docs, folder)
    assert {row.doc_id: row.text for row in lines.collect()}[2] == "something new"
    clean = corpus_pipeline.drop_contaminated(spark, docs, folder)
    assert {row.doc_id for row in clean.collect()} == {1, 2}
    twice = documents([(7, PASSAGE), (5, PASSAGE), (6, "quite another text than that")])
    assert {row.doc_id for row in corpus_pipeline.keep_one_of_each_group(spark, twice, folder).collect()} == {5, 6}
