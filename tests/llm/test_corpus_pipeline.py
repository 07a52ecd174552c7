"""Stages of the corpus pipeline over small built documents."""

import os

import pytest

import corpus_pipeline as pipeline

WORDS = [f"word{i}" for i in range(40)]
LONG = " ".join(WORDS)

#: Rows with nulls, an empty text, repeats and columns named like the measures of the stages.
ROWS = [
    (1, "Shared heading line\n" + LONG, "en", "a", 5, "x"), (2, "shared HEADING line \nown text of two", "en", None, None, "x"),
    (3, LONG + " end", "en", "a", 1, None), (4, "before " + " ".join(WORDS[5:25]) + " after", "en", "a", 1, "x"),
    (5, None, "en", "a", None, "x"), (6, "", None, "b", 0, "x"), (7, "12 + 3!", "en", "b", 7, "x"), (None, "no id here", "en", "b", 10, "x"),
    (8, "ten times ten", None, "b", 13, "x"), (8, "ten times ten", None, "b", 13, "x"),
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, Score string"


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def texts(df):
    return {(r.doc_id, r.text) for r in df.collect()}


def test_documents_without_any_label_are_kept(spark):
    rows = [(1, "some words", None), (2, "één", None), (3, "12 + 3!", None), (4, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(tuple(r) for r in pipeline.keep_known_languages(spark, table, "").collect()) == rows[:2]


def test_language_stage_drops_what_has_no_letters(spark, table):
    kept = pipeline.keep_known_languages(spark, table, "")
    assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} == {1, 2, 3, 4, 8, None}
    assert kept.where("lang IS NULL").count() == 0 and kept.count() == 7


def test_line_stage_keeps_a_line_in_its_first_document(spark, table):
    kept = pipeline.drop_seen_lines(spark, table, "")
    assert kept.columns == table.columns and {(1, ROWS[0][1]), (2, "own text of two"), (5, None), (None, "no id here")} <= texts(kept)
    assert kept.where("doc_id = 2").first().n_chars == len("own text of two")


def test_near_duplicate_stage_keeps_one_document_of_a_group(spark, table):
    kept = pipeline.keep_one_of_near_duplicates(spark, table, "")
    assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} == {1, 2, 4, 5, 6, 7, 8, None}


def test_passage_stage_cuts_what_an_earlier_document_has(spark, table):
    kept = dict(texts(pipeline.cut_seen_passages(spark, table, "")))
    assert kept[4] == "before after" and kept[1] == ROWS[0][1] and kept[3] == "end" and kept[5] is None


def test_packing_stage_and_empty_tables(spark, table):
    assert pipeline.pack(spark, table, "").count() >= len(ROWS)
    for name, stage in pipeline.STAGES:
        assert stage(spark, table.where("false"), "").count() == 0, name


def test_whole_pipeline_packs_what_all_stages_keep(spark, table, tmp_path):
    table.write.parquet(os.path.join(tmp_path, "documents.parquet"))
    assert {r.doc_id for r in pipeline.run(spark, str(tmp_path)).collect()} == {1, 2, 4, 8, None}
