"""Odd rows: numbers that are no letters, repeated rows, clashing columns, labels. All texts are made up for the tests."""

from __future__ import annotations

import pytest

from dagledger.llm.language import identify_languages

SCHEMA = "doc_id long, text string, lang string"


def test_fractions_and_roman_numerals_are_no_letters(spark):
    known = spark.createDataFrame([(k, f"the text number {k} is here", "en") for k in range(20)], SCHEMA)
    texts = ["½", "² Ⅷ ① 12", "", None, "½ a", "漢"]
    got = {r.doc_id: r.lang_pred for r in identify_languages(spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], SCHEMA), known).collect()}
    assert [got[k] for k in range(6)] == ["und", "und", "und", "und", "en", "en"]


def test_a_language_whose_rows_repeat_one_id_is_learned(spark):
    rows = [(7, "der hund und die katze sind nicht hier gewesen", "de")] * 3000 + [(k, f"the dog and the cat were there {k}", "en") for k in range(100, 400)]
    known = spark.createDataFrame(rows, SCHEMA)
    got = identify_languages(spark.createDataFrame([(1, "die katze und der hund", None)], SCHEMA), known, training_rows=100).first()
    assert got.lang_pred == "de"


def test_pipeline_stages_keep_columns_of_any_name(spark, data_dir):
    pipeline = pytest.importorskip("corpus_pipeline")
    root = f"{data_dir}/sf0.001"
    line = "this line is long enough and stands in many documents"
    rows = [(k, f"{k} own words of a document\n{line}", "en", "s", 5, 6, 7, 8, 9) for k in range(8)] + [(None, None, None, None, 5, 6, 7, 8, 9), (3, "", "en", "s", 5, 6, 7, 8, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_lines long, n_dropped long, copies long, mix_key long, size long")
    for _, stage in pipeline.STAGES[1:]:
        after = stage(spark, docs, root)
        assert set(after.columns) == set(docs.columns)
        values = {(r.n_lines, r.n_dropped, r.mix_key, r.size) for r in after.collect()}
        assert values == {(5, 6, 8, 9)}
