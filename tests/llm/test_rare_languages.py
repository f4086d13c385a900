"""A language with few labelled documents among many of another."""

from __future__ import annotations

from dagledger.llm.language import identify_languages


def test_a_rare_language_is_learned(spark):
    rows = [(k, f"the cat and the dog {'run ' * (k % 5)}", "en") for k in range(12_000)]
    rows += [(20_000 + k, "der Hund und die Katze schlafen", "de") for k in range(2)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs = spark.createDataFrame([(1, "die Katze und der Hund"), (2, "the dog and the cat")], "doc_id long, text string")
    for few in (known, known.where("doc_id <> 20000"), known.where("doc_id <> 20001")):
        assert {r.doc_id: r.lang_pred for r in identify_languages(docs, few).collect()} == {1: "de", 2: "en"}
