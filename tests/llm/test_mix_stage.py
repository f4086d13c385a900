"""The mix of sources keeps documents without an id."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F

from dagledger.llm.mixing import mix_sources


def test_documents_without_an_id_enter_the_mix(spark):
    rows = [(None if source != "a" else k, f"word{k} " * (k % 7 + 1), source) for source in ("a", "b", None) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix(spark, docs, "").withColumn("words", F.size(F.split(F.trim("text"), " ")) * F.col("copies"))
    got = {r.source: r.words for r in mixed.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    targets = sorted(r.target for r in mix_sources(docs).select("target", "source_size").distinct().collect())
    assert set(got) == {"a", "b", None} and mixed.columns == [*docs.columns, "copies", "words"]
    assert abs(sum(got.values()) - 1.5 * sum(k % 7 + 1 for k in range(40)) * 3) <= 3, targets
