"""Named corpus jobs: each takes the session and a folder of tables and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dagledger.llm.decontamination import benchmark_overlaps
from dagledger.llm.language import identify_languages
from dagledger.llm.line_dedup import drop_shared_lines
from dagledger.llm.mixing import mix_sources
from dagledger.llm.near_duplicates import near_duplicate_groups
from dagledger.llm.quality_ranking import score_quality
from dagledger.llm.quality_rules import apply_quality_rules
from dagledger.llm.repeated_passages import remove_repeated_passages
from dagledger.llm.secret_scan import find_secrets
from dagledger.llm.surrogates import replace_personal_data
from dagledger.llm.token_counts import count_tokens
from dagledger.sources.tables import load

BASE_KINDS = ("assign", "access", "hex")


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold for held-out checks, from a checksum of its id."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(folds))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources at weights 5, 2, 1 takes from each document."""
    return mix_sources(load(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that repeat passages of the benchmark, with the place and number of equal words."""
    return benchmark_overlaps(load(spark, root, "documents"), load(spark, root, "benchmark"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a fifth of the documents is held out from learning."""
    docs = load(spark, root, "documents")
    held_out = fold("doc_id", 5) == 0
    found = identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Documents kept by fixed and learned rules on how their text is made."""
    judged = apply_quality_rules(load(spark, root, "documents"), load(spark, root, "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles; the smallest id of each is kept."""
    groups = near_duplicate_groups(load(spark, root, "documents"), shingle_words=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document; a quarter of the labels is held out from learning."""
    held_out = fold("doc_id", 4) == 2
    scored = score_quality(load(spark, root, "documents"), load(spark, root, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses because others share them, and a digest of what stays."""
    cleaned = drop_shared_lines(load(spark, root, "documents", ["doc_id", "text"]))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a context of 1,024 tokens.

    The tokenizer file lies in the folder that ``TOKENIZER_DIR`` names.
    """
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(load(spark, root, "documents"), file)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Every document with surrogates in place of personal data.

    The key comes from ``SURROGATE_KEY``; without it, surrogates are drawn from a
    fixed key, which keeps runs comparable but lets anyone who knows it test guesses.
    """
    key = os.environ.get("SURROGATE_KEY", "surrogates")
    return replace_personal_data(load(spark, root, "documents", ["doc_id", "text"]), key)


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, a digest of their places, and all places."""
    found = find_secrets(load(spark, root, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = (F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS)
    base = of(*BASE_KINDS)
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes each document loses to passages of 400 bytes that occur elsewhere, and a digest of what stays."""
    cleaned = remove_repeated_passages(load(spark, root, "documents", ["doc_id", "text"]), window=400)
    return cleaned.select("doc_id", "n_bytes", "n_removed", F.col("n_runs").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
