"""From raw documents to a training mix, in stages that are each written before the next one starts.

Every stage takes (spark, docs, root), where ``root`` is the folder of the tables that
came with the documents, and works on all that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dagledger.llm.decontamination import decontaminate
from dagledger.llm.joins import beside_texts
from dagledger.llm.line_dedup import drop_shared_lines
from dagledger.llm.mixing import mix_sources
from dagledger.llm.near_duplicates import drop_near_duplicates
from dagledger.llm.quality_ranking import score_quality
from dagledger.session import staged
from dagledger.sources.tables import load


def reject_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that the classifier ranks below its cut; documents without an id stay."""
    scores = score_quality(docs, load(spark, root, "labels"))
    rejected = scores.where("predicted = 0 and doc_id is not null").select("doc_id").distinct()
    return docs.join(beside_texts(staged(rejected, "rejected")), "doc_id", "left_anti").select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines that five or more documents share from all but one of them."""
    counts = {c: f"{c} of the documents" for c in ("n_lines", "n_dropped")}
    cleaned = drop_shared_lines(docs.withColumnsRenamed(counts)).drop(*counts)
    cleaned = cleaned.withColumnsRenamed({new: old for old, new in counts.items()}).select(docs.columns)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that repeat a passage of the benchmark."""
    return decontaminate(docs, load(spark, root, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give every document that the mix takes the number of ``copies`` it enters with.

    Documents without an id are told apart by their source and text. A column ``copies`` of the
    documents is replaced.
    """
    key = F.coalesce("doc_id", F.xxhash64("source", "text"))
    sizes = mix_sources(docs.select(key.alias("doc_id"), "source", "text"))
    chosen = sizes.where("copies > 0").groupBy(F.col("doc_id").alias("mix_key")).agg(F.max("copies").alias("copies"))
    chosen = beside_texts(staged(chosen, "mix"))
    docs = docs.drop("copies")
    taken = docs.join(chosen, F.coalesce(docs["doc_id"], F.xxhash64(docs["source"], docs["text"])) == chosen["mix_key"])
    return taken.select(*(docs[c] for c in docs.columns), chosen["copies"])


STAGES = [
    ("quality classifier", reject_low_quality),
    ("line dedup", drop_boilerplate),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root`` and return the training mix."""
    docs = load(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
