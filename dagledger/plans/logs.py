"""Jobs over task logs: parsing, error signatures, secret masking and the log-tree ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dagledger.operators import logs as ops
from dagledger.sources.logs import log_scan
from dagledger.sources.sinks import overwrite_partitions
from dagledger.sources.tables import load, spread


def _logs(spark: SparkSession, root: str) -> DataFrame:
    return spread(load(spark, root, "task_logs", ["log_id", "path", "text"]))


def task_log_parse(spark: SparkSession, root: str) -> DataFrame:
    return ops.parse_logs(_logs(spark, root))


def log_error_signatures(spark: SparkSession, root: str) -> DataFrame:
    return ops.error_signatures(_logs(spark, root))


def log_secret_scan(spark: SparkSession, root: str) -> DataFrame:
    return ops.mask_log_secrets(_logs(spark, root))


def log_volume_by_task(spark: SparkSession, root: str) -> DataFrame:
    return ops.log_volume(_logs(spark, root))


def scan_log_tree(spark: SparkSession, tree_root: str) -> DataFrame:
    """Files of a task-log tree with their path fields and sizes (contents are not read)."""
    return log_scan(spark, tree_root)


def ingest_log_tree(spark: SparkSession, tree_root: str, out_path: str) -> DataFrame:
    """The whole log job: scan the tree, parse records, attach path fields, store by pipeline.

    The table under ``out_path`` is partitioned by dag_id; a run replaces the
    partitions of the pipelines it read and leaves others alone. The stored
    table is returned.
    """
    files = log_scan(spark, tree_root, with_text=True).withColumn("log_id", F.col("path"))
    keep = ["dag_id", "run_id", "task_id", "map_index", "attempt"]
    recs = ops.explode_records(files, keep).select(*keep, "record_no", "ts", "level", "message")
    overwrite_partitions(recs, out_path, ["dag_id"])
    # Read back with the written schema so partition values stay text.
    schema = recs.select(*[c for c in recs.columns if c != "dag_id"], "dag_id").schema
    stored = spark.read.schema(schema).parquet(out_path)
    return stored.select(
        "dag_id", "run_id", "task_id", F.col("map_index").cast("int"), F.col("attempt").cast("int"),
        F.col("record_no").cast("int"), "ts", "level", "message",
    )
