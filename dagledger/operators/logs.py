"""Task logs: typed records, error signatures and secret masking.

Files are parsed inside their row (see :mod:`dagledger.functions.logrecords`);
only the derived records travel through a shuffle. Repeated export rows of a
log_id are identical copies, so their records are identical and are removed
by record key after filtering, when the data is smallest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dagledger.functions import logrecords as LR

RECORD_FIELDS = ["record_no", "ts", "file", "line", "level", "message"]


def explode_records(logs: DataFrame, keep: list[str]) -> DataFrame:
    """One row per record of each file, next to the ``keep`` columns of its row."""
    return logs.select(*keep, F.explode(LR.records(F.col("text"))).alias("_r")).select(
        *keep, *[F.col(f"_r.{f}").alias(f) for f in RECORD_FIELDS]
    )


def parse_logs(logs: DataFrame) -> DataFrame:
    """Typed records of every distinct log_id: log_id, record_no, ts, file, line, level, message."""
    return explode_records(logs, ["log_id"]).dropDuplicates(["log_id", "record_no"]).select(
        "log_id", F.col("record_no").cast("int"), "ts", "file", F.col("line").cast("int"), "level", "message"
    )


def error_signatures(logs: DataFrame) -> DataFrame:
    """ERROR records grouped by normalised exception signature: records, files and pipelines."""
    recs = explode_records(
        logs.withColumn("dag_id", LR.path_fields(F.col("path"))["dag_id"]), ["log_id", "dag_id"]
    )
    errors = recs.where(F.col("level") == "ERROR").dropDuplicates(["log_id", "record_no"])
    return errors.withColumn("signature", LR.error_signature(F.col("message"))).groupBy("signature").agg(
        F.count("*").alias("n_records"),
        F.count_distinct("log_id").alias("n_files"),
        F.count_distinct("dag_id").alias("n_dags"),
    )


def mask_log_secrets(logs: DataFrame) -> DataFrame:
    """Per distinct log_id: the text with passwords and tokens replaced by '***', and how many."""
    masked = logs.select("log_id", LR.mask_secrets(F.col("text")).alias("_m"))
    return masked.select("log_id", "_m.masked_text", "_m.n_masked").dropDuplicates(["log_id"])


def first_errors(logs: DataFrame) -> DataFrame:
    """Per file with an ERROR record: path fields, the first error's time and first message line."""
    recs = explode_records(logs, ["log_id", "path"]).where(F.col("level") == "ERROR")
    first = recs.groupBy("log_id", "path").agg(
        F.min_by(F.struct("ts", "message"), F.col("record_no")).alias("_e")
    )
    fields = LR.path_fields(F.col("path"))
    return first.select(
        "log_id",
        fields["dag_id"].alias("dag_id"),
        fields["run_id"].alias("run_id"),
        fields["task_id"].alias("task_id"),
        F.col("_e.ts").alias("first_error_ts"),
        F.substring_index(F.col("_e.message"), "\n", 1).alias("first_error_line"),
    )


def log_volume(logs: DataFrame) -> DataFrame:
    """Per pipeline, task and level: records, files and message characters, to find noisy tasks."""
    fields = LR.path_fields(F.col("path"))
    recs = explode_records(
        logs.select("log_id", "text", fields["dag_id"].alias("dag_id"), fields["task_id"].alias("task_id")),
        ["log_id", "dag_id", "task_id"],
    ).dropDuplicates(["log_id", "record_no"])
    return recs.groupBy("dag_id", "task_id", "level").agg(
        F.count("*").alias("n_records"),
        F.count_distinct("log_id").alias("n_files"),
        F.sum(F.length("message")).cast("bigint").alias("message_chars"),
    )
