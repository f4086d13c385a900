"""Reading a tree of task log files.

Log files are laid out as ``dag_id=A/run_id=B/task_id=C/[map_index=N/]attempt=K.log``.
The optional map_index level means the tree is not a uniform partition layout,
so it is read with recursive file lookup and the fields are taken from each
file's path instead of from partition discovery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dagledger.functions.logrecords import path_fields
from dagledger.session import ensure_utc
from dagledger.sources.files import list_files, read_files


def log_scan(spark: SparkSession, root: str, with_text: bool = False) -> DataFrame:
    """One row per file below ``root``: relative path, path fields, size (and text when asked).

    Contents are read only for ``with_text``.
    """
    ensure_utc(spark)
    if with_text:
        text = F.make_valid_utf8(F.col("content").cast("string")).alias("text")
        listed = read_files(spark, root).select("path", F.col("size").alias("n_bytes"), text)
    else:
        listed = list_files(spark, root).select("path", F.col("size").alias("n_bytes"))
    scanned = listed.withColumn("_f", path_fields(F.col("path")))
    return scanned.select(
        "path", "_f.dag_id", "_f.run_id", "_f.task_id", "_f.map_index", "_f.attempt", "n_bytes",
        *(["text"] if with_text else []),
    )
