"""Interval backfills: recompute a range of days and replace only those days.

The output table is Parquet partitioned by a date column. A backfill writes
the recomputed rows of the range with a dynamic partition overwrite, so days
outside the range are never touched and a second run with the same range
rewrites identical rows. A day in the range that no longer has rows cannot
be emptied by an overwrite; its folder is returned for the table's owner to
remove (nothing is deleted here).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dagledger.operators.sync import partition_folder
from dagledger.session import staged
from dagledger.sources.sinks import overwrite_partitions, path_exists


def in_range(col: str, start: str, end: str):
    return (F.col(col) >= F.to_date(F.lit(start))) & (F.col(col) <= F.to_date(F.lit(end)))


def interval_backfill(result: DataFrame, path: str, date_col: str, start: str, end: str) -> dict[str, list[str]]:
    """Replace the days ``start``..``end`` (inclusive) of the table at ``path`` with ``result``'s rows.

    Returns the days written and the folders of in-range days left without rows.
    """
    spark = result.sparkSession
    fresh = result.where(in_range(date_col, start, end))
    # Days of one range: at most one small entry per day.
    before: set = set()
    if path_exists(spark, path):
        stored = spark.read.schema(result.schema).parquet(path).where(in_range(date_col, start, end))
        before = {r[0] for r in stored.select(date_col).distinct().collect()}
    written = {r[0] for r in fresh.select(date_col).distinct().collect()}
    if written:
        overwrite_partitions(fresh, path, [date_col])
    emptied = sorted(before - written)
    return {
        "written": [str(d) for d in sorted(written)],
        "emptied": [partition_folder(spark, path, date_col, str(d)) for d in emptied],
    }


GAP_TABLE = "n_docs bigint, total_order_value decimal(18,2), streamed_docs bigint, run_date date"


def repair_gaps(complete: DataFrame, path: str) -> DataFrame:
    """Replace the days of a streamed table that count fewer documents than ``complete`` or are missing.

    ``complete`` holds ``run_date``, ``n_docs`` and ``total_order_value`` of every closed day; the table at
    ``path``, partitioned by run_date, has ``streamed_docs`` as well, which a repair keeps (0 for a missing
    day). Returns the days it wrote. A second repair finds nothing to do and writes nothing.
    """
    stored = complete.sparkSession.read.schema(GAP_TABLE).parquet(path).select("run_date", F.col("n_docs").alias("stored_docs"), "streamed_docs")
    short = complete.join(stored, "run_date", "left").where("stored_docs is null or stored_docs < n_docs").select(
        "n_docs", "total_order_value", F.coalesce("streamed_docs", F.lit(0)).cast("bigint").alias("streamed_docs"), "run_date"
    )
    short = staged(short, "short-days")
    if not short.isEmpty():
        overwrite_partitions(short, path, ["run_date"])
    return short.select("run_date")
