"""Loading the run-history tables.

Each table is one Parquet dataset named ``<root>/<name>.parquet``. Loading pins
the session to UTC so that every date and hour derived later is a UTC one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dagledger.session import ensure_utc

PART_BYTES = 8 << 20
MOST_PARTS = 200


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one table; ``columns`` narrows the scan to what a job needs."""
    ensure_utc(spark)
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def spread(df: DataFrame) -> DataFrame:
    """Give heavy per-row work (parsing text, JSON or archives) every core of the cluster.

    A table stored as a few large files or row groups scans as only a few
    partitions; expensive row-by-row expressions would then run in a few
    tasks. When the scan has fewer partitions than the cluster's default
    parallelism, the rows are spread round-robin first. Large tables already
    scan as many partitions and are left alone (no extra shuffle).
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def parted(df: DataFrame, *keys: str) -> DataFrame:
    """Bring rows with equal keys together in parts that stay small when the table grows.

    Spark gives a shuffle one part for each core until parts reach 64 MB, and packed rows take
    many times that in a sort. A stored table of more than ``PART_BYTES`` for each core gets a
    part for each ``PART_BYTES`` instead. Above ``MOST_PARTS`` tasks would have to sort their
    rows before the shuffle as well. Smaller tables, and those of unknown size, are left to Spark.
    """
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    parts = min(-(-size // PART_BYTES), MOST_PARTS)
    known = size < 1 << 50
    return df.repartition(parts, *keys) if known and parts > df.sparkSession.sparkContext.defaultParallelism else df
