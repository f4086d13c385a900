"""Relational databases over JDBC: parallel reads split on a key and parallel appends.

A read is split into ``partitions`` ranges of a numeric column between its
least and greatest values, so every executor reads one range; rows whose key
is NULL land in the first range, and range edges are half-open, so no row is
read twice. A write appends (or replaces) in parallel, one connection per
partition, with declared column types for a table it creates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict[str, str]) -> tuple[int, int]:
    """Least and greatest value of ``key``, computed by the database."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return int(row[0]), int(row[1])


def jdbc_read(
    spark: SparkSession, url: str, table: str, key: str, partitions: int, properties: dict[str, str],
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of ``key``."""
    lo, hi = key_bounds(spark, url, table, key, properties)
    props = {**properties, "fetchsize": str(fetch_size)}
    return spark.read.jdbc(
        url, table, column=key, lowerBound=lo, upperBound=hi + 1, numPartitions=partitions, properties=props
    )


def jdbc_write(
    df: DataFrame, url: str, table: str, mode: str, properties: dict[str, str],
    column_types: str | None = None, batch_size: int = 10_000, max_connections: int = 16,
) -> None:
    """Append to (``mode='append'``) or replace (``'overwrite'``) ``table`` in parallel.

    ``column_types`` (such as ``"dag_id VARCHAR(250), conf VARCHAR(4000)"``)
    declares the types of a table the write creates. At most
    ``max_connections`` partitions write at once. Appends are not idempotent:
    a retried append writes its rows again.
    """
    props = {**properties, "batchsize": str(batch_size)}
    if column_types:
        props["createTableColumnTypes"] = column_types
    out = df.coalesce(max_connections) if df.rdd.getNumPartitions() > max_connections else df
    out.write.jdbc(url, table, mode=mode, properties=props)
