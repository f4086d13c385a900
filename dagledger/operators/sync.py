"""Keeping a stored copy in step with its source.

``snapshot_diff`` labels each key insert, update, delete or same with one full
outer join. ``mirror_sync`` applies a diff to a partitioned Parquet table: only
partitions holding a change are rewritten (dynamic partition overwrite), and
partitions left without rows are removed, because an overwrite never touches a
partition it writes no rows for. Running it again finds nothing to change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dagledger.sources.sinks import overwrite_partitions, path_exists


def snapshot_diff(old: DataFrame, new: DataFrame, keys: list[str], compare: list[str]) -> DataFrame:
    """One row per key on either side with ``change``: insert, delete, update or same.

    Any difference in a compared column (NULLs equal to NULLs) is an update,
    an older value included.
    """
    o = old.select(*keys, *[F.col(c).alias(f"old_{c}") for c in compare], F.lit(True).alias("_in_old"))
    n = new.select(*keys, *[F.col(c).alias(f"new_{c}") for c in compare], F.lit(True).alias("_in_new"))
    joined = o.join(n, keys, "full_outer")
    same = F.lit(True)
    for c in compare:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    change = (
        F.when(F.col("_in_old").isNull(), "insert")
        .when(F.col("_in_new").isNull(), "delete")
        .when(same, "same")
        .otherwise("update")
    )
    return joined.withColumn("change", change).drop("_in_old", "_in_new")


def overlay_upsert(base: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Keyed union: incoming rows replace base rows with the same key; other base rows stay.

    Unlike :func:`mirror_sync` nothing is ever deleted.
    """
    kept = base.join(incoming.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(incoming.select(*base.columns))


def partition_folder(spark: SparkSession, path: str, partition_col: str, value: str) -> str:
    """The folder that holds one partition value of a table (values are path-escaped as Spark does)."""
    utils = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return f"{path.rstrip('/')}/{partition_col}={utils.escapePathName(value)}"


def mirror_sync(
    source: DataFrame, path: str, keys: list[str], compare: list[str], partition_col: str
) -> dict[str, list[str]]:
    """Make the Parquet table at ``path`` hold the rows of ``source``, rewriting only changed partitions.

    Partitions with an inserted, updated or deleted key are rewritten with a
    dynamic partition overwrite; partitions without changes are not touched.
    Partitions whose source rows are all gone cannot be emptied by an
    overwrite: their folders are returned under ``"emptied"`` for the table's
    owner to remove (this function deletes nothing). Returns the rewritten
    partition values and the emptied partition folders; both are empty when
    the table already equals the source.
    """
    spark = source.sparkSession
    columns = source.columns
    stored = spark.read.schema(source.schema).parquet(path).select(*columns) if path_exists(spark, path) else source.limit(0)
    diff = snapshot_diff(stored, source, keys, [*compare, partition_col])
    part = F.coalesce(F.col(f"new_{partition_col}"), F.col(f"old_{partition_col}"))
    touched = diff.where(F.col("change") != "same").select(part.alias("p")).distinct()
    live = source.select(F.col(partition_col).alias("p")).distinct()
    # Changed and emptied partition values are few (one per folder of the
    # table); they come to the driver so that the write reads only the source.
    changed = sorted(r.p for r in touched.join(live, "p", "left_semi").collect())
    emptied = sorted(r.p for r in touched.join(live, "p", "left_anti").collect())
    if changed:
        rows = source.where(F.col(partition_col).isin(changed))
        overwrite_partitions(rows.select(*columns), path, [partition_col])
    return {
        "rewritten": changed,
        "emptied": [partition_folder(spark, path, partition_col, v) for v in emptied],
    }
