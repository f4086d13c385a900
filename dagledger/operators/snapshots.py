"""Snapshots that are stored with digests, so that comparing two of them reads little of what is the same.

    <path>/rows/range=<r>/    the rows whose key hashes into range r
    <path>/digests/           a digest of the rows of each range
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dagledger.operators.sync import snapshot_diff


def store_snapshot(rows: DataFrame, path: str, keys: list[str], compare: list[str], ranges: int = 256) -> None:
    """Store the rows at a new path. Snapshots to be compared need the same keys, columns and number of ranges."""
    spark = rows.sparkSession
    key_range = F.pmod(F.xxhash64(*keys), F.lit(ranges)).cast("int")
    placed = rows.select(*keys, *compare, key_range.alias("range"))
    placed.hint("rebalance", "range").write.partitionBy("range").parquet(f"{path}/rows")
    stored = spark.read.schema(placed.schema).parquet(f"{path}/rows")
    # A hash passes over nulls, so where they stand is hashed as well.
    columns = [*keys, *compare, *(F.col(c).isNull() for c in compare)]
    total = F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))
    digest = F.struct(F.count("*").alias("n"), total.alias("total"), F.bit_xor(F.xxhash64(F.lit("second"), *columns)).alias("mixed"))
    stored.groupBy("range").agg(digest.alias("digest")).coalesce(1).write.parquet(f"{path}/digests")


def changed_ranges(spark: SparkSession, old: str, new: str) -> list[int]:
    """The ranges whose digests differ or that only one snapshot has, at most as many as there are ranges."""
    schema = "range int, digest struct<n: bigint, total: decimal(38,0), mixed: bigint>"
    before, after = (spark.read.schema(schema).parquet(f"{path}/digests") for path in (old, new))
    both = before.alias("o").join(after.alias("n"), "range", "full_outer")
    return sorted(r.range for r in both.where(~F.col("o.digest").eqNullSafe(F.col("n.digest"))).select("range").collect())


def stored_diff(old: str, new: str, rows: DataFrame, keys: list[str], compare: list[str]) -> DataFrame:
    """The labels of :func:`~dagledger.operators.sync.snapshot_diff` for two stored snapshots.

    Only ranges with different digests are joined. In the others every row is the same, which the new
    snapshot alone can tell; of the old one they aren't read. ``rows`` gives the columns' types.
    """
    spark = rows.sparkSession
    schema = rows.select(*keys, *compare, F.lit(0).alias("range")).schema
    before, after = (spark.read.schema(schema).parquet(f"{path}/rows") for path in (old, new))
    differs = F.col("range").isin(changed_ranges(spark, old, new))
    joined = snapshot_diff(before.where(differs), after.where(differs), keys, compare)
    both = [F.col(c).alias(f"{side}_{c}") for side in ("old", "new") for c in compare]
    return joined.unionByName(after.where(~differs).select(*keys, *both, F.lit("same").alias("change")))
