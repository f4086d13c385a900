"""Keyed current-state tables fed by batches of versioned rows.

A table lies in hash buckets of its keys. Applying a batch only adds its rows, as small
files in the buckets they belong to; nothing stored is read or rewritten. The
current state has, for every key, the row greatest in the version order (for task
attempts: recorded_at, then ti_event_id). Because the greatest version wins, late rows
never replace newer ones, and repeating a batch changes nothing. Compaction
merges the buckets that have gathered many batches, and only those.

    <root>/changes/batch=<n>/bucket=<b>/    the rows of batch n
    <root>/merged/batch=<n>/bucket=<b>/     the state of bucket b after batch n

Folders are written once and never changed. ``superseded`` names those that
the table's owner may remove.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dagledger.operators.attempts import latest_versions

_FOLDER = re.compile(r"/(changes|merged)/batch=(\d+)/bucket=(\d+)$")


@dataclass(frozen=True)
class StateTable:
    """A current-state table under ``root``, keyed by ``keys``, versioned by ``order``.

    ``buckets`` must stay the same for the life of the table.
    """

    root: str
    keys: list[str]
    order: list[str]
    buckets: int = 16

    def apply(self, rows: DataFrame, batch: Column | None = None) -> None:
        """Add rows as new batches.

        All rows form one batch, or one for each value of ``batch``, in the order of these
        values, which must be few. Batches are numbered on from the newest one stored, so a writer that
        starts anew, or repeats a batch after a failure, never hides or overwrites rows.
        """
        spark = rows.sparkSession
        newest = max((n for _, n, _ in self._folders(spark)), default=0)
        rows = rows.withColumn("bucket", F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int"))
        if batch is None:
            numbered = rows.withColumn("batch", F.lit(newest + 1))
        else:
            values = sorted(r.value for r in rows.select(batch.alias("value")).where("value is not null").distinct().collect())
            number = F.lit(newest + 1)
            if values:
                number = F.coalesce(F.create_map(*(F.lit(x) for k, value in enumerate(values) for x in (value, newest + 1 + k)))[batch], number)
            numbered = rows.withColumn("batch", number)
        numbered.hint("rebalance", "batch", "bucket").write.mode("append").partitionBy("batch", "bucket").parquet(f"{self._base}/changes")

    def current(self, spark: SparkSession) -> DataFrame | None:
        """The greatest version of every key, or None while the table is empty."""
        parts = self._parts(spark)
        settled = [merged for merged, changes in parts.values() if merged and not changes]
        open_ones = [path for merged, changes in parts.values() if changes for path in [*([merged] if merged else []), *changes]]
        tables = []
        if settled:
            tables.append(spark.read.parquet(*settled))
        if open_ones:
            tables.append(latest_versions(spark.read.parquet(*open_ones), self.keys, self.order))
        return reduce(DataFrame.unionByName, tables) if tables else None

    def compact(self, spark: SparkSession, most_batches: int = 8) -> list[int]:
        """Merge the buckets with more than ``most_batches`` unmerged batches; returns their numbers."""
        parts = {b: p for b, p in self._parts(spark).items() if len(p[1]) > most_batches}
        if parts:
            paths = [path for merged, changes in parts.values() for path in [*([merged] if merged else []), *changes]]
            number = max(n for _, n, _ in self._folders(spark)) + 1
            state = latest_versions(spark.read.parquet(*paths), self.keys, self.order)
            state = state.withColumn("bucket", F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int"))
            state.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{self._base}/merged/batch={number}")
        return sorted(parts)

    def superseded(self, spark: SparkSession) -> list[str]:
        """Folders that the current state no longer needs."""
        needed = {path for merged, changes in self._parts(spark).values() for path in [merged, *changes]}
        return sorted({path for path in self._folders(spark).values()} - needed)

    @property
    def _base(self) -> str:
        return self.root.rstrip("/")

    def _folders(self, spark: SparkSession) -> dict[tuple[str, int, int], str]:
        """Stored buckets by kind, batch and number. Merged ones count once their write is complete."""
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        fs = path(self._base).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        found = {}
        for kind in ("changes", "merged"):
            for status in fs.globStatus(path(f"{self._base}/{kind}/batch=*/bucket=*")) or []:
                folder = status.getPath()
                batch, bucket = (int(n) for n in _FOLDER.search(folder.toString()).groups()[1:])
                found[kind, batch, bucket] = folder.toString()
        complete = {n for kind, n, _ in found if kind == "merged" and fs.exists(path(f"{self._base}/merged/batch={n}/_SUCCESS"))}
        return {k: p for k, p in found.items() if k[0] == "changes" or k[1] in complete}

    def _parts(self, spark: SparkSession) -> dict[int, tuple[str | None, list[str]]]:
        """For each bucket its newest merged state and the batches after it."""
        folders = self._folders(spark)
        parts = {}
        for bucket in sorted({b for _, _, b in folders}):
            merged = max((n for kind, n, b in folders if kind == "merged" and b == bucket), default=0)
            changes = [folders[k] for k in sorted(folders) if k[0] == "changes" and k[2] == bucket and k[1] > merged]
            parts[bucket] = (folders.get(("merged", merged, bucket)), changes)
        return parts
