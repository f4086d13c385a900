"""Jobs over listings of a pipeline-file folder: diffs, archives and overlays.

The ``dag_files`` table holds two listings of the same folder: side 'remote'
(the source) and side 'local' (the copy), with each file's bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dagledger.operators import archives as Z
from dagledger.operators import deltas as D
from dagledger.operators.snapshots import store_snapshot, stored_diff
from dagledger.operators.sync import snapshot_diff
from dagledger.session import fresh_dir, staged
from dagledger.sources.tables import load


def _files(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "dag_files")


def dag_file_diff(spark: SparkSession, root: str) -> DataFrame:
    """Label every path insert, delete, update (etag, size or mtime differ) or same."""
    files = _files(spark, root).select("side", "path", "etag", "size", "mtime")
    old = files.where(F.col("side") == "local")
    new = files.where(F.col("side") == "remote")
    diff = snapshot_diff(old, new, ["path"], ["etag", "size", "mtime"])
    return diff.select("path", "change", "old_etag", "new_etag")


def dag_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """The labels of ``dag_file_diff``, from two stored snapshots of which only differing key ranges are joined."""
    compare = ["etag", "size", "mtime"]
    listing = _files(spark, root).select("side", "path", *compare)
    paths = {side: fresh_dir(spark, f"{side}-snapshot") for side in ("local", "remote")}
    for side, path in paths.items():
        store_snapshot(listing.where(F.col("side") == side), path, ["path"], compare)
    return stored_diff(paths["local"], paths["remote"], listing, ["path"], compare).select("path", "change", "old_etag", "new_etag")


def dag_file_deltas(spark: SparkSession, root: str) -> DataFrame:
    """For every new or changed file, how many bytes must be sent to the local copy and how many chunks it has already.

    ``sha256`` is that of the file as the copy puts it together. Pipeline files are small, so chunks have 256 bytes on average.
    """
    files = _files(spark, root).select("side", "path", "content")
    local, remote = (files.where(F.col("side") == side) for side in ("local", "remote"))
    changed = D.changed_files(local, remote)
    held = staged(D.file_chunks(local, average=256), "held-chunks")
    deltas = staged(D.file_deltas(D.file_chunks(changed, average=256), held), "deltas")
    sizes = deltas.groupBy("path").agg(
        F.sum("size").alias("size"), F.count("*").alias("n_chunks"), F.count_if(F.col("data").isNull()).alias("n_reused"),
        F.coalesce(F.sum(F.octet_length("data")), F.lit(0)).alias("bytes_to_send"),
    )
    rebuilt = D.rebuild(deltas, held).select("path", F.sha2("content", 256).alias("sha256"))
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("size", "n_chunks", "n_reused", "bytes_to_send")]
    of_empty = F.sha2(F.lit(b""), 256)
    return changed.select("path").join(sizes.join(rebuilt, "path"), "path", "left").select("path", *numbers, F.coalesce("sha256", of_empty).alias("sha256"))


def archive_rows(files: DataFrame, side: str) -> DataFrame:
    return files.where((F.col("side") == side) & F.col("path").endswith(".zip")).select("path", "content")


def plugin_archive_extract(spark: SparkSession, root: str) -> DataFrame:
    """Members of the remote archives, with corrupt archives and unsafe names flagged."""
    members = Z.archive_members(archive_rows(_files(spark, root), "remote"))
    return members.select("archive_path", "member", "status", "size", "sha256")


def shard_of(path):
    """The team folder: the second segment of a path."""
    return F.element_at(F.split(path, "/"), 2)


def pack_and_verify(files: DataFrame, out_dir: str) -> DataFrame:
    """Pack files into one archive per shard under ``out_dir``, then unpack the archives again.

    ``files`` has columns shard, path and content. Returns one row per member
    read back from the written archives: shard, member, position, size, sha256.
    """
    spark = files.sparkSession
    Z.pack_archives(files, out_dir).collect()
    written = spark.read.format("binaryFile").load(out_dir)
    members = Z.archive_members(written)
    shard = F.regexp_extract(F.col("archive_path"), r"/shard-([^/]*)\.zip$", 1)
    return members.select(shard.alias("shard"), "member", "position", "size", "sha256")


def plugin_archive_pack(spark: SparkSession, root: str) -> DataFrame:
    """Pack the remote non-archive files into one ZIP per team folder and verify by unpacking."""
    files = _files(spark, root).where((F.col("side") == "remote") & ~F.col("path").endswith(".zip"))
    shards = files.select(shard_of(F.col("path")).alias("shard"), "path", "content")
    return pack_and_verify(shards, fresh_dir(spark, "plugin_archives"))


def plugin_archive_overlay(spark: SparkSession, root: str) -> DataFrame:
    """Members of new (remote) plugin archives laid over the existing (local) ones."""
    files = _files(spark, root)
    base = Z.archive_members(archive_rows(files, "local"))
    incoming = Z.archive_members(archive_rows(files, "remote"))
    return Z.overlay_members(base, incoming)
