"""File trees: listing and checksumming every file, hidden and empty ones included.

Spark's file sources skip names starting with '.' or '_' and the binary file
source also skips empty files, so a folder mirror cannot rely on them. This
scan lists the tree itself: the driver lists only the first level, executors
list the second and then all below it, so that a large folder is shared out, and files are hashed on
executors in fixed-size chunks, never held whole in memory. Paths are opened
through ``pyarrow.fs``, which speaks to local disks and to object stores alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

LISTING_SCHEMA = "path string, size bigint, mtime timestamp"
SCAN_SCHEMA = "path string, size bigint, mtime timestamp, sha256 string"
CHUNK = 1 << 20
READ = 32 << 20
LISTED = 10_000


def _filesystem(root: str):
    import pyarrow.fs as pafs

    return pafs.FileSystem.from_uri(root)


def _relative(base: str, full: str) -> str:
    return full[len(base.rstrip("/")) + 1:]


def _list_folders(root: str, recursive: bool) -> callable:
    """List what lies in each folder (a row without a size); files are passed on."""

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow.fs as pafs

        def frame(rows: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame(rows, columns=["path", "size", "mtime"]).astype({"size": "Int64"})

        fs, base = _filesystem(root)
        rows = []
        for pdf in batches:
            is_folder = pdf["size"].isna()
            yield pdf[~is_folder]
            for folder in pdf.loc[is_folder, "path"]:
                for info in fs.get_file_info(pafs.FileSelector(f"{base.rstrip('/')}/{folder}", recursive=recursive)):
                    if info.type == pafs.FileType.File:
                        rows.append((_relative(base, info.path), info.size, info.mtime))
                    elif info.type == pafs.FileType.Directory and not recursive:
                        rows.append((_relative(base, info.path), None, None))
                if len(rows) >= LISTED:
                    yield frame(rows)
                    rows = []
        if rows:
            yield frame(rows)

    return expand


def _read_files(root: str) -> callable:
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = _filesystem(root)
        for pdf in batches:
            # A batch of files is given on in groups of about READ bytes.
            for _, part in pdf.groupby(pdf["size"].cumsum() // READ):
                contents = []
                for rel in part["path"]:
                    with fs.open_input_stream(f"{base.rstrip('/')}/{rel}") as stream:
                        contents.append(stream.read())
                yield part.assign(content=contents)

    return read


def _hash_files(root: str) -> callable:
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = _filesystem(root)
        for pdf in batches:
            sums = []
            for rel in pdf["path"]:
                h = hashlib.sha256()
                with fs.open_input_stream(f"{base.rstrip('/')}/{rel}") as stream:
                    while True:
                        block = stream.read(CHUNK)
                        if not block:
                            break
                        h.update(block)
                sums.append(h.hexdigest())
            yield pdf.assign(sha256=sums)

    return digest


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` at any depth: relative path, size and modification time."""
    import pyarrow.fs as pafs

    fs, base = _filesystem(root)
    top = fs.get_file_info(pafs.FileSelector(base, recursive=False))
    files = [(_relative(base, i.path), i.size, i.mtime) for i in top if i.type == pafs.FileType.File]
    folders = [i.path for i in top if i.type == pafs.FileType.Directory]
    listed = spark.createDataFrame(pd.DataFrame(files, columns=["path", "size", "mtime"]), LISTING_SCHEMA)
    if folders:
        most = 4 * spark.sparkContext.defaultParallelism
        seeds = spark.createDataFrame([(_relative(base, f), None, None) for f in folders], LISTING_SCHEMA)
        second = seeds.repartition(min(len(folders), most)).mapInPandas(_list_folders(root, recursive=False), LISTING_SCHEMA)
        nested = second.repartition(most, "path").mapInPandas(_list_folders(root, recursive=True), LISTING_SCHEMA)
        listed = listed.unionByName(nested)
    return listed


def read_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` as :func:`list_files` gives it, with its ``content``.

    Executors list and read the files, so that the driver needs no memory for them.
    """
    listed = list_files(spark, root).repartition(4 * spark.sparkContext.defaultParallelism)
    return listed.mapInPandas(_read_files(root), f"{LISTING_SCHEMA}, content binary")


def file_scan(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """Every file below ``root`` with its size and the lower-case hex SHA-256 of its bytes."""
    listed = list_files(spark, root)
    n = partitions or spark.sparkContext.defaultParallelism
    return listed.repartition(n).mapInPandas(_hash_files(root), SCAN_SCHEMA)
