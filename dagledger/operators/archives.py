"""ZIP archives held in tables: unpacking, packing and overlaying members.

A ZIP file cannot be split, so each archive is read or written by one Python
task. Members are streamed in chunks to compute sizes and checksums; their bytes are never
extracted to disk, so a member named ``../x`` or ``/etc/x`` cannot escape.
"""

from __future__ import annotations

import hashlib
import io
import lzma
import re
import zipfile
import zlib
from collections.abc import Iterator
from itertools import groupby
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dagledger.operators.sync import overlay_upsert

MEMBER_SCHEMA = "archive_path string, member string, position int, status string, size bigint, sha256 string"
PACKED_SCHEMA = "shard string, archive_path string, n_members int, size bigint"
CHUNK = 1 << 20


def unsafe_name(name: str) -> bool:
    """An absolute member name or one with a '..' segment would escape the target folder."""
    if name.startswith(("/", "\\")) or re.match(r"^[A-Za-z]:", name):
        return True
    return any(part == ".." for part in re.split(r"[\\/]", name))


def member_rows(archive_path: str, archive: BinaryIO) -> list[tuple]:
    """The rows of :func:`archive_members` for one open archive."""
    try:
        zf = zipfile.ZipFile(archive)
        infos = zf.infolist()
    except (zipfile.BadZipFile, ValueError, OSError, EOFError):
        return [(archive_path, None, None, "corrupt", None, None)]
    rows = []
    position = 0
    for info in infos:
        if info.is_dir():
            continue
        position += 1
        if unsafe_name(info.filename):
            rows.append((archive_path, info.filename, position, "unsafe", None, None))
            continue
        h = hashlib.sha256()
        size = 0
        try:
            with zf.open(info) as member:
                while True:
                    block = member.read(CHUNK)
                    if not block:
                        break
                    size += len(block)
                    h.update(block)
        except (zipfile.BadZipFile, ValueError, OSError, EOFError, NotImplementedError, RuntimeError, zlib.error, lzma.LZMAError):
            rows.append((archive_path, info.filename, position, "corrupt", None, None))
            continue
        rows.append((archive_path, info.filename, position, "ok", size, h.hexdigest()))
    return rows


def _unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["archive_path", "member", "position", "status", "size", "sha256"]
    for pdf in batches:
        rows = []
        for path, content in zip(pdf["archive_path"], pdf["content"]):
            rows.extend(member_rows(path, io.BytesIO(content)))
        yield pd.DataFrame(rows, columns=cols)


def archive_members(archives: DataFrame, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """One row per member of every archive: position, status 'ok' with size and sha256, or 'unsafe'.

    An archive whose directory cannot be read gives one row with member NULL
    and status 'corrupt'. Directory entries are skipped; empty members count.
    """
    src = archives.select(F.col(path_col).alias("archive_path"), F.col(content_col).alias("content"))
    return src.mapInPandas(_unpack, MEMBER_SCHEMA)


def _packer(out_dir: str):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow.fs as pafs

        fs, base = pafs.FileSystem.from_uri(out_dir)
        fs.create_dir(base, recursive=True)
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for shard, files in groupby(rows, key=lambda row: row.shard):
            # A prefix keeps names starting with '.' or '_' visible to Spark's file readers.
            target = f"{base.rstrip('/')}/shard-{shard}.zip"
            with fs.open_output_stream(target) as out:
                with zipfile.ZipFile(out, "w", compression=zipfile.ZIP_DEFLATED) as archive:
                    for file in files:
                        # A fixed time makes the same files give the same archive.
                        member = zipfile.ZipInfo(file.path, date_time=(1980, 1, 1, 0, 0, 0))
                        archive.writestr(member, bytes(file.content), compress_type=zipfile.ZIP_DEFLATED)
                    n_members = len(archive.filelist)
                size = out.tell()
            yield pd.DataFrame([(shard, target, n_members, size)], columns=["shard", "archive_path", "n_members", "size"])

    return pack


def pack_archives(files: DataFrame, out_dir: str) -> DataFrame:
    """Write one ZIP archive ``shard-<shard>.zip`` per shard under ``out_dir``, members in path byte order.

    ``files`` has columns shard, path and content. One task writes a shard's archive, but
    Spark sorts the files and they pass through one by one, so a shard may be larger than memory. Rerunning
    overwrites the same archive files. Returns one row per archive written.
    """
    in_order = files.select("shard", "path", "content").repartition("shard").sortWithinPartitions("shard", "path")
    return in_order.mapInPandas(_packer(out_dir), PACKED_SCHEMA)


def overlay_members(base: DataFrame, incoming: DataFrame) -> DataFrame:
    """Keyed union of archive members: incoming members replace same-named base members.

    Both sides are member rows from :func:`archive_members`; only 'ok' members
    count, and when a name occurs in several archives of a side the archive
    with the greatest path wins. Nothing is deleted.
    """
    def winners(side: DataFrame) -> DataFrame:
        ok = side.where(F.col("status") == "ok")
        # The greatest archive path wins; within one archive a repeated name's later entry wins.
        w = Window.partitionBy("member").orderBy(F.col("archive_path").desc(), F.col("position").desc())
        return ok.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select("member", "size", "sha256")

    new = winners(incoming).withColumn("origin", F.lit("incoming"))
    old = winners(base).withColumn("origin", F.lit("base"))
    return overlay_upsert(old, new, ["member"]).select("member", "origin", "size", "sha256")
