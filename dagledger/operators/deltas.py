"""What has to be sent to bring the copy of a folder up to date: only the parts of files that the copy holds nowhere.

Files are cut where their own bytes say so (a rolling hash over the last 32 bytes), not at fixed places. An insertion
therefore changes the chunks around it and leaves all others as they are, and a
file that was moved or renamed consists of chunks the copy has already.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 32
#: A pseudo-random 32-bit number for every byte value.
_NUMBERS = np.array([int.from_bytes(hashlib.sha256(bytes([b])).digest()[:4], "big") for b in range(256)], dtype=np.uint32)
_BLOCK = 1 << 20


def chunk_sizes(data: bytes, average: int) -> list[int]:
    """The sizes of the chunks of one file, a quarter to four times ``average`` (a power of two) but for the last."""
    found = []
    for start in range(0, len(data), _BLOCK):
        lead = min(start, WINDOW - 1)
        numbers = _NUMBERS[np.frombuffer(data, dtype=np.uint8, offset=start - lead, count=min(len(data) - start, _BLOCK) + lead)]
        rolling = numbers.copy()
        for age in range(1, min(WINDOW, len(numbers))):
            rolling[age:] += numbers[:-age] << np.uint32(age)
        # The high bits depend on all bytes of the window.
        found.append(np.flatnonzero(rolling[lead:] >> np.uint32(WINDOW + 1 - average.bit_length()) == 0) + start + 1)
    ends = np.concatenate(found) if found else np.empty(0, dtype=np.int64)
    sizes, at = [], 0
    while at < len(data):
        place = np.searchsorted(ends, at + average // 4)
        end = min(int(ends[place]) if place < len(ends) else len(data), at + 4 * average, len(data))
        sizes.append(end - at)
        at = end
    return sizes


def file_chunks(files: DataFrame, average: int) -> DataFrame:
    """The chunks of every file (``path``, ``content``): path, start, data and its sha256. Empty files have none."""

    @F.pandas_udf("array<struct<start: int, size: int>>")
    def cuts(contents: pd.Series) -> pd.Series:
        def of_file(data: bytes) -> list[dict]:
            sizes = chunk_sizes(data, average)
            return [{"start": int(start), "size": size} for start, size in zip(np.cumsum([0, *sizes[:-1]]), sizes)]

        return contents.map(of_file)

    def chunk(cut: Column) -> Column:
        return F.struct(cut["start"].alias("start"), F.substring("content", cut["start"] + 1, cut["size"]).alias("data"))

    cut = files.select("path", "content", cuts("content").alias("cuts"))
    chunks = cut.select("path", F.explode(F.transform("cuts", chunk)).alias("c")).select("path", "c.*")
    return chunks.withColumn("sha256", F.sha2("data", 256))


def changed_files(old: DataFrame, new: DataFrame) -> DataFrame:
    """The files of ``new`` that ``old`` doesn't hold under the same path with the same bytes."""
    held = old.select("path", F.sha2("content", 256).alias("digest"))
    digest = F.sha2("content", 256).alias("digest")
    return new.select("path", "content", digest).join(held, ["path", "digest"], "left_anti").select("path", "content")


def file_deltas(changed: DataFrame, held: DataFrame) -> DataFrame:
    """How to put each changed file together, from the chunks of both sides.

    One row per chunk of a changed file: ``path``, ``start``, ``size``, ``sha256`` and ``data``, which is null if the copy
    holds the chunk in any of its files.
    """
    known = held.select("sha256", F.lit(True).alias("held")).distinct()
    return changed.join(known, "sha256", "left").select(
        "path", "start", F.octet_length("data").alias("size"), "sha256", F.when(F.col("held").isNull(), F.col("data")).alias("data")
    )


def rebuild(deltas: DataFrame, held: DataFrame) -> DataFrame:
    """``path`` and ``content`` of all changed files, from what was sent and the chunks of the copy."""
    own = held.join(deltas.where("data is null"), "sha256", "left_semi").groupBy("sha256").agg(F.any_value("data").alias("own"))
    pieces = deltas.join(own, "sha256", "left").select("path", F.struct("start", F.coalesce("data", "own").alias("data")).alias("piece"))
    ordered = pieces.groupBy("path").agg(F.array_sort(F.collect_list("piece")).alias("pieces"))
    whole = F.aggregate("pieces", F.lit(b""), lambda content, piece: F.concat(content, piece["data"]))
    return ordered.select("path", whole.alias("content"))
