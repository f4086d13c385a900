"""Removal of passages that occur more than once, within a text or across texts, to the byte.

A passage is repeated where a window of ``window`` bytes also starts somewhere
else. To find these windows, all suffixes of all texts would have to be sorted by
their first ``window`` bytes. A radix sort by the most significant digit first
does that in passes, and a suffix leaves the sort as soon as its bucket tells its
fate. Neighbouring suffixes mostly share theirs, so the passes move ranges of
them instead of single ones:

1. The first digit of a window is its least ``gram`` of 32 bytes. One gram serves
   about a hundred neighbouring windows, which form a range.
2. Ranges of equal grams are cut at fixed distances from the gram. The digit of a
   piece is the bytes that all its windows share.
3. The last digit is the whole window.

After each pass a range whose digit nobody shares is unique and leaves. A range
that equals another one with all its bytes is repeated and leaves too. What
remains is a small part of all suffixes. Digits are compared by two 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dagledger.functions.binding import bound
from dagledger.llm.joins import beside_texts, with_values
from dagledger.llm.textarrays import Texts, mix, slices
from dagledger.session import staged

GRAM = 32
#: Distances from the gram at which ranges are cut in the second pass.
PIECE = 32
#: Window starts that are worked on at once, so that very long texts need little memory.
_BLOCK = 1 << 19
_PLACE_BITS = np.uint64(20)

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(400).integers(1, 2**64, 256, dtype=np.uint64)
_ROW = ["row_a", "row_b"]
_RANGE = ["row_a", "row_b", "bucket", "digit", "span", "gram", "low", "high"]
_RANGE_TYPE = "row_a long, row_b long, bucket long, digit long, span long, gram int, low int, high int"


def _powers(base: int, size: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, base, dtype=np.uint64)])


class RollingHash:
    """Hashes of any byte ranges of a text, each from two prefix sums; equal bytes have equal hashes wherever they lie."""

    def __init__(self, longest: int):
        self._up = _powers(_BASE, longest)
        self._down = _powers(pow(_BASE, -1, 1 << 64), longest)

    def read(self, data: np.ndarray) -> None:
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTES[data] * self._up[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def grams(self) -> np.ndarray:
        n = len(self._sums) - GRAM
        return mix((self._sums[GRAM:] - self._sums[:-GRAM]) * self._down[:n])


def least_places(values: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` values the place of its least one, the first of equals.

    Values are compared by their upper bits; the lower ones hold the place.
    """
    packed = (values >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(values), dtype=np.uint64)
    blocks = np.concatenate((packed, np.full(-len(packed) % width, 2**64 - 1, dtype=np.uint64))).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    runs = len(values) - width + 1
    least = np.minimum(back[:runs], ahead[width - 1 : width - 1 + runs])
    return (least & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)


def _ranges_by_gram(texts: Texts, window: int, hashes: RollingHash) -> Iterator[tuple[np.ndarray, ...]]:
    """Ranges of windows with the same least gram: text, hashes of gram, digit and span, places of gram, first and last start."""
    for at in range(0, len(texts.data), _BLOCK):
        data = texts.data[at : at + _BLOCK + window - 1]
        if len(data) < window:
            return
        hashes.read(data)
        grams = hashes.grams()
        places = least_places(grams, window - GRAM + 1)
        edges = np.concatenate((texts.offsets, np.maximum(texts.offsets[1:] - window + 1, texts.offsets[:-1]))) - at
        new = np.r_[True, places[1:] != places[:-1]]
        new[edges[(edges >= 0) & (edges < len(new))]] = True
        low = np.flatnonzero(new)
        high = np.r_[low[1:], len(places)] - 1
        text = np.searchsorted(texts.offsets, low + at, side="right") - 1
        inside = low + at + window <= texts.offsets[text + 1]
        low, high, text = low[inside], high[inside], text[inside]
        gram = places[low]
        span = mix(hashes.of(low, high + window) + (gram - low).astype(np.uint64))
        own = at - texts.offsets[text]
        yield text, grams[gram], np.zeros_like(span), span, gram + own, low + own, high + own


def _cut(texts: Texts, text: np.ndarray, found: np.ndarray, window: int, piece: int, hashes: RollingHash) -> Iterator[tuple[np.ndarray, ...]]:
    """Cut ranges (``found``: place of the gram, first and last start) at multiples of ``piece`` bytes before their gram."""
    gram, low, high = found
    first, last = (gram - high) // piece, (gram - low) // piece
    many = last - first + 1
    owner = np.repeat(np.arange(len(gram)), many)
    number = first[owner] + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    text, gram = text[owner], gram[owner]
    nearest, farthest = gram - number * piece, gram - number * piece - piece + 1
    low, high = np.maximum(low[owner], farthest), np.minimum(high[owner], nearest)
    start = texts.offsets[text]
    block = (start + low) // _BLOCK
    for k in np.unique(block):
        at = k * _BLOCK
        # The shared bytes of a piece may begin up to a piece after its first own window.
        hashes.read(texts.data[at : at + _BLOCK + window + 2 * piece])
        here = block == k
        shift = (start - at)[here]
        digit = hashes.of(nearest[here] + shift, farthest[here] + shift + window)
        span = hashes.of(low[here] + shift, high[here] + shift + window)
        bucket = hashes.of(gram[here] + shift, gram[here] + shift + GRAM)
        yield text[here], bucket, mix(digit + number[here].astype(np.uint64)), mix(span + (gram - low)[here].astype(np.uint64)), gram[here], low[here], high[here]


def _digits(window: int, piece: int | None) -> Callable:
    """Find the ranges of whole texts, or cut the given ranges of texts into pieces, each with its digit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = RollingHash(_BLOCK + window + 2 * (piece or 0))
        for batch, texts in slices(batches):
            if piece is None:
                parts = _ranges_by_gram(texts, window, hashes)
            else:
                ranges = batch.column("ranges")
                owner = np.repeat(np.arange(len(ranges)), np.diff(ranges.offsets.to_numpy()))
                found = np.array([ranges.flatten().field(k).to_numpy() for k in range(3)], dtype=np.int64)
                parts = _cut(texts, owner, found, window, piece, hashes)
            for text, *found in parts:
                rows = [batch.column(c).take(pa.array(text)) for c in _ROW]
                columns = [pa.array(h.view(np.int64)) for h in found[:3]] + [pa.array(place.astype(np.int32)) for place in found[3:]]
                yield pa.RecordBatch.from_arrays([*rows, *columns], _RANGE)

    return run


def _judge(ranges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the ranges of shared buckets into repeated ones and those that the next digit must tell apart.

    Of ranges that are equal as a whole, one goes on, for others to be compared with.
    Counts are stored before they are joined with the ranges, so that Spark can send small
    ones to all tasks and split the bucket of a very common passage.
    """
    key = ["bucket", "digit"]
    shared = ranges.groupBy(*key).agg(F.count("*").alias("n"), F.min("span").alias("least"), F.max("span").alias("most"))
    shared = shared.where("n > 1").select(*key, (F.col("least") != F.col("most")).alias("mixed"))
    left = staged(ranges.join(staged(shared, "shared-counts"), key), "shared-digits")
    name = F.xxhash64(*_ROW, "low")
    equal = left.groupBy(*key, "span").agg(F.count("*").alias("n"), F.min(name).alias("first"))
    judged = left.join(staged(equal, "equal-counts"), [*key, "span"])
    return judged.where("n > 1").select(*_ROW, "low", "high"), judged.where(F.col("mixed") & (F.col("first") == name))


def _repeated_starts(texts: DataFrame, window: int) -> DataFrame:
    """Ranges of starts (``low`` to ``high``) of windows that also start elsewhere, for each row."""
    texts = texts.where(F.octet_length("text") >= window)
    repeated, unsettled = _judge(staged(texts.mapInArrow(_digits(window, None), _RANGE_TYPE), "window-ranges"))
    for piece in (PIECE, 1):
        wanted = unsettled.groupBy(*_ROW).agg(F.collect_set(F.struct("gram", "low", "high")).alias("ranges"))
        unsettled_texts = texts.join(beside_texts(staged(wanted, "unsettled")), _ROW)
        more, unsettled = _judge(staged(unsettled_texts.mapInArrow(_digits(window, piece), _RANGE_TYPE), "window-pieces"))
        repeated = repeated.union(more)
    return repeated


def _runs(starts: DataFrame, window: int) -> DataFrame:
    """The maximal runs of bytes that windows cover: an array of ``begin`` and ``end`` (exclusive) for each row."""
    before = Window.partitionBy(*_ROW).orderBy("low").rowsBetween(Window.unboundedPreceding, -1)
    opens = F.coalesce(F.col("low") > F.max("high").over(before) + window, F.lit(True))
    marked = starts.withColumn("opens", opens.cast("int"))
    numbered = marked.withColumn("run", F.sum("opens").over(Window.partitionBy(*_ROW).orderBy("low", F.desc("opens")).rowsBetween(Window.unboundedPreceding, 0)))
    runs = numbered.groupBy(*_ROW, "run").agg(F.min("low").alias("begin"), (F.max("high") + window).alias("end"))
    return runs.groupBy(*_ROW).agg(F.array_sort(F.collect_list(F.struct("begin", "end"))).alias("runs"))


def remove_repeated_passages(docs: DataFrame, window: int = 400) -> DataFrame:
    """Remove every byte that lies in a string of ``window`` bytes which also starts anywhere else.

    Texts are taken as UTF-8 bytes. Both places may be in one text and may
    overlap; no string crosses from one text to the next. All strings are judged on
    the texts as they came, so every copy of a passage goes, the first included.

    Returns all columns of ``docs`` and ``kept`` (the bytes that stay, one after the other; a
    cut may fall inside a character), ``n_bytes`` (before), ``n_removed`` and ``n_runs`` (maximal
    runs of removed bytes); existing columns of these names are replaced. Null texts count as
    empty. Each row is a text of its own: rows that repeat one lose all they have in
    common, which is everything where the text has ``window`` bytes or more. Rows need no
    ``doc_id``.
    """
    if window <= GRAM + PIECE or window >= _BLOCK:
        raise ValueError(f"window must lie between {GRAM + PIECE} and {_BLOCK} bytes")
    row = {"row_a": F.xxhash64("doc_id", "text"), "row_b": F.xxhash64("text", "doc_id")}
    texts = docs.select(*(c.alias(name) for name, c in row.items()), "text")
    losses = beside_texts(staged(_runs(_repeated_starts(texts, window), window), "repeated-runs"))
    joined = docs.join(losses, (row["row_a"] == losses["row_a"]) & (row["row_b"] == losses["row_b"]), "left")
    text, runs = F.coalesce(docs["text"], F.lit("")).cast("binary"), losses["runs"]

    def without_runs(data: Column) -> Column:
        """What lies before each run and after the last, joined as hexadecimal text, which takes time in proportion to the length."""
        begins = F.concat(F.array(F.lit(0)), runs["end"])
        ends = F.concat(runs["begin"], F.array(F.octet_length(data)))
        pieces = F.zip_with(begins, ends, lambda begin, end: F.hex(F.substring(data, begin + 1, end - begin)))
        return F.unhex(F.array_join(pieces, ""))

    values = {
        "kept": F.when(runs.isNull(), text).otherwise(bound(text, without_runs)),
        "n_bytes": F.octet_length(text).cast("long"),
        "n_removed": F.coalesce(F.aggregate(runs, F.lit(0), lambda n, run: n + run["end"] - run["begin"]), F.lit(0)).cast("long"),
        "n_runs": F.coalesce(F.size(runs), F.lit(0)).cast("long"),
    }
    return with_values(joined, docs, values)
