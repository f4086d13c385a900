"""Words and lines of many texts at once, as NumPy arrays.

The text operators receive Arrow batches and need, for each text, its words or
lines as 64-bit hashes. Working on the UTF-8 bytes of a whole slice of rows
keeps Python out of the per-word path. A word is a run of bytes other than
space, tab, line feed, vertical tab, form feed and carriage return; these bytes
never occur inside a multi-byte character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 500_000
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_random = np.random.default_rng(20240229)
_BYTE_KEYS = _random.integers(1, 2**64, 256, dtype=np.uint64)
_POWERS = np.multiply.accumulate(np.full(1 << 16, 0x9E3779B97F4A7C15, dtype=np.uint64))


def byte_table(members: bytes) -> np.ndarray:
    """A boolean lookup table over byte values."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


IS_SPACE = byte_table(WHITE_SPACE)
IS_NEWLINE = byte_table(b"\n")
#: ASCII bytes other than letters and digits; every non-ASCII character counts as part of a word.
IS_PUNCTUATION = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one (the SplitMix64 finaliser)."""
    z = values ^ (values >> np.uint64(30))
    z = z * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


@dataclass
class Pieces:
    """Words or lines of a slice of texts.

    ``hashes`` has one value for each piece in text order; ``starts`` and
    ``ends`` are its byte positions in the slice; text ``i`` owns the pieces
    ``bounds[i]`` to ``bounds[i + 1]``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


@dataclass
class Texts:
    """The UTF-8 bytes of consecutive texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def sums(self, flags: np.ndarray) -> np.ndarray:
        """How many flagged bytes each text has."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def pieces(self, separators: np.ndarray, lower: bool = False) -> Pieces:
        """Split every text at the separator bytes and hash what lies between them."""
        data = LOWER[self.data] if lower else self.data
        inside = ~separators[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        opening = self.offsets[:-1][self.offsets[:-1] < self.offsets[1:]]
        first[opening] = inside[opening]
        starts = np.flatnonzero(first)
        last = inside.copy()
        last[:-1] &= ~inside[1:] | first[1:]
        ends = np.flatnonzero(last) + 1
        return Pieces(range_hashes(data, starts, ends), starts, ends, np.searchsorted(starts, self.offsets))


def gather(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join byte ranges: each byte's place in its range, the bytes, and where each range begins among them."""
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(firsts, lengths)
    return place, data[place + np.repeat(starts, lengths)], firsts


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of the given byte ranges, in blocks so that long texts need little memory."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + SLICE_BYTES)))
        place, picked, firsts = gather(data, starts[at:to], ends[at:to])
        lengths = ends[at:to] - starts[at:to]
        values = _BYTE_KEYS[picked]
        values *= _POWERS[place & 0xFFFF]
        out[at:to] = np.add.reduceat(values, firsts) + lengths.astype(np.uint64)
        at = to
    return mix(out)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of ``size`` consecutive pieces."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out = mix(out + hashes[k : k + n] + np.uint64(k + 1))
    return out


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct ``size``-word shingles; fewer words form one shingle, no words none."""
    if len(words) == 0:
        return words
    return np.unique(windows(words, min(size, len(words))))


def slices(batches: Iterator[pa.RecordBatch], lower: bool = False) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut Arrow batches into runs of rows with about ``SLICE_BYTES`` of text each.

    Null texts count as empty. ``lower`` lower-cases the letters of all scripts.
    """
    for batch in batches:
        column = batch.column("text").cast(pa.large_string())
        offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
        at = 0
        while at < len(column):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1)
            yield batch.slice(at, to - at), to_texts(column.slice(at, to - at), lower)
            at = to
        pa.default_memory_pool().release_unused()


def to_texts(column: pa.Array, lower: bool) -> Texts:
    """The texts of a ``large_string`` array; null ones count as empty."""
    column = pc.fill_null(column, "")
    column = pc.utf8_lower(column) if lower else column
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow list column over consecutive parts of ``values``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def shingle_sets(words: Pieces, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, one after the other, and where each text's begin."""
    runs = windows(words.hashes, size)
    sets = []
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(runs[a : b - size + 1]))
        else:
            sets.append(shingle_set(words.hashes[a:b], size))
    bounds = np.concatenate(([0], np.cumsum([len(s) for s in sets], dtype=np.int64)))
    return np.concatenate(sets) if sets else words.hashes[:0], bounds
