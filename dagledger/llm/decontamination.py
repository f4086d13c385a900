"""Benchmark passages in training texts, found with spaced seeds.

A seed is a fixed mask over consecutive words: only the words under its ones are
hashed, so a hit survives any change to the words under its zeros. Seeds of the
benchmark and of the texts are joined by hash, and around every hit the words
of both sides are compared one by one, which tolerates substituted words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dagledger.llm.joins import beside_texts
from dagledger.llm.textarrays import IS_PUNCTUATION, Pieces, Texts, mix, slices, to_texts
from dagledger.session import staged

#: Masks of weight 6 over up to 12 words; three changed words in fifteen leave one of them whole in all places.
MASKS = ("111111", "1101100101", "110010100011", "101001000111", "110100111")
#: Scripts written without spaces between words; each of their characters counts as a word.
UNSPACED = ("Han", "Hiragana", "Katakana", "Bopomofo", "Yi", "Thai", "Lao", "Khmer", "Myanmar", "Tai_Le", "New_Tai_Lue", "Tai_Tham", "Javanese", "Balinese")
#: Such a character, or a non-ASCII one that is no part of a word: punctuation, symbols, blanks.
_APART = "([" + "".join(rf"\p{{{s}}}" for s in UNSPACED) + r"])|[^\x00-\x7F\p{L}\p{M}\p{N}\p{Cf}\p{Co}]|\x{200B}"
#: Words of benchmark passages that one pass over the texts compares with (about 60 bytes each).
BLOCK_WORDS = 2_000_000


def seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash of the words under the mask's ones, at every place where the whole mask fits."""
    n = max(0, len(words) - len(mask) + 1)
    out = np.full(n, len(mask), dtype=np.uint64)
    for k, used in enumerate(mask):
        if used == "1":
            out = mix(out * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n])
    return out


class _Passages:
    """An index of the seeds of benchmark passages: sorted hashes, each with its word position."""

    def __init__(self, items: np.ndarray, texts: list[str], masks: tuple[str, ...]) -> None:
        words = _words(to_texts(pa.array(texts, pa.large_string()), lower=True))
        self.items, self.words, self.bounds = items, words.hashes, words.bounds
        owner = np.repeat(np.arange(len(items)), np.diff(self.bounds))
        self.index = []
        for mask in masks:
            hashes = seeds(self.words, mask)
            inside = np.flatnonzero(owner[: len(hashes)] == owner[len(mask) - 1 :]) if len(hashes) else np.empty(0, dtype=int)
            order = inside[np.argsort(hashes[inside], kind="stable")]
            found = hashes[order]
            likely = np.zeros(1 << 24, dtype=bool) if len(found) > 100_000 else np.zeros(1 << 20, dtype=bool)
            likely[found & np.uint64(len(likely) - 1)] = True
            self.index.append((mask, found, order, likely))
        self.owner = owner

    def alignments(self, words: np.ndarray) -> np.ndarray:
        """Distinct (item, shift) pairs at which a seed of the texts meets one of a passage."""
        pairs = [np.empty((0, 2), dtype=np.int64)]
        for mask, found, order, likely in self.index:
            hashes = seeds(words, mask)
            at = np.flatnonzero(likely[hashes & np.uint64(len(likely) - 1)])
            first, last = (np.searchsorted(found, hashes[at], side=side) for side in ("left", "right"))
            many = last - first
            at, first = np.repeat(at, many), np.repeat(first, many)
            place = order[first + np.arange(len(first)) - np.repeat(np.cumsum(many) - many, many)]
            pairs.append(np.unique(np.column_stack([self.owner[place], at - place]), axis=0))
        return np.unique(np.concatenate(pairs), axis=0)


def _words(texts: Texts) -> Pieces:
    if (texts.data >= 128).any():
        column = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(texts.offsets), pa.py_buffer(texts.data))
        texts = to_texts(pc.replace_substring_regex(column, _APART, r" \1 "), lower=False)
    return texts.pieces(IS_PUNCTUATION)


def best_stretch(same: np.ndarray, share: float) -> tuple[int, int, int]:
    """The stretch with most equal words among those that begin and end with one and have ``share`` of them equal."""
    hits = np.flatnonzero(same)
    if not len(hits):
        return 0, 0, 0
    # The stretch from hit i to hit j holds j - i + 1 equal words; it is close enough where before[i] <= level[j].
    level = np.arange(1, len(hits) + 1) - share * (hits + 1)
    before = np.arange(len(hits)) - share * hits
    lowest = np.minimum.accumulate(before)
    start = np.searchsorted(-lowest, -(level + 1e-9), side="left")
    count = np.arange(len(hits)) - start + 1
    j = int(np.argmax(count))
    return int(count[j]), int(hits[start[j]]), int(hits[j]) + 1


def _match(passages, masks: tuple[str, ...], min_words: int, share: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _Passages(*passages.value, masks)
        for batch, texts in slices(batches, lower=True):
            words = _words(texts)
            rows = []
            for item, shift in index.alignments(words.hashes).tolist():
                begin, end = int(index.bounds[item]), int(index.bounds[item + 1])
                start, stop = max(0, begin + shift), min(len(words.hashes), end + shift)
                if start >= stop:
                    continue
                same = words.hashes[start:stop] == index.words[start - shift : stop - shift]
                cuts = words.bounds[np.searchsorted(words.bounds, start, side="right") : np.searchsorted(words.bounds, stop)]
                for a, b in zip([start, *cuts.tolist()], [*cuts.tolist(), stop]):
                    equal, first, last = best_stretch(same[a - start : b - start], share)
                    if equal >= min(min_words, end - begin):
                        text = int(np.searchsorted(words.bounds, a, side="right")) - 1
                        offset = a - int(words.bounds[text])
                        rows.append((text, item, equal, offset + first, offset + last))
            found = pd.DataFrame(rows, columns=["text", "item", "equal", "first", "last"], dtype="int64")
            found = found.sort_values(["text", "item", "equal", "first"], ascending=[True, True, False, True])
            found = found.drop_duplicates(["text", "item"])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(found["text"])),
                    pa.array(index.items[found["item"]], pa.int64()),
                    *(pa.array(found[c], pa.int64()) for c in ("equal", "first", "last")),
                ],
                ["doc_id", "item_id", "equal_words", "first_word", "end_word"],
            )

    return run


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, min_words: int = 12, share: float = 0.8, masks: tuple[str, ...] = MASKS
) -> DataFrame:
    """Find where texts repeat benchmark passages, allowing for substituted words.

    A document overlaps an item when some stretch of its words, laid over the
    item's, has at least ``share`` of its words equal and at least ``min_words``
    equal ones (all of them if the item is shorter). Words are runs of letters and
    digits, lower-cased; in scripts written without spaces, such as Chinese,
    Japanese and Thai, every character is one. Items with fewer words than the
    shortest mask cannot be told from ordinary text and match nothing.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of
    ``benchmark``. Returns one row for each document row and item that overlap:
    ``doc_id``, ``item_id``, ``equal_words`` of the best stretch, and its place in
    the text as ``first_word`` and ``end_word`` (exclusive). Null and empty texts
    overlap nothing.

    The texts are never shuffled. The benchmark is sent to all tasks in blocks
    of at most ``BLOCK_WORDS`` words, one pass over the texts for each block.
    """
    spark = docs.sparkSession
    unspaced = F.regexp_count("text", F.lit("[" + "".join(rf"\p{{Is{s}}}" for s in UNSPACED) + "]"))
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("long").alias("item_id"), "text", (F.size(F.split("text", r"[\x20\x09-\x0D]+")) + unspaced).alias("words")
    )
    blocks = int((items.agg(F.sum("words")).first()[0] or 0) // (BLOCK_WORDS // 2)) + 1
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").toPandas()
        passages = spark.sparkContext.broadcast((rows["item_id"].to_numpy(dtype=np.int64), rows["text"].tolist()))
        found.append(
            texts.mapInArrow(
                _match(passages, masks, min_words, share),
                "doc_id long, item_id long, equal_words long, first_word long, end_word long",
            )
        )
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Leave out the documents that overlap a benchmark item; all other rows stay as they are."""
    leaks = benchmark_overlaps(docs, benchmark).where("doc_id is not null").select("doc_id").distinct()
    return docs.join(beside_texts(staged(leaks, "leaks")), "doc_id", "left_anti").select(docs.columns)
