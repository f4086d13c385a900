"""Counts that describe how a text is made, for rules and classifiers on document quality."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dagledger.llm.textarrays import IS_NEWLINE, IS_SPACE, byte_table, mix, slices, windows

IS_SYMBOL = byte_table(b"#*$%&|<>")
IS_UPPER = byte_table(bytes(range(ord("A"), ord("Z") + 1)))
IS_DIGIT = byte_table(b"0123456789")
IS_MARK = byte_table(b"!?.,;:")
REPEAT_WINDOW = 5

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_upper", "n_digits", "n_marks", "n_distinct_words", "n_doubled_words",
)


def _distinct(keys: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """How many different keys each text has."""
    _, first = np.unique(mix(keys + owners.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    return np.bincount(owners[first], minlength=n)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in slices(batches):
        n = len(texts)
        words, lines = texts.pieces(IS_SPACE), texts.pieces(IS_NEWLINE)
        printing = ~IS_SPACE[texts.data]
        owner = np.repeat(np.arange(n), np.diff(words.bounds))
        line_owner = np.repeat(np.arange(n), np.diff(lines.bounds))
        seen = np.concatenate(([0], np.cumsum(printing)))
        worded = seen[lines.ends] > seen[lines.starts]
        full_lines = np.bincount(line_owner[worded], minlength=n)

        runs = windows(words.hashes, REPEAT_WINDOW)
        whole = owner[: len(runs)] == owner[REPEAT_WINDOW - 1 :] if len(runs) else np.empty(0, dtype=bool)
        place = np.flatnonzero(whole)
        keys = mix(runs[place] + owner[place].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        _, back, times = np.unique(keys, return_inverse=True, return_counts=True)
        again = place[times[back] > 1]
        change = np.bincount(again, minlength=len(owner) + 1) - np.bincount(again + REPEAT_WINDOW, minlength=len(owner) + 1)
        repeated = np.cumsum(change)[: len(owner)] > 0
        doubled = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])) if len(owner) else []

        counts = {
            "n_words": np.diff(words.bounds),
            "word_chars": texts.sums(printing & ((texts.data & 0xC0) != 0x80)),
            "n_symbols": texts.sums(IS_SYMBOL[texts.data]),
            "n_dup_lines": full_lines - _distinct(lines.hashes[worded], line_owner[worded], n),
            "n_repeat_words": np.bincount(owner[repeated], minlength=n),
            "n_lines": full_lines,
            "n_upper": texts.sums(IS_UPPER[texts.data]),
            "n_digits": texts.sums(IS_DIGIT[texts.data]),
            "n_marks": texts.sums(IS_MARK[texts.data]),
            "n_distinct_words": _distinct(words.hashes, owner, n),
            "n_doubled_words": np.bincount(owner[doubled], minlength=n),
        }
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(counts[c], pa.int64()) for c in COUNTS)], ["doc_id", *COUNTS]
        )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Count words, characters, symbols and repetitions in every ``text``.

    Returns ``doc_id`` and the long columns ``COUNTS``, one row for each row of
    ``docs``; all are 0 for a null or empty text. Words are runs of anything but
    ASCII white space, lines are cut at line feeds.

    * ``word_chars``: characters in words. ``n_symbols``: any of ``#*$%&|<>``.
    * ``n_lines``: lines with a word. ``n_dup_lines``: those equal to an earlier one.
    * ``n_repeat_words``: words in 5-word windows that the text holds twice or more.
    * ``n_doubled_words``: words equal to the one before. ``n_distinct_words``: different words.
    * ``n_upper``, ``n_digits``, ``n_marks``: A-Z, 0-9, and any of ``!?.,;:``.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(_count, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


def shares() -> dict[str, Column]:
    """Features in comparable units, made from the counts."""

    def per(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return {
        "symbols_per_word": per("n_symbols", "n_words"),
        "marks_per_word": per("n_marks", "n_words"),
        "chars_per_word": per("word_chars", "n_words"),
        "upper_share": per("n_upper", "word_chars"),
        "digit_share": per("n_digits", "word_chars"),
        "repeated_share": per("n_repeat_words", "n_words"),
        "doubled_share": per("n_doubled_words", "n_words"),
        "distinct_share": per("n_distinct_words", "n_words"),
        "dup_line_share": per("n_dup_lines", "n_lines"),
        "log_words": F.log1p("n_words"),
    }


def labelled(features: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``features`` whose document has a label, with its ``quality``.

    Labels that are null, or repeated for one document, count once: the higher one holds.
    """
    one = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    return features.join(one, "doc_id")


def labelled_sample(features: DataFrame, labels: DataFrame, names: list[str], rows: int) -> DataFrame:
    """At most ``rows`` labelled documents, chosen by a hash of ``doc_id``, with the features ``names`` and ``quality``."""
    return labelled(features, labels).orderBy(F.xxhash64("doc_id"), *names).select("quality", *names).limit(rows)
