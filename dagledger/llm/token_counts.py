"""Token counts of whole texts under a byte-level tokenizer file.

Only lengths leave the Python workers. Texts arrive in slices of about equal
bytes and are cut at safe boundaries: a byte-level tokenizer starts a new token
at every single blank between two printing characters, so the counts of the
pieces add up to the count of the text. Most pieces are words seen before;
each different piece is encoded once per task, all new ones in one call. Long
stretches without such blanks (minified JSON, Chinese) are cut where letters
meet digits or signs, which never share a token.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dagledger.llm.textarrays import IS_SPACE, Texts, byte_table, gather, range_hashes, slices

#: Pieces whose counts a task remembers (16 bytes each); beyond that it starts anew.
REMEMBERED = 4_000_000
#: Characters that are encoded in one call where a text has no blanks.
STRETCH = 100_000
#: A letter beside a digit, or a sign other than an apostrophe beside one of them.
_SEAM = regex.compile(r"(?<=\p{L})(?=[^\s\p{L}'])|(?<=\p{N})(?=[^\s\p{N}])|(?<=[^\s\p{L}\p{N}'])(?=[\p{L}\p{N}])")
#: First bytes of characters among which Unicode has further white space.
_MAY_BE_SPACE = byte_table(b"\xc2\xe1\xe2\xe3")


def safe_cuts(texts: Texts) -> np.ndarray:
    """Byte positions of single blanks between two printing characters of one text."""
    data = texts.data
    if len(data) < 3:
        return np.empty(0, dtype=np.int64)
    at = np.flatnonzero(data[1:-1] == ord(" ")) + 1
    before, after = data[at - 1], data[at + 1]
    fine = ~(IS_SPACE | _MAY_BE_SPACE)[after] & (after > 32) & (before > 32) & (before != 127) & (after != 127)
    fine &= (before < 128) | ~(_MAY_BE_SPACE[data[at - 2]] | _MAY_BE_SPACE[data[np.maximum(at - 3, 0)]])
    at = at[fine]
    text = np.searchsorted(texts.offsets, at, side="right") - 1
    return at[(at > texts.offsets[text]) & (at + 1 < texts.offsets[text + 1])]


class _Counter:
    """Counts tokens with the tokenizer that ``model``, the text of its JSON file, describes."""

    def __init__(self, model: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, number in vocabulary.items():
            self.bytes[number] = len(token)
        added = self.tokenizer.get_added_tokens_decoder()
        for number, token in added.items():
            self.bytes[number] = len(token.content.encode())
        self.added = [token.content for token in added.values()]
        self.known = np.empty(0, dtype=np.uint64)
        self.counts = np.empty(0, dtype=np.int64)

    def stretches(self, text: str) -> Iterator[str]:
        """Cut a text at the first seam after every ``STRETCH`` characters, but not within an added token."""
        start = 0
        for seam in iter(lambda: self._seam(text, start + STRETCH), None):
            yield text[start:seam]
            start = seam
        yield text[start:]

    def _seam(self, text: str, at: int) -> int | None:
        while found := _SEAM.search(text, at):
            at = found.start()
            within = (text.find(token, max(at - len(token) + 1, 0), at + len(token) - 1) for token in self.added)
            if all(place < 0 for place in within):
                return at
            at += 1
        return None

    def alone(self, texts: list[str]) -> np.ndarray:
        """Token counts of texts, each encoded by itself."""
        counts = [len(e) for e in self.tokenizer.encode_batch_fast([t if len(t) <= STRETCH else "" for t in texts], add_special_tokens=False)]
        for i, text in enumerate(texts):
            if len(text) > STRETCH:
                counts[i] = sum(len(self.tokenizer.encode(part, add_special_tokens=False)) for part in self.stretches(text))
        return np.array(counts, dtype=np.int64)

    def joined(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Token counts of pieces that all begin at a safe cut."""
        keys, first, back = np.unique(range_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) + len(keys) > REMEMBERED:
            self.known, self.counts = self.known[:0], self.counts[:0]
        place = np.searchsorted(self.known, keys)
        new = np.ones(len(keys), dtype=bool)
        inside = place < len(self.known)
        new[inside] = self.known[place[inside]] != keys[inside]
        if new.any():
            starts, ends = starts[first[new]], ends[first[new]]
            found = np.zeros(len(starts), dtype=np.int64)
            long = ends - starts > STRETCH
            found[long] = self.alone([data[a:b].tobytes().decode() for a, b in zip(starts[long], ends[long], strict=True)])
            _, text, begins = gather(data, starts[~long], ends[~long])
            tokens = self.tokenizer.encode(text.tobytes().decode(), add_special_tokens=False).ids
            opens = np.cumsum(self.bytes[tokens]) - self.bytes[tokens]
            found[~long] = np.diff(np.searchsorted(opens, np.append(begins, len(text))))
            self.known = np.insert(self.known, place[new], keys[new])
            self.counts = np.insert(self.counts, place[new], found)
        return self.counts[np.searchsorted(self.known, keys)][back]


def _count(model: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _Counter(model)
        for batch, texts in slices(batches):
            cuts = safe_cuts(texts)
            bounds = np.searchsorted(cuts, texts.offsets)
            opening = np.append(cuts, len(texts.data))[bounds[:-1]]
            opening = np.minimum(opening, texts.offsets[1:])
            total = counter.alone(
                [texts.data[a:b].tobytes().decode() for a, b in zip(texts.offsets[:-1], opening, strict=True)]
            )
            if len(cuts):
                text = np.searchsorted(texts.offsets, cuts, side="right") - 1
                ends = np.minimum(np.append(cuts[1:], len(texts.data)), texts.offsets[text + 1])
                np.add.at(total, text, counter.joined(texts.data, cuts, ends))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(texts.offsets)), pa.array(total)],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    return run


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """Count the tokens of every ``text`` with a byte-level ``tokenizers`` JSON file.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens), one row for each row of ``docs``. A null text
    counts as empty: 0 bytes, 0 tokens. No begin, end or other special tokens
    are added; a special string inside a text counts as the library has it by
    default. The file is read once where the job starts and sent to the
    workers, which need no copy of their own. A file with a normaliser or
    another way of splitting is refused, because its texts could not be cut.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = file.read()
    parts = json.loads(model)
    splitter = parts.get("pre_tokenizer") or {}
    if parts.get("normalizer") or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space"):
        raise ValueError(f"{tokenizer_file} is no plain byte-level tokenizer")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counted = rows.mapInArrow(_count(model), "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
