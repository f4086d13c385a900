"""Language identification by nearest centroids of character n-grams."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dagledger.llm.textarrays import IS_PUNCTUATION, SLICE_BYTES, Texts, byte_table, slices
from dagledger.session import staged

#: Numbers that n-grams are hashed to.
BUCKETS = 4096
GRAMS = (1, 2, 3)
TRAINING_ROWS = 4_000
#: Training rows of each language: no fewer where there are as many, however many languages share ``TRAINING_ROWS``, and no more.
LANGUAGE_ROWS = (50, 1_000)
CENTROIDS = 4
UNKNOWN = "und"
_DROPPED = IS_PUNCTUATION | byte_table(b"0123456789")
#: Characters among which the letters are; some are numbers such as fractions.
_MAYBE_LETTER = re.compile(r"[^\W\d_]")


def gram_counts(texts: Texts) -> np.ndarray:
    """How often each text holds each hashed run of 1 to 3 bytes, one row for each text.

    Anything but letters counts as one blank, so layout and digits play no part.
    Two bytes make one letter in many scripts, which the longer runs cover.
    """
    out = np.zeros((len(texts), BUCKETS), dtype=np.float32)
    for i in range(len(texts)):
        for at in range(int(texts.offsets[i]), int(texts.offsets[i + 1]), SLICE_BYTES):
            data = texts.data[at : min(at + SLICE_BYTES, int(texts.offsets[i + 1]))]
            blank = _DROPPED[data]
            keep = ~blank
            keep[1:] |= ~blank[:-1]
            codes = np.concatenate(([32], np.where(blank, 32, data)[keep], [32])).astype(np.uint32)
            for size in GRAMS:
                runs = np.zeros(max(0, len(codes) - size + 1), dtype=np.uint32)
                for k in range(size):
                    runs = (runs << np.uint32(8)) | codes[k : k + len(runs)]
                out[i] += np.bincount(_PLACES[size][runs] if size < 3 else _place(runs, size), minlength=BUCKETS)
    return out


def _place(runs: np.ndarray, size: int) -> np.ndarray:
    """A bucket for each run, by multiplicative hashing."""
    return (runs * np.uint32(2654435761) + np.uint32(size * 40503)) >> np.uint32(20)


_PLACES = {size: _place(np.arange(1 << 8 * size, dtype=np.uint32), size) for size in (1, 2)}


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length 1; texts without letters stay 0."""
    vectors = np.log1p(counts) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def cluster(vectors: np.ndarray, k: int, seed: int = 3, rounds: int = 15) -> np.ndarray:
    """Spherical k-means: up to ``k`` directions of length 1 that the vectors gather around."""
    draw = np.random.default_rng(seed)
    centres = vectors[draw.choice(len(vectors), min(k, len(vectors)), replace=False)]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == c].sum(axis=0) for c in np.unique(nearest)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in slices(batches, lower=True):
        counts = gram_counts(texts)
        rows = [row.tobytes() for row in counts.astype(np.float32)]
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(rows, pa.binary())], ["lang", "counts"])


Model = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def fit_centroids(languages: list[str], counts: np.ndarray, centroids: int) -> Model:
    """The weight of each n-gram, and the centroids with their languages and lowest cosines of members."""
    idf = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    vectors = _weighted(counts, idf)
    labels = np.array(languages)
    names, centres, limits = [], [], []
    for name in sorted(set(languages)):
        own = vectors[labels == name]
        found = cluster(own, centroids)
        names += [name] * len(found)
        centres.append(found)
        limits += [float(np.quantile((own @ found.T).max(axis=1), 0.01)) * 0.8] * len(found)
    return idf, np.concatenate(centres), np.array(names), np.array(limits)


def nearest_language(model: Model, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The language of the nearest centroid, its lead over other languages as 0 to 1, and whether it is too far."""
    idf, centres, names, limits = model
    near = _weighted(counts, idf) @ centres.T
    best = near.argmax(axis=1)
    others = np.where(names[None, :] == names[best][:, None], 0, near).max(axis=1)
    top = near[np.arange(len(near)), best]
    score = np.clip(top / np.maximum(top + others, 1e-9), 0, 1).astype(np.float64)
    return names[best], score, top < limits[best]


def _has_letter(text: str) -> bool:
    return any(found[0].isalpha() for found in _MAYBE_LETTER.finditer(text))


def _predict(model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, lower=True):
            names, score, far = nearest_language(model.value, gram_counts(texts))
            letters = np.array([_has_letter(t or "") for t in batch.column("text").to_pylist()], dtype=bool)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pc.if_else(pa.array(letters), pa.array(names.tolist(), pa.string()), UNKNOWN),
                    pa.array(np.where(letters, score, 0.0)),
                    pa.array(far | ~letters),
                ],
                ["doc_id", "lang_pred", "score", "rejected"],
            )

    return run


def identify_languages(
    docs: DataFrame, known: DataFrame, training_rows: int = TRAINING_ROWS, centroids: int = CENTROIDS
) -> DataFrame:
    """Predict the language of every whole text from ``text`` alone.

    Learns from about ``training_rows`` rows of ``known`` (``doc_id``, ``text``,
    ``lang``), the same number for each language within ``LANGUAGE_ROWS``, chosen by a
    hash of ``doc_id``; a language with fewer rows gives all. Each language gets up to ``centroids``
    centroids of its length-normalised TF-IDF vectors; a text takes the language of
    the centroid with the highest cosine.

    Returns one row for each row of ``docs``: ``doc_id``, ``lang_pred`` (a language of
    ``known``, or ``und`` for a null text or one without letters), ``score`` (0 to 1,
    the lead over the next language; 0 for ``und``), and ``rejected``: true where the
    text lies farther from the centroid than that language's texts do, so that
    the prediction should not be trusted. Rows of ``known`` that repeat a ``doc_id`` and language
    count as one, with one of their texts. Fails if ``known`` has no usable row.
    """
    usable = known.where("lang is not null and text is not null and doc_id is not null")
    ids = usable.select("lang", "doc_id").distinct()
    sizes = staged(ids.groupBy("lang").agg(F.count("*").alias("size")), "languages")
    each = min(max(training_rows // max(1, sizes.count()), LANGUAGE_ROWS[0]), LANGUAGE_ROWS[1])
    # Of a large language only about four times the rows needed are ranked.
    part = F.shiftrightunsigned(F.xxhash64("doc_id"), 33) / F.lit(2.0**31)
    first = ids.join(F.broadcast(sizes), "lang").where(part * F.col("size") <= 4 * each)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(part, "doc_id"))
    chosen = first.select("lang", "doc_id", rank.alias("rank")).where(F.col("rank") <= each).select("lang", "doc_id")
    texts = usable.join(F.broadcast(chosen), ["lang", "doc_id"]).groupBy("lang", "doc_id").agg(F.min("text").alias("text")).select("lang", "text")
    sample = texts.mapInArrow(_vectors, "lang string, counts binary").toPandas().sort_values(["lang", "counts"])
    if sample.empty:
        raise ValueError("no text with a known language to learn from")
    counts = np.frombuffer(b"".join(sample["counts"]), dtype=np.float32).reshape(len(sample), BUCKETS)
    model = docs.sparkSession.sparkContext.broadcast(fit_centroids(sample["lang"].tolist(), counts, centroids))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(_predict(model), "doc_id long, lang_pred string, score double, rejected boolean")
