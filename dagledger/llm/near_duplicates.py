"""Groups of near-identical documents by SuperMinHash.

Every document becomes the set of its word shingles. SuperMinHash signatures
propose which documents may be alike, full shingle sets decide, and connected
documents form groups. Exact copies are folded into one representative first,
and only links needed to connect a group leave a task, so thousands of copies
cost no more than their number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dagledger.llm.components import connected_components
from dagledger.llm.joins import beside_texts
from dagledger.llm.textarrays import IS_SPACE, lists, mix, shingle_sets, slices
from dagledger.session import staged

BANDS = 24
BAND_ROWS = 6
#: Shingles that one comparison task holds for each of its two sides (8 bytes each).
TASK_SHINGLES = 750_000
_ELEMENTS = 100_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def signatures(shingles: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """SuperMinHash signatures of many sets, one row of ``size`` values for each.

    Each shingle visits the slots in its own random order and offers slot
    number ``j`` of that order the value ``j`` plus a random fraction; a slot
    keeps its smallest offer. Once all slots of a set hold values below ``j``,
    later offers cannot win and the set is done, mostly after a few steps. The
    share of equal slots in two signatures estimates the Jaccard similarity
    with less variance than independent hash functions give.
    """
    out = np.full((len(bounds) - 1, size), np.inf)
    flat = out.reshape(-1)
    owners = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    for at in range(0, len(shingles), _ELEMENTS):
        state, owner = shingles[at : at + _ELEMENTS], owners[at : at + _ELEMENTS]
        order = np.tile(np.arange(size, dtype=np.uint8), (len(state), 1))
        rows = np.arange(len(state))
        for j in range(size):
            open_sets = out[owner[0] : owner[-1] + 1].max(axis=1) >= j
            alive = open_sets[owner - owner[0]]
            if not alive.all():
                state, owner, rows = state[alive], owner[alive], rows[alive]
            if not len(state):
                break
            state = mix(state + _STEP)
            pick = j + (((state & np.uint64(0xFFFFFFFF)) * np.uint64(size - j)) >> np.uint64(32)).astype(np.int64)
            slot = order[rows, pick]
            order[rows, pick] = order[rows, j]
            np.minimum.at(flat, owner * size + slot, j + (state >> np.uint64(32)) * 2.0**-32)
    return out


def _fingerprint(shingle_words: int, bands: int, band_rows: int) -> Callable:
    """For each text: its number of shingles, a 128-bit key of the whole set, and a hash for each band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            shingles, bounds = shingle_sets(texts.pieces(IS_SPACE, lower=True), shingle_words)
            sizes = np.diff(bounds)
            keys = []
            for salt in (1, 2):
                total = np.concatenate(([0], np.cumsum(mix(shingles + np.uint64(salt)), dtype=np.uint64)))
                keys.append((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64))
            slots = signatures(shingles, bounds, bands * band_rows).view(np.uint64).reshape(len(sizes), bands, band_rows)
            band = np.tile(np.arange(bands, dtype=np.uint64), (len(sizes), 1))
            for k in range(band_rows):
                band = mix(band * _STEP + slots[:, :, k])
            columns = [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), *map(pa.array, keys)]
            columns.append(lists(band.view(np.int64).reshape(-1), np.arange(len(sizes) + 1) * bands))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "key_a", "key_b", "bands"])

    return run


def _shingles(shingle_words: int) -> Callable:
    """Replace the text by its set of shingles; other columns stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            shingles, bounds = shingle_sets(texts.pieces(IS_SPACE, lower=True), shingle_words)
            kept = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, lists(shingles.view(np.int64), bounds)], [*kept.schema.names, "shingles"]
            )

    return run


def connecting_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the sets exactly as all pairs with ``percent`` similarity or more would.

    One set at a time is compared with all others. The most typical set goes
    first, since copies resemble their original more than each other; after
    that only sets outside the largest group still need comparing.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    values, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    typical = np.add.reduceat(counts[codes], starts) / sizes
    group = np.arange(len(sets))
    waiting = np.ones(len(sets), dtype=bool)
    links = []
    at = int(np.argmax(typical))
    member = np.zeros(len(values), dtype=np.int32)
    while True:
        waiting[at] = False
        own = codes[starts[at] : starts[at] + sizes[at]]
        member[own] = 1
        common = np.add.reduceat(member[codes], starts)
        member[own] = 0
        alike = 100 * common >= percent * (sizes[at] + sizes - common)
        for other in np.unique(group[alike & (group != group[at])]):
            links.append((int(ids[at]), int(ids[np.flatnonzero(alike & (group == other))[0]])))
            group[group == other] = group[at]
        left = np.flatnonzero(waiting & (group != np.bincount(group).argmax()))
        if not len(left):
            return links
        at = int(left[np.argmax(typical[left])])


def _link(percent: int) -> Callable:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, family in rows.groupby("family", sort=False):
            links += connecting_links(family["doc_id"].to_numpy(), list(family["shingles"]), percent)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return run


def _candidate_families(members: DataFrame) -> DataFrame:
    """Representatives that share a band with another one, with the ``family`` that such sharing connects."""
    buckets = members.where("doc_id = same_as").select("doc_id", F.explode("bands").alias("band")).distinct()
    shared = buckets.groupBy("band").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    links = buckets.join(shared, "band").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    return connected_components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))


def _comparisons(families: DataFrame) -> DataFrame:
    """Deal the documents of each family to comparison tasks of bounded size.

    A family of up to ``TASK_SHINGLES`` shares its task with other small ones.
    A larger one is cut into parts, and every two parts meet in one task.
    """
    weight = families.groupBy("family").agg(F.sum("n_shingles").alias("weight"))
    total = weight.agg(F.sum("weight")).first()[0] or 0
    pools = total // TASK_SHINGLES + 1
    parts = F.ceil(F.col("weight") / TASK_SHINGLES).cast("int")
    dealt = families.join(weight, "family").select(
        "doc_id", "family", parts.alias("parts"), F.pmod(F.xxhash64("doc_id"), parts).cast("int").alias("part")
    )
    alone = F.array(F.struct(F.pmod(F.xxhash64("family"), F.lit(pools)).alias("task"), F.lit(-1).alias("one"), F.lit(-1).alias("two")))
    meets = F.transform(
        F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("part")),
        lambda q: F.struct(F.col("family").alias("task"), F.least(q, "part").alias("one"), F.greatest(q, "part").alias("two")),
    )
    return dealt.select("doc_id", "family", F.when(F.col("parts") == 1, alone).otherwise(meets).alias("meets"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Reads ``doc_id`` (an integer) and ``text``; other columns are ignored.
    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text of fewer than ``shingle_words`` words is one shingle; a null text or
    one without words has none and is alone. Returns one row for each row of
    ``docs``: ``doc_id``, ``n_shingles``, and ``component_id``, the smallest
    ``doc_id`` that chains of similar documents reach. Repeated rows are copies
    of each other. Rows without ``doc_id`` get a null ``component_id``.
    """
    prints = docs.select("doc_id", "text").mapInArrow(
        _fingerprint(shingle_words, bands, band_rows),
        "doc_id long, n_shingles long, key_a long, key_b long, bands array<long>",
    )
    prints = staged(prints, "fingerprints")
    key = ["n_shingles", "key_a", "key_b"]
    copies = prints.where("n_shingles > 0 and doc_id is not null").groupBy(*key).agg(F.min("doc_id").alias("same_as"))
    members = staged(
        prints.join(copies, key, "left").select(
            "doc_id", "n_shingles", "same_as", F.expr("if(doc_id = same_as, bands, null)").alias("bands")
        ),
        "members",
    )
    sizes = members.where("doc_id = same_as").select("doc_id", "n_shingles").distinct()
    families = staged(_candidate_families(members).join(sizes, "doc_id"), "families")
    comparisons = beside_texts(staged(_comparisons(families), "comparisons"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(comparisons, "doc_id")
    sets = texts.mapInArrow(
        _shingles(shingle_words),
        "doc_id long, family long, meets array<struct<task long, one int, two int>>, shingles array<long>",
    )
    links = (
        sets.where(F.size("shingles") > 0).select("doc_id", "family", "shingles", F.explode("meets").alias("meet"))
        .groupBy("meet.task", "meet.one", "meet.two")
        .applyInPandas(_link(percent), "a long, b long")
    )
    groups = connected_components(links).withColumnRenamed("node", "same_as")
    return members.join(groups, "same_as", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "same_as", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group of near duplicates, with all its columns.

    Of rows that repeat a ``doc_id`` one stays. Rows without ``doc_id`` cannot be told
    apart and all stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, percent).where("doc_id is not null")
    by_id = groups.groupBy("doc_id").agg(F.min("component_id").alias("component_id"), F.count("*").alias("n"))
    decided = staged(by_id.where("n > 1 or doc_id <> component_id"), "duplicates")
    single = docs.join(beside_texts(decided), "doc_id", "left_anti").select(docs.columns)
    repeated = beside_texts(staged(decided.where("doc_id = component_id").select("doc_id"), "repeated"))
    return single.union(docs.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))
