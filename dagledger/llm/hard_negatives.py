"""Hard negatives for training embeddings: rows of another label that score nearly as high as a positive.

Scores are exact integer inner products. A residue number system computes them
with the fast matrix product for 32-bit floats: the components are reduced modulo a
few small primes, so small that every product of the reduced matrices is an exact
float, and Chinese remaindering puts the signed scores together again.

Anchors are taken in blocks of bounded size. Each block goes to all tasks, which
read the rows where they lie and keep only the best few for each anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dagledger.session import staged

#: Bytes of reduced anchors that one block holds.
BLOCK_BYTES = 16 << 20
#: Scores that a task computes at once, 8 bytes each.
TILE = 1 << 21
#: Components that one matrix product sums up; longer vectors take several products.
_WIDTH = 4096
#: Sums of reduced products stay below this, where 32-bit floats are exact.
_EXACT = 1 << 23
_FOUND = ["anchor", "slot", "vec_id", "score"]
_MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def primes_for(bound: int, width: int) -> list[int]:
    """Odd primes for scores of up to ``bound`` either way and sums over ``width`` components, largest first."""
    most = min(int(2 * (_EXACT / width) ** 0.5), 4096)
    chosen, product = [], 1
    for p in range(most - 1 + most % 2, 2, -2):
        if all(p % q for q in range(3, int(p**0.5) + 1, 2)):
            chosen.append(p)
            product *= p
            if product > 4 * bound:
                return chosen
    raise ValueError(f"no set of small primes covers scores of {bound}")


def reduced(components: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """The components modulo each prime, from minus half to half of it, as 32-bit floats."""
    rests = (components % p for p in primes)
    return [(r - p * (r > p // 2)).astype(np.float32) for r, p in zip(rests, primes)]


def exact_scores(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """All inner products of two reduced sets of rows, as 64-bit integers."""
    score, product = None, 1
    for a, b, p in zip(left, right, primes):
        rest = np.zeros((len(a), len(b)), dtype=np.float32)
        for at in range(0, a.shape[1], _WIDTH):
            part = a[:, at : at + _WIDTH] @ b[:, at : at + _WIDTH].T
            rest += part - p * np.rint(part / p)
        rest = rest.astype(np.int64)
        if score is None:
            score = rest
        else:
            digit = (rest - score) % p * pow(product, -1, p) % p
            digit -= p * (digit > p // 2)
            score = score + digit * np.int64(product)
        product *= p
    return score


@dataclass
class Anchors:
    """A block of anchors, and for each of its slots the lowest and highest score that counts."""

    ids: np.ndarray
    labels: np.ndarray
    components: list[np.ndarray]
    lowest: np.ndarray
    highest: np.ndarray


class Best:
    """The highest-scoring rows of every slot seen so far, ties by smaller id, each id once."""

    def __init__(self, anchors: Anchors, many: int):
        self._many = many
        self.least = anchors.lowest.copy()
        self._kept = np.empty((3, 0), dtype=np.int64)

    def add(self, slots: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        slot, row, score = np.concatenate((self._kept, np.stack((slots, ids, scores))), axis=1)
        order = np.lexsort((-score, row, slot))
        slot, row, score = slot[order], row[order], score[order]
        once = np.r_[True, (slot[1:] != slot[:-1]) | (row[1:] != row[:-1])][: len(slot)]
        slot, row, score = slot[once], row[once], score[once]
        order = np.lexsort((row, -score, slot))
        slot, row, score = slot[order], row[order], score[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        self._kept = np.stack((slot, row, score))[:, rank < self._many]
        full = rank == self._many - 1
        self.least.reshape(-1)[slot[full]] = score[full]

    def rows(self, anchors: Anchors) -> pa.RecordBatch:
        slot, row, score = self._kept
        anchor, number = np.divmod(slot, anchors.lowest.shape[1])
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (anchors.ids[anchor], number, row, score)], _FOUND)


def _matrix(column: pa.ListArray, size: int) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter ones are filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), size), dtype=np.int64)
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _search(block, primes: list[int], size: int, many: int, same_label: bool) -> Callable:
    """Compare rows with a block of anchors; each task returns the best ``many`` rows for every slot of its own rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors(*block.value)
        best = Best(anchors, many)
        slots = anchors.lowest.shape[1]
        for batch in batches:
            step = max(1, TILE // max(1, min(len(anchors.ids), 1024)))
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                ids, labels = part.column("vec_id").to_numpy(), part.column("label").to_numpy()
                rows = reduced(_matrix(part.column("components"), size), primes)
                for top in range(0, len(anchors.ids), 1024):
                    here = slice(top, top + 1024)
                    scores = exact_scores([a[here] for a in anchors.components], rows, primes)
                    fit = (anchors.labels[here, None] == labels) == same_label
                    fit &= anchors.ids[here, None] != ids
                    for slot in range(slots):
                        good = fit & (scores >= best.least[here, slot, None]) & (scores <= anchors.highest[here, slot, None])
                        anchor, row = np.nonzero(good)
                        if len(row):
                            best.add((anchor + top) * slots + slot, ids[row], scores[anchor, row])
        yield best.rows(anchors)

    return run


def _best_of_all(found: DataFrame, many: int) -> DataFrame:
    """Merge what the tasks found, with ``rank`` from 1."""
    once = found.groupBy("anchor", "slot", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= many)


def percent_of(scores: np.ndarray, percent: int) -> np.ndarray:
    """``percent`` hundredths of integer scores, rounded down, without leaving 64 bits."""
    whole, rest = np.divmod(scores, 100)
    return percent * whole + percent * rest // 100


def _mine_block(rows: DataFrame, own: DataFrame, primes: list[int], size: int, positives: int, negatives: int, window: tuple[int, int]) -> DataFrame:
    spark = rows.sparkSession
    one_each = own.groupBy("vec_id").agg(F.min(F.struct("label", "components")).alias("row")).orderBy("vec_id")
    table = one_each.select("vec_id", "row.*").toArrow().combine_chunks()
    ids, labels = (table.column(c).to_numpy() for c in ("vec_id", "label"))
    components = reduced(_matrix(table.column("components").combine_chunks(), size), primes)

    def search(lowest: np.ndarray, highest: np.ndarray, many: int, same_label: bool) -> DataFrame:
        block = spark.sparkContext.broadcast((ids, labels, components, lowest, highest))
        found = rows.select("vec_id", "label", "components").mapInArrow(
            _search(block, primes, size, many, same_label), "anchor long, slot long, vec_id long, score long"
        )
        return staged(_best_of_all(found, many), "best-scores")

    ends = np.iinfo(np.int64)
    alike = search(np.full((len(ids), 1), ends.min), np.full((len(ids), 1), ends.max), positives, True)
    alike = alike.select("anchor", (F.col("rank") - 1).cast("long").alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    anchor, slot, score = (c.to_numpy() for c in alike.select("anchor", "slot", "positive_score").toArrow().columns)
    lowest, highest = np.full((len(ids), positives), ends.max), np.full((len(ids), positives), ends.min)
    at = np.searchsorted(ids, anchor), slot
    lowest[at], highest[at] = -percent_of(-score, window[0]), percent_of(score, window[1])
    return search(lowest, highest, negatives, False).join(alike, ["anchor", "slot"])


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    lowest_percent: int = 50,
    highest_percent: int = 95,
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its positives, find the highest-scoring rows of other labels within a window.

    Reads ``vec_id``, ``label`` and ``embedding`` of ``vectors``; other columns are ignored.
    Components are multiplied by ``scale`` and rounded down; the score of two rows is the inner
    product of these integers. Rows for which ``is_anchor`` holds are compared with all rows.
    An anchor's positives are its ``positives`` highest-scoring other rows of the same label. A
    negative has another label and a score of ``lowest_percent`` to ``highest_percent`` of the
    positive's. Equal scores are ordered by smaller ``vec_id``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``; anchors or positives without a negative have no row. Rows without an id or
    label, and vectors that are null or hold a null or non-finite component, take no part, nor do
    vectors so long that a score might not fit into 64 bits. Shorter vectors count as filled up with zeros.
    Repeated rows count once: an id is listed once with its highest score.
    """
    spark = vectors.sparkSession
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    components = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    length = F.aggregate("components", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    rows = vectors.where(usable & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), components.alias("components")
    )
    rows = staged(rows.withColumn("length", length).where(F.col("length") < 2.0**60), "vectors")
    anchors = rows.where("is_anchor")
    size, longest = rows.agg(F.max(F.size("components")), F.max("length")).first()
    count = anchors.count()
    size = max(size or 0, 1)
    primes = primes_for(int(longest or 0) + 1, min(size, _WIDTH))
    blocks = -(-count * size * len(primes) * 4 // BLOCK_BYTES)
    mined = spark.createDataFrame([], _MINED)
    for number in range(blocks):
        own = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number)
        found = _mine_block(rows, own, primes, size, positives, negatives, (lowest_percent, highest_percent))
        mined = mined.union(
            found.select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        )
    return mined
