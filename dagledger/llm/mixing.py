"""Mixing sources to target weights by subset-sum budget fitting.

Each source gets a budget in words. Its documents are counted by exact length;
a bounded-knapsack search over these counts finds how many documents of each
length meet the budget, and a seeded choice picks which ones.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dagledger.session import staged

#: Documents of one source and length that are ranked together.
RANKED_TOGETHER = 100_000
#: Words of each source's budget that the exact search fills.
SEARCHED_WORDS = 20_000


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def water_fill(sizes: np.ndarray, weights: np.ndarray, total: float, most: float) -> np.ndarray:
    """Share ``total`` by weight, none above ``most`` times its size; what that frees is shared again."""
    caps = most * sizes
    target = np.zeros(len(sizes))
    free = np.ones(len(sizes), dtype=bool)
    while free.any():
        share = (total - caps[~free].sum()) * weights / weights[free].sum()
        over = free & (share >= caps)
        if not over.any():
            target[free] = share[free]
            break
        free &= ~over
    target[~free] = caps[~free]
    return target


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths add up to ``budget``, or just below.

    Every length first gives its proportional share, so the choice keeps the
    source's mix of lengths. Single documents in seeded order bring the rest
    near ``SEARCHED_WORDS``; an exact bounded knapsack over the documents still
    free then fills it.
    """
    total = int((lengths * counts).sum())
    if total == 0:
        return np.zeros(len(lengths), dtype=np.int64)
    budget = min(budget, total)
    taken = np.array([int(c) * budget // total for c in counts], dtype=np.int64)
    rest = budget - int((lengths * taken).sum())
    for i in np.random.default_rng(seed).permutation(len(lengths)):
        if 0 < lengths[i] <= rest - SEARCHED_WORDS and taken[i] < counts[i]:
            taken[i] += 1
            rest -= int(lengths[i])
    reached, steps = 1, []
    fits = (1 << (rest + 1)) - 1
    for i in np.flatnonzero((lengths > 0) & (lengths <= rest) & (taken < counts)):
        left, part = min(int(counts[i] - taken[i]), rest // int(lengths[i])), 1
        while left > 0 and not reached >> rest & 1:
            part = min(part, left)
            steps.append((i, part, reached))
            reached |= (reached << part * int(lengths[i])) & fits
            left, part = left - part, part * 2
    at = reached.bit_length() - 1
    for i, part, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += part
            at -= part * int(lengths[i])
    return taken


def _plan(seed: int) -> Callable:
    def run(source: pd.DataFrame) -> pd.DataFrame:
        source = source.sort_values("size", ignore_index=True)
        lengths, counts = source["size"].to_numpy(), source["n"].to_numpy()
        rounds, budget = divmod(round(source["target"][0]), max(1, int((lengths * counts).sum())))
        return source.assign(rounds=rounds, extra=fit_budget(lengths, counts, budget, seed))[
            ["source_key", "size", "n", "rounds", "extra"]
        ]

    return run


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2, seed: int = 7
) -> DataFrame:
    """Say how often each document enters a mix whose sources follow target weights.

    A document's size is its number of words. Sources in code-point order, null
    last, take the ``weights`` in turn and share ``share`` times all words; no
    target exceeds ``most`` times its source's size. A source is taken whole as
    often as it fits; the rest of its target is met by single documents,
    each taken at most once more.

    Reads ``doc_id``, ``source`` and ``text``; other columns are ignored. Returns one
    row for each row of ``docs``: ``doc_id``, ``size``, ``source_size``, ``target`` (of
    the document's source), ``taken``, the words the mix takes from it, repeats
    counted, and ``copies``, how often it is taken. A null text or one without
    words has size 0. Repeated rows count as documents of their own. The result
    depends on ``seed`` and the rows, not on how they are partitioned.

    One row for each source comes to the driver, as a list of sources with
    weights does anyway; one row for each source and length goes to a task.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("~"))
    sized = docs.select("doc_id", key.alias("source_key"), word_count(F.col("text")).alias("size"))
    rows = staged(sized, "sizes")
    by_length = rows.groupBy("source_key", "size").agg(F.count("*").alias("n"))
    sources = by_length.groupBy("source_key").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")).toPandas()
    sources = sources.sort_values("source_key", key=lambda k: k.str.encode("utf-8"), ignore_index=True)
    sizes = sources["source_size"].to_numpy(dtype=float)
    sources["target"] = water_fill(sizes, np.resize(np.array(weights, dtype=float), len(sizes)), share * sizes.sum(), most)
    spark = docs.sparkSession
    totals = spark.createDataFrame(sources, "source_key string, source_size long, target double")
    plan = by_length.join(totals, "source_key").groupBy("source_key").applyInPandas(
        _plan(seed), "source_key string, size long, n long, rounds long, extra long"
    )
    return _take(rows, staged(plan, "mix-plan"), totals, seed)


def _take(rows: DataFrame, plan: DataFrame, totals: DataFrame, seed: int) -> DataFrame:
    """Choose ``extra`` documents of each source and length by a seeded hash.

    Groups above ``RANKED_TOGETHER`` documents are cut into hash ranges; whole
    ranges are taken or left, and only within one is a rank needed.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    ranges = F.ceil(F.col("n") / RANKED_TOGETHER)
    placed = rows.join(plan, ["source_key", "size"]).withColumns(
        {"order": order, "range": F.floor((F.shiftrightunsigned(order, 33) / F.lit(2.0**31)) * ranges)}
    )
    group = ["source_key", "size", "range"]
    before = Window.partitionBy("source_key", "size").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    filled = placed.groupBy(*group).agg(F.count("*").alias("here")).select(*group, F.coalesce(F.sum("here").over(before), F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy(*group).orderBy("order", "doc_id"))
    chosen = placed.join(filled, group).withColumn(
        "copies", F.col("rounds") + (F.col("before") + rank <= F.col("extra")).cast("long")
    )
    return chosen.join(F.broadcast(totals), "source_key").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )
