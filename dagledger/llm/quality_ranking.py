"""Document quality as a ranking learned from preference pairs (Bradley-Terry)."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dagledger.llm.text_statistics import labelled, shares, text_statistics
from dagledger.operators.quantiles import exact_quantiles
from dagledger.session import staged

CUT_SCORE = 0.7


def level_sums(data: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums over the documents of about the same level (``data @ weights``), one row for each level that occurs.

    A row holds the upper triangle of the products of (1, features): the number of documents,
    the sums of their features and those of all products of two features. Levels are about 1/64 apart
    near 0 and wider where they are large, so there are at most some thousands.
    """
    levels = np.rint(64 * np.arcsinh(data @ weights)).astype(np.int64)
    order = np.argsort(levels, kind="stable")
    found, starts = np.unique(levels[order], return_index=True)
    row = np.column_stack((np.ones(len(data)), data))[order]
    i, j = np.triu_indices(row.shape[1])
    return found, np.add.reduceat(row[:, i] * row[:, j], starts)


def _newton(sums: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], size: int, penalty: float) -> np.ndarray:
    """Minimise the mean logistic loss of all pairs, given the sums of better and worse documents for any weights.

    The loss of a pair depends on its two levels alone, so documents of one level are paired together.
    """
    i, j = np.triu_indices(size + 1)
    weights = np.zeros(size)
    for _ in range(50):
        counts, means, squares = [], [], []
        for rows in sums(weights):
            table = np.zeros((len(rows), size + 1, size + 1))
            table[:, i, j] = table[:, j, i] = rows
            counts.append(table[:, 0, 0])
            means.append(table[:, 0, 1:] / table[:, 0, :1])
            squares.append(table[:, 1:, 1:] / table[:, :1, :1])
        gap = (means[0] @ weights)[:, None] - (means[1] @ weights)[None, :]
        chance = 1 / (1 + np.exp(np.clip(gap, -30, 30)))
        pairs = np.outer(counts[0] / counts[0].sum(), counts[1] / counts[1].sum())
        pull, bend = pairs * chance, pairs * chance * (1 - chance)
        slope = penalty * weights - pull.sum(axis=1) @ means[0] + pull.sum(axis=0) @ means[1]
        cross = means[0].T @ bend @ means[1]
        own = sum(np.tensordot(bend.sum(axis=1 - k), squares[k], 1) for k in (0, 1))
        step = np.linalg.solve(own - cross - cross.T + penalty * np.eye(size), slope)
        weights = weights - step
        if np.abs(step).max() < 1e-3:
            break
    return np.round(weights, 6)


def fit_preferences(better: np.ndarray, worse: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights under which better documents outscore worse ones, learned from all pairs of one of each."""
    return _newton(lambda weights: (level_sums(better, weights)[1], level_sums(worse, weights)[1]), better.shape[1], penalty)


def fit_stored_preferences(known: DataFrame, names: list[str], centre: np.ndarray, spread: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """:func:`fit_preferences` for a table of any size, with ``quality`` 1 for better documents and the features ``names``.

    Features are taken less ``centre`` and divided by ``spread``. Tasks add up their documents by level, and only
    the sums of the levels leave them.
    """
    columns = [f"s{k}" for k in range((len(names) + 1) * (len(names) + 2) // 2)]

    def sums(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                data = (np.column_stack([batch.column(n).to_numpy() for n in names]) - centre) / spread
                good = batch.column("quality").to_numpy() == 1
                for kind in (True, False):
                    if (good == kind).any():
                        levels, rows = level_sums(data[good == kind], weights)
                        yield pa.RecordBatch.from_arrays([pa.array([kind] * len(levels)), pa.array(levels), *map(pa.array, rows.T.copy())], ["good", "level", *columns])

        parts = known.mapInArrow(add_up, "good boolean, level long, " + ", ".join(f"{c} double" for c in columns))
        total = parts.groupBy("good", "level").agg(*(F.sum(c).alias(c) for c in columns)).toPandas().sort_values("level")
        return tuple(total.loc[total["good"] == kind, columns].to_numpy() for kind in (True, False))

    return _newton(sums, len(names), penalty)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every text from 0 to 1 by how likely it is of good quality.

    Learns from all documents that ``labels`` (``doc_id``, ``quality`` 0 or 1)
    covers. Features are shares of symbols, repetitions, capitals and the like. The cut
    lies at the quantile of their scores below which the share of documents equals the
    share labelled 0; it is mapped to ``CUT_SCORE``. Returns ``doc_id``, ``score`` and
    ``predicted`` (1 from the cut on), one row for each row of ``docs``; null and empty
    texts are scored as having no words. Where all labels are of one kind, every text
    scores as they do, 0 or 1; without any label all score 1, so that none is rejected.
    """
    features = shares()
    names = list(features)
    rows = staged(text_statistics(docs).select("doc_id", *(c.cast("double").alias(n) for n, c in features.items())), "features")
    known = staged(labelled(rows, labels).select("quality", *names), "labelled-features")
    total = known.agg(
        F.count("*").alias("n"), F.count_if(F.col("quality") == 1).alias("good"),
        *(F.avg(n).alias(f"{n}_mean") for n in names), *(F.stddev_pop(n).alias(f"{n}_spread") for n in names),
    ).first()
    if total["good"] in (0, total["n"]):
        only = int(total["good"] == total["n"])
        return rows.select("doc_id", F.lit(float(only)).alias("score"), F.lit(only).alias("predicted"))
    centre, spread = (np.array([total[f"{n}_{part}"] for n in names]) for part in ("mean", "spread"))
    weights = fit_stored_preferences(known, names, centre, spread + 1e-9) / (spread + 1e-9)
    level = sum((F.col(n) * float(w) for n, w in zip(names, weights, strict=True)), F.lit(0.0))
    share = (total["n"] - total["good"] - 0.5) / (total["n"] - 1)
    cut = exact_quantiles(known.select(level.alias("level")), [], "level", {"cut": share}).first()["cut"]
    score = 1 / (1 + F.exp(F.lit(cut) - level) * ((1 - CUT_SCORE) / CUT_SCORE))
    return rows.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= CUT_SCORE).cast("int"))
