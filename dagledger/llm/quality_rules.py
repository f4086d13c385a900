"""Readable quality rules, learned from labelled documents as a decision list.

Sequential covering: a rule is grown condition by condition until it covers
almost only bad documents, pruned on documents that growing has not seen, and
kept if it still holds there; then the search goes on with what it leaves. The
result is an ordered Spark conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dagledger.llm.text_statistics import COUNTS, labelled_sample, shares, text_statistics
from dagledger.session import staged

TRAINING_ROWS = 20_000
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, data: pd.DataFrame) -> np.ndarray:
        values = data[self.feature].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        return F.col(self.feature) > self.threshold if self.above else F.col(self.feature) <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _covered(rule: Rule, data: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([c.holds(data) for c in rule], initial=True) & np.ones(len(data), dtype=bool)


def _grow(data: pd.DataFrame, bad: np.ndarray, max_conditions: int) -> Rule:
    """Add the condition with the highest information gain until no good document is covered."""
    rule: Rule = ()
    inside = np.ones(len(data), dtype=bool)
    while len(rule) < max_conditions and (inside & ~bad).any():
        p, n = (inside & bad).sum(), (inside & ~bad).sum()
        best, gain = None, 1e-9
        for feature in data.columns:
            values = data[feature].to_numpy()[inside]
            for threshold in np.unique(np.quantile(values, np.linspace(0, 1, 41))):
                for above in (True, False):
                    covers = values > threshold if above else values <= threshold
                    hit, miss = (covers & bad[inside]).sum(), (covers & ~bad[inside]).sum()
                    if hit and (value := hit * (np.log2(hit / (hit + miss)) - np.log2(p / (p + n)))) > gain:
                        best, gain = Condition(feature, above, float(threshold)), value
        if best is None:
            break
        rule += (best,)
        inside &= best.holds(data)
    return rule


def _prune(rule: Rule, data: pd.DataFrame, bad: np.ndarray) -> Rule:
    """Keep the beginning of the rule that separates unseen documents best."""

    def worth(part: Rule) -> float:
        inside = _covered(part, data)
        p, n = (inside & bad).sum(), (inside & ~bad).sum()
        return (p - n) / max(p + n, 1)

    return max((rule[: k + 1] for k in range(len(rule))), key=worth, default=())


def learn_rules(
    data: pd.DataFrame, bad: np.ndarray, precision: float = 0.95, max_rules: int = 20, max_conditions: int = 4, seed: int = 5
) -> list[Rule]:
    """Rules that cover bad documents, in the order found; each is right for ``precision`` of unseen ones it covers."""
    order = np.random.default_rng(seed).random(len(data)) < 2 / 3
    rules: list[Rule] = []
    left = np.ones(len(data), dtype=bool)
    while len(rules) < max_rules:
        grow, check = left & order, left & ~order
        if not (grow & bad).any():
            break
        rule = _prune(_grow(data[grow], bad[grow], max_conditions), data[check], bad[check])
        inside = _covered(rule, data) & check
        if not rule or (inside & bad).sum() < max(1, precision * inside.sum()):
            break
        rules.append(rule)
        left &= ~_covered(rule, data)
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The decision list as a Spark expression: false at the first rule that holds, true if none does."""
    kept = F.lit(True)
    for rule in reversed(rules):
        condition = rule[0].column()
        for more in rule[1:]:
            condition &= more.column()
        kept = F.when(condition, False).otherwise(kept)
    return kept


def apply_quality_rules(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Judge every text by two fixed rules and a learned decision list.

    A text fails the fixed rules (``base_failed``) with fewer than ``MIN_WORDS``
    words, or if more than ``MAX_REPEATED_PERCENT`` percent of them lie in repeated
    five-word windows. The list is learned from at most ``training_rows``
    documents that ``labels`` (``doc_id``, ``quality`` 0 or 1) covers and that pass
    the fixed rules. Returns ``doc_id``, the counts of ``text_statistics``, ``base_failed``
    and ``kept``, one row for each row of ``docs``. Null and empty texts have no
    words and fail. Without labels only the fixed rules decide.
    """
    rows = staged(text_statistics(docs), "statistics")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    featured = rows.withColumn("base_failed", failed).withColumns(shares())
    names = list(shares())
    sample = labelled_sample(featured.where("not base_failed"), labels, names, training_rows).toPandas()
    rules = learn_rules(sample[names], sample["quality"].to_numpy() == 0)
    return featured.withColumn("kept", ~F.col("base_failed") & verdict(rules)).select("doc_id", *COUNTS, "base_failed", "kept")
