"""Hard negatives against a plain search, and exact scores. The vectors are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dagledger.llm import hard_negatives
from dagledger.llm.hard_negatives import exact_scores, mine_hard_negatives, percent_of, primes_for, reduced

SCHEMA = "vec_id long, embedding array<double>, label int, score long, anchor string"


@pytest.mark.parametrize(("size", "largest"), [(1, 2**29), (64, 135), (64, 10**8), (5000, 3000)])
def test_scores_are_exact(size, largest):
    rng = np.random.default_rng(size)
    a, b = (rng.integers(-largest, largest + 1, (7, size)) for _ in range(2))
    primes = primes_for(largest * largest * size, min(size, 4096))
    assert (exact_scores(reduced(a, primes), reduced(b, primes), primes) == a @ b.T).all()


def test_percent_rounds_down_for_either_sign():
    scores = [-201, -1, 0, 1, 99, 12345, 2**61]
    assert percent_of(np.array(scores), 95).tolist() == [95 * s // 100 for s in scores]


def expected(rows, anchors):
    usable = {
        i: ([math.floor(256 * x) for x in v], label)
        for i, v, label, *_ in rows
        if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    out = set()
    for a in anchors & usable.keys():
        score = {i: sum(x * y for x, y in zip(usable[a][0], v)) for i, (v, _) in usable.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if usable[i][1] == usable[a][1]][:5]:
            fits = [i for i in order if usable[i][1] != usable[a][1] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out |= {(a, p, rank, n, score[p], score[n]) for rank, n in enumerate(fits[:3], 1)}
    return out


@pytest.mark.parametrize("block_bytes", [16 << 20, 600])
def test_equals_a_plain_search(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", block_bytes)
    rng = random.Random(5)
    # Few different components, so that many scores are equal.
    rows = [(i, [rng.choice((-0.5, 0.1, 0.25, 0.7)) for _ in range(8)], rng.randrange(3), 0, "own") for i in range(300)]
    rows += [(300, None, 1, 0, ""), (310, [None] * 8, 1, 0, ""), (320, [math.nan] * 8, 1, 0, ""), (330, [math.inf] * 8, 1, 0, "")]
    rows += [(340, [0.5] * 8, None, 0, ""), (350, [], 2, 0, ""), (360, [0.7] * 5, 1, 0, ""), rows[17], rows[20]]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(rows, set(range(0, 400, 10)))


def test_no_rows_and_no_anchors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, F.col("vec_id") == 0).count() == 0
    one = spark.createDataFrame([(1, [0.5], 1, 0, "")], SCHEMA)
    assert mine_hard_negatives(one, F.lit(None).cast("boolean")).count() == 0
    assert mine_hard_negatives(one, F.lit(True)).count() == 0
