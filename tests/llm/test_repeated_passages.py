"""Repeated passages against a plain search for every window. The texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from dagledger.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, kept string, row_a long, runs long"


def expected(texts: list[str | None], window: int) -> list[tuple[bytes, int, int]]:
    raw = [(t or "").encode() for t in texts]
    starts = Counter(t[i : i + window] for t in raw for i in range(len(t) - window + 1))
    out = []
    for t in raw:
        gone = [False] * len(t)
        for i in range(len(t) - window + 1):
            if starts[t[i : i + window]] > 1:
                gone[i : i + window] = [True] * window
        runs = sum(g and not before for before, g in zip([False, *gone], gone))
        out.append((bytes(b for b, g in zip(t, gone) if not g), sum(gone), runs))
    return out


def prose(rng: random.Random, size: int, letters: str = "abcdefgh ") -> str:
    return "".join(rng.choices(letters, k=size))


@pytest.mark.parametrize("window", [100, 400])
def test_removes_exactly_the_bytes_of_repeated_windows(spark, window):
    rng = random.Random(window)
    shared, long = prose(rng, 700), prose(rng, 3000)
    texts = [
        None, "", "short", prose(rng, window - 1), prose(rng, window),
        prose(rng, 900) + shared[:window] + prose(rng, 50), shared[: window - 1] + "!" + prose(rng, 500),
        shared, prose(rng, 300) + shared[200:] + prose(rng, 10) + shared[100:],
        long, long[:1500] + "#" + long[1501:], long[7:2000] * 2, "ab" * 600, "z" * 1300,
        prose(rng, 600, "äöü漢字") + shared + prose(rng, 600, "äöü漢字"), long,
    ]
    docs = spark.createDataFrame([(None if k == 7 else k, t, "own", 1, 2) for k, t in enumerate(texts)], SCHEMA)
    got = remove_repeated_passages(docs, window).collect()
    found = sorted((r.doc_id or 7, (bytes(r.kept), r.n_removed, r.n_runs)) for r in got if r.doc_id != 0)
    assert found == list(enumerate(expected(texts, window)))[1:]
    assert {r.runs for r in got} == {2} and got[0].text == texts[got[0].doc_id]


def test_repeated_rows_lose_what_they_share_and_short_ones_nothing(spark):
    text = prose(random.Random(3), 500)
    got = remove_repeated_passages(spark.createDataFrame([(1, text), (1, text), (2, "few"), (2, "few")], "doc_id long, text string"))
    assert sorted((r.doc_id, r.n_removed) for r in got.collect()) == [(1, 500), (1, 500), (2, 0), (2, 0)]


def test_very_long_texts_are_cut_into_blocks_without_losing_windows(spark):
    rng = random.Random(4)
    filler, passage = prose(rng, 700_000), prose(rng, 1000)
    parts = [filler[:100], filler[100:524_000], filler[524_000:699_000], filler[699_000:]]
    # Different letters around each copy keep the repeated stretch from being longer.
    marks = ["AB", "CD", "EF"]
    long = parts[0] + "".join(m[0] + passage + m[1] + part for m, part in zip(marks, parts[1:]))
    got = remove_repeated_passages(spark.createDataFrame([(1, long)], "doc_id long, text string")).first()
    assert bytes(got.kept).decode() == long.replace(passage, "")
    assert (got.n_removed, got.n_runs) == (3000, 3)


def test_no_rows(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
