"""Corpus jobs over small stored tables against plain Python, digests included. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from dagledger.llm import jobs
from dagledger.llm.quality_ranking import score_quality

NOTICE = "This notice of forty characters or more stands in many documents."
WORDS = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen".split()


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    texts = [f"{k}\n  {NOTICE if k % 2 else NOTICE.upper()}\t\nown {k}" for k in range(6)]
    texts += [None, "", "one", " ".join(WORDS), " ".join(WORDS).upper() + "\n", " ".join(WORDS[:-5]), "token=abcdef1 é token=x AKIA" + "B" * 16]
    root = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(k, t, "en", "s", 1) for k, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{root}/documents.parquet")
    return root, texts


def sha(data: str) -> str:
    return hashlib.sha256(data.encode()).hexdigest()


def test_shared_lines(spark, stored):
    root, texts = stored
    lines = [(t or "").split("\n") for t in texts]
    holders = defaultdict(set)
    for k, own in enumerate(lines):
        for line in own:
            holders[line.strip(" \t\r").lower()].add(k)
    want = {}
    for k, own in enumerate(lines):
        kept = [x for x in own if len(key := x.strip(" \t\r").lower()) < 40 or len(holders[key]) < 5 or max(holders[key]) == k]
        want[k] = (len(own), len(own) - len(kept), sha("\n".join(kept)))
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in jobs.shared_lines(spark, root).collect()} == want
    assert sum(dropped for _, dropped, _ in want.values()) == 5


def test_near_duplicates(spark, stored):
    root, texts = stored
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in jobs.near_duplicates(spark, root).collect()}
    assert got[6] == (0, 6, True) and got[7] == (0, 7, True) and got[8] == (1, 8, True)
    assert got[9] == (16, 9, True) and got[10] == (16, 9, False) and got[11] == (11, 11, True)


def test_secrets(spark, stored):
    root, texts = stored
    got = {r.doc_id: r for r in jobs.secrets(spark, root).collect()}
    last = got[12]
    spans = f"assign:0:13,access:24:{len(texts[12])}"
    assert (last.n_assign, last.n_access, last.n_hex, last.spans, last.base_sha256) == (1, 1, 0, spans, sha(spans))
    assert got[6].base_sha256 == sha("") and got[6].spans == ""


def test_repeated_passages(spark, stored):
    root, texts = stored
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in jobs.repeated_passages(spark, root).collect()}
    assert got == {k: (len((t or "").encode()), 0, 0, sha(t or "")) for k, t in enumerate(texts)}


@pytest.mark.parametrize(("labels", "score"), [([0, 0], 0.0), ([1, 1], 1.0), ([], 1.0)])
def test_labels_of_one_kind(spark, labels, score):
    docs = spark.createDataFrame([(k, f"text {k}") for k in range(3)], "doc_id long, text string")
    known = spark.createDataFrame([(k, q) for k, q in enumerate(labels)], "doc_id long, quality int")
    assert {(r.score, r.predicted) for r in score_quality(docs, known).collect()} == {(score, int(score))}


def test_quality_cut_counts_every_label(spark):
    """As many labelled documents fall below the cut as are labelled 0, however many there are."""
    rng = random.Random(8)
    n = 24_000
    texts = [" ".join("aB3#,x"[rng.randrange(6)] * rng.randrange(1, 9) for _ in range(rng.randrange(20, 60))) for _ in range(n)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(t.count("#") < 0.2 * len(t))) for k, t in enumerate(texts)], "doc_id long, quality int")
    assert score_quality(docs, labels).where("predicted = 0").count() == labels.where("quality = 0").count()
