"""Very long texts: the time must grow in proportion to their length. All texts and secrets are made up for the tests."""

from __future__ import annotations

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from dagledger.llm.line_dedup import drop_shared_lines
from dagledger.llm.secret_scan import find_secrets
from dagledger.llm.spans import blanked, pattern_spans

SCHEMA = "doc_id long, text string"


def shared_lines(spark, n):
    lines = [f"{k} is a line that several documents share word for word" for k in range(n)]
    own = [f"{k} own" for k in range(n)]
    mixed = "\n".join(line for pair in zip(lines, own) for line in pair)
    texts = [mixed, *["\n".join(lines)] * 5]
    got = drop_shared_lines(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).where("doc_id = 0").first()
    assert got.text == "\n".join(own) and got.n_dropped == n


def secrets(spark, n):
    rng = random.Random(13)
    text = " ".join(f"token={k:06d}x and {"".join(rng.choices("0123456789abcdef", k=24))} or {rng.randbytes(18).hex().upper()}Z words" for k in range(n))
    got = find_secrets(spark.createDataFrame([(1, text)], SCHEMA)).first().spans
    assert sum(s.kind == "assign" for s in got) == n
    # Now and then a string in capitals has a run of 24 digits too.
    assert [(s.start, s.end) for s in got if s.kind == "hex"] == [m.span() for m in re.finditer("[0-9a-f]{24,}", text)]


@pytest.mark.parametrize(("job", "size"), [(shared_lines, 10_000), (secrets, 4_000)])
def test_time_grows_with_the_length(spark, job, size):
    job(spark, 100)
    taken = []
    for n in (size, 2 * size, 4 * size):
        start = time.monotonic()
        job(spark, n)
        taken.append(time.monotonic() - start)
    # Quadratic work would take sixteen times as long for four times the text.
    assert taken[2] < 8 * taken[0] + 5


def test_spans_over_many_blocks(spark):
    rng = random.Random(14)
    texts = ["", "ab", "é12é", " ".join(rng.choice(["é", "12", "345", "x"]) for _ in range(3000)), "1" * 5, *["7 " * n for n in (255, 256, 257, 512, 513)]]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in frame.select("text", pattern_spans(F.col("text"), "[0-9]+").alias("spans"), blanked(F.col("text"), "[0-9]+", "#", lambda m: F.length(m) > 1).alias("b")).collect():
        assert [(s.start, s.end, s.match) for s in row.spans] == [(*m.span(), m[0]) for m in re.finditer("[0-9]+", row.text)]
        assert row.b == re.sub("[0-9]{2,}", lambda m: "#" * len(m[0]), row.text)
