"""Generic text rules and retention."""

from __future__ import annotations

from pyspark.sql import functions as F

from dagledger.functions.rules import broken_rules, has_markers
from dagledger.operators.runs import keep_latest


def test_markers_and_patterns(spark):
    df = spark.createDataFrame([("a -c x",), ("--constraint y",), ("plain",), (None,), ("ok_id\n",)], "t string")
    got = df.select(
        has_markers(F.col("t"), ["-c ", "--constraint "], "any").alias("any"),
        has_markers(F.col("t"), ["-c ", "x"], "all").alias("all"),
        has_markers(F.col("t"), ["-c "], "none").alias("none"),
        broken_rules(F.col("t"), [("chars", "allow", r"^[a-z_]+\z"), ("dash", "deny", "-")]).alias("broken"),
    ).collect()
    assert [(r.any, r.all, r.none) for r in got] == [
        (True, True, False), (True, False, True), (False, False, True), (False, False, True), (False, False, True)
    ]
    assert [r.broken for r in got] == [["chars", "dash"], ["chars", "dash"], [], ["chars"], ["chars"]]


def test_keep_latest_per_key_and_overall(spark):
    df = spark.createDataFrame([(k, i) for k in ("a", "b") for i in range(5)], "k string, i long")
    per_key = sorted(tuple(r) for r in keep_latest(df, ["k"], ["i"], 2).collect())
    assert per_key == [("a", 3), ("a", 4), ("b", 3), ("b", 4)]
    overall = sorted(r.i for r in keep_latest(df, [], ["i", "k"], 3).collect())
    assert overall == [3, 4, 4]
