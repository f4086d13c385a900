"""Streaming jobs equal their batch forms on closed windows and survive a restart."""

from __future__ import annotations

import datetime
from dagledger.operators.state import StateTable
from dagledger.streaming import jobs

T = datetime.datetime(2025, 11, 30)
SCHEMA = "beat_id long, job_id long, job_type string, ts timestamp"


def test_keyed_upsert_restart(spark, tmp_path):
    src, ckpt = str(tmp_path / "in"), str(tmp_path / "ckpt")
    table = StateTable(str(tmp_path / "state"), ["k"], ["recorded_at", "ev"])
    schema = "k long, v string, recorded_at timestamp, ev long"
    first = [(1, "a", T, 1), (2, "b", T, 2)]
    second = [(1, "stale", T - datetime.timedelta(days=1), 3), (2, "c", T + datetime.timedelta(hours=1), 4), (3, "d", T, 5)]
    for part, run in ((first, 0), (second, 1)):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema(schema).parquet(src)
        jobs.keyed_upsert(stream, table, ckpt).awaitTermination()
    assert {r.k: r.v for r in table.current(spark).collect()} == {1: "a", 2: "c", 3: "d"}
    # A new checkpoint counts its batches from zero again; what is stored stays.
    spark.createDataFrame([(4, "e", T, 6)], schema).write.parquet(str(tmp_path / "more"))
    stream = spark.readStream.schema(schema).parquet(str(tmp_path / "more"))
    jobs.keyed_upsert(stream, table, str(tmp_path / "new"), most_batches=0).awaitTermination()
    assert {r.k: r.v for r in table.current(spark).collect()} == {1: "a", 2: "c", 3: "d", 4: "e"}
