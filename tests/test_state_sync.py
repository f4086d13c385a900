"""Keyed state merges, snapshot diffs, folder mirrors and interval backfills."""

from __future__ import annotations

import datetime
import re

from pyspark.sql import functions as F

from dagledger.operators.backfill import interval_backfill
from dagledger.operators.state import StateTable
from dagledger.operators.sync import mirror_sync, snapshot_diff

T = datetime.datetime(2025, 9, 1)
COLS = "k long, v string, recorded_at timestamp, ev long"


def _rows(spark, rows):
    return spark.createDataFrame(rows, COLS)


def test_merge_keeps_greatest_version_and_ignores_late_rows(spark, tmp_path):
    table = StateTable(str(tmp_path / "state"), ["k"], ["recorded_at", "ev"])
    day1 = _rows(spark, [(1, "a", T, 1), (2, "b", T, 2)])
    day2 = _rows(spark, [(1, "late", T - datetime.timedelta(hours=1), 9), (2, "tie-wins", T, 3), (3, "c", T, 4)])
    assert table.current(spark) is None
    table.apply(day1)
    table.apply(day2)
    assert _state(spark, table) == {1: "a", 2: "tie-wins", 3: "c"}
    # Re-applying a batch changes nothing.
    table.apply(day1)
    assert _state(spark, table) == {1: "a", 2: "tie-wins", 3: "c"}


def _state(spark, table: StateTable) -> dict:
    rows = table.current(spark).collect()
    assert len(rows) == len({r.k for r in rows})
    return {r.k: r.v for r in rows}


def test_days_applied_in_order_equal_latest_per_key(spark, tmp_path):
    rows = [(k % 5, f"v{i}", T + datetime.timedelta(hours=7 * i), i) for i, k in enumerate(range(60))]
    rows += [rows[3]]  # identical repeat
    df = _rows(spark, rows)
    table = StateTable(str(tmp_path / "s"), ["k"], ["recorded_at", "ev"], buckets=3)
    expected = {}
    for k, v, ts, ev in sorted(rows, key=lambda r: (r[2], r[3])):
        expected[k] = v
    table.apply(df, F.to_date("recorded_at"))
    assert _state(spark, table) == expected
    assert table.compact(spark, most_batches=4)
    assert _state(spark, table) == expected
    table.apply(df.limit(0), F.to_date("recorded_at"))
    assert _state(spark, table) == expected


def test_a_merge_touches_only_its_buckets(spark, tmp_path):
    table = StateTable(str(tmp_path / "s"), ["k"], ["recorded_at", "ev"], buckets=8)

    def files():
        return {str(p.relative_to(tmp_path)): p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}

    table.apply(_rows(spark, [(k, "old", T, 1) for k in range(100)]))
    table.compact(spark, most_batches=0)
    before = files()
    table.apply(_rows(spark, [(7, "new", T, 2)]))
    after = files()
    assert before.items() <= after.items()
    (added,) = after.keys() - before.keys()
    touched = re.search("bucket=([0-9]+)/", added)[1]
    assert table.compact(spark, most_batches=0) == [int(touched)]
    assert {re.search("bucket=([0-9]+)/", f)[1] for f in files().keys() - after.keys()} == {touched}
    assert _state(spark, table) == {k: "new" if k == 7 else "old" for k in range(100)}
    # What is no longer needed: every first batch, the one change, and the touched bucket's earlier state.
    assert len(table.superseded(spark)) == 8 + 1 + 1


def test_snapshot_diff_labels(spark):
    old = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, None), (5, 5.0)], "k long, v double")
    new = spark.createDataFrame([(1, 1.0), (2, 2.5), (3, None), (4, 4.0)], "k long, v double")
    got = {r.k: r.change for r in snapshot_diff(old, new, ["k"], ["v"]).collect()}
    assert got == {1: "same", 2: "update", 3: "same", 4: "insert", 5: "delete"}


def test_mirror_rewrites_changed_partitions_and_reports_emptied(spark, tmp_path):
    path = str(tmp_path / "table")
    schema = "path string, etag string, part string"
    local = spark.createDataFrame([("a/x/1", "e1", "a/x"), ("a/x/2", "e2", "a/x"), ("b/y/1", "e3", "b/y"), ("c/z/1", "e4", "c/z")], schema)
    remote = spark.createDataFrame([("a/x/1", "e1", "a/x"), ("a/x/2", "E2", "a/x"), ("c/z/1", "e4", "c/z"), ("d/w/1", "e5", "d/w")], schema)
    local.write.partitionBy("part").parquet(path)
    result = mirror_sync(remote, path, ["path"], ["etag"], "part")
    assert result["rewritten"] == ["a/x", "d/w"]
    assert len(result["emptied"]) == 1 and result["emptied"][0].endswith("part=b%2Fy")
    stored = {(r.path, r.etag) for r in spark.read.parquet(path).collect()}
    assert stored == {("a/x/1", "e1"), ("a/x/2", "E2"), ("b/y/1", "e3"), ("c/z/1", "e4"), ("d/w/1", "e5")}
    import shutil
    shutil.rmtree(result["emptied"][0])  # the test owns this table
    assert {(r.path, r.etag) for r in spark.read.parquet(path).collect()} == {(r.path, r.etag) for r in remote.collect()}
    again = mirror_sync(remote, path, ["path"], ["etag"], "part")
    assert again == {"rewritten": [], "emptied": []}


def test_backfill_replaces_only_range(spark, tmp_path):
    path = str(tmp_path / "daily")
    schema = "run_date date, total long"
    d = datetime.date
    existing = spark.createDataFrame([(d(2025, 9, 30), 1), (d(2025, 10, 1), 2), (d(2025, 10, 2), 3), (d(2025, 11, 1), 4)], schema)
    existing.write.partitionBy("run_date").parquet(path)
    recomputed = spark.createDataFrame([(d(2025, 9, 30), 10), (d(2025, 10, 1), 20), (d(2025, 11, 1), 40)], schema)
    result = interval_backfill(recomputed, path, "run_date", "2025-10-01", "2025-10-31")
    assert result["written"] == ["2025-10-01"]
    assert [p.rsplit("=", 1)[1] for p in result["emptied"]] == ["2025-10-02"]
    stored = {(r.run_date, r.total) for r in spark.read.parquet(path).collect()}
    assert stored == {(d(2025, 9, 30), 1), (d(2025, 10, 1), 20), (d(2025, 10, 2), 3), (d(2025, 11, 1), 4)}
    second = interval_backfill(recomputed, path, "run_date", "2025-10-01", "2025-10-31")
    assert second["written"] == ["2025-10-01"]
    assert {(r.run_date, r.total) for r in spark.read.parquet(path).collect()} == stored


def test_overlay_upsert_never_deletes(spark):
    from dagledger.operators.sync import overlay_upsert

    base = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    incoming = spark.createDataFrame([(2, "B"), (3, "C")], "k long, v string")
    assert sorted(tuple(r) for r in overlay_upsert(base, incoming, ["k"]).collect()) == [(1, "a"), (2, "B"), (3, "C")]
