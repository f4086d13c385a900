"""Archiving old runs in several passes, with made-up runs, attempts and logs."""

from __future__ import annotations

import datetime
from pathlib import Path

import pytest

from dagledger.operators.archiving import RunArchive


def tables(spark, days: range) -> dict:
    """Runs of two pipelines, one for each day, with two attempts and a log each; one run id holds a slash."""
    start = datetime.datetime(2025, 1, 1)
    runs = [(10 * d + i, dag, f"r/{d}" if d == 2 else f"r{d}", start + datetime.timedelta(days=d)) for d in days for i, dag in enumerate("ab")]
    return {
        "runs": spark.createDataFrame(runs + runs[:1], "run_key long, dag_id string, run_id string, logical_date timestamp"),
        "attempts": spark.createDataFrame([(2 * k + i, dag, run) for k, dag, run, _ in runs for i in (0, 1)] + [(-days[0] - 1, "a", "gone")], "ti_event_id long, dag_id string, run_id string"),
        "logs": spark.createDataFrame(
            [(k, f"dag_id={dag}/run_id={run}/task_id=t/attempt=1.log", "text") for k, dag, run, _ in runs] + [(-days[0] - 1, "stray.log", None)],
            "log_id long, path string, text string",
        ),
    }


def test_later_passes_move_only_what_became_old(spark, tmp_path):
    archive = RunArchive(str(tmp_path / "history"))
    first = tables(spark, range(5))
    assert archive.move_old_runs(first, keep=2) == 6
    archive.check_complete(first)
    assert archive.move_old_runs(archive.live(spark), keep=2) == 0
    assert archive.versions(spark) == [1]

    new = tables(spark, range(5, 6))
    grown = {name: df.unionByName(new[name]) for name, df in archive.live(spark).items()}
    assert archive.move_old_runs(grown, keep=2) == 2
    archive.check_complete({name: df.unionByName(new[name]) for name, df in first.items()})
    got = {r.run_key: (r.archived, r.n_attempts, r.n_logs) for r in archive.report(spark).collect()}
    assert got == {10 * d + i: (d < 4, 2, 1) for d in range(6) for i in (0, 1)}
    assert archive.live(spark)["logs"].where("path = 'stray.log'").count() == 2


def test_a_pass_that_broke_off_changes_nothing(spark, tmp_path):
    archive = RunArchive(str(tmp_path / "history"))
    first = tables(spark, range(4))
    archive.move_old_runs(first, keep=3)
    # What a pass leaves that ends before its live runs are complete.
    first["logs"].write.parquet(f"{archive.root}/archive/version=2/logs")
    first["runs"].limit(1).write.parquet(f"{archive.root}/live/version=2/runs")
    Path(archive.root, "live/version=2/runs/_SUCCESS").unlink()
    archive.check_complete(first)
    assert archive.move_old_runs(archive.live(spark), keep=1) == 4
    archive.check_complete(first)
    assert archive.versions(spark) == [1, 3]


def test_lost_rows_are_noticed(spark, tmp_path):
    archive = RunArchive(str(tmp_path / "history"))
    first = tables(spark, range(3))
    archive.move_old_runs({**first, "logs": first["logs"].where("log_id <> 10")}, keep=1)
    with pytest.raises(RuntimeError, match="logs"):
        archive.check_complete(first)


def test_runs_that_share_an_identity_and_empty_tables(spark, tmp_path):
    day = datetime.datetime(2025, 1, 1)
    runs = spark.createDataFrame([(1, "a", "r", day), (2, "a", "r", day)], "run_key long, dag_id string, run_id string, logical_date timestamp")
    some = tables(spark, range(1))
    attempts = spark.createDataFrame([(7, "a", "r")], "ti_event_id long, dag_id string, run_id string")
    archive = RunArchive(str(tmp_path / "shared"))
    archive.move_old_runs({"runs": runs, "attempts": attempts, "logs": some["logs"].limit(0)}, keep=1)
    assert {tuple(r) for r in archive.report(spark).collect()} == {(2, "a", "r", False, 1, 0), (1, "a", "r", True, 0, 0)}

    empty = RunArchive(str(tmp_path / "empty"))
    nothing = {name: df.limit(0) for name, df in some.items()}
    assert empty.move_old_runs(nothing, keep=1) == 0
    empty.check_complete(nothing)
    assert empty.report(spark).count() == 0
