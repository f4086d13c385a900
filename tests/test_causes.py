"""Causes of failed runs and drift of installed packages, against plain Python over whole tables."""

from __future__ import annotations

import datetime

import pandas as pd
import pytest
from dagledger.plans import history

KEY = ["dag_id", "run_id", "task_id", "map_index", "try_number"]


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_failed_run_causes(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    got = {r.run_key: r for r in history.failed_run_causes(spark, root).collect()}
    runs = pd.read_parquet(f"{root}/dag_runs.parquet").drop_duplicates("run_key")
    runs = runs[runs.state == "failed"]
    assert set(got) == set(runs.run_key)
    tries = pd.read_parquet(f"{root}/task_attempts.parquet").merge(runs[["dag_id", "run_id"]].drop_duplicates())
    tries = tries.sort_values(["recorded_at", "ti_event_id"]).drop_duplicates(KEY, keep="last")
    last = tries.sort_values("try_number").drop_duplicates(KEY[:-1], keep="last")
    by_run = dict(list(last.groupby(["dag_id", "run_id"])))
    logs = pd.read_parquet(f"{root}/task_logs.parquet").sort_values("log_id").drop_duplicates("path", keep="last").set_index("path").text
    for run in runs.itertuples():
        mine, row = by_run.get((run.dag_id, run.run_id), last[:0]), got[run.run_key]
        failed = mine[mine.state == "failed"].sort_values(["end_date", "task_id", "map_index"], na_position="last")
        assert (row.n_failed, row.n_blocked) == (len(failed), (mine.state == "upstream_failed").sum())
        if failed.empty:
            assert row.task_id is None and row.last_log_line is None
            continue
        first = failed.iloc[0]
        assert (row.task_id, row.map_index, row.try_number) == (first.task_id, first.map_index, first.try_number)
        level = "" if first.map_index == -1 else f"/map_index={first.map_index}"
        text = logs.get(f"dag_id={run.dag_id}/run_id={run.run_id}/task_id={first.task_id}{level}/attempt={first.try_number}.log")
        lines = [line.strip() for line in (text or "").split("\n") if line.strip()]
        assert row.last_log_line == (lines[-1] if lines else None)
