"""Time left of unfinished runs, against plain Python over whole tables and made-up runs."""

from __future__ import annotations

import datetime
import statistics
from collections import defaultdict

import pandas as pd
import pytest

from dagledger.operators.taskgraphs import unfinished_run_eta
from dagledger.plans import lineage
from tests.test_taskgraphs import current, graphs, is_cyclic

NOW = pd.Timestamp("2025-12-01", tz="UTC")


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1", "odd"])
def test_runs_of_whole_tables(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    tries, upstream = current(root), graphs(root)
    good = tries[(tries.state == "success") & tries.duration.notna()]
    usual = good.groupby(["dag_id", "task_id"]).duration.apply(statistics.median).to_dict()
    sla = pd.read_parquet(f"{root}/dags.parquet").set_index("dag_id").sla_seconds.dropna().to_dict()
    runs = pd.read_parquet(f"{root}/dag_runs.parquet").drop_duplicates("run_key")
    runs = runs[runs.state.isin(["running", "queued"])]
    got = {r.run_key: r for r in lineage.unfinished_run_eta(spark, root).collect()}
    assert set(got) == set(runs.run_key) and len(runs)
    for run in runs.itertuples():
        own: dict = defaultdict(float)
        mine = tries[(tries.dag_id == run.dag_id) & (tries.run_id == run.run_id)].sort_values("try_number")
        for t in mine.drop_duplicates(["task_id", "map_index"], keep="last").itertuples():
            left = usual.get((t.dag_id, t.task_id), 0.0)
            if t.state in ("success", "failed", "skipped", "upstream_failed"):
                left = 0.0
            elif t.state == "running" and not pd.isna(t.start_date):
                left = min(left, max(0.0, left - (NOW - t.start_date).total_seconds()))
            own[t.task_id] = max(own[t.task_id], left)
        graph = upstream.get(run.dag_id, {})

        def chain(task):
            mine = own[task] if task in own else usual.get((run.dag_id, task), 0.0)
            return mine + max((chain(t) for t in graph.get(task, ())), default=0.0)

        remaining = None if is_cyclic(graph) else max((chain(t) for t in {*own, *graph}), default=0.0)
        row = got[run.run_key]
        assert row.remaining_s == (remaining if remaining is None else pytest.approx(remaining))
        if run.dag_id not in sla:
            assert row.deadline is None and row.late is None
        else:
            deadline = run.data_interval_end + pd.Timedelta(seconds=sla[run.dag_id])
            assert row.deadline == deadline.tz_convert(None).to_pydatetime()
            assert row.late == (None if remaining is None else NOW + pd.Timedelta(seconds=remaining) > deadline)


def test_states_cycles_and_runs_without_attempts(spark):
    day = datetime.datetime(2025, 12, 1)
    ago = day - datetime.timedelta(seconds=40)
    runs = spark.createDataFrame(
        [(1, "a", "r", "running", day), (2, "a", "new", "queued", day), (3, "loop", "r", "running", day), (4, "a", "old", "success", day), (5, "alone", "r", "queued", day)],
        "run_key long, dag_id string, run_id string, state string, data_interval_end timestamp",
    )
    tries = spark.createDataFrame(
        [("a", "old", "x", -1, 1, "success", None, 100.0), ("a", "old", "y", -1, 1, "success", None, 10.0), ("a", "old", "y", 0, 1, "success", None, 30.0),
         ("a", "r", "x", -1, 1, "failed", ago, 5.0), ("a", "r", "x", -1, 2, "running", ago, None), ("a", "r", "y", 1, 1, None, None, None)],
        "dag_id string, run_id string, task_id string, map_index int, try_number int, state string, start_date timestamp, duration double",
    )
    needs = spark.createDataFrame([("a", "x", "y"), ("loop", "p", "q"), ("loop", "q", "p")], "dag_id string, upstream_task_id string, downstream_task_id string")
    dags = spark.createDataFrame([("a", 100)], "dag_id string, sla_seconds long")
    got = {r.run_key: (r.remaining_s, r.late) for r in unfinished_run_eta(dags, runs, tries, needs, "2025-12-01 00:00:00").collect()}
    assert got == {1: (80.0, False), 2: (120.0, True), 3: (None, None), 5: (0.0, None)}
