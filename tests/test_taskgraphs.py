"""Critical paths, recovery plans, freshness and limit usage, against plain Python over whole tables."""

from __future__ import annotations

import datetime
from collections import defaultdict

import pandas as pd
import pytest

from dagledger.operators.attempts import limit_usage
from dagledger.operators.taskgraphs import critical_paths
from dagledger.plans import history, lineage

KEY = ["dag_id", "run_id", "task_id", "map_index", "try_number"]


def current(root: str) -> pd.DataFrame:
    tries = pd.read_parquet(f"{root}/task_attempts.parquet").sort_values(["recorded_at", "ti_event_id"])
    return tries.drop_duplicates(KEY, keep="last")


def graphs(root: str) -> dict[str, dict[str, set[str]]]:
    """For each pipeline, the tasks that each task waits for."""
    found: dict = defaultdict(lambda: defaultdict(set))
    for d in pd.read_parquet(f"{root}/task_dependencies.parquet").itertuples():
        found[d.dag_id][d.downstream_task_id].add(d.upstream_task_id)
        found[d.dag_id][d.upstream_task_id] |= set()
    return found


def before(task: str, upstream: dict) -> set[str]:
    """All tasks from which ``task`` can be reached by one step or more."""
    found: set = set()
    more = set(upstream.get(task, ()))
    while more:
        found |= more
        more = set().union(*(upstream[t] for t in more)) - found
    return found


def is_cyclic(upstream: dict) -> bool:
    return any(t in before(t, upstream) for t in upstream)


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_critical_paths(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    tasks = current(root).groupby(["dag_id", "run_id", "task_id"]).agg(s=("start_date", "min"), e=("end_date", "max"))
    us = ((tasks.e - tasks.s) // pd.Timedelta(microseconds=1)).fillna(0).clip(lower=0).astype("int64")
    spans: dict = defaultdict(dict)
    for (dag, run, task), value in us.items():
        spans[dag, run][task] = value
    upstream = graphs(root)
    cyclic = {dag: is_cyclic(g) for dag, g in upstream.items()}
    got = {(r.dag_id, r.run_id): (r.chain_us, r.path) for r in lineage.dag_critical_path(spark, root).collect()}
    assert set(got) == set(spans)
    for (dag, run), own in spans.items():
        if cyclic.get(dag):
            assert got[dag, run] == (None, None)
            continue
        known: dict = {}

        def best(task):
            if task not in known:
                total, path = min((best(t) for t in upstream[dag][task]), default=(0, []))
                mine = own.get(task, 0)
                known[task] = (total - mine, path + [task] * (mine > 0))
            return known[task]

        total, path = min(best(t) for t in {*own, *list(upstream[dag])})
        assert got[dag, run] == (-total, path)


def test_equal_chains_and_loops(spark):
    t = [datetime.datetime(2025, 9, 1, 0, 0, s) for s in range(3)]
    rows = [("p", "r", task, t[0], t[1]) for task in "abd"] + [("p", "r", "c", None, None), ("q", "r", "a", t[0], t[1]), ("o", "r", "a", t[2], t[1])]
    tries = spark.createDataFrame(rows, "dag_id string, run_id string, task_id string, start_date timestamp, end_date timestamp")
    edges = [("p", "b", "c"), ("p", "a", "c"), ("p", "c", "d"), ("p", "c", "d"), ("q", "a", "a")]
    dependencies = spark.createDataFrame(edges, "dag_id string, upstream_task_id string, downstream_task_id string")
    got = {r.dag_id: (r.chain_us, r.path) for r in critical_paths(tries, dependencies).collect()}
    assert got == {"p": (2_000_000, ["a", "d"]), "q": (None, None), "o": (0, [])}


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_rerun_plan(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    runs = pd.read_parquet(f"{root}/dag_runs.parquet")
    failed = set(runs[runs.state == "failed"][["dag_id", "run_id"]].itertuples(index=False, name=None))
    last = current(root).sort_values("try_number").drop_duplicates(KEY[:-1], keep="last")
    broken: dict = defaultdict(set)
    for r in last[last.state.isin(["failed", "upstream_failed"])].itertuples():
        if (r.dag_id, r.run_id) in failed:
            broken[r.dag_id, r.run_id].add(r.task_id)
    upstream = graphs(root)
    expected = {}
    for (dag, run), bad in broken.items():
        graph = upstream.get(dag, {})
        plan = bad | {t for t in graph if before(t, graph) & bad}
        loops = is_cyclic(graph)

        def wave(task):
            return 1 + max((wave(t) for t in graph.get(task, set()) & plan), default=0)

        expected |= {(dag, run, t): (t in bad, None if loops else wave(t)) for t in plan}
    got = lineage.failed_run_rerun_plan(spark, root).collect()
    assert {(r.dag_id, r.run_id, r.task_id): (r.broken, r.wave) for r in got} == expected and len(got) == len(expected)


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_dataset_freshness(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    edges = pd.read_parquet(f"{root}/lineage_edges.parquet")
    tries = current(root)
    ends = tries[tries.state == "success"].groupby(["dag_id", "task_id"]).end_date.max().dropna()
    at: dict = {}
    sources: dict = defaultdict(set)
    for e in edges.itertuples():
        sources[e.dst_id].add(e.src_id)
        sources[e.src_id] |= set()
        if (end := ends.get((e.dag_id, e.task_id))) is not None:
            at[e.dst_id] = max(end, at.get(e.dst_id, end))
    newer = {d: sum(s != d and s in at and (d not in at or at[s] > at[d]) for s in sources[d]) for d in sources}
    stale = {d for d in sources if newer[d]}
    while more := {d for d in sources if d not in stale and sources[d] & stale}:
        stale |= more
    got = lineage.dataset_freshness(spark, root).toPandas()
    assert len(got) == len(sources)
    for r in got.itertuples():
        assert (r.n_newer_sources, r.stale) == (newer[r.dataset_id], r.dataset_id in stale)
        assert pd.isna(r.refreshed_at) if r.dataset_id not in at else r.refreshed_at == at[r.dataset_id].tz_localize(None)


def most_and_seconds(spans: list, limit: int) -> tuple[int, float]:
    changes = sorted([(s, 1) for s, e in spans if s < e] + [(e, -1) for s, e in spans if s < e])
    level = most = 0
    total = 0.0
    for i, (t, d) in enumerate(changes):
        level += d
        most = max(most, level)
        if i + 1 < len(changes) and level >= max(limit, 1):
            total += (changes[i + 1][0] - t).total_seconds()
    return most, total


def test_limit_usage(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    now = pd.Timestamp(history.AS_OF)
    spans: dict = defaultdict(lambda: ([], []))
    runs = pd.read_parquet(f"{root}/dag_runs.parquet").drop_duplicates("run_key")
    for kind, table in enumerate([runs, current(root)]):
        for r in table.itertuples():
            start, end = (None if pd.isna(t) else t.tz_localize(None) for t in (r.start_date, r.end_date))
            end = min(end, now) if end is not None else now if r.state == "running" else None
            if start is not None and end is not None and start < end:
                spans[r.dag_id][kind].append((start, end))
    limits = pd.read_parquet(f"{root}/dags.parquet").set_index("dag_id").max_active_runs.fillna(16).astype(int)
    got = {r.dag_id: tuple(r)[1:] for r in history.dag_limit_usage(spark, root).collect()}
    assert set(got) == set(spans)
    for dag, (own_runs, tasks) in spans.items():
        limit = int(limits.get(dag, 16))
        assert got[dag] == pytest.approx((limit, *most_and_seconds(own_runs, limit), *most_and_seconds(tasks, 150)))


def test_limit_usage_at_the_edges(spark):
    t = [datetime.datetime(2025, 9, 1, 0, 0, s) for s in range(6)]
    kinds = "dag_id string, state string, start_date timestamp, end_date timestamp"
    runs = spark.createDataFrame([("p", "success", t[0], t[2]), ("p", "running", t[2], None), ("p", "failed", t[3], None), ("p", "success", t[3], t[5])], kinds)
    dags = spark.createDataFrame([("p", 2)], "dag_id string, max_active_runs int")
    tries = spark.createDataFrame([("n", "success", t[1], t[1]), ("m", "success", t[1], t[2])], kinds)
    got = sorted(map(tuple, limit_usage(dags, runs, tries, "2025-09-01 00:00:04").collect()))
    assert got == [("m", 16, 0, 0.0, 1, 0.0), ("p", 2, 2, 1.0, 0, 0.0)]
