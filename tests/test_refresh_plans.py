"""Plans for rebuilding outdated datasets, against plain Python over whole tables and a made-up graph."""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
import pytest

from dagledger.operators.refreshes import refresh_plan
from dagledger.plans import lineage
from tests.test_taskgraphs import current


def expected_plan(edges: pd.DataFrame, tries: pd.DataFrame) -> dict:
    ends = tries[tries.state == "success"].groupby(["dag_id", "task_id"]).end_date.max().dropna().to_dict()
    sources, builders, refreshed = defaultdict(set), defaultdict(set), {}
    for e in edges.itertuples():
        sources[e.dst_id].add(e.src_id)
        builders[e.dst_id].add((e.dag_id, e.task_id))
        if (e.dag_id, e.task_id) in ends:
            refreshed[e.dst_id] = max(refreshed.get(e.dst_id, ends[e.dag_id, e.task_id]), ends[e.dag_id, e.task_id])
    old = {d for d, found in sources.items() for s in found if s in refreshed and (d not in refreshed or refreshed[s] > refreshed[d])}
    above = {}
    for d in list(sources):
        found, more = set(), set(sources[d])
        while more:
            found |= more
            more = set().union(*(sources.get(s, set()) for s in more)) - found
        above[d] = found
    planned = {d for d in sources if d in old or above[d] & old}
    group = {d: min({d} | {s for s in above[d] if d in above.get(s, ())}) for d in planned}
    before = defaultdict(set)
    for d in planned:
        before[group[d]] |= {group[s] for s in sources[d] if s in planned and group[s] != group[d]}
    wave: dict = {}
    while len(wave) < len(set(group.values())):
        ready = {g for g in set(group.values()) - set(wave) if before[g] <= set(wave)}
        wave |= {g: 1 + max((wave[b] for b in before[g]), default=0) for g in ready}
    return {d: (group[d], wave[group[d]], sorted(builders[d])) for d in planned}


def rows(plan) -> dict:
    return {r.dataset_id: (r.group_id, r.wave, [tuple(b) for b in r.builders]) for r in plan.collect()}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_plan_of_whole_tables(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    expected = expected_plan(pd.read_parquet(f"{root}/lineage_edges.parquet"), current(root))
    assert expected
    assert rows(lineage.dataset_refresh_plan(spark, root)) == expected


def test_cycles_are_rebuilt_in_one_wave_and_longest_paths_count(spark):
    links = [(1, 2), (2, 3), (3, 2), (3, 4), (1, 4), (4, 4), (4, 5), (2, 5), (8, 9)]
    edges = pd.DataFrame([(s, d, "d", f"t{d}") for s, d in links + links[:2]], columns=["src_id", "dst_id", "dag_id", "task_id"])
    edges = pd.concat([edges, pd.DataFrame([(0, 1, "d", "t1")], columns=edges.columns)])
    tries = pd.DataFrame([("d", f"t{d}", "success", pd.Timestamp(2025, 1, day)) for d, day in [(1, 9), (2, 3), (3, 3), (4, 3), (5, 3), (9, 3)]],
                         columns=["dag_id", "task_id", "state", "end_date"])
    got = rows(refresh_plan(spark.createDataFrame(edges), spark.createDataFrame(tries)))
    assert got == expected_plan(edges, tries)
    assert {d: r[:2] for d, r in got.items()} == {2: (2, 1), 3: (2, 1), 4: (4, 2), 5: (5, 3)}


def test_nothing_to_rebuild(spark):
    edges = spark.createDataFrame([(1, 2, "d", "t")], "src_id long, dst_id long, dag_id string, task_id string")
    tries = spark.createDataFrame([], "dag_id string, task_id string, state string, end_date timestamp")
    assert rows(refresh_plan(edges, tries)) == {}
