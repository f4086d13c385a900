"""Lineage graphs: reachability with shortest distances, components, impact."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from dagledger.operators import lineage as L
from tests.brute import closure, components

# A made-up graph: a tree with a diamond, a cycle, a self-loop, a repeated edge and a lone pair.
EDGES = [(1, 2), (1, 3), (2, 4), (3, 4), (4, 5), (5, 6), (6, 4), (7, 7), (1, 2), (8, 9), (10, 1)]


@pytest.fixture(scope="module")
def edges(spark):
    rows = [(s, d, "dag", f"t{s}") for s, d in EDGES]
    return spark.createDataFrame(rows, "src_id long, dst_id long, dag_id string, task_id string")


def test_closure_is_breadth_first(spark, edges, tmp_path):
    got = {(r.ancestor, r.descendant): r.distance for r in L.transitive_closure(edges, str(tmp_path)).collect()}
    assert got == closure(EDGES)
    assert got[(4, 4)] == 3 and got[(7, 7)] == 1 and got[(10, 6)] == 5


def test_components_match_union_find(spark, edges, tmp_path):
    got = {r.node_id: (r.component_id, r.component_size) for r in L.connected_components(edges, str(tmp_path)).collect()}
    assert got == components(EDGES)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tables(spark, data_dir, scale, tmp_path):
    table = pd.read_parquet(f"{data_dir}/{scale}/lineage_edges.parquet")
    pairs = list(zip(table.src_id, table.dst_id))
    edges = spark.read.parquet(f"{data_dir}/{scale}/lineage_edges.parquet")
    got = {(r.ancestor, r.descendant): r.distance for r in L.transitive_closure(edges, str(tmp_path / "c")).collect()}
    assert got == closure(pairs)
    comp = {r.node_id: (r.component_id, r.component_size) for r in L.connected_components(edges, str(tmp_path / "k")).collect()}
    assert comp == components(pairs)


def test_downstream_impact_matches_brute_force(spark, data_dir):
    from dagledger.plans.lineage import downstream_impact

    root = f"{data_dir}/sf0.01"
    attempts = pd.read_parquet(f"{root}/task_attempts.parquet").sort_values(["recorded_at", "ti_event_id"])
    current = attempts.drop_duplicates(["dag_id", "run_id", "task_id", "map_index", "try_number"], keep="last")
    final = current.sort_values("try_number").groupby(["dag_id", "run_id", "task_id", "map_index"]).tail(1)
    edges = pd.read_parquet(f"{root}/lineage_edges.parquet")
    reach: dict = {}
    for a, d in closure(list(zip(edges.src_id, edges.dst_id))):
        reach.setdefault(a, set()).add(d)
    outputs = edges.groupby(["dag_id", "task_id"]).dst_id.apply(set).to_dict()
    expected = {}
    for r in final[final.state == "failed"].itertuples():
        outs = outputs.get((r.dag_id, r.task_id))
        if outs:
            affected = set(outs).union(*[reach.get(o, set()) for o in outs])
            expected[(r.dag_id, r.run_id, r.task_id, r.map_index)] = (len(outs), len(affected))
    got = {(x.dag_id, x.run_id, x.task_id, x.map_index): (x.n_outputs, x.n_affected) for x in downstream_impact(spark, root).collect()}
    assert got == expected


def test_cycles_match_mutual_reachability(spark):
    rng = random.Random(9)
    # Made-up graph: random edges, a long ring, two rings with a bridge, loops inside and outside of rings.
    pairs = [(rng.randrange(60), rng.randrange(60)) for _ in range(62)]
    pairs += [(100 + k, 100 + (k + 1) % 40) for k in range(40)]
    pairs += [(200, 201), (201, 200), (201, 202), (202, 203), (203, 204), (204, 203), (205, 205), (203, 203), (206, 207)]
    rows = [(s, d, f"dag{rng.randrange(4)}", "t") for s, d in pairs]
    reach = closure(pairs)
    group = {n: sorted({n} | {m for m in {x for p in pairs for x in p} if (n, m) in reach and (m, n) in reach}) for n, m in reach if n == m}
    want = {
        n: (members[0], len(members), sorted({dag for s, d, dag, _ in rows if d == n and s in members})) for n, members in group.items()
    }
    edges = spark.createDataFrame(rows + rows[:9], "src_id long, dst_id long, dag_id string, task_id string")
    got = {r.dataset_id: (r.cycle_id, r.n_datasets, r.dag_ids) for r in L.lineage_cycles(edges).collect()}
    assert got == want
    assert L.lineage_cycles(edges.where("src_id = 206")).count() == 0
