"""Lineage graphs: reachability, connected components, failure impact, freshness.

Graph work is iterative: each round is a distributed equi-join of a frontier
with the edge table, and each round's result is written to the shared folder
and read back, so the plan of round n never carries the lineage of rounds
1..n-1 and a lost executor recomputes one round at most. The number of rounds
is the graph's depth (or diameter), not its size.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dagledger.session import fresh_dir, staged


def distinct_edges(edges: DataFrame) -> DataFrame:
    """(src_id, dst_id) pairs, each once; a self-loop is an edge."""
    return edges.select("src_id", "dst_id").distinct()


def _stage(df: DataFrame, path: str) -> DataFrame:
    """Write a round's result to a new folder and continue from the stored copy (never overwrites)."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def transitive_closure(edges: DataFrame, work_dir: str | None = None, ancestors: DataFrame | None = None) -> DataFrame:
    """Every (ancestor, descendant) pair joined by a directed path, with the fewest edges.

    Breadth-first and semi-naive: round d joins only the pairs first found in
    round d - 1 with the edges and keeps pairs not seen before, so each pair is
    found once, at its shortest distance, and cycles end the search instead of
    prolonging it. A node on a cycle is its own descendant at the cycle's length.
    With ``ancestors`` (one column, ``src_id``) the search starts from these nodes only.
    """
    spark: SparkSession = edges.sparkSession
    root = work_dir or fresh_dir(spark, "closure")
    e = distinct_edges(edges)
    e = _stage(e, f"{root}/edges")
    first = e if ancestors is None else e.join(ancestors, "src_id", "left_semi")
    level = _stage(
        first.select(F.col("src_id").alias("ancestor"), F.col("dst_id").alias("descendant"), F.lit(1).alias("distance")),
        f"{root}/pairs/distance=1",
    )
    d = 1
    while not level.isEmpty():
        known = spark.read.parquet(f"{root}/pairs").select("ancestor", "descendant")
        step = (
            level.join(e, level.descendant == e.src_id)
            .select("ancestor", F.col("dst_id").alias("descendant"))
            .distinct()
            .join(known, ["ancestor", "descendant"], "left_anti")
            .withColumn("distance", F.lit(d + 1))
        )
        d += 1
        level = _stage(step, f"{root}/pairs/distance={d}")
    pairs = spark.read.parquet(f"{root}/pairs")
    return pairs.select("ancestor", "descendant", F.col("distance").cast("int"))


def connected_components(edges: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Label every node with the smallest node id of its undirected component, and the component's size.

    Minimum-label propagation with pointer jumping: each round a node takes the
    least label among itself, its neighbours and its label's label, which
    roughly halves the remaining distance per round.
    """
    spark: SparkSession = edges.sparkSession
    root = work_dir or fresh_dir(spark, "components")
    e = distinct_edges(edges)
    undirected = _stage(
        e.select(F.col("src_id").alias("a"), F.col("dst_id").alias("b"))
        .unionByName(e.select(F.col("dst_id").alias("a"), F.col("src_id").alias("b")))
        .where(F.col("a") != F.col("b"))
        .distinct(),
        f"{root}/undirected",
    )
    nodes = e.select(F.col("src_id").alias("node")).union(e.select(F.col("dst_id").alias("node"))).distinct()
    labels = _stage(nodes.select("node", F.col("node").alias("label")), f"{root}/labels-0")
    for r in itertools.count(1):
        from_neighbours = undirected.join(labels, undirected.a == labels.node).select(
            F.col("b").alias("node"), "label"
        )
        jumped = labels.alias("l").join(labels.alias("m"), F.col("l.label") == F.col("m.node")).select(
            F.col("l.node").alias("node"), F.col("m.label").alias("label")
        )
        proposed = (
            labels.unionByName(from_neighbours).unionByName(jumped)
            .groupBy("node").agg(F.min("label").alias("label"))
        )
        new_labels = _stage(proposed, f"{root}/labels-{r}")
        changed = new_labels.alias("n").join(labels.alias("o"), "node").where(
            F.col("n.label") != F.col("o.label")
        )
        labels = new_labels
        if changed.isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "label").select(
        "node", F.col("label").alias("component_id"), "component_size"
    ).withColumnRenamed("node", "node_id")


def task_impact(edges: DataFrame, closure: DataFrame) -> DataFrame:
    """Per declaring task (dag_id, task_id): its outputs and every dataset they reach.

    Returns dag_id, task_id, n_outputs, n_affected (distinct counts).
    """
    outputs = edges.select("dag_id", "task_id", F.col("dst_id").alias("node")).distinct()
    reached = outputs.join(closure, outputs.node == closure.ancestor).select(
        "dag_id", "task_id", F.col("descendant").alias("node")
    )
    affected = outputs.unionByName(reached).distinct()
    n_out = outputs.groupBy("dag_id", "task_id").agg(F.count("*").alias("n_outputs"))
    n_aff = affected.groupBy("dag_id", "task_id").agg(F.count("*").alias("n_affected"))
    return n_out.join(n_aff, ["dag_id", "task_id"])


def reachable(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """The nodes of ``seeds`` (one column, ``node``) and all that directed paths from them reach, each once."""
    e = staged(distinct_edges(edges), "edges")
    root = fresh_dir(edges.sparkSession, "reached")
    frontier = _stage(seeds.select("node").distinct(), f"{root}/round=0")
    for r in itertools.count(1):
        known = edges.sparkSession.read.schema(frontier.schema).parquet(*(f"{root}/round={i}" for i in range(r)))
        if frontier.isEmpty():
            return known
        step = frontier.join(e, frontier.node == e.src_id).select(F.col("dst_id").alias("node")).distinct()
        frontier = _stage(step.join(known, "node", "left_anti"), f"{root}/round={r}")


def _on_both_sides(e: DataFrame) -> DataFrame:
    """Leave out edges from nodes that no edge enters and edges to nodes that no edge leaves, until there are none.

    What stays lies on cycles or on paths between them.
    """
    before, left = None, e.count()
    while left and left != before:
        entered = e.select(F.col("dst_id").alias("src_id")).distinct()
        left_again = e.select(F.col("src_id").alias("dst_id")).distinct()
        e = staged(e.join(entered, "src_id", "left_semi").join(left_again, "dst_id", "left_semi").select("src_id", "dst_id"), "cyclic-edges")
        before, left = left, e.count()
    return e


def _least_ancestors(e: DataFrame) -> DataFrame:
    """Colour every node with the smallest id among itself and all nodes that reach it."""
    nodes = e.select(F.explode(F.array("src_id", "dst_id")).alias("node")).distinct()
    colours = staged(nodes.withColumn("colour", F.col("node")), "colours")
    before, total = None, colours.agg(F.sum(F.col("colour").cast("decimal(38,0)"))).first()[0]
    while total != before:
        passed_on = e.join(colours, e.src_id == colours.node).select(F.col("dst_id").alias("node"), "colour")
        colours = staged(colours.union(passed_on).groupBy("node").agg(F.min("colour").alias("colour")), "colours")
        before, total = total, colours.agg(F.sum(F.col("colour").cast("decimal(38,0)"))).first()[0]
    return colours


def cycle_groups(edges: DataFrame) -> DataFrame:
    """Strongly connected nodes: ``node`` and ``cycle_id``, the smallest node of its group, for all nodes on cycles.

    Each round colours all nodes with the least node that reaches them. The nodes of one colour from
    which that least node can be reached in turn are its group; groups of all colours are found
    at once. They are taken out, and the rest is searched again until no cycle is left. No round
    lists pairs of nodes that reach each other. A node with an edge to itself alone is a
    group of one.
    """
    loops = edges.where("src_id = dst_id").select(F.col("src_id").alias("node"), F.col("src_id").alias("cycle_id")).distinct()
    e = _on_both_sides(staged(distinct_edges(edges).where("src_id <> dst_id"), "edges"))
    groups = loops.limit(0)
    while not e.isEmpty():
        colours = _least_ancestors(e)
        source = colours.select(F.col("node").alias("src_id"), F.col("colour").alias("src_colour"))
        target = colours.select(F.col("node").alias("dst_id"), F.col("colour").alias("dst_colour"))
        within = e.join(source, "src_id").join(target, "dst_id").where("src_colour = dst_colour")
        back = within.select(F.col("dst_id").alias("src_id"), F.col("src_id").alias("dst_id"))
        reaching = reachable(back, colours.where("node = colour").select("node"))
        found = staged(reaching.join(colours, "node").select("node", F.col("colour").alias("cycle_id")), "cycle-groups")
        groups = groups.union(found)
        gone = found.select("node")
        rest = e.join(gone.withColumnRenamed("node", "src_id"), "src_id", "left_anti").join(gone.withColumnRenamed("node", "dst_id"), "dst_id", "left_anti")
        e = _on_both_sides(staged(rest.select("src_id", "dst_id"), "edges"))
    # A colour's least node may turn out to lie on no cycle; it then forms a group of one, which only a loop justifies.
    sizes = groups.groupBy("cycle_id").agg(F.count("*").alias("n_nodes")).where("n_nodes > 1")
    larger = staged(groups.join(sizes, "cycle_id").select("node", "cycle_id", "n_nodes"), "cycles")
    alone = loops.join(larger, "node", "left_anti").select("node", "cycle_id", F.lit(1).cast("bigint").alias("n_nodes"))
    return larger.union(alone)


def lineage_cycles(edges: DataFrame) -> DataFrame:
    """Datasets that are built from themselves through others, with the pipelines whose declarations close each cycle.

    ``dag_ids`` are the pipelines that declare an edge to the dataset from its own group.
    """
    groups = staged(cycle_groups(edges), "cycle-groups")
    source = groups.select(F.col("node").alias("src_id"), F.col("cycle_id").alias("source_cycle"))
    closing = (
        edges.join(source, "src_id").join(groups, F.col("dst_id") == F.col("node")).where("source_cycle = cycle_id")
        .groupBy("node", "cycle_id", "n_nodes").agg(F.array_sort(F.collect_set("dag_id")).alias("dag_ids"))
    )
    return closing.select(F.col("node").alias("dataset_id"), "cycle_id", F.col("n_nodes").alias("n_datasets"), "dag_ids")


def dataset_freshness(edges: DataFrame, current: DataFrame) -> DataFrame:
    """When each dataset was last refreshed, and whether it or anything it is built from is behind its sources.

    An edge says that its task builds ``dst_id`` from ``src_id``; every success of the
    task refreshes ``dst_id``. ``n_newer_sources`` counts the datasets it is directly built
    from that were refreshed later, or at all if it never was. A dataset is ``stale`` if
    it has newer sources or is built, through any number of steps, from one that has.
    """
    builds = edges.select("dag_id", "task_id", "dst_id").distinct()
    ends = current.where("state = 'success'").groupBy("dag_id", "task_id").agg(F.max("end_date").alias("end_date"))
    refreshed = builds.join(ends, ["dag_id", "task_id"]).groupBy("dst_id").agg(F.max("end_date").alias("refreshed_at"))
    nodes = edges.select(F.explode(F.array("src_id", "dst_id")).alias("dataset_id")).distinct()
    datasets = staged(nodes.join(refreshed, nodes.dataset_id == refreshed.dst_id, "left").select("dataset_id", "refreshed_at"), "datasets")
    source = datasets.select(F.col("dataset_id").alias("src_id"), F.col("refreshed_at").alias("source_at"))
    own = datasets.select(F.col("dataset_id").alias("dst_id"), "refreshed_at")
    newer = (
        distinct_edges(edges).where("src_id <> dst_id").join(source.where("source_at is not null"), "src_id").join(own, "dst_id")
        .where("refreshed_at is null or source_at > refreshed_at")
        .groupBy(F.col("dst_id").alias("dataset_id")).agg(F.count("*").alias("n_newer_sources"))
    )
    newer = staged(newer, "newer-sources")
    stale = reachable(edges, newer.select(F.col("dataset_id").alias("node"))).select(F.col("node").alias("dataset_id"), F.lit(True).alias("stale"))
    return datasets.join(newer, "dataset_id", "left").join(stale, "dataset_id", "left").select(
        "dataset_id", "refreshed_at", F.coalesce("n_newer_sources", F.lit(0)).cast("bigint").alias("n_newer_sources"),
        F.coalesce("stale", F.lit(False)).alias("stale"),
    )
