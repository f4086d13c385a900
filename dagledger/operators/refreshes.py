"""Datasets behind their sources: which task runs read them too early, and in which order to rebuild them.

An edge of the lineage says that its task (``dag_id``, ``task_id``) reads ``src_id`` and builds ``dst_id``.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dagledger.operators.attempts import latest_versions
from dagledger.operators.lineage import cycle_groups, dataset_freshness, distinct_edges
from dagledger.session import fresh_dir, staged

TASK = ["dag_id", "task_id"]
INTERVAL = ["data_interval_start", "data_interval_end"]


def outdated_reads(edges: DataFrame, runs: DataFrame, current: DataFrame) -> DataFrame:
    """Task runs that read a dataset before its last refresh for the same interval.

    A task that succeeded in a run read its sources when its first successful attempt
    started (``read_at``). A dataset was refreshed for an interval when the last success of a task that builds
    it ended, in a run of any pipeline with the same interval (``refreshed_at``). What the reading task built
    itself doesn't count. A run identity recorded under several run_keys has the interval of the greatest.
    """
    run = latest_versions(runs.select("dag_id", "run_id", "run_key", *INTERVAL), ["dag_id", "run_id"], ["run_key"])
    succeeded = (
        current.where("state = 'success'").groupBy("dag_id", "run_id", "task_id")
        .agg(F.min("start_date").alias("read_at"), F.max("end_date").alias("built_at"))
        .join(run.drop("run_key"), ["dag_id", "run_id"])
    )
    succeeded = staged(succeeded, "task-successes")

    # The two tasks that built a dataset last are enough: one of them isn't the reader.
    builds = edges.select(*TASK, F.col("dst_id").alias("dataset_id")).distinct()
    built = (
        succeeded.where("built_at is not null").groupBy(*TASK, *INTERVAL).agg(F.max("built_at").alias("built_at"))
        .join(builds, TASK).select("dataset_id", *INTERVAL, "built_at", F.struct(*TASK).alias("builder"))
    )
    last_first = Window.partitionBy("dataset_id", *INTERVAL).orderBy(F.col("built_at").desc(), "builder")
    last_two = (
        built.withColumn("place", F.row_number().over(last_first)).where("place <= 2").groupBy("dataset_id", *INTERVAL)
        .agg(*(F.max(F.when(F.col("place") == n, F.struct("built_at", "builder"))).alias(name) for n, name in ((1, "last"), (2, "second"))))
    )

    reads = edges.select(*TASK, F.col("src_id").alias("dataset_id")).distinct()
    refreshed_at = F.when(F.col("last.builder") == F.struct(*TASK), F.col("second.built_at")).otherwise(F.col("last.built_at"))
    return (
        succeeded.where("read_at is not null").join(reads, TASK).join(last_two, ["dataset_id", *INTERVAL])
        .select("dag_id", "run_id", "task_id", "dataset_id", "read_at", refreshed_at.alias("refreshed_at"))
        .where("refreshed_at > read_at")
    )


def waves(edges: DataFrame) -> DataFrame:
    """``node`` and ``wave`` for all nodes with an edge to them: one more than the greatest wave among their sources.

    Nodes that no edge leads to are in wave 1 and left out. The edges must form no cycle. Each round takes
    out the edges from nodes that nothing leads to any more, so every edge is passed on
    only until its source is placed, and there are as many rounds as waves.
    """
    spark, root = edges.sparkSession, fresh_dir(edges.sparkSession, "waves")
    left = staged(distinct_edges(edges), "wave-edges")
    for n in itertools.count(2):
        if left.isEmpty():
            break
        waiting = left.select(F.col("dst_id").alias("src_id"), F.lit(True).alias("waits")).distinct()
        left.join(waiting, "src_id", "left").select("src_id", "dst_id", F.coalesce("waits", F.lit(False)).alias("waits")).write.parquet(f"{root}/wave={n}")
        left = spark.read.parquet(f"{root}/wave={n}").where("waits").select("src_id", "dst_id")
    if n == 2:
        return left.select(F.col("dst_id").alias("node"), F.lit(1).alias("wave"))
    placed = spark.read.parquet(root).where("not waits")
    return placed.groupBy(F.col("dst_id").alias("node")).agg(F.max("wave").cast("int").alias("wave"))


def refresh_plan(edges: DataFrame, current: DataFrame) -> DataFrame:
    """All datasets to rebuild, the tasks that build them, and the wave in which each can be rebuilt.

    Planned are the datasets that are older than a dataset they are directly built from, and everything built from them.
    Datasets that are built from each other form one group, named by its least dataset,
    and are rebuilt in one wave. A wave can start when all earlier ones are done.
    """
    stale = dataset_freshness(edges, current).where("stale").select("dataset_id")
    planned = staged(stale, "planned-datasets")
    # Whatever is built from a planned dataset is planned too, so the source decides.
    inner = staged(distinct_edges(edges).join(planned.withColumnRenamed("dataset_id", "src_id"), "src_id", "left_semi"), "planned-edges")
    cycles = cycle_groups(inner).select(F.col("node").alias("dataset_id"), "cycle_id")
    group = F.coalesce("cycle_id", "dataset_id").alias("group_id")
    groups = staged(planned.join(cycles, "dataset_id", "left").select("dataset_id", group), "refresh-groups")
    source = groups.select(F.col("dataset_id").alias("src_id"), F.col("group_id").alias("src_group"))
    target = groups.select(F.col("dataset_id").alias("dst_id"), F.col("group_id").alias("dst_group"))
    between = inner.join(source, "src_id").join(target, "dst_id").where("src_group <> dst_group")
    order = waves(between.select(F.col("src_group").alias("src_id"), F.col("dst_group").alias("dst_id")))
    builders = (
        edges.select(F.col("dst_id").alias("dataset_id"), F.struct(*TASK).alias("task")).distinct()
        .join(planned, "dataset_id", "left_semi").groupBy("dataset_id").agg(F.array_sort(F.collect_list("task")).alias("builders"))
    )
    return (
        groups.join(order.withColumnRenamed("node", "group_id"), "group_id", "left").join(builders, "dataset_id")
        .select("dataset_id", "group_id", F.coalesce("wave", F.lit(1)).alias("wave"), "builders")
    )
