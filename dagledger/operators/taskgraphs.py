"""Runs seen through their pipeline's declared task dependencies: critical paths and recovery plans.

A pipeline's dependency graph is small, since a scheduler loads it whole for every
run; there may be any number of runs. Each graph is therefore put in order once, and
every run walks through it in a Spark expression over one row.
"""

from __future__ import annotations

from graphlib import CycleError, TopologicalSorter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dagledger.operators.attempts import current_attempts, instance_outcomes, seconds_between
from dagledger.operators.quantiles import exact_quantiles

RUN = ["dag_id", "run_id"]
BROKEN_STATES = ["failed", "upstream_failed"]
ENDED_STATES = ["success", "skipped", *BROKEN_STATES]
_TASK = "struct<task_id: string, upstream: array<int>, since: array<string>>"


def _all_before(task: str, upstream: dict[str, set[str]]) -> set[str]:
    found, waiting = {task}, [task]
    while waiting:
        new = upstream[waiting.pop()] - found
        found |= new
        waiting += new
    return found


def _in_order(pipeline: pd.DataFrame) -> pd.DataFrame:
    upstream: dict[str, set[str]] = {}
    for before, after in zip(pipeline["upstream_task_id"], pipeline["downstream_task_id"]):
        upstream.setdefault(before, set())
        upstream.setdefault(after, set()).add(before)
    try:
        order, cyclic = list(TopologicalSorter(upstream).static_order()), False
    except CycleError:
        order, cyclic = sorted(upstream), True
    place = {task: i for i, task in enumerate(order)}
    return pd.DataFrame({
        "dag_id": pipeline["dag_id"].iloc[0],
        "cyclic": cyclic,
        "place": range(len(order)),
        "task_id": order,
        "upstream": [sorted(place[t] for t in upstream[task]) for task in order],
        "since": [sorted(_all_before(task, upstream)) for task in order],
    })


def task_graphs(dependencies: DataFrame) -> DataFrame:
    """One row per pipeline with dependencies: ``cyclic`` and its ``tasks``, each after all that it waits for.

    A task has the places of those it depends on directly (``upstream``), and the names
    of all tasks from which it can be reached, its own included (``since``). The tasks of a
    pipeline whose dependencies form a cycle are in order of name.
    """
    edges = dependencies.select("dag_id", "upstream_task_id", "downstream_task_id").distinct()
    ordered = edges.groupBy("dag_id").applyInPandas(
        _in_order, "dag_id string, cyclic boolean, place int, task_id string, upstream array<int>, since array<string>"
    )
    tasks = F.array_sort(F.collect_list(F.struct("place", "task_id", "upstream", "since")))
    return ordered.groupBy("dag_id", "cyclic").agg(tasks.alias("tasks")).select(
        "dag_id", "cyclic", F.transform("tasks", lambda t: F.struct(t["task_id"], t["upstream"], t["since"])).cast(f"array<{_TASK}>").alias("tasks")
    )


def _with_others(tasks: Column, names: Column) -> Column:
    """The graph's tasks, then those of ``names`` that no dependency mentions."""
    known = F.coalesce(tasks, F.array().cast(f"array<{_TASK}>"))
    others = F.array_except(names, F.transform(known, lambda t: t["task_id"]))
    return F.concat(known, F.transform(others, lambda n: F.struct(n, F.array().cast("array<int>"), F.array(n)).cast(_TASK)))


def critical_paths(current: DataFrame, dependencies: DataFrame) -> DataFrame:
    """The chain of dependent tasks with the greatest sum of spans in each run.

    A task's span is from its first start to its last end in the run, over all tries
    and map indexes; 0 if either is missing or the end comes first. Returns ``dag_id``,
    ``run_id``, ``chain_us`` (microseconds) and ``path``, the chain's tasks with a span
    above 0; of equal chains the one whose path sorts first. Both are null for
    pipelines whose dependencies form a cycle.
    """
    span = F.unix_micros(F.max("end_date")) - F.unix_micros(F.min("start_date"))
    spans = current.groupBy(*RUN, "task_id").agg(F.greatest(F.coalesce(span, F.lit(0)), F.lit(0)).alias("span"))
    per_run = spans.groupBy(*RUN).agg(F.map_from_entries(F.collect_list(F.struct("task_id", "span"))).alias("spans"))
    nothing = F.struct(F.lit(0).cast("bigint").alias("minus_us"), F.array().cast("array<string>").alias("path"))

    def add(chains: Column, task: Column) -> Column:
        """The best chain that ends with the task; the least value has the greatest sum, then the first path."""
        before = F.coalesce(F.array_min(F.transform(task["upstream"], lambda i: F.get(chains, i))), nothing)
        own = F.coalesce(F.try_element_at("spans", task["task_id"]), F.lit(0))
        path = F.when(own > 0, F.concat(before["path"], F.array(task["task_id"]))).otherwise(before["path"])
        return F.concat(chains, F.array(F.struct((before["minus_us"] - own).alias("minus_us"), path.alias("path"))))

    start = F.array().cast("array<struct<minus_us: bigint, path: array<string>>>")
    tasks = _with_others(F.col("tasks"), F.map_keys("spans"))
    best = F.when(~F.coalesce("cyclic", F.lit(False)), F.aggregate(tasks, start, add, F.array_min))
    runs = per_run.join(task_graphs(dependencies), "dag_id", "left").select(*RUN, best.alias("best"))
    return runs.select(*RUN, (-F.col("best.minus_us")).alias("chain_us"), F.col("best.path").alias("path"))


def rerun_plan(runs: DataFrame, attempts: DataFrame, dependencies: DataFrame) -> DataFrame:
    """The tasks to run again in every failed run, in waves that can start together.

    A task is ``broken`` if the greatest try of any of its map indexes failed or was
    blocked. The plan holds the broken tasks and all that depend on them, directly or
    not. ``wave`` is 1 for tasks that wait for no other planned task, else one more than
    the last wave they wait for; null in pipelines whose dependencies form a cycle.
    ``attempts`` are all recorded versions; those of other runs are left out first.
    """
    failed = runs.where(F.col("state") == "failed").select(*RUN).distinct()
    outcomes = instance_outcomes(current_attempts(attempts.join(failed, RUN, "left_semi")))
    broken = outcomes.where(F.col("final_state").isin(BROKEN_STATES)).groupBy(*RUN).agg(F.collect_set("task_id").alias("broken"))

    def add(waves: Column, task: Column) -> Column:
        """A planned task's wave, 0 for tasks that are not planned."""
        last = F.coalesce(F.array_max(F.transform(task["upstream"], lambda i: F.coalesce(F.get(waves, i), F.lit(0)))), F.lit(0))
        return F.concat(waves, F.array(F.when(F.arrays_overlap(task["since"], "broken"), last + 1).otherwise(0)))

    walked = broken.join(task_graphs(dependencies), "dag_id", "left").withColumn("tasks", _with_others(F.col("tasks"), F.col("broken")))
    waves = F.aggregate("tasks", F.array().cast("array<int>"), add)
    planned = walked.select(*RUN, "broken", "cyclic", F.explode(F.arrays_zip(F.col("tasks.task_id").alias("task_id"), waves.alias("wave"))).alias("t"))
    return planned.where("t.wave > 0").select(
        *RUN, "t.task_id", F.array_contains("broken", F.col("t.task_id")).alias("broken"),
        F.when(~F.coalesce("cyclic", F.lit(False)), F.col("t.wave")).alias("wave"),
    )


def unfinished_run_eta(dags: DataFrame, runs: DataFrame, current: DataFrame, dependencies: DataFrame, as_of: str) -> DataFrame:
    """How long each running or queued run will still take, and whether it will end after its deadline.

    A task usually takes the median time of its successful attempts (0 without any). What is left of an instance
    is nothing once its greatest try has ended, the usual time less the time since its start while
    it runs, and the whole usual time before. The run takes as long as its longest chain of
    dependent tasks: ``remaining_s``, null if the dependencies form a cycle. The ``deadline`` is the pipeline's
    ``sla_seconds`` after the end of the run's interval; ``late`` is null without one.
    """
    now = F.to_timestamp(F.lit(as_of))
    unfinished = runs.where(F.col("state").isin("running", "queued")).select("run_key", *RUN, "data_interval_end")
    usual = exact_quantiles(current.where("state = 'success'"), ["dag_id", "task_id"], "duration", {"usual_s": 0.5})
    by_task = F.map_from_entries(F.collect_list(F.struct("task_id", "usual_s"))).alias("usual")
    pipelines = task_graphs(dependencies).join(usual.groupBy("dag_id").agg(by_task), "dag_id", "full_outer")

    usually = F.coalesce("usual_s", F.lit(0.0))
    running_for = F.coalesce(seconds_between(F.col("final_start_date"), now), F.lit(0.0))
    left = (
        F.when(F.col("final_state").isin(ENDED_STATES), 0.0)
        .when(F.col("final_state") == "running", F.greatest(F.lit(0.0), F.least(usually, usually - running_for)))
        .otherwise(usually)
    )
    instances = instance_outcomes(current.join(unfinished.select(*RUN).distinct(), RUN, "left_semi"), ["start_date"])
    tasks = instances.join(usual, ["dag_id", "task_id"], "left").groupBy(*RUN, "task_id").agg(F.max(left).alias("left_s"))
    per_run = tasks.groupBy(*RUN).agg(F.map_from_entries(F.collect_list(F.struct("task_id", "left_s"))).alias("own"))

    def add(chains: Column, task: Column) -> Column:
        """The longest time until the task has ended."""
        before = F.coalesce(F.array_max(F.transform(task["upstream"], lambda i: F.get(chains, i))), F.lit(0.0))
        own = F.coalesce(F.try_element_at("own", task["task_id"]), F.try_element_at("usual", task["task_id"]), F.lit(0.0))
        return F.concat(chains, F.array(before + own))

    names = F.coalesce(F.map_keys("own"), F.array().cast("array<string>"))
    chains = F.aggregate(_with_others(F.col("tasks"), names), F.array().cast("array<double>"), add, F.array_max)
    remaining = F.when(~F.coalesce("cyclic", F.lit(False)), F.coalesce(chains, F.lit(0.0)))
    deadline = F.col("data_interval_end") + F.make_dt_interval(secs=F.col("sla_seconds"))
    return (
        unfinished.join(per_run, RUN, "left").join(pipelines, "dag_id", "left").join(dags.select("dag_id", "sla_seconds"), "dag_id", "left")
        .select("run_key", *RUN, remaining.alias("remaining_s"), deadline.alias("deadline"))
        .withColumn("late", F.col("remaining_s") > seconds_between(now, F.col("deadline")))
    )
