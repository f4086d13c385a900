"""Jobs over declared dataset lineage, alone and joined with task outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dagledger.operators import attempts as A
from dagledger.operators import lineage as L
from dagledger.operators import refreshes as R
from dagledger.operators import taskgraphs as T
from dagledger.plans.history import AS_OF, current, runs
from dagledger.session import staged
from dagledger.sources.tables import load

EDGE_COLUMNS = ["src_id", "dst_id", "dag_id", "task_id"]


def _edges(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "lineage_edges", EDGE_COLUMNS)


def lineage_closure(spark: SparkSession, root: str) -> DataFrame:
    return L.transitive_closure(_edges(spark, root))


def lineage_components(spark: SparkSession, root: str) -> DataFrame:
    return L.connected_components(_edges(spark, root))


def lineage_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Datasets on cycles, their groups, and the pipelines to change so that each cycle opens."""
    return L.lineage_cycles(_edges(spark, root))


def downstream_impact(spark: SparkSession, root: str) -> DataFrame:
    """For each failed task instance: datasets it writes and every dataset downstream of them."""
    edges = _edges(spark, root)
    outcomes = A.instance_outcomes(current(spark, root, ["state"]))
    failed = staged(outcomes.where(F.col("final_state") == "failed").select(*A.INSTANCE_KEY), "failed-instances")
    writes = edges.distinct().join(failed, ["dag_id", "task_id"], "left_semi")
    closure = L.transitive_closure(edges, ancestors=writes.select(F.col("dst_id").alias("src_id")))
    impact = L.task_impact(writes, closure)
    return failed.join(impact, ["dag_id", "task_id"]).select(
        *A.INSTANCE_KEY, F.col("n_outputs").cast("bigint"), F.col("n_affected").cast("bigint")
    )


def dataset_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Which datasets are older than what they are built from, and everything built from them."""
    return L.dataset_freshness(_edges(spark, root), current(spark, root, ["state", "end_date"]))


def dataset_refresh_plan(spark: SparkSession, root: str) -> DataFrame:
    """Which datasets to rebuild so that none is out of date, by which tasks and in which order."""
    return R.refresh_plan(_edges(spark, root), staged(current(spark, root, ["state", "end_date"]), "current-attempts"))


def outdated_input_reads(spark: SparkSession, root: str) -> DataFrame:
    """Task runs to repeat, because a dataset they read was refreshed afterwards for the same interval."""
    of_runs = runs(spark, root, ["dag_id", "run_id", *R.INTERVAL])
    return R.outdated_reads(_edges(spark, root), of_runs, current(spark, root, ["state", "start_date", "end_date"]))


def _dependencies(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "task_dependencies", ["dag_id", "upstream_task_id", "downstream_task_id"])


def dag_critical_path(spark: SparkSession, root: str) -> DataFrame:
    """The longest chain of dependent tasks in each run, which bounds how fast the run can be."""
    return T.critical_paths(current(spark, root, ["start_date", "end_date"]), _dependencies(spark, root))


def failed_run_rerun_plan(spark: SparkSession, root: str) -> DataFrame:
    """What to run again in every failed run, in the order in which tasks can start."""
    attempts = load(spark, root, "task_attempts", [*A.ATTEMPT_KEY, "recorded_at", "ti_event_id", "state"])
    return T.rerun_plan(runs(spark, root, ["dag_id", "run_id", "state"]), attempts, _dependencies(spark, root))


def unfinished_run_eta(spark: SparkSession, root: str) -> DataFrame:
    """How long unfinished runs will still take, and which will miss their deadline."""
    attempts = staged(current(spark, root, ["state", "start_date", "duration"]), "current-attempts")
    of_runs = runs(spark, root, ["dag_id", "run_id", "state", "data_interval_end"])
    return T.unfinished_run_eta(load(spark, root, "dags", ["dag_id", "sla_seconds"]), of_runs, attempts, _dependencies(spark, root), AS_OF)
