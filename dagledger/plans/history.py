"""Jobs over run history: task attempts, runs, pipelines, heartbeats and metrics.

Each job takes (spark, root) and reads the tables stored under root. Report
times are fixed by ``AS_OF``: the history ends at 2025-12-01 00:00 UTC, and
no job reads the clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dagledger.functions import params as P
from dagledger.functions.payloads import allow_last_key_wins
from dagledger.operators import attempts as A
from dagledger.operators import costs as C
from dagledger.operators import failures as FA
from dagledger.operators import heartbeats as H
from dagledger.operators import metrics as M
from dagledger.operators import models as ML
from dagledger.operators import runs as R
from dagledger.operators import trends as T
from dagledger.operators.archiving import RunArchive
from dagledger.operators.state import StateTable
from dagledger.session import fresh_dir
from dagledger.sources.sinks import overwrite_partitions
from dagledger.sources.tables import load

AS_OF = "2025-12-01 00:00:00"
HISTORY_START = "2025-09-01 00:00:00"
FINAL_STATES = ["success", "failed", "upstream_failed", "skipped", "running"]

ATTEMPT_COLUMNS = [
    "dag_id", "run_id", "task_id", "map_index", "try_number", "ti_event_id", "state", "operator",
    "pool", "hostname", "job_id", "queued_at", "start_date", "end_date", "duration", "recorded_at",
]


def current(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Current attempts, reading only the columns a job needs plus the version order."""
    need = list(dict.fromkeys([*A.ATTEMPT_KEY, "recorded_at", "ti_event_id", *(columns or ATTEMPT_COLUMNS)]))
    return A.current_attempts(load(spark, root, "task_attempts", need))


def runs(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    cols = None if columns is None else list(dict.fromkeys(["run_key", *columns]))
    return R.distinct_runs(load(spark, root, "dag_runs", cols))


def task_state_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Apply the task-state export to a keyed current-state table, one batch for each UTC day of recorded_at."""
    export = load(spark, root, "task_attempts", ATTEMPT_COLUMNS)
    buckets = max(2, spark.sparkContext.defaultParallelism // 2)
    table = StateTable(fresh_dir(spark, "task_state"), A.ATTEMPT_KEY, ["recorded_at", "ti_event_id"], buckets)
    table.apply(export, F.to_date("recorded_at"))
    table.compact(spark)
    state = table.current(spark)
    return export.limit(0) if state is None else state.select(*ATTEMPT_COLUMNS)


def attempt_timeout_classify(spark: SparkSession, root: str) -> DataFrame:
    return A.timeout_labels(current(spark, root, ["state", "queued_at", "start_date", "end_date"]))


def queued_too_long(spark: SparkSession, root: str) -> DataFrame:
    return A.queue_waits(current(spark, root, ["pool", "queued_at", "start_date"]))


def retry_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.retry_summary(current(spark, root, ["state"]))


def task_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    return A.duration_stats(current(spark, root, ["state", "duration"]))


def failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    return A.failure_streaks(current(spark, root, ["state", "start_date"]))


def failed_run_causes(spark: SparkSession, root: str) -> DataFrame:
    """Post-mortem of every failed run."""
    attempts = load(spark, root, "task_attempts", [*A.ATTEMPT_KEY, "recorded_at", "ti_event_id", "state", "end_date", "hostname"])
    return FA.failed_run_causes(runs(spark, root, ["dag_id", "run_id", "state"]), attempts, load(spark, root, "task_logs", ["log_id", "path", "text"]))


def concurrency_profile(spark: SparkSession, root: str) -> DataFrame:
    return A.concurrency_profile(current(spark, root, ["pool", "start_date", "end_date"]))


def pool_slot_saturation(spark: SparkSession, root: str) -> DataFrame:
    """Per pool and hour, how long running attempts exceeded the slot limit (200 per pool, 150 overall)."""
    return A.slot_saturation(current(spark, root, ["pool", "start_date", "end_date"]))


def dag_limit_usage(spark: SparkSession, root: str) -> DataFrame:
    """How close each pipeline comes to its limits of active runs and running tasks."""
    columns = ["state", "start_date", "end_date"]
    dags = load(spark, root, "dags", ["dag_id", "max_active_runs"])
    return A.limit_usage(dags, runs(spark, root, ["dag_id", *columns]), current(spark, root, columns), AS_OF)


def flaky_tasks(spark: SparkSession, root: str) -> DataFrame:
    return A.flaky_tasks(current(spark, root, ["state"]))


def slowest_tasks_top_k(spark: SparkSession, root: str) -> DataFrame:
    return A.slowest_attempts(current(spark, root, ["state", "duration"]), k=5)


def host_failure_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return A.host_failures(current(spark, root, ["hostname", "state"]))


def worker_cost_by_owner(spark: SparkSession, root: str) -> DataFrame:
    """Host hours of each day, charged to the owners of the pipelines that used them."""
    return C.host_hours_by_owner(load(spark, root, "dags", ["dag_id", "owner"]), current(spark, root, ["hostname", "start_date", "end_date"]))


def mapped_task_fanout(spark: SparkSession, root: str) -> DataFrame:
    return A.mapped_fanout(current(spark, root, ["state"]))


def interval_assign(spark: SparkSession, root: str) -> DataFrame:
    return A.interval_assign(current(spark, root, ["start_date"]), AS_OF, lookback_days=7)


def duration_trend(spark: SparkSession, root: str) -> DataFrame:
    """Whether a pipeline's tasks get slower: each week against the four before, from a table of daily summaries."""
    table = fresh_dir(spark, "daily_run_times")
    overwrite_partitions(T.daily_run_times(current(spark, root, ["state", "duration", "end_date"])), table, ["day"])
    return T.duration_trend(spark.read.parquet(table))


def approx_duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_duration_percentiles(current(spark, root, ["state", "duration"]))


def approx_distinct_tasks_daily(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_distinct_daily(current(spark, root, ["start_date"]))


def run_duration_outliers(spark: SparkSession, root: str) -> DataFrame:
    return R.duration_outliers(runs(spark, root, ["dag_id", "run_id", "state", "start_date", "end_date"]))


def dag_daily_health(spark: SparkSession, root: str) -> DataFrame:
    outcomes = A.instance_outcomes(current(spark, root, ["state"]))
    return R.daily_health(runs(spark, root, ["dag_id", "run_id", "state", "logical_date"]), outcomes)


def missing_daily_runs(spark: SparkSession, root: str) -> DataFrame:
    dags = load(spark, root, "dags", ["dag_id", "schedule", "start_date", "catchup"])
    return R.missing_daily_intervals(
        dags, runs(spark, root, ["dag_id", "state", "data_interval_start"]), AS_OF, HISTORY_START
    )


def sla_misses(spark: SparkSession, root: str) -> DataFrame:
    dags = load(spark, root, "dags", ["dag_id", "sla_seconds"])
    return R.sla_misses(
        dags, runs(spark, root, ["dag_id", "run_id", "data_interval_end"]),
        current(spark, root, ["state", "end_date"]), AS_OF,
    )


def sla_miss_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    """Share of task instances missing their pipeline's deadline, per pipeline and deadline day."""
    dags = load(spark, root, "dags", ["dag_id", "sla_seconds"])
    return R.sla_miss_rate_daily(
        dags, runs(spark, root, ["dag_id", "run_id", "data_interval_end"]),
        current(spark, root, ["state", "end_date"]), AS_OF,
    )


def latest_run_state_counts(spark: SparkSession, root: str) -> DataFrame:
    outcomes = A.instance_outcomes(current(spark, root, ["state"]))
    return R.latest_run_state_counts(
        runs(spark, root, ["dag_id", "run_id", "logical_date"]), outcomes, FINAL_STATES
    )


def run_retention(spark: SparkSession, root: str) -> DataFrame:
    return R.keep_newest(runs(spark, root), n=25)


def run_history_archive(spark: SparkSession, root: str) -> DataFrame:
    """Move all but the 25 newest runs of each pipeline to an archive, with their attempts and logs."""
    exported = {"runs": load(spark, root, "dag_runs"), "attempts": load(spark, root, "task_attempts"), "logs": load(spark, root, "task_logs")}
    archive = RunArchive(fresh_dir(spark, "run_history"))
    archive.move_old_runs(exported, keep=25)
    archive.check_complete(exported)
    if archive.move_old_runs(archive.live(spark), keep=25):
        raise RuntimeError("runs that should stay live were archived by a second pass")
    return archive.report(spark)


def duplicate_run_detect(spark: SparkSession, root: str) -> DataFrame:
    return R.duplicate_runs(load(spark, root, "dag_runs"))


def scheduling_delay(spark: SparkSession, root: str) -> DataFrame:
    return R.scheduling_delay(runs(spark, root, ["dag_id", "run_type", "start_date", "data_interval_end"]))


def run_id_pattern_check(spark: SparkSession, root: str) -> DataFrame:
    return R.run_id_rules(runs(spark, root, ["run_id", "run_type"]))


def run_params_overlay(spark: SparkSession, root: str) -> DataFrame:
    """Effective parameters: the pipeline's default params, then the run's JSON conf."""
    allow_last_key_wins(spark)
    dags = load(spark, root, "dags", ["dag_id", "params"])
    joined = runs(spark, root, ["dag_id", "conf"]).join(dags, "dag_id")
    merged = P.overlay(F.col("params"), P.conf_entries(F.col("conf")))
    return joined.select("run_key", "dag_id", merged.alias("params"))


CONF_FIELDS = ["batch_size", "region", "env", "dry_run"]


def conf_fields_project(spark: SparkSession, root: str) -> DataFrame:
    """Named fields of each run's JSON configuration as text columns."""
    allow_last_key_wins(spark)
    entries = P.conf_entries(F.col("conf"))
    return runs(spark, root, ["conf"]).select(
        "run_key", *[P.last_value(entries, k).alias(k) for k in CONF_FIELDS]
    )


def heartbeat_gaps(spark: SparkSession, root: str) -> DataFrame:
    beats = H.distinct_beats(load(spark, root, "heartbeats", ["beat_id", "job_id", "job_type", "ts"]))
    return H.heartbeat_gaps(beats, AS_OF)


def zombie_attempts(spark: SparkSession, root: str) -> DataFrame:
    beats = H.distinct_beats(load(spark, root, "heartbeats", ["beat_id", "job_id", "ts"]))
    return H.zombie_attempts(current(spark, root, ["state", "end_date", "job_id"]), beats, AS_OF)


def metric_allow_filter(spark: SparkSession, root: str) -> DataFrame:
    metrics = load(spark, root, "metrics", ["sample_id", "ts", "name", "kind", "value"])
    return M.prefix_filter(metrics, M.DEFAULT_ALLOW, []).select(
        "sample_id", "ts", "name", "stat_name", "kind", "value"
    )


def metric_rollup(spark: SparkSession, root: str) -> DataFrame:
    return M.hourly_rollup(load(spark, root, "metrics", ["sample_id", "ts", "name", "kind", "value"]))


FORECAST_CUTOFF = "2025-11-16 00:00:00"


def duration_forecast_model(spark: SparkSession, root: str) -> DataFrame:
    """Learn run times from attempts started before the cut-off; predict every later attempt."""
    scored = ML.duration_forecast(current(spark, root, ["state", "duration", "operator", "pool", "start_date"]), FORECAST_CUTOFF)
    return scored.select(*A.ATTEMPT_KEY, "predicted_s")


def failure_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Learn failure risk of task instances from earlier runs; score and rank every instance."""
    return ML.failure_risk(
        current(spark, root, ["state"]), runs(spark, root, ["dag_id", "run_id", "logical_date"]), FORECAST_CUTOFF
    )
