"""Pipeline runs: completeness, deadlines, retention, naming, parameters and timing.

Runs come from an export in which a run_key may be repeated as identical
copies; :func:`distinct_runs` keeps one copy of each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dagledger.functions.rules import broken_rules
from dagledger.operators.attempts import INSTANCE_KEY, latest_versions, seconds_between
from dagledger.operators.quantiles import exact_quantiles

# run_id naming rule: only ASCII letters, digits and _ . ~ : + -, anchored at the true end of text.
RUN_ID_PATTERN = r"^[A-Za-z0-9_.~:+-]+\z"


def distinct_runs(runs: DataFrame) -> DataFrame:
    """One row per run_key (repeated export rows are identical copies)."""
    return runs.dropDuplicates(["run_key"])


def run_seconds(runs: DataFrame) -> Column:
    return seconds_between(F.col("start_date"), F.col("end_date"))


def duration_outliers(runs: DataFrame, min_runs: int = 10, sigmas: float = 3.0) -> DataFrame:
    """Successful runs longer than their pipeline's mean plus ``sigmas`` population deviations."""
    ok = runs.where(
        (F.col("state") == "success") & F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    ).select("run_key", "dag_id", "run_id", run_seconds(runs).alias("duration_s"))
    stats = ok.groupBy("dag_id").agg(
        F.count("*").alias("_n"),
        F.avg("duration_s").alias("dag_mean_s"),
        F.stddev_pop("duration_s").alias("dag_std_s"),
    ).where(F.col("_n") >= min_runs)
    joined = ok.join(stats, "dag_id")
    return joined.where(
        F.col("duration_s") > F.col("dag_mean_s") + sigmas * F.col("dag_std_s")
    ).select("run_key", "dag_id", "run_id", "duration_s", "dag_mean_s", "dag_std_s")


def daily_health(runs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per pipeline and UTC day of logical_date: runs by outcome and failed task instances.

    ``outcomes`` holds one row per task instance with its ``final_state``.
    """
    day_runs = runs.select("dag_id", "run_id", "state", F.to_date("logical_date").alias("run_day"))
    per_day = day_runs.groupBy("dag_id", "run_day").agg(
        F.count("*").alias("n_runs"),
        F.count_if(F.col("state") == "success").alias("n_success"),
        F.count_if(F.col("state") == "failed").alias("n_failed"),
    )
    failed_per_run = (
        outcomes.where(F.col("final_state") == "failed")
        .groupBy("dag_id", "run_id")
        .agg(F.count("*").alias("_n"))
    )
    failed_per_day = (
        day_runs.select("dag_id", "run_id", "run_day").distinct()
        .join(failed_per_run, ["dag_id", "run_id"])
        .groupBy("dag_id", "run_day")
        .agg(F.sum("_n").alias("n_failed_tasks"))
    )
    return per_day.join(failed_per_day, ["dag_id", "run_day"], "left").select(
        "dag_id", "run_day", "n_runs", "n_success", "n_failed",
        F.coalesce(F.col("n_failed_tasks"), F.lit(0)).cast("bigint").alias("n_failed_tasks"),
    )


def missing_daily_intervals(dags: DataFrame, runs: DataFrame, as_of: str, history_start: str) -> DataFrame:
    """Finished daily intervals of each '@daily' pipeline that have no successful run.

    Expected intervals start at UTC midnights on or after both the pipeline's
    start_date and ``history_start``, and end by ``as_of``. Without catch-up
    (catchup false; NULL means on) only the latest interval is expected.
    """
    as_of_ts = F.to_timestamp(F.lit(as_of))
    floor = F.greatest(F.col("start_date"), F.to_timestamp(F.lit(history_start)))
    first = F.when(F.date_trunc("day", floor) == floor, floor).otherwise(
        F.date_trunc("day", floor) + F.expr("INTERVAL 1 DAY")
    )
    last = as_of_ts - F.expr("INTERVAL 1 DAY")
    daily = dags.where(F.col("schedule") == "@daily").select(
        "dag_id", first.alias("_first"), F.date_trunc("day", last).alias("_last"),
        F.coalesce(F.col("catchup"), F.lit(True)).alias("_catchup"),
    ).where(F.col("_first") <= F.col("_last"))
    start = F.when(F.col("_catchup"), F.col("_first")).otherwise(F.col("_last"))
    expected = daily.select(
        "dag_id",
        F.explode(F.sequence(start, F.col("_last"), F.expr("INTERVAL 1 DAY"))).alias("interval_start"),
    )
    succeeded = runs.where(F.col("state") == "success").select(
        "dag_id", F.col("data_interval_start").alias("interval_start")
    )
    missing = expected.join(succeeded, ["dag_id", "interval_start"], "left_anti")
    return missing.select(
        "dag_id", "interval_start", (F.col("interval_start") + F.expr("INTERVAL 1 DAY")).alias("interval_end")
    )


def sla_misses(dags: DataFrame, runs: DataFrame, current: DataFrame, as_of: str) -> DataFrame:
    """Task instances whose first success came after the deadline, or has not come by ``as_of``.

    deadline = the run's data_interval_end + the pipeline's sla_seconds; a run
    identity recorded under several run_keys uses the greatest run_key.
    """
    run = latest_versions(
        runs.select("dag_id", "run_id", "run_key", "data_interval_end"), ["dag_id", "run_id"], ["run_key"]
    )
    slas = dags.where(F.col("sla_seconds").isNotNull()).select("dag_id", "sla_seconds")
    deadlines = run.join(slas, "dag_id").select(
        "dag_id", "run_id",
        (F.col("data_interval_end") + F.make_dt_interval(secs=F.col("sla_seconds"))).alias("deadline"),
    )
    firsts = current.groupBy(*INSTANCE_KEY).agg(
        F.min(F.when(F.col("state") == "success", F.col("end_date"))).alias("first_success_at")
    )
    joined = firsts.join(deadlines, ["dag_id", "run_id"])
    miss = (F.col("first_success_at") > F.col("deadline")) | (
        F.col("first_success_at").isNull() & (F.col("deadline") < F.to_timestamp(F.lit(as_of)))
    )
    return joined.where(miss).select(*INSTANCE_KEY, "deadline", "first_success_at")


def sla_miss_rate_daily(dags: DataFrame, runs: DataFrame, current: DataFrame, as_of: str) -> DataFrame:
    """Per pipeline and UTC day of the deadline: task instances with a deadline, misses and the miss rate.

    Instances and deadlines are as in :func:`sla_misses`; deadlines after
    ``as_of`` whose first success has not come yet are not counted (their
    outcome is still open).
    """
    run = latest_versions(
        runs.select("dag_id", "run_id", "run_key", "data_interval_end"), ["dag_id", "run_id"], ["run_key"]
    )
    slas = dags.where(F.col("sla_seconds").isNotNull()).select("dag_id", "sla_seconds")
    deadlines = run.join(slas, "dag_id").select(
        "dag_id", "run_id",
        (F.col("data_interval_end") + F.make_dt_interval(secs=F.col("sla_seconds"))).alias("deadline"),
    )
    firsts = current.groupBy(*INSTANCE_KEY).agg(
        F.min(F.when(F.col("state") == "success", F.col("end_date"))).alias("first_success_at")
    )
    joined = firsts.join(deadlines, ["dag_id", "run_id"])
    as_of_ts = F.to_timestamp(F.lit(as_of))
    decided = joined.where(F.col("first_success_at").isNotNull() | (F.col("deadline") < as_of_ts))
    missed = (F.col("first_success_at") > F.col("deadline")) | F.col("first_success_at").isNull()
    return decided.groupBy("dag_id", F.to_date("deadline").alias("deadline_day")).agg(
        F.count("*").alias("n_instances"), F.count_if(missed).alias("n_missed")
    ).withColumn("miss_rate", F.col("n_missed") / F.col("n_instances"))


def latest_run_state_counts(runs: DataFrame, outcomes: DataFrame, states: list[str]) -> DataFrame:
    """Task instances by final state in each pipeline's latest run (greatest logical_date, then run_key).

    ``outcomes`` holds one row per task instance with its ``final_state``;
    ``n_other`` counts every other state, NULL included. A latest run without
    attempts gets zeros.
    """
    latest = latest_versions(
        runs.select("dag_id", "run_id", "logical_date", "run_key"), ["dag_id"], ["logical_date", "run_key"]
    )
    inst = outcomes.select("dag_id", "run_id", F.lit(True).alias("_has"), "final_state")
    joined = latest.select("dag_id", "run_id").join(inst, ["dag_id", "run_id"], "left")
    counts = [F.count_if(F.col("final_state") == s).alias(f"n_{s}") for s in states]
    other = F.count_if(
        F.coalesce(F.col("_has"), F.lit(False)) & ~F.coalesce(F.col("final_state").isin(states), F.lit(False))
    ).alias("n_other")
    return joined.groupBy("dag_id", "run_id").agg(*counts, other)


def keep_latest(df: DataFrame, keys: list[str], order: list[str], n: int) -> DataFrame:
    """Retention: the ``n`` rows greatest in ``order`` (descending, left to right) per key, or overall.

    Per key this is a rank limit that Spark applies before and after the
    shuffle; without keys it is a global top-n (each task keeps its own n
    first).
    """
    ordering = [F.col(c).desc() for c in order]
    if not keys:
        return df.orderBy(*ordering).limit(n)
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def keep_newest(runs: DataFrame, n: int = 25) -> DataFrame:
    """Retention: the ``n`` newest runs of each pipeline (logical_date, then run_key, descending)."""
    return keep_latest(runs, ["dag_id"], ["logical_date", "run_key"], n)


def duplicate_runs(runs: DataFrame) -> DataFrame:
    """Run identities (dag_id, run_id) recorded more than once in the export."""
    everything = F.struct(*[F.col(c) for c in runs.columns])
    agg = runs.groupBy("dag_id", "run_id").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("run_key").alias("n_run_keys"),
        F.count_distinct(everything).alias("_n_versions"),
    )
    return agg.where(F.col("n_rows") > 1).select(
        "dag_id", "run_id", "n_rows", F.col("n_run_keys").cast("bigint"),
        (F.col("_n_versions") == 1).alias("identical"),
    )


def scheduling_delay(runs: DataFrame) -> DataFrame:
    """Per pipeline: how long scheduled runs waited after their interval ended (exact median)."""
    delay = seconds_between(F.col("data_interval_end"), F.col("start_date"))
    sched = runs.where((F.col("run_type") == "scheduled") & F.col("start_date").isNotNull()).select(
        "dag_id", delay.alias("delay")
    )
    out = exact_quantiles(
        sched, ["dag_id"], "delay", {"p50_delay_s": 0.5},
        {"mean_delay_s": F.avg("_v"), "max_delay_s": F.max("_v")},
    )
    return out.select("dag_id", F.col("n").alias("n_runs"), "mean_delay_s", "max_delay_s", "p50_delay_s")


def run_id_rules(runs: DataFrame) -> DataFrame:
    """Tag each run with the naming rules its run_id breaks: allowed_chars, type_prefix."""
    by_pattern = broken_rules(F.col("run_id"), [("allowed_chars", "allow", RUN_ID_PATTERN)])
    prefixed = F.coalesce(F.col("run_id").startswith(F.concat(F.col("run_type"), F.lit("__"))), F.lit(False))
    broken = F.concat(by_pattern, F.array_compact(F.array(F.when(~prefixed, F.lit("type_prefix")))))
    return runs.select("run_key", "run_id", broken.alias("broken"))
