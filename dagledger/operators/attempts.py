"""Task attempts: the current state of each attempt and what follows from it.

The scheduler exports task-instance states as versioned rows. An attempt is
keyed by (dag_id, run_id, task_id, map_index, try_number); its current state is
the version with the greatest recorded_at, ties broken by the greatest
ti_event_id. A task instance is an attempt key without try_number, and its
final state is the state of its greatest try.

All operators are aggregations or windows keyed so that no single pipeline
lands in one task: the hot pipeline's rows are spread over its runs, tasks and
map indexes, and aggregations combine partial results before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dagledger.operators.quantiles import exact_quantiles
from dagledger.session import staged
from dagledger.sources.tables import parted

ATTEMPT_KEY = ["dag_id", "run_id", "task_id", "map_index", "try_number"]
INSTANCE_KEY = ["dag_id", "run_id", "task_id", "map_index"]
FAILED_STATES = ["failed", "up_for_retry"]


def latest_versions(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the one greatest in ``order`` (compared left to right).

    It is found as the row that no greater one follows. A filter on row numbers would make
    Spark sort every part of the input before the shuffle as well, in memory that grows
    with the part.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return df.withColumn("_followed", F.lead(F.lit(True)).over(w)).where("_followed is null").drop("_followed")


def current_attempts(attempts: DataFrame) -> DataFrame:
    """The current version of every attempt."""
    return latest_versions(parted(attempts, *ATTEMPT_KEY), ATTEMPT_KEY, ["recorded_at", "ti_event_id"])


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds as a double (microsecond precision); NULL if either is NULL."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def instance_outcomes(current: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Per task instance: greatest try and its state (plus ``extra`` columns of that try)."""
    fields = ["state", *(extra or [])]
    last = F.max_by(F.struct(*[F.col(c) for c in fields]), F.col("try_number"))
    return current.groupBy(*INSTANCE_KEY).agg(
        F.max("try_number").alias("max_try"), last.alias("_last")
    ).select(
        *INSTANCE_KEY,
        "max_try",
        *[F.col(f"_last.{c}").alias("final_state" if c == "state" else f"final_{c}") for c in fields],
    )


def timeout_labels(current: DataFrame, queue_limit_s: float = 600.0, run_limit_s: float = 300.0) -> DataFrame:
    """Label each attempt queue_timeout, run_timeout, failed, finished or unfinished.

    Only values strictly above a limit exceed it.
    """
    wait = seconds_between(F.col("queued_at"), F.col("start_date"))
    run = seconds_between(F.col("start_date"), F.col("end_date"))
    label = (
        F.when(wait > queue_limit_s, "queue_timeout")
        .when(run > run_limit_s, "run_timeout")
        .when(F.col("state").isin(FAILED_STATES), "failed")
        .when(F.col("end_date").isNotNull(), "finished")
        .otherwise("unfinished")
    )
    return current.select(
        *ATTEMPT_KEY, label.alias("label"), wait.alias("queue_wait_s"), run.alias("run_s")
    )


def queue_waits(current: DataFrame, limit_s: float = 600.0) -> DataFrame:
    """Per pool and UTC day of queued_at: attempts started, those waiting over the limit, longest wait."""
    wait = seconds_between(F.col("queued_at"), F.col("start_date"))
    started = current.where(F.col("queued_at").isNotNull() & F.col("start_date").isNotNull())
    return (
        started.select("pool", F.to_date("queued_at").alias("queued_day"), wait.alias("wait"))
        .groupBy("pool", "queued_day")
        .agg(
            F.count("*").alias("n_started"),
            F.count_if(F.col("wait") > limit_s).alias("n_over"),
            F.max("wait").alias("max_wait_s"),
        )
    )


def retry_summary(current: DataFrame, retries: int = 2) -> DataFrame:
    """Per task instance: tries used, first successful try, final state, budget exhausted."""
    tried = current.where(F.col("try_number") >= 1)
    agg = tried.groupBy(*INSTANCE_KEY).agg(
        F.count_distinct("try_number").alias("n_tries"),
        F.min(F.when(F.col("state") == "success", F.col("try_number"))).alias("first_success_try"),
        F.max_by("state", "try_number").alias("final_state"),
        F.max("try_number").alias("_max_try"),
    )
    exhausted = (F.col("_max_try") >= retries + 1) & ~F.coalesce(
        F.col("final_state") == "success", F.lit(False)
    )
    return agg.select(
        *INSTANCE_KEY,
        F.col("n_tries").cast("bigint"),
        F.col("first_success_try").cast("int"),
        "final_state",
        exhausted.alias("budget_exhausted"),
    )


def duration_stats(current: DataFrame) -> DataFrame:
    """Count, mean, max and exact p50/p95 of successful run times by task, by pipeline and overall.

    Each success is expanded into its three levels (as a rollup does) and one
    :func:`~dagledger.operators.quantiles.exact_quantiles` call computes all
    groups, so the overall level is combined across tasks instead of being
    gathered in one buffer.
    """
    ok = current.where((F.col("state") == "success") & F.col("duration").isNotNull())
    levels = ok.select(
        F.explode(F.array(
            F.struct(F.lit("task").alias("level"), F.col("dag_id").alias("d"), F.col("task_id").alias("t")),
            F.struct(F.lit("dag").alias("level"), F.col("dag_id").alias("d"), F.lit("").alias("t")),
            F.struct(F.lit("all").alias("level"), F.lit("").alias("d"), F.lit("").alias("t")),
        )).alias("_l"),
        "duration",
    ).select("_l.level", "_l.d", "_l.t", "duration")
    stats = exact_quantiles(
        levels, ["level", "d", "t"], "duration", {"p50_s": 0.5, "p95_s": 0.95},
        {"mean_s": F.avg("_v"), "max_s": F.max("_v")},
    )
    return stats.select(
        "level",
        F.when(F.col("level") != "all", F.col("d")).alias("dag_id"),
        F.when(F.col("level") == "task", F.col("t")).alias("task_id"),
        "n", "mean_s", "max_s", "p50_s", "p95_s",
    )


def failure_streaks(current: DataFrame, min_length: int = 3) -> DataFrame:
    """Runs of at least ``min_length`` consecutive failed outcomes of an unmapped task.

    An outcome is the state of an instance's greatest try, placed in time by
    that try's start_date (ties by run_id). A running count of non-failed
    outcomes numbers the streaks; the window holds one task's runs.
    """
    unmapped = current.where(F.col("map_index") == -1)
    outcomes = instance_outcomes(unmapped, ["start_date"]).where(
        F.col("final_start_date").isNotNull()
    )
    w = Window.partitionBy("dag_id", "task_id").orderBy("final_start_date", "run_id")
    failed = F.coalesce(F.col("final_state") == "failed", F.lit(False))
    numbered = outcomes.withColumn(
        "_streak", F.sum(F.when(failed, 0).otherwise(1)).over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).where(failed)
    first = F.min_by(F.struct("run_id", "final_start_date"), F.struct("final_start_date", "run_id"))
    last = F.max_by(F.struct("run_id", "final_start_date"), F.struct("final_start_date", "run_id"))
    streaks = numbered.groupBy("dag_id", "task_id", "_streak").agg(
        first.alias("_first"), last.alias("_last"), F.count("*").alias("length")
    )
    return streaks.where(F.col("length") >= min_length).select(
        "dag_id",
        "task_id",
        F.col("_first.run_id").alias("first_run_id"),
        F.col("_last.run_id").alias("last_run_id"),
        F.col("_first.final_start_date").alias("first_start"),
        F.col("_last.final_start_date").alias("last_start"),
        "length",
    )


def flaky_tasks(current: DataFrame) -> DataFrame:
    """Tasks whose instances often fail and then succeed on a retry."""
    per_instance = current.groupBy(*INSTANCE_KEY).agg(
        F.max_by("state", "try_number").alias("final_state"),
        F.count_if(F.col("state").isin(FAILED_STATES)).alias("_n_failed_tries"),
    )
    success = F.coalesce(F.col("final_state") == "success", F.lit(False))
    per_task = per_instance.groupBy("dag_id", "task_id").agg(
        F.count_if(success).alias("n_instances"),
        F.count_if(success & (F.col("_n_failed_tries") > 0)).alias("n_flaky"),
    )
    return per_task.where(F.col("n_flaky") >= 1).select(
        "dag_id", "task_id", "n_instances", "n_flaky",
        (F.col("n_flaky") / F.col("n_instances")).alias("flaky_share"),
    )


def slowest_attempts(current: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` longest successful attempts of each pipeline (ties by ti_event_id)."""
    ok = current.where((F.col("state") == "success") & F.col("duration").isNotNull())
    w = Window.partitionBy("dag_id").orderBy(F.col("duration").desc(), F.col("ti_event_id").asc())
    ranked = ok.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(*ATTEMPT_KEY, F.col("rank").cast("int"), "duration")


def normalise_host(col: Column) -> Column:
    """Host names compare without surrounding white space and case."""
    return F.lower(F.trim(col, F.lit(" \t\r\n\f\u000b")))


def host_failures(current: DataFrame) -> DataFrame:
    """Failure rate of attempts per worker host."""
    host = normalise_host(F.col("hostname"))
    named = current.select(host.alias("host"), "state").where(
        F.col("host").isNotNull() & (F.col("host") != "")
    )
    return named.groupBy("host").agg(
        F.count("*").alias("n_attempts"),
        F.count_if(F.col("state").isin(FAILED_STATES)).alias("n_failed"),
    ).withColumn("failure_rate", F.col("n_failed") / F.col("n_attempts"))


def mapped_fanout(current: DataFrame) -> DataFrame:
    """For each mapped task in a run: indexes fanned out to and how they ended.

    Indexes are first reduced to their final state (keyed by index, so a hot
    task spreads over many tasks), then counted per task with partial
    aggregation.
    """
    mapped = current.where(F.col("map_index") >= 0)
    per_index = mapped.groupBy(*INSTANCE_KEY).agg(F.max_by("state", "try_number").alias("final_state"))
    return per_index.groupBy("dag_id", "run_id", "task_id").agg(
        F.count("*").alias("n_indexes"),
        F.count_if(F.col("final_state") == "success").alias("n_success"),
        F.count_if(F.col("final_state") == "failed").alias("n_failed"),
        F.max("map_index").alias("max_index"),
    )


def running_levels(spans: DataFrame, keys: list[str], bucket: str = "minute") -> DataFrame:
    """How many [start_date, end_date) spans of each key run at every instant.

    Returns the keys, t, next_t and level, the count holding during [t, next_t).
    Each span becomes a +1 event at its start and a -1 event at its end. Events of one
    instant count together (so an end and a start at the same instant do not overlap), and
    the last of them gives the row. The running level is computed per time bucket with a
    carried offset from earlier buckets, so a busy key is spread over many tasks instead of
    one window partition holding its whole history. Keys must not be null; null, empty and
    negative spans are ignored.
    """
    events = spans.where("end_date > start_date").select(
        *keys,
        F.explode(F.array(
            F.struct(F.col("start_date").alias("t"), F.lit(1).alias("d")),
            F.struct(F.col("end_date").alias("t"), F.lit(-1).alias("d")),
        )).alias("e"),
    )
    events = staged(events.select(*keys, "e.t", "e.d").withColumn("b", F.date_trunc(bucket, "t")), "running-changes")
    per_bucket = events.groupBy(*keys, "b").agg(F.sum("d").alias("bd"), F.min("t").alias("b_first"))
    wb = Window.partitionBy(*keys).orderBy("b")
    offsets = per_bucket.select(
        *keys, "b",
        F.coalesce(F.sum("bd").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"),
        F.lead("b_first").over(wb).alias("next_b_first"),
    )
    wt = Window.partitionBy(*keys, "b").orderBy("t")
    return (
        parted(events, *keys, "b").join(offsets, [*keys, "b"])
        .withColumn("level", F.col("offset") + F.sum("d").over(wt.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("next_t", F.coalesce(F.lead("t").over(wt), F.col("next_b_first")))
        .where("next_t is null or next_t > t")
        .select(*keys, "t", "next_t", "level")
    )


def concurrency_levels(current: DataFrame, bucket: str = "minute") -> DataFrame:
    """The running count of attempts per pool and overall, at every instant.

    Returns scope (the pool; '' for the overall row), overall, t, next_t and level. The
    overall row carries an empty scope and the ``overall`` flag, so every key is non-NULL.
    """
    scopes = F.array(
        F.struct(F.col("pool").alias("scope"), F.lit(False).alias("overall")), F.struct(F.lit("").alias("scope"), F.lit(True).alias("overall"))
    )
    spans = current.select(F.explode(scopes).alias("s"), "start_date", "end_date").select("s.*", "start_date", "end_date")
    return running_levels(spans, ["scope", "overall"], bucket)


def limit_usage(dags: DataFrame, runs: DataFrame, current: DataFrame, as_of: str, run_limit: int = 16, task_limit: int = 150) -> DataFrame:
    """Per pipeline, the most runs and attempts active at once, and the seconds spent at or above their limits.

    Runs and attempts are active from start to end, cut off at ``as_of``; without an end,
    until ``as_of`` if they are running and never otherwise. The limit of runs is the
    pipeline's ``max_active_runs``, or ``run_limit`` where it has none.
    """
    now = F.to_timestamp(F.lit(as_of))
    end = F.when(F.col("end_date").isNotNull(), F.least("end_date", now)).when(F.col("state") == "running", now)

    def spans(df: DataFrame, is_run: bool) -> DataFrame:
        return df.select("dag_id", F.lit(is_run).alias("is_run"), "start_date", end.alias("end_date"))

    levels = running_levels(spans(runs, True).union(spans(current, False)), ["dag_id", "is_run"])
    limits = dags.select("dag_id", "max_active_runs")
    most = F.coalesce("max_active_runs", F.lit(run_limit)).cast("int")
    is_run, us = F.col("is_run"), F.unix_micros("next_t") - F.unix_micros("t")

    def peak(of: Column) -> Column:
        return F.coalesce(F.max(F.when(of, F.col("level"))), F.lit(0)).cast("bigint")

    def seconds(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, us)), F.lit(0)) / F.lit(1_000_000.0)

    return levels.join(limits, "dag_id", "left").withColumn("run_limit", most).groupBy("dag_id", "run_limit").agg(
        peak(is_run).alias("peak_runs"),
        seconds(is_run & (F.col("level") >= F.greatest("run_limit", F.lit(1)))).alias("run_limit_s"),
        peak(~is_run).alias("peak_tasks"),
        seconds(~is_run & (F.col("level") >= task_limit)).alias("task_limit_s"),
    )


def _limit(pool_limit: int, overall_limit: int):
    return F.when(F.col("overall"), F.lit(overall_limit)).otherwise(F.lit(pool_limit))


def concurrency_profile(
    current: DataFrame, pool_limit: int = 200, overall_limit: int = 150, bucket: str = "minute"
) -> DataFrame:
    """Peak overlap of [start, end) intervals per pool and overall, and time above the slot limit.

    See :func:`concurrency_levels` for how the running count is computed.
    """
    levels = concurrency_levels(current, bucket)
    span_s = seconds_between(F.col("t"), F.col("next_t"))
    return levels.groupBy("scope", "overall").agg(
        F.max("level").alias("peak"),
        F.max_by("t", F.struct(F.col("level"), -F.unix_micros("t"))).alias("first_peak_at"),
        F.coalesce(F.sum(F.when(F.col("level") > _limit(pool_limit, overall_limit), span_s)), F.lit(0.0)).alias("seconds_above"),
    ).select(
        F.when(~F.col("overall"), F.col("scope")).alias("pool"), F.col("peak").cast("bigint"), "first_peak_at", "seconds_above"
    )


def slot_saturation(current: DataFrame, pool_limit: int = 200, overall_limit: int = 150) -> DataFrame:
    """Per pool (and overall, pool NULL) and UTC hour: seconds the running count exceeded the limit, and its share.

    Segments of constant level above the limit are split at hour boundaries;
    only hours with time above the limit appear.
    """
    levels = concurrency_levels(current).where(
        F.col("next_t").isNotNull() & (F.col("level") > _limit(pool_limit, overall_limit))
    )
    hours = levels.withColumn(
        "hour_start",
        F.explode(F.sequence(
            F.date_trunc("hour", "t"),
            F.date_trunc("hour", F.col("next_t") - F.expr("INTERVAL 1 MICROSECOND")),
            F.expr("INTERVAL 1 HOUR"),
        )),
    )
    overlap = seconds_between(
        F.greatest(F.col("t"), F.col("hour_start")),
        F.least(F.col("next_t"), F.col("hour_start") + F.expr("INTERVAL 1 HOUR")),
    )
    return hours.groupBy("scope", "overall", "hour_start").agg(F.sum(overlap).alias("seconds_above")).select(
        F.when(~F.col("overall"), F.col("scope")).alias("pool"),
        "hour_start",
        "seconds_above",
        (F.col("seconds_above") / F.lit(3600.0)).alias("share_above"),
    )


def interval_assign(current: DataFrame, as_of: str, lookback_days: int = 7) -> DataFrame:
    """Attach the daily UTC interval [midnight, midnight + 1 day) holding each attempt's start.

    Keeps intervals starting in the ``lookback_days`` days before ``as_of``.
    """
    start = F.date_trunc("day", "start_date")
    as_of_ts = F.to_timestamp(F.lit(as_of))
    out = current.where(F.col("start_date").isNotNull()).select(
        *ATTEMPT_KEY,
        "start_date",
        start.alias("interval_start"),
        (start + F.expr("INTERVAL 1 DAY")).alias("interval_end"),
    )
    return out.where(
        (F.col("interval_start") >= as_of_ts - F.expr(f"INTERVAL {lookback_days} DAYS"))
        & (F.col("interval_start") < as_of_ts)
    )


def approx_duration_percentiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of successful durations per pipeline (rank error <= 1/accuracy)."""
    ok = current.where((F.col("state") == "success") & F.col("duration").isNotNull())
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    return ok.groupBy("dag_id").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "dag_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_distinct_daily(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day of start: exact attempts and an estimate of distinct task instances (HyperLogLog++)."""
    started = current.where(F.col("start_date").isNotNull())
    key = F.struct("dag_id", "task_id", "map_index", "run_id")
    return started.groupBy(F.to_date("start_date").alias("day")).agg(
        F.count("*").alias("n_attempts"),
        F.approx_count_distinct(key, rsd).cast("bigint").alias("approx_instances"),
    )
