"""Metric samples: allow-list filtering and hourly rollups.

Names are dotted StatsD names under an emitter prefix (``flows.`` or
``flows_dev.`` ...). The stat name is everything after the first dot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Metric families admitted by default (the scheduler's standard allow list).
DEFAULT_ALLOW = [
    "backfill", "celery", "collect_db_dags", "dag", "executor", "local", "pool",
    "previously_succeeded", "scheduler", "sla", "smart_sensor_operator", "task", "ti",
    "triggerer", "zombies_killed", "operator", "dataset", "triggers",
]

ROLLUP_COLUMNS = ["name", "kind", "bucket_start", "n", "sum_value", "last_value", "mean_value", "max_value"]


def stat_name(name: Column) -> Column:
    """The name after its first '.' (the emitter prefix removed); the whole name when it has no dot."""
    return F.when(F.instr(name, ".") > 0, F.substr(name, F.instr(name, ".") + 1)).otherwise(name)


def _starts_with_any(col: Column, prefixes: list[str]) -> Column:
    if not prefixes:
        return F.lit(False)
    cond = col.startswith(prefixes[0])
    for p in prefixes[1:]:
        cond = cond | col.startswith(p)
    return cond


def prefix_filter(metrics: DataFrame, allow: list[str], block: list[str]) -> DataFrame:
    """Keep samples whose stat name starts with an allowed entry and with no blocked one.

    Entries are plain, case-sensitive prefixes (so 'ti' admits 'timer_app');
    an empty allow list admits everything, and a block always wins.
    """
    out = metrics.withColumn("stat_name", stat_name(F.col("name")))
    keep = _starts_with_any(F.col("stat_name"), allow) if allow else F.lit(True)
    keep = keep & ~_starts_with_any(F.col("stat_name"), block)
    return out.where(keep)


def rollup_columns(kind: Column) -> list[Column]:
    """Aggregates of one (name, kind, hour) group; columns that do not apply to the kind are NULL."""
    last = F.max_by("value", F.when(F.col("value").isNotNull(), F.struct("ts", "sample_id")))
    return [
        F.count("value").alias("n"),
        F.when(kind == "c", F.sum("value")).alias("sum_value"),
        F.when(kind == "g", last).alias("last_value"),
        F.when(kind == "ms", F.avg("value")).alias("mean_value"),
        F.when(kind == "ms", F.max("value")).alias("max_value"),
    ]


def hourly_rollup(metrics: DataFrame) -> DataFrame:
    """Per (name, kind, UTC hour): counters summed, gauges' last value, timers' count, mean, max.

    NULL values are ignored (a group of only NULL values has n = 0); repeated
    sample_ids count once.
    """
    valued = metrics.dropDuplicates(["sample_id"])
    grouped = valued.withColumn("bucket_start", F.date_trunc("hour", "ts")).groupBy("name", "kind", "bucket_start")
    return grouped.agg(*rollup_columns(F.col("kind"))).select(*ROLLUP_COLUMNS)
