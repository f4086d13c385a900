"""Why runs failed: the first task instance that failed, and the end of its log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dagledger.operators.attempts import current_attempts, normalise_host

RUN = ["dag_id", "run_id"]


def failed_run_causes(runs: DataFrame, attempts: DataFrame, logs: DataFrame) -> DataFrame:
    """One row per failed run with its first failed instance, its counts of failed and blocked ones, and a log line.

    ``runs`` are distinct runs, ``attempts`` all recorded versions. An instance has the
    state of its greatest try. First means the least end of that try (null last),
    ties to the least task and map index. The log line is the last one that is not
    blank in that try's newest log. Attempts of other runs are left out before
    versions are compared, and only logs of first failures are read beyond their path.
    """
    failed = runs.where(F.col("state") == "failed").select("run_key", *RUN)
    versions = attempts.join(failed.select(*RUN).distinct(), RUN, "left_semi")
    last_try = F.struct("try_number", "state", "end_date", "hostname")
    instances = current_attempts(versions).groupBy(*RUN, "task_id", "map_index").agg(F.max_by(last_try, "try_number").alias("t"))
    order = F.struct(F.col("t.end_date").isNull(), "t.end_date", "task_id", "map_index")
    is_failed = F.col("t.state") == "failed"
    causes = instances.groupBy(*RUN).agg(
        F.count_if(is_failed).alias("n_failed"),
        F.count_if(F.col("t.state") == "upstream_failed").alias("n_blocked"),
        F.min_by(F.struct("task_id", "map_index", "t.*"), F.when(is_failed, order)).alias("first"),
    )
    level = F.when(F.col("first.map_index") != -1, F.concat(F.lit("/map_index="), "first.map_index")).otherwise("")
    path = F.concat(
        F.lit("dag_id="), "dag_id", F.lit("/run_id="), "run_id", F.lit("/task_id="), "first.task_id", level,
        F.lit("/attempt="), "first.try_number", F.lit(".log"),
    )
    causes = causes.withColumn("path", F.when(F.col("n_failed") > 0, path))
    line = F.substring_index(F.rtrim("text", F.lit(" \t\n\r\x0b\x0c")), "\n", -1)
    ends = (
        logs.join(causes.select("path"), "path", "left_semi")
        .select("path", "log_id", F.nullif(F.btrim(line, F.lit(" \t\r\x0b\x0c")), F.lit("")).alias("last_log_line"))
        .groupBy("path")
        .agg(F.max_by("last_log_line", "log_id").alias("last_log_line"))
    )
    joined = failed.join(causes.join(ends, "path", "left"), RUN, "left")
    first = {c: F.when(F.col("n_failed") > 0, F.col(f"first.{c}")) for c in ("task_id", "map_index", "try_number", "hostname", "end_date")}
    return joined.select(
        "run_key", *RUN, *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_failed", "n_blocked")),
        first["task_id"].alias("task_id"), first["map_index"].alias("map_index"), first["try_number"].alias("try_number"),
        normalise_host(first["hostname"]).alias("hostname"), first["end_date"].alias("failed_at"), "last_log_line",
    )
