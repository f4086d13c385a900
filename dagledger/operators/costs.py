"""Who pays for the workers: the hours in which hosts are in use, shared among those that used them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dagledger.operators.attempts import normalise_host


def host_hours_by_owner(dags: DataFrame, current: DataFrame) -> DataFrame:
    """Per UTC day and owner of pipelines, the seconds their attempts ran and the host hours they are charged.

    Every clock hour in which a host runs an attempt costs one host hour, however
    short the use. The attempts share it by the time each of them uses the host within the hour, so
    a day's charges add up to the host hours used. Attempts without a host, or that
    don't end after their start, cost nothing. ``owner`` is null for pipelines that are unknown or have none.
    """
    used = current.select("dag_id", normalise_host(F.col("hostname")).alias("host"), "start_date", "end_date").where(
        "host <> '' and end_date > start_date"
    )
    hour = F.expr("interval 1 hour")
    last = F.date_trunc("hour", F.col("end_date") - F.expr("interval 1 microsecond"))
    hours = used.withColumn("hour", F.explode(F.sequence(F.date_trunc("hour", "start_date"), last, hour)))
    within = F.unix_micros(F.least("end_date", F.col("hour") + hour)) - F.unix_micros(F.greatest("start_date", "hour"))
    per_pipeline = hours.groupBy("host", "hour", "dag_id").agg(F.sum(within).alias("us"))
    everyone = F.sum("us").over(Window.partitionBy("host", "hour"))
    shares = per_pipeline.withColumn("share", F.col("us") / everyone)
    return (
        shares.join(dags.select("dag_id", "owner"), "dag_id", "left").groupBy(F.to_date("hour").alias("day"), "owner")
        .agg((F.sum("us") / F.lit(1_000_000.0)).alias("used_s"), F.sum("share").alias("host_hours"))
    )
