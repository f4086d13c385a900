"""Run-time trends from stored daily summaries.

A KLL sketch sums up the run times of one pipeline and day. Sketches merge, so any
range of days gives percentiles without reading attempts again; their error in rank
stays well below one percent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Size of a sketch: an error of about 0.3 percent of the rank, at most some 20 kB.
SKETCH_K = 1024


def daily_run_times(current: DataFrame) -> DataFrame:
    """Sum up each pipeline's successful attempts by the UTC day on which they ended: count and sketch."""
    done = current.where("state = 'success' and duration is not null and end_date is not null")
    return done.groupBy("dag_id", F.to_date("end_date").alias("day")).agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double("duration", SKETCH_K).alias("run_times")
    )


def duration_trend(summaries: DataFrame, recent_days: int = 7, before_days: int = 28) -> DataFrame:
    """For each pipeline and day: percentiles of the last ``recent_days``, that day included, and of the ``before_days`` before them."""
    number = F.datediff("day", F.lit("1970-01-01"))
    days = Window.partitionBy("dag_id").orderBy(number)
    ranges = {"recent": days.rangeBetween(1 - recent_days, 0), "before": days.rangeBetween(1 - recent_days - before_days, -recent_days)}
    merged = summaries.select(
        "dag_id", "day",
        *(F.coalesce(F.sum("n").over(r), F.lit(0)).alias(f"n_{name}") for name, r in ranges.items()),
        *(F.kll_merge_agg_double("run_times", SKETCH_K).over(r).alias(name) for name, r in ranges.items()),
    )

    def percentile(name: str, share: float) -> Column:
        return F.when(F.col(f"n_{name}") > 0, F.kll_sketch_get_quantile_double(name, F.lit(share)))

    columns = [c for name in ranges for c in (F.col(f"n_{name}"), percentile(name, 0.5).alias(f"p50_{name}"), percentile(name, 0.95).alias(f"p95_{name}"))]
    return merged.select("dag_id", "day", *columns)
