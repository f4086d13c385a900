"""Exact quantiles with linear interpolation that never hold a whole group in one buffer.

The q-quantile of n sorted values v[0..n-1] is v[lo] + f * (v[hi] - v[lo]) with
pos = q * (n - 1), lo = floor(pos), hi = ceil(pos), f = pos - lo.

Pass 1 computes, per group, n and approximate quantiles slightly below and
above q with ``percentile_approx``, whose rank error is at most n / accuracy;
they bracket v[lo] and v[hi]. Groups of at most ``accuracy`` values are
bracketed by their minimum and maximum instead. Pass 2 counts the values below the bracket and
gathers the distinct values inside it with their counts (about 6 n / accuracy
of them), from which the exact ranks are read. Both passes are aggregations
with partial aggregation, so a hot group is combined across all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dagledger.session import fresh_dir


def _value_at_rank(entries, rank):
    """The value at 0-based ``rank`` in an ascending array of struct<v, c> (c = count)."""
    start = F.struct(F.lit(0).cast("bigint").alias("cum"), F.lit(None).cast("double").alias("val"))

    def step(acc, x):
        hit = (acc["cum"] <= rank) & (acc["cum"] + x["c"] > rank)
        return F.struct((acc["cum"] + x["c"]).alias("cum"), F.when(hit, x["v"]).otherwise(acc["val"]).alias("val"))

    return F.aggregate(entries, start, step)["val"]


def exact_quantiles(
    df: DataFrame,
    groups: list[str],
    value: str,
    quantiles: dict[str, float],
    extra: dict[str, Column] | None = None,
    accuracy: int = 10_000,
) -> DataFrame:
    """Per group: n, the ``extra`` aggregates (name -> aggregate), and one exact, interpolated column per quantile.

    ``quantiles`` maps output names to q. With no ``groups`` the result is one
    row over all values; the bracket table then has one row per quantile and
    is broadcast.
    """
    keys = groups or ["_k"]
    margin = 3.0 / accuracy
    vals = df.select(*groups, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    if not groups:
        vals = vals.withColumn("_k", F.lit(0))
    # Both passes read the values: store the narrow projection once rather
    # than computing its input twice.
    staged = fresh_dir(df.sparkSession, "quantile-values")
    vals.write.parquet(staged)
    vals = df.sparkSession.read.parquet(staged)
    probes = []
    for q in quantiles.values():
        probes += [max(0.0, q - margin), min(1.0, q + margin)]
    sketch = vals.groupBy(*keys).agg(
        F.count("*").alias("_n"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
        F.percentile_approx("_v", probes, accuracy).alias("_p"),
        *[agg.alias(name) for name, agg in (extra or {}).items()],
    )
    # A group of at most ``accuracy`` values is bracketed by its minimum and
    # maximum (all its distinct values, a bounded number, are gathered); a
    # larger one by the sketch, whose slack is then at least three ranks.
    small = F.col("_n") <= accuracy
    brackets = sketch.select(
        *keys,
        "_n",
        F.explode(F.array(*[
            F.struct(
                F.lit(name).alias("name"),
                F.lit(q).alias("q"),
                F.when(small, F.col("_min")).otherwise(F.col("_p")[2 * i]).alias("lo_v"),
                F.when(small, F.col("_max")).otherwise(F.col("_p")[2 * i + 1]).alias("hi_v"),
            )
            for i, (name, q) in enumerate(quantiles.items())
        ])).alias("_b"),
    ).select(*keys, "_n", "_b.*")
    joined = vals.join(F.broadcast(brackets) if not groups else brackets, keys)
    below = joined.groupBy(*keys, "name").agg(F.count_if(F.col("_v") < F.col("lo_v")).alias("_below"))
    inside = (
        joined.where((F.col("_v") >= F.col("lo_v")) & (F.col("_v") <= F.col("hi_v")))
        .groupBy(*keys, "name", "_v")
        .agg(F.count("*").alias("c"))
        .groupBy(*keys, "name")
        .agg(F.array_sort(F.collect_list(F.struct(F.col("_v").alias("v"), F.col("c")))).alias("_in"))
    )
    pos = F.col("q") * (F.col("_n") - 1)
    lo_rank = F.floor(pos).cast("bigint") - F.col("_below")
    hi_rank = F.ceil(pos).cast("bigint") - F.col("_below")
    lo_val = _value_at_rank(F.col("_in"), lo_rank)
    hi_val = _value_at_rank(F.col("_in"), hi_rank)
    frac = pos - F.floor(pos)
    exact = (
        brackets.join(below, [*keys, "name"])
        .join(inside, [*keys, "name"], "left")
        .select(*keys, "name", (lo_val + frac * (hi_val - lo_val)).alias("_q"))
    )
    wide = exact.groupBy(*keys).pivot("name", list(quantiles)).agg(F.first("_q"))
    out = sketch.drop("_p", "_min", "_max").join(wide, keys)
    return out.select(
        *groups,
        F.col("_n").alias("n"),
        *[F.col(name) for name in (extra or {})],
        *[F.col(name) for name in quantiles],
    )
