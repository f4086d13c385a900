"""Percentiles from merged daily sketches against all run times, within the stated error in rank."""

from __future__ import annotations

import datetime
import math
import random

from dagledger.operators.trends import daily_run_times, duration_trend


def test_percentiles_of_day_ranges_from_summaries(spark):
    rng = random.Random(11)
    start = datetime.datetime(2025, 9, 1)
    rows = []
    for day in [*range(0, 20), 30, 31, 80]:
        for _ in range(2000 if day == 5 else rng.randint(1, 60)):
            rows.append(("dag", "success", start + datetime.timedelta(days=day, seconds=rng.randrange(86400)), rng.expovariate(0.01)))
    rows += [("dag", "failed", start, 1e9), ("dag", "success", None, 1e9), ("dag", "success", start, None), ("other", "success", start, 5.0)]
    summaries = daily_run_times(spark.createDataFrame(rows, "dag_id string, state string, end_date timestamp, duration double"))
    got = {(r.dag_id, r.day): r for r in duration_trend(summaries).collect()}
    usable = [r for r in rows if r[1] == "success" and r[2] and r[3]]
    assert got.keys() == {(r[0], r[2].date()) for r in usable}
    for (dag, day), row in got.items():
        for name, first, last in (("recent", 6, 0), ("before", 34, 7)):
            values = sorted(r[3] for r in usable if r[0] == dag and last <= (day - r[2].date()).days <= first)
            n = len(values)
            assert row[f"n_{name}"] == n
            for share, value in ((0.5, row[f"p50_{name}"]), (0.95, row[f"p95_{name}"])):
                if not n:
                    assert value is None
                    continue
                low, high = max(1, math.ceil(share * n - 0.01 * n)), min(n, math.ceil(share * n + 0.01 * n))
                assert values[low - 1] <= value <= values[high - 1]
