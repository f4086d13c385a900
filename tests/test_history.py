"""Run-history operators on made-up rows with ties and exact-threshold cases."""

from __future__ import annotations

import datetime
import random

import pytest

from dagledger.operators import attempts as A

T = datetime.datetime(2025, 11, 30)


def sec(s):
    return T + datetime.timedelta(seconds=s)


def brute_profile(spans, limit):
    """Peak, first peak time and seconds above the limit, by sweeping every instant."""
    points = sorted({t for s, e in spans for t in (s, e)})
    peak, first, above = 0, None, 0.0
    for i, t in enumerate(points):
        level = sum(1 for s, e in spans if s <= t < e)
        if level > peak:
            peak, first = level, t
        if level > limit and i + 1 < len(points):
            above += (points[i + 1] - t).total_seconds()
    return peak, first, above


def test_concurrency_matches_sweep(spark):
    rng = random.Random(7)
    rows = []
    for i in range(300):
        start = rng.randrange(0, 3 * 86400)
        length = rng.choice([0, 1, 60, 3600, 5000, 20000])
        pool = rng.choice(["p1", "p2"])
        rows.append(("d", f"r{i}", "t", -1, 1, pool, sec(start), sec(start + length)))
    rows.append(("d", "touch", "t", -1, 1, "p1", sec(100), sec(200)))
    rows.append(("d", "touch2", "t", -1, 1, "p1", sec(200), sec(300)))
    rows.append(("d", "skew", "t", -1, 1, "p1", sec(500), sec(400)))  # ends before it starts
    df = spark.createDataFrame(rows, "dag_id string, run_id string, task_id string, map_index int, try_number int, pool string, start_date timestamp, end_date timestamp")
    got = {r.pool: (r.peak, r.first_peak_at, r.seconds_above) for r in A.concurrency_profile(df, pool_limit=3, overall_limit=4).collect()}
    valid = [(r[5], r[6], r[7]) for r in rows if r[7] > r[6]]
    for pool, limit in (("p1", 3), ("p2", 3), (None, 4)):
        spans = [(s, e) for p, s, e in valid if pool is None or p == pool]
        peak, first, above = brute_profile(spans, limit)
        assert got[pool][0] == peak and got[pool][1] == first
        assert got[pool][2] == pytest.approx(above)


def test_failure_streaks_break_on_other_outcomes(spark):
    states = ["failed", "failed", "success", "failed", "failed", "failed", None, "failed", "failed", "failed", "failed"]
    rows = [("d", f"r{i:02d}", "t", -1, 1, s, sec(i * 60), sec(i * 60 + 1)) for i, s in enumerate(states)]
    rows.append(("d", "r03", "t", -1, 2, "failed", sec(3 * 60 + 5), sec(3 * 60 + 6)))  # a retry of the same run
    df = spark.createDataFrame(rows, "dag_id string, run_id string, task_id string, map_index int, try_number int, state string, start_date timestamp, end_date timestamp")
    got = sorted((r.first_run_id, r.last_run_id, r.length) for r in A.failure_streaks(df).collect())
    assert got == [("r03", "r05", 3), ("r07", "r10", 4)]


def test_exact_quantiles_match_interpolated_ranks(spark):
    import numpy as np

    from dagledger.operators.quantiles import exact_quantiles

    rng = random.Random(3)
    rows = [("g1" if i % 3 else "g2", float(rng.choice([1, 2, 2, 3, 300, 300, 600]) + rng.random() * (i % 2))) for i in range(5000)]
    rows += [("g3", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = {"p0": 0.0, "p50": 0.5, "p95": 0.95, "p100": 1.0}
    for groups in (["g"], []):
        got = exact_quantiles(df, groups, "v", qs, accuracy=100).collect()
        for r in got:
            values = np.array([v for g, v in rows if not groups or g == r.g])
            assert r.n == len(values)
            for name, q in qs.items():
                assert getattr(r, name) == pytest.approx(float(np.quantile(values, q)))


def test_approx_percentiles_within_rank_error(spark, data_dir):
    import math

    import numpy as np
    import pandas as pd

    from dagledger.plans import history as Hp

    root = f"{data_dir}/sf0.01"
    table = pd.read_parquet(f"{root}/task_attempts.parquet").sort_values(["recorded_at", "ti_event_id"])
    current = table.drop_duplicates(["dag_id", "run_id", "task_id", "map_index", "try_number"], keep="last")
    ok = current[(current.state == "success") & current.duration.notna()]
    got = {r.dag_id: r for r in Hp.approx_duration_percentiles(spark, root).collect()}
    assert set(got) == set(ok.dag_id)
    for dag, group in ok.groupby("dag_id"):
        values = np.sort(group.duration.values)
        n = len(values)
        assert got[dag].n == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = values[max(1, math.ceil(q * n - 0.01 * n)) - 1]
            hi = values[min(n, math.ceil(q * n + 0.01 * n)) - 1]
            assert lo <= getattr(got[dag], name) <= hi


def test_slot_saturation_matches_sweep(spark):
    rng = random.Random(11)
    rows = []
    for i in range(200):
        start = rng.randrange(0, 2 * 86400)
        rows.append(("d", f"r{i}", "t", -1, 1, rng.choice(["p1", "p2"]), sec(start), sec(start + rng.choice([60, 3000, 7200, 9000]))))
    df = spark.createDataFrame(rows, "dag_id string, run_id string, task_id string, map_index int, try_number int, pool string, start_date timestamp, end_date timestamp")
    got = {(r.pool, r.hour_start): r.seconds_above for r in A.slot_saturation(df, pool_limit=3, overall_limit=5).collect()}
    for pool, limit in (("p1", 3), (None, 5)):
        spans = [(s, e) for _, _, _, _, _, p, s, e in rows if pool is None or p == pool]
        points = sorted({t for s, e in spans for t in (s, e)})
        expected: dict = {}
        for t, nxt in zip(points, points[1:]):
            if sum(1 for s, e in spans if s <= t < e) > limit:
                cur = t
                while cur < nxt:
                    hour = cur.replace(minute=0, second=0, microsecond=0)
                    end = min(nxt, hour + datetime.timedelta(hours=1))
                    expected[hour] = expected.get(hour, 0.0) + (end - cur).total_seconds()
                    cur = end
        mine = {h: v for (p, h), v in got.items() if p == pool}
        assert set(mine) == set(expected)
        for h, v in expected.items():
            assert mine[h] == pytest.approx(v)
