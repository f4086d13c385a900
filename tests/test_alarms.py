"""Alarms for silent jobs: every order of arrival, and a stream that alarms before the job beats again. All beats are made up."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from dagledger.streaming import alarms
from dagledger.streaming.alarms import Beats

SECOND = 1_000_000
LIMITS = {"task_runner": 300.0, "scheduler": 30.0}


def expected(beats, watermark):
    beats = sorted(set(beats))
    found = {}
    for (at, kind), (after, _) in zip(beats, [*beats[1:], (None, None)]):
        if (watermark if after is None else after) - at > LIMITS[kind] * SECOND:
            found[at] = after
    return found


def test_any_order_within_the_delay_gives_the_same_silences():
    rng = random.Random(10)
    for _ in range(300):
        kind, delay = rng.choice([*LIMITS]), 600 * SECOND
        times = sorted(rng.sample(range(0, 4000), rng.randint(1, 25)))
        beats = [(t * 10 * SECOND, kind) for t in times] + [(times[0] * 10 * SECOND, kind)]
        arrivals = sorted(beats, key=lambda b: b[0] + rng.randrange(delay))
        job, watermark, events = Beats([]), 0, []
        while arrivals:
            batch, arrivals = arrivals[:3], arrivals[3:]
            job.beats += batch
            events += job.settle(watermark, LIMITS)
            due = job.due(LIMITS)
            watermark = max(watermark, max(t for t, _ in batch) - delay)
            if due is not None and due <= watermark:
                events += job.settle(watermark, LIMITS)
        final = max(t for t, _ in beats) + 1000 * SECOND
        events += job.settle(final, LIMITS)
        found = {}
        for since, _, until in events:
            found[since] = until if found.get(since) is None else found[since]
        assert found == expected(beats, final)
        assert len(job.beats) == 1


def test_alarm_is_raised_while_silent_and_closed_later(spark, tmp_path):
    start = datetime(2025, 11, 1)
    schema = "beat_id long, job_id long, job_type string, ts timestamp"

    def arrive(name, rows):
        frame = spark.createDataFrame([(k, job, "task_runner", start + timedelta(seconds=s)) for k, (job, s) in enumerate(rows)], schema)
        frame.coalesce(1).write.parquet(f"{tmp_path}/in/{name}")

    def events():
        stream = spark.readStream.schema(schema).parquet(f"{tmp_path}/in/*")
        alarms.silence_alarms(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
        rows = spark.read.schema(alarms.EVENT).parquet(f"{tmp_path}/out").collect()
        return {(r.job_id, (r.silent_since - start).seconds, r.resumed_at and (r.resumed_at - start).seconds) for r in rows}

    provider = spark.conf.get(alarms.STATE_STORE)
    spark.conf.set(alarms.STATE_STORE, alarms.ROCKSDB)
    try:
        arrive("a", [(1, 0), (2, 0), (2, 290), (2, 1500)])
        assert events() == {(1, 0, None), (2, 290, None)}
        arrive("b", [(1, 2000), (2, 1700), (3, 2600)])
        assert events() == {(1, 0, None), (2, 290, None), (1, 0, 2000), (2, 290, 1500)}
    finally:
        spark.conf.set(alarms.STATE_STORE, provider)


def test_alarms_name_the_attempt_and_leave_out_finished_jobs(spark):
    start = datetime(2025, 11, 1)
    events = [(1, "task_runner", start, None), (1, "task_runner", start, start + timedelta(hours=1)), (2, "task_runner", start, None), (3, "scheduler", start, None)]
    attempts = [
        (1, 10, start, "old", None), (1, 11, start, "dag", start), (2, 12, start, "done", start + timedelta(seconds=300)), (None, 13, start, "never", None),
    ]
    rows = [(job, event, at, dag, "run", "task", -1, 1, end) for job, event, at, dag, end in attempts]
    schema = "job_id long, ti_event_id long, recorded_at timestamp, dag_id string, run_id string, task_id string, map_index int, try_number int, end_date timestamp"
    got = alarms.alarm_table(spark.createDataFrame(events, alarms.EVENT), spark.createDataFrame(rows, schema)).collect()
    assert {(r.job_id, r.dag_id, r.resumed_at) for r in got} == {(1, "dag", start + timedelta(hours=1)), (3, None, None)}
