"""Alarms for jobs that stop beating, raised while they are silent.

A job is silent once the watermark has passed its last beat by more than the
threshold of its kind: from then on no beat can arrive that would fill the gap.
An event-time timer for each job waits for that moment, so an alarm needs no
further beat. When the job beats again, its alarm is closed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from dagledger.operators.attempts import latest_versions, seconds_between
from dagledger.operators.heartbeats import DEFAULT_THRESHOLDS
from dagledger.sources.tables import parted

EVENT = "job_id long, job_type string, silent_since timestamp, resumed_at timestamp"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROSECOND = timedelta(microseconds=1)


@dataclass
class Beats:
    """What must be remembered of one job: its beats from the last certain one on, and whether that one's alarm is raised.

    All times are microseconds.
    """

    beats: list[tuple[int, str]]
    raised: bool = False

    def settle(self, watermark: int, thresholds: dict[str, float], default: float = 300.0) -> Iterator[tuple[int, str, int | None]]:
        """Give each silence that is certain at this watermark: the beat before it, the kind of job, and the beat after it, if any.

        A silence is given when it is raised, without an end, and again when it ends.
        """
        self.beats = sorted(set(self.beats))
        while self.beats:
            (at, kind), after = self.beats[0], self.beats[1][0] if len(self.beats) > 1 else None
            ends = after is not None and after <= watermark
            if after is None or after > self.limit(0, thresholds, default):
                if watermark <= self.limit(0, thresholds, default):
                    return
                if ends or not self.raised:
                    yield at, kind, after if ends else None
                self.raised = not ends
            if at > watermark or after is None or (self.raised and not ends):
                return
            self.beats.pop(0)

    def limit(self, k: int, thresholds: dict[str, float], default: float = 300.0) -> int:
        """The latest time for the next beat after beat ``k``."""
        at, kind = self.beats[k]
        return at + int(thresholds.get(kind, default) * 1_000_000)

    def due(self, thresholds: dict[str, float], default: float = 300.0) -> int | None:
        """The watermark at which there may be news, or None if only another beat can bring it."""
        if self.raised:
            return self.beats[1][0] if len(self.beats) > 1 else None
        for k in range(len(self.beats)):
            if k + 1 == len(self.beats) or self.beats[k + 1][0] > self.limit(k, thresholds, default):
                return self.limit(k, thresholds, default) + 1
        return None


class SilenceWatch(StatefulProcessor):
    """Watches the beats of every job and gives out alarms as they are raised and closed."""

    def __init__(self, thresholds: dict[str, float]):
        self._thresholds = thresholds

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._state = handle.getValueState("beats", "times array<long>, kinds array<string>, raised boolean, timer long")

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        new = [((row.ts.astimezone(UTC) - _EPOCH) // _MICROSECOND, row.job_type) for row in rows]
        yield from self._advance(key, new, timerValues)

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[Row]:
        yield from self._advance(key, [], timerValues)

    def _advance(self, key: Any, new: list[tuple[int, str]], timers: Any) -> Iterator[Row]:
        times, kinds, raised, timer = self._state.get() if self._state.exists() else ([], [], False, None)
        job = Beats([*zip(times, kinds), *new], raised)
        for since, kind, until in job.settle(timers.getCurrentWatermarkInMs() * 1000, self._thresholds):
            since, until = (None if t is None else _EPOCH + t * _MICROSECOND for t in (since, until))
            yield Row(job_id=key[0], job_type=kind, silent_since=since, resumed_at=until)
        due = job.due(self._thresholds)
        due = None if due is None else -(-due // 1000)
        if due != timer:
            if timer is not None:
                self._handle.deleteTimer(timer)
            if due is not None:
                self._handle.registerTimer(due)
        self._state.update(([t for t, _ in job.beats], [k for _, k in job.beats], job.raised, due))


def silence_alarms(
    beats: DataFrame, sink: str, checkpoint: str, delay: str = "10 minutes", thresholds: dict[str, float] | None = None, available_now: bool = True
) -> StreamingQuery:
    """Append an event to ``sink`` when a job falls silent, and another when it beats again.

    Reads ``job_id``, ``job_type`` and ``ts``. A repeated beat changes nothing. Beats more than ``delay``
    behind the newest one may be ignored. State lies in RocksDB, which timers need: the
    session must name its provider in ``spark.sql.streaming.stateStore.providerClass``.
    """
    seen = beats.select("job_id", "job_type", "ts").where("job_id is not null").withWatermark("ts", delay)
    events = seen.groupBy("job_id").transformWithState(SilenceWatch(thresholds or DEFAULT_THRESHOLDS), EVENT, "Append", "EventTime")
    writer = events.writeStream.outputMode("append").format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def alarm_table(events: DataFrame, attempts: DataFrame, finished_within: float = 300.0) -> DataFrame:
    """One row for each silence, with the task attempt that the job ran.

    An open silence is left out if the attempt ended at most ``finished_within`` seconds after the last
    beat: the job had finished.
    """
    silences = events.groupBy("job_id", "job_type", "silent_since").agg(F.min("resumed_at").alias("resumed_at"))
    runs = latest_versions(parted(attempts.where("job_id is not null"), "job_id"), ["job_id"], ["recorded_at", "ti_event_id"])
    named = silences.join(runs.select("job_id", "dag_id", "run_id", "task_id", "map_index", "try_number", "end_date"), "job_id", "left")
    finished = F.col("resumed_at").isNull() & (seconds_between(F.col("silent_since"), F.col("end_date")) <= finished_within)
    return named.where(~F.coalesce(finished, F.lit(False))).drop("end_date")
