"""Structured Streaming forms of the periodic jobs.

Every job takes a streaming DataFrame (any source: files, Kafka, ...), a sink
folder and a checkpoint folder, and returns the started query. Checkpoints
make each input row count once across stops and restarts. Event-time jobs
use watermarks so their state stays bounded: duplicates are dropped only
within the watermark and windows are emitted once, when the watermark closes
them (append mode). Keyed sinks take each micro-batch as further
versions of their rows or de-duplicated against what was already written, so a retried
micro-batch writes the same result again instead of a second copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dagledger.functions.payloads import AMOUNT_TYPE, map_total
from dagledger.operators import logs as LOGS
from dagledger.operators import metrics as M
from dagledger.operators.orders import parse_docs
from dagledger.operators.state import StateTable
from dagledger.sources.sinks import overwrite_partitions, path_exists


def _trigger(writer, available_now: bool):
    """Process what is available and stop, or keep running with a one-minute trigger."""
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def _append(df: DataFrame, sink: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now).start()


def file_ingest(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every newly arrived row to a Parquet sink exactly once (the checkpoint records loaded files)."""
    return _append(stream, sink, checkpoint, available_now)


def _closed_days(docs: DataFrame, lateness: str) -> DataFrame:
    """Daily totals of valid order documents as one-day event-time windows (event time: run_date 00:00 UTC).

    Documents are shared out by ``doc_id`` before they are parsed, as the search for duplicates
    needs them anyway: a micro-batch of few files would be parsed by few tasks otherwise.
    """
    parsed = parse_docs(docs.select("doc_id", "run_date", "payload").repartition("doc_id")).select(
        "doc_id",
        F.to_timestamp(F.col("run_date")).alias("event_time"),
        "reason",
        map_total(F.col("amounts")).alias("doc_total"),
    )
    unique = parsed.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["doc_id"])
    valid = unique.where(F.col("reason").isNull())
    daily = valid.groupBy(F.window("event_time", "1 day")).agg(
        F.count("*").alias("n_docs"), F.sum("doc_total").cast(AMOUNT_TYPE).alias("total_order_value")
    )
    return daily.select(F.to_date(F.col("window.start")).alias("run_date"), "n_docs", "total_order_value")


def order_daily_totals(
    docs: DataFrame, sink: str, checkpoint: str, lateness: str = "2 days", available_now: bool = True
) -> StreamingQuery:
    """Append the totals of each day once, when the watermark closes it.

    Documents more than ``lateness`` behind the newest run_date seen may be
    dropped; a backfill of those days repairs them.
    """
    return _append(_closed_days(docs, lateness), sink, checkpoint, available_now)


def order_daily_table(
    docs: DataFrame, table: str, checkpoint: str, lateness: str = "2 days", available_now: bool = True
) -> StreamingQuery:
    """Write the totals of each closed day into a table partitioned by run_date, which a backfill may correct later.

    ``streamed_docs`` records how many documents the stream counted. A retried
    micro-batch replaces its own days.
    """

    def write(days: DataFrame, _: int) -> None:
        overwrite_partitions(days.withColumn("streamed_docs", F.col("n_docs")), table, ["run_date"])

    writer = _closed_days(docs, lateness).writeStream.outputMode("append").foreachBatch(write)
    return _trigger(writer.option("checkpointLocation", checkpoint), available_now).start()


def activity_sessions(
    beats: DataFrame, sink: str, checkpoint: str, gap: str = "300 seconds", delay: str = "10 minutes",
    available_now: bool = True,
) -> StreamingQuery:
    """Each job's period of activity, emitted once its beats have stopped for ``gap``.

    session_end is the last beat plus ``gap``.
    """
    unique = beats.withWatermark("ts", delay).dropDuplicatesWithinWatermark(["beat_id"])
    sessions = unique.groupBy("job_id", F.session_window("ts", gap)).agg(F.count("*").alias("n_beats"))
    out = sessions.select(
        "job_id",
        F.col("session_window.start").alias("session_start"),
        F.col("session_window.end").alias("session_end"),
        "n_beats",
    )
    return _append(out, sink, checkpoint, available_now)


def metric_hourly_rollup(
    metrics: DataFrame, sink: str, checkpoint: str, delay: str = "10 minutes", available_now: bool = True
) -> StreamingQuery:
    """Hourly metric rollup, each hour written once the watermark has passed its end."""
    unique = metrics.withWatermark("ts", delay).dropDuplicatesWithinWatermark(["sample_id"])
    hourly = unique.groupBy("name", "kind", F.window("ts", "1 hour")).agg(*M.rollup_columns(F.col("kind")))
    out = hourly.withColumn("bucket_start", F.col("window.start")).select(*M.ROLLUP_COLUMNS)
    return _append(out, sink, checkpoint, available_now)


def error_alerts(logs: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """One alert per arriving log file holding an ERROR record; a log_id alerts once.

    Seen log_ids live in the sink, not in streaming state: each micro-batch
    writes its new alerts to its own folder ``batch=<id>`` after removing those
    already alerted by earlier batches, so a retried batch rewrites the same
    alerts.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        alerts = LOGS.first_errors(batch.select("log_id", "path", "text")).dropDuplicates(["log_id"])
        if path_exists(spark, sink):
            earlier = spark.read.parquet(sink).where(F.col("batch") < batch_id).select("log_id")
            alerts = alerts.join(earlier, "log_id", "left_anti")
        alerts.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch={batch_id}")

    writer = logs.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def keyed_upsert(rows: DataFrame, table: StateTable, checkpoint: str, most_batches: int = 8, available_now: bool = True) -> StreamingQuery:
    """Apply each micro-batch to a keyed current-state table, and merge buckets that have gathered many.

    A row replaces the stored row of its key only when it is a greater version; late rows
    never overwrite newer ones. A repeated micro-batch changes nothing, and a new
    checkpoint on an existing table goes on from what is stored.
    """
    def write_batch(batch: DataFrame, _: int) -> None:
        table.apply(batch)
        table.compact(batch.sparkSession, most_batches)

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()
