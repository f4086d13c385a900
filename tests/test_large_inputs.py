"""How jobs share out large inputs: what would otherwise meet in the driver or in the memory of one task."""

from __future__ import annotations

from datetime import datetime, timedelta

from dagledger.operators.attempts import current_attempts, latest_versions, running_levels
from dagledger.sources import tables
from dagledger.sources.files import list_files
from dagledger.sources.logs import log_scan
from dagledger.streaming import alarms, jobs


def test_latest_versions_sort_only_after_the_shuffle(spark):
    rows = spark.createDataFrame([(1, None, 9), (1, 5, 1), (1, 5, 2), (2, None, 1), (2, None, None), (None, 1, 1)], "k int, a int, b int")
    latest = latest_versions(rows, ["k"], ["a", "b"])
    assert sorted(latest.collect(), key=str) == sorted([(1, 5, 2), (2, None, 1), (None, 1, 1)], key=str)
    assert "WindowGroupLimit" not in latest._jdf.queryExecution().toString()


def test_log_texts_are_listed_by_executors(spark, tmp_path):
    file = tmp_path / "dag_id=a/run_id=b/task_id=c/attempt=1.log"
    file.parent.mkdir(parents=True)
    file.write_bytes(b"\xff text")
    scan = log_scan(spark, str(tmp_path), with_text=True)
    assert scan.inputFiles() == []
    assert [(r.text, r.n_bytes) for r in scan.collect()] == [("� text", 6)]


def test_many_folders_share_tasks(spark, tmp_path):
    names = ["top", *(f"{k}/{deep}" for k in range(60) for deep in ("one", "a/two", "a/b/.three"))]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(name)
    listed = list_files(spark, str(tmp_path))
    assert {(r.path, r.size) for r in listed.collect()} == {(n, len(n)) for n in names} and listed.count() == len(names)
    assert listed.rdd.getNumPartitions() < 60


def test_documents_of_one_file_are_parsed_by_many_tasks(spark, tmp_path):
    docs = spark.readStream.schema("doc_id long, run_date date, payload string").parquet(str(tmp_path))
    assert "RepartitionByExpression" in jobs._closed_days(docs, "2 days")._jdf.queryExecution().logical().toString()


ATTEMPTS = "dag_id string, run_id string, task_id string, map_index int, try_number int, recorded_at timestamp, ti_event_id long"


def test_parts_of_current_attempts_grow_in_number_with_the_table(spark, tmp_path, monkeypatch):
    at = datetime(2025, 1, 1)
    rows = [("a", f"r{k % 50}", "t", -1, 1, at, k) for k in range(100)]
    spark.createDataFrame(rows, ATTEMPTS).write.parquet(str(tmp_path / "attempts"))
    stored = spark.read.parquet(str(tmp_path / "attempts"))
    monkeypatch.setattr(tables, "PART_BYTES", 100)
    assert current_attempts(stored).rdd.getNumPartitions() > 8
    assert sorted(r.ti_event_id for r in current_attempts(stored).collect()) == list(range(50, 100))


def test_tables_of_unknown_size_are_not_parted(spark):
    unknown = spark.createDataFrame(spark.sparkContext.parallelize([(1,)]), "k int")
    assert tables.parted(unknown, "k") is unknown


def test_running_levels_count_the_events_of_an_instant_together_in_many_parts(spark, monkeypatch):
    monkeypatch.setattr(tables, "PART_BYTES", 100)
    t = [datetime(2025, 1, 1) + timedelta(seconds=30 * k) for k in range(5)]
    spans = spark.createDataFrame([("a", t[0], t[2]), ("a", t[0], t[1]), ("a", t[1], t[4]), ("a", t[2], t[4])], "k string, start_date timestamp, end_date timestamp")
    levels = running_levels(spans, ["k"])
    assert sorted(tuple(r)[1:] for r in levels.collect())[:-1] == [(t[0], t[1], 2), (t[1], t[2], 2), (t[2], t[4], 2)]
    assert [(r.t, r.level) for r in levels.where("next_t is null").collect()] == [(t[4], 0)]
    assert "RepartitionByExpression" in levels._jdf.queryExecution().logical().toString()


def test_attempts_of_silent_jobs_are_sorted_in_small_parts(spark, tmp_path, monkeypatch):
    at = datetime(2025, 1, 1)
    rows = [("a", f"r{k}", "t", -1, 1, at, k, k % 50, None) for k in range(100)]
    spark.createDataFrame(rows, f"{ATTEMPTS}, job_id long, end_date timestamp").write.parquet(str(tmp_path / "attempts"))
    monkeypatch.setattr(tables, "PART_BYTES", 100)
    silences = spark.createDataFrame([(7, "worker", at, None)], alarms.EVENT)
    named = alarms.alarm_table(silences, spark.read.parquet(str(tmp_path / "attempts")))
    assert [r.run_id for r in named.collect()] == ["r57"]
    assert "RepartitionByExpression" in named._jdf.queryExecution().logical().toString()
