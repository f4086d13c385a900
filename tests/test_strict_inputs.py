"""Inputs that nearly look like something else: log lines, secrets, deep JSON, damaged archives, empty files.

All texts, passwords and archives are made up or damaged on purpose.
"""

from __future__ import annotations

import io
import json
import random
import time
import zipfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from dagledger.functions import logrecords as LR
from dagledger.operators.archives import archive_members
from dagledger.operators.failures import failed_run_causes
from dagledger.sources.logs import log_scan

TIME = "2025-09-03T00:01:02.345+0000"


def test_only_real_headers_and_json_start_a_record(spark):
    record = {"asctime": TIME, "filename": "f.py", "lineno": 7, "levelname": "INFO", "message": "from json"}
    lines = [
        "before the first record",
        f"[{TIME}] {{a.py:1}} INFO - first",
        "[not a time] {a.py:2} INFO - still first",
        '{"asctime": 1, "filename": 2, "lineno": 3, "levelname": 4, "message": broken}',
        json.dumps(record) + " trailing words",
        json.dumps({k: v for k, v in record.items() if k != "lineno"} | {"other": {"lineno": 1}}),
        json.dumps(record),
        "",
        f"[{TIME}] {{{{b.py:3}}}} ERROR - last",
    ]
    got = spark.createDataFrame([("\n".join(lines) + "\n",), ("",), ("nothing here",)], "text string").select(F.explode(LR.records(F.col("text"))).alias("r"))
    rows = [(r.r.record_no, r.r.file, r.r.line, r.r.level, r.r.message) for r in got.collect()]
    assert rows == [
        (1, "a.py", 1, "INFO", "\n".join(["first", *lines[2:6]])),
        (2, "f.py", 7, "INFO", "from json\n"),
        (3, "b.py", 3, "ERROR", "last"),
    ]


def test_uri_passwords_need_a_scheme(spark):
    texts = {"see //a:b@c here": "see //a:b@c here", "db://me:pa:ss@w@host/x": "db://me:***@host/x", "git+ssh://u:p@h": "git+ssh://u:***@h"}
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.text: r.m.masked_text for r in frame.select("text", LR.mask_secrets(F.col("text")).alias("m")).collect()}
    assert got == texts


def test_a_damaged_lzma_member_is_reported(spark):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_LZMA) as archive:
        archive.writestr("bad.txt", random.Random(12).randbytes(2000))
        archive.writestr("good.txt", "fine")
    data = bytearray(buffer.getvalue())
    data[60:90] = b"\xff" * 30
    got = archive_members(spark.createDataFrame([("a.zip", bytes(data))], "path string, content binary")).collect()
    assert {r.member: r.status for r in got} == {"bad.txt": "corrupt", "good.txt": "ok"}


def test_log_scan_lists_empty_files(spark, tmp_path):
    for attempt, text in ((1, ""), (2, "é")):
        folder = tmp_path / "dag_id=d/run_id=scheduled__2025-09-03T00:00:00+00:00/task_id=t"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"attempt={attempt}.log").write_text(text)
    assert {(r.attempt, r.n_bytes, r.run_id[-6:]) for r in log_scan(spark, str(tmp_path)).collect()} == {(1, 0, "+00:00"), (2, 2, "+00:00")}
    assert {(r.attempt, r.n_bytes, r.text) for r in log_scan(spark, str(tmp_path), with_text=True).collect()} == {(1, 0, ""), (2, 2, "é")}


def test_last_log_line_takes_time_in_proportion_to_the_text(spark):
    runs = spark.createDataFrame([(1, "d", "r", "failed")], "run_key long, dag_id string, run_id string, state string")
    start = datetime(2025, 9, 1)
    schema = "dag_id string, run_id string, task_id string, map_index int, try_number int, state string, end_date timestamp, hostname string, recorded_at timestamp, ti_event_id long"
    attempts = spark.createDataFrame([("d", "r", "t", -1, 1, "failed", start, "h", start, 1)], schema)
    text = "first\n" + " x" * 200_000 + " \n \t\n" + " " * 200_000
    logs = spark.createDataFrame([(1, "dag_id=d/run_id=r/task_id=t/attempt=1.log", text)], "log_id long, path string, text string")
    began = time.monotonic()
    (row,) = failed_run_causes(runs, attempts, logs).collect()
    assert row.last_log_line == ("x " * 200_000).strip()
    assert time.monotonic() - began < 60
