"""Task logs: record splitting, path fields, error signatures and secret masks."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from dagledger.functions import logrecords as LR
from dagledger.operators import logs as ops
from tests.brute import log_records

# Made-up task log files: text and JSON records, doubled braces, text before the
# first record, multi-line tracebacks, and a missing final newline.
TEXTS = [
    "[2025-09-03T00:01:02.345+0000] {step.py:12} INFO - Starting\n"
    "[2025-09-03T00:01:03.000+0000] {step.py:13} ERROR - Task failed\n"
    "Traceback (most recent call last):\n  File \"x.py\", line 3\nValueError: amount 42 is bad\n",
    "preamble line\nanother\n[2025-09-03T00:01:02.345+0000] {{runner.py:7}} WARNING - doubled braces",
    '{"asctime": "2025-09-04T10:00:00.001+0000", "filename": "a.py", "lineno": 5, "levelname": "INFO", "message": "json \\"quoted\\""}\n'
    '{"not": "a record"}\n'
    "[2025-09-04T10:00:01.000+0000] {a.py:6} ERROR - boom\nKeyError: 'partner_id'\n",
    "no records at all\n",
    "",
]
PATHS = [
    "dag_id=d1/run_id=scheduled__2025-09-03T00:00:00+00:00/task_id=t1/attempt=1.log",
    "dag_id=d1/run_id=manual__2025-09-03T00:00:00.123+00:00/task_id=t2/map_index=7/attempt=2.log",
    "dag_id=d2/run_id=r 1/task_id=t3/attempt=1.log",
    "dag_id=d2/run_id=r2/task_id=t4/map_index=0/attempt=3.log",
    "dag_id=d3/run_id=r3/task_id=t5/attempt=1.log",
]


@pytest.fixture(scope="module")
def logs(spark):
    rows = [(i, PATHS[i], t) for i, t in enumerate(TEXTS)]
    rows.append(rows[0])  # repeated export row
    return spark.createDataFrame(rows, "log_id long, path string, text string")


def test_records_match_line_rule(logs):
    got = {}
    for r in ops.parse_logs(logs).collect():
        got.setdefault(r.log_id, []).append((r.record_no, r.level, r.message, r.file, r.line))
    for i, text in enumerate(TEXTS):
        expected = [(n + 1, *rec) for n, rec in enumerate(log_records(text))]
        assert sorted(got.get(i, [])) == expected, text


def test_timestamps_are_utc(logs):
    first = ops.parse_logs(logs).where("log_id = 0 AND record_no = 1").select(
        F.date_format("ts", "yyyy-MM-dd HH:mm:ss.SSS")
    ).first()[0]
    assert first == "2025-09-03 00:01:02.345"


def test_path_fields(spark):
    df = spark.createDataFrame([(p,) for p in PATHS], "path string")
    got = [tuple(r) for r in df.select(LR.path_fields(F.col("path")).alias("f")).select("f.*").collect()]
    assert got[0] == ("d1", "scheduled__2025-09-03T00:00:00+00:00", "t1", None, 1)
    assert got[1] == ("d1", "manual__2025-09-03T00:00:00.123+00:00", "t2", 7, 2)
    assert got[3] == ("d2", "r2", "t4", 0, 3)


def test_error_signatures(logs):
    sigs = {r.signature: (r.n_records, r.n_files, r.n_dags) for r in ops.error_signatures(logs).collect()}
    assert sigs == {"ValueError: amount # is bad": (1, 1, 1), "KeyError: 'partner_id'": (1, 1, 1)}


def test_secret_masks(spark):
    # Made-up credentials.
    rows = [
        (1, "uri postgres://etl:p@ss:w0rd@db-3.internal:5432/stage and more"),
        (2, "token=abc123, Password: hunter2 api_key=\"k\" my_token=keep secret=s3"),
        (3, "nothing here"),
    ]
    df = spark.createDataFrame(rows, "log_id long, text string")
    got = {r.log_id: (r.masked_text, r.n_masked) for r in ops.mask_log_secrets(df).collect()}
    assert got[1] == ("uri postgres://etl:***@db-3.internal:5432/stage and more", 1)
    assert got[2] == ('token=***, Password: *** api_key="k" my_token=keep secret=***', 3)
    assert got[3] == ("nothing here", 0)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_matches_line_rule_on_tables(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    got = spark.read.parquet(f"{root}/task_logs.parquet")
    parsed = ops.parse_logs(got).toPandas()
    table = pd.read_parquet(f"{root}/task_logs.parquet").drop_duplicates("log_id")
    expected = sum(len(log_records(t)) for t in table.text)
    assert len(parsed) == expected


def test_log_volume(logs):
    got = {(r.dag_id, r.task_id, r.level): (r.n_records, r.n_files) for r in ops.log_volume(logs).collect()}
    assert got[("d1", "t1", "INFO")] == (1, 1)
    assert got[("d1", "t1", "ERROR")] == (1, 1)
    assert got[("d2", "t3", "ERROR")] == (1, 1)
    assert ("d2", "t4", "INFO") not in got
