"""Inputs that once lost records or stopped a job. All values are made up for the tests."""

from __future__ import annotations

import io
import json
import zipfile

from pyspark.sql import functions as F

from dagledger.functions import logrecords as LR
from dagledger.operators.archives import archive_members


def test_log_records_keep_line_breaks_of_other_kinds(spark):
    stamp = "[2025-09-03T00:01:02.345+0000] {a.py:1}"
    fields = {"asctime": "2025-09-04T10:00:00.001+0000", "filename": "a.py", "lineno": 5, "levelname": "ERROR", "message": "m"}
    text = "\n".join(
        [f"{stamp} ERROR - 10%\r50%\r", f"{stamp} INFO - one two\u0085three", "{ " + json.dumps(fields)[1:], '{"levelname": "INFO", "broken"}', "\tend 42\t"]
    )
    rows = spark.createDataFrame([(text,)], "text string").select(F.explode(LR.records(F.col("text"))).alias("r")).select("r.*").collect()
    assert [(r.level, r.line) for r in rows] == [("ERROR", 1), ("INFO", 1), ("ERROR", 5)]
    assert rows[0].message == "10%\r50%\r" and rows[1].message == "one two\u0085three"
    assert rows[2].message == 'm\n{"levelname": "INFO", "broken"}\n\tend 42\t'
    signature = spark.createDataFrame([(rows[2].message,)], "m string").select(LR.error_signature(F.col("m"))).first()[0]
    assert signature == "end #"


def test_damaged_and_encrypted_members_do_not_stop_the_job(spark):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("damaged.py", "x = 1\n" * 200)
        archive.writestr("locked.py", "y = 2\n")
        archive.writestr("fine.py", "z = 3\n")
    data = bytearray(buffer.getvalue())
    start = data.index(b"damaged.py") + len("damaged.py")
    data[start : start + 4] = b"\xff\xff\xff\xff"
    for signature, offset in ((b"PK\x03\x04", 6), (b"PK\x01\x02", 8)):
        header = data.rindex(signature, 0, data.index(b"locked.py") if signature[2] == 3 else data.rindex(b"locked.py"))
        data[header + offset] |= 1
    rows = archive_members(spark.createDataFrame([("a.zip", bytes(data))], "path string, content binary")).collect()
    assert {r.member: r.status for r in rows} == {"damaged.py": "corrupt", "locked.py": "corrupt", "fine.py": "ok"}
