"""Task log text: records, path fields, error signatures and secret masks.

A record starts at a header line

    [2025-09-03T00:01:02.345+0000] {file.py:123} LEVEL - message

(braces may be doubled) or at a line holding a JSON object with asctime,
filename, lineno, levelname and message. Any other line continues the previous
record's message; lines before the first record are dropped; a final empty
line is ignored. A file is split into records inside its row by Spark's own functions,
so parsing needs no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dagledger.functions.binding import bound
from dagledger.functions.jsontext import only_value, with_end_mark

_TIME = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}[+-]\d{4}"
JSON_FIELDS = ("asctime", "filename", "lineno", "levelname", "message")
HEADER = rf"(?s)^\[({_TIME})\] \{{\{{?([^\n{{}}]*):(\d+)\}}\}}? (\S+) - (.*)\z"
JSON_RECORD = "asctime string, filename string, lineno string, levelname string, message string"
TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"

# Task log path: dag_id=A/run_id=B/task_id=C/[map_index=N/]attempt=K.log
LOG_PATH = r"(?:^|/)dag_id=([^/]*)/run_id=([^/]*)/task_id=([^/]*)/(?:map_index=(-?\d+)/)?attempt=(\d+)\.log$"

# URI credentials: between the first ':' after the scheme's '//' and the last '@' before the next '/', blank or end.
URI_SECRET = r"(?<=[A-Za-z0-9+.-]:)(//[^/\s:]*:)[^/\s]*(@[^/\s@]*)"
# key=value or key: value secrets; keys are whole words, matched without regard to case.
KEY_SECRET = r"(?i)\b(password|passwd|secret|token|api_key)(=|: )[^\s,\"']+"
MASK = "***"


def starts_record(line: Column) -> Column:
    """Whether a line is a header, or a JSON object with all fields of a record."""
    document = F.when(F.ltrim(line).startswith("{"), only_value(with_end_mark(line)))
    has_fields = F.lit(True)
    for field in JSON_FIELDS:
        has_fields = has_fields & F.try_variant_get(document, f"$.{field}", "variant").isNotNull()
    return line.rlike(HEADER) | F.coalesce(has_fields, F.lit(False))


def record_chunks(text: Column) -> Column:
    """Split a file's text into records: the lines from one start to the next. Lines before the first are dropped."""
    lines = F.split(F.regexp_replace(text, r"\n\z", ""), "\n")

    def between_starts(lines: Column) -> Column:
        begins = F.filter(F.transform(lines, lambda line, i: F.when(starts_record(line), i + 1)), lambda i: i.isNotNull())
        return bound(begins, lambda begins: cut(lines, begins))

    def cut(lines: Column, begins: Column) -> Column:
        ends = F.concat(F.slice(begins, 2, F.size(begins)), F.array(F.size(lines) + 1))
        chunks = F.zip_with(begins, ends, lambda begin, end: F.array_join(F.slice(lines, begin, end - begin), "\n"))
        return F.filter(chunks, lambda chunk: chunk.isNotNull())

    return bound(lines, between_starts)


def parse_chunk(chunk: Column) -> Column:
    """One record chunk -> struct<ts, file, line, level, message>."""
    first = F.substring_index(chunk, "\n", 1)
    has_more = F.instr(chunk, "\n") > 0
    rest = F.when(has_more, F.substr(chunk, F.instr(chunk, "\n") + 1))
    as_json = F.from_json(first, JSON_RECORD)
    is_text = first.rlike(HEADER)
    head_msg = F.when(is_text, F.regexp_extract(first, HEADER, 5)).otherwise(as_json["message"])
    message = F.when(rest.isNotNull(), F.concat(head_msg, F.lit("\n"), rest)).otherwise(head_msg)
    ts_text = F.when(is_text, F.regexp_extract(first, HEADER, 1)).otherwise(as_json["asctime"])
    return F.struct(
        F.try_to_timestamp(ts_text, F.lit(TS_FORMAT)).alias("ts"),
        F.when(is_text, F.regexp_extract(first, HEADER, 2)).otherwise(as_json["filename"]).alias("file"),
        F.when(is_text, F.regexp_extract(first, HEADER, 3)).otherwise(as_json["lineno"]).try_cast("int").alias("line"),
        F.when(is_text, F.regexp_extract(first, HEADER, 4)).otherwise(as_json["levelname"]).alias("level"),
        message.alias("message"),
    )


def records(text: Column) -> Column:
    """All records of a file as ``array<struct<record_no, ts, file, line, level, message>>``."""
    return F.transform(
        record_chunks(text),
        lambda c, i: F.struct((i + 1).alias("record_no"), *[parse_chunk(c)[f].alias(f) for f in ("ts", "file", "line", "level", "message")]),
    )


def path_fields(path: Column) -> Column:
    """dag_id, run_id, task_id, map_index (NULL when the level is absent) and attempt from a log path."""
    idx = F.regexp_extract(path, LOG_PATH, 4)
    return F.struct(
        F.regexp_extract(path, LOG_PATH, 1).alias("dag_id"),
        F.regexp_extract(path, LOG_PATH, 2).alias("run_id"),
        F.regexp_extract(path, LOG_PATH, 3).alias("task_id"),
        F.when(idx != "", idx.cast("int")).alias("map_index"),
        F.regexp_extract(path, LOG_PATH, 5).try_cast("int").alias("attempt"),
    )


def error_signature(message: Column) -> Column:
    """The message's last line, trimmed, with each run of digits replaced by '#'."""
    last = F.element_at(F.split(message, "\n"), -1)
    return F.regexp_replace(F.btrim(last, F.lit(" \t\r\x0b\x0c")), r"[0-9]+", "#")


def mask_secrets(text: Column) -> Column:
    """struct<masked_text, n_masked>: URI passwords and key=value secrets replaced by '***'."""
    n_uri = F.regexp_count(text, F.lit(URI_SECRET))
    step1 = F.regexp_replace(text, URI_SECRET, f"$1{MASK}$2")
    n_key = F.regexp_count(step1, F.lit(KEY_SECRET))
    step2 = F.regexp_replace(step1, KEY_SECRET, f"$1$2{MASK}")
    return F.struct(step2.alias("masked_text"), (n_uri + n_key).cast("bigint").alias("n_masked"))
