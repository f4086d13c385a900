"""Deltas of changed files and diffs of stored snapshots, against plain Python and plain joins."""

from __future__ import annotations

import hashlib
import random

import pandas as pd
import pytest

from dagledger.operators.deltas import chunk_sizes, file_chunks, file_deltas, rebuild
from dagledger.operators.snapshots import changed_ranges, store_snapshot, stored_diff
from dagledger.operators.sync import snapshot_diff
from dagledger.plans import files


def chunks(text: bytes, average: int) -> list[bytes]:
    at, found = 0, []
    for size in chunk_sizes(text, average):
        found.append(text[at:at + size])
        at += size
    assert b"".join(found) == text
    return found


def test_chunks_keep_their_places_after_an_insertion():
    data = random.Random(1).randbytes(3_000_000)
    longer = data[:1_500_000] + b"inserted" + data[1_500_000:]

    before, after = chunks(data, 1024), chunks(longer, 1024)
    assert all(256 <= len(c) <= 4096 for c in before[:-1])
    assert 700 < len(data) / len(before) < 1700
    assert len(set(after) - set(before)) <= 5
    assert chunk_sizes(b"", 64) == [] and chunk_sizes(b"a", 64) == [1]
    assert chunk_sizes(b"a" * 1000, 64)[:-1] == chunk_sizes(b"a" * 2000, 64)[:len(chunk_sizes(b"a" * 1000, 64)) - 1]


def test_files_are_put_together_from_held_and_sent_chunks(spark):
    made = random.Random(2)
    old = {"a": made.randbytes(20_000), "b": made.randbytes(5_000), "empty": b""}
    new = {"a": old["a"][:9_000] + b"new" + old["a"][9_000:], "renamed": old["b"], "twice": old["b"] * 2, "other": made.randbytes(3_000), "empty": b""}
    held, chunks = (file_chunks(spark.createDataFrame(list(side.items()), "path string, content binary"), 256) for side in (old, new))
    deltas = file_deltas(chunks, held)
    assert {r.path: bytes(r.content) for r in rebuild(deltas, held).collect()} == {p: c for p, c in new.items() if c}
    sent = {p: 0 for p in new} | {r.path: r.n for r in deltas.where("data is not null").selectExpr("path", "octet_length(data) n").groupBy("path").sum("n").toDF("path", "n").collect()}
    assert sent["renamed"] == 0 and sent["other"] == 3_000
    assert 3 <= sent["a"] <= 3_000 and sent["twice"] <= 3_000


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1", "odd"])
def test_deltas_of_whole_tables(spark, data_dir, tables):
    listing = pd.read_parquet(f"{data_dir}/{tables}/dag_files.parquet")
    sides = {side: dict(zip(rows.path, rows.content)) for side, rows in listing.groupby("side")}
    held = {chunk for content in sides["local"].values() for chunk in chunks(content, 256)}
    expected = {}
    for path, content in sides["remote"].items():
        if sides["local"].get(path) != content:
            own = chunks(content, 256)
            sent = [c for c in own if c not in held]
            expected[path] = (len(content), len(own), len(own) - len(sent), sum(map(len, sent)), hashlib.sha256(content).hexdigest())
    got = files.dag_file_deltas(spark, f"{data_dir}/{tables}").collect()
    assert expected and {r.path: tuple(r)[1:] for r in got} == expected
    assert len(got) == len(expected)


@pytest.mark.parametrize("tables", ["sf0.1", "odd"])
def test_stored_snapshots_give_the_labels_of_a_join(spark, data_dir, tables):
    got, expected = (sorted(map(repr, job(spark, f"{data_dir}/{tables}").collect())) for job in (files.dag_snapshot_diff, files.dag_file_diff))
    assert got == expected


def test_only_ranges_that_differ_are_joined(spark, tmp_path):
    old = [(k, "x", None) for k in range(500)]
    new = [*old[:7], (7, None, "x"), *old[8:499], (1000, None, None)]
    sides = [spark.createDataFrame(rows, "k int, a string, b string") for rows in (old, new)]
    paths = [str(tmp_path / name) for name in ("old", "new", "none")]
    for rows, path in zip([*sides, sides[0].limit(0)], paths):
        store_snapshot(rows, path, ["k"], ["a", "b"], ranges=64)
    assert 1 <= len(changed_ranges(spark, *paths[:2])) <= 3
    assert changed_ranges(spark, paths[0], paths[0]) == []
    for before, after, rows in ((0, 1, sides), (0, 0, [sides[0]] * 2), (0, 2, [sides[0], sides[0].limit(0)]), (2, 2, [sides[0].limit(0)] * 2)):
        diff = stored_diff(paths[before], paths[after], sides[0], ["k"], ["a", "b"])
        expected = snapshot_diff(*rows, ["k"], ["a", "b"]).select(diff.columns)
        assert sorted(map(repr, diff.collect())) == sorted(map(repr, expected.collect()))
