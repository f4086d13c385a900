"""ZIP archives: member listing with unsafe names and corrupt archives, packing round trip, overlay."""

from __future__ import annotations

import hashlib
import io
import zipfile

from dagledger.operators import archives as Z
from dagledger.plans.files import pack_and_verify


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


def test_members_and_statuses(spark):
    # Made-up archives: unsafe member names and a deliberately truncated copy.
    good = _zip([("a.py", b"print(1)"), ("dir/", b""), ("dir/empty.txt", b""), ("../evil.py", b"x"), ("/abs.py", b"y")])
    corrupt = good[: len(good) // 2]  # a truncated archive: its directory is lost
    df = spark.createDataFrame([("p/good.zip", good), ("p/bad.zip", corrupt)], "path string, content binary")
    rows = {(r.archive_path, r.member): r for r in Z.archive_members(df).collect()}
    assert rows[("p/good.zip", "a.py")].status == "ok"
    assert rows[("p/good.zip", "a.py")].sha256 == hashlib.sha256(b"print(1)").hexdigest()
    assert rows[("p/good.zip", "dir/empty.txt")].size == 0
    assert rows[("p/good.zip", "../evil.py")].status == "unsafe"
    assert rows[("p/good.zip", "/abs.py")].status == "unsafe"
    assert ("p/good.zip", "dir/") not in rows
    assert rows[("p/bad.zip", None)].status == "corrupt"


def test_pack_then_unpack_round_trip(spark, tmp_path):
    files = [("finance", "dags/finance/b.py", b"bb"), ("finance", "dags/finance/a.py", b"a"),
             ("finance", "dags/finance/é.py", b""), ("_ops", "dags/_ops/x.py", b"xyz")]
    df = spark.createDataFrame(files, "shard string, path string, content binary")
    got = {(r.shard, r.member): (r.position, r.size, r.sha256) for r in pack_and_verify(df, str(tmp_path / "zips")).collect()}
    order = sorted([p for s, p, _ in files if s == "finance"], key=lambda p: p.encode())
    for shard, path, data in files:
        pos, size, digest = got[(shard, path)]
        assert size == len(data) and digest == hashlib.sha256(data).hexdigest()
        if shard == "finance":
            assert pos == order.index(path) + 1


def test_overlay_replaces_same_names_only(spark):
    cols = "archive_path string, member string, position int, status string, size bigint, sha256 string"
    base = spark.createDataFrame([("l/1.zip", "a", 1, "ok", 1, "old"), ("l/1.zip", "b", 2, "ok", 1, "keep")], cols)
    incoming = spark.createDataFrame(
        [("r/1.zip", "a", 1, "ok", 2, "new1"), ("r/2.zip", "a", 1, "ok", 3, "new2"), ("r/2.zip", "c", 2, "unsafe", None, None)], cols
    )
    got = {r.member: (r.origin, r.sha256) for r in Z.overlay_members(base, incoming).collect()}
    assert got == {"a": ("incoming", "new2"), "b": ("base", "keep")}


def test_shards_are_written_file_by_file_in_order(spark, tmp_path):
    """Shards hold more files than one batch does."""
    files = spark.range(900).selectExpr("concat('s', id % 3) as shard", "concat('f', id) as path", "cast(repeat('x', int(id)) as binary) as content")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    try:
        packed = {r.shard: r for r in Z.pack_archives(files, str(tmp_path / "out")).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted(packed) == ["s0", "s1", "s2"]
    for k, shard in enumerate(sorted(packed)):
        path = tmp_path / "out" / f"shard-{shard}.zip"
        with zipfile.ZipFile(path) as archive:
            assert archive.testzip() is None
            assert archive.namelist() == sorted(f"f{i}" for i in range(k, 900, 3))
            assert all(i.file_size == int(i.filename[1:]) for i in archive.infolist())
        assert (packed[shard].n_members, packed[shard].size) == (300, path.stat().st_size)
