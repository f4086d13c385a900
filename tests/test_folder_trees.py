"""Reading a folder of made-up files and archives as a table."""

from __future__ import annotations

import hashlib
import zipfile

import pytest
from pyspark.sql.datasource import EqualTo, IsNotNull, StringStartsWith

from dagledger.sources.trees import FolderReader, folder_tree


@pytest.fixture
def folder(tmp_path):
    for name in ("logs/.hidden/a.log", "logs/empty.log", "top.txt"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("" if "empty" in name else "text")
    for name in ("one.zip", "logs/two.ZIP"):
        with zipfile.ZipFile(tmp_path / name, "w") as archive:
            archive.writestr("m/x.py", name)
            archive.writestr("../out", "")
    (tmp_path / "broken.zip").write_bytes(b"PK no archive")
    return tmp_path


def members(path: str) -> set[tuple]:
    return {(path, "m/x.py", 1, "ok", len(path), hashlib.sha256(path.encode()).hexdigest()), (path, "../out", 2, "unsafe", None, None)}


def test_files_and_members(spark, folder):
    got = [tuple(r) for r in folder_tree(spark, str(folder)).collect()]
    files = {(str(p.relative_to(folder)), None, None, "file", p.stat().st_size, None) for p in folder.rglob("*") if p.is_file()}
    assert len(files) == 6 and len(got) == len(set(got))
    assert set(got) == files | members("one.zip") | members("logs/two.ZIP") | {("broken.zip", None, None, "corrupt", None, None)}


def test_filters_choose_the_files_to_open(spark, folder):
    tree = folder_tree(spark, str(folder))
    assert {r.path for r in tree.where("path like 'logs/%' and status = 'ok'").collect()} == {"logs/two.ZIP"}
    assert {r.member for r in tree.where("path = 'one.zip'").collect()} == {None, "m/x.py", "../out"}
    assert tree.where("path in ('gone', 'nowhere')").count() == 0

    reader = FolderReader(str(folder), 1 << 20)
    other = [IsNotNull(("path",)), EqualTo(("status",), "ok")]
    assert list(reader.pushFilters([StringStartsWith(("path",), "one"), *other])) == other
    assert [f for part in reader.partitions() for f, _ in part.files] == ["one.zip"]


def test_large_folders_are_shared_among_tasks(folder):
    parts = FolderReader(str(folder), 100 << 10).partitions()
    assert [len(p.files) for p in parts] == [1] * 6


def test_empty_folder(spark, tmp_path):
    assert folder_tree(spark, str(tmp_path)).count() == 0
