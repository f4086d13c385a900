"""A data source for folders: ``spark.read.format("folder_tree").load(path)``.

One row per file at any depth, hidden and empty ones included, and one per member of each ZIP archive. Filters on
``path`` decide which files are opened at all, so archives that a query doesn't ask for cost only their place in the listing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, StringContains, StringEndsWith, StringStartsWith,
)

from dagledger.operators.archives import member_rows

_TESTS: dict[type, Callable[[str, object], bool]] = {
    EqualTo: lambda path, value: path == value,
    In: lambda path, values: path in values,
    StringStartsWith: lambda path, start: path.startswith(start),
    StringEndsWith: lambda path, end: path.endswith(end),
    StringContains: lambda path, part: part in path,
}


@dataclass
class Files(InputPartition):
    """Relative paths and sizes of files that one task reads."""

    files: list[tuple[str, int]]


class FolderReader(DataSourceReader):
    def __init__(self, root: str, bytes_per_task: int) -> None:
        self.root, self.bytes_per_task = root, bytes_per_task
        self.tests: list[tuple[type, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for condition in filters:
            if type(condition) in _TESTS and condition.attribute == ("path",):
                self.tests.append((type(condition), condition.value))
            else:
                yield condition

    def partitions(self) -> list[Files]:
        """Files of about equal bytes together; as with Spark's own sources, the listing is made where the job starts."""
        import pyarrow.fs as pafs

        fs, base = pafs.FileSystem.from_uri(self.root)
        found = [Files([])]
        room = self.bytes_per_task
        for info in fs.get_file_info(pafs.FileSelector(base, recursive=True)):
            path = info.path[len(base.rstrip("/")) + 1:]
            if info.type != pafs.FileType.File or not all(_TESTS[kind](path, value) for kind, value in self.tests):
                continue
            # Opening a file costs about as much as reading some of its bytes.
            cost = info.size + (64 << 10)
            if found[-1].files and cost > room:
                found.append(Files([]))
                room = self.bytes_per_task
            found[-1].files.append((path, info.size))
            room -= cost
        return found

    def read(self, partition: Files) -> Iterator[tuple]:
        import pyarrow.fs as pafs

        fs, base = pafs.FileSystem.from_uri(self.root)
        for path, size in partition.files:
            yield path, None, None, "file", size, None
            if path.lower().endswith(".zip"):
                with fs.open_input_file(f"{base.rstrip('/')}/{path}") as archive:
                    yield from member_rows(path, archive)


class FolderTree(DataSource):
    """Options: ``path``, and ``bytesPerTask`` (32 MiB by default)."""

    @classmethod
    def name(cls) -> str:
        return "folder_tree"

    def schema(self) -> str:
        return "path string, member string, position int, status string, size bigint, sha256 string"

    def reader(self, schema) -> FolderReader:
        return FolderReader(self.options["path"], int(self.options.get("bytesPerTask", 32 << 20)))


def folder_tree(spark: SparkSession, root: str) -> DataFrame:
    """Files and archive members below ``root``.

    A file has status ``file`` and its size. Members follow with their ``position`` in the archive, and
    size and sha256 if their status is ``ok``; damaged ones are ``corrupt``, and names that would leave the folder ``unsafe``.
    """
    spark.dataSource.register(FolderTree)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("folder_tree").load(root)
