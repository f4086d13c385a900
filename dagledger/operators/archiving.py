"""Moving old runs from live tables to an archive, together with all that belongs to them.

    <root>/live/version=<n>/<table>/       what is live after pass n
    <root>/archive/version=<n>/<table>/    what pass n moved

The tables are ``runs``, ``attempts`` and ``logs``. A pass writes its live runs last, and only then counts:
one that breaks off leaves folders that no reader takes, and the next pass starts from the
state before it. Moved rows are written once and never again. Folders of older live versions may be removed
by the owner of the tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dagledger.session import staged
from dagledger.sources.sinks import folder_names, path_exists

#: The column that tells the rows of each table apart; rows that repeat it are copies.
KEYS = {"runs": "run_key", "attempts": "ti_event_id", "logs": "log_id"}
RUN = ["dag_id", "run_id"]


def run_folder(path: Column) -> Column:
    """The folder of the run that a log belongs to: ``dag_id=.../run_id=.../``, null for other paths.

    Ids may hold slashes where the folder of a task follows.
    """
    return F.nullif(F.regexp_extract(path, r"(?s)^dag_id=.*?/run_id=(?:.*?/(?=task_id=)|[^/]*/)", 0), F.lit(""))


@dataclass(frozen=True)
class RunArchive:
    """Live and archived run history under ``root``."""

    root: str

    def versions(self, spark: SparkSession) -> list[int]:
        """The passes that were finished, in order."""
        found = sorted(int(name.removeprefix("version=")) for name in folder_names(spark, f"{self.root}/live"))
        return [n for n in found if path_exists(spark, f"{self.root}/live/version={n}/runs/_SUCCESS")]

    def live(self, spark: SparkSession) -> dict[str, DataFrame]:
        """The live tables."""
        newest = self.versions(spark)[-1]
        return {table: spark.read.parquet(f"{self.root}/live/version={newest}/{table}") for table in KEYS}

    def archived(self, spark: SparkSession) -> dict[str, DataFrame]:
        """The archived tables, with the rows of all passes."""
        return {table: spark.read.parquet(*(f"{self.root}/archive/version={n}/{table}" for n in self.versions(spark))) for table in KEYS}

    def move_old_runs(self, live: dict[str, DataFrame], keep: int) -> int:
        """Archive all but the ``keep`` newest runs of each pipeline, and return how many were moved.

        ``live`` are the tables to start from: those of an export at first, :meth:`live` later on. Rows that repeat a
        key count once. Newest are the runs with the greatest logical_date, then run_key. Attempts (in all their recorded
        versions) and logs go with their run, or with the newest of several that share dag_id and
        run_id; those without a run stay live. If nothing is to be moved, nothing is written.
        """
        spark = live["runs"].sparkSession
        newest_first = [F.col("logical_date").desc(), F.col("run_key").desc()]
        runs = live["runs"].dropDuplicates(["run_key"])
        ranked = (
            runs.select("run_key", *RUN, "logical_date")
            .withColumn("old", F.row_number().over(Window.partitionBy("dag_id").orderBy(*newest_first)) > keep)
            .withColumn("leads", F.row_number().over(Window.partitionBy(*RUN).orderBy(*newest_first)) == 1)
        )
        old = staged(ranked.where("old").select("run_key", *RUN, "leads"), "old-runs")
        moved = old.count()
        if not moved and self.versions(spark):
            return 0
        followed = old.where("leads")
        folders = followed.select(F.concat(F.lit("dag_id="), "dag_id", F.lit("/run_id="), "run_id", F.lit("/")).alias("folder"))
        attempts = live["attempts"].dropDuplicates(["ti_event_id"])
        logs = live["logs"].dropDuplicates(["log_id"])
        in_folder = run_folder(logs["path"]) == folders["folder"]
        n = 1 + max((int(name.removeprefix("version=")) for part in ("live", "archive") for name in folder_names(spark, f"{self.root}/{part}")), default=0)
        for part, how in (("archive", "left_semi"), ("live", "left_anti")):
            logs.join(folders, in_folder, how).write.parquet(f"{self.root}/{part}/version={n}/logs")
            attempts.join(followed, RUN, how).select(attempts.columns).write.parquet(f"{self.root}/{part}/version={n}/attempts")
            runs.join(old, "run_key", how).select(runs.columns).write.parquet(f"{self.root}/{part}/version={n}/runs")
        return moved

    def check_complete(self, exported: dict[str, DataFrame]) -> None:
        """Raise an error unless live and archived tables together hold every exported row once, unchanged."""
        live, archived = (tables(next(iter(exported.values())).sparkSession) for tables in (self.live, self.archived))
        for table, key in KEYS.items():
            columns = exported[table].columns
            digest = F.xxhash64(*columns).alias("digest")
            total = [F.count("*"), F.sum(F.col("digest").cast("decimal(38,0)"))]
            stored = live[table].union(archived[table]).select(digest).agg(*total).first()
            expected = exported[table].select(key, digest).dropDuplicates([key]).agg(*total).first()
            if stored != expected:
                raise RuntimeError(f"{table}: {stored[0]} rows stored of {expected[0]}, or some were changed")

    def report(self, spark: SparkSession) -> DataFrame:
        """One row per run: whether it is ``archived``, and how many attempts and logs are stored with it."""
        parts = [(self.live(spark), False), (self.archived(spark), True)]

        def both(table: str, *columns: Column | str) -> DataFrame:
            first, second = (tables[table].select(*columns, F.lit(archived).alias("archived")) for tables, archived in parts)
            return first.union(second)

        runs = both("runs", "run_key", *RUN, "logical_date")
        newest_first = Window.partitionBy(*RUN).orderBy(F.col("logical_date").desc(), F.col("run_key").desc())
        runs = runs.withColumn("leads", F.row_number().over(newest_first) == 1)
        runs = runs.withColumn("folder", F.concat(F.lit("dag_id="), "dag_id", F.lit("/run_id="), "run_id", F.lit("/")))
        attempts = both("attempts", *RUN).groupBy(*RUN, "archived").agg(F.count("*").alias("n_attempts"))
        logs = both("logs", run_folder(F.col("path")).alias("folder")).groupBy("folder", "archived").agg(F.count("*").alias("n_logs"))
        counts = [F.when(F.col("leads"), F.coalesce(n, F.lit(0))).otherwise(0).cast("bigint").alias(n) for n in ("n_attempts", "n_logs")]
        return runs.join(attempts, [*RUN, "archived"], "left").join(logs, ["folder", "archived"], "left").select("run_key", *RUN, "archived", *counts)
