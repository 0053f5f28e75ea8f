"""Tables published in versions, so that readers see all of a change or nothing of it.

A run writes its tables into a folder of its own and then publishes them: one empty file, whose name says which run holds the
newest version of a part (a month, say, or the whole table). Creating a file is atomic wherever Spark can write, and nothing
that readers use is ever overwritten or removed. A run that stops before it publishes leaves a folder that nobody reads.

`MergedTable` keeps rows by key that way: each batch appends its rows, and the newest row of a key wins on reading. Batches are
combined as they add up, eight at a time, then eight of those, so a table of n batches is read from a few folders and each row
is rewritten only about log(n) times.

Superseded runs stay on disk until the storage's own retention removes them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ALL = "all"
COMBINED_AT_ONCE = 8


@dataclass(frozen=True)
class Version:
    """A published version: it replaces all of its part from number ``since`` on, itself combined ``level`` times."""
    part: str
    number: int
    since: int
    level: int
    run: str


class VersionedTables:
    """Runs and the published versions of their parts, below one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _path(self, path: str) -> tuple:
        hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path

    def new_run(self) -> str:
        """Folder for the tables of a new run."""
        return f"{self.folder}/runs/{uuid.uuid4().hex}"

    def current(self, part: str = "*") -> dict[str, list[Version]]:
        """For each part the versions that count, oldest first: the newest, and those before it that none has replaced."""
        files, pattern = self._path(f"{self.folder}/published/{part}/*")
        found = []
        for status in files.globStatus(pattern) or ():
            number, since, level, run = status.getPath().getName().split("_")
            found.append(Version(status.getPath().getParent().getName(), int(number), int(since), int(level), f"{self.folder}/runs/{run}"))
        parts: dict[str, list[Version]] = {}
        for version in sorted(found, key=lambda v: (v.number, v.run)):
            parts[version.part] = [v for v in parts.get(version.part, []) if v.number < version.since] + [version]
        return parts

    def publish(self, run: str, parts: list[str] | tuple[str, ...] = (ALL,), since: int = 0, level: int = 0) -> None:
        """Make a finished run the newest version of ``parts``, each in one step. It replaces versions from ``since`` on, or all."""
        current = self.current()
        for part in parts:
            number = current[part][-1].number + 1 if part in current else 1
            files, marker = self._path(f"{self.folder}/published/{part}/{number:012d}_{since:012d}_{level}_{run.rsplit('/', 1)[-1]}")
            files.create(marker, False).close()


def read_months(store: VersionedTables, table: str, like: DataFrame, month: str) -> DataFrame:
    """The published months of ``table``, whose rows tell theirs in the date column ``month``."""
    runs: dict[str, list[str]] = {}
    for part, versions in store.current().items():
        runs.setdefault(versions[-1].run, []).append(part)
    found = like.limit(0)
    for run, months in sorted(runs.items()):
        rows = store.spark.read.schema(like.schema).parquet(f"{run}/{table}").select(*like.columns)
        found = found.unionByName(rows.where(F.col(month).isin([F.lit(m).cast("date") for m in sorted(months)])))
    return found


class MergedTable:
    """Rows by key, changed in batches.

    Merging a batch again, or after a stop, gives the same table. One writer at a time; readers can read at any time.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, keys: list[str], partition_by: list[str] | None = None):
        self.store = VersionedTables(spark, folder)
        self.schema = schema
        self.keys = keys
        self.partition_by = partition_by or []

    def merge(self, changes: DataFrame) -> None:
        """Add rows, or replace those with equal keys; ``changes`` has each key once."""
        versions = self._versions()
        number = versions[-1].number + 1 if versions else 1
        self._write(changes, number, number, 0)
        while True:
            last = self._versions()[-COMBINED_AT_ONCE:]
            if len(last) < COMBINED_AT_ONCE or last[0].level != last[-1].level:
                return
            self._write(self._newest(last), last[-1].number + 1, last[0].number, last[0].level + 1)

    def read(self) -> DataFrame:
        """The newest row of each key; no rows before the first merge."""
        return self._newest(self._versions())

    def _versions(self) -> list[Version]:
        return self.store.current(ALL).get(ALL, [])

    def _write(self, rows: DataFrame, number: int, since: int, level: int) -> None:
        run = self.store.new_run()
        rows = rows.select(*self.schema.names).withColumn("_version", F.lit(number).cast("long"))
        if self.partition_by:
            rows = rows.sortWithinPartitions(*self.partition_by)
        rows.write.partitionBy(*self.partition_by).parquet(run)
        self.store.publish(run, since=since, level=level)

    def _newest(self, versions: list[Version]) -> DataFrame:
        spark = self.store.spark
        stored = T.StructType([*self.schema, T.StructField("_version", T.LongType())])
        rows = spark.createDataFrame([], stored)
        for version in versions:
            rows = rows.union(spark.read.schema(stored).parquet(version.run).select(*stored.names))
        others = [c for c in self.schema.names if c not in self.keys]
        if len(versions) > 1:
            newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*others), "_version").alias("_row"))
            rows = newest.select(*self.keys, "_row.*")
        return rows.select(*self.schema.names)
