"""Where jobs write, and how they publish tables.

Jobs write below the shared folder the cluster names in ``spark.checkpoint.dir`` unless
the caller passes an explicit output folder. Publishing overwrites a whole table, so a
rerun converges to the same result; `versions` keeps tables that change in parts.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current is None:
        if not configured:
            if not sc.master.startswith("local"):
                raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
            # Local mode runs every executor in this process, so a folder of this machine is shared.
            configured = tempfile.mkdtemp(prefix="meterwise-")
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    return (configured or current).rstrip("/")


def job_dir(spark: SparkSession, job: str, out_dir: str | None = None, source: str | None = None, lasting: bool = False) -> str:
    """Folder of ``job`` below ``out_dir`` if given, else below this application's part of the shared folder.

    Jobs can share an ``out_dir``, and state that they keep there serves later applications too.

    Jobs that keep state between runs (stream checkpoints, merge targets, saved models,
    logs) pass their input folder as ``source``, so state built from one input is never
    resumed against another. What must outlive the application, such as a log, is ``lasting``.
    """
    owner = "lasting" if lasting else spark.sparkContext.applicationId
    top = out_dir.rstrip("/") if out_dir else f"{shared_dir(spark)}/meterwise/{owner}"
    base = f"{top}/{job}"
    if source:
        base = f"{base}/{hashlib.sha1(source.rstrip('/').encode()).hexdigest()[:16]}"
    return base


def publish_table(df: DataFrame, path: str, partition_by: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing any earlier table, and read it back."""
    if partition_by:
        # Sorting on the partition columns lets each task write one file per partition in turn.
        df.sortWithinPartitions(*partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
    return read_table(df.sparkSession, path, df)


def read_table(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a published table back with the schema and column order of ``like``."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def publish_split(df: DataFrame, path: str, status: str, values: tuple[str, ...]) -> dict[str, str]:
    """Write ``df`` once, partitioned by the ``status`` column, and return each value's table folder.

    Splitting rows into several tables this way reads and computes the input a single time.
    """
    df.sortWithinPartitions(status).write.mode("overwrite").partitionBy(status).parquet(path)
    return {v: f"{path}/{status}={v}" for v in values}


def read_split(spark: SparkSession, folder: str, like: DataFrame) -> DataFrame:
    """Read one table written by ``publish_split``; empty with ``like``'s schema when it has no rows."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], like.schema)
    return spark.read.schema(like.schema).parquet(folder).select(*like.columns)
