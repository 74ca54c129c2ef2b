"""Session helpers: the shared working folder and lineage cuts.

Jobs that write snapshots, streaming progress or iteration state put them
under the folder the cluster names in ``spark.checkpoint.dir`` (a shared
file system such as HDFS or an object store).  The setting is read from the
session.  Only a local-mode session without it gets a fresh temporary
folder, so that tests and laptops work without configuration; on a cluster a
missing setting is an error, never a machine-local fallback.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


class MissingCheckpointDir(RuntimeError):
    """The session names no shared folder for checkpoints and job state."""


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared working folder of this session, configured if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise MissingCheckpointDir(
                "set spark.checkpoint.dir to a folder on shared storage that all executors can reach"
            )
        configured = tempfile.mkdtemp(prefix="engagekit-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over given inputs, so that a rerun over
    the same inputs finds its own progress and snapshots again, also from
    another application.  It lies in the configured folder itself: the one
    that Spark checkpoints to is new for each application."""
    digest = hashlib.sha1("\x00".join(inputs).encode()).hexdigest()[:16]
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return f"{(shared or work_dir(spark)).rstrip('/')}/engagekit/{job}/{digest}"


def run_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A new folder for one run of a job that writes tables.  Every run
    writes complete outputs into its own folder, so a rerun after a stop
    never has to delete or overwrite what an earlier run left."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{job_dir(spark, job, *inputs)}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Materialise df into the reliable checkpoint folder and cut its lineage."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block Spark deletes the shuffle files of each query as soon
    as the query ends, instead of when the JVM next collects garbage."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


class Scratch:
    """Intermediate tables of one run, written to the shared working folder.

    ``keep`` writes a table as Parquet and returns it reread: the lineage is
    cut, a lost executor costs nothing that was finished, and the shuffles
    behind it are freed.  ``drop`` deletes a table that this object wrote and
    that nothing will read again.  Tables that the returned result still reads
    stay, as checkpoints do."""

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.folder = f"{work_dir(spark)}/engagekit-scratch/{job}-{uuid.uuid4().hex}"
        self._tables: list[tuple[DataFrame, str]] = []

    def keep(self, df: DataFrame, by: str | None = None) -> DataFrame:
        """Store a table, in a folder for each value of the column ``by`` if one is named."""
        path = f"{self.folder}/{len(self._tables)}"
        with freed_shuffles(self.spark):
            df.write.option("compression", "zstd").partitionBy(*[by] if by else []).parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._tables.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for table, path in self._tables:
            if any(table is t for t in tables):
                at = jvm.org.apache.hadoop.fs.Path(path)
                at.getFileSystem(conf).delete(at, True)
