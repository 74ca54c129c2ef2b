"""Replay-safe incremental tables for Structured Streaming jobs.

A *ledger* is a Parquet table partitioned by ``batch_id`` (and optionally
by a date column first).  Each micro-batch writes its rows into its own
``batch_id`` partition with dynamic partition overwrite, so:

* a batch that is replayed after a failure replaces exactly the output of
  its earlier attempt -- nothing is applied twice, nothing is lost;
* the set of ``batch_id`` partitions records which batches are applied;
* the merged table is the ledger read through an associative merge (sum,
  min, max), so any split of the input into batches gives the same result.

Streams read Parquet sources with Spark's file source, whose offset log
records which files each batch took; with the foreachBatch commit this gives
exactly-once results across restarts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one batch's rows into its own partition(s), replacing any
    earlier attempt of the same batch."""
    rows = df.withColumn(BATCH, F.lit(batch_id).cast("long"))
    if partition_by:
        # Few files for each partition value, yet many writers for a large one.
        rows = rows.hint("rebalance", *[F.col(c) for c in partition_by])
    (
        rows
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH)
        .parquet(path)
    )


def earlier_batches(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows written by batches before ``batch_id`` (partition-pruned)."""
    df = read_if_exists(spark, path)
    return None if df is None else df.where(F.col(BATCH) < batch_id)


def unseen(fresh: DataFrame, seen: DataFrame | None, keys: Sequence[str], prune_by: str | None = None) -> DataFrame:
    """Rows of ``fresh`` whose keys (NULLs equal) occur in no ``seen`` row.

    With ``prune_by`` (a partition column of ``seen`` that is a function of
    the keys, such as the event date) only the partitions the fresh rows
    touch are read."""
    if seen is None:
        return fresh
    old = seen.select(*keys, *([prune_by] if prune_by and prune_by not in keys else []))
    if prune_by:
        # As literals, a handful of months reach the scan and prune its partitions.
        touched = [r[0] for r in fresh.select(prune_by).distinct().collect()]
        old = old.where(F.col(prune_by).isin([t for t in touched if t is not None]) | (F.col(prune_by).isNull() & F.lit(None in touched)))
    cond: Column | None = None
    for k in keys:
        c = fresh[k].eqNullSafe(old[k])
        cond = c if cond is None else cond & c
    return fresh.join(old, cond, "left_anti")


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet table.  ``path`` may be a folder of files or a
    single file (then its folder is watched for that file name)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    name = path.rstrip("/").rsplit("/", 1)[-1]
    single_file = len(files) == 1 and files[0].rstrip("/").endswith("/" + name)
    if single_file:
        folder = path.rstrip("/").rsplit("/", 1)[0] or "/"
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_to_end(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop.
    Progress lives in ``checkpoint``, so the next run resumes after the
    last committed batch."""
    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
