"""Loading the network tables, checking them against their schemas, and
writing snapshots.

A network folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Reading is lazy: the schema check reads only the
Parquet footers, and every later projection or filter is pushed into the
scan by Catalyst.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, fields
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from engagekit.sources.schemas import OPTIONAL_SCHEMAS, SCHEMAS


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it with another type."""


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def check_schema(name: str, df: DataFrame) -> None:
    """Raise SchemaMismatch unless df holds every declared column of table
    ``name`` with its declared type.  Extra columns are allowed."""
    have = {f.name.lower(): f.dataType for f in df.schema.fields}
    problems = []
    for field in (SCHEMAS | OPTIONAL_SCHEMAS)[name].fields:
        got = have.get(field.name)
        if got is None:
            problems.append(f"missing column {field.name}")
        elif got != field.dataType:
            problems.append(
                f"column {field.name} is {got.simpleString()}, expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


# How a Parquet footer names the declared column types.
STORED_TYPES = {"bigint": ("int64",), "string": ("string", "large_string"), "timestamp_ntz": ("timestamp[ms]", "timestamp[us]", "timestamp[ns]")}


def check_files(spark: SparkSession, folder: str, name: str) -> None:
    """Raise SchemaMismatch if any file of a table lacks a declared column or
    stores it with another type.

    Spark takes the schema of a table from one of its files and fills a column
    that another file lacks with NULLs, so each footer is read, on the
    executors.  Only the first problems come back."""
    declared = {f.name: STORED_TYPES[f.dataType.simpleString()] for f in SCHEMAS[name].fields}

    def problems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for path in batch.column("path").to_pylist():
                uri = quote(path, safe=":/")
                if uri.startswith("file:/") and not uri.startswith("file://"):
                    uri = uri.replace("file:/", "file:///", 1)
                files, place = FileSystem.from_uri(uri)
                have = {f.name.lower(): f.type for f in pq.read_schema(place, filesystem=files)}
                for column, types in declared.items():
                    got = have.get(column)
                    stored = got.value_type if isinstance(got, pa.DictionaryType) else got
                    if str(stored) not in types:
                        found.append(f"{path}: " + (f"missing column {column}" if got is None else f"column {column} is {got}"))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["problem"])

    files = spark.read.format("binaryFile").load(table_path(folder, name)).select("path")
    found = [r.problem for r in files.mapInArrow(problems, "problem string").limit(5).collect()]
    if found:
        raise SchemaMismatch(f"table {name}: " + "; ".join(found))


def read_table(spark: SparkSession, folder: str, name: str, check: bool = True, every_column: bool = False) -> DataFrame:
    """Read one network table; by default check it against its schema.  Its columns
    are those of one file, or with ``every_column`` those that any file has."""
    df = spark.read.option("mergeSchema", every_column).parquet(table_path(folder, name))
    if check:
        check_schema(name, df)
    return df


@dataclass(frozen=True)
class Network:
    """The seven tables of one network snapshot."""

    users: DataFrame
    photos: DataFrame
    likes: DataFrame
    comments: DataFrame
    tags: DataFrame
    photo_tags: DataFrame
    follows: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str, check: bool = True) -> "Network":
        return cls(**{f.name: read_table(spark, folder, f.name, check) for f in fields(cls)})

    @classmethod
    def pinned(cls, spark: SparkSession, folder: str) -> "Network":
        """Read every table from the files it holds right now.  Later plans
        keep reading exactly these files even if new files arrive, so all
        analyses over the result see one consistent snapshot without
        copying any data."""
        frames = {}
        for f in fields(cls):
            df = read_table(spark, folder, f.name)
            frames[f.name] = spark.read.schema(df.schema).parquet(*df.inputFiles())
        return cls(**frames)

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


def read_network(spark: SparkSession, folder: str) -> Network:
    return Network.read(spark, folder)


def write_snapshot(df: DataFrame, path: str, **options: str) -> None:
    """Write df as a complete Parquet snapshot at a new path, with the given
    options of Spark's Parquet writer.

    The write goes through Spark's file commit protocol, so a stopped job
    leaves no committed partial table behind.  An existing path is an
    error, never overwritten: a rerun writes its snapshot to a new folder.
    """
    df.write.mode("errorifexists").options(**options).parquet(path)
