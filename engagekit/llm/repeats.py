"""Finding windows of text that occur more than once in a corpus.

Comparing every window would move several times the corpus.  Instead, the
windows of a text are divided into stretches around shared anchors (see
``packed.window_groups``): equal windows always have equal anchors.

* An anchor that occurs once has no repeated window.
* A stretch that occurs as a whole more than once has nothing but repeated
  windows.
* Only for stretches that differ around a repeated anchor, at the borders of
  copied passages, must the windows themselves be compared.

A document is known by its id and a hash of its text, so two rows that share
an id but not their text stay apart.  Rows without an id take no part."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.llm import packed
from engagekit.session import Scratch

PLACE = ["doc", "version", "start"]


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc, version, text) of the rows that have an id."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc"), F.hash(text).alias("version"), text.alias("text")
    )


def units(data: np.ndarray, at: np.ndarray, unit: str) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit value for every byte or word, and the first one of each text."""
    if unit == "byte":
        return packed.BYTE_VALUES[data], at
    starts, ends, first = packed.words(data, at)
    return packed.span_hashes(packed.BYTE_VALUES[data], starts, ends), first


def stretches(docs: DataFrame, unit: str, size: int, anchor: int) -> DataFrame:
    """Every stretch of windows: its place (doc, version, start), how many
    windows it has, the hash of its anchor and the hash of the whole."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = packed.flat(batch.column("text"))
            doc, version = batch.column("doc").to_numpy(), batch.column("version").to_numpy()
            for i, j in packed.blocks(at):
                values, first = units(data[at[i] : at[j]], at[i : j + 1] - at[i], unit)
                for text, start, n, a, whole in packed.window_groups(values, first, size, anchor):
                    yield pa.RecordBatch.from_arrays(
                        [doc[i + text], version[i + text], start, n.astype(np.int32), a.view(np.int64), whole.view(np.int64)],
                        [*PLACE, "windows", "anchor", "stretch"],
                    )

    return docs.mapInArrow(find, "doc long, version int, start long, windows int, anchor long, stretch long")


def compare(found: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Keep the stretches whose anchor is repeated.  Returns them with
    ``times``, how often the whole stretch occurs, and ``first``, its first
    place; and one row for each different stretch around an anchor that has
    several, whose windows are still to be compared.

    All counts are partial aggregates and the joins run between stored tables,
    so a passage that a third of the corpus shares burdens no single task."""
    repeated = scratch.keep(
        found.groupBy("anchor")
        .agg(F.count(F.lit(1)).alias("n"), (F.min("stretch") != F.max("stretch")).alias("several"))
        .where(F.col("n") > 1)
        .select("anchor", "several")
    )
    near = scratch.keep(found.join(repeated, "anchor"))
    kinds = scratch.keep(
        near.groupBy("anchor", "stretch").agg(
            F.count(F.lit(1)).alias("times"), F.min(F.struct(*PLACE)).alias("first"),
            F.first("windows").alias("windows"), F.first("several").alias("several"),
        )
    )
    whole = scratch.keep(
        near.drop("several").join(kinds.where(F.col("times") > 1).select("anchor", "stretch", "times", "first"), ["anchor", "stretch"])
    )
    open_ = scratch.keep(
        kinds.where("several").select("anchor", "stretch", "times", "windows", "first.*")
    )
    scratch.drop(repeated, near, kinds)
    return whole, open_


def with_text(docs: DataFrame, places: DataFrame, columns: list[str]) -> DataFrame:
    """Documents that hold any of these places, each with the arrays of the
    given columns.  One document has at most as many places as text."""
    lists = places.groupBy("doc", "version").agg(F.collect_list(F.struct(*columns)).alias("at"))
    lists = lists.select("doc", "version", *[F.col(f"at.{c}").alias(c) for c in columns])
    return docs.join(lists, ["doc", "version"])


def spans(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of an array column, and the row that each one is from."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False), np.repeat(
        np.arange(len(column)), column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    )


def window_hashes(docs: DataFrame, open_: DataFrame, unit: str, size: int) -> DataFrame:
    """One row for each single window of the open stretches: the hash of its
    content, and its place."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = packed.flat(batch.column("text"))
            doc, version = batch.column("doc").to_numpy(), batch.column("version").to_numpy()
            start, row = spans(batch.column("start"))
            windows, anchor = spans(batch.column("windows"))[0], spans(batch.column("anchor"))[0]
            for i, j in packed.blocks(at):
                values, first = units(data[at[i] : at[j]], at[i : j + 1] - at[i], unit)
                here = (row >= i) & (row < j)
                n = windows[here].astype(np.int64)
                if not n.sum():
                    continue
                each = np.repeat(np.arange(len(n)), n)
                offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                text, begin = row[here][each], start[here][each] + offset
                from_ = first[text - i] + begin
                content = packed.span_hashes(values, from_, from_ + size)
                yield pa.RecordBatch.from_arrays(
                    [doc[text], version[text], begin, anchor[here][each], content.view(np.int64)], [*PLACE, "anchor", "content"]
                )

    rows = with_text(docs, open_, ["start", "windows", "anchor"])
    return rows.mapInArrow(expand, "doc long, version int, start long, anchor long, content long")


def ranges_by_document(*places: DataFrame) -> DataFrame:
    """Per document, the stretches to remove: arrays ``start`` and ``windows``."""
    every = places[0].select(*PLACE, "windows")
    for more in places[1:]:
        every = every.unionByName(more.select(*PLACE, "windows"))
    lists = every.groupBy("doc", "version").agg(F.collect_list(F.struct("start", "windows")).alias("at"))
    return lists.select(F.col("doc").alias("__doc"), F.col("version").alias("__version"), F.col("at.start").alias("__start"), F.col("at.windows").alias("__windows"))


def attach(docs: DataFrame, id_col: str, text_col: str, ranges: DataFrame) -> DataFrame:
    """All rows of docs, whole in the column ``row``, with their ranges (null
    where nothing is to be removed)."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).cast("long").alias("__doc"), F.hash(F.coalesce(F.col(text_col), F.lit(""))).alias("__version"))
    return rows.join(ranges, ["__doc", "__version"], "left")


def covered(n: int, start: np.ndarray | None, windows: np.ndarray | None, size: int) -> np.ndarray:
    """Which of n units lie in any of the windows."""
    edge = np.zeros(n + 1, np.int64)
    if start is not None and len(start):
        np.add.at(edge, np.asarray(start), 1)
        np.add.at(edge, np.asarray(start) + np.asarray(windows) - 1 + size, -1)
    return np.cumsum(edge[:n]) > 0
