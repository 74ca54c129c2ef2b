"""Removing long repeated strings with suffix arrays, by bytes.

Stretches of text around a repeated anchor are gathered in blocks, many
anchors to a block.  Each block gets a suffix array, and its longest previous
factors say which windows match an earlier one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm import packed, repeats
from engagekit.llm.suffixes import Suffixes, longest_previous_factors
from engagekit.session import Scratch

#: Bytes of text that share a suffix array.
BLOCK = 1 << 20


def _pieces(texts: DataFrame, open_: DataFrame, size: int) -> DataFrame:
    """The text of each open stretch."""

    def slice_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = packed.flat(batch.column("text"))
            doc, version = batch.column("doc").to_numpy(), batch.column("version").to_numpy()
            start, row = repeats.spans(batch.column("start"))
            windows, anchor = repeats.spans(batch.column("windows"))[0], repeats.spans(batch.column("anchor"))[0]
            raw, from_ = data.data, at[row] + start
            piece = [raw[a:b].tobytes() for a, b in zip(from_.tolist(), (from_ + windows - 1 + size).tolist())]
            yield pa.RecordBatch.from_arrays(
                [doc[row], version[row], start, windows, anchor, pa.array(piece, pa.binary())], [*repeats.PLACE, "windows", "anchor", "piece"]
            )

    return repeats.with_text(texts, open_, ["start", "windows", "anchor"]).mapInArrow(
        slice_, "doc long, version int, start long, windows int, anchor long, piece binary"
    )


def _matches(pieces: DataFrame, size: int, keep_first: bool) -> DataFrame:
    """Runs of windows with a match of ``size`` bytes among the pieces that
    share their anchor."""

    def solve(rows: pa.Table) -> pa.RecordBatch:
        data, at = packed.flat(rows.column("piece"))
        windows = rows.column("windows").to_numpy().astype(np.int64)
        piece = np.repeat(np.arange(len(windows)), windows)
        offset = np.arange(len(piece)) - np.repeat(np.cumsum(windows) - windows, windows)
        data, at = data[at[0] : at[-1]], at - at[0]
        suffixes, starts = Suffixes(data, size), at[piece] + offset
        hit = longest_previous_factors(suffixes, starts) >= size
        if not keep_first:
            hit |= longest_previous_factors(suffixes, starts, later=True) >= size
        edge = np.concatenate([[True], piece[1:] != piece[:-1]])
        begin = np.flatnonzero(hit & (edge | ~np.concatenate([[False], hit[:-1]])))
        end = np.flatnonzero(hit & np.concatenate([edge[1:] | ~hit[1:], [True]]))
        p = piece[begin]
        columns = [rows.column(c).to_numpy()[p] for c in repeats.PLACE]
        return pa.RecordBatch.from_arrays([*columns[:2], columns[2] + offset[begin], (end - begin + 1).astype(np.int32)], [*repeats.PLACE, "windows"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) >= BLOCK:
                table = pa.Table.from_batches(held)
                anchor = table.column("anchor").to_numpy()
                whole = int(np.searchsorted(anchor, anchor[-1], "left"))  # the last anchor may go on in the next batch
                if whole:
                    yield solve(table.slice(0, whole))
                    held = table.slice(whole).to_batches()
        if held:
            yield solve(pa.Table.from_batches(held))

    together = pieces.repartition("anchor").sortWithinPartitions("anchor", *repeats.PLACE)
    return together.mapInArrow(match, "doc long, version int, start long, windows int")


def remove_repeated_strings(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 200, keep_first: bool = True,
    largest_group: int = 4096,
) -> DataFrame:
    """Remove every byte that lies in a string of ``size`` bytes which also
    starts earlier, in a document with a smaller id or further up in the same
    one.  With ``keep_first`` off, the first copy goes as well.  Matches don't
    cross documents, and are judged on the text as given.

    Returns every row of docs in the column ``row``, with ``kept`` (the UTF-8
    bytes that stay), ``n_bytes``, ``n_removed`` and ``n_spans`` (runs of
    removed bytes).

    Where more than ``largest_group`` different stretches share an anchor,
    their windows are counted by content instead: that splits over any number
    of tasks and gives the same answer.

    A text that is null, empty or shorter than ``size`` loses nothing.  A row
    without an id is returned as it is.  Rows that repeat an id and its text
    are copies of one document at the same place: with ``keep_first`` neither
    is earlier, without it they count as two and go."""
    packed.short_batches(docs.sparkSession)
    scratch = Scratch(docs.sparkSession, "suffix-dedup")
    texts = repeats.keyed(docs, id_col, text_col)
    found = scratch.keep(repeats.stretches(texts, "byte", size, max(1, size * 8 // 25)))
    whole, open_ = repeats.compare(found, scratch)
    scratch.drop(found)
    place = F.struct(*repeats.PLACE)
    sure = whole.where(place != F.col("first")) if keep_first else whole

    crowds = scratch.keep(open_.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > largest_group).select("anchor"))
    matched = _matches(_pieces(texts, open_.join(crowds, "anchor", "left_anti"), size), size, keep_first)
    parts = [sure, matched]
    if not crowds.isEmpty():
        hashes = scratch.keep(repeats.window_hashes(texts, open_.join(crowds, "anchor", "left_semi"), "byte", size))
        same = hashes.groupBy("anchor", "content").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        again = hashes.join(scratch.keep(same), ["anchor", "content"])
        parts.append((again.where(place != F.col("first")) if keep_first else again).withColumn("windows", F.lit(1)))
    ranges = scratch.keep(repeats.ranges_by_document(*parts))
    scratch.drop(whole, open_, crowds)

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(text: pd.Series, start: pd.Series, windows: pd.Series) -> pd.DataFrame:
        out = []
        for t, s, w in zip(text, start, windows):
            data = (t or "").encode()
            if s is None:
                out.append((data, len(data), 0, 0))
                continue
            gone = repeats.covered(len(data), s, w, size)
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            out.append((kept, len(data), int(gone.sum()), runs))
        return pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    rows = repeats.attach(docs, id_col, text_col, ranges)
    return rows.select("row", cut(F.col("row").getField(text_col), "__start", "__windows").alias("cut")).select("row", "cut.*")


def with_repeated_strings_removed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 200) -> DataFrame:
    """The rows of docs with later copies of repeated strings cut out of their
    text.  A row goes if the cut leaves nothing but white space.  Characters
    that a cut divides are dropped; other columns stay as they are."""

    @F.arrow_udf("string")
    def decoded(kept: pa.Array) -> pa.Array:
        return pa.array([b.decode("utf-8", "ignore") for b in kept.to_pylist()], pa.string())

    done = remove_repeated_strings(docs, id_col, text_col, size).withColumn("text", F.when(F.col("n_removed") > 0, decoded("kept")))
    done = done.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    text = F.coalesce("text", F.col("row").getField(text_col))
    return done.select(*[(text if c == text_col else F.col("row").getField(c)).alias(c) for c in docs.columns])


def repeated_string_report(spark: SparkSession, folder: str) -> DataFrame:
    """What removing all copies of repeated strings of 200 bytes does to each
    document: bytes before, bytes and runs removed, and a digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    done = remove_repeated_strings(docs, keep_first=False)
    return done.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
