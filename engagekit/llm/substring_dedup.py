"""Removing passages that occurred earlier in the corpus, by words.

Runs of half the wanted length are counted first: of each window, the one with
the least hash, which equal windows have in common.  Only around those that are
repeated are windows of the full length compared, so the text that occurs once,
most of a corpus, leaves at the first level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm import packed, repeats
from engagekit.session import Scratch


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 20
) -> DataFrame:
    """Remove every word that lies in a window of ``size`` words which also
    starts earlier: in a document with a smaller id, or further up in the same
    document.  The first copy of a passage stays.  Windows are judged on the
    text as given, not on what is left.

    Words are what ASCII white space separates.  Returns every row of docs in
    the column ``row``, with ``kept`` (the words that stay, joined by one
    space), ``n_words`` and ``n_removed``.

    A null or empty text, or one with fewer words than a window, loses
    nothing.  A row without an id is returned as it is and compared with none.
    Rows that repeat an id and its text are one document: neither is earlier."""
    packed.short_batches(docs.sparkSession)
    scratch = Scratch(docs.sparkSession, "substring-dedup")
    texts = repeats.keyed(docs, id_col, text_col)
    half = max(1, size // 2)
    found = scratch.keep(repeats.stretches(texts, "word", size, half))
    whole, open_ = repeats.compare(found, scratch)
    scratch.drop(found)
    later = whole.where(F.struct(*repeats.PLACE) != F.col("first"))
    hashes = scratch.keep(repeats.window_hashes(texts, open_, "word", size))
    firsts = scratch.keep(
        hashes.groupBy("anchor", "content")
        .agg(F.min(F.struct(*repeats.PLACE)).alias("first"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )
    again = hashes.join(firsts, ["anchor", "content"]).where(F.struct(*repeats.PLACE) != F.col("first"))
    ranges = scratch.keep(repeats.ranges_by_document(later, again.withColumn("windows", F.lit(1))))
    scratch.drop(whole, open_, hashes, firsts)

    @F.pandas_udf("kept string, n_words long, n_removed long")
    def cut(text: pd.Series, start: pd.Series, windows: pd.Series) -> pd.DataFrame:
        out = []
        for t, s, w in zip(text, start, windows):
            data = np.frombuffer((t or "").encode(), np.uint8)
            from_, to, _ = packed.words(data, np.array([0, len(data)]))
            keep = ~repeats.covered(len(from_), s, w, size)
            raw = data.tobytes()
            kept = b" ".join([raw[a:b] for a, b in zip(from_[keep].tolist(), to[keep].tolist())])
            out.append((kept.decode(), len(from_), int(len(from_) - keep.sum())))
        return pd.DataFrame(out, columns=["kept", "n_words", "n_removed"])

    rows = repeats.attach(docs, id_col, text_col, ranges)
    return rows.select("row", cut(F.col("row").getField(text_col), "__start", "__windows").alias("cut")).select("row", "cut.*")


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages of 20 words does to each document: words
    before, words removed, and a digest of what stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    done = remove_repeated_passages(docs)
    return done.select("row.doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
