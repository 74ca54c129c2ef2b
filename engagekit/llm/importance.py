"""Drawing documents that resemble a target collection.

Texts are described by hashed word features.  A document weighs the more, the
more common its features are in the target than in the corpus; random noise of
the Gumbel distribution turns the highest scores into a weighted sample without
replacement.

The exact ranks come from parallel sorting by regular sampling: every run of
documents is sorted where it lies and names values at regular distances; those
split the order into segments of similar size, which are sorted apart, and
the number of documents before each segment completes their ranks."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagekit.llm import packed
from engagekit.session import Scratch

BUCKETS = 10_000
#: Bytes between words: ASCII but digits and lower-case letters.
BETWEEN = np.array([b < 128 and not chr(b).isdigit() and not chr(b).islower() for b in range(256)])
#: Runs and segments are at most so many; their square bounds the values that the driver sorts.
MOST_SEGMENTS = 1000
#: Features of more bytes are hashed one by one.
LONG = 48
CRC = np.zeros(256, np.uint32)
for _i in range(256):
    CRC[_i] = zlib.crc32(bytes([_i])) ^ zlib.crc32(b"\0")
ORDER = ["low", "id", "row"]


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of data[start:end] for each pair, a byte of all of them at a time."""
    order = np.argsort(starts - ends, kind="stable")  # longest first
    start, size = starts[order], (ends - starts)[order]
    long = int(np.searchsorted(-size, -LONG, "left"))
    crc = np.full(len(order), 0xFFFFFFFF, np.uint32)
    start, size, rest = start[long:], size[long:], crc[long:]
    for k in range(int(size[0]) if len(size) else 0):
        n = int(np.searchsorted(-size, -k, "left"))
        rest[:n] = CRC[(rest[:n] ^ data[start[:n] + k]) & 255] ^ (rest[:n] >> 8)
    crc ^= np.uint32(0xFFFFFFFF)
    out = np.empty(len(order), np.uint32)
    out[order] = crc
    for i in order[:long]:
        out[i] = zlib.crc32(data[starts[i] : ends[i]])
    return out


def features(texts: pa.Array, most_words: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of texts as (bucket of each feature, its text, words of each text).
    A feature is a run of up to ``most_words`` words, joined by single spaces."""
    data, at = packed.flat(texts)
    for i, j in packed.blocks(at, 1 << 20):
        part = packed.LOWER[data[at[i] : at[j]]]
        starts, ends, first = packed.words(part, at[i : j + 1] - at[i], BETWEEN)
        owner = np.repeat(np.arange(j - i), np.diff(first))
        if most_words > 1:  # lay the words out anew with one space between them
            size = ends - starts + 1
            new = np.cumsum(size) - size
            joined = np.full(int(size.sum()), 32, np.uint8)
            inside = np.arange(len(joined)) - np.repeat(new, size)
            word = inside < np.repeat(size - 1, size)
            joined[word] = part[(np.repeat(starts, size) + inside)[word]]
            part, starts, ends = joined, new, new + size - 1
        runs = [(starts[: len(starts) - n], ends[n:], owner[n:]) for n in range(min(most_words, len(starts)))]
        runs = [(s[same], e[same], o[same]) for n, (s, e, o) in enumerate(runs) for same in [owner[: len(owner) - n] == o]]
        start, end, text = (np.concatenate(c) for c in zip(*runs)) if runs else (np.zeros(0, np.int64),) * 3
        yield checksums(part, start, end) % np.uint32(BUCKETS), text, np.diff(first)


def feature_counts(texts: DataFrame, text_col: str, most_words: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for bucket, _, _ in features(batch.column(0), most_words):
                total += np.bincount(bucket, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["bucket", "n"])

    rows = texts.select(F.col(text_col).cast("string")).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(BUCKETS, np.int64)
    total[[r.bucket for r in rows]] = [r.n for r in rows]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What one feature of each bucket adds to a weight: a thousand times the
    logarithm of its share in the target over that in the corpus, rounded down.
    Every bucket counts one feature more than it has."""
    s, t = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(text_col: str, gains: np.ndarray, most_words: int) -> Column:
    """A struct (words, features, weight) for each text."""

    @F.arrow_udf("struct<words: long, features: long, weight: long>")
    def of(texts: pa.Array) -> pa.Array:
        parts = [np.zeros((3, 0), np.int64)]
        for bucket, text, words in features(texts, most_words):
            weight = np.zeros(len(words), np.int64)
            np.add.at(weight, text, gains[bucket])
            parts.append(np.stack([words, np.bincount(text, minlength=len(words)), weight]))
        return pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(parts, axis=1)], ["words", "features", "weight"])

    return of(F.col(text_col).cast("string"))


def _keys(*columns: np.ndarray) -> np.ndarray:
    """Rows as values that compare by their first column, then by the next ones."""
    out = np.empty(len(columns[0]), [(c, np.int64) for c in ORDER])
    for name, c in zip(ORDER, columns):
        out[name] = c
    return out


def exact_ranks(rows: DataFrame, draw: int, total: int, scratch: Scratch) -> DataFrame:
    """Number the first ``draw`` of ``total`` rows by the columns of ORDER, which
    tell all rows apart: a column ``rank``, null for the others."""
    spark = rows.sparkSession
    parts = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), MOST_SEGMENTS, total))
    every = max(1, total // parts**2)

    def regular(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            yield batch.take(pa.array(np.arange((-seen - 1) % every, len(batch), every)))
            seen += len(batch)

    runs = rows.select(*ORDER).coalesce(parts).sortWithinPartitions(*ORDER)
    samples = runs.mapInArrow(regular, "low long, id long, row long").toArrow()
    samples = np.sort(_keys(*(samples[c].to_numpy() for c in ORDER)))
    splits = samples[:: max(1, math.ceil(len(samples) / parts))][1:]

    @F.arrow_udf("int")
    def segment(low: pa.Array, id_: pa.Array, row: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(splits, _keys(low.to_numpy(), id_.to_numpy(), row.to_numpy()), "right"), pa.int32())

    dealt = scratch.keep(rows.withColumn("segment", segment(*ORDER)))
    size = {r.segment: r.n for r in dealt.groupBy("segment").agg(F.count(F.lit(1)).alias("n")).collect()}
    before = np.cumsum([0, *(size.get(i, 0) for i in range(len(splits) + 1))]).tolist()
    last = sum(b < draw for b in before[:-1])  # later segments have no row to number
    within = F.row_number().over(Window.partitionBy("segment").orderBy(*ORDER))
    rank = within + F.element_at(F.array(*map(F.lit, before)), F.col("segment") + 1).cast("long")
    first = dealt.where(F.col("segment") < last).withColumn("rank", rank).withColumn("rank", F.when(F.col("rank") <= draw, F.col("rank")))
    return first.unionByName(dealt.where(F.col("segment") >= last).withColumn("rank", F.lit(None).cast("long"))).drop("segment")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, most_words: int = 1, seed: int = 2024,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, the
    likelier the more they resemble the target's texts: (id, n_features, weight,
    score, rank) for every document; ``rank`` is null for those not drawn.

    Words are runs of ASCII letters and digits and of any characters beyond ASCII,
    with A-Z lower-cased; features are all runs of up to ``most_words`` words.
    The noise of a document depends on the seed and its id alone, so reruns
    agree.  Ids are whole numbers.

    A null text has no features and a weight of 0, as an empty one.  Equal scores
    go by the smaller id, a null id first; repeated rows are drawn each for
    itself.  With an empty target all buckets count as equally common in it."""
    packed.short_batches(docs.sparkSession)
    scratch = Scratch(docs.sparkSession, "importance")
    gains = bucket_gains(feature_counts(docs, text_col, most_words), feature_counts(target, text_col, most_words))
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))
    scored = docs.select(F.col(id_col).cast("long").alias("id"), weigh(text_col, gains, most_words).alias("of"))
    scored = scored.select("id", F.col("of.words").alias("words"), F.col("of.features").alias("n_features"), F.col("of.weight").alias("weight"), (F.col("of.weight") + noise).alias("score"))
    scored = scratch.keep(scored.withColumn("row", F.monotonically_increasing_id()))
    total = scored.where(F.col("words") >= least_words).count()
    result = ["id", "n_features", "weight", "score"]
    keyed = scored.where(F.col("words") >= least_words).select(
        *(F.col(c).alias(f"out_{c}") for c in result), (-F.col("score")).alias("low"), F.coalesce("id", F.lit(-(1 << 63))).alias("id"), "row"
    )
    ranked = exact_ranks(keyed, percent * total // 100, total, scratch).select(*(F.col(f"out_{c}").alias(c) for c in result), "rank")
    return ranked.unionByName(scored.where(F.col("words") < least_words).select(*result, F.lit(None).cast("long").alias("rank")))


def target_resample(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts."""
    docs, target = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    return resample(docs, target).withColumnRenamed("id", "doc_id")
