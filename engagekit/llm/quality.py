"""Scoring texts for quality with a regularised quadratic discriminant."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm import packed

#: Kinds of bytes whose shares describe a text; what none of these names is a letter or part of one.
KINDS = {"upper": range(65, 91), "digit": range(48, 58), "space": (9, 11, 12, 13, 32), "line": (10,), "stop": b".?", "comma": b",;:", "shout": b"!", "bar": b"|/\\_<>[]{}", "quote": b"\"'()-", "symbol": b"#$%&*+=@^`~"}
BYTE_KIND = np.zeros(256, np.int64)
for _i, _bytes in enumerate(KINDS.values(), 1):
    BYTE_KIND[list(_bytes)] = _i
N_STATISTICS = len(KINDS) + 5
#: Every text counts as if it went on with so many bytes and words of plain prose, so that a
#: handful of words cannot look extreme.  Shares of the kinds above in such prose:
PAD_BYTES, PAD_WORDS = 120, 20
PROSE = np.array([0.02, 0, 0.14, 0.002, 0.012, 0.01, 0, 0, 0, 0])


def statistics(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row of transformed statistics for each text, all within 0 and 3.
    Shares are square roots, which evens out their variance.  A null text counts
    as empty; an empty text looks like plain prose."""
    data, at = packed.flat(texts)
    out = np.zeros((len(at) - 1, N_STATISTICS))
    for i, j in packed.blocks(at):
        part, cut = data[at[i] : at[j]], at[i : j + 1] - at[i]
        size, n = np.diff(cut), j - i
        text = np.repeat(np.arange(n), size)
        kinds = np.bincount(text * (len(KINDS) + 1) + BYTE_KIND[part], minlength=n * (len(KINDS) + 1)).reshape(n, -1)
        starts, ends, first = packed.words(part, cut)
        count = np.diff(first)
        owner, length = np.repeat(np.arange(n), count), ends - starts
        word = packed.span_hashes(packed.BYTE_VALUES[packed.LOWER[part]], starts, ends)
        by = np.lexsort((word, owner))
        new = np.ones(len(word), bool)
        new[1:] = (word[by][1:] != word[by][:-1]) | (owner[by][1:] != owner[by][:-1])
        again = np.zeros(len(word), bool)
        again[1:] = (word[1:] == word[:-1]) & (owner[1:] == owner[:-1])
        per = lambda values, usual: (np.bincount(owner, values, n) + PAD_WORDS * usual) / (count + PAD_WORDS)
        mean = per(length, 6)
        spread = np.sqrt(np.maximum(0, per(length**2, 50) - mean**2))
        shares = np.sqrt((kinds[:, 1:] + PAD_BYTES * PROSE) / (size + PAD_BYTES)[:, None])
        different = np.bincount(owner[by], new, n)
        more = [np.log1p(mean), np.log1p(spread), np.sqrt((different + PAD_WORDS) / (count + PAD_WORDS)), np.sqrt(per(again, 0)), np.sqrt(per(length <= 3, 0.3))]
        out[i:j] = np.minimum(np.column_stack([shares, *more]), 3)
    return out


@dataclass(frozen=True)
class QualityModel:
    """For each class its share, its mean and the Cholesky factor of its
    covariance; ``share`` is the answer where a class has no example."""

    share: float
    classes: tuple[tuple[float, np.ndarray, np.ndarray], ...]

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        if len(self.classes) < 2:
            return np.full(len(x), self.share)
        density = []
        for share, mean, factor in self.classes:
            z = np.linalg.solve(factor, (x - mean).T)
            density.append(np.log(share) - np.log(np.diag(factor)).sum() - 0.5 * (z**2).sum(axis=0))
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit on every document that has a label of 0 or 1.

    Each class gets its own covariance, shrunk towards that of all classes
    together and towards its diagonal.  Only sums and sums of products leave
    the executors, whatever the number of documents."""
    packed.short_batches(docs.sparkSession)
    marked = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("__id"), F.col(label_col).alias("__label"))
    x = docs.select(F.col(id_col).alias("__id"), text_statistics(F.col(text_col)).alias("x")).join(marked, "__id")
    pairs = [(i, j) for i in range(N_STATISTICS) for j in range(i, N_STATISTICS)]
    sums = x.groupBy("__label").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(F.col("x")[i]) for i in range(N_STATISTICS)]).alias("s"),
        F.array(*[F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in pairs]).alias("ss"),
    ).orderBy("__label").collect()
    total = sum(r.n for r in sums)
    share = next((r.n for r in sums if r["__label"] == 1), 0) / total if total else 0.5
    fitted = []
    for r in sums:
        mean, square = np.array(r.s) / r.n, np.zeros((N_STATISTICS, N_STATISTICS))
        for (i, j), v in zip(pairs, r.ss):
            square[i, j] = square[j, i] = v / r.n
        fitted.append((r.n, mean, square - np.outer(mean, mean)))
    pooled = sum(n * c for n, _, c in fitted) / max(1, total)
    classes = []
    for n, mean, own in fitted:
        c = (1 - shrinkage) * own + shrinkage * pooled
        c = (1 - shrinkage) * c + shrinkage * np.diag(np.diag(c)) + 1e-4 * np.eye(N_STATISTICS)
        classes.append((n / total, mean, np.linalg.cholesky(c)))
    return QualityModel(share, tuple(classes))


def text_statistics(text: Column) -> Column:
    """The statistics of a text as an array column."""

    @F.arrow_udf("array<double>")
    def of(texts: pa.Array) -> pa.Array:
        x = statistics(texts)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * N_STATISTICS, pa.int32()), pa.array(x.ravel()))

    return of(text)


def quality_score(text: Column, model: QualityModel) -> Column:
    """The probability that a text is good (label 1), from the text alone.  A
    null text counts as empty; every text has a score."""

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(statistics(texts)))

    return of(text)


def keep_good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.3, text_col: str = "text", **names: object) -> DataFrame:
    """The rows of docs whose text scores at least ``least``, unchanged."""
    model = fit_quality_model(docs, labels, text_col=text_col, **names)
    return docs.where(quality_score(F.col(text_col), model) >= least)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document.  A fifth of the documents, chosen by
    a checksum of the id, is held out: its labels are never learned from."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_quality_model(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
