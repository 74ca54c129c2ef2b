"""The language of a text, from a bidirectional gated recurrent network.

The network reads bytes in both directions and says for every position how
likely each language is there; the mean over a text's letters is its answer.
Texts are cut into windows that are read side by side, so that one step of the
network is a few array operations for a thousand windows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.functions.ranking import top_k_per_group
from engagekit.llm import packed

#: Bytes that are read in one go.  The network starts anew in each window.
WINDOW = 64
#: Windows that are read side by side.
WIDTH = 1024
#: Numbers that the network remembers in each direction.
UNITS = 8
#: Bytes that are a letter or part of one, which are those that count.
LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
UNKNOWN = "und"


def _windows(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts that lie back to back as (bytes of each window, text of each window).
    The end of a text is filled up with zeros."""
    n = -(-np.diff(at) // WINDOW)
    text = np.repeat(np.arange(len(n)), n)
    start = at[text] + WINDOW * (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n))
    place = start[:, None] + np.arange(WINDOW)
    x = np.concatenate([data, np.zeros(WINDOW, np.uint8)])[place]
    x[place >= at[text + 1][:, None]] = 0
    return x, text


@dataclass
class Reader:
    """One direction: what each byte adds to the three gates, what the memory
    adds, and what the memory says about each language."""

    byte: np.ndarray  # (3 * UNITS, 256)
    memory: np.ndarray  # (3 * UNITS, UNITS)
    out: np.ndarray  # (languages, UNITS)

    def step(self, x: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next memory after bytes x, and what its gradient needs."""
        a, q = np.take(self.byte, x, axis=1, mode="clip"), self.memory @ h
        gates = a[: 2 * UNITS]
        gates += q[: 2 * UNITS]
        gates *= np.float32(0.5)
        np.tanh(gates, out=gates)  # the logistic function of twice the value
        gates *= np.float32(0.5)
        gates += np.float32(0.5)
        reset, keep, new = gates[:UNITS], gates[UNITS:], a[2 * UNITS :]
        new += reset * q[2 * UNITS :]
        np.tanh(new, out=new)
        after = h - new
        after *= keep
        after += new
        return after, reset, keep, new, q[2 * UNITS :]

    def gradient(self, x: np.ndarray, steps: list[tuple[np.ndarray, ...]], d_out: np.ndarray) -> Reader:
        """Backpropagation through time; x: (steps, windows), d_out: (languages, steps, windows)."""
        d_gates, d_memory = np.empty((len(x), len(self.byte), x.shape[1]), np.float32), np.zeros_like(self.memory)
        d_say, d_h = np.zeros_like(self.out), np.zeros_like(steps[0][0])
        for t in range(len(x) - 1, -1, -1):
            after, reset, keep, new, q = steps[t]
            before = steps[t - 1][0] if t else np.zeros_like(after)
            d_say += d_out[:, t] @ after.T
            d_h = d_h + self.out.T @ d_out[:, t]
            d_new = d_h * (1 - keep) * (1 - new**2)
            d_reset = d_new * q * reset * (1 - reset)
            d_keep = d_h * (before - new) * keep * (1 - keep)
            d_gates[t] = np.concatenate([d_reset, d_keep, d_new])
            d_q = np.concatenate([d_reset, d_keep, d_new * reset])
            d_memory += d_q @ before.T
            d_h = d_h * keep + self.memory.T @ d_q
        d_byte = np.stack([np.bincount(x.ravel(), d_gates[:, i].ravel(), 256) for i in range(3 * UNITS)])
        return Reader(d_byte, d_memory, d_say)

    def weights(self) -> list[np.ndarray]:
        return [self.byte, self.memory, self.out]


@dataclass
class LanguageModel:
    """The languages in order, a reader for each direction and the usual share of each language."""

    languages: list[str]
    forth: Reader
    back: Reader
    bias: np.ndarray

    def label(self, x: np.ndarray) -> np.ndarray:
        """The chance of each language at every position of x: (languages, steps, windows)."""
        says = np.repeat(self.bias, x.size).reshape(-1, *x.shape)
        for reader, rows in ((self.forth, range(len(x))), (self.back, range(len(x) - 1, -1, -1))):
            h = np.zeros((UNITS, x.shape[1]), np.float32)
            for k in rows:
                h = reader.step(x[k], h)[0]
                says[:, k] += reader.out @ h
        return chances(says)

    def predict(self, texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language of each text by its number, and its chance."""
        data, at = packed.flat(texts)
        best, score = np.zeros(len(at) - 1, np.int64), np.zeros(len(at) - 1)
        for i, j in packed.blocks(at, 1 << 19):
            x, text = _windows(data[at[i] : at[j]], at[i : j + 1] - at[i])
            sums, letters = np.zeros((len(self.languages), j - i)), np.zeros(j - i)
            for k in range(0, len(x), WIDTH):
                part, owner = np.ascontiguousarray(x[k : k + WIDTH].T), text[k : k + WIDTH]
                counts = LETTERS[part]
                letters += np.bincount(owner, counts.sum(axis=0), j - i)
                sums += [np.bincount(owner, c, j - i) for c in (self.label(part) * counts).sum(axis=1)]
            mean = sums / np.maximum(1, letters)
            best[i:j], score[i:j] = mean.argmax(axis=0), mean.max(axis=0)
        return best, np.clip(score, 0, 1)


def chances(values: np.ndarray) -> np.ndarray:
    """Values to shares of one, along the first axis."""
    values = np.exp(values - values.max(axis=0))
    return values / values.sum(axis=0)


def train(texts: list[str], languages: list[str], steps: int = 600, batch: int = 256, rate: float = 0.02, seed: int = 7) -> LanguageModel:
    """Fit a network to texts of up to a window each, and the language of each.
    Without texts it knows no language."""
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    readers = [Reader(draw(3 * UNITS, 256), draw(3 * UNITS, UNITS), draw(len(names), UNITS)) for _ in range(2)]
    model = LanguageModel(names, *readers, np.zeros(len(names), np.float32))
    if not texts:
        return model
    x = np.stack([np.frombuffer(t.encode()[:WINDOW].ljust(WINDOW, b"\0"), np.uint8) for t in texts], axis=1)
    wanted = np.array([names.index(v) for v in languages])
    weights = [*readers[0].weights(), *readers[1].weights(), model.bias]
    moments = [(np.zeros(w.shape), np.zeros(w.shape)) for w in weights]
    rounds = -(-len(wanted) // batch)
    for done in range(1, steps + 1):
        if done % rounds == 1 or rounds == 1:
            order = rng.permutation(len(wanted))
        rows = order[(done - 1) % rounds :: rounds]
        part = x[:, rows]
        ways = part, part[::-1]
        memories: list[list] = [[], []]
        for reader, way, of in zip(readers, ways, memories):
            h = np.zeros((UNITS, len(rows)), np.float32)
            for letters in way:
                of.append(reader.step(letters, h))
                h = of[-1][0]
        forth, back = (np.stack([reader.out @ s[0] for s in of], axis=1) for reader, of in zip(readers, memories))
        error = chances(forth + back[:, ::-1] + model.bias[:, None, None])
        error[wanted[rows], :, np.arange(len(rows))] -= 1
        counts = LETTERS[part]
        error *= (counts / np.maximum(1, counts.sum(axis=0)) / len(rows)).astype(np.float32)
        found = [g for reader, way, of, e in zip(readers, ways, memories, (error, error[:, ::-1])) for g in reader.gradient(way, of, e).weights()]
        for w, g, (m, v) in zip(weights, [*found, error.sum(axis=(1, 2))], moments):  # Adam
            m += 0.1 * (g - m)
            v += 0.01 * (g**2 - v)
            w -= rate * (1 - done / (steps + 1)) * (m / (1 - 0.9**done)) / (np.sqrt(v / (1 - 0.99**done)) + 1e-8)
    return model


def learn_languages(docs: DataFrame, per_language: int = 4000, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Train on up to ``per_language`` windows of each language, chosen by a hash;
    each document offers four, which start anywhere in its text.  Rows without a
    language or without a letter are left out, and copies count once.

    Only hashes in a range that has about as many documents are looked at, so that
    the choice costs the same for any number of documents."""
    text, lang = F.col(text_col), F.col(lang_col)
    known = docs.where(lang.isNotNull())
    # One row for each language, so that no text is shuffled before the choice.
    many = known.groupBy(lang.alias("lang")).agg((per_language / F.count(F.lit(1))).alias("share"))
    start = lambda k: F.pmod(F.xxhash64(text, F.lit(k)), F.greatest(F.lit(1), F.length(text) - WINDOW // 2)).cast("int") + 1
    windows = F.array(*[text.substr(start(k), F.lit(WINDOW)) for k in range(4)])
    near = known.select(lang.alias("lang"), F.xxhash64(text).alias("h"), windows.alias("windows")).join(F.broadcast(many), "lang").where(F.abs(F.col("h") / float(1 << 63)) < F.col("share"))
    near = near.select("lang", "h", F.explode("windows").alias("text")).where(has_letter("text")).distinct()
    rows = sorted(top_k_per_group(near, ["lang"], [F.col("h"), F.col("text")], per_language).select("lang", "text").collect())
    return train([r.text for r in rows], [r.lang for r in rows])


def has_letter(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def language(text_col: str, model: LanguageModel) -> Column:
    """A struct (lang, score) for each text: its likeliest language and how likely
    it is.  Texts that are null or have no letter are ``UNKNOWN`` with a score of
    0, and so is every text if no language was learned."""

    @F.arrow_udf("struct<lang: string, score: double>")
    def of(texts: pa.Array) -> pa.Array:
        best, score = model.predict(texts)
        return pa.StructArray.from_arrays([pa.array(model.languages, pa.string()).take(pa.array(best)), pa.array(score)], ["lang", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(has_letter(text_col), of(F.col(text_col))).otherwise(unknown) if model.languages else unknown


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document.  A fifth of the documents, chosen by a
    checksum of the id, is held out: its languages are never learned from."""
    packed.short_batches(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language("text", model).alias("of"))
    return found.select("doc_id", "held_out", F.col("of.lang").alias("lang_pred"), F.col("of.score").alias("score"))
