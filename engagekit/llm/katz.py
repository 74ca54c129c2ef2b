"""A Katz backoff language model over word pairs, and the scores it gives.

Pairs and the occurrences to be scored are many times the size of the text if
each is a row.  They travel as packed arrays instead: one row holds all pairs of
a block of documents that belong to one shard.

With P1 the probability of a word by itself and a(h) the backoff weight after h,
log P(w | h) is

    log P1(w) + log a(h) + gain(h, w)

where the gain is 0 for a pair that the model doesn't know.  Every token of a
text is followed by another, if its end also counts as what comes before its
first word.  So a text's score is a sum over its pairs: of what the first word
adds, log P1 and log a, and of the gain.

The pairs are scored in a few passes, each for a part of all first words, so that
only that part of the occurrences is on disk at a time."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm import packed
from engagekit.session import Scratch

#: The end of a text, a token like any word.  It also stands before the first word.
END = np.uint64(0x5DEECE66D1234567)
#: Counts above this are taken as they are; lower ones are discounted.
LARGEST_DISCOUNTED = 5
#: So many of the most frequent words are known wherever a text is read.  Their pairs are
#: dealt out one by one, those of other words together.
FREQUENT = 1 << 17
#: Parts of the first words that are scored one after the other.
PASSES = 3
#: Tokens of the corpus for each shard.
SHARD = 1 << 22
#: What the packed arrays of each column hold.
KINDS = {c: np.uint64 for c in ("before", "word", "pair", "keys", "histories")} | {c: np.int16 for c in ("owner", "history_owner")} | {"seen": np.int32, "n": np.int64, "word_n": np.int64, "sums": np.float64}
#: Bytes of text whose pairs are counted together.
BLOCK = 1 << 20


def _tokens(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of texts as (first text, last, words, owner), each text closed by END."""
    data, at = packed.flat(column)
    for i, j in packed.blocks(at, BLOCK):
        part = packed.LOWER[data[at[i] : at[j]]]
        starts, ends, first = packed.words(part, at[i : j + 1] - at[i])
        words = np.insert(packed.span_hashes(packed.BYTE_VALUES[part], starts, ends), first[1:], END)
        yield i, j, words, np.repeat(np.arange(j - i), np.diff(first) + 1)


def _before(words: np.ndarray) -> np.ndarray:
    """The word before each."""
    return np.concatenate([[END], words[:-1]])


def _pair(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A key for two words together."""
    return packed.scramble(before * np.uint64(packed.BASE) + words)


def _part(before: np.ndarray) -> np.ndarray:
    return (before >> np.uint64(40)) % np.uint64(PASSES)


def _dealt(shards: int, columns: dict[str, tuple[np.ndarray, list[np.ndarray]]]) -> tuple[np.ndarray, list[pa.Array]]:
    """Arrays as one list for each shard that has values: the shards, and a column
    of lists for each array.  Each name has keys, which decide the shard, and
    the arrays that go with them."""
    lists, sizes = [], []
    for keys, arrays in columns.values():
        shard = keys % np.uint64(shards)
        order = np.argsort(shard.astype(np.int16) if shards < 1 << 15 else shard, kind="stable")
        sizes.append(np.bincount(shard.astype(np.int64), minlength=shards))
        lists.append([a[order] for a in arrays])
    used = np.flatnonzero(sum(sizes))
    return used, [_lists(a, np.concatenate([[0], np.cumsum(size[used])])) for size, arrays in zip(sizes, lists) for a in arrays]


def _lists(values: np.ndarray, at: np.ndarray) -> pa.Array:
    """Packed arrays: the bytes of values[at[i]:at[i + 1]] for each i."""
    ends = pa.py_buffer((at * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, ends, pa.py_buffer(np.ascontiguousarray(values))])


def _values(table: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    """All packed arrays of a column, one after the other."""
    data, at = packed.flat(table.column(column))
    return data[at[0] : at[-1]].view(KINDS[column])


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys are in a sorted table, and where these are."""
    if not len(table):
        return np.zeros(len(keys), bool), np.zeros(0, np.int64)
    place = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    known = table[place] == keys
    return known, place[known]


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all texts; a word is known by its 64-bit hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, _, words, _ in _tokens(batch.column("text")):
                held.append(words)
                size += len(words)
                if size > SHARD:
                    yield counted(held)
                    held, size = [], 0
        if held:
            yield counted(held)

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        word, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def pair_counts(texts: DataFrame, often: np.ndarray, often_n: np.ndarray, shards: int) -> DataFrame:
    """How often each word follows each other word, as lists for each part of the
    first words: (part, before, pair, n, word_n, times).  ``pair`` is the key of
    both words, ``word_n`` how often the second word occurs, and ``times`` how many
    pairs of the row occur once, twice and so on.

    All pairs that end with a rare word meet in one shard, so its own count is
    their sum; those that end with one of the words ``often`` are spread."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, words, _ in _tokens(batch.column("text")):
                before = _before(words)
                pair, first, n = np.unique(_pair(before, words), return_index=True, return_counts=True)
                before, word = before[first], words[first]
                shard, lists = _dealt(shards, {"pairs": (np.where(_find(often, word)[0], pair, word), [before, word, n.astype(np.int32)])})
                yield pa.RecordBatch.from_arrays([pa.array(shard, pa.int32()), *lists], ["shard", "before", "word", "seen"])

    def merge(group: pa.Table) -> pa.Table:
        before, word, n = (_values(group, c) for c in ("before", "word", "seen"))
        pair = _pair(before, word)
        order = np.argsort(pair)
        cuts = np.flatnonzero(np.concatenate([[True], pair[order][1:] != pair[order][:-1]]))
        n, kept = np.add.reduceat(n[order].astype(np.int64), cuts), order[cuts]
        before, word, pair = before[kept], word[kept], pair[kept]
        _, own = np.unique(word, return_inverse=True)
        word_n = np.bincount(own, n).astype(np.int64)[own]
        known, place = _find(often, word)
        word_n[known] = often_n[place]
        part = _part(before)
        order = np.argsort(part, kind="stable")
        at = np.searchsorted(part[order], np.arange(PASSES + 1))
        times = [np.bincount(n[order[i:j]][n[order[i:j]] <= LARGEST_DISCOUNTED + 1], minlength=LARGEST_DISCOUNTED + 2)[1:] for i, j in zip(at, at[1:])]
        lists = [_lists(a[order], at) for a in (before, pair, n, word_n)]
        return pa.table([pa.array(range(PASSES), pa.int32()), *lists, pa.array(times, pa.list_(pa.int64()))], ["part", "before", "pair", "n", "word_n", "times"])

    parts = texts.select("text").mapInArrow(collect, "shard int, before binary, word binary, seen binary")
    return parts.groupBy("shard").applyInArrow(merge, "part int, before binary, pair binary, n binary, word_n binary, times array<long>")


def good_turing(times: dict[int, int]) -> list[float]:
    """The share that a count of 1, 2, ... LARGEST_DISCOUNTED keeps, from how
    many items were seen 1, 2, ... times.  Where the data is too small for the
    estimate to lie between 0 and 1, half an occurrence is taken off instead."""
    k = LARGEST_DISCOUNTED
    once = times.get(1, 0)
    top = (k + 1) * times.get(k + 1, 0) / once if once else 1.0
    kept = []
    for r in range(1, k + 1):
        here = times.get(r, 0)
        share = ((r + 1) * times.get(r + 1, 0) / here / r - top) / (1 - top) if here and top != 1 else 0.0
        kept.append(share if 0 < share < 1 else (r - 0.5) / r)
    return kept


def _discounted(n: np.ndarray, shares: list[float]) -> np.ndarray:
    return n * np.array([0.0, *shares, 1.0])[np.minimum(n, len(shares) + 1)]


@dataclass(frozen=True)
class Chances:
    """What single words have, and how pairs are discounted."""

    total: int
    types: int
    unknown: float
    scale: float
    word_shares: list[float]
    pair_shares: list[float]

    def alone(self, n: np.ndarray) -> np.ndarray:
        """P1 of words that occur n times."""
        return _discounted(n, self.word_shares) * self.scale

    def after(self, n: np.ndarray, mass: np.ndarray, followers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For words that occur n times, with the discounted count of their pairs and
        the P1 of all that follow them: what the word adds to a score, and what
        it adds to the gain of its pairs."""
        rest = np.maximum(1 - mass / n, 1 / (n + 1))  # left for pairs that the model doesn't know
        backoff = np.log10(rest) - np.log10(1 - followers)
        return np.log10(self.alone(n)) + backoff, np.log10((1 - rest) / mass) - backoff


def good_turing_of(times: DataFrame) -> list[float]:
    """Discounts from a column of lists: how many items occur once, twice and so on."""
    rows = times.select(F.posexplode("times").alias("n", "times")).groupBy("n").agg(F.sum("times").alias("times")).collect()
    return good_turing({r.n + 1: r.times for r in rows})


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with a model trained on the rows where ``train`` holds:
    (id, n_tokens, n_known, train_tokens, base_score, score), in log10.

    Tokens are the words of the text, split at ASCII white space and with A-Z
    lower-cased, and its end.  ``base_score`` adds one to the count of every
    word.  Unknown words share the probability that discounting took from known
    ones, and the probabilities after any word sum to 1.

    A null text is an empty one and has its end as only token.  Rows that share
    an id, or have none, get the mean of their scores.  Without any training
    text every token is unknown, with probability 1."""
    spark = docs.sparkSession
    packed.short_batches(spark)
    scratch = Scratch(spark, "katz")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), train.alias("train"))
    training = texts.where("train")
    words = scratch.keep(word_counts(training))
    times = {r.n: r.times for r in words.where(F.col("n") <= LARGEST_DISCOUNTED + 1).groupBy("n").agg(F.count(F.lit(1)).alias("times")).collect()}
    shares = good_turing(times)
    total, types = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    mass = total - sum(n * (1 - share) * times.get(n, 0) for n, share in enumerate(shares, 1))
    # What discounting took off goes to unknown words, at least as much as one occurrence.
    unknown = max(1 - mass / total, 1 / (total + 1)) if total else 1.0
    top = scratch.keep(words.orderBy(F.desc("n"), "word").limit(FREQUENT)).toPandas()
    scratch.drop(words)
    often = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(often)
    often, often_n = often[order], top["n"].to_numpy(np.int64)[order]

    shards = max(1, total // SHARD)
    # All parts are counted at once, so each shard of the counts is a part of one below.
    pairs = scratch.keep(pair_counts(training, often, often_n, PASSES * shards), by="part")
    model = Chances(total, types, math.log10(unknown), (1 - unknown) / mass if mass else 0.0, shares, good_turing_of(pairs))

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The discounted count and the followers' P1 of the frequent words."""
        sums = np.zeros((2, len(often)))
        for batch in batches:
            before, n, word_n = (_values(batch, c) for c in ("before", "n", "word_n"))
            known, place = _find(often, before)
            for row, add in zip(sums, (_discounted(n[known], model.pair_shares), model.alone(word_n[known]))):
                row += np.bincount(place, add, len(often))
        used = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, sums[:, used])], ["i", "mass", "followers"])

    sums = pairs.select("before", "n", "word_n").mapInArrow(sum_up, "i long, mass double, followers double").groupBy("i").agg(F.sum("mass").alias("mass"), F.sum("followers").alias("followers"))
    sums = sums.toPandas().sort_values("i")
    often_adds, often_gain = model.after(often_n, sums["mass"].to_numpy(), sums["followers"].to_numpy())
    often_adds = np.stack([often_adds, np.log10(often_n + 1), np.ones(len(often))])

    def deal_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, *more = (_values(batch, c) for c in ("before", "pair", "n", "word_n"))
            shard, lists = _dealt(shards, {"pairs": (np.where(_find(often, before)[0], more[0], before), [before, *more])})
            yield pa.RecordBatch.from_arrays([pa.array(shard, pa.int32()), *lists], ["shard", "before", "pair", "n", "word_n"])

    def deal_texts(part: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Sums for frequent first words; all pairs, and the other first words, by shard."""
            for batch in batches:
                for i, j, words, owner in _tokens(batch.column("text")):
                    before = _before(words)
                    here = _part(before) == part
                    before, owner = before[here], owner[here].astype(np.int16)
                    pair = _pair(before, words[here])
                    known, place = _find(often, before)
                    sums = [*(np.bincount(owner[known], add[place], j - i) for add in often_adds), np.bincount(owner, minlength=j - i).astype(float)]
                    ids = batch.column("id").slice(i, j - i)
                    named = packed.scramble(ids.fill_null(0).to_numpy().view(np.uint64)).sum(keepdims=True)
                    block = packed.scramble(words.sum(keepdims=True) + named).view(np.int64)
                    shard, lists = _dealt(shards, {
                        "pairs": (np.where(known, pair, before), [pair, owner]), "histories": (before[~known], [before[~known], owner[~known]]),
                    })
                    n = len(shard)
                    yield pa.RecordBatch.from_arrays([pa.array(shard, pa.int32()), pa.array(block.repeat(n)), *lists, pa.nulls(n, pa.list_(pa.int64())), pa.nulls(n, pa.binary())], columns)
                    nothing = [pa.nulls(1, c.type) for c in lists]
                    own = [pa.array([ids.to_pylist()], pa.list_(pa.int64())), pa.array([np.concatenate(sums).tobytes()])]
                    yield pa.RecordBatch.from_arrays([pa.array(block.view(np.uint64) % np.uint64(shards), pa.int32()), pa.array(block), *nothing, *own], columns)

        return deal

    def add_up(rows: pa.Table, known: pa.Table) -> pa.Table:
        """What the pairs of one shard add to the texts of each block."""
        before, pair, n, word_n = (_values(known, c) for c in ("before", "pair", "n", "word_n"))
        mass, followers = _discounted(n, model.pair_shares), model.alone(word_n)
        history, own = np.unique(before, return_inverse=True)
        often_here = np.bincount(own, n, len(history)).astype(np.int64)
        adds, gain = model.after(often_here, *(np.bincount(own, c, len(history)) for c in (mass, followers)))
        adds = np.stack([adds, np.log10(often_here + 1), np.ones(len(history))])
        frequent, place = _find(often, history)
        gain[frequent] = often_gain[place]  # their other pairs are in other shards
        gains = np.log10(mass) - np.log10(followers) + gain[own]
        order = np.argsort(pair)
        pair, gains = pair[order], gains[order]
        blocks, ids, sums = [], [], []
        for row in range(len(rows)):
            get = lambda c: np.frombuffer(rows.column(c)[row].as_buffer(), KINDS[c])
            named = rows.column("ids")[row]
            ids.append(named.values if named.is_valid else None)
            if named.is_valid:
                sums.append(rows.column("sums")[row].as_py())
            else:
                owner, other = get("owner"), get("history_owner")
                texts = int(max(owner.max(initial=-1), other.max(initial=-1))) + 1
                hit, place = _find(pair, get("keys"))
                value = np.bincount(owner[hit], gains[place], texts)
                hit, place = _find(history, get("histories"))
                more = [np.bincount(other[hit], a[place], texts) for a in adds]
                sums.append(np.concatenate([value + more[0], *more[1:], np.zeros(texts)]).tobytes())
            blocks.append(rows.column("block")[row].as_py())
        return pa.table([pa.array(blocks, pa.int64()), pa.array(ids, pa.list_(pa.int64())), pa.array(sums, pa.binary())], ["block", "ids", "sums"])

    def total_up(parts: pa.Table) -> pa.Table:
        """Add up what all shards say about the texts of a block."""
        named = [i.values for i in parts.column("ids") if i.is_valid]
        sums = np.zeros((4, len(named[0])))
        for part in parts.column("sums"):
            values = np.frombuffer(part.as_buffer()).reshape(4, -1)
            sums[:, : values.shape[1]] += values
        return pa.table([named[0], *map(pa.array, sums / len(named))], names)  # blocks that are equal share a name

    columns = ["shard", "block", "keys", "owner", "histories", "history_owner", "ids", "sums"]
    names = ["id", "value", "base", "known", "tokens"]
    done = []
    for part in range(PASSES):
        sent = texts.select("id", "text").mapInArrow(
            deal_texts(part), "shard int, block long, keys binary, owner binary, histories binary, history_owner binary, ids array<long>, sums binary"
        )
        known = pairs.where(F.col("part") == part).select("before", "pair", "n", "word_n").mapInArrow(deal_pairs, "shard int, before binary, pair binary, n binary, word_n binary")
        sums = sent.groupBy("shard").cogroup(known.groupBy("shard")).applyInArrow(add_up, "block long, ids array<long>, sums binary")
        done.append(scratch.keep(sums.groupBy("block").applyInArrow(total_up, "id long, value double, base double, known double, tokens double")))
    scratch.drop(pairs)
    # Each pass has every text once, so that the mean over passes is a part of the sum.
    sums = reduce(DataFrame.unionByName, done).groupBy("id").agg(*[(F.avg(c) * PASSES).alias(c) for c in names[1:]])
    scores = scratch.keep(sums.select(
        "id", F.round("tokens").cast("long").alias("n_tokens"), F.round("known").cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("tokens") * F.lit(math.log10(total + types + 1))).alias("base_score"),
        (F.col("value") + (F.col("tokens") - F.col("known")) * F.lit(model.unknown)).alias("score"),
    ))
    scratch.drop(*done)
    return scores


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document under a model that has not seen
    a seventh of them, chosen by a checksum of the id."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = lambda c: F.crc32(F.col(c).cast("string").cast("binary")) % 7 == 2
    scores = score_texts(docs, ~held_out("doc_id"))
    return scores.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
