"""Near-duplicate texts by SimHash, linked with a self-join of a binary trie."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.functions.components import connected_components
from engagekit.llm import packed
from engagekit.session import Scratch

#: Pairs of trie nodes that are split at once; the rest wait on a stack.
FRONT = 1 << 15


def _shingle_hashes(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 with seed 42 of every shingle, and the text that each is from."""
    starts, ends, first = packed.words(data, at)
    keep = ~packed.SPACES[data]
    clean = np.where(keep, packed.LOWER[data], 32).astype(np.uint8)
    after = ends[ends < len(data)]
    keep[after] = True  # one space behind each word
    new = np.cumsum(keep) - 1
    starts, ends, raw = new[starts], new[ends - 1] + 1, clean[keep].tobytes()
    n = np.diff(first)
    shingles = np.where(n > 0, np.maximum(1, n - length + 1), 0)
    text = np.repeat(np.arange(len(n)), shingles)
    from_ = first[text] + np.arange(len(text)) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    to = np.minimum(from_ + length, first[text + 1]) - 1
    xxh = xxhash.xxh64_intdigest
    return np.array([xxh(raw[a:b], 42) for a, b in zip(starts[from_].tolist(), ends[to].tolist())], np.uint64), text


def fingerprints(docs: DataFrame, id_col: str, text_col: str, length: int) -> DataFrame:
    """(id, fingerprint as a signed 64-bit integer) of every row."""

    def hash_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = packed.flat(batch.column("text"))
            out = np.zeros(len(at) - 1, np.uint64)
            for i, j in packed.blocks(at):
                hashes, text = _shingle_hashes(data[at[i] : at[j]], at[i : j + 1] - at[i], length)
                if not len(hashes):
                    continue
                cuts = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
                ones = np.zeros((len(cuts), 64), np.int64)
                for k in range(8):  # a byte at a time: the bits of all hashes at once would take 64 bytes each
                    bits = np.unpackbits((hashes >> np.uint64(56 - 8 * k)).astype(np.uint8)[:, None], axis=1)
                    ones[:, 8 * k : 8 * k + 8] = np.add.reduceat(bits, cuts, axis=0, dtype=np.int64)
                total = np.diff(np.append(cuts, len(text)))
                out[i + text[cuts]] = np.packbits(2 * ones > total[:, None], axis=1).view(">u8")[:, 0]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(out.view(np.int64))], ["id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(hash_, "id long, fingerprint long")


def linked_in_trie(values: np.ndarray, exact: int, budget: int) -> np.ndarray:
    """Join a binary trie of 64-bit values with itself.

    Two nodes of the same depth are visited together, with the number of bits
    in which their paths differ.  Their children are paired in turn, and a
    pair is dropped once it differs in more than ``budget`` bits, or at all
    within the first ``exact`` bits.  values: sorted and distinct.  Returns for
    each value the index of the first value that it is linked with, directly
    or through others."""
    label = np.arange(len(values))
    whole = np.array([[0, len(values), 0, len(values), 0, 0]])  # from, to, from, to, differing bits, depth
    stack = [whole] if len(values) > 1 else []
    while stack:
        front = stack.pop()
        if len(front) > FRONT:
            stack.append(front[FRONT:])
            front = front[:FRONT]
        a0, a1, b0, b1, wrong, depth = front.T
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if single.any():
            x, y = a0[single], b0[single]
            differ = np.bitwise_count(values[x] ^ values[y])
            near = (x != y) & (differ <= budget)
            if exact:
                near &= (values[x] ^ values[y]) >> np.uint64(64 - exact) == 0
            packed.join_labels(label, x[near], y[near])
            a0, a1, b0, b1, wrong, depth = front[~single].T
        if not len(a0):
            continue
        level = int(depth[0])
        bit = np.uint64(1 << (63 - level))
        # Values are sorted, so within a node those with the bit set come last.
        ones = np.concatenate([[0], np.cumsum((values & bit) != 0)])
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        same = a0 == b0
        pairs = [(a0, am, b0, bm, wrong), (am, a1, bm, b1, wrong), (a0, am, bm, b1, wrong + 1)]
        other = ~same  # a node with itself has each mixed pair once
        pairs.append((am[other], a1[other], b0[other], bm[other], wrong[other] + 1))
        new = np.concatenate([np.stack([*p, np.full(len(p[0]), level + 1)], axis=1) for p in pairs])
        allowed = budget if level >= exact else 0
        new = new[(new[:, 4] <= allowed) & (new[:, 0] < new[:, 1]) & (new[:, 2] < new[:, 3])]
        new = new[~((new[:, 0] == new[:, 2]) & (new[:, 1] - new[:, 0] == 1))]
        if len(new):
            stack.append(new)
    return label


def near_fingerprints(prints: DataFrame, column: str, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints which differ in at
    most ``distance`` bits, directly or through each other.

    The 64 bits are divided into distance + 1 runs.  Two fingerprints within
    the distance agree in at least one run, so for each run a trie that begins
    with it is joined with itself, and only below nodes that agree in that run.
    Those subtries are independent and spread over the cluster.  A task returns
    at most one link for each fingerprint it holds, never all pairs."""
    runs = distance + 1
    cut = [64 * i // runs for i in range(runs + 1)]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        run, value = table.column("run").to_numpy(), table.column("value").to_numpy().view(np.uint64)
        for r in range(runs):
            mine = np.unique(value[run == r])
            label = linked_in_trie(mine, cut[r + 1] - cut[r], distance)
            linked = np.flatnonzero(label != np.arange(len(mine)))
            turn, back = np.uint64(cut[r]), np.uint64((64 - cut[r]) % 64)
            ends = [(v >> turn | v << back if cut[r] else v).view(np.int64) for v in (mine[linked], mine[label[linked]])]
            yield pa.RecordBatch.from_arrays([pa.array(e) for e in ends], ["a", "b"])

    v = F.col(column)
    turned = [
        F.struct(F.lit(r).alias("run"), (F.shiftleft(v, c).bitwiseOR(F.shiftrightunsigned(v, 64 - c)) if c else v).alias("value"))
        for r, c in enumerate(cut[:-1])
    ]
    rows = prints.select(F.explode(F.array(*turned)).alias("t")).select("t.*")
    rows = rows.repartition("run", F.shiftrightunsigned("value", 64 - 64 // runs))
    return rows.mapInArrow(join, "a long, b long")


def group_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 4, distance: int = 4
) -> DataFrame:
    """(id, fingerprint, component): every row with the SimHash of its
    shingles of ``length`` words, and the smallest id among the texts that it
    is linked with through fingerprints at most ``distance`` bits apart.

    A-Z are lower-cased; ASCII white space separates words.  A text with fewer
    words is one shingle.  A null text or one without words has fingerprint 0
    and is linked like any other.  Rows without an id keep a null id; a group
    without any id has a null component.  Copies share a fingerprint and are
    compared once."""
    packed.short_batches(docs.sparkSession)
    scratch = Scratch(docs.sparkSession, "simhash")
    prints = scratch.keep(fingerprints(docs, id_col, text_col, length))
    firsts = scratch.keep(prints.groupBy("fingerprint").agg(F.min("id").alias("first")))
    links = connected_components(near_fingerprints(firsts, "fingerprint", distance), "a", "b")
    grouped = scratch.keep(
        firsts.join(links, firsts["fingerprint"] == links["node"], "left").select(
            "fingerprint", "first", F.coalesce("component", "fingerprint").alias("group")
        )
    )
    least = grouped.groupBy("group").agg(F.min("first").alias("component"))
    groups = scratch.keep(grouped.join(least, "group").select("fingerprint", "component"))
    scratch.drop(firsts, grouped)
    return prints.join(groups, "fingerprint").select("id", "fingerprint", "component")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 4, distance: int = 4) -> DataFrame:
    """The row with the smallest id of each group of near copies, unchanged.
    Rows without an id stay: none of them can stand for a group."""
    groups = group_near_duplicates(docs, id_col, text_col, length, distance)
    gone = Scratch(docs.sparkSession, "simhash").keep(groups.where(F.col("id") != F.col("component")).select(F.col("id").alias("__gone")))
    return docs.join(gone, F.col(id_col).cast("long") == F.col("__gone"), "left_anti")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash of four-word shingles and the smallest
    document id of its group of near copies (four bits or fewer apart)."""
    groups = group_near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )
