"""Near-duplicate embeddings by lattice hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.functions.components import connected_components
from engagekit.functions.joins import hot_key_join
from engagekit.llm import packed
from engagekit.session import Scratch

#: Vectors of a cell that are compared at once; larger cells are cut into blocks.
BLOCK = 2048


def nearest_e8(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of 8 numbers the nearest point of the lattice E8, doubled to
    whole numbers, and the nearest one of the lattice's other half.

    E8 is D8 (whole numbers with an even sum) together with D8 moved by one
    half in every coordinate."""
    found = []
    for shift in (0.0, 0.5):
        y = x - shift
        point = np.rint(y)
        rest = y - point
        odd = np.flatnonzero(point.sum(axis=1) % 2)
        worst = np.abs(rest[odd]).argmax(axis=1)
        point[odd, worst] += np.where(rest[odd, worst] >= 0, 1, -1)
        found.append(point + shift)
    far = [((x - p) ** 2).sum(axis=1) for p in found]
    first = (far[0] <= far[1])[:, None]
    return (2 * np.where(first, *found)).astype(np.int64), (2 * np.where(first, *found[::-1])).astype(np.int64)


def cells(x: np.ndarray, tables: int, blocks: int, scale: float, seed: int = 7) -> np.ndarray:
    """The cells of each unit vector: in every table its own one and, for each
    block of eight projections, the neighbour across the nearest border."""
    rng = np.random.default_rng(seed)
    out = []
    for table in range(tables):
        points = []
        for _ in range(blocks):
            axes = rng.standard_normal((x.shape[1], 8)) * scale
            points.append(nearest_e8(x @ axes + rng.random(8)))
        for other in range(blocks + 1):
            key = np.full(len(x), np.uint64(table + 1))
            for b, (own, near) in enumerate(points):
                for c in (near if other == b + 1 else own).T:
                    key = packed.scramble(key * np.uint64(packed.BASE) + c.astype(np.uint64))
            out.append(key)
    return np.column_stack(out)


def _compare(rows: pa.Table, least: float, width: int) -> pa.Table | None:
    """Links within one cell, or between two blocks of it.  A pair counts only
    in the least cell that it shares, so it counts once over all tables."""
    unit = _matrix(rows.column("unit"))
    mine = _matrix(rows.column("cells")).view(np.uint64)
    part, i, j = (rows.column(c).to_numpy() for c in ("part", "i", "j"))
    here = rows.column("cell").to_numpy().view(np.uint64)[0]
    a, b = np.flatnonzero(part == i[0]), np.flatnonzero(part == j[0])
    x, y = np.nonzero(unit[a] @ unit[b].T >= least)
    x, y = a[x], b[y]
    if i[0] == j[0]:
        x, y = x[x < y], y[x < y]
    if not len(x):
        return None
    copies, links = rows.column("copies").to_numpy(), np.zeros(len(part), np.int64)
    for s in range(0, len(x), 1 << 14):
        p, q = x[s : s + (1 << 14)], y[s : s + (1 << 14)]
        u, v = mine[p].reshape(len(p), -1, width, 1), mine[q].reshape(len(q), -1, 1, width)
        first = np.where(u == v, u, np.uint64(2**64 - 1)).reshape(len(p), -1).min(axis=1) == here
        np.add.at(links, p[first], copies[q[first]])
        np.add.at(links, q[first], copies[p[first]])
    label = np.arange(len(part))
    packed.join_labels(label, x, y)
    ids = rows.column("id").to_numpy()
    some = (links > 0) | (label != np.arange(len(part)))
    return pa.table({"id": ids[some], "links": links[some], "root": ids[label[some]]})


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def link_near_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", least: float = 0.93,
    tables: int = 10, blocks: int = 2, scale: float = 0.6,
) -> DataFrame:
    """(id, links, component): for every row the number of other rows of the
    same label with a cosine of at least ``least``, and the smallest id that
    such links lead to.

    Random projections of each vector are decoded to points of the lattice E8,
    ``blocks`` of them for a cell, in several tables.  A vector also enters the
    cells across its nearest borders.  Vectors that share a cell are compared
    in double precision.  With these settings at least 9 of 10 pairs at 0.93
    meet, and nearly all closer ones; more blocks make cells smaller, more
    tables find more.

    Equal vectors are compared once and counted as often as they occur.  A large
    cell is cut into blocks that are compared pair by pair in separate tasks.
    Rows without a label, and vectors that are null, empty or zero or hold null,
    NaN or infinity, have no links.  Vectors of different lengths never link.
    Rows that repeat an id are counted each; rows without an id get no answer."""
    spark = vectors.sparkSession
    scratch = Scratch(spark, "lattice")
    v = F.col(vector_col).cast("array<double>")
    every = vectors.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), v.alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    # The squares of extreme values have no double; their vectors are scaled, which keeps every cosine.
    largest = F.array_max(F.transform("v", F.abs))
    extreme = ~norm.between(1e-100, 1e100) & (largest > 0) & (largest < float("inf"))
    every = every.withColumn("v", F.when(extreme, F.transform("v", lambda x: x / largest)).otherwise(F.col("v")))
    sound = F.col("label").isNotNull() & ~F.exists("v", lambda x: x.isNull() | F.isnan(x)) & (norm > 0) & (norm < float("inf"))
    kept = scratch.keep(every.where(sound).groupBy("label", "v").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")))

    def hash_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("v")
            length = lists.value_lengths().to_numpy()
            for n in np.unique(length):
                rows = batch.filter(pa.array(length == n))
                x = rows.column("v").flatten().to_numpy().reshape(-1, n)
                x = x / np.linalg.norm(x, axis=1, keepdims=True)
                mine = packed.scramble(cells(x, tables, blocks, scale) + rows.column("label").to_numpy().view(np.uint64)[:, None])
                at = lambda w: pa.array(np.arange(len(x) + 1, dtype=np.int32) * w)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), rows.column("copies"), pa.ListArray.from_arrays(at(n), pa.array(x.ravel())), pa.ListArray.from_arrays(at(mine.shape[1]), pa.array(mine.view(np.int64).ravel()))],
                    ["id", "copies", "unit", "cells"],
                )

    # The label is part of a cell's key, so vectors of different labels never meet.
    units = kept.select(F.col("first").alias("id"), "copies", F.xxhash64("label", F.size("v")).alias("label"), "v")
    units = scratch.keep(units.mapInArrow(hash_, "id long, copies long, unit array<double>, cells array<long>"))
    members = units.select("id", F.explode("cells").alias("cell"))
    crowded = scratch.keep(members.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))
    parts = F.ceil(F.col("n") / BLOCK).cast("long")
    part = F.pmod(F.xxhash64("id"), parts)
    members = members.join(crowded, "cell").select("id", "cell", part.alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("with"))
    members = members.select("id", "cell", "part", F.least("part", "with").alias("i"), F.greatest("part", "with").alias("j"))
    group = ["cell", "i", "j"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def solve(table: pa.Table, last: bool) -> Iterator[pa.RecordBatch]:
            keys = np.column_stack([table.column(c).to_numpy() for c in group])
            cuts = np.concatenate([[0], np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, [len(keys)]])
            for a, b in zip(cuts[:-1], cuts[1:] if last else cuts[1:-1]):
                if b - a > 1 and (out := _compare(table.slice(a, b - a), least, blocks + 1)):
                    yield from out.to_batches()
            if not last:
                held[:] = table.slice(cuts[-2]).to_batches()

        for batch in batches:
            held.append(batch)
            yield from solve(pa.Table.from_batches(held), False)
        if held:
            yield from solve(pa.Table.from_batches(held), True)

    together = members.join(units, "id").repartition(*group).sortWithinPartitions(*group)
    found = scratch.keep(together.mapInArrow(compare, "id long, links long, root long"))
    components = connected_components(found.where(F.col("links") >= 0), "id", "root")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    answer = kept.withColumnRenamed("first", "id").join(links, "id", "left").join(components, F.col("id") == F.col("node"), "left")
    answer = scratch.keep(answer.select(
        "id", "copies", F.when(F.col("copies") > 1, F.col("v")).alias("v"), "label",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", F.col("id")).alias("component"),
    ))
    # Copies look up the answer of their vector; it is the same for all of them.
    key = F.xxhash64("label", "v").alias("key")
    shared = answer.where("copies > 1").select(key, F.col("label").alias("its_label"), F.col("v").alias("its_v"), "links", "component")
    copies = hot_key_join(every.where(sound).select("id", "label", "v", key), shared, "key").where((F.col("label") == F.col("its_label")) & (F.col("v") == F.col("its_v")))
    columns = ["id", "links", "component"]
    answer = answer.where("copies = 1").select(columns).unionByName(copies.select(columns))
    alone = every.where(~F.coalesce(sound, F.lit(False))).select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("component"))
    return answer.unionByName(alone)


def near_vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of near duplicates of the same label,
    their group, and whether it is the one to keep."""
    found = link_near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.select(F.col("id").alias("vec_id"), F.col("links").alias("n_links"), F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))
