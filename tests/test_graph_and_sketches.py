"""Iterative graph jobs against brute force, and sketches against their
stated error bounds."""

from __future__ import annotations

import glob
from urllib.parse import urlparse

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from engagekit.operators import approx, graph
from engagekit.plans import jobs
from engagekit.session import work_dir
from tests.conftest import data_dir


def _edges(folder: str) -> list[tuple[int, int]]:
    return duckdb.connect().execute(
        f"SELECT DISTINCT follower_id, followee_id FROM '{folder}/follows.parquet' "
        "WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL"
    ).fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_components_match_union_find(spark, folder):
    path = data_dir(folder)
    parent: dict[int, int] = {}

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in _edges(path):
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members: dict[int, list[int]] = {}
    for v in parent:
        members.setdefault(find(v), []).append(v)
    expected = {v: (min(m), len(m)) for m in members.values() for v in m}
    got = {r.user_id: (r.component_id, r.component_size) for r in jobs.follow_graph_components_job(spark, path).collect()}
    assert got == expected


def test_pagerank_matches_exact_fixed_point(spark):
    path = data_dir("sf0.001")
    e = [(a, b) for a, b in _edges(path) if a != b]
    nodes = sorted({a for a, _ in e} | {b for _, b in e})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for a, _ in e:
        out[idx[a]] += 1
    m = np.zeros((n, n))
    for a, b in e:
        m[idx[b], idx[a]] += 1 / out[idx[a]]
    d = 0.85
    dangling = (out == 0).astype(float)
    x = np.linalg.solve(np.eye(n) - d * m - d * np.outer(np.ones(n), dangling) / n, np.full(n, (1 - d) / n))
    x /= x.sum()
    got = {r.user_id: r.score for r in jobs.follower_pagerank_job(spark, path).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1) < 1e-6
    for v in nodes:
        assert abs(got[v] - x[idx[v]]) <= max(1e-4 * x[idx[v]], 1e-4 / n)


def _exact_pagerank(e: list[tuple[int, int]], d: float = 0.85) -> dict[int, float]:
    nodes = sorted({a for a, _ in e} | {b for _, b in e})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    m = np.zeros((n, n))
    for a, _ in e:
        out[idx[a]] += 1
    for a, b in e:
        m[idx[b], idx[a]] += 1 / out[idx[a]]
    dangling = (out == 0).astype(float)
    x = np.linalg.solve(np.eye(n) - d * m - d * np.outer(np.ones(n), dangling) / n, np.full(n, (1 - d) / n))
    return {v: x[idx[v]] / x.sum() for v in nodes}


def test_pagerank_on_closed_cycles(spark):
    # Made-up graph: pairs and triangles that follow only each other never
    # pass score on, so the change shrinks by only d per round and the
    # slowest modes rotate; a chain into a sink and repeated and self edges
    # ride along.
    e = [(10 * k, 10 * k + 1) for k in range(1, 8)] + [(10 * k + 1, 10 * k) for k in range(1, 8)]
    e += [(100, 101), (101, 102), (102, 100), (200, 201), (201, 202), (202, 203), (5, 10), (5, 100), (6, 6)]
    rows = e + e[:3]
    follows = spark.createDataFrame(
        [(a, b, None) for a, b in rows], "follower_id long, followee_id long, created_at timestamp_ntz"
    )
    want = _exact_pagerank(sorted({(a, b) for a, b in e if a != b}))
    n = len(want)
    got = {r.user_id: r.score for r in graph.follower_pagerank(follows).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-6
    for v, x in want.items():
        assert got[v] > 0
        assert abs(got[v] - x) <= max(1e-4 * x, 1e-4 / n), v


def test_pagerank_moves_only_scores_that_change(spark):
    # Made-up graph: most accounts follow seven others and soon rest; a few pairs
    # that follow only each other, with a follower of one side, settle late.
    n = 2000
    e = [(a, (a * k + k * k) % n) for a in range(n) for k in (3, 7, 11, 17, 29, 41, 53)]
    for pair in range(n, n + 30, 3):
        e += [(pair, pair + 1), (pair + 1, pair), (pair + 2, pair)]
    follows = spark.createDataFrame([(a, b, None) for a, b in e], "follower_id long, followee_id long, created_at timestamp_ntz")
    rounds = lambda: set(glob.glob(f"{urlparse(work_dir(spark)).path}/engagekit-scratch/pagerank-*"))
    before = rounds()
    got = {r.user_id: r.score for r in graph.follower_pagerank(follows).collect()}
    want = _exact_pagerank(sorted({(a, b) for a, b in e if a != b}))
    assert set(got) == set(want)
    assert all(abs(got[v] - x) <= 1e-4 * x for v, x in want.items())
    (folder,) = rounds() - before
    stored = sum(pq.read_metadata(f).num_rows for f in glob.glob(f"{folder}/*/*.parquet"))
    assert stored < len(set(e)) + 40 * len(want)


def test_pagerank_on_empty_graph(spark):
    empty = spark.createDataFrame([], "follower_id long, followee_id long, created_at timestamp_ntz")
    assert graph.follower_pagerank(empty).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_liked_posts_within_bound(spark, folder):
    path = data_dir(folder)
    exact = dict(
        duckdb.connect().execute(
            f"SELECT photo_id, count(*) FROM '{path}/likes.parquet' WHERE photo_id IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    rows = duckdb.connect().execute(f"SELECT count(*) FROM '{path}/likes.parquet'").fetchall()[0][0]
    m = 0.001 * rows
    # Split the likes over many partitions so that summaries are merged.
    likes = spark.read.parquet(f"{path}/likes.parquet").repartition(16)
    got = approx.approx_top_liked_posts(likes).orderBy("rank").collect()
    assert len(got) == min(100, len(exact))
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert abs(r.est_likes - exact[r.photo_id]) <= m
    ranked = sorted(exact.values(), reverse=True)
    hundredth = ranked[min(100, len(ranked)) - 1]
    listed = {r.photo_id for r in got}
    assert all(p in listed for p, c in exact.items() if c > hundredth + 2 * m)
    if len(ranked) > 1 and ranked[0] > ranked[1] + 2 * m:
        assert got[0].photo_id == max(exact, key=exact.get)


def test_top_liked_posts_fills_small_tables(spark):
    likes = spark.createDataFrame([(1, 10, None), (2, 10, None), (3, 11, None)], "user_id long, photo_id long, created_at timestamp_ntz")
    got = [tuple(r) for r in approx.approx_top_liked_posts(likes).orderBy("rank").collect()]
    assert got == [(1, 10, 2), (2, 11, 1)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_likers_within_bound(spark, folder):
    path = data_dir(folder)
    exact = {
        a: (n, rows)
        for a, n, rows in duckdb.connect().execute(
            f"SELECT p.user_id, count(DISTINCT l.user_id), count(*) FROM '{path}/likes.parquet' l "
            f"JOIN '{path}/photos.parquet' p ON p.id = l.photo_id WHERE p.user_id IS NOT NULL GROUP BY 1"
        ).fetchall()
    }
    got = {r.author_id: (r.likers_estimate, r.exact_likes) for r in jobs.approx_distinct_likers_job(spark, path).collect()}
    assert set(got) == set(exact)
    within = 0
    for a, (n, rows) in exact.items():
        est, got_rows = got[a]
        assert got_rows == rows
        if n <= 100:
            assert est == n
        assert abs(est - n) <= 0.10 * n
        within += abs(est - n) <= 0.05 * n
    assert within >= 0.95 * len(exact)


def test_quantiles_within_rank_error(spark):
    path = data_dir("sf0.01")
    counts = sorted(
        c
        for (c,) in duckdb.connect().execute(
            f"SELECT (SELECT count(*) FROM '{path}/likes.parquet' l WHERE l.photo_id = p.id) "
            f"FROM '{path}/photos.parquet' p"
        ).fetchall()
    )
    n = len(counts)
    got = {r.q: r.value for r in jobs.like_count_quantiles_job(spark, path).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    for q, v in got.items():
        target = q * n
        lo = np.searchsorted(counts, v, side="left")
        hi = np.searchsorted(counts, v, side="right")
        # Some rank of value v lies within 0.1% of all posts of the target rank.
        assert lo - 0.001 * n <= target <= hi + 0.001 * n
