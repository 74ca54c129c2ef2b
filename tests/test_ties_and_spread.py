"""Analyses of ties, spread and imitation against direct computation, on the
small tables, the odd ones and networks made up for the test."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from engagekit.functions.joins import salt_hot_keys
from engagekit.operators import circles, impostors
from engagekit.operators.circles import coordinated_accounts, core_audiences, friend_triangles
from engagekit.operators.content import posting_time_effect
from engagekit.operators.impostors import lookalike_usernames
from engagekit.operators.lifecycle import return_after_silence
from engagekit.session import Scratch
from engagekit.sources import read_table
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]
FOLLOWS = "follower_id long, followee_id long, created_at timestamp_ntz"
EVENTS = "user_id long, photo_id long, created_at timestamp_ntz"
START = datetime(2024, 1, 1)


def table(spark, folder, name):
    return read_table(spark, data_dir(folder), name)


def rows(df, *columns):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


def friends_of(pairs):
    known = {(a, b) for a, b in pairs if a is not None and b is not None and a != b}
    near = defaultdict(set)
    for a, b in known:
        if (b, a) in known:
            near[a].add(b)
    return near


def cores(near):
    """Take away accounts with too few friends, for one number after the other."""
    core, left, k = {}, {a: set(b) for a, b in near.items()}, 1
    while left:
        gone = [a for a, b in left.items() if len(b) < k]
        for a in gone:
            core[a] = k - 1
            for b in left.pop(a):
                left.get(b, set()).discard(a)
        k += not gone
    return core


def made_up_follows():
    """Circles of different sizes around a celebrity, a chain, one-way and self follows."""
    rng = random.Random(4)
    both = {(0, i) for i in range(1, 200)} | {(i, j) for i in range(1, 9) for j in range(i)} | {(i, i + 1) for i in range(300, 330)}
    both |= {tuple(rng.sample(range(1, 80), 2)) for _ in range(250)}
    return [*both, *((b, a) for a, b in both), (5, 5), (1, 900), (900, 2), (0, 1), (None, 3), (3, None)]


@pytest.mark.parametrize("folder", [None, *FOLDERS])
def test_cores_and_triangles(spark, folder):
    follows = table(spark, folder, "follows") if folder else spark.createDataFrame([(*p, None) for p in made_up_follows()], FOLLOWS)
    near = friends_of(rows(follows, "follower_id", "followee_id"))
    assert sorted(rows(core_audiences(follows))) == sorted((a, len(near[a]), k) for a, k in cores(near).items())
    expected = []
    for a, friends in near.items():
        n, closed = len(friends), sum(len(near[b] & friends) for b in friends) // 2
        expected.append((a, n, closed, closed / (n * (n - 1) / 2) if n > 1 else None))
    assert sorted(rows(friend_triangles(follows))) == sorted(expected)
    assert core_audiences(follows.limit(0)).count() == friend_triangles(follows.limit(0)).count() == 0


def test_core_rounds_keep_accounts_off_the_driver(spark, capsys):
    follows = spark.createDataFrame([(*p, None) for p in made_up_follows()], FOLLOWS)
    scratch = Scratch(spark, "test-cores")
    edges, hot = (scratch.keep(df) for df in salt_hot_keys(scratch.keep(circles.friendships(follows)), "friend_id"))
    values = scratch.keep(edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("friends")).withColumn("core", F.col("friends")))
    circles._lower_cores(values, edges, hot).explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") == 2 and plan.count("BroadcastExchange") == 1  # the short list of hot accounts


def cascades(shares, follows):
    shares, follows = set(shares), set(follows)
    by_post = defaultdict(list)
    for u, p, t in shares:
        by_post[p].append((t, u))
    first, depth = {}, {}
    for p, events in by_post.items():
        for t, u in sorted(events):
            seen = [(s, -v) for s, v in events if s < t and v != u and (u, v) in follows]
            parent = (p, -max(seen)[1], max(seen)[0]) if seen else None
            first[p, u, t] = first[parent] if parent else (p, u, t)
            depth[p, u, t] = depth[parent] + 1 if parent else 0
    groups = defaultdict(list)
    for node, root in first.items():
        groups[root].append(node)
    return sorted((*root, len(g), len({u for _, u, _ in g}), max(depth[n] for n in g)) for root, g in groups.items())


def edits(a, b):
    line = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        line, before = [i], line
        for j, y in enumerate(b, 1):
            line.append(min(before[j] + 1, line[-1] + 1, before[j - 1] + (x != y)))
    return line[-1]


@pytest.mark.parametrize("long", [40, 6])
def test_lookalike_usernames(spark, monkeypatch, long):
    monkeypatch.setattr(impostors, "LONG", long)
    rng = random.Random(9)
    names = ["".join(rng.choices("abcé", k=rng.randint(1, 12))) for _ in range(120)] + ["x" * 70, "x" * 68, "Ab", " aB ", "   ", None, "a b"]
    users = [(i % 110, n, None) for i, n in enumerate(names)] + [(None, "abc", None), (3, names[3], None), (4, names[3].upper() + "  ", None)]
    follows = [(1000 + k, i, None) for i in range(110) for k in range((i % 5) * (i % 7) * 3)] + [(3, 3, None), (1000, 1, None), (1000, 1, None)]
    accounts, fans = defaultdict(set), {i: len({f for f, g, _ in follows if g == i and f != i}) for i in range(110)}
    for i, n, _ in users:
        if i is not None and (n or "").strip(" "):
            accounts[i].add(n.strip(" ").lower())
    expected = []
    for a, mine in accounts.items():
        for b, theirs in accounts.items():
            if a != b and fans[b] >= 10 * (fans[a] + 1) and (d := min(edits(x, y) for x in mine for y in theirs)) <= 2:
                expected.append((a, b, d, fans[a], fans[b]))
    found = lookalike_usernames(spark.createDataFrame(users, "id long, username string, created_at timestamp_ntz"), spark.createDataFrame(follows, FOLLOWS))
    assert len(expected) > 50 and sorted(rows(found)) == sorted(expected)


@pytest.mark.parametrize("folder", [None, *FOLDERS])
def test_coordinated_accounts(spark, folder):
    if folder:
        likes = table(spark, folder, "likes")
    else:  # made up: two groups of bought likes, of which one varies, and a viral post that all like
        rng, at = random.Random(2), lambda h: START + timedelta(hours=h, minutes=7)
        events = [(u, 1, at(0)) for u in range(200)] + [(u, rng.randrange(2, 400), at(rng.randrange(50))) for u in range(200) for _ in range(6)]
        events += [(u, p, at(p)) for u in range(500, 540) for p in range(10, 16)] + [(u, p, at(p)) for u in range(600, 630) for p in rng.sample(range(20, 29), 7)]
        likes = spark.createDataFrame(events + events[:50], EVENTS)
    marks = defaultdict(set)
    for u, p, t in rows(likes, "user_id", "photo_id", "created_at"):
        marks[u].add((p, t.replace(minute=0, second=0, microsecond=0)))
    marks = {u: m for u, m in marks.items() if len({p for p, _ in m}) >= 3}
    near = {u: {v for v, n in marks.items() if v != u and 2 * len(m & n) >= len(m | n) and len({p for p, _ in m & n}) >= 3} for u, m in marks.items()}
    group = {}
    for u in sorted(u for u in near if near[u]):
        todo = [u] if u not in group else []
        while todo:
            v = todo.pop()
            if v not in group:
                group[v] = u
                todo += near[v]
    sizes = Counter(group.values())
    found = rows(coordinated_accounts(likes))
    assert sorted(found) == sorted((g, u, len(near[u]), sizes[g]) for u, g in group.items())
    assert folder or len(found) >= 60
    assert coordinated_accounts(likes.limit(0)).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_return_after_silence(spark, folder):
    names = ("users", "photos", "likes", "comments", "follows")
    acts = defaultdict(set)
    for name, who, when in (("photos", "user_id", "created_dat"), ("likes", "user_id", "created_at"), ("comments", "user_id", "created_at"), ("follows", "follower_id", "created_at")):
        for u, t in rows(table(spark, folder, name), who, when):
            if u is not None and t is not None:
                acts[u].add(t)
    signup = {}
    for u, t in rows(table(spark, folder, "users"), "id", "created_at"):
        if u is not None and t is not None:
            signup[u] = min(t, signup.get(u, t))
    last, silences = max(max(a) for a in acts.values()), defaultdict(list)
    for u, times in acts.items():
        times = sorted(times)
        for t, after in zip(times, [*times[1:], None]):
            if u in signup and (days := ((after or last) - t).days) >= 30:
                silences[signup[u].strftime("%Y-%m")].append((days, after is not None))
    expected = []
    for month, found in silences.items():
        still = 1.0
        for d in sorted({d for d, ended in found if ended}):
            at_risk, returned = sum(x >= d for x, _ in found), sum(ended and x == d for x, ended in found)
            still *= 1 - returned / at_risk
            expected.append((month, d, at_risk, returned, pytest.approx(still)))
    found = return_after_silence(*(table(spark, folder, n) for n in names))
    assert sorted(rows(found)) == sorted(expected, key=lambda r: r[:2])


def test_return_after_silence_by_hand(spark):
    """Three made-up accounts of one month: silences of 40 and 50 days that end, and one of 45 that doesn't."""
    day = lambda n: START + timedelta(days=n)
    users = spark.createDataFrame([(u, "x", START) for u in (1, 2, 3)], "id long, username string, created_at timestamp_ntz")
    likes = spark.createDataFrame([(1, 9, day(0)), (1, 9, day(40)), (1, 9, day(69)), (2, 9, day(10)), (2, 9, day(60)), (3, 9, day(25)), (4, 9, day(70)), (4, 9, day(70))], EVENTS)
    none = lambda columns: spark.createDataFrame([], columns)
    found = return_after_silence(users, none("id long, user_id long, created_dat timestamp_ntz"), likes, none("id long, " + EVENTS), none(FOLLOWS))
    assert sorted(rows(found)) == [("2024-01", 40, 3, 1, pytest.approx(2 / 3)), ("2024-01", 50, 1, 1, 0.0)]


def test_posting_time_effect(spark):
    """Made-up posts whose engagement is an author's level times that of the hour."""
    level, better = {1: 100, 2: 1000, 3: 10}, {8: 1, 12: 2, 20: 4}
    posts, likes = [], []
    for author, hours in ((1, [8, 12]), (2, [12, 20, 20]), (3, [8])):
        for hour in hours:
            posts.append((len(posts), author, START + timedelta(hours=hour)))
            likes += [(0, len(posts) - 1, START)] * (level[author] * better[hour] - 1)
    posts += [(90, 7, START + timedelta(days=1)), (91, 8, None)]
    photos = spark.createDataFrame(posts, "id long, user_id long, created_dat timestamp_ntz")
    found = {r.hour_of_day: r for r in posting_time_effect(photos, spark.createDataFrame(likes, EVENTS), spark.createDataFrame([], "id long, " + EVENTS)).collect()}
    assert {h: (r.day_of_week, r.posts) for h, r in found.items()} == {"08": ("Monday", 2), "12": ("Monday", 2), "20": ("Monday", 2), "00": ("Tuesday", 1)}
    assert found["12"].factor / found["08"].factor == pytest.approx(2) and found["20"].factor / found["12"].factor == pytest.approx(2)
    assert math.prod(found[h].factor for h in ("08", "12", "20")) == pytest.approx(1) and found["00"].factor == pytest.approx(1)


@pytest.mark.parametrize("folder", FOLDERS)
def test_posting_time_effect_leaves_no_error_in_any_slot(spark, folder):
    """At the least-squares solution the errors of each author and each slot sum to 0."""
    found = {(r.hour_of_day, r.day_of_week): (r.posts, math.log(r.factor)) for r in posting_time_effect(*(table(spark, folder, n) for n in ("photos", "likes", "comments"))).collect()}
    on = {n: Counter(p for (p,) in rows(table(spark, folder, n), "photo_id")) for n in ("likes", "comments")}
    posts = [(u, (t.strftime("%H"), t.strftime("%A")), math.log(1 + on["likes"][i] + on["comments"][i])) for i, u, t in rows(table(spark, folder, "photos"), "id", "user_id", "created_dat") if t]
    assert Counter(s for _, s, _ in posts) == {s: n for s, (n, _) in found.items()}
    mean, error = defaultdict(list), defaultdict(float)
    for u, s, y in posts:
        mean[u].append(y - found[s][1])
    for u, s, y in posts:
        error[s] += y - found[s][1] - sum(mean[u]) / len(mean[u])
    assert max(map(abs, error.values())) < 1e-6
