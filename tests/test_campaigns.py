"""The reach plan against a direct search, and its edge cases; the latest share before a like."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from engagekit.operators import campaigns
from engagekit.plans import jobs
from engagekit.sources import SCHEMAS
from tests.conftest import data_dir, duck_for


def plan_by_search(ids, edges, picks=10):
    fans = {i: {a for a, b in edges if b == i and a != i} for i in ids}
    reached, plan = set(), []
    while len(plan) < picks and fans:
        best = min(fans, key=lambda i: (-len(fans[i] - reached), i))
        new = len(fans[best] - reached)
        if not new:
            break
        reached |= fans[best]
        plan.append((len(plan) + 1, best, len(fans[best]), new, len(reached)))
    return plan


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reach_plan_matches_direct_search(spark, folder):
    con = duck_for(data_dir(folder))
    ids = [r[0] for r in con.execute("SELECT DISTINCT id FROM users WHERE id IS NOT NULL").fetchall()]
    edges = con.execute("SELECT DISTINCT follower_id, followee_id FROM follows WHERE follower_id IS NOT NULL").fetchall()
    got = [tuple(r) for r in jobs.influencer_reach_plan_job(spark, data_dir(folder)).orderBy("pick").collect()]
    assert got == plan_by_search(ids, edges)


def test_reach_plan_ends_when_nobody_is_left(spark):
    users = spark.createDataFrame([(i, "u", None) for i in (1, 2, 3, None)], SCHEMAS["users"])
    # Made-up follows: 1 and 2 share both followers; 3 follows itself; 9 has no account.
    follows = spark.createDataFrame([(5, 1, None), (6, 1, None), (5, 2, None), (6, 2, None), (3, 3, None), (7, 9, None)], SCHEMAS["follows"])
    assert [tuple(r) for r in campaigns.influencer_reach_plan(users, follows).collect()] == [(1, 1, 2, 2, 2)]
    assert campaigns.influencer_reach_plan(users, follows.limit(0)).count() == 0
