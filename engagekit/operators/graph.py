"""Follow-graph analyses.

``follows`` is a directed edge table: ``follower_id`` follows
``followee_id``.  One celebrity account may receive a large share of all
edges, so every per-account measure is a partial aggregate (map-side
combine) and reciprocity is found by grouping each edge under its unordered
pair instead of self-joining the edge table.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions import dense_rank_by, month_label, top_k_per_group
from engagekit.functions.components import connected_components
from engagekit.functions.joins import copy_for_salts, hot_key_join, salt_hot_keys
from engagekit.functions.partitions import deal_out, joined_rows
from engagekit.operators.measures import attach, in_degree, out_degree, user_pairs
from engagekit.session import Scratch, checkpoint_dataframe


def distinct_edges(follows: DataFrame, keep_self: bool = False) -> DataFrame:
    """Distinct (src, dst) follow pairs with both ids known, with the
    earliest non-NULL follow time of the pair as ``created_at``."""
    e = follows.where(F.col("follower_id").isNotNull() & F.col("followee_id").isNotNull())
    if not keep_self:
        e = e.where(F.col("follower_id") != F.col("followee_id"))
    return e.groupBy(F.col("follower_id").alias("src"), F.col("followee_id").alias("dst")).agg(
        F.min("created_at").alias("created_at")
    )


def follow_counts(users: DataFrame, follows: DataFrame) -> DataFrame:
    """Every users row as stored with two follow counts, named as in the
    original question: ``follower_count`` counts the accounts the user
    follows and ``followee_count`` the accounts following the user."""
    rows = users.select(F.col("id").alias("user_id"), "username")
    return attach(rows, "user_id", out_degree(follows, "follower_count"), in_degree(follows, "followee_count")).select(
        F.col("user_id").alias("id"), "username", "follower_count", "followee_count"
    )


FOLLOW_COUNTS_SQL = """
SELECT u.id, u.username,
  (SELECT count(*) FROM follows f WHERE f.follower_id = u.id) AS follower_count,
  (SELECT count(*) FROM follows f WHERE f.followee_id = u.id) AS followee_count
FROM users u
"""


def follow_leaders(users: DataFrame, follows: DataFrame) -> DataFrame:
    """Every user with followers (in-degree) and following (out-degree),
    each dense-ranked from most to fewest."""
    counts = attach(user_pairs(users), "user_id", in_degree(follows, "followers"), out_degree(follows, "following"))
    ranked = dense_rank_by(counts, "followers", "followers_rank")
    ranked = dense_rank_by(ranked, "following", "following_rank")
    return ranked.select("user_id", "username", "followers", "following", "followers_rank", "following_rank")


FOLLOW_LEADERS_SQL = """
WITH u AS (SELECT DISTINCT id, username FROM users WHERE id IS NOT NULL),
s AS (
  SELECT u.id, u.username,
    (SELECT count(*) FROM follows f WHERE f.followee_id = u.id) AS followers,
    (SELECT count(*) FROM follows f WHERE f.follower_id = u.id) AS following
  FROM u)
SELECT id AS user_id, username, followers, following,
  dense_rank() OVER (ORDER BY followers DESC) AS followers_rank,
  dense_rank() OVER (ORDER BY following DESC) AS following_rank
FROM s
"""


def follow_backs(follows: DataFrame) -> DataFrame:
    """Edges a->b made strictly after b->a already existed.  ``followed_user``
    is a (who followed back) and ``follower_user`` is b.  Every stored row
    takes part, so repeated rows multiply; equal or NULL times give no row.

    The self-join is keyed on the unordered pair, which is unique per edge
    up to repeats, so no account's popularity skews it."""
    f1 = follows.select(
        F.col("follower_id").alias("a"), F.col("followee_id").alias("b"), F.col("created_at").alias("t1")
    ).where(F.col("t1").isNotNull())
    f2 = follows.select(
        F.col("followee_id").alias("a"), F.col("follower_id").alias("b"), F.col("created_at").alias("t2")
    ).where(F.col("t2").isNotNull())
    return (
        f1.join(f2, ["a", "b"], "inner")
        .where(F.col("t1") > F.col("t2"))
        .select(F.col("a").alias("followed_user"), F.col("b").alias("follower_user"))
    )


FOLLOW_BACKS_SQL = """
SELECT f1.follower_id AS followed_user, f1.followee_id AS follower_user
FROM follows f1 JOIN follows f2
  ON f1.follower_id = f2.followee_id AND f1.followee_id = f2.follower_id AND f1.created_at > f2.created_at
"""


def _pairs(edges: DataFrame) -> DataFrame:
    """Group distinct directed edges by unordered pair {lo, hi}: which
    directions exist and the earliest time of either."""
    return edges.groupBy(
        F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi")
    ).agg(
        F.max(F.col("src") < F.col("dst")).alias("lo_to_hi"),
        F.max(F.col("src") > F.col("dst")).alias("hi_to_lo"),
        F.min("created_at").alias("first_at"),
    )


def mutual_follows(follows: DataFrame) -> DataFrame:
    """Pairs of accounts following each other, as (user_a < user_b), with
    the earliest follow time of either direction."""
    return (
        _pairs(distinct_edges(follows))
        .where(F.col("lo_to_hi") & F.col("hi_to_lo"))
        .select(F.col("lo").alias("user_a"), F.col("hi").alias("user_b"), "first_at")
    )


MUTUAL_FOLLOWS_SQL = """
WITH e AS (SELECT follower_id AS s, followee_id AS d, min(created_at) AS t FROM follows
           WHERE follower_id <> followee_id GROUP BY 1, 2)
SELECT a.s AS user_a, a.d AS user_b, least(a.t, b.t) AS first_at
FROM e a JOIN e b ON a.s = b.d AND a.d = b.s WHERE a.s < a.d
"""


def follow_reciprocity(follows: DataFrame) -> DataFrame:
    """Per account with outgoing edges: accounts it follows, how many of
    them follow it back, and the share."""
    pairs = _pairs(distinct_edges(follows))
    sides = pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("lo").alias("user_id"), F.col("lo_to_hi").alias("out"), F.col("hi_to_lo").alias("back")),
                F.struct(F.col("hi").alias("user_id"), F.col("hi_to_lo").alias("out"), F.col("lo_to_hi").alias("back")),
            )
        ).alias("s")
    ).select("s.*").where(F.col("out"))
    return sides.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("following"), F.count_if("back").alias("followed_back")
    ).withColumn("reciprocity", F.col("followed_back") / F.col("following"))


FOLLOW_RECIPROCITY_SQL = """
WITH e AS (SELECT DISTINCT follower_id AS s, followee_id AS d FROM follows WHERE follower_id <> followee_id)
SELECT e.s AS user_id, count(*) AS following, count(b.s) AS followed_back, count(b.s) / count(*) AS reciprocity
FROM e LEFT JOIN e b ON b.s = e.d AND b.d = e.s
GROUP BY e.s
"""


def _within_two_steps(e: DataFrame) -> DataFrame:
    """(src, dst, direct) for every edge src -> dst and every path src -> v -> dst over
    the edges, split on both accounts.  Paths back to their start are left out.

    The middle account may be the celebrity followed by a large share of all
    edges, so the join salts hot middle accounts.  There are many times more paths
    than edges; they are counted by the degrees of the middle accounts first, so that
    each task gets a part of bounded size."""
    first = e.select("src", F.col("dst").alias("v"))
    second = e.select(F.col("src").alias("v"), "dst")
    paths = hot_key_join(first, second, "v").select("src", "dst", F.lit(False).alias("direct")).where(F.col("src") != F.col("dst"))
    return deal_out(e.withColumn("direct", F.lit(True)).unionByName(paths), e.count() + joined_rows(first, second, "v"), "src", "dst")


def two_hop_reach(follows: DataFrame) -> DataFrame:
    """Per account with outgoing edges: accounts followed directly, and
    distinct accounts reached in one or two follow hops (itself excluded)."""
    e = Scratch(follows.sparkSession, "two-hop-reach").keep(distinct_edges(follows).select("src", "dst"))
    reached = _within_two_steps(e).groupBy("src", "dst").agg(F.bool_or("direct").alias("direct"))
    return reached.groupBy(F.col("src").alias("user_id")).agg(F.count_if("direct").alias("hop1"), F.count(F.lit(1)).alias("reach2"))


TWO_HOP_REACH_SQL = """
WITH e AS (SELECT DISTINCT follower_id AS s, followee_id AS d FROM follows WHERE follower_id <> followee_id),
r AS (SELECT s, d FROM e UNION SELECT a.s, b.d FROM e a JOIN e b ON a.d = b.s)
SELECT s AS user_id, (SELECT count(*) FROM e WHERE e.s = h.s) AS hop1,
  (SELECT count(DISTINCT d) FROM r WHERE r.s = h.s AND r.d <> h.s) AS reach2
FROM (SELECT DISTINCT s FROM e) h
"""


def follow_suggestions(follows: DataFrame, k: int = 5) -> DataFrame:
    """Per account, up to k accounts it does not follow yet, ranked by how
    many of its followees follow them (ties by id)."""
    e = Scratch(follows.sparkSession, "follow-suggestions").keep(distinct_edges(follows).select("src", "dst"))
    candidates = (
        _within_two_steps(e)
        .groupBy(F.col("src").alias("user_id"), F.col("dst").alias("suggested_id"))
        .agg(F.count(F.lit(1)).alias("common"), F.bool_or("direct").alias("known"))
        .where(~F.col("known"))
    )
    return top_k_per_group(
        candidates, ["user_id"], [F.col("common").desc(), F.col("suggested_id").asc()], k
    ).select("user_id", "rank", "suggested_id", "common")


FOLLOW_SUGGESTIONS_SQL = """
WITH e AS (SELECT DISTINCT follower_id AS s, followee_id AS d FROM follows WHERE follower_id <> followee_id),
c AS (
  SELECT a.s AS user_id, b.d AS suggested_id, count(DISTINCT a.d) AS common
  FROM e a JOIN e b ON a.d = b.s
  WHERE b.d <> a.s AND NOT EXISTS (SELECT 1 FROM e x WHERE x.s = a.s AND x.d = b.d)
  GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY common DESC, suggested_id) AS rank FROM c)
SELECT user_id, rank, suggested_id, common FROM r WHERE rank <= 5
"""


def celebrity_audience_overlap(follows: DataFrame, top: int = 20) -> DataFrame:
    """For the ``top`` most-followed accounts (ties by id), every pair
    a < b with the followers they share and the Jaccard index of their
    follower sets.

    Only edges into the top accounts are grouped per follower, so each
    follower contributes at most top*(top-1)/2 pairs."""
    e = distinct_edges(follows).select("src", "dst")
    degree = e.groupBy(F.col("dst").alias("user_id")).agg(F.count(F.lit(1)).alias("followers"))
    leaders = degree.orderBy(F.col("followers").desc(), F.col("user_id").asc()).limit(top)
    # At most `top` rows: safe to broadcast.
    lead = F.broadcast(leaders)
    into = e.join(lead.select(F.col("user_id").alias("dst")), "dst", "left_semi")
    shared = (
        into.alias("x")
        .join(into.alias("y"), F.col("x.src") == F.col("y.src"), "inner")
        .where(F.col("x.dst") < F.col("y.dst"))
        .groupBy(F.col("x.dst").alias("user_a"), F.col("y.dst").alias("user_b"))
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    listed = leaders.agg(F.sort_array(F.collect_list(F.struct("user_id", "followers"))).alias("l"))
    all_pairs = listed.select(
        F.explode(
            F.flatten(
                F.transform(
                    "l",
                    lambda a: F.transform(
                        F.filter("l", lambda b: b["user_id"] > a["user_id"]),
                        lambda b: F.struct(
                            a["user_id"].alias("user_a"),
                            b["user_id"].alias("user_b"),
                            a["followers"].alias("fa"),
                            b["followers"].alias("fb"),
                        ),
                    ),
                )
            )
        ).alias("p")
    ).select("p.*")
    return (
        all_pairs.join(shared, ["user_a", "user_b"], "left")
        .fillna(0, ["shared"])
        .select(
            "user_a",
            "user_b",
            "shared",
            (F.col("shared") / (F.col("fa") + F.col("fb") - F.col("shared"))).alias("jaccard"),
        )
    )


CELEBRITY_AUDIENCE_OVERLAP_SQL = """
WITH e AS (SELECT DISTINCT follower_id AS s, followee_id AS d FROM follows WHERE follower_id <> followee_id),
t AS (SELECT d AS id, count(*) AS n FROM e GROUP BY d ORDER BY n DESC, id LIMIT 20)
SELECT a.id AS user_a, b.id AS user_b,
  (SELECT count(*) FROM e x JOIN e y ON x.s = y.s WHERE x.d = a.id AND y.d = b.id) AS shared,
  (SELECT count(*) FROM e x JOIN e y ON x.s = y.s WHERE x.d = a.id AND y.d = b.id)
    / (a.n + b.n - (SELECT count(*) FROM e x JOIN e y ON x.s = y.s WHERE x.d = a.id AND y.d = b.id)) AS jaccard
FROM t a JOIN t b ON a.id < b.id
"""


def follower_growth_monthly(follows: DataFrame) -> DataFrame:
    """New followers per account and month ('yyyy-MM') by the first time of
    each distinct follow pair, with the running total up to that month."""
    firsts = distinct_edges(follows, keep_self=True).where(F.col("created_at").isNotNull())
    monthly = firsts.groupBy(F.col("dst").alias("user_id"), month_label("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("new_followers")
    )
    # One row per account and active month: the running window per account is
    # bounded by the number of months, not by the number of followers.
    w = Window.partitionBy("user_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("total_followers", F.sum("new_followers").over(w).cast("long"))


FOLLOWER_GROWTH_MONTHLY_SQL = """
WITH p AS (SELECT follower_id, followee_id, min(created_at) AS t FROM follows
           WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL GROUP BY 1, 2 HAVING min(created_at) IS NOT NULL),
m AS (SELECT followee_id AS user_id, strftime(t, '%Y-%m') AS month, count(*) AS new_followers FROM p GROUP BY 1, 2)
SELECT user_id, month, new_followers,
  CAST(sum(new_followers) OVER (PARTITION BY user_id ORDER BY month) AS BIGINT) AS total_followers
FROM m
"""


def follower_share_of_likes(photos: DataFrame, likes: DataFrame, follows: DataFrame) -> DataFrame:
    """Per author with likes: like rows on their photos, the share of them
    given by accounts that follow the author."""
    per_pair = likes.where(F.col("photo_id").isNotNull()).groupBy("photo_id", "user_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    authored = photos.where(F.col("user_id").isNotNull()).select(
        F.col("id").alias("photo_id"), F.col("user_id").alias("author_id")
    )
    liker_author = (
        hot_key_join(per_pair, authored, "photo_id")
        .groupBy(F.col("user_id").alias("liker"), "author_id")
        .agg(F.sum("n").alias("n"))
    )
    followers = (
        follows.where(F.col("follower_id").isNotNull() & F.col("followee_id").isNotNull())
        .select(F.col("follower_id").alias("liker"), F.col("followee_id").alias("author_id"))
        .distinct()
        .withColumn("is_follower", F.lit(True))
    )
    return (
        liker_author.join(followers, ["liker", "author_id"], "left")
        .groupBy("author_id")
        .agg(
            F.sum("n").cast("long").alias("likes"),
            F.sum(F.when(F.col("is_follower"), F.col("n")).otherwise(0)).cast("long").alias("follower_likes"),
        )
        .withColumn("follower_share", F.col("follower_likes") / F.col("likes"))
    )


FOLLOWER_SHARE_OF_LIKES_SQL = """
WITH j AS (SELECT p.user_id AS author_id, l.user_id AS liker FROM likes l JOIN photos p ON p.id = l.photo_id)
SELECT author_id, count(*) AS likes,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM follows f WHERE f.follower_id = j.liker AND f.followee_id = j.author_id))
    AS follower_likes,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM follows f WHERE f.follower_id = j.liker AND f.followee_id = j.author_id))
    / count(*) AS follower_share
FROM j GROUP BY author_id
"""


def _salted_edges(edges: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Salt an edge table once on its join key for an iterative job.

    The celebrity account sits on a large share of all edges; without salt
    its edges would meet their one label or score row in a single task every
    round.  Its edges are spread over salts, the hot-key list (at most a
    thousand rows) is checkpointed, and the edges are checkpointed split on
    (key, salt), so later rounds neither recount keys nor move edges."""
    salted, hot = salt_hot_keys(edges, key)
    hot = checkpoint_dataframe(hot)
    return checkpoint_dataframe(salted.repartition(key, "__salt")), hot


def follow_graph_components(follows: DataFrame) -> DataFrame:
    """Weakly connected components of the follow graph, labelled by their
    smallest account id, with their sizes.  An account that follows only
    itself is a component of its own."""
    e = follows.where(F.col("follower_id").isNotNull() & F.col("followee_id").isNotNull()).select("follower_id", "followee_id")
    nodes = e.select(F.col("follower_id").alias("user_id")).unionByName(e.select(F.col("followee_id").alias("user_id"))).distinct()
    linked = connected_components(e, "follower_id", "followee_id")
    labels = nodes.join(linked, F.col("user_id") == F.col("node"), "left").select("user_id", F.coalesce("component", "user_id").alias("component_id"))
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("user_id", "component_id", "component_size")


def follower_pagerank(follows: DataFrame, damping: float = 0.85, tolerance: float = 1e-4, early: int = 5, rounds: int = 10) -> DataFrame:
    """PageRank of every account on the distinct follow edges (self-follows
    dropped): a follow passes score to the followee, accounts without
    outgoing edges spread theirs evenly, and scores sum to 1.

    Every account starts with a score of 1, and each round passes on only what the
    round before changed.  After the ``early`` rounds, changes too small to matter wait
    with their account.  Most accounts soon rest, and late rounds move the few
    scores that go on changing, such as those of accounts that only follow each other;
    ``rounds`` of them then run as one job.
    What waits is summed at the end, and passed on too if it has grown too large: every
    account has at least 1 - d of its own, so with less than ``tolerance`` of that
    waiting at each, each score is settled relative to itself.

    What reaches all accounts alike only scales the scores: what accounts without
    outgoing edges spread is left out, the mean change is taken out once, and the result
    is brought to a sum of 1.  The edge table is split on its source once, into
    ``spark.sql.shuffle.partitions`` parts, and stays cached."""
    spark = follows.sparkSession
    scratch = Scratch(spark, "pagerank")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    e = scratch.keep(distinct_edges(follows).select("src", "dst"))
    outdeg = e.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    # A fixed partition count (not coalesced by adaptive execution) keeps
    # the edge table split the same way in every round, so it is never
    # shuffled or broadcast again.  An account following a large share of all
    # accounts would put all its edges in one task every round, so hot sources
    # are salted once.
    weighted, hot = salt_hot_keys(
        e.join(outdeg, "src").select(F.col("src").alias("node"), "dst", (F.lit(damping) / F.col("deg")).alias("w")),
        "node",
    )
    hot = scratch.keep(hot)
    weighted = weighted.repartition(parts, "node", "__salt").sortWithinPartitions("node", "__salt").persist(StorageLevel.MEMORY_AND_DISK)
    nodes = scratch.keep(e.select(F.col("src").alias("node")).unionByName(e.select(F.col("dst").alias("node"))).distinct())
    accounts = nodes.count()

    def every(change: float) -> DataFrame:
        return nodes.withColumn("change", F.lit(change))

    def passed_on(changes: DataFrame) -> DataFrame:
        shares = copy_for_salts(changes, "node", hot).join(weighted, ["node", "__salt"])
        return shares.groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("change") * F.col("w")).alias("change"))

    def summed(*changes: DataFrame) -> DataFrame:
        return reduce(DataFrame.unionByName, changes).groupBy("node").agg(*[F.sum(c).alias(c) for c in changes[0].columns[1:]])

    now = scratch.keep(summed(passed_on(every(1.0)), every(-damping)))
    settled = [every(1.0)]
    for _ in range(early):
        settled.append(now)
        now = scratch.keep(passed_on(now))
    mean = (now.agg(F.sum("change")).first()[0] or 0.0) / max(accounts, 1)
    now = scratch.keep(summed(now, every(-mean)))

    enough = tolerance * (1.0 - damping - mean)
    waits = F.abs("change") <= enough / 4

    def late_round(changes: DataFrame) -> DataFrame:
        # One pass: each account's row emits itself, with what it passed on so far,
        # and a share for each followee.  An account's own row comes out once for each
        # edge, which the max() absorbs.
        joined = copy_for_salts(changes, "node", hot).join(weighted, ["node", "__salt"], "left")
        own = F.struct("node", F.when(waits, F.col("change")).otherwise(0.0).alias("kept"), (F.col("passed") + F.when(waits, 0.0).otherwise(F.col("change"))).alias("passed"), F.lit(0.0).alias("share"))
        given = F.struct(F.when(~waits, F.col("dst")).alias("node"), F.lit(None).cast("double").alias("kept"), F.lit(None).cast("double").alias("passed"), (F.col("change") * F.col("w")).alias("share"))
        emitted = joined.select(F.inline(F.array(own, given))).where(F.col("node").isNotNull())
        merged = emitted.groupBy("node").agg(F.max("kept").alias("kept"), F.max("passed").alias("passed"), F.sum("share").alias("share"))
        return merged.select("node", (F.coalesce("kept", F.lit(0.0)) + F.col("share")).alias("change"), F.coalesce("passed", F.lit(0.0)).alias("passed"))

    settled = [t.withColumn("waiting", F.lit(0.0)) for t in settled]
    while True:
        while True:
            settled.append(now.where(waits).withColumn("waiting", F.col("change")))
            now = now.where(~waits)
            moving = now.count()
            if not moving:
                break
            if moving > accounts / 20:
                settled.append(now.withColumn("waiting", F.lit(0.0)))
                now = scratch.keep(passed_on(now))
                continue
            now = now.withColumn("passed", F.lit(0.0))
            for _ in range(rounds):
                now = late_round(now)
            now = scratch.keep(now)
            settled.append(now.select("node", F.col("passed").alias("change"), F.lit(0.0).alias("waiting")))
            now = now.select("node", "change")
        scores = scratch.keep(summed(*settled))
        most, total = scores.agg(F.coalesce(F.max(F.abs("waiting")), F.lit(0.0)), F.sum("change")).first()
        if most <= enough:
            break
        settled = [scores.withColumn("waiting", F.lit(0.0))]
        now = scratch.keep(passed_on(scores.select("node", F.col("waiting").alias("change"))))
    weighted.unpersist()
    return scores.select(F.col("node").alias("user_id"), (F.col("change") / F.lit(total)).alias("score"))


def follow_communities(follows: DataFrame) -> DataFrame:
    """Communities of densely connected accounts by label propagation over
    mutual follows (a one-way follow of a celebrity is not a tie): each
    round every account takes the label most common among itself and its
    mutual contacts (ties to the smallest label), starting from its own id;
    accounts without mutual contacts stay alone.  Rounds go on until no label
    changes.  Where labels only swap to and fro, each account settles on the
    smaller of its two.  Label counts are partial aggregates per (account, label),
    so the celebrity's neighbourhood is reduced map-side.  Returns each
    account's community (a member id) and the community's size."""
    mutual = mutual_follows(follows).select(F.col("user_a").alias("a"), F.col("user_b").alias("b"))
    und, hot = _salted_edges(mutual.unionByName(mutual.select(F.col("b").alias("a"), F.col("a").alias("b"))), "a")
    e = distinct_edges(follows, keep_self=True)
    nodes = e.select(F.col("src").alias("node")).unionByName(e.select(F.col("dst").alias("node"))).distinct()
    labels = checkpoint_dataframe(nodes.select("node", F.col("node").alias("label")))
    state = F.sum(F.xxhash64("node", "label").cast("decimal(38,0)"))
    history = [(labels, labels.agg(state).first()[0])]
    while True:
        near = und.join(copy_for_salts(labels.withColumnRenamed("node", "a"), "a", hot), ["a", "__salt"])
        votes = (
            near.select(F.col("b").alias("node"), "label").unionByName(labels)
            .groupBy("node", "label").agg(F.count(F.lit(1)).alias("votes"))
        )
        best = votes.groupBy("node").agg(F.max(F.struct("votes", (-F.col("label")).alias("neg"))).alias("w"))
        new = labels.join(best, "node", "left").select(
            "node", F.coalesce(-F.col("w.neg"), F.col("label")).alias("label")
        )
        labels = checkpoint_dataframe(new)
        now = labels.agg(state).first()[0]
        if now == history[-1][1]:
            break
        if len(history) > 1 and now == history[-2][1]:
            other = history[-1][0].withColumnRenamed("label", "other")
            labels = checkpoint_dataframe(labels.join(other, "node").select("node", F.least("label", "other").alias("label")))
            break
        history = [history[-1], (labels, now)]
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("community_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("user_id"), F.col("label").alias("community_id"), "community_size"
    )
