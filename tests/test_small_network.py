"""A five-user network small enough to work out by hand, and edge cases:
NULL keys, empty tables, threshold boundaries and type checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from engagekit.functions import dense_rank_by, not_in, rounded_ratio
from engagekit.operators import audiences, content, graph, quality, users
from engagekit.sources import SCHEMAS, Network


def ts(month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2024, month, day, hour, minute, second)


SIGNUP = dt.datetime(2023, 1, 1)


def network(spark, likes_rows=None, photo_rows=None, user_rows=None, comment_rows=None) -> Network:
    u = user_rows or [(1, "ann", SIGNUP), (2, "bob", SIGNUP), (3, "cy", SIGNUP), (4, "cy", SIGNUP), (5, "eve", SIGNUP)]
    p = photo_rows if photo_rows is not None else [
        (1, 2, "u1", ts(1, 1, 5, 10)), (2, 1, "u2", ts(1, 1, 5, 50)), (3, 1, "u3", ts(2, 3, 23)), (4, 3, "u4", ts(2, 4)),
    ]
    lk = likes_rows if likes_rows is not None else [
        (1, 1, ts(1, 2)), (3, 1, ts(1, 3)), (2, 2, ts(1, 31, 23, 59, 59)), (4, 2, ts(2, 1)), (2, 3, ts(2, 4)),
    ]
    c = comment_rows if comment_rows is not None else [
        (1, "nice", 2, 2, ts(1, 5)), (2, "wow", 2, 2, ts(1, 6)), (3, "ok", 1, 1, ts(2, 2)),
    ]
    t = [(1, "sun", SIGNUP), (2, "food", SIGNUP), (3, "art", SIGNUP), (4, "unused", SIGNUP)]
    pt = [(1, 1), (1, 2), (2, 1), (4, 1), (4, 2), (4, 3)]
    f = [(1, 2, ts(1, 1)), (2, 1, ts(1, 2)), (1, 3, ts(1, 3)), (3, 1, ts(1, 3)), (4, 1, ts(1, 4)), (4, 4, ts(1, 5))]

    def make(data, name):
        return spark.createDataFrame(data, SCHEMAS[name])
    return Network(make(u, "users"), make(p, "photos"), make(lk, "likes"), make(c, "comments"), make(t, "tags"),
                   make(pt, "photo_tags"), make(f, "follows"))


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: [(v is not None, v) for v in t])


def test_user_activity(spark):
    n = network(spark)
    got = rows(users.user_activity(n.users, n.photos, n.likes, n.comments),
               "user_id", "number_of_posts", "number_of_likes", "number_of_comments")
    assert got == [(1, 2, 1, 1), (2, 1, 2, 2), (3, 1, 1, 0), (4, 0, 1, 0), (5, 0, 0, 0)]


def test_avg_tags_per_post(spark):
    n = network(spark)
    assert content.avg_tags_per_post(n.photos, n.photo_tags).collect()[0][0] == 2
    empty = network(spark, photo_rows=[])
    assert content.avg_tags_per_post(empty.photos, empty.photo_tags).collect()[0][0] is None


def test_username_engagement_rank(spark):
    n = network(spark)
    got = rows(users.username_engagement_rank(n.users, n.likes, n.comments),
               "username", "total_likes", "total_comments", "engagement_rate", "engagement_rate_rank")
    assert got == sorted([("bob", 2, 2, 4, 1), ("ann", 1, 1, 2, 2), ("cy", 2, 0, 2, 2), ("eve", 0, 0, 0, 3)])


def test_follow_counts(spark):
    n = network(spark)
    got = rows(graph.follow_counts(n.users, n.follows), "id", "follower_count", "followee_count")
    assert got == [(1, 2, 3), (2, 1, 1), (3, 1, 1), (4, 2, 1), (5, 0, 0)]


def test_avg_post_engagement_rounds_half_up(spark):
    n = network(spark)
    got = rows(users.avg_post_engagement(n.users, n.photos, n.likes, n.comments), "user_id", "avg_engagement_rate")
    assert got == [(1, 3), (2, 3), (3, 0)]


def test_users_never_liked_null_rules(spark):
    n = network(spark)
    assert rows(users.users_never_liked(n.users, n.likes), "id") == [(5,)]
    with_null = network(spark, likes_rows=[(1, 1, ts(1, 2)), (None, 4, ts(1, 2))])
    assert users.users_never_liked(with_null.users, with_null.likes).count() == 0
    no_likes = network(spark, likes_rows=[], user_rows=[(1, "ann", SIGNUP), (None, "ghost", SIGNUP)])
    assert rows(users.users_never_liked(no_likes.users, no_likes.likes), "username") == [("ann",), ("ghost",)]


def test_tag_queries(spark):
    n = network(spark)
    assert rows(content.tag_usage(n.tags, n.photo_tags), "tag_name", "tag_usage_count") == sorted(
        [("sun", 3), ("food", 2), ("art", 1)]
    )
    assert rows(content.tag_avg_likes(n.tags, n.photo_tags, n.likes), "tag_name", "avg_likes") == [("food", 2), ("sun", 2)]
    got = rows(content.tag_engagement(n.tags, n.photo_tags, n.likes, n.comments),
               "tag_name", "total_posts", "total_likes", "total_comments", "average_engagement")
    assert got == sorted([("food", 2, 2, 1, 2), ("sun", 3, 4, 3, 2), ("art", 1, 0, 0, 0)])


def test_user_tag_interests(spark):
    n = network(spark)
    got = rows(audiences.user_tag_interests(n.users, n.likes, n.photos, n.photo_tags, n.tags), "user_id", "tag_name")
    assert got == [(1, "food"), (1, "sun"), (2, "sun"), (3, "food"), (3, "sun"), (4, "sun")]


def test_user_totals_and_rank(spark):
    n = network(spark)
    got = rows(users.user_totals(n.users, n.likes, n.comments, n.photos, n.photo_tags),
               "userid", "num_of_likes", "num_of_comments", "num_of_phototags")
    assert got == [(1, 1, 1, 1), (2, 2, 2, 2), (3, 1, 0, 3), (4, 1, 0, 0), (5, 0, 0, 0)]
    got = rows(users.user_engagement_rank(n.users, n.likes, n.comments),
               "user_id", "like_count", "comment_count", "total_engagement", "user_rank")
    assert got == [(1, 1, 1, 2, 2), (2, 2, 2, 4, 1), (3, 1, 0, 1, 3), (4, 1, 0, 1, 3), (5, 0, 0, 0, 4)]


def test_follow_backs(spark):
    n = network(spark)
    assert rows(graph.follow_backs(n.follows), "followed_user", "follower_user") == [(2, 1)]


def test_loyal_and_least_active(spark):
    n = network(spark)
    cols = ("userid", "num_of_likes", "num_of_comments", "num_of_photos", "num_of_phototags",
            "follower_count", "followee_count", "engagement_rate", "engagement_rate_rank")
    loyal = rows(users.loyal_users(n.users, n.likes, n.comments, n.photos, n.photo_tags, n.follows), *cols)
    assert loyal == [
        (1, 1, 1, 2, 4, 2, 2, 4, 2), (2, 2, 2, 1, 1, 1, 1, 5, 1), (3, 1, 0, 1, 0, 1, 1, 2, 3),
        (4, 1, 0, 0, 0, 2, 2, 1, 4), (5, 0, 0, 0, 0, 0, 0, 0, 5),
    ]
    least = rows(users.least_active_users(n.users, n.likes, n.comments, n.photos, n.photo_tags, n.follows), *cols)
    assert least == [
        (1, 1, 1, 2, 4, 2, 2, 4, 4), (2, 2, 2, 1, 1, 1, 1, 5, 5), (3, 1, 0, 1, 0, 1, 1, 2, 3),
        (4, 1, 0, 0, 0, 2, 2, 1, 2), (5, 0, 0, 0, 0, 0, 0, 0, 1),
    ]
    assert {a[0]: a[-1] + b[-1] for a, b in zip(loyal, least)} == {1: 6, 2: 6, 3: 6, 4: 6, 5: 6}


def test_posting_time_engagement(spark):
    n = network(spark)
    got = rows(content.posting_time_engagement(n.photos, n.likes, n.comments),
               "hour_of_day", "day_of_week", "total_posts", "total_likes", "total_comments", "average_engagement")
    assert got == sorted([("05", "Monday", 2, 4, 3, 4), ("23", "Saturday", 1, 1, 0, 1), ("00", "Sunday", 1, 0, 0, 0)])


def test_influencer_candidates_and_segments(spark):
    n = network(spark)
    got = rows(audiences.influencer_candidates(n.users, n.follows, n.photos, n.likes, n.comments),
               "user_id", "follower_count", "total_likes", "total_comments", "engagement_rate")
    assert got == [(1, 2, 2, 2, 4), (2, 1, 2, 1, 3), (3, 1, 0, 0, 0), (4, 2, 0, 0, 0)]
    seg = audiences.user_segments(n.users, n.photos, n.likes, n.comments)
    got = rows(seg, "user_id", "total_likes", "total_comments", "total_photos", "engagement_rate", "engagement_level")
    assert got == [
        (1, 2, 2, 2, 2.0, "Inactive Users"), (2, 2, 2, 1, 4.0, "Inactive Users"),
        (3, 1, 0, 1, 1.0, "Inactive Users"), (4, 1, 0, 0, 0.0, "Inactive Users"), (5, 0, 0, 0, 0.0, "Inactive Users"),
    ]


def test_segment_thresholds(spark):
    # Made-up posters with 99, 100, 150 and 151 likes given, and a non-poster with 200.
    counts = {1: 99, 2: 100, 3: 150, 4: 151, 5: 200}
    likes = [(u, 1000 + i, ts(3, 1)) for u, k in counts.items() for i in range(k)]
    photos = [(u, u, "x", ts(1, 1)) for u in (1, 2, 3, 4)]
    n = network(spark, likes_rows=likes, photo_rows=photos, comment_rows=[])
    as_written = dict(rows(audiences.user_segments(n.users, n.photos, n.likes, n.comments), "user_id", "engagement_level"))
    assert as_written == {1: "Inactive Users", 2: "Moderately Active Users", 3: "Moderately Active Users",
                          4: "Ative Users", 5: "Inactive Users"}
    per_post = dict(rows(audiences.user_segments_per_post(n.users, n.photos, n.likes, n.comments),
                         "user_id", "engagement_level"))
    assert per_post[4] == "Active Users" and per_post[5] == "Inactive Users"


def test_quality_functions(spark):
    # Made-up ids 1, 1, 2, NULL, NULL.
    df = spark.createDataFrame([(1, "a", SIGNUP), (1, "b", SIGNUP), (2, "c", SIGNUP), (None, "d", SIGNUP),
                                (None, None, None)], SCHEMAS["users"])
    assert rows(quality.find_duplicate_keys(df), "id", "duplicate_count") == [(None, 2), (1, 2)]
    kept = quality.delete_duplicated_keys(df)
    assert sorted(r.username or "" for r in kept.collect()) == ["", "c", "d"]
    assert quality.delete_duplicated_keys(kept).count() == kept.count()
    assert quality.find_null_rows(df).count() + quality.delete_null_rows(df).count() == df.count()
    filled = quality.fill_null_values(df, {"id": -1})
    assert filled.where(F.col("id").isNull()).count() == 0 and filled.count() == 5
    with pytest.raises(TypeError):
        quality.fill_null_values(df, {"id": "default_value"})
    one = quality.dedup_keep_one(df)
    assert sorted((r.id, r.username) for r in one.where(F.col("id").isNotNull()).collect()) == [(1, "a"), (2, "c")]
    assert one.count() == 4


def test_helpers(spark):
    df = spark.createDataFrame([(5, 2), (7, 2), (0, 3), (1, 0)], "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio("n", "d")).collect()]
    assert got == [3, 4, 0, None]
    scores = spark.createDataFrame([(i, s) for i, s in enumerate([5, 3, 5, 0, 3, 1])], "id long, s long")
    ranked = dict(rows(dense_rank_by(scores, "s", "r"), "id", "r"))
    assert ranked == {0: 1, 2: 1, 1: 2, 4: 2, 5: 3, 3: 4}
    left = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    right = spark.createDataFrame([(2,)], "k long")
    assert rows(not_in(left, "k", right, "k"), "k") == [(1,)]


def test_hot_key_join_matches_plain_join(spark):
    from engagekit.functions.joins import hot_key_join

    # Made-up fact rows: key 1 holds a third of all rows, NULL keys included.
    big = spark.createDataFrame(
        [(1, i) for i in range(3000)] + [(k, k) for k in range(2, 6002)] + [(None, 0)], "k long, v long"
    )
    small = spark.createDataFrame([(k, f"name{k}") for k in range(1, 5000)] + [(1, "again")], "k long, name string")
    for how in ("inner", "left"):
        got = rows(hot_key_join(big, small, "k", how), "k", "v", "name")
        want = rows(big.join(small, "k", how), "k", "v", "name")
        assert got == want


def test_time_labels_ignore_the_session_zone(spark):
    """02:30 does not exist in New York on 10 March 2024, yet was stored."""
    from pyspark.sql import functions as F

    from engagekit.functions.columns import day_name, hour_label, hour_start, month_label

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        t = spark.sql("SELECT * FROM VALUES (timestamp_ntz'2024-03-10 02:30:00'), (NULL) AS x(t)")
        labels = t.select(hour_label("t"), day_name("t"), month_label("t"), hour_start("t").cast("string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(labels[0]) == ("02", "Sunday", "2024-03", "2024-03-10 02:00:00") and tuple(labels[1]) == (None,) * 4


def test_communities_settle(spark):
    """Made-up ties: a pair, a star around 10, and a ring of six."""
    from engagekit.operators.graph import follow_communities, follow_graph_components

    ties = [(1, 2), *[(10, i) for i in range(11, 16)], *[(20 + i, 20 + (i + 1) % 6) for i in range(6)]]
    rows = [(a, b, None) for x, y in ties for a, b in ((x, y), (y, x))]
    follows = spark.createDataFrame(rows, "follower_id long, followee_id long, created_at timestamp_ntz")
    of = {r.user_id: r.community_id for r in follow_communities(follows).collect()}
    assert of[1] == of[2] and len({of[i] for i in range(10, 16)}) == 1 and len(of) == 14
    chain = spark.createDataFrame([(i, i + 1) for i in range(300)], "follower_id long, followee_id long")
    assert {(r.component_id, r.component_size) for r in follow_graph_components(chain).collect()} == {(0, 301)}
