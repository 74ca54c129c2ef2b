"""Audience analyses for campaigns: interests, influencers and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.functions import ratio, top_k
from engagekit.functions.joins import hot_key_join
from engagekit.operators.content import with_names
from engagekit.operators.measures import (
    attach,
    comments_given,
    comments_on,
    count_distinct_values,
    in_degree,
    likes_given,
    likes_on,
    out_degree,
    received_by_author,
    user_pairs,
)
from engagekit.session import Scratch

ATIVE_USERS = "Ative Users"  # label spelled as the original segmentation writes it
ACTIVE_USERS = "Active Users"
MODERATE_USERS = "Moderately Active Users"
INACTIVE_USERS = "Inactive Users"


def user_tag_interests(users, likes, photos, photo_tags, tags) -> DataFrame:
    """Distinct (user, username, tag name) where the user liked a known
    photo carrying a known tag.  Narrow (user, photo) and (photo, tag name)
    pairs are de-duplicated before the joins and names attached last."""
    liked = likes.where(F.col("user_id").isNotNull() & F.col("photo_id").isNotNull()).select(
        "user_id", "photo_id"
    ).distinct()
    known = liked.join(photos.select(F.col("id").alias("photo_id")), "photo_id", "left_semi")
    names = tags.where(F.col("tag_name").isNotNull()).select(F.col("id").alias("tag_id"), "tag_name")
    photo_names = (
        photo_tags.where(F.col("photo_id").isNotNull()).select("photo_id", "tag_id").distinct()
        .join(names, "tag_id", "inner")
        .select("photo_id", "tag_name")
        .distinct()
    )
    scratch = Scratch(likes.sparkSession, "tag-interests")
    pairs = with_names(known, photo_names, scratch, "user_id").select("user_id", "tag_name").distinct()
    return pairs.join(user_pairs(users), "user_id", "inner").select("user_id", "username", "tag_name")


def _distinct_likers_per_author(photos: DataFrame, likes: DataFrame) -> DataFrame:
    pairs = likes.where(F.col("user_id").isNotNull() & F.col("photo_id").isNotNull()).select(
        "photo_id", "user_id"
    ).distinct()
    authored = photos.where(F.col("user_id").isNotNull()).select(
        F.col("id").alias("photo_id"), F.col("user_id").alias("author_id")
    )
    return (
        hot_key_join(pairs, authored, "photo_id")
        .groupBy(F.col("author_id").alias("user_id"))
        .agg(F.count_distinct("user_id").alias("total_likes"))
    )


def _distinct_comments_per_author(photos: DataFrame, comments: DataFrame) -> DataFrame:
    per_photo = count_distinct_values(comments, "photo_id", "id", "n", "photo_id")
    return received_by_author(photos, per_photo, "n", "total_comments")


def _top_order():
    return [F.col("engagement_rate").desc(), F.col("follower_count").desc(), F.col("user_id").asc(),
            F.col("username").asc_nulls_first()]


def influencer_candidates(users, follows, photos, likes, comments, limit: int | None = 10) -> DataFrame:
    """Top accounts among those that follow someone, by distinct likers
    plus distinct comments on their photos, as the original influencer
    query counts them: ``follower_count`` is the number of accounts the
    user follows.  Ties: more follows first, then lower id."""
    card = attach(
        user_pairs(users),
        "user_id",
        out_degree(follows, "follower_count"),
        _distinct_likers_per_author(photos, likes),
        _distinct_comments_per_author(photos, comments),
    ).where(F.col("follower_count") > 0)
    card = card.withColumn("engagement_rate", F.col("total_likes") + F.col("total_comments"))
    return top_k(card, _top_order(), limit).select(
        "user_id", "username", "follower_count", "total_likes", "total_comments", "engagement_rate"
    )


INFLUENCER_CANDIDATES_SQL = """
WITH u AS (SELECT DISTINCT id, username FROM users WHERE id IS NOT NULL),
fc AS (SELECT follower_id, count(*) AS n FROM follows GROUP BY follower_id),
tl AS (SELECT p.user_id, count(DISTINCT l.user_id) AS n FROM photos p JOIN likes l ON p.id = l.photo_id GROUP BY p.user_id),
tc AS (SELECT p.user_id, count(DISTINCT c.id) AS n FROM photos p JOIN comments c ON p.id = c.photo_id GROUP BY p.user_id)
SELECT u.id AS user_id, u.username, fc.n AS follower_count, coalesce(tl.n, 0) AS total_likes,
  coalesce(tc.n, 0) AS total_comments, coalesce(tl.n, 0) + coalesce(tc.n, 0) AS engagement_rate
FROM u JOIN fc ON u.id = fc.follower_id LEFT JOIN tl ON tl.user_id = u.id LEFT JOIN tc ON tc.user_id = u.id
ORDER BY engagement_rate DESC, follower_count DESC, user_id, username NULLS FIRST
LIMIT 10
"""


def influencers_by_rate(users, follows, photos, likes, comments, limit: int | None = 10) -> DataFrame:
    """Top followed accounts by likes plus comments received per follower
    (in-degree), unrounded."""
    card = attach(
        user_pairs(users),
        "user_id",
        in_degree(follows, "follower_count"),
        received_by_author(photos, likes_on(likes, "n"), "n", "total_likes"),
        received_by_author(photos, comments_on(comments, "n"), "n", "total_comments"),
    ).where(F.col("follower_count") > 0)
    card = card.withColumn(
        "engagement_rate", ratio(F.col("total_likes") + F.col("total_comments"), "follower_count")
    )
    return top_k(card, _top_order(), limit).select(
        "user_id", "username", "follower_count", "total_likes", "total_comments", "engagement_rate"
    )


INFLUENCERS_BY_RATE_SQL = """
WITH u AS (SELECT DISTINCT id, username FROM users WHERE id IS NOT NULL),
s AS (
  SELECT u.id AS user_id, u.username,
    (SELECT count(*) FROM follows f WHERE f.followee_id = u.id) AS follower_count,
    (SELECT count(*) FROM likes l JOIN photos p ON p.id = l.photo_id WHERE p.user_id = u.id) AS total_likes,
    (SELECT count(*) FROM comments c JOIN photos p ON p.id = c.photo_id WHERE p.user_id = u.id) AS total_comments
  FROM u)
SELECT user_id, username, follower_count, total_likes, total_comments,
  (total_likes + total_comments) / follower_count AS engagement_rate
FROM s WHERE follower_count > 0
ORDER BY engagement_rate DESC, follower_count DESC, user_id, username NULLS FIRST
LIMIT 10
"""


def _level(rate, posts, low: int, high: int, top_label: str):
    return (
        F.when(posts == 0, F.lit(INACTIVE_USERS))
        .when(rate > high, F.lit(top_label))
        .when(rate.between(low, high), F.lit(MODERATE_USERS))
        .otherwise(F.lit(INACTIVE_USERS))
    )


def user_segments(users, photos, likes, comments, low: int = 100, high: int = 150) -> DataFrame:
    """Every user labelled by likes plus comments given, reproducing the
    original segmentation exactly: non-posters are inactive, both totals are
    multiplied by max(posts, 1) (its join repeats them once per photo), and
    the top label keeps its original spelling."""
    card = attach(
        user_pairs(users),
        "user_id",
        likes_given(likes, "l"),
        comments_given(comments, "c"),
        count_distinct_values(photos, "user_id", "id", "total_photos", "user_id"),
    )
    p = F.col("total_photos")
    rate = F.when(p > 0, F.col("l") + F.col("c")).otherwise(0)
    return card.select(
        "user_id",
        "username",
        (F.col("l") * F.greatest(p, F.lit(1))).alias("total_likes"),
        (F.col("c") * F.greatest(p, F.lit(1))).alias("total_comments"),
        "total_photos",
        rate.cast("double").alias("engagement_rate"),
        _level(rate, p, low, high, ATIVE_USERS).alias("engagement_level"),
    )


def user_segments_per_post(users, photos, likes, comments, low: int = 100, high: int = 150) -> DataFrame:
    """Every user labelled Active, Moderately Active or Inactive by likes
    plus comments given per post, with true totals."""
    card = attach(
        user_pairs(users),
        "user_id",
        likes_given(likes, "total_likes"),
        comments_given(comments, "total_comments"),
        count_distinct_values(photos, "user_id", "id", "total_photos", "user_id"),
    )
    p = F.col("total_photos")
    rate = F.when(p > 0, ratio(F.col("total_likes") + F.col("total_comments"), p)).otherwise(F.lit(0.0))
    return card.select(
        "user_id",
        "username",
        "total_likes",
        "total_comments",
        "total_photos",
        rate.alias("engagement_rate"),
        _level(rate, p, low, high, ACTIVE_USERS).alias("engagement_level"),
    )


USER_SEGMENTS_PER_POST_SQL = """
WITH u AS (SELECT DISTINCT id, username FROM users WHERE id IS NOT NULL),
s AS (
  SELECT u.id AS user_id, u.username,
    (SELECT count(*) FROM likes l WHERE l.user_id = u.id) AS total_likes,
    (SELECT count(*) FROM comments c WHERE c.user_id = u.id) AS total_comments,
    (SELECT count(DISTINCT p.id) FROM photos p WHERE p.user_id = u.id) AS total_photos
  FROM u),
r AS (SELECT *, CASE WHEN total_photos = 0 THEN 0.0
                     ELSE (total_likes + total_comments) / total_photos END AS engagement_rate FROM s)
SELECT user_id, username, total_likes, total_comments, total_photos, CAST(engagement_rate AS DOUBLE) AS engagement_rate,
  CASE WHEN total_photos = 0 THEN 'Inactive Users'
       WHEN engagement_rate > 150 THEN 'Active Users'
       WHEN engagement_rate BETWEEN 100 AND 150 THEN 'Moderately Active Users'
       ELSE 'Inactive Users' END AS engagement_level
FROM r
"""
