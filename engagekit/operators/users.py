"""User activity analyses: who does how much, and how users rank.

Actions *given* by a user are likes and comments whose ``user_id`` is the
user; actions *received* are likes and comments on the user's own photos.
Users rows with a NULL id are left out and a repeated (id, username) pair
counts once, unless a function says it keeps users rows as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.functions import dense_rank_by, not_in, rounded_ratio
from engagekit.operators.measures import (
    attach,
    comments_given,
    comments_on,
    count_distinct_values,
    count_rows,
    in_degree,
    likes_given,
    likes_on,
    out_degree,
    posts_of,
    received_by_author,
    user_pairs,
)


def user_activity(users: DataFrame, photos: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    """Per user: distinct posts, distinct photos liked and distinct comments
    written.  Every user appears, with zeros when inactive; a re-sent like
    never changes a count."""
    posts = count_distinct_values(photos, "user_id", "id", "number_of_posts", "user_id")
    liked = count_distinct_values(likes, "user_id", "photo_id", "number_of_likes", "user_id")
    written = count_distinct_values(comments, "user_id", "id", "number_of_comments", "user_id")
    return attach(user_pairs(users), "user_id", posts, liked, written).select(
        "user_id", "username", "number_of_posts", "number_of_likes", "number_of_comments"
    )


USER_ACTIVITY_SQL = """
WITH u AS (SELECT DISTINCT id, username FROM users WHERE id IS NOT NULL)
SELECT u.id AS user_id, u.username,
  (SELECT count(DISTINCT p.id) FROM photos p WHERE p.user_id = u.id) AS number_of_posts,
  (SELECT count(DISTINCT l.photo_id) FROM likes l WHERE l.user_id = u.id) AS number_of_likes,
  (SELECT count(DISTINCT c.id) FROM comments c WHERE c.user_id = u.id) AS number_of_comments
FROM u
"""


def activity_distribution(users: DataFrame, photos: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    """Histogram of activity over the distinct user ids: for each metric
    ('posts', 'likes', 'comments') and count, how many users have it."""
    ids = users.where(F.col("id").isNotNull()).select(F.col("id").alias("user_id")).distinct()
    posts = count_rows(photos, "user_id", "posts", "user_id")
    liked = count_distinct_values(likes, "user_id", "photo_id", "likes", "user_id")
    written = count_distinct_values(comments, "user_id", "id", "comments", "user_id")
    per_user = attach(ids, "user_id", posts, liked, written)
    long_form = per_user.unpivot("user_id", ["posts", "likes", "comments"], "metric", "activity_count")
    return long_form.groupBy("metric", "activity_count").agg(F.count(F.lit(1)).alias("num_users"))


ACTIVITY_DISTRIBUTION_SQL = """
WITH u AS (SELECT DISTINCT id FROM users WHERE id IS NOT NULL),
m AS (
  SELECT 'posts' AS metric, (SELECT count(*) FROM photos p WHERE p.user_id = u.id) AS activity_count FROM u
  UNION ALL
  SELECT 'likes', (SELECT count(DISTINCT l.photo_id) FROM likes l WHERE l.user_id = u.id) FROM u
  UNION ALL
  SELECT 'comments', (SELECT count(DISTINCT c.id) FROM comments c WHERE c.user_id = u.id) FROM u)
SELECT metric, CAST(activity_count AS BIGINT) AS activity_count, count(*) AS num_users
FROM m GROUP BY metric, activity_count
"""


def username_engagement_rank(users: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    """Likes plus comments given, summed per username and dense-ranked.

    Grouping by name merges namesakes, a users row stored twice counts its
    actions twice, and rows with a NULL username drop out -- the grouping
    the original engagement question used."""
    rows = users.where(F.col("username").isNotNull()).select(F.col("id").alias("user_id"), "username")
    per_row = attach(rows, "user_id", likes_given(likes), comments_given(comments))
    totals = per_row.groupBy("username").agg(
        F.sum("likes_given").cast("long").alias("total_likes"),
        F.sum("comments_given").cast("long").alias("total_comments"),
    )
    scored = totals.withColumn("engagement_rate", F.col("total_likes") + F.col("total_comments"))
    return dense_rank_by(scored, "engagement_rate", "engagement_rate_rank").select(
        "username", "total_likes", "total_comments", "engagement_rate", "engagement_rate_rank"
    )


USERNAME_ENGAGEMENT_RANK_SQL = """
WITH per_row AS (
  SELECT u.username,
    (SELECT count(*) FROM likes l WHERE l.user_id = u.id) AS lk,
    (SELECT count(*) FROM comments c WHERE c.user_id = u.id) AS cm
  FROM users u WHERE u.username IS NOT NULL)
SELECT username, CAST(sum(lk) AS BIGINT) AS total_likes, CAST(sum(cm) AS BIGINT) AS total_comments,
  CAST(sum(lk) + sum(cm) AS BIGINT) AS engagement_rate,
  dense_rank() OVER (ORDER BY sum(lk) + sum(cm) DESC) AS engagement_rate_rank
FROM per_row GROUP BY username
"""


def avg_post_engagement(users: DataFrame, photos: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    """Per author: the mean over their photos of likes plus comments with a
    known actor, rounded half away from zero.  Non-posters are absent."""
    per_photo = attach(
        photos.where(F.col("user_id").isNotNull()).select(F.col("id").alias("photo_id"), "user_id"),
        "photo_id",
        likes_on(likes, "l", actors_only=True),
        comments_on(comments, "c", actors_only=True),
    )
    per_author = per_photo.groupBy("user_id").agg(
        F.sum(F.col("l") + F.col("c")).alias("engagement"), F.count(F.lit(1)).alias("photos")
    )
    return (
        user_pairs(users)
        .join(per_author, "user_id", "inner")
        .select("user_id", "username", rounded_ratio("engagement", "photos").alias("avg_engagement_rate"))
    )


AVG_POST_ENGAGEMENT_SQL = """
WITH pe AS (
  SELECT p.id, p.user_id,
    (SELECT count(l.user_id) FROM likes l WHERE l.photo_id = p.id)
      + (SELECT count(c.user_id) FROM comments c WHERE c.photo_id = p.id) AS e
  FROM photos p)
SELECT u.id AS user_id, u.username, CAST(round(avg(pe.e)) AS BIGINT) AS avg_engagement_rate
FROM pe JOIN users u ON u.id = pe.user_id
GROUP BY u.id, u.username
"""


def users_never_liked(users: DataFrame, likes: DataFrame) -> DataFrame:
    """Users rows whose id is NOT IN likes.user_id, with SQL's NULL rules:
    empty when any like has a NULL user_id, every row when likes is empty."""
    return not_in(users, "id", likes, "user_id").select("id", "username")


USERS_NEVER_LIKED_SQL = """
SELECT id, username FROM users WHERE id NOT IN (SELECT user_id FROM likes)
"""


def user_totals(users: DataFrame, likes: DataFrame, comments: DataFrame, photos: DataFrame, photo_tags: DataFrame) -> DataFrame:
    """Per users row as stored: likes given, comments given, and tag links
    on the user's own photos (links to unknown tags count)."""
    tags_per_photo = count_rows(photo_tags, "photo_id", "tags_on", "photo_id", F.col("tag_id"))
    tags_used = received_by_author(photos, tags_per_photo, "tags_on", "num_of_phototags")
    rows = users.select(F.col("id").alias("user_id"), "username")
    return attach(
        rows, "user_id", likes_given(likes, "num_of_likes"), comments_given(comments, "num_of_comments"), tags_used
    ).select(
        F.col("user_id").alias("userid"), "username", "num_of_likes", "num_of_comments", "num_of_phototags"
    )


USER_TOTALS_SQL = """
SELECT u.id AS userid, u.username,
  (SELECT count(*) FROM likes l WHERE l.user_id = u.id) AS num_of_likes,
  (SELECT count(*) FROM comments c WHERE c.user_id = u.id) AS num_of_comments,
  (SELECT count(pt.tag_id) FROM photos p JOIN photo_tags pt ON p.id = pt.photo_id
     WHERE p.user_id = u.id) AS num_of_phototags
FROM users u
"""


def user_engagement_rank(users: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    """Every user with all-time likes and comments given, dense-ranked by
    their sum, highest first."""
    scored = attach(
        user_pairs(users), "user_id", likes_given(likes, "like_count"), comments_given(comments, "comment_count")
    ).withColumn("total_engagement", F.col("like_count") + F.col("comment_count"))
    return dense_rank_by(scored, "total_engagement", "user_rank").select(
        "user_id", "username", "like_count", "comment_count", "total_engagement", "user_rank"
    )


USER_ENGAGEMENT_RANK_SQL = """
WITH u AS (SELECT DISTINCT id, username FROM users WHERE id IS NOT NULL),
s AS (
  SELECT u.id, u.username,
    (SELECT count(*) FROM likes l WHERE l.user_id = u.id) AS lc,
    (SELECT count(*) FROM comments c WHERE c.user_id = u.id) AS cc
  FROM u)
SELECT id AS user_id, username, lc AS like_count, cc AS comment_count, lc + cc AS total_engagement,
  dense_rank() OVER (ORDER BY lc + cc DESC) AS user_rank
FROM s
"""


def monthly_engagement_rank(users: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    """Per calendar month ('yyyy-MM') of the action, each known user's likes
    and comments given that month, dense-ranked within the month."""

    def monthly(df: DataFrame, name: str) -> DataFrame:
        return (
            df.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
            .groupBy(F.date_format("created_at", "yyyy-MM").alias("month"), "user_id")
            .agg(F.count(F.lit(1)).alias(name))
        )

    counts = (
        monthly(likes, "like_count")
        .join(monthly(comments, "comment_count"), ["month", "user_id"], "full")
        .fillna(0, subset=["like_count", "comment_count"])
    )
    scored = (
        counts.join(user_pairs(users), "user_id", "inner")
        .withColumn("total_engagement", F.col("like_count") + F.col("comment_count"))
    )
    return dense_rank_by(scored, "total_engagement", "user_rank", within=["month"]).select(
        "month", "user_id", "username", "like_count", "comment_count", "total_engagement", "user_rank"
    )


MONTHLY_ENGAGEMENT_RANK_SQL = """
WITH u AS (SELECT DISTINCT id, username FROM users WHERE id IS NOT NULL),
a AS (
  SELECT strftime(created_at, '%Y-%m') AS month, user_id, 1 AS is_like, 0 AS is_comment
  FROM likes WHERE user_id IS NOT NULL AND created_at IS NOT NULL
  UNION ALL
  SELECT strftime(created_at, '%Y-%m'), user_id, 0, 1
  FROM comments WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
m AS (
  SELECT month, user_id, CAST(sum(is_like) AS BIGINT) AS like_count,
    CAST(sum(is_comment) AS BIGINT) AS comment_count
  FROM a GROUP BY month, user_id)
SELECT m.month, m.user_id, u.username, m.like_count, m.comment_count,
  m.like_count + m.comment_count AS total_engagement,
  dense_rank() OVER (PARTITION BY m.month ORDER BY m.like_count + m.comment_count DESC) AS user_rank
FROM m JOIN u ON u.id = m.user_id
"""


def _scorecard(users: DataFrame, likes: DataFrame, comments: DataFrame, photos: DataFrame,
               photo_tags: DataFrame, follows: DataFrame, corrected: bool) -> DataFrame:
    tags_per_photo = count_rows(photo_tags, "photo_id", "tags_on", "photo_id", F.col("tag_id"))
    if corrected:
        tag_count = received_by_author(photos, tags_per_photo, "tags_on", "num_of_phototags")
        follow_measures = [
            in_degree(follows, "follower_count"),
            out_degree(follows, "followee_count"),
        ]
    else:
        # As the original scorecard joins it: a user's id matched to a photo
        # id, repeated once per photo the user posted.
        tag_count = tags_per_photo.withColumnRenamed("photo_id", "user_id").withColumnRenamed(
            "tags_on", "tags_on_same_id"
        )
        follow_measures = [
            out_degree(follows, "follower_count"),
            out_degree(follows, "followee_count", F.col("followee_id")),
        ]
    card = attach(
        user_pairs(users),
        "user_id",
        likes_given(likes, "num_of_likes"),
        comments_given(comments, "num_of_comments"),
        posts_of(photos, "num_of_photos"),
        tag_count,
        *follow_measures,
    )
    if not corrected:
        card = card.withColumn("num_of_phototags", F.col("num_of_photos") * F.col("tags_on_same_id"))
    return card.withColumn(
        "engagement_rate", F.col("num_of_likes") + F.col("num_of_comments") + F.col("num_of_photos")
    ).withColumnRenamed("user_id", "userid")


SCORECARD_COLUMNS = [
    "userid",
    "username",
    "num_of_likes",
    "num_of_comments",
    "num_of_photos",
    "num_of_phototags",
    "follower_count",
    "followee_count",
    "engagement_rate",
    "engagement_rate_rank",
]


def loyal_users(users, likes, comments, photos, photo_tags, follows) -> DataFrame:
    """Scorecard of every user, dense-ranked by likes + comments + posts,
    highest first, computed as the original scorecard query does: both
    follow counts are the accounts the user follows, and the tag count pairs
    the user's id with a photo id, once per photo the user posted."""
    card = _scorecard(users, likes, comments, photos, photo_tags, follows, corrected=False)
    return dense_rank_by(card, "engagement_rate", "engagement_rate_rank").select(*SCORECARD_COLUMNS)


def least_active_users(users, likes, comments, photos, photo_tags, follows) -> DataFrame:
    """The loyal_users scorecard ranked ascending: least active first."""
    card = _scorecard(users, likes, comments, photos, photo_tags, follows, corrected=False)
    return dense_rank_by(card, "engagement_rate", "engagement_rate_rank", ascending=True).select(
        *SCORECARD_COLUMNS
    )


def user_scorecard(users, likes, comments, photos, photo_tags, follows) -> DataFrame:
    """Corrected scorecard: tag links on the user's own photos, followers
    (in-degree) and followings (out-degree), dense-ranked by activity."""
    card = _scorecard(users, likes, comments, photos, photo_tags, follows, corrected=True)
    return dense_rank_by(card, "engagement_rate", "engagement_rate_rank").select(*SCORECARD_COLUMNS)


_SCORECARD_SQL = """
WITH u AS (SELECT DISTINCT id, username FROM users WHERE id IS NOT NULL),
s AS (
  SELECT u.id, u.username,
    (SELECT count(*) FROM likes l WHERE l.user_id = u.id) AS nl,
    (SELECT count(*) FROM comments c WHERE c.user_id = u.id) AS nc,
    (SELECT count(*) FROM photos p WHERE p.user_id = u.id) AS np,
    {phototags} AS npt,
    {followers} AS fo,
    {followees} AS fe
  FROM u)
SELECT id AS userid, username, nl AS num_of_likes, nc AS num_of_comments, np AS num_of_photos,
  CAST(npt AS BIGINT) AS num_of_phototags, fo AS follower_count, fe AS followee_count,
  nl + nc + np AS engagement_rate,
  dense_rank() OVER (ORDER BY nl + nc + np {direction}) AS engagement_rate_rank
FROM s
"""

_AS_WRITTEN = dict(
    phototags="(SELECT count(*) FROM photos p WHERE p.user_id = u.id)"
    " * (SELECT count(pt.tag_id) FROM photo_tags pt WHERE pt.photo_id = u.id)",
    followers="(SELECT count(*) FROM follows f WHERE f.follower_id = u.id)",
    followees="(SELECT count(f.followee_id) FROM follows f WHERE f.follower_id = u.id)",
)

LOYAL_USERS_SQL = _SCORECARD_SQL.format(direction="DESC", **_AS_WRITTEN)
LEAST_ACTIVE_USERS_SQL = _SCORECARD_SQL.format(direction="ASC", **_AS_WRITTEN)
USER_SCORECARD_SQL = _SCORECARD_SQL.format(
    direction="DESC",
    phototags="(SELECT count(pt.tag_id) FROM photos p JOIN photo_tags pt ON pt.photo_id = p.id"
    " WHERE p.user_id = u.id)",
    followers="(SELECT count(*) FROM follows f WHERE f.followee_id = u.id)",
    followees="(SELECT count(*) FROM follows f WHERE f.follower_id = u.id)",
)


def inactive_users(users, likes, comments, photos, max_score: int = 0) -> DataFrame:
    """Users whose likes + comments given + posts is at most ``max_score``."""
    card = attach(
        user_pairs(users), "user_id", likes_given(likes, "l"), comments_given(comments, "c"), posts_of(photos, "p")
    )
    return (
        card.select("user_id", "username", (F.col("l") + F.col("c") + F.col("p")).alias("activity_score"))
        .where(F.col("activity_score") <= max_score)
    )


INACTIVE_USERS_SQL = """
WITH u AS (SELECT DISTINCT id, username FROM users WHERE id IS NOT NULL),
s AS (
  SELECT u.id AS user_id, u.username,
    (SELECT count(*) FROM likes l WHERE l.user_id = u.id)
    + (SELECT count(*) FROM comments c WHERE c.user_id = u.id)
    + (SELECT count(*) FROM photos p WHERE p.user_id = u.id) AS activity_score
  FROM u)
SELECT * FROM s WHERE activity_score <= 0
"""


def received_engagement_rank(users, photos, likes, comments) -> DataFrame:
    """Every user dense-ranked by likes plus comments received on their own
    photos (all rows, NULL actors included)."""
    scored = attach(
        user_pairs(users),
        "user_id",
        received_by_author(photos, likes_on(likes, "n"), "n", "likes_received"),
        received_by_author(photos, comments_on(comments, "n"), "n", "comments_received"),
    ).withColumn("engagement", F.col("likes_received") + F.col("comments_received"))
    return dense_rank_by(scored, "engagement", "engagement_rank").select(
        "user_id", "username", "likes_received", "comments_received", "engagement", "engagement_rank"
    )


RECEIVED_ENGAGEMENT_RANK_SQL = """
WITH u AS (SELECT DISTINCT id, username FROM users WHERE id IS NOT NULL),
s AS (
  SELECT u.id, u.username,
    (SELECT count(*) FROM likes l JOIN photos p ON p.id = l.photo_id WHERE p.user_id = u.id) AS lr,
    (SELECT count(*) FROM comments c JOIN photos p ON p.id = c.photo_id WHERE p.user_id = u.id) AS cr
  FROM u)
SELECT id AS user_id, username, lr AS likes_received, cr AS comments_received, lr + cr AS engagement,
  dense_rank() OVER (ORDER BY lr + cr DESC) AS engagement_rank
FROM s
"""
