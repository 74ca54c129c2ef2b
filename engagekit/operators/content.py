"""Content analyses: hashtags, posting times and per-post engagement.

Per-post counts are always aggregated on the fact table first, so the viral
post becomes a single row before it meets ``photos`` or ``photo_tags``.  The
hashtag dictionary is joined only after the links were rolled up per tag id.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions import day_name, hour_label, month_label, rounded_ratio, top_k, top_k_per_group
from engagekit.functions.columns import WEEKDAYS
from engagekit.functions.joins import hot_key_join
from engagekit.functions.partitions import deal_out, joined_rows
from engagekit.functions.ranking import dense_rank_by
from engagekit.operators.measures import attach, comments_on, count_rows, likes_on
from engagekit.session import Scratch


def _photo_ids(photos: DataFrame) -> DataFrame:
    return photos.select(F.col("id").alias("photo_id"))


def avg_tags_per_post(photos: DataFrame, photo_tags: DataFrame) -> DataFrame:
    """Mean tag links per photo over all photos (untagged ones count 0),
    rounded half away from zero; one row, NULL when there are no photos."""
    per_photo = count_rows(photo_tags, "photo_id", "n", "photo_id", F.col("tag_id"))
    counted = attach(_photo_ids(photos), "photo_id", per_photo)
    return counted.agg(
        rounded_ratio(F.sum("n"), F.count(F.lit(1))).alias("avg_tag_per_post")
    )


AVG_TAGS_PER_POST_SQL = """
WITH c AS (
  SELECT p.id, count(t.tag_id) AS n FROM photos p LEFT JOIN photo_tags t ON p.id = t.photo_id GROUP BY p.id)
SELECT CAST(round(avg(n)) AS BIGINT) AS avg_tag_per_post FROM c
"""


def _links_by_name(tags: DataFrame, per_tag: DataFrame) -> DataFrame:
    """Attach tag names to measures already rolled up per tag id.  Unknown
    tag ids drop out; tags that share a name are summed later."""
    names = tags.select(F.col("id").alias("tag_id"), "tag_name")
    return per_tag.join(names, "tag_id", "inner")


def tag_usage(tags: DataFrame, photo_tags: DataFrame) -> DataFrame:
    """Uses of each tag name on photos, most used first."""
    per_tag = count_rows(photo_tags, "tag_id", "n", "tag_id", F.col("photo_id"))
    return (
        _links_by_name(tags, per_tag)
        .groupBy("tag_name")
        .agg(F.sum("n").cast("long").alias("tag_usage_count"))
        .orderBy(F.col("tag_usage_count").desc(), "tag_name")
    )


def _tag_like_means(tags: DataFrame, photo_tags: DataFrame, likes: DataFrame, with_zeros: bool) -> DataFrame:
    per_photo = likes_on(likes, "like_count", actors_only=True)
    links = photo_tags.where(F.col("photo_id").isNotNull()).select("photo_id", "tag_id")
    joined = links.join(per_photo, "photo_id", "left" if with_zeros else "inner").fillna(0, ["like_count"])
    per_tag = joined.groupBy("tag_id").agg(
        F.sum("like_count").alias("likes"), F.count(F.lit(1)).alias("links")
    )
    return (
        _links_by_name(tags, per_tag)
        .groupBy("tag_name")
        .agg(rounded_ratio(F.sum("likes"), F.sum("links")).alias("avg_likes"))
    )


def tag_avg_likes(tags: DataFrame, photo_tags: DataFrame, likes: DataFrame) -> DataFrame:
    """Per tag name, the rounded mean like count over its tag links whose
    photo has at least one like (the original question's inner join)."""
    return _tag_like_means(tags, photo_tags, likes, with_zeros=False)


def tag_avg_likes_all_posts(tags: DataFrame, photo_tags: DataFrame, likes: DataFrame) -> DataFrame:
    """Per tag name, the rounded mean like count over all its tag links,
    photos without likes counting as zero."""
    return _tag_like_means(tags, photo_tags, likes, with_zeros=True)


TAG_AVG_LIKES_ALL_POSTS_SQL = """
WITH c AS (SELECT photo_id, count(user_id) AS n FROM likes GROUP BY photo_id)
SELECT t.tag_name, CAST(round(avg(coalesce(c.n, 0))) AS BIGINT) AS avg_likes
FROM tags t JOIN photo_tags pt ON t.id = pt.tag_id LEFT JOIN c ON pt.photo_id = c.photo_id
GROUP BY t.tag_name
"""


def tag_engagement(tags: DataFrame, photo_tags: DataFrame, likes: DataFrame, comments: DataFrame,
                   limit: int | None = 10) -> DataFrame:
    """Tag names with the highest rounded (likes + comments) per tag use.

    Ties are broken by name so the top ``limit`` is deterministic; ``None``
    returns every name."""
    links = photo_tags.where(F.col("photo_id").isNotNull()).select("photo_id", "tag_id")
    joined = attach(links, "photo_id", likes_on(likes, "l"), comments_on(comments, "c"))
    per_tag = joined.groupBy("tag_id").agg(
        F.count(F.lit(1)).alias("uses"), F.sum("l").alias("l"), F.sum("c").alias("c")
    )
    per_name = (
        _links_by_name(tags, per_tag)
        .groupBy("tag_name")
        .agg(
            F.sum("uses").cast("long").alias("total_posts"),
            F.sum("l").cast("long").alias("total_likes"),
            F.sum("c").cast("long").alias("total_comments"),
        )
        .withColumn(
            "average_engagement",
            rounded_ratio(F.col("total_likes") + F.col("total_comments"), "total_posts"),
        )
    )
    return top_k(per_name, [F.col("average_engagement").desc(), F.col("tag_name").asc()], limit)


def posting_time_engagement(photos: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    """Posts, likes and comments by the hour of day ('00'-'23') and weekday
    name of the photo's creation time, with rounded engagement per post.
    Photos without a time form one group with both labels NULL."""
    per_photo = attach(
        photos.select(F.col("id").alias("photo_id"), "created_dat"),
        "photo_id",
        likes_on(likes, "l"),
        comments_on(comments, "c"),
    )
    return (
        per_photo.groupBy(
            hour_label("created_dat").alias("hour_of_day"), day_name("created_dat").alias("day_of_week")
        )
        .agg(
            F.count(F.lit(1)).alias("total_posts"),
            F.sum("l").cast("long").alias("total_likes"),
            F.sum("c").cast("long").alias("total_comments"),
        )
        .withColumn(
            "average_engagement",
            rounded_ratio(F.col("total_likes") + F.col("total_comments"), "total_posts"),
        )
    )


def post_engagement_facts(photos: DataFrame, likes: DataFrame, comments: DataFrame, photo_tags: DataFrame) -> DataFrame:
    """One row per photo: likes, distinct likers, comments, distinct tags
    and likes within 24 hours of posting.

    Likes are first rolled up per (photo, liker, time), so the viral post
    reaches the join with photos as few rows per task; the first-day window
    needs the post time, so it is counted after that join."""
    like_rows = likes.where(F.col("photo_id").isNotNull()).groupBy("photo_id", "user_id", "created_at").agg(
        F.count(F.lit(1)).alias("n")
    )
    posts = photos.select(F.col("id").alias("photo_id"), F.col("user_id").alias("author_id"), "created_dat")
    first_day = (
        hot_key_join(like_rows, posts.select("photo_id", "created_dat"), "photo_id")
        .where(
            (F.col("created_at") >= F.col("created_dat"))
            & (F.col("created_at") < F.col("created_dat") + F.expr("INTERVAL 24 HOURS"))
        )
        .groupBy("photo_id")
        .agg(F.sum("n").cast("long").alias("first_day_likes"))
    )
    like_stats = like_rows.groupBy("photo_id").agg(
        F.sum("n").cast("long").alias("likes"), F.count_distinct("user_id").alias("likers")
    )
    tag_stats = count_rows(photo_tags.dropDuplicates(["photo_id", "tag_id"]), "photo_id", "tags", "photo_id",
                           F.col("tag_id"))
    return attach(posts, "photo_id", like_stats, comments_on(comments, "comments"), tag_stats, first_day).select(
        "photo_id", "author_id", "likes", "likers", "comments", "tags", "first_day_likes"
    )


POST_ENGAGEMENT_FACTS_SQL = """
SELECT p.id AS photo_id, p.user_id AS author_id,
  (SELECT count(*) FROM likes l WHERE l.photo_id = p.id) AS likes,
  (SELECT count(DISTINCT l.user_id) FROM likes l WHERE l.photo_id = p.id) AS likers,
  (SELECT count(*) FROM comments c WHERE c.photo_id = p.id) AS comments,
  (SELECT count(DISTINCT t.tag_id) FROM photo_tags t WHERE t.photo_id = p.id) AS tags,
  (SELECT count(*) FROM likes l WHERE l.photo_id = p.id AND l.created_at >= p.created_dat
     AND l.created_at < p.created_dat + INTERVAL 24 HOUR) AS first_day_likes
FROM photos p
"""


def top_posts_per_author(photos: DataFrame, likes: DataFrame, k: int = 3) -> DataFrame:
    """Each author's k most-liked photos, ties by photo id, ranked 1..k."""
    per_photo = attach(
        photos.where(F.col("user_id").isNotNull()).select(
            F.col("id").alias("photo_id"), F.col("user_id").alias("author_id")
        ),
        "photo_id",
        likes_on(likes, "like_count"),
    )
    return top_k_per_group(
        per_photo, ["author_id"], [F.col("like_count").desc(), F.col("photo_id").asc()], k
    ).select("author_id", "rank", "photo_id", "like_count")


TOP_POSTS_PER_AUTHOR_SQL = """
WITH c AS (
  SELECT p.user_id AS author_id, p.id AS photo_id,
    (SELECT count(*) FROM likes l WHERE l.photo_id = p.id) AS like_count
  FROM photos p WHERE p.user_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY like_count DESC, photo_id) AS rank FROM c)
SELECT author_id, rank, photo_id, like_count FROM r WHERE rank <= 3
"""


def _named_links(tags: DataFrame, photo_tags: DataFrame) -> DataFrame:
    """Distinct (photo_id, tag_name) pairs of known tags."""
    names = tags.select(F.col("id").alias("tag_id"), "tag_name")
    links = photo_tags.where(F.col("photo_id").isNotNull()).select("photo_id", "tag_id").distinct()
    return links.join(names, "tag_id", "inner").select("photo_id", "tag_name").distinct()


def with_names(events: DataFrame, named: DataFrame, scratch: Scratch, *keys: str) -> DataFrame:
    """Each of the events (photo_id, ...) with every tag name on its post, split on
    ``keys`` by the number of rows, so that grouping by them takes bounded memory."""
    events, named = scratch.keep(events), scratch.keep(named)
    return deal_out(hot_key_join(events, named, "photo_id"), joined_rows(events, named, "photo_id"), *keys)


def tag_cooccurrence(tags: DataFrame, photo_tags: DataFrame, min_posts: int = 2) -> DataFrame:
    """Pairs of tag names carried by the same post, with the number of posts
    carrying both; pairs on fewer than ``min_posts`` posts are left out.

    A post carries at most one row per name from the fixed tag dictionary,
    so the pairs emitted per post are bounded by the dictionary, not by the
    data."""
    named = _named_links(tags, photo_tags)
    a = named.select("photo_id", F.col("tag_name").alias("tag_a"))
    b = named.select("photo_id", F.col("tag_name").alias("tag_b"))
    return (
        a.join(b, "photo_id", "inner")
        .where(F.col("tag_a") < F.col("tag_b"))
        .groupBy("tag_a", "tag_b")
        .agg(F.count(F.lit(1)).alias("posts"))
        .where(F.col("posts") >= min_posts)
    )


TAG_COOCCURRENCE_SQL = """
WITH n AS (
  SELECT DISTINCT pt.photo_id, t.tag_name
  FROM (SELECT DISTINCT photo_id, tag_id FROM photo_tags) pt JOIN tags t ON t.id = pt.tag_id)
SELECT a.tag_name AS tag_a, b.tag_name AS tag_b, count(DISTINCT a.photo_id) AS posts
FROM n a JOIN n b ON a.photo_id = b.photo_id AND a.tag_name < b.tag_name
GROUP BY 1, 2 HAVING count(DISTINCT a.photo_id) >= 2
"""


def tag_usage_monthly(tags: DataFrame, photo_tags: DataFrame, photos: DataFrame) -> DataFrame:
    """Distinct posts per tag name and month of posting, dense-ranked by use
    within the month."""
    posted = photos.where(F.col("created_dat").isNotNull()).select(
        F.col("id").alias("photo_id"), month_label("created_dat").alias("month")
    )
    uses = (
        _named_links(tags, photo_tags)
        .join(posted, "photo_id", "inner")
        .groupBy("month", "tag_name")
        .agg(F.count_distinct("photo_id").alias("uses"))
    )
    return dense_rank_by(uses, "uses", "month_rank", within=["month"]).select(
        "month", "tag_name", "uses", "month_rank"
    )


TAG_USAGE_MONTHLY_SQL = """
WITH u AS (
  SELECT strftime(p.created_dat, '%Y-%m') AS month, t.tag_name, count(DISTINCT p.id) AS uses
  FROM (SELECT DISTINCT photo_id, tag_id FROM photo_tags) pt
  JOIN tags t ON t.id = pt.tag_id JOIN photos p ON p.id = pt.photo_id
  WHERE p.created_dat IS NOT NULL
  GROUP BY 1, 2)
SELECT month, tag_name, uses, dense_rank() OVER (PARTITION BY month ORDER BY uses DESC) AS month_rank FROM u
"""


def tag_audience(tags: DataFrame, photo_tags: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    """Per tag name: posts carrying it, distinct likers, distinct commenters
    and the distinct accounts in either group."""
    named = _named_links(tags, photo_tags)
    actors = (
        likes.where(F.col("user_id").isNotNull() & F.col("photo_id").isNotNull())
        .select("photo_id", "user_id", F.lit(True).alias("liked"), F.lit(False).alias("commented"))
        .unionByName(
            comments.where(F.col("user_id").isNotNull() & F.col("photo_id").isNotNull()).select(
                "photo_id", "user_id", F.lit(False).alias("liked"), F.lit(True).alias("commented")
            )
        )
        .groupBy("photo_id", "user_id")
        .agg(F.max("liked").alias("liked"), F.max("commented").alias("commented"))
    )
    per_name_actor = (
        with_names(actors, named, Scratch(likes.sparkSession, "tag-audience"), "tag_name", "user_id")
        .groupBy("tag_name", "user_id")
        .agg(F.max("liked").alias("liked"), F.max("commented").alias("commented"))
        .groupBy("tag_name")
        .agg(
            F.count_if("liked").alias("likers"),
            F.count_if("commented").alias("commenters"),
            F.count(F.lit(1)).alias("audience"),
        )
    )
    posts = named.groupBy("tag_name").agg(F.count(F.lit(1)).alias("posts"))
    return attach(posts, "tag_name", per_name_actor).select("tag_name", "posts", "likers", "commenters", "audience")


TAG_AUDIENCE_SQL = """
WITH n AS (SELECT DISTINCT pt.photo_id, t.tag_name FROM photo_tags pt JOIN tags t ON t.id = pt.tag_id),
lk AS (SELECT DISTINCT n.tag_name, l.user_id FROM n JOIN likes l ON l.photo_id = n.photo_id WHERE l.user_id IS NOT NULL),
cm AS (SELECT DISTINCT n.tag_name, c.user_id FROM n JOIN comments c ON c.photo_id = n.photo_id WHERE c.user_id IS NOT NULL),
au AS (SELECT tag_name, user_id FROM lk UNION SELECT tag_name, user_id FROM cm)
SELECT p.tag_name, p.posts,
  (SELECT count(*) FROM lk WHERE lk.tag_name = p.tag_name) AS likers,
  (SELECT count(*) FROM cm WHERE cm.tag_name = p.tag_name) AS commenters,
  (SELECT count(*) FROM au WHERE au.tag_name = p.tag_name) AS audience
FROM (SELECT tag_name, count(DISTINCT photo_id) AS posts FROM n GROUP BY tag_name) p
"""


def user_tag_affinity(likes: DataFrame, photo_tags: DataFrame, tags: DataFrame) -> DataFrame:
    """How many distinct liked posts of each account carry each tag name,
    dense-ranked per account (bounded by the tag dictionary per account)."""
    liked = likes.where(F.col("user_id").isNotNull() & F.col("photo_id").isNotNull()).select(
        "user_id", "photo_id"
    ).distinct()
    counts = (
        with_names(liked, _named_links(tags, photo_tags), Scratch(likes.sparkSession, "tag-affinity"), "user_id")
        .groupBy("user_id", "tag_name")
        .agg(F.count(F.lit(1)).alias("liked_posts"))
    )
    w = Window.partitionBy("user_id").orderBy(F.col("liked_posts").desc())
    return counts.withColumn("tag_rank", F.dense_rank().over(w).cast("long"))


USER_TAG_AFFINITY_SQL = """
WITH n AS (
  SELECT DISTINCT pt.photo_id, t.tag_name
  FROM (SELECT DISTINCT photo_id, tag_id FROM photo_tags) pt JOIN tags t ON t.id = pt.tag_id),
c AS (
  SELECT l.user_id, n.tag_name, count(DISTINCT l.photo_id) AS liked_posts
  FROM (SELECT DISTINCT user_id, photo_id FROM likes WHERE user_id IS NOT NULL) l
  JOIN n ON n.photo_id = l.photo_id GROUP BY 1, 2)
SELECT user_id, tag_name, liked_posts,
  dense_rank() OVER (PARTITION BY user_id ORDER BY liked_posts DESC) AS tag_rank
FROM c
"""


def posting_time_effect(photos: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    """How posting hour and weekday change engagement once differences between
    authors are taken out: above 1, posts get more than the same authors' others.

    The logarithm of one more than likes and comments is fitted as a value of the author plus one of
    the slot (hour and weekday), by least squares over all posts.  Taking each
    author's mean out first leaves an equation system of the 168 slots, whose
    coefficients are sums over authors; only those reach the driver.  Slots are
    comparable if authors that posted in both link them, directly or through
    others.  In each such set, the mean over its posts is 1 (of the logarithms, 0).
    Posts without a time are left out."""
    posts = photos.where(F.col("created_dat").isNotNull()).select(F.col("id").alias("photo_id"), "user_id", (F.weekday("created_dat") * 24 + F.hour("created_dat")).alias("slot"))
    posts = attach(posts, "photo_id", likes_on(likes, "likes"), comments_on(comments, "comments"))
    each = posts.groupBy("user_id", "slot").agg(F.count(F.lit(1)).alias("n"), F.sum(F.log1p(F.col("likes") + F.col("comments"))).alias("y"))
    author = each.groupBy("user_id").agg(F.collect_list(F.struct("slot", "n", "y")).alias("slots"), F.sum("n").alias("posts"), (F.sum("y") / F.sum("n")).alias("mean"))
    one = author.select("slots", "posts", "mean", F.explode("slots").alias("a"))
    sums = one.groupBy("a.slot").agg(F.sum("a.n").alias("n"), F.sum(F.col("a.y") - F.col("a.n") * F.col("mean")).alias("y")).collect()
    pairs = one.select("a", "posts", F.explode("slots").alias("b")).groupBy(F.col("a.slot").alias("i"), F.col("b.slot").alias("j"))
    shared = pairs.agg(F.sum(F.col("a.n") * F.col("b.n") / F.col("posts")).alias("w")).collect()

    system, y, n = np.zeros((168, 168)), np.zeros(168), np.zeros(168)
    for r in shared:
        system[r.i, r.j] -= r.w
    for r in sums:
        system[r.slot, r.slot] += r.n
        y[r.slot], n[r.slot] = r.y, r.n
    linked = np.eye(168, dtype=bool)
    linked[[r.i for r in shared], [r.j for r in shared]] = True
    for _ in range(8):  # each step doubles the length of the chains
        linked = linked @ linked
    value = np.linalg.lstsq(system, y, rcond=1e-12)[0]
    value = value - (linked @ (n * value)) / np.maximum(1, linked @ n)
    rows = [(s, int(n[s]), math.exp(value[s])) for s in range(168) if n[s]]
    slots = photos.sparkSession.createDataFrame(rows, "slot int, posts long, factor double")
    names = F.array(*map(F.lit, WEEKDAYS))
    return slots.select(F.lpad((F.col("slot") % 24).cast("string"), 2, "0").alias("hour_of_day"), F.element_at(names, F.floor(F.col("slot") / 24).cast("int") + 1).alias("day_of_week"), "posts", "factor")
