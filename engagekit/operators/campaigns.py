"""Campaign planning: which posts and shares win followers and likes, whom to
pay, when each audience engages, and whom to win back.

"The latest event before another" is never an all-pairs comparison: events
meet on (account, author) or (account, post), or run past each other in time
order.  Reference SQL stands next to each analysis that SQL can state.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions import day_name, dense_rank_by, hour_label, month_label, ratio
from engagekit.functions.joins import copy_for_salts, hot_key_join, salt_hot_keys
from engagekit.operators.lifecycle import actions
from engagekit.operators.measures import count_distinct_values, user_pairs
from engagekit.operators.spread import latest_shares
from engagekit.session import Scratch


def user_engagement_shares(users: DataFrame, likes: DataFrame, comments: DataFrame, shares: DataFrame) -> DataFrame:
    """Per calendar month, each known user's likes, comments and shares given,
    dense-ranked by their sum within the month."""
    kinds = {"like_count": likes, "comment_count": comments, "share_count": shares}
    events = reduce(DataFrame.unionByName, [
        df.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
        .select(month_label("created_at").alias("month"), "user_id", F.lit(name).alias("kind"))
        for name, df in kinds.items()
    ])
    counts = events.groupBy("month", "user_id").agg(
        *[F.count_if(F.col("kind") == name).alias(name) for name in kinds], F.count(F.lit(1)).alias("total_engagement")
    )
    scored = counts.join(user_pairs(users), "user_id")
    return dense_rank_by(scored, "total_engagement", "user_rank", within=["month"]).select(
        "month", "user_id", "username", *kinds, "total_engagement", "user_rank"
    )


USER_ENGAGEMENT_SHARES_SQL = """
WITH people AS (SELECT DISTINCT id, username FROM users WHERE id IS NOT NULL),
given AS (
  SELECT user_id, created_at, 'l' AS kind FROM likes
  UNION ALL SELECT user_id, created_at, 'c' FROM comments
  UNION ALL SELECT user_id, created_at, 's' FROM shares)
SELECT strftime(created_at, '%Y-%m') AS month, id AS user_id, username,
  count(*) FILTER (kind = 'l') AS like_count, count(*) FILTER (kind = 'c') AS comment_count,
  count(*) FILTER (kind = 's') AS share_count, count(*) AS total_engagement,
  dense_rank() OVER (PARTITION BY strftime(created_at, '%Y-%m') ORDER BY count(*) DESC) AS user_rank
FROM given JOIN people ON id = user_id WHERE created_at IS NOT NULL
GROUP BY strftime(created_at, '%Y-%m'), id, username
"""


def post_follow_attribution(photos: DataFrame, likes: DataFrame, comments: DataFrame, follows: DataFrame) -> DataFrame:
    """Followers won per post: a new follow is credited to the author's post
    that the follower last liked or commented on before it."""
    events = reduce(DataFrame.unionByName, [
        df.select(F.col("user_id").alias("follower_id"), "photo_id", F.col("created_at").alias("at")) for df in (likes, comments)
    ]).where("follower_id IS NOT NULL AND at IS NOT NULL")
    authored = photos.select(F.col("id").alias("photo_id"), F.col("user_id").alias("followee_id"))
    new = follows.where("created_at IS NOT NULL AND follower_id != followee_id").groupBy("follower_id", "followee_id").agg(
        F.min("created_at").alias("followed_at")
    )
    # Of several posts at the same time, the smallest id is the greatest negated one.
    last = F.max(F.struct("at", (-F.col("photo_id")).alias("post")))
    credited = (
        hot_key_join(events, authored, "photo_id")
        .join(new, ["follower_id", "followee_id"])
        .where("at < followed_at")
        .groupBy("follower_id", "followee_id").agg((-last["post"]).alias("photo_id"))
    )
    return credited.groupBy("photo_id", F.col("followee_id").alias("author_id")).agg(F.count(F.lit(1)).alias("followers_won"))


POST_FOLLOW_ATTRIBUTION_SQL = """
WITH touches AS (
  SELECT e.user_id AS fan, p.user_id AS author, p.id AS post, e.created_at AS at
  FROM (SELECT user_id, photo_id, created_at FROM likes
        UNION SELECT user_id, photo_id, created_at FROM comments) e
  JOIN photos p ON p.id = e.photo_id),
won AS (
  SELECT f.follower_id, f.followee_id,
    (SELECT t.post FROM touches t WHERE t.fan = f.follower_id AND t.author = f.followee_id
     AND t.at < f.followed ORDER BY t.at DESC, t.post LIMIT 1) AS post
  FROM (SELECT follower_id, followee_id, min(created_at) AS followed FROM follows
        WHERE follower_id <> followee_id AND created_at IS NOT NULL GROUP BY ALL) f)
SELECT post AS photo_id, followee_id AS author_id, count(*) AS followers_won
FROM won WHERE post IS NOT NULL GROUP BY ALL
"""


def share_driven_likes(likes: DataFrame, shares: DataFrame, follows: DataFrame) -> DataFrame:
    """Likes that each account's shares brought: a like is credited to the
    followed account that last shared the post before it.

    Likes and shares of a viral post are never paired with each other.  Each
    liker first meets the sharing accounts that it follows, and only those that
    shared the post stay.  Likes and shares then run past each other in time order,
    however often an account shares a post."""
    scratch = Scratch(likes.sparkSession, "share-driven-likes")
    shared = shares.where("user_id IS NOT NULL").select(F.col("user_id").alias("other"), "photo_id", F.col("created_at").alias("shared_at")).distinct()
    per_account = shared.groupBy(F.col("other").alias("sharer")).agg(F.count(F.lit(1)).alias("shares"))
    liked = likes.where("user_id IS NOT NULL").select("user_id", "photo_id", F.col("created_at").alias("at")).distinct()
    followed = (
        follows.where("follower_id != followee_id").select(F.col("follower_id").alias("user_id"), F.col("followee_id").alias("other"))
        .distinct().join(per_account, F.col("other") == F.col("sharer"), "left_semi")
    )
    seen = latest_shares(liked.join(followed, "user_id").join(shared, ["photo_id", "other"], "left_semi"), shared, scratch)
    last = F.max(F.struct("shared_at", (-F.col("other")).alias("by")))
    credited = (
        seen.groupBy("user_id", "photo_id", "at").agg((-last["by"]).alias("sharer"))
        .groupBy("sharer").agg(F.count(F.lit(1)).alias("credited_likes"))
    )
    return per_account.join(credited, "sharer", "left").fillna(0, ["credited_likes"]).select(
        F.col("sharer").alias("user_id"), "shares", "credited_likes", ratio("credited_likes", "shares").alias("likes_per_share")
    )


SHARE_DRIVEN_LIKES_SQL = """
WITH s AS (SELECT DISTINCT user_id, photo_id, created_at FROM shares),
l AS (SELECT DISTINCT user_id, photo_id, created_at FROM likes),
seen AS (
  SELECT s.user_id AS sharer, row_number() OVER (
    PARTITION BY l.user_id, l.photo_id, l.created_at ORDER BY s.created_at DESC, s.user_id) AS nth
  FROM l JOIN s ON s.photo_id = l.photo_id AND s.created_at < l.created_at AND s.user_id <> l.user_id
  WHERE EXISTS (SELECT 1 FROM follows f WHERE f.follower_id = l.user_id AND f.followee_id = s.user_id)),
credit AS (SELECT sharer, count(*) AS n FROM seen WHERE nth = 1 GROUP BY sharer)
SELECT s.user_id, count(*) AS shares, coalesce(any_value(n), 0) AS credited_likes,
  coalesce(any_value(n), 0) / count(*) AS likes_per_share
FROM s LEFT JOIN credit ON sharer = s.user_id WHERE s.user_id IS NOT NULL GROUP BY s.user_id
"""


def _age_group(born: Column, on: dt.date) -> Column:
    """Completed years on a day, rounded down to tens; NULL if born later."""
    birthday_to_come = F.month(born) * 100 + F.day(born) > on.month * 100 + on.day
    years = on.year - F.year(born) - birthday_to_come.cast("int")
    return F.when(born <= F.lit(on), (F.floor(years / 10) * 10).cast("string"))


def demographic_engagement(
    profiles: DataFrame, photos: DataFrame, likes: DataFrame, comments: DataFrame, on: dt.date = dt.date(2025, 1, 1)
) -> DataFrame:
    """Likes, comments and engaging accounts by age group, gender and location
    and by the hour and weekday at which the post was published.  Ages are those
    on the day ``on``; what a profile doesn't tell counts as 'unknown'."""
    events = reduce(DataFrame.unionByName, [
        df.where("user_id IS NOT NULL").select("user_id", "photo_id", F.lit(kind).alias("kind"))
        for kind, df in (("like", likes), ("comment", comments))
    ])
    counted = [F.count_if(F.col("kind") == k).alias(f"{k}s") for k in ("like", "comment")]
    slots = photos.select(F.col("id").alias("photo_id"), hour_label("created_dat").alias("hour_of_day"), day_name("created_dat").alias("day_of_week"))
    # One row per account, hour and weekday: counting rows then counts accounts.
    per_account = (
        hot_key_join(events.groupBy("user_id", "photo_id").agg(*counted), slots, "photo_id")
        .groupBy("user_id", "hour_of_day", "day_of_week").agg(F.sum("likes").alias("likes"), F.sum("comments").alias("comments"))
    )
    text = {c: F.nullif(F.lower(F.trim(c)), F.lit("")) for c in ("gender", "location")}
    groups = {"age": _age_group(F.col("birth_date"), on), **text}
    known = profiles.select("user_id", *[g.alias(name) for name, g in groups.items()])
    dimensions = F.array(*[
        F.struct(F.lit(name).alias("dimension"), F.coalesce(name, F.lit("unknown")).alias("group_value")) for name in groups
    ])
    return (
        per_account.join(known, "user_id", "left").select(F.explode(dimensions).alias("d"), *per_account.columns)
        .groupBy("d.dimension", "d.group_value", "hour_of_day", "day_of_week")
        .agg(F.sum("likes").alias("likes"), F.sum("comments").alias("comments"), F.count(F.lit(1)).alias("accounts"))
    )


DEMOGRAPHIC_ENGAGEMENT_SQL = """
WITH e AS (
  SELECT user_id, photo_id, 1 AS l, 0 AS c FROM likes
  UNION ALL SELECT user_id, photo_id, 0, 1 FROM comments),
facts AS (
  SELECT e.*, strftime(created_dat, '%H') AS hour_of_day, dayname(created_dat) AS day_of_week,
    CASE WHEN birth_date <= DATE '2025-01-01'
      THEN CAST(datesub('year', birth_date, DATE '2025-01-01') // 10 * 10 AS VARCHAR) END AS age,
    lower(trim(gender, ' ')) AS gender, lower(trim(location, ' ')) AS location
  FROM e JOIN photos p ON p.id = e.photo_id LEFT JOIN profiles r ON r.user_id = e.user_id
  WHERE e.user_id IS NOT NULL),
long AS (
  SELECT *, 'age' AS dimension, age AS v FROM facts
  UNION ALL SELECT *, 'gender', gender FROM facts
  UNION ALL SELECT *, 'location', location FROM facts)
SELECT dimension, coalesce(nullif(v, ''), 'unknown') AS group_value, hour_of_day, day_of_week,
  CAST(sum(l) AS BIGINT) AS likes, CAST(sum(c) AS BIGINT) AS comments, count(DISTINCT user_id) AS accounts
FROM long GROUP BY ALL
"""


def influencer_reach_plan(users: DataFrame, follows: DataFrame, picks: int = 10) -> DataFrame:
    """The accounts to pay so that together they reach the most people: each
    pick adds the most followers that no earlier pick reaches (ties: smallest
    id), until ``picks`` are made or nobody is left to reach.

    Every pick is one count over the follow edges, made when this is called;
    only the picked row comes to the driver."""
    spark = follows.sparkSession
    candidates = users.where("id IS NOT NULL").select(F.col("id").alias("followee_id")).distinct()
    edges = Scratch(spark, "reach").keep(
        follows.where("follower_id != followee_id").select("follower_id", "followee_id").distinct().join(candidates, "followee_id", "left_semi")
    )
    plan: list[tuple[int, int, int, int, int]] = []
    total = 0
    while len(plan) < picks:
        picked = [row[1] for row in plan]
        reached = edges.where(F.col("followee_id").isin(picked)).select("follower_id").distinct()
        left = edges.join(reached, "follower_id", "left_anti") if picked else edges
        best = left.groupBy("followee_id").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "followee_id").first()
        if best is None:
            break
        total += best.n
        followers = edges.where(F.col("followee_id") == best.followee_id).count()
        plan.append((len(plan) + 1, best.followee_id, followers, best.n, total))
    return spark.createDataFrame(plan, "pick long, user_id long, followers long, new_followers long, total_reach long")


def win_back_campaign(
    users: DataFrame, photos: DataFrame, likes: DataFrame, comments: DataFrame, follows: DataFrame, quiet_days: int = 30
) -> DataFrame:
    """Accounts whose last action is more than ``quiet_days`` before the newest
    one of all, the posts they missed from accounts they follow, and the missed
    post with the most likers.

    Per author, posts and the last actions of quiet followers are sorted
    together, newest first.  Running totals then tell each follower how many
    posts came later and which was liked most, so no follower is paired with
    every post.  Authors with very many followers are split."""
    latest = actions(photos, likes, comments, follows).groupBy(F.col("actor").alias("user_id")).agg(F.max("ts").alias("last_action"))
    as_of = latest.select(F.max("last_action")).scalar()
    known = users.select(F.col("id").alias("user_id")).distinct()
    quiet = latest.where(F.col("last_action") < as_of - F.make_dt_interval(F.lit(quiet_days))).join(known, "user_id", "left_semi")

    followed = follows.where("follower_id != followee_id").select(F.col("follower_id").alias("user_id"), F.col("followee_id").alias("author")).distinct()
    waiting, hot = salt_hot_keys(followed.join(quiet, "user_id").withColumnRenamed("last_action", "at"), "author")
    likers = count_distinct_values(likes, "photo_id", "user_id", "likers", "id")
    posts = (
        photos.where("user_id IS NOT NULL AND created_dat IS NOT NULL")
        .select("id", F.col("user_id").alias("author"), F.col("created_dat").alias("at")).distinct().join(likers, "id", "left")
        .select("author", "at", F.struct(F.coalesce("likers", F.lit(0)).alias("likers"), (-F.col("id")).alias("post")).alias("post"))
    )
    # At equal times the follower comes first: a post must be later to be missed.
    newest_first = (
        Window.partitionBy("author", "__salt").orderBy(F.desc("at"), F.col("post").isNotNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    missed = (
        waiting.unionByName(copy_for_salts(posts, "author", hot), allowMissingColumns=True)
        .select("user_id", F.count("post").over(newest_first).alias("n"), F.max("post").over(newest_first).alias("best"))
        .where("user_id IS NOT NULL").groupBy("user_id").agg(F.sum("n").alias("missed_posts"), F.max("best").alias("best"))
    )
    return quiet.join(missed, "user_id", "left").select(
        "user_id", "last_action", F.coalesce("missed_posts", F.lit(0)).alias("missed_posts"), (-F.col("best.post")).alias("suggested_photo_id")
    )


WIN_BACK_CAMPAIGN_SQL = """
WITH acts AS (
  SELECT user_id AS who, created_dat AS acted FROM photos
  UNION ALL SELECT user_id, created_at FROM likes
  UNION ALL SELECT user_id, created_at FROM comments
  UNION ALL SELECT follower_id, created_at FROM follows),
gone AS (
  SELECT who, max(acted) AS last_action FROM acts WHERE who IN (SELECT id FROM users) GROUP BY who
  HAVING max(acted) < (SELECT max(acted) FROM acts WHERE who IS NOT NULL) - INTERVAL 720 HOURS),
fans AS (SELECT photo_id, count(DISTINCT user_id) AS n FROM likes GROUP BY photo_id),
missed AS (
  SELECT DISTINCT g.who, p.id, coalesce(n, 0) AS n FROM gone g
  JOIN follows f ON f.follower_id = g.who AND f.followee_id <> g.who
  JOIN photos p ON p.user_id = f.followee_id AND p.created_dat > g.last_action
  LEFT JOIN fans ON fans.photo_id = p.id)
SELECT g.who AS user_id, g.last_action, count(m.id) AS missed_posts,
  first(m.id ORDER BY m.n DESC, m.id) AS suggested_photo_id
FROM gone g LEFT JOIN missed m ON m.who = g.who GROUP BY g.who, g.last_action
"""
