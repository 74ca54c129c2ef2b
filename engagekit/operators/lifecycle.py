"""Account lifecycle: daily activity, acquisition, retention and sessions.

An *action* is a post (author, created_dat), a like or comment given
(user_id, created_at) or a follow made (follower_id, created_at).  Action
streams are unioned narrowly (actor, time, kind) and rolled up before any
join, so an account or a day holding a large share of actions is reduced
map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions import month_index, month_label
from engagekit.functions.joins import hot_key_join
from engagekit.functions.partitions import deal_out


def actions(photos: DataFrame, likes: DataFrame, comments: DataFrame, follows: DataFrame | None = None) -> DataFrame:
    """(actor, ts, kind) rows of every action with a known actor and time."""
    parts = [
        photos.select(F.col("user_id").alias("actor"), F.col("created_dat").alias("ts"), F.lit("post").alias("kind")),
        likes.select(F.col("user_id").alias("actor"), F.col("created_at").alias("ts"), F.lit("like").alias("kind")),
        comments.select(F.col("user_id").alias("actor"), F.col("created_at").alias("ts"), F.lit("comment").alias("kind")),
    ]
    if follows is not None:
        parts.append(
            follows.select(
                F.col("follower_id").alias("actor"), F.col("created_at").alias("ts"), F.lit("follow").alias("kind")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("actor").isNotNull() & F.col("ts").isNotNull())


def daily_active_users(photos, likes, comments, follows) -> DataFrame:
    """Per calendar day: distinct acting accounts and the rows of each action.

    Actions are first counted for each account and day, in parts of bounded size."""
    kinds = {"post": "posts", "like": "likes", "comment": "comments", "follow": "follows"}
    a = actions(photos, likes, comments, follows).select("actor", F.to_date("ts").alias("day"), "kind")
    a = deal_out(a, sum(df.count() for df in (photos, likes, comments, follows)), "day", "actor")
    per_account = a.groupBy("day", "actor").agg(*[F.count_if(F.col("kind") == k).alias(name) for k, name in kinds.items()])
    return per_account.groupBy("day").agg(
        F.count(F.lit(1)).alias("active_users"), *[F.sum(name).alias(name) for name in kinds.values()]
    )


DAILY_ACTIVE_USERS_SQL = """
WITH a AS (
  SELECT user_id AS actor, created_dat AS ts, 'post' AS kind FROM photos
  UNION ALL SELECT user_id, created_at, 'like' FROM likes
  UNION ALL SELECT user_id, created_at, 'comment' FROM comments
  UNION ALL SELECT follower_id, created_at, 'follow' FROM follows)
SELECT CAST(ts AS DATE) AS day, count(DISTINCT actor) AS active_users,
  count(*) FILTER (WHERE kind = 'post') AS posts, count(*) FILTER (WHERE kind = 'like') AS likes,
  count(*) FILTER (WHERE kind = 'comment') AS comments, count(*) FILTER (WHERE kind = 'follow') AS follows
FROM a WHERE actor IS NOT NULL AND ts IS NOT NULL GROUP BY 1
"""


def signups(users: DataFrame) -> DataFrame:
    """(user_id, signup): earliest non-NULL creation time per non-NULL id."""
    return (
        users.where(F.col("id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy(F.col("id").alias("user_id"))
        .agg(F.min("created_at").alias("signup"))
    )


def signup_acquisition_monthly(users, photos, likes, comments, follows) -> DataFrame:
    """New accounts per signup month, and how many of them ever acted."""
    actors = (
        photos.select(F.col("user_id").alias("user_id"))
        .unionByName(likes.select("user_id"))
        .unionByName(comments.select("user_id"))
        .unionByName(follows.select(F.col("follower_id").alias("user_id")))
        .where(F.col("user_id").isNotNull())
        .distinct()
        .withColumn("acted", F.lit(True))
    )
    return (
        signups(users)
        .join(actors, "user_id", "left")
        .groupBy(month_label("signup").alias("month"))
        .agg(F.count(F.lit(1)).alias("new_users"), F.count("acted").alias("activated_users"))
    )


SIGNUP_ACQUISITION_MONTHLY_SQL = """
WITH s AS (SELECT id, min(created_at) AS signup FROM users WHERE id IS NOT NULL GROUP BY id HAVING min(created_at) IS NOT NULL),
a AS (SELECT user_id AS id FROM photos UNION SELECT user_id FROM likes UNION SELECT user_id FROM comments
      UNION SELECT follower_id FROM follows)
SELECT strftime(signup, '%Y-%m') AS month, count(*) AS new_users,
  count(*) FILTER (WHERE id IN (SELECT id FROM a WHERE id IS NOT NULL)) AS activated_users
FROM s GROUP BY 1
"""


def retention_cohorts(users, photos, likes, comments, follows) -> DataFrame:
    """Monthly signup cohorts and how many of their accounts act in each
    later calendar month; actions before signup are ignored.

    Actions are first reduced to (account, month, latest time): an account
    acts in a month after signup exactly when its latest action of that
    month is not before its signup."""
    monthly = (
        actions(photos, likes, comments, follows)
        .groupBy("actor", month_index("ts").alias("m"))
        .agg(F.max("ts").alias("last_ts"))
    )
    s = signups(users).select(
        F.col("user_id").alias("actor"), "signup", month_index("signup").alias("sm"),
        month_label("signup").alias("cohort_month"),
    )
    sizes = s.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        monthly.join(s, "actor", "inner")
        .where(F.col("last_ts") >= F.col("signup"))
        .groupBy("cohort_month", (F.col("m") - F.col("sm")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return active.join(sizes, "cohort_month", "inner").select(
        "cohort_month",
        F.col("months_since").cast("long").alias("months_since"),
        "cohort_size",
        "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"),
    )


RETENTION_COHORTS_SQL = """
WITH s AS (SELECT id, min(created_at) AS signup FROM users WHERE id IS NOT NULL GROUP BY id HAVING min(created_at) IS NOT NULL),
a AS (
  SELECT user_id AS actor, created_dat AS ts FROM photos
  UNION ALL SELECT user_id, created_at FROM likes
  UNION ALL SELECT user_id, created_at FROM comments
  UNION ALL SELECT follower_id, created_at FROM follows),
j AS (
  SELECT DISTINCT strftime(s.signup, '%Y-%m') AS cohort_month,
    (year(a.ts) * 12 + month(a.ts)) - (year(s.signup) * 12 + month(s.signup)) AS months_since, s.id
  FROM a JOIN s ON s.id = a.actor WHERE a.ts IS NOT NULL AND a.ts >= s.signup),
z AS (SELECT strftime(signup, '%Y-%m') AS cohort_month, count(*) AS cohort_size FROM s GROUP BY 1)
SELECT j.cohort_month, CAST(j.months_since AS BIGINT) AS months_since, z.cohort_size, count(*) AS active_users,
  count(*) / z.cohort_size AS retention
FROM j JOIN z ON z.cohort_month = j.cohort_month
GROUP BY j.cohort_month, j.months_since, z.cohort_size
"""


def engagement_by_account_age(users: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    """Likes and comments given, bucketed by the account's age in calendar
    months at the time of the action (actions before signup left out)."""
    given = (
        likes.select("user_id", "created_at", F.lit(1).alias("is_like"))
        .unionByName(comments.select("user_id", "created_at", F.lit(0).alias("is_like")))
        .where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
        # Collapse repeated (user, time, kind) rows before the join.
        .groupBy("user_id", "created_at", "is_like")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    aged = (
        hot_key_join(given, signups(users), "user_id")
        .where(F.col("created_at") >= F.col("signup"))
        .withColumn("age_months", month_index("created_at") - month_index("signup"))
    )
    return aged.groupBy("age_months").agg(
        F.sum(F.when(F.col("is_like") == 1, F.col("n")).otherwise(0)).cast("long").alias("likes"),
        F.sum(F.when(F.col("is_like") == 0, F.col("n")).otherwise(0)).cast("long").alias("comments"),
        F.count_distinct("user_id").alias("actors"),
    )


ENGAGEMENT_BY_ACCOUNT_AGE_SQL = """
WITH s AS (SELECT id, min(created_at) AS signup FROM users WHERE id IS NOT NULL GROUP BY id HAVING min(created_at) IS NOT NULL),
a AS (SELECT user_id, created_at, 1 AS is_like FROM likes
      UNION ALL SELECT user_id, created_at, 0 FROM comments WHERE user_id IS NOT NULL)
SELECT CAST((year(a.created_at) * 12 + month(a.created_at)) - (year(s.signup) * 12 + month(s.signup)) AS BIGINT)
    AS age_months,
  count(*) FILTER (WHERE is_like = 1) AS likes, count(*) FILTER (WHERE is_like = 0) AS comments,
  count(DISTINCT a.user_id) AS actors
FROM a JOIN s ON s.id = a.user_id WHERE a.created_at >= s.signup
GROUP BY 1
"""


def session_actions(photos: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    """(user_id, ts) of every action used for sessions: posts, distinct
    like rows (a re-sent like counts once) and comments."""
    distinct_likes = likes.dropDuplicates(["user_id", "photo_id", "created_at"])
    return (
        photos.select(F.col("user_id"), F.col("created_dat").alias("ts"))
        .unionByName(distinct_likes.select("user_id", F.col("created_at").alias("ts")))
        .unionByName(comments.select("user_id", F.col("created_at").alias("ts")))
        .where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    )


def sessionize(acts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Split each account's actions (user_id, ts, and optionally a count n
    of actions at that time) into sessions: maximal runs where each action
    follows the previous one within ``gap_minutes``.

    Two phases keep one account's history from landing on a single task:
    sessions are first cut within (account, hour) buckets, then the much
    smaller list of bucket sessions is merged per account wherever the quiet
    between them is at most the gap.  Both phases are exact because the gap
    between consecutive actions is preserved across bucket borders."""
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    bucket = F.date_trunc("hour", "ts")
    weight = F.sum("n") if "n" in acts.columns else F.count(F.lit(1))
    counted = acts.groupBy("user_id", "ts").agg(weight.alias("n")).withColumn("bucket", bucket)
    w1 = Window.partitionBy("user_id", "bucket").orderBy("ts")
    local = (
        counted.withColumn("prev", F.lag("ts").over(w1))
        .withColumn("starts", (F.col("prev").isNull() | (F.col("ts") > F.col("prev") + gap)).cast("int"))
        .withColumn("local_id", F.sum("starts").over(w1.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("user_id", "bucket", "local_id")
        .agg(F.min("ts").alias("s"), F.max("ts").alias("e"), F.sum("n").alias("n"))
    )
    w2 = Window.partitionBy("user_id").orderBy("s")
    return (
        local.withColumn("prev_end", F.lag("e").over(w2))
        .withColumn("starts", (F.col("prev_end").isNull() | (F.col("s") > F.col("prev_end") + gap)).cast("int"))
        .withColumn("session", F.sum("starts").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("user_id", "session")
        .agg(
            F.min("s").alias("session_start"),
            F.max("e").alias("session_end"),
            F.sum("n").cast("long").alias("actions"),
        )
        .drop("session")
    )


def activity_sessions(photos: DataFrame, likes: DataFrame, comments: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of every account over posts, likes and comments."""
    return sessionize(session_actions(photos, likes, comments), gap_minutes)


ACTIVITY_SESSIONS_SQL = """
WITH a AS (
  SELECT user_id, created_dat AS ts FROM photos WHERE user_id IS NOT NULL AND created_dat IS NOT NULL
  UNION ALL
  SELECT user_id, created_at FROM (SELECT DISTINCT user_id, photo_id, created_at FROM likes)
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
  UNION ALL
  SELECT user_id, created_at FROM comments WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL
                       OR ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS starts FROM a),
s AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS actions
FROM s GROUP BY user_id, sid
"""


def return_after_silence(users, photos, likes, comments, follows, least_days: int = 30) -> DataFrame:
    """How likely silent accounts are still silent after so many days, by the month
    of their signup.

    A silence runs from one action of an account to its next.  One that lasts to
    the end of the data counts as unfinished: its account could still return, so
    it is ``at_risk`` for as long as it was observed and never ``returned``.
    ``still_silent`` is the product of the shares that did not return on each day so
    far.  Silences of less than ``least_days``, at least one, are left out.  Repeated
    rows don't matter."""
    signup = users.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("actor")).agg(month_label(F.min("created_at")).alias("signup_month"))
    # A silence of a day or more lies between the last action of one day and the first of another.
    daily = actions(photos, likes, comments, follows).groupBy("actor", F.to_date("ts")).agg(F.array(F.min("ts"), F.max("ts")).alias("ends"))
    acts = daily.select("actor", F.explode(F.array_distinct("ends")).alias("ts"))
    last = acts.agg(F.max("ts")).scalar()
    following = F.lead("ts").over(Window.partitionBy("actor").orderBy("ts"))
    silences = acts.select("actor", "ts", following.alias("next"))
    days = F.floor(F.timestamp_diff("MICROSECOND", F.col("ts"), F.coalesce("next", last)) / 86_400_000_000).cast("long")
    silences = silences.select("actor", days.alias("silent_days"), F.col("next").isNotNull().alias("ended")).where(F.col("silent_days") >= least_days)
    silences = silences.join(signup.where(F.col("signup_month").isNotNull()), "actor")
    counts = silences.groupBy("signup_month", "silent_days").agg(F.count(F.lit(1)).alias("n"), F.count_if("ended").alias("returned"))
    # A month has one row for each number of days, so these windows stay small.
    by_month = Window.partitionBy("signup_month")
    counts = counts.withColumn("at_risk", F.sum("n").over(by_month.orderBy(F.desc("silent_days"))))
    stayed = F.product((F.col("at_risk") - F.col("returned")) / F.col("at_risk")).over(by_month.orderBy("silent_days"))
    return counts.withColumn("still_silent", stayed).where("returned > 0").select("signup_month", "silent_days", "at_risk", "returned", "still_silent")


EXPERIENCES = {"post": "posted", "like": "liked", "comment": "commented", "follow": "followed"}
RECEIVED = {"like": "got_like", "comment": "got_comment", "follow": "got_follower"}


def first_week_retention(users, photos, likes, comments, follows) -> DataFrame:
    """For each experience of an account's first week (what it did, and what it got
    from others), how many accounts had it and which share of those with and
    without it acted again 30 to 60 days after signup.

    Only accounts that could be watched count: signed up since the first action of
    anybody, and at least 60 days before the last."""
    own = actions(photos, likes, comments, follows)
    seen = own.agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    day = F.expr("INTERVAL '1' DAY")
    accounts = signups(users).join(F.broadcast(seen), F.col("signup").between(F.col("first"), F.col("last") - day * 60)).select(
        F.col("user_id").alias("account"), "signup"
    )
    followed = follows.where("follower_id <> followee_id").select(
        F.col("followee_id").alias("account"), F.col("created_at").alias("ts"), F.lit("got_follower").alias("what")
    )
    done = own.select(F.col("actor").alias("account"), "ts", F.create_map(*[F.lit(x) for kv in EXPERIENCES.items() for x in kv])[F.col("kind")].alias("what"))
    posts = photos.join(accounts, photos["user_id"] == accounts["account"]).select(F.col("id").alias("photo_id"), "account", "signup")
    reactions = likes.select("photo_id", "user_id", F.col("created_at").alias("ts"), F.lit("got_like").alias("what")).unionByName(
        comments.select("photo_id", "user_id", F.col("created_at").alias("ts"), F.lit("got_comment").alias("what"))
    )
    received = hot_key_join(reactions, posts, "photo_id").where(F.col("user_id") != F.col("account"))
    columns = ["account", "signup", "ts", "what"]
    events = hot_key_join(done.unionByName(followed), accounts, "account").select(*columns).unionByName(received.select(*columns))
    age = F.col("ts") - F.col("signup")
    first_week = (age >= day * 0) & (age < day * 7)
    names = [*EXPERIENCES.values(), *RECEIVED.values()]
    later = F.col("what").isin(*EXPERIENCES.values()) & (age >= day * 30) & (age < day * 60)
    flags = events.groupBy("account").agg(*[F.max((F.col("what") == n) & first_week).alias(n) for n in names], F.max(later).alias("retained"))
    known = accounts.join(flags, "account", "left").fillna(False, [*names, "retained"])
    counts = known.agg(*[
        F.struct(
            F.lit(n).alias("experience"), F.count_if(n).alias("accounts_with"), F.count_if(~F.col(n)).alias("accounts_without"),
            F.avg(F.when(F.col(n), F.col("retained").cast("int"))).alias("retained_with"),
            F.avg(F.when(~F.col(n), F.col("retained").cast("int"))).alias("retained_without"),
        ).alias(n) for n in names
    ])
    return counts.select(F.inline(F.array(*names)))


FIRST_WEEK_RETENTION_SQL = """
WITH a AS (
  SELECT user_id AS id, created_dat AS ts, 'posted' AS what FROM photos
  UNION ALL SELECT user_id, created_at, 'liked' FROM likes
  UNION ALL SELECT user_id, created_at, 'commented' FROM comments
  UNION ALL SELECT follower_id, created_at, 'followed' FROM follows),
k AS (SELECT * FROM a WHERE id IS NOT NULL AND ts IS NOT NULL),
s AS (
  SELECT id, min(created_at) AS t FROM users WHERE id IS NOT NULL GROUP BY id
  HAVING min(created_at) >= (SELECT min(ts) FROM k) AND min(created_at) <= (SELECT max(ts) FROM k) - INTERVAL 60 DAY),
e AS (
  SELECT * FROM k
  UNION ALL SELECT p.user_id, l.created_at, 'got_like' FROM likes l JOIN photos p ON p.id = l.photo_id WHERE l.user_id <> p.user_id
  UNION ALL SELECT p.user_id, c.created_at, 'got_comment' FROM comments c JOIN photos p ON p.id = c.photo_id WHERE c.user_id <> p.user_id
  UNION ALL SELECT followee_id, created_at, 'got_follower' FROM follows WHERE follower_id <> followee_id),
had AS (SELECT DISTINCT s.id, what FROM s JOIN e ON e.id = s.id AND ts >= t AND ts < t + INTERVAL 7 DAY),
stayed AS (SELECT DISTINCT s.id FROM s JOIN k ON k.id = s.id AND ts >= t + INTERVAL 30 DAY AND ts < t + INTERVAL 60 DAY),
g AS (
  SELECT n.what, s.id, h.id IS NOT NULL AS had, CAST(s.id IN (SELECT id FROM stayed) AS INT) AS kept
  FROM (SELECT unnest(['posted', 'liked', 'commented', 'followed', 'got_like', 'got_comment', 'got_follower']) AS what) n
  LEFT JOIN s ON true LEFT JOIN had h ON h.id = s.id AND h.what = n.what)
SELECT what AS experience, count(id) FILTER (WHERE had) AS accounts_with, count(id) FILTER (WHERE NOT had) AS accounts_without,
  avg(kept) FILTER (WHERE had) AS retained_with, avg(kept) FILTER (WHERE NOT had AND id IS NOT NULL) AS retained_without
FROM g GROUP BY what
"""
