"""Structured Streaming and incremental jobs over the network's event feeds.

Each job reads its feeds as file streams, processes everything available in
micro-batches (``availableNow``) and keeps its progress and output under one
job folder, so running it again resumes where it stopped and picks up new
files only.  Per batch, only rows not seen before are applied: re-sent
likes are recognised against the clean like ledger, comments by id, and
only the event months a batch touches are read for that check.  Late
rows, hours or days behind, simply land in their own event-time partition.

Results that hold one row for each key (counts, totals, accounts, edges) are
stored as keyed tables, which every batch merges into; the others are read
from the ledgers.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagekit.functions import top_k_per_group
from engagekit.operators.lifecycle import sessionize
from engagekit.functions.columns import hour_start
from engagekit.session import job_dir
from engagekit.sources import table_path
from engagekit.sources.schemas import COMMENTS, FOLLOWS, LIKES, PHOTOS, USERS
from engagekit.streaming.keyed import KeyedTable
from engagekit.streaming.ledger import (
    earlier_batches,
    file_stream,
    read_if_exists,
    run_to_end,
    unseen,
    write_batch,
)

LIKE_KEY = ["user_id", "photo_id", "created_at"]

# Event-time partition of the ledgers: the calendar month of the event.
# Re-sent copies carry the same time, so a batch's duplicate check reads
# only the months its rows fall in; late rows land in their own month.
PART = "event_month"


def _event_part(ts: str):
    return F.date_format(ts, "yyyy-MM")

Sink = Callable[[DataFrame, int], None]


def _fresh_likes(spark: SparkSession, likes_batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Write this batch's never-seen like rows to ``root/clean_likes`` and
    return them (cached for the batch's other outputs)."""
    clean = f"{root}/clean_likes"
    fresh = likes_batch.select(*LIKE_KEY).dropDuplicates(LIKE_KEY).withColumn(PART, _event_part("created_at"))
    fresh = unseen(fresh, earlier_batches(spark, clean, batch_id), LIKE_KEY, prune_by=PART).persist()
    write_batch(fresh, clean, batch_id, [PART])
    return fresh


def _fresh_comments(spark: SparkSession, comments_batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Write this batch's comments with never-seen ids to ``root/clean_comments``."""
    clean = f"{root}/clean_comments"
    fresh = (
        comments_batch.select("id", "user_id", "photo_id", "created_at")
        .dropDuplicates(["id"])
        .withColumn(PART, _event_part("created_at"))
    )
    fresh = unseen(fresh, earlier_batches(spark, clean, batch_id), ["id"], prune_by=PART).persist()
    write_batch(fresh, clean, batch_id, [PART])
    return fresh


def _events_stream(spark: SparkSession, folder: str, kinds: tuple[str, ...]) -> DataFrame:
    """One stream of (kind, id, user_id, photo_id, created_at) over several feeds."""
    parts = []
    if "like" in kinds:
        parts.append(
            file_stream(spark, table_path(folder, "likes"), LIKES).select(
                F.lit("like").alias("kind"), F.lit(None).cast("long").alias("id"), "user_id", "photo_id", "created_at"
            )
        )
    if "comment" in kinds:
        parts.append(
            file_stream(spark, table_path(folder, "comments"), COMMENTS).select(
                F.lit("comment").alias("kind"), "id", "user_id", "photo_id", "created_at"
            )
        )
    if "post" in kinds:
        parts.append(
            file_stream(spark, table_path(folder, "photos"), PHOTOS).select(
                F.lit("post").alias("kind"), "id", "user_id", F.col("id").alias("photo_id"),
                F.col("created_dat").alias("created_at"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _split(batch: DataFrame, kind: str) -> DataFrame:
    return batch.where(F.col("kind") == kind).drop("kind")


# --- likes feed ---------------------------------------------------------------

def ingest_likes(spark: SparkSession, likes_path: str, root: str, sinks: tuple[Sink, ...] = (),
                 max_files_per_trigger: int | None = None) -> None:
    """Stream the like feed into the clean like ledger; hand every batch's
    new rows to ``sinks``."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        new_rows = _fresh_likes(spark, batch, root, batch_id)
        for sink in sinks:
            sink(new_rows, batch_id)
        new_rows.unpersist()

    run_to_end(file_stream(spark, likes_path, LIKES, max_files_per_trigger), on_batch, f"{root}/_checkpoint")


def likes_stream_ingest(spark: SparkSession, likes_path: str, root: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean like table: one row per distinct (user_id, photo_id, created_at)."""
    ingest_likes(spark, likes_path, root, max_files_per_trigger=max_files_per_trigger)
    return spark.read.parquet(f"{root}/clean_likes").select(*LIKE_KEY)


def likes_stream_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    return likes_stream_ingest(spark, table_path(folder, "likes"), job_dir(spark, "likes_stream_ingest", folder))


def photo_like_counts_stream(spark: SparkSession, likes_path: str, root: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Running like count and latest like time per post, in a stored table with
    one row for each post; every batch merges the counts of its new rows,
    aggregated map-side so the hot post is one row per task."""
    counts = KeyedTable(
        spark, f"{root}/photo_counts", "photo_id long, like_count long, last_like_at timestamp_ntz", ["photo_id"],
        [F.sum("like_count").alias("like_count"), F.max("last_like_at").alias("last_like_at")],
    )

    def add_counts(new_rows: DataFrame, batch_id: int) -> None:
        counts.merge(new_rows.select("photo_id", F.lit(1).alias("like_count"), F.col("created_at").alias("last_like_at")), batch_id)

    ingest_likes(spark, likes_path, root, (add_counts,), max_files_per_trigger)
    return counts.read()


def photo_like_counts_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    return photo_like_counts_stream(
        spark, table_path(folder, "likes"), job_dir(spark, "photo_like_counts", folder)
    )


def trending_posts_daily(spark: SparkSession, likes_path: str, root: str, top: int = 10) -> DataFrame:
    """Per calendar day, the ``top`` posts with the most distinct likes that
    day (ties by photo id), from per-batch (day, post) count increments."""
    counts = f"{root}/day_counts"

    def add_counts(new_rows: DataFrame, batch_id: int) -> None:
        delta = new_rows.where(F.col("created_at").isNotNull()).groupBy(
            F.to_date("created_at").alias("day"), "photo_id"
        ).agg(
            F.count(F.lit(1)).alias("day_likes")
        )
        write_batch(delta, counts, batch_id)

    ingest_likes(spark, likes_path, root, (add_counts,))
    totals = spark.read.parquet(counts).groupBy("day", "photo_id").agg(F.sum("day_likes").cast("long").alias("day_likes"))
    return top_k_per_group(
        totals, ["day"], [F.col("day_likes").desc(), F.col("photo_id").asc()], top
    ).select("day", "rank", "photo_id", "day_likes")


def trending_posts_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    return trending_posts_daily(spark, table_path(folder, "likes"), job_dir(spark, "trending_posts_daily", folder))


def like_bursts(hours: DataFrame, least: int) -> DataFrame:
    """Runs of clock hours in each of which a post got at least ``least`` likes,
    from (photo_id, hour, likes, was_hot) rows.  ``was_hot`` of a run: any of its hours."""
    order = Window.partitionBy("photo_id").orderBy("hour")
    # Hours without a gap, each less its rank, give one and the same time.
    run = F.col("hour") - F.make_dt_interval(hours=F.row_number().over(order))
    return hours.where(F.col("likes") >= least).withColumn("run", run).groupBy("photo_id", "run").agg(
        F.min("hour").alias("burst_start"), F.count(F.lit(1)).alias("hours"), F.sum("likes").alias("likes"),
        F.max("likes").alias("peak_likes"), F.max("was_hot").alias("was_hot"),
    )


def viral_post_alerts(spark: SparkSession, likes_path: str, root: str, least: int = 10,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Bursts of likes: clock hours without a gap in which a post got at least
    ``least`` distinct likes each.

    The batch in which a burst's first hour reaches the limit writes one alert
    (photo_id, burst_start, hours, likes, peak_likes) to ``root/alerts``, while the
    burst still runs.  Later hours, late rows that lengthen or join bursts, and
    batches sent again after a restart add no alert.  The result is cut from the
    stored hours, so late rows correct it.  Likes without a post or time don't count."""
    hours = KeyedTable(
        spark, f"{root}/hours", "photo_id long, hour timestamp_ntz, likes long", ["photo_id", "hour"], [F.sum("likes").alias("likes")]
    )
    columns = ["photo_id", "burst_start", "hours", "likes", "peak_likes"]

    def alert(new_rows: DataFrame, batch_id: int) -> None:
        fresh = (
            new_rows.where(F.col("photo_id").isNotNull() & F.col("created_at").isNotNull())
            .groupBy("photo_id", hour_start("created_at").alias("hour")).agg(F.count(F.lit(1)).alias("likes"))
        ).persist()
        hours.merge(fresh, batch_id)
        of_these = hours.read().join(fresh.select("photo_id").distinct(), "photo_id", "left_semi")
        earlier = F.col("likes") - F.coalesce("added", F.lit(0))
        known = of_these.join(fresh.withColumnRenamed("likes", "added"), ["photo_id", "hour"], "left").withColumn("was_hot", earlier >= least)
        write_batch(like_bursts(known, least).where(~F.col("was_hot")).select(*columns), f"{root}/alerts", batch_id)
        fresh.unpersist()

    ingest_likes(spark, likes_path, root, (alert,), max_files_per_trigger)
    return like_bursts(hours.read().withColumn("was_hot", F.lit(True)), least).select(*columns)


def viral_post_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    return viral_post_alerts(spark, table_path(folder, "likes"), job_dir(spark, "viral_post_alerts", folder))


# --- likes and comments feeds -------------------------------------------------

def hourly_engagement_stream(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Likes, comments and distinct actors per event-time hour over both
    feeds.  A batch adds its new likes and comments to their own hours and
    its (hour, actor) pairs not seen in earlier batches."""
    hours, pairs = f"{root}/hour_counts", f"{root}/hour_actors"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        likes = _fresh_likes(spark, _split(batch, "like"), root, batch_id)
        comments = _fresh_comments(spark, _split(batch, "comment"), root, batch_id)
        acted = (
            likes.select("user_id", "created_at").unionByName(comments.select("user_id", "created_at"))
            .where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
            .select(hour_start("created_at").alias("window_start"), "user_id")
            .distinct()
            .withColumn(PART, _event_part("window_start"))
        )
        new_actors = unseen(acted, earlier_batches(spark, pairs, batch_id), ["window_start", "user_id"], prune_by=PART)
        write_batch(new_actors, pairs, batch_id, [PART])
        delta = (
            likes.select(hour_start("created_at").alias("window_start"), F.lit(1).alias("l"), F.lit(0).alias("c"))
            .unionByName(
                comments.select(hour_start("created_at").alias("window_start"), F.lit(0).alias("l"), F.lit(1).alias("c"))
            )
            .where(F.col("window_start").isNotNull())
            .groupBy("window_start")
            .agg(F.sum("l").alias("likes"), F.sum("c").alias("comments"))
        )
        write_batch(delta, hours, batch_id)
        likes.unpersist()
        comments.unpersist()

    run_to_end(_events_stream(spark, folder, ("like", "comment")), on_batch, f"{root}/_checkpoint")
    counts = spark.read.parquet(hours).groupBy("window_start").agg(
        F.sum("likes").cast("long").alias("likes"), F.sum("comments").cast("long").alias("comments")
    )
    actors = spark.read.parquet(pairs).groupBy("window_start").agg(F.count(F.lit(1)).alias("distinct_actors"))
    return counts.join(actors, "window_start", "left").fillna(0, ["distinct_actors"]).select(
        "window_start", "likes", "comments", "distinct_actors"
    )


def hourly_engagement_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_engagement_stream(spark, folder, job_dir(spark, "hourly_engagement_stream", folder))


WEEKLY_COUNTS = ["likes_given", "comments_given", "likes_received", "comments_received"]


def weekly_user_engagement(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Per account and ISO week (labelled by its Monday): likes and comments
    given, and received on the account's posts, in a stored table with one row
    for each account and week.  Each batch merges the counts of its new rows
    into the weeks they belong to, late rows included.

    What posts receive is also kept per post and week, so that a post which
    arrives after its likes brings them to its author."""
    weekly = KeyedTable(
        spark, f"{root}/weekly",
        "user_id long, week date, likes_given long, comments_given long, likes_received long, comments_received long",
        ["user_id", "week"], [F.sum(c).alias(c) for c in WEEKLY_COUNTS],
    )
    received = KeyedTable(
        spark, f"{root}/received", "photo_id long, week date, likes long, comments long", ["photo_id", "week"],
        [F.sum("likes").alias("likes"), F.sum("comments").alias("comments")],
    )
    authors = KeyedTable(
        spark, f"{root}/authors", "photo_id long, user_id long, copies long", ["photo_id", "user_id"], [F.sum("copies").alias("copies")]
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        likes = _fresh_likes(spark, _split(batch, "like"), root, batch_id)
        comments = _fresh_comments(spark, _split(batch, "comment"), root, batch_id)
        posts = _split(batch, "post").where(F.col("user_id").isNotNull()).select("photo_id", "user_id", F.lit(1).cast("long").alias("copies"))
        columns = ["user_id", "photo_id", "created_at"]
        rows = (
            likes.select(*columns, F.lit(1).alias("likes"), F.lit(0).alias("comments"))
            .unionByName(comments.select(*columns, F.lit(0).alias("likes"), F.lit(1).alias("comments")))
            .where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
            .withColumn("week", F.to_date(F.date_trunc("week", "created_at")))
        )
        per_post = rows.groupBy("photo_id", "week").agg(F.sum("likes").alias("likes"), F.sum("comments").alias("comments"))
        # New actions on every known post, and earlier actions on new posts.
        known = authors.read(before=batch_id).unionByName(posts)
        credited = per_post.join(known, "photo_id").unionByName(received.read(before=batch_id).join(posts, "photo_id"))
        none = F.lit(0)
        given = rows.select("user_id", "week", F.col("likes").alias("likes_given"), F.col("comments").alias("comments_given"),
                            none.alias("likes_received"), none.alias("comments_received"))
        got = credited.select("user_id", "week", none.alias("likes_given"), none.alias("comments_given"),
                              (F.col("likes") * F.col("copies")).alias("likes_received"),
                              (F.col("comments") * F.col("copies")).alias("comments_received"))
        weekly.merge(given.unionByName(got), batch_id)
        received.merge(per_post, batch_id)
        authors.merge(posts, batch_id)
        likes.unpersist()
        comments.unpersist()

    run_to_end(_events_stream(spark, folder, ("post", "like", "comment")), on_batch, f"{root}/_checkpoint")
    return weekly.read()


def weekly_user_engagement_job(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_user_engagement(spark, folder, job_dir(spark, "weekly_user_engagement", folder))


# --- posts, likes and comments feeds -------------------------------------------

def user_totals_incremental(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Per actor: posts, distinct likes and distinct comments given, in a stored
    table with one row for each actor, kept up to date by merging each batch's
    increments instead of recomputing."""
    totals = KeyedTable(
        spark, f"{root}/totals", "user_id long, posts long, likes long, comments long", ["user_id"],
        [F.sum(c).alias(c) for c in ("posts", "likes", "comments")],
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        fresh_likes = _fresh_likes(spark, _split(batch, "like"), root, batch_id)
        fresh_comments = _fresh_comments(spark, _split(batch, "comment"), root, batch_id)
        kinds = {"posts": _split(batch, "post"), "likes": fresh_likes, "comments": fresh_comments}
        ones = [rows.select("user_id", *[F.lit(int(k == kind)).alias(k) for k in kinds]) for kind, rows in kinds.items()]
        totals.merge(reduce(DataFrame.unionByName, ones).where(F.col("user_id").isNotNull()), batch_id)
        fresh_likes.unpersist()
        fresh_comments.unpersist()

    run_to_end(_events_stream(spark, folder, ("post", "like", "comment")), on_batch, f"{root}/_checkpoint")
    return totals.read()


def user_totals_incremental_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_totals_incremental(spark, folder, job_dir(spark, "user_totals", folder))


def activity_sessions_stream(spark: SparkSession, folder: str, root: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions of every account over the post, like and comment feeds.
    Actions are appended to an action ledger as they arrive (re-sent likes
    once); sessions are cut from the whole ledger, so late rows fall into
    the right session and a restart resumes ingestion where it stopped."""
    acts = f"{root}/actions"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        fresh_likes = _fresh_likes(spark, _split(batch, "like"), root, batch_id)
        likes = fresh_likes.select("user_id", F.col("created_at").alias("ts"))
        others = batch.where(F.col("kind") != "like").select("user_id", F.col("created_at").alias("ts"))
        rows = likes.unionByName(others).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        write_batch(rows.groupBy("user_id", "ts").agg(F.count(F.lit(1)).alias("n")), acts, batch_id)
        fresh_likes.unpersist()

    run_to_end(_events_stream(spark, folder, ("post", "like", "comment")), on_batch, f"{root}/_checkpoint")
    ledger = read_if_exists(spark, acts)
    if ledger is None:
        return spark.createDataFrame(
            [], "user_id long, session_start timestamp_ntz, session_end timestamp_ntz, actions long"
        )
    return sessionize(ledger.select("user_id", "ts", "n"), gap_minutes).select(
        "user_id", "session_start", "session_end", "actions"
    )


def activity_sessions_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    return activity_sessions_stream(spark, folder, job_dir(spark, "activity_sessions", folder))


# --- change feeds merged into current tables ------------------------------------

def users_upsert(spark: SparkSession, users_path: str, root: str) -> DataFrame:
    """Merge the account feed into the current accounts table: per id the
    record with the latest created_at (NULL loses), then the greatest
    username (NULL last).  Rows with a NULL id go to quarantine.  The merge
    is a maximum, so replays and any batch split give the same table."""
    quarantine = f"{root}/quarantine"
    latest = F.max(F.struct(
        F.col("created_at").isNotNull().alias("has_time"), F.col("created_at").alias("created_at"),
        F.col("username").isNotNull().alias("has_name"), F.col("username").alias("username"),
    ))
    accounts = KeyedTable(
        spark, f"{root}/accounts", "id long, username string, created_at timestamp_ntz", ["id"],
        [latest.getField(c).alias(c) for c in ("username", "created_at")],
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where(F.col("id").isNull()), quarantine, batch_id)
        accounts.merge(batch.where(F.col("id").isNotNull()), batch_id)

    run_to_end(file_stream(spark, users_path, USERS), on_batch, f"{root}/_checkpoint")
    return accounts.read()


def users_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    return users_upsert(spark, table_path(folder, "users"), job_dir(spark, "accounts", folder))


def follows_edge_merge(spark: SparkSession, follows_path: str, root: str) -> DataFrame:
    """Merge follow events into an edge table: one row per directed pair
    with its earliest non-NULL follow time (a minimum, so replays and batch
    splits do not change it)."""
    edges = KeyedTable(
        spark, f"{root}/edges", "follower_id long, followee_id long, created_at timestamp_ntz", ["follower_id", "followee_id"],
        [F.min("created_at").alias("created_at")],
    )
    run_to_end(file_stream(spark, follows_path, FOLLOWS), edges.merge, f"{root}/_checkpoint")
    return edges.read()


def follows_edge_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    return follows_edge_merge(spark, table_path(folder, "follows"), job_dir(spark, "follow_edges", folder))


# --- reference SQL of the final results, for checks over a batch copy ---------------

LIKES_STREAM_INGEST_SQL = """
SELECT DISTINCT user_id, photo_id, created_at FROM likes
"""

PHOTO_LIKE_COUNTS_STREAM_SQL = """
SELECT photo_id, count(*) AS like_count, max(created_at) AS last_like_at
FROM (SELECT DISTINCT user_id, photo_id, created_at FROM likes) GROUP BY photo_id
"""

TRENDING_POSTS_DAILY_SQL = """
WITH d AS (
  SELECT CAST(created_at AS DATE) AS day, photo_id, count(*) AS day_likes
  FROM (SELECT DISTINCT user_id, photo_id, created_at FROM likes) WHERE created_at IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY day_likes DESC, photo_id) AS rank FROM d)
SELECT day, rank, photo_id, day_likes FROM r WHERE rank <= 10
"""

VIRAL_POST_ALERTS_SQL = """
WITH h AS (
  SELECT photo_id, date_trunc('hour', created_at) AS hour, count(*) AS likes
  FROM (SELECT DISTINCT user_id, photo_id, created_at FROM likes)
  WHERE photo_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 10),
s AS (SELECT *, lag(hour) OVER (PARTITION BY photo_id ORDER BY hour) IS DISTINCT FROM hour - INTERVAL 1 HOUR AS begins FROM h),
b AS (SELECT *, sum(CAST(begins AS INT)) OVER (PARTITION BY photo_id ORDER BY hour) AS burst FROM s)
SELECT photo_id, CAST(min(hour) AS TIMESTAMP) AS burst_start, count(*) AS hours, CAST(sum(likes) AS BIGINT) AS likes, max(likes) AS peak_likes
FROM b GROUP BY photo_id, burst
"""

HOURLY_ENGAGEMENT_STREAM_SQL = """
WITH l AS (SELECT DISTINCT user_id, photo_id, created_at FROM likes),
c AS (SELECT id, any_value(user_id) AS user_id, any_value(created_at) AS created_at FROM comments GROUP BY id),
e AS (
  SELECT date_trunc('hour', created_at) AS h, user_id, 1 AS is_like FROM l WHERE created_at IS NOT NULL
  UNION ALL
  SELECT date_trunc('hour', created_at), user_id, 0 FROM c WHERE created_at IS NOT NULL)
SELECT h AS window_start, count(*) FILTER (WHERE is_like = 1) AS likes, count(*) FILTER (WHERE is_like = 0) AS comments,
  count(DISTINCT user_id) AS distinct_actors
FROM e GROUP BY h
"""

WEEKLY_USER_ENGAGEMENT_SQL = """
WITH r AS (
  SELECT user_id, photo_id, created_at, 1 AS is_like FROM (SELECT DISTINCT user_id, photo_id, created_at FROM likes)
  UNION ALL
  SELECT user_id, photo_id, created_at, 0 FROM comments),
w AS (SELECT *, CAST(date_trunc('week', created_at) AS DATE) AS week FROM r
      WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
a AS (
  SELECT user_id, week, is_like AS lg, 1 - is_like AS cg, 0 AS lr, 0 AS cr FROM w
  UNION ALL
  SELECT p.user_id, w.week, 0, 0, w.is_like, 1 - w.is_like FROM w JOIN photos p ON p.id = w.photo_id
  WHERE p.user_id IS NOT NULL)
SELECT user_id, week, CAST(sum(lg) AS BIGINT) AS likes_given, CAST(sum(cg) AS BIGINT) AS comments_given,
  CAST(sum(lr) AS BIGINT) AS likes_received, CAST(sum(cr) AS BIGINT) AS comments_received
FROM a GROUP BY 1, 2
"""

USER_TOTALS_INCREMENTAL_SQL = """
WITH a AS (
  SELECT user_id, 1 AS p, 0 AS l, 0 AS c FROM photos
  UNION ALL SELECT user_id, 0, 1, 0 FROM (SELECT DISTINCT user_id, photo_id, created_at FROM likes)
  UNION ALL SELECT user_id, 0, 0, 1 FROM (SELECT id, any_value(user_id) AS user_id FROM comments GROUP BY id))
SELECT user_id, CAST(sum(p) AS BIGINT) AS posts, CAST(sum(l) AS BIGINT) AS likes, CAST(sum(c) AS BIGINT) AS comments
FROM a WHERE user_id IS NOT NULL GROUP BY 1
"""

USERS_UPSERT_SQL = """
SELECT id, username, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST, username DESC NULLS LAST) AS rn
  FROM users WHERE id IS NOT NULL)
WHERE rn = 1
"""

FOLLOWS_EDGE_MERGE_SQL = """
SELECT follower_id, followee_id, min(created_at) AS created_at FROM follows GROUP BY 1, 2
"""
