"""Streaming and incremental jobs: same result for any batch split, and a
restart neither loses nor repeats rows."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from engagekit.operators import lifecycle
from engagekit.sources import SCHEMAS
from engagekit.streaming import jobs as streams
from engagekit.streaming.keyed import KeyedTable
from tests.conftest import assert_same_rows, data_dir, duck_for


def _split_feed(spark, source: str, target: str, parts: int) -> None:
    """Write the rows of a table as ``parts`` files, in file row order."""
    df = spark.read.parquet(source)
    df.repartitionByRange(parts, "created_at").write.parquet(target)


def test_likes_ingest_any_split_and_restart(spark, scratch_dir):
    path = data_dir("odd")
    feed = os.path.join(scratch_dir, "feed")
    _split_feed(spark, os.path.join(path, "likes.parquet"), feed, 6)
    files = sorted(f for f in os.listdir(feed) if f.endswith(".parquet"))
    # First run sees only part of the feed, one file per micro-batch.
    partial = os.path.join(scratch_dir, "partial")
    os.makedirs(partial)
    for f in files[:3]:
        os.link(os.path.join(feed, f), os.path.join(partial, f))
    root = os.path.join(scratch_dir, "job")
    streams.likes_stream_ingest(spark, partial, root, max_files_per_trigger=1)
    # The rest arrives later; the restarted job resumes from its checkpoint.
    for f in files[3:]:
        os.link(os.path.join(feed, f), os.path.join(partial, f))
    got = streams.likes_stream_ingest(spark, partial, root, max_files_per_trigger=2)
    expected = duckdb.connect().execute(
        f"SELECT DISTINCT user_id, photo_id, created_at FROM '{path}/likes.parquet'"
    ).fetchall()
    assert_same_rows([tuple(r) for r in got.collect()], expected)
    # Running again over the same files changes nothing.
    again = streams.likes_stream_ingest(spark, partial, root)
    assert again.count() == len(expected)


def test_like_counts_many_batches(spark, scratch_dir):
    path = data_dir("odd")
    feed = os.path.join(scratch_dir, "feed")
    _split_feed(spark, os.path.join(path, "likes.parquet"), feed, 5)
    got = streams.photo_like_counts_stream(spark, feed, os.path.join(scratch_dir, "job"), max_files_per_trigger=1)
    expected = duckdb.connect().execute(
        "SELECT photo_id, count(*), max(created_at) FROM "
        f"(SELECT DISTINCT user_id, photo_id, created_at FROM '{path}/likes.parquet') GROUP BY photo_id"
    ).fetchall()
    assert_same_rows([tuple(r) for r in got.collect()], expected)


def test_users_upsert_and_edge_merge_match_reference(spark, scratch_dir):
    path = data_dir("odd")
    con = duckdb.connect()
    users = streams.users_upsert(spark, os.path.join(path, "users.parquet"), os.path.join(scratch_dir, "u"))
    expected = con.execute(
        "SELECT id, username, created_at FROM (SELECT *, row_number() OVER (PARTITION BY id "
        "ORDER BY created_at DESC NULLS LAST, username DESC NULLS LAST) AS rn "
        f"FROM '{path}/users.parquet' WHERE id IS NOT NULL) WHERE rn = 1"
    ).fetchall()
    assert_same_rows([tuple(r) for r in users.collect()], expected)
    quarantined = spark.read.parquet(os.path.join(scratch_dir, "u", "quarantine")).count()
    assert quarantined == con.execute(f"SELECT count(*) FROM '{path}/users.parquet' WHERE id IS NULL").fetchall()[0][0]
    edges = streams.follows_edge_merge(spark, os.path.join(path, "follows.parquet"), os.path.join(scratch_dir, "f"))
    expected = con.execute(
        f"SELECT follower_id, followee_id, min(created_at) FROM '{path}/follows.parquet' GROUP BY 1, 2"
    ).fetchall()
    assert_same_rows([tuple(r) for r in edges.collect()], expected)


def test_weekly_counts_credit_a_post_that_arrives_late(spark, scratch_dir):
    t = dt.datetime(2024, 3, 6, 12)

    def add(table, rows):
        spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/{table}.parquet")

    def counts():
        got = streams.weekly_user_engagement(spark, scratch_dir, os.path.join(scratch_dir, "job"))
        return {(r.user_id, r.week): tuple(r)[2:] for r in got.collect()}

    week = dt.date(2024, 3, 4)
    add("likes", [(1, 50, t), (2, 50, t)])
    add("comments", [(1, "made up", 1, 50, t)])
    add("photos", [(51, 8, "u", t)])
    assert counts() == {(1, week): (1, 1, 0, 0), (2, week): (1, 0, 0, 0)}
    add("photos", [(50, 9, "u", t)])
    add("likes", [(2, 50, t), (3, 50, t)])  # the first was sent before
    assert counts() == {(1, week): (1, 1, 0, 0), (2, week): (1, 0, 0, 0), (3, week): (1, 0, 0, 0), (9, week): (0, 0, 3, 1)}


def test_keyed_table_keeps_one_row_for_each_key(spark, scratch_dir):
    def table():
        return KeyedTable(spark, f"{scratch_dir}/t", "k long, n long, top long", ["k"], [F.sum("n").alias("n"), F.max("top").alias("top")], parts=3)

    def batch(*rows):
        return spark.createDataFrame([(k, 1, v) for k, v in rows], "k long, n long, top long")

    def stored(t, **at):
        return sorted(((tuple(r)) for r in t.read(**at).collect()), key=str)

    t = table()
    assert stored(t) == []
    t.merge(batch((1, 5), (1, 7), (2, 1), (None, 3)), 0)
    t.merge(batch((2, 0)), 1)
    assert stored(t) == stored(table()) == [(1, 2, 7), (2, 2, 1), (None, 1, 3)]
    # A new application gets the last batch again, then an empty one.
    t = table()
    t.merge(batch((2, 0)), 1)
    t.merge(batch(), 2)
    assert stored(t) == [(1, 2, 7), (2, 2, 1), (None, 1, 3)]
    # A write that was stopped before its version was named is never read.
    os.makedirs(f"{scratch_dir}/t/batch-3-stopped/part=0")
    for n in range(3, 7):
        t.merge(batch((2, n), (n, n)), n)
    assert stored(t)[1] == (2, 6, 6)
    assert stored(t, before=6)[1] == (2, 5, 5)


def test_weekly_table_over_many_batches_is_stored_by_key(spark, scratch_dir):
    path = data_dir("odd")
    for name, time in (("likes", "created_at"), ("comments", "created_at"), ("photos", "created_dat")):
        # Newest rows first, so that most rows are late.
        df = spark.read.parquet(f"{path}/{name}.parquet")
        cut = df.selectExpr(f"percentile_approx(cast({time} as timestamp), 0.5)").first()[0]
        late = F.col(time).cast("timestamp") <= F.lit(cut)
        df.where(~late | F.col(time).isNull()).coalesce(1).write.parquet(f"{scratch_dir}/{name}.parquet")
        df.where(late).coalesce(1).write.parquet(f"{scratch_dir}/later/{name}")
    job = f"{scratch_dir}/job"
    streams.weekly_user_engagement(spark, scratch_dir, job)
    for name in ("likes", "comments", "photos"):
        spark.read.parquet(f"{scratch_dir}/later/{name}").write.mode("append").parquet(f"{scratch_dir}/{name}.parquet")
    got = [tuple(r) for r in streams.weekly_user_engagement(spark, scratch_dir, job).collect()]
    assert_same_rows(got, duck_for(path).execute(streams.WEEKLY_USER_ENGAGEMENT_SQL).fetchall())


def test_one_alert_for_each_burst(spark, scratch_dir):
    feed, job = f"{scratch_dir}/likes", f"{scratch_dir}/job"
    start = dt.datetime(2024, 3, 6, 12)

    def send(*hours, photo=1, likes=3):
        rows = [(user, photo, start + dt.timedelta(hours=h, minutes=user)) for h in hours for user in range(likes)]
        spark.createDataFrame(rows, SCHEMAS["likes"]).coalesce(1).write.mode("append").parquet(feed)
        got = streams.viral_post_alerts(spark, feed, job, least=3)
        alerts = spark.read.parquet(f"{job}/alerts")
        return sorted(((r.burst_start - start).seconds // 3600, r.hours, r.likes) for r in got.where(f"photo_id = {photo}").collect()), alerts.count()

    assert send(0) == ([(0, 1, 3)], 1)
    assert send(1) == ([(0, 2, 6)], 1)  # the burst goes on
    assert send(0, 3) == ([(0, 2, 6), (3, 1, 3)], 2)  # likes sent again, and a second burst
    assert send(2, likes=2) == ([(0, 2, 6), (3, 1, 3)], 2)
    assert send(2, likes=4) == ([(0, 4, 13)], 2)  # late rows join both


STREAM_CASES = [
    (streams.viral_post_alerts_job, streams.VIRAL_POST_ALERTS_SQL),
    (streams.likes_stream_ingest_job, streams.LIKES_STREAM_INGEST_SQL),
    (streams.photo_like_counts_stream_job, streams.PHOTO_LIKE_COUNTS_STREAM_SQL),
    (streams.trending_posts_daily_job, streams.TRENDING_POSTS_DAILY_SQL),
    (streams.hourly_engagement_stream_job, streams.HOURLY_ENGAGEMENT_STREAM_SQL),
    (streams.weekly_user_engagement_job, streams.WEEKLY_USER_ENGAGEMENT_SQL),
    (streams.user_totals_incremental_job, streams.USER_TOTALS_INCREMENTAL_SQL),
    (streams.users_upsert_job, streams.USERS_UPSERT_SQL),
    (streams.follows_edge_merge_job, streams.FOLLOWS_EDGE_MERGE_SQL),
    (streams.activity_sessions_stream_job, lifecycle.ACTIVITY_SESSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[j.__name__.removesuffix("_job") for j, _ in STREAM_CASES])
def test_stream_results_match_reference_sql(spark, job, sql):
    path = data_dir("odd")
    got = [tuple(r) for r in job(spark, path).collect()]
    assert_same_rows(got, duck_for(path).execute(sql).fetchall())
