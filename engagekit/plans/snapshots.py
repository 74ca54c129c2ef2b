"""Jobs that write tables: typed network snapshots, the cleaned users
snapshot, quarantine of orphan rows, and the full report refresh.

Every run writes complete tables through Spark's commit protocol into its
own new run folder under the job folder, so a rerun after a stop produces a
fresh, identical set of tables and never deletes or overwrites earlier
output.  Outputs never go to a path a plan reads.
Returned DataFrames read the written tables back, so reported counts are
those of the stored data.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.operators import audiences, content, graph, profiles, quality, users
from engagekit.session import job_dir, run_dir
from engagekit.sources import TABLES, Network, check_files, read_table, table_path, write_snapshot


def _count_of(spark: SparkSession, name: str, path: str, label: str = "table_name") -> DataFrame:
    return spark.read.parquet(path).agg(F.lit(name).alias(label), F.count(F.lit(1)).alias("row_count"))


def load_network(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Check every file of all seven tables against its schema, then write one typed
    snapshot per table under ``out_dir``.  Any mismatch fails the job
    before anything is written.  Columns beyond the schema are kept, also those
    that only some files of a table have.  Returns (table_name, row_count) of the
    written snapshots."""
    for name in TABLES:
        check_files(spark, folder, name)
    frames = {name: read_table(spark, folder, name, every_column=True) for name in TABLES}
    for name, df in frames.items():
        write_snapshot(df, table_path(out_dir, name))
    return reduce(DataFrame.unionByName, [_count_of(spark, n, table_path(out_dir, n)) for n in TABLES])


def load_network_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_network(spark, folder, run_dir(spark, "load_network", folder))


def users_cleanup_snapshot(spark: SparkSession, folder: str, out_path: str) -> DataFrame:
    """Write the cleaned users table (no repeated ids, no NULLs) to a new
    snapshot and return it as read back."""
    source = table_path(folder, "users")
    if out_path.rstrip("/") == source.rstrip("/"):
        raise ValueError("the cleaned snapshot must not overwrite the users table it reads")
    write_snapshot(quality.users_cleanup(read_table(spark, folder, "users")), out_path)
    return spark.read.parquet(out_path)


def users_cleanup_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    return users_cleanup_snapshot(spark, folder, run_dir(spark, "users_cleanup_snapshot", folder) + "/users")


def quarantine_orphans(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write clean likes and comments and their quarantined rows (with a
    reason) under ``out_dir``; return kept and quarantined counts per table."""
    parts = quality.split_orphans(*(read_table(spark, folder, n) for n in ("users", "photos", "likes", "comments")))
    for name, df in parts.items():
        write_snapshot(df, f"{out_dir}/{name}")
    rows = []
    for table in ("likes", "comments"):
        kept = spark.read.parquet(f"{out_dir}/{table}_kept").agg(F.count(F.lit(1)).alias("kept_rows"))
        bad = spark.read.parquet(f"{out_dir}/{table}_quarantine").agg(F.count(F.lit(1)).alias("quarantined_rows"))
        rows.append(
            kept.unionByName(bad, allowMissingColumns=True)
            .agg(F.lit(table).alias("table_name"), F.max("kept_rows").alias("kept_rows"),
                 F.max("quarantined_rows").alias("quarantined_rows"))
        )
    return rows[0].unionByName(rows[1])


def quarantine_orphans_job(spark: SparkSession, folder: str) -> DataFrame:
    return quarantine_orphans(spark, folder, run_dir(spark, "quarantine_orphans", folder))


def campaign_test_groups(spark: SparkSession, folder: str, out_path: str, seed: int = 0) -> DataFrame:
    """Deal all accounts into a test and a control group and store them, so that
    the campaign is later judged by the groups it was run with."""
    tables = (read_table(spark, folder, n) for n in ("users", "profiles", "likes", "comments"))
    write_snapshot(profiles.campaign_test_groups(*tables, seed=seed), out_path)
    return spark.read.parquet(out_path)


def campaign_test_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    return campaign_test_groups(spark, folder, run_dir(spark, "campaign_test_groups", folder) + "/groups")


# What an agency gets of each table: columns as they are, and ids by what they identify.
SHARED_COLUMNS: dict[str, tuple[tuple[str, ...], dict[str, str]]] = {
    "users": (("created_at",), {"id": "account"}),
    "photos": (("created_dat",), {"id": "post", "user_id": "account"}),
    "likes": (("created_at",), {"user_id": "account", "photo_id": "post"}),
    "comments": (("created_at",), {"id": "comment", "user_id": "account", "photo_id": "post"}),
    "tags": (("id", "tag_name", "created_at"), {}),
    "photo_tags": (("tag_id",), {"photo_id": "post"}),
    "follows": (("created_at",), {"follower_id": "account", "followee_id": "account"}),
    "shares": (("created_at",), {"user_id": "account", "photo_id": "post"}),
    "profiles": (("age_group", "gender", "location"), {"user_id": "account"}),
}


def agency_export(spark: SparkSession, folder: str, out_dir: str, secret: bytes | None = None, least: int = 10) -> DataFrame:
    """Write a copy of the network that an outside agency may have, and return the
    audience groups it shows, none with fewer than ``least`` accounts.

    Names, image addresses, comment texts and undeclared columns stay behind.  Ids
    become pseudonyms, the same in every table.  Without a ``secret`` each export
    draws its own and forgets it, so that two exports can't be linked; keep one to
    extend an earlier export.  Rows are stored in the order of their pseudonyms,
    since their first order would tell the ids.  Pseudonyms are hex text, which takes
    twice their bytes: they become text after the sort, and files are stored as zstd."""
    secret = secret or secrets.token_bytes(32)
    for name, (plain, ids) in SHARED_COLUMNS.items():
        df = read_table(spark, folder, name)
        if name == "profiles":
            df = profiles.shareable_profiles(df, least=least)
        rows = df.select(*[profiles.pseudonym(secret, kind, c).alias(c) for c, kind in ids.items()], *plain)
        if ids:
            rows = rows.repartition(*rows.columns).sortWithinPartitions(*rows.columns)
        rows = rows.select(*[F.lower(F.hex(c)).alias(c) for c in ids], *plain)
        write_snapshot(rows, table_path(out_dir, name), compression="zstd")
    groups = ("age_group", "gender", "location")
    return spark.read.parquet(table_path(out_dir, "profiles")).groupBy(*groups).agg(F.count(F.lit(1)).alias("accounts"))


def agency_export_job(spark: SparkSession, folder: str) -> DataFrame:
    return agency_export(spark, folder, run_dir(spark, "agency_export", folder))


# The marketing question set: report name -> analysis over one network.
REPORTS: dict[str, Callable[[Network], DataFrame]] = {
    "user_activity": lambda n: users.user_activity(n.users, n.photos, n.likes, n.comments),
    "avg_tags_per_post": lambda n: content.avg_tags_per_post(n.photos, n.photo_tags),
    "username_engagement_rank": lambda n: users.username_engagement_rank(n.users, n.likes, n.comments),
    "follow_counts": lambda n: graph.follow_counts(n.users, n.follows),
    "avg_post_engagement": lambda n: users.avg_post_engagement(n.users, n.photos, n.likes, n.comments),
    "users_never_liked": lambda n: users.users_never_liked(n.users, n.likes),
    "tag_usage": lambda n: content.tag_usage(n.tags, n.photo_tags),
    "user_tag_interests": lambda n: audiences.user_tag_interests(n.users, n.likes, n.photos, n.photo_tags, n.tags),
    "user_totals": lambda n: users.user_totals(n.users, n.likes, n.comments, n.photos, n.photo_tags),
    "user_engagement_rank": lambda n: users.user_engagement_rank(n.users, n.likes, n.comments),
    "tag_avg_likes": lambda n: content.tag_avg_likes(n.tags, n.photo_tags, n.likes),
    "follow_backs": lambda n: graph.follow_backs(n.follows),
    "loyal_users": lambda n: users.loyal_users(n.users, n.likes, n.comments, n.photos, n.photo_tags, n.follows),
    "least_active_users": lambda n: users.least_active_users(
        n.users, n.likes, n.comments, n.photos, n.photo_tags, n.follows
    ),
    "tag_engagement": lambda n: content.tag_engagement(n.tags, n.photo_tags, n.likes, n.comments),
    "posting_time_engagement": lambda n: content.posting_time_engagement(n.photos, n.likes, n.comments),
    "influencer_candidates": lambda n: audiences.influencer_candidates(
        n.users, n.follows, n.photos, n.likes, n.comments
    ),
    "user_segments": lambda n: audiences.user_segments(n.users, n.photos, n.likes, n.comments),
}


def engagement_report_refresh(spark: SparkSession, folder: str, out_dir: str, parallel: int = 4) -> DataFrame:
    """Pin the files of every network table once, run every report over
    that one snapshot and write each to ``out_dir/<report>``.  Returns
    (report_name, row_count) of the written tables.

    The reports are independent, so up to ``parallel`` of them are submitted
    at once from a thread pool; Spark's scheduler then interleaves their
    stages instead of leaving executors idle while one small report's last
    stage finishes.  The first failing report fails the refresh."""
    network = Network.pinned(spark, folder)
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        pending = [
            pool.submit(write_snapshot, build(network), f"{out_dir}/{name}") for name, build in REPORTS.items()
        ]
        for done in pending:
            done.result()
    counts = reduce(DataFrame.unionByName, [_count_of(spark, n, f"{out_dir}/{n}", "report_name") for n in REPORTS])
    write_snapshot(counts.coalesce(1), f"{out_dir}/complete")
    return spark.read.parquet(f"{out_dir}/complete")


def latest_reports(spark: SparkSession, folder: str) -> str | None:
    """The folder of the newest complete refresh of a network's reports, if any."""
    runs = spark._jvm.org.apache.hadoop.fs.Path(f"{job_dir(spark, 'engagement_report_refresh', folder)}/run-*/complete/_SUCCESS")
    found = runs.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(runs) or []
    return max((f.getPath().getParent().getParent().toString() for f in found), default=None)


def engagement_report_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    return engagement_report_refresh(spark, folder, run_dir(spark, "engagement_report_refresh", folder))


LOAD_NETWORK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in TABLES
)
