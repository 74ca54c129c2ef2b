"""Data-quality checks and repairs.

The detection and repair functions take any DataFrame and the key or
columns to check.  They never change rows in place: each returns a new
lazy DataFrame, and ``write_snapshot`` persists it to a new path.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from engagekit.functions.joins import hot_key_join
from engagekit.sources.schemas import KEYS


def _any_null(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def find_duplicate_keys(df: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Key values held by more than one row, with how many rows hold each.
    All NULL keys form one group."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("duplicate_count"))
        .where(F.col("duplicate_count") > 1)
    )


FIND_DUPLICATE_KEYS_SQL = """
SELECT id, count(*) AS duplicate_count FROM users GROUP BY id HAVING count(*) > 1
"""


def delete_duplicated_keys(df: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Remove every row whose key occurs more than once, the first copy
    included; rows with a NULL key part are kept.  The duplicated keys are
    found with a partial aggregate, so a hot key never lands on one task
    whole, and the rows are then anti-joined against them."""
    dup = find_duplicate_keys(df.where(~_any_null(keys)), keys).select(*keys)
    return df.join(dup, list(keys), "left_anti").select(*df.columns)


DELETE_DUPLICATED_KEYS_SQL = """
SELECT * FROM users
WHERE id IS NULL OR id IN (SELECT id FROM users GROUP BY id HAVING count(*) = 1)
"""


def find_null_rows(df: DataFrame, cols: Sequence[str] = ("id", "username", "created_at")) -> DataFrame:
    """Rows with a NULL in any of ``cols`` (NaN and empty strings are values)."""
    return df.where(_any_null(cols))


FIND_NULL_ROWS_SQL = """
SELECT * FROM users WHERE id IS NULL OR username IS NULL OR created_at IS NULL
"""


def delete_null_rows(df: DataFrame, cols: Sequence[str] = ("id", "username", "created_at")) -> DataFrame:
    """The complement of find_null_rows."""
    return df.where(~_any_null(cols))


DELETE_NULL_ROWS_SQL = """
SELECT * FROM users WHERE id IS NOT NULL AND username IS NOT NULL AND created_at IS NOT NULL
"""


def _accepts(dtype: T.DataType, value: object) -> bool:
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return isinstance(value, int) and not isinstance(value, bool)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return isinstance(value, (int, float)) and not isinstance(value, bool)
    if isinstance(dtype, T.StringType):
        return isinstance(value, str)
    if isinstance(dtype, T.BooleanType):
        return isinstance(value, bool)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return isinstance(value, dt.datetime)
    if isinstance(dtype, T.DateType):
        return isinstance(value, dt.date) and not isinstance(value, dt.datetime)
    return False


def fill_null_values(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs in the given columns by defaults of the column's type.

    A default of another type (say a string for a numeric id) raises
    TypeError while the plan is built, before any data is read."""
    types = {f.name: f.dataType for f in df.schema.fields}
    for name, value in defaults.items():
        if name not in types:
            raise KeyError(f"no column {name}")
        if not _accepts(types[name], value):
            raise TypeError(
                f"default {value!r} for column {name} does not have the column's type {types[name].simpleString()}"
            )
    return df.withColumns(
        {name: F.coalesce(F.col(name), F.lit(value).cast(types[name])) for name, value in defaults.items()}
    )


FILL_NULL_VALUES_SQL = """
SELECT coalesce(id, -1) AS id, username, created_at FROM users
"""


def dedup_keep_one(df: DataFrame, key: str = "id", order: Sequence[Column] | None = None) -> DataFrame:
    """Keep one row per non-NULL key: the first by ``order`` (default:
    created_at ascending, then username ascending, NULLs last).  Rows with
    a NULL key pass through.

    The winner is chosen with ``min`` over a struct of the sort key and the
    row, an aggregate Spark combines map-side, so a key repeated in a third
    of all rows is reduced before the shuffle instead of sorted on one task."""
    if order is None:
        order = [
            F.col("created_at").isNull(), F.col("created_at"),
            F.col("username").isNull(), F.col("username"),
        ]
    sort_key = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)])
    cols = df.columns
    winners = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(F.struct(sort_key.alias("k"), F.struct(*cols).alias("row"))).alias("w"))
        .select("w.row.*")
    )
    return winners.unionByName(df.where(F.col(key).isNull()))


DEDUP_KEEP_ONE_SQL = """
SELECT id, username, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at ASC NULLS LAST, username ASC NULLS LAST) AS rn
  FROM users WHERE id IS NOT NULL)
WHERE rn = 1
UNION ALL
SELECT id, username, created_at FROM users WHERE id IS NULL
"""


def audit_table(name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: table name, rows, key values held by several rows (NULL key
    parts equal), and rows with a NULL in any column."""
    per_key = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(_any_null(df.columns)).alias("nulls")
    )
    return per_key.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"),
        F.count_if(F.col("n") > 1).alias("duplicate_keys"),
        F.coalesce(F.sum("nulls"), F.lit(0)).cast("long").alias("null_rows"),
    )


def audit_tables(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]] = KEYS) -> DataFrame:
    """audit_table for every given table, one row each."""
    parts = [audit_table(name, df, keys[name]) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


AUDIT_TABLES_SQL = """
SELECT 'users' AS table_name, (SELECT count(*) FROM users) AS row_count,
  (SELECT count(*) FROM (SELECT id FROM users GROUP BY id HAVING count(*) > 1)) AS duplicate_keys,
  (SELECT count(*) FROM users WHERE id IS NULL OR username IS NULL OR created_at IS NULL) AS null_rows
UNION ALL
SELECT 'photos', (SELECT count(*) FROM photos),
  (SELECT count(*) FROM (SELECT id FROM photos GROUP BY id HAVING count(*) > 1)),
  (SELECT count(*) FROM photos WHERE id IS NULL OR user_id IS NULL OR image_url IS NULL OR created_dat IS NULL)
UNION ALL
SELECT 'likes', (SELECT count(*) FROM likes),
  (SELECT count(*) FROM (SELECT user_id, photo_id FROM likes GROUP BY user_id, photo_id HAVING count(*) > 1)),
  (SELECT count(*) FROM likes WHERE user_id IS NULL OR photo_id IS NULL OR created_at IS NULL)
UNION ALL
SELECT 'comments', (SELECT count(*) FROM comments),
  (SELECT count(*) FROM (SELECT id FROM comments GROUP BY id HAVING count(*) > 1)),
  (SELECT count(*) FROM comments
     WHERE id IS NULL OR comment_text IS NULL OR user_id IS NULL OR photo_id IS NULL OR created_at IS NULL)
UNION ALL
SELECT 'tags', (SELECT count(*) FROM tags),
  (SELECT count(*) FROM (SELECT id FROM tags GROUP BY id HAVING count(*) > 1)),
  (SELECT count(*) FROM tags WHERE id IS NULL OR tag_name IS NULL OR created_at IS NULL)
UNION ALL
SELECT 'photo_tags', (SELECT count(*) FROM photo_tags),
  (SELECT count(*) FROM (SELECT photo_id, tag_id FROM photo_tags GROUP BY photo_id, tag_id HAVING count(*) > 1)),
  (SELECT count(*) FROM photo_tags WHERE photo_id IS NULL OR tag_id IS NULL)
UNION ALL
SELECT 'follows', (SELECT count(*) FROM follows),
  (SELECT count(*) FROM (SELECT follower_id, followee_id FROM follows GROUP BY 1, 2 HAVING count(*) > 1)),
  (SELECT count(*) FROM follows WHERE follower_id IS NULL OR followee_id IS NULL OR created_at IS NULL)
"""


def users_cleanup(users: DataFrame) -> DataFrame:
    """The cleaning the data-quality task applies to users: drop every row
    of a repeated id, then every row with a NULL id, username or time."""
    return delete_null_rows(delete_duplicated_keys(users, ["id"]), ["id", "username", "created_at"])


USERS_CLEANUP_SNAPSHOT_SQL = """
SELECT * FROM users
WHERE id IN (SELECT id FROM users GROUP BY id HAVING count(*) = 1)
  AND username IS NOT NULL AND created_at IS NOT NULL
"""


def username_namesakes(users: DataFrame) -> DataFrame:
    """Names held by several account ids once case and outer white space
    are ignored: distinct ids and distinct raw spellings per name."""
    pairs = users.where(F.col("id").isNotNull() & F.col("username").isNotNull()).select("id", "username").distinct()
    keyed = pairs.withColumn("name_key", F.lower(F.regexp_replace("username", r"^\s+|\s+$", "")))
    return (
        keyed.groupBy("name_key")
        .agg(F.count_distinct("id").alias("accounts"), F.count_distinct("username").alias("spellings"))
        .where(F.col("accounts") >= 2)
    )


USERNAME_NAMESAKES_SQL = """
WITH p AS (SELECT DISTINCT id, username FROM users WHERE id IS NOT NULL AND username IS NOT NULL)
SELECT lower(regexp_replace(username, '^\\s+|\\s+$', '', 'g')) AS name_key,
  count(DISTINCT id) AS accounts, count(DISTINCT username) AS spellings
FROM p GROUP BY 1 HAVING count(DISTINCT id) >= 2
"""


def _known(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNotNull()).select(F.col(col).alias("ref")).distinct()


def _dangling(name: str, table: DataFrame, col: str, known: DataFrame) -> DataFrame:
    """Rows and distinct values of table.col that match no known id.  Values
    are counted first, so the anti-join sees one row per distinct value."""
    values = table.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("ref")).agg(F.count(F.lit(1)).alias("n"))
    unknown = F.col("known").isNull()
    return values.join(known.withColumn("known", F.lit(True)), "ref", "left").agg(
        F.lit(name).alias("check_name"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("checked_rows"),
        F.coalesce(F.sum(F.when(unknown, F.col("n"))), F.lit(0)).cast("long").alias("bad_rows"),
        F.count_if(unknown).alias("bad_ids"),
    )


def referential_integrity_report(users, photos, likes, comments, tags, photo_tags, follows) -> DataFrame:
    """Counts of references that point to no row, one row per check."""
    accounts, posts, hashtags = _known(users, "id"), _known(photos, "id"), _known(tags, "id")
    checks = [
        ("likes_user", likes, "user_id", accounts),
        ("likes_photo", likes, "photo_id", posts),
        ("comments_user", comments, "user_id", accounts),
        ("comments_photo", comments, "photo_id", posts),
        ("photos_user", photos, "user_id", accounts),
        ("photo_tags_photo", photo_tags, "photo_id", posts),
        ("photo_tags_tag", photo_tags, "tag_id", hashtags),
        ("follows_follower", follows, "follower_id", accounts),
        ("follows_followee", follows, "followee_id", accounts),
    ]
    return reduce(DataFrame.unionByName, [_dangling(*c) for c in checks])


def _dangling_sql(name: str, table: str, col: str, ref_table: str) -> str:
    miss = f"{col} IS NOT NULL AND {col} NOT IN (SELECT id FROM {ref_table} WHERE id IS NOT NULL)"
    return (
        f"SELECT '{name}' AS check_name, (SELECT count({col}) FROM {table}) AS checked_rows, "
        f"(SELECT count(*) FROM {table} WHERE {miss}) AS bad_rows, "
        f"(SELECT count(DISTINCT {col}) FROM {table} WHERE {miss}) AS bad_ids"
    )


REFERENTIAL_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    _dangling_sql(*c)
    for c in [
        ("likes_user", "likes", "user_id", "users"),
        ("likes_photo", "likes", "photo_id", "photos"),
        ("comments_user", "comments", "user_id", "users"),
        ("comments_photo", "comments", "photo_id", "photos"),
        ("photos_user", "photos", "user_id", "users"),
        ("photo_tags_photo", "photo_tags", "photo_id", "photos"),
        ("photo_tags_tag", "photo_tags", "tag_id", "tags"),
        ("follows_follower", "follows", "follower_id", "users"),
        ("follows_followee", "follows", "followee_id", "users"),
    ]
)


def split_orphans(users: DataFrame, photos: DataFrame, likes: DataFrame, comments: DataFrame) -> dict[str, DataFrame]:
    """Split likes and comments into rows referencing known accounts and
    posts and quarantined rows with a ``reason``.  A comment with a NULL
    user_id (an erased author) is kept."""
    accounts = _known(users, "id").withColumn("known_user", F.lit(True))
    posts = _known(photos, "id").withColumn("known_photo", F.lit(True))

    def classify(df: DataFrame, null_user_ok: bool) -> DataFrame:
        with_user = df.join(accounts, df["user_id"] == accounts["ref"], "left").drop("ref")
        flagged = hot_key_join(with_user, posts.withColumnRenamed("ref", "photo_id"), "photo_id", "left")
        user_ok = F.col("known_user").isNotNull()
        if null_user_ok:
            user_ok = user_ok | F.col("user_id").isNull()
        photo_ok = F.col("known_photo").isNotNull()
        reason = (
            F.when(~user_ok & ~photo_ok, F.lit("unknown user and photo"))
            .when(~user_ok, F.lit("unknown user"))
            .when(~photo_ok, F.lit("unknown photo"))
        )
        return flagged.withColumn("reason", reason).drop("known_user", "known_photo")

    likes_c, comments_c = classify(likes, False), classify(comments, True)
    return {
        "likes_kept": likes_c.where(F.col("reason").isNull()).drop("reason"),
        "likes_quarantine": likes_c.where(F.col("reason").isNotNull()),
        "comments_kept": comments_c.where(F.col("reason").isNull()).drop("reason"),
        "comments_quarantine": comments_c.where(F.col("reason").isNotNull()),
    }


QUARANTINE_ORPHANS_SQL = """
SELECT 'likes' AS table_name,
  count(*) FILTER (WHERE user_id IN (SELECT id FROM users) AND photo_id IN (SELECT id FROM photos)) AS kept_rows,
  count(*) FILTER (WHERE NOT (coalesce(user_id IN (SELECT id FROM users WHERE id IS NOT NULL), false)
                          AND coalesce(photo_id IN (SELECT id FROM photos), false))) AS quarantined_rows
FROM likes
UNION ALL
SELECT 'comments',
  count(*) FILTER (WHERE (user_id IS NULL OR user_id IN (SELECT id FROM users)) AND photo_id IN (SELECT id FROM photos)),
  count(*) FILTER (WHERE NOT ((user_id IS NULL OR coalesce(user_id IN (SELECT id FROM users WHERE id IS NOT NULL), false))
                          AND coalesce(photo_id IN (SELECT id FROM photos), false)))
FROM comments
"""


def event_time_checks(users, photos, likes, comments, follows) -> DataFrame:
    """Counts of impossible or missing event times, one row per check."""
    post_times = photos.select(F.col("id").alias("photo_id"), "created_dat")

    def before_post(name: str, events: DataFrame) -> DataFrame:
        both = hot_key_join(
            events.select("photo_id", "created_at").where(F.col("created_at").isNotNull()),
            post_times.where(F.col("created_dat").isNotNull()),
            "photo_id",
        )
        return both.agg(
            F.lit(name).alias("check_name"),
            F.count(F.lit(1)).alias("checked_rows"),
            F.count_if(F.col("created_at") < F.col("created_dat")).alias("bad_rows"),
        )

    signup = users.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("user_id")).agg(
        F.min("created_at").alias("signup")
    ).where(F.col("signup").isNotNull())
    post_before_signup = (
        hot_key_join(photos.where(F.col("created_dat").isNotNull()).select("user_id", "created_dat"), signup, "user_id")
        .agg(
            F.lit("post_before_signup").alias("check_name"),
            F.count(F.lit(1)).alias("checked_rows"),
            F.count_if(F.col("created_dat") < F.col("signup")).alias("bad_rows"),
        )
    )

    def null_time(name: str, df: DataFrame, col: str) -> DataFrame:
        return df.agg(
            F.lit(name).alias("check_name"),
            F.count(F.lit(1)).alias("checked_rows"),
            F.count_if(F.col(col).isNull()).alias("bad_rows"),
        )

    parts = [
        before_post("like_before_post", likes),
        before_post("comment_before_post", comments),
        post_before_signup,
        null_time("post_null_time", photos, "created_dat"),
        null_time("follow_null_time", follows, "created_at"),
        null_time("user_null_time", users, "created_at"),
    ]
    return reduce(DataFrame.unionByName, parts)


EVENT_TIME_CHECKS_SQL = """
SELECT 'like_before_post' AS check_name, count(*) AS checked_rows,
  count(*) FILTER (WHERE l.created_at < p.created_dat) AS bad_rows
FROM likes l JOIN photos p ON p.id = l.photo_id WHERE l.created_at IS NOT NULL AND p.created_dat IS NOT NULL
UNION ALL
SELECT 'comment_before_post', count(*), count(*) FILTER (WHERE c.created_at < p.created_dat)
FROM comments c JOIN photos p ON p.id = c.photo_id WHERE c.created_at IS NOT NULL AND p.created_dat IS NOT NULL
UNION ALL
SELECT 'post_before_signup', count(*), count(*) FILTER (WHERE p.created_dat < s.signup)
FROM photos p JOIN (SELECT id, min(created_at) AS signup FROM users WHERE id IS NOT NULL GROUP BY id) s
  ON s.id = p.user_id
WHERE p.created_dat IS NOT NULL AND s.signup IS NOT NULL
UNION ALL
SELECT 'post_null_time', count(*), count(*) FILTER (WHERE created_dat IS NULL) FROM photos
UNION ALL
SELECT 'follow_null_time', count(*), count(*) FILTER (WHERE created_at IS NULL) FROM follows
UNION ALL
SELECT 'user_null_time', count(*), count(*) FILTER (WHERE created_at IS NULL) FROM users
"""
