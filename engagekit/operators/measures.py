"""Per-user and per-post measures shared by the analyses.

Every measure is aggregated on its own table before any join (Spark runs
the partial aggregate map-side, so a hot post or a hot account collapses to
one row per task before the shuffle) and comes out with one row per key.
Analyses then attach only the measures they need to the user or post
dimension with equi-joins on that key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_rows(df: DataFrame, key: str, name: str, out_key: str, counted: Column | None = None) -> DataFrame:
    """Rows of df per non-NULL ``key`` (or non-NULL ``counted`` values)."""
    agg = F.count(F.lit(1)) if counted is None else F.count(counted)
    return df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(out_key)).agg(agg.alias(name))


def count_distinct_values(df: DataFrame, key: str, value: str, name: str, out_key: str) -> DataFrame:
    """Distinct non-NULL ``value`` per non-NULL ``key``."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias(out_key))
        .agg(F.count_distinct(value).alias(name))
    )


def user_pairs(users: DataFrame) -> DataFrame:
    """Distinct (user_id, username) pairs of users rows with a non-NULL id.

    Repartitioning on the id first lets the de-duplication and every later
    join on user_id share one hash partitioning.
    """
    return (
        users.where(F.col("id").isNotNull())
        .select(F.col("id").alias("user_id"), "username")
        .repartition("user_id")
        .dropDuplicates(["user_id", "username"])
    )


def likes_given(likes: DataFrame, name: str = "likes_given") -> DataFrame:
    return count_rows(likes, "user_id", name, "user_id")


def comments_given(comments: DataFrame, name: str = "comments_given") -> DataFrame:
    return count_rows(comments, "user_id", name, "user_id")


def posts_of(photos: DataFrame, name: str = "posts") -> DataFrame:
    return count_rows(photos, "user_id", name, "user_id")


def out_degree(follows: DataFrame, name: str = "out_degree", counted: Column | None = None) -> DataFrame:
    """Follow rows per follower_id: the accounts a user follows."""
    return count_rows(follows, "follower_id", name, "user_id", counted)


def in_degree(follows: DataFrame, name: str = "in_degree") -> DataFrame:
    """Follow rows per followee_id: a user's followers."""
    return count_rows(follows, "followee_id", name, "user_id")


def likes_on(likes: DataFrame, name: str = "likes_on", actors_only: bool = False) -> DataFrame:
    """Like rows per photo; with ``actors_only`` only rows with a user_id."""
    return count_rows(likes, "photo_id", name, "photo_id", F.col("user_id") if actors_only else None)


def comments_on(comments: DataFrame, name: str = "comments_on", actors_only: bool = False) -> DataFrame:
    return count_rows(comments, "photo_id", name, "photo_id", F.col("user_id") if actors_only else None)


def received_by_author(photos: DataFrame, per_photo: DataFrame, value: str, name: str) -> DataFrame:
    """Sum a per-photo measure over each author's photos."""
    authored = photos.where(F.col("user_id").isNotNull()).select(
        F.col("id").alias("photo_id"), F.col("user_id").alias("author_id")
    )
    return (
        authored.join(per_photo, "photo_id", "inner")
        .groupBy(F.col("author_id").alias("user_id"))
        .agg(F.sum(value).cast("long").alias(name))
    )


def attach(base: DataFrame, key: str, *measures: DataFrame) -> DataFrame:
    """Left-join one-row-per-key measures onto base and turn missing counts into 0."""
    out = base
    added: list[str] = []
    for m in measures:
        out = out.join(m, key, "left")
        added += [c for c in m.columns if c != key]
    return out.fillna(0, subset=added)
