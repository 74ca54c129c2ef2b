"""How closely accounts are tied to each other: cores of mutual follows, closed
circles of friends, and accounts that act in step.

Friends are two different accounts that follow each other.  No step pairs all
neighbours of an account: one celebrity would have more pairs than the network
has edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions.columns import hour_start
from engagekit.functions.components import connected_components
from engagekit.functions.joins import copy_for_salts, hot_key_join, salt_hot_keys
from engagekit.operators.graph import mutual_follows
from engagekit.session import Scratch


def friendships(follows: DataFrame) -> DataFrame:
    """(user_id, friend_id) in both directions, once for each pair of friends."""
    pair = mutual_follows(follows)
    both = F.array(F.struct(F.col("user_a").alias("x"), F.col("user_b").alias("y")), F.struct(F.col("user_b").alias("x"), F.col("user_a").alias("y")))
    return pair.select(F.explode(both).alias("of")).select(F.col("of.x").alias("user_id"), F.col("of.y").alias("friend_id"))


def _lower_cores(now: DataFrame, edges: DataFrame, hot: DataFrame) -> DataFrame:
    """One round of ``core_audiences``: every account takes the largest k for which
    k of its friends hold k or more.

    Both joins merge sorted rows.  Stored values take few bytes on disk but many in
    memory, so by their file size Spark would send every account through the driver."""
    held = copy_for_salts(now.select(F.col("user_id").alias("friend_id"), F.col("core").alias("value")), "friend_id", hot)
    counts = edges.join(held.hint("merge"), ["friend_id", "__salt"]).groupBy("user_id", "value").agg(F.count(F.lit(1)).alias("n"))
    at_least = F.sum("n").over(Window.partitionBy("user_id").orderBy(F.desc("value")))
    highest = counts.select("user_id", F.least("value", at_least).alias("k")).groupBy("user_id").agg(F.max("k").alias("k"))
    return now.join(highest.hint("merge"), "user_id").select("user_id", "friends", F.least("core", "k").alias("core"))


def core_audiences(follows: DataFrame, rounds: int = 3) -> DataFrame:
    """How strongly each account is tied into the network: its ``core`` is the
    largest k for which a set of accounts contains it in which everybody has at
    least k friends within the set.

    Every account starts with its number of friends.  Then each takes the largest
    k for which k of its friends hold k or more, until nothing changes; the values
    only fall and end at the cores.  A round looks at how many friends hold each
    value, not at lists of friends, and ``rounds`` of them share one job."""
    scratch = Scratch(follows.sparkSession, "cores")
    edges, hot = salt_hot_keys(scratch.keep(friendships(follows)), "friend_id")
    edges, hot = scratch.keep(edges), scratch.keep(hot)
    values = scratch.keep(edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("friends")).withColumn("core", F.col("friends")))
    total = None
    while total != (total := values.agg(F.sum("core")).first()[0]):
        now = values
        for _ in range(rounds):
            now = _lower_cores(now, edges, hot)
        before, values = values, scratch.keep(now)
        scratch.drop(before)
    return values


def friend_triangles(follows: DataFrame) -> DataFrame:
    """For each account its friends, how many pairs of them are friends of each
    other (``triangles``), and their share of all pairs (``closed_share``, NULL
    with a single friend).

    Each friendship points from the account with fewer friends to the one with
    more.  An account then has few friends ahead of it, at most the square root of
    twice all friendships, and only those are paired.  Every triangle is found
    once, at its account with the fewest friends."""
    scratch = Scratch(follows.sparkSession, "triangles")
    edges = scratch.keep(friendships(follows))
    friends = scratch.keep(edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("friends")))
    ranked = hot_key_join(edges, friends.select(F.col("user_id").alias("friend_id"), F.col("friends").alias("b")), "friend_id")
    ranked = hot_key_join(ranked, friends.withColumnRenamed("friends", "a"), "user_id")
    ahead = scratch.keep(ranked.where(F.struct("a", "user_id") < F.struct("b", "friend_id")).select(F.col("user_id").alias("x"), F.col("friend_id").alias("y")))
    pairs = ahead.join(ahead.select("x", F.col("y").alias("z")), "x").where(F.col("y") < F.col("z"))
    closed = ahead.select(F.least("x", "y").alias("y"), F.greatest("x", "y").alias("z"))
    corners = pairs.join(closed, ["y", "z"]).select(F.explode(F.array("x", "y", "z")).alias("user_id"))
    found = friends.join(corners.groupBy("user_id").agg(F.count(F.lit(1)).alias("triangles")), "user_id", "left").fillna(0, ["triangles"])
    possible = F.col("friends") * (F.col("friends") - 1) / 2
    return found.withColumn("closed_share", F.try_divide(F.col("triangles").cast("double"), possible))


def coordinated_accounts(likes: DataFrame, least_posts: int = 3) -> DataFrame:
    """Groups of accounts that like the same posts in the same hours, as bought
    likes do.

    An account's marks are the posts it likes, each with the hour.  Two accounts
    are linked if their common marks cover ``least_posts`` posts and are at least
    half of all marks that either has; links join accounts into groups.

    Accounts with equal marks count as one until the end, so that a thousand
    accounts of one operator are no million pairs.  Two different sets that
    overlap by half must share one of their rarest marks, so only those are
    joined: a viral post, which many like in the same hour, brings no accounts
    together.  The common marks of the pairs found are then counted exactly."""
    scratch = Scratch(likes.sparkSession, "coordinated")
    known = likes.where(F.col("user_id").isNotNull() & F.col("photo_id").isNotNull() & F.col("created_at").isNotNull())
    marks = known.select("user_id", "photo_id", hour_start("created_at").alias("hour")).distinct()
    total = lambda c: F.sum(c.cast("decimal(38,0)"))
    same: list[Column] = [total(F.xxhash64("photo_id", "hour", F.lit(i))) for i in range(2)]
    accounts = marks.groupBy("user_id").agg(F.count(F.lit(1)).alias("size"), F.count_distinct("photo_id").alias("posts"), F.struct(*same).alias("marks"))
    accounts = scratch.keep(accounts.where(F.col("posts") >= least_posts).drop("posts"))
    sets = scratch.keep(accounts.groupBy("size", "marks").agg(F.min("user_id").alias("set"), F.count(F.lit(1)).alias("accounts")))
    marks = scratch.keep(marks.join(sets.select(F.col("set").alias("user_id"), "size"), "user_id").withColumnRenamed("user_id", "set"))

    often = marks.groupBy("photo_id", "hour").agg(F.count(F.lit(1)).alias("n"))
    rarest = F.row_number().over(Window.partitionBy("set").orderBy("n", "photo_id", "hour"))
    needed = F.greatest(F.ceil(F.col("size") / 2), F.lit(least_posts))  # marks in common, at least
    first = marks.join(often.where("n > 1"), ["photo_id", "hour"], "left").withColumn("n", F.coalesce("n", F.lit(1))).withColumn("place", rarest)
    first = scratch.keep(first.where((F.col("n") > 1) & (F.col("place") <= F.col("size") - needed + 1)).select("photo_id", "hour", "set", "size"))
    other = first.select("photo_id", "hour", F.col("set").alias("other"), F.col("size").alias("other_size"))
    pairs = first.join(other, ["photo_id", "hour"]).where((F.col("set") < F.col("other")) & (2 * F.least("size", "other_size") >= F.greatest("size", "other_size")))
    pairs = scratch.keep(pairs.select("set", "size", "other", "other_size").distinct())
    theirs = marks.select(F.col("set").alias("other"), "photo_id", "hour")
    common = pairs.join(marks.select("set", "photo_id", "hour"), "set").join(theirs, ["other", "photo_id", "hour"])
    common = common.groupBy("set", "other", "size", "other_size").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("photo_id").alias("posts"))
    links = scratch.keep(common.where((F.col("posts") >= least_posts) & (2 * F.col("n") >= F.col("size") + F.col("other_size") - F.col("n"))).select("set", "other"))

    both = links.unionByName(links.select(F.col("other").alias("set"), F.col("set").alias("other")))
    beside = both.join(sets.select(F.col("set").alias("other"), "accounts"), "other").groupBy("set").agg(F.sum("accounts").alias("beside"))
    groups = sets.join(beside, "set", "left").join(connected_components(links, "set", "other"), F.col("set") == F.col("node"), "left")
    groups = groups.select("size", "marks", F.coalesce("component", "set").alias("group_id"), (F.col("accounts") - 1 + F.coalesce("beside", F.lit(0))).alias("partners"), "accounts")
    groups = groups.where(F.col("partners") > 0)
    sizes = groups.groupBy("group_id").agg(F.sum("accounts").alias("group_size"))
    return accounts.join(groups.drop("accounts"), ["size", "marks"]).join(sizes, "group_id").select("group_id", "user_id", "partners", "group_size")
