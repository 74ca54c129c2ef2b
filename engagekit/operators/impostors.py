"""Accounts whose names imitate those of better-followed accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.operators.graph import distinct_edges
from engagekit.session import Scratch

#: From this length on, names are compared by their thirds: leaving out any two
#: characters of a long name gives too many names.
LONG = 40


def _without_one(name: Column) -> Column:
    """All names that are one character shorter."""
    places = F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1)))
    return F.transform(places, lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))


def _shortened(name: Column) -> Column:
    """Hashes of the name without up to two of its characters.  Two names within
    two edits of each other have one in common."""
    one = F.array_distinct(_without_one(name))
    two = F.flatten(F.transform(one, _without_one))
    return F.array_distinct(F.transform(F.concat(F.array(name), one, two), lambda s: F.xxhash64(s)))


def _third(name: Column, i: Column, length: Column, shift: Column) -> Column:
    """A hash of the i-th third that a name of this length has, read at a shift."""
    start, end = F.floor(length * i / 3), F.floor(length * (i + 1) / 3)
    return F.xxhash64(length, i, F.substring(name, (start + shift + 1).cast("int"), (end - start).cast("int")))


def _thirds(name: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(2)), lambda i: _third(name, i, F.length(name), F.lit(0)))


def _thirds_like(name: Column) -> Column:
    """Where the thirds of a long name could be in this one after two edits."""
    each = lambda f: F.transform(F.sequence(F.lit(-2), F.lit(2)), f)
    found = each(lambda d: F.flatten(each(lambda shift: F.transform(F.sequence(F.lit(0), F.lit(2)), lambda i: _third(name, i, F.length(name) + d, shift)))))
    return F.array_distinct(F.flatten(found))


def lookalike_usernames(users: DataFrame, follows: DataFrame, ratio: int = 10) -> DataFrame:
    """Pairs of accounts whose names are within two edits of each other, where
    ``imitated_id`` has at least ``ratio`` times as many followers as ``user_id``,
    counting one more for the latter.  ``distance`` is the smallest between their
    names, 0 for equal ones.

    Case and outer blanks don't matter, and every name that an account's rows give
    counts.  Different names are compared first, accounts follow: names meet only if they
    agree after leaving out up to two characters each, and long ones if they have a
    third in common.  Each such pair is then measured."""
    scratch = Scratch(users.sparkSession, "lookalikes")
    fans = distinct_edges(follows).groupBy(F.col("dst").alias("user_id")).agg(F.count(F.lit(1)).alias("followers"))
    named = users.where(F.col("id").isNotNull()).select(F.col("id").alias("user_id"), F.lower(F.trim("username")).alias("name")).where(F.col("name") != "").distinct()
    named = scratch.keep(named.join(fans, "user_id", "left").fillna(0, ["followers"]))
    names = scratch.keep(named.groupBy("name").agg(F.min("followers").alias("least"), F.max("followers").alias("most")))
    models = names.where(F.col("most") >= ratio).select(F.col("name").alias("model"), "most")

    name, model, long = F.col("name"), F.col("model"), F.length("name") >= LONG
    keyed = lambda df, keys, *more: df.select(*more, F.explode(keys).alias("key"))
    short = keyed(names.where(~long), _shortened(name), "name", "least").join(keyed(models.where(F.length("model") < LONG), _shortened(model), "model", "most"), "key")
    near = names.where(F.length("name") >= LONG - 2), models.where(F.length("model") >= LONG - 2)
    thirds = keyed(near[0].where(long), _thirds(name), "name", "least").join(keyed(near[1], _thirds_like(model), "model", "most"), "key")
    turned = keyed(near[0].where(~long), _thirds_like(name), "name", "least").join(keyed(near[1].where(F.length("model") >= LONG), _thirds(model), "model", "most"), "key")
    pairs = short.unionByName(thirds).unionByName(turned).where(F.col("most") >= ratio * (F.col("least") + 1)).select("name", "model").distinct()
    pairs = scratch.keep(pairs.withColumn("distance", F.levenshtein(name, model, 2).cast("long")).where(F.col("distance") >= 0))

    imitated = named.where(F.col("followers") >= ratio).select(F.col("user_id").alias("imitated_id"), F.col("name").alias("model"), F.col("followers").alias("imitated_followers"))
    found = named.join(pairs, "name").join(imitated, "model").where((F.col("user_id") != F.col("imitated_id")) & (F.col("imitated_followers") >= ratio * (F.col("followers") + 1)))
    return found.groupBy("user_id", "imitated_id").agg(F.min("distance").alias("distance"), F.first("followers").alias("followers"), F.first("imitated_followers").alias("imitated_followers"))
