"""What account owners say about themselves: the values that campaigns are
planned by, groups for fair tests, and profiles that can leave the house."""

from __future__ import annotations

import datetime as dt
import hmac
import random
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagekit.session import Scratch

UNKNOWN, OTHER = "unknown", "other"


def told(c: str) -> Column:
    """A profile's text without outer spaces, in lower case; 'unknown' if there is none."""
    return F.coalesce(F.nullif(F.lower(F.trim(c)), F.lit("")), F.lit(UNKNOWN))


def age_group(born: str, on: dt.date) -> Column:
    """Completed years on a day, rounded down to tens; 'unknown' if there is no birth date up to then."""
    years = F.floor((F.lit(on.year * 10000 + on.month * 100 + on.day) - F.year(born) * 10000 - F.month(born) * 100 - F.day(born)) / 10000)
    return F.coalesce(F.when(F.col(born) <= F.lit(on), (F.floor(years / 10) * 10).cast("string")), F.lit(UNKNOWN))


def campaign_test_groups(users: DataFrame, profiles: DataFrame, likes: DataFrame, comments: DataFrame, seed: int = 0) -> DataFrame:
    """Every account with the group, 'test' or 'control', that a campaign's effect
    is to be measured by.  Accounts alike in activity (digits of their likes plus
    comments), gender and location are dealt out evenly: the groups differ by one
    account at most, among them and over all.

    All accounts are put in one order, by kind and within a kind by a seeded hash,
    and take turns; the seed also decides which group begins.  Positions come from
    a distributed sort and the sizes of its partitions."""
    given = reduce(DataFrame.unionByName, [df.where("user_id IS NOT NULL").select("user_id") for df in (likes, comments)])
    activity = given.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    kind = ["activity_band", "gender", "location"]
    accounts = (
        users.where("id IS NOT NULL").select(F.col("id").alias("user_id")).distinct()
        .join(activity, "user_id", "left")
        .join(profiles.select("user_id", "gender", "location"), "user_id", "left")
        .select("user_id", F.coalesce(F.length(F.col("n").cast("string")), F.lit(0)).cast("long").alias("activity_band"),
                told("gender").alias("gender"), told("location").alias("location"))
    )
    scratch = Scratch(users.sparkSession, "test-groups")
    order = [F.xxhash64(F.lit(seed), *kind), *kind, F.xxhash64(F.lit(seed), "user_id"), "user_id"]
    # The upper bits of the number are the sorted partition, the lower 33 the row in it.
    rows = scratch.keep(accounts.orderBy(*order).withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33).alias("part")
    sizes = rows.groupBy(part).agg(F.count(F.lit(1)).alias("size"))
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    position = F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1) + random.Random(seed).getrandbits(1)
    return rows.withColumn("part", part).join(F.broadcast(before), "part").select(
        "user_id", *kind, F.when(position % 2 == 0, "test").otherwise("control").alias("group_name")
    )


def _merged(groups: DataFrame, values: list[str], least: int, rare: dict[str, Column]) -> DataFrame:
    """Give the values ``rare`` to the groups that fewer than ``least`` profiles hold."""
    held = groups.groupBy(*values).agg(F.sum("accounts").alias("held"))
    few = F.col("held") < least
    kept = [c for c in groups.columns if c not in values]
    return groups.join(held, values).select(*kept, *[F.when(few, rare[v]).otherwise(F.col(v)).alias(v) if v in rare else v for v in values])


def shareable_profiles(profiles: DataFrame, on: dt.date = dt.date(2025, 1, 1), least: int = 10) -> DataFrame:
    """(user_id, age_group, gender, location) such that at least ``least`` profiles
    share the three values.  Profiles with rarer ones lose their location, then all
    three, and are left out if that doesn't hide them either.

    Decided on the distinct combinations, which are counted first; the profiles
    meet the outcome in one join."""
    values = ["age_group", "gender", "location"]
    own = profiles.select("user_id", age_group("birth_date", on).alias("age_group"), told("gender").alias("gender"), told("location").alias("location"))
    said = [F.col(v).alias(f"said_{v}") for v in values]
    groups = own.groupBy(*values).agg(F.count(F.lit(1)).alias("accounts")).select(*said, *values, "accounts")
    groups = _merged(groups, values, least, {"location": F.lit(OTHER)})
    groups = _merged(groups, values, least, {v: F.lit(OTHER) for v in values})
    enough = groups.groupBy(*values).agg(F.sum("accounts").alias("held")).where(F.col("held") >= least)
    outcome = groups.join(enough, values).drop("accounts", "held")
    return own.select("user_id", *said).join(outcome, [f"said_{v}" for v in values]).select("user_id", *values)


def pseudonym(secret: bytes, kind: str, id_col: str) -> Column:
    """A name of 16 bytes for an id that only the holder of the secret can compute: the
    same wherever the id occurs, another for each kind of id.  NULL stays NULL.

    Spark has no keyed hash, and a secret in an expression would show in plans and
    logs, so a pandas function carries it."""

    @F.pandas_udf("binary")
    def name(ids: pd.Series) -> pd.Series:
        codes, known = pd.factorize(ids)
        names = [hmac.digest(secret, f"{kind}:{int(i)}".encode(), "sha256")[:16] for i in known]
        return pd.Series([names[c] if c >= 0 else None for c in codes], dtype=object)

    return name(F.col(id_col).cast("string"))


AGENCY_EXPORT_SQL = """
WITH p AS (
  SELECT CASE WHEN birth_date <= DATE '2025-01-01'
      THEN CAST(datesub('year', birth_date, DATE '2025-01-01') // 10 * 10 AS VARCHAR) ELSE 'unknown' END AS a,
    coalesce(nullif(lower(trim(gender, ' ')), ''), 'unknown') AS g,
    coalesce(nullif(lower(trim(location, ' ')), ''), 'unknown') AS l
  FROM profiles),
q AS (SELECT a, g, CASE WHEN count(*) OVER (PARTITION BY a, g, l) < 10 THEN 'other' ELSE l END AS l FROM p),
r AS (SELECT *, count(*) OVER (PARTITION BY a, g, l) < 10 AS rare FROM q)
SELECT if(rare, 'other', a) AS age_group, if(rare, 'other', g) AS gender, if(rare, 'other', l) AS location, count(*) AS accounts
FROM r GROUP BY 1, 2, 3 HAVING count(*) >= 10
"""
