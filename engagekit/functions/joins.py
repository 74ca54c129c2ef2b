"""Join helpers with SQL semantics that Spark's DataFrame joins lack."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_in(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """Rows of left whose ``left_key`` is NOT IN ``right.right_key``, with
    SQL's three-valued meaning:

    * right is empty: every left row, NULL keys included;
    * right holds a NULL key: no row at all;
    * otherwise: left rows with a non-NULL key absent from right.

    Spark's own NOT IN plan broadcasts the whole subquery result.  This
    form anti-joins against the distinct right keys (broadcast or shuffled
    by measured size) and reads the two guards as scalar subqueries, so it
    stays lazy and scales with the right side.
    """
    keys = right.select(F.col(right_key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    right_rows = right.select(F.count(F.lit(1))).scalar()
    right_nulls = right.select(F.count_if(F.col(right_key).isNull())).scalar()
    kept = left.join(keys, left[left_key] == keys["__k"], "left_anti")
    return kept.where((right_rows == 0) | ((right_nulls == 0) & F.col(left_key).isNotNull()))


def salt_hot_keys(big: DataFrame, key: str, hot_share: float = 0.001) -> tuple[DataFrame, DataFrame]:
    """Find the keys holding more than ``hot_share`` of big's rows and add a
    ``__salt`` column that spreads each hot key's rows over several values
    (a hash of the whole row, so a retried task sees the same split); other
    keys get salt 0.  Returns (salted big, hot keys as (key, __salts)).

    A key gets salts by its share: each salt holds about a quarter of an even
    shuffle partition, however many partitions the session uses.  All keys
    together have at most four salts per partition and one per hot key.

    Hot keys come from a partial count, and there are at most 1/hot_share
    of them, so the hot-key table is safe to broadcast.  Iterative jobs
    salt their edge table once and reuse the hot-key table every round."""
    partitions = int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = big.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    total = counts.select(F.sum("__n")).scalar()
    hot = counts.where(F.col("__n") > total * hot_share).select(
        key, F.ceil(F.col("__n") * (4 * partitions) / total).cast("long").alias("__salts")
    )
    row = F.xxhash64(*[F.col(c) for c in big.columns])
    salted = big.join(F.broadcast(hot), key, "left").withColumn(
        "__salt", F.coalesce(F.pmod(row, F.col("__salts")), F.lit(0).cast("long"))
    ).drop("__salts")
    return salted, hot


def copy_for_salts(small: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Rows of small with a ``__salt`` column: one copy per salt for hot
    keys, a single copy with salt 0 otherwise, to join a table salted by
    ``salt_hot_keys`` on (key, __salt)."""
    last = F.coalesce(F.col("__salts"), F.lit(1).cast("long")) - 1
    copies = F.sequence(F.lit(0).cast("long"), last)
    return small.join(F.broadcast(hot), key, "left").withColumn("__salt", F.explode(copies)).drop("__salts")


def hot_key_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner", hot_share: float = 0.001) -> DataFrame:
    """Equi-join ``big`` to ``small`` on ``key`` when a few keys of ``big``
    may hold a large share of its rows (one post drawing a tenth of all
    likes).

    Rows of big with a hot key (more than ``hot_share`` of its rows) are
    spread over several tasks by the key's share; the matching rows of small
    are copied once per salt.  Every other key joins unchanged.  ``how`` is
    "inner" or "left" (big preserved); each big row meets its small rows
    exactly once."""
    if how not in ("inner", "left"):
        raise ValueError("hot_key_join supports inner and left joins")
    salted_big, hot = salt_hot_keys(big, key, hot_share)
    return salted_big.join(copy_for_salts(small, key, hot), [key, "__salt"], how).drop("__salt")
