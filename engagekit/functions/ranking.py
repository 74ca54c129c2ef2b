"""Ranking helpers that never sort a whole table on one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_rank_by(
    df: DataFrame,
    score: str,
    rank_col: str,
    ascending: bool = False,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``rank_col``: the dense rank of the integer column ``score`` over
    all rows of df (or within groups ``within``), highest first unless
    ``ascending``.  Ties share a rank and ranks have no gaps.

    A plain ``dense_rank() OVER (ORDER BY score)`` moves every row to a
    single task.  Here only the distinct score values are ranked: scores are
    non-negative integer counts that sum to at most the number of events E,
    so at most sqrt(2E) + 1 distinct values exist per group (for E = 10^12
    that is 1.4 million small rows).  The score-to-rank table is joined back
    on (within, score); Spark broadcasts it when its measured size is under
    the broadcast threshold and otherwise shuffles, splitting hot scores
    with adaptive skew handling.
    """
    order: Column = F.col(score).asc() if ascending else F.col(score).desc()
    keys = [*within, score]
    scores = df.select(*keys).distinct()
    # Scores are distinct within each group, so row_number is the dense rank.
    w = Window.partitionBy(*within).orderBy(order) if within else Window.orderBy(order)
    ranks = scores.withColumn(rank_col, F.row_number().over(w).cast("long"))
    return df.join(ranks, keys, "inner")


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first k rows of each group by ``order`` and number them 1..k.

    ``order`` must be a total order within each group.  Spark plans a
    ``row_number() <= k`` filter with a partial group limit before the
    shuffle, so each map task forwards at most k rows per group and a hot
    group never lands whole on one task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("long")).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int | None) -> DataFrame:
    """Global top-k by a total order: per-partition top-k, then one merge."""
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(k)
