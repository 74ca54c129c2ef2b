"""Approximate dashboards: answers within a stated error for a fraction of
the cost of exact ones.

* Top liked posts: a mergeable Misra-Gries summary per partition, so each
  task ships at most ``counters`` rows instead of one row per post.
* Distinct likers per author: theta sketches (exact below 4096 likers,
  about 1.6% standard error above), merged map-side like any aggregate.
* Like-count percentiles: Spark's percentile_approx with a rank error of
  1/accuracy.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.operators.measures import attach, likes_on


def _shrink(counts: pd.Series, counters: int) -> pd.Series:
    """One Misra-Gries reduction: subtract the (counters+1)-th largest count
    and keep what stays positive.  Each reduction removes at least
    (counters+1) times the amount it subtracts, so a key's total
    undercount never exceeds rows / (counters + 1)."""
    if len(counts) <= counters:
        return counts
    cut = counts.nlargest(counters + 1).iloc[-1]
    kept = counts - cut
    return kept[kept > 0]


def frequent_items_summary(batches: Iterator[pd.DataFrame], column: str, counters: int, floor_ids: int) -> Iterator[pd.DataFrame]:
    """Misra-Gries summary of one partition, plus the ``floor_ids`` smallest
    distinct ids seen with count 0 so that a top-n list can always be filled."""
    counts: pd.Series | None = None
    smallest: pd.Series | None = None
    for pdf in batches:
        values = pdf[column].dropna().astype("int64")
        vc = values.value_counts()
        counts = vc if counts is None else counts.add(vc, fill_value=0)
        if len(counts) > 4 * counters:
            counts = _shrink(counts, counters)
        low = pd.Series(values.drop_duplicates().nsmallest(floor_ids).to_numpy())
        smallest = low if smallest is None else pd.Series(pd.concat([smallest, low]).drop_duplicates().nsmallest(floor_ids).to_numpy())
    if counts is None:
        return
    counts = _shrink(counts, counters)
    yield pd.DataFrame({"item": counts.index.astype("int64"), "n": counts.to_numpy().astype("int64")})
    yield pd.DataFrame({"item": smallest.astype("int64"), "n": 0})


def approx_top_liked_posts(likes: DataFrame, top: int = 100, error_fraction: float = 0.001) -> DataFrame:
    """The ``top`` most-liked posts with estimated like counts.

    Every estimate is at most ``error_fraction`` of all like rows below the
    post's exact count (never above it), so every post whose count beats
    the ``top``-th by more than twice that margin is listed."""
    counters = int(1.0 / error_fraction) + 1
    summary = likes.select("photo_id").mapInPandas(
        lambda it: frequent_items_summary(it, "photo_id", counters, top),
        "item long, n long",
    )
    est = summary.groupBy(F.col("item").alias("photo_id")).agg(F.sum("n").cast("long").alias("est_likes"))
    ranked = est.orderBy(F.col("est_likes").desc(), F.col("photo_id").asc()).limit(top)
    w = Window.orderBy(F.col("est_likes").desc(), F.col("photo_id").asc())
    # At most `top` rows remain, so this final numbering runs on one small task.
    return ranked.withColumn("rank", F.row_number().over(w).cast("long")).select("rank", "photo_id", "est_likes")


def approx_distinct_likers(photos: DataFrame, likes: DataFrame, lg_nominal_entries: int = 12) -> DataFrame:
    """Per author with likes: estimated distinct likers (exact up to
    2^lg_nominal_entries likers) and the exact number of like rows."""
    per_pair = (
        likes.where(F.col("photo_id").isNotNull())
        .groupBy("photo_id")
        .agg(
            F.theta_sketch_agg(F.col("user_id"), lg_nominal_entries).alias("sk"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    authored = photos.where(F.col("user_id").isNotNull()).select(
        F.col("id").alias("photo_id"), F.col("user_id").alias("author_id")
    )
    return (
        per_pair.join(authored, "photo_id", "inner")
        .groupBy("author_id")
        .agg(
            F.theta_sketch_estimate(F.theta_union_agg("sk", lg_nominal_entries)).cast("long").alias("likers_estimate"),
            F.sum("rows").cast("long").alias("exact_likes"),
        )
    )


def like_count_quantiles(photos: DataFrame, likes: DataFrame,
                         quantiles: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999), accuracy: int = 10000) -> DataFrame:
    """Percentiles of likes per post (posts without likes count 0), each
    within a rank error of 1/accuracy of all posts."""
    per_photo = attach(photos.select(F.col("id").alias("photo_id")), "photo_id", likes_on(likes, "like_count"))
    values = per_photo.agg(
        F.percentile_approx("like_count", list(quantiles), accuracy).alias("v")
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return values.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("value"))).alias("z")).select(
        F.col("z.q").alias("q"), F.col("z.value").cast("long").alias("value")
    )
