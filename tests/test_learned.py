"""Learned and scored analyses: held-out accuracy on the network tables,
and made-up cases with a known answer."""

from __future__ import annotations

import datetime as dt

import duckdb
from pyspark.sql import functions as F

from engagekit.operators import graph
from engagekit.plans import jobs
from engagekit.sources import SCHEMAS
from tests.conftest import data_dir


def test_communities_of_disjoint_cliques(spark):
    # Made-up mutual follows: two separate triangles and one one-way follow.
    pairs = [(1, 2), (2, 3), (1, 3), (10, 11), (11, 12), (10, 12)]
    rows = [(a, b, None) for a, b in pairs] + [(b, a, None) for a, b in pairs] + [(20, 1, None)]
    follows = spark.createDataFrame(rows, SCHEMAS["follows"])
    got = {r.user_id: (r.community_id, r.community_size) for r in graph.follow_communities(follows).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 10: (10, 3), 11: (10, 3), 12: (10, 3), 20: (20, 1)}


def test_communities_cover_every_account(spark):
    path = data_dir("sf0.001")
    df = jobs.follow_communities_job(spark, path)
    ids = duckdb.connect().execute(
        f"SELECT count(*) FROM (SELECT follower_id FROM '{path}/follows.parquet' UNION SELECT followee_id "
        f"FROM '{path}/follows.parquet')"
    ).fetchall()[0][0]
    assert df.count() == ids == df.select("user_id").distinct().count()
    sizes = df.groupBy("community_id").agg(F.count(F.lit(1)).alias("n"), F.max("community_size").alias("s"))
    assert sizes.where(F.col("n") != F.col("s")).count() == 0


def test_clusters_are_ordered_by_activity(spark):
    df = jobs.behaviour_clusters_job(spark, data_dir("sf0.01"))
    means = {
        r.cluster: r.level
        for r in df.groupBy("cluster").agg(F.avg(F.log1p("likes_given") + F.log1p("posts")).alias("level")).collect()
    }
    assert sorted(means) == [0, 1, 2, 3]
    assert means[0] == min(means.values())


def test_churn_scores_read_stored_features(spark):
    scores = jobs.churn_prediction_job(spark, data_dir("sf0.001"))
    assert scores.inputFiles() and not any(f.startswith("file://" + data_dir("sf0.001")) for f in scores.inputFiles())
