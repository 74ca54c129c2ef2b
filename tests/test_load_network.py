"""Loading a network checks each of its files."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from engagekit.plans.snapshots import load_network
from engagekit.sources import TABLES, SchemaMismatch
from tests.conftest import data_dir


def test_one_bad_file_fails_the_job_before_anything_is_written(spark, scratch_dir):
    source, folder = data_dir("sf0.001"), os.path.join(scratch_dir, "in put")
    os.makedirs(folder)
    for table in TABLES:
        if table != "tags":
            shutil.copy(f"{source}/{table}.parquet", folder)
    tags = spark.read.parquet(f"{source}/tags.parquet").coalesce(1)
    tags.write.parquet(f"{folder}/tags.parquet")
    tags.limit(3).withColumn("colour", F.lit("red")).write.mode("append").parquet(f"{folder}/tags.parquet")
    good = load_network(spark, folder, os.path.join(scratch_dir, "good"))
    assert {r.table_name: r.row_count for r in good.collect()}["tags"] == tags.count() + 3
    assert spark.read.parquet(os.path.join(scratch_dir, "good", "tags.parquet")).where("colour = 'red'").count() == 3

    tags.drop("created_at").write.mode("append").parquet(f"{folder}/tags.parquet")
    with pytest.raises(SchemaMismatch, match="table tags"):
        load_network(spark, folder, os.path.join(scratch_dir, "bad"))
    assert not os.path.exists(os.path.join(scratch_dir, "bad"))
