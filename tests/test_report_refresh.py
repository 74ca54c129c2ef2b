"""The full report refresh: every report written once, concurrently, and
each stored table equal to the analysis run on its own."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from engagekit.plans import snapshots
from engagekit.sources import Network
from tests.conftest import assert_same_rows, data_dir


def test_refresh_writes_every_report_as_computed(spark, scratch_dir):
    folder = data_dir("odd")
    out = os.path.join(scratch_dir, "reports")
    counts = {r.report_name: r.row_count for r in snapshots.engagement_report_refresh(spark, folder, out).collect()}
    assert set(counts) == set(snapshots.REPORTS)
    network = Network.read(spark, folder)
    for name, build in snapshots.REPORTS.items():
        direct = build(network)
        stored = spark.read.parquet(os.path.join(out, name)).select(*direct.columns)
        assert counts[name] == stored.count(), name
        assert_same_rows(stored.collect(), direct.collect())


def test_refresh_runs_the_same_one_report_at_a_time(spark, scratch_dir):
    folder = data_dir("sf0.001")
    together = snapshots.engagement_report_refresh(spark, folder, os.path.join(scratch_dir, "a"), parallel=4)
    alone = snapshots.engagement_report_refresh(spark, folder, os.path.join(scratch_dir, "b"), parallel=1)
    assert sorted(together.collect()) == sorted(alone.collect())


def test_readers_pass_over_a_stopped_refresh(spark, scratch_dir, monkeypatch):
    folder = data_dir("odd")
    monkeypatch.setattr(snapshots, "REPORTS", {n: snapshots.REPORTS[n] for n in ("follow_counts", "tag_usage")})
    monkeypatch.setattr(snapshots, "job_dir", lambda spark, job, *inputs: scratch_dir)
    assert snapshots.latest_reports(spark, folder) is None
    run = lambda name: f"{scratch_dir}/run-{name}"
    snapshots.engagement_report_refresh(spark, folder, run("1"))
    with monkeypatch.context() as broken:
        broken.setitem(snapshots.REPORTS, "tag_usage", lambda n: n.tags.select("no such column"))
        with pytest.raises(AnalysisException):
            snapshots.engagement_report_refresh(spark, folder, run("2"))
    assert snapshots.latest_reports(spark, folder).endswith("run-1")
    snapshots.engagement_report_refresh(spark, folder, run("3"))
    assert snapshots.latest_reports(spark, folder).endswith("run-3")
