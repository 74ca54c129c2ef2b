"""Test groups, the agency's copy and first-week experiences."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from engagekit.operators import lifecycle, profiles
from engagekit.plans import jobs, snapshots
from engagekit.sources import read_table
from tests.conftest import assert_same_rows, data_dir, duck_for


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_first_week_retention(spark, folder):
    got = [tuple(r) for r in jobs.first_week_retention_job(spark, data_dir(folder)).collect()]
    assert len(got) == 7 and len({r[1] + r[2] for r in got}) == 1
    assert_same_rows(got, duck_for(data_dir(folder)).execute(lifecycle.FIRST_WEEK_RETENTION_SQL).fetchall())


def test_groups_are_alike_and_depend_on_the_seed_alone(spark, scratch_dir):
    path = data_dir("odd")
    tables = [read_table(spark, path, n) for n in ("users", "profiles", "likes", "comments")]
    found = snapshots.campaign_test_groups(spark, path, f"{scratch_dir}/groups", seed=5).collect()
    ids = {r[0] for r in duck_for(path).execute("SELECT DISTINCT id FROM users WHERE id IS NOT NULL").fetchall()}
    assert len(found) == len(ids) and {r.user_id for r in found} == ids
    sign = {"test": 1, "control": -1}
    surplus = Counter()
    for r in found:
        surplus[r.activity_band, r.gender, r.location] += sign[r.group_name]
    assert len(surplus) > 20 and all(abs(n) <= 1 for n in surplus.values()) and abs(sum(surplus.values())) <= 1
    shuffled = [t.repartition(5, F.rand(1)) for t in tables]
    assert {tuple(r) for r in profiles.campaign_test_groups(*shuffled, seed=5).collect()} == {tuple(r) for r in found}
    other = {r.user_id: r.group_name for r in profiles.campaign_test_groups(*tables, seed=6).collect()}
    same = sum(other[r.user_id] == r.group_name for r in found) / len(found)
    assert 0.4 < same < 0.6


def test_pseudonyms_are_moved_and_stored_in_few_bytes(spark, scratch_dir):
    name = profiles.pseudonym(b"made up for this test", "account", "id")
    codes = [r[0] for r in spark.range(3).select(name).collect()]
    assert all(len(c) == 16 and not isinstance(c, str) for c in codes)
    path = data_dir("sf0.001")
    snapshots.agency_export(spark, path, scratch_dir + "/out", secret=b"made up for this test")
    size = sum(os.path.getsize(f) for f in glob.glob(f"{scratch_dir}/out/likes.parquet/*.parquet"))
    names = 2 * 32 * read_table(spark, path, "likes").count()
    assert 0 < size < 0.75 * names


def test_agency_gets_no_names_ids_or_rare_profiles(spark, scratch_dir):
    path = data_dir("odd")
    got = [tuple(r) for r in snapshots.agency_export(spark, path, scratch_dir + "/out", secret=b"made up for this test").collect()]
    con, out = duck_for(path), duck_for(scratch_dir + "/out/")
    assert_same_rows(got, con.execute(profiles.AGENCY_EXPORT_SQL).fetchall())
    assert min(r[3] for r in got) >= 10
    for table in snapshots.SHARED_COLUMNS:
        out.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM read_parquet('{scratch_dir}/out/{table}.parquet/*.parquet')")
        columns = {c[0]: str(c[1]) for c in out.execute(f"DESCRIBE {table}").fetchall()}
        assert not {"username", "image_url", "comment_text", "birth_date"} & set(columns)
        assert all(columns[c] == "VARCHAR" for c in snapshots.SHARED_COLUMNS[table][1])
    # The tables still fit together.
    fit = "SELECT count(*), count(DISTINCT p.user_id), count(DISTINCT l.user_id) FROM likes l JOIN photos p ON p.id = l.photo_id JOIN users u ON u.id = p.user_id"
    assert out.execute(fit).fetchall() == con.execute(fit).fetchall()
