"""Near copies of texts and of vectors against comparing all pairs."""

from __future__ import annotations

import re

import numpy as np
import xxhash

from engagekit.llm.lattice_dedup import link_near_vectors
from engagekit.llm.simhash_dedup import group_near_duplicates, keep_one_of_each_group, linked_in_trie
from tests.llm.corpus import SCHEMA, documents, texts


def components(n: int, pairs: list[tuple[int, int]]) -> list[int]:
    label = list(range(n))
    for _ in range(n):
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    return label


def simhash(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark):
    rows = sorted({r for r in texts() if r[0] is not None}, key=lambda r: r[0])
    prints = [simhash(t) for _, t in rows]
    near = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    label = components(len(rows), near)
    found = {r.id: r for r in group_near_duplicates(documents(spark, texts())).collect()}
    for k, (i, _) in enumerate(rows):
        assert found[i].fingerprint % (1 << 64) == prints[k]
        assert found[i].component == rows[label[k]][0]
    kept = {r.doc_id for r in keep_one_of_each_group(documents(spark, texts())).collect()}
    assert kept == {rows[x][0] for x in label} | {None}
    assert group_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_trie_finds_every_near_value():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 60, dtype=np.uint64)
    values = np.unique(np.concatenate([base, *[base ^ (np.uint64(1) << rng.integers(0, 64, 60).astype(np.uint64)) for _ in range(4)]]))
    near = [(i, j) for i in range(len(values)) for j in range(i) if int(values[i] ^ values[j]).bit_count() <= 2]
    assert linked_in_trie(values, 0, 2).tolist() == components(len(values), near)


def test_vector_links(spark):
    rng = np.random.default_rng(4)
    centre = rng.standard_normal((12, 64))
    x = np.repeat(centre, 10, axis=0) + 0.12 * rng.standard_normal((120, 64))
    rows = [(i, v.tolist(), i % 10 % 2) for i, v in enumerate(x)]
    rows += [(200 + i, rows[0][1], 0) for i in range(5)]  # copies
    bad = [None, [], [0.0] * 64, [float("nan")] * 64, [None] * 64, [float("inf")] + [0.0] * 63]
    rows += [(300 + i, v, 0) for i, v in enumerate(bad)] + [(400, rows[0][1], None)]
    found = {r.id: r for r in link_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    sound = [(i, np.array(v) / np.linalg.norm(v), c) for i, v, c in rows if i < 300]
    near = [(a, b) for a in range(len(sound)) for b in range(a) if sound[a][2] == sound[b][2] and sound[a][1] @ sound[b][1] >= 0.93]
    label, links = components(len(sound), near), np.bincount(np.array(near).ravel(), minlength=len(sound))
    assert len(found) == len(rows) and links.sum() > 300
    missed = sum(int(links[k]) - found[i].links for k, (i, _, _) in enumerate(sound))
    assert 0 <= missed <= 0.02 * links.sum()
    assert sum(found[i].component != sound[label[k]][0] for k, (i, _, _) in enumerate(sound)) <= 2
    assert all(found[i].links == 0 and found[i].component == i for i in [*range(300, 306), 400])


def test_many_equal_vectors_share_no_row(spark):
    rows = [(i, [1.0, 2.0, 3.0] if i % 3 else [float(i), 1.0, -5.0], 1) for i in range(1, 3001)] + [(4000, [1.0, 2.0, 3.0], 2)]
    found = link_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), least=0.999999)
    assert "ids#" not in found._jdf.queryExecution().toString()  # no column holds all ids of a vector
    got = {r.id: (r.links, r.component) for r in found.collect()}
    assert len(got) == 3001 and got[4000] == (0, 4000)
    assert all(got[i] == (1999, 1) for i in range(1, 3001) if i % 3)


def test_vectors_of_extreme_values(spark):
    rows = [(i, [x, 2 * x, -x], 1) for i, x in enumerate([1e200, 1e200, 1e-200, 1e-200, -1e-200, 3.0])] + [(9, [1e300, float("inf"), 1.0], 1)]
    found = {r.id: (r.links, r.component) for r in link_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert found == {0: (4, 0), 1: (4, 0), 2: (4, 0), 3: (4, 0), 5: (4, 0), 4: (0, 4), 9: (0, 9)}
