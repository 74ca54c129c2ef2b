"""What the reports on documents return, down to digests and types, against direct computation."""

from __future__ import annotations

import hashlib
import re

import pytest

from engagekit.llm.decontaminate import benchmark_contamination
from engagekit.llm.simhash_dedup import near_duplicate_groups
from engagekit.llm.substring_dedup import repeated_passage_report
from engagekit.llm.suffix_dedup import repeated_string_report
from tests.llm.corpus import documents, texts
from tests.llm.test_groups import components, simhash

ROWS = sorted({r for r in texts() if r[0] is not None}, key=lambda r: r[0])
TEXTS = {i: t or "" for i, t in ROWS}
# Invented benchmark items: passages of the texts, one of them twice, a short item, and empty ones.
ITEMS = [
    ("b", " ".join(TEXTS[3].split()[5:25]).upper()), ("a10", "Q: " + " ".join(TEXTS[30].split()[25:40])), ("a9", "Q: " + " ".join(TEXTS[30].split()[25:40])),
    ("short", "one, two"), ("none", None), ("blank", " ?! "), ("clean", "these words stand in no text " * 3),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("reports"))
    documents(spark, ROWS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def covered(units, size: int, is_gone) -> list[bool]:
    gone = [False] * len(units)
    for i in range(len(units) - size + 1):
        if is_gone(units[i : i + size]):
            gone[i : i + size] = [True] * size
    return gone


def check(found, types: str, expected: list[tuple]) -> None:
    assert ", ".join(f"{n} {t}" for n, t in found.dtypes) == types
    assert sorted(map(tuple, found.collect())) == expected


def test_near_duplicate_groups(spark, folder):
    prints = [simhash(t) for t in TEXTS.values()]
    label = components(len(prints), [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4])
    ids = list(TEXTS)
    check(near_duplicate_groups(spark, folder), "doc_id bigint, fingerprint string, component_id bigint",
          [(i, f"{p:016x}", ids[c]) for i, p, c in zip(ids, prints, label)])


def test_benchmark_contamination(spark, folder):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, text in ITEMS:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(item)
    expected = []
    for i, t in TEXTS.items():
        w, hit, items = words(t), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if named := windows.get(tuple(w[k : k + size])):
                    hit.update(range(k, k + size))
                    items |= named
        expected.append((i, len(w), len(hit), len(items), digest(",".join(sorted(items)).encode()), bool(hit)))
    assert sum(e[5] for e in expected) > 8
    check(benchmark_contamination(spark, folder), "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean", expected)


def test_repeated_passages(spark, folder):
    seen, expected = set(), []

    def earlier(window):
        known = tuple(window) in seen
        seen.add(tuple(window))
        return known

    for i, t in TEXTS.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        gone = covered(w, 20, earlier)
        expected.append((i, len(w), sum(gone), digest(" ".join(x for x, g in zip(w, gone) if not g).encode())))
    check(repeated_passage_report(spark, folder), "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string", expected)


def test_repeated_strings(spark, folder):
    data = {i: t.encode() for i, t in TEXTS.items()}
    once, more = set(), set()
    for d in data.values():
        for k in range(len(d) - 199):
            (more if d[k : k + 200] in once else once).add(d[k : k + 200])
    expected = []
    for i, d in data.items():
        gone = covered(d, 200, more.__contains__)
        runs = sum(g and not before for before, g in zip([False, *gone], gone))
        expected.append((i, len(d), sum(gone), runs, digest(bytes(b for b, g in zip(d, gone) if not g))))
    assert max(e[3] for e in expected) >= 1
    check(repeated_string_report(spark, folder), "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string", expected)
