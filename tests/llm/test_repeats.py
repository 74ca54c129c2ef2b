"""Repeated passages and strings against a direct search."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from engagekit.llm.substring_dedup import remove_repeated_passages
from engagekit.llm.suffix_dedup import remove_repeated_strings, with_repeated_strings_removed
from engagekit.llm.suffixes import Suffixes, longest_previous_factors
from tests.llm.corpus import SCHEMA, documents, texts


def cut_windows(units: dict, size: int, keep_first: bool, repeats: Counter) -> dict:
    """Which units of each text go, by comparing every window."""
    windows = Counter(tuple(u[i : i + size]) for d, u in units.items() for i in range(len(u) - size + 1) for _ in range(repeats[d]))
    seen, out = set(), {}
    for d in sorted(units):
        u, gone = units[d], np.zeros(len(units[d]), bool)
        for i in range(len(u) - size + 1):
            w = tuple(u[i : i + size])
            if w in seen if keep_first else windows[w] > 1:
                gone[i : i + size] = True
            seen.add(w)
        out[d] = gone
    return out


def test_repeated_passages(spark):
    rows = texts()
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows if i is not None}
    gone = cut_windows(words, 20, True, Counter(i for i, _ in rows))
    found = remove_repeated_passages(documents(spark, rows)).select("row.doc_id", "row.text", "kept", "n_words", "n_removed").collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is None:
            assert r.n_removed == 0
        else:
            assert r.kept.split(" ") == [w for w, g in zip(words[r.doc_id], gone[r.doc_id]) if not g] or not r.kept
            assert (r.n_words, r.n_removed) == (len(words[r.doc_id]), gone[r.doc_id].sum())
    assert sum(g.sum() for g in gone.values()) > 1000


@pytest.mark.parametrize("keep_first, largest_group", [(True, 4096), (False, 4096), (False, 1)])
def test_repeated_strings(spark, keep_first, largest_group):
    rows = texts()
    data = {i: (t or "").encode() for i, t in rows if i is not None}
    gone = cut_windows(data, 50, keep_first, Counter(i for i, _ in rows))
    found = remove_repeated_strings(documents(spark, rows), size=50, keep_first=keep_first, largest_group=largest_group)
    found = found.select("row.doc_id", "kept", "n_removed").where("doc_id is not null").collect()
    assert len(found) == len(rows) - 1
    for r in found:
        assert bytes(r.kept) == bytes(b for b, g in zip(data[r.doc_id], gone[r.doc_id]) if not g), r.doc_id
        assert r.n_removed == gone[r.doc_id].sum()


def test_cut_documents_keep_their_columns(spark):
    docs = documents(spark, texts())
    cut = with_repeated_strings_removed(docs)
    assert cut.schema.names == docs.schema.names
    assert {r.doc_id for r in cut.collect()} >= set(range(30))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_passages(none).count() == 0
    assert remove_repeated_strings(none).count() == 0


def test_longest_previous_factors():
    data = np.frombuffer(b"abracadabra-abracadabra-cad", np.uint8)
    starts = np.arange(len(data))
    lengths = longest_previous_factors(Suffixes(data, 16), starts)
    raw = data.tobytes()
    for i in starts:
        best = max((n for n in range(len(raw) - i + 1) if n == 0 or any(raw[j : j + n] == raw[i : i + n] for j in range(i))), default=0)
        assert lengths[i] == best
