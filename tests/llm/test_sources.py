"""Differences between sources, drawing by importance and languages, against
direct computation or held-out texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from engagekit.llm import importance
from engagekit.llm.importance import checksums, resample
from engagekit.llm.language_id import UNKNOWN, Reader, language, learn_languages
from engagekit.llm.source_divergence import audit_sources
from tests.llm.corpus import SCHEMA, documents, texts

lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")


def audit_directly(rows, least, top):
    """rows: (lang, source, text)."""
    counts, docs = {}, {}
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        counts.setdefault((lang or "", source or ""), Counter()).update(terms)
        docs.setdefault(lang or "", Counter()).update(set(terms))
    kept = {lang: [t for t, n in c.items() if n >= least] for lang, c in docs.items()}

    def shares(of, lang):
        total = sum(of[t] for t in kept[lang]) + 5 * len(kept[lang])
        return {t: 1 + 10**9 * (of[t] + 5) // total for t in kept[lang]}

    out = []
    for (lang, source), own in counts.items():
        p = shares(own, lang)
        q = shares(sum((c for (x, _), c in counts.items() if x == lang), Counter()), lang)
        others = {o: shares(c, lang) for (x, o), c in counts.items() if x == lang and o != source}
        pairs = sorted((-sum(abs(p[t] - r[t]) for t in p), o.encode()) for o, r in others.items())
        terms = sorted((q[t] - p[t], t.encode()) for t in p if own[t] and p[t] > q[t])[:top]
        for part, found in (("pair", pairs), ("term", terms)):
            out += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("cells", [1 << 14, 2])
def test_source_audit(spark, monkeypatch, cells):
    monkeypatch.setattr("engagekit.llm.source_divergence.CELLS", cells)
    rng = random.Random(3)
    words = ["Ähre", "ÄHRE", "it's", "b2b", "naïve", "x", "Zeta", "zeta", "日本"]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["a", "b", "Ö", None]), " ".join(rng.choices(words, k=rng.randint(0, 30)))) for _ in range(120)]
    rows += [("en", "a", None), ("en", "only 123", "42"), ("fr", "a", "rare"), ("fr", "b", ""), ("xx", "alone", "word"), *rows[:3]]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").withColumn("term", F.lit("x")).withColumn("n", F.lit(1))
    found = audit_sources(docs, least_docs=8, top_terms=3)
    assert sorted(map(tuple, found.collect())) == audit_directly(rows, 8, 3)
    assert dict(found.dtypes) == {"lang": "string", "source": "string", "part": "string", "item": "string", "value": "bigint", "rank": "int"}
    assert audit_sources(docs.limit(0)).count() == 0


def test_checksums():
    data = np.frombuffer(bytes(range(256)) * 3, np.uint8)
    spans = [(0, 0), (3, 4), (5, 52), (5, 53), (5, 54), (0, 768), (97, 103), (97, 103)]
    starts, ends = np.array(spans).T
    assert checksums(data, starts, ends).tolist() == [zlib.crc32(data[a:b]) for a, b in spans]


@pytest.mark.parametrize("most_words", [1, 2])
def test_resample(spark, most_words):
    rows = texts() + [(60 + i, " ".join(t.split()[:25])) for i, (_, t) in enumerate(texts()[:30])] + [(7, texts()[7][1])] * 5
    target = [(1, texts()[3][1]), (2, None), (3, "Same, same!")]

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        runs = [" ".join(words[i : i + n]) for n in range(1, most_words + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % importance.BUCKETS for r in runs]

    own, wanted = (Counter(b for _, t in r for b in features(t)[1]) for r in (rows, target))
    s, t = own.total() + importance.BUCKETS, wanted.total() + importance.BUCKETS
    expected, drawable = [], []
    for i, text in rows:
        n, found = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((own[b] + 1) * t))) for b in found)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        row = (i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
        (drawable if n >= 20 else expected).append(row)
    drawable.sort(key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    drawn = 50 * len(drawable) // 100
    expected = [(*r, None) for r in expected] + [(*r, k if k <= drawn else None) for k, r in enumerate(drawable, 1)]
    found = resample(documents(spark, rows), spark.createDataFrame(target, "item_id long, text string"), percent=50, most_words=most_words)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
    assert {t for _, t in found.dtypes} == {"bigint"}
    empty = spark.createDataFrame([], SCHEMA)
    assert resample(empty, empty).count() == 0 and resample(documents(spark, rows[:3]), empty).count() == 3


def made_up(rng, letters, n):
    """An invented text in an invented language."""
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))).capitalize() for _ in range(n))


def test_languages(spark):
    rng = random.Random(11)
    alphabets = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "éèàçstuv"}
    rows = [(i, made_up(rng, alphabets[lang], rng.randint(1, 60)), lang) for i, lang in enumerate(rng.choices([*alphabets], k=900))]
    model = learn_languages(spark.createDataFrame([*rows[:600], (0, "abc", None), (0, None, "aa"), (0, "...", "aa")], "doc_id long, text string, lang string"))
    assert model.languages == ["aa", "bb", "cc"]
    odd = [(1000, None, None), (1001, "", None), (1002, "12 + 3 = 15!", None), (1003, made_up(rng, alphabets["bb"], 20_000), "bb"), (1004, "1 " * 500 + "çtuvs èsuvt", "cc"), (1004, "日本", None)]
    docs = spark.createDataFrame(rows[600:] + odd, "doc_id long, text string, lang string").withColumn("score", F.lit("x"))
    found = docs.select("doc_id", "lang", language("text", model).alias("of")).select("doc_id", "lang", "of.lang", "of.score").collect()
    assert all(0 <= r[3] <= 1 for r in found)
    assert [(r[2], r[3]) for r in found if r[0] in (1000, 1001, 1002)] == [(UNKNOWN, 0.0)] * 3
    known = [r[1] == r[2] for r in found if r[1]]
    assert np.mean(known) > 0.97 and all(r[1] == r[2] for r in found if r[0] > 1002 and r[1])
    none = learn_languages(docs.limit(0))
    assert docs.select(language("text", none).alias("of")).where(F.col("of.lang") != UNKNOWN).count() == 0


def test_gradient_of_the_network():
    """The gradient agrees with small changes of a weight."""
    rng = np.random.default_rng(1)
    reader = Reader(*(rng.normal(0, 0.4, s) for s in ((24, 256), (24, 8), (3, 8))))
    x, pull = rng.integers(0, 256, (6, 5)), rng.normal(0, 1, (3, 6, 5))

    def run():
        steps, h = [], np.zeros((8, 5))
        for row in x:
            steps.append(reader.step(row, h))
            h = steps[-1][0]
        return sum((pull[:, t] * (reader.out @ s[0])).sum() for t, s in enumerate(steps)), steps

    found = reader.gradient(x, run()[1], pull)
    for weight, slope in zip(reader.weights(), found.weights()):
        for place in [(0, int(x[0, 0]) % weight.shape[1]), (weight.shape[0] - 1, int(x[2, 1]) % weight.shape[1])]:
            at, values = weight[place], []
            for move in (1e-5, -1e-5):
                weight[place] = at + move
                values.append(run()[0])
            weight[place] = at
            assert slope[place] == pytest.approx((values[0] - values[1]) / 2e-5, rel=1e-2, abs=1e-3)
