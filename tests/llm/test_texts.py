"""Benchmark passages, the language model, quality scores, the mixture, page
texts and licences."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from engagekit.llm.decontaminate import find_benchmark_passages, without_benchmark_passages
from engagekit.llm import katz
from engagekit.llm.katz import good_turing, score_texts
from engagekit.llm.licences import NAMES, SENTENCES, apply_rules, recognise
from engagekit.llm.main_text import extract, main_text
from engagekit.llm.mixture import mix_sources, word_count
from engagekit.llm.quality import fit_quality_model, keep_good_documents, quality_score
from tests.llm.corpus import SCHEMA, documents, texts

ITEM = "item_id long, text string"
lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")


def test_benchmark_passages(spark):
    rows = texts()
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    items = [(1, " ".join(rows[2][1].split()[5:30])), (2, "One, two!"), (3, None), (4, "..."), (5, rows[33][1][40:400].upper()), (10, "same " * 12), (None, "three")]
    windows: dict[tuple, set] = {}
    for i, t in items:
        w = split(t)
        for s in range(max(0, len(w) - 10) + 1 if w else 0):
            windows.setdefault(tuple(w[s : s + 10]), set()).add(str(i) if i is not None else None)
    found = find_benchmark_passages(documents(spark, rows), spark.createDataFrame(items, ITEM)).where(F.col("doc") >= 0).collect()
    assert len(found) == len({i for i, _ in rows if i is not None})
    for r in found:
        w = split(dict(rows)[r.doc])
        hit, names = set(), set()
        for s in range(len(w)):
            for n in {len(x) for x in windows}:
                if tuple(w[s : s + n]) in windows and s + n <= len(w):
                    hit |= set(range(s, s + n))
                    names |= windows[tuple(w[s : s + n])]
        assert (r.n_words, r.n_hit, r["items"]) == (len(w), len(hit), sorted(names - {None})), r.doc
    clean = without_benchmark_passages(documents(spark, rows), spark.createDataFrame(items, ITEM))
    assert clean.count() < len(rows) and clean.schema.names == SCHEMA.replace(",", "").split()[::2]
    assert without_benchmark_passages(documents(spark, rows), spark.createDataFrame([], ITEM)).count() == len(rows)


@pytest.mark.parametrize("frequent, shard", [(1 << 17, 1 << 22), (40, 2000), (0, 5000)])
def test_language_model(spark, monkeypatch, frequent, shard):
    monkeypatch.setattr(katz, "FREQUENT", frequent)
    monkeypatch.setattr(katz, "SHARD", shard)
    rows = [r for r in texts() if r[0] is not None][:-1]
    found = {r.id: r for r in score_texts(documents(spark, rows), F.col("doc_id") % 4 != 1).collect()}
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", lower(t)), None] for i, t in rows}
    train = [t for i, t in tokens.items() if i % 4 != 1]
    words, pairs = Counter(w for t in train for w in t), Counter(p for t in train for p in zip([None, *t[:-1]], t))
    kept = lambda n, shares: n * (shares[n - 1] if n <= len(shares) else 1)
    shares, total = good_turing(Counter(words.values())), sum(words.values())
    mass = sum(kept(n, shares) for n in words.values())
    unknown = max(1 - mass / total, 1 / (total + 1))
    one = {w: kept(n, shares) * (1 - unknown) / mass for w, n in words.items()}
    shares = good_turing(Counter(pairs.values()))
    seen, followers = Counter(), Counter()
    for (h, w), n in pairs.items():
        seen[h] += kept(n, shares)
        followers[h] += one[w]

    def chance(h, w):
        if h not in words:
            return one.get(w, unknown)
        rest = max(1 - seen[h] / words[h], 1 / (words[h] + 1))
        if (h, w) in pairs:
            return kept(pairs[h, w], shares) * (1 - rest) / seen[h]
        return rest / (1 - followers[h]) * one.get(w, unknown)

    base = lambda w: math.log10((words[w] + 1) / (total + len(words) + 1))
    assert sum(chance("same", w) for w in [*words, "never seen"]) == pytest.approx(1)
    for i, t in tokens.items():
        assert found[i].score == pytest.approx(sum(math.log10(chance(h, w)) for h, w in zip([None, *t[:-1]], t)), abs=1e-6)
        assert found[i].base_score == pytest.approx(sum(map(base, t)), abs=1e-6)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(t), sum(w in words for w in t), total)
    assert score_texts(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_quality(spark):
    rows = texts()[:30] + [(100 + i, t.upper().replace(" ", "!! ")) for i, t in texts()[:30]]
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in rows if i % 3] + [(0, None)], "doc_id long, quality int")
    docs = documents(spark, rows + [(200, None), (201, "")])
    assert {r.doc_id for r in keep_good_documents(docs, labels).collect()} >= set(range(30))
    model = fit_quality_model(docs, labels)
    score = {r.doc_id: r.s for r in docs.select("doc_id", quality_score(F.col("text"), model).alias("s")).collect()}
    assert all(0 <= s <= 1 for s in score.values()) and all(score[100 + i] < 0.3 for i in range(0, 30, 3))
    assert keep_good_documents(docs, labels.limit(0)).count() == docs.count()


def test_mixture(spark):
    docs = documents(spark, [(i, "word " * (1 + i % 7)) for i in range(3000)] + [(None, None)])
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    once, again = (sorted(map(str, mix_sources(rows).select("row.*", "target", "copies").collect())) for _ in range(2))
    assert once == again
    sums = mix_sources(rows).groupBy("row.source").agg(F.first("target").alias("t"), F.first("source_size").alias("s"), F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("m"))
    for r in sums.collect():
        assert abs(r.taken - r.t) <= 7 and r.m <= 3 and r.t <= 3 * r.s
    total = rows.agg(F.sum("size")).first()[0]
    assert sum(r.t for r in sums.collect()) == pytest.approx(total)
    assert mix_sources(rows.limit(0)).count() == 0


def test_page_text():
    # An invented page.
    page = """<html><head><title>No</title></head><body><nav><a href=1>Home</a> <a href=2>News</a></nav><div class="cookie-notice">We use cookies on this site.</div>
      <article><header><h1>A &amp; B</h1></header><p>First  part<br>of the text, with <a href=3>a link</a> in it.<p>Second.<script>var x = "<p>no</p>";</script></p>
      <form><label>Mail</label></form></article><section id="comments"><article><p>I liked this very much, thank you for writing it.</p></article></section><footer>&copy; us"""
    assert extract(page) == "A & B\nFirst part of the text, with a link in it.\nSecond."
    assert extract(None) == extract("") == extract("<") == extract("<!-- open <p>text") == ""


@pytest.mark.parametrize("wrapper", [
    '<div class="overflow-hidden">', '<div style="overflow:hidden">', '<div class="content has-sidebar">', '<div class="comments-open">', '<div class="sidebar"><article>',
    '<article class="post category-social">', '<article class="social">', '<div class="comments"><article>', '<div data-state="hidden">', '<div class="widget"><main>',
])
def test_page_text_in_wrappers(wrapper):
    # Invented pages.
    text = "The river rose by two metres during the night and flooded the lower streets of the town.\nBy noon most of the water had gone, and people began to clean their houses."
    inner = "".join(f"<p>{line}</p>" for line in text.split("\n"))
    assert extract(f"<body>{wrapper}{inner}</body>") == text


@pytest.mark.parametrize("part", ['class="sidebar"', 'class="x site-footer"', "hidden", 'style="color:red; display: none"', 'id="comments"', 'class="post-comments"', 'class="ad-2"'])
def test_page_text_without_named_parts(part):
    # An invented page.
    assert extract(f"<article><p>The river rose by two metres during the night.</p></article><div {part}><p>Read what others said about the river today.</p></div>") == "The river rose by two metres during the night."


@pytest.mark.parametrize("page", [
    "<body><svg class='icon' viewBox='0 0 1 1' />{}</body>", "<svg/>{}<svg><path d='M0'/></svg>", "<div><button>Go</div>{}<p><button><b>Send</b></button></p>",
    "<div><select><option>One<option>Two</div>{}", "<div><form action=/find><input name=q></div>{}", "<html><head><meta charset=utf-8><title>River</title><link href=a>{}",
    "<body><form id=page><input type=hidden><div><label>Find</label><select><option>All</select></div><div>{}</div></form></body>",
    "<form><nav><a href=1>Home</a></nav><article>{}</article><button>Send</button></form>", "<iframe src=a>{}", "<!-- <svg> --><script>a = '<svg>'</script>{}<svg></svg>",
])
def test_page_text_behind_open_elements(page):
    # Invented pages.
    text = ["The river rose by two metres during the night and flooded the lower streets of the town.", "By noon most of the water had gone, and people began to clean their houses."]
    assert extract(page.format("".join(f"<p>{line}</p>" for line in text))) == "\n".join(text)


LONG = "The river rose by two metres during the night and flooded the lower streets of the town, where people had gone to bed."


@pytest.mark.parametrize("page, text", [
    (f"<article><h2><a href=1>Rivers</a></h2><p>{LONG}</p><ul><li><a href=2>Maps</a><li><a href=3>Water levels</a></ul><p>It was cold.</article>", f"Rivers\n{LONG}\nMaps\nWater levels\nIt was cold."),
    (f"<article><p>{LONG}</p><blockquote><a href=1>{LONG}</a></blockquote></article>", f"{LONG}\n{LONG}"),
    ("<body><p>Hello there.</p></body>", "Hello there."), ("<body><nav><a href=1>Home</a></nav><h1>Hello</h1><p>Be well.</p><footer>Us</footer></body>", "Hello\nBe well."),
    (f"<div><a href=1>Home</a></div><div><a href=2>News</a></div><h1>Rivers</h1><p>{LONG}</p><p>It was cold.</p><ul><li>Mud<li>Ice</ul><p>{LONG}</p><h2><a href=3>More</a></h2><p>{LONG}</p>",
     f"Rivers\n{LONG}\nIt was cold.\nMud\nIce\n{LONG}\nMore\n{LONG}"),
    (f"<article><p>{LONG}</p><div class=share><a href=1>Send</a></div><aside>Buy boats.</aside></article>", LONG),
])
def test_page_text_keeps_short_and_linked_blocks(page, text):
    # Invented pages.
    assert extract(page) == text


def test_pages_on_spark(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<p>Hello there.</p>"), (3, "<p>Hello there.</p>")], "page_id long, text string")
    found = pages.select("page_id", main_text(F.col("text")).alias("t"))
    assert sorted(map(tuple, found.collect())) == [(1, ""), (2, ""), (3, "Hello there."), (3, "Hello there.")]
    assert found.limit(0).count() == 0


def test_licences():
    bsd = " ".join(SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary"))
    wrapped = SENTENCES["mit-grant"].replace(" software ", "\n * software ") + "\n *\n * " + SENTENCES["mit-condition"]
    assert apply_rules(recognise(f"Some words. {SENTENCES['gpl3-notice']}\n{wrapped}\n{bsd}")) == ["GPL-3.0-only", "MIT", "BSD-2-Clause"]
    assert apply_rules(recognise(SENTENCES["bsd-source"])) == [] and recognise("") == []


@pytest.mark.parametrize("text, found", [
    ("This project is licensed under the MIT License.", ["MIT"]), ("## Licence\n\nMIT License - see LICENSE\n\nReleased under the MIT licence, see there.", ["MIT"]),
    ("This project is not licensed under the MIT License.", []), ("He left MIT\nMIT\nfor good.", []), ("  \"license\": \"ISC\",\n", ["ISC"]),
    ("This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy", ["MPL-2.0"]),
    ("you can redistribute it and/or modify it under the terms of the GNU Lesser General Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.", ["LGPL-2.1-or-later"]),
    ("It is distributed under the GNU Affero General Public License v3.0.", ["AGPL-3.0-only"]), ("The code is available under the GPL, version 2 or later.", ["GPL-2.0-or-later"]),
    (SENTENCES["isc-grant"], ["ISC"]), (SENTENCES["unlicense-release"], ["Unlicense"]), (SENTENCES["0bsd-grant"], ["0BSD"]), (SENTENCES["zlib-grant"], ["Zlib"]),
    ("To the extent possible under law, Ann Lee has waived all copyright and related or neighboring rights to this work.", ["CC0-1.0"]), ("CC0 1.0 Universal\n\nStatement", ["CC0-1.0"]),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]), ("Text is available under CC BY-SA 3.0.", ["CC-BY-SA-3.0"]),
    ("# SPDX-License-Identifier: GPL-2.0+\n", ["GPL-2.0-or-later"]), ("// SPDX-License-Identifier: MIT OR Apache-2.0\nint x;", ["MIT", "Apache-2.0"]),
    ("Licensed under either of\n\n * Apache License, Version 2.0, (LICENSE-APACHE or there)\n * MIT license (LICENSE-MIT or there)\n\nat your option.", ["Apache-2.0", "MIT"]),
    ("   Apache License\n   Version 2.0, January 2004\n   http://www.apache.org/licenses/\n" + " ".join(SENTENCES[k] for k in ("apache-apply", "apache-header", "apache-copy")), ["Apache-2.0"]),
    ("GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n\n Copyright\n GNU GENERAL PUBLIC LICENSE\n" + SENTENCES["gnu-apply"] + " Programs\n" + SENTENCES["gpl-free"], ["GPL-3.0-only"]),
    ("MIT License\n\nCopyright (c) 2020 Ann Lee\n\n" + SENTENCES["mit-grant"] + "\n\n" + SENTENCES["mit-condition"], ["MIT"]),
    *[("\n".join(SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary")) + f"\n3. Neither the name of {owner} nor the names of its\ncontributors may be used to endorse or promote products derived from\nthis software without specific prior written permission.", ["BSD-3-Clause"])
      for owner in ("Google Inc.", "the University of California, Berkeley,")],
])
def test_licence_texts_and_notices(text, found):
    # Public texts and invented notices.
    assert apply_rules(recognise(text)) == found


def test_every_licence_by_identifier():
    for name in NAMES:
        assert apply_rules(recognise(f"x\n# SPDX-License-Identifier: {name}\n")) == [name]
