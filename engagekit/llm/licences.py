"""Recognising licences by their sentences.

Texts are normalised to lower-case words and compared with the known sentences
of licence texts, in which * stands for a name.  Titles, notices such as
"licensed under ..." and SPDX lines are read with a table of licence names.  A
rule names a licence by the order in which its sentences follow each other."""

from __future__ import annotations

import re
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm import packed

#: Known sentences, as they stand in the public texts of the licences.
SENTENCES = {
    "mit-notice": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl2-free": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "cc-by-notice": "Licensed under CC BY 4.0.",
    "cc-by-work": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-name": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-advert": "All advertising materials mentioning features or use of this software must display the following acknowledgement:",
    "mit0-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so.",
    "x11-name": "Except as contained in this notice, the name of * shall not be used in advertising or otherwise to promote the sale, use or other dealings in this Software without prior written authorization from",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    "unlicense-release": "This is free and unencumbered software released into the public domain.",
    "cc0-waiver": "To the extent possible under law, * waived all copyright and related or neighboring rights to",
    "gnu-apply": "How to Apply These Terms to Your New",
    "apache-apply": "APPENDIX: How to apply the Apache License to your work.",
    "mpl-exhibit": "Exhibit A - Source Code Form License Notice",
}
#: Other wordings of the same sentences.
WORDINGS = [
    ("mit-condition", "The above copyright notice and this permission notice (including the next paragraph) shall be included in all copies or substantial portions of the Software."),
    ("isc-grant", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("bsd-source", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"),
    ("bsd-binary", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation"),
    ("bsd-name", "Neither the name of * may be used to endorse or promote products derived from this software without"),
    ("bsd-name", "Neither the names of * may be used to endorse or promote products derived from this software without"),
    ("bsd-name", "Neither the name * nor the names of * may be used to endorse or promote products derived from this software without"),
    ("bsd-name", "The name of * may not be used to endorse or promote products derived from this software without"),
    ("bsd-name", "The names of * may not be used to endorse or promote products derived from this software without"),
]
#: Licences by the sentences that name them, in this order.
RULES = {
    ("mit-notice",): "MIT",
    ("mit-licensed",): "MIT",
    ("mit-grant", "mit-condition"): "MIT",
    ("apache-notice",): "Apache-2.0",
    ("apache-header",): "Apache-2.0",
    ("apache-header", "apache-copy"): "Apache-2.0",
    ("gpl3-notice",): "GPL-3.0-only",
    ("gpl-free",): "GPL-3.0-or-later",
    ("gpl2-free",): "GPL-2.0-or-later",
    ("cc-by-nc-notice",): "CC-BY-NC-4.0",
    ("cc-by-notice",): "CC-BY-4.0",
    ("cc-by-work",): "CC-BY-4.0",
    ("bsd-grant", "bsd-source", "bsd-binary"): "BSD-2-Clause",
    ("bsd-grant", "bsd-source", "bsd-binary", "bsd-name"): "BSD-3-Clause",
    ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advert"): "BSD-4-Clause",
    ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advert", "bsd-name"): "BSD-4-Clause",
    ("mit-grant", "mit-condition", "x11-name"): "X11",
    ("mit0-grant",): "MIT-0",
    ("isc-grant",): "ISC",
    ("0bsd-grant",): "0BSD",
    ("zlib-grant",): "Zlib",
    ("boost-grant",): "BSL-1.0",
    ("unlicense-release",): "Unlicense",
    ("cc0-waiver",): "CC0-1.0",
    ("apache-apply", "apache-header"): None,  # an example in the licence's own text
    ("apache-apply", "apache-header", "apache-copy"): None,
}
#: Licences known by identifier, with other names.  Words of a name are parted by spaces, | parts
#: choices and _ the words of a choice.  A name without a version gives the family, such as GPL.
NAMES = {
    "MIT": ["mit|expat|mit_expat license|"], "MIT-0": ["mit_no_attribution license|"], "X11": ["x11 license|"], "ISC": ["isc license|"], "Zlib": ["zlib license|"],
    "Apache-2.0": ["apache|asl|apache_software license| version_2|v2|v_2|2 0|"], "Apache-1.1": ["apache|apache_software license| version_1_1|v1_1|1_1"], "Apache": ["apache license|software_license|"],
    "BSD-2-Clause": ["bsd 2_clause license|", "2_clause|two_clause|simplified|freebsd bsd license|"], "BSD-3-Clause": ["bsd 3_clause license|", "3_clause|three_clause|new|modified|revised bsd license|"],
    "BSD-4-Clause": ["4_clause|original bsd license|"], "0BSD": ["zero_clause_bsd license|", "bsd_zero_clause license|"], "BSD": ["bsd license|style_license|"],
    "MPL-2.0": ["mozilla_public_license|mpl mpl| version_2|v2|v_2|2 0|", "mpl2|mplv2 0|"], "MPL-1.1": ["mozilla_public_license|mpl version_1_1|v1_1|v_1_1|1_1"], "MPL": ["mozilla_public_license|mpl"],
    "EPL-2.0": ["eclipse_public_license|epl version_2|v2|v_2|2 0|"], "EPL-1.0": ["eclipse_public_license|epl version_1|v1|v_1|1 0|"], "EPL": ["eclipse_public_license|epl"],
    "BSL-1.0": ["boost_software_license|boost_license version_1_0|v1_0|1_0|"], "Unlicense": ["unlicense license|", "unlicense"], "WTFPL": ["wtfpl", "do_what_the_fuck_you_want_to_public_license"],
    "CC0-1.0": ["cc0|creative_commons_zero|creative_commons_cc0 license| version_1_0|v1_0|1_0| universal| license|public_domain_dedication|"], "Artistic-2.0": ["artistic_license version|v| 2 0|"], "Artistic": ["artistic_license"],
    **{f"GFDL-1.{v}": [f"gnu| free_documentation_license|gfdl version|v| 1_{v}"] for v in (1, 2, 3)}, "GFDL": ["gnu| free_documentation_license|gfdl"],
    "CDDL-1.0": ["common_development_and_distribution_license|cddl version|v| 1 0|"], "EUPL-1.2": ["european_union_public_license|eupl version|v| 1_2", "eupl v1_2"], "OFL-1.1": ["sil_open_font_license|sil_ofl|open_font_license version|v| 1_1|", "sil_open_font_license|ofl v1_1"],
    "PSF-2.0": ["python_software_foundation_license|psf_license version|v| 2|"], "Python-2.0": [], "PostgreSQL": ["postgresql_license"], "NCSA": ["university_of_illinois_ncsa_open_source_license"], "MS-PL": ["microsoft_public_license"],
    "OpenSSL": ["openssl_license"], "Ruby": ["ruby_license"], "PHP-3.01": ["php_license version|v| 3_01"], "BUSL-1.1": ["business_source_license version|v| 1_1|"], "ODbL-1.0": ["open_database_license|odbl version|v| 1_0|", "open_database_license v1_0"],
}
for _short, _long, _versions in (
    ("gpl", "general_public_license", ("1.0", "2.0", "3.0")),
    ("lgpl", "lesser_general_public_license|library_general_public_license|lesser_gpl", ("2.0", "2.1", "3.0")),
    ("agpl", "affero_general_public_license|affero_gpl", ("3.0",)),
):
    NAMES[_short.upper()] = [f"gnu| {_long}|{_short} license|{_short}|"]
    for _v in _versions:
        _n = _v.removesuffix(".0").replace(".", "_")
        _zero = "0|" if _v.endswith(".0") else "|"
        _name = [
            f"gnu| {_long}|{_short} license|{_short}| version_{_n}|v{_n}|v_{_n}|{_n} {_zero}", f"gnu| {_short}v{_n}|{_short}{_n} {_zero}", f"version_{_n} {_zero} of_the gnu| {_long}|{_short}",
            f"gnu| {_long} {_short}| as_published_by_the_free_software_foundation either| version_{_n} {_zero} of_the_license|",
        ]
        NAMES[f"{_short.upper()}-{_v}-only"] = [f"{n} only|" for n in _name]
        NAMES[f"{_short.upper()}-{_v}-or-later"] = [f"{n} or_later|or_any_later|or_at_your_option_any_later|or_newer|or_higher|or_greater version|" for n in _name]
for _kind in ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd"):
    _words = {"by": "attribution", "sa": "sharealike|share_alike", "nc": "noncommercial|non_commercial", "nd": "noderivatives|noderivs|no_derivatives|no_derivs"}
    _name = [f"cc|creative_commons {_kind.replace('-', '_')}", "cc|creative_commons " + " ".join(_words[w] for w in _kind.split("-"))]
    NAMES[f"CC-{_kind.upper()}"] = _name
    for _v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        _n = _v.replace(".", "_")
        NAMES[f"CC-{_kind.upper()}-{_v}"] = [f"{n} license| version_{_n}|v{_n}|{_n} international|unported|generic| public_license|license|" for n in _name]
#: Families: their names alone are no title, as licence texts repeat them.
FAMILIES = {n for n in NAMES if any(o.startswith(f"{n}-") and o[len(n) + 1].isdigit() for o in NAMES)} - {"MIT", "BSD"} | {"BSD"}
#: What a notice of a licence is called, where it is not the identifier.
NOTICES = {"MIT": "mit-notice", "Apache-2.0": "apache-notice", "GPL-3.0-only": "gpl3-notice", "CC-BY-NC-4.0": "cc-by-nc-notice", "CC-BY-4.0": "cc-by-notice"}
NOTICES = {n: f"{n.lower()}-{'family' if n in FAMILIES else 'notice'}" for n in NAMES} | NOTICES
RULES |= {(notice,): licence for licence, notice in NOTICES.items()}
RULES |= {("gnu-apply", s): None for s in ("gpl-free", "gpl2-free", *(NOTICES[n] for n in NAMES if "GPL" in n))} | {("mpl-exhibit", NOTICES["MPL-2.0"]): None}
#: A title and the text below it are one licence.
RULES |= {(NOTICES[licence], *rule): licence for rule, licence in list(RULES.items()) if licence in NOTICES and not rule[0].endswith(("notice", "licensed", "work", "header", "free"))}
RULES |= {(NOTICES["BSD"], *rule): licence for rule, licence in list(RULES.items()) if rule[0] == "bsd-grant"}
LONGEST_RULE = max(map(len, RULES))

#: Words that say what a text is under, and those that turn this round or speak of other works.
SAID = {(a, "under") for a in ("licensed", "relicensed", "released", "distributed", "redistributed", "available", "published", "provided", "shared", "offered", "covered", "it", "them")} | {("subject", "to"), ("governed", "by"), ("license", "identifier")}
CLEAR = {"licensed", "relicensed", "released", "distributed", "license"}
DENIED = {"not", "never", "longer", "previously", "formerly", "work", "works", "isn", "aren", "t"}
FILLING = {"the", "a", "an", "terms", "and", "conditions", "of", "either", "both", "or", "following", "license", "licenses", "your", "choice", "dual"}
MONTHS = {"january", "february", "march", "april", "may", "june", "july", "august", "september", "october", "november", "december"}
#: A name in a sentence has at most so many words.
NAME_WORDS = 40
WORD = re.compile(r"[^\W_]+")
#: Where a sentence may begin: behind the end of another, or on a new line.
BREAK = re.compile(r"(?<=[.!?:;])\s+|\n")


def normalise(sentence: str) -> list[str]:
    """Lower-case words without punctuation, comment marks or list numbers' dots."""
    return WORD.findall(sentence.lower().replace("licenc", "licens"))


def _tree(sentences: list[tuple[str, list[str]]]) -> dict:
    """Sentences by their words; "" holds what a sentence is called."""
    root: dict = {}
    for name, words in sentences:
        node = root
        for word in words:
            node = node.setdefault(word, {})
        node.setdefault("", name)
    return root


def _spelled(pattern: str) -> list[list[str]]:
    return [" ".join(p).replace("_", " ").split() for p in product(*(slot.split("|") for slot in pattern.split()))]


KNOWN = _tree([(name, [w for part in re.split(r"(\*)", text) for w in ([part] if part == "*" else normalise(part))]) for name, text in [*SENTENCES.items(), *WORDINGS]])
NAMED = _tree([(n, normalise(n)) for n in NAMES] + [(n, words) for n, patterns in NAMES.items() for p in patterns for words in _spelled(p)])
FIRST_WORDS = set(KNOWN) | set(NAMED) | {a for a, _ in SAID} | {"license"}


def longest(node: dict, words: list[str], i: int) -> tuple[str, int] | None:
    """The longest sentence of a tree that begins at word i, and where it ends."""
    found = None
    if i < len(words) and words[i] in node:
        found = longest(node[words[i]], words, i + 1)
    if not found and "*" in node:
        rest = node["*"]
        for j in range(i + 1, min(i + 1 + NAME_WORDS, len(words))):
            if words[j] in rest and (found := longest(rest[words[j]], words, j + 1)):
                break
    return found or ((node[""], i) if "" in node else None)


def _names(words: list[str], starts: set[int], i: int) -> tuple[list[str], int]:
    """The licences named from word i on, joined by and, or or a slash."""
    found, end, choice = [], i, False
    while True:
        while i < len(words) and words[i] in FILLING and not longest(NAMED, words, i):
            choice |= words[i] == "either"
            i += 1
        match = longest(NAMED, words, i)
        if not match and choice:  # a list, with remarks behind its items
            later = (longest(NAMED, words, j) for j in range(end, min(end + NAME_WORDS, len(words))) if j in starts)
            match = next(filter(None, later), None)
        if not match:
            return found, end
        if NOTICES[match[0]] not in found:
            found.append(NOTICES[match[0]])
        i = end = match[1]
        if words[i : i + 1] not in (["or"], ["and"]) and (i in starts or not longest(NAMED, words, i)):
            if not choice:
                return found, end
            i = len(words)


def recognise(text: str) -> list[str]:
    """The identifiers of known sentences, in order."""
    words: list[str] = []
    starts = set()
    for piece in BREAK.split(re.sub(r"(?<=\d)\+", " or later", text)):
        first = len(words)
        starts.add(first)
        words += normalise(piece)
        if first < len(words) and (words[first].isdigit() or len(words[first]) == 1):  # a numbered clause
            starts.add(first + 1)
    starts.add(len(words))
    found, at = [], 0
    for i in [i for i, word in enumerate(words) if word in FIRST_WORDS]:
        if i < at:
            continue
        if i in starts:
            match = longest(KNOWN, words, i)
            if match and words[match[1] : match[1] + 1] != ["or"]:
                found.append(match[0])
                at = match[1]
                continue
            labelled = words[i] == "license"
            match = longest(NAMED, words, i + labelled)
            if match and match[0] not in FAMILIES and (labelled or match[1] > i + 1):
                end = match[1]
                while end < len(words) and end not in starts and (words[end] in MONTHS or words[end][0].isdigit()):
                    end += 1
                if end in starts:
                    found.append(NOTICES[match[0]])
                    at = end
                    continue
        if tuple(words[i : i + 2]) in SAID and not (i and i not in starts and words[i - 1] in DENIED):
            names, end = _names(words, starts, i + 2)
            if names == [NOTICES["MIT"]] and words[i] not in CLEAR and {"license", "terms"}.isdisjoint(words[i:end]):
                continue  # the institute
            found += names
            at = end if names else at
    return found


def apply_rules(sentences: list[str]) -> list[str]:
    """The licences whose rules match, longest rule first, in order of place."""
    found, i = [], 0
    while i < len(sentences):
        rule = next((r for n in range(LONGEST_RULE, 0, -1) if (r := tuple(sentences[i : i + n])) in RULES and len(r) == n), None)
        if rule and RULES[rule]:
            found.append(RULES[rule])
        i += len(rule) if rule else 1
    return found


def licences(text: Column) -> Column:
    """What a text says about its licence: ``sentences``, the known sentences it
    has, and ``licences``, those that the rules find in them, both in order and
    repeats included.  Both are empty for null and empty texts."""

    @F.arrow_udf("sentences array<string>, licences array<string>")
    def of(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            sentences = recognise(text or "")
            rows.append({"sentences": sentences, "licences": apply_rules(sentences)})
        return pa.array(rows, pa.struct([("sentences", pa.list_(pa.string())), ("licences", pa.list_(pa.string()))]))

    return of(text)


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names."""
    packed.short_batches(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs.select("doc_id", licences(F.col("text")).alias("found")).select("doc_id", "found.*")
