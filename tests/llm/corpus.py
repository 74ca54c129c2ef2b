"""Small corpora of invented words for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, start long, row string, anchor int"


def texts() -> list[tuple[int | None, str | None]]:
    """Plain texts with copies, near copies and shared passages, and odd rows:
    null, empty and blank texts, one very long text, one of a single repeated
    word, texts of a few words, a row without an id, and a repeated row."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéñ", k=rng.randint(2, 7))) for _ in range(3000)]
    prose = lambda n: " ".join(w.capitalize() if rng.random() < 0.1 else w for w in rng.choices(vocabulary, k=n))
    shared = prose(60)
    rows: list[tuple[int | None, str | None]] = [(i, prose(rng.randint(30, 200))) for i in range(30)]
    rows += [(30 + i, f"{prose(20)}\n{shared} {prose(20)}") for i in range(8)]
    near = prose(300)
    rows += [(40, near), (41, near + " end"), (42, near), (43, near.replace(near.split()[150], "other", 1))]
    rows += [(50, None), (51, ""), (52, " \t\n"), (53, "one"), (54, "one two three"), (55, "same " * 400), (56, prose(20_000) + shared)]
    return [*rows, (None, shared), (7, rows[7][1])]


def documents(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    """A documents table whose extra columns have the names of inner ones."""
    return spark.createDataFrame([(i, t, None, f"s{(i or 0) % 3}" if i != 3 else None, None, 1, "x", 2) for i, t in rows], SCHEMA).repartition(3)
