"""Finding benchmark passages in a corpus with a prefix-filtered set join.

A window of a benchmark item is a set of three-word shingles.  A text can only
hold the window if it holds the window's rarest shingle, so only that one, the
necessary prefix under an order by rarity, looks for candidates.  Its place
says where the window would begin, which must lie within the text.  What
passes these bounds is then checked shingle by shingle.

Everything is Spark SQL; no Python runs on the executors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagekit.session import Scratch

SHINGLE = 3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What stands between words: every ASCII character but letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
KEY = ["doc", "version"]


def _words(text: Column) -> Column:
    """The words of a text, A-Z lower-cased; none for a null text."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN), "")


def _key(docs: DataFrame, id_col: str, text_col: str) -> list[Column]:
    """Names a document by its id and a hash of its text; rows without an id
    share the least one."""
    return [F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("doc"), F.hash(F.coalesce(F.col(text_col), F.lit(""))).alias("version")]


def _shingles(rows: DataFrame, length: int, *keep: str) -> DataFrame:
    """A row for each run of ``length`` of the array ``words``: its position,
    its words w1 to w3 (empty beyond ``length``) and their hash.  A row with
    fewer words gives one row with a null position."""
    n = F.greatest(F.size("words") - F.lit(length - 1), F.lit(0))
    runs = F.arrays_zip(*[F.slice("words", i + 1, n) for i in range(length)])
    fields = ", ".join(f"w{i + 1}: string" for i in range(length))
    each = rows.select(*keep, F.posexplode_outer(runs).alias("pos", "w")).withColumn("w", F.col("w").cast(f"struct<{fields}>"))
    ws = [(F.col(f"w.w{i + 1}") if i < length else F.lit("")).alias(f"w{i + 1}") for i in range(SHINGLE)]
    return each.select(*keep, "pos", *ws).withColumn("shingle", F.xxhash64("w1", "w2", "w3"))


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", size: int = 10,
) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words that lie in a benchmark
    window) and ``items``, the benchmark items with a window in the text,
    sorted as strings.

    A window is ``size`` consecutive words of an item; an item with fewer words
    is one window, an item without words none.  Words are runs of letters,
    digits and non-ASCII characters, with A-Z lower-cased.

    A null or empty text has no words and no hits.  Rows that repeat an id and
    its text are reported once; the same id with another text is reported on
    its own.  A document without an id has the least long as ``doc``.  An item
    without an id hits words but isn't listed."""
    scratch = Scratch(docs.sparkSession, "decontaminate")
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), _words(F.col(item_text_col)).alias("all")).where(F.size("all") > 0)
    length = F.least(F.size("all"), F.lit(size))
    starts = items.select("item", "all", length.alias("length"), F.explode(F.sequence(F.lit(1), F.size("all") - length + 1)).alias("s"))
    windows = scratch.keep(
        starts.select("item", "length", F.slice("all", F.col("s"), F.col("length")).alias("words"))
        .groupBy("words", "length").agg(F.collect_set("item").alias("items")).withColumn("window", F.xxhash64("words"))
    )
    lengths = [r[0] for r in windows.select(F.least("length", F.lit(SHINGLE)).alias("k")).distinct().collect()]  # at most three
    if not lengths:
        lengths = [SHINGLE]
    parts = scratch.keep(reduce(DataFrame.unionByName, [
        _shingles(windows.where(F.least("length", F.lit(SHINGLE)) == k), k, "window", "length") for k in lengths
    ]))
    known = scratch.keep(parts.select("w1", "w2", "w3", "shingle").distinct())

    texts = docs.select(*_key(docs, id_col, text_col), _words(F.col(text_col)).alias("words"))
    texts = texts.select("*", F.size("words").alias("n_words"))
    # One pass over the texts.  The first row of each text stays, to carry its
    # number of words; of the others, those that are shingles of the benchmark.
    on = ["shingle", "w1", "w2", "w3"]
    seen = scratch.keep(reduce(DataFrame.unionByName, [
        _shingles(texts, k, *KEY, "n_words").join(known.withColumn("known", F.lit(True)), on, "left")
        .where(F.col("known") | (F.coalesce("pos", F.lit(0)) == 0)).select(*KEY, "n_words", "pos", "shingle", "known")
        for k in lengths
    ]))
    hits = seen.where("known").select(*KEY, "n_words", "pos", "shingle")

    rarity = hits.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    rarest = parts.join(rarity, "shingle", "left").groupBy("window", "length").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), F.col("pos").alias("offset"), "shingle")).alias("r"),
        F.count(F.lit(1)).alias("needed"),
    ).where(F.col("r.n") > 0)
    prefix = scratch.keep(rarest.select("window", "length", "needed", "r.offset", "r.shingle"))
    begin = (F.col("pos") - F.col("offset")).alias("begin")
    candidates = hits.join(prefix, "shingle").select(*KEY, "n_words", begin, "window", "length", "needed").where(
        (F.col("begin") >= 0) & (F.col("begin") + F.col("length") <= F.col("n_words"))
    )
    expected = candidates.join(parts.select("window", F.col("pos").alias("offset"), "shingle"), "window").withColumn(
        "pos", F.col("begin") + F.col("offset")
    )
    found = scratch.keep(
        expected.join(hits.select(*KEY, "pos", "shingle"), [*KEY, "pos", "shingle"])
        .groupBy(*KEY, "begin", "window", "length", "needed").agg(F.size(F.collect_set("pos")).alias("n"))
        .where(F.col("n") == F.col("needed")).select(*KEY, "begin", "window", "length")
    )

    end = F.col("begin") + F.col("length")
    before = Window.partitionBy(*KEY).orderBy("begin", "length").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(end - F.greatest("begin", F.coalesce(F.max(end).over(before), F.lit(0))), F.lit(0))
    hit = found.select(*KEY, new.alias("new")).groupBy(*KEY).agg(F.sum("new").alias("n_hit"))
    named = found.select(*KEY, "window").distinct().join(windows.select("window", F.explode("items").alias("item")), "window")
    named = named.groupBy(*KEY).agg(F.array_sort(F.collect_set("item")).alias("items"))
    every = seen.groupBy(*KEY).agg(F.max("n_words").alias("n_words"))
    return every.join(hit, KEY, "left").join(named, KEY, "left").select(
        *KEY, F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **names: object) -> DataFrame:
    """The rows of docs whose text holds no window of the benchmark, unchanged."""
    hit = find_benchmark_passages(docs, benchmark, id_col, text_col, **names).where(F.col("n_hit") > 0)
    hit = Scratch(docs.sparkSession, "decontaminate").keep(hit.select(F.col("doc").alias("__doc"), F.col("version").alias("__version")))
    doc, version = _key(docs, id_col, text_col)
    return docs.join(hit, (doc == hit["__doc"]) & (version == hit["__version"]), "left_anti")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold ten-word passages of the benchmark, how many of
    their words these cover, and of how many items."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_benchmark_passages(docs, benchmark).select(
        F.col("doc").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
