"""How far the sources of each language differ in their words.

Terms are counted with Arrow's own functions while the texts are read, so that
only partial counts are shuffled.  The counts of the terms that are frequent
enough are then laid out as one matrix for each shard of a language's terms, and
each matrix adds its part to the distances between all sources."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagekit.functions.ranking import top_k_per_group
from engagekit.llm import packed
from engagekit.session import Scratch

#: What stands between terms: all of ASCII but letters.
BETWEEN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Bytes of text that are split at once, and partial counts that a task holds back to merge them.
BLOCK, HELD = 1 << 23, 1 << 19
#: Cells of one matrix of sources and terms; with many sources, as many as there are pairs of them.
CELLS = 1 << 14
#: Shares are whole numbers of this.
WHOLE = 1_000_000_000
#: Added to every count, so that a term that a source lacks has a share too.
EXTRA = 5
COUNTS = "lang string, source string, term string, n long, docs long"


def _counts(block: pa.RecordBatch) -> pa.Table:
    """Occurrences of each term and documents with it, by language and source."""
    terms = pc.split_pattern_regex(pc.ascii_lower(block.column("text")), BETWEEN)
    names = {"lang": block.column("lang").dictionary_encode(), "source": block.column("source").dictionary_encode(), "term": terms.flatten().dictionary_encode()}
    each = pa.table([pc.list_parent_indices(terms), names["term"].indices], ["row", "term"])
    each = each.group_by(["row", "term"], use_threads=False).aggregate([([], "count_all")])
    each = pa.table([*(names[c].indices.take(each["row"]) for c in ("lang", "source")), each["term"], each["count_all"]], [*names, "n"])
    sums = each.group_by([*names], use_threads=False).aggregate([("n", "sum"), ("n", "count")])
    out = pa.table([*(names[c].dictionary.take(sums[c]) for c in names), sums["n_sum"], sums["n_count"]], [*names, "n", "docs"])
    return out.filter(pc.not_equal(out["term"], ""))


def term_counts(docs: DataFrame) -> DataFrame:
    """Partial counts (lang, source, term, n, docs); their sums are the counts."""

    def merge(held: list[pa.Table]) -> pa.Table:
        sums = pa.concat_tables(held).group_by(["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
        return sums.select(["lang", "source", "term", "n_sum", "docs_sum"]).rename_columns(["lang", "source", "term", "n", "docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            _, at = packed.flat(batch.column("text"))
            for i, j in packed.blocks(at, BLOCK):
                held.append(_counts(batch.slice(i, j - i)))
                if sum(map(len, held)) > HELD:
                    held = [merge(held)]
                    if len(held[0]) > HELD // 2:
                        yield from held.pop().to_batches(1 << 16)
        if held:
            yield from merge(held).to_batches(1 << 16)

    return docs.select("lang", "source", "text").mapInArrow(count, COUNTS)


def _share(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(WHOLE * (n + EXTRA) / (total + EXTRA * terms)), in whole numbers."""
    top = F.lit(WHOLE).cast("decimal(10,0)") * (n + EXTRA).cast("decimal(20,0)")
    return F.call_function("div", top, (total + EXTRA * terms).cast("decimal(20,0)")) + 1


def _distances(counts: pa.Table, groups: pa.Table) -> pa.Table:
    """What the terms of one shard add to the distance of each two sources."""
    order = pc.sort_indices(groups["source"])
    sources, absent = groups["source"].take(order).combine_chunks(), groups["absent"].take(order).to_numpy()
    terms = counts["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(absent[:, None], len(terms.dictionary), axis=1)
    shares[pc.index_in(counts["source"], sources).to_numpy(), terms.indices.to_numpy()] = counts["p"].to_numpy()
    a, b = np.triu_indices(len(sources), 1)
    value = [np.abs(shares[i + 1 :] - shares[i]).sum(axis=1) for i in range(len(sources) - 1)]
    lang = pa.repeat(groups["lang"][0], len(a))
    return pa.table([lang, sources.take(pa.array(a)), sources.take(pa.array(b)), np.concatenate(value or [np.zeros(0, np.int64)])], ["lang", "a", "b", "value"])


def audit_sources(docs: DataFrame, least_docs: int = 30, top_terms: int = 50, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Compare each source of a language with its others and with the whole:
    (lang, source, part, item, value, rank).

    Terms are runs of ASCII letters and of any characters beyond ASCII, with A-Z
    lower-cased.  A language keeps the terms that at least ``least_docs`` of its
    documents have.  A term's share in a source, in billionths, counts ``EXTRA``
    more occurrences than there are; all arithmetic is in whole numbers.

    Part "pair" has every other source of the language, with the sum of the
    differences between the shares of all terms, largest first.  Part "term" has
    the ``top_terms`` terms whose share in the source exceeds that in the
    language by most.

    Null texts, languages and sources count as empty ones, and an empty name is a
    language or source like any other.  Repeated rows count each time.  A language
    without frequent terms has distances of 0, one with a single source has none.
    The work on pairs grows with the square of a language's sources, as the
    result does."""
    packed.short_batches(docs.sparkSession)
    scratch = Scratch(docs.sparkSession, "divergence")
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    docs = docs.select(text(lang_col).alias("lang"), text(source_col).alias("source"), text(text_col).alias("text"))
    # Dealt by language and term once; both sums then need no further shuffle.
    counts = term_counts(docs).repartition(F.col("lang"), F.col("term")).groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    everywhere = Window.partitionBy("lang", "term")
    counts = counts.select("lang", "term", "source", "n", F.sum("docs").over(everywhere).alias("docs"), F.sum("n").over(everywhere).alias("n_lang"))
    counts = scratch.keep(counts.where(F.col("docs") >= least_docs).drop("docs"))

    langs = counts.groupBy("lang", "term").agg(F.first("n_lang").alias("n")).groupBy("lang").agg(F.sum("n").alias("total_lang"), F.count(F.lit(1)).alias("terms"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    groups = docs.select("lang", "source").distinct().join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.select("lang", "source", zero("total"), zero("total_lang"), zero("terms"), F.count(F.lit(1)).over(Window.partitionBy("lang")).alias("sources"))
    cells = F.greatest(F.lit(CELLS), F.col("sources") * F.col("sources"))
    shards = F.greatest(F.lit(1), F.ceil(F.col("terms") * F.col("sources") / cells)).cast("int")
    absent = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0).alias("absent")
    groups = scratch.keep(groups.select("*", shards.alias("shards"), absent))

    shares = counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", F.pmod(F.xxhash64("term"), "shards").cast("int").alias("shard"),
        _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"), _share(F.col("n_lang"), F.col("total_lang"), F.col("terms")).alias("q"),
    )
    every = groups.select("lang", "source", "absent", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"))
    parts = shares.drop("q").groupBy("lang", "shard").cogroup(every.groupBy("lang", "shard")).applyInArrow(_distances, "lang string, a string, b string, value long")
    pairs = parts.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    pairs = pairs.select("lang", both.alias("of"), "value").select("lang", "of.source", F.lit("pair").alias("part"), "of.item", "value")
    order = [F.desc("value"), F.asc("item")]
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order)))
    terms = shares.where(F.col("p") > F.col("q")).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    return ranked.unionByName(top_k_per_group(terms, ["lang", "source"], order, top_terms).withColumn("rank", F.col("rank").cast("int")))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of each language, and their typical terms."""
    return audit_sources(spark.read.parquet(f"{folder}/documents.parquet"))
