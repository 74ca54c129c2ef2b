"""Mixing sources to target weights by Pareto order sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagekit.session import Scratch

#: Ranks are whole numbers below 2**24, found in two steps of 12 bits.
STEP = 12


def word_count(text: Column) -> Column:
    """Words of a text, as ASCII white space separates them; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Divide the total size among the sources: (source, source_size, target).

    Sources in code-point order, null last, have the given weights in turn.  No
    source gets more than ``most`` times its own size; what it would have had
    beyond goes to the others by weight.  ``sizes`` has one row per source."""
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    each = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    # Those that reach their limit first, measured in limit per weight, come first.
    # A source is full if an even share of what is left would exceed its limit.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    from_here = order.rowsBetween(0, Window.unboundedFollowing)
    every = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    each = each.withColumn("level", left / F.sum("weight").over(from_here)).withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
    level = F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(every)["level"]
    target = F.when(F.col("full"), F.col("limit")).otherwise(level * F.col("weight"))
    return each.select("source", "source_size", target.alias("target"))


def _rank(key: Column, chance: Column, seed: int) -> Column:
    """A random number's odds over the odds of inclusion, as a whole number: the
    logarithm of the quotient in 2**24 steps.  It depends on the key alone, so
    reruns and retried tasks agree."""
    u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    quotient = F.log(u / (1 - u)) - F.log(chance / (1 - chance))
    return F.floor((F.greatest(F.least(quotient, F.lit(63.9)), F.lit(-63.9)) + 64) * F.lit(float(1 << (2 * STEP - 7)))).cast("long")


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", size_col: str = "size",
    weights: Sequence[float] = (1, 2, 3), most: float = 3, seed: int = 0,
) -> DataFrame:
    """How often the mix takes each row of docs.  Returns every row whole in the
    column ``row``, with ``source_size``, ``target`` (both of its source) and
    ``copies``.

    A source whose target is r times its size takes every row floor(r) times.
    The rest is a sample with the remaining fraction as chance of inclusion:
    rows are ranked by random odds over odds of inclusion, and the first ones
    are taken until the sample has the size that is missing (Pareto order
    sampling).  The sum therefore comes within about one row of the target.

    Only a table of the sources and histograms of ranks are gathered; a source
    of any size is never sorted or put in one task.  Null sources are a source
    of their own, null sizes count as 0, and rows with equal ids are drawn
    together.  Without any size every target is 0 and nothing is taken."""
    scratch = Scratch(docs.sparkSession, "mixture")
    size = F.coalesce(F.col(size_col), F.lit(0)).cast("long").alias("size")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).alias("key"), F.col(source_col).alias("source"), size)
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, most)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = targets.withColumn("whole", F.floor(ratio)).withColumn("chance", ratio - F.col("whole"))
    missing = F.col("target") - F.col("whole") * F.col("source_size")
    plan = scratch.keep(plan.select(F.col("source").alias("of"), "source_size", "target", "whole", "chance", missing.alias("missing")))

    drawn = rows.join(plan, F.col("source").eqNullSafe(F.col("of")))
    ranks = drawn.where(F.col("chance") > 0).select("of", "missing", "size", _rank(F.col("key"), F.col("chance"), seed).alias("rank"))
    ranks = scratch.keep(ranks.groupBy("of", "missing", "rank").agg(F.sum("size").alias("size")))

    def crossing(part: DataFrame, digit: Column) -> DataFrame:
        """The step of ranks in which the sum of sizes reaches what is missing."""
        steps = part.groupBy("of", "missing", digit.alias("step")).agg(F.sum("size").alias("size"))
        upto = F.sum("size").over(Window.partitionBy("of").orderBy("step"))
        found = steps.withColumn("upto", upto).where(F.col("upto") >= F.col("missing"))
        first = found.groupBy("of").agg(F.min(F.struct("step", "upto", "size")).alias("c"))
        return first.select(F.col("of").alias("at"), "c.step", "c.upto", "c.size")

    high = scratch.keep(crossing(ranks, F.shiftright("rank", STEP)))
    inner = ranks.join(high.select("at", F.col("step").alias("high"), (F.col("upto") - F.col("size")).alias("before")), F.col("of").eqNullSafe(F.col("at")))
    inner = inner.where(F.shiftright("rank", STEP) == F.col("high")).withColumn("missing", F.col("missing") - F.col("before")).drop("at")
    low = crossing(inner, F.col("rank"))
    # Take the last step if that comes closer to the target than to leave it out.
    nearer = plan.join(inner.select(F.col("of").alias("of2"), F.col("missing").alias("rest")).distinct(), F.col("of").eqNullSafe(F.col("of2")))
    nearer = nearer.join(low, F.col("of").eqNullSafe(F.col("at")), "left")
    take = F.col("upto") - F.col("rest") <= F.col("rest") - (F.col("upto") - F.col("size"))
    last = scratch.keep(nearer.select(F.col("of").alias("at"), F.when(take, F.col("step")).otherwise(F.col("step") - 1).alias("last")))
    # Rounding can leave a source a fraction short of its last row: then all its rows are in.
    limits = scratch.keep(plan.join(last, F.col("of").eqNullSafe(F.col("at")), "left").drop("at"))
    scratch.drop(ranks, high)

    done = rows.join(limits, F.col("source").eqNullSafe(F.col("of")))
    more = (F.col("chance") > 0) & (_rank(F.col("key"), F.col("chance"), seed) <= F.coalesce("last", F.lit(1 << 2 * STEP)))
    return done.select("row", "size", "source_size", "target", (F.col("whole") + F.when(more, 1).otherwise(0)).cast("int").alias("copies"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document.  Sources weigh 1, 2 and
    3 in turn, and no document is taken more than three times."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix_sources(Scratch(spark, "mixture").keep(docs))
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
