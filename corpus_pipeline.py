"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before it kept and returns those
it keeps, with the same columns.  The last adds how many copies the mix takes.

    from corpus_pipeline import run
    run(spark, "hdfs:///data/corpus/2024-12").write.parquet("hdfs:///data/mix")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm.decontaminate import without_benchmark_passages
from engagekit.llm.mixture import mix_sources, word_count
from engagekit.llm.quality import keep_good_documents
from engagekit.llm.simhash_dedup import keep_one_of_each_group
from engagekit.llm.suffix_dedup import with_repeated_strings_removed
from engagekit.session import Scratch


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near copies."""
    return keep_one_of_each_group(docs)


def without_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with later copies of strings of 200 bytes cut out; a document
    that has nothing else goes."""
    return with_repeated_strings_removed(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return without_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the mix takes, with the number of ``copies``."""
    rows = docs.select(F.struct("*").alias("document"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(rows).where("copies > 0").select("row.document.*", "copies")


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicates", one_of_near_copies),
    ("repeated strings", without_repeated_strings),
    ("benchmark decontamination", without_benchmark),
    ("source mixture", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the documents of a folder.  Each result is written to
    the shared working folder and read again by the next stage."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = None
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, folder))
        if before is not None:
            scratch.drop(before)
        before = docs
    return docs
