"""Prepare a corpus for training: drop poor texts, near copies and benchmark leaks, mask personal data, mix.

Each stage takes ``(spark, docs, folder)`` and returns the documents for the next one. ``run`` writes the
outcome of each stage as Parquet below the shared folder that ``spark.checkpoint.dir`` names, so a lost
executor never makes it start over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm import contamination, mixing, ngram_join, pii, quality, toxicity
from cabflow.session import new_run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the latest quality policy; toxic wording is learned from the labelled ones."""
    wording = toxicity.learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.keep_passing(docs, quality.POLICIES[-1], wording=wording)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares at least four fifths of its five-word runs."""
    return ngram_join.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return contamination.without_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents with personal data replaced by its kind."""
    return pii.mask(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in an order in which every stretch follows the sources' target weights."""
    return mixing.in_order(mixing.mix(docs, size=F.col("n_chars")))


STAGES = [
    ("quality rules", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder`` and return the mixed corpus."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{i}")
        docs = spark.read.parquet(f"{work}/{i}")
    return docs
