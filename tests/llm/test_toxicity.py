"""Toxic wording on documents that the model did not learn from, and on tables with nothing to learn from."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cabflow.llm import quality, toxicity


@pytest.fixture(scope="module")
def tables(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    return [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels")]


def test_toxic_documents_of_every_language_are_found(tables):
    docs, labels = tables
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 1
    wording = toxicity.learn(docs, labels.where(~held_out))
    measured = quality.measure(docs.join(labels.where(held_out), "doc_id"), keep=("lang", "toxic"), wording=wording)
    count = lambda condition, name: F.count_if(F.expr(condition)).alias(name)
    by_language = measured.withColumn("found", F.col("toxicity") > 0).groupBy("lang").agg(
        count("found and toxic = 1", "right"), count("not found and toxic = 1", "missed"),
        count("found and toxic = 0", "wrong"), count("toxic = 0", "clean"),
    ).collect()
    assert {r.lang for r in by_language} >= {"de", "en", "es", "fr"}
    for r in by_language:
        assert r.right > 0.5 * (r.right + r.missed), by_language
        assert r.wrong <= 0.03 * r.clean, by_language
    assert sum(r.right for r in by_language) >= 0.85 * sum(r.right + r.missed for r in by_language), by_language
    assert sum(r.right for r in by_language) >= 0.9 * sum(r.right + r.wrong for r in by_language), by_language


def test_without_toxic_examples_no_text_is_toxic(spark):
    # Invented rows, with a repeated key, nulls and an empty text among them.
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (2, None), (3, ""), (None, "x")], "doc_id long, text string")
    for given in ([(1, 0), (2, 0), (3, None), (None, 1)], []):
        wording = toxicity.learn(docs, spark.createDataFrame(given, "doc_id long, toxic int"))
        assert [r.toxicity for r in quality.measure(docs, wording=wording).collect()] == [-1.0] * 5
    assert [r.toxicity for r in quality.measure(docs).collect()] == [None] * 5
