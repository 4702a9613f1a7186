"""Fill-in-the-middle examples against a plain version that cuts Python strings."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from cabflow.llm import infill, jobs
from tests.conftest import data_dir

#: Invented texts: empty, every width of UTF-8, sentinels, repeated rows, a long one.
TEXTS = [(1, ""), (2, None), (3, "a"), (4, "añ漢😀" * 9), (5, "holds <S> itself"), (6, "<<P<S"), (None, "no key"), (7, "x" * 3), (7, "x" * 3), (8, "ß漢 " * 500_000)]


def plain_version(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    n = len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return doc_id, n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def ordered(rows):
    return sorted(map(tuple, rows), key=lambda row: (row[0] is None, *map(str, row)))


def test_places_of_code_points():
    text = "aé漢😀zz" * 7 + "é"
    points = infill.CodePoints(np.frombuffer(text.encode(), np.uint8))
    ends = np.cumsum([0, *(len(c.encode()) for c in text)])
    assert points.end_of(np.arange(len(text) + 1)).tolist() == ends.tolist()
    assert points.before(ends).tolist() == list(range(len(text) + 1))


def test_examples_equal_plain_version(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string").withColumnRenamed("doc_id", "order").selectExpr("*", "1 AS chosen", "2 AS n")
    made = infill.to_infill(docs, key="order")
    assert ordered(made.collect()) == ordered(plain_version(*row) for row in TEXTS)
    restored = made.select("order", infill.original(made["form"], made["output"]))
    assert ordered(restored.collect()) == ordered((key, text or "") for key, text in TEXTS)
    assert infill.to_infill(docs.limit(0), key="order").count() == 0


def test_other_sentinels_are_plain_text(spark):
    marks = infill.Sentinels("<|a|>", "<|b|>", "<|c|>")
    docs = spark.createDataFrame([(i, f"text {i} | a") for i in range(50)], "doc_id long, text string")
    made = infill.to_infill(docs, percent=100, suffix_first=50, sentinels=marks)
    assert {row.form for row in made.collect()} == {"psm", "spm"}
    back = made.select("doc_id", infill.original(made["form"], made["output"], marks).alias("text"))
    assert ordered(back.collect()) == ordered(docs.collect())


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_digests_of_documents(spark, scale):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = spark.read.parquet(f"{data_dir(scale)}/documents.parquet").select("doc_id", "text").collect()
    expected = [(*(made := plain_version(*row))[:5], sha(made[5]), sha(row.text or "")) for row in rows]
    assert ordered(jobs.infill_examples(spark, data_dir(scale)).collect()) == ordered(expected)
