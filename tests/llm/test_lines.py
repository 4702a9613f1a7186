"""The line index against plain counts of lines, and documents that join and leave it."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from cabflow.llm import jobs, lines
from cabflow.llm.cuckoo import CuckooFilter
from tests.conftest import data_dir

FOOTER = "All rights are reserved, ça va de soi"
#: Invented texts: empty, null, repeated rows and lines, white space and case that don't count, short common lines.
TEXTS = [
    (1, f"one\n{FOOTER}\n{FOOTER}"), (2, f" {FOOTER.upper().replace('Ç', 'ç')}\t\ntwo\n"), (3, FOOTER), (4, ""), (5, None),
    (6, f"six\r\n\n{FOOTER}\r"), (6, f"six\r\n\n{FOOTER}\r"), (7, "short\n" * 4), (8, "short"), (9, "short"), (None, FOOTER), (10, "x" * 3_000_000 + "\nlong"),
]


def key_of(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))


def plain_version(rows, least_chars=20, least_docs=3):
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(key_of(line)) >= least_chars:
                holders[key_of(line)].add(doc)
    found = []
    for doc, text in rows:
        every = (text or "").split("\n")
        keep = [x for x in every if doc is None or len(holders[key_of(x)]) < least_docs or doc == max(holders[key_of(x)])]
        found.append((doc, "\n".join(keep), len(every), len(every) - len(keep)))
    return found


def ordered(rows):
    return sorted(map(tuple, rows), key=lambda row: (row[0] is None, row))


def test_filter_adds_finds_and_removes():
    hashes = np.random.default_rng(1).integers(0, 1 << 64, 50_000, dtype=np.uint64)
    held = CuckooFilter()
    for part in np.array_split(hashes[:40_000], 7):
        held.add(part)
    held = CuckooFilter(bytes(held))
    assert len(held) == 40_000 and held.may_contain(hashes[:40_000]).all()
    assert held.may_contain(hashes[40_000:]).sum() < 5
    held.remove(hashes[:15_000])
    assert held.may_contain(hashes[15_000:40_000]).all() and held.may_contain(hashes[:15_000]).sum() < 5


def test_documents_join_and_leave(spark, tmp_path):
    make = lambda rows: spark.createDataFrame(rows, "line long, doc string").selectExpr("*", "1 AS has", "2 AS shard")
    index = lines.LineIndex(spark, str(tmp_path), key="line", text="doc", shards=4)
    assert index.generation == 0
    index.add(make(TEXTS[:2]))
    assert ordered(index.clean(make(TEXTS[:2])).collect()) == ordered(plain_version(TEXTS[:2]))
    index.add(make(TEXTS[2:]))
    index.add(make(TEXTS[3:5]))  # again
    docs = make(TEXTS)
    assert ordered(index.clean(docs).collect()) == ordered(plain_version(TEXTS))
    index.remove(make([(6, None), (99, None)]))
    assert ordered(index.clean(make(TEXTS[:5])).collect()) == ordered(plain_version(TEXTS[:5]))
    earlier = lines.LineIndex(spark, str(tmp_path), key="line", text="doc", shards=4, generation=3)
    assert ordered(earlier.clean(docs).collect()) == ordered(plain_version(TEXTS))
    index.remove(make([(3, None)]))
    assert [row.n_dropped for row in index.clean(docs).collect()] == [0] * len(TEXTS)
    index.add(make([(3, FOOTER)]))
    assert ordered(index.clean(make(TEXTS[:5])).collect()) == ordered(plain_version(TEXTS[:5]))
    assert index.clean(docs.limit(0)).count() == 0


def test_index_of_nothing(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    index = lines.LineIndex(spark, str(tmp_path))
    index.remove(docs)
    index.add(docs)
    assert index.clean(spark.createDataFrame(TEXTS, docs.schema)).where("n_dropped > 0").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_digests_of_documents(spark, scale):
    rows = [tuple(x) for x in spark.read.parquet(f"{data_dir(scale)}/documents.parquet").select("doc_id", "text").collect()]
    expected = [(doc, n, gone, hashlib.sha256(text.encode()).hexdigest()) for doc, text, n, gone in plain_version(rows)]
    assert sum(x[2] for x in expected) > 100
    assert ordered(jobs.common_lines(spark, data_dir(scale)).collect()) == ordered(expected)
