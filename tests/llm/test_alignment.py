"""Token alignment against a plain version that compares every pair of tokens."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from cabflow.llm import alignment, jobs
from tests.conftest import data_dir

#: Invented texts: null, empty, repeated, characters of every width, special tokens' names, a sign that one vocabulary can't give back.
TEXTS = [
    (1, "Hello wörld, hello!\n\n  again"), (2, None), (3, ""), (4, "one ▁ sign"), (5, "<s> <|endoftext|> 漢字😀"), (5, "<s> <|endoftext|> 漢字😀"),
    (None, "hello hello hello"), (6, " "), (7, "the end " * 40_000), (8, "\x00\t" + "q" * 999),
]


def plain_version(rows):
    vocabularies = alignment.ByteLevel(), alignment.Pieces()
    for x in vocabularies:
        x.load()
    links_of, found = [], []
    for key, text in rows:
        sides = []
        for vocabulary in vocabularies:
            ids = [int(i) for i in vocabulary.encode([text or ""])[0]]
            sides.append((ids, np.cumsum([len(vocabulary.pieces[i]) for i in ids]).tolist(), b"".join(vocabulary.pieces[i] for i in ids)))
        (a, a_ends, a_bytes), (b, b_ends, b_bytes) = sides
        groups = []
        if text and a_bytes == b_bytes == f" {text}".encode():
            common, i, j = sorted({*a_ends} & {*b_ends}), 0, 0
            for end in common:
                x, y = a_ends.index(end, i) + 1, b_ends.index(end, j) + 1
                groups.append((a[i:x], b[j:y]))
                i, j = x, y
        else:
            a, b = [], []
        links_of.append(Counter((x, y) for xs, ys in groups for x in xs for y in ys))
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        found.append((key, len(a), len(b), len(groups), written))
    counts = Counter(pair for links in links_of for pair in links)
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    for (key, n_a, n_b, n_groups, written), links in zip(found, links_of, strict=True):
        n_best = sum(n for pair, n in links.items() if counts[pair] == best[pair[0]])
        sha = hashlib.sha256(written.encode()).hexdigest() if n_a else ""
        yield key, n_a, n_b, n_groups, links.total(), n_best, sum(n * counts[pair] for pair, n in links.items()), sha


def ordered(rows):
    return sorted(map(tuple, rows), key=lambda row: (row[0] is None, row))


def test_links_come_whole_in_small_parts(monkeypatch):
    tables, _ = alignment._loaded((alignment.ByteLevel(), alignment.Pieces()))
    aligned = alignment.Aligned(tables, [text or "" for _, text in TEXTS])
    whole = np.concatenate([np.stack(x) for x in aligned.links()], axis=1)
    monkeypatch.setattr(alignment, "LINKS", 17)
    assert (np.concatenate([np.stack(x) for x in aligned.links()], axis=1) == whole).all()


def test_links_equal_plain_version(spark):
    docs = spark.createDataFrame(TEXTS, "block long, text string").selectExpr("*", "1 AS place", "2 AS docs")
    assert ordered(alignment.score_links(docs, key="block").collect()) == ordered(plain_version(TEXTS))
    assert alignment.score_links(docs.limit(0), key="block").count() == 0
    written = {row.block: row.groups for row in alignment.alignments(docs, key="block").collect()}
    assert written[2] == written[3] == written[4] == "" and written[6].count("|") == 1


def test_bitmaps_give_back_documents_and_link_counts():
    random = np.random.default_rng(1)
    n = 500
    keys = np.unique(np.concatenate([random.integers(0, 40 * n, 900), np.arange(7 * n, 8 * n)]))
    pairs, docs, counts = keys // n, keys % n, random.integers(1, 12, len(keys))
    found = defaultdict(int)
    forms = set()
    for pair, digit, dense, held, stored in alignment.bitmaps(pairs, docs, counts, n):
        forms |= {dense} if len(pair) else set()
        for row, doc in zip(*alignment._in_bitmaps(dense, held, stored), strict=True):
            found[int(pair[row]), int(doc)] += 1 << max(digit - 1, 0)
    assert forms == {True, False}
    assert found == dict(zip(zip(pairs.tolist(), docs.tolist(), strict=True), counts.tolist(), strict=True))


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_documents(spark, scale):
    rows = spark.read.parquet(f"{data_dir(scale)}/documents.parquet").select("doc_id", "text").collect()
    assert ordered(jobs.token_alignment(spark, data_dir(scale)).collect()) == ordered(plain_version(rows))
