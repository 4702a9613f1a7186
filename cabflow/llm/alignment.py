"""Which tokens of one tokenizer stand for which tokens of another, counted over a corpus.

Both tokenizers cut the same bytes. Where both end a token, a group of tokens ends, and every token of one side
is linked with every token of the other side of its group. How many documents hold a pair of ids linked tells
good links from chance ones.

The count comes from an inverted index. Documents are numbered in blocks, and for each pair a block has a
compressed bitmap of the documents that hold it. Further bitmaps hold the binary digits of the number of links
beyond the first. Bitmaps are counted and summed over blocks, and then tell which documents get a pair's count.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.llm import textblocks as tb
from cabflow.llm.steps import stored

#: How byte-level vocabularies cut a text before merging: contractions, letters, digits, signs, white space.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text and number of documents at which a block of the index ends.
BLOCK_TEXT, BLOCK_DOCS = 8 << 20, 1 << 16
#: Links that are looked at together.
LINKS = 1 << 21


class Vocabulary(Protocol):
    """A tokenizer that tasks can load. ``pieces`` has the bytes of each id."""

    pieces: list[bytes]

    def load(self) -> None: ...

    def encode(self, texts: list[str]) -> list[np.ndarray | list[int]]:
        """The ids of a space and each text."""


class ByteLevel:
    """Byte-level vocabulary from a file of base64 tokens and their ranks."""

    def __init__(self, path: str | None = None):
        self.stored = Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).read_bytes()

    def load(self) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.stored.splitlines())}
        self.pieces = sorted(ranks, key=ranks.get)
        self.tokenizer = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self.tokenizer.encode_to_numpy(f" {text}", disallowed_special=()) for text in texts]


class Pieces:
    """Vocabulary of text pieces, some of which stand for single bytes. It puts the space before a text itself."""

    def __init__(self, path: str | None = None):
        self.stored = Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()

    def load(self) -> None:
        self.tokenizer = sentencepiece.SentencePieceProcessor(model_proto=self.stored)
        names = [(i, self.tokenizer.id_to_piece(i)) for i in range(self.tokenizer.vocab_size())]
        self.pieces = [bytes([int(name[3:-1], 16)]) if self.tokenizer.is_byte(i) else name.replace("▁", " ").encode() for i, name in names]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.tokenizer.encode(texts, num_threads=1)


class Side:
    """The tokens of one vocabulary in a list of texts, one text after the other."""

    def __init__(self, vocabulary: Vocabulary, table: pa.Array, texts: list[str]):
        encoded = vocabulary.encode(texts)
        self.counts = np.array([len(x) for x in encoded], np.int64)
        self.ids = np.fromiter(chain.from_iterable(x.tolist() if isinstance(x, np.ndarray) else x for x in encoded), np.int64, self.counts.sum())
        self.data, self.ends = tb.buffers(table.take(pa.array(self.ids)))
        self.offsets = np.concatenate([[0], np.cumsum(self.counts)])

    def texts(self) -> list[bytes]:
        """The joined bytes of each text's tokens."""
        content, ends = self.data.tobytes(), self.ends[self.offsets].tolist()
        return [content[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]

    def keep(self, rows: np.ndarray) -> None:
        """Drop the tokens of the texts that are not in ``rows``."""
        stay = np.repeat(rows, self.counts)
        sizes = np.diff(self.ends)[stay]
        self.ids, self.ends = self.ids[stay], np.concatenate([[0], np.cumsum(sizes)])
        self.counts = np.where(rows, self.counts, 0)
        self.offsets = np.concatenate([[0], np.cumsum(self.counts)])

    def grouped(self, group_ends: np.ndarray) -> None:
        """``first``: where the tokens of each group begin, and after the last one."""
        self.first = np.concatenate([[0], np.searchsorted(self.ends[1:], group_ends, side="right")])


class Aligned:
    """Texts cut by both vocabularies, and the groups of tokens that cover the same bytes."""

    def __init__(self, tables: list[tuple[Vocabulary, pa.Array]], texts: list[str]):
        self.sides = a, b = [Side(vocabulary, table, texts) for vocabulary, table in tables]
        same = np.array([x == y == f" {text}".encode() and text != "" for x, y, text in zip(a.texts(), b.texts(), texts, strict=True)], bool)
        for side in self.sides:
            side.keep(same)
        self.group_ends = np.intersect1d(a.ends[1:], b.ends[1:], assume_unique=True)
        for side in self.sides:
            side.grouped(self.group_ends)
        self.groups = np.searchsorted(a.first, a.offsets)  # where the groups of each text begin
        self.widths = np.diff(b.first)
        self.link_ends = np.cumsum(np.diff(a.first) * self.widths)

    def links(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Row, id and id of every link, some at a time: a long stretch without a common end has very many."""
        a, b = self.sides
        rows = np.repeat(np.arange(len(a.counts)), np.diff(self.groups))
        total = int(self.link_ends[-1]) if len(self.link_ends) else 0
        for low in range(0, total, LINKS):
            high = min(low + LINKS, total)
            part = slice(int(np.searchsorted(self.link_ends, low, side="right")), int(np.searchsorted(self.link_ends, high)) + 1)
            begins = np.concatenate([[0], self.link_ends])[part]
            group = np.repeat(np.arange(part.start, part.stop), np.minimum(self.link_ends[part], high) - np.maximum(begins, low))
            within = np.arange(low, high) - begins[group - part.start]
            yield rows[group], a.ids[a.first[group] + within // self.widths[group]], b.ids[b.first[group] + within % self.widths[group]]

    def written(self, numbers: pa.Array) -> list[bytes]:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``. ``numbers`` has each id with each of ``,|;`` behind it."""
        a, b = self.sides
        out = np.empty(len(a.ids) + len(b.ids), np.int64)
        for side, other, mark in ((a, b.first[:-1], 1), (b, a.first[1:], 2)):
            code = side.ids * 3
            code[side.first[1:] - 1] += mark
            out[np.arange(len(code)) + np.repeat(other, np.diff(side.first))] = code
        data, ends = tb.buffers(numbers.take(pa.array(out)))
        content, ends = data.tobytes(), ends[a.offsets + b.offsets].tolist()
        return [content[x : max(x, y - 1)] for x, y in zip(ends[:-1], ends[1:], strict=True)]


def _loaded(vocabularies: tuple[Vocabulary, Vocabulary]) -> tuple[list[tuple[Vocabulary, pa.Array]], pa.Array]:
    for x in vocabularies:
        x.load()
    ids = max(len(x.pieces) for x in vocabularies)
    return [(x, pa.array(x.pieces, pa.large_binary())) for x in vocabularies], pa.array([f"{i}{mark}" for i in range(ids) for mark in ",|;"], pa.large_string())


def alignments(docs: DataFrame, *, key: str = "doc_id", text: str = "text", vocabularies: tuple[Vocabulary, Vocabulary] | None = None) -> DataFrame:
    """One row per document: key and ``groups``, its aligned ids written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts have no groups, nor have those that a vocabulary doesn't give back byte by byte.
    """
    both = vocabularies or (ByteLevel(), Pieces())
    schema = T.StructType([docs.schema[key], T.StructField("groups", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, numbers = _loaded(both)
        for batch in batches:
            for low, high, _, _ in tb.blocks(batch.column(1)):
                aligned = Aligned(tables, [x or "" for x in batch.column(1).slice(low, high - low).to_pylist()])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), pa.array(aligned.written(numbers), pa.binary()).view(pa.string())], schema.names)

    return docs.select(key, text).mapInArrow(run, schema)


def _binary(rows: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The bytes of an array as binary values of the given sizes."""
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(rows))])


def bitmaps(pairs: np.ndarray, docs: np.ndarray, counts: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, int, bool, np.ndarray, pa.Array]]:
    """Bitmaps of the documents (below ``n``) of each pair, from rows in order of pair and document.

    Yields pairs, digit, form, numbers of documents and bitmaps. The bitmap for digit 0 has all documents of
    a pair, that for digit ``k`` those whose number of links less one has the bit ``2**(k - 1)``. A dense bitmap has
    a bit for each of the ``n`` documents. Where it is shorter, there are two bytes for each document of the pair.
    """
    width = (n + 7) // 8
    for digit in range(1 + int(counts.max(initial=1) - 1).bit_length()):
        has = ((counts - 1) >> (digit - 1)) & 1 > 0 if digit else np.ones(len(counts), bool)
        pair, doc = pairs[has], docs[has]
        first = np.flatnonzero(np.diff(pair, prepend=-1))
        held = np.diff(first, append=len(pair))
        dense = 2 * held >= width
        filled = np.repeat(dense, held)
        bits = np.zeros((int(dense.sum()), 8 * width), bool)
        bits[np.repeat(np.arange(len(bits)), held[dense]), doc[filled]] = True
        yield pair[first[dense]], digit, True, held[dense], _binary(np.packbits(bits, axis=1), np.full(len(bits), width))
        yield pair[first[~dense]], digit, False, held[~dense], _binary(doc[~filled].astype(np.uint16), 2 * held[~dense])


def _in_bitmaps(dense: bool, held: np.ndarray, stored: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Number of the bitmap and document for all documents in bitmaps of one form."""
    data, ends = tb.buffers(stored)
    data = data[ends[0] : ends[-1]]
    if dense and len(held):
        return np.nonzero(np.unpackbits(data.reshape(len(held), -1), axis=1))
    return np.repeat(np.arange(len(held)), held), np.frombuffer(data.tobytes(), np.uint16).astype(np.int64)


class _Block:
    """Documents that are numbered together, and their links so far."""

    def __init__(self, number: int):
        self.number, self.docs, self.size, self.keys, self.counts = number, 0, 0, [], []

    def add(self, aligned: Aligned, size: int, ids: int) -> None:
        for rows, a, b in aligned.links():
            keys, counts = np.unique((a * ids + b) * BLOCK_DOCS + rows + self.docs, return_counts=True)
            self.keys.append(keys)
            self.counts.append(counts)
        self.docs, self.size = self.docs + len(aligned.groups) - 1, self.size + size

    def postings(self, ids: int) -> Iterator[dict[str, object]]:
        if not self.keys:
            return
        keys, counts = np.concatenate(self.keys), np.concatenate(self.counts)
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        keys, counts = keys[first], np.add.reduceat(counts, first)
        for pairs, digit, dense, held, stored_bits in bitmaps(keys // BLOCK_DOCS, keys % BLOCK_DOCS, counts, self.docs):
            same = lambda value: np.full(len(pairs), value)
            yield {"block": same(self.number), "a": pairs // ids, "b": pairs % ids, "digit": same(digit), "dense": same(dense), "held": held, "bitmap": stored_bits}


def score_links(docs: DataFrame, *, key: str = "doc_id", text: str = "text", vocabularies: tuple[Vocabulary, Vocabulary] | None = None) -> DataFrame:
    """One row per document: how well its tokens align, judged by how common its links are.

    Columns: key, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``, ``n_best`` (links to the id that most documents
    link with the first one, ties included), ``count_sum`` (over links, the documents that hold the pair), and
    ``groups_sha256`` of what ``alignments`` writes, empty without tokens. Null and empty texts have no tokens,
    nor have those that a vocabulary doesn't give back byte by byte. Repeated rows count as documents.
    """
    both = vocabularies or (ByteLevel(), Pieces())
    of_doc = "place long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    of_pair = "block long, a long, b long, digit long, dense boolean, held long, bitmap binary"
    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), *T.StructType.fromDDL(f"{of_doc}, {of_pair}").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, numbers = _loaded(both)
        ids = len(tables[1][0].pieces)
        block = _Block(TaskContext.get().partitionId() << 32)
        kinds = None

        def rows(columns: dict[str, object]) -> pa.RecordBatch:
            n = len(columns["block"])
            return pa.RecordBatch.from_arrays([pa.array(columns[x], kinds[x]) if x in columns else pa.nulls(n, kinds[x]) for x in kinds], list(kinds))

        for batch in chain.from_iterable((x.slice(i, BLOCK_DOCS) for i in range(0, len(x), BLOCK_DOCS)) for x in batches):
            kinds = kinds or {"key": batch.schema.field(0).type} | {x.name: {"long": pa.int64(), "bigint": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary()}[x.dataType.simpleString()] for x in schema.fields[1:]}
            for low, high, data, _ in tb.blocks(batch.column(1)):
                if block.docs + high - low > BLOCK_DOCS or block.size > BLOCK_TEXT:
                    yield from map(rows, block.postings(ids))
                    block = _Block(block.number + 1)
                aligned = Aligned(tables, [x or "" for x in batch.column(1).slice(low, high - low).to_pylist()])
                a, b = aligned.sides
                links = np.concatenate([[0], aligned.link_ends])[aligned.groups]
                yield rows({
                    "key": batch.column(0).slice(low, high - low), "block": np.full(high - low, block.number), "place": np.arange(high - low) + block.docs,
                    "n_a": a.counts, "n_b": b.counts, "n_groups": np.diff(aligned.groups), "n_links": np.diff(links),
                    "groups_sha256": [x and hashlib.sha256(x).hexdigest() or "" for x in aligned.written(numbers)],
                })
                block.add(aligned, len(data), ids)
        yield from map(rows, block.postings(ids))

    made = stored(docs.select(key, text).mapInArrow(run, schema))
    postings = made.where("bitmap IS NOT NULL").select(*T.StructType.fromDDL(of_pair).names)
    counts = postings.where("digit = 0").groupBy("a", "b").agg(F.sum("held").alias("docs"))
    counts = counts.withColumn("best", F.col("docs") == F.max("docs").over(Window.partitionBy("a")))

    def score(table: pa.Table) -> pa.Table:
        totals = np.zeros((2, BLOCK_DOCS), np.int64)
        for dense in (True, False):
            part = table.filter(pc.equal(table["dense"], dense))
            held, digit, common, best = (part[x].to_numpy().astype(np.int64) for x in ("held", "digit", "docs", "best"))
            row, doc = _in_bitmaps(dense, held, part["bitmap"])
            times = np.where(digit > 0, 1 << np.maximum(digit - 1, 0), 1)
            for total, value in zip(totals, (best, common), strict=True):
                np.add.at(total, doc, (times * value)[row])
        place = np.flatnonzero(totals[1])
        return pa.table({"block": np.full(len(place), table["block"][0].as_py()), "place": place, "n_best": totals[0][place], "count_sum": totals[1][place]})

    scores = postings.join(counts, ["a", "b"]).groupBy("block").applyInArrow(score, "block long, place long, n_best long, count_sum long")
    known = made.where("place IS NOT NULL").select("key", "block", *T.StructType.fromDDL(of_doc).names)
    found = [F.coalesce(x, F.lit(0).cast("long")).alias(x) for x in ("n_best", "count_sum")]
    return known.join(scores, ["block", "place"], "left").select(F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links", *found, "groups_sha256")
