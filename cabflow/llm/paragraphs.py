"""Find passages that other documents already have, by MinHash over paragraphs and by pieces of the running text.

Paragraphs are lines of some length. Those whose MinHash values agree on some band are compared exactly, and
similar ones form components. Copies of a passage are often wrapped differently or stand inside a longer
paragraph, though. So texts are also cut where their own words say so: a shared passage is cut at the same
places in every text, and its pieces are equal. Of each component, and of equal pieces, the first stays. What
may go and touches in the text is one passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.llm import ngram_join as join
from cabflow.llm import textblocks as tb
from cabflow.llm.steps import stored


def bands_for(threshold: join.Threshold, rows: int, recall: float) -> int:
    """How many bands of ``rows`` values it takes to find a pair at the threshold with the given chance."""
    agree = (threshold.part / threshold.whole) ** rows
    return max(1, int(-(-log(1 - recall) // log(1 - agree))))


def piece_starts(words: np.ndarray, offsets: np.ndarray, reach: int) -> np.ndarray:
    """The places in ``words`` where a piece begins.

    These are the first word of each row, and each word that with the next one hashes lower than the
    ``reach`` word pairs on either side. A cut therefore depends on nothing but the words around it.
    ``words`` holds one hash per word and ``offsets`` where each row's words begin.
    """
    counts = np.diff(offsets)
    top = np.uint64((1 << 64) - 1)
    pairs = np.full(len(words), top)
    pairs[:-1] = tb.mixed(words[:-1] * np.uint64(tb.MULTIPLIER) + words[1:])
    pairs[offsets[1:][counts > 0] - 1] = top
    # Room between the rows keeps them from seeing each other's words.
    at = np.arange(len(words)) + reach * (1 + np.repeat(np.arange(len(counts)), counts))
    spaced = np.full(len(words) + reach * (len(counts) + 1), top)
    spaced[at] = pairs
    begins = np.ones(len(words), bool)
    for step in range(1, reach + 1):
        begins &= (pairs < spaced[at - step]) & (pairs <= spaced[at + step])
    begins[offsets[:-1][counts > 0]] = True
    return np.flatnonzero(begins)


@dataclass(frozen=True)
class Words:
    """The words of a block of texts: hashes, first bytes, ends, and where each text's words begin."""

    data: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    in_rows: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> Words:
        lower = tb.LOWER[data]
        starts, ends = tb.runs(tb.NOT_SPACE[lower], offsets)
        return cls(data, offsets, tb.slice_hashes(tb.prefix_sums(lower), starts, ends), starts, ends, np.searchsorted(starts, offsets))

    def pieces(self, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all pieces with the end of the last one, and a hash of each piece's words in their order."""
        first = piece_starts(self.hashes, self.in_rows, reach)
        edges = np.append(first, len(self.hashes))
        if not len(first):
            return edges, np.zeros(0, np.uint64)
        place = np.arange(len(self.hashes)) - np.repeat(first, np.diff(edges)) + 1
        return edges, tb.mixed(np.add.reduceat(tb.mixed(self.hashes + place.astype(np.uint64) * np.uint64(tb.MULTIPLIER)), first))

    def paragraphs(self, size: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word and end of each line of ``least`` words or more, their distinct shingles, and the line of each."""
        first = np.searchsorted(self.starts, np.union1d(np.flatnonzero(self.data == 0x0A), self.offsets[:-1]))
        edges = np.append(np.unique(first[first < len(self.hashes)]), len(self.hashes))
        long = np.diff(edges) >= least
        shingles, at = tb.shingle_hashes(self.hashes, edges, size)
        keep = long[at]
        return np.stack([edges[:-1], edges[1:]])[:, long], *tb.distinct_by_row(shingles[keep], (np.cumsum(long) - 1)[at[keep]])

    def places(self, spans: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The text of each span of words, and its first word, end, first character and end there."""
        rows = np.searchsorted(self.offsets, self.starts[spans[0]], side="right") - 1
        chars = np.concatenate(([0], np.cumsum((self.data & 0xC0) != 0x80)))
        before = chars[self.offsets[rows]]
        return rows, [*(spans - self.in_rows[rows]), chars[self.starts[spans[0]]] - before, chars[self.ends[spans[1] - 1]] - before]


def minhash_keys(shingles: np.ndarray, rows: np.ndarray, n: int, bands: int, width: int) -> np.ndarray:
    """One key per row and band: the smallest values of the row under ``width`` hash functions."""
    if not n:
        return np.zeros((0, bands), np.uint64)
    first = np.searchsorted(rows, np.arange(n))
    keys = np.empty((n, bands), np.uint64)
    for band in range(bands):
        key = np.full(n, band + 1, np.uint64)
        for i in range(width):
            # An odd factor and a shift give another order of the same well-spread hashes.
            factor = np.uint64((0x9E3779B97F4A7C15 * (2 * (band * width + i) + 1)) % (1 << 64) | 1)
            values = shingles * factor
            key = tb.mixed(key * np.uint64(31) + np.minimum.reduceat(values ^ (values >> np.uint64(32)), first))
        keys[:, band] = key
    return keys


def repeated_passages(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    size: int = 5,
    threshold: join.Threshold = join.Threshold(80),
    least_words: int = 20,
    reach: int = 8,
    band_rows: int = 2,
    recall: float = 0.9999,
) -> DataFrame:
    """One row per passage to remove: key, ``start``, ``stop``, ``n_words``, ``kept_<key>`` and ``kept_start``.

    ``start`` and ``stop`` count characters from 0, ``stop`` exclusive. Lines of ``least_words`` words or more are
    compared as sets of ``size``-word runs, and pieces of about twice ``reach`` words word by word, both without
    regard to the case of A-Z. What stays is the line or piece with the smallest key and place, a null key
    first; ``kept_start`` tells where the beginning of the passage is kept. Passages of fewer than ``least_words``
    words always stay. Repeats within a document count as well. Repeated rows (equal key and text) are one
    document, and rows that only share their key are several. Null and empty texts have no passages.
    """
    bands = bands_for(threshold, band_rows, recall)
    kept = join.with_origin(docs, key, text)
    place = "word long, end long, start long, stop long"
    schema = T.StructType([*kept.schema.fields[:2], *T.StructType.fromDDL(f"{place}, is_line boolean, {join.SIGNED}").fields])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, _, data, offsets in tb.blocks(batch.column(2)):
                words = Words.of(data, offsets)

                def signed(spans: np.ndarray, is_line: bool, sizes: pa.Array, ids: np.ndarray, keys: pa.Array, bins: pa.Array) -> pa.RecordBatch:
                    rows, places = words.places(spans)
                    columns = [*(x.take(pa.array(rows + low)) for x in batch.columns[:2]), *map(pa.array, places), pa.array(np.full(len(ids), is_line))]
                    return pa.RecordBatch.from_arrays([*columns, sizes, pa.array(ids.view(np.int64)), keys, bins], schema.names)

                edges, ids = words.pieces(reach)
                none = [pa.nulls(len(ids), kind) for kind in (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int8()))]
                yield signed(np.stack([edges[:-1], edges[1:]]), False, none[0], ids, *none[1:])
                spans, shingles, at = words.paragraphs(size, least_words)
                n = spans.shape[1]
                sizes, ids = join.set_ids(shingles, at, n)
                keys = minhash_keys(shingles, at, n, bands, band_rows)
                listed = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * bands), pa.array(keys.ravel().view(np.int64)))
                yield signed(spans, True, pa.array(sizes, pa.int64()), ids, listed, join.bin_counts(shingles, at, n))

    def build(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        spans, shingles, at = Words.of(data, offsets).paragraphs(size, least_words)
        return join.set_ids(shingles, at, spans.shape[1])[1], shingles, at

    signed = stored(kept.mapInArrow(sign, schema))
    # Copies of a paragraph are one set, so a common line is signed often but looked up once.
    one = signed.where("is_line").groupBy("set_id").agg(*(F.first(c).alias(c) for c in ("origin", "n_shingles", "keys", "bins")))
    groups = join.linked_sets(one, one.drop("keys"), kept, text, build, threshold)
    # Most pieces occur once. Only ids are dealt out to find the others, and then only these are sorted out.
    sets = signed.groupBy("set_id").agg(F.count("*").alias("n"))
    sets = sets.join(groups, sets["set_id"] == groups["node"], "left").where("n > 1 OR component IS NOT NULL").select("set_id", F.coalesce("component", "set_id").alias("group"))
    places = signed.select("set_id", F.struct(F.col(key).alias("key"), "origin", "word", "start").alias("place"), "end", "stop")
    places = stored(places.join(sets, "set_id").drop("set_id"))
    stays = places.groupBy("group").agg(F.min("place").alias("stays"), F.count("*").alias("places")).where("places > 1")
    goes = places.join(stays, "group").where(~F.col("place").eqNullSafe(F.col("stays")))
    goes = goes.select("place.*", "end", "stop", "stays").distinct()
    # Pieces that overlap or follow each other are one passage.
    in_text = Window.partitionBy("key", "origin").orderBy("word", "end")
    apart = F.col("word") > F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    passages = goes.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("long")).withColumn("passage", F.sum("apart").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        passages.groupBy("key", "origin", "passage")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"), (F.max("end") - F.min("word")).alias("n_words"), F.min_by("stays", F.struct("word", "stays")).alias("stays"))
        .where(F.col("n_words") >= least_words)
        .select(F.col("key").alias(key), "start", "stop", "n_words", F.col("stays.key").alias(f"kept_{key}"), F.col("stays.start").alias("kept_start"))
    )
