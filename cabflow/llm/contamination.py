"""Find benchmark passages in training texts with suffix arrays over shards of the training data.

A shard is a block of whole documents. Its suffixes are sorted word by word, and every test suffix is
looked up by binary search. Only suffixes that begin with known benchmark words can match, so the
others are left out of the array. The test texts are read in parts of bounded size, each sent to every
shard; the training texts never move.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.llm import textblocks as tb
from cabflow.session import ensure_checkpoint_dir

#: Bytes of benchmark text searched for in one pass.
PART_BYTES = 8 << 20

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("longest", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())]))),
    T.StructField("items", T.ArrayType(T.StringType())),
])


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a block and where each row's words begin."""
    data = tb.LOWER[data]
    starts, ends = tb.runs(tb.ALPHANUMERIC[data], offsets)
    return tb.slice_hashes(tb.prefix_sums(data), starts, ends), np.searchsorted(starts, offsets)


def _suffixes(ids: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The first words of the suffixes as byte strings, whose order is the order of the word numbers."""
    if not len(at):
        return np.zeros(0, f"S{4 * length}")
    windows = np.lib.stride_tricks.sliding_window_view(ids.astype(">u4"), length)[at]
    return np.ascontiguousarray(windows).view(f"S{4 * length}").ravel()


@dataclass
class TestSuffixes:
    """The distinct test suffixes of one length, and the places in the test texts where each begins."""

    length: int
    values: np.ndarray
    first: np.ndarray
    places: np.ndarray


@dataclass
class TestPart:
    words: np.ndarray  # sorted hashes of the known words; a word's number is its place plus one
    items: np.ndarray  # item of each place
    suffixes: list[TestSuffixes]

    @classmethod
    def of(cls, items: Sequence[str], texts: pa.Array, window: int) -> TestPart:
        data, offsets = tb.buffers(texts)
        words, starts = _words(data[offsets[0] : offsets[-1]], offsets - offsets[0])
        known = np.unique(words)
        ids = np.searchsorted(known, words) + 1
        counts = np.diff(starts)
        rows = np.repeat(np.arange(len(counts)), counts)
        left = starts[rows + 1] - np.arange(len(words))  # words from here to the end of the item
        found = []
        for length in np.unique(np.minimum(counts[counts > 0], window)):
            wanted = (np.minimum(counts, window) == length)[rows] & (left >= length)
            at = np.flatnonzero(wanted)
            values, which = np.unique(_suffixes(ids, at, int(length)), return_inverse=True)
            order = np.argsort(which, kind="stable")
            found.append(TestSuffixes(int(length), values, np.searchsorted(which[order], np.arange(len(values) + 1)), at[order]))
        return cls(known, np.asarray(items, dtype=object)[rows], found)


def _longest(hits: np.ndarray, which: np.ndarray, suffixes: TestSuffixes) -> int:
    """Words of the longest passage that stands in one test text as it does here."""
    best, before = 0, -2
    open_places = lengths = np.zeros(0, np.int64)
    for at, suffix in zip(hits.tolist(), which.tolist(), strict=True):
        places = suffixes.places[suffixes.first[suffix] : suffixes.first[suffix + 1]]
        reached = np.full(len(places), suffixes.length)
        if at == before + 1:
            _, old, new = np.intersect1d(open_places + 1, places, assume_unique=True, return_indices=True)
            reached[new] = lengths[old] + 1
        open_places, lengths, before, best = places, reached, at, max(best, int(reached.max()))
    return best


def search_shard(words: np.ndarray, offsets: np.ndarray, part: TestPart) -> dict[int, tuple[int, np.ndarray, set[str]]]:
    """For each row with a match: the longest one, a mark for each word in one, and the items matched."""
    place = np.minimum(np.searchsorted(part.words, words), max(len(part.words) - 1, 0))
    ids = np.where(part.words[place] == words, place + 1, 0) if len(part.words) else np.zeros(len(words), np.int64)
    stops = np.union1d(np.flatnonzero(ids == 0), offsets)
    stretch = stops[np.searchsorted(stops, np.arange(len(ids)), side="right")] - np.arange(len(ids))
    found: dict[int, tuple[int, np.ndarray, set[str]]] = {}
    for suffixes in part.suffixes:
        at = np.flatnonzero((stretch >= suffixes.length) & (ids > 0))
        # A run of known words reaches its own first unknown word, so every suffix here is inside its row.
        values = _suffixes(ids, at, suffixes.length)
        order = np.argsort(values, kind="stable")
        values = values[order]
        low, high = np.searchsorted(values, suffixes.values, "left"), np.searchsorted(values, suffixes.values, "right")
        n = high - low
        which = np.repeat(np.arange(len(n)), n)
        hits = at[order[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + low[which]]]
        by_place = np.argsort(hits)
        hits, which = hits[by_place], which[by_place]
        rows = np.searchsorted(offsets, hits, side="right") - 1
        for row in np.unique(rows):
            here = slice(*np.searchsorted(rows, (row, row + 1)))
            longest, marks, items = found.get(row, (0, np.zeros(offsets[row + 1] - offsets[row], bool), set()))
            for k in range(suffixes.length):
                marks[hits[here] - offsets[row] + k] = True
            for suffix in np.unique(which[here]):
                items.update(part.items[suffixes.places[suffixes.first[suffix] : suffixes.first[suffix + 1]]])
            found[int(row)] = max(longest, _longest(hits[here], which[here], suffixes)), marks, items
    return found


def _test_parts(benchmark: DataFrame, item: str, text: str, window: int, part_bytes: int) -> Iterator[TestPart]:
    rows = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), F.col(text).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // part_bytes + 1
    for i in range(parts):
        table = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == i).toArrow().combine_chunks()
        yield TestPart.of(table["item"].to_pylist(), table["text"].combine_chunks(), window)


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """``keep`` columns and what each document shares with the benchmark.

    Words are runs of letters beyond ASCII, a-z and digits, with A-Z in lower case. A passage is
    ``window`` consecutive words of an item, or the whole item if it has fewer. ``spans`` are the maximal runs
    of document words inside any passage (word numbers, end exclusive), ``longest`` the words of the
    longest verbatim match, ``items`` the sorted ids of the items matched. Null and wordless texts have
    no words and match nothing; a null item id counts as an empty one; repeated items count once.
    """
    found = docs.select(*keep, F.col(text).alias("__text"), F.lit(None).cast(FOUND).alias("__found"))
    schema, place = found.schema, len(keep)

    def search(part: TestPart):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                earlier, out = batch.column(place + 1), []
                for low, high, data, offsets in tb.blocks(batch.column(place)):
                    words, starts = _words(data, offsets)
                    matched = search_shard(words, starts, part)
                    for i, n in enumerate(np.diff(starts).tolist()):
                        before = earlier[low + i].as_py() or {"longest": 0, "spans": [], "items": []}
                        if i in matched:
                            longest, marks, items = matched[i]
                            for span in before["spans"]:
                                marks[span["start"] : span["stop"]] = True
                            spans = [{"start": a, "stop": b} for a, b in np.stack(tb.runs(marks, np.array([0, n])), 1).tolist()]
                            before = {"longest": max(longest, before["longest"]), "spans": spans, "items": sorted(items.union(before["items"]))}
                        out.append({"n_words": n, **before})
                if out:
                    columns = [*batch.columns[: place + 1], pa.array(out, batch.schema.field(place + 1).type)]
                    yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

        return run

    for i, part in enumerate(_test_parts(benchmark, item, item_text, window, part_bytes)):
        if i:  # one part's arrays at a time in each worker
            ensure_checkpoint_dir(docs.sparkSession)
            found = found.checkpoint()
        found = found.mapInArrow(search(part), schema)
    return found.select(*keep, "__found.*")


def without_passages(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that share no passage with the benchmark, with all their columns."""
    packed = docs.select(F.struct("*").alias("__row"), F.col(options.pop("text", "text")).alias("text"))
    return find_passages(packed, benchmark, keep=["__row"], **options).where(F.size("spans") == 0).select("__row.*")
