"""Exact Jaccard similarity join on word shingles by partitioning the universe of shingles.

A document is the set of its distinct shingles. Two sets with a Jaccard similarity of at least the
threshold differ in at most ``h`` shingles, and ``h`` follows from their sizes. A hash deals the universe
of shingles into segments; by the pigeonhole principle, sets that differ in at most ``h`` shingles agree on
some segment if there are ``h + 1`` of them, or differ by at most one shingle on some segment if there are
half as many. Documents are therefore looked up by the content of their segments, and where that is
cheaper also by the content without any one shingle. Every pair that meets is compared exactly.

Sizes are dealt into bands, each with its own segments, so that short and long documents both get
segments of a useful size. A document near the upper end of its band is also looked up in the next one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.llm import textblocks as tb
from cabflow.llm.components import connected_components
from cabflow.llm.steps import stored

#: Sizes in one band differ by this factor at most, or by the largest between similar sets.
BAND_WIDTH = 1.25
#: Bins of the counts that tell most unlike sets apart before their shingles are compared.
BINS = 256
#: Sets that share a key are told apart pair by pair up to the first number, group by group up to the
#: second. Beyond it they form one family at once, whose sets are all compared in blocks.
FEW, MANY = 7, 1 << 14
#: Bins for sets that these don't tell apart, as long ones, and how many such sets form one part of a family.
FINE_BINS, FINE_SETS = 4096, 2048
#: Shingles on either side of one block of comparisons.
BLOCK_SHINGLES = 1 << 17
#: For the cost of a plan: the chance that unrelated documents with a passage in common agree on a
#: shingle, and how many documents share such a passage.
SHARED, SHARING = 0.25, 100


@dataclass(frozen=True)
class Plan:
    """How one band of sizes is looked up. ``spare`` segments may be empty without losing a pair."""

    segments: int
    spare: int
    deletions: bool


@dataclass(frozen=True)
class Threshold:
    """Sets are similar if ``whole * intersection >= part * union``."""

    part: int
    whole: int = 100

    def differences(self, sizes: int) -> int:
        """The most shingles in which two similar sets of ``sizes`` shingles together can differ."""
        return (self.whole - self.part) * sizes // (self.whole + self.part)


def band_starts(largest: int, threshold: Threshold) -> np.ndarray:
    """The smallest size of each band, up to the one after ``largest``.

    Bands are wide enough that a set is similar to none beyond the next band.
    """
    width, starts = max(BAND_WIDTH, threshold.whole / threshold.part), [1]
    while len(starts) < 3 or starts[-3] <= largest:
        starts.append(ceil(starts[-1] * width))
    return np.array(starts)


@lru_cache(maxsize=4096)
def band_plan(low: int, high: int, threshold: Threshold) -> Plan:
    """The cheaper of the two kinds of lookup for sets of ``low`` to ``high`` shingles."""

    def plan(deletions: bool) -> tuple[float, Plan]:
        needed = threshold.differences(2 * high) + 1
        segments = ceil(needed / 2) if deletions else needed
        empty = segments * (1 - 1 / segments) ** low * (1 + low / segments * deletions)
        spare = ceil(empty + 3 * sqrt(empty)) if empty > 0.05 else 0
        segments += spare
        size = low / segments
        keys = segments * (size + 1 if deletions else 1)
        return keys * (1 + SHARING * SHARED**size), Plan(segments, spare, deletions)

    return min((plan(False), plan(True)), key=lambda x: x[0])[1]


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of a block of texts, and the row of each."""
    data = tb.LOWER[data]
    starts, ends = tb.runs(tb.NOT_SPACE[data], offsets)
    words = tb.slice_hashes(tb.prefix_sums(data), starts, ends)
    return tb.distinct_by_row(*tb.shingle_hashes(words, np.searchsorted(starts, offsets), size))


def set_ids(shingles: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The size of each row's set and a 64-bit id of its content; the id of an empty set is 0."""
    sizes = np.bincount(rows, minlength=n)
    total = np.zeros(n, np.uint64)
    np.add.at(total, rows, tb.mixed(shingles))
    return sizes, np.where(sizes > 0, tb.mixed(total + sizes.astype(np.uint64)), np.uint64(0))


def _band_keys(
    shingles: np.ndarray, rows: np.ndarray, sizes: np.ndarray, bands: np.ndarray, starts: np.ndarray, threshold: Threshold
) -> tuple[np.ndarray, np.ndarray]:
    """Lookup keys of the rows in their given bands (-1: none), and the row of each key."""
    n = len(sizes)
    plans = {int(b): band_plan(int(starts[b]), int(starts[b + 1]) - 1, threshold) for b in np.unique(bands) if b >= 0}
    field = lambda f, kind: np.array([f(plans[int(b)]) if b >= 0 else 0 for b in bands], kind)
    segments, spare, deletions = field(lambda p: p.segments, np.int64), field(lambda p: p.spare, np.int64), field(lambda p: p.deletions, bool)

    used = (bands >= 0)[rows]
    shingles, rows = shingles[used], rows[used]
    first = np.cumsum(segments) - segments
    # Not the value itself: sets that agree on a segment must not then also agree on other hashes.
    place = first[rows] + (tb.mixed(shingles ^ np.uint64(0x5851F42D4C957F2D)) % segments[rows].astype(np.uint64)).astype(np.int64)
    value = tb.mixed(shingles)
    content = np.zeros(int(segments.sum()), np.uint64)
    np.add.at(content, place, value)
    held = np.bincount(place, minlength=len(content))

    row = np.repeat(np.arange(n), segments)
    number = np.arange(len(content)) - first[row]
    label = tb.mixed((bands[row].astype(np.uint64) << np.uint64(32)) + number.astype(np.uint64) + np.uint64(1))
    # Empty segments agree for no reason, so only the few documents with more than the spare ones use them.
    small = np.bincount(row[held <= deletions[row]], minlength=n)
    empties = small > spare
    whole = (held > 0) | empties[row]
    keys, key_rows = [tb.mixed(content + label)[whole]], [row[whole]]
    if deletions.any():
        less = deletions[rows] & ((held[place] > 1) | empties[rows])
        keys.append(tb.mixed(content[place] - value + label[place])[less])
        key_rows.append(rows[less])
    return np.concatenate(keys), np.concatenate(key_rows)


def lookup_keys(shingles: np.ndarray, rows: np.ndarray, sizes: np.ndarray, threshold: Threshold) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which similar sets have at least one in common, and the row of each."""
    starts = band_starts(int(sizes.max(initial=0)), threshold)
    own = np.where(sizes > 0, np.searchsorted(starts, sizes, side="right") - 1, -1)
    # The next band's sets can be similar to those at least ``threshold`` times as large as its smallest.
    reaches = (sizes > 0) & (threshold.whole * sizes >= threshold.part * starts[own + 1])
    found = [_band_keys(shingles, rows, sizes, bands, starts, threshold) for bands in (own, np.where(reaches, own + 1, -1))]
    return np.concatenate([k for k, _ in found]), np.concatenate([r for _, r in found])


def bin_counts(shingles: np.ndarray, rows: np.ndarray, n: int, bins: int = BINS) -> pa.Array:
    """How many of each row's shingles fall into each of ``bins`` bins.

    The counts of two sets differ by no more than the sets do, so a larger difference rules a pair out.
    Counts end at 127, which can only make a difference smaller.
    """
    place = rows * bins + (tb.mixed(~shingles) % np.uint64(bins)).astype(np.int64)
    counts = np.minimum(np.bincount(place, minlength=n * bins), 127).astype(np.int8)
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * bins), pa.array(counts))


def lists(values: np.ndarray, rows: np.ndarray, n: int) -> pa.Array:
    order = np.argsort(rows, kind="stable")
    offsets = np.concatenate(([0], np.cumsum(np.bincount(rows, minlength=n)))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[order].view(np.int64)))


SIGNED = "n_shingles long, set_id long, keys array<long>, bins array<tinyint>"


def with_origin(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Key, ``origin`` and text. The origin tells rows apart, those without a key too, but not repeated rows."""
    return docs.select(key, F.xxhash64(key, text).alias("origin"), text)


def signatures(docs: DataFrame, key: str, text: str, size: int, threshold: Threshold) -> DataFrame:
    """One row per document: key, ``origin``, ``n_shingles``, ``set_id``, the ``keys`` it is looked up by and its ``bins``."""
    kept = with_origin(docs, key, text)
    schema = T.StructType([*kept.schema.fields[:2], *T.StructType.fromDDL(SIGNED).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in tb.blocks(batch.column(2)):
                shingles, rows = shingle_sets(data, offsets, size)
                sizes, ids = set_ids(shingles, rows, high - low)
                keys = lists(*lookup_keys(shingles, rows, sizes, threshold), high - low)
                yield pa.RecordBatch.from_arrays(
                    [*(x.slice(low, high - low) for x in batch.columns[:2]), pa.array(sizes, pa.int64()), pa.array(ids.view(np.int64)), keys, bin_counts(shingles, rows, high - low)],
                    schema.names,
                )

    return kept.mapInArrow(run, schema)


def set_arrays(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """The id of each text's set, all shingles, and the set that each shingle belongs to."""
    shingles, rows = shingle_sets(data, offsets, size)
    return set_ids(shingles, rows, len(offsets) - 1)[1], shingles, rows


def _sets_at(places: DataFrame, docs: DataFrame, text: str, build: Callable[..., tuple[np.ndarray, ...]], *, as_bins: bool = False) -> DataFrame:
    """Send sets with their ``shingles``, or ``as_bins`` with their fine ``bins``, to the groups that compare them.

    ``places`` has a row for each place a set is needed at: ``set_id``, its ``origin`` and whatever the group needs.
    The shingles are made again from the texts.
    """
    spot = [c for c in places.columns if c != "origin"]
    wanted = places.groupBy("origin").agg(F.collect_list(F.struct(*spot)).alias("wanted"))
    texts = docs.join(wanted, "origin").dropDuplicates(["origin"]).select(text, "wanted")
    content = T.StructType.fromDDL("bins array<tinyint>" if as_bins else "shingles array<long>")
    schema = T.StructType([*places.select(*spot).schema.fields, *content.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in tb.blocks(batch.column(0)):
                columns = batch.column(1).slice(low, high - low).flatten().flatten()
                found, shingles, rows = build(data, offsets)
                found, ids = found.view(np.int64), columns[spot.index("set_id")].to_numpy()
                order = np.argsort(found)
                at = order[np.minimum(np.searchsorted(found, ids, sorter=order), len(found) - 1)]
                if as_bins:  # only of the sets that are wanted, as there are many bins
                    used, at = np.unique(at, return_inverse=True)
                    number = np.full(len(found), -1)
                    number[used] = np.arange(len(used))
                    kept = number[rows] >= 0
                    sets = bin_counts(shingles[kept], number[rows[kept]], len(used), FINE_BINS)
                else:
                    sets = lists(shingles, rows, len(found))
                yield pa.RecordBatch.from_arrays([*columns, sets.take(pa.array(at))], schema.names)

    return texts.mapInArrow(run, schema)


def shared_keys(keyed: DataFrame) -> DataFrame:
    """The distinct (key, set_id) rows whose key belongs to two or more sets.

    Rows are dealt and sorted by key and read as a stream, so that no key is ever held as a whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros((2, 0), np.int64)  # the latest row, which the next batch may show to be shared
        told = False
        for batch in batches:
            rows = np.concatenate([last, np.stack([batch.column(i).to_numpy() for i in (0, 1)])], axis=1)
            new = np.ones(rows.shape[1], bool)
            new[1:] = (rows[:, 1:] != rows[:, :-1]).any(axis=0)
            rows = rows[:, new]
            if not rows.shape[1]:
                continue
            same = rows[0, 1:] == rows[0, :-1]
            shared = np.concatenate(([told], same)) | np.concatenate((same, [False]))
            told = bool(shared[-1])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in rows[:, :-1][:, shared[:-1]]], ["key", "set_id"])
            last = rows[:, -1:]
        if told:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in last], ["key", "set_id"])

    return keyed.repartition("key").sortWithinPartitions("key", "set_id").mapInArrow(run, "key long, set_id long")


def alike_in_group(bins: np.ndarray, sizes: np.ndarray, threshold: Threshold, leaders: np.ndarray, leads: np.ndarray) -> list[tuple[int, int]]:
    """A spanning forest of the pairs that may be similar by their bins, without those that are settled.

    ``leaders`` numbers the leader of each set (0: none), and ``leads`` tells which sets are leaders. Sets with
    the same leader are known to belong together, and leaders not to be similar to each other.
    """
    forest, left, stack = [], np.arange(len(sizes)), []
    while len(left):
        if not stack:
            stack, left = [int(left[0])], left[1:]
        at = stack.pop()
        differ = np.abs(bins[left] - bins[at]).sum(axis=1, dtype=np.int64)
        near = (threshold.whole + threshold.part) * differ <= (threshold.whole - threshold.part) * (sizes[left] + sizes[at])
        near &= ((leaders[left] != leaders[at]) | (leaders[at] == 0)) & ~(leads[left] & leads[at])
        found = left[near].tolist()
        forest += [(at, x) for x in found]
        stack += found
        left = left[~near]
    return forest


def linked_in_block(sides: np.ndarray, sizes: np.ndarray, shingles: np.ndarray, threshold: Threshold) -> list[tuple[int, int]]:
    """A spanning forest of the links among the sets of a block.

    ``shingles`` holds the sets one after the other. If the block joins two sides (0 and 1), only links
    across them count: those within a side belong to other blocks.
    """
    owners = np.repeat(np.arange(len(sizes)), sizes)
    values, columns, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    often = counts[columns] > 1  # a shingle of one set adds nothing to any intersection
    used, columns = np.unique(columns[often], return_inverse=True)
    owners = owners[often]
    left = np.flatnonzero(sides == 0)
    right = np.flatnonzero(sides == 1) if (sides == 1).any() else left
    place = np.full(len(sizes), -1)
    place_right = place.copy()
    place[left], place_right[right] = np.arange(len(left)), np.arange(len(right))
    common = np.zeros((len(left), len(right)), np.float32)
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    step = max(64, (1 << 22) // max(len(left), len(right), 1))
    for low in range(0, len(used), step):
        part = slice(*np.searchsorted(columns, (low, low + step)))
        own, col = owners[part], columns[part] - low
        a, b = np.zeros((len(left), step), np.float32), np.zeros((len(right), step), np.float32)
        for matrix, where in ((a, place), (b, place_right)):
            here = where[own] >= 0
            matrix[where[own[here]], col[here]] = 1
        common += a @ b.T
    union = sizes[left][:, None] + sizes[right][None, :] - common
    linked = threshold.whole * common.astype(np.float64) >= threshold.part * union.astype(np.float64)
    forest, seen = [], np.zeros(len(sizes), bool)
    neighbours = {0: (place, linked, right), 1: (place_right, linked.T, left)}
    for root in range(len(sizes)):
        if seen[root]:
            continue
        seen[root], stack = True, [root]
        while stack:
            at = stack.pop()
            for where, links, others in neighbours.values() if right is not left else [neighbours[0]]:
                if where[at] >= 0:
                    new = others[links[where[at]]]
                    new = new[~seen[new]]
                    seen[new] = True
                    forest += [(at, int(x)) for x in new]
                    stack += new.tolist()
    return forest


def _with_parts(members: DataFrame, parts: Column | None = None) -> DataFrame:
    """Adds ``parts``, into which a family is dealt, and the ``own`` part of a set.

    By default each part has a bounded number of shingles.
    """
    parts = members.groupBy("family").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES if parts is None else parts).alias("parts"))
    return members.join(parts, "family").withColumn("own", F.expr("pmod(xxhash64(set_id), parts)"))


def _part_pairs(dealt: DataFrame) -> DataFrame:
    """Sends each set to all pairs of its own part with an ``other`` one of its family; ``part`` numbers the pairs."""
    every = dealt.withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)")))
    return every.withColumn("part", F.least("own", "other") * F.col("parts") + F.greatest("own", "other"))


def follow_leaders(members: DataFrame, docs: DataFrame, text: str, build: Callable[..., tuple[np.ndarray, ...]], threshold: Threshold) -> DataFrame:
    """Compare the sets of each family with its first one: ``set_id``, ``family`` and ``leader``.

    ``members`` has ``set_id``, ``family``, ``origin``, ``n`` and ``first``, true for one set of each family. A leader is a
    set of the family that the set is similar to, or the set itself. In a family that fits into one part, sets that
    the first one doesn't lead get leaders in the same way, so leaders are unlike each other. In a larger family
    they have none yet (NULL). Each set is sent once, whatever the size of its family.
    """
    every = F.when(F.col("first"), F.expr("sequence(0L, parts - 1)")).otherwise(F.array("own"))
    side = F.when(F.col("first"), 0).when(F.col("parts") > 1, 2).otherwise(1)
    places = _with_parts(members).select("family", F.explode(every).alias("part"), side.alias("side"), "set_id", "origin")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, leaders = None, []
        for batch in batches:
            family, part, side, ids = (batch.column(i).to_numpy() for i in range(4))
            sizes, values = batch.column(4).value_lengths().to_numpy(), batch.column(4).flatten().to_numpy()
            ends = np.cumsum(sizes)
            leader, known = np.zeros(len(ids), np.int64), np.zeros(len(ids), bool)

            def follow(one: tuple[int, np.ndarray], left: np.ndarray) -> np.ndarray:
                """Give the leader the sets that are similar to it and return the others."""
                if not len(left):
                    return left
                own = np.concatenate([values[ends[i] - sizes[i] : ends[i]] for i in left])
                common = np.add.reduceat(np.isin(own, one[1]).astype(np.int64), np.cumsum(sizes[left]) - sizes[left])
                near = threshold.whole * common >= threshold.part * (sizes[left] + len(one[1]) - common)
                leader[left[near]], known[left[near]] = one[0], True
                return left[~near]

            edges = np.flatnonzero(np.r_[True, (family[1:] != family[:-1]) | (part[1:] != part[:-1]), True]) if len(ids) else []
            for low, high in zip(edges[:-1], edges[1:], strict=True):
                if place != (family[low], part[low]):
                    place, leaders = (family[low], part[low]), []
                left = np.arange(low, high)
                for one in leaders:
                    left = follow(one, left)
                while len(left) and side[left[0]] < 2:
                    at = left[0]
                    leader[at], known[at] = ids[at], True
                    leaders.append((ids[at], values[ends[at] - sizes[at] : ends[at]].copy()))
                    left = follow(leaders[-1], left[1:])
            once = (side > 0) | (part == 0)
            columns = pa.array(ids), pa.array(family), pa.array(leader, mask=~known)
            yield pa.RecordBatch.from_arrays([x.filter(pa.array(once)) for x in columns], ["set_id", "family", "leader"])

    sets = _sets_at(places, docs, text, build)
    return sets.repartition("family", "part").sortWithinPartitions("family", "part", "side", "set_id").mapInArrow(run, "set_id long, family long, leader long")


def _links_of_families(members: DataFrame, docs: DataFrame, text: str, build: Callable[..., tuple[np.ndarray, ...]], threshold: Threshold) -> DataFrame:
    """All links within families of sets (``set_id``, ``family``, ``origin``, ``n``), found block by block.

    Each pair of a family's parts is one block, so a family of any size spreads over many tasks.
    """
    blocks = _part_pairs(_with_parts(members)).select("set_id", "family", "origin", "part", (F.col("own") > F.col("other")).cast("int").alias("side"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        lists = table["shingles"].combine_chunks()
        sizes, ids = lists.value_lengths().to_numpy(), table["set_id"].to_numpy()
        forest = linked_in_block(table["side"].to_numpy(), sizes, lists.flatten().to_numpy(), threshold)
        return pa.table({"a": pa.array([ids[a] for a, _ in forest], pa.int64()), "b": pa.array([ids[b] for _, b in forest], pa.int64())})

    return _sets_at(blocks, docs, text, build).groupBy("family", "part").applyInArrow(compare, "a long, b long")


def linked_sets(keyed: DataFrame, signed: DataFrame, docs: DataFrame, text: str, build: Callable[..., tuple[np.ndarray, ...]], threshold: Threshold) -> DataFrame:
    """(node, component) of all sets that are similar to another one, over links of any number.

    ``keyed`` has each set's lookup ``keys``; ``signed`` has its size, bins and ``origin``, the row of ``docs`` it
    comes from. The keys are far larger than the rest, so they are dealt out once and never stored. Only
    sets that may be similar to another are compared: ``build`` makes their shingles again from the texts,
    as ``set_arrays`` does, and they go straight to the blocks where they are needed.
    """
    some = signed.where("n_shingles > 0")
    shared = shared_keys(keyed.where("n_shingles > 0").select(F.explode("keys").alias("key"), "set_id"))
    shared = stored(shared)
    counts = shared.groupBy("key").agg(
        F.count("*").alias("sets"), F.min("set_id").alias("first"), *(F.bit_xor(F.xxhash64("set_id", F.lit(i))).alias(f"mark{i}") for i in (0, 1))
    )
    # Copies with small changes share most of their keys: of keys with the same sets one is enough.
    counts = stored(counts.groupBy("sets", "first", "mark0", "mark1").agg(F.min("key").alias("key")))
    known = some.groupBy("set_id").agg(F.min("origin").alias("origin"), F.first("n_shingles").alias("n"), F.first("bins").alias("bins"))
    known = stored(known.join(shared.select("set_id").distinct(), "set_id", "left_semi"))

    differ = F.expr("aggregate(zip_with(x.bins, y.bins, (m, n) -> abs(m - n)), 0, (sum, n) -> sum + n)")

    def alike(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, leaders = table["set_id"].to_numpy(), table["leader"].to_numpy()
        bins = table["bins"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        forest = np.array(alike_in_group(bins, table["n"].to_numpy(), threshold, leaders, leaders == ids), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[forest[:, 0]], "b": ids[forest[:, 1]]})

    def joined(pairs: DataFrame, known: DataFrame) -> DataFrame:
        found = connected_components(pairs).select(F.col("node").alias("set_id"), F.col("component").alias("family"))
        return stored(known.join(found, "set_id"))

    def families(shared: DataFrame, known: DataFrame) -> DataFrame:
        """Sets that may be similar and whose ``leader`` doesn't settle it, with their ``family``."""
        pairs = (
            shared.join(counts.where(F.col("sets") <= FEW), "key")
            .groupBy("key")
            .agg(F.sort_array(F.collect_list("set_id")).alias("ids"))
            .select("ids")
            .distinct()
            .select(F.explode(F.expr("flatten(transform(ids, (a, i) -> transform(slice(ids, i + 2, size(ids)), b -> struct(a, b))))")).alias("p"))
            .select("p.a", "p.b")
            .distinct()
        )
        pairs = (
            pairs.join(known.alias("x"), F.col("a") == F.col("x.set_id"))
            .join(known.alias("y"), F.col("b") == F.col("y.set_id"))
            .where("(x.leader <> y.leader OR x.leader = 0) AND NOT (x.leader = a AND y.leader = b)")
            .where((threshold.whole + threshold.part) * differ <= (threshold.whole - threshold.part) * (F.col("x.n") + F.col("y.n")))
            .select("a", "b")
        )
        groups = shared.join(counts.where(F.col("sets").between(FEW + 1, MANY)).select("key"), "key").join(known.select("set_id", "n", "bins", "leader"), "set_id")
        pairs = pairs.union(groups.groupBy("key").applyInArrow(alike, "a long, b long"))
        many = shared.join(counts.where(F.col("sets") > MANY), "key").select(F.col("set_id").alias("a"), F.col("first").alias("b"))
        return joined(pairs.union(many), known.select("set_id", "origin", "n", "leader"))

    members = families(shared, known.withColumn("leader", F.lit(0).cast("long")))
    led = stored(follow_leaders(members.withColumn("first", F.col("set_id") == F.col("family")), docs, text, build, threshold))
    # Most families are copies with small changes, all led by one set. Only in the others further links are possible,
    # and none of them has the first set, which was compared with all.
    split = led.groupBy("family").agg(F.count_if(F.col("leader").isNull() | (F.col("leader") == F.col("set_id"))).alias("leaders")).where("leaders > 1")
    left = led.join(split, "family", "left_semi").where("set_id <> family").select("set_id", F.coalesce("leader", F.lit(0).cast("long")).alias("leader"))
    again = families(shared.join(left.select("set_id"), "set_id", "left_semi").select("key", "set_id"), stored(known.join(left, "set_id")))
    # Coarse bins can't tell long sets apart that have some passages in common. Fine ones are still far smaller than the sets.
    blocks = _part_pairs(_with_parts(again, F.count("*") / FINE_SETS)).select("set_id", "origin", "family", "part", "n", "leader")
    pairs = _sets_at(blocks, docs, text, build, as_bins=True).groupBy("family", "part").applyInArrow(alike, "a long, b long")
    again = joined(pairs, again.drop("family"))
    links = _links_of_families(again, docs, text, build, threshold)
    return connected_components(links.union(led.where("leader <> set_id").select("set_id", "leader")))


def similar_groups(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", size: int = 5, threshold: Threshold = Threshold(80)
) -> DataFrame:
    """One row per document: key, ``n_shingles`` and ``component_id``.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. A document is the
    set of its distinct runs of ``size`` words; one with fewer words is a single run, one without words
    (or with a null text) is the empty set and links with nothing. Documents link when their sets are
    similar; ``component_id`` is the smallest key that can be reached over links, including the own one.
    Rows that repeat a key stay separate rows. A null key is never the smallest, so a document gets a
    null component only if no key in its group is known. An empty table gives no rows.
    """
    keyed = signatures(docs, key, text, size, threshold)
    signed = stored(keyed.drop("keys"))
    groups = linked_sets(keyed, signed, with_origin(docs, key, text), text, lambda data, offsets: set_arrays(data, offsets, size), threshold)

    # The smallest key of each group, found over sets first so that copies never meet in one task.
    owners = signed.where("n_shingles > 0").groupBy("set_id").agg(F.min(key).alias("__owner"))
    placed = owners.join(groups, owners["set_id"] == groups["node"], "left").select(
        "set_id", "__owner", F.coalesce("component", "set_id").alias("group")
    )
    lowest = placed.groupBy("group").agg(F.min("__owner").alias("component_id"))
    named = placed.join(lowest, "group").select("set_id", "component_id")
    return (
        signed.select(key, "n_shingles", "set_id")
        .join(named, "set_id", "left")
        .select(key, "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col(key)).alias("component_id"))
    )


def one_of_each_group(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", size: int = 5, threshold: Threshold = Threshold(80)
) -> DataFrame:
    """The documents without those that are similar to one kept.

    Of each group of ``similar_groups`` the smallest key stays. Where links form a chain, its far end is not
    similar to that document, so further ones stay until each one removed is similar to one kept. Documents are
    told apart by key and text: of rows that share a key, only copies go. Rows that repeat a kept document in both stay,
    as do those without words. A null key counts as the largest.
    """
    source = with_origin(docs, key, text)
    build = lambda data, offsets: set_arrays(data, offsets, size)
    keyed = signatures(docs, key, text, size, threshold)
    signed = stored(keyed.drop("keys"))
    groups = linked_sets(keyed, signed, source, text, build, threshold)
    place = F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("key"), "origin")
    sets = stored(signed.where("n_shingles > 0").groupBy("set_id").agg(F.min(place).alias("place"), F.first("n_shingles").alias("n")))
    left = stored(sets.join(groups.select(F.col("node").alias("set_id"), F.col("component").alias("family")), "set_id").withColumn("origin", F.col("place.origin")))
    gone = []
    while not left.isEmpty():
        first = left.groupBy("family").agg(F.min(F.struct("place", "set_id")).alias("smallest"))
        members = left.join(first, "family").withColumn("first", F.col("set_id") == F.col("smallest.set_id"))
        led = stored(follow_leaders(members.select("set_id", "family", "origin", "n", "first"), source, text, build, threshold))
        gone.append(led.where("leader <> set_id").select("set_id"))
        left = stored(left.join(led.where("leader IS NULL").select("set_id"), "set_id", "left_semi"))
    stays = sets.select("set_id", F.col("place.origin").alias("stays"))
    for part in gone:
        stays = stays.join(part, "set_id", "left_anti")
    drop = signed.where("n_shingles > 0").join(stays, "set_id", "left").where("stays IS NULL OR stays <> origin").select(F.col("origin").alias("__drop")).distinct()
    return docs.join(drop, F.xxhash64(key, text) == F.col("__drop"), "left_anti")
