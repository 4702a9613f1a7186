"""Drop lines that many documents share, with an index that documents can join and leave.

The index keeps exact references: which document has which line. From them follows how many documents have a
line, and which of them keeps it. Beside them stands a cuckoo filter of the lines that are common enough
to go, dealt into shards. Lines of new documents are first looked up there, so the references are
read only for lines that may be common. When documents leave, lines that are no longer common leave the
filter too, and the documents that had lost them get them back the next time they are cleaned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.llm import textblocks as tb
from cabflow.llm.cuckoo import CuckooFilter
from cabflow.llm.steps import stored

#: Another value for each byte, which makes the second half of a line's key independent of the first.
OTHER = tb.mixed(np.arange(1, 257, dtype=np.uint64))


def split_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of each line; an empty row is one empty line."""
    breaks = np.flatnonzero(data == 0x0A)
    counts = np.diff(np.searchsorted(breaks, offsets)) + 1
    starts, ends = np.sort(np.concatenate([offsets[:-1], breaks + 1])), np.sort(np.concatenate([breaks, offsets[1:]]))
    return np.repeat(np.arange(len(counts)), counts), starts, ends


def line_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """128-bit keys of the lines without outer white space and without regard to the case of A-Z.

    Also tells which lines have at least ``least`` characters; the keys of others are not used.
    """
    solid = np.flatnonzero(tb.NOT_SPACE[data])
    first, last = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    solid = np.append(solid, len(data))
    starts, ends = solid[first], np.where(last > first, solid[last - 1] + 1, solid[first])
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    lower = tb.LOWER[data]
    halves = [tb.slice_hashes(tb.prefix_sums(x), starts, ends) for x in (lower, OTHER[lower])]
    return np.stack(halves, axis=1), characters[ends] - characters[starts] >= least


def as_binary(keys: np.ndarray) -> pa.Array:
    """Rows of an array as binary values."""
    keys = np.ascontiguousarray(keys)
    width = keys.dtype.itemsize * keys.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer(np.arange(len(keys) + 1, dtype=np.int32) * width), pa.py_buffer(keys)])


def first_half(keys: pa.Array) -> np.ndarray:
    """The first 64 bits of each line key."""
    data, offsets = tb.buffers(keys)
    return np.frombuffer(data[offsets[0] : offsets[-1]].tobytes(), np.uint64)[::2]


class LineIndex:
    """References and filters of documents' lines below ``path``, a folder that all executors share.

    Lines count from ``least_chars`` characters on, and are common if at least ``least_docs`` documents have them.
    Each call of ``add`` or ``remove`` writes a new generation: its changes to the references, and the
    filters after it. A call that fails leaves the last generation as it is. ``generation`` opens the index
    as it was after so many calls. There should be a shard for every few million common lines. Documents
    without a key or text have no lines here.
    """

    def __init__(self, spark: SparkSession, path: str, *, key: str = "doc_id", text: str = "text", least_chars: int = 20, least_docs: int = 3, shards: int = 256, generation: int = 0):
        self.spark, self.path, self.key, self.text = spark, path, key, text
        self.least_chars, self.least_docs, self.shards = least_chars, least_docs, shards
        self.generation = generation

    def _lines(self, docs: DataFrame) -> DataFrame:
        """Distinct (``line``, ``doc``) of the documents."""
        kept = docs.select(F.col(self.key).alias("doc"), F.col(self.text).alias("text")).where("doc IS NOT NULL AND text IS NOT NULL")
        least = self.least_chars

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for low, _, data, offsets in tb.blocks(batch.column(1)):
                    row, starts, ends = split_lines(data, offsets)
                    keys, long = line_keys(data, starts, ends, least)
                    yield pa.RecordBatch.from_arrays([as_binary(keys[long]), batch.column(0).take(pa.array(row[long] + low))], ["line", "doc"])

        schema = T.StructType([T.StructField("line", T.BinaryType()), kept.schema["doc"]])
        return kept.mapInArrow(run, schema).distinct()

    def _log(self) -> DataFrame:
        """All changes to the references: ``line``, ``doc``, ``has`` and the ``generation`` that wrote them."""
        parts = [self.spark.read.parquet(f"{self.path}/{i}/references").withColumn("generation", F.lit(i)) for i in range(1, self.generation + 1)]
        log = parts[0]
        for part in parts[1:]:
            log = log.unionByName(part)
        return log

    def references(self) -> DataFrame:
        """Every ``line`` and ``doc`` that has it."""
        return self._log().groupBy("line", "doc").agg(F.max_by("has", "generation").alias("has")).where("has").select("line", "doc")

    def _by_shard(self, lines: DataFrame, run: Callable[[CuckooFilter, pa.RecordBatch], Iterator[pa.RecordBatch]], end: Callable[[int, CuckooFilter], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
        """Give ``run`` the lines of each shard with its filter, batch by batch, and ``end`` the filter after the last one."""
        rows = lines.select(F.expr(f"int(pmod(xxhash64(line), {self.shards}))").alias("shard"), F.lit(None).cast("binary").alias("filter"), "line", "enters")
        if self.generation:
            filters = self.spark.read.parquet(f"{self.path}/{self.generation}/filters")
            rows = rows.union(filters.select("shard", "filter", F.lit(None).cast("binary"), F.lit(None).cast("boolean")))

        def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard, held = None, CuckooFilter()
            for batch in batches:
                numbers = batch.column(0).to_numpy()
                edges = np.flatnonzero(np.diff(numbers, prepend=-1, append=-1))
                for low, high in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                    part = batch.slice(low, high - low)
                    if numbers[low] != shard:
                        if shard is not None:
                            yield from end(shard, held)
                        shard, held = int(numbers[low]), CuckooFilter(part.column(1)[0].as_py())
                        part = part.slice(int(part.column(1)[0].is_valid))
                    if len(part):
                        yield from run(held, part)
            if shard is not None:
                yield from end(shard, held)

        return rows.repartition("shard").sortWithinPartitions("shard", F.col("filter").isNull()).mapInArrow(stream, schema)

    def _write(self, changes: DataFrame) -> None:
        """Store a generation: the changed references, and filters with the lines that became common or ceased to be."""
        following = self.generation + 1
        changes.write.parquet(f"{self.path}/{following}/references")
        log = self.spark.read.parquet(f"{self.path}/{following}/references").withColumn("generation", F.lit(following))
        if self.generation:
            log = log.unionByName(self._log())
        pairs = log.groupBy("line", "doc").agg(
            F.max_by("has", "generation").alias("has"), F.coalesce(F.expr(f"max_by(has, generation) FILTER (WHERE generation < {following})"), F.lit(False)).alias("had")
        )
        counts = pairs.groupBy("line").agg(*(F.count_if(x).alias(x) for x in ("has", "had")))
        enters, was = F.col("has") >= self.least_docs, F.col("had") >= self.least_docs
        crossing = counts.where(enters != was).select("line", enters.alias("enters"))

        def change(held: CuckooFilter, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            hashes, new = first_half(rows.column(2)), rows.column(3).to_numpy(zero_copy_only=False)
            held.remove(hashes[~new])
            held.add(hashes[new])
            return iter(())

        def result(shard: int, held: CuckooFilter) -> Iterator[pa.RecordBatch]:
            yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([bytes(held)])], ["shard", "filter"])

        self._by_shard(crossing, change, result, "shard int, filter binary").write.parquet(f"{self.path}/{following}/filters")
        self.generation = following

    def add(self, docs: DataFrame) -> None:
        """Enter the lines of documents. To replace a document, remove it first."""
        self._write(self._lines(docs).withColumn("has", F.lit(True)))

    def remove(self, docs: DataFrame) -> None:
        """Take out the documents with these keys; unknown ones are ignored."""
        if self.generation:
            gone = docs.select(F.col(self.key).alias("doc")).distinct()
            self._write(self.references().join(gone, "doc", "left_semi").select("line", "doc", F.lit(False).alias("has")))

    def _common(self, lines: DataFrame) -> DataFrame:
        """Those of the distinct lines that are common, with the document that ``keeps`` them."""

        def look_up(held: CuckooFilter, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            found = rows.column(2).filter(pa.array(held.may_contain(first_half(rows.column(2)))))
            yield pa.RecordBatch.from_arrays([found], ["line"])

        possible = self._by_shard(lines.withColumn("enters", F.lit(None).cast("boolean")), look_up, lambda *_: iter(()), "line binary")
        # Counted before the join, so that no task gets all references of a very common line.
        counts = self.references().groupBy("line").agg(F.count("*").alias("docs"), F.max("doc").alias("keeps"))
        return counts.where(F.col("docs") >= self.least_docs).join(possible, "line", "left_semi").select("line", "keeps")

    def clean(self, docs: DataFrame) -> DataFrame:
        """One row per document: key, ``text`` without common lines, ``n_lines`` before, ``n_dropped``.

        Of all documents in the index with a common line, only the one with the largest key keeps it; it
        keeps every copy. Documents need not be in the index. Null texts become empty ones and have one line.
        """
        lines = stored(self._lines(docs))
        common = stored(self._common(lines.select("line").distinct()))
        drops = lines.join(common, "line").where("doc <> keeps").groupBy("doc").agg(F.collect_list("line").alias("drops"))
        joined = docs.select(F.col(self.key).alias("key"), F.col(self.text).alias("text")).join(drops, F.col("key") == F.col("doc"), "left").select("key", "text", "drops")
        schema = T.StructType([T.StructField(self.key, docs.schema[self.key].dataType), *T.StructType.fromDDL("text string, n_lines long, n_dropped long").fields])
        least = self.least_chars

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for low, high, data, offsets in tb.blocks(batch.column(1)):
                    row, starts, ends = split_lines(data, offsets)
                    keys, long = line_keys(data, starts, ends, least)
                    listed = batch.column(2).slice(low, high - low)
                    owner = np.repeat(np.arange(high - low), np.nan_to_num(listed.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
                    with_row = lambda hashes, rows: tb.mixed(hashes + tb.mixed(rows.astype(np.uint64)))
                    gone = long & np.isin(with_row(keys[:, 0], row), with_row(first_half(listed.flatten()), owner))
                    lines, dropped = (np.bincount(x, minlength=high - low) for x in (row, row[gone]))
                    content, texts, line = data.tobytes(), [], np.cumsum(lines) - lines
                    for i in range(high - low):
                        if dropped[i]:
                            stay = line[i] + np.flatnonzero(~gone[line[i] : line[i] + lines[i]])
                            texts.append(b"\n".join(content[a:b] for a, b in zip(starts[stay].tolist(), ends[stay].tolist(), strict=True)))
                        else:
                            texts.append(content[offsets[i] : offsets[i + 1]])
                    columns = [batch.column(0).slice(low, high - low), pa.array(texts, pa.binary()).view(pa.string()), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, schema.names)

        return joined.mapInArrow(run, schema)
