"""Remove every byte string of a given length that an earlier document already has.

All suffixes of the corpus, cut to ``length`` bytes, would have to be sorted to find the repeated ones. Only a
sample is: each suffix belongs to the bucket of the smallest hash among its first strings of ``GRAM``
bytes. Equal suffixes are in equal buckets wherever they stand, and neighbours mostly share one, so a
run of suffixes is one row. Rows are sorted bucket by bucket. If a run repeats as a whole, one comparison
settles all its suffixes; only where runs of a bucket differ are single suffixes sorted, each bucket by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.llm import textblocks as tb
from cabflow.llm.steps import stored

GRAM = 16
LAST = (1 << 63) - 1


def suffix_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of suffixes with one bucket: row, first suffix, number of suffixes, bucket, hash of the bytes covered."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    sums = tb.prefix_sums(data)
    at = np.arange(len(data) - GRAM + 1)
    smallest = tb.slice_hashes(sums, at, at + GRAM)
    span, wide = length - GRAM + 1, 1
    while 2 * wide <= span:
        smallest = np.minimum(smallest[:-wide], smallest[wide:])
        wide *= 2
    if span > wide:
        smallest = np.minimum(smallest[: wide - span], smallest[span - wide :])
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = np.flatnonzero(rows[: len(smallest)] == rows[length - 1 :])  # suffixes that don't leave their row
    if not len(whole):
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    bucket, row = smallest[whole], rows[whole]
    new = np.flatnonzero(np.r_[True, (bucket[1:] != bucket[:-1]) | (row[1:] != row[:-1])])
    n = np.diff(np.r_[new, len(whole)])
    first = whole[new]
    return row[new], first - offsets[row[new]], n, bucket[new], tb.slice_hashes(sums, first, first + n + length - 1)


def _keep(data: np.ndarray, starts: np.ndarray, counts: np.ndarray, length: int) -> tuple[int, int, str]:
    """Bytes removed, maximal runs of them, and the SHA-256 of the others."""
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + counts + length - 1, -1)
    gone = np.cumsum(change[:-1]) > 0
    begins, _ = tb.runs(gone, np.array([0, len(gone)]))
    return int(gone.sum()), len(begins), hashlib.sha256(data[~gone].tobytes()).hexdigest()


def without_repeats(docs: DataFrame, *, key: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """One row per document: key, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), ``kept_sha256``.

    A byte goes if it lies in a string of ``length`` bytes that also stands in a document with a smaller key.
    Texts are UTF-8 bytes, null is empty, and strings never cross documents. Removal is judged on the texts
    as given. Rows that share a key remove nothing from each other; a null key counts as the largest.
    """
    source = docs.select(F.col(key).alias("key"), F.coalesce(F.col(key).cast("long"), F.lit(LAST)).alias("id"), F.xxhash64(text).alias("tag"), F.col(text).alias("text"))
    names = ["id", "tag", "at", "n", "bucket", "run"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, _, data, offsets in tb.blocks(batch.column(2)):
                row, at, n, bucket, run = suffix_runs(data, offsets, length)
                where = pa.array(row + low)
                columns = [batch.column(0).take(where), batch.column(1).take(where), pa.array(at), pa.array(n), pa.array(bucket.view(np.int64)), pa.array(run.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names)

    runs = source.select("id", "tag", "text").mapInArrow(cut, ", ".join(f"{x} long" for x in names))
    same_run, same_bucket = Window.partitionBy("bucket", "run"), Window.partitionBy("bucket")
    # Runs that repeat as a whole are settled; the others keep their bucket, in which they are compared again.
    found = stored(
        runs.repartition("bucket")
        .withColumns({"first": F.min("id").over(same_run), "differ": F.min("run").over(same_bucket) != F.max("run").over(same_bucket)})
        .where((F.col("id") > F.col("first")) | F.col("differ"))
        .select("id", "tag", "at", "n", F.when(F.col("id") == F.col("first"), F.col("bucket")).alias("open"))
    )
    by_document = lambda rows, *names: rows.groupBy("id", "tag").agg(F.collect_list(F.struct(*names)).alias("places"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in tb.blocks(batch.column(2)):
                lists = batch.column(3).slice(low, high - low)
                row, places = np.repeat(np.arange(high - low), lists.value_lengths().to_numpy()), lists.flatten()
                at, n = (places.field(k).to_numpy() for k in (0, 1))
                ends = np.concatenate(([0], np.cumsum(n + length - 1)))
                taken = data[np.arange(ends[-1]) + np.repeat(offsets[row] + at - ends[:-1], np.diff(ends))]
                texts = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(taken)])
                ids = [batch.column(k).take(pa.array(row + low)) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([*ids, *(places.field(k) for k in range(3)), texts], ["id", "tag", "at", "n", "bucket", "bytes"])

    unsettled = source.join(by_document(found.where("open is not null"), "at", "n", "open"), ["id", "tag"])
    suffixes = (
        unsettled.select("id", "tag", "text", "places")
        .dropDuplicates(["id", "tag"])
        .mapInArrow(pieces, "id long, tag long, at long, n long, bucket long, bytes binary")
        .repartition("bucket")  # before single suffixes are made, so that only the text of runs is moved
        .select("id", "tag", "at", "bucket", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("k"))
        .select("id", "tag", (F.col("at") + F.col("k")).alias("at"), "bucket", F.xxhash64(F.substring("bytes", (F.col("k") + 1).cast("int"), F.lit(length))).alias("suffix"))
        .withColumn("first", F.min("id").over(Window.partitionBy("bucket", "suffix")))
        .where("id > first")
        .select("id", "tag", "at", F.lit(1).cast("long").alias("n"))
    )
    gone = by_document(found.where("open is null").select("id", "tag", "at", "n").union(stored(suffixes)), "at", "n")
    joined = source.join(gone, ["id", "tag"], "left").select("key", "text", "places")
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), *T.StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept_sha256 string").fields])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i in range(len(batch)):
                data, offsets = tb.buffers(batch.column(1).slice(i, 1))
                data, places = data[offsets[0] : offsets[1]], batch.column(2).slice(i, 1).flatten()
                rows.append((len(data), *_keep(data, places.field(0).to_numpy(), places.field(1).to_numpy(), length)))
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True))], schema.names)

    return joined.mapInArrow(keep, schema)
