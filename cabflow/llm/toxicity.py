"""Toxic wording in any language: a linear model over how words begin.

Inflected languages put the same insult into many forms, so the model reads the first bytes of every word
in several lengths, hashed into a fixed number of buckets. It is a logistic regression, fitted on a bounded
sample of labelled documents, whose threshold comes from sampled documents that it was not fitted on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm import textblocks as tb

#: Word beginnings that the model reads, in bytes; a shorter word is read whole.
BEGINNINGS = (4, 6, 8)
BUCKET_BITS = 18
#: Labelled documents to learn from. More of them change the model, not what it is applied to.
EXAMPLES = 4000
#: Share of clean documents beyond the threshold that is accepted to find more toxic ones.
CLEAN_LOSS = 0.004


@dataclass(frozen=True)
class Model:
    """A text is toxic where its score is above zero."""

    weights: np.ndarray
    bias: float


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, bucket, value) for the buckets of each row. The squares of a row's values sum to one."""
    lower = tb.LOWER[data]
    starts, ends = tb.runs(tb.ALPHANUMERIC[lower], offsets)
    sums = tb.prefix_sums(lower)
    rows = np.searchsorted(offsets, starts, side="right") - 1
    hashes = [tb.slice_hashes(sums, starts, np.minimum(starts + n, ends)) + np.uint64(n) for n in BEGINNINGS]
    buckets = (np.concatenate(hashes) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    places, counts = np.unique(np.tile(rows, len(BEGINNINGS)) << BUCKET_BITS | buckets, return_counts=True)
    rows, buckets = places >> BUCKET_BITS, places & ((1 << BUCKET_BITS) - 1)
    return rows, buckets, np.sqrt(counts / np.bincount(rows, counts, len(offsets) - 1)[rows])


def scores(model: Model, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The score of each row of a block of texts."""
    rows, buckets, values = _features(data, offsets)
    return np.bincount(rows, model.weights[buckets] * values, len(offsets) - 1) + model.bias


def fit(rows: np.ndarray, buckets: np.ndarray, values: np.ndarray, toxic: np.ndarray, steps: int = 150, rate: float = 0.3) -> Model:
    """Fit on three quarters of the rows and set the threshold by the others.

    Without a toxic and a clean row in either part there is nothing to tell apart, and no text is toxic.
    """
    known = np.arange(len(toxic)) % 4 != 0
    if any(len(np.unique(toxic[part])) < 2 for part in (known, ~known)):
        return Model(np.zeros(1 << BUCKET_BITS, np.float32), -1.0)
    common = np.bincount(buckets[known[rows]], minlength=1 << BUCKET_BITS)[buckets] > 2
    rows, buckets, values = rows[common], buckets[common], values[common]
    seen = known[rows]
    r, b, v = rows[seen], buckets[seen], values[seen]
    params, first, second = (np.zeros((1 << BUCKET_BITS) + 1) for _ in range(3))  # the last one is the bias
    for step in range(1, steps + 1):
        chance = 1 / (1 + np.exp(-np.bincount(r, params[b] * v, len(toxic)) - params[-1]))
        miss = np.where(known, chance - toxic, 0) / known.sum()
        slope = np.append(np.bincount(b, miss[r] * v, 1 << BUCKET_BITS) + 1e-5 * params[:-1], miss.sum())
        first += 0.1 * (slope - first)
        second += 0.01 * (slope**2 - second)
        params -= rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-5)
    found = np.bincount(rows, params[buckets] * values, len(toxic))
    clean = found[~known & (toxic == 0)]
    return Model(params[:-1].astype(np.float32), -float(np.quantile(clean, 1 - CLEAN_LOSS, method="higher")))


def learn(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", examples: int = EXAMPLES) -> Model:
    """Fit the model on up to ``examples`` of the documents that ``labels`` (``key``, ``toxic`` 0 or 1) covers.

    The sample is chosen by a hash of the key, so it is the same in every run. Where a key repeats, one of its
    rows counts. Only word statistics of the sample reach the driver. Rows without a key or a label are left out.
    """
    known = labels.select(F.col(key).alias("key"), F.col("toxic").cast("double").alias("toxic")).dropna()
    picked = known.groupBy("key").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("key"), "key").limit(examples)
    texts = (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .join(F.broadcast(picked), "key")
        .groupBy("key", "toxic")
        .agg(F.min("text").alias("text"))
        .select(F.xxhash64("key").alias("place"), "toxic", "text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in tb.blocks(batch.column(2)):
                rows, buckets, values = _features(data, offsets)
                ends = pa.array(np.searchsorted(rows, np.arange(high - low + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (buckets.astype(np.int32), values.astype(np.float32))]
                part = batch.slice(low, high - low)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *lists], ["place", "toxic", "buckets", "values"])

    found = texts.mapInArrow(run, "place long, toxic double, buckets array<int>, values array<float>").toArrow().sort_by("place")
    flat = lambda name: found[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    sizes = np.array([len(x) for x in found["buckets"]], np.int64)
    return fit(np.repeat(np.arange(len(sizes)), sizes), flat("buckets").astype(np.int64), flat("values"), found["toxic"].to_numpy())
