"""Connected components of an edge table, computed by Spark without gathering the graph anywhere."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.session import ensure_checkpoint_dir


#: Up to so many edges (16 MB) one task is faster than any number of rounds.
FEW_EDGES = 1 << 20


def _in_one_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The components of all edges given, by passing the smallest number on until nothing changes."""
    edges = [np.stack([batch.column(i).to_numpy() for i in (0, 1)]) for batch in batches]
    nodes, ends = np.unique(np.concatenate([np.zeros((2, 0), np.int64), *edges], axis=1), return_inverse=True)
    a, b = ends.reshape(2, -1)
    lowest, before = np.arange(len(nodes)), None
    while before is None or (lowest != before).any():
        before = lowest.copy()
        least = np.minimum(lowest[a], lowest[b])
        for end in (a, b, before[a], before[b]):
            np.minimum.at(lowest, end, least)
        lowest = lowest[lowest]
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[lowest])], ["node", "component"])


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of the undirected edges ``a``, ``b`` (long); component is the smallest node.

    Each round hangs every node on the smallest neighbour of its neighbours, first upwards, then
    downwards, so paths shrink as by pointer doubling and every component ends as a star. Rounds are
    checkpointed to the shared checkpoint folder. Self-loops and repeated edges are allowed, edges with
    a null end are ignored, and no edges give no rows.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current = current.checkpoint()
    if current.count() <= FEW_EDGES:
        return current.coalesce(1).mapInArrow(_in_one_task, "node long, component long")
    state = None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # Larger neighbours move to the smallest one; then each node and its smaller neighbours do.
        current = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = current.groupBy("a").agg(F.min("b").alias("m"))
        moved = current.join(lowest, "a")
        current = (
            moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(moved.select("a", F.col("m").alias("b")))
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
