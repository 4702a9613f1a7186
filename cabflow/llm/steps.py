"""Results of single steps, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cabflow.session import new_run_dir


def stored(step: DataFrame) -> DataFrame:
    """Write a step's rows as Parquet below the shared checkpoint folder and read them back.

    Like a checkpoint this cuts the lineage, but columns are compressed and later steps read only those they use.
    """
    path = new_run_dir(step.sparkSession, "step")
    step.write.option("compression", "zstd").parquet(path)
    return step.sparkSession.read.schema(step.schema).parquet(path)
