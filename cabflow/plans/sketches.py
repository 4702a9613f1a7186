"""A profile of the raw trips that reads each monthly delivery once.

For every delivery a small table keeps mergeable sketches: KLL sketches of the numeric columns and HyperLogLog
sketches of the codes. Quartiles and distinct codes of the whole raw table, or of any months, come from
merging them. Only deliveries that are new or were loaded again since are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators.profiling import QUARTILE_FRACTIONS, QUARTILE_PREFIXES
from cabflow.plans.profile import CODE_ALIASES, NUMERIC_ALIASES
from cabflow.sources.tables import table_location

#: Values a KLL sketch keeps for each of its levels: ranks are right within about 0.2 %.
RANK_SIZE = 1600
#: Registers of a HyperLogLog sketch, as a power of two: counts are right within about 2 %.
COUNT_BITS = 12
SCHEMA = ", ".join(["n_rows long", *(f"{alias} binary" for alias in (*NUMERIC_ALIASES, *CODE_ALIASES)), "state string", "file_name string"])


def delivery_states(spark: SparkSession, raw_table: str) -> DataFrame:
    """``file_name`` and ``state`` of every delivery in the raw table; the state changes when it is loaded again.

    Both come from the listing of the table's folder; no rows are read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_location(spark, raw_table))
    folder = F.element_at(F.split("path", "/"), -2)
    state = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).cast("string")
    return files.where(folder.startswith("file_name=")).groupBy(F.substring_index(folder, "=", -1).alias("file_name")).agg(state.alias("state"))


def update_sketches(spark: SparkSession, raw_table: str, path: str) -> list[str]:
    """Sketch the deliveries whose sketches below ``path`` are missing or outdated; returns their names."""
    aggs = [F.kll_sketch_agg_double(column, RANK_SIZE).alias(alias) for alias, column in NUMERIC_ALIASES.items()]
    aggs += [F.hll_sketch_agg(F.col(column).cast("string"), COUNT_BITS).alias(alias) for alias, column in CODE_ALIASES.items()]
    raw, states = spark.table(raw_table), delivery_states(spark, raw_table)
    sketched = lambda rows: rows.groupBy("file_name").agg(F.count("*").alias("n_rows"), *aggs).join(F.broadcast(states), "file_name")
    write = lambda rows, mode: rows.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("file_name").parquet(path)
    write(sketched(raw.where(F.lit(False))), "append")  # so that there is a folder to read
    known = spark.read.schema(SCHEMA).parquet(path).select("file_name", "state")
    names = sorted(r["file_name"] for r in states.join(known, ["file_name", "state"], "left_anti").collect())
    if names:
        write(sketched(raw.where(F.col("file_name").isin(names))), "overwrite")
    return names


def sketched_profile(spark: SparkSession, raw_table: str, path: str) -> DataFrame:
    """Rows, quartiles of the numeric columns and distinct codes of the whole raw table, as one row.

    Columns are named as in the profile that reads every trip. Sketches of deliveries that the raw table no longer has
    are left out. Call ``update_sketches`` first; without rows quartiles are NULL.
    """
    kept = spark.read.schema(SCHEMA).parquet(path).join(F.broadcast(delivery_states(spark, raw_table)), ["file_name", "state"], "left_semi")
    merged = kept.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        *(F.kll_merge_agg_double(alias).alias(alias) for alias in NUMERIC_ALIASES),
        *(F.hll_sketch_estimate(F.hll_union_agg(alias)).alias(alias) for alias in CODE_ALIASES),
    )
    quartiles = [
        F.when(F.kll_sketch_get_n_double(alias) > 0, F.kll_sketch_get_quantile_double(alias, F.lit(fraction))).alias(f"{prefix}_{alias}")
        for alias in NUMERIC_ALIASES
        for prefix, fraction in zip(QUARTILE_PREFIXES, QUARTILE_FRACTIONS, strict=True)
    ]
    return merged.select("total_rows", *quartiles, *CODE_ALIASES)
