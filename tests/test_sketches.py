"""The sketched profile against exact ranks and counts, and what it reads after a new delivery."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from cabflow.plans import sketches
from cabflow.plans.profile import CODE_ALIASES, NUMERIC_ALIASES, profile_cardinality
from cabflow.sources.archive import archive_raw_trips
from cabflow.sources.landing import create_raw_table
from tests.conftest import data_dir


def test_only_new_deliveries_are_read_and_estimates_hold(spark, tmp_path):
    table, path = f"raw_{uuid.uuid4().hex[:8]}", str(tmp_path / "sketches")
    create_raw_table(spark, table, str(tmp_path / "raw"))
    assert sketches.update_sketches(spark, table, path) == []
    assert sketches.sketched_profile(spark, table, path).first()["total_rows"] == 0
    raw = archive_raw_trips(spark, data_dir("sf0.01"))
    names = sorted(r[0] for r in raw.select("file_name").distinct().collect())
    load = lambda files: raw.where(F.col("file_name").isin(files)).write.insertInto(table, overwrite=True)
    load(names[:-1])
    assert sketches.update_sketches(spark, table, path) == names[:-1]
    load(names[-1:])
    assert sketches.update_sketches(spark, table, path) == names[-1:]
    load(names[:1])  # loaded again
    assert sketches.update_sketches(spark, table, path) == names[:1]
    assert sketches.update_sketches(spark, table, path) == []

    got = sketches.sketched_profile(spark, table, path).first()
    assert got["total_rows"] == raw.count()
    for alias, column in NUMERIC_ALIASES.items():
        n = raw.where(F.col(column).isNotNull()).count()
        for prefix, share in zip(sketches.QUARTILE_PREFIXES, sketches.QUARTILE_FRACTIONS, strict=True):
            value = got[f"{prefix}_{alias}"]
            below, upto = raw.agg(F.count_if(F.col(column) < value), F.count_if(F.col(column) <= value)).first()
            assert below - 0.01 * n <= share * n <= upto + 0.01 * n, (prefix, alias)
    exact = profile_cardinality(raw).first()
    for alias in CODE_ALIASES:
        assert abs(got[alias] - exact[alias]) <= 0.05 * exact[alias] + 1

    spark.sql(f"ALTER TABLE {table} DROP PARTITION (file_name = '{names[1]}')")
    create_raw_table(spark, table, str(tmp_path / "raw"))
    assert sketches.sketched_profile(spark, table, path).first()["total_rows"] == 0
