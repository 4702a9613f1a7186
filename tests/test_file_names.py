"""Odd monthly file names: white space around them, and months that don't exist."""

from cabflow.plans.reconcile import out_of_period_pickups
from cabflow.sources.landing import with_file_period


def test_any_white_space_around_a_name_is_ignored(spark):
    names = spark.createDataFrame([("\tyellow_tripdata_2024-01.parquet\n",)], "file_name string")
    assert tuple(with_file_period(names).first())[1:] == (2024, 1)


def test_a_month_that_does_not_exist_has_no_pickups_out_of_it(spark):
    trips = spark.sql(
        "SELECT 'yellow_tripdata_2024-13.parquet' AS file_name, timestamp_ntz'2024-01-01 00:00:00' AS tpep_pickup_datetime"
    )
    row = out_of_period_pickups(trips).first()
    assert (row.n_rows, row.n_before, row.n_after) == (1, 0, 0)
