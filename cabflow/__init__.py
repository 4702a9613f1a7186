"""cabflow: load, profile, clean, summarise and check taxi trip records on Spark.

The package is split by what a piece of code knows about:

* ``cabflow.functions`` - Column expressions (time parts, speeds, shares, exact sums).
* ``cabflow.operators`` - generic DataFrame operators (rule-based cleaning,
  profiling, data checks, shares and ranks) that know nothing about taxis.
* ``cabflow.sources`` - the raw trip schema, conforming monthly files to it and
  loading them from a landing folder into a partitioned raw table.
* ``cabflow.plans`` - the taxi-trip preset: cleaning rules, the staging table,
  the marts and analytics, the 26 data checks, the layered warehouse and the
  daily refresh.
* ``cabflow.streaming`` - the same work as Structured Streaming jobs that pick
  up files as they arrive.
"""

__version__ = "0.1.0"
