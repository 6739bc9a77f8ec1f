"""cyclewise: bike-share usage analytics on Spark DataFrames.

The library reads monthly usage exports (one JSON ride per line) and station
snapshot exports (one JSON snapshot per line), normalises them into typed
trips and station-state tables, and answers who rides, where and when.

Layout:

* ``cyclewise.sources``   readers and normalisers for usage files, station
  snapshots and re-delivered raw lines.
* ``cyclewise.functions`` column expressions shared by operators (time parts,
  day part, text normalisation, coordinates).
* ``cyclewise.operators`` ``DataFrame -> DataFrame`` analytics.
* ``cyclewise.plans``     jobs of ``(spark, tables_dir)`` that read the stored
  tables, run operators and, where the job owns a table, write it.
* ``cyclewise.streaming`` Structured Streaming versions of the ingest and
  running-count jobs.
"""

__version__ = "0.1.0"
