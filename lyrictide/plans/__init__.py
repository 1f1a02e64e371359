"""Named queries. Each takes a Spark session and a folder of input tables and returns a DataFrame.

Queries that write output use a new folder under ``spark.checkpoint.dir``. The files in ``sql``
contain equivalent DuckDB queries, which the tests use as reference implementations.
"""
