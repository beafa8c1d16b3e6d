"""Predefined queries over a directory of tables. Each takes ``(spark, data_dir)`` and returns a flat DataFrame.

The input directory is never modified: a query that runs a job uses a working copy on the cluster's shared
storage and reads its result from there. Where a query can be expressed in SQL, an accompanying
``<QUERY>_SQL`` constant holds the DuckDB equivalent, and the tests compare the two results.
"""
