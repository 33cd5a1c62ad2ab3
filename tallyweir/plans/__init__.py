"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that modify state work on copies in the cluster's shared directory, so the data directory is only read.
Streaming queries run their job until all archived records are processed, then return its stored output.
Queries that can be expressed in SQL have a DuckDB reference query alongside them, which the tests compare against.
"""
