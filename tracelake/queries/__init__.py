"""Predefined queries. Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

Queries run operators and jobs on the standard tables with default settings. Jobs write to a new directory under
the session's shared directory. Each `_SQL` constant is a DuckDB reference implementation of the preceding query
and is not designed to scale; the tests compare the two.
"""
