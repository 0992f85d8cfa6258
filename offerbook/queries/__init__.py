"""All jobs and metrics, runnable as ``query(spark, data_dir)`` on a directory of input tables.

Queries never modify their inputs. Those that write use a new scratch directory and return the
data read back from it. Where a result can be expressed in SQL, a ``*_SQL`` constant next to the
query provides an independent DuckDB reference implementation, and the tests compare the two.
"""
