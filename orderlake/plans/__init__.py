"""Runnable jobs: each takes a session and a folder of tables and returns a DataFrame.

These are the library's entry points for scheduled runs.  Each reads the tables it
needs, applies the operators with their documented defaults and returns the
result plan without collecting it.  Where a job's result can be stated in SQL,
the SQL sits beside it as a constant named for what it computes; the tests run
it with DuckDB over the same Parquet files and compare.
"""
