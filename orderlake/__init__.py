"""orderlake: order ETL and shop analytics as composable Spark DataFrame operators.

Every operator takes and returns DataFrames (or writes them), so Catalyst sees one
plan per job: filters reach the Parquet scan, projections are pruned and the
physical join and aggregate strategies are left to the optimizer and to adaptive
query execution.
"""

__all__ = ["config", "schemas"]
