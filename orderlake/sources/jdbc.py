"""Database tables or queries read into the cluster through Spark's JDBC source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int = 8) -> DataFrame:
    """A table (or a ``SELECT`` wrapped as a subquery) read in parallel slices.

    With ``partition_column`` and bounds, Spark opens ``num_partitions``
    connections, each reading one range of the column; without them the read is
    a single connection.  Cap ``num_partitions`` to what the database can serve.
    """
    source = table_or_query
    if table_or_query.lstrip().lower().startswith("select"):
        source = f"({table_or_query}) AS q"
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, source, properties=props)
    return spark.read.jdbc(url, source, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions,
                           properties=props)
