"""Projected, range-parallel reads of relational tables over JDBC."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_sql_table(spark: SparkSession, url: str, table: str, columns: Sequence[str],
                   partition_column: str, lower_bound: int, upper_bound: int,
                   num_partitions: int, properties: dict[str, str] | None = None
                   ) -> DataFrame:
    """Read only ``columns`` of ``table`` in ``num_partitions`` parallel ranges
    of ``partition_column`` (a numeric key such as a subject or study id).

    The projection is pushed into the statement each task sends, and later
    filters on the result are pushed down by Spark's JDBC source, so the
    database returns only the rows and columns the job uses. Credentials come
    from ``properties`` supplied by the caller, never from code.
    """
    query = f"(SELECT {', '.join(columns)} FROM {table}) AS projected"
    return spark.read.jdbc(url, query, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions,
                           properties=dict(properties or {}))
