"""Tables bucketed by record key, so that joins between them move no rows.

Signals are the widest rows; joining them to record metadata that is too
large to broadcast would shuffle every signal. When both tables are written
bucketed (and sorted) by the same key into the same number of buckets, Spark
plans the join bucket by bucket without an exchange on either side. Bucketing
is kept in the session catalog, so these tables are read by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def save_bucketed(df: DataFrame, table: str, key: str, buckets: int, path: str) -> DataFrame:
    """Write ``df`` as catalog table ``table`` at ``path``, bucketed and sorted
    by ``key`` into ``buckets`` buckets; returns the table."""
    (df.write.mode("errorifexists").bucketBy(buckets, key).sortBy(key)
     .option("path", path).saveAsTable(table))
    return df.sparkSession.table(table)
