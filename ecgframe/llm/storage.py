"""Intermediate tables and small lookup structures shared by the operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecgframe.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the session's shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs the tasks it ran, never the
    steps before, and later uses read the rows instead of computing them again.
    """
    path = scratch_path(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def share(column: str, parts: int) -> Column:
    """``crc32(column as text) mod parts``: a split that any engine can repeat.
    A null value falls in part 0."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % parts, F.lit(0))


FILTER_BITS = 22


def bit_filter(hashes: DataFrame, column: str) -> np.ndarray:
    """A table of 2 ** 22 bits that has one bit set for every hash in ``column``.

    At most 2 ** 16 rows of 64 bits reach the driver however many hashes there
    are. A crowded table only lets more rows through, so it may go before an
    exact join but never replace it.
    """
    at = F.col(column).bitwiseAND((1 << FILTER_BITS) - 1)
    rows = (hashes.select(at.alias("at"))
            .groupBy(F.shiftright("at", 6).alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(at % 64 as int)))").alias("bits")).collect())
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for row in rows:
        table[row["word"]] = row["bits"]
    return table


def may_hold(table: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    """Whether the filter may hold these hashes."""
    at = hashed.astype(np.int64) & ((1 << FILTER_BITS) - 1)
    return (table[at >> 6] >> (at & 63)) & 1 == 1
