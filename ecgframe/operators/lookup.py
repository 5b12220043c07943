"""Joins against dictionary tables with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dictionaries (statement, SNOMED and label tables) hold tens to hundreds of rows.
# Above this many rows the join falls back to a shuffle join chosen by Spark.
MAX_BROADCAST_ROWS = 200_000


#: Rows that are broadcast may hold this many bytes of text in all.
MAX_BROADCAST_BYTES = 32 << 20


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Return ``df`` with a broadcast hint when it has at most ``max_rows`` rows and ``max_bytes`` of text.

    Measuring a dictionary table is cheap; the check keeps one that
    unexpectedly grows, in rows or in their width, from being shipped to every executor.
    """
    n, size = df.limit(max_rows + 1).select(F.octet_length(F.to_json(F.struct(*df.columns))).alias("size")).agg(
        F.count("*"), F.sum("size")).first()
    return F.broadcast(df) if n <= max_rows and (size or 0) <= max_bytes else df


FILTER_BITS = 24


def likely_among(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``column`` may be among that of ``keys``.

    Every key sets one of 2 ** 24 bits, 2 MB for any number of keys, which are broadcast and
    looked up while ``df`` is scanned. Other rows pass by chance, more of them the
    more keys there are, so a join must follow; it then moves few rows in vain."""
    place = F.pmod(F.xxhash64(column), F.lit(1 << FILTER_BITS))
    bits = keys.select(place.alias("_at")).groupBy(F.bitmap_bucket_number("_at").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_at")).alias("_bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(at, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (df.join(F.broadcast(bits), F.bitmap_bucket_number(place) == F.col("_bucket"))
            .filter(F.getbit(byte, F.pmod(at, F.lit(8)).cast("int")) == 1).select(df.columns))


def keyed_rows(df: DataFrame, name: str = "_row") -> DataFrame:
    """``df`` with a row id, checkpointed to the shared folder so that every
    later use (and any recomputation after a lost executor) sees the same
    ids: ``monotonically_increasing_id`` alone depends on row order, which a
    shuffle upstream does not fix."""
    from ecgframe.session import shared_dir
    shared_dir(df.sparkSession)
    return df.withColumn(name, F.monotonically_increasing_id()).checkpoint(eager=True)


# Dictionaries up to this many entries are attached to rows as one map
# (looked up by scanning its keys); larger ones are joined.
MAX_INLINE_ENTRIES = 5_000


def map_each(df: DataFrame, array_col: str, dictionary: DataFrame, out: str,
             max_inline: int = MAX_INLINE_ENTRIES) -> DataFrame:
    """Add ``out`` = ``array_col`` with every element replaced by its
    ``dictionary`` value (columns key, value), or kept when unknown; order and
    repeats are kept.

    A dictionary of at most ``max_inline`` entries (checked; keys must be
    unique) becomes one map attached by a scalar subquery, so the lookup is a
    narrow projection. A larger one is joined: the arrays are exploded with
    their positions, joined on the key and gathered back per row.
    """
    n = dictionary.limit(max_inline + 1).count()
    if n <= max_inline:
        as_map = dictionary.select(F.map_from_entries(F.collect_list(
            F.struct("key", "value")))).scalar()
        staged = df.withColumn("_dict", as_map)
        looked = F.transform(array_col, lambda x: F.coalesce(
            F.try_element_at(F.col("_dict"), x), x))
        return staged.withColumn(out, looked).drop("_dict")
    keyed = keyed_rows(df)
    parts = (keyed.select("_row", F.posexplode(array_col).alias("_pos", "key"))
             .join(dictionary.select("key", "value"), "key", "left")
             .groupBy("_row")
             .agg(F.transform(F.array_sort(F.collect_list(
                 F.struct("_pos", F.coalesce("value", "key").alias("v")))),
                 lambda e: e["v"]).alias(out)))
    return (keyed.join(parts, "_row", "left")
                 .withColumn(out, F.coalesce(F.col(out), F.array().cast("array<string>")))
                 .drop("_row"))
