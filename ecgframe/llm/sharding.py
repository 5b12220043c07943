"""Deal documents into shards of nearly equal bytes along the order of their ids.

Splitters from a size-weighted sample of keys cut the table into many small
ranges; ranges that turn out too full are cut again by hash. The running size
over ranges, and over the rows of each, says which shard a row belongs to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ecgframe.llm.storage import documents, stored

SHARDS = 24
SAMPLED_KEYS = 8_000
#: Rows that one range should hold; a range of more than twice as many is cut again.
RANGE_ROWS = 1_000_000
#: Ranges of the first cut, whose splitters stand in the plan; the second cut has no limit.
MAX_RANGES = 1024


def _range_of(key: Column, splitters: list[int], first: int = 0) -> Column:
    """The number of splitters at or below the key, found by halving."""
    if not splitters:
        return F.lit(first)
    middle = len(splitters) // 2
    return F.when(key < splitters[middle], _range_of(key, splitters[:middle], first)).otherwise(
        _range_of(key, splitters[middle + 1:], first + middle + 1))


def _splitters(rows: DataFrame, total: int, ranges: int) -> list[int]:
    """Quantiles of a key sample in which each key's chance grows with its size.

    The sample holds about ``SAMPLED_KEYS`` keys for any table."""
    chance = F.col("size") * SAMPLED_KEYS / F.lit(float(max(total, 1)))
    draw = F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(1 << 30)) / float(1 << 30)
    place = F.row_number().over(Window.orderBy("doc_id"))
    sample = rows.filter("doc_id is not null").filter(draw < chance).select("doc_id", place.alias("place"))
    step = max(SAMPLED_KEYS // ranges, 1)
    return sorted({r["doc_id"] for r in sample.filter(F.col("place") % step == 0).select("doc_id").collect()})


def cut(rows: DataFrame, count: int, total: int, shards: int) -> DataFrame:
    """``rows`` with the ``range`` of ids and the ``part`` of it that each belongs to;
    one task can order such a part."""
    ranges = min(max(count // RANGE_ROWS, 8 * shards), MAX_RANGES)
    rows = rows.select("row", "doc_id", "size", "text_crc32", F.when(F.col("doc_id").isNull(), -1).otherwise(
        _range_of(F.col("doc_id"), _splitters(rows, total, ranges))).alias("range"))
    usual = min(max(count // ranges, RANGE_ROWS // 100), RANGE_ROWS)
    # One row for each range of the first cut. Rows of an overfull one are dealt by their own
    # number, so that equal rows are spread as well.
    parts = rows.groupBy("range").count().select(
        "range", F.when(F.col("count") > 2 * usual, F.ceil(F.col("count") / usual)).otherwise(1).alias("parts"))
    return rows.join(F.broadcast(parts), "range").withColumn("part", F.pmod(F.xxhash64("row"), F.col("parts")))


def _place(rows: DataFrame, shards: int) -> DataFrame:
    """Shard and slot of every stored row (row, doc_id, size, text_crc32)."""
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    rows = cut(rows, count, total, shards)
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    cells = (rows.groupBy("range", "part").agg(F.count("*").alias("n"), F.sum("size").alias("bytes"))
             .select("range", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
                     F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before")))
    inside = Window.partitionBy("range", "part").orderBy("doc_id", "text_crc32", "size", "row")
    middle = F.col("bytes_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) \
        - F.col("size") / 2
    placed = stored(rows.join(cells, ["range", "part"]).select(
        "row", "doc_id", "size", "text_crc32", (F.col("rows_before") + F.row_number().over(inside) - 1).alias("place"),
        F.least(F.floor(middle * shards / F.lit(float(max(total, 1)))), F.lit(shards - 1)).cast("int").alias("shard")),
        "placed")
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))  # one row for each shard
    return placed.join(F.broadcast(firsts), "shard").withColumn("slot", F.col("place") - F.col("first"))


def _sized(docs: DataFrame, *more: Column) -> DataFrame:
    """Id, size and checksum of every document under a number of its own, written once."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return stored(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"),
        (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), *more),
        "sizes")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Give every document a shard from 0 to ``shards`` - 1 and a place in it.

    ``docs`` needs doc_id and text. Returns doc_id, size (UTF-8 bytes and 8 more),
    text_crc32, law, shard, slot (gapless from 0 in each shard) and grown_shard.
    The law is ``bytes``: the sizes of two shards differ by less than two records,
    and grown_shard is null. Null ids come first, and a null text counts as empty.
    """
    return _place(_sized(docs), shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, file_rows: int = RANGE_ROWS) -> None:
    """Write the documents with all their columns into one folder for each shard.

    Folders are named ``shard=N``. Rows also get their ``slot``; files hold up to
    ``file_rows`` of them in order. Columns of ``docs`` named shard or slot are replaced.
    """
    docs = docs.drop("shard", "slot")
    rows = _sized(docs, F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("record"))
    (rows.select("row", "record").join(_place(rows, shards).select("row", "shard", "slot"), "row")
     .select("record.*", "shard", "slot")
     .repartition("shard", F.floor(F.col("slot") / file_rows)).sortWithinPartitions("shard", "slot")
     .write.option("maxRecordsPerFile", file_rows).partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards of a data folder's documents."""
    return shard_documents(documents(spark, data_dir))
