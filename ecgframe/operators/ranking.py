"""Exact, partition-independent ranks and splits.

``randomSplit`` and ``sample`` are approximate and change with partitioning;
a window ``row_number()`` without ``partitionBy`` pulls every row into one
task. The rank here is exact and distributed:

* rows are ordered by the MD5 of the seed and their key (ties by the key),
  a rule any SQL engine can repeat;
* the leading bits of that digest form buckets whose order agrees with the
  digest order, and whose contents do not depend on partitioning or sampling;
* a small aggregate gives each bucket's size, a window over the (bounded)
  bucket table turns sizes into offsets, and ``row_number`` within a bucket
  completes the rank.

The only single-task step runs over the bucket table, whose size is fixed by
``bucket_bits`` and never grows with the data. That table is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_BITS = 16  # 65,536 buckets: ~150k rows each at ten billion rows


def seeded_hash(seed: int, *keys: str | Column) -> Column:
    """Hex MD5 of ``'<seed>:<key>[:<key>...]'``: the seed picks the order.

    MD5 of the key text is computed the same way by any SQL engine, so a
    seeded order (and every split built on it) can be restated outside Spark.
    """
    texts = [(F.col(k) if isinstance(k, str) else k).cast("string") for k in keys]
    return F.md5(F.concat_ws(":", F.lit(str(int(seed))), *texts))


def _leading_bits(hex_digest: Column, bits: int) -> Column:
    """The first ``bits`` bits of a hex digest as a number (order-preserving)."""
    chars = -(-bits // 4)
    value = F.conv(F.substring(hex_digest, 1, chars), 16, 10).cast("long")
    return F.shiftright(value, 4 * chars - bits)


def hash_rank(df: DataFrame, seed: int, keys: list[str], rank_col: str = "_rank",
              total_col: str = "_n", front: Column | None = None,
              front_col: str | None = None,
              bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Add a 0-based rank in seeded-hash order (ties by ``keys``) and the row count.

    ``keys`` must identify rows. With ``front`` (a boolean column), rows where it
    is true take the first ranks, each group still in hash order, and
    ``front_col`` receives how many such rows there are.
    """
    cols = df.columns
    staged = df.withColumn("_h", seeded_hash(seed, *keys))
    bucket = _leading_bits(F.col("_h"), bucket_bits)
    if front is not None:
        staged = staged.withColumn("_front", F.when(front, 0).otherwise(1))
        bucket = F.col("_front") * (1 << bucket_bits) + bucket
        order = ["_front", "_h", *keys]
    else:
        order = ["_h", *keys]
    staged = staged.withColumn("_bucket", bucket.cast("long"))

    sizes = staged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    all_rows = Window.partitionBy()
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_bucket",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(all_rows).alias(total_col),
        *([F.sum(F.when(F.col("_bucket") < (1 << bucket_bits), F.col("_size"))
                 .otherwise(0)).over(all_rows).alias(front_col)] if front_col else []))

    in_bucket = Window.partitionBy("_bucket").orderBy(*order)
    ranked = (staged
              .withColumn("_pos", F.row_number().over(in_bucket) - 1)
              .join(F.broadcast(offsets), "_bucket"))
    extra = [total_col] + ([front_col] if front_col else [])
    return ranked.select(*cols, (F.col("_offset") + F.col("_pos")).alias(rank_col),
                         *extra)


def three_way_split(rank: Column, n_test: Column, n_val: Column) -> Column:
    """'test' for the first ``n_test`` ranks, then 'val', then 'train'."""
    return (F.when(rank < n_test, F.lit("test"))
            .when(rank < n_test + n_val, F.lit("val"))
            .otherwise(F.lit("train")))


def ratio_split(df: DataFrame, seed: int, keys: list[str], test: float = 0.1,
                val: float = 0.1, split_col: str = "split") -> DataFrame:
    """Record-level split with exact sizes: test = ceil(test*n), then
    val = ceil((n - test) * val / (1 - test)); membership by seeded hash."""
    ranked = hash_rank(df, seed, keys)
    n = F.col("_n")
    n_test = F.ceil(n * F.lit(test) - F.lit(1e-9))
    n_val = F.ceil((n - n_test) * F.lit(val) / F.lit(1.0 - test) - F.lit(1e-9))
    return (ranked.withColumn(split_col, three_way_split(F.col("_rank"), n_test, n_val))
            .drop("_rank", "_n"))


# Up to this many rows a running total is computed by one ordered window in a
# single task; beyond it the rows are range-partitioned and each partition adds
# the totals of the partitions before it.
MAX_SINGLE_TASK_ROWS = 1_000_000


def running_totals(df: DataFrame, order: list[str], values: list[str],
                   prefix: str = "_before_", partitions: int | None = None,
                   max_single_task: int = MAX_SINGLE_TASK_ROWS) -> DataFrame:
    """Add ``prefix + v`` = sum of ``v`` over all rows strictly before each row
    in the ascending order of ``order`` (which must identify rows).

    Small inputs (checked) use one global window. Larger ones are range
    partitioned and sorted once, the lineage is cut by a reliable checkpoint
    so partition membership is fixed, and each row adds the totals of the
    earlier partitions (a table with one row per partition) to its running
    total within its own partition. No task ever holds more than one range
    partition.
    """
    n = df.limit(max_single_task + 1).count()
    if n <= max_single_task:
        before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return df.select("*", *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(prefix + v)
                                for v in values])
    from ecgframe.session import shared_dir

    spark = df.sparkSession
    shared_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    totals = staged.groupBy("_part").agg(*[F.sum(v).alias("_t_" + v) for v in values])
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *[F.coalesce(F.sum("_t_" + v).over(earlier), F.lit(0))
                                       .alias("_o_" + v) for v in values])
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    out = staged.select("*", *[F.coalesce(F.sum(v).over(within), F.lit(0)).alias("_w_" + v)
                               for v in values])
    out = out.join(F.broadcast(offsets), "_part")
    return out.select(*df.columns, *[(F.col("_o_" + v) + F.col("_w_" + v)).alias(prefix + v)
                                     for v in values])


def exact_rank(df: DataFrame, order: list[str], rank_col: str = "_rank",
               max_single_task: int = MAX_SINGLE_TASK_ROWS) -> DataFrame:
    """Exact 0-based rank in the ascending order of ``order`` (a unique key)."""
    ranked = running_totals(df.withColumn("_one", F.lit(1).cast("long")), order, ["_one"],
                            max_single_task=max_single_task)
    return ranked.select(*df.columns, F.col("_before__one").alias(rank_col))


def last_k_positions(df: DataFrame, order_col: str, k: int, pos_col: str = "_from_end",
                     max_single_task: int = MAX_SINGLE_TASK_ROWS) -> DataFrame:
    """The ``k`` rows with the largest ``order_col`` (a unique numeric key) and
    their 0-based distance from the end.

    Up to ``max_single_task`` rows (checked), Spark's top-k does it: each task
    keeps k rows and one task merges them, work bounded by the row count.
    Beyond that every row is ranked from the end by range partitions with
    per-partition offsets, so no task handles more than one partition.
    """
    n = df.limit(max_single_task + 1).count()
    if n <= max_single_task:
        top = df.orderBy(F.col(order_col).desc()).limit(k)
        return top.withColumn(pos_col, F.row_number().over(
            Window.orderBy(F.col(order_col).desc())) - 1)
    staged = df.withColumn("_descending", -F.col(order_col))
    ranked = exact_rank(staged, ["_descending"], pos_col, max_single_task=0)
    return ranked.filter(F.col(pos_col) < k).drop("_descending")


def positions_in_groups(df: DataFrame, group: str, order: list[str], pos_col: str = "_pos") -> DataFrame:
    """Add each row's 0-based place in its group, in the ascending order of ``order`` (which with
    ``group`` must identify rows).

    Rows are sorted over range partitions, so a very large group spans many tasks; a
    table with one row per group and partition says how many rows of the group come before."""
    from ecgframe.session import shared_dir

    shared_dir(df.sparkSession)
    staged = (df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
              .withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True))
    part = F.shiftright("_id", 33).alias("_part")
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = staged.groupBy(group, part).agg(F.min("_id").alias("_first"), F.count("*").alias("_n")).select(
        group, "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return staged.withColumn("_part", part).join(runs, [group, "_part"]).select(
        *df.columns, (F.col("_id") + F.col("_shift")).alias(pos_col))
