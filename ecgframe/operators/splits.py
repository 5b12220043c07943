"""Train / validation / test assignment, batching and record sampling.

All sizes are exact and all memberships are seeded and independent of
partitioning (see ``ecgframe.operators.ranking``). Patients with many
records are handled by aggregate-then-join (skew-split by AQE) rather than
by windows partitioned on the patient, which would put a hot patient's rows
into one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecgframe.operators.ranking import exact_rank, hash_rank, last_k_positions, three_way_split
from ecgframe.session import scratch_path


def split_by_fold(df: DataFrame, test_fold: int = 10, val_fold: int | None = None,
                  fold_col: str = "strat_fold", split_col: str = "split") -> DataFrame:
    """Test = the given fold, optional validation fold, train = the rest."""
    split = F.when(F.col(fold_col) == test_fold, F.lit("test"))
    if val_fold is not None:
        split = split.when(F.col(fold_col) == val_fold, F.lit("val"))
    return df.withColumn(split_col, split.otherwise(F.lit("train")))


def flag_repeat_patients(records: DataFrame, patient: str = "patient_id") -> DataFrame:
    """Add n_records (rows of the same patient) and repeat = n_records > 1.

    The counts are written to the shared folder first: joined to a table that is read,
    not to an aggregate, the rows of a very frequent patient can be split over tasks."""
    spark = records.sparkSession
    counts = records.groupBy(patient).agg(F.count(F.lit(1)).alias("n_records"))
    path = scratch_path(spark, "patient-counts")
    counts.write.parquet(path)
    counts = spark.read.schema(counts.schema).parquet(path)
    return (records.join(counts, patient)
            .withColumn("repeat", F.col("n_records") > 1))


def split_repeats_to_test(records: DataFrame, fraction: float = 0.2, seed: int = 73,
                          key: str = "ecg_id", patient: str = "patient_id") -> DataFrame:
    """All records of repeat patients are test; single-record patients top test
    up to int(fraction * n) records, chosen by seeded hash."""
    flagged = flag_repeat_patients(records.select(key, patient), patient)
    ranked = hash_rank(flagged, seed, [key], front=F.col("repeat"), front_col="_r")
    n_test = F.greatest(F.col("_r"), F.floor(F.col("_n") * F.lit(fraction)))
    split = F.when(F.col("_rank") < n_test, "test").otherwise("train")
    return ranked.select(key, split.alias("split"))


def split_by_patient(rows: DataFrame, seed: int = 42, train: float = 0.9,
                     val: float = 0.95, patient: str = "subject_id") -> DataFrame:
    """Patients ranked by seeded hash: ranks < int(train*n) train, < int(val*n)
    val, the rest test; every row takes its patient's split."""
    manifest = patient_split_manifest(rows, seed, train, val, patient)
    return rows.join(manifest, patient)


def patient_split_manifest(rows: DataFrame, seed: int = 42, train: float = 0.9,
                           val: float = 0.95, patient: str = "subject_id") -> DataFrame:
    """(patient, split) for the distinct patients of ``rows``."""
    patients = rows.select(patient).distinct()
    ranked = hash_rank(patients, seed, [patient])
    n = F.col("_n")
    split = (F.when(F.col("_rank") < F.floor(n * F.lit(train)), "train")
             .when(F.col("_rank") < F.floor(n * F.lit(val)), "val").otherwise("test"))
    return ranked.select(patient, split.alias("split"))


def patient_leaks(records: DataFrame, patient: str = "patient_id", split_col: str = "split",
                  groups: tuple[str, ...] = ("dataset",)) -> DataFrame:
    """Records and patients of each evaluation split, and how many of them belong to
    patients who also have training records: (*groups, split, n_records, n_patients,
    leaked_records, leaked_patients). Rows are counted per patient first, so a very
    frequent patient costs one row per task in the shuffle."""
    per_patient = records.groupBy(*groups, patient, split_col).agg(F.count("*").alias("_n"))
    trained = F.max(F.when(F.col(split_col) == "train", 1).otherwise(0))
    splits = per_patient.groupBy(*groups, patient).agg(
        trained.alias("_trained"), F.collect_list(F.struct(split_col, "_n")).alias("_splits"))
    rows = (splits.select(*groups, "_trained", F.explode("_splits").alias("_s"))
            .select(*groups, "_trained", "_s.*").filter(F.col(split_col) != "train"))
    return rows.groupBy(*groups, split_col).agg(
        F.sum("_n").alias("n_records"), F.count("*").alias("n_patients"),
        F.sum(F.col("_n") * F.col("_trained")).alias("leaked_records"),
        F.sum("_trained").cast("bigint").alias("leaked_patients"))


def downsample(records: DataFrame, rate: float, seed: int, key: str = "ecg_id") -> DataFrame:
    """Exactly int(n * rate) rows without replacement, chosen by seeded hash."""
    if not 0 < rate <= 1:
        raise ValueError("rate must be in (0, 1]")
    ranked = hash_rank(records, seed, [key])
    return (ranked.filter(F.col("_rank") < F.floor(F.col("_n") * F.lit(float(rate))))
            .drop("_rank", "_n"))


def epoch_seed(seed: int, epoch: int) -> int:
    """The seed of one epoch's order, derived from the run seed."""
    return (int(seed) * 1_000_003 + int(epoch)) & 0x7FFFFFFF


def assign_batches(records: DataFrame, epoch: int, batch_size: int, shards: int,
                   seed: int = 0, key: str = "ecg_id", drop_last: bool = True) -> DataFrame:
    """Per-epoch seeded order p; shard = p mod shards; batch = (p div shards) div
    batch_size; with ``drop_last`` each shard's last partial batch is left out."""
    ranked = hash_rank(records.select(key), epoch_seed(seed, epoch), [key])
    return _in_batches(ranked, F.lit(int(epoch)), F.col("_rank"), F.col("_n"), batch_size, shards, key, drop_last)


def _in_batches(rows: DataFrame, epoch: Column, p: Column, n: Column, batch_size: int, shards: int, key: str,
                drop_last: bool) -> DataFrame:
    """(key, epoch, shard, batch) of rows that stand at place ``p`` of ``n``."""
    shard = F.pmod(p, F.lit(shards))
    q = F.floor(p / shards)
    shard_size = F.floor((n - shard + (shards - 1)) / shards)
    out = rows.select(key, epoch.alias("epoch"), shard.cast("int").alias("shard"),
                        F.floor(q / batch_size).cast("int").alias("batch"),
                        q.alias("_q"), shard_size.alias("_size"))
    if drop_last:
        out = out.filter(F.col("_q") < F.floor(F.col("_size") / batch_size) * batch_size)
    return out.drop("_q", "_size")


#: Steps of a permutation; each one exchanges about half of all places in pairs.
PERMUTATION_STEPS = 48


def permuted(place: Column, n: int, seed: int) -> Column:
    """Another place from 0 to n - 1 for each such place: a permutation picked by the seed.

    A step pairs every place x with k - x (mod n) and lets a hash of the pair decide whether the two change
    places (the swap-or-not shuffle of Hoang, Morris and Rogaway), so no row needs to know of any other."""
    keys = [int(hashlib.md5(f"{seed}:{step}".encode()).hexdigest(), 16) % max(n, 1) for step in range(PERMUTATION_STEPS)]
    steps = F.array(*[F.struct(F.lit(k).cast("bigint").alias("k"), F.lit(i).alias("i")) for i, k in enumerate(keys)])

    def step(x: Column, s: Column) -> Column:
        partner = F.pmod(s["k"] - x, F.lit(max(n, 1)))
        return F.when(F.xxhash64(F.greatest(x, partner), s["k"], s["i"]) % 2 == 0, partner).otherwise(x)

    return F.aggregate(steps, place.cast("bigint"), step)


def index_records(records: DataFrame, path: str, key: str = "ecg_id") -> DataFrame:
    """Number the records from 0 (``place``) and store them at ``path``, for ``epoch_batches``."""
    exact_rank(records.select(key), [key], "place").write.mode("errorifexists").parquet(path)
    return records.sparkSession.read.parquet(path)


def epoch_batches(indexed: DataFrame, n: int, epochs: Iterable[int], batch_size: int, shards: int, seed: int = 0,
                  key: str = "ecg_id", drop_last: bool = True) -> DataFrame:
    """The batches of ``assign_batches`` for some epochs, out of ``n`` indexed records.

    An epoch's order is a permutation of the stored places, so it takes no shuffle and no sort."""
    orders = F.array(*[F.struct(F.lit(int(e)).alias("epoch"), permuted(F.col("place"), n, epoch_seed(seed, e)).alias("p"))
                       for e in epochs])
    rows = indexed.select(key, F.explode(orders).alias("o"))
    return _in_batches(rows, F.col("o.epoch"), F.col("o.p"), F.lit(n), batch_size, shards, key, drop_last)


def count_batches(split_rows: DataFrame, batch_size: int, split_col: str = "split",
                  drop_last_splits: tuple[str, ...] = ("train",)) -> DataFrame:
    """Examples and batches per split; listed splits drop the last partial batch."""
    counts = split_rows.groupBy(split_col).agg(F.count(F.lit(1)).alias("n_examples"))
    n = F.col("n_examples")
    batches = F.when(F.col(split_col).isin(*drop_last_splits), F.floor(n / batch_size)) \
        .otherwise(F.ceil(n / batch_size))
    return counts.withColumn("n_batches", batches.cast("long"))


def holdout_pool(file_name: Column) -> Column:
    """Records whose file number ends in 0 form the hold-out pool."""
    return F.pmod(file_name, F.lit(10)) == 0


def tail_holdout(studies: DataFrame, n_test: int = 5000, n_val: int = 5000,
                 mark_unused: bool = False, key: str = "study_id",
                 file_col: str = "file_name") -> DataFrame:
    """Train when the file number does not end in 0. In the pool, ordered by
    key, the last ``n_test`` are test and the ``n_val`` before them val; earlier
    pool rows are train, or 'unused' with ``mark_unused``.

    The tail is a distributed top-k bounded by n_test + n_val rows, joined back
    as a broadcast.
    """
    pool = studies.filter(holdout_pool(F.col(file_col))).select(key)
    tail = last_k_positions(pool, key, n_test + n_val, "_from_end")
    pos = F.col("_from_end")
    split = (F.when(~holdout_pool(F.col(file_col)), F.lit("train"))
             .when(pos.isNull(), F.lit("unused" if mark_unused else "train"))
             .when(pos < n_test, F.lit("test")).otherwise(F.lit("val")))
    return (studies.join(F.broadcast(tail), key, "left")
            .withColumn("split", split).drop("_from_end"))


def complement(df: DataFrame, subset: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key is not in ``subset`` (EXCEPT on the key)."""
    return df.join(subset.select(key), key, "left_anti")


def union_corpora(*frames: DataFrame) -> DataFrame:
    """UNION ALL by column name; missing columns become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


__all__ = ["split_by_fold", "flag_repeat_patients", "split_repeats_to_test",
           "split_by_patient", "patient_split_manifest", "patient_leaks", "downsample", "assign_batches",
           "permuted", "index_records", "epoch_batches",
           "count_batches", "tail_holdout", "three_way_split", "complement",
           "union_corpora"]
