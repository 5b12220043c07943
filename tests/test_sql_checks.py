"""Each job with a SQL statement of its result is compared, row for row, with
DuckDB running that SQL over the same tables (the smallest scale and the
copy with nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import math

import duckdb
import pytest

from ecgframe.plans import datasets, exports, labels, signals, splits

TABLES = ("ecg_studies", "machine_reports", "admissions", "study_labels", "ptbxl_records",
          "scp_statements", "header_files", "snomed_terms", "waveforms", "translation_log",
          "label_knowledge", "run_log", "record_files", "sph_records", "aha_codes", "cpsc_reference")


def exported_records(spark, data_dir):
    return exports.export_wfdb(spark, data_dir).drop("folder")  # a new one in every run


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def rows_of(records) -> list:
    return sorted((normalise(tuple(r)) for r in records), key=repr)


def duckdb_result(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


@pytest.mark.parametrize("min_count", [1, 3, 40])
def test_prune_rare_labels_thresholds(spark, odd_dir, min_count):
    df = labels.prune_rare_labels(spark, odd_dir, min_count)
    columns, expected = duckdb_result(odd_dir, labels.prune_rare_labels_sql(min_count))
    assert df.columns == list(columns)
    assert rows_of(df.collect()) == rows_of(expected)


@pytest.mark.parametrize("batch_size", [1, 7, 1000])
def test_count_batches_sizes(spark, odd_dir, batch_size):
    df = splits.count_batches(spark, odd_dir, batch_size)
    _, expected = duckdb_result(odd_dir, splits.count_batches_sql(batch_size))
    assert rows_of(df.collect()) == rows_of(expected)


@pytest.mark.parametrize("min_count", [50, 300])
def test_mimic_labelled_thresholds(spark, odd_dir, fresh_dir, min_count):
    df = datasets.mimic_labelled(spark, odd_dir, min_count, out_dir=fresh_dir)
    columns, expected = duckdb_result(odd_dir, datasets.mimic_labelled_sql(min_count))
    assert df.columns == list(columns)
    assert rows_of(df.collect()) == rows_of(expected)


@pytest.mark.parametrize("epoch,batch_size,shards,seed", [(0, 32, 2, 42), (3, 5, 3, 7),
                                                          (1, 1000, 1, 42)])
def test_assign_batches_parameters(spark, odd_dir, epoch, batch_size, shards, seed):
    df = splits.assign_batches(spark, odd_dir, epoch, batch_size, shards, seed)
    _, expected = duckdb_result(odd_dir, splits.assign_batches_sql(epoch, batch_size, shards,
                                                                   seed))
    assert rows_of(df.collect()) == rows_of(expected)


@pytest.mark.parametrize("rate,seed", [(0.1, 42), (0.5, 3), (1.0, 9)])
def test_downsample_parameters(spark, odd_dir, rate, seed):
    df = splits.downsample_split(spark, odd_dir, rate, seed)
    _, expected = duckdb_result(odd_dir, splits.downsample_split_sql(rate, seed))
    assert rows_of(df.collect()) == rows_of(expected)


@pytest.mark.parametrize("fraction,seed", [(0.2, 73), (0.5, 1)])
def test_split_repeats_parameters(spark, odd_dir, fraction, seed):
    df = splits.split_repeats_to_test(spark, odd_dir, fraction, seed)
    _, expected = duckdb_result(odd_dir, splits.split_repeats_to_test_sql(fraction, seed))
    assert rows_of(df.collect()) == rows_of(expected)


@pytest.mark.parametrize("min_records", [0, 5, 40])
def test_shaoxing_thresholds(spark, odd_dir, fresh_dir, min_records):
    df = datasets.shaoxing_labelled(spark, odd_dir, min_records, out_dir=fresh_dir)
    _, expected = duckdb_result(odd_dir, datasets.shaoxing_labelled_sql(min_records))
    assert rows_of(df.collect()) == rows_of(expected)


@pytest.mark.parametrize("bins", [1, 7, 100, 1200])
def test_pool_tokens_bins(spark, odd_dir, bins):
    df = signals.pool_tokens(spark, odd_dir, bins)
    _, expected = duckdb_result(odd_dir, signals.pool_tokens_sql(bins))
    assert rows_of(df.collect()) == rows_of(expected)


@pytest.mark.parametrize("min_samples", [2, 10])
def test_label_task_sizes_thresholds(spark, odd_dir, min_samples):
    df = labels.label_task_sizes(spark, odd_dir, min_samples)
    _, expected = duckdb_result(odd_dir, labels.label_task_sizes_sql(min_samples))
    assert rows_of(df.collect()) == rows_of(expected)


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir, tmp_path_factory):
    """Every table with its columns and no rows, written here."""
    folder = str(tmp_path_factory.mktemp("empty-tables"))
    for t in TABLES:
        spark.read.parquet(f"{small_dir}/{t}.parquet").limit(0).coalesce(1) \
            .write.parquet(f"{folder}/{t}.parquet")
    return folder


def test_label_task_sizes_join_path(spark, odd_dir, monkeypatch):
    from ecgframe.operators import labels as L
    monkeypatch.setattr(L, "MAX_INLINE_LABELS", 0)
    df = labels.label_task_sizes(spark, odd_dir, 2)
    _, expected = duckdb_result(odd_dir, labels.label_task_sizes_sql(2))
    assert rows_of(df.collect()) == rows_of(expected)
