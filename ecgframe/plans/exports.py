"""Export jobs: WFDB records and training array shards, over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecgframe.functions import signal as sg
from ecgframe.operators import labels as L
from ecgframe.operators.lookup import small_side
from ecgframe.plans.datasets import MAX_BROADCAST_RECORDS
from ecgframe.session import output_dir
from ecgframe.sources import exports as X
from ecgframe.sources.tables import Tables


def export_wfdb(spark: SparkSession, data_dir: str, gain: float = 1000.0,
                out_dir: str | None = None) -> DataFrame:
    """Every readable waveform written as a WFDB record (format 32, gain 1000,
    baseline 0); returns the manifest of written records."""
    target = out_dir or output_dir(spark, "export_wfdb")
    return X.export_wfdb(Tables(spark, data_dir).waveforms, f"{target}/records", gain)


def export_tensor_shards(spark: SparkSession, data_dir: str, rows_per_shard: int = 256,
                         out_dir: str | None = None) -> DataFrame:
    """Sanitised signals and PTB-XL multi-hot targets written as ``.npy``
    shards; returns the key manifest (file and row of every record)."""
    t = Tables(spark, data_dir)
    targets = L.with_vocab(L.with_codes(t.ptbxl_records.select("ecg_id", "scp_codes")),
                           t.label_knowledge, "ptbxl").select(
        "ecg_id", L.multi_hot(F.col("_codes"), F.col("_vocab")).alias("target"))
    signals = t.waveforms.filter(F.col("signal").isNotNull()).select(
        "ecg_id", "fs", sg.sanitize("signal").alias("signal"))
    examples = signals.join(small_side(targets, MAX_BROADCAST_RECORDS), "ecg_id")
    target = out_dir or output_dir(spark, "export_tensor_shards")
    return X.export_tensor_shards(examples, f"{target}/shards", rows_per_shard)


EXPORT_WFDB_SQL = """
SELECT ecg_id, lpad(CAST(ecg_id AS VARCHAR), 8, '0') AS record,
       CAST(len(signal) AS INTEGER) AS n_leads,
       CAST(coalesce(list_max(list_transform(signal, lambda l: len(l))), 0) AS INTEGER)
         AS n_samples,
       CASE WHEN len(list_distinct(list_transform(signal, lambda l: len(l)))) > 1
            THEN 'padded' ELSE 'ok' END AS status
FROM waveforms WHERE signal IS NOT NULL
"""
