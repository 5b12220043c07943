"""Writers for training readers and other tools: WFDB records and array shards.

Files are written from the executors through ``pyarrow.fs``, so the target
may be any file system Arrow reaches (local, HDFS, S3). A job's files appear together
when all of its tasks are done (see ``committed``), and the manifest says where each record lies.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource
from pyspark.sql.types import StructType

from ecgframe.functions import signal as sg
from ecgframe.session import cap_arrow_batches
from ecgframe.sources.committed import FolderWriter, read_manifest

WFDB_MISSING_32 = -(2 ** 31)  # format 32 marks a missing sample with its minimum value
MANIFEST_WFDB = "ecg_id long, record string, n_leads int, n_samples int, status string, folder string"
MANIFEST_SHARDS = "ecg_id long, fs int, row int, n_leads int, n_samples int, file string, folder string"


def _filesystem(root: str):
    from pyarrow import fs as pafs
    return pafs.FileSystem.from_uri(root)


def wfdb_header(record: str, fs: int, leads: list[str], counts: np.ndarray, gain: float) -> str:
    """Header text of a format-32 record: one line per signal with gain,
    baseline 0, units mV, first value and 16-bit checksum."""
    n_sig, n_samp = counts.shape
    lines = [f"{record} {n_sig} {fs} {n_samp}"]
    for i, name in enumerate(leads):
        col = counts[i]
        valid = col[col != WFDB_MISSING_32]
        first = int(col[0]) if n_samp else 0
        checksum = int(np.int64(valid.astype(np.int64).sum()) & 0xFFFF)
        if checksum >= 0x8000:
            checksum -= 0x10000
        lines.append(f"{record}.dat 32 {gain:g}(0)/mV 32 0 {first} {checksum} 0 {name}")
    return "\n".join(lines) + "\n"


class WfdbWriter(FolderWriter):
    """Each waveform as a header and a sample file in format 32."""

    manifest = [("ecg_id", pa.int64()), ("record", pa.string()), ("n_leads", pa.int32()), ("n_samples", pa.int32()),
                ("status", pa.string())]

    def __init__(self, options: dict[str, str]):
        super().__init__(options)
        self.gain = float(options["gain"])

    def files_of(self, batches: Iterator[pd.DataFrame], put: Callable[[str, bytes], None]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for ecg_id, fs, names, counts in zip(pdf["ecg_id"], pdf["fs"], pdf["lead_names"],
                                                 pdf["counts"]):
                record = f"{int(ecg_id):08d}"
                leads = [np.asarray(x, dtype=np.int64) for x in counts]
                width = max((x.size for x in leads), default=0)
                mat = np.full((len(leads), width), WFDB_MISSING_32, dtype=np.int64)
                for i, x in enumerate(leads):
                    mat[i, :x.size] = x
                names = list(names)[:len(leads)] + [f"ch{i}" for i in range(len(names), len(leads))]
                put(f"{record}.hea", wfdb_header(record, int(fs), names, mat, self.gain).encode())
                put(f"{record}.dat", mat.T.astype("<i4").tobytes())
                status = "ok" if all(x.size == width for x in leads) else "padded"
                out.append((int(ecg_id), record, len(leads), width, status))
            yield pd.DataFrame(out, columns=[name for name, _ in self.manifest])


class _Sink(DataSource):
    """A data source that is only written to."""

    writer_class: type[FolderWriter]

    def writer(self, schema: StructType, overwrite: bool) -> FolderWriter:
        return self.writer_class(self.options)


class WfdbSink(_Sink):
    writer_class = WfdbWriter

    @classmethod
    def name(cls) -> str:
        return "wfdb_records"


def _save(df: DataFrame, sink: type[_Sink], out_root: str, schema: str, **options: object) -> DataFrame:
    df.sparkSession.dataSource.register(sink)
    df.write.format(sink.name()).mode("append").options(**options).save(out_root)
    return read_manifest(df.sparkSession, out_root, schema)


def export_wfdb(waveforms: DataFrame, out_root: str, gain: float = 1000.0) -> DataFrame:
    """Write every readable waveform as a WFDB record (``.hea`` + ``.dat``,
    format 32, gain ``gain``, baseline 0). Samples are quantised in the JVM
    first; leads cut short are padded with the format's missing value.
    Returns the manifest of written records: each is named ``record`` in ``folder`` below ``out_root``."""
    cap_arrow_batches(waveforms.sparkSession)
    counts = waveforms.filter(F.col("signal").isNotNull()).select(
        "ecg_id", "fs", "lead_names", sg.quantize("signal", gain).alias("counts"))
    return _save(counts, WfdbSink, out_root, MANIFEST_WFDB, gain=gain)


def read_wfdb_record(root: str, record: str) -> tuple[dict, np.ndarray]:
    """Read back one format-32 record written by ``export_wfdb``:
    (header fields, physical samples as (leads, samples) float64, NaN missing)."""
    filesystem, base = _filesystem(root)
    with filesystem.open_input_stream(f"{base}/{record}.hea") as f:
        lines = f.read().decode().strip().split("\n")
    _, n_sig, fs, n_samp = lines[0].split()
    gains = [float(line.split()[2].split("(")[0]) for line in lines[1:]]
    with filesystem.open_input_stream(f"{base}/{record}.dat") as f:
        raw = np.frombuffer(f.read(), dtype="<i4").reshape(int(n_samp), int(n_sig)).T
    phys = np.where(raw == WFDB_MISSING_32, np.nan, raw / np.asarray(gains)[:, None])
    return {"fs": int(fs), "lead_names": [line.split()[-1] for line in lines[1:]],
            "gains": gains}, phys


def _npy_bytes(array: np.ndarray) -> bytes:
    buf = io.BytesIO()
    np.save(buf, array, allow_pickle=False)
    return buf.getvalue()


def _put_shard(put: Callable[[str, bytes], None], fs: int, number: int, rows: pd.DataFrame) -> pd.DataFrame:
    """Write one shard's arrays; returns its rows of the manifest."""
    leads = [[np.asarray(x, dtype=np.float32) for x in s] for s in rows["signal"]]
    lengths = np.full((len(leads), max((len(s) for s in leads), default=0)), -1, dtype=np.int32)
    for r, s in enumerate(leads):
        lengths[r, :len(s)] = [x.size for x in s]
    signals = np.zeros((*lengths.shape, max(int(lengths.max(initial=0)), 0)), dtype=np.float32)
    for r, s in enumerate(leads):
        for i, x in enumerate(s):
            signals[r, i, :x.size] = x
    targets = np.asarray([np.asarray(t, dtype=np.int8) for t in rows["target"]])
    file = f"fs={fs}/shard-{number:05d}"
    for name, array in (("signals", signals), ("lengths", lengths), ("targets", targets),
                        ("ids", rows["ecg_id"].to_numpy(np.int64))):
        put(f"{file}-{name}.npy", _npy_bytes(array))
    return pd.DataFrame({
        "ecg_id": rows["ecg_id"].astype("int64"), "fs": fs, "row": np.arange(len(rows), dtype=np.int32),
        "n_leads": [len(s) for s in leads], "n_samples": lengths.max(axis=1, initial=0), "file": file})


class ShardWriter(FolderWriter):
    """Signals and targets of the rows of each sampling rate, stacked into arrays."""

    manifest = [("ecg_id", pa.int64()), ("fs", pa.int32()), ("row", pa.int32()), ("n_leads", pa.int32()),
                ("n_samples", pa.int32()), ("file", pa.string())]

    def __init__(self, options: dict[str, str]):
        super().__init__(options)
        self.rows = int(options["rows"])

    def files_of(self, batches: Iterator[pd.DataFrame], put: Callable[[str, bytes], None]) -> Iterator[pd.DataFrame]:
        waiting, number = {}, 0
        for pdf in batches:
            for fs, rows in pdf.groupby("fs"):
                rows = pd.concat([waiting[fs], rows]) if fs in waiting else rows
                while len(rows) >= self.rows:
                    yield _put_shard(put, int(fs), number, rows.iloc[:self.rows])
                    rows, number = rows.iloc[self.rows:], number + 1
                waiting[fs] = rows
        for fs, rows in waiting.items():
            if len(rows):
                yield _put_shard(put, int(fs), number, rows)
                number += 1


class ShardSink(_Sink):
    writer_class = ShardWriter

    @classmethod
    def name(cls) -> str:
        return "tensor_shards"


def export_tensor_shards(examples: DataFrame, out_root: str, rows_per_shard: int = 256
                         ) -> DataFrame:
    """Write (signal, target) examples as ``.npy`` shards, one folder per
    sampling rate in each task's folder: ``shard-N-signals.npy`` (rows, leads, samples) float32 with
    zero padding, ``shard-N-lengths.npy`` (rows, leads) with each lead's length
    (-1: no such lead), ``shard-N-targets.npy`` (rows, labels) int8 and
    ``shard-N-ids.npy``. Each task writes the rows that it reads, at most
    ``rows_per_shard`` to a shard, so no signal is shuffled. Returns the key
    manifest: which row of which ``file`` in ``folder`` holds each record."""
    cap_arrow_batches(examples.sparkSession)
    return _save(examples.select("ecg_id", "fs", "signal", "target"), ShardSink, out_root, MANIFEST_SHARDS,
                 rows=rows_per_shard)
