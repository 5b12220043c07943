"""WFDB archives as a Spark data source, to read some records out of very many.

``spark.read.format("wfdb").load(folder)`` gives one row per record. Its tasks are planned
from the names of the records alone. A filter on ``record`` reaches the source, which
then opens the files of those records only and, for equality, lists no folder. With a schema of fewer
columns, what they don't need is not read: without ``signal`` and ``status`` no sample file is opened.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, StringStartsWith
from pyspark.sql.types import StructType

from ecgframe.sources.wfdb import SIGNALS_SCHEMA, decoded, nested
from ecgframe.sources.wfdb_format import parse_header_text

INDEX_FILE = "RECORDS"
BATCH_RECORDS = 64
_TYPES = {"record": pa.string(), "fs": pa.int32(), "lead_names": pa.list_(pa.string()), "status": pa.string(),
          "error": pa.string()}


def open_file(filesystem, path: str) -> bytes:
    with filesystem.open_input_stream(path) as f:
        return f.read()


def _exists(filesystem, path: str) -> bool:
    from pyarrow import fs as pafs
    return filesystem.get_file_info(path).type == pafs.FileType.File


class WfdbReader(DataSourceReader):
    """Reads the records below a folder; ``recordsPerTask`` of them to a task."""

    def __init__(self, options: dict[str, str], schema: StructType):
        self.root, self.size = options["path"], int(options.get("recordsPerTask", "256"))
        self.columns = schema.names
        self.wanted: set[str] | None = None
        self.prefix = ""

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if getattr(f, "attribute", None) == ("record",) and isinstance(f, (EqualTo, In)):
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted = values if self.wanted is None else self.wanted & values
                continue
            if isinstance(f, StringStartsWith) and f.attribute == ("record",) and len(f.value) > len(self.prefix):
                self.prefix = f.value
            yield f

    def _listed(self, filesystem, base: str, folder: str = "") -> Iterator[str]:
        """Record names from the folder's index, as archives carry it, else from the names of its files."""
        from pyarrow import fs as pafs
        if _exists(filesystem, f"{base}/{folder}{INDEX_FILE}"):
            for line in open_file(filesystem, f"{base}/{folder}{INDEX_FILE}").decode().split():
                if line.endswith("/"):
                    yield from self._listed(filesystem, base, folder + line)
                else:
                    yield folder + line
            return
        inside = folder or self.prefix.rpartition("/")[0]
        found = filesystem.get_file_info(pafs.FileSelector(f"{base}/{inside}".rstrip("/"), recursive=True, allow_not_found=True))
        yield from (f.path[len(base) + 1:-4] for f in found if f.path.endswith(".hea"))

    def partitions(self) -> Sequence[InputPartition]:
        from pyarrow import fs as pafs
        filesystem, base = pafs.FileSystem.from_uri(self.root)
        names = self.wanted if self.wanted is not None else self._listed(filesystem, base.rstrip("/"))
        names = sorted({n for n in names if n is not None and n.startswith(self.prefix)})
        # Without a record there is one empty task, as a source must have one.
        return [InputPartition(names[i:i + self.size]) for i in range(0, len(names), self.size)] or [InputPartition([])]

    def _row(self, filesystem, base: str, name: str) -> tuple | None:
        if not _exists(filesystem, f"{base}/{name}.hea"):
            return None
        header = open_file(filesystem, f"{base}/{name}.hea")
        if not {"signal", "status", "error"} & set(self.columns):
            try:
                found = parse_header_text(header.decode("utf-8", "replace"))
                if not found["segments"]:
                    return name, found["fs"], [s["name"] for s in found["signals"]], None, None, None
            except Exception:  # read as a whole below, which reports the fault
                pass
        folder = f"{base}/{name}".rpartition("/")[0]
        return decoded(name, header, lambda file: open_file(filesystem, f"{folder}/{file}"))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs as pafs
        filesystem, base = pafs.FileSystem.from_uri(self.root)
        for at in range(0, len(partition.value), BATCH_RECORDS):
            rows = [self._row(filesystem, base.rstrip("/"), name) for name in partition.value[at:at + BATCH_RECORDS]]
            rows = [r for r in rows if r is not None]
            columns = dict(zip(("record", "fs", "lead_names", "signal", "status", "error"), zip(*rows) if rows else [()] * 6))
            yield pa.record_batch({c: nested(columns[c]) if c == "signal" else pa.array(columns[c], _TYPES[c])
                                   for c in self.columns})


class WfdbSource(DataSource):
    """WFDB records below ``path``."""

    @classmethod
    def name(cls) -> str:
        return "wfdb"

    def schema(self) -> str:
        return SIGNALS_SCHEMA

    def reader(self, schema: StructType) -> WfdbReader:
        return WfdbReader(self.options, schema)


def read_records(spark: SparkSession, root: str, columns: Iterable[str] | None = None,
                 records_per_task: int = 256) -> DataFrame:
    """The records below ``root`` with the given columns of (record, fs, lead_names, signal, status, error).

    Filter the result on ``record`` to read only some of them."""
    spark.dataSource.register(WfdbSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    fields = {f.name: f for f in StructType.fromDDL(SIGNALS_SCHEMA)}
    schema = StructType([fields[c] for c in columns or fields])
    return spark.read.format("wfdb").schema(schema).option("recordsPerTask", records_per_task).load(root)
