"""Writing files from tasks so that a job leaves all of its files or none.

Every attempt of a task writes to a folder of its own inside a hidden folder of the job.
When all tasks are done, folders of attempts that don't count are removed and one rename makes the
rest visible. A failed job removes its hidden folder. Each task also writes a manifest of its
rows, and ``read_manifest`` reads those of all jobs below a folder.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSourceArrowWriter, WriterCommitMessage

MANIFEST = "manifest.parquet"


@dataclass
class TaskFolder(WriterCommitMessage):
    name: str


def _filesystem(root: str):
    from pyarrow import fs as pafs
    return pafs.FileSystem.from_uri(root)


class FolderWriter(DataSourceArrowWriter):
    """Writes rows as files below ``root``; subclasses say how in ``files_of``.

    Files end up in ``root/<job>/<task>/``, a new job folder for every write."""

    #: Columns of the manifest, as Arrow fields; ``folder`` is added.
    manifest: list[tuple[str, pa.DataType]]

    def __init__(self, options: dict[str, str]):
        self.root, self.job = options["path"], uuid.uuid4().hex[:12]
        filesystem, base = _filesystem(self.root)
        filesystem.create_dir(self._hidden(base), recursive=True)

    def _hidden(self, base: str) -> str:
        return f"{base}/_writing-{self.job}"

    def files_of(self, batches: Iterator[pd.DataFrame], put: Callable[[str, bytes], None]) -> Iterator[pd.DataFrame]:
        """Give each file to ``put(name, content)`` and yield rows of the manifest."""
        raise NotImplementedError

    def write(self, iterator: Iterator[pa.RecordBatch]) -> TaskFolder:
        filesystem, base = _filesystem(self.root)
        task = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:8]}"
        folder, made = f"{self._hidden(base)}/{task}", set()
        # Without its parent folder the job was given up, and this attempt must not leave files.
        filesystem.create_dir(folder, recursive=False)

        def put(name: str, content: bytes) -> None:
            inside = name.rpartition("/")[0]
            if inside and inside not in made:
                filesystem.create_dir(f"{folder}/{inside}", recursive=True)
                made.add(inside)
            with filesystem.open_output_stream(f"{folder}/{name}") as out:
                out.write(content)

        import pyarrow.parquet as pq
        schema = pa.schema([*self.manifest, ("folder", pa.string())])
        content = io.BytesIO()
        with pq.ParquetWriter(content, schema) as writer:
            for rows in self.files_of((b.to_pandas() for b in iterator), put):
                rows = rows.assign(folder=f"{self.job}/{task}")
                writer.write_table(pa.Table.from_pandas(rows, schema, preserve_index=False))
        put(MANIFEST, content.getvalue())
        return TaskFolder(task)

    def commit(self, messages: list[TaskFolder | None]) -> None:
        from pyarrow import fs as pafs
        filesystem, base = _filesystem(self.root)
        held = {m.name for m in messages if m is not None}
        for found in filesystem.get_file_info(pafs.FileSelector(self._hidden(base))):
            if found.base_name not in held:  # an attempt that was repeated elsewhere
                filesystem.delete_dir(found.path)
        filesystem.move(self._hidden(base), f"{base}/{self.job}")

    def abort(self, messages: list[TaskFolder | None]) -> None:
        filesystem, base = _filesystem(self.root)
        filesystem.delete_dir(self._hidden(base))


def read_manifest(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The manifest rows of all finished jobs below ``root``."""
    return (spark.read.schema(schema).option("recursiveFileLookup", "true")
            .option("pathGlobFilter", MANIFEST).parquet(root))
