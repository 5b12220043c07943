"""Tokenised documents as Arrow files that can be read in place.

The tokens of all documents, in the order of their ids, are laid end to end and
cut into sequences of equal length. A file holds them in the Arrow IPC file format
as fixed-size lists: the token ids, a mask of the places that hold a token, and a
mask of the places where a document ends. All record batches but a file's last
have the same number of sequences, so sequence i of a memory-mapped file is found
by division and read without a copy.
"""

from __future__ import annotations

import functools
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ecgframe.llm.storage import documents, stored
from ecgframe.llm.words import WordCache, find_words, slices
from ecgframe.session import scratch_path

SEQUENCE_TOKENS = 1024
BATCH_SEQUENCES = 256
#: Words whose tokens a task remembers.
CACHED_WORDS = 3_000_000


class WordTokenizer:
    """Encodes whole texts with a tokenizer that never joins words across white space.

    Each distinct word is encoded once and remembered, which gives the ids that the
    tokenizer itself gives for the whole text."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task for each core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 65_536 else np.uint32
        size = self.tokenizer.get_vocab_size()
        self.closes = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)])
        self.cache = WordCache(self.dtype, CACHED_WORDS)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words end to end, and how many each has.

        Plain words go to the tokenizer many at a time. They have one part, or two
        with a mark at the end, and every part closes with an end-of-word token."""
        parts = np.fromiter((0 if "\u0130" in w else 1 if w.isalpha() else 2 if w[-1] in ".,;:!?" and w[:-1].isalpha() else 0
                             for w in words), np.int64, len(words))
        sizes = np.zeros(len(words), np.int64)
        plain, other = np.flatnonzero(parts), np.flatnonzero(parts == 0).tolist()
        flat = np.empty(0, self.dtype)
        if len(plain):
            lines = [" ".join([words[i] for i in plain[at:at + 1000].tolist()]) for at in range(0, len(plain), 1000)]
            flat = np.concatenate([np.array(e.ids, self.dtype)
                                   for e in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)])
            ends = np.flatnonzero(self.closes[flat]) + 1
            last = np.cumsum(parts[plain])
            if len(ends) == last[-1]:
                sizes[plain] = np.diff(ends[last - 1], prepend=0)
            else:  # a tokenizer without end-of-word tokens
                plain, other, flat = plain[:0], list(range(len(words))), flat[:0]
        encoded = self.tokenizer.encode_batch_fast([words[i] for i in other], add_special_tokens=False)
        rest = [e.ids for e in encoded]
        sizes[other] = [len(r) for r in rest]
        out, at = np.empty(sizes.sum(), self.dtype), np.cumsum(sizes) - sizes
        out[np.arange(len(flat)) + np.repeat(at[plain] - (np.cumsum(sizes[plain]) - sizes[plain]), sizes[plain])] = flat
        flat = np.fromiter((i for r in rest for i in r), self.dtype)
        out[np.arange(len(flat)) + np.repeat(at[other] - (np.cumsum(sizes[other]) - sizes[other]), sizes[other])] = flat
        return out, sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts end to end, and the n + 1 places between texts."""
        words = find_words(texts)

        def learn(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            data = words.data.tobytes()
            spans = zip(words.start[new].tolist(), words.end[new].tolist(), strict=True)
            return self._encode_words([data[a:b].decode() for a, b in spans])

        ids, after = self.cache.encode(words.hash, learn)
        return ids, after[words.first]


@functools.cache
def load_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each worker process, so that its words outlive a task."""
    return WordTokenizer(path)


def file_schema(dtype: np.dtype, length: int) -> pa.Schema:
    """Columns of a token file."""
    return pa.schema({"ids": pa.list_(pa.from_numpy_dtype(dtype), length), "mask": pa.list_(pa.bool_(), length),
                      "ends": pa.list_(pa.bool_(), length), "doc_ids": pa.list_(pa.int64())})


class _FileWriter:
    """Cuts a stream of documents into sequences and writes full batches as they come."""

    def __init__(self, sink, dtype: np.dtype, length: int):
        self.length, self.schema = length, file_schema(dtype, length)
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.ids, self.ends, self.docs = [np.empty(0, dtype)], [np.empty(0, bool)], [pa.array([], pa.int64())]
        self.waiting = self.tokens = self.documents = 0

    def add(self, ids: np.ndarray, end: np.ndarray, doc_ids: pa.Array) -> None:
        ends = np.zeros(len(ids), bool)
        ends[end - 1] = True
        self.ids.append(ids)
        self.ends.append(ends)
        self.docs.append(doc_ids)
        self.waiting += len(ids)
        self.tokens += len(ids)
        self.documents += len(end)
        if self.waiting >= self.length * BATCH_SEQUENCES:
            self._flush(self.waiting // (self.length * BATCH_SEQUENCES) * self.length * BATCH_SEQUENCES)

    def _flush(self, size: int) -> None:
        ids, ends, docs = np.concatenate(self.ids), np.concatenate(self.ends), pa.concat_arrays(self.docs)
        held, step = min(size, len(ids)), self.length * BATCH_SEQUENCES
        done = 0
        for at in range(0, held, step):
            rows = -(-min(step, held - at) // self.length)
            padded = rows * self.length
            part, last = np.zeros(padded, ids.dtype), np.zeros(padded, bool)
            filled = min(held - at, padded)
            part[:filled], last[:filled] = ids[at:at + filled], ends[at:at + filled]
            of = np.concatenate([[0], np.cumsum(last.reshape(rows, -1).sum(1))])
            fixed = lambda values: pa.FixedSizeListArray.from_arrays(pa.array(values), self.length)
            self.writer.write_batch(pa.record_batch([
                fixed(part), fixed(np.arange(padded) < filled), fixed(last),
                pa.ListArray.from_arrays(of.astype(np.int32), docs.slice(done, of[-1]))], schema=self.schema))
            done += int(of[-1])
        self.ids, self.ends, self.docs = [ids[held:]], [ends[held:]], [docs.slice(done)]
        self.waiting -= held

    def close(self) -> None:
        if self.waiting:
            self._flush(self.waiting)
        self.writer.close()


def _filesystem(path: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(path)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 2,
                      sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise documents and write them as token files in the order of doc_id.

    ``folder`` is any place that pyarrow and all executors reach (a shared path,
    HDFS, an object store). ``end_id`` closes each document; a null text counts as
    empty, and rows without an id come first. Each task writes one file under a name of its own, so a repeated task
    never spoils a file. Returns the manifest of the files that count, in order:
    part, file, n_docs, n_tokens and start (tokens in all files before).
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in slices(batches):
            if writer is None:
                tokenizer = load_tokenizer(tokenizer_path)
                part = TaskContext.get().partitionId()
                name = f"{folder.rstrip('/')}/part-{part:06d}-{uuid.uuid4().hex[:12]}.arrow"
                filesystem, path = _filesystem(name)
                filesystem.create_dir(path.rpartition("/")[0], recursive=True)
                sink = filesystem.open_output_stream(path)
                writer = _FileWriter(sink, tokenizer.dtype, sequence_tokens)
            ids, at = tokenizer.encode(batch["text"])
            end = at[1:] + np.arange(1, len(at))
            ids = np.insert(ids, at[1:], end_id)
            writer.add(ids, end, batch["doc_id"])
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.record_batch({"part": [part], "file": [name], "n_docs": [writer.documents],
                                   "n_tokens": [writer.tokens]})

    placed = (docs.select(F.col("doc_id").cast("bigint"), "text").withColumn("tie", F.xxhash64("text"))
              .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text"))
    written = stored(placed.mapInArrow(write, "part bigint, file string, n_docs bigint, n_tokens bigint"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return written.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


class TokenFile:
    """Random access to the sequences of one token file, without copying them."""

    def __init__(self, path: str):
        filesystem, name = _filesystem(path)
        local = isinstance(filesystem, pa.fs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(name) if local else filesystem.open_input_file(name))
        self.batches = self.reader.num_record_batches

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and token mask of sequence ``i``."""
        batch = self.reader.get_batch(i // BATCH_SEQUENCES)
        ids, mask = batch["ids"][i % BATCH_SEQUENCES].values, batch["mask"][i % BATCH_SEQUENCES].values
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def documents(self) -> Iterator[tuple[int | None, list[np.ndarray]]]:
        """Each document's id and its tokens, in one piece for each batch it lies in."""
        begun: list[np.ndarray] = []
        for i in range(self.batches):
            batch = self.reader.get_batch(i)
            ids, ends = batch["ids"].flatten().to_numpy(), batch["ends"].flatten().to_numpy(zero_copy_only=False)
            held = int(np.count_nonzero(batch["mask"].flatten().to_numpy(zero_copy_only=False)))
            at = 0
            for doc_id, end in zip(batch["doc_ids"].flatten().to_pylist(), np.flatnonzero(ends) + 1, strict=True):
                yield doc_id, [*begun, ids[at:end]]
                begun, at = [], end
            if at < held:
                begun.append(ids[at:held])


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Read the files of a manifest back, one row for each document.

    Returns doc_id, start (tokens of all documents before it), n_tokens with the
    end id, and ids_crc32 over the ids as little-endian 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist(), strict=True):
                rows = []
                for doc_id, pieces in TokenFile(file).documents():
                    crc, size = 0, 0
                    for piece in pieces:
                        crc, size = zlib.crc32(piece.astype("<u4"), crc), size + len(piece)
                    rows.append((doc_id, start, size, crc))
                    start += size
                columns = zip(*rows, strict=True)
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns],
                                      ["doc_id", "start", "n_tokens", "ids_crc32"])

    manifest = stored(manifest, "manifest")
    files = max(manifest.count(), 1)
    return manifest.repartitionByRange(files, "part").mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write a data folder's documents as token files below the shared folder and
    read them back. The tokenizer's folder defaults to ``TOKENIZER_DIR``."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_token_files(write_token_files(documents(spark, data_dir), scratch_path(spark, "llm/tokens"), tokenizer))
