"""Remove lines that many documents share, without joining documents by their lines.

The distinct lines found in enough documents are placed in an index of plain arrays: a
minimal perfect hash gives every line its own place, where a fingerprint tells whether
a line is the indexed one, beside its number of documents and the last document that
holds it. The index is built in shards, and documents look their lines up in it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ecgframe.llm.storage import documents, stored
from ecgframe.llm.words import SLICE_BYTES, find_words, mix, per_slice, text_bytes

LEAST_CHARS = 20
LEAST_DOCUMENTS = 3
SHARD_LINES = 10_000
#: Lines looked up by one task when the index is too large to be sent to every task.
SHARD_LOOKUPS = 2_000_000
#: Lines of the index that every task receives, about 20 bytes each. They are those found in
#: most documents; documents look up the others shard by shard.
COMMON_LINES = 2_000_000

_NO_ID = np.iinfo(np.int64).min
_LEVEL = 0x9E3779B97F4A7C15
_SPACES = b" \t\n\v\f\r"
INDEX_SCHEMA = "shard int, levels array<bigint>, bits binary, prints binary, found binary, last binary"


@dataclass
class Lines:
    """The lines of a batch of texts in order: the text each belongs to, its bytes in
    ``data``, the hash of its key, and whether the key is long enough to be compared."""

    data: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    long: np.ndarray


def find_lines(texts: pa.Array, least_chars: int = LEAST_CHARS) -> Lines:
    """Split texts at line feeds (a null or empty text is one empty line) and hash each
    line's key: the line without ASCII white space at its ends and with A-Z lower-cased.

    Lines are hashed in runs of bounded size, so a very long text needs little more memory
    than itself; a single line beyond that size is hashed as a whole."""
    data, at = text_bytes(texts)
    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([at[:-1], breaks + 1]), kind="stable")
    end = np.sort(np.concatenate([breaks, at[1:]]), kind="stable")
    row = np.repeat(np.arange(len(at) - 1), np.searchsorted(breaks, at[1:]) - np.searchsorted(breaks, at[:-1]) + 1)
    hashed, long = np.zeros(len(start), np.uint64), np.zeros(len(start), bool)
    first = 0
    while first < len(start):
        to = max(first + 1, int(np.searchsorted(end, start[first] + SLICE_BYTES, "right")))
        run = data[start[first]:end[to - 1]]
        if len(run) > SLICE_BYTES:
            key = run.tobytes().strip(_SPACES).lower()
            hashed[first] = int.from_bytes(hashlib.blake2b(key, digest_size=8).digest(), "little")
            long[first] = len(key.decode()) >= least_chars
        elif len(run):
            inner = at[np.searchsorted(at, start[first], "right"):np.searchsorted(at, end[to - 1])]
            edges = np.concatenate([[0], inner - start[first], [len(run)]])
            words = find_words(pa.Array.from_buffers(pa.large_string(), len(edges) - 1, [
                None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(run))]), lower=True)
            a = np.searchsorted(words.start, start[first:to] - start[first])
            b = np.searchsorted(words.start, end[first:to] - start[first])
            held = np.flatnonzero(b > a)
            left, right = words.start[a[held]], words.end[b[held] - 1]
            chars = np.concatenate([[0], np.cumsum((run & 0xC0) != 0x80)])
            hashed[first + held] = words.span_hash(left, right)
            long[first + held] = chars[right] - chars[left] >= least_chars
        first = to
    return Lines(data, row, start, end, hashed, long)


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    return batch["doc_id"].fill_null(_NO_ID).to_numpy(zero_copy_only=False)


def _line_counts(least_chars: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Each distinct line of a batch with its number of documents and the largest id."""
    lines = find_lines(batch["text"], least_chars)
    key, row = lines.hash[lines.long], lines.row[lines.long]
    order = np.lexsort([row, key])
    key, row = key[order], row[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1])
    key, ids = key[new], _ids(batch)[row[new]]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.empty(0, np.int64)
    return pa.record_batch({
        "line": key[first].view(np.int64), "found": np.diff(np.append(first, len(key))).astype(np.int64),
        "last": np.maximum.reduceat(ids, first) if len(key) else np.empty(0, np.int64)})


def shard_of(hashed: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each line hash."""
    return ((hashed >> np.uint64(33)) % np.uint64(shards)).astype(np.int64)


def _places(hashed: np.ndarray, level: int, size: np.ndarray | int) -> np.ndarray:
    return (mix(hashed + np.uint64(_LEVEL * (level + 1) % 2 ** 64)) % np.asarray(size, np.uint64)).astype(np.int64)


def build_shard(key: tuple, table: pa.Table) -> pa.Table:
    """The index arrays of one shard's distinct lines.

    Each level has two bits for every line not placed yet. A line that meets no other
    there sets its bit; the rest go to the next level. The number of bits set before a
    line's own is its place in the other arrays."""
    hashed = table["line"].to_numpy().view(np.uint64)
    levels, bits, at, left, base = [], [], np.zeros(len(hashed), np.int64), np.arange(len(hashed)), 0
    while len(left):
        size = -(-2 * len(left) // 64) * 64
        place = _places(hashed[left], len(levels), size)
        alone = np.bincount(place, minlength=size) == 1
        levels.append(size)
        bits.append(alone)
        placed = alone[place]
        at[left[placed]] = base + place[placed]
        left, base = left[~placed], base + size
    order = np.argsort(at)
    array = lambda values, dtype: pa.array([np.ascontiguousarray(values[order], dtype).tobytes()], pa.binary())
    return pa.table({
        "shard": pa.array([key[0].as_py()], pa.int32()), "levels": pa.array([levels], pa.list_(pa.int64())),
        "bits": pa.array([np.packbits(np.concatenate(bits), bitorder="little").tobytes()], pa.binary()),
        "prints": array(hashed, np.uint64), "found": array(table["found"].to_numpy(), np.int64),
        "last": array(table["last"].to_numpy(), np.int64)})


class LineIndex:
    """The arrays of one or more shards, end to end."""

    def __init__(self, rows: list[dict], shards: int):
        rows = sorted(rows, key=lambda r: r["shard"])
        join = lambda name, dtype: np.concatenate([np.frombuffer(r[name], dtype) for r in rows] or [np.empty(0, dtype)])
        self.shards = shards
        self.size = np.zeros((shards, max([len(r["levels"]) for r in rows], default=0)), np.int64)
        for r in rows:
            self.size[r["shard"], :len(r["levels"])] = r["levels"]
        self.start = (np.cumsum(self.size.ravel()) - self.size.ravel()).reshape(self.size.shape)
        self.words = join("bits", np.uint64)
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)
        self.prints, self.found, self.last = join("prints", np.uint64), join("found", np.int64), join("last", np.int64)

    def find(self, hashed: np.ndarray) -> np.ndarray:
        """The place of each line in ``found`` and ``last``, -1 for lines not indexed."""
        out, left, shard = np.full(len(hashed), -1), np.arange(len(hashed)), shard_of(hashed, self.shards)
        for level in range(self.size.shape[1]):
            left = left[self.size[shard[left], level] > 0]
            size, start = self.size[shard[left], level], self.start[shard[left], level]
            place = start + _places(hashed[left], level, size)
            word, bit = self.words[place >> 6], (place & 63).astype(np.uint64)
            own = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[own]] = (self.before[place >> 6] + below)[own]
            left = left[~own]
        hit = np.flatnonzero(out >= 0)
        out[hit[self.prints[out[hit]] != hashed[hit]]] = -1
        return out

    def repeated(self, hashed: np.ndarray, ids: np.ndarray, least: int) -> np.ndarray:
        """Whether each line is found in ``least`` documents and its document isn't the last of them."""
        at = self.find(hashed)
        hit = np.flatnonzero(at >= 0)
        out = np.zeros(len(hashed), bool)
        out[hit] = (self.found[at[hit]] >= least) & (self.last[at[hit]] != ids[hit])
        return out


def _without(lines: Lines, dropped: np.ndarray, texts: int) -> pa.Array:
    """The texts with their dropped lines left out and the others joined by line feeds."""
    kept = np.flatnonzero(~dropped)
    more = np.zeros(len(kept), np.int64)  # a line feed follows all but the last line kept of a text
    more[:-1] = lines.row[kept][1:] == lines.row[kept][:-1]
    start, end = lines.start[kept], lines.end[kept] + more
    size = np.bincount(lines.row[kept], end - start, minlength=texts).astype(np.int64)
    edge = np.zeros(len(lines.data) + 1, np.int8)
    np.add.at(edge, start, 1)
    np.add.at(edge, end, -1)
    data = lines.data[np.cumsum(edge[:-1], dtype=np.int8) > 0] if dropped.any() else lines.data
    offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), texts, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def _cleaned(index: LineIndex, least: int, least_chars: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    lines = find_lines(batch["text"], least_chars)
    ids, at = _ids(batch), np.flatnonzero(lines.long)
    dropped = np.zeros(len(lines.row), bool)
    dropped[at] = index.repeated(lines.hash[at], ids[lines.row[at]], least)
    if "_others" in batch.schema.names:
        others = batch["_others"]
        row = np.repeat(np.arange(len(others)), others.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        pairs = set(zip(row.tolist(), others.flatten().to_numpy(zero_copy_only=False).view(np.uint64).tolist()))
        if pairs:
            dropped[at] |= [p in pairs for p in zip(lines.row[at].tolist(), lines.hash[at].tolist())]
    n = batch.num_rows
    new = {"text": _without(lines, dropped, n), "n_lines": np.bincount(lines.row, minlength=n).astype(np.int64),
           "n_dropped": np.bincount(lines.row[dropped], minlength=n).astype(np.int64)}
    kept = {name: batch[name] for name in batch.schema.names if name != "_others"}
    return pa.record_batch(kept | {name: pa.array(column) for name, column in new.items()})


def _lookups(shards: int, least_chars: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    lines = find_lines(batch["text"], least_chars)
    at = np.flatnonzero(lines.long)
    return pa.record_batch({
        "shard": shard_of(lines.hash[at], shards).astype(np.int32), "line": lines.hash[at].view(np.int64),
        "doc_id": _ids(batch)[lines.row[at]], "_row": batch["_row"].to_numpy(zero_copy_only=False)[lines.row[at]]})


def _look_up(shards: int, least: int, key: tuple, lookups: pa.Table, index: pa.Table) -> pa.Table:
    hashed = lookups["line"].to_numpy().view(np.uint64)
    hit = LineIndex(index.to_pylist(), shards).repeated(hashed, lookups["doc_id"].to_numpy(), least)
    return lookups.select(["_row", "line"]).filter(pa.array(hit))


def drop_repeated_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, least_chars: int = LEAST_CHARS,
                        common_lines: int = COMMON_LINES) -> DataFrame:
    """Drop lines of ``least_chars`` code points or more that ``least_documents`` documents
    hold, except in the document with the largest id among them.

    ``docs`` needs doc_id and text; every column is kept, ``text`` becomes the lines that
    stay, and n_lines (before dropping) and n_dropped are added, in place of columns of these names.
    Lines are compared without white space at their ends and without regard to the case of A-Z.
    Each row counts as a document, also when its id is repeated; rows without an id come before all others.
    Null and empty texts are one empty line.
    """
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("bigint")).drop("n_lines", "n_dropped")
    total = Observation()
    counted = docs.select("doc_id", "text").mapInArrow(
        per_slice(partial(_line_counts, least_chars)), "line bigint, found bigint, last bigint").groupBy("line").agg(
        F.sum("found").alias("found"), F.max("last").alias("last"))
    lines = stored(counted.observe(total, F.sum("found").alias("found")).filter(F.col("found") >= least_documents), "lines")
    held, n = total.get["found"] or 0, lines.count()
    # So many lines at most can be found in ``often`` documents or more.
    often = 0 if n <= common_lines else held // common_lines + 1
    shards = max(n // SHARD_LINES, held // SHARD_LOOKUPS if often else 0) + 1
    shard = F.pmod(F.shiftrightunsigned("line", 33), F.lit(shards)).cast("int")
    index = lambda some: some.withColumn("shard", shard).groupBy("shard").applyInArrow(build_shard, INDEX_SCHEMA)
    common = LineIndex([r.asDict() for r in index(lines.filter(F.col("found") >= often)).collect()], shards)
    if often:
        docs = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
        lookups = docs.select("doc_id", "text", "_row").mapInArrow(
            per_slice(partial(_lookups, shards, least_chars)), "shard int, line bigint, doc_id bigint, _row bigint")
        # Common lines are left out here too, as a line of most documents would fill one shard.
        lookups = lookups.mapInArrow(partial(_not_in, common), lookups.schema)
        found = lookups.groupBy("shard").cogroup(index(lines.filter(F.col("found") < often)).groupBy("shard")).applyInArrow(
            partial(_look_up, shards, least_documents), "_row bigint, line bigint")
        others = found.groupBy("_row").agg(F.collect_set("line").alias("_others"))
        docs = docs.join(others, "_row", "left").drop("_row")
    columns = [f for f in docs.schema.fields if f.name not in ("text", "_others")]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in columns),
                        "text string, n_lines bigint, n_dropped bigint"])
    ordered = docs.select(*(F.col(f"`{f.name}`") for f in columns), "text", *(["_others"] if often else []))
    return ordered.mapInArrow(per_slice(partial(_cleaned, common, least_documents, least_chars)), schema)


def _not_in(index: LineIndex, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array(index.find(batch["line"].to_numpy().view(np.uint64)) < 0))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of lines, how many of them other documents repeat, and the
    digest of the text that stays."""
    return drop_repeated_lines(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
