"""Compress vectors to a few bytes: each part of a vector becomes the number of its nearest
entry in a codebook, learnt by Lloyd's rounds in exact integer arithmetic.

Both sides stand in trees. A node of parts and a node of entries have a least and a largest
distance, so whole nodes of entries drop out for whole nodes of parts. Where a single entry is left
for a node, the node's stored count and sums go to it; only the other leaves compare part by part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecgframe.llm.storage import stored

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Vectors of one tree, and parts of one leaf.
TREE_VECTORS = 4096
LEAF = 16
#: Depth from which nodes with too many entries left are given up.
MANY_FROM = 3
#: Components are held within these bounds, so that no squared distance leaves 64 bits.
LARGEST = 2 ** 27
MAX_BROADCAST_LABELS = 1_000_000

BLOCK_SCHEMA = "vec_ids array<bigint>, labels array<string>, points binary, orders binary"


def _integers(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as integer parts: [part, vector, component]. Widths that the parts don't divide are filled up with 0."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), width)
    whole = np.clip(np.floor(flat * SCALE), -LARGEST, LARGEST).astype(np.int64)
    whole = np.pad(whole, ((0, 0), (0, -width % PARTS)))
    return np.ascontiguousarray(whole.reshape(len(column), PARTS, whole.shape[1] // PARTS).transpose(1, 0, 2))


def tree_order(points: np.ndarray, leaf: int) -> np.ndarray:
    """An order of the points in which every aligned run of ``leaf``, 2 * leaf, 4 * leaf ... points is a
    node of a tree: each node is halved along its widest component. The number of points is
    ``leaf`` times a power of two."""
    order = np.arange(len(points))[None]
    while order.shape[1] > leaf:
        held = points[order]
        widest = (held.max(1) - held.min(1)).argmax(1)
        along = np.take_along_axis(held, widest[:, None, None], 2)[..., 0]
        order = np.take_along_axis(order, np.argsort(along, 1, kind="stable"), 1).reshape(2 * len(order), -1)
    return order.ravel()


def _full(n: int, leaf: int) -> int:
    size = leaf
    while size < n:
        size *= 2
    return size


def _boxes(points: np.ndarray, leaf: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The least and largest components of every node, from the root's level to the leaves'."""
    low, high = (f(points.reshape(-1, leaf, points.shape[1]), 1) for f in (np.min, np.max))
    levels = [(low, high)]
    while len(low) > 1:
        low, high = np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2])
        levels.append((low, high))
    return levels[::-1]


def candidates(parts: list, entries: list) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a leaf of parts and an entry that may be nearest to one of its parts.

    Both trees are descended together. An entry node drops out where its least distance to a
    node of parts exceeds the largest distance of another entry node. Nodes that keep more than
    half of the entries have no pairs: comparing their parts one by one is cheaper."""
    node, entry = np.zeros(1, np.int64), np.zeros(1, np.int64)
    for depth in range(max(len(parts), len(entries))):
        if depth:
            if depth < len(parts):
                node, entry = np.concatenate([2 * node, 2 * node + 1]), np.concatenate([entry, entry])
            if depth < len(entries):
                node, entry = np.concatenate([node, node]), np.concatenate([2 * entry, 2 * entry + 1])
        low, high = parts[min(depth, len(parts) - 1)]
        least, most = entries[min(depth, len(entries) - 1)]
        apart = np.maximum(np.maximum(least[entry] - high[node], low[node] - most[entry]), 0)
        across = np.maximum(most[entry] - low[node], high[node] - least[entry])
        nearest, farthest = np.einsum("ij,ij->i", apart, apart), np.einsum("ij,ij->i", across, across)
        bound = np.full(len(low), np.iinfo(np.int64).max)
        np.minimum.at(bound, node, farthest)
        keep = nearest <= bound[node]
        if depth >= MANY_FROM:
            many = np.bincount(node[keep], minlength=len(low)) > len(least) // 2
            keep &= ~many[node]
        node, entry = node[keep], entry[keep]
    return node, entry


class Codebook:
    """The entries of one part position, in a tree."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        padded = np.concatenate([entries, np.repeat(entries[-1:], _full(len(entries), 1) - len(entries), 0)])
        order = tree_order(padded, 1)
        self.number = np.minimum(order, len(entries) - 1)
        self.boxes = _boxes(padded[order], 1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each leaf of ordered points, the entry that all its points go to, or -1; and the
        nearest entry of each point, ties to the lower number."""
        node, place = candidates(_boxes(points, LEAF), self.boxes)
        entry = self.number[place]
        leaves = len(points) // LEAF  # those without a pair stay open
        first, last = np.full(leaves, len(self.entries)), np.full(leaves, -1)
        np.minimum.at(first, node, entry)
        np.maximum.at(last, node, entry)
        whole = np.where(first == last, first, -1)
        codes = np.repeat(whole, LEAF)
        open_ = np.flatnonzero(codes < 0)
        if len(open_):
            codes[open_] = _distances(points[open_], self.entries).argmin(1)
        return whole, codes


def _distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances, less each point's own square, which is the same for all entries."""
    largest = max(np.abs(points).max(), np.abs(entries).max())
    # Doubles hold these sums exactly up to 2 ** 53 and multiply much faster than integers.
    if 4 * float(largest) ** 2 * points.shape[1] < 2 ** 53:
        points, entries = points.astype(np.float64), entries.astype(np.float64)
    return (entries * entries).sum(1) - 2 * (points @ entries.T)


def _tree_blocks(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trees of up to ``TREE_VECTORS`` vectors: ids, labels, integer parts, and each part position's order."""
    def block(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        points = _integers(table["vector"].chunk(0), width)
        fill = _full(len(table), LEAF) - len(table)
        orders = [tree_order(np.concatenate([p, np.repeat(p[-1:], fill, 0)]), LEAF) for p in points]
        return pa.record_batch({
            "vec_ids": pa.ListArray.from_arrays([0, len(table)], table["vec_id"].chunk(0)),
            "labels": pa.ListArray.from_arrays([0, len(table)], table["label"].chunk(0)),
            "points": pa.array([points.astype(np.int32).tobytes()], pa.binary()),
            "orders": pa.array([np.stack(orders).astype(np.int32).tobytes()], pa.binary())})

    held = []
    for batch in batches:
        while batch.num_rows:
            room = TREE_VECTORS - sum(b.num_rows for b in held)
            held.append(batch.slice(0, room))
            batch = batch.slice(room)
            if sum(b.num_rows for b in held) == TREE_VECTORS:
                yield block(pa.Table.from_batches(held))
                held = []
    if sum(b.num_rows for b in held):
        yield block(pa.Table.from_batches(held))


def _read(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each tree's row, its parts in their own order and the order of each tree."""
    for i in range(batch.num_rows):
        n = len(batch["vec_ids"][i])
        points = np.frombuffer(batch["points"][i].as_buffer(), np.int32).reshape(PARTS, n, -1).astype(np.int64)
        yield i, points, np.frombuffer(batch["orders"][i].as_buffer(), np.int32).reshape(PARTS, -1)


def _sum_parts(codebooks: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count and sum of the parts nearest to each entry, over all trees of a task."""
    books = [Codebook(entries) for entries in codebooks]
    total = np.zeros((PARTS, codebooks.shape[1], codebooks.shape[2] + 1), np.int64)
    for batch in batches:
        for _, points, orders in _read(batch):
            for part, book in enumerate(books):
                order, n = orders[part], points.shape[1]
                real = order < n
                ordered = points[part][np.minimum(order, n - 1)]
                weighted = np.column_stack([ordered, np.ones(len(order), np.int64)]) * real[:, None]
                whole, codes = book.nearest(ordered)
                sums = weighted.reshape(-1, LEAF, weighted.shape[1]).sum(1)
                np.add.at(total[part], whole[whole >= 0], sums[whole >= 0])
                alone = np.repeat(whole < 0, LEAF)
                np.add.at(total[part], codes[alone], weighted[alone])
    part, entry = np.nonzero(total[..., -1])
    sums = total[part, entry]
    yield pa.record_batch({"part": part.astype(np.int32), "entry": entry.astype(np.int32)}
                          | {f"s{i}": sums[:, i] for i in range(sums.shape[1])})


def _codes(codebooks: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    books = [Codebook(entries) for entries in codebooks] if codebooks.size else []
    for batch in batches:
        for i, points, orders in _read(batch):
            n = points.shape[1]
            codes, error = np.zeros((n, PARTS), np.uint8), np.zeros(n, np.int64)
            for part, book in enumerate(books):
                order = orders[part]
                real = order < n
                codes[order[real], part] = book.nearest(points[part][np.minimum(order, n - 1)])[1][real]
                off = points[part] - book.entries[codes[:, part]]
                error += (off * off).sum(1)
            text = codes.tobytes().hex()
            yield pa.record_batch({
                "vec_id": batch["vec_ids"][i].values, "label": batch["labels"][i].values,
                "code": pa.array([text[2 * PARTS * k:2 * PARTS * (k + 1)] for k in range(n)], pa.string()), "error": error})


def compress_vectors(vectors: DataFrame, rounds: int = ROUNDS, entries: int = ENTRIES) -> tuple[DataFrame, np.ndarray]:
    """Codes and errors of all usable vectors, and the codebooks [part, entry, component].

    ``vectors`` has vec_id, vector and label. Rows whose vector is null or empty, or holds a null or
    non-finite component, are left out, and so are those of another length than the vector with the
    smallest id. Components count in steps of 1 / ``SCALE``, rounded down. The codebooks start with the vectors of the
    smallest ids, at most ``entries`` (256 or fewer). Each round gives every part to its nearest entry (ties to the lower
    number) and moves each entry to the mean of its parts, rounded down. Returns vec_id, label (as text), code (two
    hexadecimal digits a part) and error, the squared distance in those steps. Without usable vectors there are no
    rows and no entries."""
    usable = "size(vector) > 0 and not exists(vector, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    kept = vectors.select(F.col("vec_id").cast("bigint"), "vector", F.col("label").cast("string")).filter(
        F.coalesce(F.expr(usable), F.lit(False)))
    # At most ``entries`` rows reach the driver.
    by_id = lambda some: some.orderBy(F.col("vec_id").asc_nulls_last(), "vector")
    smallest = by_id(kept).select("vector").first()
    width = len(smallest["vector"]) if smallest else PARTS
    kept = kept.filter(F.size("vector") == width)
    first = [r["vector"] for r in by_id(kept).select("vector").limit(entries).collect()]
    codebooks = _integers(pa.array(first, pa.list_(pa.float64())), width)
    trees = stored(kept.mapInArrow(partial(_tree_blocks, width), BLOCK_SCHEMA), "vector-trees")
    sums = [f"s{i}" for i in range(codebooks.shape[2] + 1)]
    schema = "part int, entry int, " + ", ".join(f"{s} bigint" for s in sums)
    for _ in range(rounds if first else 0):
        found = trees.mapInArrow(partial(_sum_parts, codebooks), schema).groupBy("part", "entry").agg(
            *(F.sum(s).alias(s) for s in sums)).collect()  # one row for each entry
        codebooks = codebooks.copy()
        for row in found:
            codebooks[row["part"], row["entry"]] = np.array(row[2:-1]) // row[-1]
    return trees.mapInArrow(partial(_codes, codebooks), "vec_id bigint, label string, code string, error bigint"), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of a data folder's embeddings, with the error of each vector and of each label."""
    table = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    codes, codebooks = compress_vectors(table.select("vec_id", F.col("embedding").alias("vector"), "label"))
    codes = stored(codes, "vector-codes")
    errors = stored(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    if errors.count() <= MAX_BROADCAST_LABELS:
        errors = F.broadcast(errors)
    return codes.join(errors.withColumnRenamed("label", "_label"), F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"))
