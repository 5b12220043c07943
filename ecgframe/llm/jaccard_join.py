"""Exact similarity join of documents on the Jaccard index of their word shingles.

Candidates come from partition signatures. Two sets of a and b shingles with an
index of at least 0.8 differ in at most (a + b) / 9 shingles. If the domain of
all shingles is cut into more parts than that, the two sets agree completely on
some part. So each set emits, for its size band and the band above, one signature
for every part that holds enough: the hash of the shingles it has there. Sets that share a signature are
tied into families; only within a family are sets compared, exactly.

Shingles and whole sets are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ecgframe.llm.components import connected_components
from ecgframe.llm.storage import bit_filter, documents, may_hold, stored
from ecgframe.llm.words import find_words, mix, per_slice, slices, windows

SHINGLE_WORDS = 5
#: Signatures that one task of the grouping step holds at once (16 bytes each).
BUCKET_SIGNATURES = 1_000_000
#: Partitions of the shingles that are tried for sets whose shingles crowd into few parts.
PARTITIONS = 8
#: Sets that one comparison holds on either side.
BLOCK_SETS = 1024


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, as one array with offsets."""
    value, row, _ = windows(find_words(texts, lower=True), SHINGLE_WORDS, short=True)
    order = np.argsort(value)
    order = order[np.argsort(row[order].astype(np.uint16 if len(texts) < 65536 else np.int64), kind="stable")]
    value, row = value[order], row[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
    value, row = value[new], row[new]
    return value, np.searchsorted(row, np.arange(len(texts) + 1))


def _sums(value: np.ndarray, at: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(value), dtype=np.uint64)])
    return total[at[1:]] - total[at[:-1]]


def set_keys(value: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One 64-bit key for each set."""
    return mix(_sums(value, at) + np.diff(at).astype(np.uint64)).view(np.int64)


def _part_counts(up_to: int) -> np.ndarray:
    counts = [1]
    while counts[-1] < up_to:
        counts.append(int(counts[-1] * 1.5) + 1)
    return np.array(counts)


def _parts_needed(size: np.ndarray) -> np.ndarray:
    """Parts for pairs whose larger set has this size. With three shingles in a part
    on average, more parts hold two or more than the most differences, 2 * size / 9."""
    return np.where(size < 5, 1, -(-size // 3) + 3)


def _largest_partner(size: np.ndarray, counts: np.ndarray, level: np.ndarray) -> np.ndarray:
    """The largest set that a set of this size is compared with at a level of parts."""
    served = np.where(counts < _parts_needed(np.array(5)), 4, 3 * (counts - 3))
    return np.minimum(size * 5 // 4, served[np.minimum(level, len(counts) - 1)])


def signatures(value: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Partition signatures of each set, and the set that each belongs to.

    Only parts with two shingles or more give a signature, as a single shingle is often
    part of a passage that many documents share. That is safe while a set has more
    such parts than a partner can differ in. A set for which this fails also
    emits its single shingles. If even these are too few, because its shingles crowd into few
    parts, another partition is tried: a similar set either has parts enough in the first one or
    goes on to the next as well. Sets that ``PARTITIONS`` of them leave over share one signature.
    """
    size = np.diff(at)
    if not len(value):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    owner, code = np.repeat(np.arange(len(size)), size), mix(value)
    counts = _part_counts(int(_parts_needed(size * 5 // 4).max()))
    low = np.searchsorted(counts, _parts_needed(size))
    high = np.searchsorted(counts, _parts_needed(size * 5 // 4))
    out, sets = [], []
    for up in range(int((high - low).max()) + 1):
        level = low + up
        differ = (size + _largest_partner(size, counts, level)) // 9
        left = (level <= high) & (size > 0)
        for partition in range(PARTITIONS):
            if not left.any():
                break
            parts = np.where(left, counts[np.minimum(level, len(counts) - 1)], 0)
            offset = np.concatenate([[0], np.cumsum(parts)])
            mine = np.flatnonzero(left[owner])
            whose = owner[mine]
            spread = mix(value[mine] ^ np.uint64(0x5DEECE66D + partition)) >> np.uint64(32)
            part = offset[whose] + ((spread * parts[whose].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
            total, n = np.zeros(offset[-1], np.uint64), np.bincount(part, minlength=offset[-1])
            np.add.at(total, part, code[mine])
            of = np.repeat(np.arange(len(size)), parts)
            several = np.bincount(of[n > 1], minlength=len(size)) > differ
            any_held = np.bincount(of[n > 0], minlength=len(size)) > differ
            full = np.flatnonzero(n > several[of])
            of = of[full]
            where = level[of] * (1 << 32) + (full - offset[of]) + (partition << 50)
            out.append(mix(total[full] + mix(where)))
            sets.append(of)
            left = left & ~any_held
        crowded = np.flatnonzero(left)
        out.append(mix(mix(level[crowded] + (1 << 62))))
        sets.append(crowded)
    return np.concatenate(out), np.concatenate(sets)


def _describe(batch: pa.RecordBatch) -> pa.RecordBatch:
    value, at = shingle_sets(batch["text"])
    return pa.record_batch({"doc_id": batch["doc_id"], "n_shingles": np.diff(at), "node": set_keys(value, at)})


def _ties(signature: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For rows sorted by signature: where each signature starts, and edges from
    each further node to the first one."""
    new = np.ones(len(signature), bool)
    new[1:] = signature[1:] != signature[:-1]
    start = np.flatnonzero(new)
    first = node[start][np.cumsum(new) - 1]
    other = first != node
    if not other.any():
        return start, node[:0], node[:0]
    edges = np.unique(np.stack([node[other], first[other]], 1), axis=0)
    return start, edges[:, 0], edges[:, 1]


def _emit_signatures(buckets: int):
    """Rows (bucket, tie, a, b): with ``tie``, edges a-b between sets of one slice;
    without, signatures a with one set b each, for the slices to be compared."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        value, at = shingle_sets(batch["text"])
        node = set_keys(value, at)
        once = np.zeros(len(node), bool)
        once[np.unique(node, return_index=True)[1]] = True
        keep = np.repeat(once, np.diff(at))
        at = np.concatenate([[0], np.cumsum(np.where(once, np.diff(at), 0))])
        signature, owner = signatures(value[keep], at)
        order = np.argsort(signature)
        signature, node = signature[order], node[owner[order]]
        start, left, right = _ties(signature, node)
        signature, node = signature[start], node[start]
        bucket = (signature >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        cut = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64)).astype(np.int32)
        order = np.lexsort((node, bucket))  # runs of one node take little room in the shuffle
        signature, node = signature[order], node[order]
        ends = np.append(cut, cut[-1] + len(left)).astype(np.int32)
        a = np.concatenate([signature.view(np.int64), left])
        b = np.concatenate([node, right])
        where = np.append(np.arange(buckets), int(mix(node[:1])[0] % np.uint64(buckets)) if len(node) else 0)
        return pa.record_batch({
            "bucket": where.astype(np.int32), "tie": np.arange(buckets + 1) == buckets,
            "a": pa.ListArray.from_arrays(ends, a), "b": pa.ListArray.from_arrays(ends, b)})
    return per_slice(run)


def _match_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    signature, node = [], []
    for batch in batches:
        for row in range(batch.num_rows):
            a = batch["a"][row].values.to_numpy(zero_copy_only=False)
            b = batch["b"][row].values.to_numpy(zero_copy_only=False)
            if batch["tie"][row].as_py():
                yield pa.record_batch({"a": a, "b": b})
            else:
                signature.append(a.copy())
                node.append(b.copy())
    if signature:
        signature, node = np.concatenate(signature), np.concatenate(node)
        order = np.argsort(signature)
        _, left, right = _ties(signature[order], node[order])
        yield pa.record_batch({"a": left, "b": right})


def _families(docs: DataFrame, n_shingles: int) -> DataFrame:
    """(node, family): sets that some chain of shared signatures ties together."""
    spark = docs.sparkSession
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_shingles // BUCKET_SIGNATURES + 1)
    edges = (docs.mapInArrow(_emit_signatures(buckets), "bucket int, tie boolean, a array<bigint>, b array<bigint>")
             .filter("size(a) > 0").repartition(buckets, "bucket")
             .mapInArrow(_match_signatures, "a bigint, b bigint"))
    return connected_components(edges).withColumnRenamed("root", "family")


def _read_sets(table: np.ndarray):
    """(doc_id, node, shingles) of the rows whose id the filter may hold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = (b.filter(pa.array(may_hold(table, b["hashed"].to_numpy()))) for b in batches)
        for batch in slices(wanted):
            value, at = shingle_sets(batch["text"])
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "node": set_keys(value, at),
                "shingles": pa.ListArray.from_arrays(at.astype(np.int32), value.view(np.int64))})
    return run


def _cells(nodes: DataFrame) -> DataFrame:
    """Deal each family into cells that one comparison can hold.

    A family of up to ``BLOCK_SETS`` sets is one cell. A larger one is cut by size
    band (a partner's size is at most a quarter more) and each band by hash. Every
    set then goes to one row for each pair of cells that it belongs to, so that any
    two sets of equal or neighbouring bands meet exactly once."""
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / F.log(F.lit(1.25)) + 1e-9).cast("int")
    whole = F.sum("n").over(Window.partitionBy("family")) <= BLOCK_SETS
    counted = (nodes.withColumn("band", band).groupBy("family", "band").agg(F.count("*").alias("n"))
               .withColumn("whole", whole)
               .groupBy("family").agg(F.first("whole").alias("whole"), F.map_from_entries(F.collect_list(
                   F.struct("band", F.ceil(F.col("n") / BLOCK_SETS).cast("int")))).alias("cuts")))
    counted = stored(counted, "families")
    near = F.expr("""flatten(transform(array(band - 1, band, band + 1), x -> coalesce(
        transform(sequence(0, cuts[x] - 1), y -> struct(x as band, y as cut)), array())))""")
    own = F.expr("struct(band, cast(pmod(xxhash64(node), cuts[band]) as int) as cut)")
    return (nodes.withColumn("band", band).join(counted, "family")
            .withColumn("cell", F.when(F.col("whole"), F.expr("struct(0 as band, 0 as cut)")).otherwise(own))
            .withColumn("other", F.explode(F.when(F.col("whole"), F.array("cell")).otherwise(near)))
            .withColumn("low", F.least("cell", "other")).withColumn("high", F.greatest("cell", "other"))
            .withColumn("upper", F.col("cell") != F.col("low"))
            .select("node", "family", "copies", "low", "high", "upper"))


def _compare(threshold: int):
    """Links of one pair of cells: each linked node with a partner and the number of
    documents it links to here; the partner is the smallest node reached."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node = table["node"].to_numpy()
        keep = np.sort(np.unique(node, return_index=True)[1])
        table = table.take(keep).combine_chunks()
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        upper = table["upper"].to_numpy(zero_copy_only=False).astype(bool)
        sets = table["shingles"].combine_chunks()
        sets = sets.chunk(0) if isinstance(sets, pa.ChunkedArray) else sets
        size = np.diff(sets.offsets.to_numpy())
        term = np.unique(sets.flatten().to_numpy(), return_inverse=True)[1]
        owner = np.repeat(np.arange(len(node)), size)
        # Only shingles of two sets or more can add to an intersection.
        df = np.bincount(term)
        rank = np.cumsum(df > 1) - 1
        shared = df[term] > 1
        term, owner = rank[term[shared]], owner[shared]
        order = np.argsort(term, kind="stable")
        term, owner = term[order], owner[order]
        common = np.zeros((len(node), len(node)), np.float32)
        for low in range(0, int(term[-1]) + 1 if len(term) else 0, 2048):
            a, b = np.searchsorted(term, [low, low + 2048])
            block = np.zeros((len(node), 2048), np.float32)
            block[owner[a:b], term[a:b] - low] = 1
            common += block @ block.T
        linked = (100 + threshold) * common >= threshold * (size[:, None] + size[None, :]).astype(np.float64)
        np.fill_diagonal(linked, False)
        if upper.any():
            linked &= upper[:, None] != upper[None, :]
        found = np.flatnonzero(linked.any(1))
        links = linked[found].astype(np.int64) @ copies
        edge_from, edge_to = [], []
        root = np.arange(len(node))
        for i in found:  # a forest is enough for the classes
            near = np.append(np.flatnonzero(linked[i]), i)
            roots = np.unique(root[near])
            if len(roots) > 1:
                edge_from += [node[x] for x in roots[1:]]
                edge_to += [node[roots[0]]] * (len(roots) - 1)
                root[np.isin(root, roots)] = roots[0]
        return pa.table({
            "a": np.concatenate([node[found], np.array(edge_from, np.int64)]),
            "b": np.concatenate([node[found], np.array(edge_to, np.int64)]),
            "links": np.concatenate([links, np.zeros(len(edge_from), np.int64)])})
    return run


def similar_documents(docs: DataFrame, threshold: int = 80) -> DataFrame:
    """Join documents whose sets of 5-word shingles are similar, and class them.

    ``docs`` needs ``doc_id`` and ``text``. Two documents are linked when
    100 * |A and B| >= ``threshold`` * |A or B|. Returns one row per input row:
    doc_id, n_shingles, component_id (the smallest id reachable by links, its own
    included) and n_links (documents linked to it). Equal sets are compared once.
    Texts that are null or have no word have no shingles and no links. A row
    without an id keeps a null component and takes no part. Thresholds below 80
    are refused, as the signatures are laid out for 80.
    """
    if not 80 <= threshold <= 100:
        raise ValueError("threshold must be from 80 to 100")
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    known = docs.filter("doc_id is not null")
    rows = stored(docs.mapInArrow(per_slice(_describe), "doc_id bigint, n_shingles bigint, node bigint"), "sets")
    linkable = rows.filter("doc_id is not null and n_shingles > 0")
    nodes = stored(linkable.groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
        F.count("*").alias("copies")), "nodes")
    total = nodes.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    members = stored(nodes.join(_families(known, total), "node"), "members")
    wanted = bit_filter(members.select(F.xxhash64("doc_id").alias("hashed")), "hashed")
    sets = (known.withColumn("hashed", F.xxhash64("doc_id"))
            .mapInArrow(_read_sets(wanted), "doc_id bigint, node bigint, shingles array<bigint>"))
    sets = stored(sets.join(members.select("doc_id", "node"), ["doc_id", "node"], "left_semi"), "shingles")
    links = stored(_cells(members).join(sets.select("node", "shingles"), "node")
                   .groupBy("family", "low", "high")
                   .applyInArrow(_compare(threshold), "a bigint, b bigint, links bigint"), "links")
    found = connected_components(links.filter("a <> b").select("a", "b"))
    classed = nodes.join(found, "node", "left").join(
        links.filter("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")), "node", "left")
    roots = nodes.join(found, "node").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    classed = stored(classed.join(roots, "root", "left").select(
        "node", F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "classes")
    linked = linkable.join(classed, "node").select("doc_id", "n_shingles", "component_id", "n_links")
    alone = rows.filter("doc_id is null or n_shingles = 0").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(0).cast("bigint").alias("n_links"))
    return linked.union(alone)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among a data folder's documents."""
    return similar_documents(documents(spark, data_dir))
