"""Merkle trees over a table of documents: one digest for the whole table, and for each
document the digests that prove its place in it.

Each source has a tree over its documents, and a tree over the sources ends in the root.
Nodes are cut into blocks of neighbours. A block keeps every level of its part of the tree as
one string of hexadecimal digests, so parents are hashes of its fixed-width substrings
and a node's siblings are the substrings beside it. The blocks' own roots are the nodes of the
next tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ecgframe.llm.storage import documents, stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
WIDTH = 64
FAN = 3
HEIGHT = 5
BLOCK = FAN ** HEIGHT

_TOP = "element_at(levels, -1)"
#: All levels of a block from its leaves up: parents are hashed until one node is left, and in
#: trees of several blocks through the full height.
_LEVELS = f"""aggregate(sequence(1, {HEIGHT}), array(leaves), (levels, i) -> if(
    size > {BLOCK} or octet_length({_TOP}) > {WIDTH},
    concat(levels, array(cast(array_join(transform(
        sequence(0, cast((octet_length({_TOP}) - 1) div {FAN * WIDTH} as int)),
        k -> sha2(substring({_TOP}, k * {FAN * WIDTH} + 1, {FAN * WIDTH}), 256)), '') as binary))),
    levels))"""
#: The siblings left and right of a block's node ``at``, level by level.
_PATH = f"""transform(slice(levels, 1, size(levels) - 1), (level, i) -> transform(
    array(element_at(array({', '.join(str(FAN ** i) for i in range(HEIGHT))}), i + 1)), width -> struct(
        cast(substring(level, (at div width div {FAN}) * {FAN * WIDTH} + 1,
                       (at div width) % {FAN} * {WIDTH}) as string) as left,
        cast(substring(level, (at div width + 1) * {WIDTH} + 1,
                       ({FAN - 1} - (at div width) % {FAN}) * {WIDTH}) as string) as right))[0])"""
_NO_PATH = "cast(array() as array<struct<left: string, right: string>>)"


def leaf(*values: Column) -> Column:
    """The digest of a record: each value as its length in bytes, a colon and its text, null as ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each node's place in its tree (``at``, from 0) and the tree's ``size``.

    Nodes are sorted over range partitions, so that a tree with most of the nodes spans many tasks."""
    placed = stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("_id", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("_id", 33).alias("_part")
    tree = Window.partitionBy("tree")
    runs = placed.groupBy("tree", part).agg(F.min("_id").alias("_first"), F.count("*").alias("_n")).select(
        "tree", "_part", "_first", F.sum("_n").over(tree).alias("size"),
        F.coalesce(F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    return placed.withColumn("_part", part).join(runs, ["tree", "_part"]).select(
        *nodes.columns, (F.col("_id") - F.col("_first") + F.col("_before")).alias("at"), "size")


def _blocks(nodes: DataFrame) -> DataFrame:
    """The blocks of all trees: tree, block, nodes, levels, root, and the siblings ``above`` the block.

    ``nodes`` has tree, at, size, digest and item, which is handed through."""
    block = F.floor(F.col("at") / BLOCK).alias("block")
    blocks = stored(
        nodes.groupBy("tree", "size", block).agg(F.array_sort(F.collect_list(F.struct("at", "digest", "item"))).alias("nodes"))
        .withColumn("leaves", F.expr("cast(array_join(nodes.digest, '') as binary)"))
        .select("tree", "size", "block", F.col("nodes.item").alias("items"), F.expr(_LEVELS).alias("levels")), "blocks")
    top = F.expr(f"cast({_TOP} as string)")
    if blocks.filter(F.col("size") > BLOCK).isEmpty():
        return blocks.select("tree", "block", "items", "levels", top.alias("root"), F.expr(_NO_PATH).alias("above"))
    higher = _nodes(_blocks(blocks.select("tree", F.col("block").alias("at"), F.ceil(F.col("size") / BLOCK).alias("size"),
                                          top.alias("digest"), F.col("block").alias("item"))))
    return blocks.join(higher.select("tree", F.col("item").alias("block"), "root", F.col("path").alias("above")),
                       ["tree", "block"]).select("tree", "block", "items", "levels", "root", "above")


def _nodes(blocks: DataFrame) -> DataFrame:
    """One row per node: tree, item, root, and ``path``, its siblings from its own level up to the root."""
    return blocks.select("tree", "root", "levels", "above", F.posexplode("items").alias("at", "item")).select(
        "tree", "item", "root", F.concat(F.expr(_PATH), "above").alias("path"))


def merkle_proofs(records: DataFrame, order: list[str]) -> DataFrame:
    """The proof of every record: item, subroot, root and ``path``, its siblings up to the root.

    ``records`` has ``tree`` (null allowed), ``digest``, the columns of ``order`` and ``item``, which is
    handed through. A tree's nodes follow ``order``, ties the digest. While several remain, every three neighbours become
    the digest of their concatenation. The trees' subroots, ordered by tree with null first, are joined alike.
    An empty table has no proofs."""
    # A mark before each name keeps its order and leaves the empty string to null.
    named = records.withColumn("tree", F.coalesce(F.concat(F.lit("="), "tree"), F.lit("")))
    blocks = _blocks(_numbered(named, [*order, "digest"]).select("tree", "at", "size", "digest", "item"))
    subroots = blocks.filter("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("item"), F.col("root").alias("digest"))
    tops = _nodes(_blocks(_numbered(subroots, ["item"])))
    joined = blocks.join(tops.select(F.col("item").alias("tree"), F.col("root").alias("whole"), F.col("path").alias("over")), "tree")
    return _nodes(joined.select("tree", F.struct(F.col("root").alias("subroot"), F.col("whole").alias("root")).alias("root"),
                                "items", "levels", F.concat("above", "over").alias("above"))).select(
        "item", "root.subroot", "root.root", "path")


def folded(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest and its siblings lead to."""
    return F.aggregate(path, digest, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's leaf, the roots over it, the digest of its siblings, and whether it is still
    proven when a lossy copy has removed the line feeds of half of the texts.

    Which texts lose them depends on the id alone; rows without an id are left as they are."""
    docs = documents(spark, data_dir)
    values = [F.col(name) for name in FIELDS]
    joined = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0,
                    leaf(*values[:-1], F.translate("text", "\n", "")))
    records = docs.select(F.col("source").alias("tree"), "doc_id", leaf(*values).alias("digest"), joined.alias("changed"))
    proofs = merkle_proofs(stored(records, "leaves").withColumn("item", F.struct("doc_id", "digest", "changed")), ["doc_id"])
    siblings = F.array_join(F.transform("path", lambda beside: F.concat(beside["left"], beside["right"])), "")
    return proofs.select(
        F.col("item.doc_id").alias("doc_id"), F.col("item.digest").alias("leaf"), "subroot", "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.coalesce("item.changed", "item.digest"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
