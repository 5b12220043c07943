"""Merkle proofs against a plain construction of the trees."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from ecgframe.llm import merkle_manifest


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and each node's siblings to its left and right, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = i // 3 * 3
            path.append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + 3])))
        nodes = [h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
        at = [i // 3 for i in at]
    return nodes[0], paths


def plain(rows: list[tuple]) -> list[tuple]:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees[source] = own, *climb([leaf(r) for r in own])
    root, tops = climb([trees[s][1] for s in sources])
    out = []
    for source, top in zip(sources, tops):
        own, subroot, paths = trees[source]
        for row, path in zip(own, paths):
            path = path + top
            changed = row
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0 and row[4] is not None:
                changed = (*row[:4], row[4].replace("\n", ""))
            node = leaf(changed)
            for left, right in path:
                node = h(left, node, right)
            out.append((row[0], leaf(row), subroot, root, h(*(x for pair in path for x in pair)), node, node == root))
    return out


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3, None: 1}, {"a": 250, "b": 82, "": 4, None: 7, "é": 1}])
def test_same_proofs_as_plain_trees(spark, monkeypatch, fresh_dir, sizes):
    """Made-up rows with null values, line feeds and, in the largest source, several blocks."""
    rows = []
    for source, n in sizes.items():
        for i in range(n):
            at = 7 * len(rows) % 1009
            text = None if i % 11 == 3 else f"text {at}\nsecond é" if i % 2 else ""
            rows.append((at, source, None if i % 5 == 0 else "en", None if i % 7 == 0 else i, text))
    rows.append((None, "a", None, None, None))
    path = f"{fresh_dir}/documents.parquet"
    spark.createDataFrame(rows, "doc_id bigint, source string, lang string, n_chars int, text string").repartition(3).write.parquet(path)
    found = merkle_manifest.document_manifest(spark, fresh_dir)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain(rows), key=str)


def test_empty_table(spark, fresh_dir):
    spark.createDataFrame([], "doc_id bigint, source string, lang string, n_chars int, text string").write.parquet(
        f"{fresh_dir}/documents.parquet")
    assert merkle_manifest.document_manifest(spark, fresh_dir).count() == 0
