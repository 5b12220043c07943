"""Vector codes against Lloyd's rounds over all pairs in plain integer arithmetic."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ecgframe.llm.vector_codes import LEAF, Codebook, codebook_digest, compress_vectors, tree_order


def plain(rows: list[tuple], width: int, entries: int, rounds: int):
    kept = [r for r in rows if r[1] and len(r[1]) == width and all(x is not None and math.isfinite(x) for x in r[1])]
    kept.sort(key=lambda r: r[0])
    points = np.array([[math.floor(x * 1024) for x in r[1]] for r in kept]).reshape(len(kept), 4, -1)
    books = [points[:entries, p].copy() for p in range(4)]

    def nearest(p):
        apart = ((points[:, p, None] - books[p][None]) ** 2).sum(2)
        return apart.argmin(1), apart.min(1)

    for _ in range(rounds):
        for p in range(4):
            code = nearest(p)[0]
            for e in set(code.tolist()):
                books[p][e] = points[code == e, p].sum(0) // (code == e).sum()
    codes, errors = zip(*(nearest(p) for p in range(4)))
    return ({r[0]: ("".join(f"{c[i]:02x}" for c in codes), int(sum(e[i] for e in errors))) for i, r in enumerate(kept)},
            np.stack(books))


@pytest.mark.parametrize("spread, scale", [(0.01, 1), (1.0, 1), (0.3, 30_000)])
def test_same_codes_as_all_pairs(spark, spread, scale):
    """Clustered and scattered made-up vectors, with ties, copies and unusable ones."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 8)) * scale
    rows = [(int(i), [float(np.float32(x)) for x in centres[i % 30] + rng.normal(size=8) * spread * scale], int(i) % 3)
            for i in rng.permutation(900)]
    rows += [(900 + i, rows[i][1], None) for i in range(50)]
    rows += [(-1, None, 1), (-2, [1.0, None] * 4, 1), (-3, [math.nan] * 8, 1), (-4, [math.inf] * 8, 1), (2000, [1.0] * 4, 1),
             (-5, [], 1)]
    frame = spark.createDataFrame(rows, "vec_id bigint, vector array<float>, label int").repartition(3)
    codes, books = compress_vectors(frame, entries=40)
    expected, expected_books = plain(rows, 8, 40, 4)
    assert (books == expected_books).all() and codebook_digest(books) == codebook_digest(expected_books)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in codes.collect()} == expected


def test_whole_leaves_go_to_one_entry():
    """In tight clusters, leaves are assigned without comparing their parts."""
    rng = np.random.default_rng(2)
    centres = rng.integers(-10 ** 6, 10 ** 6, (8, 4))
    points = np.repeat(centres, 4 * LEAF, 0) + rng.integers(-3, 4, (32 * LEAF, 4))
    points = points[tree_order(points, LEAF)]
    whole, codes = Codebook(centres).nearest(points)
    assert (whole >= 0).mean() > 0.7
    assert (codes == ((points[:, None] - centres[None]) ** 2).sum(2).argmin(1)).all()


def test_tables_without_usable_vectors(spark):
    for rows in ([], [(1, None, 1), (2, [], 2)]):
        codes, books = compress_vectors(spark.createDataFrame(rows, "vec_id bigint, vector array<float>, label int"))
        assert codes.count() == 0 and books.size == 0
