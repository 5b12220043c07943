"""Signatures of shingle sets: similar sets share one, unrelated ones don't."""

from __future__ import annotations

import numpy as np
import pytest

from ecgframe.llm.jaccard_join import signatures


def shared(sets: list[np.ndarray]) -> set[tuple[int, int]]:
    """Pairs of sets with a common signature, each set being tied to the first that has it."""
    value = np.concatenate([np.sort(s) for s in sets]).astype(np.uint64)
    signature, owner = signatures(value, np.concatenate([[0], np.cumsum([len(s) for s in sets])]))
    order = np.lexsort([owner, signature])
    signature, owner = signature[order], owner[order]
    same = (signature[1:] == signature[:-1]) & (owner[1:] != owner[:-1])
    return set(zip(owner[:-1][same].tolist(), owner[1:][same].tolist()))


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 6, 9, 14])
def test_unrelated_short_texts_are_not_candidates(size):
    """A text of w words has w - 4 shingles."""
    rng = np.random.default_rng(size)
    assert shared([rng.integers(0, 2 ** 63, size) for _ in range(20_000)]) == set()


@pytest.mark.parametrize("size", [4, 5, 8, 9, 12, 13, 20, 45, 100])
def test_similar_sets_share_a_signature(size):
    """Pairs that are just similar enough, sharing i of a + b - i shingles."""
    rng = np.random.default_rng(size)
    sets = []
    for _ in range(3000):
        larger = int(rng.integers(size, size * 5 // 4 + 1))
        common = -(-4 * (size + larger) // 9)
        if common > size:
            larger, common = size, size
        held = rng.integers(0, 2 ** 63, size + larger - common)
        sets += [held[:size], np.concatenate([held[:common], held[size:]])]
    found = shared(sets)
    assert {(i, i + 1) for i in range(0, len(sets), 2)} <= found
