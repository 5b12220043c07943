"""Statistics of whole document texts that tell prose from junk in any language."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecgframe.llm.words import Words, find_words, per_slice, windows

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Inputs of the quality models, all of them shares or logarithms.
FEATURES = ("log_words", "word_length", "symbols", "capitals", "digits", "punctuation", "exclamations",
            "dup_lines", "repeats", "distinct", "next_same", "lines", "short_words", "long_words", "word_length_spread")

REPEAT_WINDOW = 5


def _bytes_in(characters: str) -> np.ndarray:
    held = np.zeros(256, bool)
    held[list(characters.encode())] = True
    return held


_SYMBOLS = _bytes_in("#*$%&|<>")
_CAPITALS = _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _bytes_in("0123456789")
_PUNCTUATION = _bytes_in(".,;:?'\"()-")
_MARKS = _bytes_in("!")
_SPACES = _bytes_in(" \t\n\v\f\r")


def _per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` over each range of ``at``."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[at[1:]] - total[at[:-1]]


def _repeated(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs twice or more, and whether it occurred before."""
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    later = np.zeros(len(key), bool)
    later[order[1:]] = same
    twice = later.copy()
    twice[order[:-1]] |= same
    return twice, later


def _repeat_words(words: Words) -> np.ndarray:
    value, row, at = windows(words, REPEAT_WINDOW)
    twice, _ = _repeated(value + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    edge = np.zeros(len(words.hash) + 1, np.int64)
    edge[at[twice]] += 1
    edge[at[twice] + REPEAT_WINDOW] -= 1
    return _per_text(np.cumsum(edge[:-1]) > 0, words.first)


def _duplicate_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word that equal an earlier line, and all lines with a word."""
    breaks = np.flatnonzero(words.data == 10)
    start = np.sort(np.concatenate([words.text_at[:-1], breaks + 1]))
    end = np.sort(np.concatenate([breaks, words.text_at[1:]]))
    held = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[held], end[held]
    row = np.searchsorted(words.text_at, start, "right") - 1
    _, later = _repeated(words.span_hash(start, end) + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    n = len(words.text_at) - 1
    return np.bincount(row[later], minlength=n), np.bincount(row, minlength=n)


def text_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    """``COUNTS`` and ``FEATURES`` of each text; a null text counts as empty.

    Word characters are code points. A repeated word lies in a window of five
    words that the text holds twice or more, its first occurrence included.
    """
    words = find_words(texts)
    data, at, n_words = words.data, words.text_at, words.count
    count = {name: _per_text(held[data], at) for name, held in (
        ("symbols", _SYMBOLS), ("capitals", _CAPITALS), ("digits", _DIGITS),
        ("punctuation", _PUNCTUATION), ("exclamations", _MARKS), ("spaces", _SPACES))}
    chars = _per_text((data & 0xC0) != 0x80, at)
    word_chars = chars - count["spaces"]
    dup_lines, lines = _duplicate_lines(words)
    repeats = _repeat_words(words)
    length = words.end - words.start
    _, known = _repeated(words.hash + words.row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    next_same = np.zeros(len(length), bool)
    next_same[1:] = (words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1])
    of_words, of_chars = np.maximum(n_words, 1), np.maximum(word_chars, 1)
    mean = _per_text(length, words.first) / of_words
    spread = np.sqrt(np.maximum(_per_text(length * length, words.first) / of_words - mean * mean, 0))
    return {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": count["symbols"],
        "n_dup_lines": dup_lines, "n_repeat_words": repeats,
        "log_words": np.log1p(n_words), "word_length": np.log1p(word_chars / of_words),
        "symbols": np.sqrt(count["symbols"] / of_chars), "capitals": count["capitals"] / of_chars,
        "digits": count["digits"] / of_chars, "punctuation": count["punctuation"] / of_chars,
        "exclamations": np.sqrt(count["exclamations"] / of_chars), "dup_lines": dup_lines / np.maximum(lines, 1),
        "repeats": repeats / of_words, "distinct": 1 - _per_text(known, words.first) / of_words / np.log1p(of_words),
        "next_same": _per_text(next_same, words.first) / of_words, "lines": np.sqrt(lines / of_words),
        "short_words": _per_text(length <= 3, words.first) / of_words,
        "long_words": _per_text(length >= 10, words.first) / of_words, "word_length_spread": np.log1p(spread)}


def _stats_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    stats = text_stats(batch["text"])
    features = np.stack([stats[name] for name in FEATURES], 1).astype(np.float64)
    return pa.record_batch({
        "doc_id": batch["doc_id"], **{name: stats[name].astype(np.int64) for name in COUNTS},
        "features": pa.ListArray.from_arrays(np.arange(len(features) + 1, dtype=np.int32) * len(FEATURES),
                                             features.ravel())})


def document_stats(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, the ``COUNTS`` and an array of the ``FEATURES``."""
    counts = ", ".join(f"{name} bigint" for name in COUNTS)
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        per_slice(_stats_rows), f"doc_id bigint, {counts}, features array<double>")


def feature_matrix(column: pa.Array) -> np.ndarray:
    """An array column of features as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
