"""WFDB records of every encoding, in segments and with faults, made up by hand."""

from __future__ import annotations

import numpy as np
import pytest

from ecgframe.operators.lookup import likely_among


def packed(values: list[int], fmt: str) -> bytes:
    """The bytes of samples, put together bit by bit."""
    if fmt == "212":
        out = b""
        for i in range(0, len(values), 2):
            a, b = values[i] & 4095, (values[i + 1] if i + 1 < len(values) else 0) & 4095
            out += bytes([a & 255, a >> 8 | (b >> 8) << 4, b & 255])
        return out[:-(-len(values) * 3 // 2)]
    if fmt in ("310", "311"):
        out = b""
        for i in range(0, len(values), 3):
            a, b, c = ([v & 1023 for v in values[i:i + 3]] + [0, 0])[:3]
            word = a | b << 10 | c << 20 if fmt == "311" else a << 1 | (c & 31) << 11 | b << 17 | (c >> 5) << 27
            out += word.to_bytes(4, "little")
        return out
    dtype, zero = {"16": ("<i2", 0), "32": ("<i4", 0), "61": (">i2", 0), "80": ("u1", 128), "160": ("<u2", 32768)}[fmt]
    return (np.array(values) + zero).astype(dtype).tobytes()


def test_rows_that_no_key_asks_for_are_left_out_of_the_scan(spark):
    rows = spark.range(20_000).selectExpr("concat('file ', id) AS name", "id")
    kept = {r["id"] for r in likely_among(rows, "name", rows.filter("id % 100 = 7")).collect()}
    assert {i for i in range(20_000) if i % 100 == 7} <= kept and len(kept) < 230
    assert likely_among(rows, "name", rows.limit(0)).count() == 0
