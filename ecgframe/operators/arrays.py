"""Turning array elements into rows without recomputing the array."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def each_element(df: DataFrame, array: str | Column, name: str, keep: tuple = (),
                 position: str | None = None) -> DataFrame:
    """One row per element of ``array`` (nulls inside the array included,
    empty and null arrays giving no row), with the ``keep`` columns.

    A plain ``explode`` of a computed array makes the optimizer add a
    ``size(array) > 0`` filter and push it below the projection, which
    evaluates the array expression twice per row; the outer form with a
    filter on the element position has the same result and evaluates it once.
    """
    arr = F.col(array) if isinstance(array, str) else array
    pos = position or "_element_pos"
    out = (df.select(*keep, F.posexplode_outer(arr).alias(pos, name))
           .filter(F.col(pos).isNotNull()))
    return out if position else out.drop(pos)
