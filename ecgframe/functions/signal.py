"""Waveform math as Column expressions over ``array<array<float>>`` (lead-major).

These are higher-order array functions evaluated inside the JVM; the signal
never leaves the executor's Tungsten rows. Kernels that need FFTs or peak
search live in ``ecgframe.operators.beats`` / ``ecgframe.operators.signals``
and run as Arrow-batched NumPy.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def finite_or_zero(x: Column) -> Column:
    """NaN, +Inf and -Inf -> 0; other samples unchanged (type kept)."""
    return F.when(is_finite(x), x).otherwise(F.lit(0.0).cast("float"))


def sanitize(signal: str | Column) -> Column:
    return F.transform(_col(signal), lambda lead: F.transform(lead, finite_or_zero))


def count_nonfinite(signal: str | Column) -> Column:
    per_lead = F.transform(_col(signal),
                           lambda lead: F.size(F.filter(lead, lambda x: ~is_finite(x))))
    return F.aggregate(per_lead, F.lit(0), lambda acc, n: acc + n)


def quantize(signal: str | Column, gain: float = 1000.0) -> Column:
    """mV -> integer counts, truncating toward zero; non-finite samples -> 0.

    The product is taken in single precision like the stored samples, so a
    sample stored as k steps of 1/gain gives exactly k counts. Samples beyond the
    range of 32-bit counts take its nearest end (the lowest value marks a missing
    sample in record files, so it is left out).
    """
    g, most = F.lit(float(gain)).cast("float"), 2 ** 31 - 1

    def count(x: Column) -> Column:
        scaled = x.cast("float") * g
        return (F.when(~is_finite(x), F.lit(0)).when(scaled >= float(most), F.lit(most))
                .when(scaled <= float(-most), F.lit(-most)).otherwise(scaled.cast("int")))

    return F.transform(_col(signal), lambda lead: F.transform(lead, count))


def lead_lengths(signal: str | Column) -> Column:
    return F.transform(_col(signal), lambda lead: F.size(lead))


def swap_positions(values: str | Column, i: Column, j: Column) -> Column:
    """Exchange elements at 0-based positions i and j."""
    return F.transform(_col(values), lambda x, k: F.when(k == i, _col(values)[j])
                       .when(k == j, _col(values)[i]).otherwise(x))


def sum_samples(signal: str | Column) -> Column:
    """Sum of all samples (double) with non-finite samples as 0."""
    return F.aggregate(_col(signal), F.lit(0.0), lambda acc, lead: acc + F.aggregate(
        lead, F.lit(0.0), lambda a, x: a + F.when(is_finite(x), x.cast("double"))
        .otherwise(F.lit(0.0))))


def n_samples(signal: str | Column) -> Column:
    return F.aggregate(_col(signal), F.lit(0).cast("long"),
                       lambda acc, lead: acc + F.size(lead))
