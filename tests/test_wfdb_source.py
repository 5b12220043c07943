"""Reading some records of a WFDB archive: which files are opened, and the rows that come back."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from ecgframe.sources.wfdb_source import read_records


@pytest.fixture()
def archive(fresh_dir) -> str:
    """Forty made-up records in four folders."""
    for i in range(40):
        folder = f"{fresh_dir}/p{i % 4}"
        os.makedirs(folder, exist_ok=True)
        with open(f"{folder}/r{i:02d}.hea", "w") as f:
            f.write(f"r{i:02d} 2 100 3\n" + "".join(f"r{i:02d}.dat 16 10/mV 16 0 0 0 0 {lead}\n" for lead in ("I", "II")))
        with open(f"{folder}/r{i:02d}.dat", "wb") as f:
            f.write(np.arange(i, i + 6, dtype="<i2").tobytes())
    return fresh_dir


def test_reading_with_spark(spark, archive):
    os.remove(f"{archive}/p3/r03.dat")
    rows = read_records(spark, archive, records_per_task=9)
    found = {r["record"]: r for r in rows.collect()}
    assert len(found) == 40 and found["p3/r03"]["status"] == "unreadable"
    assert found["p2/r10"]["lead_names"] == ["I", "II"]
    np.testing.assert_allclose(found["p2/r10"]["signal"], [[1.0, 1.2, 1.4], [1.1, 1.3, 1.5]], atol=1e-6)
    some = rows.filter(F.col("record").isin("p1/r05", "p2/r10")).select("record", "fs")
    assert sorted(map(tuple, some.collect())) == [("p1/r05", 100), ("p2/r10", 100)]
    assert some.rdd.getNumPartitions() == 1
    assert read_records(spark, archive, ["fs", "record"]).filter("record = 'none'").count() == 0
    assert read_records(spark, f"{archive}/empty").count() == 0
