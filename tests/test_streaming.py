"""Incremental jobs on small folders and tables the tests build."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from talefinder.streaming.tables import append, declare, transcript_table


def _write(folder, name, data: bytes, age_days: float = 0.0):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)
    ts = time.time() - age_days * 86400
    os.utime(path, (ts, ts))


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="run-")


def test_required_key_refuses_null(spark, work):
    table = transcript_table(f"{work}/raw")
    declare(spark, "talefinder_test_raw", table)
    declare(spark, "talefinder_test_raw", table)
    good = spark.createDataFrame([("a.mp3", "1", "2", "t", None)], table.schema)
    bad = spark.createDataFrame([(None, "1", "2", "t", None)], table.schema)
    with pytest.raises(Exception, match="filename"):
        append(table, good.unionByName(bad))
    assert table.read(spark).count() == 0
    append(table, good)
    assert table.read(spark).count() == 1
    assert spark.table("talefinder_test_raw").count() == 1
