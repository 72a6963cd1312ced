"""Merging a table's small parts under its readers and streams."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from talefinder.streaming.tables import Table, name_live_parts, transcript_table
from tests.conftest import bag


@pytest.fixture()
def table(spark):
    table = transcript_table(tempfile.mkdtemp(prefix="run-") + "/raw [1]").ensure(spark)
    for part in range(7):
        table.write_part(rows(spark, part), part)
    return table


def rows(spark, part):
    """Repeated rows, nulls and padded text, made up for the test."""
    some = spark.range(3).select(F.lit(f"{part}.mp3").alias("filename"), F.lit("1").alias("series"), F.lit(None).alias("episode"), F.lit(" szó \n").alias("transcript_text"))
    return some.withColumn("processed_at", F.timestamp_seconds(F.lit(part)))


def files(table, spark):
    return len(table.read(spark).inputFiles())


def test_merging_changes_files_but_not_rows(spark, table):
    before = bag(table.read(spark).collect())
    assert files(table, spark) >= 7
    assert table.merge_parts(spark) == 7
    assert files(table, spark) == 1 and bag(table.read(spark).collect()) == before
    assert table.merge_parts(spark) == 0
    table.write_part(rows(spark, 7), 7)
    after = before + bag(rows(spark, 7).collect())
    assert bag(table.read(spark).collect()) == after
    assert table.merge_parts(spark) == 2 and files(table, spark) == 1
    assert bag(table.read(spark).collect()) == after
    assert len(table.replaced_parts(spark)) == 9  # eight appended, one merged
    name_live_parts(spark, "talefinder_merged_rows", table)
    assert bag(spark.table("talefinder_merged_rows").collect()) == after


def test_files_follow_the_size_of_the_data(spark, table):
    before = files(table, spark)
    assert table.merge_parts(spark, file_bytes=8_000) == 7
    assert 1 < files(table, spark) < before


@pytest.mark.parametrize("folder", ["_merged", "_merges"])
def test_a_crash_while_merging_leaves_the_table_whole(spark, table, folder, monkeypatch):
    before, write = bag(table.read(spark).collect()), Table.write_part

    def stop(own, df, part):
        if own.path.endswith("_merged"):
            write(own, df, part)
        if own.path.endswith(folder):
            raise RuntimeError("made up for the test")

    monkeypatch.setattr(Table, "write_part", stop)
    with pytest.raises(RuntimeError):
        table.merge_parts(spark)
    monkeypatch.undo()
    assert bag(table.read(spark).collect()) == before
    assert table.merge_parts(spark) == 7
    assert bag(table.read(spark).collect()) == before and files(table, spark) == 1
