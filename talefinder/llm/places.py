"""Numbers rows in order at any size, without bringing a group's rows together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talefinder.session import new_work_dir

_ROW_BITS = 33  # a row's number within its partition takes the lower bits of monotonically_increasing_id


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``at``, each row's place within its ``group`` by ``order`` (from 0), and ``total``, the group's rows.

    Rows are dealt out by ranges of group and order, so a large group spreads
    over many tasks; only the number of rows of each group in each partition is
    summed up. ``group`` must not be null. ``rows`` are written first, since they
    are read twice, and the result stands on a checkpoint, so numbers stay the
    same if an executor is lost.
    """
    path = f"{new_work_dir(rows.sparkSession, 'numbered')}/rows"
    rows.write.parquet(path)
    rows = rows.sparkSession.read.schema(rows.schema).parquet(path)
    keys = (group, *order)
    dealt = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id())
    dealt = dealt.withColumn("part", F.shiftright("at", _ROW_BITS)).checkpoint()
    runs = dealt.groupBy(group, "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    ahead = F.coalesce(F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = runs.select(group, "part", (F.col("first") - ahead).alias("shift"), F.sum("n").over(whole).alias("total"))
    return dealt.join(shifts, [group, "part"]).withColumn("at", F.col("at") - F.col("shift")).drop("part", "shift")
