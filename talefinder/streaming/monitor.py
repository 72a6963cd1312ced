"""Live counts of model calls per stage in 5-minute windows.

The call log is read as a stream. Calls are deduplicated by ``call_id`` in
the stream's state, so a copy arriving in a later batch is not counted
again, and counted per tumbling window of ``requested_at`` and stage in
update mode. There is no watermark: a call arriving days late still updates
its window. Each micro-batch writes the windows it changed as a new version;
the current count of a window is its latest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talefinder.streaming.tables import Table

WINDOW = "5 minutes"

WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("stage", T.StringType()),
        T.StructField("calls", T.LongType()),
        T.StructField("throttled", T.LongType()),
        T.StructField("version", T.LongType()),
    ]
)


def window_table(path: str) -> Table:
    return Table(path, WINDOW_SCHEMA, required=("window_start", "version"))


def window_counts(calls: DataFrame, width: str = WINDOW) -> DataFrame:
    """Calls and throttled calls per tumbling window and stage (stream or batch)."""
    unique = calls.dropDuplicates(["call_id"])
    return unique.groupBy(F.window("requested_at", width).start.alias("window_start"), "stage").agg(
        F.count("*").alias("calls"), F.count(F.when(F.col("status") == 429, 1)).alias("throttled")
    )


def throttle_windows(spark: SparkSession, calls_stream: DataFrame, out: Table, checkpoint: str, width: str = WINDOW) -> None:
    """Update the window counts with the calls that arrived since the last run, then stop."""
    out.ensure(spark)

    def batch(df: DataFrame, epoch: int) -> None:
        out.write_part(df.withColumn("version", F.lit(epoch).cast("long")), epoch)

    q = (
        window_counts(calls_stream, width)
        .writeStream.outputMode("update")
        .foreachBatch(batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def current_windows(spark: SparkSession, out: Table) -> DataFrame:
    """The latest count of every (window_start, stage)."""
    w = out.read(spark)
    latest = w.groupBy("window_start", "stage").agg(F.max("version").alias("version"))
    return w.join(latest, ["window_start", "stage", "version"]).select("window_start", "stage", "calls", "throttled")


__all__ = ["current_windows", "throttle_windows", "window_counts", "window_table"]
