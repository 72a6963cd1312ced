"""Writing results to fresh locations under the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from talefinder.session import new_work_dir


def write_fresh(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return a reader of it.

    Readers see the data only once the write has committed, and the written
    table cuts the lineage of whatever produced it.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name) + "/data"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
