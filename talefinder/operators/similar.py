"""Episodes that tell a similar story, by the vectors of their chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talefinder.operators import knn
from talefinder.operators.config import INDEX_MODEL, MODEL_DIMS
from talefinder.operators.index import current_entries
from talefinder.operators.tracing import searchable_entry
from talefinder.session import new_work_dir


def episode_vectors(chunks: DataFrame, model: str = INDEX_MODEL, dim: int | None = None) -> DataFrame:
    """``(filename, vec)``: the sum of each file's current vectors, every one brought to length 1 first.

    Sums are built part by part on each executor, so a file with very many chunks
    doesn't fill a task. Files whose vectors cancel out are left out.
    """
    dim = dim or MODEL_DIMS[model]
    entries = current_entries(chunks).where(searchable_entry(model, dim)).withColumn("wide", F.col("embedding").cast("array<double>"))
    sized = entries.withColumn("norm", F.sqrt(F.aggregate("wide", F.lit(0.0), lambda total, x: total + x * x)))
    sums = sized.groupBy("filename").agg(*[F.sum(F.col("wide")[i] / F.col("norm")).alias(f"_{i}") for i in range(dim)])
    return sums.select("filename", F.array(*[f"_{i}" for i in range(dim)]).alias("vec")).where(knn.usable())


def similar_episodes(chunks: DataFrame, k: int = 5, model: str = INDEX_MODEL, dim: int | None = None) -> DataFrame:
    """``(filename, rank, similar_filename, score)``: the ``k`` other episodes nearest to each, by cosine.

    Every pair is scored, in blocks. Ties go to the smaller file name.
    """
    numbered = episode_vectors(chunks, model, dim).select(F.monotonically_increasing_id().alias("qid"), "filename", F.lit(model).alias("model"), "vec")
    path = new_work_dir(chunks.sparkSession, "episodes") + "/vectors"
    numbered.write.parquet(path)  # so that the numbers stay
    # Read once for each side: two sides with the very same columns can't be told apart in a cogroup.
    episodes, items = (chunks.sparkSession.read.schema(numbered.schema).parquet(path) for _ in range(2))
    n, items = episodes.count(), items.withColumn("chunk_id", F.lit(0))
    near = knn.top_k_candidates(episodes, items, k + 1, n_queries=n, n_items=n, per_file=True)  # one more, for the episode itself
    names = episodes.select("qid", F.col("filename").alias("of"))
    ranked = knn.rank(near.join(names, "qid").where("filename != of").drop("of"), k, per_file=True)
    return ranked.join(names, "qid").select(F.col("of").alias("filename"), "rank", F.col("filename").alias("similar_filename"), "score")
