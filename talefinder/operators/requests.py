"""Reports and transforms over the search request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talefinder.functions.embedding import DEFAULT_DIM, token_buckets
from talefinder.functions.text import normalise_text, strip, utc_date
from talefinder.operators.config import INDEX_MODEL, MODEL_DIMS, dims_column


def normalize_queries(requests: DataFrame) -> DataFrame:
    """Texts stripped at both ends; requests left empty are dropped."""
    q = requests.select("query_id", strip("query_text").alias("query_text"))
    return q.where(F.length("query_text") > 0)


def searchable(requests: DataFrame) -> DataFrame:
    """Requests whose text is not blank."""
    return requests.where(F.length(strip("query_text")) > 0)


def popular_queries(requests: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent normalised texts with first and last time asked.

    The top ``n`` is taken with an ordered limit, so only ``n`` rows per
    partition reach the final ranking.
    """
    q = requests.select(normalise_text("query_text").alias("query_norm"), "asked_at").where(
        F.length("query_norm") > 0
    )
    g = q.groupBy("query_norm").agg(
        F.count("*").alias("requests"), F.min("asked_at").alias("first_asked"), F.max("asked_at").alias("last_asked")
    )
    top = g.orderBy(F.desc("requests"), F.asc("query_norm")).limit(n)
    w = Window.orderBy(F.desc("requests"), F.asc("query_norm"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "query_norm", "requests", "first_asked", "last_asked")


def distinct_query_count(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Requests and approximate distinct normalised texts per UTC day."""
    q = requests.select(utc_date("asked_at").alias("day"), normalise_text("query_text").alias("q")).where(
        F.length("q") > 0
    )
    g = q.groupBy("day").agg(F.count("*").alias("requests"), F.approx_count_distinct("q", rsd).alias("_d"))
    return g.select("day", "requests", F.least(F.col("_d"), F.col("requests")).cast("long").alias("distinct_texts"))


def embed_text(requests: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """Occupied hashed-token buckets of every non-blank request text."""
    return searchable(requests).select("query_id", token_buckets("query_text", dim).alias("buckets"))


def vector_problem(vec: F.Column, model: F.Column, dims: dict[str, int], *, order: str) -> F.Column:
    """First reason a vector cannot be searched, or null.

    ``order`` is ``"query"`` (null, model, dimension, zero, not_unit) or
    ``"entry"`` (model, null, zero, dimension, not_unit).
    """
    dim = dims_column(model, dims)
    has_null = F.exists(vec, lambda x: x.isNull())
    all_zero = F.forall(vec, lambda x: x == 0)
    norm = F.sqrt(F.aggregate(vec, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    checks = {
        "null": vec.isNull() | has_null,
        "model": model.isNull() | dim.isNull(),
        "dimension": F.size(vec) != dim,
        "zero": all_zero,
        "not_unit": F.abs(norm - 1.0) > 0.001,
    }
    names = ["null", "model", "dimension", "zero", "not_unit"] if order == "query" else ["model", "null", "zero", "dimension", "not_unit"]
    expr = F.lit(None).cast("string")
    for name in reversed(names):
        expr = F.when(checks[name], F.lit(name)).otherwise(expr)
    return expr


def query_vector_validation(
    requests: DataFrame, dims: dict[str, int] = MODEL_DIMS, index_model: str = INDEX_MODEL
) -> DataFrame:
    """Non-blank requests whose stored vector cannot be searched, with the first reason."""
    q = searchable(requests)
    problem = vector_problem(F.col("query_embedding"), F.col("model_id"), dims, order="query")
    reason = F.coalesce(problem, F.when(F.col("model_id") != index_model, F.lit("old_model")))
    return q.select("query_id", reason.alias("reason")).where(F.col("reason").isNotNull())
