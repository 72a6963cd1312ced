"""Settings of the embedding models behind the index."""

from __future__ import annotations

from pyspark.sql import functions as F

# Vector length of each embedding model of the index.
MODEL_DIMS = {"embed-m2": 64, "embed-m1": 48}
INDEX_MODEL = "embed-m2"


def dims_column(model: str | F.Column, dims: dict[str, int] = MODEL_DIMS) -> F.Column:
    """The configured vector length of a model id, null for an unknown model."""
    m = F.col(model) if isinstance(model, str) else model
    expr = F.lit(None).cast("int")
    for name, dim in dims.items():
        expr = F.when(m == name, F.lit(dim)).otherwise(expr)
    return expr
