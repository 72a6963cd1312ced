"""Mixing sources to target weights by repeating documents.

Each source gets a share of the mix. Its repetition rate is that share over its
size; every document is taken floor(rate) times and once more with probability
equal to the rest. The extra copies are drawn from a hash-seeded start over
documents sorted by size, so that each document has exactly that probability
while short and long ones are drawn evenly and the source lands on its share.
Large sources are dealt into several strata, so none is gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRATUM = 10_000


def word_count(text: Column | str) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``sizes`` (source, source_size, ...) with each source's ``target``.

    Sources in code-point order, null last, weigh ``weights`` in turn. Together
    they get ``share`` times all sizes (``most`` times at the utmost), by weight,
    but none more than ``most`` times its own size: what it can't take goes to
    the others by weight.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    sized = sizes.withColumn("place", F.row_number().over(ordered) - 1).withColumn("weight", weight)
    # A source is full once the level (words per unit of weight) passes its brim; the first source
    # whose brim lies above the level that the rest of the words reaches ends the full ones.
    brim = sized.withColumn("brim", F.lit(most) * F.col("source_size") / F.col("weight"))
    by_brim = Window.orderBy("brim", "place")
    before, after = by_brim.rowsBetween(Window.unboundedPreceding, -1), by_brim.rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    left = F.lit(min(share, most)) * F.sum("source_size").over(everywhere) - F.coalesce(
        F.sum(F.lit(most) * F.col("source_size")).over(before), F.lit(0.0)
    )
    level = left / F.sum("weight").over(after)
    levels = brim.withColumn("level", level)
    final = F.min(F.when(F.col("level") <= F.col("brim"), F.struct("brim", "place", "level"))).over(everywhere)["level"]
    target = F.least(F.lit(most) * F.col("source_size"), F.coalesce(final, F.lit(float("inf"))) * F.col("weight"))
    return levels.withColumn("target", target).drop("place", "weight", "brim", "level")


def mix(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
    key: str = "doc_id", source: str = "source", text: str = "text", seed: int = 0, carry: Sequence[str] | None = None,
) -> DataFrame:
    """Every row of ``docs`` as struct ``doc``, with size, source_size, target and ``copies``.

    ``carry`` names the columns that ``doc`` holds, all by default; without the
    text, only numbers are shuffled.

    Null sources are one source of their own. Null and blank texts have size 0;
    they are dealt copies like others but add no words. Reruns agree; equal rows
    may swap places. Columns of ``docs`` keep their names inside ``doc``.
    """
    rows = docs.select(
        F.struct(*(carry or ["*"])).alias("doc"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
        F.xxhash64(F.lit(seed), F.col(key), F.col(text)).alias("draw"),
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    rates = source_targets(sizes, weights, share, most).select(
        F.col("source").alias("of"), "source_size", "target", F.ceil(F.col("n") / STRATUM).alias("strata"),
        F.least(F.coalesce(F.try_divide("target", "source_size"), F.lit(1.0)), F.lit(most)).alias("rate"),
    )
    # One row per source: joined by Spark's own choice of strategy, which splits a source with many rows.
    joined = rows.join(rates, F.col("source").eqNullSafe(F.col("of"))).withColumn("stratum", F.pmod("draw", "strata"))
    place = F.row_number().over(Window.partitionBy("source", "stratum").orderBy("size", "draw"))
    start = F.pmod(F.xxhash64(F.lit(seed), "source", "stratum"), F.lit(1 << 30)) / float(1 << 30)
    whole, rest = F.floor("rate"), F.col("rate") - F.floor("rate")
    extra = F.floor(start + F.col("place") * rest) - F.floor(start + (F.col("place") - 1) * rest)
    return joined.withColumn("place", place).select("doc", "size", "source_size", "target", (whole + extra).alias("copies"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: rows of ``docs``, each repeated as often as ``mix`` takes it."""
    taken = mix(docs, **settings).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")
