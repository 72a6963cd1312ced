"""Replay of the clean transcript table's change feed.

A change feed row is one of ``insert``, ``update_preimage``,
``update_postimage`` or ``delete`` for a whole transcript row, at a commit
version. Replaying a version removes one live row equal to each pre-image or
delete (if there is one) and then adds one row per insert or post-image.

Because a removal only ever matches an equal row, every distinct row value
evolves on its own. For one value with ``a_v`` additions and ``r_v`` removals
at version ``v`` the live count follows ``c_v = max(c_{v-1} - r_v, 0) + a_v``,
whose closed form is ``c_V = P_V + max(0, max_j (r_j - P_{j-1}))`` with
``P`` the running sum of ``a - r``. So the replay is one aggregation per
(row value, version), which also drops replayed duplicate changes, followed by
one running window per row value over at most one row per version. No step
orders the whole feed, and a hot row value holds at most one row per version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talefinder.sources.tables import TRANSCRIPT_COLUMNS

ADDS = ("insert", "update_postimage")
REMOVES = ("update_preimage", "delete")


def _per_version(changes: DataFrame, upto: int | None = None) -> DataFrame:
    """Additions and removals per (row value, version), identical change rows once."""
    if upto is not None:
        changes = changes.where(F.col("commit_version") <= upto)
    events = changes.groupBy(*TRANSCRIPT_COLUMNS, "commit_version").agg(
        F.collect_set(F.struct("change_type", "commit_timestamp")).alias("_events")
    )
    kinds = F.col("_events.change_type")
    adds = F.size(F.filter(kinds, lambda k: k.isin(*ADDS)))
    removes = F.size(F.filter(kinds, lambda k: k.isin(*REMOVES)))
    return events.select(
        *TRANSCRIPT_COLUMNS, "commit_version", adds.alias("adds"), removes.alias("removes")
    )


def live_counts(changes: DataFrame, versions: Sequence[int | None] = (None,)) -> DataFrame:
    """Live multiplicity of every row value after each of ``versions``.

    Returns the five transcript columns and one ``live_<i>`` column per entry
    of ``versions`` (``None`` means after the last version). Rows that were
    never live at any of them are kept with zero counts.
    """
    upto = None if any(v is None for v in versions) else max(versions)
    ev = _per_version(changes, upto)
    key = Window.partitionBy(*TRANSCRIPT_COLUMNS).orderBy("commit_version")
    before = F.coalesce(
        F.sum(F.col("adds") - F.col("removes")).over(key.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    ev = ev.withColumn("_deficit", F.col("removes") - before)
    aggs: list[Column] = []
    for i, v in enumerate(versions):
        keep = F.lit(True) if v is None else (F.col("commit_version") <= v)
        net = F.sum(F.when(keep, F.col("adds") - F.col("removes")).otherwise(0))
        worst = F.max(F.when(keep, F.col("_deficit")))
        aggs.append((net + F.greatest(F.coalesce(worst, F.lit(0)), F.lit(0))).cast("long").alias(f"live_{i}"))
    return ev.groupBy(*TRANSCRIPT_COLUMNS).agg(*aggs)


def expand(counts: DataFrame, count_col: str) -> DataFrame:
    """One output row per unit of multiplicity in ``count_col``."""
    return (
        counts.where(F.col(count_col) > 0)
        .select(*TRANSCRIPT_COLUMNS, F.explode(F.sequence(F.lit(1), F.col(count_col))).alias("_n"))
        .drop("_n")
    )


def live_rows(changes: DataFrame, version: int | None = None) -> DataFrame:
    """The clean table as it stood after ``version`` (or now), as a multiset."""
    return expand(live_counts(changes, (version,)), "live_0")


def latest_per_file(rows: DataFrame, key: str = "filename") -> DataFrame:
    """One row per ``key``: the latest ``processed_at``, ties to the smallest text.

    Text compares in binary UTF-8 order and null text loses ties. The choice is
    a ``min`` over an ordering struct, so it aggregates partially before the
    shuffle and a file name holding many rows never lands whole in one task.
    """
    order = F.struct(
        F.col("processed_at").isNull().alias("_pa_null"),
        (-F.unix_micros("processed_at")).alias("_pa_desc"),
        F.col("transcript_text").isNull().alias("_text_null"),
        F.col("transcript_text").alias("_text"),
        F.col("series").isNull().alias("_s_null"),
        F.col("series").alias("_s"),
        F.col("episode").isNull().alias("_e_null"),
        F.col("episode").alias("_e"),
    )
    payload = [c for c in TRANSCRIPT_COLUMNS if c != key]
    best = rows.groupBy(key).agg(F.min(F.struct(order.alias("_o"), *payload)).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in payload]).select(*TRANSCRIPT_COLUMNS)


def current_rows(changes: DataFrame, version: int | None = None) -> DataFrame:
    """One current clean row per file name (the index's view of the table)."""
    counts = live_counts(changes, (version,))
    return latest_per_file(counts.where(F.col("live_0") > 0).drop("live_0"))


def changed_rows(changes: DataFrame, old_version: int, new_version: int) -> DataFrame:
    """Per file name, how its current row differs between two versions.

    ``change_type`` is ``insert`` (only at the new version), ``delete`` (only
    at the old one) or ``update`` (any column differs, nulls equal). The
    columns are those at the new version, or the old one for deletes. Both
    states come from a single replay pass.
    """
    counts = live_counts(changes, (old_version, new_version))
    old = latest_per_file(counts.where(F.col("live_0") > 0).drop("live_0", "live_1"))
    new = latest_per_file(counts.where(F.col("live_1") > 0).drop("live_0", "live_1"))
    o = old.select("filename", *[F.col(c).alias(f"o_{c}") for c in TRANSCRIPT_COLUMNS[1:]], F.lit(True).alias("o_here"))
    n = new.select("filename", *[F.col(c).alias(f"n_{c}") for c in TRANSCRIPT_COLUMNS[1:]], F.lit(True).alias("n_here"))
    j = o.join(n, "filename", "full_outer")
    same = F.lit(True)
    for c in TRANSCRIPT_COLUMNS[1:]:
        same = same & F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
    kind = (
        F.when(F.col("o_here").isNull(), F.lit("insert"))
        .when(F.col("n_here").isNull(), F.lit("delete"))
        .when(~same, F.lit("update"))
    )
    j = j.withColumn("change_type", kind).where(F.col("change_type").isNotNull())
    pick = [
        F.when(F.col("change_type") == "delete", F.col(f"o_{c}")).otherwise(F.col(f"n_{c}")).alias(c)
        for c in TRANSCRIPT_COLUMNS[1:]
    ]
    return j.select("filename", *pick, "change_type")


def change_summary(changes: DataFrame) -> DataFrame:
    """Inserts, updates and deletes per commit version, identical rows once."""
    d = changes.dropDuplicates()
    ct = F.col("change_type")
    return d.groupBy("commit_version").agg(
        F.max("commit_timestamp").alias("commit_timestamp"),
        F.count(F.when(ct == "insert", 1)).alias("inserts"),
        F.count(F.when(ct == "update_postimage", 1)).alias("updates"),
        F.count(F.when(ct == "delete", 1)).alias("deletes"),
    )


def file_history(changes: DataFrame) -> DataFrame:
    """Per file name: inserts, updates, deletes, first and last version, live rows now."""
    d = changes.dropDuplicates()
    ct = F.col("change_type")
    hist = d.groupBy("filename").agg(
        F.count(F.when(ct == "insert", 1)).alias("inserts"),
        F.count(F.when(ct == "update_postimage", 1)).alias("updates"),
        F.count(F.when(ct == "delete", 1)).alias("deletes"),
        F.min("commit_version").alias("first_version"),
        F.max("commit_version").alias("last_version"),
    )
    live = live_counts(changes).groupBy("filename").agg(F.sum("live_0").alias("live_rows"))
    return hist.join(live, "filename", "left").select(
        "filename",
        "inserts",
        "updates",
        "deletes",
        "first_version",
        "last_version",
        F.coalesce(F.col("live_rows"), F.lit(0)).cast("long").alias("live_rows"),
    )
