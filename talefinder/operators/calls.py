"""Reports over the log of calls to hosted models.

The log may deliver a call twice (same ``call_id``, identical row), so every
report first keeps one row per ``call_id``. Grouped reports then aggregate
partially on each executor before their single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talefinder.functions.text import utc_date

# Back-off in seconds before the 2nd, 3rd, 4th and 5th transcription attempt
# after a 429 response.
BACKOFF_SECONDS = [10, 30, 120, 300]

OK = 200
THROTTLED = 429


def unique_calls(calls: DataFrame) -> DataFrame:
    """One row per ``call_id``.

    Copies of a call are identical rows, so filters are applied before this
    step and reach the Parquet scan.
    """
    return calls.dropDuplicates(["call_id"])


def _failed(status: F.Column) -> F.Column:
    return status.isNull() | (status != OK)


def calls_per_file(calls: DataFrame) -> DataFrame:
    c = unique_calls(calls.where(F.col("filename").isNotNull()))
    return c.groupBy("filename", "stage").agg(
        F.count("*").alias("calls"),
        F.count(F.when(_failed(F.col("status")), 1)).alias("failures"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
    )


def error_rates_by_day(calls: DataFrame) -> DataFrame:
    c = unique_calls(calls).withColumn("day", utc_date("requested_at"))
    g = c.groupBy("day", "stage").agg(
        F.count("*").alias("calls"), F.count(F.when(_failed(F.col("status")), 1)).alias("errors")
    )
    return g.withColumn("error_share", (F.col("errors") / F.col("calls")).cast("double"))


def latency_quantiles(calls: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 latency per stage (values that occur in the data)."""
    c = unique_calls(calls.where(F.col("latency_ms").isNotNull()))
    g = c.groupBy("stage").agg(
        F.count("*").alias("calls"),
        F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return g.select(
        "stage",
        "calls",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def _last_status() -> F.Column:
    """Status of the latest call (ties: highest attempt)."""
    return F.max_by("status", F.struct("requested_at", "attempt"))


def poison_files(calls: DataFrame, min_runs: int = 3) -> DataFrame:
    """Files never transcribed successfully that failed in at least ``min_runs`` runs."""
    c = unique_calls(calls.where((F.col("stage") == "transcribe") & F.col("filename").isNotNull()))
    g = c.groupBy("filename").agg(
        F.max((F.col("status") == OK).cast("int")).alias("_ok"),
        F.countDistinct("run_id").alias("runs_failed"),
        F.count("*").alias("calls"),
        F.min("requested_at").alias("first_failure"),
        F.max("requested_at").alias("last_failure"),
        _last_status().alias("last_status"),
    )
    return g.where(F.coalesce(F.col("_ok"), F.lit(0)) == 0).where(F.col("runs_failed") >= min_runs).drop("_ok")


def rate_limit_outcomes(calls: DataFrame, backoff: list[int] = BACKOFF_SECONDS) -> DataFrame:
    """Attempts, throttling, back-off and final outcome per transcription run and file."""
    c = unique_calls(calls.where(F.col("stage") == "transcribe"))
    g = c.groupBy("run_id", "filename").agg(
        F.count("*").cast("int").alias("attempts"),
        F.count(F.when(F.col("status") == THROTTLED, 1)).cast("int").alias("throttled"),
        _last_status().alias("last_status"),
    )
    st = F.col("last_status")
    outcome = (
        F.when(st == OK, F.lit("ok"))
        .when((st == THROTTLED) & (F.col("attempts") >= len(backoff) + 1), F.lit("throttled_out"))
        .when(st == THROTTLED, F.lit("throttled"))
        .when(st.isNull(), F.lit("timeout"))
        .otherwise(F.lit("error"))
    )
    waits = F.slice(F.array(*[F.lit(s) for s in backoff]), 1, F.greatest(F.col("attempts") - 1, F.lit(0)))
    wait = F.aggregate(waits, F.lit(0), lambda acc, x: acc + x)
    return g.select(
        "run_id", "filename", "attempts", "throttled", "last_status", outcome.alias("outcome"),
        wait.cast("int").alias("scheduled_wait_s"),
    )


def run_summary(calls: DataFrame) -> DataFrame:
    c = unique_calls(calls)
    tr = F.col("stage") == "transcribe"
    return c.groupBy("run_id").agg(
        F.countDistinct(F.when(tr, F.col("filename"))).alias("files_tried"),
        F.countDistinct(F.when(tr & (F.col("status") == OK), F.col("filename"))).alias("files_ok"),
        F.count("*").alias("calls"),
        F.count(F.when(F.col("status") == THROTTLED, 1)).alias("throttled"),
        F.min("requested_at").alias("started_at"),
        F.max("requested_at").alias("ended_at"),
    )


def retry_schedule_check(calls: DataFrame, backoff: list[int] = BACKOFF_SECONDS) -> DataFrame:
    """Each retry after a 429, with the wait it had and the wait it needed.

    A window over one (run, file) sequence holds at most a handful of calls,
    so a file that fails in every run still spreads over its runs.
    """
    c = unique_calls(calls.where(F.col("stage") == "transcribe"))
    w = Window.partitionBy("run_id", "filename").orderBy("requested_at", "attempt")
    c = c.withColumn("_next_at", F.lead("requested_at").over(w)).withColumn(
        "_has_next", F.lead(F.lit(1)).over(w).isNotNull()
    )
    c = c.where((F.col("status") == THROTTLED) & F.col("_has_next"))
    end_us = F.unix_micros("requested_at") + F.coalesce(F.col("latency_ms"), F.lit(0)) * 1000
    wait_s = ((F.unix_micros("_next_at") - end_us) / F.lit(1_000_000.0)).cast("double")
    required = F.lit(None).cast("int")
    for i, s in reversed(list(enumerate(backoff, start=1))):
        required = F.when(F.col("attempt") == i, F.lit(s)).otherwise(required)
    return c.select(
        "run_id",
        "filename",
        "attempt",
        wait_s.alias("wait_s"),
        required.alias("required_s"),
        F.when(required.isNotNull(), wait_s >= required).alias("ok"),
    )
