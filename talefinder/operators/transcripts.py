"""Reports and transforms over transcript tables (raw or clean rows).

All of them are row-wise projections or grouped aggregations, so they run in
one scan or one shuffle with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talefinder.functions.embedding import TOKEN_PATTERN
from talefinder.functions.text import (
    drop_leading_zeros,
    episode_id,
    heading,
    is_blank,
    line_count,
    prompt,
    snippet,
    strip,
    word_count,
)
from talefinder.operators.changefeed import latest_per_file

# What the language model is asked to do; its answer replaces the text.
CLEANING_INSTRUCTION = """\
This is what a speech recogniser heard in one Hungarian episode of a children's series.
Answer with the story alone, as it was told:
- nothing that the broadcaster says before it, nor credits or legal notes after it
- no stray capitals where the recogniser took a sound for an English word
- broken Hungarian words made whole
- characters called by their English names

Transcript:
"""


def stripped_text(raw: DataFrame) -> DataFrame:
    """Every row with its text stripped of Unicode white space at both ends."""
    return raw.select("filename", "processed_at", strip("transcript_text").alias("transcript_text"))


def cleaning_prompts(raw: DataFrame, instruction: str = CLEANING_INSTRUCTION) -> DataFrame:
    """The language-model prompt of every row: the instruction, then the text."""
    return raw.select("filename", "processed_at", prompt("transcript_text", instruction).alias("prompt"))


def hit_display(rows: DataFrame) -> DataFrame:
    """Heading and 450-character snippet of every row, as a hit shows them."""
    return rows.select(
        "filename",
        "processed_at",
        heading("series", "episode").alias("heading"),
        snippet("transcript_text").alias("snippet"),
    )


def empty_transcripts(raw: DataFrame) -> DataFrame:
    """Rows without usable text: ``null``, ``empty`` or ``blank`` (white space only)."""
    t = F.col("transcript_text")
    problem = (
        F.when(t.isNull(), F.lit("null"))
        .when(F.length(t) == 0, F.lit("empty"))
        .when(is_blank(t), F.lit("blank"))
    )
    return raw.select("filename", "processed_at", problem.alias("problem")).where(F.col("problem").isNotNull())


def text_stats(raw: DataFrame) -> DataFrame:
    """Length of every text in code points, words and lines."""
    t = F.col("transcript_text")
    return raw.select(
        "filename",
        "processed_at",
        F.length(t).cast("long").alias("n_chars"),
        word_count(t).alias("n_words"),
        line_count(t).alias("n_lines"),
    )


def episode_number_drift(raw: DataFrame) -> DataFrame:
    """Rows whose stored series or episode disagrees with the naming rule."""
    rule = episode_id("filename")
    df = raw.select(
        "filename",
        "processed_at",
        "series",
        "episode",
        rule.series.alias("rule_series"),
        rule.episode.alias("rule_episode"),
    )
    same = F.col("series").eqNullSafe(F.col("rule_series")) & F.col("episode").eqNullSafe(F.col("rule_episode"))
    return df.where(~same)


def duplicate_episode_numbers(raw: DataFrame) -> DataFrame:
    """Series-episode numbers claimed by two or more file names (latest row per file)."""
    latest = latest_per_file(raw)
    known = latest.where(
        F.col("series").isNotNull()
        & F.col("episode").isNotNull()
        & (F.col("series") != "unknown")
        & (F.col("episode") != "unknown")
    )
    norm = known.select(
        drop_leading_zeros("series").alias("series"),
        drop_leading_zeros("episode").alias("episode"),
        "filename",
    )
    g = norm.groupBy("series", "episode").agg(
        F.count("*").alias("files"), F.array_sort(F.collect_list("filename")).alias("filenames")
    )
    return g.where(F.col("files") >= 2)


def series_episode_gaps(raw: DataFrame) -> DataFrame:
    """Per series, the episode numbers missing between 1 and the highest present."""
    s = drop_leading_zeros("series")
    e = drop_leading_zeros("episode")
    digits = r"^[0-9]{1,9}$"
    nums = raw.select(s.alias("s"), e.alias("e")).where(s.rlike(digits) & e.rlike(digits))
    nums = nums.select(F.col("s").cast("int").alias("series"), F.col("e").cast("int").alias("episode"))
    g = nums.groupBy("series").agg(
        F.collect_set("episode").alias("_present"), F.max("episode").alias("max_episode")
    )

    def gaps(present: F.Column) -> F.Column:
        """The numbers between neighbours, counting from 0."""
        before = lambda i: F.when(i > 0, F.get(present, i - 1)).otherwise(F.lit(0))
        between = lambda n, i: F.when(n - before(i) > 1, F.sequence(before(i) + 1, n - 1)).otherwise(F.array().cast("array<int>"))
        return F.flatten(F.transform(present, between))

    missing = F.flatten(F.transform(F.array(F.array_sort("_present")), gaps))
    return g.select(
        "series",
        F.size("_present").cast("long").alias("n_episodes"),
        "max_episode",
        missing.alias("missing"),
    )


def series_summary(raw: DataFrame) -> DataFrame:
    """Rows, files, unusable texts and mean length per series (zeros dropped)."""
    t = F.col("transcript_text")
    df = raw.select(drop_leading_zeros("series").alias("series"), "filename", t)
    return df.groupBy("series").agg(
        F.count("*").alias("rows"),
        F.countDistinct("filename").alias("files"),
        F.count(F.when(t.isNull() | is_blank(t), 1)).alias("unusable"),
        F.avg(F.length(t)).cast("double").alias("avg_chars"),
    )


def remove_boilerplate(rows: DataFrame, phrases: DataFrame) -> DataFrame:
    """Drop the opening disclaimer, closing credits and misheard fragments.

    The text is stripped and split into lines; a first line starting with an
    ``opening`` phrase and then a last line starting with a ``closing`` phrase
    are dropped; every ``artefact`` phrase is deleted with one space before it
    if present; the result is stripped again. A phrase inside the story stays.
    All phrases reach the rows as one array per kind, in ``phrase_id`` order.
    """
    of = lambda kind: F.transform(
        F.array_sort(F.collect_list(F.when((F.col("kind") == kind) & F.col("phrase").isNotNull(), F.struct("phrase_id", "phrase")))),
        lambda p: p["phrase"],
    ).alias(kind)
    kinds = phrases.agg(of("opening"), of("closing"), of("artefact")).select(F.struct("opening", "closing", "artefact"))
    begins = lambda line, kind: F.coalesce(F.exists(F.col("_phrases")[kind], lambda p: strip(line).startswith(p)), F.lit(False))
    # Each step is a column of its own, so that it is worked out once.
    cut = (
        rows.select("filename", "processed_at", "transcript_text", kinds.scalar().alias("_phrases"))
        .withColumn("_lines", F.split(strip("transcript_text"), "\n", -1))
        .withColumn("_lines", F.when(begins(F.col("_lines")[0], "opening"), F.expr("slice(_lines, 2, size(_lines))")).otherwise(F.col("_lines")))
        .withColumn("_last", F.try_element_at("_lines", F.lit(-1)))
        .withColumn("_lines", F.when(begins(F.col("_last"), "closing"), F.expr("slice(_lines, 1, size(_lines) - 1)")).otherwise(F.col("_lines")))
    )
    text = F.aggregate(
        F.col("_phrases")["artefact"], F.array_join("_lines", "\n"), lambda text, p: F.regexp_replace(text, F.concat(F.lit(" ?"), _quoted(p)), F.lit(""))
    )
    return cut.select("filename", "processed_at", strip(text).alias("transcript_text"))


def boilerplate_frequency(raw: DataFrame, phrases: DataFrame) -> DataFrame:
    """How many raw rows contain each noise phrase, and their share of rows with text.

    The phrases reach the rows as one array. A row gives one count per phrase
    that it holds, and counts are added up before they are shuffled.
    """
    listed = phrases.agg(F.collect_set(F.struct("phrase_id", "kind", "phrase")).alias("all"))
    held = F.filter("_phrases", lambda p: F.contains(F.col("transcript_text"), p["phrase"]))
    found = raw.select("transcript_text", listed.scalar().alias("_phrases")).select(F.explode(held).alias("found")).groupBy("found").agg(F.count("*").alias("n"))
    with_text = raw.agg(F.count("transcript_text")).scalar()
    counted = phrases.join(found, F.struct("phrase_id", "kind", "phrase").eqNullSafe(F.col("found")), "left")
    return counted.select("phrase_id", "kind", F.coalesce("n", F.lit(0)).alias("rows"), with_text.alias("_with_text")).select(
        "phrase_id", "kind", "rows", F.when(F.col("_with_text") > 0, F.col("rows") / F.col("_with_text")).otherwise(F.lit(0.0)).alias("share")
    )


def _quoted(phrase: F.Column) -> F.Column:
    """A regular expression that matches the phrase literally."""
    return F.concat(F.lit("\\Q"), F.replace(phrase, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))


def cleaning_shrinkage(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Pair raw rows with their cleaned insert and flag large losses of text."""
    r = raw.dropDuplicates().select(
        "filename", "processed_at", F.length(strip("transcript_text")).cast("long").alias("raw_chars")
    )
    c = (
        changes.where(F.col("change_type") == "insert")
        .dropDuplicates()
        .select("filename", "processed_at", F.length("transcript_text").cast("long").alias("clean_chars"))
    )
    j = r.join(c, ["filename", "processed_at"])
    ratio = F.when(F.col("raw_chars") != 0, F.col("clean_chars") / F.col("raw_chars"))
    lost = F.col("clean_chars").isNull() & F.coalesce(F.col("raw_chars") > 0, F.lit(False))
    suspect = F.coalesce(ratio < 0.5, F.lit(False)) | lost
    return j.select(
        "filename", "processed_at", "raw_chars", "clean_chars", ratio.cast("double").alias("ratio"), suspect.alias("suspect")
    )


def cleaning_audit(raw: DataFrame, changes: DataFrame, phrases: DataFrame, names: list[str]) -> DataFrame:
    """Cleaned texts that still hold noise phrases or lost character names.

    Raw rows meet their cleaned insert by file name and time; identical rows
    count once. A name is kept if it is a whole word of the text; case matters.
    """
    key = ["filename", "processed_at"]
    before = raw.dropDuplicates().select(*key, F.col("transcript_text").alias("raw"))
    inserts = changes.where(F.col("change_type") == "insert").dropDuplicates()
    after = inserts.where(F.col("transcript_text").isNotNull()).select(*key, F.col("transcript_text").alias("clean"))
    listed = phrases.agg(F.array_sort(F.collect_set("phrase"))).scalar()
    named = lambda text: F.array_intersect(F.array(*map(F.lit, names)).cast("array<string>"), F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), F.lit(0)))
    none = F.array().cast("array<string>")
    audited = before.join(after, key).select("*", listed.alias("_phrases")).select(
        *key,
        F.filter("_phrases", lambda p: F.contains(F.col("clean"), p)).alias("left_over"),
        F.array_sort(F.array_except(F.coalesce(named(F.col("raw")), none), named(F.col("clean")))).alias("lost_names"),
    )
    return audited.where((F.size("left_over") > 0) | (F.size("lost_names") > 0))


def uncleaned(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Raw (filename, processed_at) pairs that have no clean insert yet."""
    inserts = changes.where(F.col("change_type") == "insert").select("filename", "processed_at")
    return raw.select("filename", "processed_at").distinct().join(inserts, ["filename", "processed_at"], "left_anti")
