"""Finding phrases that recur across episodes and may be noise."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talefinder.functions.text import collapse_whitespace, is_blank, strip

# A word between spaces or line feeds that holds anything but upper-case letters.
OTHER_WORD = r"(?<![^ \n])(?!\p{Lu}+(?![^ \n]))[^ \n]+"


def recurring_phrases(raw: DataFrame, phrases: DataFrame, share: str = "0.01", least: int = 2) -> DataFrame:
    """``(kind, phrase, files, known)``: first lines, last lines and runs of upper-case words that recur.

    A phrase counts if at least ``least`` file names and a ``share`` of all those
    with text hold it. ``opening`` and ``closing`` are the first and last line of
    texts with two lines or more, ``artefact`` is a run of two or more upper-case
    words in one line. ``known`` tells whether one of ``phrases`` occurs in it.
    """
    told = raw.where(~is_blank("transcript_text"))
    lines = F.filter(F.transform(F.split("transcript_text", "\n", -1), strip), lambda line: line != "")
    runs = F.split(F.regexp_replace(F.array_join(F.transform("lines", lambda line: collapse_whitespace(line)), "\n"), OTHER_WORD, "\n"), "\n", -1)
    shouted = F.filter(F.transform(runs, lambda run: F.trim(run)), lambda run: run.contains(" ") & run.rlike(r"\p{Lu}{2}"))
    of = lambda kind, phrase: F.struct(F.lit(kind).alias("kind"), phrase.alias("phrase"))
    ends = F.when(F.size("lines") > 1, F.array(of("opening", F.get("lines", F.lit(0))), of("closing", F.get("lines", F.size("lines") - 1))))
    none = F.array().cast("array<struct<kind:string,phrase:string>>")
    held = F.concat(F.coalesce(ends, none), F.transform("shouted", lambda run: of("artefact", run)))
    found = (
        told.select("filename", lines.alias("lines")).select("filename", "lines", shouted.alias("shouted"))
        .select("filename", F.explode(F.array_distinct(held)).alias("_p")).select("filename", "_p.*")
        .groupBy("kind", "phrase").agg(F.countDistinct("filename").alias("files"))
    )
    enough = F.lit(Decimal(share)) * told.agg(F.countDistinct("filename")).scalar()
    listed = phrases.agg(F.collect_set("phrase")).scalar()
    often = found.where((F.col("files") >= least) & (F.col("files") >= enough))
    return often.select("*", listed.alias("_listed")).select("kind", "phrase", "files", F.exists("_listed", lambda p: F.col("phrase").contains(p)).alias("known"))
