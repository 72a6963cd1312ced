"""Column functions for transcript text, file names and display fields.

Everything here returns a ``Column`` built from Spark's built-in functions, so
the expressions stay inside the JVM and work unchanged on batch and streaming
DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters that Python's ``str.strip()`` treats as white space:
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028,
# U+2029, U+202F, U+205F and U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as the body of a Java regex character class: the Unicode
# White_Space property plus U+001C-001F. One property test per character is
# about three times faster than matching a list of ranges.
_WS_RANGES = r"\p{IsWhite_Space}\x{1C}-\x{1F}"
WS_CLASS = "[" + _WS_RANGES + "]"
NON_WS_CLASS = "[^" + _WS_RANGES + "]"

# ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
ASCII_WS_CLASS = r"[\t\n\x{0B}\f\r ]"

# Episode numbering rules, tried in order on the file name without its last
# extension: S<digits>E<digits> in either case, then <digits>_<digits>.
SEASON_EPISODE_PATTERN = r"(?i)S([0-9]+)E([0-9]+)"
UNDERSCORE_PATTERN = r"([0-9]+)_([0-9]+)"
# A name with a last extension: at least one character that is not a dot
# before the final dot (leading dots do not start an extension).
STEM_PATTERN = r"^(\.*[^.].*)\.[^.]*$"
UNKNOWN = "unknown"

# Display strings of a search hit.
HEADING_SERIES = ". sorozat, "
HEADING_EPISODE = ". rész"
ELLIPSIS = "\u2026"  # horizontal ellipsis
SNIPPET_CHARS = 450


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove Unicode white space from both ends, like Python's ``str.strip``."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True when the text is empty after ``strip``; null for null text."""
    return F.length(strip(c)) == 0


def collapse_whitespace(c: Column | str, replacement: str = " ") -> Column:
    """Replace every run of Unicode white space by ``replacement``."""
    return F.regexp_replace(_col(c), WS_CLASS + "+", replacement)


def normalise_text(c: Column | str) -> Column:
    """Strip, lower-case and collapse inner white space to single spaces."""
    return collapse_whitespace(F.lower(strip(c)))


def file_name(path: Column | str) -> Column:
    """The part of a path after the last ``/``, extension kept."""
    return F.substring_index(_col(path), "/", -1)


def stem(name: Column | str) -> Column:
    """The file name without its last extension."""
    name = _col(name)
    return F.coalesce(F.nullif(F.regexp_extract(name, STEM_PATTERN, 1), F.lit("")), name)


def drop_leading_zeros(c: Column | str) -> Column:
    """``'02'`` to ``'2'`` and ``'00'`` to ``'0'``, without casting to a number."""
    return F.regexp_replace(_col(c), r"^0+(?=[0-9])", "")


def episode_id(path: Column | str) -> Column:
    """Series and episode numbers parsed from a file path.

    Returns ``struct<series: string, episode: string>``. Only the last path
    segment is searched, without its last extension; the first match of the
    S/E rule wins, else the first match of the underscore rule, else both
    fields are ``'unknown'``. Digit runs are kept as strings so that any
    length survives.
    """
    name = stem(file_name(path))
    se_s = F.regexp_extract(name, SEASON_EPISODE_PATTERN, 1)
    se_e = F.regexp_extract(name, SEASON_EPISODE_PATTERN, 2)
    us_s = F.regexp_extract(name, UNDERSCORE_PATTERN, 1)
    us_e = F.regexp_extract(name, UNDERSCORE_PATTERN, 2)
    series = F.when(se_s != "", se_s).when(us_s != "", us_s)
    episode = F.when(se_s != "", se_e).when(us_s != "", us_e)
    return F.struct(
        F.coalesce(drop_leading_zeros(series), F.lit(UNKNOWN)).alias("series"),
        F.coalesce(drop_leading_zeros(episode), F.lit(UNKNOWN)).alias("episode"),
    )


def heading(series: Column | str, episode: Column | str, missing: str | None = "?") -> Column:
    """``'<series>. sorozat, <episode>. rész'``.

    ``missing`` stands in for a null number; with ``None`` a null number gives
    a null heading.
    """
    s, e = _col(series), _col(episode)
    if missing is not None:
        s, e = F.coalesce(s, F.lit(missing)), F.coalesce(e, F.lit(missing))
    return F.concat(s, F.lit(HEADING_SERIES), e, F.lit(HEADING_EPISODE))


def snippet(text: Column | str, n: int = SNIPPET_CHARS) -> Column:
    """The first ``n`` code points, followed by an ellipsis when the text is longer."""
    t = _col(text)
    return F.when(F.length(t) > n, F.concat(F.substring(t, 1, n), F.lit(ELLIPSIS))).otherwise(t)


def words(text: Column | str) -> Column:
    """Maximal runs of characters that are not white space, as an array."""
    return F.regexp_extract_all(_col(text), F.lit(NON_WS_CLASS + "+"), F.lit(0))


def word_count(text: Column | str) -> Column:
    t = _col(text)
    return F.when(t.isNotNull(), F.size(words(t)).cast("long"))


def line_count(text: Column | str) -> Column:
    """Line feeds plus one; 0 for empty text and null for null text."""
    t = _col(text)
    lf = F.length(t) - F.length(F.regexp_replace(t, "\n", ""))
    return F.when(F.length(t) == 0, F.lit(0)).otherwise(lf + 1).cast("long")


def prompt(text: Column | str, instruction: str) -> Column:
    """The instruction immediately followed by the text; null text gives null."""
    return F.concat(F.lit(instruction), _col(text))


def audio_skip_reason(path: Column | str, length: Column | str) -> Column:
    """Why ingestion skips a file, or null for an eligible episode file.

    ``'hidden'`` for names starting with ``_`` or ``.``, ``'not_mp3'`` unless
    the name ends in ``.mp3`` exactly, ``'empty'`` for zero bytes.
    """
    name = file_name(path)
    return (
        F.when(name.startswith("_") | name.startswith("."), F.lit("hidden"))
        .when(~name.endswith(".mp3"), F.lit("not_mp3"))
        .when(_col(length) <= 0, F.lit("empty"))
    )


def is_eligible_audio(path: Column | str, length: Column | str) -> Column:
    return audio_skip_reason(path, length).isNull()


def utc_date(time: Column | str) -> Column:
    """The date of a time in UTC, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(_col(time)) / 86400).cast("int"))
