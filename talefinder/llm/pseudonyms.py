"""Format-preserving pseudonyms for personal data in text.

Values found in a text (e-mail addresses, phone and card numbers, network
addresses, dates, credentials) are checked for validity and then permuted
within their own format by a keyed Feistel network: a phone number becomes
another phone number, a card number another one with a right check digit, a
date another date. The permutation depends on the value and the key alone, so
equal values stay equal across documents, and different ones stay different.

Everything is an expression of Spark SQL functions. A text is cut at its finds
and put together again, so each text is read once, whatever it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"\p{L}\p{N}"
#: What is looked for, most specific first. Each find is validated before it is changed.
PATTERNS = {
    "email": rf"(?<![{WORD}._%+\-])[{WORD}._%+\-]++@[{WORD}\-]++(?:\.[{WORD}\-]++)++",
    "secret": r"""(?i:\b(?:token|password|passwd|secret|api[_-]?key)\b["']?\s*[=:]\s*["']?)[A-Za-z0-9_+/\-]{8,}""",
    "access_key": rf"(?<![{WORD}])(?:AKIA|ASIA)[A-Z0-9]{{16}}(?![{WORD}])",
    "date": rf"(?<![{WORD}./\-])(?:[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{2}}\.[0-9]{{2}}\.[0-9]{{4}}|[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}})(?![{WORD}])",
    "address": rf"(?<![{WORD}.])(?:[0-9]{{1,3}}\.){{3}}[0-9]{{1,3}}(?![{WORD}]|\.[0-9])",
}
SOCIAL_SECURITY = rf"(?<![{WORD}\-])[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}(?![{WORD}\-])"
LOCAL_PHONE = rf"[0-9]{{3}}-[0-9]{{3}}-[0-9]{{4}}(?![{WORD}])"
ONE_CARD = rf"[0-9]{{13,19}}(?![{WORD}])|(?:[0-9]{{4}}[ \-]){{3}}[0-9]{{4}}(?![{WORD}]|[ \-][0-9]{{4}}(?![0-9]))"
#: A separator and another find. Cards and phones, whose length varies, end there.
NEXT = rf"[ .\-](?:{'|'.join([PATTERNS[kind] for kind in ('email', 'date', 'address')] + [SOCIAL_SECURITY, LOCAL_PHONE, ONE_CARD])})"
#: Numbers after +1 have ten digits. Others are whole from eight digits on, country code included.
PHONE_PART = rf"(?!(?<={r'[0-9][ ().\-]{0,2}' * 7}[0-9]){NEXT})[ .\-]?[0-9]{{2,4}}"
PATTERNS |= {
    "card": rf"(?<![{WORD}+.\-])[0-9](?:[ \-]?[0-9]){{12}}(?:(?!{NEXT})[ \-]?[0-9]){{0,6}}(?![{WORD}])",
    "phone": rf"(?<![{WORD}+])(?:\+1[ .\-]?(?:\([0-9]{{3}}\)|[0-9]{{3}})[ .\-]?[0-9]{{3}}[ .\-]?[0-9]{{4}}|\+[0-9]{{1,3}}[ .\-]?(?:\([0-9]{{1,4}}\)|[0-9]{{1,4}})(?:{PHONE_PART}){{2,4}}|\([0-9]{{3}}\) ?[0-9]{{3}}[.\-][0-9]{{4}}|{LOCAL_PHONE})(?![{WORD}])",
    "social_security": SOCIAL_SECURITY,
}
#: Digits of a card number, the usual length first.
CARD_LENGTHS = (16, 15, 14, 13, 19, 18, 17)
FIND = "|".join(PATTERNS.values())
ROUNDS = 8
#: Days from 1900-01-01 to 2099-12-31 are exactly 17 times 4297.
DATE_SPLIT = (17, 4297)


def permute(values: Column, sizes: Column, key: Column, kind: str) -> Column:
    """A keyed permutation of ``values``, where ``values[i]`` stays below ``sizes[i]``.

    A Feistel network: in turn, each half is shifted by a keyed digest of the other.
    """
    items = F.zip_with(values, sizes, lambda v, n: F.struct(v.cast("int").alias("v"), n.cast("int").alias("n")))

    def step(state: Column, turn: Column) -> Column:
        half = F.ceil(F.size(state) / 2).cast("int")
        in_turn = lambda i: (i < half) == (turn % 2 == 0)
        other = F.array_join(F.transform(F.filter(state, lambda s, i: ~in_turn(i)), lambda s: s["v"].cast("string")), ",")
        digest = F.array(F.sha2(F.concat_ws("|", key, F.lit(kind), turn.cast("string"), F.size(state).cast("string"), other), 512))
        shift = lambda d, i: F.conv(F.substr(d, i % 21 * 6 + 1, F.lit(6)), 16, 10).cast("int")
        moved = F.transform(digest, lambda d: F.transform(state, lambda s, i: F.struct(
            F.when(in_turn(i), F.pmod(s["v"] + shift(d, i), s["n"])).otherwise(s["v"]).alias("v"), s["n"].alias("n")
        )))
        return moved[0]

    done = F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), items, step)
    return F.transform(done, lambda s: s["v"])


def _digits(value: Column) -> Column:
    return F.transform(F.regexp_extract_all(value, F.lit("([0-9])"), F.lit(1)), lambda d: d.cast("int"))


def _refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in turn, everything else in place."""
    return F.array_join(F.zip_with(F.split(value, "[0-9]"), digits, lambda gap, d: F.concat(gap, F.coalesce(d.cast("string"), F.lit("")))), "")


def _repeat(n: int, like: Column) -> Column:
    return F.array_repeat(F.lit(n), F.size(like))


def _check_sum(payload: Column) -> Column:
    """Luhn sum of the digits before the check digit."""
    n = F.size(payload)
    doubled = F.transform(payload, lambda d, i: F.when((n - i) % 2 == 1, F.when(d > 4, d * 2 - 9).otherwise(d * 2)).otherwise(d))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d)


def _with(value: Column, f) -> Column:
    """``f(value)`` with value computed once."""
    return F.transform(F.array(value), f)[0]


def _card(value: Column, key: Column) -> Column:
    """Issuer digit kept, the rest permuted, check digit made anew; other numbers stay.

    Short numbers may stand around the card's own (an expiry date), so all whole groups of digits of a card's length are tried.
    """
    def valid(d: Column) -> Column:
        return (_check_sum(F.slice(d, 1, F.size(d) - 1)) + F.element_at(d, -1)) % 10 == 0

    def change(card: Column, d: Column) -> Column:
        rest = F.slice(d, 2, F.size(d) - 2)
        new = F.concat(F.slice(d, 1, 1), permute(rest, _repeat(10, rest), key, "card"))
        check = _with(new, lambda p: F.concat(p, F.array((10 - _check_sum(p) % 10) % 10)))
        return F.replace(value, card, _refill(card, check))

    groups = lambda n: F.regexp_extract_all(value, F.lit(rf"(?<![0-9])(?=((?:[0-9][ \-]?){{{n - 1}}}[0-9])(?![0-9]))"), F.lit(1))
    cards = F.filter(F.flatten(F.array(*map(groups, CARD_LENGTHS))), lambda c: _with(_digits(c), valid))
    return _with(F.get(cards, F.lit(0)), lambda card: F.when(card.isNull(), value).otherwise(_with(_digits(card), lambda d: change(card, d))))


def _number(value: Column, key: Column, kind: str, last: int) -> Column:
    """The last ``last`` digits permuted; those before (a country code) kept."""
    def change(d: Column) -> Column:
        kept = F.greatest(F.size(d) - last, F.lit(0))
        moved = F.slice(d, kept + 1, F.size(d) - kept)
        return _refill(value, F.concat(F.slice(d, 1, kept), permute(moved, _repeat(10, moved), key, kind)))
    return _with(_digits(value), change)


def _address(value: Column, key: Column) -> Column:
    """Four numbers up to 255, permuted; anything else stays."""
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("int"))
    return _with(parts, lambda p: F.when(F.forall(p, lambda x: x < 256), F.array_join(permute(p, _repeat(256, p), key, "address").cast("array<string>"), ".")).otherwise(value))


def _date(value: Column, key: Column) -> Column:
    """A real date of 1900 to 2099 becomes another one, written alike."""
    def change(pattern: str) -> Column:
        day = F.date_diff(F.try_to_timestamp(value, F.lit(pattern)).cast("date"), F.lit("1900-01-01").cast("date"))
        a, b = DATE_SPLIT
        pair = F.array(F.floor(day / b), day % b)
        moved = _with(permute(pair, F.array(F.lit(a), F.lit(b)), key, "date"), lambda p: F.date_add(F.lit("1900-01-01").cast("date"), p[0] * b + p[1]))
        return F.when(day.between(0, a * b - 1), F.date_format(moved, pattern)).otherwise(value)
    return F.when(F.contains(value, F.lit("-")), change("yyyy-MM-dd")).when(F.contains(value, F.lit("/")), change("MM/dd/yyyy")).otherwise(change("dd.MM.yyyy"))


def _letters(value: Column, key: Column, kind: str) -> Column:
    """Letters A-Z and a-z and digits permuted within their class; other characters stay."""
    start = lambda c: F.when(c.rlike("^[0-9]$"), 48).when(c.rlike("^[a-z]$"), 97).when(c.rlike("^[A-Z]$"), 65).otherwise(0)
    chars = F.transform(F.regexp_extract_all(value, F.lit("(?s)(.)"), F.lit(1)), lambda c: F.struct(c.alias("c"), start(c).alias("from")))
    def change(cs: Column) -> Column:
        code = F.transform(cs, lambda c: F.when(c["from"] > 0, F.ascii(c["c"]) - c["from"]).otherwise(0))
        size = F.transform(cs, lambda c: F.when(c["from"] == 48, 10).when(c["from"] > 0, 26).otherwise(1))
        return F.array_join(F.zip_with(cs, permute(code, size, key, kind), lambda c, v: F.when(c["from"] > 0, F.char(v + c["from"])).otherwise(c["c"])), "")
    return _with(chars, change)


def _tail(value: Column, head: str, key: Column, kind: str) -> Column:
    """What follows the match of ``head`` is permuted."""
    kept = F.regexp_extract(value, head, 0)
    return F.concat(kept, _letters(F.substr(value, F.length(kept) + 1), key, kind))


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one find; the find itself if it is not valid."""
    is_ = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$")
    # The last two parts of an e-mail address (a provider's domain) are kept.
    domain = F.regexp_extract(value, r"[@.][^@.]+\.[^@.]+$", 0)
    name = F.substr(value, F.lit(1), F.length(value) - F.length(domain))
    return (
        F.when(is_("email"), F.concat(_letters(name, key, "email"), domain))
        .when(is_("secret"), _tail(value, r"""^[^=:]*[=:]\s*["']?""", key, "secret"))
        .when(is_("access_key"), _tail(value, "^....", key, "access_key"))
        .when(is_("date"), _date(value, key))
        .when(is_("address"), _address(value, key))
        .when(is_("card"), _card(value, key))
        .when(is_("social_security"), _number(value, key, "social_security", 9))
        .otherwise(_number(value, key, "phone", 10))
    )


def pseudonymise(docs: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; all other columns unchanged.

    ``key`` is the secret that fixes the permutations; keep it to link later
    documents with these. ``count`` names a column to add, with the number of
    values replaced. Null stays null (count 0), empty stays empty, and texts
    without finds come back as they were.
    """
    # Read as a table's value, since a literal would show in plans and event logs.
    secret = docs.sparkSession.createDataFrame([(key,)], "secret string").scalar()
    name = "_".join(["made", *docs.columns])  # longer than any column of docs
    value, docs = F.col(text), docs.withColumn(f"{name}_key", secret)
    finds = F.transform(F.regexp_extract_all(value, F.lit(f"({FIND})"), F.lit(1)), lambda m: F.struct(m.alias("old"), pseudonym(m, F.col(f"{name}_key")).alias("new")))
    joined = lambda found: F.array_join(F.zip_with(F.split(value, FIND), found, lambda gap, f: F.concat(gap, F.coalesce(f["new"], F.lit("")))), "")
    changed = lambda found: F.size(F.filter(found, lambda f: f["old"] != f["new"]))
    result = _with(finds, lambda found: F.struct(joined(found).alias("text"), changed(found).alias("n")))
    # Every find holds a digit, an at sign or an assignment; most texts hold none and skip the search.
    made = F.when(value.rlike("[0-9@=:]"), result).otherwise(F.struct(value.alias("text"), F.lit(0).alias("n")))
    of = lambda field: F.col(f"`{name}`.{field}")
    return docs.withColumn(name, made).withColumns({text: of("text")} | ({count: of("n")} if count else {})).drop(name, f"{name}_key")
