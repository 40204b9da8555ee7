"""Column-expression helpers built only from Spark's built-in functions.

Everything here returns a ``Column`` and stays inside the JVM (and inside
whole-stage code generation where Spark supports it); none of it calls Python
per row.  Java regular expressions are used with ``(?U)`` where "white space"
or "word" must mean the Unicode classes rather than ASCII.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional minus, digits, optional point and digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

# Characters kept by the word form: letters, combining marks, digits,
# underscore and white space (any script).
_NOT_WORD = r"(?U)[^\p{L}\p{M}\p{Nd}_\s]"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# -- text --------------------------------------------------------------------
def utrim(c: str | Column) -> Column:
    """Trim Unicode white space (tabs, newlines, no-break spaces) at both ends."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def collapse_ws(c: str | Column) -> Column:
    """Collapse every run of white space to one space, then trim."""
    return utrim(F.regexp_replace(col(c), r"(?U)\s+", " "))


def null_if_empty(c: str | Column) -> Column:
    """Null for '' (and null).

    The argument appears once in the expression, so nesting these helpers
    does not copy its tree (a ``CASE`` on the value would double it at every
    level, and ``nullif`` is rewritten into an extra projection that makes
    the generated code of large jobs exceed the JVM's method size limit).
    """
    return F.try_element_at(F.array_remove(F.array(col(c)), F.lit("")), F.lit(1))


def trimmed_or_null(c: str | Column) -> Column:
    """Trimmed text, with blank text and null both as null."""
    return null_if_empty(utrim(c))


def is_blank(c: str | Column) -> Column:
    return F.coalesce(F.length(utrim(c)) == 0, F.lit(True))


def words_only(c: str | Column) -> Column:
    """Words as they are written: punctuation becomes space, white space collapses."""
    return collapse_ws(F.regexp_replace(col(c), _NOT_WORD, " "))


def word_form(c: str | Column) -> Column:
    """Lower-case words: punctuation becomes space, white space collapses."""
    return words_only(F.lower(col(c)))


def strip_tags(c: str | Column) -> Column:
    """Replace every HTML tag (``<`` up to the next ``>``) with a space."""
    return F.regexp_replace(col(c), r"<[^>]*>", " ")


def nth_from_end(parts: Column, n: int) -> Column:
    """The n-th element from the end of an array (1 = last); null when too short."""
    return F.try_element_at(parts, F.lit(-n))


def nth(parts: Column, n: int) -> Column:
    """The n-th element (1-based); null when too short."""
    return F.try_element_at(parts, F.lit(n))


# -- numbers and coordinates --------------------------------------------------
def plain_decimal(c: str | Column) -> Column:
    """The value as a double when it is a plain decimal number, else null."""
    c = col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))


# Degrees, then optional minutes and seconds, each number before its mark
# (minutes: ' or ’; seconds: " or ”), then an optional hemisphere letter.  The
# last number may lack its mark: it is the part after the one before it.
_DMS = (
    r"^(-?[0-9]+(?:\.[0-9]+)?)°(?:([0-9]+(?:\.[0-9]+)?)(?:['’]|(?=[NSEWnsew]?\z)))?"
    r"(?:([0-9]+(?:\.[0-9]+)?)[\"”]?)?([NSEWnsew])?\z"
)


def dms_to_decimal(c: str | Column, round_to: int = 6) -> Column:
    """Degrees, minutes and seconds text to signed decimal degrees.

    Spaces are dropped.  With a degree sign the numbers before the degree,
    minute (``'`` or ``’``) and second (``"`` or ``”``) marks are read, a last
    number without a mark is the part after the one before it (``10°12`` is
    10.2), missing parts count as zero, the sign of the degrees applies to the whole
    angle and a trailing S or W negates; the result is rounded.  Without a
    degree sign the text must be a plain decimal and is returned unrounded.
    Anything else gives null.

    One regular expression reads all parts, and the cleaned text is the first
    thing every branch tests, so Spark evaluates it once per row (common
    subexpression elimination) instead of once per use.
    """
    v = F.regexp_replace(col(c), r"(?U)\s", "")
    deg, mins, secs, hemi = (F.regexp_extract(v, _DMS, i) for i in (1, 2, 3, 4))
    magnitude = (
        F.abs(deg.try_cast("double"))
        + F.coalesce(mins.try_cast("double"), F.lit(0.0)) / 60
        + F.coalesce(secs.try_cast("double"), F.lit(0.0)) / 3600
    )
    sign = F.when(deg.startswith("-"), -1.0).otherwise(1.0) * F.when(F.upper(hemi).isin("S", "W"), -1.0).otherwise(1.0)
    dms = F.when(F.length(deg) > 0, F.round(sign * magnitude, round_to))
    return F.when(F.instr(v, "°") > 0, dms).otherwise(plain_decimal(v))


# -- phones -------------------------------------------------------------------
def digits_only(c: str | Column) -> Column:
    return F.regexp_replace(col(c), r"[^0-9]", "")


def non_empty(arr: Column) -> Column:
    """Drop null and empty strings from an array; a null array becomes empty."""
    return F.filter(F.coalesce(arr, F.array().cast("array<string>")), lambda x: x.isNotNull() & (F.length(x) > 0))


# -- opening hours -------------------------------------------------------------
_TIME = r"([0-9]{1,2})[:.]([0-9]{1,2})\s*([AaPp][Mm])"


def _clock(t: Column) -> Column:
    hour = F.regexp_extract(t, _TIME, 1).cast("int")
    minute = F.regexp_extract(t, _TIME, 2).cast("int")
    pm = F.upper(F.regexp_extract(t, _TIME, 3)) == "PM"
    h24 = F.pmod(hour, F.lit(12)) + F.when(pm, 12).otherwise(0)
    return F.format_string("%02d:%02d", h24, minute)


def opening_hours_24h(c: str | Column) -> Column:
    """'10:30 AM to 9.00 PM' -> 'Mo-Su 10:30-21:00'; first time opens, last closes."""
    times = F.regexp_extract_all(col(c), F.lit(_TIME), 0)
    return F.when(
        F.size(times) >= 2,
        F.concat(F.lit("Mo-Su "), _clock(F.try_element_at(times, F.lit(1))), F.lit("-"), _clock(F.try_element_at(times, F.lit(-1)))),
    )


# -- links ---------------------------------------------------------------------
def store_url(c: str | Column) -> Column:
    """Complete a bare host to a link, keeping any scheme and never doubling www."""
    v = utrim(c)
    return (
        F.when(v.isNull() | (F.length(v) == 0), F.lit(None).cast("string"))
        .when(v.rlike(r"(?i)^https?://"), v)
        .when(v.rlike(r"(?i)^www\."), F.concat(F.lit("http://"), v))
        .otherwise(F.concat(F.lit("http://www."), v))
    )


_URL_HOST = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)"
_URL_PATH = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^#]*)"


def url_host(c: str | Column) -> Column:
    """Lower-cased host of an absolute URL, or null when it has none."""
    return null_if_empty(F.lower(F.regexp_extract(col(c), _URL_HOST, 1)))


def url_path_query(c: str | Column) -> Column:
    """Path plus query of an absolute URL ('/' when empty), fragment excluded."""
    p = F.regexp_extract(col(c), _URL_PATH, 1)
    return F.when(F.length(p) == 0, F.lit("/")).when(p.startswith("?"), F.concat(F.lit("/"), p)).otherwise(p)


def drop_fragment(c: str | Column) -> Column:
    return F.regexp_replace(col(c), r"#.*$", "")


def domain_entry_host(c: str | Column) -> Column:
    """An allowed-domain entry as a host: URLs give their host, hosts pass trimmed."""
    v = F.lower(utrim(c))
    return F.when(v.contains("://"), url_host(v)).otherwise(v)


def percent_encode(c: str | Column) -> Column:
    """Percent-encode a value as UTF-8, keeping only letters, digits and ``-_.~``.

    Spark's ``url_encode`` writes a space as ``+`` and leaves ``*`` bare; both
    are fixed up so every reserved character, ``&`` included, is encoded.
    """
    e = F.url_encode(col(c))
    return F.replace(F.replace(F.replace(e, F.lit("+"), F.lit("%20")), F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


# -- keys -------------------------------------------------------------------------
def _py_quote(s: Column) -> Column:
    # Python's str repr for printable text: backslash and control escapes, and
    # single quotes unless the text holds a single quote and no double quote.
    esc = F.replace(s, F.lit("\\"), F.lit("\\\\"))
    esc = F.replace(F.replace(F.replace(esc, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r")), F.lit("\t"), F.lit("\\t"))
    use_double = s.contains("'") & ~s.contains('"')
    return F.when(use_double, F.concat(F.lit('"'), esc, F.lit('"'))).otherwise(
        F.concat(F.lit("'"), F.replace(esc, F.lit("'"), F.lit("\\'")), F.lit("'"))
    )


def form_signature(form: str | Column) -> Column:
    """Canonical text of a form: its entries sorted by name, as a list of pairs."""
    entries = F.array_sort(F.coalesce(F.map_entries(col(form)), F.array().cast("array<struct<key:string,value:string>>")))
    pairs = F.transform(entries, lambda e: F.concat(F.lit("("), _py_quote(e["key"]), F.lit(", "), F.coalesce(_py_quote(e["value"]), F.lit("None")), F.lit(")")))
    return F.concat(F.lit("["), F.array_join(pairs, ", "), F.lit("]"))


def request_key(method: str | Column, url: str | Column, form: str | Column) -> Column:
    """Hash identifying a request: MD5 of method, URL and sorted form, '|'-joined."""
    return F.md5(F.concat_ws("|", col(method), col(url), form_signature(form)))


def position_ref(source: str | Column, response_id: str | Column, ord_: str | Column) -> Column:
    """A stable 32-hex id from a record's source and position."""
    return F.md5(F.concat_ws(":", col(source), col(response_id).cast("string"), col(ord_).cast("string")))
