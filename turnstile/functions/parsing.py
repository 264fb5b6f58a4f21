"""Lenient, row-by-row parsers for values that arrive as text.

Every parser is a pure Column expression built from Spark built-ins, so it
stays inside whole-stage codegen and never throws under ANSI mode: text that
does not parse gives NULL, and the caller decides whether that drops the row.
Each row is parsed on its own, so results never depend on row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# In all patterns (?U) lets \s match Unicode spaces as well, such as a no-break space.

# A number: optional sign, digits with an optional fraction or a fraction
# alone, optional exponent, surrounded by optional white space. Thousands
# separators, words, NaN, infinity and trailing letters do not match.
NUMBER_PATTERN = r"(?U)^\s*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

# A month written as a number 1-12, leading zeros allowed.
MONTH_NUMBER_PATTERN = r"^0*([1-9]|1[0-2])$"

# English month names, full and three-letter, lower case, with their numbers.
MONTH_NAMES = {
    "january": 1, "february": 2, "march": 3, "april": 4, "may": 5, "june": 6,
    "july": 7, "august": 8, "september": 9, "october": 10, "november": 11, "december": 12,
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "jun": 6,
    "jul": 7, "aug": 8, "sep": 9, "oct": 10, "nov": 11, "dec": 12,
}

# A publication time: a date, optionally 'T' or one space and a time with an
# optional 1-6 digit fraction and an optional 'Z' or +HH:MM / -HH:MM offset.
# Groups: 1 date, 2 time, 3 fraction. The offset is matched and ignored.
TIMESTAMP_PATTERN = (
    r"(?U)^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,6})?(?:Z|[+-][0-9]{2}:[0-9]{2})?)?\s*$"
)

# A month key: YYYY-MM or YYYY-MM-DD, surrounded by optional white space.
# Groups: 1 the whole text (month or date), 2 the year-month part.
PERIOD_PATTERN = r"(?U)^\s*(([0-9]{4}-[0-9]{2})(?:-[0-9]{2})?)\s*$"

# White space removed from both ends of a cell: ASCII space, tab, line breaks,
# form feed, vertical tab, and the Unicode spaces a spreadsheet may leave.
WHITESPACE = " \t\n\r\f\u000b\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000\u0085"


def strip(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs, newlines, Unicode spaces)."""
    return F.btrim(col, F.lit(WHITESPACE))


def parse_number(col: Column) -> Column:
    """Text to double when the trimmed text is a plain decimal number, else NULL.

    One regex pass: the extract is empty, and so no number, when the text does not
    match. A number too large for a double is NULL as well.
    """
    text = F.regexp_extract(col, NUMBER_PATTERN, 1)
    number = text.try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def truncate_to_int(num: Column) -> Column:
    """Truncate a double toward zero; NULL when it does not fit an int."""
    return num.try_cast("int")


def parse_month(col: Column) -> Column:
    """Month number 1-12 from a number (leading zeros allowed) or an English name, full or short.

    Case and surrounding white space are ignored. Anything else gives NULL.
    """
    key = F.lower(strip(col))
    names = F.create_map(*[F.lit(x) for kv in MONTH_NAMES.items() for x in kv])
    as_number = F.regexp_extract(key, MONTH_NUMBER_PATTERN, 1)
    return F.when(as_number != "", as_number.cast("int")).otherwise(F.try_element_at(names, key))


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Date from integer parts, NULL when they name no real date (never throws).

    try_make_timestamp_ntz rejects impossible dates such as June 31 or
    February 29 of a common year; years before 1 are rejected too.
    """
    made = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(year >= 1, made.cast("date"))


def parse_timestamp(col: Column) -> Column:
    """Wall-clock timestamp_ntz from an ISO-like text; any offset is ignored, a bare date is midnight.

    The text is first checked against a strict pattern, then normalised to
    'yyyy-MM-dd HH:mm:ss[.ffffff]' and cast, which rejects impossible dates
    and times (February 30, hour 24, second 60). Year 0000 is rejected.
    """
    # Two regex passes: a match test, then one rewrite to 'date time[.fraction]'
    # (Spark's cast reads a bare date as midnight and ignores surrounding blanks).
    normalised = F.regexp_replace(col, TIMESTAMP_PATTERN, "$1 $2$3")
    valid = col.rlike(TIMESTAMP_PATTERN) & ~normalised.startswith("0000")
    return F.when(valid, normalised.try_cast("timestamp_ntz"))


def parse_period(col: Column) -> Column:
    """First day of the month named by 'YYYY-MM' or by a real date 'YYYY-MM-DD'; else NULL."""
    whole = F.regexp_extract(col, PERIOD_PATTERN, 1)
    year_month = F.regexp_extract(col, PERIOD_PATTERN, 2)
    first = F.concat(year_month, F.lit("-01")).try_cast("date")
    full = whole.try_cast("date")
    valid = col.rlike(PERIOD_PATTERN) & ~year_month.startswith("0000")
    return F.when(valid & first.isNotNull() & full.isNotNull(), first)
