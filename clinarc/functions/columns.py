"""Scalar column functions used by staging, enrichment and the marts.

Every function maps Columns to a Column built from Spark's own expressions,
so the work stays inside whole-stage code generation; none needs a UDF.
Text rules are strict on purpose: Spark's casts are lenient ('2020' is a
date, '12:30:00' is today at 12:30), so each parse first checks the exact
shape of the text and only then casts.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numbers: optional sign, digits, optional point and digits, optional exponent.
NUMBER_SHAPE = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Calendar dates: four-digit year, two-digit month and day.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Instants: a date, optionally 'T' or one space and hh:mm:ss, then optionally
# 'Z' or an offset +hh:mm / -hh:mm.
INSTANT_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
# Batch stamps: exactly YYYY-MM-DDThh:mm:ssZ.
STAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
STAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

# Shapes the data checks require of delivered text (shape only: 2020-02-30
# passes).  Month 01-12, day 01-31, hour 00-23, minute and second 00-59.
CHECK_DATE_SHAPE = r"^[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])\z"
CHECK_INSTANT_SHAPE = (
    r"^[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])"
    r"T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z?\z"
)

NUMERIC = "decimal(38,9)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_numeric(c) -> Column:
    """Text to decimal(38,9); NULL when blank or not a plain number."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_SHAPE), c.try_cast(NUMERIC))


def safe_date(c) -> Column:
    """Text that is exactly YYYY-MM-DD and a real calendar day, as a date."""
    c = _col(c)
    return F.when(c.rlike(DATE_SHAPE), c.try_cast("date"))


def safe_instant(c) -> Column:
    """Text in the instant shape as a timestamp; no offset means UTC.

    Impossible dates and times (hour 24, 29 February 2019) give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(INSTANT_SHAPE), c.try_cast("timestamp"))


def expand_date(name: str, source: str | None = None,
                string_alias: str | None = None, date_alias: str | None = None) -> list[Column]:
    """Delivered date text and its parsed date, as two columns."""
    src = F.col(source or name)
    return [
        src.alias(string_alias or f"{name}_date_string"),
        safe_date(src).alias(date_alias or f"{name}_date"),
    ]


def expand_instant(name: str, source: str | None = None) -> list[Column]:
    """Delivered instant text, the parsed instant and its UTC calendar day."""
    src = F.col(source or name)
    at = safe_instant(src)
    return [
        src.alias(f"{name}_at_string"),
        at.alias(f"{name}_at"),
        F.to_date(at).alias(f"{name}_date"),
    ]


def encode_values(cols) -> Column:
    """One text holding several values unambiguously.

    Each value becomes '<length>:<text>' and NULL becomes '~', joined by ',';
    the length prefixes mean no character inside a value can make two
    different tuples encode alike.  Only codegen-friendly expressions.
    """
    parts = [
        F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), c), F.lit("~"))
        for c in (_col(c).cast("string") for c in cols)
    ]
    return F.concat_ws(",", *parts)


def surrogate_key(*cols) -> Column:
    """32-character hex key of typed values.

    Equal keys exactly when every value is equal, NULL matching NULL (up to
    MD5 collisions).  Pass typed columns: decimals then enter in their
    canonical typed form (12.5 and 12.50 are one value) and timestamps as
    epoch microseconds, whatever the session time zone.
    """
    return F.md5(encode_values(cols))


# Name of the row fingerprint column carried from the raw scan to the dedup step.
FINGERPRINT = "_fp"


def row_fingerprint(cols) -> Column:
    """Hex MD5 of a row's text values, NULL and blank kept apart.

    Used to break ties between different versions delivered in the same
    batch.  Because it is computed at the scan, the dedup that follows only
    has to carry the columns its consumer needs plus these 32 characters,
    instead of every column of the row.  Values are joined by the ASCII
    unit separator (NULL as the record separator), which delivered text
    does not contain; any deterministic choice among tied rows is allowed,
    so this cheaper encoding is enough here.
    """
    parts = [F.coalesce(_col(c), F.lit("\x1e")) for c in cols]
    return F.md5(F.concat_ws("\x1f", *parts))


def age_years(birth, at) -> Column:
    """Age as calendar-month boundaries between birth and at, divided by 12.

    Days are ignored, so 31 January to 1 February is one month.  The result
    is fractional and negative when at precedes birth.
    """
    birth, at = _col(birth), _col(at)
    months = (F.year(at) - F.year(birth)) * 12 + (F.month(at) - F.month(birth))
    return months.cast("double") / F.lit(12.0)


def seconds_between(start, stop) -> Column:
    """stop - start in seconds, for timestamps or dates (dates at midnight UTC)."""
    start, stop = _col(start), _col(stop)
    return (F.unix_micros(stop.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))) / F.lit(1_000_000.0)


def duration_hours(start, stop) -> Column:
    """Duration in hours; NULL while either end is unknown; may be negative."""
    return seconds_between(start, stop) / F.lit(60.0) / F.lit(60.0)


def duration_days(start, stop) -> Column:
    """Duration in days, the hours divided by 24."""
    return duration_hours(start, stop) / F.lit(24.0)


# Characters other than a plain space after which a letter starts a new
# word: other white space and punctuation, ASCII and Unicode.
_WORD_BREAK = r"([\p{IsWhite_Space}\p{Punct}\p{IsPunctuation}&&[^ ]])"
_MARK = "\u0001"


def title_case(c) -> Column:
    """First letter of each word upper-case, other letters lower-case.

    Words start at the beginning and after white space or punctuation, so
    'urgent-care' becomes 'Urgent-Care'.  Spaces are kept as they are.
    Spark's initcap starts words after a space only, so a marked space is
    put after every other word break, initcap runs, and the marks are taken
    out again; every step is a plain string expression.
    """
    c = _col(c)
    marked = F.regexp_replace(c, _WORD_BREAK, "$1" + _MARK + " ")
    return F.regexp_replace(F.initcap(marked), _MARK + " ", "")


_FIRST_NONEMPTY_PARENS = r"\(([^)]+)\)"


def _has_trailing_group(c: Column) -> Column:
    return c.like("%(%)")


def description_type(c) -> Column:
    """Text inside the first non-empty parenthesised group.

    Only when the text ends in ')' after a '('; otherwise ''.  'A ()' has a
    group but no non-empty one, which gives NULL.
    """
    c = _col(c)
    inner = F.regexp_extract(c, _FIRST_NONEMPTY_PARENS, 1)
    found = c.rlike(_FIRST_NONEMPTY_PARENS)
    return F.when(_has_trailing_group(c), F.when(found, inner)).otherwise(F.lit(""))


def description_text(c) -> Column:
    """Text with every parenthesised group and the white space before it removed.

    Only under the same guard as description_type; the result is trimmed of
    white space.  Other texts are returned unchanged.
    """
    c = _col(c)
    stripped = F.regexp_replace(F.regexp_replace(c, r"\s*\([^)]*\)", ""), r"^\s+|\s+\z", "")
    return F.when(_has_trailing_group(c), stripped).otherwise(c)


def is_batch_stamp(c) -> Column:
    """True when text is exactly YYYY-MM-DDThh:mm:ssZ and a real UTC instant."""
    c = _col(c)
    parsed = F.try_to_timestamp(c, F.lit(STAMP_FORMAT))
    return F.coalesce(c.rlike(STAMP_SHAPE) & parsed.isNotNull(), F.lit(False))


def is_stamp_text(text: str) -> bool:
    """The same test for one value outside Spark: a stamp is what its own instant is written as."""
    try:
        return f"{datetime.datetime.fromisoformat(text).replace(tzinfo=None).isoformat(timespec='seconds')}Z" == text
    except (TypeError, ValueError):
        return False


def stamp_instant(c) -> Column:
    """A batch stamp text as a UTC timestamp, NULL when it is not valid."""
    c = _col(c)
    return F.when(is_batch_stamp(c), F.try_to_timestamp(c, F.lit(STAMP_FORMAT)))


def stamp_text(c) -> Column:
    """A timestamp spelled as a batch stamp, YYYY-MM-DDThh:mm:ssZ."""
    return F.date_format(_col(c), STAMP_FORMAT)


def month_start(c) -> Column:
    """Midnight UTC of the first day of the month, as a timestamp."""
    return F.date_trunc("month", _col(c))


def month_attributes(c, prefix: str) -> list[Column]:
    """Year, month number and English short and full month names."""
    c = _col(c)
    return [
        F.year(c).cast("bigint").alias(f"{prefix}_year_number"),
        F.month(c).cast("bigint").alias(f"{prefix}_month_number"),
        F.date_format(c, "MMM").alias(f"{prefix}_month_short_name"),
        F.date_format(c, "MMMM").alias(f"{prefix}_month_full_name"),
    ]
