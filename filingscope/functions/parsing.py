"""Tolerant text-to-value parsing.

Log and dimension files hold text.  Each reader keeps the text and types it
with these expressions, so that a bad value becomes NULL and its row stays
(a typed CSV reader would drop or fail the whole row).  Everything here is a
built-in expression and runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: optional sign, digits, optionally a dot and digits.
# The integer part is the value, so "304.0" reads as 304.
INTEGER_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A date field: four-digit year, one- or two-digit month and day.
DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# A clock time: HH:MM:SS, hour 00-23, minute and second 00-59.
CLOCK_TEXT = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Drop trailing spaces; an empty field becomes NULL."""
    trimmed = F.rtrim(_col(c))
    return F.when(trimmed != "", trimmed)


def null_if_token(c: Column | str, token: str) -> Column:
    """Map a NULL marker (such as ``\\N``) to NULL."""
    return F.nullif(_col(c), F.lit(token))


def parse_int(c: Column | str, type_name: str = "int", trimmed: bool = False) -> Column:
    """Text to integer, keeping the integer part; junk or overflow gives NULL.

    One regular expression validates the text; the integer part is the text
    before the dot.  Pass ``trimmed=True`` when trailing spaces are already gone.
    """
    text = _col(c) if trimmed else F.rtrim(_col(c))
    digits = F.substring_index(text, ".", 1)
    return F.when(text.rlike(INTEGER_TEXT), digits.try_cast(type_name))


def parse_date(c: Column | str, trimmed: bool = False) -> Column:
    """``YYYY-M-D`` text to a date; other forms and impossible dates give NULL."""
    text = _col(c) if trimmed else F.rtrim(_col(c))
    return F.when(text.rlike(DATE_TEXT), text.try_cast("date"))


def is_clock_time(c: Column | str) -> Column:
    """True when the text is exactly ``HH:MM:SS`` with valid hour, minute, second."""
    return F.coalesce(_col(c).rlike(CLOCK_TEXT), F.lit(False))


def date_time_text(date: Column | str, time: Column | str) -> Column:
    """Date, a space and time as text; NULL when either is NULL."""
    return F.concat(_col(date).cast("string"), F.lit(" "), _col(time))


def parse_timestamp(text: Column | str) -> Column:
    """Zone-less timestamp from text; bad text gives NULL."""
    return _col(text).try_cast("timestamp_ntz")


def whole_time(date: Column | str, time: Column | str) -> Column:
    """Request timestamp: the date at a valid clock time, else NULL. No zone applies."""
    return F.when(is_clock_time(time),
                  parse_timestamp(date_time_text(date, time)))


def fixed_width(c: Column | str, n: int) -> Column:
    """Fixed-width text column semantics: cut to ``n`` characters, drop trailing spaces."""
    return F.rtrim(F.substring(_col(c), 1, n))


def profile_url(cik: Column | str, template: str) -> Column:
    """Put an unpadded company key into an address template with a ``{cik}`` slot."""
    head, _, tail = template.partition("{cik}")
    return F.concat(F.lit(head), _col(cik).cast("string"), F.lit(tail))
