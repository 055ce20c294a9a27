"""Cleaning and typing of landed text fields.

Landed files keep every field as text. These expressions trim a field, turn an empty field into
null, and read numbers and times leniently: text that does not parse becomes null instead of
failing the job, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters trimmed from fields: space, tab, line feed, vertical tab, form feed,
# carriage return.
WHITESPACE_CHARS = " \t\n\x0b\x0c\r"

# Patterns end in \z, the true end of the text: Java's $ would also match before a final line
# terminator such as U+2028, which is not white space here.
# A decimal number: optional sign, digits with an optional fraction (or a bare fraction), and an
# optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Epoch seconds as plain digits, and the calendar form 'YYYY-MM-DD HH:MM:SS'.
EPOCH_SECONDS_PATTERN = r"^[0-9]+\z"
# The last whole second that a timestamp, which counts microseconds in 64 bits, can hold.
LAST_SECOND = (2**63 - 1) // 1_000_000
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trim surrounding white space; a field that is then empty becomes null."""
    trimmed = F.btrim(_col(c), F.lit(WHITESPACE_CHARS))
    return F.when(trimmed != "", trimmed)


def read_decimal(c: Column | str) -> Column:
    """Read already-trimmed text as a double.

    ``'4'`` and ``'4.0'`` both read as 4.0, ``'NaN'`` reads as not-a-number, and any other text
    (``'4,5'``, ``'five'``, ``'inf'``) reads as null.
    """
    t = _col(c)
    return F.when(t == "NaN", F.lit(float("nan"))).when(
        t.rlike(DECIMAL_PATTERN), t.try_cast("double")
    )


def decimal_readable(c: Column | str) -> Column:
    """True when already-trimmed text is null, ``'NaN'`` or a decimal number."""
    t = _col(c)
    return t.isNull() | (t == "NaN") | t.rlike(DECIMAL_PATTERN)


def read_event_time(c: Column | str) -> Column:
    """Read already-trimmed text as a UTC timestamp.

    Accepts epoch seconds as digits or ``'YYYY-MM-DD HH:MM:SS'`` taken as UTC; any other text,
    including impossible dates and times past the type's range, reads as null. The result does not depend on the session time
    zone.
    """
    t = _col(c)
    seconds = t.try_cast("long")
    return F.when(
        t.rlike(EPOCH_SECONDS_PATTERN), F.when(seconds <= LAST_SECOND, F.timestamp_seconds(seconds))
    ).when(
        t.rlike(DATETIME_PATTERN),
        F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")),
    )
