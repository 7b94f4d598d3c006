"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Identifiers that T-SQL accepts without brackets: a letter or underscore, then
# letters, digits, underscores and the characters @ $ #.
REGULAR_IDENTIFIER = r"^[A-Za-z_][A-Za-z0-9_@$#]*$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(c: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp (no session zone involved)."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), col(c))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in microseconds, NULL when either is NULL."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def floor_div(a: Column, b: int) -> Column:
    """Integer division rounding toward minus infinity."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def epoch_seconds(c: str | Column) -> Column:
    """Whole seconds since the epoch (floor) of a zone-less timestamp."""
    return floor_div(epoch_micros(c), 1_000_000)


def second_boundaries(start: str | Column, end: str | Column) -> Column:
    """Second boundaries crossed between two times: floor(end s) - floor(start s).

    This is how the maintenance log counts durations: 10:00:00.900 to
    10:00:01.100 is one second.  NULL while the command has no end.
    """
    return epoch_seconds(end) - epoch_seconds(start)


def epoch_day(c: str | Column) -> Column:
    """Days since 1970-01-01; a monotone bucket for time-ordered work."""
    return F.datediff(F.to_date(col(c)), F.lit("1970-01-01").cast("date"))


def midnight(ts: str) -> str:
    """SQL literal of the midnight that starts the day of a ``yyyy-MM-dd HH:mm:ss`` text."""
    return ts[:10] + " 00:00:00"


def ntz(ts: str) -> Column:
    """A zone-less timestamp literal."""
    return F.expr(f"TIMESTAMP_NTZ'{ts}'")


def bracket(c: str | Column) -> Column:
    """``[name]`` with every ``]`` doubled; NULL stays NULL."""
    return F.concat(F.lit("["), F.replace(col(c), F.lit("]"), F.lit("]]")), F.lit("]"))


def bracket_or_empty(c: str | Column) -> Column:
    """As :func:`bracket`, but a NULL name contributes nothing, not even brackets."""
    return F.coalesce(bracket(c), F.lit(""))


def two_part_label(a: str | Column, b: str | Column) -> Column:
    """``[a].[b]`` where a NULL part is left out; both NULL gives ``.``."""
    return F.concat(bracket_or_empty(a), F.lit("."), bracket_or_empty(b))


def identifier(c: str | Column) -> Column:
    """A name as it may appear in a statement: as is when regular, else bracketed."""
    c = col(c)
    return F.when(c.rlike(REGULAR_IDENTIFIER), c).otherwise(bracket(c))


def sql_text(c: str | Column) -> Column:
    """The body of a quoted SQL literal: every single quote doubled."""
    return F.replace(col(c), F.lit("'"), F.lit("''"))


def xml_value(c: str | Column, tag: str, to_type: str) -> Column:
    """Text of the first ``<tag>`` element of an XML payload, cast to ``to_type``.

    NULL when the payload is NULL or empty, the element is missing, or its
    text is not a value of the type.  Blanks and line breaks around the text
    do not matter.  A regular expression finds the element, so a malformed
    payload never fails the job.
    """
    pattern = rf"<{tag}>\s*([^<]*?)\s*</{tag}>"
    text = F.regexp_extract(col(c), pattern, 1)
    return F.nullif(text, F.lit("")).try_cast(to_type)


def hhmmss_seconds(c: str | Column) -> Column:
    """Seconds of an ``HHMMSS`` integer (also a duration such as 13045 = 1:30:45)."""
    c = col(c)
    return (F.floor(c / 10000) * 3600 + F.floor(c / 100) % 100 * 60 + c % 100).cast("int")


def date_time_ntz(date_int: str | Column, time_int: str | Column) -> Column:
    """Timestamp from a ``YYYYMMDD`` and an ``HHMMSS`` integer; NULL if not a valid time."""
    d, t = col(date_int), col(time_int)
    return F.try_make_timestamp_ntz(
        F.floor(d / 10000).cast("int"), (F.floor(d / 100) % 100).cast("int"), (d % 100).cast("int"),
        F.floor(t / 10000).cast("int"), (F.floor(t / 100) % 100).cast("int"), (t % 100).cast("int"),
    )


def yyyymmdd_date(c: str | Column) -> Column:
    """Date of a ``YYYYMMDD`` integer; NULL if not a valid date."""
    return F.try_to_date(col(c).cast("string"), "yyyyMMdd")


def time_of_day_hhmmss(c: str | Column) -> Column:
    """Time of day of a timestamp as an ``HHMMSS`` integer."""
    c = col(c)
    return F.hour(c) * 10000 + F.minute(c) * 100 + F.floor(F.second(c)).cast("int")

