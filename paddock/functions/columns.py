"""Column expressions used by the conform steps and reports.

All are built-in Spark expressions, so they stay inside whole-stage code generation, and all are
safe with ANSI mode on: text that does not parse becomes NULL instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed's text marker for a missing value.
NULL_MARKER = "\\N"
# Texts that mean "no value" in string columns of the dimension feeds.
NULL_TOKENS = (NULL_MARKER, "")

# Start times must be exactly two-digit hours, minutes and seconds.
TIME_OF_DAY_PATTERN = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"
DIGITS_PATTERN = r"^[0-9]+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: str | Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """The value, or NULL when it equals one of ``tokens`` exactly (no trimming)."""
    c = col_of(c)
    tokens = tuple(tokens)
    if not tokens:
        return c
    return F.when(c.isin(*tokens), F.lit(None)).otherwise(c)


def number_or_null(c: str | Column, type_name: str) -> Column:
    """Text read as a number of ``type_name``; the null marker, empty or other text gives NULL."""
    return col_of(c).try_cast(type_name)


def join_name(forename: str | Column, surname: str | Column, sep: str = " ") -> Column:
    """Forename, separator, surname, taken as they are; NULL when either part is NULL.

    ``concat`` is used on purpose: ``concat_ws`` would skip a NULL part and invent a name.
    """
    return F.concat(col_of(forename), F.lit(sep), col_of(surname))


def race_start(date: str | Column, time: str | Column) -> Column:
    """Race day and start time read together as ``yyyy-MM-dd HH:mm:ss`` in UTC.

    NULL when the time is NULL, the null marker, empty or not a valid time of day in exactly
    that form (``24:30:00``, ``13:5``, ``14h00``).  The zone is written into the text, so the
    result does not depend on the session time zone.
    """
    time = col_of(time)
    text = F.concat(F.date_format(col_of(date), "yyyy-MM-dd"), F.lit(" "), time, F.lit("Z"))
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(time.rlike(TIME_OF_DAY_PATTERN), parsed)


def is_win(position: str | Column) -> Column:
    """1 for a win, else 0; a NULL position is no win."""
    return F.when(col_of(position) == 1, F.lit(1)).otherwise(F.lit(0))


def position_score(position: str | Column, cutoff: int = 10) -> Column:
    """Points on one scale for every season: ``cutoff + 1 - position`` (first scores 10)."""
    return (F.lit(cutoff + 1) - col_of(position)).cast("int")


def truncate_to_int(c: str | Column) -> Column:
    """A double cut toward zero to an integer (``4.5`` gives 4, ``-4.5`` gives -4).

    A double-to-integer cast truncates; ``try_cast`` turns an out-of-range value into NULL
    rather than failing under ANSI mode.
    """
    return col_of(c).try_cast("int")
