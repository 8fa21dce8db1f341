"""Expressions that read the raw text fields of the inputs.

Nothing here throws on bad input: an unreadable value becomes null, and the
operators decide whether the row is quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token positions (zero-based) of a weather log line split on single spaces.
AUTHORITY_TOKEN = 4
DATE_TOKEN = 6
TIME_TOKEN = 8
LABEL_FIRST_TOKEN = 15
MIN_TOKENS = 16


def count_day(count_date: Column) -> Column:
    """The first 10 characters of ``count_date`` as a real ``yyyy-MM-dd``
    date, else null (31 February is never rolled over)."""
    head = F.substring(count_date, 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), head.try_cast("date"))


def count_timestamp_seconds(day: Column, hour: Column) -> Column:
    """Epoch seconds of a count: ``day`` plus ``hour`` hours, null when the
    day is null or the hour is not 0-23."""
    return F.when(hour.between(0, 23), F.unix_date(day).cast("long") * 86400 + hour.cast("long") * 3600)


def log_tokens(value: Column) -> Column:
    """Tokens of a log line split on single spaces, consecutive spaces giving
    empty tokens, with trailing empty tokens dropped.  Trailing empty tokens
    come only from trailing spaces, so the spaces are trimmed first."""
    return F.split(F.rtrim(value), " ", -1)


def weather_date(tokens: Column) -> Column:
    """Token 6 read as a real ``d/M/yyyy`` date, else null."""
    tok = F.get(tokens, DATE_TOKEN)
    year, month, day = (F.split_part(tok, F.lit("/"), F.lit(n)) for n in (3, 2, 1))
    return F.when(
        tok.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.concat_ws("-", year, month, day).try_cast("date")
    )


def weather_time_parts(tokens: Column) -> tuple[Column, Column, Column]:
    """Reads token 8 as a time of day.

    The token is split on ``:`` with trailing empty parts dropped.  With two
    or more parts, part 0 is the hour and part 1 the minute, further parts
    ignored; with fewer the time is midnight.  Returns ``(has_clock, hh,
    mm)``: ``has_clock`` tells whether the token carried an hour and a
    minute, and ``hh``/``mm`` are those parts as text (null without a
    clock).  :func:`clock_value` turns a part into a number in range.
    """
    tok = F.coalesce(F.get(tokens, TIME_TOKEN), F.lit(""))
    stripped = F.regexp_replace(tok, ":+$", "")
    has_clock = F.instr(stripped, ":") > 0
    hh = F.substring_index(stripped, ":", 1)
    mm = F.substring_index(F.substring_index(stripped, ":", 2), ":", -1)
    return has_clock, F.when(has_clock, hh), F.when(has_clock, mm)


def clock_value(part: Column, high: int) -> Column:
    """A clock part as ``int`` when it is a number from 0 to ``high``."""
    return F.when(part.rlike(r"^[0-9]{1,9}$") & (part.cast("long") <= high), part.cast("int"))


def weather_label(tokens: Column) -> Column:
    """Tokens 15 onward joined by one space (null under 16 tokens)."""
    n = F.size(tokens)
    return F.when(
        n >= MIN_TOKENS,
        F.array_join(F.slice(tokens, LABEL_FIRST_TOKEN + 1, n - LABEL_FIRST_TOKEN), " "),
    )
