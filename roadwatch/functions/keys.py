"""Surrogate keys and time arithmetic as column expressions.

Times inside the library are epoch seconds (``long``) so that distances and
midpoints do not depend on the session time zone; they become ``timestamp``
columns, meaning UTC wall-clock instants, only at the output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def java_string_hash(label: Column | str) -> Column:
    """Java's ``String.hashCode`` of a string column, as ``int``.

    h starts at 0 and becomes ``31 * h + c`` for every UTF-16 code unit c,
    wrapping as a signed 32-bit integer.  The value is the JVM's own: the
    built-in ``reflect`` calls ``java.util.Objects.hashCode`` on the string,
    one cheap call per row inside the executor.
    """
    col = F.col(label) if isinstance(label, str) else label
    return F.reflect(F.lit("java.util.Objects"), F.lit("hashCode"), col).cast("int")


def java_string_hash_portable(label: Column | str) -> Column:
    """The same hash from Spark expressions alone: the UTF-16 code units come
    from ``encode(.., 'UTF-16BE')`` (four hex digits each) and a fold keeps
    the running value modulo 2^32.  Much slower than
    :func:`java_string_hash` (the fold runs per character, uncompiled); kept
    for engines that disable ``reflect``."""
    col = F.col(label) if isinstance(label, str) else label
    hx = F.hex(F.encode(col, "UTF-16BE"))
    n_units = (F.length(hx) / 4).cast("int")
    unsigned = F.aggregate(
        F.sequence(F.lit(0), F.greatest(n_units - 1, F.lit(0))),
        F.lit(0).cast("long"),
        lambda acc, i: F.pmod(
            acc * 31 + F.conv(F.substring(hx, i * 4 + 1, 4), 16, 10).cast("long"),
            F.lit(_TWO_32),
        ),
    )
    signed = F.when(unsigned >= _TWO_31, unsigned - _TWO_32).otherwise(unsigned)
    return (
        F.when(col.isNull(), F.lit(None))
        .when(n_units == 0, F.lit(0))
        .otherwise(signed)
        .cast("int")
    )


def ts_to_epoch_seconds(ts: Column | str) -> Column:
    """Epoch seconds of a ``timestamp`` column."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_seconds(col)


def epoch_seconds_to_ts(sec: Column | str) -> Column:
    """``timestamp`` from epoch seconds."""
    col = F.col(sec) if isinstance(sec, str) else sec
    return F.timestamp_seconds(col)


def date_key(day: Column) -> Column:
    """``yyyyMMdd`` of a date as ``int`` (2006-10-31 gives 20061031)."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def month_of(t: Column) -> Column:
    """The month (``yyyyMM``) of a time in epoch seconds."""
    day = F.date_from_unix_date(F.floor(t / 86400).cast("int"))
    return (F.year(day) * 100 + F.month(day)).cast("int")


def date_hour_key(epoch_sec: Column) -> Column:
    """Sortable ``yyyyMMddHH00`` number of an epoch-second time, as ``bigint``."""
    day = F.date_from_unix_date(F.floor(epoch_sec / 86400).cast("int"))
    hour = F.floor(F.pmod(epoch_sec, F.lit(86400)) / 3600).cast("long")
    return date_key(day).cast("long") * 10000 + hour * 100


def observation_key(count_point_id: Column, day: Column, authority: Column) -> Column:
    """Stable key of a counted site-day: lower-case hex MD5 of
    ``count_point_id|yyyy-MM-dd|authority`` in UTF-8."""
    text = F.concat_ws(
        "|", count_point_id.cast("string"), F.date_format(day, "yyyy-MM-dd"), authority
    )
    return F.md5(F.encode(text, "UTF-8"))


def row_key(*columns: str) -> Column:
    """A 64-bit hash over all the given columns, nulls included, that stands
    for the rest of a row.  Compare it together with the columns in use: then
    only rows alike in those could be confused, one pair in 2^64."""
    return F.xxhash64(*columns, *(F.col(column).isNull() for column in columns))
