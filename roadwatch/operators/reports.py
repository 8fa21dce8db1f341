"""Weather reports: parsing the free-text log, quarantine and de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.keys import java_string_hash
from roadwatch.functions.parsing import (
    AUTHORITY_TOKEN,
    clock_value,
    MIN_TOKENS,
    log_tokens,
    weather_date,
    weather_label,
    weather_time_parts,
)


def parse_log_lines(log: DataFrame) -> DataFrame:
    """Reads every log line ``(line_no, value, ...)``.

    Adds ``authority`` (token 4, as given), ``t`` (report time in epoch
    seconds), ``weather`` (tokens 15 onward) and ``reason``, the first
    failing check: ``tokens`` (under 16), ``date`` (token 6 not a real
    d/M/yyyy date) or ``time`` (token 8 has an hour and minute that are not
    numbers in range).  ``reason`` is null for a valid line.  The tokens are
    split once and the fields derived in steps, so no expression is
    evaluated twice per row.
    """
    cols = log.columns
    tokens = log.select(*cols, log_tokens(F.col("value")).alias("_tok"))
    has_clock, hh, mm = weather_time_parts(F.col("_tok"))
    fields = tokens.select(
        *cols,
        F.size("_tok").alias("_n"),
        F.get(F.col("_tok"), AUTHORITY_TOKEN).alias("authority"),
        weather_date(F.col("_tok")).alias("_day"),
        has_clock.alias("_clock"),
        hh.alias("_hh"),
        mm.alias("_mm"),
        weather_label(F.col("_tok")).alias("weather"),
    )
    timed = fields.select(
        *cols,
        "_n",
        "authority",
        "_day",
        "_clock",
        "weather",
        F.when(F.col("_clock"), clock_value(F.col("_hh"), 23)).otherwise(F.lit(0)).alias("_h"),
        F.when(F.col("_clock"), clock_value(F.col("_mm"), 59)).otherwise(F.lit(0)).alias("_m"),
    )
    reason = (
        F.when(F.col("value").isNull() | (F.col("_n") < MIN_TOKENS), F.lit("tokens"))
        .when(F.col("_day").isNull(), F.lit("date"))
        .when(F.col("_h").isNull() | F.col("_m").isNull(), F.lit("time"))
    )
    t = F.unix_date("_day").cast("long") * 86400 + F.col("_h").cast("long") * 3600 + F.col("_m").cast("long") * 60
    return timed.select(*cols, "authority", t.alias("t"), "weather", reason.alias("reason"))


def log_labels(log: DataFrame) -> DataFrame:
    """``(line_no, weather)`` for every line with at least 16 tokens; the
    date and time are not checked (the weather dimension takes every label)."""
    tokens = log_tokens(F.col("value"))
    return log.select("line_no", weather_label(tokens).alias("weather")).where(
        F.col("weather").isNotNull()
    )


def valid_reports(log: DataFrame) -> DataFrame:
    """``(line_no, authority, t, weather)`` of every valid line."""
    return (
        parse_log_lines(log)
        .where(F.col("reason").isNull())
        .select("line_no", "authority", "t", "weather")
    )


def dedupe_reports(reports: DataFrame) -> DataFrame:
    """One report per ``(authority, t)``: the lowest ``line_no`` wins and
    keeps its label; ``n_lines`` counts the reports at that key.  Adds
    ``weather_id``, the label's key in the weather dimension."""
    first = F.min(F.struct("line_no", "weather"))
    return (
        reports.groupBy("authority", "t")
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("n_lines"))
        .select(
            "authority",
            "t",
            F.col("_first.line_no").alias("line_no"),
            F.col("_first.weather").alias("weather"),
            "n_lines",
        )
        .withColumn("weather_id", java_string_hash(F.col("weather")))
    )
