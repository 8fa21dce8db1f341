"""Shared inputs of the jobs, built lazily from the raw tables.

Intermediates that several branches of a job read (the parsed log, the
de-duplicated reports, the per-slot values) are materialised once per job:
public job functions are wrapped in :func:`job`, which opens a scope in
which each such intermediate is built at most once per data folder.
"""

from __future__ import annotations

import functools
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.config import materialize
from roadwatch.operators.counts import count_slots, prepare_count_rows, slot_values
from roadwatch.operators.dimensions import (
    authority_dimension,
    date_dimension,
    vehicle_type_dimension,
    weather_dimension,
)
from roadwatch.operators.facts import build_facts, facts_by_month
from roadwatch.operators.reports import dedupe_reports, parse_log_lines
from roadwatch.operators.star import Star
from roadwatch.operators.temporal import NEAREST_LIMIT_SECONDS
from roadwatch.schemas import CALENDAR_YEARS, MEASURES
from roadwatch.sources.tables import gathered, read_source, spread, tasks_for


_SCOPE: ContextVar[dict | None] = ContextVar("roadwatch_job_scope", default=None)


def job(fn):
    """Runs ``fn`` in a job scope; nested jobs share the outer scope."""

    @functools.wraps(fn)
    def run(*args, **kwargs):
        if _SCOPE.get() is not None:
            return fn(*args, **kwargs)
        token = _SCOPE.set({})
        try:
            return fn(*args, **kwargs)
        finally:
            _SCOPE.reset(token)

    return run


def _shared(key: tuple, build):
    scope = _SCOPE.get()
    if scope is None:
        return build()
    if key not in scope:
        scope[key] = build()
    return scope[key]


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every count row with authority, time, validity and reason."""
    return prepare_count_rows(read_source(spark, data_dir, "traffic_counts"))


def valid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid count rows.  The count parse is cheap per row, so an
    under-partitioned scan is spread after it, once the rows are filtered
    and (by column pruning) narrowed to what the job reads."""
    return spread(count_rows(spark, data_dir).where(F.col("valid")))


def received_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the facts need of the valid count rows, and when each was received,
    materialised: jobs that store the facts more than once read it each time."""
    valid = count_rows(spark, data_dir).where(F.col("valid"))
    return _shared(("received", data_dir), lambda: materialize(valid.select("authority", "t", *MEASURES, "received_at")))


def counts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid count rows, those of an authority-hour in one partition."""
    raw = read_source(spark, data_dir, "traffic_counts")
    return gathered(prepare_count_rows(raw).where(F.col("valid")), raw, "authority", "t")


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw count rows, each once, those of a site in one partition.  The
    calendar bounds how many different rows a site has."""
    raw = read_source(spark, data_dir, "traffic_counts")
    return gathered(raw, raw, "count_point_id").distinct()


def weather_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "weather_log")


def parsed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log line parsed (authority, time, label, reason), materialised
    once: reports, quarantine and labels all read it, and filtering the
    unmaterialised parse would let the optimizer re-evaluate the parsing
    expressions inside the pushed-down filter."""
    return _shared(
        ("parsed_log", data_dir), lambda: materialize(parse_log_lines(weather_log(spark, data_dir)))
    )


def valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_no, authority, t, weather)`` of every valid log line."""
    return (
        parsed_log(spark, data_dir)
        .where(F.col("reason").isNull())
        .select("line_no", "authority", "t", "weather")
    )


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated weather reports, materialised: the as-of match reads
    them in several branches."""
    return _shared(("reports", data_dir), lambda: materialize(dedupe_reports(valid_lines(spark, data_dir))))


def values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per counted authority-hour, the distinct values of each measure,
    materialised: the match reads the slots in several branches and the
    facts join reads the values, so the counts are scanned once."""
    return _shared(("values", data_dir), lambda: materialize(slot_values(counts_by_hour(spark, data_dir))))


def slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct counted authority-hours ``(authority, t)``: taken from the
    slot values when the job has built them, else a plain distinct (cheaper
    than the value sets), materialised since the match reads it twice."""
    scope = _SCOPE.get()
    if scope is not None and ("values", data_dir) in scope:
        return scope[("values", data_dir)].select("authority", "t")
    return _shared(("slots", data_dir), lambda: materialize(count_slots(valid_counts(spark, data_dir))))


def facts(
    spark: SparkSession, data_dir: str, max_gap_seconds: int | None = NEAREST_LIMIT_SECONDS, by_month: bool = False
) -> DataFrame:
    """The facts of the fact load, computed without writing them; with
    ``by_month``, those of a month together, for storing them."""
    if by_month and max_gap_seconds == NEAREST_LIMIT_SECONDS:
        tasks = tasks_for(read_source(spark, data_dir, "traffic_counts"))
        return facts_by_month(count_rows(spark, data_dir).where("valid"), valid_lines(spark, data_dir), tasks)
    return build_facts(
        None, reports(spark, data_dir), max_gap_seconds, values=values(spark, data_dir), by_month=by_month
    )


def fact_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """The facts summed per slot and vehicle type (``count`` and
    ``n_facts``), the input of every analysis that only sums or counts
    facts."""
    return build_facts(None, reports(spark, data_dir), values=values(spark, data_dir), summed=True)


def rejected_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that cannot be loaded, with the first failing check."""
    return (
        count_rows(spark, data_dir)
        .where(~F.col("valid"))
        .select("count_point_id", "shard", "count_date", "hour", "reason")
    )


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines that give no report, with the first failing check."""
    return parsed_log(spark, data_dir).where(F.col("reason").isNotNull()).select("line_no", "value", "reason")


def write_count_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    from roadwatch.sources.warehouse import Warehouse

    return Warehouse(spark).write_quarantine("traffic_counts", rejected_counts(spark, data_dir))


def write_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    from roadwatch.sources.warehouse import Warehouse

    return Warehouse(spark).write_quarantine("weather_log", rejected_lines(spark, data_dir))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_no, weather)`` of every line with at least 16 tokens."""
    return parsed_log(spark, data_dir).where(F.col("weather").isNotNull()).select("line_no", "weather")


def weathers(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_dimension(labels(spark, data_dir))


def authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    return authority_dimension(
        read_source(spark, data_dir, "authority_list"), read_source(spark, data_dir, "region_list")
    )


def dates(spark: SparkSession) -> DataFrame:
    return date_dimension(spark, *CALENDAR_YEARS)


def star(spark: SparkSession, data_dir: str, fact_frame: DataFrame | None = None) -> Star:
    """The star schema over ``data_dir``; its facts are the per-slot sums
    unless a fact frame is given."""
    return Star(
        facts=fact_frame if fact_frame is not None else fact_sums(spark, data_dir),
        authorities=authorities(spark, data_dir),
        dates=dates(spark),
        vehicle_types=vehicle_type_dimension(spark),
        weathers=weathers(spark, data_dir),
    )
