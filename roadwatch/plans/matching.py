"""Matching counted authority-hours to weather reports, in every mode."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.config import materialize
from roadwatch.functions.keys import epoch_seconds_to_ts
from roadwatch.operators.counts import slot_type_sums
from roadwatch.operators.temporal import (
    NEAREST_LIMIT_SECONDS,
    classify_nearest,
    file_order_intervals,
    intervals_holding,
    match_closest,
    match_file_order,
    match_interior,
    match_nearest,
)
from roadwatch.plans import common
from roadwatch.schemas import UNKNOWN_WEATHER_ID


def _slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.slots(spark, data_dir)


def _report_columns(df: DataFrame) -> list:
    return [
        "authority",
        epoch_seconds_to_ts("t").alias("count_ts"),
        epoch_seconds_to_ts("report.t").alias("report_ts"),
        F.col("report.line_no").alias("line_no"),
        F.col("report.weather").alias("weather"),
    ]


@common.job
def match_counts_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest report within 48 hours, exact ties to the later report."""
    m = match_nearest(_slots(spark, data_dir), common.reports(spark, data_dir))
    return m.select(*_report_columns(m), (F.col("t") - F.col("report.t")).alias("gap_seconds"))


@common.job
def match_counts_interior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval rule on time-ordered reports with a 48-hour limit."""
    m = match_interior(_slots(spark, data_dir), common.reports(spark, data_dir))
    return m.select(*_report_columns(m))


@common.job
def match_counts_interval_unbounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval rule on time-ordered reports with no distance limit."""
    m = match_interior(_slots(spark, data_dir), common.reports(spark, data_dir), max_gap_seconds=None)
    return m.select(*_report_columns(m))


def _file_order(spark: SparkSession, data_dir: str, max_gap_seconds: int | None) -> DataFrame:
    m = match_file_order(_slots(spark, data_dir), common.valid_lines(spark, data_dir), max_gap_seconds)
    return m.select(
        "authority",
        epoch_seconds_to_ts("t").alias("count_ts"),
        "line_no",
        epoch_seconds_to_ts("report_t").alias("report_ts"),
        "weather",
    )


@common.job
def match_counts_file_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Literal rule: neighbours are the adjacent valid log lines."""
    return _file_order(spark, data_dir, NEAREST_LIMIT_SECONDS)


@common.job
def match_counts_file_order_unbounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Literal rule with no distance limit: every match of the older load, so
    that what ``older_load_reconciliation`` counts can be looked up."""
    return _file_order(spark, data_dir, None)


@common.job
def match_counts_closest_or_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every slot with its closest report within five days (ties to the
    earlier), else the unknown weather -1."""
    m = match_closest(_slots(spark, data_dir), common.reports(spark, data_dir))
    return m.select(
        "authority",
        epoch_seconds_to_ts("t").alias("count_ts"),
        F.coalesce(F.col("report.weather_id"), F.lit(UNKNOWN_WEATHER_ID)).alias("weather_id"),
        epoch_seconds_to_ts("report.t").alias("report_ts"),
    )


@common.job
def unmatched_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots without a report within 48 hours: ``no_reports`` or ``too_far``."""
    c = classify_nearest(_slots(spark, data_dir), common.reports(spark, data_dir))
    return c.where(F.col("reason").isNotNull()).select(
        "authority", epoch_seconds_to_ts("t").alias("count_ts"), "reason"
    )


@common.job
def weather_coverage_by_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each authority's slots that have a report within 48 hours."""
    c = classify_nearest(_slots(spark, data_dir), common.reports(spark, data_dir))
    return c.groupBy("authority").agg(
        F.count(F.lit(1)).alias("n_slots"),
        F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("n_matched"),
    ).select(
        "authority", "n_slots", "n_matched", (F.col("n_matched") / F.col("n_slots")).alias("coverage")
    )


@common.job
def older_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each authority's facts gain and lose against the older load, which
    took neighbouring log lines for neighbours in time and had no distance
    limit, so that it could store a candidate several times or never.

    All candidates of an authority-hour fare alike, so the older load is not
    replayed: it is enough to count the reports that it would have tied to the
    hour, and those among them with the weather of today's match.
    """
    slot = ["authority", "t"]
    values = common.values(spark, data_dir)
    intervals = materialize(file_order_intervals(common.valid_lines(spark, data_dir)))
    current = materialize(
        match_nearest(values.select(*slot), common.reports(spark, data_dir)).select(*slot, F.col("report.weather").alias("weather"))
    )
    older = intervals_holding(values, intervals, ["authority"], "older")
    alike = intervals_holding(current, intervals, ["authority", "weather"], "alike")
    hours = (
        slot_type_sums(values, slot)
        .groupBy(*slot)
        .agg(F.sum("n_facts").alias("n"), F.sum("count").alias("total"))
        .join(older, slot)
        .join(alike, slot, "left")
    )
    matched, older_n = F.col("weather").isNotNull(), F.col("older")

    def total(value: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(value)).otherwise(0))

    return hours.groupBy(F.col("authority").alias("local_authority_ons_code")).agg(
        F.sum("n").alias("candidates"),
        total("n", matched).alias("current_facts"),
        total("total", matched).alias("current_total"),
        F.sum(F.col("n") * older_n).alias("older_facts"),
        F.sum(F.col("total") * older_n).alias("older_total"),
        total("n", matched & (older_n == 0)).alias("lost"),
        total("n", older_n > 1).alias("repeated"),
        total("n", matched & (older_n > 0) & (F.col("alike") == 0)).alias("weather_changed"),
    )
