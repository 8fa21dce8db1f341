"""Jobs over the de-duplicated weather reports alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.keys import epoch_seconds_to_ts
from roadwatch.operators.temporal import asof_neighbours, report_neighbours as neighbours
from roadwatch.plans import common

_48H = 48 * 3600


@common.job
def report_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report with the previous and next report time of its authority."""
    nb = neighbours(common.reports(spark, data_dir))
    return nb.select(
        "authority",
        epoch_seconds_to_ts("t").alias("report_ts"),
        epoch_seconds_to_ts("prev_t").alias("prev_ts"),
        epoch_seconds_to_ts("next_t").alias("next_ts"),
    )


@common.job
def weather_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report's half-open interval of time in which it is the nearest
    report: from the midpoint with its predecessor to the midpoint with its
    successor (epoch-millisecond means, rounded down); open at the ends."""
    nb = neighbours(common.reports(spark, data_dir))
    mid_from = F.floor((F.col("prev_t") * 1000 + F.col("t") * 1000) / 2).cast("long")
    mid_to = F.floor((F.col("t") * 1000 + F.col("next_t") * 1000) / 2).cast("long")
    return nb.select(
        "authority",
        epoch_seconds_to_ts("t").alias("report_ts"),
        "weather_id",
        F.timestamp_millis(mid_from).alias("valid_from"),
        F.timestamp_millis(mid_to).alias("valid_to"),
    )


@common.job
def report_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per authority: report count, first and last time, the largest gap in
    hours and the number of gaps over 48 hours."""
    nb = neighbours(common.reports(spark, data_dir))
    gap = F.col("next_t") - F.col("t")
    return nb.groupBy("authority").agg(
        F.count(F.lit(1)).alias("n_reports"),
        epoch_seconds_to_ts(F.min("t")).alias("first_ts"),
        epoch_seconds_to_ts(F.max("t")).alias("last_ts"),
        (F.max(gap) / 3600.0).alias("max_gap_hours"),
        F.count(F.when(gap > _48H, F.lit(1))).alias("n_gaps_over_48h"),
    )


@common.job
def weather_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of consecutive reports with the same label per
    authority.  A report starts an episode when the label differs from the
    previous report's; each report then finds its episode start as the
    latest start at or before it, with the same binned as-of lookup."""
    nb = neighbours(common.reports(spark, data_dir))
    starts = nb.where(
        F.col("prev_weather").isNull() | (F.col("prev_weather") != F.col("weather"))
    ).select("authority", "t")
    tagged = asof_neighbours(
        nb.select("authority", "t", "weather"),
        starts.select("authority", "t", F.col("t").alias("start_t")),
        ["authority"],
        "t",
        ["start_t"],
        prev_inclusive=True,
    )
    return tagged.groupBy("authority", F.col("prev.start_t").alias("start_t")).agg(
        epoch_seconds_to_ts(F.min("t")).alias("episode_start"),
        epoch_seconds_to_ts(F.max("t")).alias("episode_end"),
        F.first("weather").alias("weather"),
        F.count(F.lit(1)).alias("n_reports"),
    ).select("authority", "episode_start", "episode_end", "weather", "n_reports")


@common.job
def authority_weather_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each label among an authority's reports per year."""
    r = common.reports(spark, data_dir).withColumn(
        "year", F.year(F.date_from_unix_date(F.floor(F.col("t") / 86400).cast("int")))
    )
    counts = r.groupBy("authority", "year", "weather").agg(F.count(F.lit(1)).alias("n_reports"))
    totals = r.groupBy("authority", "year").agg(F.count(F.lit(1)).alias("_n"))
    return counts.join(totals, ["authority", "year"]).select(
        "authority",
        F.col("year").cast("int").alias("year"),
        "weather",
        "n_reports",
        (F.col("n_reports") / F.col("_n")).alias("share"),
    )
