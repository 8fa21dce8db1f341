"""Jobs over the raw inputs: binding, parsing, quarantine, de-duplication,
unpivot and keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.functions.keys import date_hour_key, epoch_seconds_to_ts, observation_key
from roadwatch.operators.counts import fact_candidates, unpivot_measures
from roadwatch.plans import common
from roadwatch.schemas import MEASURES


@common.job
def read_count_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every count row with its authority (either spelling), count time and
    a validity flag; measures as given."""
    return common.count_rows(spark, data_dir).select(
        F.col("count_point_id").cast("long").alias("count_point_id"),
        "authority",
        "count_ts",
        "shard",
        *MEASURES,
        "valid",
    )


@common.job
def quarantine_count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that cannot be loaded, with the first failing check;
    written to the warehouse's quarantine area."""
    return common.write_count_quarantine(spark, data_dir)


@common.job
def parse_weather_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report per valid log line: authority, time and label."""
    return (
        common.parsed_log(spark, data_dir)
        .where(F.col("reason").isNull())
        .select("line_no", "authority", epoch_seconds_to_ts("t").alias("report_ts"), "weather")
    )


@common.job
def quarantine_weather_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines that give no report, with the first failing check;
    written to the warehouse's quarantine area."""
    return common.write_line_quarantine(spark, data_dir)


@common.job
def dedupe_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report per authority and time, the first logged."""
    return common.reports(spark, data_dir).select(
        "authority", epoch_seconds_to_ts("t").alias("report_ts"), "line_no", "weather", "n_lines"
    )


@common.job
def unpivot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven rows per valid count row, one per vehicle type."""
    valid = common.valid_counts(spark, data_dir)
    return unpivot_measures(valid, ["count_point_id", "authority", "count_ts"]).select(
        F.col("count_point_id").cast("long").alias("count_point_id"),
        "authority",
        "count_ts",
        "vehicle_type_id",
        F.col("count").cast("int").alias("count"),
    )


@common.job
def dedupe_fact_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (authority, hour, vehicle type, count) with the number of
    unpivoted rows behind each."""
    return fact_candidates(common.counts_by_hour(spark, data_dir)).select(
        "authority",
        epoch_seconds_to_ts("t").alias("count_ts"),
        "vehicle_type_id",
        F.col("count").cast("int").alias("count"),
        "n_rows",
    )


@common.job
def count_observation_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each counted site-hour with a sortable date-hour key and an MD5
    observation key of (site, day, authority)."""
    obs = common.valid_counts(spark, data_dir).select("count_point_id", "authority", "t").distinct()
    day = F.date_from_unix_date(F.floor(F.col("t") / 86400).cast("int"))
    return obs.select(
        F.col("count_point_id").cast("long").alias("count_point_id"),
        "authority",
        epoch_seconds_to_ts("t").alias("count_ts"),
        date_hour_key(F.col("t")).alias("date_hour_key"),
        observation_key(F.col("count_point_id"), day, F.col("authority")).alias("observation_key"),
    )


@common.job
def weather_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels that differ only in case or white space from another label."""
    labels = common.labels(spark, data_dir)
    per_label = labels.groupBy("weather").agg(F.count(F.lit(1)).alias("n_lines"))
    folded = F.trim(F.regexp_replace(F.lower(F.col("weather")), r"(?U)\s+", " "))
    per_label = per_label.withColumn("folded", folded)
    n_variants = F.count(F.lit(1)).over(Window.partitionBy("folded"))
    return (
        per_label.select("weather", "folded", "n_lines", n_variants.alias("n_variants"))
        .where(F.col("n_variants") >= 2)
    )
