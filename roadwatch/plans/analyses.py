"""Analyses over the star schema, computed from the raw tables.

The fact and dimension frames are those the loads would write; the same
operators run on warehouse tables through :class:`roadwatch.operators.star.Star`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.keys import date_key
from roadwatch.operators import star as A
from roadwatch.operators.counts import prepare_count_rows, unpivot_measures
from roadwatch.operators.facts import fact_sums, matched_values
from roadwatch.operators.temporal import match_closest, match_nearest
from roadwatch.plans import common
from roadwatch.schemas import MOTOR_TOTAL_TYPE_ID, UNKNOWN_WEATHER_ID, VEHICLE_TYPES

TYPE_NAMES = [name for _, name in VEHICLE_TYPES]


@common.job
def traffic_by_decade_hour(spark: SparkSession, data_dir: str, types: list[int] | None = None) -> DataFrame:
    """Total traffic by decade (2000, 2010) and hour, over all seven vehicle
    types or the given ones."""
    return A.traffic_by_decade_hour(common.star(spark, data_dir).of_types(types))


@common.job
def traffic_by_decade_index_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft decade analysis with decades as indexes (200, 201)."""
    return A.traffic_by_decade_hour(common.star(spark, data_dir), as_index=True)


@common.job
def vehicle_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total traffic per vehicle type over facts with a known authority."""
    return A.vehicle_type_totals(common.star(spark, data_dir))


@common.job
def weather_share_by_vehicle_type(spark: SparkSession, data_dir: str, types: list[int] | None = None) -> DataFrame:
    """Each weather's share of a vehicle type's traffic, for all types or the
    given ones."""
    return A.weather_share(common.star(spark, data_dir).of_types(types))


@common.job
def weather_share_by_region_vehicle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weather's share of a vehicle type's traffic within each region."""
    return A.weather_share(common.star(spark, data_dir), by_region=True)


@common.job
def traffic_by_region_year_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total traffic by region name, year and vehicle type."""
    return A.traffic_by_region_year_type(common.star(spark, data_dir))


@common.job
def traffic_by_region_year_selected_types(
    spark: SparkSession, data_dir: str, types: list[int] | None = None
) -> DataFrame:
    """Total traffic by region and year over chosen types (default 1-6)."""
    return A.traffic_by_region_year_selected(common.star(spark, data_dir), types)


@common.job
def decade_hour_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decade by hour table, columns h07 to h18."""
    hours = list(range(7, 19))
    return A.pivot_columns(
        traffic_by_decade_hour(spark, data_dir), ["decade"], "hour", "total_count", hours,
        [f"h{h:02d}" for h in hours],
    )


@common.job
def weather_type_share_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather by vehicle type table of shares."""
    return A.pivot_columns(
        weather_share_by_vehicle_type(spark, data_dir), ["weather"], "type_name", "share",
        TYPE_NAMES, TYPE_NAMES,
    )


@common.job
def region_year_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region and year by vehicle type table of totals."""
    return A.pivot_columns(
        traffic_by_region_year_type(spark, data_dir), ["region_name", "year"], "type_name",
        "total_count", TYPE_NAMES, TYPE_NAMES,
    )


@common.job
def facts_preview(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The first ``n`` facts in full column order: a repeatable sample.
    ``orderBy(..).limit(n)`` plans as a per-partition top-n and one merge of
    ``n`` rows per partition."""
    f = common.facts(spark, data_dir)
    return f.orderBy(*f.columns).limit(n)


@common.job
def true_totals_by_region_year_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals by region, year and type counting every distinct count row,
    kept when its authority-hour has a report within 48 hours."""
    valid = prepare_count_rows(common.distinct_rows(spark, data_dir)).where(F.col("valid"))
    slots = match_nearest(common.slots(spark, data_dir), common.reports(spark, data_dir)).select("authority", "t")
    rows = valid.join(slots, ["authority", "t"], "left_semi")
    long = unpivot_measures(rows, ["authority", "t"])
    day = F.date_from_unix_date(F.floor(F.col("t") / 86400).cast("int"))
    pseudo_facts = long.select(
        F.col("authority").alias("local_authority_ons_code"),
        date_key(day).alias("date_id"),
        "vehicle_type_id",
        F.col("count").cast("long").alias("count"),
    )
    return A.traffic_by_region_year_type(common.star(spark, data_dir, fact_frame=pseudo_facts))


@common.job
def hourly_profile_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average motor traffic per counted hour under each weather, by hour."""
    f = common.fact_sums(spark, data_dir).where(F.col("vehicle_type_id") == MOTOR_TOTAL_TYPE_ID)
    agg = f.groupBy("weather_id", "hour").agg(
        F.sum("n_facts").alias("n_facts"), (F.sum("count") / F.sum("n_facts")).alias("mean_count")
    )
    w = common.weathers(spark, data_dir).select(F.col("id").alias("weather_id"), "weather")
    return agg.join(w, "weather_id").select("weather", "hour", "n_facts", "mean_count")


@common.job
def top_authorities_by_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three authorities with most motor traffic per region and year."""
    return A.top_authorities(common.star(spark, data_dir), 3)


@common.job
def traffic_rollup_region_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per authority, per region and overall."""
    return A.rollup_region_authority(common.star(spark, data_dir))


@common.job
def year_over_year_region_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year change of traffic per region over types 1-6."""
    return A.year_over_year(traffic_by_region_year_selected_types(spark, data_dir))


@common.job
def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Motor traffic by ISO day of week and hour."""
    f = common.fact_sums(spark, data_dir).where(F.col("vehicle_type_id") == MOTOR_TOTAL_TYPE_ID)
    day = F.make_date(
        (F.col("date_id") / 10000).cast("int"),
        (F.col("date_id") / 100 % 100).cast("int"),
        (F.col("date_id") % 100).cast("int"),
    )
    weekday = ((F.dayofweek(day) + 5) % 7 + 1).cast("int")
    return f.groupBy(weekday.alias("weekday"), "hour").agg(
        F.sum("n_facts").cast("long").alias("n_facts"), F.sum("count").cast("long").alias("total_count")
    )


@common.job
def peak_hour_by_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each authority's busiest hour of day for motor traffic (ties to the
    earliest hour).  The per-hour sums are at most 24 rows per authority, so
    the pick is a max over structs rather than a window."""
    f = common.fact_sums(spark, data_dir).where(F.col("vehicle_type_id") == MOTOR_TOTAL_TYPE_ID)
    per_hour = f.groupBy("local_authority_ons_code", "hour").agg(F.sum("count").cast("long").alias("total"))
    best = F.max(F.struct(F.col("total"), (-F.col("hour")).alias("neg_hour")))
    return per_hour.groupBy("local_authority_ons_code").agg(
        best.alias("_best"), F.sum("total").cast("long").alias("all_total")
    ).select(
        "local_authority_ons_code",
        (-F.col("_best.neg_hour")).cast("int").alias("peak_hour"),
        F.col("_best.total").alias("peak_total"),
        "all_total",
    )


@common.job
def weather_share_closest_by_vehicle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather shares keeping every candidate: the closest report within
    five days (ties to the earlier), else the unknown weather."""
    values = common.values(spark, data_dir)
    matches = match_closest(values.select("authority", "t"), common.reports(spark, data_dir)).select(
        "authority",
        "t",
        F.struct(
            F.coalesce(F.col("report.weather_id"), F.lit(UNKNOWN_WEATHER_ID)).alias("weather_id")
        ).alias("report"),
    )
    f = fact_sums(matched_values(values, matches))
    return A.weather_share(common.star(spark, data_dir, fact_frame=f))
