"""Dimension builders: weathers, authorities, dates and vehicle types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.functions.keys import date_key, java_string_hash
from roadwatch.schemas import (
    UNKNOWN_WEATHER_ID,
    UNKNOWN_WEATHER_LABEL,
    VEHICLE_TYPES,
    WAREHOUSE_TABLES,
)


def weather_dimension(labels: DataFrame) -> DataFrame:
    """``(id, weather)``: one row per distinct label plus the unknown member
    ``(-1, 'Not defined')``.  ``id`` is the label's Java string hash.

    The rows carry a guard that raises when two labels share an id or a
    label hashes to -1, so any action on the result fails before a write.
    """
    distinct = labels.select("weather").distinct()
    keyed = distinct.select(java_string_hash(F.col("weather")).alias("id"), "weather")
    unknown = keyed.sparkSession.createDataFrame(
        [(UNKNOWN_WEATHER_ID, UNKNOWN_WEATHER_LABEL)], WAREHOUSE_TABLES["weathers"]
    )
    per_id = Window.partitionBy("id")
    clash = (F.count(F.lit(1)).over(per_id) > 1) | (F.col("id") == UNKNOWN_WEATHER_ID)
    guarded = keyed.select(
        F.when(
            clash,
            F.raise_error(F.concat(F.lit("weather id collision on id "), F.col("id").cast("string"))),
        )
        .otherwise(F.col("id"))
        .cast("int")
        .alias("id"),
        "weather",
    )
    return guarded.unionByName(unknown)


def authority_dimension(authorities: DataFrame, regions: DataFrame) -> DataFrame:
    """Each authority row joined to the region rows of the same code in the
    same shard.  Authorities without a region in their shard drop out;
    repeated codes stay repeated."""
    regions = regions.select("region_ons_code", "region_name", "shard")
    return authorities.join(regions, ["shard", "region_ons_code"]).select("local_authority_ons_code", "local_authority_name", "region_ons_code", "region_name")


def orphan_authority_rows(authorities: DataFrame, regions: DataFrame) -> DataFrame:
    """Authority rows that :func:`authority_dimension` drops, with reason
    ``no_region`` (null region), ``other_shard`` (region only in other
    shards) or ``unknown_region`` (region in no shard)."""
    same_shard = regions.select("region_ons_code", "shard").distinct()
    any_shard = regions.select("region_ons_code").distinct().withColumn("_known", F.lit(True))
    kept = authorities.join(same_shard, ["region_ons_code", "shard"], "left_anti")
    return kept.join(any_shard, "region_ons_code", "left").select(
        "local_authority_ons_code",
        "local_authority_name",
        "region_ons_code",
        "shard",
        F.when(F.col("region_ons_code").isNull(), F.lit("no_region"))
        .when(F.col("_known"), F.lit("other_shard"))
        .otherwise(F.lit("unknown_region"))
        .alias("reason"),
    )


def date_dimension(spark: SparkSession, start_year: int, end_year: int) -> DataFrame:
    """``(id, year, month, day)`` for every day from 1 January of
    ``start_year`` to 31 December of ``end_year``; ``id`` is ``yyyyMMdd``."""
    if start_year > end_year:
        raise ValueError(f"start year {start_year} is after end year {end_year}")
    days = spark.range(1).select(
        F.explode(
            F.sequence(
                F.make_date(F.lit(start_year), F.lit(1), F.lit(1)),
                F.make_date(F.lit(end_year), F.lit(12), F.lit(31)),
            )
        ).alias("d")
    )
    return days.select(
        date_key(F.col("d")).alias("id"),
        F.year("d").alias("year"),
        F.month("d").alias("month"),
        F.dayofmonth("d").alias("day"),
    )


def vehicle_type_dimension(spark: SparkSession) -> DataFrame:
    """The seven vehicle types ``(type_id, type_name)``."""
    return spark.createDataFrame(VEHICLE_TYPES, WAREHOUSE_TABLES["vehicle_types"])
