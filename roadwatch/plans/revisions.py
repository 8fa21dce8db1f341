"""How published totals were revised as late rows came in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.config import materialize
from roadwatch.functions.keys import java_string_hash
from roadwatch.operators.counts import count_slots, unpivot_measures
from roadwatch.operators.dimensions import vehicle_type_dimension
from roadwatch.operators.temporal import NEAREST_LIMIT_SECONDS, match_nearest
from roadwatch.plans import common
from roadwatch.schemas import CALENDAR_YEARS


def first_edition() -> Column:
    """The first 1 January, 00:00 UTC, by which a row had been received, as a year."""
    just_before = F.floor((F.unix_micros("received_at") - 1) / 86_400_000_000)
    return (F.year(F.date_from_unix_date(just_before.cast("int"))) + 1).alias("as_of_year")


def weather_steps(slots: DataFrame, lines: DataFrame) -> DataFrame:
    """The weather of every counted hour in each yearly edition: one row per
    change, from edition ``since`` until before ``until`` (null: to this day).

    The reports that are new in an edition are matched by themselves, with the
    hours near them only, and the best match so far is the edition's.
    """
    first = lines.groupBy("authority", "t").agg(F.min(F.struct("line_no", "weather", "as_of_year")).alias("first"), F.count("*").alias("n_lines"))
    edition = F.struct("authority", "first.as_of_year").alias("authority")
    reports = materialize(first.select(edition, "t", "first.line_no", "first.weather", "n_lines", java_string_hash("first.weather").alias("weather_id")))
    day, margin = F.floor(F.col("t") / 86400), -(-NEAREST_LIMIT_SECONDS // 86400)
    near = reports.select("authority", day.alias("day")).distinct().select(
        "authority", F.explode(F.sequence(F.col("day") - margin, F.col("day") + margin)).alias("day")
    )
    concerned = near.distinct().select(F.col("authority").alias("edition"), "authority.authority", "day")
    hours = slots.withColumn("day", day).join(concerned, ["authority", "day"]).select(F.col("edition").alias("authority"), "t")
    matched = match_nearest(materialize(hours), reports).select("authority.authority", "authority.as_of_year", "t", "report")
    # The nearest report, of equally near ones the later.
    rank = F.struct(F.abs(F.col("t") - F.col("report.t")).alias("gap"), (-F.col("report.t")).alias("earlier"), "report.weather")
    editions = Window.partitionBy("authority", "t").orderBy("as_of_year")
    best = matched.select("authority", "t", "as_of_year", F.min(rank).over(editions).alias("best"))
    changed = best.withColumn("before", F.lag("best.weather").over(editions)).where(~F.col("before").eqNullSafe(F.col("best.weather")))
    return changed.select(
        "authority", "t", "best.weather", F.col("as_of_year").alias("since"), F.lead("as_of_year").over(editions).alias("until")
    )


@common.job
def traffic_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each yearly edition of the facts changed in the total traffic per
    region, year, vehicle type and weather.

    A count is part of a weather's total while it is known and its hour has that
    weather.  So it enters and leaves totals at certain editions, and their sums
    are the revisions: no edition is built in full.
    """
    counts = common.counts_by_hour(spark, data_dir).withColumn("as_of_year", first_edition())
    lines = common.parsed_log(spark, data_dir).where("reason is null").withColumn("as_of_year", first_edition())
    values = unpivot_measures(counts, ["authority", "t", "as_of_year"]).groupBy("authority", "t", "vehicle_type_id", "count")
    known = values.agg(F.min("as_of_year").alias("known")).groupBy("authority", "t", "vehicle_type_id", "known").agg(F.sum("count").alias("count"))
    steps = weather_steps(materialize(count_slots(counts)), lines)
    entry = F.struct(F.greatest("known", "since").alias("as_of_year"), F.col("count").alias("change"))
    leaving = F.struct(F.col("until").alias("as_of_year"), (-F.col("count")).alias("change"))
    year = F.year(F.date_from_unix_date(F.floor(F.col("t") / 86400).cast("int")))
    changes = (
        known.join(steps, ["authority", "t"])
        .where("until is null or until > known")
        .select(
            F.col("authority").alias("local_authority_ons_code"),
            year.alias("year"),
            "vehicle_type_id",
            "weather",
            F.inline(F.filter(F.array(entry, leaving), lambda one: one["as_of_year"].isNotNull())),
        )
        .where(F.col("year").between(*CALENDAR_YEARS))
    )
    key = ["year", "vehicle_type_id", "weather", "as_of_year"]
    by_authority = changes.groupBy("local_authority_ons_code", *key).agg(F.sum("change").alias("change"))
    regions = common.authorities(spark, data_dir).select("local_authority_ons_code", "region_name")
    revised = by_authority.join(regions, "local_authority_ons_code").groupBy("region_name", *key).agg(F.sum("change").alias("revision"))
    types = vehicle_type_dimension(spark).select(F.col("type_id").alias("vehicle_type_id"), "type_name")
    so_far = Window.partitionBy("region_name", "year", "type_name", "weather").orderBy("as_of_year")
    return (
        revised.where("revision <> 0")
        .join(F.broadcast(types), "vehicle_type_id")
        .select("region_name", "year", "type_name", "weather", "as_of_year", F.sum("revision").over(so_far).alias("total_count"), "revision")
    )
