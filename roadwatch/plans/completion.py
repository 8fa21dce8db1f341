"""Completing partly counted days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.config import materialize
from roadwatch.plans import common
from roadwatch.plans.comparisons import distinct_counts

#: The hours in which sites are counted.
FIRST_HOUR, LAST_HOUR = 7, 18


def _others(value: Column, day: list[str]) -> Column:
    """The sum of a value over the day's other hours."""
    hours = Window.partitionBy(*day).orderBy("hour")
    before = F.sum(value).over(hours.rowsBetween(Window.unboundedPreceding, -1))
    after = F.sum(value).over(hours.rowsBetween(1, Window.unboundedFollowing))
    return F.coalesce(before, F.lit(0.0)) + F.coalesce(after, F.lit(0.0))


@common.job
def complete_count_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """All twelve hours of every counted day of a site and direction, each with
    its count, if there is one, and an estimate.

    Traffic follows much the same course on every day but at very different
    levels.  So an hour is estimated as its mean over all other days, scaled by
    how the day's other counted hours compare with theirs.  An hour's own count
    never enters its estimate.  A day with one counted hour gets the plain mean
    of other days; where there are none, the mean of the day's other hours
    stands in, and 0 for a count that is all alone.
    """
    day = ["count_point_id", "direction_of_travel", "count_day"]
    counted = materialize(
        distinct_counts(spark, data_dir, "direction_of_travel", "t", "hour", "all_motor_vehicles")
        .where(F.col("direction_of_travel").isNotNull() & F.col("hour").between(FIRST_HOUR, LAST_HOUR))
        .withColumn("count_day", F.date_from_unix_date(F.floor(F.col("t") / 86400).cast("int")))
        .groupBy(*day, "hour")
        .agg(F.sum("all_motor_vehicles").alias("traffic"), F.count(F.lit(1)).alias("n"))
    )
    # One row per hour of the day, twelve at most.
    by_hour = counted.groupBy("hour").agg(F.sum("traffic").alias("all_traffic"), F.sum("n").alias("all_n"))
    # A day's counts, twelve at most, are brought together once; all further steps stay within the day.
    by_day = counted.groupBy(*day).agg(F.map_from_entries(F.collect_list(F.struct("hour", F.struct("traffic", "n")))).alias("counts"))
    hours = by_day.withColumn("hour", F.explode(F.sequence(F.lit(FIRST_HOUR), F.lit(LAST_HOUR))))
    own_traffic, own_n = F.coalesce("traffic", F.lit(0)), F.coalesce("n", F.lit(0))
    rows = (
        hours.select(*day, "hour", F.try_element_at("counts", "hour").alias("count"))
        .select(*day, "hour", "count.traffic", "count.n")
        .join(F.broadcast(by_hour), "hour", "left")
        .withColumn("counted", F.col("traffic") / F.col("n"))
        .withColumn("usual", F.try_divide((F.col("all_traffic") - own_traffic).cast("double"), F.col("all_n") - own_n))
    )
    has_count = F.col("counted").isNotNull()
    compared = rows.select(
        "*",
        _others(F.col("counted"), day).alias("others"),
        _others(has_count.cast("double"), day).alias("n_others"),
        # An hour that was counted on no other day has nothing to compare with.
        _others(F.when(F.col("usual").isNotNull(), F.col("counted")), day).alias("compared_others"),
        _others(F.when(has_count, F.col("usual")), day).alias("usual_others"),
    )
    estimate = F.coalesce(
        F.col("usual") * F.try_divide("compared_others", "usual_others"), "usual", F.try_divide("others", "n_others"), F.lit(0.0)
    )
    return compared.select(*day, "hour", "counted", estimate.alias("estimate"))
