"""Total orders over tables of any size, without a window in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.config import materialize


def in_ranges(df: DataFrame, *order: str) -> DataFrame:
    """``df`` with a ``range_id``: all rows of a range come before those of a
    higher one in the given order.  Ranges are about equal in size, so a window
    per range is even work, and what a range needs from the earlier ones fits a
    summary of one row per range.  Staged, as range borders are drawn anew each
    time a plan runs."""
    return materialize(df.repartitionByRange(*order).withColumn("range_id", F.spark_partition_id()))


def with_total_before(ranged: DataFrame, total: Column, name: str, *group: str) -> DataFrame:
    """Adds to each row of ``in_ranges`` the sum of ``total`` over the earlier
    ranges (of its group, if any): what a running sum inside the range has to
    start from."""
    sums = ranged.groupBy("range_id", *group).agg(total.alias("_sum"))
    earlier = Window.partitionBy(*group).orderBy("range_id").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        F.col("range_id").alias("_range"),
        *(F.col(g).alias(f"_group_{g}") for g in group),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias(name),
    )
    same = ranged["range_id"] == starts["_range"]
    for g in group:
        same = same & ranged[g].eqNullSafe(starts[f"_group_{g}"])
    return ranged.join(starts, same).drop("_range", *(f"_group_{g}" for g in group))
