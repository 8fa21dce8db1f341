"""Count sites over time and by kind: lasting shifts of their traffic, and
groups with a like mix of vehicles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.config import materialize
from roadwatch.functions.series import level_breaks
from roadwatch.plans import common
from roadwatch.plans.comparisons import distinct_counts
from roadwatch.schemas import MEASURES


@common.job
def site_level_shifts(spark: SparkSession, data_dir: str, strictness: float = 4.0) -> DataFrame:
    """Days from which a site's motor traffic stayed on another level.

    Rows are summed per site, day and hour first, so a site has one value per
    day, the logarithm of its hourly traffic.  A shift has to explain more than
    ``strictness`` times the noise between consecutive days of all sites.
    """
    rows = distinct_counts(spark, data_dir, "t", "all_motor_vehicles")
    hours = rows.groupBy("count_point_id", "t").agg(F.sum("all_motor_vehicles").alias("traffic"))
    day = F.date_from_unix_date(F.floor(F.col("t") / 86400).cast("int"))
    level = F.greatest(F.sum("traffic") / F.count(F.lit(1)), F.lit(0.0))
    days = materialize(hours.groupBy("count_point_id", day.alias("day")).agg(F.log1p(level).alias("level")))
    step = F.col("level") - F.lag("level").over(Window.partitionBy("count_point_id").orderBy("day"))
    noise = days.select(step.alias("step")).agg(F.avg(F.col("step") * F.col("step")) / 2).first()[0] or 0.0

    @F.arrow_udf("array<struct<position int, before double, after double>>")
    def shifts(series: pa.Array) -> pa.Array:
        found = []
        for one in series:
            values = one.values.to_numpy()
            breaks = level_breaks(values, strictness * noise)
            means = [span.mean() for span in np.split(values, breaks)] if breaks else []
            found.append([{"position": at, "before": a, "after": b} for at, a, b in zip(breaks, means, means[1:])])
        kind = pa.struct([("position", pa.int32()), ("before", pa.float64()), ("after", pa.float64())])
        return pa.array(found, pa.list_(kind))

    # One entry per counted day, so no site's list outgrows the calendar.
    series = days.groupBy("count_point_id").agg(F.array_sort(F.collect_list(F.struct("day", "level"))).alias("days"))
    found = series.select("count_point_id", "days", F.explode(shifts(F.col("days.level"))).alias("shift"))
    return found.select(
        "count_point_id",
        F.get("days.day", F.col("shift.position")).alias("shift_date"),
        F.expm1("shift.before").alias("level_before"),
        F.expm1("shift.after").alias("level_after"),
    )


@common.job
def site_traffic_groups(spark: SparkSession, data_dir: str, groups: int = 4, attempts: int = 5) -> DataFrame:
    """Sites in ``groups`` groups by the shares that the six kinds of vehicles
    have in their traffic.

    Groups are the best of several searches from different starts, each over
    all sites, as a single search can end in a poor division.
    """
    kinds = MEASURES[:6]
    sums = distinct_counts(spark, data_dir, *kinds).groupBy("count_point_id").agg(*(F.sum(kind).alias(kind) for kind in kinds))
    total = sum((F.col(kind) for kind in kinds[1:]), F.col(kinds[0]))
    shares = F.array(*(F.col(kind) / F.col("total") for kind in kinds))
    mixes = materialize(sums.withColumn("total", total).where("total > 0").select("count_point_id", shares.alias("mix")))
    different = mixes.select("mix").distinct().limit(groups + 1)
    if different.count() <= groups:
        numbered = different.select("mix", F.row_number().over(Window.orderBy("mix")).alias("group_id"))
        grouped = mixes.join(F.broadcast(numbered), "mix")
    else:
        vectors = mixes.withColumn("features", array_to_vector("mix"))
        models = [KMeans(k=groups, seed=seed, maxIter=100, tol=1e-6).fit(vectors) for seed in range(attempts)]
        best = min(models, key=lambda model: model.summary.trainingCost)
        grouped = best.transform(vectors).withColumn("group_id", F.col("prediction") + 1)
    means = grouped.groupBy("group_id").agg(F.array(*(F.avg(F.col("mix")[n]) for n in range(len(kinds)))).alias("mean"))
    apart = F.zip_with("mix", "mean", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(apart, F.lit(0.0), lambda so_far, part: so_far + part))
    return grouped.join(F.broadcast(means), "group_id").select("count_point_id", "mix", "group_id", distance.alias("distance"))
