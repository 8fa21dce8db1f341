"""Forecasts of traffic."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.series import expected_value
from roadwatch.plans import common
from roadwatch.plans.comparisons import distinct_counts

#: Months between what a forecast knows and the month it is for.
AHEAD = 12


def _with_forecasts(region: pd.DataFrame) -> pd.DataFrame:
    """Adds forecasts to a region's months, and the months after the last."""
    region = region.sort_values("number")
    months, actual = region["number"].to_numpy(), region["actual"].to_numpy()
    every = np.concatenate([months, months[-1] + 1 + np.arange(AHEAD)])
    known = [months <= month - AHEAD for month in every]
    return pd.DataFrame(
        {
            "region_name": region["region_name"].iloc[0],
            "number": every,
            "actual": np.append(actual, [None] * AHEAD).astype(object),
            "forecast": [expected_value(months[k], actual[k], month) for month, k in zip(every, known)],
        }
    )


@common.job
def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean motor traffic of a count row per region and month, each beside the
    forecast that was possible a year before, and twelve months more.

    Spark sums the counts per region and month; what is left of a region is one
    row per month.  An authority listed in several regions counts in each.
    """
    regions = common.authorities(spark, data_dir).select(F.col("local_authority_ons_code").alias("authority"), "region_name").distinct()
    day = F.date_from_unix_date(F.floor(F.col("t") / 86400).cast("int"))
    monthly = (
        distinct_counts(spark, data_dir)
        .groupBy("authority", (F.year(day) * 12 + F.month(day) - 1).alias("number"))
        .agg(F.sum("all_motor_vehicles").alias("traffic"), F.count(F.lit(1)).alias("n"))
        .join(regions, "authority")
        .groupBy("region_name", "number")
        .agg((F.sum("traffic") / F.sum("n")).alias("actual"))
    )
    schema = "region_name string, number int, actual double, forecast double"
    found = monthly.groupBy("region_name").applyInPandas(_with_forecasts, schema)
    month = F.make_date(F.floor(F.col("number") / 12).cast("int"), F.col("number") % 12 + 1, F.lit(1))
    return found.select("region_name", month.alias("month"), "actual", "forecast")
