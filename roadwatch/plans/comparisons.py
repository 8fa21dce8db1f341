"""Comparisons that take differences between count sites out of the figures.

Sites differ far more in traffic than weathers or years do, and not every site
is counted under every weather or in every year.  So these jobs compare each
site with itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.functions.keys import month_of, row_key
from roadwatch.operators.counts import prepare_count_rows, valid_count_rows
from roadwatch.operators.temporal import in_months_near, nearest_in_month, together_by_month
from roadwatch.plans import common
from roadwatch.sources.tables import gathered, read_source, tasks_for


def distinct_counts(spark: SparkSession, data_dir: str, *columns: str | Column, by: Sequence[str] = ("count_point_id",)) -> DataFrame:
    """Valid count rows; a row delivered several times counts once.  With
    ``columns``, the rows have only their site and these, and only these are
    shuffled, with a key for the whole row; those with equal ``by`` share a
    partition."""
    if not columns:
        return prepare_count_rows(common.distinct_rows(spark, data_dir)).where(F.col("valid"))
    raw = read_source(spark, data_dir, "traffic_counts")
    keyed = valid_count_rows(raw.withColumn("row_key", row_key(*raw.columns)))
    rows = keyed.select("count_point_id", *columns, "row_key")
    return gathered(rows, raw, *by).distinct().drop("row_key")


def folded_label(label: Column) -> Column:
    """A weather label in lower case with single spaces."""
    return F.trim(F.regexp_replace(F.lower(label), r"(?U)\s+", " "))


@common.job
def weather_effect_on_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """How motor traffic under each weather compares with that of the same
    sites, directions and hours under other weathers (``effect``, 1 for no
    difference).

    The counts are summed per site hour and weather first.  The mean of the
    others is then the site hour's sum less the weather's own, so rows are
    never paired.
    """
    site = ["count_point_id", "direction_of_travel", "hour"]
    raw = read_source(spark, data_dir, "traffic_counts")
    tasks = tasks_for(raw)
    rows = valid_count_rows(raw.withColumn("row_key", row_key(*raw.columns))).select(
        "authority", "t", month_of(F.col("t")).alias("month"), *site, "all_motor_vehicles", "row_key"
    )
    report = F.struct("t", folded_label(F.col("weather")).alias("weather")).alias("report")
    reports = in_months_near(common.reports(spark, data_dir).select("authority", "t", report))
    together = together_by_month(rows.unionByName(reports, allowMissingColumns=True), tasks).distinct()
    matched = nearest_in_month(together, ["month", "share", "authority"]).where("report IS NULL AND nearest IS NOT NULL")
    sums = (
        matched.select(*site, "nearest.weather", "all_motor_vehicles")
        .repartition(tasks, *site)
        .groupBy(*site, "weather")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("all_motor_vehicles").alias("traffic"))
    )
    every = Window.partitionBy(*site)
    other_rows, other_traffic = F.sum("n").over(every) - F.col("n"), F.sum("traffic").over(every) - F.col("traffic")
    compared = sums.select("*", other_rows.alias("other_rows"), other_traffic.alias("other_traffic")).where("other_rows > 0")
    return (
        compared.groupBy("weather")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum("traffic").alias("actual"),
            F.sum(F.col("n") * F.col("other_traffic") / F.col("other_rows")).alias("expected"),
        )
        .select("*", F.try_divide(F.col("actual").cast("double"), F.col("expected")).alias("effect"))
    )


def road_class(road_name: Column) -> Column:
    """``M``, ``A`` or ``B`` for numbered roads of these classes, else ``U``."""
    name = F.ltrim(road_name)
    letter = F.upper(F.substring(name, 1, 1))
    return F.when(letter.isin("M", "A", "B") & F.substring(name, 2, 1).between("0", "9"), letter).otherwise("U")


@common.job
def like_for_like_traffic_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Motor traffic per road class and year as a chained index: each year is
    compared with the one before over the points counted in both, and the
    ratios are multiplied up over unbroken runs of years, from 100."""
    point = ["count_point_id", "direction_of_travel", "hour", "road_class"]
    kind = road_class(F.col("road_name")).alias("road_class")
    year = F.year(F.date_from_unix_date(F.floor(F.col("t") / 86400).cast("int"))).alias("year")
    flows = (
        distinct_counts(spark, data_dir, kind, year, "direction_of_travel", "hour", "all_motor_vehicles")
        .groupBy(*point, "year")
        .agg(F.avg("all_motor_vehicles").alias("flow"))
    )
    by_year = Window.partitionBy(*point).orderBy("year")
    pairs = flows.select(
        "road_class",
        "year",
        "flow",
        F.lag("flow").over(by_year).alias("prev_flow"),
        F.lag("year").over(by_year).alias("prev_year"),
    ).where("prev_year = year - 1")
    yearly = pairs.groupBy("road_class", "year").agg(
        F.count(F.lit(1)).alias("n_points"), F.sum("prev_flow").alias("prev_flow"), F.sum("flow").alias("flow")
    )
    # Consecutive years less their row number are equal, which marks a run.
    run = F.col("year") - F.row_number().over(Window.partitionBy("road_class").orderBy("year"))
    so_far = Window.partitionBy("road_class", "run").orderBy("year")
    growth = F.product(F.try_divide(F.col("flow"), F.col("prev_flow"))).over(so_far)
    defined = F.min("prev_flow").over(so_far) > 0
    return yearly.withColumn("run", run).select(
        "road_class", "year", "n_points", "prev_flow", "flow", F.when(defined, 100 * growth).alias("traffic_index")
    )
