"""Analyses over the star schema: star joins, grouped sums, shares, pivots.

Facts meet the dimensions in broadcast hash joins.  The calendar and the
vehicle types are built from constants, so their size is fixed; the
authority dimension is broadcast only after a bounded row count proves it
small, and otherwise joins by shuffle.  The joins are inner joins: a fact
whose authority or date is missing from a dimension drops out (see the
orphan reports), and a fact counts once per matching authority row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.config import materialize
from roadwatch.operators.joins import broadcast_if_small
from roadwatch.schemas import MOTOR_TOTAL_TYPE_ID, VEHICLE_TYPES

#: What the headline analyses sum the facts by.
DECADE_HOUR_KEYS = ("year", "hour")
WEATHER_KEYS = ("weather_id", "vehicle_type_id")
REGION_YEAR_KEYS = ("region_name", "year", "vehicle_type_id")


@dataclass
class Star:
    """The warehouse tables as DataFrames."""

    facts: DataFrame
    authorities: DataFrame
    dates: DataFrame
    vehicle_types: DataFrame
    weathers: DataFrame
    #: Sums that :meth:`summed` has taken already, by their keys.
    taken: dict[tuple[str, ...], DataFrame] = field(default_factory=dict)

    def facts_with_authority(self) -> DataFrame:
        auth = broadcast_if_small(
            self.authorities.select(
                F.col("local_authority_ons_code"), "region_ons_code", "region_name"
            )
        )
        return self.facts.join(auth, "local_authority_ons_code")

    def of_types(self, types: Sequence[int] | None) -> Star:
        """The same warehouse with only the facts of the given vehicle types
        (all with None)."""
        if types is None:
            return self
        return replace(self, facts=self.facts.where(F.col("vehicle_type_id").isin(list(types))), taken={})

    def with_dates(self, df: DataFrame) -> DataFrame:
        dates = F.broadcast(self.dates.select(F.col("id").alias("date_id"), "year", "month", "day"))
        return df.join(dates, "date_id")

    def sums(self, *keys: str) -> DataFrame:
        """``total_count``, the sum of count, by the given columns of the facts,
        their authorities and, if ``year`` is one of them, the calendar."""
        if keys in self.taken:
            return self.taken[keys]
        facts = self.facts_with_authority()
        rows = self.with_dates(facts) if "year" in keys else facts
        return rows.groupBy(*keys).agg(F.sum("count").cast("long").alias("total_count"))

    def summed(self, *key_sets: tuple[str, ...]) -> Star:
        """The same warehouse with the sums by each of ``key_sets`` taken in one
        pass over the facts, for several analyses that need them.  The calendar
        has to hold each day once."""
        dates = F.broadcast(self.dates.select(F.col("id").alias("date_id"), "year"))
        columns = list(dict.fromkeys(key for keys in key_sets for key in keys))
        # The set a sum belongs to: a bit for every column that is not one of its keys.
        number = {keys: sum(1 << n for n, column in enumerate(reversed(columns)) if column not in keys) for keys in key_sets}
        sums = materialize(
            self.facts_with_authority()
            .join(dates, "date_id", "left")
            .groupingSets([[F.col(key) for key in keys] for keys in key_sets], *columns)
            .agg(F.sum("count").cast("long").alias("total_count"), F.grouping_id().alias("_set"))
        )
        taken = {keys: sums.where(F.col("_set") == number[keys]).select(*keys, "total_count") for keys in key_sets}
        return replace(self, taken={keys: rows.where("year IS NOT NULL") if "year" in keys else rows for keys, rows in taken.items()})

    def type_names(self) -> DataFrame:
        return F.broadcast(
            self.vehicle_types.select(
                F.col("type_id").alias("vehicle_type_id"), "type_name"
            )
        )


def traffic_by_decade_hour(star: Star, as_index: bool = False) -> DataFrame:
    """Sum of count by decade and hour over all vehicle types.  The decade
    is ``floor(year / 10) * 10``, or ``floor(year / 10)`` with ``as_index``."""
    decade = F.floor(F.col("year") / 10).cast("long")
    name = "decade_index" if as_index else "decade"
    if not as_index:
        decade = decade * 10
    return star.sums(*DECADE_HOUR_KEYS).groupBy(decade.alias(name), "hour").agg(F.sum("total_count").cast("long").alias("total_count"))


def vehicle_type_totals(star: Star) -> DataFrame:
    """Sum of count per vehicle type over facts with a known authority."""
    sums = star.facts_with_authority().groupBy("vehicle_type_id").agg(
        F.sum("count").cast("long").alias("total_count")
    )
    return sums.join(star.type_names(), "vehicle_type_id").select("type_name", "total_count")


def weather_share(star: Star, by_region: bool = False) -> DataFrame:
    """Each weather's share of a vehicle type's traffic (within each region
    with ``by_region``), a fraction from 0 to 1; null when the total is 0.
    Sums are taken first; the per-type total is a window over that small
    aggregate, and labels are attached last."""
    keys = (["region_name"] if by_region else []) + [*WEATHER_KEYS]
    sums = star.sums(*keys).withColumnRenamed("total_count", "_sum")
    total = F.sum("_sum").over(Window.partitionBy(*keys[:-2], "vehicle_type_id"))
    shares = sums.select(*keys, F.try_divide(F.col("_sum").cast("double"), total.cast("double")).alias("share"))
    weathers = star.weathers.select(F.col("id").alias("weather_id"), "weather")
    out = shares.join(weathers, "weather_id").join(star.type_names(), "vehicle_type_id")
    return out.select(*(["region_name"] if by_region else []), "weather", "type_name", "share")


def traffic_by_region_year_type(star: Star) -> DataFrame:
    """Sum of count by region name, year and vehicle type."""
    return star.sums(*REGION_YEAR_KEYS).join(star.type_names(), "vehicle_type_id").select(
        "region_name", F.col("year").cast("int").alias("year"), "type_name", "total_count"
    )


def traffic_by_region_year_selected(star: Star, types: list[int] | None = None) -> DataFrame:
    """Sum of count by region and year over ``types`` (default 1-6, leaving
    out the motor total so that no vehicle counts twice).  The type filter
    is applied to the facts before the joins."""
    types = types if types is not None else [t for t, _ in VEHICLE_TYPES if t != MOTOR_TOTAL_TYPE_ID]
    sub = star.of_types(types)
    df = sub.with_dates(sub.facts_with_authority())
    return df.groupBy("region_name", F.col("year").cast("int").alias("year")).agg(
        F.sum("count").cast("long").alias("total_count")
    )


def pivot_columns(df: DataFrame, keys: list[str], pivot: str, value: str, values: list, names: list[str]) -> DataFrame:
    """One column per listed ``values`` of ``pivot``, named ``names``,
    holding ``value`` (null where the combination is absent).  The values
    are given, so Spark needs no extra pass to find them."""
    out = df.groupBy(*keys).pivot(pivot, values).agg(F.first(value))
    return out.select(*keys, *[F.col(f"`{v}`").alias(n) for v, n in zip(values, names)])


def top_authorities(star: Star, n: int = 3) -> DataFrame:
    """The ``n`` authorities with most motor traffic per region and year,
    ties by code.  Ranking runs on the per-authority sums, a small table."""
    sub = star.of_types([MOTOR_TOTAL_TYPE_ID])
    df = sub.with_dates(sub.facts_with_authority())
    sums = df.groupBy("region_name", "year", "local_authority_ons_code").agg(
        F.sum("count").cast("long").alias("total_count")
    )
    w = Window.partitionBy("region_name", "year").orderBy(
        F.col("total_count").desc(), F.col("local_authority_ons_code")
    )
    return (
        sums.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(
            "region_name",
            F.col("year").cast("int").alias("year"),
            F.col("rank").cast("int").alias("rank"),
            "local_authority_ons_code",
            "total_count",
        )
    )


def rollup_region_authority(star: Star) -> DataFrame:
    """Totals per (region, authority), per region and overall, using
    ``rollup``; ``level`` is the grouping id (0, 1 or 3 mapped to 0, 1, 2)."""
    df = star.facts_with_authority()
    out = df.rollup("region_name", "local_authority_ons_code").agg(
        F.sum("count").cast("long").alias("total_count"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return out.select(level.alias("level"), "region_name", "local_authority_ons_code", "total_count")


def year_over_year(totals: DataFrame) -> DataFrame:
    """Adds ``prev_total`` (same region, previous year) and ``change`` to
    ``(region_name, year, total_count)``, by a self-join on year - 1."""
    prev = totals.select(
        "region_name", (F.col("year") + 1).alias("year"), F.col("total_count").alias("prev_total")
    )
    out = totals.join(prev, ["region_name", "year"], "left")
    change = F.when(
        F.col("prev_total") != 0,
        (F.col("total_count") - F.col("prev_total")).cast("double") / F.col("prev_total").cast("double"),
    )
    return out.select("region_name", "year", "total_count", "prev_total", change.alias("change"))
