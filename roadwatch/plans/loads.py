"""Warehouse loads: the four dimensions, the facts, and the whole warehouse.

Each load replaces its table in the ORC warehouse (see
:class:`roadwatch.sources.warehouse.Warehouse`) and returns the table as
stored.  The weather dimension is materialised to the checkpoint folder
before it is written, so an id collision fails the job while the old table
is still intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.config import materialize
from roadwatch.operators.dimensions import date_dimension, vehicle_type_dimension
from roadwatch.plans import common
from roadwatch.schemas import CALENDAR_YEARS
from roadwatch.sources.warehouse import Warehouse


@common.job
def create_warehouse(spark: SparkSession, data_dir: str | None = None, drop: bool = False) -> DataFrame:
    """Creates the warehouse database and its five tables where missing
    (dropping the catalog entries first with ``drop=True``) and lists them."""
    wh = Warehouse(spark)
    wh.create(drop=drop)
    return spark.sql(f"SHOW TABLES IN `{wh.database}`")


def _checked_weathers(spark: SparkSession, data_dir: str) -> DataFrame:
    # Staged first: computing it runs the collision guard before any write.
    return materialize(common.weathers(spark, data_dir))


@common.job
def load_weathers_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather dimension: one id per distinct log label plus ``(-1, 'Not
    defined')``; fails on an id collision before writing."""
    return Warehouse(spark).overwrite("weathers", _checked_weathers(spark, data_dir))


@common.job
def load_authorities_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authority dimension: authorities joined to their region in their own
    shard."""
    return Warehouse(spark).overwrite("authorities", common.authorities(spark, data_dir))


@common.job
def load_dates_dim(
    spark: SparkSession, data_dir: str | None = None, years: tuple[int, int] = CALENDAR_YEARS
) -> DataFrame:
    """Calendar dimension for the given years (default 2000-2018)."""
    return Warehouse(spark).overwrite("dates", date_dimension(spark, *years))


@common.job
def load_vehicle_types_dim(spark: SparkSession, data_dir: str | None = None) -> DataFrame:
    """The seven vehicle types."""
    return Warehouse(spark).overwrite("vehicle_types", vehicle_type_dimension(spark))


@common.job
def load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts: distinct (authority, hour, vehicle type, count) tied to the
    nearest weather report of the authority within 48 hours.  The weather
    dimension is loaded (and checked) first, as the facts' ids refer to it."""
    load_weathers_dim(spark, data_dir)
    common.write_count_quarantine(spark, data_dir)
    common.write_line_quarantine(spark, data_dir)
    return Warehouse(spark).overwrite("facts", common.facts(spark, data_dir, by_month=True), by_month=True)


@common.job
def load_facts_unbounded_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older fact load: the nearest report however far, appended to the
    facts table by column name.  Returns the rows of this run."""
    common.write_count_quarantine(spark, data_dir)
    common.write_line_quarantine(spark, data_dir)
    return Warehouse(spark).append(
        "facts", common.facts(spark, data_dir, max_gap_seconds=None, by_month=True), by_month=True
    )


def store_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Fills all five tables, weathers before facts, and returns each as this
    run stored it."""
    wh = Warehouse(spark)
    wh.create()
    weathers = load_weathers_dim(spark, data_dir)
    common.write_count_quarantine(spark, data_dir)
    common.write_line_quarantine(spark, data_dir)
    return {
        "weathers": weathers,
        "facts": wh.overwrite("facts", common.facts(spark, data_dir, by_month=True), by_month=True),
        "dates": load_dates_dim(spark),
        "vehicle_types": load_vehicle_types_dim(spark),
        "authorities": load_authorities_dim(spark, data_dir),
    }


@common.job
def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fills all five tables in one run and returns ``(table_name,
    row_count)`` for each."""
    counts = None
    for name, rows in store_tables(spark, data_dir).items():
        one = rows.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts
