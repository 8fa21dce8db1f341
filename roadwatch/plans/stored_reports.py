"""Analyses over the stored warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators import star as A
from roadwatch.plans import common
from roadwatch.plans.loads import store_tables
from roadwatch.schemas import MOTOR_TOTAL_TYPE_ID, VEHICLE_TYPES, WAREHOUSE_TABLES
from roadwatch.sources.warehouse import Warehouse

#: The six classes; the motor total would count their vehicles again.
SINGLE_TYPES = tuple(number for number, _ in VEHICLE_TYPES if number != MOTOR_TOTAL_TYPE_ID)
REPORT_COLUMNS = {
    "analysis": "string",
    "decade": "bigint",
    "hour": "int",
    "weather": "string",
    "region_name": "string",
    "year": "int",
    "type_name": "string",
    "total_count": "bigint",
    "share": "double",
}


def stored_star(warehouse: Warehouse) -> A.Star:
    """The present rows of a warehouse, ready for every analysis."""
    return A.Star(**{table: warehouse.read(table) for table in WAREHOUSE_TABLES})


def headline_analyses(star: A.Star, types: Sequence[int] | None = SINGLE_TYPES) -> dict[str, DataFrame]:
    """Traffic by decade and hour, weather shares, and traffic by region and
    year, over the given vehicle types (all with None)."""
    chosen = star.of_types(types)
    return {
        "decade_hour": A.traffic_by_decade_hour(chosen),
        "weather_share": A.weather_share(chosen),
        "region_year": A.traffic_by_region_year_type(chosen),
    }


@common.job
def stored_warehouse_report(spark: SparkSession, data_dir: str, types: Sequence[int] = SINGLE_TYPES) -> DataFrame:
    """Stores the warehouse, runs the headline analyses on the stored tables,
    and returns them together, named in ``analysis``.  Each is also published
    as a temporary view ``report_<analysis>``.  One pass over the stored facts
    serves all three."""
    chosen = A.Star(**store_tables(spark, data_dir)).of_types(types)
    summed = chosen.summed(A.DECADE_HOUR_KEYS, A.WEATHER_KEYS, A.REGION_YEAR_KEYS)
    report = None
    for name, rows in headline_analyses(summed, None).items():
        rows.createOrReplaceTempView(f"report_{name}")
        named = rows.withColumn("analysis", F.lit(name))
        one = named.select(
            *(
                (F.col(column) if column in named.columns else F.lit(None)).cast(kind).alias(column)
                for column, kind in REPORT_COLUMNS.items()
            )
        )
        report = one if report is None else report.unionByName(one)
    return report
