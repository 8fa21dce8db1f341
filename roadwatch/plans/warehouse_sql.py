"""The headline analyses as Spark SQL over the warehouse tables.

After a load, analysts query the catalog tables by name.  These statements
state the three headline analyses in SQL over ``<database>.facts`` and its
dimensions; :func:`register_analysis_views` publishes them as temporary
views, so ``SELECT * FROM traffic_by_decade_hour`` works in any SQL client
of the session.  Catalyst plans them like the DataFrame versions in
:mod:`roadwatch.operators.star`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRAFFIC_BY_DECADE_HOUR = """
SELECT CAST(floor(d.year / 10) * 10 AS BIGINT) AS decade, f.hour, CAST(sum(f.count) AS BIGINT) AS total_count
FROM {db}.facts f
JOIN {db}.authorities a ON f.local_authority_ons_code = a.local_authority_ons_code
JOIN {db}.dates d ON f.date_id = d.id
GROUP BY floor(d.year / 10) * 10, f.hour
"""

WEATHER_SHARE_BY_VEHICLE_TYPE = """
WITH sums AS (
  SELECT f.weather_id, f.vehicle_type_id, sum(f.count) AS s
  FROM {db}.facts f
  JOIN {db}.authorities a ON f.local_authority_ons_code = a.local_authority_ons_code
  GROUP BY f.weather_id, f.vehicle_type_id
)
SELECT w.weather, v.type_name,
  try_divide(CAST(s AS DOUBLE), CAST(sum(s) OVER (PARTITION BY sums.vehicle_type_id) AS DOUBLE)) AS share
FROM sums
JOIN {db}.weathers w ON sums.weather_id = w.id
JOIN {db}.vehicle_types v ON sums.vehicle_type_id = v.type_id
"""

TRAFFIC_BY_REGION_YEAR_TYPE = """
SELECT a.region_name, d.year, v.type_name, CAST(sum(f.count) AS BIGINT) AS total_count
FROM {db}.facts f
JOIN {db}.authorities a ON f.local_authority_ons_code = a.local_authority_ons_code
JOIN {db}.dates d ON f.date_id = d.id
JOIN {db}.vehicle_types v ON f.vehicle_type_id = v.type_id
GROUP BY a.region_name, d.year, v.type_name
"""

ANALYSES = {
    "traffic_by_decade_hour": TRAFFIC_BY_DECADE_HOUR,
    "weather_share_by_vehicle_type": WEATHER_SHARE_BY_VEHICLE_TYPE,
    "traffic_by_region_year_type": TRAFFIC_BY_REGION_YEAR_TYPE,
}


def warehouse_analysis(spark: SparkSession, name: str, database: str = "traffic") -> DataFrame:
    """Runs analysis ``name`` as SQL over the catalog tables of ``database``."""
    return spark.sql(ANALYSES[name].format(db=f"`{database}`"))


def register_analysis_views(spark: SparkSession, database: str = "traffic") -> list[str]:
    """Publishes every analysis as a temporary view named after it."""
    for name in ANALYSES:
        warehouse_analysis(spark, name, database).createOrReplaceTempView(name)
    return sorted(ANALYSES)
