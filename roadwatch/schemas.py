"""Fixed vocabularies and table layouts of the warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# Vehicle types: id and the count column that carries them, in id order.
# Type 7 is the motor total, meant to equal types 2-6 added.
VEHICLE_TYPES: list[tuple[int, str]] = [
    (1, "pedal_cycles"),
    (2, "two_wheeled_motor_vehicles"),
    (3, "cars_and_taxis"),
    (4, "buses_and_coaches"),
    (5, "lgvs"),
    (6, "all_hgvs"),
    (7, "all_motor_vehicles"),
]

MEASURES: list[str] = [name for _, name in VEHICLE_TYPES]
MOTOR_PARTS: list[str] = MEASURES[1:6]
MOTOR_TOTAL_TYPE_ID = 7

# Shards of the raw extracts.
SHARDS: list[str] = ["NorthEngland", "Scotland", "SouthEngland"]

# Member of the weather dimension used for counts without a report.
UNKNOWN_WEATHER_ID = -1
UNKNOWN_WEATHER_LABEL = "Not defined"

# Calendar loaded into the dates dimension by default.
CALENDAR_YEARS = (2000, 2018)

# Raw count extract, bound by header name.  Both spellings of the authority
# column occur in the delivered files.
COUNT_ROW_SCHEMA = T.StructType(
    [
        T.StructField("count_point_id", T.LongType()),
        T.StructField("local_authoirty_ons_code", T.StringType()),
        T.StructField("local_authority_ons_code", T.StringType()),
        T.StructField("count_date", T.StringType()),
        T.StructField("hour", T.IntegerType()),
        *[T.StructField(m, T.IntegerType()) for m in MEASURES],
        T.StructField("road_name", T.StringType()),
        T.StructField("direction_of_travel", T.StringType()),
        T.StructField("shard", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# Warehouse tables, columns in declared order.
WAREHOUSE_TABLES: dict[str, T.StructType] = {
    "weathers": T.StructType(
        [T.StructField("id", T.IntegerType()), T.StructField("weather", T.StringType())]
    ),
    "vehicle_types": T.StructType(
        [T.StructField("type_id", T.IntegerType()), T.StructField("type_name", T.StringType())]
    ),
    "dates": T.StructType(
        [
            T.StructField("id", T.IntegerType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("month", T.IntegerType()),
            T.StructField("day", T.IntegerType()),
        ]
    ),
    "authorities": T.StructType(
        [
            T.StructField("local_authority_ons_code", T.StringType()),
            T.StructField("local_authority_name", T.StringType()),
            T.StructField("region_ons_code", T.StringType()),
            T.StructField("region_name", T.StringType()),
        ]
    ),
    "facts": T.StructType(
        [
            T.StructField("local_authority_ons_code", T.StringType()),
            T.StructField("weather_id", T.IntegerType()),
            T.StructField("date_id", T.IntegerType()),
            T.StructField("hour", T.IntegerType()),
            T.StructField("vehicle_type_id", T.IntegerType()),
            T.StructField("count", T.IntegerType()),
        ]
    ),
}

FACT_COLUMNS: list[str] = WAREHOUSE_TABLES["facts"].fieldNames()
