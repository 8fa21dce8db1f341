"""Column expressions shared by the operators.  All are built-in Spark
functions, so they stay inside whole-stage code generation."""

from roadwatch.functions.keys import (
    date_hour_key,
    date_key,
    epoch_seconds_to_ts,
    java_string_hash,
    observation_key,
    row_key,
    ts_to_epoch_seconds,
)
from roadwatch.functions.parsing import (
    count_day,
    count_timestamp_seconds,
    log_tokens,
    weather_date,
    weather_label,
    weather_time_parts,
    clock_value,
)

__all__ = [
    "date_hour_key",
    "date_key",
    "epoch_seconds_to_ts",
    "java_string_hash",
    "observation_key",
    "row_key",
    "ts_to_epoch_seconds",
    "count_day",
    "count_timestamp_seconds",
    "log_tokens",
    "weather_date",
    "weather_label",
    "weather_time_parts",
    "clock_value",
]
