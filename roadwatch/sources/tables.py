"""The raw inputs as delivered tables.

A data folder holds one Parquet table per input: ``traffic_counts``,
``weather_log``, ``authority_list`` and ``region_list``.  Each is the union
of its three shards with the shard in a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("traffic_counts", "weather_log", "authority_list", "region_list")
# Tables whose rows are parsed right after the scan, so a scan with too few
# splits is spread before parsing.
SPREAD_AT_SCAN = ("weather_log",)
#: Rows that one task groups at most, as far as their keys are spread evenly.
TASK_ROWS = 500_000


def spread(df: DataFrame) -> DataFrame:
    """Round-robin repartitions a frame with fewer partitions than the
    cluster's default parallelism, so the work after it uses every core.  A
    scan of many files already has more splits than cores, and then nothing
    changes."""
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        # Remote sessions expose no partition counts; leave the plan as is.
        return df
    if current < target:
        return df.repartition(target)
    return df


def tasks_for(table: DataFrame) -> int:
    """How many tasks to share the rows of ``table`` between: more for a larger
    table, so that the memory of a task does not grow with it."""
    return max(-(-table.count() // TASK_ROWS), table.sparkSession.sparkContext.defaultParallelism)


def gathered(df: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """``df`` with the rows of equal ``keys`` in one partition, and more
    partitions the more rows ``table``, which it is made from, has.  Grouping
    by these and further columns then needs no other shuffle, and the memory of
    a task does not grow with the table."""
    return df.repartition(tasks_for(table), *keys)


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads raw table ``name`` from ``data_dir``."""
    if name not in RAW_TABLES:
        raise ValueError(f"unknown raw table {name!r}; expected one of {RAW_TABLES}")
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return spread(df) if name in SPREAD_AT_SCAN else df
