"""Readers for the raw files as they arrive: CSV shards and a text log.

CSV columns are bound by header name and cast to a fixed schema, so column
order and extra columns in a file do not matter.  Each shard is read on its
own, because Spark binds an explicit schema by position when one read spans
several files with different headers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.schemas import COUNT_ROW_SCHEMA


def read_csv_shards(
    spark: SparkSession,
    paths: dict[str, str],
    schema: T.StructType,
) -> DataFrame:
    """Reads one CSV file per shard (``{shard: path}``), binds each column of
    ``schema`` by header name (missing columns become null), casts it, tags
    the shard and unions the shards by name."""
    frames = []
    for shard, path in paths.items():
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
        present = set(raw.columns)
        cols = []
        for field in schema.fields:
            if field.name == "shard":
                cols.append(F.lit(shard).alias("shard"))
            elif field.name in present:
                cols.append(F.col(f"`{field.name}`").try_cast(field.dataType).alias(field.name))
            else:
                cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        frames.append(raw.select(*cols))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_count_csv_shards(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Count extracts in the layout of the ``traffic_counts`` table.  Files
    without ``received_at`` get null there; both authority spellings are
    accepted."""
    return read_csv_shards(spark, paths, COUNT_ROW_SCHEMA)


def read_text_log(spark: SparkSession, path: str) -> DataFrame:
    """Reads a line-oriented log as ``(line_no, value)``, numbering lines
    1, 2, ... in file order.

    Spark has no line number for text files, so the number is built from
    the scan: each row's position within its input split, plus the number of
    lines in all splits that come before it (ordered by file path and block
    offset).  The per-split counts are a small aggregate, one row per split.
    """
    lines = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    # monotonically_increasing_id is (partition id << 33) + row index, and a
    # split is read whole by one partition, so the id orders lines in a split.
    splits = lines.groupBy("_file", "_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first_mid")
    )
    order = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_file",
        "_start",
        "_first_mid",
        F.coalesce(F.sum("_n").over(order), F.lit(0)).alias("_offset"),
    )
    return lines.join(offsets, ["_file", "_start"]).select(
        (F.col("_offset") + F.col("_mid") - F.col("_first_mid") + 1).alias("line_no"),
        "value",
    )


AUTHORITY_SCHEMA = T.StructType(
    [
        T.StructField("local_authority_ons_code", T.StringType()),
        T.StructField("local_authority_name", T.StringType()),
        T.StructField("region_ons_code", T.StringType()),
        T.StructField("shard", T.StringType()),
    ]
)
REGION_SCHEMA = T.StructType(
    [
        T.StructField("region_ons_code", T.StringType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("shard", T.StringType()),
    ]
)


def ingest_raw_files(
    spark: SparkSession,
    input_dir: str,
    data_dir: str,
    shards: tuple[str, ...] = ("NorthEngland", "Scotland", "SouthEngland"),
) -> list[str]:
    """Turns a folder of delivered files into the four raw tables.

    Reads ``mainData<Shard>.csv``, ``authorities<Shard>.csv`` and
    ``regions<Shard>.csv`` for each shard and the line log ``weather.txt``
    from ``input_dir`` and writes ``traffic_counts``, ``weather_log``,
    ``authority_list`` and ``region_list`` as Parquet under ``data_dir``,
    where every job reads them.  Files carry no delivery time, so
    ``received_at`` is the ingest time.  Returns the table paths.
    """
    base = input_dir.rstrip("/")
    out = data_dir.rstrip("/")
    now = F.current_timestamp()
    counts = read_count_csv_shards(spark, {s: f"{base}/mainData{s}.csv" for s in shards})
    counts = counts.withColumn("received_at", F.coalesce(F.col("received_at"), now))
    log = read_text_log(spark, f"{base}/weather.txt").withColumn("received_at", now)
    tables = {
        "traffic_counts": counts,
        "weather_log": log,
        "authority_list": read_csv_shards(spark, {s: f"{base}/authorities{s}.csv" for s in shards}, AUTHORITY_SCHEMA),
        "region_list": read_csv_shards(spark, {s: f"{base}/regions{s}.csv" for s in shards}, REGION_SCHEMA),
    }
    paths = []
    for name, df in tables.items():
        path = f"{out}/{name}.parquet"
        df.write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths
