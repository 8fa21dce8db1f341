"""Stored versions of the facts: what changed between two, and giving up old ones.

A version is built on the one before.  Only the months that newly received or
withdrawn rows can change are computed and written again; the others are shared
between the versions, in storage and when versions are compared.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.config import scratch_path
from roadwatch.operators.facts import facts_by_month
from roadwatch.operators.merge import rows_of_months, touched_months
from roadwatch.plans import common
from roadwatch.plans.withdrawals import DELIVERY
from roadwatch.schemas import FACT_COLUMNS, WAREHOUSE_TABLES
from roadwatch.sources.tables import tasks_for
from roadwatch.sources.warehouse import Warehouse

COPY_DATE = datetime(2012, 1, 1, tzinfo=timezone.utc)
LOAD_DATES = (*(datetime(year, 1, 1, tzinfo=timezone.utc) for year in (2005, 2010, 2015)), None)


def _received_by(moment: datetime) -> Column:
    return F.unix_micros("received_at") <= int(moment.timestamp() * 1_000_000)


def _own_warehouse(spark: SparkSession) -> Warehouse:
    """A warehouse for one run, so that versions others rely on never expire."""
    return Warehouse(spark, "traffic_versions", root=scratch_path(spark, f"versions-{uuid.uuid4().hex}"))


def store_version(warehouse: Warehouse, counts: DataFrame, lines: DataFrame, months: Sequence[int], tasks: int) -> int:
    """Stores the facts with the given months computed anew, from all valid
    ``counts`` and log ``lines`` of the version, and returns its number."""
    facts = facts_by_month(*rows_of_months(counts, lines, months), tasks)
    warehouse.overwrite_partitions("facts", facts, months, by_month=True)
    return warehouse.versions("facts")[-1]


def changes(warehouse: Warehouse, old: int, new: int) -> DataFrame:
    """The facts that only one of two stored versions has (``insert``,
    ``delete``) or that differ in their weather (``update``)."""
    key = [column for column in FACT_COLUMNS if column != "weather_id"]
    before, after = (
        rows.select(*key, F.struct("weather_id").alias(name))
        for rows, name in zip(warehouse.changed_rows("facts", old, new), ("old", "new"))
    )
    both = before.join(after, key, "full_outer")
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return both.where(~F.col("old.weather_id").eqNullSafe(F.col("new.weather_id")) | F.col("old").isNull() | F.col("new").isNull()).select(
        *key, change.alias("change"), F.col("old.weather_id").alias("old_weather_id"), F.col("new.weather_id").alias("new_weather_id")
    )


@common.job
def facts_change_feed(
    spark: SparkSession, data_dir: str, copied: datetime = COPY_DATE, withdrawn: tuple[datetime, datetime] = DELIVERY
) -> DataFrame:
    """What a copy of the facts made at ``copied`` has to change to hold the
    present facts, from which the count rows received from ``withdrawn[0]``
    until before ``withdrawn[1]`` have been taken out."""
    start, end = (int(moment.timestamp() * 1_000_000) for moment in withdrawn)
    at = F.unix_micros("received_at")
    states = {"early": _received_by(copied), "faulty": (at >= start) & (at < end)}
    counts = common.received_counts(spark, data_dir).withColumns(states)
    tasks = tasks_for(counts)
    lines = common.parsed_log(spark, data_dir).where("reason is null").withColumn("early", _received_by(copied))
    warehouse = _own_warehouse(spark)

    early_counts, early_lines = counts.where("early"), lines.where("early")
    old = store_version(warehouse, early_counts, early_lines, touched_months(early_counts, early_lines), tasks)
    touched = touched_months(counts.where("early = faulty"), lines.where("not early"))
    new = store_version(warehouse, counts.where("not faulty"), lines, touched, tasks)
    return changes(warehouse, old, new)


@common.job
def warehouse_expire_versions(
    spark: SparkSession, data_dir: str, keep: int = 2, loads: Sequence[datetime | None] = LOAD_DATES
) -> DataFrame:
    """Stores a version of the facts for each of ``loads``, over the rows
    received by then (None: all), and gives up all but the newest ``keep``.
    Lists all versions with what can still be read of them."""
    # The first load that a row is part of.
    first = F.coalesce(*(F.when(F.lit(True) if moment is None else _received_by(moment), n) for n, moment in enumerate(loads)))
    counts = common.received_counts(spark, data_dir).withColumn("load", first)
    tasks = tasks_for(counts)
    lines = common.parsed_log(spark, data_dir).where("reason is null").withColumn("load", first)
    warehouse = _own_warehouse(spark)
    stored = []
    for n in range(len(loads)):
        so_far, new = F.col("load") <= n, F.col("load") == n
        months = touched_months(counts.where(new), lines.where(new))
        stored.append(store_version(warehouse, counts.where(so_far), lines.where(so_far), months, tasks))
    warehouse.expire("facts", keep)
    kept = set(warehouse.versions("facts"))
    rows = spark.createDataFrame([], WAREHOUSE_TABLES["facts"]).withColumn("version", F.lit(0))
    for n, version in enumerate(stored):
        if version in kept:
            rows = rows.unionByName(warehouse.read("facts", version).withColumn("version", F.lit(n + 1)))
    sizes = rows.groupBy("version").agg(F.count(F.lit(1)).alias("fact_count"), F.sum("count").alias("total_count"))
    listed = spark.createDataFrame(
        [(n + 1, moment and int(moment.timestamp()), stored[n] in kept) for n, moment in enumerate(loads)],
        "version int, cutoff bigint, kept boolean",
    )
    size = [F.when(F.col("kept"), F.coalesce(name, F.lit(0))).alias(name) for name in ("fact_count", "total_count")]
    return listed.join(sizes, "version", "left").select("version", F.timestamp_seconds("cutoff").alias("cutoff"), "kept", *size)
