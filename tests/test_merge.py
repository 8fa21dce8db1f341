"""Merges recompute the months that late rows touch, and nothing else."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from roadwatch.operators.counts import merged_slot_values, slot_values
from roadwatch.schemas import MEASURES

LINES = "line_no bigint, authority string, t bigint, weather string"


def at(*moment: int) -> int:
    return int(datetime(*moment, tzinfo=timezone.utc).timestamp())


def counts(spark, *rows):
    """Made-up count rows that hold one number in every measure."""
    frame = spark.createDataFrame(list(rows), "authority string, t bigint, n int")
    return frame.select("authority", "t", *(F.col("n").alias(m) for m in MEASURES))


def test_slot_values_of_several_loads(spark):
    first = counts(spark, ("A", 0, 5), ("A", 0, 1), ("A", 3600, 2))
    second = counts(spark, ("A", 0, 5), ("A", 0, 3), ("B", 0, 4))
    merged = merged_slot_values(slot_values(first).unionByName(slot_values(second)))
    assert sorted(merged.collect()) == sorted(slot_values(first.unionByName(second)).collect())
