"""Invariants and checks for the jobs without exact reference SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from roadwatch.plans import analyses, loads, matching, report_views


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_totals_agree(spark, small):
    a1 = analyses.traffic_by_decade_hour(spark, small).agg(F.sum("total_count")).first()[0]
    a3 = analyses.traffic_by_region_year_type(spark, small).agg(F.sum("total_count")).first()[0]
    assert a1 == a3 and a1 > 0


def test_shares_sum_to_one(spark, small):
    shares = analyses.weather_share_by_vehicle_type(spark, small)
    for r in shares.groupBy("type_name").agg(F.sum("share").alias("s")).collect():
        assert r.s == pytest.approx(1.0)


def test_matched_and_unmatched_cover_slots(spark, small):
    matched = matching.match_counts_nearest(spark, small).select("authority", "count_ts")
    unmatched = matching.unmatched_counts(spark, small).select("authority", "count_ts")
    closest = matching.match_counts_closest_or_unknown(spark, small)
    union = matched.unionByName(unmatched)
    assert union.count() == union.distinct().count() == closest.count()


def test_interior_within_validity_intervals(spark, small):
    iv = report_views.weather_validity_intervals(spark, small)
    # A report's interval holds its own time.
    bad = iv.where(
        (F.col("valid_from").isNotNull() & (F.col("valid_from") > F.col("report_ts")))
        | (F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("report_ts")))
    )
    assert bad.count() == 0


def test_create_warehouse_lists_tables(spark, small):
    names = {r.tableName for r in loads.create_warehouse(spark).collect()}
    assert {"weathers", "vehicle_types", "dates", "authorities", "facts"} <= names


def test_load_warehouse_is_repeatable(spark, small):
    first = sorted(tuple(r) for r in loads.load_warehouse(spark, small).collect())
    second = sorted(tuple(r) for r in loads.load_warehouse(spark, small).collect())
    assert first == second
    assert dict(first)["dates"] == 6940 and dict(first)["vehicle_types"] == 7
