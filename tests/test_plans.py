"""Shape of the physical plans: no per-row Python, no pair-forming joins,
windows partitioned below the authority, pruned scans."""

from __future__ import annotations

import os

import pytest

from roadwatch.plans import analyses, matching, report_views


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


JOBS = [
    matching.match_counts_nearest,
    matching.match_counts_interior,
    matching.match_counts_file_order,
    report_views.weather_episodes,
    analyses.traffic_by_decade_hour,
    analyses.weather_share_by_vehicle_type,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_or_pair_joins(spark, small, job):
    plan = _plan(job(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_asof_window_partitions_by_bin(spark, small):
    df = matching.match_counts_nearest(spark, small)
    df.collect()
    plan = _plan(df)
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    # Every window over slots and reports is keyed below the authority: by
    # (authority, bin), or by authority over the per-bin summary only.
    assert any("_bin" in w for w in windows)


def test_scan_reads_only_needed_columns(spark, small):
    from roadwatch.operators.counts import slot_values
    from roadwatch.plans import common

    df = slot_values(common.valid_counts(spark, small))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "traffic_counts.parquet" in line and "ReadSchema" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema")[1]
        for unused in ("road_name", "direction_of_travel", "received_at", "count_point_id"):
            assert unused not in schema, unused


def test_results_ignore_partition_count(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(tuple(r) for r in matching.match_counts_nearest(spark, small).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(tuple(r) for r in matching.match_counts_nearest(spark, small).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many and few
