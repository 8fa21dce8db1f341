"""Sources, sinks and the dimension loads."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from roadwatch.operators.dimensions import (
    authority_dimension,
    date_dimension,
    orphan_authority_rows,
    vehicle_type_dimension,
    weather_dimension,
)
from roadwatch.sources.files import read_count_csv_shards, read_text_log
from roadwatch.sources.warehouse import Warehouse


def test_weather_dimension_rejects_collisions(spark):
    ok = spark.createDataFrame([("Fine",), ("Fine",), ("Rain",)], "weather string")
    rows = sorted(weather_dimension(ok).collect())
    assert len(rows) == 3 and (-1, "Not defined") in [tuple(r) for r in rows]
    # 'Aa' and 'BB' share a Java string hash.
    clash = spark.createDataFrame([("Aa",), ("BB",)], "weather string")
    with pytest.raises(Exception, match="collision"):
        weather_dimension(clash).collect()


def test_failed_weather_load_keeps_old_table(spark):
    from roadwatch.config import materialize

    wh = Warehouse(spark, "wh_fail", root=tempfile.mkdtemp(prefix="wh-"))
    good = spark.createDataFrame([("Fine",)], "weather string")
    wh.overwrite("weathers", weather_dimension(good))
    clash = spark.createDataFrame([("Aa",), ("BB",)], "weather string")
    with pytest.raises(Exception):
        wh.overwrite("weathers", materialize(weather_dimension(clash)))
    assert sorted(r.weather for r in wh.read("weathers").collect()) == ["Fine", "Not defined"]


def test_overwrite_twice_and_append_by_name(spark):
    wh = Warehouse(spark, "wh_io", root=tempfile.mkdtemp(prefix="wh-"))
    facts = spark.createDataFrame(
        [("LA01", 5, 20060317, 7, 3, 10), ("LA02", 5, 20060418, 8, 1, 0)],
        "local_authority_ons_code string, weather_id int, date_id int, hour int, vehicle_type_id int, count int",
    )
    wh.overwrite("facts", facts)
    wh.overwrite("facts", facts)
    assert wh.read("facts").count() == 2
    # Columns in another order are matched by name.
    shuffled = facts.select("count", "hour", "date_id", "vehicle_type_id", "weather_id", "local_authority_ons_code")
    wh.append("facts", shuffled)
    rows = wh.read("facts").collect()
    assert len(rows) == 4 and all(r.local_authority_ons_code.startswith("LA") for r in rows)
    assert spark.table("wh_io.facts").count() == 4


def test_partition_overwrite_touches_only_given_months(spark):
    wh = Warehouse(spark, "wh_part", root=tempfile.mkdtemp(prefix="wh-"))
    schema = "local_authority_ons_code string, weather_id int, date_id int, hour int, vehicle_type_id int, count int"
    wh.overwrite("facts", spark.createDataFrame([("A", 1, 20060317, 7, 3, 10), ("A", 1, 20060418, 7, 3, 11)], schema))
    wh.overwrite_partitions("facts", spark.createDataFrame([("A", 2, 20060301, 9, 3, 99)], schema))
    got = sorted((r.date_id, r["count"]) for r in wh.read("facts").collect())
    assert got == [(20060301, 99), (20060418, 11)]


def test_date_and_vehicle_dimensions(spark):
    dates = date_dimension(spark, 2000, 2018)
    assert dates.count() == 6940
    assert dates.where("id = 20040229").count() == 1
    assert dates.select(F.countDistinct("id")).first()[0] == 6940
    with pytest.raises(ValueError):
        date_dimension(spark, 2019, 2018)
    assert [tuple(r) for r in vehicle_type_dimension(spark).orderBy("type_id").collect()][6] == (7, "all_motor_vehicles")


def test_authority_dimension_joins_within_shard(spark):
    # Made-up authorities and regions across two shards.
    auth = spark.createDataFrame(
        [
            ("A1", "One", "R1", "North"),
            ("A2", "Two", "R2", "North"),
            ("A3", "Three", None, "North"),
            ("A4", "Four", "R9", "North"),
            ("A1", "ONE", "R1", "North"),
        ],
        "local_authority_ons_code string, local_authority_name string, region_ons_code string, shard string",
    )
    regions = spark.createDataFrame(
        [("R1", "Reg one ", "North"), ("R2", "Reg two", "South")],
        "region_ons_code string, region_name string, shard string",
    )
    dim = sorted(tuple(r) for r in authority_dimension(auth, regions).collect())
    assert dim == [("A1", "ONE", "R1", "Reg one "), ("A1", "One", "R1", "Reg one ")]
    orphans = {r.local_authority_ons_code: r.reason for r in orphan_authority_rows(auth, regions).collect()}
    assert orphans == {"A2": "other_shard", "A3": "no_region", "A4": "unknown_region"}


def test_csv_shards_bound_by_header(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    north = os.path.join(folder, "north.csv")
    scot = os.path.join(folder, "scot.csv")
    with open(north, "w") as f:
        f.write("count_point_id,local_authoirty_ons_code,count_date,hour,extra,pedal_cycles\n")
        f.write("1,LA01,2006-03-17 00:00:00,7,zzz,4\n")
    with open(scot, "w") as f:
        f.write("hour,pedal_cycles,count_date,local_authority_ons_code,count_point_id\n")
        f.write("8,5,2006-03-18,S01,2\n")
    df = read_count_csv_shards(spark, {"NorthEngland": north, "Scotland": scot})
    rows = sorted((r.count_point_id, r.local_authoirty_ons_code, r.local_authority_ons_code, r.hour, r.pedal_cycles, r.shard) for r in df.collect())
    assert rows == [(1, "LA01", None, 7, 4, "NorthEngland"), (2, None, "S01", 8, 5, "Scotland")]


def test_text_log_line_numbers(spark):
    folder = tempfile.mkdtemp(prefix="log-")
    path = os.path.join(folder, "weather.txt")
    lines = [f"line {i}" for i in range(1, 2001)]
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_text_log(spark, path).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.line_no, r.value) for r in got) == list(enumerate(lines, start=1))


FACTS = "local_authority_ons_code string, weather_id int, date_id int, hour int, vehicle_type_id int, count int"


def test_new_session_sees_all_facts_through_sql(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    rows = [("A", 1, 20060317, 7, 3, 10), ("A", 1, 20060418, 7, 3, 11), ("A", 1, None, 7, 3, 12)]
    Warehouse(spark, "wh_first", root=root).overwrite("facts", spark.createDataFrame(rows, FACTS))
    # A second name over the same files stands for the empty catalog of a new session.
    again = Warehouse(spark.newSession(), "wh_again", root=root)
    again.create()
    assert again.spark.table("wh_again.facts").count() == 3
    again.create(drop=True)
    assert again.spark.table("wh_again.facts").count() == 3 and again.read("facts").count() == 3


def test_full_replace_leaves_no_old_month(spark):
    wh = Warehouse(spark, "wh_replace", root=tempfile.mkdtemp(prefix="wh-"))
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        wh.overwrite("facts", spark.createDataFrame([("A", 1, 20060317, 7, 3, 10)], FACTS))
        wh.overwrite("facts", spark.createDataFrame([("A", 1, 20060418, 7, 3, 11)], FACTS))
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [r.date_id for r in wh.read("facts").collect()] == [20060418]


def test_loads_side_by_side_and_stopped_writes(spark):
    from concurrent.futures import ThreadPoolExecutor

    wh = Warehouse(spark, "wh_side", root=tempfile.mkdtemp(prefix="wh-"))
    frames = [spark.createDataFrame([("A", n, 20060317 + 100 * (n % 3), 7, 3, n)], FACTS) for n in range(6)]
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda _: wh.create(), range(6)))
        returned = list(pool.map(lambda df: [r.weather_id for r in wh.append("facts", df).collect()], frames))
    assert returned == [[n] for n in range(6)]
    assert sorted(r.weather_id for r in wh.read("facts").collect()) == list(range(6))
    # A merge that stops after writing its rows, or with its version file still empty, changes nothing.
    wh._stored("facts", wh._writer("facts", frames[0]))
    number = wh._latest("facts")[0]
    fs, target = wh._files(f"{wh.path('facts')}/_versions/{number + 1:09d}.json")
    fs.create(target, False).close()
    assert wh.read("facts").count() == 6
    wh.overwrite_partitions("facts", frames[1])
    assert sorted(r.weather_id for r in wh.read("facts").collect()) == [0, 1, 2, 3, 5]
