"""Jobs that compare sites with themselves, complete days, report on stored
tables, or take deliveries back."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from roadwatch.operators.star import DECADE_HOUR_KEYS, REGION_YEAR_KEYS, WEATHER_KEYS, Star
from roadwatch.plans import analyses, comparisons, completion, matching, reference_sql, stored_reports, withdrawals
from roadwatch.schemas import VEHICLE_TYPES, WAREHOUSE_TABLES
from roadwatch.sources.warehouse import Warehouse
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize(
    ("job", "sql", "keys"),
    [
        (comparisons.weather_effect_on_traffic, reference_sql.WEATHER_EFFECT_ON_TRAFFIC_SQL, 1),
        (comparisons.like_for_like_traffic_index, reference_sql.LIKE_FOR_LIKE_TRAFFIC_INDEX_SQL, 2),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_against_pairwise_sql(spark, small, job, sql, keys):
    found = {tuple(row)[:keys]: tuple(row)[keys:] for row in job(spark, small).collect()}
    expected = {row[:keys]: row[keys:] for row in duck(small, sql)}
    assert found.keys() == expected.keys() and found
    for key, values in expected.items():
        assert found[key] == pytest.approx(values, rel=1e-9)


def test_older_load_reconciliation(spark, small):
    found = matching.older_load_reconciliation(spark, small).collect()
    assert_same(found, duck(small, reference_sql.OLDER_LOAD_RECONCILIATION_SQL))


def count_row(day: str, hour: int, motor: int, site: int = 1) -> dict:
    return {
        "count_point_id": site,
        "local_authority_ons_code": "E1",
        "count_date": day,
        "hour": hour,
        "direction_of_travel": "N",
    } | {name: motor for _, name in VEHICLE_TYPES}


def completed(spark, tmp_path, name: str, rows: list[dict]) -> dict:
    types = {"count_point_id": "long", "local_authority_ons_code": "string", "count_date": "string"}
    types |= {"hour": "int", "direction_of_travel": "string"} | {measure: "int" for _, measure in VEHICLE_TYPES}
    schema = ", ".join(f"{column} {kind}" for column, kind in types.items())
    frame = spark.createDataFrame([tuple(row[c] for c in types) for row in rows], schema)
    frame.write.parquet(str(tmp_path / name / "traffic_counts.parquet"))
    return {(str(r.count_day), r.hour): r for r in completion.complete_count_days(spark, str(tmp_path / name)).collect()}


def test_hours_counted_on_no_other_day_do_not_scale(spark, tmp_path):
    rows = [count_row("2001-01-01", 7, 10), count_row("2001-01-01", 8, 10), count_row("2002-02-02", 7, 10), count_row("2002-02-02", 9, 450)]
    found = completed(spark, tmp_path, "alone", rows)
    assert found["2002-02-02", 8].estimate == pytest.approx(10)


def test_completed_days(spark, tmp_path):
    rows = [count_row("2001-01-01", 7, 10), count_row("2001-01-01", 8, 20), count_row("2002-02-02", 7, 50)]
    found = completed(spark, tmp_path, "first", rows)
    assert len(found) == 24
    # The other day has twice as much traffic at 8 as at 7, and this one has 50 at 7.
    assert found["2002-02-02", 8].counted is None
    assert found["2002-02-02", 8].estimate == pytest.approx(100)
    changed = completed(spark, tmp_path, "changed", [*rows[:2], count_row("2002-02-02", 7, 999)])
    assert changed["2002-02-02", 7].estimate == found["2002-02-02", 7].estimate
    assert completed(spark, tmp_path, "single", rows[:1])["2001-01-01", 7].estimate == 0


def test_estimates_beat_the_mean_of_the_day(spark, small):
    rows = completion.complete_count_days(spark, small).where("counted is not null").toPandas()
    day = rows.groupby(["count_point_id", "direction_of_travel", "count_day"]).counted
    total, n = day.transform("sum"), day.transform("count")
    rows, plain = rows[n > 1], ((total - rows.counted) / (n - 1))[n > 1]
    assert (rows.estimate - rows.counted).abs().mean() <= 0.5 * (plain - rows.counted).abs().mean()


def test_report_on_stored_tables_equals_raw_analyses(spark, small):
    types = [1, 3]
    names = [name for number, name in VEHICLE_TYPES if number in types]
    report = stored_reports.stored_warehouse_report(spark, small, types)
    for analysis, raw in {
        "decade_hour": analyses.traffic_by_decade_hour(spark, small, types),
        "weather_share": analyses.weather_share_by_vehicle_type(spark, small).where(F.col("type_name").isin(names)),
        "region_year": analyses.traffic_by_region_year_type(spark, small).where(F.col("type_name").isin(names)),
    }.items():
        expected = raw.collect()
        assert expected
        assert_same(report.where(F.col("analysis") == analysis).select(*raw.columns).collect(), expected, analysis)
        assert spark.table(f"report_{analysis}").count() == len(expected)
    stored = stored_reports.headline_analyses(stored_reports.stored_star(Warehouse(spark)), types)
    assert stored["region_year"].count() == report.where("analysis = 'region_year'").count()


def test_report_reads_the_stored_facts_once(spark, small):
    # What is left to do for the three analyses reads their sums, not the facts.
    report = stored_reports.stored_warehouse_report(spark, small)
    assert report.inputFiles() and not [file for file in report.inputFiles() if "/facts/" in file]


def test_sums_taken_in_one_pass_equal_separate_ones(spark):
    # Made-up facts: a day outside the calendar, an unknown authority and an empty hour; authority A is listed twice.
    rows = [("A", 5, 20060301, 7, 1, 10), ("A", 6, 20500101, 8, 1, 20), ("X", 5, 20060301, 7, 1, 40), ("B", None, 20110301, None, 3, 80)]
    regions = [("A", "a", "r1", "North"), ("A", "a", "r2", "South"), ("B", "b", "r1", "North")]
    made = {"facts": rows, "authorities": regions, "dates": [(20060301, 2006, 3, 1), (20110301, 2011, 3, 1)]}
    made |= {"vehicle_types": VEHICLE_TYPES, "weathers": [(5, "Fine"), (6, "Rain")]}
    star = Star(**{table: spark.createDataFrame(made[table], schema) for table, schema in WAREHOUSE_TABLES.items()})
    separate = {keys: sorted(map(repr, star.sums(*keys).collect())) for keys in (DECADE_HOUR_KEYS, WEATHER_KEYS, REGION_YEAR_KEYS)}
    summed = star.summed(*separate)
    assert {keys: sorted(map(repr, summed.sums(*keys).collect())) for keys in separate} == separate
    assert all(separate.values())


def test_withdrawn_delivery_leaves_what_other_rows_give(spark, small):
    found = withdrawals.facts_withdraw_delivery(spark, small)
    remaining = (
        "FROM (SELECT * FROM traffic_counts WHERE NOT "
        "(received_at >= '2010-04-01 00:00:00+00' AND received_at < '2010-07-01 00:00:00+00'))"
    )
    expected = duck(small, reference_sql.LOAD_FACTS_SQL.replace("FROM traffic_counts", remaining))
    assert_same(found.collect(), expected)
    assert Warehouse(spark).read("facts").count() == len(expected)
    assert len(expected) < len(duck(small, reference_sql.LOAD_FACTS_SQL))
