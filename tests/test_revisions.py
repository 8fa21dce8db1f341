"""Revisions against every yearly edition of the facts, built in full."""

from __future__ import annotations

import os

import duckdb

from roadwatch.plans import reference_sql, revisions
from roadwatch.schemas import VEHICLE_TYPES


def edition(data_dir: str, year: int) -> dict[tuple, int]:
    """Totals over the rows received by 1 January of a year."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in ("traffic_counts", "weather_log", "authority_list", "region_list"):
        received = f"WHERE received_at <= TIMESTAMP '{year}-01-01'" if table in ("traffic_counts", "weather_log") else ""
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet' {received}")
    return {tuple(row[:4]): row[4] for row in connection.execute(reference_sql.TOTALS_BY_WEATHER_SQL).fetchall()}


def test_revisions_are_differences_of_editions(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    found = {tuple(row)[:5]: (row.total_count, row.revision) for row in revisions.traffic_revision_history(spark, data_dir).collect()}
    first, last = duckdb.sql(
        f"SELECT min(year(received_at)), max(year(received_at)) + 1 FROM (SELECT received_at FROM '{data_dir}/traffic_counts.parquet' "
        f"UNION ALL SELECT received_at FROM '{data_dir}/weather_log.parquet')"
    ).fetchall()[0]
    expected, before = {}, {}
    for year in range(first, last + 1):
        now = edition(data_dir, year)
        for key in before.keys() | now.keys():
            if now.get(key, 0) != before.get(key, 0):
                expected[*key, year] = now.get(key, 0), now.get(key, 0) - before.get(key, 0)
        before = now
    assert found == expected


def test_late_report_moves_traffic_to_another_weather(spark, tmp_path):
    """Made-up rows: an hour counted 10 cars; its nearest report came in two years late."""
    measures = {name: 10 if name == "cars_and_taxis" else 0 for _, name in VEHICLE_TYPES}
    tables = {
        "traffic_counts": [{"local_authority_ons_code": "E1", "count_date": "2001-01-10", "hour": 12, "received_at": "2001-02-01", **measures}],
        "weather_log": [
            {"line_no": n, "value": f"Report 1 filed for E1 on 10/1/2001 at {clock} ; station observer noted conditions as: {label}", "received_at": day}
            for n, (clock, label, day) in enumerate([("06:00", "Fine", "2002-01-01"), ("11:00", "Rain", "2003-05-05")])
        ],
        "authority_list": [{"local_authority_ons_code": "E1", "local_authority_name": "One", "region_ons_code": "R1", "shard": "Scotland"}],
        "region_list": [{"region_ons_code": "R1", "region_name": "North", "shard": "Scotland"}],
    }
    for name, rows in tables.items():
        frame = spark.createDataFrame(rows)
        if "received_at" in frame.columns:
            frame = frame.withColumn("received_at", frame["received_at"].cast("timestamp"))
        frame.write.parquet(f"{tmp_path}/{name}.parquet")
    found = revisions.traffic_revision_history(spark, str(tmp_path)).collect()
    assert {tuple(row)[2:] for row in found} == {
        ("cars_and_taxis", "Fine", 2002, 10, 10),
        ("cars_and_taxis", "Fine", 2004, 0, -10),
        ("cars_and_taxis", "Rain", 2004, 10, 10),
    }
