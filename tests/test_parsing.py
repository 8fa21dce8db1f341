"""Parsing of log lines and count rows, and the surrogate keys."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from roadwatch.functions.keys import date_hour_key, java_string_hash, java_string_hash_portable, observation_key
from roadwatch.operators.counts import prepare_count_rows, slot_values, unpivot_measures
from roadwatch.operators.reports import dedupe_reports, parse_log_lines
from roadwatch.schemas import COUNT_ROW_SCHEMA


def _java_hash(s: str) -> int:
    h = 0
    for unit in [int.from_bytes(s.encode("utf-16-be")[i : i + 2], "big") for i in range(0, len(s.encode("utf-16-be")), 2)]:
        h = (31 * h + unit) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def test_java_hash_vectors(spark):
    labels = ["Aa", "BB", "Fine without high winds", "Not defined", "héllo wörld", "snow ❄ and 😀", ""]
    df = spark.createDataFrame([(s,) for s in labels], "s string")
    rows = df.select("s", java_string_hash("s").alias("a"), java_string_hash_portable("s").alias("b")).collect()
    for r in rows:
        assert r.a == r.b == _java_hash(r.s), r.s
    got = {r.s: r.a for r in rows}
    assert got["Aa"] == got["BB"] == 2112
    assert got["Fine without high winds"] == -1014741045


def _line(authority, date, time, label):
    # Made-up report lines in the log's layout: tokens 4, 6, 8 and 15 onward.
    return f"Report 1 filed for {authority} on {date} at {time} ; station observer noted conditions as: {label}"


def _ts(y, m, d, h=0, mi=0):
    return int(datetime(y, m, d, h, mi, tzinfo=timezone.utc).timestamp())


def test_log_line_edge_cases(spark):
    lines = [
        (1, _line("LA01", "7/3/2006", "NA", "Fine")),
        (2, _line("LA01", "07/03/2006", "08:15:59", "Fine")),
        (3, _line("LA01", "7/3/2006", "08:", "Fine")),
        (4, _line("LA01", "31/02/2006", "08:00", "Fine")),
        (5, _line("LA01", "1/13/2006", "08:00", "Fine")),
        (6, _line("LA01", "7/3/2006", "24:00", "Fine")),
        (7, _line("LA01", "7/3/2006", "08:60", "Fine")),
        (8, _line("LA01", "7/3/2006", "ab:10", "Fine")),
        (9, ""),
        (10, "Report 1 filed for LA01 on 7/3/2006"),
        (11, _line("LA01", "7/3/2006", "9:5", "Rain  and calm   ")),
        (12, _line("la01", "7/3/2006", "10:00", "Fog")),
    ]
    df = spark.createDataFrame(lines, "line_no long, value string")
    got = {r.line_no: (r.authority, r.t, r.weather, r.reason) for r in parse_log_lines(df).collect()}
    assert got[1][1:] == (_ts(2006, 3, 7), "Fine", None)
    assert got[2][1] == _ts(2006, 3, 7, 8, 15)
    assert got[3][1] == _ts(2006, 3, 7)
    assert got[4][3] == "date"
    assert got[5][3] == "date"
    assert got[6][3] == "time"
    assert got[7][3] == "time"
    assert got[8][3] == "time"
    assert got[9][3] == "tokens"
    assert got[10][3] == "tokens"
    assert got[11][1:] == (_ts(2006, 3, 7, 9, 5), "Rain  and calm", None)
    assert got[12][0] == "la01"


def test_dedupe_keeps_first_line(spark):
    rows = [(5, "A", 100, "late"), (2, "A", 100, "first"), (9, "A", 100, "first"), (3, "B", 100, "x")]
    df = spark.createDataFrame(rows, "line_no long, authority string, t long, weather string")
    got = {(r.authority, r.t): (r.line_no, r.weather, r.n_lines) for r in dedupe_reports(df).collect()}
    assert got == {("A", 100): (2, "first", 3), ("B", 100): (3, "x", 1)}


def _count_row(**kw):
    base = dict(
        count_point_id=1, local_authoirty_ons_code="LA01", local_authority_ons_code=None,
        count_date="2006-03-17 00:00:00", hour=7, pedal_cycles=1, two_wheeled_motor_vehicles=2,
        cars_and_taxis=3, buses_and_coaches=4, lgvs=5, all_hgvs=6, all_motor_vehicles=20,
        road_name="A1", direction_of_travel="N", shard="NorthEngland", received_at=None,
    )
    base.update(kw)
    return tuple(base[f.name] for f in COUNT_ROW_SCHEMA.fields)


def test_count_rows(spark):
    rows = [
        _count_row(),
        _count_row(local_authoirty_ons_code=None, local_authority_ons_code="S1", shard="Scotland"),
        _count_row(count_date="2006-03-17"),
        _count_row(count_date="17/03/2006"),
        _count_row(count_date="2006-02-31 00:00:00"),
        _count_row(count_date=None),
        _count_row(hour=None),
        _count_row(hour=24),
        _count_row(lgvs=None),
        _count_row(local_authoirty_ons_code=None),
    ]
    df = spark.createDataFrame(rows, COUNT_ROW_SCHEMA)
    got = [(r.authority, r.t, r.reason, r.valid) for r in prepare_count_rows(df).orderBy(F.monotonically_increasing_id()).collect()]
    t = _ts(2006, 3, 17, 7)
    assert got[0] == ("LA01", t, None, True)
    assert got[1] == ("S1", t, None, True)
    assert got[2][1] == t
    assert [g[2] for g in got[3:]] == ["date", "date", "date", "hour", "hour", "measure", "authority"]
    valid = prepare_count_rows(df).where("valid")
    assert unpivot_measures(valid, ["authority", "t"]).count() == 7 * valid.count()


def test_slot_values_collapse_equal_values(spark):
    rows = [
        _count_row(count_point_id=1),
        _count_row(count_point_id=2, direction_of_travel="S"),
        _count_row(count_point_id=2, direction_of_travel="S"),
        _count_row(count_point_id=3, lgvs=9),
    ]
    valid = prepare_count_rows(spark.createDataFrame(rows, COUNT_ROW_SCHEMA)).where("valid")
    [r] = slot_values(valid).collect()
    assert r.pedal_cycles == [1]
    assert r.lgvs == [5, 9]


def test_keys(spark):
    df = spark.createDataFrame([(1014800016, _ts(1999, 3, 11, 7), "E96000148")], "cp long, t long, a string")
    r = df.select(
        date_hour_key(F.col("t")).alias("k"),
        observation_key(F.col("cp"), F.to_date(F.timestamp_seconds("t")), F.col("a")).alias("o"),
    ).first()
    import hashlib

    assert r.k == 199903110700
    assert r.o == hashlib.md5(b"1014800016|1999-03-11|E96000148").hexdigest()
