"""The as-of lookup and the matching modes against brute force."""

from __future__ import annotations

import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from roadwatch.operators.temporal import (
    asof_neighbours,
    join_holding_intervals,
    match_closest,
    match_file_order,
    match_interior,
    match_nearest,
    report_neighbours,
)

H = 3600


def _brute_prev_next(probes, events, prev_inclusive, next_inclusive):
    out = {}
    for key, t in probes:
        times = sorted(e for k, e in events if k == key)
        prev = [e for e in times if (e <= t if prev_inclusive else e < t)]
        nxt = [e for e in times if (e >= t if next_inclusive else e > t)]
        out[(key, t)] = (prev[-1] if prev else None, nxt[0] if nxt else None)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("incl", [(True, False), (False, False), (True, True)])
def test_asof_neighbours_matches_brute_force(spark, seed, incl):
    rng = random.Random(seed)
    keys = ["A", "B", "C"]
    # Key A is hot: most rows, so it spans many bins.
    events = {(rng.choice(keys + ["A"] * 4), rng.randint(0, 400)) for _ in range(150)}
    probes = {(rng.choice(keys + ["A"] * 4 + ["D"]), rng.randint(-20, 420)) for _ in range(200)}
    probes |= set(list(events)[:20])
    ev = spark.createDataFrame(sorted(events), "k string, t long").withColumn("tag", F.col("t") * 10)
    pr = spark.createDataFrame(sorted(probes), "k string, t long")
    got = asof_neighbours(pr, ev, ["k"], "t", ["tag"], prev_inclusive=incl[0], next_inclusive=incl[1], bin_width=7)
    rows = {(r.k, r.t): (r.prev.t if r.prev else None, r.next.t if r.next else None) for r in got.collect()}
    assert len(rows) == len(probes)
    assert rows == _brute_prev_next(probes, events, *incl)
    for r in got.collect():
        if r.prev:
            assert r.prev.tag == r.prev.t * 10


def test_asof_without_keys(spark):
    vals = list(range(0, 50, 3))
    ev = spark.createDataFrame([(v,) for v in vals], "t long")
    pr = spark.createDataFrame([(v,) for v in range(-2, 55)], "t long")
    got = asof_neighbours(pr, ev, [], "t", [], prev_inclusive=False, next_inclusive=False, bin_width=4)
    rows = {r.t: (r.prev.t if r.prev else None, r.next.t if r.next else None) for r in got.collect()}
    for t in range(-2, 55):
        prev = [v for v in vals if v < t]
        nxt = [v for v in vals if v > t]
        assert rows[t] == (prev[-1] if prev else None, nxt[0] if nxt else None)


def _epoch(y, m, d, h, mi=0):
    return int(datetime(y, m, d, h, mi, tzinfo=timezone.utc).timestamp())


# Made-up authorities and reports in March 2006: r1 17th 06:00, r2 17th 08:00,
# r3 17th 12:00, r4 27th 12:00, r5 28th 12:00, all for LA01.
REPORTS = [
    ("LA01", _epoch(2006, 3, 17, 6), 1, "r1"),
    ("LA01", _epoch(2006, 3, 17, 8), 2, "r2"),
    ("LA01", _epoch(2006, 3, 17, 12), 3, "r3"),
    ("LA01", _epoch(2006, 3, 27, 12), 4, "r4"),
    ("LA01", _epoch(2006, 3, 28, 12), 5, "r5"),
]
# slot -> (nearest, interior 48 h, interior unbounded, closest)
EXPECTED = {
    ("LA01", _epoch(2006, 3, 17, 5)): ("r1", None, None, "r1"),
    ("LA01", _epoch(2006, 3, 17, 7)): ("r2", "r2", "r2", "r1"),
    ("LA01", _epoch(2006, 3, 17, 8)): ("r2", "r2", "r2", "r2"),
    ("LA01", _epoch(2006, 3, 17, 10)): ("r3", "r3", "r3", "r2"),
    ("LA01", _epoch(2006, 3, 19, 11)): ("r3", "r3", "r3", "r3"),
    ("LA01", _epoch(2006, 3, 19, 12)): (None, None, "r3", "r3"),
    ("LA01", _epoch(2006, 3, 22, 12)): (None, None, "r4", "r3"),
    ("LA01", _epoch(2006, 3, 28, 13)): ("r5", None, None, "r5"),
    ("LA01", _epoch(2006, 4, 10, 12)): (None, None, None, None),
    ("LA02", _epoch(2006, 3, 17, 8)): (None, None, None, None),
}


@pytest.fixture
def example(spark):
    reports = spark.createDataFrame(
        [(a, t, n, w, n, 1) for a, t, n, w in REPORTS],
        "authority string, t long, line_no long, weather string, weather_id int, n_lines long",
    )
    slots = spark.createDataFrame(list(EXPECTED), "authority string, t long")
    return slots, reports


def _labels(df):
    return {(r.authority, r.t): (r.report.weather if r.report else None) for r in df.collect()}


def test_worked_example_modes(example):
    slots, reports = example
    nearest = _labels(match_nearest(slots, reports))
    interior = _labels(match_interior(slots, reports))
    unbounded = _labels(match_interior(slots, reports, max_gap_seconds=None))
    closest = _labels(match_closest(slots, reports))
    for slot, (n, i, u, c) in EXPECTED.items():
        assert nearest.get(slot) == n, slot
        assert interior.get(slot) == i, slot
        assert unbounded.get(slot) == u, slot
        assert closest.get(slot) == c, slot
    assert len(closest) == len(EXPECTED)


def test_worked_example_file_order_equals_interior_on_sorted_log(example):
    slots, reports = example
    lines = reports.select("line_no", "authority", "t", "weather")
    got = {(r.authority, r.t): r.weather for r in match_file_order(slots, lines).collect()}
    expected = {s: v[1] for s, v in EXPECTED.items() if v[1] is not None}
    assert got == expected


def test_nearest_against_brute_force(spark):
    rng = random.Random(7)
    reports = {}
    for _ in range(300):
        a = rng.choice(["X", "Y", "X", "X"])
        t = rng.randint(0, 24 * 40) * 900
        reports.setdefault((a, t), len(reports) + 1)
    slots = {(rng.choice(["X", "Y", "Z"]), rng.randint(0, 24 * 40) * H) for _ in range(400)}
    rdf = spark.createDataFrame(
        [(a, t, n, f"w{n}", n, 1) for (a, t), n in reports.items()],
        "authority string, t long, line_no long, weather string, weather_id int, n_lines long",
    )
    sdf = spark.createDataFrame(sorted(slots), "authority string, t long")
    got = {(r.authority, r.t): r.report.t for r in match_nearest(sdf, rdf, bin_width=5 * H).collect()}
    want = {}
    for a, t in slots:
        cands = [rt for (ra, rt) in reports if ra == a]
        if not cands:
            continue
        best = min(cands, key=lambda rt: (abs(t - rt), -rt))
        if abs(t - best) < 48 * H:
            want[(a, t)] = best
    assert got == want


def test_report_neighbours_per_authority(spark):
    rows = [("A", 10, 1, "x", 1, 1), ("A", 30, 2, "y", 2, 1), ("A", 20, 3, "z", 3, 1), ("B", 15, 4, "x", 1, 1)]
    df = spark.createDataFrame(
        rows, "authority string, t long, line_no long, weather string, weather_id int, n_lines long"
    )
    got = {(r.authority, r.t): (r.prev_t, r.next_t, r.prev_weather) for r in report_neighbours(df, bin_width=7).collect()}
    assert got == {
        ("A", 10): (None, 20, None),
        ("A", 20): (10, 30, "x"),
        ("A", 30): (20, None, "z"),
        ("B", 15): (None, None, None),
    }


def test_intervals_of_any_length_against_brute_force(spark):
    """Intervals from nothing to decades, around 1970 and inverted ones too."""
    rng = random.Random(11)
    slots = sorted({(rng.choice("XY"), rng.randint(-3000, 3000) * H) for _ in range(400)})
    intervals = []
    for n in range(300):
        start = rng.randint(-4000 * H * 1000, 3000 * H * 1000)
        if n % 3 == 0:
            start -= start % (H * 1000)
        length = rng.choice([0, 1, H * 1000, rng.randint(-H * 5000, H * 50_000), rng.randint(0, H * 3_000_000), H * 1000 * 300_000])
        intervals.append((rng.choice("XY"), n, start, start + length))
    found = join_holding_intervals(
        spark.createDataFrame(slots, "authority string, t bigint"),
        spark.createDataFrame(intervals, "authority string, n int, from_ms bigint, to_ms bigint"),
        ["authority"],
    )
    expected = [(a, t, n) for a, t in slots for b, n, lo, hi in intervals if a == b and lo <= t * 1000 < hi]
    assert len(expected) > 5000
    assert sorted(map(tuple, found.select("authority", "t", "n").collect())) == sorted(expected)
