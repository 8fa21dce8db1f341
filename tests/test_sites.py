"""Shifts, groups and forecasts against brute force and made-up series."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest
from tests.compare import duck

from roadwatch.functions.series import expected_value, level_breaks
from roadwatch.plans import forecasts, reference_sql, sites
from roadwatch.schemas import VEHICLE_TYPES


def cheapest_breaks(values: np.ndarray, penalty: float) -> list[int]:
    """Every division into spans of two or more values."""
    best = None
    for size in range(len(values) // 2):
        for breaks in itertools.combinations(range(2, len(values) - 1), size):
            spans = np.split(values, breaks)
            if min(map(len, spans)) >= 2:
                cost = sum(((span - span.mean()) ** 2).sum() for span in spans) + penalty * size
                if best is None or cost < best[0] - 1e-9:
                    best = cost, list(breaks)
    return best[1]


def test_breaks_equal_those_of_all_divisions():
    draw = np.random.default_rng(7)
    for n in range(300):
        values = draw.integers(0, 3, draw.integers(2, 11)).astype(float) + (n % 2) * draw.standard_normal()
        for penalty in (0.0, 0.5, 2.0):
            assert level_breaks(values, penalty) == cheapest_breaks(values, penalty), values
    assert level_breaks(np.array([1.0]), 1.0) == [] == level_breaks(np.array([]), 1.0)


@pytest.fixture()
def counted(spark, tmp_path):
    """A folder with made-up count rows: site, day, hour and a value for each vehicle type."""

    def write(name: str, rows: list[tuple]) -> str:
        measures = ", ".join(f"{measure} int" for _, measure in VEHICLE_TYPES)
        schema = f"count_point_id long, local_authority_ons_code string, count_date string, hour int, {measures}"
        frame = spark.createDataFrame([(site, "E1", day, hour, *values) for site, day, hour, *values in rows], schema)
        frame.write.parquet(str(tmp_path / name / "traffic_counts.parquet"))
        return str(tmp_path / name)

    return write


def test_planted_shift_is_found(spark, counted):
    rows = [(1, f"2001-01-{d:02}", 7, 0, 0, 0, 0, 0, 0, (100 if d < 6 else 400) + d % 2) for d in range(1, 11)]
    steady = [(2, f"2001-01-{d:02}", 8, 0, 0, 0, 0, 0, 0, 50 + d % 2) for d in range(1, 31)]
    (found,) = sites.site_level_shifts(spark, counted("shift", [*rows, *rows, *steady, (3, "2001-01-01", 7, *[-5] * 7)])).collect()
    assert (found.count_point_id, str(found.shift_date)) == (1, "2001-01-06")
    assert found.level_before == pytest.approx(100.6, abs=0.1) and found.level_after == pytest.approx(400.4, abs=0.2)


def test_shifts_of_all_sites(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    days: dict[int, list] = {}
    for site, day, level in duck(data_dir, reference_sql.SITE_DAY_LEVELS_SQL):
        days.setdefault(site, []).append((day, level))
    series = {site: sorted(values) for site, values in days.items()}
    steps = np.concatenate([np.diff([x for _, x in values]) for values in series.values()])
    expected = {
        (site, values[at][0])
        for site, values in series.items()
        for at in level_breaks(np.array([x for _, x in values]), 2 * (steps**2).mean())
    }
    assert {(r.count_point_id, r.shift_date) for r in sites.site_level_shifts(spark, data_dir).collect()} == expected


def test_groups_of_planted_mixes(spark, counted):
    draw = np.random.default_rng(2)
    kinds = np.array([[80, 0, 10, 5, 5, 0], [0, 0, 20, 0, 10, 70], [0, 2, 90, 0, 5, 3], [5, 0, 30, 60, 0, 5]])
    rows = [(n, "2001-01-01", 7, *(kinds[n % 4] * 10 + draw.integers(0, 20, 6)).tolist(), 1) for n in range(80)]
    found = {r.count_point_id: r for r in sites.site_traffic_groups(spark, counted("groups", [*rows, (99, "2001-01-01", 7, *[0] * 7)])).collect()}
    assert len(found) == 80 and {r.group_id for r in found.values()} == {1, 2, 3, 4}
    assert len({(n % 4, r.group_id) for n, r in found.items()}) == 4
    mixes = np.array([found[n].mix for n in range(0, 80, 4)])
    assert [found[n].distance for n in range(0, 80, 4)] == pytest.approx(np.linalg.norm(mixes - mixes.mean(axis=0), axis=1))


def test_fewer_mixes_than_groups(spark, counted):
    rows = [(n, "2001-01-01", 7, n % 3, 1, 0, 0, 0, 0, 0) for n in range(9)]
    found = sites.site_traffic_groups(spark, counted("few", rows)).collect()
    assert len({(r.count_point_id % 3, r.group_id) for r in found}) == 3 and all(r.distance == 0 for r in found)


@pytest.mark.parametrize("growth", [1.0, 1.04, 1.1])
def test_regular_growth_is_continued(growth):
    months = np.arange(24_000, 24_000 + 72)
    values = np.array([(50 + 30 * (m % 12 == 6) + m % 5 * 0) * growth ** ((m - 24_000) // 12) for m in months])
    for target in range(24_048, 24_084):
        known = months <= target - 12
        assert expected_value(months[known], values[known], target) == pytest.approx(values[target - 12 - 24_000] * growth, rel=0.02)


def test_forecasts_beat_last_years_figures(spark, data_root):
    found = forecasts.traffic_forecast(spark, os.path.join(data_root, "sf0.01")).toPandas()
    found["number"] = [month.year * 12 + month.month for month in found.month]
    actual = found.set_index(["region_name", "number"]).actual
    assert not actual.index.has_duplicates
    errors = []
    for row in found.itertuples():
        earlier = actual.get((row.region_name, row.number - 12))
        if row.actual == row.actual and earlier is not None and earlier == earlier:
            errors.append((abs(row.forecast - row.actual), abs(earlier - row.actual)))
    assert len(errors) > 1000
    ours, repeated = np.mean(errors, axis=0)
    assert ours < 0.8 * repeated
    for _, region in found.groupby("region_name"):
        assert region.actual.isna().sum() == 12
        assert (region.forecast.isna() == (region.number < region.number.min() + 12)).all()
