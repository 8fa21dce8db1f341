"""Stored versions of the facts: writers side by side, changes between
versions, and expiry."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest

from roadwatch.plans import versions
from roadwatch.sources import warehouse as stored_tables
from roadwatch.sources.warehouse import Warehouse

FACTS = "local_authority_ons_code string, weather_id int, date_id int, hour int, vehicle_type_id int, count int"


def fact(spark, day: int, count: int, weather: int = 1):
    return spark.createDataFrame([("A", weather, day, 7, 3, count)], FACTS)


@pytest.fixture()
def warehouse(spark):
    return Warehouse(spark, "wh_versions", root=tempfile.mkdtemp(prefix="wh-"))


def counts(frame) -> list[int]:
    return sorted(row["count"] for row in frame.collect())


@pytest.mark.parametrize("second", ["append", "overwrite_partitions"])
@pytest.mark.parametrize("first", ["append", "overwrite_partitions"])
def test_both_writers_rows_stay(spark, warehouse, monkeypatch, first, second):
    """Another writer commits after the first one has chosen its number."""
    warehouse.append("facts", fact(spark, 20060301, 1))
    claim, waiting = Warehouse._claim, [second]

    def interrupted(self, path, content):
        if waiting:
            getattr(self, waiting.pop())("facts", fact(spark, 20060501, 2))
        return claim(self, path, content)

    monkeypatch.setattr(Warehouse, "_claim", interrupted)
    getattr(warehouse, first)("facts", fact(spark, 20060401, 3))
    assert counts(warehouse.read("facts")) == [1, 2, 3]
    assert warehouse.versions("facts") == [1, 2, 3]


def test_claims_through_the_common_file_interface(spark, warehouse, monkeypatch):
    """File systems other than local disks refuse a rename to a taken name."""

    class Remote:
        def __init__(self, fs):
            self.fs = fs

        def getScheme(self):
            return "other"

        def __getattr__(self, name):
            return getattr(self.fs, name)

    files = Warehouse._files
    monkeypatch.setattr(Warehouse, "_files", lambda self, path: (Remote(files(self, path)[0]), files(self, path)[1]))
    path = f"{warehouse.root}/claims/1.json"
    assert warehouse._claim(path, "first") and not warehouse._claim(path, "second")
    with open(path, encoding="utf-8") as file:
        assert file.read() == "first"
    assert [name for name in os.listdir(f"{warehouse.root}/claims") if not name.startswith(".")] == ["1.json"]


def test_expiry_spares_kept_rows_and_running_writes(spark, warehouse, monkeypatch):
    warehouse.append("facts", fact(spark, 20060301, 1))
    warehouse.append("facts", fact(spark, 20060401, 2))
    warehouse.overwrite_partitions("facts", fact(spark, 20060301, 3))
    running = warehouse._stored("facts", warehouse._writer("facts", fact(spark, 20060501, 4)))
    before = {n: counts(warehouse.read("facts", n)) for n in warehouse.versions("facts")}
    assert before == {1: [1], 2: [1, 2], 3: [2, 3]}

    assert warehouse.expire("facts", keep=4) == [] and warehouse.versions("facts") == [1, 2, 3]
    assert warehouse.expire("facts", keep=1) == []
    assert warehouse.versions("facts") == [3] and counts(warehouse.read("facts", 3)) == [2, 3]
    with pytest.raises(ValueError):
        warehouse.read("facts", 1)
    with pytest.raises(ValueError):
        warehouse.expire("facts", keep=0)
    months = {name for _, folders, _ in os.walk(warehouse.path("facts")) for name in folders if name.startswith("month")}
    assert months == {"month_id=200603", "month_id=200604", "month_id=200605"}

    warehouse._commit("facts", lambda version: version | running)
    assert counts(warehouse.read("facts")) == [2, 3, 4]


def test_expiry_names_what_other_processes_wrote(spark, warehouse, monkeypatch):
    warehouse.overwrite("facts", fact(spark, 20060301, 1))
    warehouse.overwrite("facts", fact(spark, 20060301, 2))
    monkeypatch.setattr(stored_tables, "_WRITTEN", set())
    left = warehouse.expire("facts", keep=1)
    assert len(left) == 1 and os.path.isdir(left[0]) and warehouse.expire("facts", keep=1) == left
    assert counts(warehouse.read("facts")) == [2]


def test_changes_between_versions(spark, warehouse):
    rows = [("A", 1, 20060301, 7, 3, 10), ("A", 1, 20060301, 8, 3, 11), ("A", 1, 20060401, 7, 3, 12), ("A", None, 20060501, 7, 3, 13)]
    warehouse.overwrite("facts", spark.createDataFrame(rows, FACTS))
    later = [("A", 2, 20060301, 7, 3, 10), ("A", 1, 20060301, 9, 3, 11)]
    warehouse.overwrite_partitions("facts", spark.createDataFrame(later, FACTS))
    found = {tuple(row)[1:] for row in versions.changes(warehouse, 1, 2).collect()}
    assert found == {
        (20060301, 7, 3, 10, "update", 1, 2),
        (20060301, 8, 3, 11, "delete", 1, None),
        (20060301, 9, 3, 11, "insert", None, 1),
    }
    assert versions.changes(warehouse, 2, 2).isEmpty()
    # Months that no write touched are not read.
    assert {row.date_id for rows in warehouse.changed_rows("facts", 1, 2) for row in rows.collect()} == {20060301}


def facts_in_sql(data_dir: str, counts_condition: str, lines_condition: str) -> Counter:
    """The facts by plain SQL over the rows that meet the conditions."""
    import duckdb

    from roadwatch.plans import reference_sql

    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table, condition in (("traffic_counts", counts_condition), ("weather_log", lines_condition)):
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet' WHERE {condition}")
    return Counter(connection.execute(reference_sql.LOAD_FACTS_SQL).fetchall())


def test_change_feed_turns_the_old_version_into_the_new(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    early = "received_at <= TIMESTAMP '2012-01-01'"
    old = facts_in_sql(data_dir, early, early)
    new = facts_in_sql(data_dir, "NOT (received_at >= TIMESTAMP '2010-04-01' AND received_at < TIMESTAMP '2010-07-01')", "true")
    found = versions.facts_change_feed(spark, data_dir).collect()
    kinds = Counter(row.change for row in found)
    assert kinds["insert"] and kinds["delete"]
    for row in found:
        authority, day, hour, kind, count, change, before, after = row
        if change != "insert":
            old[authority, before, day, hour, kind, count] -= 1
        if change != "delete":
            old[authority, after, day, hour, kind, count] += 1
    assert +old == new and min(old.values()) == 0


def test_expired_versions_of_the_facts(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    rows = {row.version: row for row in versions.warehouse_expire_versions(spark, data_dir, keep=2).collect()}
    assert [rows[n].kept for n in (1, 2, 3, 4)] == [False, False, True, True]
    assert rows[1].fact_count is None and rows[2].total_count is None
    for version, condition in ((3, "received_at <= TIMESTAMP '2015-01-01'"), (4, "true")):
        expected = facts_in_sql(data_dir, condition, condition)
        assert rows[version].fact_count == expected.total()
        assert rows[version].total_count == sum(fact[5] * n for fact, n in expected.items())
