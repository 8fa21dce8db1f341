"""Tasks that group count rows get no larger when the table grows."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from roadwatch.plans import common, comparisons, completion
from roadwatch.schemas import FACT_COLUMNS, MEASURES
from roadwatch.sources import tables
from roadwatch.sources.warehouse import Warehouse

N_ROWS = 6000


@pytest.fixture
def rows_per_task(monkeypatch) -> int:
    monkeypatch.setattr(tables, "TASK_ROWS", 300)
    return 300


@pytest.fixture(scope="module")
def counts_folder(spark, tmp_path_factory) -> str:
    """Count rows of 70 sites in 7 authorities."""
    folder = str(tmp_path_factory.mktemp("counts"))
    day = F.date_add(F.lit("2005-01-01"), F.floor(F.col("id") / 700).cast("int"))
    spark.range(N_ROWS).select(
        (F.col("id") % 70).alias("count_point_id"),
        F.concat(F.lit("A"), F.col("id") % 7).alias("local_authoirty_ons_code"),
        F.concat(day.cast("string"), F.lit(" 00:00:00")).alias("count_date"),
        (F.col("id") % 24).cast("int").alias("hour"),
        *(F.col("id").cast("int").alias(name) for name in MEASURES),
        F.lit("N").alias("direction_of_travel"),
        F.lit("A1").alias("road_name"),
        F.lit("Scotland").alias("shard"),
        F.timestamp_seconds(F.lit(1_200_000_000)).alias("received_at"),
    ).write.parquet(f"{folder}/traffic_counts.parquet")
    return folder


def test_rows_with_equal_keys_share_a_partition(spark, rows_per_task):
    rows = spark.range(3000).select((F.col("id") % 70).alias("site"), "id")
    found = tables.gathered(rows, rows, "site").withColumn("part", F.spark_partition_id())
    assert found.count() == 3000
    assert found.groupBy("site").agg(F.count_distinct("part").alias("n")).where("n <> 1").count() == 0


def plan(rows, stage: str) -> str:
    return getattr(rows._jdf.queryExecution(), stage)().toString()


def test_chosen_columns_of_distinct_rows(spark, tmp_path):
    def row(site: int, road: str | None, other: str | None, motor: int | None = 5) -> tuple:
        return (site, "A1", "2005-01-01 00:00:00", 7, *(motor for _ in MEASURES), road, other)

    # The last two are the same row; the two before differ only in which column is missing; one is not valid.
    rows = [row(1, "A1", "N"), row(1, "A2", "N"), row(1, None, "N"), row(1, "N", None), row(2, "A1", "N", None), row(1, "A1", "N")]
    schema = f"count_point_id int, local_authoirty_ons_code string, count_date string, hour int, {', '.join(f'{m} int' for m in MEASURES)}"
    spark.createDataFrame(rows, f"{schema}, road_name string, direction_of_travel string").write.parquet(f"{tmp_path}/traffic_counts.parquet")
    found = comparisons.distinct_counts(spark, str(tmp_path), "hour", "all_motor_vehicles")
    assert [tuple(one) for one in found.collect()] == [(1, 7, 5)] * 4
    assert "road_name" not in plan(found, "optimizedPlan").split("Repartition")[0]


def test_completing_days_shuffles_the_counts_once(spark, counts_folder):
    # One shuffle by day, and one for the sums of each hour of the day.
    assert plan(completion.complete_count_days(spark, counts_folder), "executedPlan").count("Exchange hashpartitioning") == 2


@pytest.fixture(scope="module")
def logged_folder(spark, counts_folder) -> str:
    """The count rows with a few made-up weather lines."""
    text = "Report 1 filed for A1 on 2/1/2005 at 04:30 ; station observer noted conditions as: Clear"
    lines = spark.createDataFrame([(n, text) for n in range(3)], "line_no bigint, value string")
    lines.withColumn("received_at", F.timestamp_seconds(F.lit(1_200_000_000))).write.parquet(f"{counts_folder}/weather_log.parquet")
    return counts_folder


def test_facts_for_storing_shuffle_the_counts_once(spark, logged_folder):
    facts = common.facts(spark, logged_folder, by_month=True)
    assert plan(facts, "executedPlan").count("Exchange") == 1
    assert facts.exceptAll(common.facts(spark, logged_folder)).isEmpty() and facts.count() == common.facts(spark, logged_folder).count() > 0


def test_hours_are_told_apart_by_time_first(spark, logged_folder):
    # Folding sorts the rows by these keys; the months and authorities of a task hardly differ.
    assert "ObjectHashAggregate(keys=[t#" in plan(common.facts(spark, logged_folder, by_month=True), "executedPlan")


def test_weather_effect_shuffles_the_counts_by_month_and_by_site(spark, logged_folder):
    # The third shuffle takes one row per weather and task.
    found = comparisons.weather_effect_on_traffic(spark, logged_folder)
    assert plan(found, "executedPlan").count("Exchange hashpartitioning") == 3


def test_traffic_index_shuffles_road_classes_not_names(spark, counts_folder):
    found = comparisons.like_for_like_traffic_index(spark, counts_folder)
    assert "road_name" not in plan(found, "optimizedPlan").split("Repartition")[0]
    shuffled = plan(found, "optimizedPlan").split("RepartitionByExpression")[1].splitlines()[1]
    assert "road_class" in shuffled


def test_storing_facts_sorts_no_rows_and_leaves_the_setting(spark, tmp_path, monkeypatch):
    setting, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    before, save = spark.conf.get(setting, None), DataFrameWriter.save
    monkeypatch.setattr(DataFrameWriter, "save", lambda *args: (seen.append(int(spark.conf.get(setting))), save(*args)))
    facts = spark.range(60).selectExpr("'A1' a", "1 w", "20040001 + 100 * (1 + id % 12) d", "7 h", "1 v", "id c").toDF(*FACT_COLUMNS)
    stored = Warehouse(spark, "unsorted", root=str(tmp_path / "store")).overwrite("facts", facts)
    assert stored.count() == 60
    assert seen[0] > 0
    assert spark.conf.get(setting, None) == before
