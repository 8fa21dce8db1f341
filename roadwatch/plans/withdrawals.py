"""Taking faulty deliveries of count rows back out of the facts."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators.facts import facts_by_month
from roadwatch.operators.merge import rows_of_months, touched_months
from roadwatch.plans import common
from roadwatch.plans.loads import load_facts
from roadwatch.sources.tables import read_source, tasks_for
from roadwatch.sources.warehouse import Warehouse

DELIVERY = (datetime(2010, 4, 1, tzinfo=timezone.utc), datetime(2010, 7, 1, tzinfo=timezone.utc))


def withdraw_counts(
    warehouse: Warehouse, facts: DataFrame, withdrawn: DataFrame, remaining: DataFrame, lines: DataFrame, tasks: int
) -> DataFrame:
    """Removes from the stored ``facts`` those that only ``withdrawn`` count
    rows gave, and returns the table after that.  The months of these rows are
    computed again from the ``remaining`` ones and the log ``lines``; the others
    are not touched."""
    months = touched_months(withdrawn, lines.limit(0))
    if not months:
        return facts
    rewritten = warehouse.overwrite_partitions(
        "facts", facts_by_month(*rows_of_months(remaining, lines, months), tasks), months, by_month=True
    )
    return facts.where(~(F.col("date_id") / 100).cast("int").isin(months)).unionByName(rewritten)


@common.job
def facts_withdraw_delivery(
    spark: SparkSession, data_dir: str, start: datetime = DELIVERY[0], end: datetime = DELIVERY[1]
) -> DataFrame:
    """Loads the facts, then withdraws the count rows received from ``start``
    until before ``end``.  Facts that other rows also give stay, so the table
    equals a load without the withdrawn rows."""
    facts = load_facts(spark, data_dir)
    counts = common.count_rows(spark, data_dir).where(F.col("valid"))
    at = F.unix_micros("received_at")
    faulty = (at >= int(start.timestamp() * 1_000_000)) & (at < int(end.timestamp() * 1_000_000))
    tasks = tasks_for(read_source(spark, data_dir, "traffic_counts"))
    lines = common.valid_lines(spark, data_dir)
    return withdraw_counts(Warehouse(spark), facts, counts.where(faulty), counts.where(~faulty), lines, tasks)
