"""Jobs that bring late-arriving rows into the facts."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.keys import epoch_seconds_to_ts
from roadwatch.operators.counts import count_slots
from roadwatch.operators.facts import facts_by_month
from roadwatch.operators.merge import rows_of_months, touched_months
from roadwatch.operators.reports import dedupe_reports
from roadwatch.operators.temporal import match_nearest
from roadwatch.plans import common
from roadwatch.plans.loads import load_weathers_dim
from roadwatch.sources.tables import tasks_for
from roadwatch.sources.warehouse import Warehouse

DEFAULT_CUTOFF = datetime(2012, 1, 1, tzinfo=timezone.utc)


def _cutoff_column(cutoff: datetime):
    return F.timestamp_seconds(F.lit(int(cutoff.timestamp())))


@common.job
def facts_incremental_merge(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Loads facts from the rows received up to ``cutoff``, then merges the
    rows received later into the same table, rewriting only the months they
    touch.  The merged table equals a full load over all rows."""
    wh = Warehouse(spark)
    late = F.col("received_at") > _cutoff_column(cutoff)
    counts = common.received_counts(spark, data_dir)
    tasks = tasks_for(counts)
    parsed = common.parsed_log(spark, data_dir).where(F.col("reason").isNull())

    load_weathers_dim(spark, data_dir)
    common.write_count_quarantine(spark, data_dir)
    common.write_line_quarantine(spark, data_dir)
    first = wh.overwrite("facts", facts_by_month(counts.where(~late), parsed.where(~late), tasks), by_month=True)

    months = touched_months(counts.where(late), parsed.where(late))
    merged = wh.overwrite_partitions(
        "facts", facts_by_month(*rows_of_months(counts, parsed, months), tasks), months, by_month=True
    )
    return first.where(~(F.col("date_id") / 100).cast("int").isin(months)).unionByName(merged)


@common.job
def late_report_restatement(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Slots received by ``cutoff`` whose weather changes once the reports
    logged after it are included (nulls count as values)."""
    cut = _cutoff_column(cutoff)
    counts = common.valid_counts(spark, data_dir).where(F.col("received_at") <= cut)
    slots = count_slots(counts)
    parsed = common.parsed_log(spark, data_dir).where(F.col("reason").isNull())
    early = dedupe_reports(parsed.where(F.col("received_at") <= cut).select("line_no", "authority", "t", "weather"))
    final = common.reports(spark, data_dir)
    e = match_nearest(slots, early).select("authority", "t", F.col("report.weather_id").alias("early_weather_id"))
    f = match_nearest(slots, final).select("authority", "t", F.col("report.weather_id").alias("final_weather_id"))
    out = slots.join(e, ["authority", "t"], "left").join(f, ["authority", "t"], "left")
    return out.where(~F.col("early_weather_id").eqNullSafe(F.col("final_weather_id"))).select(
        "authority", epoch_seconds_to_ts("t").alias("count_ts"), "early_weather_id", "final_weather_id"
    )
