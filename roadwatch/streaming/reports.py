"""Streaming parse and de-duplication of the weather log.

Lines are parsed as they arrive; invalid lines go to a quarantine
changelog.  Reports are de-duplicated by a stateful streaming aggregation on
``(authority, t)``: the state keeps the lowest line number with its label
and the number of lines, so a later line for a time already seen never
replaces the first.  Each batch's updated keys go to the reports changelog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadwatch.operators.reports import parse_log_lines
from roadwatch.streaming.changelog import write_batch

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("authority", T.StringType()),
        T.StructField("t", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("weather", T.StringType()),
        T.StructField("n_lines", T.LongType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def deduplicated_reports(lines: DataFrame) -> DataFrame:
    """Streaming aggregate: one row per ``(authority, t)`` with the first
    line's number and label and the number of lines."""
    parsed = parse_log_lines(lines).where(F.col("reason").isNull())
    return (
        parsed.groupBy("authority", "t")
        .agg(F.min(F.struct("line_no", "weather")).alias("_first"), F.count(F.lit(1)).alias("n_lines"))
        .select("authority", "t", F.col("_first.line_no").alias("line_no"), F.col("_first.weather").alias("weather"), "n_lines")
    )


def report_stream_query(
    lines: DataFrame,
    checkpoint_location: str,
    reports_path: str,
    quarantine_path: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Starts the report streams over the streaming ``lines`` frame
    (columns ``line_no``, ``value``): updated reports go to ``reports_path``
    and rejected lines to ``quarantine_path``, one folder per batch.
    Returns the two running queries."""
    rejected = parse_log_lines(lines).where(F.col("reason").isNotNull()).select("line_no", "value", "reason")

    def sink_reports(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, reports_path, batch_id)

    def sink_rejected(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, quarantine_path, batch_id)

    writers = [
        deduplicated_reports(lines)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint_location.rstrip('/')}/reports")
        .foreachBatch(sink_reports),
        rejected.writeStream.outputMode("append")
        .option("checkpointLocation", f"{checkpoint_location.rstrip('/')}/quarantine")
        .foreachBatch(sink_rejected),
    ]
    if available_now:
        writers = [w.trigger(availableNow=True) for w in writers]
    return [w.start() for w in writers]
