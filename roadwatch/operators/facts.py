"""Assembly of the facts table from counts and matched reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.keys import date_key, java_string_hash, month_of
from roadwatch.operators.counts import explode_slot_values, slot_type_sums, slot_values
from roadwatch.operators.temporal import NEAREST_LIMIT_SECONDS, in_months_near, match_nearest, nearest_in_month, together_by_month
from roadwatch.schemas import FACT_COLUMNS, MEASURES


def _date_id(t: Column) -> Column:
    return date_key(F.date_from_unix_date(F.floor(t / 86400).cast("int")))


def _hour(t: Column) -> Column:
    return F.floor(F.pmod(t, F.lit(86400)) / 3600).cast("int")


def matched_values(values: DataFrame, matches: DataFrame) -> DataFrame:
    """Slot value sets ``(authority, t, <measures>)`` joined to the slot
    matches ``(authority, t, report)``, keeping ``weather_id``.  Both sides
    have one row per slot and neither has a size bound, so this is a
    shuffled hash join, never a broadcast."""
    matched = matches.select("authority", "t", F.col("report.weather_id").alias("weather_id"))
    return values.join(matched.hint("shuffle_hash"), ["authority", "t"])


def fact_rows(joined: DataFrame, by_month: bool = False) -> DataFrame:
    """Facts from matched slot values: one row per distinct value of each
    vehicle type of each matched slot.  With ``by_month`` the facts of a month
    lie together, as the stored table wants them: the slots are shuffled for
    that, as they are far fewer and smaller than their facts."""
    if by_month:
        month = (_date_id(F.col("t")) / 100).cast("int")
        joined = joined.withColumn("month", month).hint("rebalance", "month")
    ids = {
        "local_authority_ons_code": F.col("authority"),
        "weather_id": F.col("weather_id").cast("int"),
        "date_id": _date_id(F.col("t")),
        "hour": _hour(F.col("t")),
    }
    hours = joined.select(*(value.alias(name) for name, value in ids.items()), *MEASURES)
    return explode_slot_values(hours, list(ids)).select(*FACT_COLUMNS)


def facts_by_month(counts: DataFrame, lines: DataFrame, tasks: int) -> DataFrame:
    """Facts from valid count rows and valid log lines, those of a month
    together in a few of ``tasks`` tasks, as the stored table wants them.

    Rows and lines are shuffled once, by month.  Everything else happens within
    the month: the rows of an authority-hour are folded, its first line is its
    report, and the hour takes the nearest report.
    """
    measures = [F.col(m) for m in MEASURES]
    rows = counts.select("authority", "t", month_of(F.col("t")).alias("month"), *measures)
    reports = in_months_near(lines.select("authority", "t", F.struct("line_no", "weather").alias("line")))
    together = together_by_month(rows.unionByName(reports, allowMissingColumns=True), tasks)
    keys = ["month", "share", "authority"]
    # The time comes first, as the rows are sorted for this and it tells them apart soonest.
    hours = together.groupBy("t", *keys).agg(
        F.collect_set(F.when(F.col("line").isNull(), F.struct(*measures))).alias("rows"), F.min("line").alias("line")
    )
    report = F.struct("t", java_string_hash("line.weather").alias("weather_id"))
    matched = nearest_in_month(hours.select(*keys, "t", "rows", F.when(F.col("line").isNotNull(), report).alias("report")), keys)
    values = [F.array_distinct(f"rows.{m}").alias(m) for m in MEASURES]
    return fact_rows(matched.where("nearest IS NOT NULL").select("authority", "t", "nearest.weather_id", *values))


def fact_sums(joined: DataFrame) -> DataFrame:
    """The facts summed per slot and vehicle type: the fact columns with
    ``count`` the sum of the facts' counts (``bigint``) and ``n_facts``
    their number.  Any sum or count of facts over coarser keys equals the
    same over these rows, with a seventh of the rows per slot at most."""
    sums = slot_type_sums(joined, ["authority", "t", "weather_id"])
    return sums.select(
        F.col("authority").alias("local_authority_ons_code"),
        F.col("weather_id").cast("int").alias("weather_id"),
        _date_id(F.col("t")).alias("date_id"),
        _hour(F.col("t")).alias("hour"),
        F.col("vehicle_type_id").cast("int").alias("vehicle_type_id"),
        "count",
        "n_facts",
    )


def build_facts(
    valid_counts: DataFrame,
    reports: DataFrame,
    max_gap_seconds: int | None = NEAREST_LIMIT_SECONDS,
    values: DataFrame | None = None,
    summed: bool = False,
    by_month: bool = False,
) -> DataFrame:
    """Facts from valid count rows and de-duplicated reports.

    The counts are folded to one row per slot (:func:`slot_values`); the
    slots are matched to reports; the matched slots are exploded into facts
    (or, with ``summed``, into per-type sums, :func:`fact_sums`).  ``values``
    may be given pre-computed, for instance materialised, since the match
    reads the slots in several branches.  ``by_month`` is as in
    :func:`fact_rows`.
    """
    if values is None:
        values = slot_values(valid_counts)
    matches = match_nearest(
        values.select("authority", "t"), reports, max_gap_seconds=max_gap_seconds, payload=["weather_id"]
    )
    joined = matched_values(values, matches)
    return fact_sums(joined) if summed else fact_rows(joined, by_month)

