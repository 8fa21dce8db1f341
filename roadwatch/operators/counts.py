"""Count rows: binding, validation, quarantine and the sevenfold unpivot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.keys import epoch_seconds_to_ts
from roadwatch.functions.parsing import count_day, count_timestamp_seconds
from roadwatch.schemas import MEASURES, VEHICLE_TYPES


def prepare_count_rows(raw: DataFrame) -> DataFrame:
    """Gives every raw count row its authority, count time and validity.

    ``authority`` is the misspelt ``local_authoirty_ons_code`` column, else
    the correctly spelt one; ``t`` is the count time in epoch seconds and
    ``count_ts`` the same as a timestamp; ``valid`` is true when authority,
    time and all seven measures are present.  ``reason`` is the first
    failing check (authority, date, hour, measure) for invalid rows.
    Other input columns pass through.

    The day is parsed in its own projection, and ``valid`` refers to it
    only once, so a filter on ``valid`` that the optimizer pushes towards
    the scan parses each date once.
    """
    cols = raw.columns
    present = set(cols)
    misspelt = F.col("local_authoirty_ons_code") if "local_authoirty_ons_code" in present else F.lit(None)
    correct = F.col("local_authority_ons_code") if "local_authority_ons_code" in present else F.lit(None)
    authority = F.coalesce(misspelt.cast("string"), correct.cast("string"))
    dated = raw.select(*cols, authority.alias("authority"), count_day(F.col("count_date")).alias("_day"))
    measures_ok = F.lit(True)
    for m in MEASURES:
        measures_ok = measures_ok & F.col(m).isNotNull()
    hour_ok = F.coalesce(F.col("hour").between(0, 23), F.lit(False))
    valid = F.col("authority").isNotNull() & F.col("_day").isNotNull() & hour_ok & measures_ok
    reason = (
        F.when(F.col("authority").isNull(), F.lit("authority"))
        .when(F.col("_day").isNull(), F.lit("date"))
        .when(~hour_ok, F.lit("hour"))
        .when(~measures_ok, F.lit("measure"))
    )
    t = count_timestamp_seconds(F.col("_day"), F.col("hour"))
    return dated.select(
        *cols,
        "authority",
        t.alias("t"),
        epoch_seconds_to_ts(t).alias("count_ts"),
        reason.alias("reason"),
        valid.alias("valid"),
    )


def valid_count_rows(raw: DataFrame) -> DataFrame:
    """Rows of ``prepare_count_rows`` that can be loaded."""
    return prepare_count_rows(raw).where(F.col("valid"))


def unpivot_measures(rows: DataFrame, ids: list[str]) -> DataFrame:
    """Seven rows per input row: ``(*ids, vehicle_type_id, count)`` for
    vehicle types 1-7, zeros kept.  A ``stack`` generator, so the rows are
    produced inside the same code-generated stage as the scan."""
    pairs = ", ".join(f"{tid}, `{name}`" for tid, name in VEHICLE_TYPES)
    return rows.select(
        *ids,
        F.expr(f"stack({len(VEHICLE_TYPES)}, {pairs}) as (vehicle_type_id, count)"),
    ).withColumn("vehicle_type_id", F.col("vehicle_type_id").cast("int"))


def count_slots(valid: DataFrame) -> DataFrame:
    """Distinct counted authority-hours ``(authority, t)``.  A plain
    aggregate: partial aggregation collapses repeats before the shuffle."""
    return valid.select("authority", "t").distinct()


def slot_values(valid: DataFrame, *also: str) -> DataFrame:
    """Per counted authority-hour ``(authority, t)``, the sorted distinct
    values of each of the seven measures (one array column per measure);
    with further columns, per hour and value of these.

    This is the fact grain folded by slot: the facts of a slot are exactly
    its (vehicle type, value) pairs.  One aggregation keyed by the slot,
    with a map-side partial set, replaces a distinct over seven times as many
    unpivoted rows; a slot's set is bounded by the number of distinct
    rows of measures, however many repeats feed it.
    """
    rows = valid.groupBy("authority", "t", *also).agg(F.collect_set(F.struct(*MEASURES)).alias("_rows"))
    return rows.select("authority", "t", *also, *(F.sort_array(F.array_distinct(f"_rows.{m}")).alias(m) for m in MEASURES))


def merged_slot_values(parts: DataFrame) -> DataFrame:
    """Slot values of several loads as one row per slot, the same as
    :func:`slot_values` gives over the count rows of all of them."""
    return parts.groupBy("authority", "t").agg(
        *[F.sort_array(F.array_distinct(F.flatten(F.collect_list(m)))).alias(m) for m in MEASURES]
    )


def explode_slot_values(values: DataFrame, ids: list[str]) -> DataFrame:
    """One row ``(*ids, vehicle_type_id, count)`` per distinct value of each
    measure of each slot row."""
    types = F.array(*[F.struct(F.lit(tid).alias("vehicle_type_id"), F.col(name).alias("_values")) for tid, name in VEHICLE_TYPES])
    return values.select(*ids, F.inline(types)).select(*ids, "vehicle_type_id", F.explode("_values").alias("count"))


def slot_type_sums(values: DataFrame, ids: list[str]) -> DataFrame:
    """One row ``(*ids, vehicle_type_id, count, n_facts)`` per slot row and
    vehicle type: the sum of the type's distinct values and how many there
    are (types without values are left out).  Sums over facts can start
    from these rows instead of the facts themselves."""
    rows = F.array(
        *[
            F.struct(
                F.lit(tid).alias("vehicle_type_id"),
                F.aggregate(F.col(name), F.lit(0).cast("long"), lambda acc, x: acc + x.cast("long")).alias("count"),
                F.size(F.col(name)).cast("long").alias("n_facts"),
            )
            for tid, name in VEHICLE_TYPES
        ]
    )
    return values.select(*ids, F.inline(rows)).where(F.col("n_facts") > 0)


def fact_candidates(valid: DataFrame) -> DataFrame:
    """Distinct ``(authority, t, vehicle_type_id, count)`` with ``n_rows``,
    the number of unpivoted rows behind each: the fact grain.  Equal values
    from different sites, directions or repeated rows collapse."""
    long = unpivot_measures(valid, ["authority", "t"])
    return long.groupBy("authority", "t", "vehicle_type_id", "count").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
