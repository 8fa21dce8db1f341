"""Nearest-in-time matching of counted hours to weather reports.

The core is :func:`asof_neighbours`, an exact as-of lookup that gives every
probe row its previous and next event of the same key, with no distance
limit, and without a range join.

Scale design.  A window partitioned by the key alone would put all rows of
a hot key (one authority holds about a tenth of the data) into one task.
Instead time is cut into fixed bins and the window runs per ``(key, bin)``.
What a bin cannot see, the last event of every earlier bin and the first
of every later one, is carried in from a per-bin summary: one row per
``(key, bin)``, ordered by a window over bins only (its size grows with the
time span, not with the data).  Probes and events are unioned, sorted once
per direction inside each bin, and the previous / next event is the last
non-null event seen, so no pair of rows is ever formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.config import materialize
from roadwatch.functions.keys import month_of
from roadwatch.operators.ordering import in_ranges, with_total_before

HOUR = 3600
DAY = 86400
DEFAULT_BIN_SECONDS = 7 * DAY
NEAREST_LIMIT_SECONDS = 48 * HOUR
CLOSEST_LIMIT_SECONDS = 5 * DAY
#: A calendar of some decades has a few hundred months; with more tasks than this, several share a month.
TASKS_BY_MONTH = 100


def asof_neighbours(
    probes: DataFrame,
    events: DataFrame,
    keys: list[str],
    time_col: str,
    payload: list[str],
    prev_inclusive: bool = True,
    next_inclusive: bool = False,
    bin_width: int = DEFAULT_BIN_SECONDS,
) -> DataFrame:
    """Adds ``prev`` and ``next`` struct columns to ``probes``.

    ``prev`` is the event of the same ``keys`` with the greatest
    ``time_col`` before the probe's (or equal, with ``prev_inclusive``);
    ``next`` the one with the least time after it (or equal, with
    ``next_inclusive``).  Each struct holds ``t`` (the event time) and the
    ``payload`` columns; it is null when there is no such event.  Times are
    numbers (epoch seconds, or any ordinal such as a line number); events
    should have at most one row per key and time.
    """
    probe_cols = probes.columns
    time_type = probes.schema[time_col].dataType
    ev = F.struct(F.col(time_col).alias("t"), *[F.col(c) for c in payload])
    ev_type = events.select(ev.alias("e")).schema["e"].dataType

    def binned(df: DataFrame) -> Column:
        return F.floor(F.col(time_col) / F.lit(bin_width))

    ev_rows = events.select(*keys, F.col(time_col).alias("_t"), binned(events).alias("_bin"), ev.alias("_ev"))

    # Per-bin summary (last and first event, and whether probes fall in the
    # bin) in one aggregation over events and probe bins, partially
    # aggregated before its shuffle; then the carry-in from other bins.
    event_bins = ev_rows.select(
        *keys, "_bin", F.col("_ev").alias("_last"), F.col("_ev").alias("_first"), F.lit(0).alias("_hp")
    )
    probe_bins = probes.select(
        *keys,
        binned(probes).alias("_bin"),
        F.lit(None).cast(ev_type).alias("_last"),
        F.lit(None).cast(ev_type).alias("_first"),
        F.lit(1).alias("_hp"),
    )
    skeleton = (
        event_bins.unionByName(probe_bins)
        .groupBy(*keys, "_bin")
        .agg(F.max("_last").alias("_last"), F.min("_first").alias("_first"), F.max("_hp").alias("_hp"))
    )
    by_key = Window.partitionBy(*keys) if keys else Window.partitionBy()
    before = by_key.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    after = by_key.orderBy(F.col("_bin").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carries = (
        skeleton.select(
            *keys,
            "_bin",
            "_hp",
            F.last("_last", ignorenulls=True).over(before).alias("_cprev"),
            F.last("_first", ignorenulls=True).over(after).alias("_cnext"),
        )
        .where(F.col("_hp") == 1)
        .select(*keys, "_bin", F.explode(F.array("_cprev", "_cnext")).alias("_ev"))
        .where(F.col("_ev").isNotNull())
        .select(*keys, F.col("_ev.t").alias("_t"), "_bin", "_ev")
    )

    # Tie order inside a bin: at equal times an event precedes the probe in
    # the ascending pass when it may be the previous event, and in the
    # descending pass when it may be the next one.
    is_probe = F.col("_probe").isNotNull()
    order_asc = F.when(is_probe, 1).otherwise(0 if prev_inclusive else 2)
    order_desc = F.when(is_probe, 1).otherwise(0 if next_inclusive else 2)
    # Keys and time are in the row already; the struct holds the rest of the probe.
    rest = [c for c in probe_cols if c not in keys and c != time_col]
    probe_struct = F.struct(F.lit(True).alias("is_probe"), *[F.col(c) for c in rest])
    probe_type = probes.select(probe_struct.alias("p")).schema["p"].dataType

    probe_rows = probes.select(
        *keys,
        F.col(time_col).alias("_t"),
        binned(probes).alias("_bin"),
        F.lit(None).cast(ev_type).alias("_ev"),
        probe_struct.alias("_probe"),
    )
    event_rows = ev_rows.unionByName(carries).select(
        *keys,
        "_t",
        "_bin",
        "_ev",
        F.lit(None).cast(probe_type).alias("_probe"),
    )
    allrows = probe_rows.unionByName(event_rows)
    part = Window.partitionBy(*keys, "_bin")
    asc = part.orderBy("_t", order_asc).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    desc = part.orderBy(F.col("_t").desc(), order_desc).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        allrows.select(
            *keys,
            F.col("_t").cast(time_type).alias(time_col),
            "_probe",
            F.last("_ev", ignorenulls=True).over(asc).alias("prev"),
            F.last("_ev", ignorenulls=True).over(desc).alias("next"),
        )
        .where(is_probe)
        .select(*[F.col(f"_probe.{c}").alias(c) if c in rest else F.col(c) for c in probe_cols], "prev", "next")
    )


def report_neighbours(reports: DataFrame, bin_width: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Adds ``prev_t`` and ``next_t`` (epoch seconds) and the previous
    report's label ``prev_weather`` to de-duplicated reports, in time order
    per authority."""
    out = asof_neighbours(
        reports,
        reports.select("authority", "t", "weather"),
        ["authority"],
        "t",
        ["weather"],
        prev_inclusive=False,
        next_inclusive=False,
        bin_width=bin_width,
    )
    return out.select(
        *reports.columns,
        F.col("prev.t").alias("prev_t"),
        F.col("next.t").alias("next_t"),
        F.col("prev.weather").alias("prev_weather"),
    )


def _midpoint_ms(a_sec: Column, b_sec: Column) -> Column:
    """Mean of two epoch-second times in epoch milliseconds, rounded down."""
    return F.floor((a_sec * 1000 + b_sec * 1000) / 2).cast("long")


def with_report_ends(reports: DataFrame) -> DataFrame:
    """Adds ``is_end``: the report is its authority's first or last.  The
    per-authority bounds have one row per authority; once they are
    computed, adaptive execution knows their size and chooses the join."""
    bounds = reports.groupBy("authority").agg(F.min("t").alias("_first_t"), F.max("t").alias("_last_t"))
    return reports.join(bounds, "authority").select(
        *reports.columns,
        ((F.col("t") == F.col("_first_t")) | (F.col("t") == F.col("_last_t"))).alias("is_end"),
    )


_PAYLOAD = ["line_no", "weather", "weather_id", "n_lines"]


def bracket_slots(
    slots: DataFrame,
    reports: DataFrame,
    with_ends: bool = False,
    bin_width: int = DEFAULT_BIN_SECONDS,
    payload: Sequence[str] = _PAYLOAD,
) -> DataFrame:
    """Each slot ``(authority, t, ...)`` with ``prev`` (latest report at or
    before t) and ``next`` (earliest report after t) of its authority.
    ``reports`` are de-duplicated reports, of which ``payload`` is kept."""
    payload = list(payload)
    if with_ends:
        reports = with_report_ends(reports)
        payload.append("is_end")
    return asof_neighbours(
        slots,
        reports.select("authority", "t", *payload),
        ["authority"],
        "t",
        payload,
        prev_inclusive=True,
        next_inclusive=False,
        bin_width=bin_width,
    )


def _pick(bracketed: DataFrame, take_next: Column) -> DataFrame:
    chosen = F.when(take_next, F.col("next")).otherwise(F.col("prev"))
    return bracketed.withColumn("report", chosen).drop("prev", "next")


def match_nearest(
    slots: DataFrame,
    reports: DataFrame,
    max_gap_seconds: int | None = NEAREST_LIMIT_SECONDS,
    bin_width: int = DEFAULT_BIN_SECONDS,
    payload: Sequence[str] = _PAYLOAD,
) -> DataFrame:
    """Slots with ``report``: the report of their authority nearest in time,
    an exact tie going to the later one.  With ``max_gap_seconds``, only
    slots whose distance is strictly under it are kept; with ``None`` every
    slot whose authority has a report is kept.  ``payload`` names the columns
    that ``report`` holds beside its time; fewer mean less to shuffle."""
    b = bracket_slots(slots, reports, bin_width=bin_width, payload=payload)
    t = F.col("t")
    d_prev = t - F.col("prev.t")
    d_next = F.col("next.t") - t
    take_next = F.col("next").isNotNull() & (F.col("prev").isNull() | (d_next <= d_prev))
    out = _pick(b, take_next).where(F.col("report").isNotNull())
    if max_gap_seconds is not None:
        out = out.where(F.abs(t - F.col("report.t")) < max_gap_seconds)
    return out


def months_near(t: Column) -> list[Column]:
    """The one or two months with hours within the distance limit of a report,
    as two columns: the limit is far shorter than a month."""
    return [month_of(t - NEAREST_LIMIT_SECONDS), month_of(t + NEAREST_LIMIT_SECONDS)]


def in_months_near(reports: DataFrame) -> DataFrame:
    """Each report once in every month with hours that it can match, as
    ``month``.  Then all that an hour can match lies in the hour's own month."""
    return reports.withColumn("month", F.explode(F.array_distinct(F.array(*months_near(F.col("t"))))))


def together_by_month(rows: DataFrame, tasks: int) -> DataFrame:
    """``rows`` shuffled over ``tasks`` tasks by ``month``, and with many tasks
    also by a ``share`` of the authorities, as one month is then too much."""
    share = F.pmod(F.xxhash64("authority"), F.lit(tasks // TASKS_BY_MONTH + 1))
    return rows.withColumn("share", share).repartition(tasks, "month", "share")


def nearest_in_month(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds to every row the report of its ``keys`` nearest to its time ``t``,
    as ``nearest``: ties go to the later one, and it is null unless the distance
    is under the limit.  ``report``, a struct with the time ``t``, is null in
    rows that bring none.  With the month among the keys and the reports from
    ``in_months_near``, one sort within the month finds both neighbours."""
    window = f"IGNORE NULLS OVER (PARTITION BY {', '.join(keys)} ORDER BY t, report IS NULL)"
    found = moments.select(
        "*", F.coalesce("report", F.expr(f"lag(report) {window}")).alias("_prev"), F.expr(f"lead(report) {window}").alias("_next")
    )
    t = F.col("t")
    later = F.col("_prev").isNull() | (F.col("_next.t") - t <= t - F.col("_prev.t"))
    chosen = found.withColumn("nearest", F.when(later & F.col("_next").isNotNull(), F.col("_next")).otherwise(F.col("_prev")))
    near = F.abs(t - F.col("nearest.t")) < NEAREST_LIMIT_SECONDS
    return chosen.withColumn("nearest", F.when(near, F.col("nearest"))).drop("_prev", "_next")


def classify_nearest(
    slots: DataFrame,
    reports: DataFrame,
    max_gap_seconds: int = NEAREST_LIMIT_SECONDS,
    bin_width: int = DEFAULT_BIN_SECONDS,
) -> DataFrame:
    """Every slot with ``report`` (nearest, ties to the later, null when none
    lies under ``max_gap_seconds``) and ``reason``: null when matched,
    ``no_reports`` when the authority has no report, else ``too_far``."""
    b = bracket_slots(slots, reports, bin_width=bin_width)
    t = F.col("t")
    d_prev = t - F.col("prev.t")
    d_next = F.col("next.t") - t
    take_next = F.col("next").isNotNull() & (F.col("prev").isNull() | (d_next <= d_prev))
    no_reports = F.col("prev").isNull() & F.col("next").isNull()
    picked = _pick(b.withColumn("_none", no_reports), take_next)
    near = F.abs(t - F.col("report.t")) < max_gap_seconds
    return picked.select(
        *[c for c in picked.columns if c not in ("report", "_none")],
        F.when(near, F.col("report")).alias("report"),
        F.when(F.col("_none"), F.lit("no_reports"))
        .when(~F.coalesce(near, F.lit(False)), F.lit("too_far"))
        .alias("reason"),
    )


def match_closest(
    slots: DataFrame,
    reports: DataFrame,
    max_gap_seconds: int = CLOSEST_LIMIT_SECONDS,
    bin_width: int = DEFAULT_BIN_SECONDS,
) -> DataFrame:
    """Every slot, with ``report`` the closest report of its authority, an
    exact tie going to the earlier one, kept when at most
    ``max_gap_seconds`` away; null otherwise."""
    b = bracket_slots(slots, reports, bin_width=bin_width)
    t = F.col("t")
    d_prev = t - F.col("prev.t")
    d_next = F.col("next.t") - t
    take_prev = F.col("prev").isNotNull() & (F.col("next").isNull() | (d_prev <= d_next))
    out = _pick(b, ~take_prev & F.col("next").isNotNull())
    ok = F.abs(t - F.col("report.t")) <= max_gap_seconds
    return out.withColumn("report", F.when(ok, F.col("report")))


def match_interior(
    slots: DataFrame,
    reports: DataFrame,
    max_gap_seconds: int | None = NEAREST_LIMIT_SECONDS,
    bin_width: int = DEFAULT_BIN_SECONDS,
) -> DataFrame:
    """The interval rule on time-ordered reports.

    A report is usable when it has a predecessor and a successor at other
    times and no other report shares its time (``n_lines == 1``); it covers
    ``[mid(prev, r), mid(r, next))`` with midpoints in epoch milliseconds,
    rounded down.  Because usable intervals never overlap, the report whose
    interval holds t is the earlier neighbour when ``t < mid(prev, next)``
    and the later one otherwise; the slot matches it if it is usable (and,
    with ``max_gap_seconds``, strictly closer than that).
    """
    b = bracket_slots(slots, reports, with_ends=True, bin_width=bin_width)
    t = F.col("t")
    mid = _midpoint_ms(F.col("prev.t"), F.col("next.t"))
    take_next = F.col("next").isNotNull() & (F.col("prev").isNull() | (t * 1000 >= mid))
    out = _pick(b, take_next)
    usable = (
        F.col("report").isNotNull()
        & (F.col("report.n_lines") == 1)
        & ~F.col("report.is_end")
    )
    out = out.where(usable)
    if max_gap_seconds is not None:
        out = out.where(F.abs(t - F.col("report.t")) < max_gap_seconds)
    return out


def _with_adjacent_lines(lines: DataFrame) -> DataFrame:
    """Adds the log lines just before and after each (``prev``, ``next``).
    The log is cut into ranges of lines; only the first and last line of each
    range meet those of the other ranges."""
    line = F.struct("line_no", "authority", "t")
    ranged = in_ranges(lines, "line_no")
    ends = ranged.groupBy("range_id").agg(F.min(line).alias("first"), F.max(line).alias("last"))
    by_range, inside = Window.orderBy("range_id"), Window.partitionBy("range_id").orderBy("line_no")
    borders = ends.select(
        "range_id", F.lag("last").over(by_range).alias("_before"), F.lead("first").over(by_range).alias("_after")
    )
    return (
        ranged.select("*", F.lag(line).over(inside).alias("prev"), F.lead(line).over(inside).alias("next"))
        .join(borders, "range_id")
        .select(*lines.columns, F.coalesce("prev", "_before").alias("prev"), F.coalesce("next", "_after").alias("next"))
    )


def file_order_intervals(reports: DataFrame) -> DataFrame:
    """Validity intervals of the literal file-order rule.

    Reports (every valid line, not de-duplicated) are taken in ``line_no``
    order; a report is usable when the reports just before and after it in
    that order have the same authority and other times.  Its interval runs
    from the millisecond midpoint with the one before to the midpoint with
    the one after, and may be empty, inverted or overlap others.
    """
    usable = (
        (F.col("prev.authority") == F.col("authority"))
        & (F.col("next.authority") == F.col("authority"))
        & (F.col("prev.t") != F.col("t"))
        & (F.col("next.t") != F.col("t"))
    )
    return _with_adjacent_lines(reports.select("line_no", "authority", "t", "weather")).where(usable).select(
        "line_no",
        "authority",
        "t",
        "weather",
        _midpoint_ms(F.col("prev.t"), F.col("t")).alias("from_ms"),
        _midpoint_ms(F.col("t"), F.col("next.t")).alias("to_ms"),
    )


def intervals_holding(slots: DataFrame, intervals: DataFrame, keys: list[str], name: str) -> DataFrame:
    """How many intervals (``from_ms`` until before ``to_ms``) with a slot's
    ``keys`` hold its time ``t``, as ``(*keys, t, name)``.

    Every start counts 1 and every end -1, so the running sum over time is the
    answer: intervals of any length, and any number of them, cost two rows each.
    """
    start = F.struct(F.col("from_ms").alias("at"), F.lit(1).alias("step"), F.lit(False).alias("slot"))
    end = F.struct(F.col("to_ms").alias("at"), F.lit(-1).alias("step"), F.lit(False).alias("slot"))
    steps = intervals.where("from_ms < to_ms").select(*keys, F.inline(F.array(start, end)))
    asked = slots.select(*keys, (F.col("t") * 1000).alias("at"), F.lit(0).alias("step"), F.lit(True).alias("slot"))
    moments = steps.unionByName(asked).groupBy(*keys, "at").agg(F.sum("step").alias("step"), F.max("slot").alias("slot"))
    ranged = with_total_before(in_ranges(moments, *keys, "at"), F.sum("step"), "_before", *keys)
    inside = F.sum("step").over(Window.partitionBy("range_id", *keys).orderBy("at"))
    counted = ranged.withColumn(name, F.col("_before") + inside).where("slot")
    return counted.select(*keys, F.floor(F.col("at") / 1000).alias("t"), name)


def join_holding_intervals(slots: DataFrame, intervals: DataFrame, keys: list[str]) -> DataFrame:
    """Every slot with every interval (``from_ms`` until before ``to_ms``) of
    its ``keys`` that holds its time ``t``.  Slots fall on whole hours.

    Hours are paired, the pairs paired again, and so on.  An interval is cut
    into the fewest such blocks, at most two of each size, and a slot lies in
    one block of each size.  So they meet in an equi-join, exactly once for each
    interval, and an interval of a century costs a few dozen rows.
    """
    first, after = (F.ceil(F.col(end) / (HOUR * 1000)).cast("long") for end in ("from_ms", "to_ms"))
    sized = intervals.withColumns({"_first": first, "_after": after}).where("_first < _after")
    sized = sized.withColumn("_size", F.explode(F.sequence(F.lit(0), F.ceil(F.log2(F.col("_after") - F.col("_first"))).cast("int"))))
    # Whole blocks of this size: those that cannot be paired within the interval are taken as they are.
    sized = sized.withColumns({"_first": F.expr("-shiftright(-_first, _size)"), "_after": F.expr("shiftright(_after, _size)")})
    single = F.array(F.when(F.expr("_first & 1 = 1"), F.col("_first")), F.when(F.expr("_after & 1 = 1"), F.col("_after") - 1))
    blocks = materialize(
        sized.where("_first < _after")
        .withColumn("_block", F.explode(F.array_compact(single)))
        .drop("from_ms", "to_ms", "_first", "_after")
    )
    largest = blocks.agg(F.max("_size")).first()[0] or 0
    placed = slots.withColumn("_size", F.explode(F.sequence(F.lit(0), F.lit(largest)))).withColumn(
        "_block", F.expr(f"shiftright(CAST(floor(t / {HOUR}) AS BIGINT), _size)")
    )
    return placed.join(blocks, [*keys, "_size", "_block"]).drop("_size", "_block")


def match_file_order(
    slots: DataFrame,
    reports: DataFrame,
    max_gap_seconds: int | None = NEAREST_LIMIT_SECONDS,
) -> DataFrame:
    """Every ``(slot, report)`` pair where a usable file-order interval holds
    the slot and the report is strictly under ``max_gap_seconds`` away, if given.

    Slots fall on whole hours, so each interval, clipped to the distance
    limit, expands into the at most ``2 * max_gap / 1h`` hours it can hold,
    which then meet the slots in an equi-join on ``(authority, t)``.  Without a
    limit, intervals can last for years and meet the slots in blocks of hours.
    """
    iv = file_order_intervals(reports)
    if max_gap_seconds is None:
        return join_holding_intervals(slots, iv.withColumnRenamed("t", "report_t"), ["authority"])
    lo_ms = F.greatest(F.col("from_ms"), (F.col("t") - max_gap_seconds) * 1000 + 1)
    hi_ms = F.least(F.col("to_ms"), (F.col("t") + max_gap_seconds) * 1000)
    first_h = F.ceil(lo_ms / (HOUR * 1000)).cast("long")
    last_h = F.floor((hi_ms - 1) / (HOUR * 1000)).cast("long")
    hours = iv.where(first_h <= last_h).select(
        "authority",
        F.col("t").alias("report_t"),
        "line_no",
        "weather",
        F.explode(F.sequence(first_h, last_h)).alias("_h"),
    )
    cand = hours.select("*", (F.col("_h") * HOUR).alias("t")).drop("_h")
    return slots.join(cand, ["authority", "t"])
