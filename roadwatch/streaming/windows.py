"""Hourly motor-traffic windows per authority from the count stream.

Exact re-deliveries count once.  Files can arrive weeks out of order and rows
years late, and both must still count, so a watermark would drop them, and
state without one would keep every row for ever.  The stream therefore keeps
no state: each batch lands its valid rows in order of time, and the windows it
touches are summed again from what has landed for their months.  A batch
costs what its months hold, however long the stream has run.

Landed rows and updated windows have one folder per batch each, so a batch that
runs again after a failure replaces its own output and nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadwatch.functions.keys import epoch_seconds_to_ts, row_key
from roadwatch.operators.counts import valid_count_rows
from roadwatch.operators.merge import month_of
from roadwatch.streaming.changelog import read_batches, write_batch

WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("authority", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("motor_total", T.LongType()),
        T.StructField("n_rows", T.LongType()),
    ]
)
#: What is kept of the rows of a batch: per authority and hour (in epoch seconds)
#: the keys of its different rows and, in the same order, their motor traffic.
LANDED_SCHEMA = T.StructType(
    [
        T.StructField("authority", T.StringType()),
        T.StructField("t", T.LongType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("row_keys", T.ArrayType(T.LongType())),
        T.StructField("motor", T.ArrayType(T.IntegerType())),
    ]
)


def landed_hours(counts: DataFrame) -> DataFrame:
    """Valid count rows, each once, folded by authority and hour and in order
    of time, as in ``LANDED_SCHEMA``.  Only the columns in use are shuffled,
    with a key for the whole row, and only once."""
    keyed = counts.withColumn("row_key", row_key(*counts.columns))
    rows = valid_count_rows(keyed).select("authority", F.col("t").cast("long"), "row_key", F.col("all_motor_vehicles").cast("int").alias("motor"))
    once = rows.repartitionByRange("t", "authority").distinct()
    folded = once.groupBy("authority", "t").agg(F.collect_list(F.struct("row_key", "motor")).alias("rows"))
    return folded.select(
        "authority", "t", month_of(F.col("t")).alias("month"), F.col("rows.row_key").alias("row_keys"), F.col("rows.motor").alias("motor")
    )


def hourly_windows(landed: DataFrame, batch_id: int) -> DataFrame:
    """Motor total and number of different rows of each authority and hour that
    the batch has rows of, over the rows of all batches in ``landed``.  A count
    time is a full hour, so it is its window's start."""
    hour = ["authority", "t"]
    # The hours are brought together before they are unfolded, so the folded rows are shuffled.
    rows = landed.repartition(*hour).select(*hour, "batch_id", F.inline(F.arrays_zip("row_keys", "motor")))
    once = rows.groupBy(*hour, "row_keys", "motor").agg(F.max("batch_id").alias("batch_id"))
    sums = once.groupBy(*hour).agg(
        F.sum("motor").cast("long").alias("motor_total"), F.count(F.lit(1)).alias("n_rows"), F.max("batch_id").alias("newest")
    )
    return sums.where(F.col("newest") == batch_id).select(
        "authority", epoch_seconds_to_ts(F.col("t")).alias("window_start"), "motor_total", "n_rows"
    )


def hourly_window_query(
    counts: DataFrame, checkpoint_location: str, output_path: str, available_now: bool = True
) -> StreamingQuery:
    """Starts the window stream.  Updated windows go to ``output_path``, landed
    rows to ``<output_path>_rows``."""
    landing = f"{output_path.rstrip('/')}_rows"

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(landed_hours(batch), landing, batch_id)
        landed = read_batches(batch.sparkSession, landing, LANDED_SCHEMA)
        # The calendar bounds the months.  Files are in order of them, so the scan skips the others.
        new = landed.where(F.col("batch_id") == batch_id)
        months = [month for (month,) in new.select("month").distinct().toLocalIterator()]
        write_batch(hourly_windows(landed.where(F.col("month").isin(months)), batch_id), output_path, batch_id)

    w = counts.writeStream.option("checkpointLocation", checkpoint_location).foreachBatch(sink)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()
