"""Mixing sources to target weights by systematic sampling.

Each source has a target, its share of all words.  Its documents are lined up
by size, every one expects the same number of copies (target over source
size), and a running sum of these is offset by one random number per source.
A document is emitted once for every whole number that the sum crosses at it,
so copies differ by at most one between documents, and as neighbours in the
line are alike in size, the words taken come close to the target.

The line of a source may be spread over any number of tasks.  A null text has
size 0, and a null source is a source.  Nothing is taken of a source without
words.  Only Spark's own functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.operators.ordering import in_ranges, with_total_before

#: A source is repeated at most so many times.
MOST_COPIES = 3


def size_of(text: Column) -> Column:
    """Number of words, separated by ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = MOST_COPIES) -> DataFrame:
    """The target of each source.  ``sizes`` has one row per source (``source``,
    ``source_size``).  In order of their names, null last, sources take the
    weights in turn and share the total size by weight.  No target exceeds
    ``most`` times its source's size; what is left over goes to the others by
    weight, until none is above."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn.cast("int")))
    # Sources reach their limits in the order of limit per weight.  Those before the first that stays below its limit
    # are full; the rest share what those leave.
    limit = most * F.col("source_size")
    filling = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, since = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    shared = weighed.withColumn("per_weight", left / F.sum("weight").over(since)).withColumn("limit", limit.cast("double"))
    level = F.max(F.when(F.col("limit") >= F.col("per_weight") * F.col("weight"), F.col("per_weight"))).over(everything)
    return shared.select("source", "source_size", F.least("limit", F.col("weight") * level).alias("target"))


def copies(
    documents: DataFrame,
    document: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    seed: int = 42,
) -> DataFrame:
    """One row per document: ``document``, ``source``, ``size``,
    ``source_size``, ``target`` and ``copies``, how often the mix holds it."""
    sized = documents.select(
        F.col(document).alias("document"), F.col(source).cast("string").alias("source"), size_of(F.col(text)).alias("size")
    )
    line = in_ranges(sized, "source", "size", "document")
    sources = targets(line.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    sources = sources.withColumnRenamed("source", "_source")
    placed = with_total_before(line, F.count("*"), "before", "source")
    inside = Window.partitionBy("range_id", "source").orderBy("size", "document")
    place = F.col("before") + F.row_number().over(inside)
    # A fraction with few binary digits, so that sums with whole numbers are exact.
    offset = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit(""))), F.lit(1 << 16)) / (1 << 16)
    each = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    crossed = F.floor(offset + F.col("place") * each) - F.floor(offset + (F.col("place") - 1) * each)
    return (
        placed.withColumn("place", place)
        .join(sources, F.col("source").eqNullSafe(F.col("_source")))
        .select("document", "source", "size", "source_size", "target", crossed.cast("int").alias("copies"))
    )


def mixed(documents: DataFrame, document: str = "doc_id", **options) -> DataFrame:
    """The mix itself: the rows of ``documents``, each as often as it is
    taken.  Rows that share an id are all taken as often as the most taken of
    them."""
    taken = copies(documents, document, **options).groupBy("document").agg(F.max("copies").alias("times"))
    # Whole rows in one column, so that theirs may have any names.
    rows = documents.select(F.struct("*").alias("row"), F.col(document).alias("own"))
    joined = rows.join(taken.where("times > 0"), F.col("own").eqNullSafe(F.col("document")))
    return joined.select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")
