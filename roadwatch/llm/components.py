"""Groups of linked items: connected components as Spark jobs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.config import discard, materialize


def least_linked(left: np.ndarray, right: np.ndarray, count: int) -> np.ndarray:
    """For items 0 to ``count - 1`` and links between them, the smallest item
    that each one reaches.  A chain of any number of links comes down to one
    link per item, to that smallest one."""
    least = np.arange(count)
    while True:
        before = least.copy()
        low = np.minimum(least[left], least[right])
        np.minimum.at(least, left, low)
        np.minimum.at(least, right, low)
        # Also take over what the smallest item found so far has found.
        least = np.minimum(least, least[least])
        if np.array_equal(before, least):
            return least


def star_links(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links (higher id, lower id) that connect what the given links between
    positions of ``ids`` connect, at most one per item."""
    used, places = np.unique(np.concatenate([left, right]), return_inverse=True)
    order = np.argsort(ids[used], kind="stable")
    rank = np.empty(len(used), np.int64)
    rank[order] = np.arange(len(used))
    places = rank[places]
    least = least_linked(places[: len(left)], places[len(left) :], len(used))
    ordered = ids[used][order]
    for item in np.flatnonzero(least != np.arange(len(used))):
        yield int(ordered[item]), int(ordered[least[item]])


def connected(links: DataFrame) -> DataFrame:
    """The component of every linked item: ``item`` and ``component``, the
    smallest item it reaches.  ``links`` has two bigint columns, ``high`` and
    ``low``; order, repeats and links of an item to itself do not matter.

    Links are rewired in rounds.  First every item's higher neighbours are
    linked to the lowest neighbour, then its lower ones, until each item hangs
    on the smallest of its component.  Rounds grow with the logarithm of the
    longest chain.  Each round is written to shared storage, and the lowest
    neighbours are found by an aggregation that combines before it shuffles.
    """
    current = materialize(
        links.select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low"))
        .where("high > low")
        .distinct()
    )
    while True:
        # Done when no item has two lower neighbours or one that has a lower one itself.
        twice = current.groupBy("high").count().where("count > 1").select("high")
        chained = current.join(current.select(F.col("high").alias("low")), "low", "left_semi").select("high")
        if twice.union(chained).isEmpty():
            return current.select(F.col("high").alias("item"), F.col("low").alias("component"))
        # Higher neighbours to the lowest of the item, its lower neighbours and itself.
        lowest = current.groupBy(F.col("high").alias("item")).agg(F.min("low").alias("least"))
        large = current.join(lowest, current["low"] == lowest["item"], "left").select(
            "high", F.coalesce("least", "low").alias("low")
        )
        # Lower neighbours, and the item, to its lowest neighbour.
        lowest = large.groupBy(F.col("high").alias("item")).agg(F.min("low").alias("least"))
        joined = large.join(lowest, large["high"] == lowest["item"])
        small = joined.select(
            F.explode(
                F.array(
                    F.struct(F.col("high"), F.col("least").alias("low")),
                    F.struct(F.col("low").alias("high"), F.col("least").alias("low")),
                )
            ).alias("link")
        ).select("link.*")
        rewired = materialize(small.where("high > low").distinct())
        discard(current)
        current = rewired
