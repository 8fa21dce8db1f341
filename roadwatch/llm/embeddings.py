"""Near-duplicate embeddings: every pair with a cosine at or above a threshold.

Vectors are scaled to length one and turned so that their principal directions
come first.  They are compared tile by tile: products of the leading
dimensions are summed first, and what the rest can still add is bounded by the
lengths of the two remainders.  Pairs that cannot reach the threshold any more
are given up, and a tile without other pairs stops there.  The turn only needs
to be a rotation for exact results, so a bounded sample is enough to find it.

The same bound keeps whole blocks apart.  Vectors are dealt to cells that split
the leading directions, and each cell knows the range of its vectors in every
one of them and of what is left.  Blocks of cells too far apart never meet.  That
saves most where vectors gather in clusters; it cannot where they fill their space.

Equal vectors are one item with a number of copies.  A tile returns sums and at
most one link per item, however many pairs it holds.  Comparing grows with the
square of the number of different vectors; no exact method avoids that for
vectors that fill their space.

Vectors that are null, zero, or hold null, infinite or undefined components
link with nothing, nor do vectors of different lengths with each other.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.config import materialize
from roadwatch.llm.components import connected, star_links

#: Vectors of a block at most, on average; every two blocks that may hold a link meet in one task.
BLOCK = 8192
#: Leading directions that cells are split by, and how often they are split at least and at most.
LEADING, SPLITS = 16, (3, 8)
#: Vectors of a tile side inside a task, and dimensions added at a time.
SIDE, STEP = 2048, 16
#: Products may be off by this much through rounding; such pairs are computed from the vectors as given.
SLACK = 1e-9


def usable(vector: Column) -> Column:
    """Whether a vector can link with others."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Rows in double precision and of length one."""
    vectors = vectors.astype(float)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def principal_rotation(vectors: np.ndarray) -> np.ndarray:
    """A rotation that puts the directions of most weight first."""
    return np.linalg.eigh(vectors.T @ vectors)[1][:, ::-1]


@dataclass
class Cells:
    """Cells of unit vectors of one length, split in halves again and again.
    ``axes`` and ``cuts`` hold the direction and place of each split, the
    splits of a cell's halves at twice its position plus one and two."""

    rotation: np.ndarray
    axes: np.ndarray
    cuts: np.ndarray

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """The leading coordinates of each vector and the length of the rest.
        The distance of two places is at most that of the vectors."""
        turned = vectors @ self.rotation
        return np.column_stack([turned[:, :LEADING], np.linalg.norm(turned[:, LEADING:], axis=1)])

    def of(self, places: np.ndarray) -> np.ndarray:
        """The cell of each place."""
        node = np.zeros(len(places), np.int64)
        while len(node) and node[0] < len(self.cuts):
            node = 2 * node + 1 + (places[np.arange(len(places)), self.axes[node]] >= self.cuts[node])
        return node - len(self.cuts)


def split_cells(sample: np.ndarray, splits: int) -> Cells:
    """Cells that each hold about as many vectors of the sample, cut across
    the direction in which these differ most."""
    cells = Cells(principal_rotation(sample), np.zeros(2**splits - 1, np.int64), np.zeros(2**splits - 1))
    members = [cells.places(sample)]
    for node in range(len(cells.cuts)):
        places = members[node]
        if len(places):
            axis = cells.axes[node] = places.std(axis=0).argmax()
            cells.cuts[node] = np.median(places[:, axis])
        upper = places[:, cells.axes[node]] >= cells.cuts[node]
        members += [places[~upper], places[upper]]
    return cells


def may_link(low: np.ndarray, high: np.ndarray, threshold: float) -> np.ndarray:
    """Which two cells can hold a linked pair, by the least and greatest
    places of their vectors."""
    gaps = np.maximum(0, np.maximum(low[:, None] - high[None], low[None] - high[:, None]))
    return (gaps**2).sum(axis=2) <= 2 - 2 * threshold + 1e-6


def near_pairs(left: np.ndarray, right: np.ndarray, rotation: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of a left and a right unit vector whose cosine
    is at least ``threshold``."""
    a, b = left @ rotation, right @ rotation
    rest_a, rest_b = (np.sqrt(np.cumsum((x * x)[:, ::-1], axis=1)[:, ::-1]) for x in (a, b))
    width = a.shape[1]
    product, start = np.zeros((len(a), len(b))), 0
    while start < width:
        product += a[:, start : start + STEP] @ b[:, start : start + STEP].T
        start += STEP
        rest = np.multiply.outer(rest_a[:, start], rest_b[:, start]) if start < width else 0.0
        open_ = product + rest >= threshold - SLACK
        if np.count_nonzero(open_) < 0.02 * open_.size:
            break
    one, other = np.nonzero(open_)
    sums = product[one, other]
    while start < width and len(one):
        stop = start + STEP
        sums = sums + np.einsum("ij,ij->i", a[one, start:stop], b[other, start:stop])
        start = stop
        rest = rest_a[one, start] * rest_b[other, start] if start < width else 0.0
        kept = sums + rest >= threshold - SLACK
        one, other, sums = one[kept], other[kept], sums[kept]
    close = np.flatnonzero(np.abs(sums - threshold) <= SLACK)
    exact = np.einsum("ij,ij->i", left[one[close]], right[other[close]])
    kept = sums >= threshold
    kept[close] = exact >= threshold
    return one[kept], other[kept]


def _compared(cells: dict[int, Cells], threshold: float):
    """Compares two blocks.  Returns links that connect what is near (``high``,
    ``low``) and, in rows without ``low``, how many vectors an item links to."""

    def compare(table: pa.Table) -> pa.Table:
        items, copies = table["item"].to_numpy(), table["copies"].to_numpy()
        block, width = table["block"].to_numpy(), len(table["vector"][0])
        vectors = scaled(table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width))
        first, second = table["first"][0].as_py(), table["second"][0].as_py()
        within, ones, others = first == second, np.flatnonzero(block == first), np.flatnonzero(block == second)
        linked, stars = np.zeros(len(items), np.int64), []
        for i in range(0, len(ones), SIDE):
            for j in range(i if within else 0, len(others), SIDE):
                left, right = ones[i : i + SIDE], others[j : j + SIDE]
                one, other = near_pairs(vectors[left], vectors[right], cells[width].rotation, threshold)
                if within and i == j:
                    one, other = one[one < other], other[one < other]
                if len(one):
                    one, other = left[one], right[other]
                    linked += np.bincount(one, copies[other], len(items)).astype(np.int64)
                    linked += np.bincount(other, copies[one], len(items)).astype(np.int64)
                    stars += star_links(items, one, other)
        some = np.flatnonzero(linked)
        high, low = zip(*stars) if stars else ((), ())
        return pa.table(
            {
                "high": pa.array([*high, *items[some].tolist()], pa.int64()),
                "low": pa.array([*low, *[None] * len(some)], pa.int64()),
                "links": pa.array([0] * len(high) + linked[some].tolist(), pa.int64()),
            }
        )

    return compare


def _placed(items: DataFrame, cells: dict[int, Cells]) -> DataFrame:
    """Adds each vector's length (``width``), ``cell`` and ``place``."""

    @F.arrow_udf("struct<cell:int,place:array<double>>")
    def located(vectors: pa.Array) -> pa.Array:
        widths = vectors.value_lengths().to_numpy(zero_copy_only=False)
        cell, place = np.zeros(len(vectors), np.int32), np.zeros((len(vectors), LEADING + 1))
        for width in np.unique(widths):
            rows = np.flatnonzero(widths == width)
            alike = scaled(vectors.take(pa.array(rows)).flatten().to_numpy().reshape(-1, width))
            found = cells[width].places(alike)
            cell[rows], place[rows, : found.shape[1]] = cells[width].of(found), found
        return pa.StructArray.from_arrays([pa.array(cell), pa.array(list(place), pa.list_(pa.float64()))], ["cell", "place"])

    return items.withColumns({"width": F.size("vector"), "at": located("vector")}).select("*", "at.*").drop("at")


def meetings(placed: DataFrame, threshold: float, block: int) -> DataFrame:
    """For each cell (``width``, ``cell``) its ``first`` block, its number of
    ``blocks``, and first and last block of every cell that it may link with
    (``near``).  There are at most 256 cells of each width, however many
    vectors; full cells have more blocks."""
    ends = [F.array(*(end(F.get("place", F.lit(i))) for i in range(LEADING + 1))) for end in (F.min, F.max)]
    found = placed.groupBy("width", "cell").agg(F.count("*").alias("n"), ends[0].alias("low"), ends[1].alias("high")).collect()
    numbers = np.array([-(-row.n // block) for row in found], np.int64)
    last = numbers.cumsum() - 1
    first = last - numbers + 1
    rows = []
    for width in {row.width for row in found}:
        alike = [i for i, row in enumerate(found) if row.width == width]
        near = may_link(*(np.array([found[i][end] for i in alike]) for end in ("low", "high")), threshold)
        for i, reached in zip(alike, near):
            others = [(int(first[alike[j]]), int(last[alike[j]])) for j in np.flatnonzero(reached)]
            rows.append((width, found[i].cell, int(first[i]), int(numbers[i]), others))
    schema = "width int, cell int, first bigint, blocks bigint, near array<struct<first:bigint,last:bigint>>"
    return placed.sparkSession.createDataFrame(rows, schema)


def groups(
    vectors: DataFrame,
    vector_id: str = "vec_id",
    vector: str = "embedding",
    threshold: float = 0.9,
    sample: int = 20_000,
    block: int = BLOCK,
) -> DataFrame:
    """One row per vector: ``vector_id``, ``n_links`` (other vectors linked
    directly) and ``component_id`` (the smallest id of its group).  ``sample``
    bounds the vectors that directions and cells are drawn from, ``block`` the
    vectors that a task compares with as many others."""
    given = vectors.select(F.col(vector_id).cast("bigint").alias("vector_id"), F.col(vector).alias("vector"))
    items = materialize(
        given.where(usable(F.col("vector"))).groupBy("vector").agg(F.min("vector_id").alias("item"), F.count("*").alias("copies"))
    )
    drawn = items.orderBy(F.xxhash64("item")).limit(sample).select("vector").toArrow()["vector"].to_pylist()
    splits = int(np.clip(np.ceil(np.log2(max(items.count(), 1) / block)), *SPLITS))
    cells = {}
    for (width,) in items.select(F.size("vector")).distinct().toLocalIterator():
        alike = [one for one in drawn if len(one) == width]
        cells[width] = split_cells(scaled(np.array(alike, dtype=float)) if alike else np.eye(width), splits)
    placed = materialize(_placed(items, cells))
    met = (
        placed.drop("place")
        .join(F.broadcast(meetings(placed, threshold, block)), ["width", "cell"])
        .withColumn("block", F.col("first") + F.pmod(F.xxhash64("item"), "blocks"))
        .select("item", "copies", "vector", "width", "block", F.explode("near").alias("near"))
        .withColumn("other", F.explode(F.sequence("near.first", "near.last")))
    )
    found = materialize(
        met.select("item", "copies", "vector", "width", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
        .groupBy("first", "second", "width")
        .applyInArrow(_compared(cells, threshold), "high bigint, low bigint, links bigint")
    )
    links = found.where("low is null").groupBy(F.col("high").alias("item")).agg(F.sum("links").alias("links"))
    components = connected(found.where("low is not null").select("high", "low"))
    named = materialize(items.join(links, "item", "left").join(components, "item", "left"))
    named = named.select(
        F.col("vector").alias("same"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "item").alias("component_id"),
    )
    return given.join(named, given["vector"] == named["same"], "left").select(
        "vector_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vector_id").alias("component_id")
    )
