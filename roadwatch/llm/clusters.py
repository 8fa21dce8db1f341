"""Clusters of vectors around centroids, found in rounds.

A vector remembers how far its centroid and the next nearest one were when it
was last compared with all of them.  The centroids of every round are kept, so
a later round knows how far each has moved since then, in a straight line: on
a winding way that is less than its steps added up.  If the vector's centroid
must still be the nearest after these moves, nothing is computed; if its exact
distance settles it, only that is; otherwise all centroids are compared again.

Vectors are whole numbers, so sums, means and distances are exact, and a result
depends neither on the order of rows nor on how they are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.config import discard, materialize
from roadwatch.llm.vectors import matrix, sums_by_position

#: Bounds closer than this are not trusted, as they are rounded.
SLACK = 1e-5
_STATE = "id bigint, vector array<bigint>, cluster int, near double, next double, seen int, distance bigint"


class Clustering(NamedTuple):
    #: One row per vector: ``id``, ``vector``, ``cluster`` and ``distance``, the squared distance to its centroid.
    members: DataFrame
    centroids: list[list[int]]


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number vectors to all centroids."""
    largest = max(int(np.abs(vectors).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    terms = 4 * vectors.shape[1] * largest**2
    if terms >= 2**63:
        raise ValueError("vectors are too long for their squared distances to fit 64 bits")
    # Doubles are exact up to 2**53 and much faster to multiply.
    kind = np.float64 if terms < 2**53 else np.int64
    a, b = vectors.astype(kind), centroids.astype(kind)
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)


class Round:
    """Assigns vectors to the last of the centroids in ``history``."""

    def __init__(self, history: np.ndarray, last: bool):
        self.now, self.centroids, self.last = len(history) - 1, history[-1], last
        #: By round and centroid: how far it has moved since, and how far any other one has at most.
        self.moved = np.linalg.norm((history[-1] - history).astype(float), axis=2)
        others = [[np.delete(row, own).max(initial=0) for own in range(len(row))] for row in self.moved]
        self.others_moved = np.array(others)

    def assign(
        self, vectors: np.ndarray, cluster: np.ndarray, near: np.ndarray, next_: np.ndarray, seen: np.ndarray
    ) -> np.ndarray:
        """Updates the other arrays in place and returns which vectors were
        compared with all centroids."""
        beyond = next_ - self.others_moved[seen, cluster] - SLACK
        unsure = np.flatnonzero(near + self.moved[seen, cluster] >= beyond)
        own = np.linalg.norm((vectors[unsure] - self.centroids[cluster[unsure]]).astype(float), axis=1)
        unsure = unsure[own >= beyond[unsure]]
        if len(unsure):
            squares = squared_distances(vectors[unsure], self.centroids)
            cluster[unsure] = squares.argmin(axis=1)
            two = np.sqrt(np.partition(squares, 1, axis=1)[:, :2]) if squares.shape[1] > 1 else None
            near[unsure] = np.sqrt(squares.min(axis=1))
            next_[unsure] = np.inf if two is None else two[:, 1]
            seen[unsure] = self.now
        return unsure

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = matrix(batch["vector"])
            state = [batch[name].to_numpy(zero_copy_only=False).copy() for name in ("cluster", "near", "next", "seen")]
            self.assign(vectors, *state)
            distance = np.zeros(len(vectors), np.int64)
            if self.last:
                distance = ((vectors - self.centroids[state[0]]) ** 2).sum(axis=1)
            columns = [batch["id"], batch["vector"], *map(pa.array, state), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "cluster", "near", "next", "seen", "distance"])


def first_centroids(vectors: DataFrame, count: int, seed: int) -> list[list[int]]:
    """``count`` vectors (``id``, ``vector``) in the order of a hash of their ids."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    return [list(row.vector) for row in vectors.orderBy(drawn.asc_nulls_last(), "vector").limit(count).select("vector").collect()]


def cluster(vectors: DataFrame, vector_id: str, vector: str, count: int = 40, rounds: int = 5, seed: int = 2) -> Clustering:
    """Assigns every vector to the nearest of ``count`` centroids (of equally
    near ones the first), after ``rounds`` rounds in which each centroid moved
    to the mean of its vectors, rounded down.

    ``vector`` holds whole numbers, in every row equally many and none null.
    Rows with the same id or vector count one by one; with fewer rows than
    ``count`` each starts a cluster.  Without rows there are no centroids.
    Only the centroids pass through the driver.
    """
    given = vectors.select(F.col(vector_id).cast("bigint").alias("id"), F.col(vector).cast("array<bigint>").alias("vector"))
    # Nothing is known yet: the next centroid may be as near as the vector's own.
    unknown = {"cluster": "0", "near": "double('infinity')", "next": "0d", "seen": "0", "distance": "0l"}
    state = materialize(given.withColumns({name: F.expr(value) for name, value in unknown.items()}))
    history = [first_centroids(state, count, seed)]
    if not history[0]:
        return Clustering(state.select("id", "vector", "cluster", "distance"), [])
    for number in range(rounds + 1):
        last = number == rounds
        assigned = materialize(state.mapInArrow(Round(np.array(history, np.int64), last), _STATE))
        discard(state)
        state = assigned
        if not last:
            centroids = [list(centroid) for centroid in history[-1]]
            for row in sums_by_position(state, "vector", "cluster").collect():
                centroids[row.cluster][row.position] = row.total // row.members
            history.append(centroids)
    return Clustering(state.select("id", "vector", "cluster", "distance"), history[-1])
