"""Whitening: vectors along their principal directions, each with spread one.

The directions come from the centred rows X by Golub-Kahan-Lanczos
bidiagonalisation.  Starting from a random direction v, products Xv and X'u
alternate, each made orthogonal to all before it; their lengths form a small
matrix with two diagonals, whose singular values are those of X.  The columns u
are as long as the table, but each is X times a short vector, so tasks rebuild
them from their own rows, and a step is a single pass that returns a few sums.

All steps are taken, one per dimension, so directions of equal spread are found
too.  The table is read once per dimension.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.config import materialize
from roadwatch.llm.vectors import matrix, sums_by_position

#: Lengths below this part of the largest one are rounding errors.
NOTHING = 1e-11


class Centre(NamedTuple):
    """The mean of whole-number vectors: ``whole`` + ``rest`` / ``count``."""

    count: int
    whole: np.ndarray
    rest: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.whole) - self.rest / self.count

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Per vector: the squared distance from the mean, times ``count``
        squared, exactly; None if that needs more than 64 bits."""
        apart = vectors - self.whole
        largest = self.count * (int(np.abs(apart).max(initial=0)) + 1)
        kind = np.int64 if largest**2 * vectors.shape[1] < 2**63 else object
        squares = ((self.count * apart.astype(kind) - self.rest.astype(kind)) ** 2).sum(axis=1)
        return [value if value < 2**63 else None for value in squares.tolist()]


class Whitening(NamedTuple):
    centre: Centre
    #: Unit vectors in columns, and the variance along each, falling.
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return self.centre.centred(vectors) @ (self.components / np.sqrt(self.variances))


def summed(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of what ``measure`` returns for a batch of them."""

    def partly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(matrix(batch["vector"])) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], ["sums"])

    rows = sums_by_position(vectors.select("vector").mapInArrow(partly, "sums array<double>"), "sums").collect()
    return np.array([row.total for row in sorted(rows, key=lambda row: row.position)])


def centre(vectors: DataFrame) -> Centre | None:
    rows = sorted(sums_by_position(vectors, "vector").collect(), key=lambda row: row.position)
    if not rows:
        return None
    parts = [divmod(row.total, row.members) for row in rows]
    return Centre(rows[0].members, *(np.array(part, np.int64) for part in zip(*parts)))


def _orthogonal(vector: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    for _ in range(2):
        for other in others:
            vector = vector - (vector @ other) * other
    return vector


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Directions V (columns) and the two-diagonal matrix B with X V = U B.

    ``product`` gets directions as columns, the newest first, and returns
    X'p and then P'p, where P is X times the directions and p its first column.
    """
    random = np.random.default_rng(0)

    def fresh(others: list[np.ndarray]) -> np.ndarray:
        found = _orthogonal(random.standard_normal(width), others)
        return found / np.linalg.norm(found)

    directions = [fresh([])]
    #: The left vectors are X times ``makers``; ``images`` are X' times them.
    makers: list[np.ndarray] = []
    images: list[np.ndarray] = []
    small, largest, across = np.zeros((width, width)), 0.0, 0.0
    for step in range(width):
        newest = directions[step] - (across * makers[-1] if across else 0)
        sums = product(np.column_stack([newest, *makers]))
        image, square, along = sums[:width], sums[width], sums[width + 1 :]
        for maker, earlier, part in zip(makers, images, along):
            newest, image, square = newest - part * maker, image - part * earlier, square - part * part
        length = np.sqrt(max(square, 0.0))
        largest = max(largest, length)
        if length > NOTHING * largest:
            small[step, step] = length
            makers.append(newest / length)
            images.append(image / length)
            following = _orthogonal(images[-1] - length * directions[step], directions)
        else:
            # The rows do not spread further this way.
            makers.append(np.zeros(width))
            images.append(np.zeros(width))
            following = np.zeros(width)
        if step + 1 == width:
            break
        across = np.linalg.norm(following)
        if across > NOTHING * largest:
            small[step, step + 1] = across
            directions.append(following / across)
        else:
            across = 0.0
            directions.append(fresh(directions))
    return np.column_stack(directions), small


def fit(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """The whitening of all rows of ``vector`` (whole numbers, equally many in
    every row).  Directions without spread give no component, so equal rows
    give none at all; no rows give None."""
    middle = centre(vectors)
    if middle is None:
        return None

    def product(directions: np.ndarray) -> np.ndarray:
        def measure(rows: np.ndarray) -> np.ndarray:
            rows = middle.centred(rows)
            images = rows @ directions
            return np.concatenate([images[:, 0] @ rows, images[:, 0] @ images])

        return summed(vectors, measure)

    directions, small = bidiagonalise(product, len(middle.whole))
    _, lengths, turned = np.linalg.svd(small)
    kept = np.flatnonzero(lengths > 100 * NOTHING * lengths[0])[:components]
    variances = lengths**2 / middle.count
    return Whitening(middle, directions @ turned[kept].T, variances[kept], variances.sum())


def identity_error(whitening: Whitening, vectors: DataFrame) -> float:
    """How far the covariance of the whitened rows is from the identity: the
    largest difference of an entry."""
    width = len(whitening.variances)

    def measure(rows: np.ndarray) -> np.ndarray:
        white = whitening.apply(rows)
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    sums = summed(vectors, measure) / whitening.centre.count
    covariance = sums[width:].reshape(width, width) - np.outer(sums[:width], sums[:width])
    return float(np.abs(covariance - np.eye(width)).max())


def whiten(vectors: DataFrame, vector_id: str, vector: str, components: int = 32) -> tuple[DataFrame, Whitening | None, float | None]:
    """One row per vector: ``id``, ``deviation`` (see ``Centre.deviations``)
    and ``whitened``, its coordinates along the components; then the whitening
    and its identity error.  ``vector`` is as in ``fit``.  Rows with the same id
    or vector count one by one."""
    given = materialize(
        vectors.select(F.col(vector_id).cast("bigint").alias("id"), F.col(vector).cast("array<bigint>").alias("vector"))
    )
    found = fit(given, components)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = matrix(batch["vector"])
                white = found.apply(rows)
                ends = np.arange(len(rows) + 1, dtype=np.int32) * white.shape[1]
                columns = [
                    batch["id"],
                    pa.array(found.centre.deviations(rows), pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "deviation", "whitened"])

    rows = given.mapInArrow(apply, "id bigint, deviation bigint, whitened array<double>")
    error = identity_error(found, given) if found and len(found.variances) else None
    return rows, found, error
