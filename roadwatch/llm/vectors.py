"""Columns of vectors: which are sound, as whole numbers, and as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def fixed_point(vector: Column, scale: int, offset: int = 0) -> Column:
    """Components in steps of 1 / ``scale``, rounded down, as whole numbers
    from ``offset`` on.  Sums of them are exact in any order."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale) + F.lit(offset).cast("bigint"))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def sums_by_position(frame: DataFrame, vector: str, *group: str) -> DataFrame:
    """Componentwise sums, one row per group and ``position``: ``total``, and
    ``members``, the number of vectors."""
    parts = frame.select(*group, F.posexplode(vector).alias("position", "part"))
    return parts.groupBy(*group, "position").agg(F.sum("part").alias("total"), F.count("part").alias("members"))
