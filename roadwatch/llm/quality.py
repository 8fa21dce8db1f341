"""Quality classifier: ordinal regression on graded ratings.

One weight vector over hashed text features gives each document a score;
ordered thresholds cut the score into grades, so P(grade > k) is
``sigmoid(score - threshold[k])``.  The expected grade ranks documents, a tail
probability selects them.

Features describe how a text is written rather than what it is about: the
shape of each word (case, digits and marks, runs shortened), the words that
carry most of a language's grammar, and words that only repeat the one
before.  Their values are square roots of their share in the text, so long
and short texts compare.

A null or empty text has no features and gets the grade of the thresholds
alone.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.linear import SparseRows, minimise, sigmoid

WIDTH = 1 << 14
_SHAPES = bytes(
    ord("A") if 65 <= c <= 90 else ord("0") if 48 <= c <= 57 else ord("a") if c >= 128 or 97 <= c <= 122 else c
    for c in range(256)
)
_REPEAT = zlib.crc32(b"repeats the word before") % WIDTH


def _number(name: str | bytes) -> int:
    """The feature number of a short word (text) or of a shape (bytes)."""
    return zlib.crc32(b"word " + name.encode("utf-8") if isinstance(name, str) else name) % WIDTH


_remembered = lru_cache(maxsize=200_000)(_number)


def _bucket(name: str | bytes) -> int:
    # Long shapes are rare and would fill the memory.
    return _remembered(name) if len(name) <= 64 else _number(name)


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of one text."""
    words = (text or "").split()
    if not words:
        return np.empty(0, np.int64), np.empty(0)
    counts: Counter[int] = Counter()
    shape = np.frombuffer(" ".join(words).encode("utf-8").translate(_SHAPES), np.uint8)
    unlike = np.concatenate([[True], shape[1:] != shape[:-1]])
    for name, times in Counter(shape[unlike].tobytes().split(b" ")).items():
        counts[_bucket(name)] += times
    for word, times in Counter(words).items():
        if len(word) <= 4:
            counts[_bucket(word)] += times
    repeats = sum(map(str.__eq__, words, words[1:]))
    if repeats:
        counts[_REPEAT] += repeats
    values = np.fromiter(counts.values(), float, len(counts))
    return np.fromiter(counts.keys(), np.int64, len(counts)), np.sqrt(values / len(words))


@dataclass
class OrdinalModel:
    """Shared weights and ascending thresholds, one less than grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, score: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score (rows) and k (columns)."""
        return sigmoid(np.asarray(score)[:, None] - self.thresholds[None, :])


def fit(rows: SparseRows, grades: np.ndarray, penalty: float = 0.3) -> OrdinalModel:
    """Fits weights and thresholds by maximum likelihood with an L2 penalty.
    ``grades`` are 0, 1, 2 and so on.  Thresholds are the first one plus
    positive steps, which keeps them in order."""
    cuts, width = max(1, int(grades.max(initial=0))), rows.width

    def thresholds(x: np.ndarray) -> np.ndarray:
        return np.cumsum(np.concatenate([x[width : width + 1], np.exp(x[width + 1 :])]))

    def loss(x: np.ndarray) -> tuple[float, np.ndarray]:
        weights, cut = x[:width], thresholds(x)
        tail = sigmoid(rows.dot(weights)[:, None] - cut[None, :])
        # P(grade >= g) runs from 1 for the lowest grade to 0 above the highest.
        edges = np.hstack([np.ones((rows.height, 1)), tail, np.zeros((rows.height, 1))])
        at = np.arange(rows.height)
        lower, upper = edges[at, grades], edges[at, grades + 1]
        chance = np.maximum(lower - upper, 1e-12)
        by_lower, by_upper = lower * (1 - lower) / chance, upper * (1 - upper) / chance
        by_cut = np.zeros((rows.height, cuts + 2))
        by_cut[at, grades] += by_lower
        by_cut[at, grades + 1] -= by_upper
        by_cut = by_cut[:, 1:-1].sum(axis=0)
        steps = by_cut[::-1].cumsum()[::-1]
        steps[1:] *= np.exp(x[width + 1 :])
        gradient = np.concatenate([penalty * weights - rows.dot_transposed(by_lower - by_upper), steps])
        return 0.5 * penalty * weights @ weights - np.log(chance).sum(), gradient

    x = minimise(loss, np.zeros(width + cuts), steps=100)
    return OrdinalModel(x[:width], thresholds(x))


def train(rated: DataFrame, text: str = "text", grade: str = "grade") -> OrdinalModel:
    """Trains on a table of rated texts.  The table must be a bounded sample:
    its features are gathered on the driver.  Rows without a grade are left
    out; without any rated row the model has no preference."""

    @F.arrow_udf("struct<features:array<int>,values:array<double>>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [{"features": f, "values": v} for f, v in map(text_features, texts.to_pylist())],
            pa.struct([("features", pa.list_(pa.int32())), ("values", pa.list_(pa.float64()))]),
        )

    found = (
        rated.where(F.col(grade).isNotNull())
        .select(features(F.col(text)).alias("f"), F.col(grade).cast("int").alias("g"))
        .select("f.features", "f.values", "g")
        .toArrow()
    )
    rows = SparseRows(found["features"].to_pylist(), found["values"].to_pylist(), WIDTH)
    return fit(rows, found["g"].to_numpy())


def rate(model: OrdinalModel, text: Column) -> Column:
    """A struct of each text's ``expected_grade`` and ``tails``, the
    probabilities that its grade is at least 1, 2 and so on."""

    @F.arrow_udf("struct<expected_grade:double,tails:array<double>>")
    def rated(texts: pa.Array) -> pa.Array:
        scores = []
        for one in texts:
            features, values = text_features(one.as_py())
            scores.append(float(model.weights[features] @ values))
        tails = model.tails(np.array(scores, dtype=float))
        return pa.StructArray.from_arrays(
            [pa.array(tails.sum(axis=1)), pa.array(tails.tolist(), pa.list_(pa.float64()))],
            ["expected_grade", "tails"],
        )

    return rated(text)
