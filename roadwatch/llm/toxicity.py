"""Toxicity: a classifier chain over hashed words.

The categories are predicted one after another.  Each category has a linear
(logistic) model over the words of the text, and the models further down the
chain also see the probabilities of the categories before them.  While
training, those probabilities come from models that did not see the row (out
of fold), so later models learn how far the earlier ones can be trusted.

Words count once per text, as a whole and by their first letters, which
covers inflected forms.  A null or empty text has no words and is judged by
the models' intercepts.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.linear import SparseRows, minimise, sigmoid

WIDTH = 1 << 20
#: English, German, French and Spanish words by which labelled toxic texts are sorted into narrower categories.
CATEGORY_TERMS = {
    "insult": """
        clown coward dumb fool idiot imbecile jerk liar loser moron pig stupid
        blödmann depp dummkopf dumm feigling lügner schwachkopf schwein trottel versager
        abruti crétin imbécile lâche menteur porc stupide
        bobo cerdo cobarde estúpido estúpida idiota imbécil mentiroso payaso tonto
    """.split(),
    "contempt": """
        disgusting filth garbage pathetic repulsive rubbish scum trash vermin worthless
        abschaum dreck ekelhaft erbärmlich müll nutzlos ungeziefer widerlich wertlos
        dégoûtant minable ordure pathétique pitoyable racaille répugnant vermine
        asqueroso basura despreciable escoria inútil patético repugnante
    """.split(),
}
_WORD = re.compile(r"\w+")


def text_features(text: str | None) -> np.ndarray:
    """Distinct feature numbers of a text's words and word beginnings."""
    names = set(_WORD.findall((text or "").lower()))
    names |= {word[:n] + "-" for word in names for n in (3, 4, 5, 6) if len(word) > n}
    return np.unique(np.fromiter((zlib.crc32(name.encode("utf-8")) % WIDTH for name in names), np.int64, len(names)))


@dataclass
class Link:
    """One category's model: intercept, word weights, and a weight for the
    log-odds of each earlier category."""

    intercept: float
    weights: np.ndarray
    earlier: np.ndarray

    def probability(self, words: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return sigmoid(self.intercept + words + earlier @ self.earlier)


@dataclass
class Chain:
    """The categories in the order in which they are predicted."""

    categories: tuple[str, ...]
    links: list[Link]

    def predict(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Probabilities, one row per text and one column per category."""
        found = np.zeros((len(features), 0))
        for link in self.links:
            words = np.array([link.weights[f].sum() for f in features], dtype=float)
            found = np.column_stack([found, link.probability(words, found)])
        return found


def _fit_link(rows: SparseRows, earlier: np.ndarray, marks: np.ndarray, penalty: float) -> Link:
    """Logistic regression in which each word's value is the log of how much
    more often it occurs under the category than elsewhere, so that few telling
    words outweigh many chance ones."""
    width, marked = rows.width, marks.sum()
    inside, outside = rows.dot_transposed(marks), rows.dot_transposed(1 - marks)
    telling = np.log((inside + 1) / (marked + 1)) - np.log((outside + 1) / (rows.height - marked + 1))

    def loss(x: np.ndarray) -> tuple[float, np.ndarray]:
        weights, rest = x[:width], x[width:]
        score = rest[0] + rows.dot(telling * weights) + earlier @ rest[1:]
        miss = sigmoid(score) - marks
        value = np.logaddexp(0, score).sum() - score @ marks + 0.5 * penalty * (weights @ weights + rest[1:] @ rest[1:])
        gradient = np.concatenate([telling * rows.dot_transposed(miss) + penalty * weights, [miss.sum()], earlier.T @ miss + penalty * rest[1:]])
        return value, gradient

    x = minimise(loss, np.zeros(width + 1 + earlier.shape[1]))
    return Link(x[width], telling * x[:width], x[width + 1 :])


def fit(features: Sequence[np.ndarray], marks: dict[str, np.ndarray], folds: int = 3, penalty: float = 1.0) -> Chain:
    """Fits the chain; ``marks`` holds 0 or 1 per row for each category, in
    chain order, or not a number where that is not known.  A category learns
    from the rows in which it is known."""
    every = np.concatenate([*features, np.empty(0, np.int64)])
    present, columns = np.unique(every, return_inverse=True)
    ends = np.cumsum([0, *map(len, features)])
    rows = SparseRows([columns[a:b] for a, b in zip(ends, ends[1:])], None, len(present))
    fold, found, links = np.arange(len(features)) % folds, np.zeros((len(features), 0)), []
    for category in marks.values():
        known = ~np.isnan(category)
        link = _fit_link(rows.subset(known), found[known], category[known], penalty)
        unseen = np.zeros(len(features))
        for held in range(folds if len(links) < len(marks) - 1 else 0):
            out = fold == held
            rest = known & ~out
            part = _fit_link(rows.subset(rest), found[rest], category[rest], penalty)
            unseen[out] = part.probability(rows.subset(out).dot(part.weights), found[out])
        weights = np.zeros(WIDTH, np.float32)
        weights[present] = link.weights
        links.append(Link(link.intercept, weights, link.earlier))
        found = np.column_stack([found, unseen])
    return Chain(tuple(marks), links)


def with_categories(marked: DataFrame, text: str = "text", toxic: str = "toxic") -> DataFrame:
    """Adds a 0/1 column per narrower category to texts labelled only as toxic
    or not: a toxic text with one of the category's terms belongs to it.  One
    without any category's terms, as in a language that they do not cover, may
    belong to each of them and gets null."""
    is_toxic = F.coalesce(F.col(toxic), F.lit(0)) == 1

    def has(terms: Sequence[str]) -> Column:
        return F.coalesce(F.col(text).rlike(rf"(?iU)\b({'|'.join(terms)})\b"), F.lit(False))

    any_term = has([term for terms in CATEGORY_TERMS.values() for term in terms])
    return marked.withColumns(
        {name: F.when(~is_toxic, 0).when(has(terms), 1).when(any_term, 0) for name, terms in CATEGORY_TERMS.items()}
    )


def train(marked: DataFrame, categories: Sequence[str], text: str = "text") -> Chain:
    """Trains on a table with a 0/1 column per category.  The table must be a
    bounded sample: its features are gathered on the driver.  A row with a null
    mark says nothing about that category."""

    @F.arrow_udf("array<bigint>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(one) for one in texts.to_pylist()], pa.list_(pa.int64()))

    marks = [F.coalesce(F.col(name).cast("double"), F.lit(float("nan"))).alias(name) for name in categories]
    found = marked.select(features(F.col(text)).alias("word_features"), *marks).toArrow()
    rows = [one.values.to_numpy() for one in found["word_features"]]
    return fit(rows, {name: found[name].to_numpy().astype(float) for name in categories})


def probabilities(chain: Chain, text: Column) -> Column:
    """A struct with each category's probability for a text."""
    fields = ",".join(f"`{name}`:double" for name in chain.categories)

    @F.arrow_udf(f"struct<{fields}>")
    def judged(texts: pa.Array) -> pa.Array:
        found = chain.predict([text_features(one.as_py()) for one in texts])
        return pa.StructArray.from_arrays([pa.array(column) for column in found.T], list(chain.categories))

    return judged(text)
