from __future__ import annotations

import numpy as np

from roadwatch.llm import jobs, whitening


def expected_whitening(rows: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates by the covariance's eigenvectors, and the shares explained."""
    centred = rows - rows.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(rows))
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    return centred @ directions / np.sqrt(values), values / np.trace(centred.T @ centred / len(rows))


def test_job_equals_eigenvectors(spark, corpus):
    rows = jobs.read(spark, corpus, "embeddings").select("vec_id", "embedding").collect()
    steps = np.array([[int(np.floor(64 * float(x))) + 1_000_000 for x in r.embedding] for r in rows])
    white, explained = expected_whitening(steps, 32)
    found = jobs.whiten_embeddings(spark, corpus).toPandas().set_index(["vec_id", "component"]).sort_index()
    assert len(found) == 32 * len(rows) and (found.n == len(rows)).all()
    assert found.identity_error.max() < 1e-9
    got = np.array([found.whitened.loc[r.vec_id].to_numpy() for r in rows])
    signs = np.sign((got * white).sum(axis=0))
    assert np.abs(got * signs - white).max() < 1e-6
    assert np.allclose(found.explained.loc[rows[0].vec_id], explained, rtol=1e-9)
    sums = steps.sum(axis=0)
    for r, x in zip(rows, steps):
        assert found.deviation.loc[r.vec_id].iloc[0] == sum((len(rows) * int(a) - int(s)) ** 2 for a, s in zip(x, sums))


def test_equal_spreads_and_flat_directions():
    """Directions of equal spread are all found, and rows that fill fewer
    dimensions than they have give fewer components."""
    draw = np.random.default_rng(3)
    for spreads in ([5, 5, 5, 2, 2, 1], [3, 3, 0, 0, 1, 0], [0] * 6, [1e6, 1, 1, 1e-3, 1e-3, 0]):
        turned = np.linalg.qr(draw.standard_normal((6, 6)))[0]
        rows = np.linalg.qr(draw.standard_normal((50, 6)))[0] * spreads @ turned

        def product(directions: np.ndarray) -> np.ndarray:
            images = rows @ directions
            return np.concatenate([images[:, 0] @ rows, images[:, 0] @ images])

        right, small = whitening.bidiagonalise(product, 6)
        assert np.allclose(right.T @ right, np.eye(6), atol=1e-12)
        assert np.allclose(np.linalg.svd(small)[1], sorted(spreads, reverse=True), atol=1e-9 * max(spreads))


def test_few_equal_and_long_vectors(spark):
    schema = "key int, point array<bigint>, id int, deviation int"
    same = spark.createDataFrame([(n, [7, 8], 0, 0) for n in range(3)], schema)
    rows, found, error = whitening.whiten(same, "key", "point")
    assert [(r.deviation, r.whitened) for r in rows.collect()] == [(0, [])] * 3
    assert len(found.variances) == 0 and error is None
    far = spark.createDataFrame([(1, [0, 5], 0, 0), (1, [2**33, 5], 0, 0), (None, [0, 5], 0, 0)], schema)
    rows, found, error = whitening.whiten(far, "key", "point")
    assert len(found.variances) == 1 and error < 1e-9
    assert [r.deviation for r in rows.collect()] == [None] * 3


def test_odd_and_empty_tables(spark, odd_corpus, empty_corpus):
    found = jobs.whiten_embeddings(spark, odd_corpus).toPandas()
    # They lie on one line, so there is one component.
    assert sorted(found.vec_id) == [2, 6, 7, 8, 11]
    assert jobs.whiten_embeddings(spark, empty_corpus).count() == 0
