"""Links between embeddings over many blocks, against every pair."""

from __future__ import annotations

import numpy as np
import pytest

from roadwatch.llm import embeddings
from tests.llm.test_jobs import components


def clustered(count: int, width: int, clusters: int, seed: int) -> np.ndarray:
    """Vectors around a few directions, near enough for links within each."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(clusters, width)) / np.sqrt(width)
    return centres[draw.integers(0, clusters, count)] + draw.normal(size=(count, width)) * 0.33 / np.sqrt(width)


def all_links(vectors: np.ndarray, threshold: float) -> np.ndarray:
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= threshold
    np.fill_diagonal(near, False)
    return near


@pytest.mark.parametrize("clusters", [1, 12])
def test_links_over_many_blocks(spark, clusters):
    vectors = clustered(1500, 24, clusters, seed=clusters)
    vectors[700:720] = vectors[3]
    near = all_links(vectors, 0.9)
    assert near.sum() > 3000 and near.sum(axis=1).min() < near.sum(axis=1).max()
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    # A few of another length, which link only with each other.
    rows += [(2000 + i, [1.0, i / 100]) for i in range(3)]
    found = embeddings.groups(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), block=60).collect()
    least = components(range(1500), list(zip(*np.nonzero(near))))
    expected = {i: (near[i].sum(), least[i]) for i in range(1500)} | {2000 + i: (2, 2000) for i in range(3)}
    assert {r.vector_id: (r.n_links, r.component_id) for r in found} == expected


def test_far_cells_do_not_meet_and_near_ones_do():
    vectors = embeddings.scaled(clustered(3000, 24, 12, seed=12))
    cells = embeddings.split_cells(vectors[:1000], 5)
    places = cells.places(vectors)
    of = cells.of(places)
    assert np.bincount(of, minlength=32).min() > 0
    low, high = (np.array([end(places[of == c], axis=0) for c in range(32)]) for end in (np.min, np.max))
    meet = embeddings.may_link(low, high, 0.9)
    one, other = np.nonzero(all_links(vectors, 0.9))
    assert meet[of[one], of[other]].all()
    assert meet.mean() < 0.5
