from __future__ import annotations

import hashlib

import numpy as np
import pytest

from roadwatch.llm import clusters, jobs


def plain_clusters(rows: list[tuple[int, list[int]]], count: int, rounds: int) -> tuple[list[int], list[int], list[list[int]]]:
    """Every vector against every centroid in every round, in whole numbers."""
    first = sorted(rows, key=lambda row: (hashlib.sha256(f"2:{row[0]}".encode()).hexdigest(), row[1]))[:count]
    centroids = [vector for _, vector in first]

    def nearest(vector: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(vector, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members: dict[int, list[list[int]]] = {}
        for _, vector in rows:
            members.setdefault(nearest(vector)[1], []).append(vector)
        for n, vectors in members.items():
            centroids[n] = [sum(column) // len(vectors) for column in zip(*vectors)]
    return [nearest(v)[1] for _, v in rows], [nearest(v)[0] for _, v in rows], centroids


def test_job_equals_plain_clusters(spark, corpus):
    rows = [
        (r.vec_id, [int(np.floor(256 * float(x))) for x in r.embedding])
        for r in jobs.read(spark, corpus, "embeddings").select("vec_id", "embedding").collect()
    ]
    cluster, distance, centroids = plain_clusters(rows, 40, 5)
    found = {r.vec_id: r for r in jobs.cluster_embeddings(spark, corpus).collect()}
    assert len(found) == len(rows)
    for (i, _), number, far in zip(rows, cluster, distance):
        row = found[i]
        assert (row.cluster, row.distance, row.inertia) == (number, far, sum(distance))
        assert row.cluster_inertia == sum(d for c, d in zip(cluster, distance) if c == number)
        assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[number])).encode()).hexdigest()


@pytest.mark.parametrize("count", [1, 3, 8, 50])
def test_ties_copies_and_few_rows(spark, count):
    draw = np.random.default_rng(count)
    rows = [(n % 37, draw.integers(-3, 4, 2).tolist()) for n in range(45)]
    frame = spark.createDataFrame([(*row, "x", 1) for row in rows], "key int, point array<int>, cluster string, id int")
    found = clusters.cluster(frame, "key", "point", count, rounds=4)
    cluster, distance, centroids = plain_clusters(rows, count, 4)
    assert found.centroids == centroids
    expected = sorted(zip((i for i, _ in rows), (v for _, v in rows), cluster, distance))
    assert sorted((r.id, r.vector, r.cluster, r.distance) for r in found.members.collect()) == expected


def test_far_moves_and_settled_vectors():
    """Bounds never keep a wrong centroid, and most vectors are not compared
    again once the centroids have settled."""
    draw = np.random.default_rng(1)
    vectors = (draw.integers(0, 6, (2000, 1)) * 1000 + draw.integers(0, 300, (2000, 5))).astype(np.int64)
    history = [vectors[:12].copy()]
    state = [np.zeros(2000, np.int32), np.full(2000, np.inf), np.zeros(2000), np.zeros(2000, np.int32)]
    compared = []
    for _ in range(15):
        compared.append(len(clusters.Round(np.array(history), False).assign(vectors, *state)))
        squares = ((vectors[:, None] - history[-1]) ** 2).sum(axis=2)
        assert (state[0] == squares.argmin(axis=1)).all()
        means = [vectors[state[0] == n].mean(axis=0) if (state[0] == n).any() else history[-1][n] for n in range(12)]
        history.append(np.floor(means).astype(np.int64))
    assert compared[0] == 2000 and compared[-1] < 200


def test_large_numbers_stay_exact():
    vectors = np.array([[2**28, 1], [2**28 + 1, 1]])
    assert clusters.squared_distances(vectors, vectors).tolist() == [[0, 1], [1, 0]]
    with pytest.raises(ValueError):
        clusters.squared_distances(vectors * 2**5, vectors)


def test_odd_and_empty_tables(spark, odd_corpus, empty_corpus):
    assert jobs.cluster_embeddings(spark, odd_corpus).count() == 0
    assert jobs.cluster_embeddings(spark, odd_corpus, width=2).count() == 5
    assert jobs.cluster_embeddings(spark, empty_corpus).count() == 0
