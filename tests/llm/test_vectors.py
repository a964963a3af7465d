"""Hard negatives and clusters against plain searches over every pair."""

from __future__ import annotations

import math
import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.clustering import approach, cluster_vectors
from starmart.llm.hard_negatives import mine_hard_negatives


def small_vectors() -> list[tuple]:
    rng = random.Random(5)
    rows = []
    for i in range(240):
        vector = [round(rng.gauss(0, 0.2), 2) for _ in range(6)]
        rows.append((i, vector, None if i % 41 == 40 else rng.randint(0, 3)))
    rows[7] = (7, None, 1)
    rows[8] = (8, [*rows[8][1][:5], None], 1)
    rows[9] = (9, [math.nan, *rows[9][1][1:]], 1)
    rows[12] = (12, [*rows[12][1][1:], math.inf], 1)
    rows[11] = (11, rows[10][1], rows[10][2])
    rows[13] = (13, [], 2)
    return rows


@pytest.fixture(scope="module")
def vectors(spark):
    """Vectors with gaps, ties, a repeated row and columns named like the operators' own."""
    rows = [(*r, "a", 1, 2.0, [1]) for r in [*small_vectors(), small_vectors()[20]]]
    return spark.createDataFrame(
        rows, "vec_id bigint, embedding array<float>, label int, id string, cluster int,"
              " distance double, vector array<int>").repartition(5)


def whole(vector: list | None) -> list[int] | None:
    if vector is None or any(x is None or not math.isfinite(x) for x in vector):
        return None
    return [math.floor(256 * float(np.float32(x))) for x in vector]


def plain_negatives(rows: list[tuple], anchors) -> list[tuple]:
    rows = [(i, whole(v), label) for i, v, label in rows if whole(v) is not None and label is not None]
    found = []
    for anchor, vector, label in {r[0]: r for r in rows if anchors(r[0])}.values():
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, v, other in rows)
        positives = [s for s in scored if s[2] == label and s[1] != anchor][:5]
        for positive in positives:
            close = [s for s in scored if s[2] != label
                     and -80 * positive[0] <= -100 * s[0] <= -100 * positive[0]][:5]
            found += [(anchor, positive[1], n + 1, s[1], -positive[0], -s[0]) for n, s in enumerate(close)]
    return found


@pytest.mark.parametrize("pass_bytes", [64_000_000, 800])
def test_hard_negatives_match_a_search_of_every_window(vectors, pass_bytes):
    rows = [*small_vectors(), small_vectors()[20]]
    found = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, pass_bytes=pass_bytes).collect()
    expected = plain_negatives(rows, lambda i: i % 10 == 0)
    assert len(expected) > 100
    assert sorted(map(tuple, found)) == sorted(expected)


def test_hard_negatives_of_nothing(vectors):
    assert mine_hard_negatives(vectors.where("false"), F.col("vec_id") % 10 == 0).count() == 0
    assert mine_hard_negatives(vectors, F.lit(False)).count() == 0


def plain_clusters(rows: list[tuple], clusters: int, rounds: int) -> list[tuple]:
    kept = [(i, whole(v)) for i, v, _ in rows if v is not None and len(v) == 6 and whole(v)]
    first = sorted(kept, key=lambda r: (sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]
    centroids = [v for _, v in first]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
                for _, v in kept]

    for _ in range(rounds):
        near = assign()
        for n in range(len(centroids)):
            own = [v for (_, v), (_, c) in zip(kept, near) if c == n]
            if own:
                centroids[n] = [sum(column) // len(own) for column in zip(*own)]
    near = assign()
    inertia = [sum(d for d, c in near if c == n) for n in range(len(centroids))]
    return [(i, c, d, inertia[c], sum(inertia), centroids[c]) for (i, _), (d, c) in zip(kept, near)]


@pytest.mark.parametrize(("clusters", "rounds"), [(7, 5), (1, 2), (300, 2), (12, 0)])
def test_clusters_match_full_rounds(vectors, clusters, rounds):
    rows = [*small_vectors(), small_vectors()[20]]
    found = cluster_vectors(vectors, clusters=clusters, rounds=rounds, dims=6).collect()
    assert sorted(map(tuple, found)) == sorted(plain_clusters(rows, clusters, rounds))


def test_clusters_of_nothing(vectors):
    assert cluster_vectors(vectors.where("false"), dims=6).count() == 0
    assert cluster_vectors(vectors, dims=5).count() == 0


def test_no_point_of_a_sphere_gains_more_than_the_bound():
    rng = np.random.default_rng(1)
    tighter = 0
    for _ in range(200):
        centres, moved = rng.normal(size=(5, 3)), rng.normal(size=(5, 3))
        moved = centres + moved * rng.choice([0, 0.1, 1])
        radii = rng.uniform(0, 1, 5)
        bound = approach(centres, radii, moved)
        drift = np.linalg.norm(moved - centres, axis=1)
        assert (bound <= drift + 1e-12).all()
        tighter += (bound < drift - 1e-6).sum()
        points = rng.normal(size=(100, 3))
        points /= np.linalg.norm(points, axis=1)[:, None]
        for i in range(5):
            inside = centres[i] + points * radii[i]
            gain = (np.linalg.norm(inside[:, None] - centres, axis=2)
                    - np.linalg.norm(inside[:, None] - moved, axis=2)).max(axis=0)
            assert (gain <= bound[i] + 1e-9).all()
    assert tighter > 500
