import hashlib
import math
import random

import pytest

from snapshift.llm.clustering import cluster_vectors


def brute_force(rows, k, rounds, seed, dimensions, scale):
    """Plain k-means over all pairs of vectors and centroids."""
    kept = [(i, v) for i, v in rows if i is not None and v and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in kept]
    drawn = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))[:k]
    centroids = [v for _, v in drawn]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[v for _, v in kept if nearest(v)[1] == n] for n in range(len(centroids))]
        centroids = [[sum(x) // len(m) for x in zip(*m, strict=True)] if m else c for m, c in zip(members, centroids, strict=True)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in kept), centroids


@pytest.mark.parametrize(("k", "scale", "spread"), [(8, 1024, 1.0), (12, 3, 0.5), (1, 10, 1.0)])
def test_matches_plain_k_means(spark, k, scale, spread):
    """A small scale makes many equal distances, and few groups leave clusters empty."""
    rng = random.Random(k)
    middles = [[rng.gauss(0, 1) for _ in range(4)] for _ in range(5)]
    rows = [(i, [rng.gauss(m, spread) for m in rng.choice(middles)]) for i in range(300)]
    rows += [(500 + i, rows[7][1]) for i in range(80)] + [rows[3]] * 3
    rows += [(900, None), (901, []), (902, [1.0]), (903, [1.0, None, 0.0, 0.0]), (904, [math.nan] * 4), (905, [math.inf] * 4), (None, [0.0] * 4)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    rows = [(r["vec_id"], r["embedding"]) for r in vectors.collect()]
    found = cluster_vectors(vectors.repartition(3), k, 6, 3, 4, scale)
    expected, centroids = brute_force(rows, k, 6, 3, 4, scale)
    assert sorted(tuple(r) for r in found.assigned.collect()) == expected
    assert found.centroids == centroids
    assert found.inertia == [sum(d for _, c, d in expected if c == n) for n in range(len(centroids))]


def test_few_and_no_vectors(spark):
    rows = spark.createDataFrame([(1, [0.5, 2.0], "x"), (2, [0.5, 2.0], None)], "vec_id int, embedding array<double>, ids string")
    found = cluster_vectors(rows, dimensions=2)
    assert [tuple(r) for r in found.assigned.orderBy("vec_id").collect()] == [(1, 0, 0), (2, 0, 0)]
    none = cluster_vectors(rows.limit(0), dimensions=2)
    assert none.assigned.count() == 0 and none.centroids == []
    with pytest.raises(ValueError, match="component"):
        cluster_vectors(spark.createDataFrame([(1, [1e300, 0.0])], "vec_id int, embedding array<double>"), dimensions=2)
