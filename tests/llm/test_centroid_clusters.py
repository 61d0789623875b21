"""K-means over packed blocks against a plain version in whole numbers."""

import hashlib
import math

import numpy as np
import pytest

from wardqc.llm import centroid_clusters as cc

SCHEMA = "vec_id long, embedding array<float>, cluster string, x int"


def plain_clusters(rows, size=64, k=8):
    kept = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in kept[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(10):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, vs in groups.items():
            centroids[n] = [sum(column) // len(vs) for column in zip(*vs, strict=True)]
    placed = [(i, *nearest(v)[::-1]) for i, v in kept]
    total = sum(d for _, _, d in placed)
    sha = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, n, d, sum(e for _, m, e in placed if m == n), total, sha[n]) for i, n, d in placed)


@pytest.mark.parametrize("spread", [0.05, 1.0, 9000.0])
def test_clusters_equal_a_plain_version(spark, spread):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 64))
    rows = [(i, (centres[i % 6] * max(1, spread / 2) + spread * rng.normal(size=64)).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(40)]
    rows += [(2000, None), (2001, []), (2002, [1.0] * 63), (2003, [math.nan] * 64), (2004, [None] + [0.0] * 63), (2005, [math.inf] * 64), (2006, [0.0] * 64)]
    table = spark.createDataFrame([(*r, "a", 1) for r in rows], SCHEMA)
    assert sorted(map(tuple, cc.centroid_clusters(table).collect())) == plain_clusters(rows)


def test_few_equal_and_no_vectors(spark):
    for rows in ([], [(1, [0.5] * 64)], [(i, [0.5] * 64) for i in range(20)], [(1, None)]):
        table = spark.createDataFrame([(*r, "a", 1) for r in rows], SCHEMA)
        assert sorted(map(tuple, cc.centroid_clusters(table).collect())) == plain_clusters(rows)


def test_a_component_that_does_not_fit_is_an_error(spark):
    with pytest.raises(Exception, match="too large"):
        cc.centroid_clusters(spark.createDataFrame([(1, [1e30] * 64, "a", 1)], SCHEMA)).collect()


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_the_curve_visits_every_cell_and_moves_by_one_step(axes, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), axis=-1).reshape(-1, axes)
    keys = cc.hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_a_box_rules_out_far_centroids_and_keeps_every_nearest_one():
    rng = np.random.default_rng(1)
    for width in (5, 100, 1000):
        centroids = rng.integers(-1000, 1000, (8, 64))
        x = centroids[2] // 2 + rng.integers(-width, width + 1, (200, 64))
        near = cc.possible_nearest(x.min(0), x.max(0), centroids)
        assert set(((x[:, None] - centroids) ** 2).sum(2).argmin(1)) <= set(near)
        assert width > 5 or len(near) == 1
