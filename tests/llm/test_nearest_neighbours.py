"""Nearest neighbours by graph search against brute force."""

import math

import numpy as np

from wardqc.llm import nearest_neighbours as nn

SCHEMA = "vec_id long, embedding array<float>, label int, score double, shard string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, 1, 0.5, "x") for i, v in rows], SCHEMA)


def brute_force(rows, every, k):
    good = {i: np.float32(v).astype(float) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    ids, x = np.array(list(good)), np.stack(list(good.values()))
    out = {}
    for q in ids[ids % every == 0]:
        score = (x * good[q]).sum(1) / np.sqrt((x * x).sum(1)) / np.sqrt((good[q] ** 2).sum())
        order = [j for j in np.lexsort((ids, -score.round(12))) if ids[j] != q][:k]
        out[int(q)] = [(int(ids[j]), float(score[j])) for j in order]
    return out


def by_query(found):
    out = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_most_true_neighbours_are_found_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(nn, "SHARD", 1000)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 64))
    x[1000:1500] = x[7] + 0.05 * rng.normal(size=(500, 64))
    x[1500:2000] = x[8]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    truth, found = brute_force(rows, 50, 5), by_query(nn.nearest_neighbours(table(spark, rows)))
    assert set(found) == set(truth) and all(len(v) == 5 for v in found.values())
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in truth[q]}) for q in truth)
    assert hits >= 0.97 * 5 * len(truth)
    scores = {q: dict(v) for q, v in truth.items()}
    assert all(abs(s - scores[q][i]) < 1e-12 for q in found for i, s in found[q] if i in scores[q])
    # Copies: the smallest ids win.
    assert [i for i, _ in found[1500]] == [8, 1501, 1502, 1503, 1504]


def test_few_odd_and_no_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (50, [2.0, 0.0]), (2, None), (3, []), (4, [0.0, 0.0]), (100, [math.nan, 1.0]), (150, [None, 1.0]), (5, [3e38, 2e38])]
    found = by_query(nn.nearest_neighbours(table(spark, rows)))
    truth = brute_force(rows, 50, 5)
    assert {q: [i for i, _ in v] for q, v in found.items()} == {q: [i for i, _ in v] for q, v in truth.items()} == {0: [50, 5, 1], 50: [0, 5, 1]}
    assert nn.nearest_neighbours(table(spark, [])).count() == 0
    assert nn.nearest_neighbours(table(spark, [(0, [1.0])])).count() == 0
    repeated = by_query(nn.nearest_neighbours(table(spark, [rows[0], rows[0], rows[1], rows[1]])))
    assert [i for i, _ in repeated[0]] == [1]


def test_copies_of_the_queries_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(nn, "SHARD", 10)
    monkeypatch.setattr(nn, "GROUPS", 3, raising=False)
    x = np.random.default_rng(3).normal(size=(200, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    found = nn.nearest_neighbours(table(spark, rows))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert {q: [i for i, _ in v] for q, v in by_query(found).items()} == {q: [i for i, _ in v] for q, v in brute_force(rows, 50, 5).items()}


def test_double_components_stay_exact(spark):
    exact = spark.createDataFrame([(0, [0.1, 0.3]), (1, [0.7, 0.2])], "vec_id long, embedding array<double>")
    assert abs(by_query(nn.nearest_neighbours(exact))[0][0][1] - 0.13 / math.sqrt(0.1 * 0.53)) < 1e-15
