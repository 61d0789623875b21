"""Jobs whose result plain SQL cannot state, checked against brute force or their stated bounds."""

import math
import os
from collections import Counter

import pytest

import frames
from wardqc.functions.similarity import partial_score
from wardqc.plans import jobs
from wardqc.plans.oracle import reference_sql

FOLDERS = ["sf0.01", "odd"]


def brute_coverage(con, table, column, rule_set):
    expected = [r[0] for r in con.execute(
        f"SELECT DISTINCT category FROM outlier_thresholds WHERE rule_set = '{rule_set}'").fetchall()]
    labels = sorted({r[0] for r in con.execute(
        f"SELECT DISTINCT lower({column}) FROM {table} WHERE {column} IS NOT NULL").fetchall()})
    out = {}
    for e in expected:
        best = None
        for c in labels:
            s = partial_score(e, c)
            if best is None or s > best[1] or (s == best[1] and c < best[0]):
                best = (c, s)
        if e in labels:
            out[e] = ("present", e, 100)
        elif best is None:
            out[e] = ("missing", None, None)
        else:
            out[e] = ("similar" if best[1] >= 90 else "missing", best[0], best[1])
    return out, labels


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,table,column,rule_set", [
    ("vital_category_coverage", "vitals", "vital_category", "vitals"),
    ("lab_category_coverage", "labs", "lab_category", "labs"),
])
def test_coverage_equals_brute_force(spark, data_root, folder, job, table, column, rule_set):
    path = os.path.join(data_root, folder)
    want, _ = brute_coverage(frames.duck(path), table, column, rule_set)
    got = {r.category: (r.status, r.closest, r.score) for r in getattr(jobs, job)(spark, path).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_similarity_scores_equal_brute_force(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    con = frames.duck(path)
    _, labels = brute_coverage(con, "vitals", "vital_category", "vitals")
    got = {r.expected: (r.closest, r.score) for r in jobs.category_similarity_scores(spark, path).collect()}
    for e, (closest, score) in got.items():
        best = max(partial_score(e, c) for c in labels)
        assert score == best and partial_score(e, closest) == best
        assert closest == min(c for c in labels if partial_score(e, c) == best)


def _rank_ok(con, source_sql, category, q, p, n):
    below, upto = con.execute(
        f"SELECT count(*) FILTER (WHERE x < ?), count(*) FILTER (WHERE x <= ?) FROM ({source_sql}) s "
        f"WHERE category = ? AND x IS NOT NULL", [q, q, category]).fetchone()
    tol = 0.001 * n + 1
    return any(abs(r - p * n) <= tol for r in range(below + 1, upto + 1))


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_overview_within_five_percent(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    want = {r[0]: r for r in frames.duck(path).execute(reference_sql()["table_overview_all"]).fetchall()}
    for r in jobs.approx_table_overview(spark, path).collect():
        w = want[r.table_name]
        assert r.rows == w[1]
        for est, exact in ((r.distinct_patients, w[2]), (r.distinct_hospitalizations, w[3])):
            if exact is None:
                assert est is None
            elif exact < 20:
                assert abs(est - exact) <= 1
            else:
                assert abs(est - exact) <= 0.05 * exact


def _rows(df):
    return Counter(tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_sample_and_sampled_ratio_bounds(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    vitals = _rows(spark.read.parquet(os.path.join(path, "vitals.parquet")))
    n = sum(vitals.values())
    sample = jobs.sample_vitals_percent(spark, path)
    got = _rows(sample)
    assert all(got[k] <= vitals[k] for k in got)
    assert abs(sum(got.values()) - 0.1 * n) <= 5 * math.sqrt(0.09 * n) + 1
    assert _rows(jobs.sample_vitals_percent(spark, path)) == got
    exact = jobs.vital_outlier_totals(spark, path).first().outlier_ratio
    est = jobs.sampled_vital_outlier_ratio(spark, path).first()
    assert abs(est.sampled_rows - 0.1 * n) <= 5 * math.sqrt(0.09 * n) + 1
    assert abs(est.outlier_ratio - exact) <= 5 * math.sqrt(exact * (1 - exact) / (0.1 * n)) + 10 / n


@pytest.mark.parametrize("folder", FOLDERS)
def test_preview_rows_come_from_input_and_repeat(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    vitals = _rows(spark.read.parquet(os.path.join(path, "vitals.parquet")))
    first = jobs.preview_vitals(spark, path)
    assert first.columns == ["hospitalization_id", "recorded_dttm", "vital_name", "vital_category", "vital_value",
                             "meas_site_name"]
    got = _rows(first)
    assert sum(got.values()) == 5 and all(got[k] <= vitals[k] for k in got)
    assert _rows(jobs.preview_vitals(spark, path)) == got
