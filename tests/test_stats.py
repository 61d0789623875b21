import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wardqc.operators import stats
from wardqc.operators.stats import quantiles_from_counts, value_counts


def test_category_summary_denominator_and_empty_category(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 4.0), ("a", None), ("b", None), (None, 7.0), (None, 8.0)]
    df = spark.createDataFrame(rows, "c string, v double")
    got = {r.category: r for r in stats.category_summary(df, "c", "v").collect()}
    assert set(got) == {"a", "b"}
    a, b = got["a"], got["b"]
    assert (a.n, a.missing_pct, a.q1, a.median, a.q3) == (4, 12.5, 1.75, 2.5, 3.25)
    assert (b.n, b.missing_pct, b.min, b.mean, b.q1, b.max) == (0, 12.5, None, None, None, None)


def test_describe_numeric_matches_numpy(spark):
    vals = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, float("nan"), None]
    df = spark.createDataFrame([(v, None) for v in vals], "x double, y double")
    got = {r.column_name: r for r in stats.describe_numeric(df, ["x", "y"]).collect()}
    clean = np.array([v for v in vals if v is not None and v == v])
    x = got["x"]
    assert x["count"] == len(clean)
    assert x.mean == pytest.approx(clean.mean())
    assert x.std == pytest.approx(clean.std(ddof=1))
    assert [x.q1, x.median, x.q3] == pytest.approx(list(np.quantile(clean, [0.25, 0.5, 0.75])))
    assert got["y"]["count"] == 0 and got["y"].mean is None


def test_group_summary_lists_every_measure_for_every_group(spark):
    df = spark.createDataFrame([("d1", 1.0, None), ("d1", 3.0, None), ("d2", None, 5.0), (None, 9.0, 9.0)],
                               "g string, m1 double, m2 double")
    got = {(r.g, r.attribute): r for r in stats.group_measure_summary(df, ["g"], ["m1", "m2"]).collect()}
    assert set(got) == {("d1", "m1"), ("d1", "m2"), ("d2", "m1"), ("d2", "m2")}
    assert got[("d1", "m1")].std == pytest.approx(np.std([1.0, 3.0], ddof=1))
    assert got[("d1", "m2")]["count"] == 0 and got[("d2", "m2")].std is None


def test_approx_quartiles_stay_within_rank_bound(spark):
    vals = [float(i % 997) for i in range(20000)]
    df = spark.createDataFrame([("c", v) for v in vals], "c string, v double")
    r = stats.category_summary(df, "c", "v", approx=True).first()
    s = sorted(vals)
    n = len(s)
    for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
        ranks = [i + 1 for i, v in enumerate(s) if v == q]
        assert any(abs(rk - p * n) <= 0.001 * n + 1 for rk in ranks)



@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["hot", "a", "b", None]), st.integers(-5, 40)), min_size=1, max_size=120),
       st.sampled_from([None, 1, 3, 8]))
def test_distributed_quantiles_equal_numpy(spark, rows, parts):
    # The "hot" group takes most rows, with many ties, as a skewed category would.
    df = spark.createDataFrame([(g, float(v)) for g, v in rows], "g string, v double")
    got = {r["g"]: (r["__q0"], r["__q1"], r["__q2"]) for r in
           quantiles_from_counts(value_counts(df, ["g"], F.col("v")), ["g"], partitions=parts).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(float(v))
    assert set(got) == set(groups)
    for g, vals in groups.items():
        assert list(got[g]) == pytest.approx(list(np.quantile(vals, [0.25, 0.5, 0.75])))


def test_unpivot_measures_makes_flags_numeric_and_keeps_nulls(spark):
    from wardqc.operators.reshape import unpivot_measures

    df = spark.createDataFrame([("h1", True, float("nan")), ("h2", None, 2.0)], "id string, flag boolean, x double")
    got = sorted(tuple(r) for r in unpivot_measures(df, ["id"], ["flag", "x"]).collect())
    assert got == [("h1", "flag", 1.0), ("h1", "x", None), ("h2", "flag", None), ("h2", "x", 2.0)]
